"""Version files: the manifests that list the folders of a `pinglake.sources.versioned` table."""

import json
from dataclasses import dataclass, field

from pinglake.sources.filesystem import FileSystem

WRITE_ID = "write_id"


@dataclass(frozen=True)
class Version:
    """A table snapshot: its data folders and the last committed batch ID."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    batch_id: int = -1


def version_file_path(table_path: str, version_number: int) -> str:
    """Return the path of the file that records a table version."""
    return f"{table_path}/_versions/v{version_number:010d}.json"


def read_current_version(fs: FileSystem, table_path: str) -> Version:
    """Return the latest committed version, or version 0 if none exists (e.g. plain Parquet)."""
    version_files = fs.names(f"{table_path}/_versions", prefix="v")
    if not version_files:
        return Version()
    return Version(
        **json.loads(fs.read_text(f"{table_path}/_versions/{version_files[-1]}"))
    )
