"""A versioned Parquet table with atomic commits.

Overwriting a Parquet folder deletes it first, so a failed job would lose the table. Instead, each
write goes to a new folder, and a small version file then lists the current folders::

    table/write_id=<id>/event_date=2024-04-06/part-....parquet
    table/_versions/v0000000002.json

A table supports one writer at a time. A writer deletes only the superseded folders it created;
`list_stale_folders` lists those left by earlier runs. To minimize stale data, a rerun reuses any
folder from an earlier run whose rows are unchanged.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64
from pyspark.sql.types import StringType, StructType

from pinglake.functions.times import iso_json_options
from pinglake.schemas import build_schema
from pinglake.sources.filesystem import FileSystem
from pinglake.sources.lakes import empty_dataframe, write_parquet
from pinglake.sources.versions import (
    WRITE_ID,
    Version,
    read_current_version,
    version_file_path,
)

# The folder name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def list_stale_folders(spark: SparkSession, path: str) -> list[str]:
    """List the data folders that the current version does not reference and that can be deleted.

    The result would include an active writer's uncommitted folder, so call only when none is running.
    """
    fs = FileSystem(spark, path)
    current_folders = set(read_current_version(fs, path).folders)
    active_write_dirs = {folder.split("/")[0] for folder in current_folders}
    stale_folders = []
    for write_dir in fs.names(path, prefix=f"{WRITE_ID}="):
        if write_dir not in active_write_dirs:
            stale_folders.append(write_dir)
        elif write_dir not in current_folders:
            partition_folders = {
                f"{write_dir}/{name}"
                for name in fs.names(f"{path}/{write_dir}")
                if "=" in name
            }
            stale_folders += partition_folders - current_folders
    return [f"{path}/{folder}" for folder in sorted(stale_folders)]


class VersionedTable:
    """A table at ``path``, optionally partitioned by one date or integer column of ``schema``.

    Writes with a ``batch_id`` are idempotent: a batch that is already committed is skipped, so it
    is safe to replay.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self._files = FileSystem(spark, path)
        self._own_folders: set[str] = set()
        self._own_versions: set[int] = set()

    def current(self) -> Version:
        """Return the latest committed version, or version 0 if nothing has been written."""
        return read_current_version(self._files, self.path)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.current().number > 0

    def read(self, with_write_id: bool = False) -> DataFrame:
        """Read the current version, optionally including each row's write ID."""
        df = self._read(self.current().folders)
        return df if with_write_id else df.drop(WRITE_ID)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows to the table."""
        base_version = self.current()
        if _is_new_batch(batch_id, base_version):
            self._commit(
                base_version, [*base_version.folders, *self._write(df)], batch_id
            )

    def overwrite(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the entire table. ``df`` may be derived from the table itself."""
        base_version = self.current()
        if _is_new_batch(batch_id, base_version):
            self._commit(
                base_version,
                self._write_in_place_of(base_version.folders, df),
                batch_id,
            )

    def rewrite(
        self,
        partitions: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Rewrite the given partitions by applying ``transform``, leaving all others untouched.

        ``partitions`` is any DataFrame whose partition column holds the values to rewrite.
        """
        base_version = self.current()
        if not _is_new_batch(batch_id, base_version):
            return
        partition_values = partitions.select(self.partition_by).distinct().collect()
        if not partition_values:
            return
        partition_names = {self._partition_name(value) for (value,) in partition_values}
        affected_folders = {
            folder
            for folder in base_version.folders
            if folder.split("/")[-1] in partition_names
        }
        output_folders = self._write_in_place_of(
            affected_folders, transform(self._read(affected_folders).drop(WRITE_ID))
        )
        self._commit(
            base_version,
            [*(set(base_version.folders) - affected_folders), *output_folders],
            batch_id,
        )

    def purge(self) -> None:
        """Delete this run's superseded folders immediately, even if readers are still using them."""
        self._remove_own_folders(keep=self.current().folders)

    def _partition_name(self, value: object) -> str:
        return f"{self.partition_by}={_NULL_PARTITION if value is None else value}"

    def _folders_of(self, write_dir: str) -> list[str]:
        if self.partition_by is None:
            return [write_dir]
        partitions = self._files.names(
            f"{self.path}/{write_dir}", prefix=f"{self.partition_by}="
        )
        return [f"{write_dir}/{partition}" for partition in partitions]

    def _read(self, folders: Collection[str]) -> DataFrame:
        schema = build_schema(self.schema, **{WRITE_ID: StringType()})
        if not folders:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        paths = (f"{self.path}/{folder}" for folder in sorted(folders))
        return reader.parquet(*paths).select(*schema.names)

    def _write(self, df: DataFrame) -> list[str]:
        write_dir = f"{WRITE_ID}={uuid.uuid4().hex}"
        partition_by = [self.partition_by] if self.partition_by else []
        write_parquet(
            df.select(*self.schema.names), f"{self.path}/{write_dir}", partition_by
        )
        folders = self._folders_of(write_dir)
        if not folders:
            self._remove(f"{self.path}/{write_dir}")
        self._own_folders.update(folders)
        return folders

    def _write_in_place_of(
        self, replaced_folders: Collection[str], df: DataFrame
    ) -> list[str]:
        """Write ``df`` and return its folders, reusing earlier runs' folders with identical rows."""
        new_folders = self._write(df)
        prior_run_folders = set(replaced_folders) - self._own_folders
        if not (new_folders and prior_run_folders):
            return new_folders
        prior_folder_by_digest = {
            digest: folder
            for folder, digest in self._digests(prior_run_folders).items()
        }
        new_digests = self._digests(new_folders)
        return [
            prior_folder_by_digest.get(new_digests.get(folder), folder)
            for folder in new_folders
        ]

    def _digests(self, folders: Collection[str]) -> dict[str, tuple]:
        """Return the row count and the sum of row hashes for each non-empty folder."""
        row_hash = xxhash64(
            to_json(struct(*self.schema.names), iso_json_options("UTC"))
        )
        partition_cols = [WRITE_ID, *filter(None, [self.partition_by])]
        digest_expr = struct(count("*"), F.sum(row_hash.cast("decimal(28, 0)")))
        return {
            "/".join(
                [f"{WRITE_ID}={write_id}", *map(self._partition_name, partition_values)]
            ): digest
            for write_id, *partition_values, digest in self._read(folders)
            .groupBy(partition_cols)
            .agg(digest_expr)
            .collect()
        }

    def _commit(
        self, base_version: Version, folders: Iterable[str], batch_id: int | None
    ) -> None:
        last_batch_id = base_version.batch_id if batch_id is None else batch_id
        version = Version(base_version.number + 1, sorted(folders), last_batch_id)
        version_json = json.dumps(asdict(version))
        self._files.create_text(
            version_file_path(self.path, version.number), version_json
        )
        self._own_versions.add(version.number)

        # Retain the previous version for readers that are still using it.
        self._remove_own_folders(keep=[*base_version.folders, *version.folders])
        for number in [
            number for number in self._own_versions if number < base_version.number
        ]:
            self._remove(version_file_path(self.path, number))
            self._own_versions.remove(number)

    def _remove_own_folders(self, keep: Iterable[str]) -> None:
        superseded_folders = self._own_folders - set(keep)
        self._own_folders -= superseded_folders
        active_write_dirs = {folder.split("/")[0] for folder in self._own_folders}
        for folder in superseded_folders:
            write_dir = folder.split("/")[0]
            self._remove(
                f"{self.path}/{folder if write_dir in active_write_dirs else write_dir}"
            )

    def _remove(self, owned_path: str) -> None:
        self._files.hadoop.delete(self._files.hadoop_path(owned_path), True)


def _is_new_batch(batch_id: int | None, base_version: Version) -> bool:
    return batch_id is None or batch_id > base_version.batch_id
