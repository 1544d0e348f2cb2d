"""Write metrics lake files directly to simulate a running writer's complete or partial output."""

import os
from pathlib import Path

import pyarrow.parquet as pq

from pinglake.schemas import METRICS_SCHEMA
from tests.rows import arrow_table, minute


def write_file(
    lake_dir: Path, name: str, age_minutes: int, *windows: tuple, kept: float = 1
) -> None:
    """Write a Parquet file with a backdated mtime, truncated to fraction ``kept`` of its size."""
    path = lake_dir / name
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(METRICS_SCHEMA, windows), path)
    os.truncate(path, int(path.stat().st_size * kept))
    mtime = minute(-age_minutes).timestamp()
    os.utime(path, (mtime, mtime))
