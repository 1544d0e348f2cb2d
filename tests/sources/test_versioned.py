import pytest
from pyspark.sql.functions import col, raise_error, upper, when
from pyspark.sql.types import IntegerType, StringType

from pinglake.schemas import build_schema
from pinglake.sources.versioned import VersionedTable, list_stale_folders
from tests.rows import collect_sorted_rows, table

SCHEMA = build_schema(name=StringType(), part=IntegerType())
ROWS = [("a", 1), ("b", 2), ("c", None)]


@pytest.fixture
def reopen(spark, tmp_path):
    """Seed a table and return a factory that opens a new instance of it to simulate a later run."""
    VersionedTable(spark, str(tmp_path), SCHEMA, "part").overwrite(table(SCHEMA, ROWS))
    return lambda: VersionedTable(spark, str(tmp_path), SCHEMA, "part")


def test_rewrite_preserves_files_of_unaffected_partitions(reopen):
    versioned_table = reopen()
    files_before = set(versioned_table.read().inputFiles())
    affected_df = table(SCHEMA, [ROWS[0], ROWS[2]])
    versioned_table.rewrite(
        affected_df, lambda df: df.withColumn("name", upper("name"))
    )

    assert collect_sorted_rows(versioned_table.read()) == [
        ("A", 1),
        ("C", None),
        ("b", 2),
    ]
    (unchanged_file,) = files_before & set(versioned_table.read().inputFiles())
    assert "part=2" in unchanged_file


def test_failed_write_leaves_table_unchanged(reopen):
    versioned_table = reopen()
    failing_expr = when(col("part") == 2, raise_error("disk full")).otherwise("changed")
    with pytest.raises(Exception, match="disk full"):
        versioned_table.overwrite(
            versioned_table.read().withColumn("name", failing_expr)
        )
    assert collect_sorted_rows(reopen().read()) == ROWS


def test_append_with_batch_id_is_idempotent_across_runs(reopen):
    for _ in range(2):
        reopen().append(table(SCHEMA, [("d", 1)]), batch_id=0)
    assert collect_sorted_rows(reopen().read()) == [*ROWS, ("d", 1)]


def test_commit_fails_after_concurrent_write(reopen):
    def append_concurrently(df):
        reopen().append(table(SCHEMA, [("d", 1)]))
        return df

    with pytest.raises(FileExistsError):
        reopen().rewrite(table(SCHEMA, ROWS), append_concurrently)
    assert collect_sorted_rows(reopen().read()) == [*ROWS, ("d", 1)]


def test_purge_removes_only_directories_written_by_current_run(reopen, tmp_path):
    (previous_run_dir,) = tmp_path.glob("write_id=*")
    versioned_table = reopen()
    for name in "xyz":
        versioned_table.overwrite(table(SCHEMA, [(name, 1)]))
    versioned_table.purge()

    assert collect_sorted_rows(versioned_table.read()) == [("z", 1)]
    assert len(list(tmp_path.glob("write_id=*"))) == 2
    assert list_stale_folders(versioned_table.spark, versioned_table.path) == [
        str(previous_run_dir)
    ]
    assert len(list(previous_run_dir.glob("part=*"))) == len(ROWS)
