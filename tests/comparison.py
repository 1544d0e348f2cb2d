"""Helpers for comparing a job's result with its reference SQL query."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pinglake.sources.tables import TABLES, table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = table_path(data_dir, name)
        file_glob = f"{path}/*.parquet" if Path(path).is_dir() else path
        connection.read_parquet(file_glob).create_view(name)
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` matches ``sql`` in schema and unordered rows, with tolerance 1e-9."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert_same_tables(result.toArrow(), expected)


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables are equal, using the same rules as `assert_matches_sql`."""
    actual = _canonicalize_table(actual)
    expected = _canonicalize_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    pd.testing.assert_frame_equal(
        _to_pandas(actual), _to_pandas(expected), rtol=1e-9, atol=1e-9
    )


def _canonicalize_table(table: pa.Table) -> pa.Table:
    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type

    table = table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )
    # Round float columns and sort by them last so that floating-point error cannot reorder rows.
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    key_table = table.drop_columns(float_cols)
    for name in float_cols:
        key_table = key_table.append_column(name, pc.round(table[name], 6))
    sort_keys = [(name, "ascending") for name in key_table.column_names]
    return table.take(pc.sort_indices(key_table, sort_keys=sort_keys))


def _to_pandas(table: pa.Table) -> pd.DataFrame:
    """Convert to pandas, preserving integer precision and distinguishing null from NaN."""
    for field in table.schema:
        if pa.types.is_floating(field.type):
            table = table.append_column(
                f"{field.name} is null", pc.is_null(table[field.name])
            )
    return table.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)
