"""Run a NumPy solver per key in a single task, avoiding a shuffle on every iteration."""

import sys
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def apply_per_key(
    df: DataFrame,
    key: str,
    solver: Callable[..., Iterable[tuple]],
    result_schema: StructType,
    **settings: float,
) -> DataFrame:
    """Apply ``solver`` to each group, returning the key followed by the ``result_schema`` columns.

    ``solver`` receives the non-key columns (as arrays) and ``settings`` as keyword arguments. Each
    group is loaded into memory, so use this only as the ``small`` path of `transform_by_key_size`.
    """
    schema = StructType([df.schema[key], *result_schema])
    arrow_schema = to_arrow_schema(schema)

    def solve_group(group: pa.Table) -> pa.Table:
        arrays = {
            name: group[name].to_numpy() for name in group.column_names if name != key
        }
        result_rows = (
            (group[key][0].as_py(), *row) for row in solver(**arrays, **settings)
        )
        records = [
            dict(zip(arrow_schema.names, row, strict=True)) for row in result_rows
        ]
        return pa.Table.from_pylist(records, arrow_schema)

    # Pickle the solver's module by value so that executors don't need this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[solver.__module__])
    return df.groupBy(key).applyInArrow(solve_group, schema)
