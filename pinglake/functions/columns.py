"""General helpers for building column expressions."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct, translate

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def is_finite(value: ColumnOrName) -> Column:
    """Return whether ``value`` is neither NaN nor infinite, or null if it is null.

    Spark orders NaN above infinity, so two comparisons suffice and can be pushed down to Parquet.
    """
    value = as_column(value)
    return (value > float("-inf")) & (value < float("inf"))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def prevent_filter_pushdown(df: DataFrame, *names: str) -> DataFrame:
    """Block predicate pushdown on the named columns so that their expressions are not recomputed.

    The optimizer inlines a column's expression into every filter it pushes down, which would parse
    each message multiple times. It cannot push these through a generator, even a single-row one.
    """
    other_cols = (name for name in df.columns if name not in names)
    return df.select(*other_cols, inline(array(struct(*names))))
