"""Small synthetic corpora and DataFrame helpers for the tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

# Column names that the operators use internally, included to expose name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "new",
    "n",
    "size",
    "rank",
    "group",
    "leads",
    "fingerprint",
    "score",
    "toxic",
    "word",
    "item_id",
    "ids",
    "host",
    "path",
    "rule",
    "vote",
    "segment",
    "n_tokens",
    "_shard",
    "a.b",
)
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic sentences of synthetic words, some of which occur frequently."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null or duplicate IDs, exact duplicates, and null, empty, unusual or long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "word"),
        (5, generate_text(5, 30)),
        (5, generate_text(5, 30)),
        (6, generate_text(6, 30)),
        (6, generate_text(7, 30)),
        (None, generate_text(8, 30)),
        (None, generate_text(9, 30)),
        (-7, "Ünï İ 文字 😀\x00 <|endoftext|> it's"),
        (8, generate_text(10, 60_000)),
        (9, "a" * 100_000),
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with the given columns, adding unused `CONFLICTING_COLUMN_NAMES` as maps."""
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    base_df = spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    )
    map_col = create_map(lit("extra"), lit(1))
    return base_df.select(
        "*",
        *(
            map_col.alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in column_types
        ),
    )


def documents_table(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns using `table`."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the selected columns of a Parquet table in ``data_dir`` as row tuples."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
