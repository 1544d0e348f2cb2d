from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from pinglake.distributed.limits import TASK_ROWS_SETTING
from pinglake.distributed.sequences import split_into_blocks, with_previous_non_null
from pinglake.session import scoped_settings
from tests.rows import collect_column, collect_sorted_rows, table


@pytest.mark.usefixtures("either_plan")
def test_forward_fills_previous_value_across_nulls_and_gaps():
    rng, rows, expected = Random(9), [], []
    for key, size in {"crowded": 400, "small": 3}.items():
        last_non_null = None
        for position in sorted([*rng.sample(range(-600, 600), size), 2**60 + 1]):
            value = rng.randrange(100) if rng.random() < 0.05 else None
            rows += [(key, position, value), (key, position, None)]
            expected.append((key, position, last_non_null))
            last_non_null = last_non_null if value is None else value
    rng.shuffle(rows)

    result = with_previous_non_null(
        table("key string, position bigint, value int", rows),
        keys=["key"],
        position=col("position"),
        merge=[F.max(name).alias(name) for name in ("position", "value")],
        values={"before": col("value")},
    )
    assert collect_sorted_rows(result, "key", "position", "before") == expected


@pytest.mark.parametrize(
    "micros",
    [
        "id * 1000000",
        "if(id < 90000, id, id * 1000000)",
        "if(id = 0, -4000000000000000000, id)",
    ],
    ids=["one a second", "dense burst", "one remote row"],
)
def test_blocks_are_sized_by_row_count_regardless_of_event_rate(spark, micros):
    df = spark.range(100_000).select(
        lit("a").alias("key"), expr(micros).alias("_position")
    )
    with scoped_settings(spark, {TASK_ROWS_SETTING: "5000"}):
        block_sizes = collect_column(
            split_into_blocks(df, ["key"]).rows.groupBy("_block").count(), "count"
        )
    assert max(block_sizes) <= 5000 and len(block_sizes) < 100
