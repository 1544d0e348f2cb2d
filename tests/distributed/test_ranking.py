from collections import Counter

import pytest
from pyspark.sql.functions import asc, desc, spark_partition_id

from pinglake.distributed.ranking import with_global_row_number, top_n_rows
from tests.rows import sort_rows, collect_rows, collect_sorted_rows, table


@pytest.mark.parametrize("n", [3, 1200])
def test_returns_top_n_rows_per_key(n):
    rows_per_key = {"hot": 3000, "small": 2, None: 5}
    rows = [
        (key, value)
        for key, row_count in rows_per_key.items()
        for value in range(row_count)
    ]
    shuffled_df = table("key string, value int", rows).repartition(2)
    expected = sort_rows((key, value, value + 1) for key, value in rows if value < n)
    assert (
        collect_sorted_rows(top_n_rows(shuffled_df, [asc("value")], n, ["key"]))
        == expected
    )


@pytest.mark.usefixtures("many_tasks")
def test_global_row_number_is_consecutive_and_distributes_ties_across_partitions():
    values = [*range(1000), *[500] * 1000]
    result = with_global_row_number(
        table("value int", zip(values)).repartition(16), [desc("value")]
    )
    rows = collect_rows(result, "position", "value", spark_partition_id())
    assert [row[:2] for row in rows] == list(enumerate(sorted(values, reverse=True), 1))
    assert (
        max(Counter(partition_id for *_, partition_id in rows).values())
        < len(values) / 4
    )
