import pytest
from pyspark.sql.functions import spark_partition_id

from pinglake.distributed.joins import LookupTable, join_null_safe, split_by_keys
from pinglake.distributed.limits import BROADCAST_BYTES_SETTING
from pinglake.session import scoped_settings
from pinglake.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    await_writers,
    start_parquet_sink,
)
from tests.rows import (
    collect_column,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    table,
)

LABELS = [("hot", "first"), ("hot", "second"), (None, "of null"), ("unused", "never")]
FACTS = [*(("hot", number) for number in range(400)), (None, 1), ("unknown", 2)]


def labels():
    return table("key string, label string", LABELS)


def facts():
    return table("key string, number int", FACTS)


@pytest.mark.usefixtures("either_plan")
def test_lookup_join_matches_nested_loop_join():
    expected_inner = [
        (*fact, label) for fact in FACTS for key, label in LABELS if key == fact[0]
    ]
    lookup = LookupTable(labels(), ["key"])
    assert collect_sorted_rows(lookup.attach_to(facts())) == sort_rows(expected_inner)
    expected_left = sort_rows([*expected_inner, ("unknown", 2, None)])
    assert collect_sorted_rows(lookup.attach_to(facts(), "left")) == expected_left


@pytest.mark.usefixtures("either_plan")
def test_split_by_keys_separates_matched_and_unmatched_rows():
    matched_df, unmatched_df = split_by_keys(facts(), labels().select("key").distinct())
    assert collect_sorted_rows(matched_df) == sort_rows(FACTS[:-1])
    assert collect_sorted_rows(unmatched_df) == FACTS[-1:]


def test_broadcasts_lookup_only_within_size_threshold(spark):
    oversized_df = table("key string, label string", [("hot", "x" * 1000)])
    with scoped_settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        assert "SortMergeJoin" not in get_physical_plan(
            LookupTable(labels(), ["key"]).attach_to(facts())
        )
        assert "SortMergeJoin" in get_physical_plan(
            LookupTable(oversized_df, ["key"]).attach_to(facts())
        )


@pytest.mark.usefixtures("cluster_plans", "many_tasks")
def test_distributes_hot_key_across_partitions():
    joined_df = LookupTable(labels(), ["key"]).attach_to(facts())
    partition_sizes = collect_column(
        joined_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_full_outer_join_coalesces_join_keys():
    joined_df = join_null_safe(
        facts().filter("key IS DISTINCT FROM 'hot'"), labels(), ["key"], "full"
    )
    assert collect_sorted_rows(joined_df) == [
        ("hot", None, "first"),
        ("hot", None, "second"),
        ("unknown", 2, None),
        ("unused", None, "never"),
        (None, 1, "of null"),
    ]


@pytest.mark.usefixtures("cluster_plans")
def test_stream_static_join_replicates_only_hot_keys(spark, tmp_path):
    low_traffic_rows = [(str(number), 1) for number in range(100)]
    traffic_df = table("key string, traffic bigint", [("hot", 100), *low_traffic_rows])
    lookup = LookupTable(traffic_df, ["key"], traffic="traffic")
    assert collect_column(lookup.busy_keys(), "_shards") == [4]

    facts().write.parquet(f"{tmp_path}/facts")
    joined_df = lookup.attach_to(
        spark.readStream.schema(facts().schema).parquet(f"{tmp_path}/facts")
    )
    await_writers(
        start_parquet_sink(
            joined_df, f"{tmp_path}/out", f"{tmp_path}/state", AVAILABLE_NOW_TRIGGER
        )
    )
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out"), "key", "number")
        == FACTS[:400]
    )
