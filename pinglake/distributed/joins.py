"""Joins between a large, skewed fact table and a much smaller lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from pinglake.distributed.limits import get_broadcast_threshold, task_rows
from pinglake.session import get_shuffle_partitions
from pinglake.workspace import materialize

# Salt at most this many keys. Any other key accounts for less than 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000
_WORD_BYTES = 8


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe ``inner``, ``left`` or ``full`` join without duplicating key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in right_keys.items()]
    joined = left.join(right.withColumnsRenamed(right_keys), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


class LookupTable:
    """The smaller side of a join, with a size estimate used to choose a safe join strategy.

    The table is scanned once to estimate its size and once per join, so materialize it first. A
    stream's keys cannot be counted in advance, so stream-static joins need a ``traffic`` column
    that is proportional to the expected row count for each key.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], traffic: str | None = None
    ) -> None:
        self._rows = df
        self._keys = list(keys)
        self._traffic = traffic
        self._bytes = _measure_bytes(df)

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self._bytes == 0

    def attach_to(
        self, facts: DataFrame, how: str = "inner", balanced: bool = False
    ) -> DataFrame:
        """Add the lookup columns to ``facts`` with a null-safe inner or left join.

        A table within the broadcast threshold is broadcast to avoid shuffling the facts. Otherwise,
        hot keys are salted and their lookup rows are replicated to every shard. Set ``balanced``
        to skip salting when the facts are known not to be skewed.
        """
        if self._bytes <= get_broadcast_threshold(facts.sparkSession):
            return join_null_safe(facts, broadcast(self._rows), self._keys, how)
        if balanced:
            return join_null_safe(facts, self._rows.hint("merge"), self._keys, how)

        # Hashing the partition id spreads identical rows, and the salt is stable across retries.
        atomic_cols = (
            field.name
            for field in facts.schema
            if isinstance(field.dataType, AtomicType)
        )
        salt = xxhash64(spark_partition_id(), *atomic_cols)
        hot_keys = self.busy_keys() if facts.isStreaming else self._hot_keys(facts)
        salted_facts = self._with_shard_count(
            facts.withColumn("_shard", salt), hot_keys
        ).withColumn("_shard", pmod("_shard", "_shards"))
        replicated_lookup = self._with_shard_count(self._rows, hot_keys).withColumn(
            "_shard", explode(sequence(lit(0), col("_shards") - 1))
        )
        return join_null_safe(
            salted_facts.drop("_shards"),
            replicated_lookup.drop("_shards").hint("merge"),
            [*self._keys, "_shard"],
            how,
        ).drop("_shard")

    def busy_keys(self) -> DataFrame:
        """Return shard counts for keys whose traffic exceeds a quarter of the per-task average."""
        target_shards = 4 * get_shuffle_partitions(self._rows.sparkSession)
        (total_traffic,) = self._rows.agg(F.sum(self._traffic)).first()
        traffic_share = try_divide(F.sum(self._traffic), lit(total_traffic or 0))
        by_key = self._rows.groupBy(xxhash64(*self._keys).alias("_key_hash"))
        shard_counts = by_key.agg(ceil(traffic_share * target_shards).alias("_shards"))
        return materialize(shard_counts.filter(col("_shards") > 1))

    def _with_shard_count(self, df: DataFrame, hot_keys: DataFrame) -> DataFrame:
        return (
            df.join(
                broadcast(hot_keys), xxhash64(*self._keys) == col("_key_hash"), "left"
            )
            .withColumn("_shards", coalesce("_shards", lit(1)))
            .drop("_key_hash")
        )

    def _hot_keys(self, facts: DataFrame) -> DataFrame:
        """Return just the key hash and shard count for the keys with the most join output rows."""
        key_hash = xxhash64(*self._keys).alias("_key_hash")
        fact_counts, lookup_counts = (
            df.groupBy(key_hash).agg(count("*").alias(name))
            for name, df in (("_facts", facts), ("_partners", self._rows))
        )
        num_tasks = (
            col("_facts")
            / task_rows(facts.sparkSession)
            * coalesce("_partners", lit(1))
        )
        return (
            fact_counts.join(lookup_counts, "_key_hash", "left")
            .select("_key_hash", least(ceil(num_tasks), "_facts").alias("_shards"))
            .filter(col("_shards") > 1)
            .orderBy(desc("_shards"), "_key_hash")
            .limit(_MAX_HOT_KEYS)
        )


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into matched and unmatched rows. ``keys`` must be distinct and materialized."""
    flagged = LookupTable(
        keys.withColumn("_listed", lit(True)), keys.columns
    ).attach_to(df, "left")
    is_matched = col("_listed").isNotNull()
    return flagged.filter(is_matched).drop("_listed"), flagged.filter(~is_matched).drop(
        "_listed"
    )


def _measure_bytes(df: DataFrame) -> int:
    fixed_bytes = lit(_WORD_BYTES * (len(df.columns) + 1))
    variable_bytes = [
        _content_bytes(field) for field in df.schema if _has_variable_length(field)
    ]
    return df.agg(F.sum(sum(variable_bytes, fixed_bytes))).first()[0] or 0


def _has_variable_length(field: StructField) -> bool:
    data_type = field.dataType
    return isinstance(data_type, StringType | BinaryType) or not isinstance(
        data_type, AtomicType
    )


def _content_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, AtomicType):
        size = octet_length(field.name)
    else:
        # Each element takes one word in memory and at least two characters in JSON.
        size = octet_length(to_json(field.name)) * (_WORD_BYTES // 2)
    return coalesce(size.cast("long"), lit(0))
