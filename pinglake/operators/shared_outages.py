"""Group endpoints that repeatedly fail together, which suggests a shared host or database.

Two endpoints are *linked* when they share at least two outages. One outage can affect most of the
fleet, so its members are never joined pairwise. Instead, endpoints get sequential node IDs, each
outage stores its members as 64-bit masks, and an endpoint's links are the bits set in at least two
of its outages' masks. For *wide* outages this is computed only once per *cohort*: the endpoints
affected by exactly the same wide outages. Their masks are aggregated within a task, which emits
only a link count and enough edges to preserve connectivity.

In a large fleet, most outages also coincide with those of unrelated endpoints. These chance overlaps
create no links, and are filtered out first whenever that is cheaper than processing them.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    map_from_entries,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import LongType

from pinglake.distributed.components import connected_components
from pinglake.distributed.in_task import apply_per_key
from pinglake.distributed.joins import LookupTable
from pinglake.distributed.limits import task_rows
from pinglake.distributed.ranking import with_global_row_number
from pinglake.functions.bits import (
    MASK_BITS,
    set_bit_offsets,
    single_bit_mask,
    clear_bits,
)
from pinglake.operators.minutes import drop_null_urls
from pinglake.operators.outages import outage_times
from pinglake.schemas import build_schema
from pinglake.session import get_shuffle_partitions
from pinglake.workspace import materialize, stage

# Endpoints per segment. At this size, a task's bitset for each wide outage takes two kilobytes.
_SEGMENT_NODES = 256 * MASK_BITS
_LINK_RESULTS_SCHEMA = build_schema(node=LongType(), found=LongType(), other=LongType())


def shared_outage_groups(
    metrics: DataFrame, min_minutes: int = 3, wide_above: int = 256
) -> DataFrame:
    """Return each url's number of direct ``links`` and its group (connected component).

    Outages must last at least ``min_minutes``, and are shared if their start and end times match. A
    group is identified by its minimum url. An outage with more than ``wide_above`` members is
    treated as wide, which affects performance but not the result.
    """
    long_outages = outage_times(metrics).filter(col("minutes") >= min_minutes)
    outage_key = struct("started_at", "minutes").alias("outage")
    outages = materialize(long_outages.select("url", outage_key))
    if _has_many_coincidences(outages):
        outages = stage(_filter_linkable_outages(outages))
    endpoints = with_global_row_number(
        _collect_outage_histories(outages), [col("url")], name="node"
    )
    node_outages = endpoints.select("node", explode("outages").alias("outage"))
    link_counts, edges = _compute_links(node_outages, wide_above)

    members = materialize(
        endpoints.join(link_counts, "node")
        .join(connected_components(edges), "node", "left")
        .select("url", "links", coalesce("root", "node").alias("root"))
    )
    groups = members.groupBy("root").agg(
        F.min("url").alias("group_url"), count("*").alias("group_size")
    )
    group_assignments = LookupTable(groups, ["root"]).attach_to(members)
    return (
        drop_null_urls(metrics)
        .select("url")
        .distinct()
        .join(group_assignments, "url", "left")
        .select(
            "url",
            coalesce("group_url", "url").alias("group_url"),
            coalesce("group_size", lit(1)).alias("group_size"),
            coalesce("links", lit(0)).alias("links"),
        )
    )


def _collect_outage_histories(outages: DataFrame) -> DataFrame:
    """Collect the ``outages`` of each url with at least two. The time range bounds the array size."""
    histories = outages.groupBy("url").agg(collect_list("outage").alias("outages"))
    return histories.filter(size("outages") >= 2)


def _has_many_coincidences(outages: DataFrame) -> bool:
    """Return whether endpoints per outage typically outnumber outages per endpoint."""
    endpoint_pair_count, outage_pair_count = (
        outages.groupBy(key).count().agg(F.sum(F.pow("count", 2))).first()[0] or 0
        for key in ("outage", "url")
    )
    return endpoint_pair_count > outage_pair_count


def _filter_linkable_outages(outages: DataFrame) -> DataFrame:
    """Filter each url's outages to those that can contribute to a link.

    Linked urls share at least one pair of outages. Pair generation is skipped for a url whose pair
    count exceeds the per-task row limit. Instead, its outages are kept for every url they affected.
    """
    spark = outages.sparkSession
    outage_count = size("outages").cast("long")
    shared_outages = (
        outages.groupBy("outage").count().filter(col("count") > 1).drop("count")
    )
    outages = LookupTable(materialize(shared_outages), ["outage"]).attach_to(outages)
    # A few histories explode into many pairs, so AQE must not coalesce their partitions.
    histories = materialize(
        _collect_outage_histories(
            outages.repartition(get_shuffle_partitions(spark), "url")
        )
    )
    fits_in_task = outage_count * (outage_count - 1) / 2 <= task_rows(spark)
    pair_keys = ["earlier", "later"]
    outage_pairs = (
        histories.filter(fits_in_task)
        .withColumn("earlier", explode("outages"))
        .select("url", "earlier", explode("outages").alias("later"))
        .filter(col("earlier") < col("later"))
    )
    shared_pairs = materialize(
        outage_pairs.groupBy(*pair_keys).count().filter(col("count") > 1)
    )
    matched_pairs = LookupTable(shared_pairs, pair_keys).attach_to(outage_pairs)
    matched_outages = matched_pairs.select(
        "url", explode(array(*pair_keys)).alias("outage")
    )

    unpaired_outages = (
        histories.filter(~fits_in_task)
        .select(explode("outages").alias("outage"))
        .distinct()
    )
    return matched_outages.unionByName(
        LookupTable(unpaired_outages, ["outage"]).attach_to(outages)
    ).distinct()


def _compute_links(
    node_outages: DataFrame, wide_above: int
) -> tuple[DataFrame, DataFrame]:
    """Return each node's ``links`` count and enough edges to connect all linked nodes."""
    flagged_outages = node_outages.groupBy("outage").agg(
        (count("*") > wide_above).alias("wide")
    )
    wide_lookup = LookupTable(flagged_outages.filter("wide"), ["outage"])
    if wide_lookup.is_empty:
        link_results = _build_link_results(
            _build_overlap_masks(node_outages), col("twice")
        )
    else:
        link_results = _link_results_with_wide_outages(
            stage(wide_lookup.attach_to(node_outages, "left"))
        )
    # Subtract the self-link, since every node shares at least two outages with itself.
    link_counts = link_results.groupBy("node").agg((F.sum("found") - 1).alias("links"))
    return link_counts, link_results.select("node", "other")


def _link_results_with_wide_outages(node_outages: DataFrame) -> DataFrame:
    """Build link results (see `_build_link_results`) when some outages are ``wide``."""
    masks = stage(_build_membership_masks(node_outages.filter("wide")))
    sorted_outages = sort_array(collect_list("outage")).alias("hit_by")
    wide_histories = stage(
        node_outages.filter("wide").groupBy("node").agg(sorted_outages)
    )
    cohorts = stage(wide_histories.groupBy("hit_by").agg(F.min("node").alias("cohort")))
    cohort_links = stage(_aggregate_cohort_links(cohorts, masks))
    cohort_link_counts = cohort_links.groupBy(col("node").alias("cohort")).agg(
        F.sum("found").alias("found")
    )
    node_link_counts = LookupTable(
        stage(cohorts.join(cohort_link_counts, "cohort")), ["hit_by"]
    ).attach_to(wide_histories)

    # Add the links from narrow outages. Wide outages are re-aggregated, but only for these few masks.
    def merge_outage_mask(acc: Column, outage: Column) -> Column:
        mask = coalesce(try_element_at("masks", outage), lit(0))
        return array(acc[0].bitwiseOR(mask), acc[0].bitwiseAND(mask).bitwiseOR(acc[1]))

    masks_by_outage = map_from_entries(collect_list(struct("outage", "mask"))).alias(
        "masks"
    )
    overlaps = (
        LookupTable(stage(masks.groupBy("base").agg(masks_by_outage)), ["base"])
        .attach_to(
            _build_overlap_masks(node_outages.filter("wide IS NULL")).join(
                wide_histories, "node", "left"
            ),
            "left",
        )
        .withColumn("none", lit([0, 0]).cast("array<long>"))
        .withColumn(
            "wide", coalesce(aggregate("hit_by", "none", merge_outage_mask), "none")
        )
    )
    wide_once = col("wide")[0]
    wide_twice = col("wide")[1]
    link_mask = col("twice").bitwiseOR(col("once").bitwiseAND(wide_once))
    return (
        _build_link_results(overlaps, clear_bits(link_mask, wide_twice))
        .union(cohort_links.withColumn("found", lit(0)))
        .union(node_link_counts.select("node", "found", "node"))
    )


def _aggregate_cohort_links(cohorts: DataFrame, masks: DataFrame) -> DataFrame:
    """Run `_aggregate_segment_links` for each endpoint segment and hash bucket of cohorts."""
    cohort_outages = cohorts.select("cohort", explode("hit_by").alias("outage"))
    num_buckets = math.ceil(
        cohort_outages.count() / task_rows(cohort_outages.sparkSession)
    )
    masks = masks.withColumn("segment", floor(col("base") / _SEGMENT_NODES))
    bucketed_cohorts = (
        LookupTable(stage(masks.select("outage", "segment").distinct()), ["outage"])
        .attach_to(cohort_outages)
        .withColumn("share", pmod(xxhash64("cohort"), lit(num_buckets)))
    )
    replicated_masks = masks.withColumn(
        "share", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    task_inputs = bucketed_cohorts.unionByName(
        replicated_masks, allowMissingColumns=True
    ).fillna(0)
    task_key = (col("segment") * num_buckets + col("share")).alias("task")
    columns = task_key, "cohort", to_json("outage").alias("outage"), "base", "mask"
    return apply_per_key(
        task_inputs.select(*columns),
        "task",
        _aggregate_segment_links,
        _LINK_RESULTS_SCHEMA,
    ).drop("task")


def _aggregate_segment_links(
    cohort: np.ndarray, outage: np.ndarray, base: np.ndarray, mask: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield a segment's link results. Each input row has an outage and an affected cohort or a mask."""
    min_base = int(base[mask != 0].min())
    outage_masks = defaultdict(int)
    outages_by_cohort = defaultdict(list)
    rows = zip(cohort.tolist(), outage, base.tolist(), mask.tolist(), strict=True)
    for node, outage_key, mask_base, bits in rows:
        if bits:
            outage_masks[outage_key] |= (bits % 2**MASK_BITS) << (mask_base - min_base)
        else:
            outages_by_cohort[node].append(outage_key)

    parents, component_masks = {}, {}

    def find_root(bit: int) -> int:
        while (parent := parents.get(bit, bit)) != bit:
            parents[bit] = bit = parents.get(parent, parent)
        return bit

    for node, outage_keys in outages_by_cohort.items():
        seen_once = seen_twice = 0
        for outage_key in outage_keys:
            seen_once, seen_twice = seen_once | outage_masks[outage_key], seen_twice | (
                seen_once & outage_masks[outage_key]
            )
        # Union-find: emit only one edge to each component already connected by earlier cohorts.
        merged_root, merged_mask = None, 0
        while remaining := seen_twice & ~merged_mask:
            root = find_root(remaining.bit_length() - 1)
            component_mask = component_masks.pop(root, 1 << root)
            yield node, (remaining & component_mask).bit_count(), min_base + root
            parents[root] = merged_root = root if merged_root is None else merged_root
            component_masks[merged_root] = merged_mask = merged_mask | component_mask


def _build_membership_masks(node_outages: DataFrame) -> DataFrame:
    """Encode each outage's members as one ``mask`` per block of 64 nodes starting at ``base``."""
    offset = col("node") % MASK_BITS
    members = node_outages.groupBy("outage", (col("node") - offset).alias("base"))
    return members.agg(bit_or(single_bit_mask(offset)).alias("mask"))


def _build_overlap_masks(node_outages: DataFrame) -> DataFrame:
    """Build masks of the nodes sharing at least one (``once``) or two (``twice``) of a node's outages."""
    outage_window = Window.partitionBy("node", "base").orderBy("outage")
    seen_mask = bit_or("mask").over(
        outage_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # The join has a high fan-out, so AQE must not coalesce its input partitions.
    num_partitions = get_shuffle_partitions(node_outages.sparkSession)
    return (
        LookupTable(_build_membership_masks(node_outages), ["outage"])
        .attach_to(node_outages.repartition(num_partitions, "node"))
        .withColumn("again", col("mask").bitwiseAND(coalesce(seen_mask, lit(0))))
        .groupBy("node", "base")
        .agg(bit_or("mask").alias("once"), bit_or("again").alias("twice"))
    )


def _build_link_results(overlaps: DataFrame, link_mask: Column) -> DataFrame:
    """Return rows of a ``node``, a partial link count (``found``) and an ``other`` node in its group.

    Each distinct link mask becomes a star graph, and each node with that mask gets one edge to its hub.
    """
    masks = materialize(
        overlaps.filter(link_mask != 0).select(
            "node", "base", link_mask.alias("linked")
        )
    )
    hub = array_min(_linked_nodes()).alias("other")
    stars = masks.select("base", "linked").distinct().select("*", hub)
    star_edges = stars.select(explode(_linked_nodes()), lit(0), "other")
    return masks.select("node", bit_count("linked").alias("found"), hub).union(
        star_edges
    )


def _linked_nodes() -> Column:
    return transform(set_bit_offsets("linked"), lambda offset: col("base") + offset)
