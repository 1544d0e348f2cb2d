"""Near-duplicate detection using 64-bit SimHash and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` byte positions. Each distinct
fingerprint is therefore indexed by its (position, byte) pairs. Fingerprints that share a posting
list form candidate pairs, which are filtered to those with at least ``8 - d`` matching bytes and
then verified by Hamming distance.

No task ever runs an all-pairs comparison on an oversized posting list:

- A pair's first matching byte is among the first ``d + 1``, so only those positions are indexed.
- A list with more than ``max_list_size`` entries is recursively split by intersecting it with the
  lists for each position where a pair's next matching byte could be.
- A list that is still oversized once all ``8 - d`` bytes are fixed is compared in tiles.

Identical fingerprints are deduplicated, and tasks emit only spanning edges for their matches.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    transform,
    xxhash64,
)

from pinglake.distributed.components import connected_components
from pinglake.distributed.joins import LookupTable
from pinglake.llm.ragged import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
)
from pinglake.llm.texts import apply_text_udf, to_utf8_bytes
from pinglake.workspace import stage

_SEED = 42
_FINGERPRINT_BYTES = 8
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
# A posting list is keyed by a mask of byte positions and the byte values at those positions.
_POSTING_LIST_KEYS = ["positions", "bytes"]
# Maximum number of edges a task buffers before merging them into its connected components.
_MAX_PENDING_EDGES = 1_000_000


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    Text is split on ASCII whitespace, and A-Z are lowercased. A bit is set if it is set in the
    XXH64 hashes of more than half of the shingles, counting duplicates. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0.
    """
    return apply_text_udf(
        lambda texts: pa.array(_compute_fingerprints(texts, shingle_words)),
        "long",
        text,
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_list_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``group`` and ``component_id`` for every row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``group`` is
    the minimum fingerprint in the connected component, and ``component_id`` is its minimum id, or
    null if all its ids are null. Blank texts are matched like any others. Rows with a null or
    duplicate id are each grouped by their own text, and other columns are ignored.
    ``max_list_size`` affects only the execution plan.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError("Fingerprints must be left at least one common byte")
    doc_fingerprints_df = stage(
        documents.select(
            "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    fingerprints_df = stage(
        doc_fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("least"), count("*").alias("n")
        )
    )
    components_df = connected_components(
        build_fingerprint_edges(fingerprints_df, max_distance, max_list_size)
    )
    members_df = stage(
        fingerprints_df.join(
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        )
        .withColumn("group", coalesce("root", "fingerprint"))
        .drop("root")
    )
    groups_df = stage(
        members_df.groupBy("group")
        .agg(F.min("least").alias("component_id"), F.sum("n").alias("n"))
        .filter(col("n") > 1)
        .drop("n")
    )
    labels_df = stage(
        LookupTable(groups_df, ["group"]).attach_to(
            members_df.select("fingerprint", "group")
        )
    )
    labelled_df = LookupTable(labels_df, ["fingerprint"]).attach_to(
        doc_fingerprints_df, "left"
    )
    return labelled_df.select(
        "doc_id",
        "fingerprint",
        coalesce("group", "fingerprint").alias("group"),
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the minimum id in each `near_duplicate_groups` group, with all its columns.

    If that id is duplicated within the group, or all its ids are null, only one such row is kept.
    """
    groups_df = near_duplicate_groups(documents, shingle_words, max_distance)
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    flagged_ids_df = stage(
        groups_df.groupBy("doc_id")
        .agg(bool_or(is_canonical).alias("leads"), count("*").alias("n"))
        .filter(~col("leads") | (col("n") > 1))
        .drop("n")
    )
    rows_df = documents.select("doc_id", struct("*").alias("row"))
    joined_df = LookupTable(flagged_ids_df, ["doc_id"]).attach_to(rows_df, "left")
    unflagged_df = joined_df.filter(col("leads").isNull()).select("row.*")
    if flagged_ids_df.filter("leads").isEmpty():
        return unflagged_df

    # These ids are shared by multiple rows, so the fingerprint must be part of the join key.
    candidates_df = joined_df.filter("leads").select(
        "doc_id", fingerprint("row.text", shingle_words).alias("fingerprint"), "row"
    )
    canonical_lookup = LookupTable(
        stage(groups_df.filter(is_canonical).distinct()), ["doc_id", "fingerprint"]
    )
    candidates_by_group = canonical_lookup.attach_to(stage(candidates_df)).groupBy(
        "group"
    )
    deduplicated_df = candidates_by_group.agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return unflagged_df.union(deduplicated_df.select("row.*"))


def build_fingerprint_edges(
    fingerprints_df: DataFrame, max_distance: int, max_list_size: int
) -> DataFrame:
    """Build ``(node, other)`` edges between the distinct values of the ``fingerprint`` column.

    The edges yield the same connected components as the full set of pairs within ``max_distance``.
    """
    min_matching_bytes = _FINGERPRINT_BYTES - max_distance
    # Lists keyed on fewer bytes would be oversized even for uniformly distributed fingerprints.
    n_key_bytes = math.ceil(
        math.log(max(fingerprints_df.count() / max_list_size, 2), 256)
    )
    n_key_bytes = min(n_key_bytes, min_matching_bytes)
    postings_df = fingerprints_df.select(
        "fingerprint", lit(0).alias("positions"), lit(-1).alias("last")
    )
    for n_fixed in range(n_key_bytes):
        postings_df = _expand_by_next_byte(postings_df, n_fixed + max_distance)

    final_dfs = []
    while True:
        sizes_df = postings_df.groupBy(*_POSTING_LIST_KEYS).agg(
            count("*").alias("size")
        )
        oversized_lists = LookupTable(
            stage(sizes_df.filter(col("size") > max_list_size)), _POSTING_LIST_KEYS
        )
        if oversized_lists.is_empty:
            final_dfs.append(postings_df.withColumn("tile", lit(0)))
            break
        joined_df = oversized_lists.attach_to(postings_df, "left")
        if n_key_bytes == min_matching_bytes:
            final_dfs.append(
                joined_df.withColumn("tile", explode(_assign_tiles(max_list_size)))
            )
            break
        final_dfs.append(
            joined_df.filter(col("size").isNull()).withColumn("tile", lit(0))
        )
        oversized_df = stage(joined_df.filter(col("size").isNotNull()).drop("size"))
        postings_df = _expand_by_next_byte(oversized_df, n_key_bytes + max_distance)
        n_key_bytes += 1

    # Hash collisions are harmless: the colliding lists are compared as a single list.
    list_id = xxhash64(*_POSTING_LIST_KEYS, col("tile").cast("long")).alias("list")
    posting_lists_df = reduce(
        DataFrame.union, (df.select(list_id, "fingerprint") for df in final_dfs)
    )
    return (
        posting_lists_df.repartition("list")
        .sortWithinPartitions("list", "fingerprint")
        .mapInArrow(
            lambda batches: _find_partition_edges(batches, max_distance),
            "node long, other long",
        )
    )


def _expand_by_next_byte(postings_df: DataFrame, max_position: int) -> DataFrame:
    """Extend each posting's key by one byte, with a row per position in ``(last, max_position]``."""
    next_position = explode(sequence(col("last") + 1, lit(max_position)))
    byte_mask = expr("shiftleft(255L, 8 * last)")
    return (
        postings_df.withColumn("last", next_position)
        .withColumn("positions", col("positions").bitwiseOR(byte_mask))
        .withColumn("bytes", col("fingerprint").bitwiseAND(col("positions")))
    )


def _assign_tiles(max_list_size: int) -> Column:
    """Return a posting's tile ids. Its list is hashed into blocks, with one tile per block pair."""
    n_blocks = ceil(col("size") / max_list_size)
    block = pmod(xxhash64("fingerprint"), n_blocks)
    other_blocks = array_remove(sequence(lit(0), n_blocks - 1), block)
    tiles = transform(
        other_blocks,
        lambda other: least(block, other) * n_blocks + greatest(block, other),
    )
    return coalesce(tiles, array(lit(0)))


def _find_partition_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges within each posting list. The partition must be sorted by list id."""
    list_ids = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        list_ids = np.append(list_ids, batch["list"].to_numpy())
        fingerprints = np.append(fingerprints, batch["fingerprint"].to_numpy())
        last_list_start = np.searchsorted(list_ids, list_ids[-1])
        yield _build_spanning_edges(
            list_ids[:last_list_start], fingerprints[:last_list_start], max_distance
        )
        list_ids = list_ids[last_list_start:]
        fingerprints = fingerprints[last_list_start:]
    yield _build_spanning_edges(list_ids, fingerprints, max_distance)


def _build_spanning_edges(
    list_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return an edge from each non-root fingerprint to the minimum of its local component."""
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    pending_edges = [np.empty((2, 0), np.int64)]
    n_pending = 0
    for pairs in _find_close_pairs(list_ids, fingerprints, max_distance):
        pending_edges.append(node_indices[pairs])
        n_pending += pairs.shape[1]
        if n_pending > _MAX_PENDING_EDGES:
            roots = _merge_components(roots, np.hstack(pending_edges))
            pending_edges = pending_edges[:1]
            n_pending = 0
    roots = nodes[_merge_components(roots, np.hstack(pending_edges))]
    return pa.record_batch(
        {"node": nodes[roots != nodes], "other": roots[roots != nodes]}
    )


def _find_close_pairs(
    list_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield index pairs of fingerprints that share a list and are within ``max_distance``.

    Entries 1, 2, ... positions apart are compared, vectorized across all lists. Pairs are filtered
    by matching byte count and then verified by Hamming distance.
    """
    starts, sizes = find_runs(list_ids)
    successor_counts = np.repeat(starts + sizes - 1, sizes) - np.arange(len(list_ids))
    order = np.argsort(successor_counts, kind="stable")
    step_offsets = lengths_to_offsets(np.bincount(successor_counts))
    for step in range(1, sizes.max(initial=0)):
        left_indices = order[step_offsets[step] :]
        left = fingerprints[left_indices]
        right = fingerprints[left_indices + step]
        n_matching_bytes = np.bitwise_count(
            (left.view(np.uint8) == right.view(np.uint8)).view(np.uint64)
        )
        candidates = np.flatnonzero(
            n_matching_bytes >= _FINGERPRINT_BYTES - max_distance
        )
        distances = np.bitwise_count(
            (left[candidates] ^ right[candidates]).view(np.uint64)
        )
        verified = left_indices[candidates[distances <= max_distance]]
        yield np.stack([verified, verified + step])


def _merge_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge components along the 2 x N ``edges``, returning each node's minimum connected node."""
    while (edges := edges[:, roots[edges[0]] != roots[edges[1]]]).size:
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    data, offsets = to_utf8_bytes(pc.ascii_lower(texts))
    data = np.insert(data, offsets[1:], ord(" "))
    offsets = offsets + np.arange(len(offsets))
    in_word = (data != ord(" ")) & ((data < 0x09) | (data > 0x0D))
    word_starts, word_ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    )

    # Normalize to one space after each word, so every shingle is a slice of the same buffer.
    data[word_ends], in_word[word_ends] = ord(" "), True
    buffer = data[in_word].tobytes()
    word_offsets = lengths_to_offsets(word_ends - word_starts + 1)
    first_word_indices = np.searchsorted(word_starts, offsets)
    n_words = np.diff(first_word_indices)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    shingle_starts = concat_ranges(first_word_indices[:-1], n_shingles)
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(n_words, shingle_words), n_shingles
    )
    shingles = map(
        buffer.__getitem__,
        map(
            slice,
            word_offsets[shingle_starts].data,
            (word_offsets[shingle_ends] - 1).data,
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(shingle_starts)
    )

    bin_offsets = segment_ids(n_shingles) * 256
    n_bins = len(texts) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=n_bins).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte_values in hashes.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES).T
    ]
    is_set = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()
