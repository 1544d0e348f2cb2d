"""Pack document pieces into training sequences by solving a single cutting-stock problem.

Spark computes a histogram of piece lengths, whose size is independent of the corpus size. Column
generation turns it into packing patterns and a sequence count for each. Pieces are then ranked by
length, and each piece's slot in a pattern is computed from its rank. This needs only a few metadata
fields per piece: token ids are written once, and are shuffled only if the caller selects them.

Some histograms cannot be packed efficiently: pieces just over half the capacity each need their own
sequence. Such pieces can be split into *parts*, which is also decided from the histogram alone.
"""

from collections import Counter
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    repeat,
    struct,
    substring,
    unhex,
    when,
)
from pyspark.sql.types import BinaryType

from pinglake.distributed.ranking import with_global_row_number
from pinglake.llm.cutting_stock import (
    CuttingPlan,
    find_wasteful_sizes,
    solve_cutting_stock,
)
from pinglake.llm.ragged import lengths_to_offsets
from pinglake.llm.tokens import ID_COMPRESSION_CONF, PIECE_ID_TYPE
from pinglake.session import scoped_settings
from pinglake.workspace import stage


class _PackingLayout(NamedTuple):
    """The part lengths for each piece length, their size classes, and the cutting plan."""

    parts: dict[int, list[int]]
    sizes: np.ndarray
    plan: CuttingPlan


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    classes: int = 512,
    max_padding: float = 1.0,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, such as `tokens.tokenize_into_pieces` output.

    Sequences are numbered from 0 and hold at most ``capacity`` tokens, contiguous from offset 0.
    For planning, lengths are rounded up into at most ``classes`` size classes, which wastes fewer
    than ``capacity / classes`` tokens per piece. Pieces in a size class are assigned in ``doc_id``
    and ``start`` order. Duplicate pieces and other columns are preserved. Raises ``ValueError`` if
    a ``length`` is null or not between 1 and ``capacity``.

    Pieces are split only if the planned padding ratio would exceed ``max_padding``, and only those
    whose lengths cause the waste. Each part becomes a row with its own ``start`` and ``length``.
    A binary ``ids`` column is sliced to match, and its ``ids_crc32`` is recomputed if present.
    """
    input_df = pieces.drop("sequence_id", "offset")
    row_id = monotonically_increasing_id()
    with scoped_settings(pieces.sparkSession, ID_COMPRESSION_CONF):
        staged_df = stage(
            input_df.select(row_id.alias("number"), struct("*").alias("piece"))
        )
    length = col("piece.length")
    histogram = dict(
        staged_df.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(f"Every piece must hold between 1 and {capacity} ids")

    capacity_units = min(classes, capacity)
    layout = _plan_layout(histogram, capacity, capacity_units, max_padding)
    parts_df = _split_pieces(staged_df, layout.parts)
    metadata_df = parts_df.select(
        "number", "skip", "piece.doc_id", "piece.start", "piece.length"
    )
    placements_df = stage(_places(metadata_df, layout, capacity, capacity_units))
    packed_df = parts_df.join(placements_df.hint("shuffle_hash"), ["number", "skip"])
    return packed_df.select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    packed_df: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Build one row per `pack_pieces` sequence, with its ``ids`` and piece ``lengths`` in order.

    Sequences are padded to ``capacity`` unless their token count is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n")
    )
    pad_length = when(bit_count("n") == 1, 0).otherwise(capacity - col("n")).cast("int")
    padding = unhex(
        repeat(lit(np.array(pad_id, PIECE_ID_TYPE).tobytes().hex()), pad_length)
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences_df.select(
        "sequence_id",
        concat(token_ids, padding).alias("ids"),
        col("pieces.length").alias("lengths"),
    )


def _plan_layout(
    histogram: dict[int, int], capacity: int, capacity_units: int, max_padding: float
) -> _PackingLayout:
    """Plan with ``capacity_units`` units per sequence, splitting until no size is wasteful."""

    def to_size_class(length: int) -> int:
        return -(-length * capacity_units // capacity)

    def split_if_wasteful(length: int, wasteful_sizes: set[int]) -> list[int]:
        if to_size_class(length) not in wasteful_sizes:
            return [length]
        # Power-of-two fractions of the capacity (1/2, 1/4, ...) pack together without waste.
        head_length = capacity >> (capacity // length).bit_length()
        return [head_length, length - head_length]

    parts_by_length = {length: [length] for length in histogram}
    while True:
        demands = Counter()
        for length, part_lengths in parts_by_length.items():
            for part in part_lengths:
                demands[to_size_class(part)] += histogram[length]
        sizes, counts = np.array(sorted(demands.items()), np.int64).reshape(-1, 2).T
        plan = solve_cutting_stock(sizes, counts, capacity_units)
        if not (
            wasteful_sizes := find_wasteful_sizes(
                sizes, plan, capacity_units, max_padding
            )
        ):
            return _PackingLayout(parts_by_length, sizes, plan)
        for part_lengths in parts_by_length.values():
            part_lengths[:] = [
                subpart
                for part in part_lengths
                for subpart in split_if_wasteful(part, wasteful_sizes)
            ]


def _split_pieces(
    staged_df: DataFrame, parts_by_length: dict[int, list[int]]
) -> DataFrame:
    """Return one ``piece`` row per part, with ``skip`` as its token offset in the source piece."""
    splits = [
        (length, end - part_length, part_length)
        for length, part_lengths in parts_by_length.items()
        for part_length, end in zip(part_lengths, accumulate(part_lengths), strict=True)
    ]
    if len(splits) == len(parts_by_length):
        return staged_df.withColumn("skip", lit(0))

    piece, part_offset, part_length = map(col, ("piece", "skip", "part"))
    token_ids = substring(
        piece.ids,
        part_offset * PIECE_ID_TYPE.itemsize + 1,
        part_length * PIECE_ID_TYPE.itemsize,
    )
    piece_schema = staged_df.schema["piece"].dataType
    field_updates = {"start": piece.start + part_offset, "length": part_length}
    if "ids" in piece_schema.names and piece_schema["ids"].dataType == BinaryType():
        field_updates |= {"ids": token_ids, "ids_crc32": crc32(token_ids)}
    for name in filter(field_updates.__contains__, piece_schema.names):
        piece = piece.withField(
            name, field_updates[name].cast(piece_schema[name].dataType)
        )

    # Small enough to broadcast: a few rows per length, and lengths are bounded by the capacity.
    splits_df = staged_df.sparkSession.createDataFrame(
        splits, "whole long, skip int, part int"
    )
    joined_df = staged_df.join(
        broadcast(splits_df), col("piece.length") == col("whole")
    )
    return joined_df.select("number", "skip", piece.alias("piece"))


def _places(
    pieces: DataFrame, layout: _PackingLayout, capacity: int, capacity_units: int
) -> DataFrame:
    """Assign each piece a sequence id and an offset within that sequence."""
    length = col("length")
    sized_df = pieces.withColumn("size", ceil(length * capacity_units / capacity))
    ranked_df = with_global_row_number(
        sized_df, [*map(col, ("size", "doc_id", "start", "number"))], "rank"
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("rank"))
    return (
        ranked_df.join(
            broadcast(
                _build_slot_table(pieces.sparkSession, layout.sizes, layout.plan)
            ),
            "size",
        )
        .filter("first_rank <= rank AND rank < end_rank")
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) div per_sequence")
        )
        .withColumn("offset", F.sum(length).over(sequence_window) - length)
        .select("number", "skip", "sequence_id", "offset")
    )


def _build_slot_table(
    spark: SparkSession, sizes: np.ndarray, plan: CuttingPlan
) -> DataFrame:
    """Build a lookup table from rank ranges to sequences, with one row per size in each pattern.

    Each size appears in only a few patterns, regardless of the number of pieces.
    """
    patterns = np.array([pattern for pattern, _ in plan], np.int64).reshape(
        len(plan), len(sizes)
    )
    sequence_counts = np.array([count for _, count in plan], np.int64)

    size_indices, pattern_indices = np.nonzero(patterns.T)
    pieces_per_sequence = patterns[pattern_indices, size_indices]
    rank_bounds = 1 + lengths_to_offsets(
        pieces_per_sequence * sequence_counts[pattern_indices]
    )
    slots = {
        "size": sizes[size_indices],
        "first_rank": rank_bounds[:-1],
        "end_rank": rank_bounds[1:],
        "first_sequence": lengths_to_offsets(sequence_counts)[pattern_indices],
        "per_sequence": pieces_per_sequence,
    }
    return spark.createDataFrame(pa.table(slots))
