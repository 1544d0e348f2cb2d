"""Write a corpus as matrices of token ids, using best-fit decreasing sequence packing.

See Ding et al., "Fewer Truncations Improve Language Modeling", ICML 2024. Only documents longer
than a sequence are split, and no tokens are dropped. Each task packs its own documents in *shards*
of bounded size, so the corpus is read once, written once and never shuffled.

The output is a Parquet directory with one row per sequence:

================  ================================================================================
``sequence_id``   Unique, and ascending within a file
``input_ids``     ``width`` little-endian unsigned ids of ``id_bytes`` bytes each, right-padded
``position_ids``  ``width`` positions of the same type that restart at 0 for each segment
``id_bytes``      2, or 4 if the vocabulary size or the width requires it
``cu_seqlens``    Cumulative segment lengths, starting at 0; padding begins at the last value
``doc_ids``       Each segment's document id
``starts``        Each segment's token offset within its document
================  ================================================================================

A column's rows are contiguous in memory, so `read_training_batches` views them as a matrix.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from pinglake.llm.bpe import BytePairEncoder
from pinglake.llm.ragged import Ragged, lengths_to_offsets
from pinglake.llm.texts import as_binary, to_utf8_bytes
from pinglake.llm.tokens import (
    ID_COMPRESSION_CONF,
    PIECE_ID_TYPE,
    tokenize_batches,
    select_id_and_text,
)
from pinglake.session import scoped_settings
from pinglake.sources.lakes import write_parquet

_SEQUENCES_SCHEMA = (
    "input_ids binary, position_ids binary, id_bytes int, "
    "cu_seqlens array<int>, doc_ids array<long>, starts array<long>"
)


def write_training_files(
    documents: DataFrame,
    tokenizer: BytePairEncoder,
    path: str,
    end_id: int,
    width: int = 2048,
    shard_tokens: int = 1 << 23,
) -> DataFrame:
    """Tokenize and pack ``text`` into the new directory ``path``, and return the written table.

    ``end_id`` is appended to each document and is also the padding token, with position 0. Null or
    empty text produces only that id. Every row is treated as a document, even with a null or
    duplicate ``doc_id``; other columns are ignored. Which documents share a sequence depends on how
    the input is partitioned.
    """
    if width < 1:
        raise ValueError("A sequence must have room for a token")
    n_values = max(tokenizer.vocabulary_size, end_id + 1, width)
    id_dtype = np.dtype("<u2" if n_values <= 1 << 16 else "<u4")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(
            tokenize_batches(batches, tokenizer, width, end_id), shard_tokens
        ):
            yield _pack_shard(shard, width, id_dtype)

    sequences = (
        select_id_and_text(documents)
        .mapInArrow(pack_partition, _SEQUENCES_SCHEMA)
        .select(monotonically_increasing_id().alias("sequence_id"), "*")
    )
    with scoped_settings(documents.sparkSession, ID_COMPRESSION_CONF):
        write_parquet(sequences, path)
    return documents.sparkSession.read.schema(sequences.schema).parquet(path)


def read_training_batches(
    path: str, batch_size: int = 1024
) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
    """Read one training file as batches of token ids, position ids and ``cu_seqlens``."""
    for batch in pq.ParquetFile(path).iter_batches(batch_size):
        ids, positions = (
            to_utf8_bytes(batch[name])
            .values.view(f"<u{batch['id_bytes'][0]}")
            .reshape(len(batch), -1)
            for name in ("input_ids", "position_ids")
        )
        yield ids, positions, batch["cu_seqlens"].to_pylist()


def best_fit_decreasing(
    lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces longest first into the tightest fit; return each one's sequence id and offset."""
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    tree, n_sequences = _FreeSpaceTree(width), 0
    order = np.argsort(-lengths, kind="stable")
    for piece_index, length in zip(
        order.tolist(), lengths[order].tolist(), strict=True
    ):
        sequence_id, free_space = tree.take(length) or (n_sequences, width)
        n_sequences = max(n_sequences, sequence_id + 1)
        sequence_ids[piece_index], offsets[piece_index] = (
            sequence_id,
            width - free_space,
        )
        tree.put(sequence_id, free_space - length)
    return sequence_ids, offsets


class _FreeSpaceTree:
    """Partially filled sequences, indexed by free space in a range-maximum segment tree."""

    def __init__(self, width: int) -> None:
        self._leaves = 1 << width.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._sequences: dict[int, list[int]] = defaultdict(list)

    def put(self, sequence_id: int, free_space: int) -> None:
        """Add a sequence to the tree, unless it is full."""
        if free_space:
            self._sequences[free_space].append(sequence_id)
            self._update(free_space)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the fullest sequence that fits ``length``; return its id and free space, or None."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        sequence_id = self._sequences[free_space].pop()
        self._update(free_space)
        return sequence_id, free_space

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._sequences[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def _shards(
    pieces: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_tokens = [], 0
    for batch in pieces:
        buffer.append(batch)
        n_tokens += batch["length"].to_numpy().sum()
        if n_tokens >= shard_tokens:
            shard = pa.concat_batches(buffer)
            buffer = []
            n_tokens = 0
            yield shard
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_shard(
    pieces: pa.RecordBatch, width: int, id_dtype: np.dtype
) -> pa.RecordBatch:
    lengths = pieces["length"].to_numpy()
    sequence_ids, offsets = best_fit_decreasing(lengths, width)
    segment_offsets = lengths_to_offsets(np.bincount(sequence_ids))
    n_sequences = len(segment_offsets) - 1

    tokens = to_utf8_bytes(pieces["ids"]).values.view(PIECE_ID_TYPE)
    # Shards end on a document boundary, so the last token is end_id, the padding token.
    ids = np.full((n_sequences, width), tokens[-1], id_dtype)
    positions = np.zeros_like(ids)
    position_range = np.arange(width)
    placements = np.column_stack(
        [sequence_ids, offsets, lengths_to_offsets(lengths)[:-1], lengths]
    )
    for sequence_id, offset, source_offset, length in placements.tolist():
        ids[sequence_id, offset : offset + length] = tokens[
            source_offset : source_offset + length
        ]
        positions[sequence_id, offset : offset + length] = position_range[:length]

    order = np.lexsort((offsets, sequence_ids))
    rows = np.arange(n_sequences + 1)
    cu_seqlens = np.insert((offsets + lengths)[order], segment_offsets[:-1], 0).astype(
        np.int32
    )
    return pa.record_batch(
        {
            "input_ids": as_binary(Ragged(ids.ravel(), rows * width)),
            "position_ids": as_binary(Ragged(positions.ravel(), rows * width)),
            "id_bytes": np.full(n_sequences, id_dtype.itemsize, np.int32),
            "cu_seqlens": pa.ListArray.from_arrays(segment_offsets + rows, cu_seqlens),
            "doc_ids": pa.ListArray.from_arrays(
                segment_offsets, pieces["doc_id"].take(order)
            ),
            "starts": pa.ListArray.from_arrays(
                segment_offsets, pieces["start"].take(order)
            ),
        }
    )
