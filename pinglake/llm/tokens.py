"""Compute token counts and token ids for documents, each in a single pass with no shuffle."""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length

from pinglake.llm.bpe import BytePairEncoder
from pinglake.llm.ragged import Ragged, lengths_to_offsets, segment_ids, concat_ranges
from pinglake.llm.texts import (
    as_binary,
    apply_text_udf,
    sanitize_text,
    iter_batch_slices,
)
from pinglake.sources.filesystem import FileSystem

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
PIECE_ID_TYPE = np.dtype("<u4")
# Token ids repeat too irregularly to compress well with Snappy, which has no entropy coding.
ID_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def load_tokenizer(spark: SparkSession, path: str | None = None) -> BytePairEncoder:
    """Load a tokenizer from a JSON file, by default from the local ``$TOKENIZER_DIR``."""
    if path is None:
        path = (
            f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER}"
        )
    return BytePairEncoder(FileSystem(spark, path).read_text(path))


def with_token_counts(
    documents: DataFrame, tokenizer: BytePairEncoder, limit: int
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` for each row's full ``text``.

    Null text is treated as empty and has no tokens. All rows are preserved, including duplicates.
    Existing columns are preserved unless a new column of the same name overwrites them.
    """
    n_tokens = apply_text_udf(
        lambda texts: pa.array(tokenizer.count(texts)), "long", "text"
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    counts_df = documents.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer: BytePairEncoder, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of ``max_length`` tokens.

    A document's last piece may be shorter. Returns ``doc_id``, ``start`` (the piece's token offset
    in the document), ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit). Null
    or empty text produces only ``end_id``. Every row is treated as a document, even with a null or
    duplicate id; other columns are ignored.
    """
    if max_length < 1:
        raise ValueError("A piece must have room for a token")
    return select_id_and_text(documents).mapInArrow(
        lambda batches: tokenize_batches(batches, tokenizer, max_length, end_id),
        PIECES_SCHEMA,
    )


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select the ``doc_id`` and sanitized ``text`` columns that `tokenize_batches` expects."""
    return documents.select(
        col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )


def tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    tokenizer: BytePairEncoder,
    max_length: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize one partition's record batches as described in `tokenize_into_pieces`."""
    for batch in batches:
        for chunk in iter_batch_slices(batch["text"]):
            encoded = tokenizer.encode(batch["text"][chunk])
            ids = np.insert(
                encoded.values.astype(PIECE_ID_TYPE), encoded.offsets[1:], end_id
            )
            doc_tokens = encoded.lengths + 1
            piece_counts = -(-doc_tokens // max_length)
            doc_indices = segment_ids(piece_counts)
            starts = concat_ranges(0, piece_counts) * max_length
            lengths = np.minimum(doc_tokens[doc_indices] - starts, max_length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": as_binary(Ragged(ids, lengths_to_offsets(lengths))),
                }
            )
