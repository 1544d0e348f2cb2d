from itertools import pairwise

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from pinglake.llm import jobs
from pinglake.llm.training_files import (
    best_fit_decreasing,
    read_training_batches,
    write_training_files,
)
from tests.llm.corpus import (
    documents_table,
    sort_rows,
    edge_case_rows,
    read_stored_rows,
)


def extract_segments(sequences_df, width, end_id):
    """Yield each segment as (doc_id, start, ids), validating position IDs and padding first."""
    for row in sequences_df.collect():
        ids = np.frombuffer(row.input_ids, f"<u{row.id_bytes}").tolist()
        positions = np.frombuffer(row.position_ids, f"<u{row.id_bytes}").tolist()
        padding = width - row.cu_seqlens[-1]
        assert ids[row.cu_seqlens[-1] :] == [end_id] * padding
        assert (
            positions
            == [p for n in np.diff(row.cu_seqlens) for p in range(n)] + [0] * padding
        )
        segments = (ids[start:end] for start, end in pairwise(row.cu_seqlens))
        yield from zip(row.doc_ids, row.starts, segments, strict=True)


def expected_chunks(rows, library_ids, width, end_id):
    for doc_id, text in rows:
        ids = [*library_ids(text), end_id]
        for start in range(0, len(ids), width):
            yield doc_id, start, ids[start : start + width]


@pytest.mark.parametrize("width", [1, 7, 64, 100])
def test_best_fit_assigns_each_chunk_to_fullest_sequence_with_capacity(width):
    lengths = np.random.default_rng(width).integers(1, width + 1, 400)
    sequences, offsets = best_fit_decreasing(lengths, width)
    used_tokens = {}
    for chunk_idx in np.argsort(-lengths, kind="stable"):
        expected_offset = max(
            (n for n in used_tokens.values() if n + lengths[chunk_idx] <= width),
            default=0,
        )
        assert (
            offsets[chunk_idx]
            == used_tokens.get(sequences[chunk_idx], 0)
            == expected_offset
        )
        used_tokens[sequences[chunk_idx]] = expected_offset + lengths[chunk_idx]


@pytest.mark.parametrize("end_id", [50256, 70_000])
def test_edge_case_rows_round_trip(spark, tokenizer, library_ids, tmp_path, end_id):
    documents_df = documents_table(spark, edge_case_rows())
    path = f"{tmp_path}/out"
    sequences_df = write_training_files(
        documents_df, tokenizer, path, end_id, 100, shard_tokens=50
    )
    assert sort_rows(extract_segments(sequences_df, 100, end_id)) == sort_rows(
        expected_chunks(edge_case_rows(), library_ids, 100, end_id)
    )


def test_job_writes_packed_sequences_with_low_padding_overhead(
    spark, medium_fleet, library_ids, tmp_path
):
    sequences_df = jobs.training_files(spark, medium_fleet, f"{tmp_path}/out")
    rows = read_stored_rows(medium_fleet, "documents", "doc_id", "text")
    expected = sort_rows(expected_chunks(rows, library_ids, 2048, 50256))
    assert sort_rows(extract_segments(sequences_df, 2048, 50256)) == expected

    batches = [
        b
        for file in tmp_path.glob("out/*.parquet")
        for b in read_training_batches(str(file), 100)
    ]
    ids = np.vstack([batch[0] for batch in batches])
    assert sorted(map(bytes, ids)) == sorted(
        row.input_ids for row in sequences_df.collect()
    )
    assert ids.size < 1.01 * sum(len(chunk) for _, _, chunk in expected)


def test_empty_input_writes_empty_table_and_existing_path_raises(
    spark, tokenizer, tmp_path
):
    args = documents_table(spark, []), tokenizer, f"{tmp_path}/out", 0
    assert write_training_files(*args).collect() == []
    with pytest.raises(AnalysisException):
        write_training_files(*args)
