import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from pinglake.llm import jobs
from pinglake.llm.cutting_stock import solve_cutting_stock, solve_relaxation
from pinglake.llm.packing import assemble_sequences, pack_pieces
from pinglake.llm.tokens import tokenize_into_pieces
from pinglake.llm.training_files import best_fit_decreasing
from tests.llm.corpus import (
    documents_table,
    sort_rows,
    edge_case_rows,
    read_stored_rows,
    table,
)


def sequence_lengths(rows, capacity):
    """Return each sequence's token count, asserting its pieces are contiguous and within capacity."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


def chunks_table(spark, lengths):
    rows = [(1, 0, length) for length in lengths]
    return table(spark, rows, doc_id=pa.int64(), start=pa.int64(), length=pa.int64())


def test_cutting_stock_finds_optimum_where_best_fit_decreasing_does_not():
    sizes = np.array([23, 26, 27, 51])
    demands = np.array([1200, 600, 600, 600])
    assert best_fit_decreasing(np.repeat(sizes, demands), 100)[0].max() + 1 == 1100
    assert solve_relaxation(sizes, demands, 100)[1].sum() == pytest.approx(900)
    assert sum(count for _, count in solve_cutting_stock(sizes, demands, 100)) == 900


@pytest.mark.parametrize("most", [2, 50, 10**4, 10**11])
@pytest.mark.parametrize("smallest", [1, 25, 70])
def test_plan_meets_demand_and_stays_close_to_lp_bound(smallest, most):
    rng = np.random.default_rng(most)
    sizes = np.unique(rng.integers(smallest, 129, 70))
    demands = rng.integers(1, most, len(sizes))
    plan = solve_cutting_stock(sizes, demands, 128)
    assert all(pattern @ sizes <= 128 for pattern, _ in plan)
    assert sum(pattern * count for pattern, count in plan).tolist() == demands.tolist()
    assert (
        sum(count for _, count in plan)
        <= solve_relaxation(sizes, demands, 128)[1].sum() + 3
    )


def test_edge_case_rows_round_trip_through_packing_and_assembly(
    spark, tokenizer, library_ids
):
    pieces_df = tokenize_into_pieces(
        documents_table(spark, edge_case_rows()), tokenizer, 100, end_id=1
    )
    packed_df = pack_pieces(pieces_df, capacity=100, classes=32)
    rows = packed_df.collect()
    tokenized_docs = [
        (doc_id, [*library_ids(text), 1]) for doc_id, text in edge_case_rows()
    ]
    assembled = assemble_sequences(packed_df, 100).collect()
    sequences = {row.sequence_id: np.frombuffer(row.ids, "<u4") for row in assembled}
    assert len(sequences) == len(sequence_lengths(rows, 100))
    assert sort_rows(
        (
            r.doc_id,
            r.start,
            r.doc_tokens,
            sequences[r.sequence_id][r.offset :][: r.length].tolist(),
        )
        for r in rows
    ) == sort_rows(
        (doc_id, start, len(ids), ids[start : start + 100])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 100)
    )


def test_pads_only_sequences_with_non_power_of_two_length(spark):
    rows = [(n, 0, n, np.full(n, 7, "<u4").tobytes()) for n in (3, 4)]
    packed_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    assembled = sorted(assemble_sequences(packed_df, capacity=8, pad_id=300).collect())
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in assembled]
    assert ids == [[7] * 3 + [300] * 5, [7] * 4]


def test_packs_all_duplicate_pieces(spark, many_tasks):
    rows = pack_pieces(
        chunks_table(spark, [3] * 900 + [7] * 900), capacity=10
    ).collect()
    assert sequence_lengths(rows, 10) == [10] * 900


@pytest.mark.parametrize("capacity, classes", [(2048, 512), (1000, 96)])
def test_splits_only_pieces_that_cause_padding(spark, capacity, classes):
    input_df = chunks_table(spark, [capacity] * 50 + [capacity // 2 + 30] * 400)
    assert (
        len(
            sequence_lengths(
                pack_pieces(input_df, capacity, classes).collect(), capacity
            )
        )
        == 450
    )
    rows = pack_pieces(input_df, capacity, classes, max_padding=0.01).collect()
    lengths = sequence_lengths(rows, capacity)
    assert sum(lengths) == 250 * capacity + 400 * 30 > 0.99 * capacity * len(lengths)
    assert len(rows) == 850 and sum(row.length == capacity for row in rows) == 50


def test_job_splits_hard_to_pack_documents_without_losing_tokens(spark, library_ids):
    rng = np.random.default_rng(0)
    words = ["the", "of", "and", "to", "in", "is"]
    texts = [" ".join(rng.choice(words, n)) for n in rng.integers(1030, 1500, 200)]
    rows = sorted(
        jobs.pack_documents(documents_table(spark, list(enumerate(texts)))).collect()
    )
    assert np.mean(sequence_lengths(rows, 2048)) > 0.98 * 2048
    tokens_by_doc = defaultdict(list)
    for row in rows:
        assert (row.start, row.ids_crc32) == (
            len(tokens_by_doc[row.doc_id]),
            zlib.crc32(row.ids),
        )
        assert len(row.ids) == 4 * row.length
        tokens_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*library_ids(text), 1] for doc_id, text in enumerate(texts)
    }


def test_empty_input_returns_no_rows_and_invalid_lengths_raise(spark):
    assert pack_pieces(chunks_table(spark, [])).collect() == []
    for length in (None, 0, 11):
        with pytest.raises(ValueError, match="between 1 and 10"):
            pack_pieces(chunks_table(spark, [5, length]), capacity=10)


def test_job_preserves_all_tokens_with_under_one_percent_padding(
    spark, medium_fleet, library_ids
):
    rows = jobs.packed_pieces(spark, medium_fleet).collect()
    texts = read_stored_rows(medium_fleet, "documents", "doc_id", "text")
    tokenized_docs = [
        (doc_id, np.array([*library_ids(text), 1], "<u4")) for doc_id, text in texts
    ]
    assert sort_rows(row[:5] for row in rows) == sort_rows(
        (
            doc_id,
            start,
            len(ids[start:][:2048]),
            zlib.crc32(ids[start:][:2048]),
            len(ids),
        )
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 2048)
    )
    assert np.mean(sequence_lengths(rows, 2048)) > 0.99 * 2048
