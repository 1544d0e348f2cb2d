"""Tests for the corpus pipeline. The insults and the email address are synthetic test data."""

import pyarrow as pa
import pytest

import corpus_pipeline
from pinglake.workspace import stage
from tests.faults import losing_executors
from tests.llm.corpus import (
    documents_table,
    sort_rows,
    edge_case_rows,
    generate_text,
    table,
)

BENCHMARK_ITEM = generate_text(5000, 40)
CLEAN_DOCS = [(n, generate_text(n, 60)) for n in range(100, 300)]
TOXIC_DOCS = [
    (n, f"{generate_text(n, 30)} idiot {generate_text(n + 900, 30)}")
    for n in range(300, 340)
]
COPY = (400, CLEAN_DOCS[0][1].upper())
LEAK = (401, f"{generate_text(401, 90)} {BENCHMARK_ITEM} {generate_text(402, 20)}")
PRIVATE, MASKED = (
    (402, f"{generate_text(403, 20)} {word}") for word in ("jo@example.org", "<EMAIL>")
)
DISTINCT_EDGE_CASE_ROWS = list(set(edge_case_rows()) - {(2, ""), (3, " \t\n")})


def write_data_folder(spark, data_dir, document_rows, label_rows, benchmark_rows):
    tables = {
        "documents": documents_table(spark, document_rows),
        "labels": table(spark, label_rows, doc_id=pa.int64(), toxic=pa.int32()),
        "benchmark": table(spark, benchmark_rows, item_id=pa.int64(), text=pa.string()),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [*CLEAN_DOCS, *TOXIC_DOCS, COPY, LEAK, PRIVATE, *edge_case_rows()]
    labels = [
        *((doc_id, 0) for doc_id, _ in CLEAN_DOCS[:150]),
        *((doc_id, 1) for doc_id, _ in TOXIC_DOCS[:30]),
        (None, None),
    ]
    return write_data_folder(
        spark, tmp_path_factory.mktemp("corpus"), rows, labels, [(1, BENCHMARK_ITEM)]
    )


def test_each_stage_changes_only_its_target_rows(spark, folder):
    expected_by_stage = {
        "toxicity": [COPY, LEAK, PRIVATE, *edge_case_rows()],
        "near_duplicates": [LEAK, PRIVATE, *DISTINCT_EDGE_CASE_ROWS],
        "decontamination": [PRIVATE, *DISTINCT_EDGE_CASE_ROWS],
        "personal_data": [MASKED, *DISTINCT_EDGE_CASE_ROWS],
    }
    docs_df = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    for name, apply_stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(apply_stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        assert sort_rows(docs_df["doc_id", "text"].collect()) == sort_rows(
            CLEAN_DOCS + expected_by_stage[name]
        ), name


def test_remove_toxic_scores_new_documents_with_model_trained_on_stored_labels(
    spark, folder
):
    # The first two rows reuse the IDs of labelled documents that have the opposite label.
    rows = [
        (300, generate_text(700, 60)),
        *((n, f"{generate_text(n + 600, 40)} idiot") for n in (100, 9000)),
    ]
    clean_df = corpus_pipeline.remove_toxic(spark, documents_table(spark, rows), folder)
    assert sort_rows(clean_df["doc_id", "text"].collect()) == rows[:1]


def test_pipeline_packs_filtered_documents_despite_repeated_executor_loss(
    spark, folder, library_ids
):
    with losing_executors(spark) as executor_losses:
        packed_df = corpus_pipeline.run(spark, folder)
    assert executor_losses.call_count > len(corpus_pipeline.STAGES)
    assert sort_rows(
        packed_df.filter("start = 0")["doc_id", "doc_tokens"].collect()
    ) == sort_rows(
        (doc_id, len(library_ids(text)) + 1)
        for doc_id, text in [*CLEAN_DOCS, MASKED, *DISTINCT_EDGE_CASE_ROWS]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_folder(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )
