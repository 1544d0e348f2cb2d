import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, right

from pinglake.llm import jobs, toxicity
from pinglake.llm.string_kernel import KernelMachine, fit_machine, kernel_matrix
from pinglake.llm.toxicity import (
    drop_toxic,
    sample_labelled_texts,
    train_toxicity,
    with_toxicity,
)
from tests.llm.corpus import (
    documents_table,
    sort_rows,
    edge_case_rows,
    generate_text,
    read_stored_rows,
    table,
)

# The toxic sentences and their obfuscated variants are synthetic test data.
INSULTS = ["idiot", "stupid", "pathetic", "worthless", "moron"]
OBFUSCATED_INSULTS = [
    "idiiot",
    "i d i o t",
    "s.t.u.p.i.d",
    "STU*PID",
    "pathxetic",
    "worthhless",
    "mor-on",
]


def labelled_table(spark, rows):
    return table(spark, rows, text=pa.string(), toxic=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    toxic_rows = [
        (f"{generate_text(n, 5)} {rng.choice(INSULTS)} {generate_text(-n - 999, 4)}", 1)
        for n in range(100)
    ]
    clean_rows = [(generate_text(n, 10), 0) for n in range(100, 500)]
    edge_cases = [
        (None, 1),
        ("", 0),
        ("idiot", None),
        toxic_rows[0],
        (generate_text(500, 20_000), 0),
    ]
    return train_toxicity(
        labelled_table(spark, [*toxic_rows, *clean_rows, *edge_cases]), landmarks=128
    )


@pytest.fixture
def fits(monkeypatch):
    """Record the words, signs, costs and landmarks passed to each `fit_machine` call in training."""
    calls = []

    def record_fit(*args):
        calls.append(args)
        return fit_machine(*args)

    monkeypatch.setattr(toxicity, "fit_machine", record_fit)
    return calls


def test_kernel_sums_decayed_weights_of_common_subsequences():
    def compute_subsequence_weights(word):
        weights, padded = Counter(), f" {word} "
        for length in (3, 4):
            for indices in combinations(range(len(padded)), length):
                if (n_skipped := indices[-1] - indices[0] + 1 - length) <= 2:
                    weights["".join(padded[i] for i in indices)] += 0.7**n_skipped
        return {
            key: value / np.linalg.norm(list(weights.values()))
            for key, value in weights.items()
        }

    words = ["idiot", "idiiot", "banana", "ananas", "é", "文字文字"]
    vectors = [compute_subsequence_weights(word) for word in words]
    expected = np.array(
        [[sum(a[u] * b.get(u, 0) for u in a) for b in vectors] for a in vectors]
    )
    assert kernel_matrix(pa.array(words), pa.array(words)) == pytest.approx(expected)

    coefficients = np.arange(6.0) - 2
    margins = KernelMachine(pa.array(words), coefficients, 0.5).margins(pa.array(words))
    assert margins == pytest.approx(expected @ coefficients + 0.5, abs=1e-5)


def test_detects_obfuscated_insults_in_unseen_sentences(spark, model):
    rows = [
        (1, f"{generate_text(900, 6)} {word} {generate_text(901, 6)}")
        for word in INSULTS + OBFUSCATED_INSULTS
    ]
    rows += [
        (1, generate_text(902, 30_000) + " idiot"),
        *((0, generate_text(n, 50)) for n in range(2000, 2100)),
    ]
    scored_df = with_toxicity(documents_table(spark, rows), model)
    assert (
        scored_df.filter("predicted != doc_id").select(right("text", lit(70))).collect()
        == []
    )


@pytest.mark.parametrize("n_rows, n_sentences", [(2100, 1), (1, 40)])
def test_training_uses_every_toxic_word_as_positive_example(
    spark, fits, n_rows, n_sentences
):
    # Generate one synthetic insult per sentence.
    insults = [[f"xq{row}y{n}" for n in range(n_sentences)] for row in range(n_rows)]
    toxic_rows = [("\n".join(f"{word} " * 5 for word in row), 1) for row in insults]
    train_toxicity(
        labelled_table(spark, [*toxic_rows, (generate_text(0, 300) * 30, 0)]),
        landmarks=32,
    )
    words, signs, _, _ = fits[-1]
    expected = {
        variant
        for row in insults
        for word in row
        for variant in (word, f"x_{word[1:]}")
    }
    assert not expected - set(words.filter(signs > 0).to_pylist())


def test_trained_model_matches_fit_on_all_clean_words(spark, fits):
    clean_words = sorted(set(generate_text(0, 20_000).replace(".", "").split()))
    # Generate synthetic insults that resemble the clean words.
    toxic_rows = [(f"{word}x", 1) for word in clean_words[::20]]
    classifier = train_toxicity(
        labelled_table(spark, [*toxic_rows, (" ".join(clean_words), 0)]), landmarks=64
    ).machine

    words, signs, costs, landmarks = fits[-1]
    words = pa.array(words.filter(signs > 0).to_pylist() + clean_words)
    costs = np.append(costs[signs > 0], np.full(len(clean_words), costs[signs < 0][0]))
    signs = np.append(signs[signs > 0], np.full(len(clean_words), -1))
    margins = classifier.margins(words)
    assert margins == pytest.approx(
        fit_machine(words, signs, costs, landmarks).margins(words), abs=1e-3
    )
    # At the optimum, the squared hinge loss gradient cancels the regularization gradient.
    weighted_violations = costs * signs * np.maximum(1 - signs * margins, 0)
    penalty_gradient = kernel_matrix(landmarks, landmarks) @ classifier.coefficients
    assert weighted_violations @ kernel_matrix(words, landmarks) == pytest.approx(
        penalty_gradient, abs=1e-2
    )


def test_drop_toxic_preserves_edge_case_rows_and_schema(spark, model):
    input_df = documents_table(spark, [*edge_case_rows(), (30, "moron")])
    assert all(0 <= row.score <= 1 for row in with_toxicity(input_df, model).collect())
    clean_df = drop_toxic(input_df, model)
    assert clean_df.schema == input_df.schema
    assert sort_rows(clean_df["doc_id", "text"].collect()) == sort_rows(
        edge_case_rows()
    )
    assert drop_toxic(documents_table(spark, []), model).collect() == []


@pytest.mark.parametrize("rows", [[], [("fine words", 0), (None, 1)]])
def test_model_trained_without_toxic_words_drops_no_rows(spark, rows):
    empty_model = train_toxicity(labelled_table(spark, rows))
    assert (
        drop_toxic(
            documents_table(spark, [(1, "idiot"), (2, None)]), empty_model
        ).count()
        == 2
    )


def test_sample_is_bounded_and_keeps_rare_toxic_rows(spark):
    rows = [(7, 1), (None, 1), (8, None), *((n, 0) for n in range(100))]
    labels_df = table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())
    docs_df = documents_table(
        spark, [(None, "none"), *((n, str(n)) for n in range(100))]
    )
    sample = sample_labelled_texts(docs_df, labels_df, max_rows=12).collect()
    assert len(sample) == 10
    assert [row.text for row in sample if row.toxic] == ["7"]


def test_job_meets_f1_threshold_on_held_out_labels(spark, medium_fleet):
    labels = dict(read_stored_rows(medium_fleet, "labels", "doc_id", "toxic"))
    predictions = jobs.toxicity_scores(spark, medium_fleet).collect()
    assert len(predictions) == len(
        read_stored_rows(medium_fleet, "documents", "doc_id")
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in predictions if row.held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.75
    )
