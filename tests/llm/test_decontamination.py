import random
import re

import numpy as np
import pyarrow as pa
import pytest

from pinglake.llm import jobs
from pinglake.llm.decontamination import (
    LeakRule,
    split_question_answer,
    drop_leaks,
    find_leaks,
)
from pinglake.llm.wand import BlockMaxIndex
from tests.llm.corpus import (
    documents_table,
    sort_rows,
    edge_case_rows,
    generate_text,
    read_stored_rows,
    table,
)

QUESTION = generate_text(100, 30)
ANSWER = generate_text(101, 6)
ESSAY = generate_text(102, 300)
BENCHMARK_ITEMS = [
    (1, QUESTION, ANSWER),
    (1, QUESTION, ANSWER),
    (2, ESSAY, None),
    (None, generate_text(103, 12), "B"),
    (3, "word", ""),
    (4, None, None),
    *(
        (seed, generate_text(seed, 25), generate_text(-seed - 1000, 4))
        for seed in range(200, 240)
    ),
]


def items(spark, rows=BENCHMARK_ITEMS):
    return table(
        spark, rows, item_id=pa.int64(), question=pa.string(), answer=pa.string()
    )


@pytest.mark.parametrize("block_size", [1, 3, 8, 1000])
def test_wand_matches_exhaustive_scoring(block_size):
    rng = np.random.default_rng(block_size)
    term_probs = 1 / np.arange(1, 81) ** 0.7
    impacts = rng.integers(1, 50, (300, 80)) * (rng.random((300, 80)) < term_probs)
    query_terms = rng.random((500, 80)) < term_probs * rng.random((500, 1)) * 2
    thresholds = np.sort(rng.integers(60, 260, 300))

    entries, terms = np.nonzero(impacts)
    index = BlockMaxIndex(
        terms, entries, impacts[entries, terms], thresholds, block_size
    )
    scores = query_terms @ impacts.T
    expected = np.column_stack(
        [*np.nonzero(scores >= thresholds), scores[scores >= thresholds]]
    )
    assert 0 < len(expected) < scores.size / 2
    assert sorted(index.search(*np.nonzero(query_terms)).tolist()) == expected.tolist()


def test_finds_exact_copy_at_any_passage_offset(spark):
    rows = [
        (n, f"{generate_text(n, n)} {QUESTION} {ANSWER} {generate_text(n + 1, 70)}")
        for n in range(70)
    ]
    leaks_df = find_leaks(documents_table(spark, rows), items(spark))
    assert sort_rows(leaks_df.drop("bm25_share").collect()) == sort_rows(
        (n, 1, 1.0, 1.0) for n in range(70)
    )


@pytest.mark.parametrize("rule", [LeakRule(), LeakRule(shard_postings=600)])
def test_verifies_question_and_answer_overlap_with_one_or_many_shards(spark, rule):
    words = QUESTION.split()
    rows = [
        (10, " | ".join(words).upper() + f"\nAnswer: {ANSWER}"),
        (11, " ".join([*words[:14], "changed", *words[15:]])),
        (12, " ".join(sorted(f"{QUESTION} {ANSWER}".split()))),
        (13, f"{generate_text(13, 50)} {ANSWER} B"),
        (None, f"{generate_text(14, 50_000)} {ESSAY}"),
        (15, generate_text(103, 12)),
        (15, generate_text(103, 12)),
        *edge_case_rows(),
    ]
    leaks_df = find_leaks(documents_table(spark, rows), items(spark), rule)
    assert sort_rows(leaks_df.drop("bm25_share").collect()) == sort_rows(
        [(10, 1, 1.0, 1.0), (11, 1, 29 / 30, 0.0), (None, 2, 1.0, None)]
        + [(15, None, 1.0, 0.0)] * 2
    )
    clean_df = drop_leaks(documents_table(spark, rows), items(spark), rule)
    assert clean_df.columns == documents_table(spark, rows).columns
    assert sort_rows(clean_df["doc_id", "text"].collect()) == sort_rows(
        [*rows[2:4], *edge_case_rows()]
    )


def test_detects_leak_of_only_the_shorter_question_or_answer(spark):
    short_parts = {5: generate_text(300, 12), 6: generate_text(301, 12)}
    unbalanced_items = [
        (5, short_parts[5], generate_text(302, 35)),
        (6, generate_text(303, 35), short_parts[6]),
    ]
    rows = [
        (n, f"{generate_text(n, 90)} {part} {generate_text(n + 10, 90)}")
        for n, part in short_parts.items()
    ]
    input_df = documents_table(spark, rows)
    benchmark_df = items(spark, BENCHMARK_ITEMS + unbalanced_items)
    leaks = find_leaks(input_df, benchmark_df).collect()
    assert sort_rows((*row[:2], *row[3:]) for row in leaks) == [
        (5, 5, 1.0, 0.0),
        (6, 6, 0.0, 1.0),
    ]
    assert all(0 < row.bm25_share < 0.5 for row in leaks)
    assert drop_leaks(input_df, benchmark_df).collect() == []


@pytest.mark.parametrize(
    "rule",
    [
        LeakRule(),
        LeakRule(passage_words=4, min_overlap=0.4, min_words=3, shard_postings=900),
    ],
)
def test_fragmented_leaks_match_reference_implementation(spark, rule):
    # Generate synthetic benchmark items and documents that contain fragments of them.
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(150)]
    sizes = [0, 1, 3, 4, 7, 12, 35, 100]
    qa_pairs = [
        [rng.choices(vocabulary, k=k) for k in (q_len, a_len)]
        for q_len in sizes
        for a_len in sizes
    ]
    texts = []
    for parts in qa_pairs * 3:
        words, step = [], rng.choice([5, 6, 9, 100])
        for fragment in (
            part[pos : pos + step]
            for part in parts
            for pos in range(0, len(part), step)
        ):
            words += fragment * (rng.random() < 0.8) + rng.choices(
                vocabulary, k=rng.choice([0, 70])
            )
        texts.append(f" {' '.join(words)} ")

    def count_leaked_words(part, text):
        n = min(rule.run_words, len(part))
        starts = [
            pos
            for pos in range(len(part) - n + 1)
            if f" {' '.join(part[pos:pos + n])} " in text
        ]
        n_covered = len({pos + k for pos in starts for k in range(n)})
        return n_covered if part and n_covered / len(part) >= rule.min_overlap else 0

    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, (q, a) in enumerate(qa_pairs)
        if len(q + a) >= rule.run_words
        and count_leaked_words(q, text) + count_leaked_words(a, text)
        >= min(rule.min_words, len(q + a))
    ]
    benchmark_df = items(
        spark,
        [
            (item_id, " ".join(q), " ".join(a))
            for item_id, (q, a) in enumerate(qa_pairs)
        ],
    )
    leaks_df = find_leaks(documents_table(spark, enumerate(texts)), benchmark_df, rule)[
        "doc_id", "item_id"
    ]
    assert expected and sort_rows(leaks_df.collect()) == sort_rows(expected)


def test_empty_tables(spark):
    assert find_leaks(documents_table(spark, []), items(spark)).collect() == []
    assert drop_leaks(
        documents_table(spark, edge_case_rows()), items(spark, [])
    ).count() == len(edge_case_rows())


def test_split_question_answer_uses_last_sentence_as_answer(spark):
    rows = [(1, "One. Two?\nThree."), (2, "Only one. "), (3, None)]
    split_df = split_question_answer(
        table(spark, rows, item_id=pa.int64(), text=pa.string())
    )
    assert sort_rows(split_df.collect()) == [
        (1, "One. Two?\n", "Three."),
        (2, "Only one. ", ""),
        (3, "", ""),
    ]


def test_job_matches_substring_search(spark, medium_fleet):
    def read_normalized_texts(table_name, id_column):
        rows = read_stored_rows(medium_fleet, table_name, id_column, "text")
        return [
            (row_id, " ".join(re.findall(r"\w+", text.lower())))
            for row_id, text in rows
        ]

    benchmark = read_normalized_texts("benchmark", "item_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in read_normalized_texts("documents", "doc_id")
        for item_id, item_text in benchmark
        if item_text in text
    ]
    leaks_df = jobs.benchmark_leaks(spark, medium_fleet)["doc_id", "item_id"]
    assert expected and sort_rows(leaks_df.collect()) == sort_rows(expected)
