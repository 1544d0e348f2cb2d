"""Tests for PII detection and masking. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import lit

from pinglake.llm import jobs
from pinglake.llm.personal_data import BASE_PII_TYPES, mask_pii, find_pii_spans
from tests.llm.corpus import (
    documents_table,
    sort_rows,
    edge_case_rows,
    read_stored_rows,
)


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    weighted = [d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(text)))]
    return (
        16 <= len(weighted) <= 19 and sum(n // 10 + n % 10 for n in weighted) % 10 == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_spans_with_regex(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_spans(spark, texts):
    spans_df = documents_table(spark, enumerate(texts)).select(
        "doc_id", find_pii_spans("text")
    )
    return [list(map(tuple, spans)) for _, spans in sorted(spans_df.collect())]


def test_base_pii_types_match_reference_regexes_on_random_input(spark):
    fragments = [
        *"@@...  --++()0129aZ_%\n😀İ٣",
        *("1.2", "255", "256", "0007", "10.0.0.1"),
        *("4111", "4111 1111 1111 1111", "+1 (555)", "a@b.c"),
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(20_000)
    ]
    expected = [find_spans_with_regex(text) for text in texts]
    assert {pii_type for spans in expected for pii_type, _, _ in spans} == set(
        BASE_PII_TYPES
    )
    actual = collect_spans(spark, texts)
    assert [
        [span for span in spans if span[0] in BASE_PII_TYPES] for spans in actual
    ] == expected


def test_url_schemes_and_context_keywords_match_only_valid_values(spark):
    cases = {
        "to Jo.Doe [AT] example [dot] org.": [
            ("spelled_email", "Jo.Doe [AT] example [dot] org")
        ],
        "ftp://jo:pw@localhost/a": [("login", "jo:pw")],
        "Phone: (555) 010-0199.": [("cued_phone", "(555) 010-0199")],
        "IBAN: GB82 WEST 1234 5698 7654 32 is mine": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "social security number is 078-05-1120": [("ssn", "078-05-1120")],
        "Account no. 12-345678, thanks": [("account", "12-345678")],
        "IBAN GB83 WEST 1234 5698 7654 32, ssn 000-12-3456, hotel 5550100, account 12": [],
        "https://example.org/a@b meet (at) 10.30 tel": [],
    }
    actual = zip(cases, collect_spans(spark, list(cases)), strict=True)
    assert {
        text: [(pii_type, text[start:end]) for pii_type, start, end in spans]
        for text, spans in actual
    } == cases


def test_repeated_anchors_are_scanned_in_linear_time(spark):
    anchors = ["1", "@", "a@", "+1", "9" * 5000 + "."]
    anchors += ["://", "a:://", "tel ", "iban-", "account-", "(at) "]
    assert collect_spans(
        spark, [anchor * (200_000 // len(anchor)) for anchor in anchors]
    ) == [[]] * len(anchors)


def test_masking_changes_only_pii_spans_and_char_count(spark):
    pii_row = (20, "é jo@10.0.0.1.example.org, +1 (555) 010-0199!")
    input_df = documents_table(spark, [*edge_case_rows(), pii_row]).withColumn(
        "n_chars", lit(-1).cast("long")
    )
    masked_df = mask_pii(input_df)
    assert masked_df.dtypes == input_df.dtypes
    assert sort_rows(masked_df["doc_id", "text", "n_chars"].collect()) == sort_rows(
        [*((*row, -1) for row in edge_case_rows()), (20, "é <EMAIL>, <PHONE>!", 19)]
    )
    assert mask_pii(documents_table(spark, [])).collect() == []


def test_job_report_matches_reference_regexes(spark, medium_fleet):
    def build_expected_report(text):
        spans = find_spans_with_regex(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == pii_type for span in spans) for pii_type in BASE_PII_TYPES
        )
        return (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    rows = read_stored_rows(medium_fleet, "documents", "doc_id", "text")
    assert sort_rows(
        jobs.personal_data_report(spark, medium_fleet).collect()
    ) == sort_rows((doc_id, *build_expected_report(text)) for doc_id, text in rows)
