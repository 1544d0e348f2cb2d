import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pinglake.llm import jobs
from pinglake.llm.tokens import load_tokenizer, tokenize_into_pieces, with_token_counts
from tests.llm.corpus import (
    documents_table,
    sort_rows,
    edge_case_rows,
    read_stored_rows,
)

EDGE_CASE_FRAGMENTS = [
    *"'srtvemld aA1.!\n\t\r\x00\x1c\x85  　́é文😀²٣",
    *("'ll", "'re", "  ", "<|endoftext|>", "<|endof", "text|>", "aaaa", "=="),
]


def encode_texts(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_batch_encoding_matches_reference_tokenizer(tokenizer, library_ids, texts):
    assert encode_texts(tokenizer, texts) == [library_ids(text) for text in texts]


def test_long_pre_tokens_and_rare_characters(tokenizer, library_ids):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=20_000)),
        "".join(rng.choices("acgt", k=20_000)),
        "0" * 10_001 + " " * 5_001 + "=" * 3_333,
        "".join(
            chr(code) for code in range(1, 0x32000, 7) if not 0xD800 <= code < 0xE000
        ),
    ]
    assert encode_texts(tokenizer, texts) == [library_ids(text) for text in texts]


def test_token_counts_handle_edge_cases_and_preserve_columns(
    spark, tokenizer, library_ids
):
    input_df = documents_table(spark, edge_case_rows())
    counts_df = with_token_counts(input_df, tokenizer, limit=1)
    assert set(counts_df.columns) == {*input_df.columns, "n_bytes", "over_limit"}
    assert sort_rows(
        counts_df["doc_id", "n_bytes", "n_tokens", "over_limit"].collect()
    ) == sort_rows(
        (doc_id, len((text or "").encode()), n := len(library_ids(text)), n > 1)
        for doc_id, text in edge_case_rows()
    )


def test_job_counts_tokens_for_every_document(spark, small_fleet, library_ids):
    assert sort_rows(jobs.token_counts(spark, small_fleet).collect()) == sort_rows(
        (doc_id, len(text.encode()), n := len(library_ids(text)), n > 512)
        for doc_id, text in read_stored_rows(small_fleet, "documents", "doc_id", "text")
    )


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert with_token_counts(documents_table(spark, []), tokenizer, 512).collect() == []
    assert (
        tokenize_into_pieces(documents_table(spark, []), tokenizer, 8, 1).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
