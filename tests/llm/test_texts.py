import pyarrow as pa
from pyspark.sql.functions import lit

from pinglake.llm.texts import iter_batch_slices, split_words, word_list


def test_split_words_lowercases_and_strips_punctuation_across_scripts():
    texts = pa.array(["skipped", "Él dijo: “ÑU—x2”", "", "...", "中文ab", "c.d e"])[1:]
    words, offsets, has_leading_space = split_words(texts)
    assert words.to_pylist() == [
        "él",
        "dijo",
        "ñu",
        "x2",
        "中",
        "文",
        "ab",
        "c",
        "d",
        "e",
    ]
    assert offsets.tolist() == [0, 4, 4, 4, 7, 10]
    assert has_leading_space.astype(int).tolist() == [1, 1, 1, 0, 1, 0, 0, 1, 0, 1]


def test_batch_slices_cover_all_texts_without_splitting_them():
    texts = pa.array(["aaaa", "", "b" * 30, "cc", "dd", ""])
    assert [
        texts[batch_slice].to_pylist() for batch_slice in iter_batch_slices(texts, 10)
    ] == [
        ["aaaa", "", "b" * 30],
        ["cc", "dd", ""],
    ]


def test_invalid_utf8_bytes_are_treated_as_word_separators(spark):
    # Synthetic text with deliberately invalid UTF-8 bytes.
    malformed_df = spark.range(1).select(
        lit(b"ab\xff\xc3cd").cast("string").alias("text")
    )
    assert malformed_df.select(word_list("text")).first()[0] == ["ab", "cd"]
