"""Detect benchmark contamination in training documents.

Spark builds a BM25 index with one entry per question and per answer. Each passage of each document
is used as a query, and block-max WAND retrieves all entries whose score thresholds it reaches. The
question and answer of each candidate item are then verified against the full document by word
5-gram overlap.

Retrieval never misses a leak that verification would accept. An entry's threshold is a score that
at least one shared n-gram of any leak must reach on its own, so a query only needs the words
covered by shared n-grams.

The documents are never shuffled. An index with more than ``shard_postings`` postings is sharded by
item, with one pass over the documents per shard. Sharding does not affect the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    left,
    lit,
    log1p,
    nullifzero,
    pmod,
    posexplode,
    regexp_extract,
    size,
    substr,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from pinglake.distributed.joins import LookupTable
from pinglake.llm.ragged import Ragged, distinct, segment_ids, concat_ranges, find_runs
from pinglake.llm.texts import (
    mix,
    apply_text_udf,
    sanitize_text,
    split_words,
    word_list,
)
from pinglake.llm.wand import BlockMaxIndex
from pinglake.workspace import stage

# Standard BM25 parameters for term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75
# Impacts are scaled by this factor and stored as integers, so that sums and bounds are exact.
_IMPACT_SCALE = 1000
_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "bm25_share": pa.float64(),
            "question_overlap": pa.float64(),
            "answer_overlap": pa.float64(),
        }
    )
)
_PARTS = ("question", "answer")


@dataclass(frozen=True)
class LeakRule:
    """Criteria for deciding that a document contains a benchmark item.

    A question or answer has leaked if at least ``min_overlap`` of its words are covered by n-grams
    of length ``run_words`` that also occur in the document. The leaked parts must total at least
    ``min_words`` covered words (or every word of a shorter item), so that a common phrase or the
    answer "B" alone does not flag a document.

    Passages are ``passage_words`` words long, but at least twice the n-gram length, and overlap by
    half. Every n-gram therefore fits in a passage, so passage length does not affect which leaks
    are found.
    """

    passage_words: int = 64
    run_words: int = 5
    min_overlap: float = 0.7
    min_words: int = 10
    shard_postings: int = 1_000_000


def split_question_answer(items: DataFrame) -> DataFrame:
    """Split ``text`` into ``question`` and ``answer`` (the last sentence, if there are several)."""
    text = sanitize_text("text")
    question = regexp_extract(text, r"(?s)^.*[.?!:]\s(?=\s*+\S)", 0)
    split_pos = coalesce(nullifzero(F.length(question)), F.length(text))
    return items.select(
        "item_id",
        left(text, split_pos).alias("question"),
        substr(text, split_pos + 1).alias("answer"),
    )


def find_leaks(
    documents: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per document row and benchmark item found in its ``text``.

    ``items`` has ``item_id``, ``question`` and ``answer``. The result has ``doc_id``, ``item_id``,
    ``bm25_share`` (the best passage's score as a fraction of the full item's score),
    ``question_overlap`` and ``answer_overlap``. The overlap is null for a part with no words.

    Matching ignores case and punctuation. Null texts are treated as empty, null ids are passed
    through, and other columns are ignored. Items are deduplicated, and those with fewer than
    ``run_words`` words are skipped because they could match by chance.
    """
    columns = _leak_columns(items, rule)
    shard_results = (
        stage(documents.select("doc_id", inline(leaks))) for leaks in columns
    )
    return reduce(DataFrame.union, shard_results)


def drop_leaks(
    documents: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows flagged by `find_leaks`, leaving the other rows and all columns unchanged."""
    for shard, leaks in enumerate(_leak_columns(items, rule)):
        documents = (stage(documents) if shard else documents).where(size(leaks) == 0)
    return documents


def _leak_columns(items: DataFrame, rule: LeakRule) -> Iterator[Column]:
    """Yield one column per index shard, listing that shard's items found in ``text``."""
    tokenized = items.select(
        col("item_id").cast("long"), *(word_list(part).alias(part) for part in _PARTS)
    )
    items = stage(
        tokenized.where(size("question") + size("answer") >= rule.run_words)
        .distinct()
        .withColumn("item", xxhash64("item_id", size("question"), *_PARTS))
    )
    postings = stage(_build_bm25_postings(items))
    n_shards = max(1, math.ceil(postings.count() / rule.shard_postings))
    for shard in range(n_shards):
        in_shard = pmod("item", lit(n_shards)) == shard
        shard_items = items.where(in_shard).toArrow().sort_by("item")
        index = _ItemIndex(shard_items, postings.where(in_shard).toArrow(), rule)
        yield apply_text_udf(index.leaks, from_arrow_type(_LEAKS_TYPE), "text")


def _build_bm25_postings(items: DataFrame) -> DataFrame:
    """Compute the BM25 ``impact`` per ``item``, ``part`` and ``word``. The question is part 0."""
    parts = (
        items.select("item", posexplode(array(*_PARTS)).alias("part", "words"))
        .withColumn("n", size("words"))
        .where(col("n") > 0)
    )
    n_words, n_parts = parts.agg(F.sum("n"), count("*")).first()
    n_words, n_parts = n_words or 1, n_parts or 1
    term_freqs = stage(
        parts.select("item", "part", "n", explode("words").alias("word"))
        .groupBy("item", "part", "n", "word")
        .agg(count("*").alias("tf"))
    )
    doc_freqs = stage(term_freqs.groupBy("word").agg(count("*").alias("df")))
    tf, df = col("tf"), col("df")
    idf = log1p((n_parts - df + 0.5) / (df + 0.5))
    tf_weight = (
        tf * (_K1 + 1) / (tf + _K1 * (1 - _B + _B * col("n") * n_parts / n_words))
    )
    impact = ceil(idf * tf_weight * _IMPACT_SCALE).alias("impact")
    return (
        LookupTable(doc_freqs, ["word"])
        .attach_to(term_freqs)
        .select("item", "part", "word", impact)
    )


class _ItemIndex:
    """One shard of the BM25 index, including its items' terms for verification.

    Entries are numbered with all questions first, then all answers, both in item order.
    """

    def __init__(self, items: pa.Table, postings: pa.Table, rule: LeakRule) -> None:
        self._rule = rule
        self._item_ids = items["item_id"].to_pylist()
        self._vocabulary = postings["word"].unique().cast(pa.large_string())
        words = pa.concat_arrays([items[part].combine_chunks() for part in _PARTS])
        self._parts = Ragged(self._terms(words.flatten()), words.offsets.to_numpy())

        item_indices = np.searchsorted(
            items["item"].to_numpy(), postings["item"].to_numpy()
        )
        entries = item_indices + len(items) * postings["part"].to_numpy()
        terms = self._terms(postings["word"])
        impacts = postings["impact"].to_numpy()
        self._keys, key_order = np.unique(entries << 32 | terms, return_index=True)
        self._impacts = impacts[key_order]

        # Skip parts too short to be a leak on their own; the longer part retrieves the whole item.
        lengths = self._parts.lengths.reshape(len(_PARTS), len(items))
        indexed_entries = np.flatnonzero(
            lengths >= np.minimum(rule.min_words, lengths.max(axis=0))
        )
        thresholds = np.array(
            [self._threshold(entry) for entry in indexed_entries], np.int64
        )
        order = np.argsort(thresholds, kind="stable")
        is_indexed = np.isin(entries, indexed_entries)
        self._item_of = indexed_entries[order] % len(items)
        self._known_runs = _NgramHashSet(
            self._parts.take(indexed_entries), rule.run_words
        )
        self._index = BlockMaxIndex(
            terms[is_indexed],
            np.argsort(order)[np.searchsorted(indexed_entries, entries[is_indexed])],
            impacts[is_indexed],
            thresholds[order],
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaked items for each text."""
        words, offsets, _ = split_words(texts)
        terms = Ragged(self._terms(words), offsets)
        leaks = [[] for _ in range(len(texts))]
        for text_idx, candidates in self._retrieve(terms):
            doc_terms = terms.take(np.array([text_idx]))
            doc_ngrams = _WordRuns(doc_terms.values)
            for item_idx in candidates:
                if overlaps := self._verify(doc_ngrams, item_idx):
                    bm25_share = self._best_share(doc_terms, item_idx)
                    leaks[text_idx].append(
                        (self._item_ids[item_idx], bm25_share, *overlaps)
                    )
        return pa.array(leaks, _LEAKS_TYPE)

    def _terms(self, words: pa.Array) -> np.ndarray:
        """Map words to term ids, using -1 for out-of-vocabulary words."""
        return pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()

    def _entries(self, item_idx: int) -> np.ndarray:
        return item_idx + len(self._item_ids) * np.arange(len(_PARTS))

    def _part(self, entry: int) -> np.ndarray:
        terms, offsets = self._parts
        return terms[offsets[entry] : offsets[entry + 1]]

    def _impacts_in(self, entry: int, terms: np.ndarray) -> np.ndarray:
        """Look up each term's impact in the entry, using 0 for missing terms."""
        keys = np.int64(entry) << 32 | terms
        positions = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
        return self._impacts[positions] * (self._keys[positions] == keys)

    def _threshold(self, entry: int) -> int:
        """Return the highest score such that lower-scoring n-grams cover too few words for a leak.

        A leak's n-grams may be far apart, so a passage cannot be assumed to contain more than one.
        """
        part = self._part(entry)
        n = min(self._rule.run_words, len(part))
        windows = np.sort(sliding_window_view(part, n))
        is_first_occurrence = np.diff(windows, prepend=-1) > 0
        scores = (self._impacts_in(entry, windows) * is_first_occurrence).sum(axis=1)
        min_score_per_word = sliding_window_view(np.pad(scores, n - 1, "edge"), n).min(
            axis=1
        )
        cutoff_idx = np.count_nonzero(
            np.arange(1, len(part)) / len(part) < self._rule.min_overlap
        )
        return np.sort(min_score_per_word)[cutoff_idx]

    def _passages(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return distinct (passage, known term) pairs as two arrays, and each passage's text index."""
        width = max(self._rule.passage_words, 2 * self._rule.run_words)
        stride = width // 2
        passage_counts = np.maximum(1, 1 - (width - texts.lengths) // stride)
        text_indices = segment_ids(passage_counts)
        starts = texts.offsets[text_indices] + concat_ranges(0, passage_counts) * stride
        lengths = np.minimum(width, texts.offsets[text_indices + 1] - starts)
        terms = texts.values[concat_ranges(starts, lengths)]
        pairs = distinct((segment_ids(lengths) << 32 | terms)[terms >= 0])
        return *np.divmod(pairs, 1 << 32), text_indices

    def _retrieve(self, texts: Ragged) -> Iterator[tuple[int, list[int]]]:
        """Yield (text index, candidate item indices) for each text with at least one hit."""
        shared_terms = np.where(self._known_runs.cover(texts.values), texts.values, -1)
        queries, terms, text_indices = self._passages(
            Ragged(shared_terms, texts.offsets)
        )
        passages, entries, _ = self._index.search(queries, terms).T
        hits = distinct(text_indices[passages] << 32 | self._item_of[entries])
        hit_texts, hit_items = np.divmod(hits, 1 << 32)
        for start, length in zip(*find_runs(hit_texts), strict=True):
            yield hit_texts[start], hit_items[start : start + length].tolist()

    def _best_share(self, doc_terms: Ragged, item_idx: int) -> float:
        """Return the best passage score as a fraction of the item's score against itself."""
        passages, terms, _ = self._passages(doc_terms)
        impacts, self_score = 0, 0
        for entry in self._entries(item_idx):
            impacts += self._impacts_in(entry, terms)
            self_score += self._impacts_in(entry, distinct(self._part(entry))).sum()
        return float(np.bincount(passages, impacts).max() / self_score)

    def _verify(self, doc_ngrams: "_WordRuns", item_idx: int) -> list[float | None]:
        """Return the question and answer overlaps if the item leaked, otherwise an empty list."""
        overlaps, item_words, leaked_words = [], 0, 0
        for entry in self._entries(item_idx):
            part = self._part(entry).tolist()
            covered = doc_ngrams.covered(part, self._rule.run_words) if part else 0
            overlaps.append(covered / len(part) if part else None)
            item_words += len(part)
            leaked_words += (
                covered if part and overlaps[-1] >= self._rule.min_overlap else 0
            )
        return overlaps if leaked_words >= min(self._rule.min_words, item_words) else []


class _NgramHashSet:
    """Hashes of all n-grams in the given parts. A part shorter than ``ngram_size`` is one n-gram."""

    def __init__(self, parts: Ragged, ngram_size: int) -> None:
        self._hashes: dict[int, np.ndarray] = {}
        ngram_lengths = np.minimum(parts.lengths, ngram_size)
        for n in distinct(ngram_lengths).tolist():
            group = parts.take(np.flatnonzero(ngram_lengths == n))
            starts = concat_ranges(group.offsets[:-1], group.lengths - n + 1)
            self._hashes[n] = distinct(_ngram_hashes(group.values, n)[starts])

    def cover(self, terms: np.ndarray) -> np.ndarray:
        """Flag the terms covered by a known n-gram. Hash collisions only cause false positives."""
        is_covered = np.zeros(len(terms), bool)
        for n, known_hashes in self._hashes.items():
            if n <= len(terms):
                hashes = _ngram_hashes(terms, n)
                is_known = (
                    known_hashes.take(
                        np.searchsorted(known_hashes, hashes), mode="clip"
                    )
                    == hashes
                )
                is_covered[np.flatnonzero(is_known)[:, None] + np.arange(n)] = True
        return is_covered


class _WordRuns:
    """The word n-grams of one document, computed lazily and cached per n-gram length."""

    def __init__(self, terms: np.ndarray) -> None:
        self._terms = terms
        self._runs: dict[int, np.ndarray] = {}

    def covered(self, part: list[int], ngram_size: int) -> int:
        """Count the terms of ``part`` covered by shared n-grams.

        A part shorter than ``ngram_size`` is treated as one n-gram.
        """
        n = min(ngram_size, len(part))
        if n > len(self._terms):
            return 0
        if n not in self._runs:
            self._runs[n] = np.sort(_ngram_keys(self._terms, n))
        doc_keys = self._runs[n]
        part_keys = _ngram_keys(np.array(part), n)
        is_shared = (
            doc_keys.take(np.searchsorted(doc_keys, part_keys), mode="clip")
            == part_keys
        )
        return int(np.count_nonzero(np.convolve(is_shared, np.ones(n))))


def _ngram_hashes(terms: np.ndarray, n: int) -> np.ndarray:
    """Compute a 64-bit hash for each n-gram of ``terms``."""
    return reduce(mix, sliding_window_view(terms.astype(np.uint64), n).T, 1 << 32)


def _ngram_keys(terms: np.ndarray, n: int) -> np.ndarray:
    """Encode each n-gram of ``terms`` as a byte string."""
    windows = sliding_window_view(terms.astype(np.int32), n)
    return np.ascontiguousarray(windows).view(f"S{4 * n}").ravel()
