"""Toxicity scoring with a subsequence-kernel support vector machine (SVM).

The SVM scores words, and a sentence's toxicity comes from its highest-scoring words, so one insult
is not diluted by a long text. It is trained on labelled sentences by multiple-instance learning
(Andrews et al., NIPS 2002): every word of a clean sentence is a negative, and a toxic sentence has
a *witness*, the word that best explains its label. A labelled row may also be a whole document; a
toxic one then has at least one toxic sentence, and training infers which.

Obfuscation is handled in three ways: the kernel allows gaps, spelled-out words such as
``i.d.i.o.t`` are also scored as one word, and witnesses are augmented by inserting a character.
"""

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    explode,
    lit,
    split,
    struct,
    xxhash64,
)

from pinglake.distributed.joins import LookupTable
from pinglake.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
)
from pinglake.llm.string_kernel import KernelMachine, fit_machine
from pinglake.llm.texts import (
    from_utf8_bytes,
    apply_text_udf,
    sanitize_text,
    iter_batch_slices,
    split_words,
    to_utf8_bytes,
)
from pinglake.workspace import stage

_SENTENCE_END = r"[.?!]\s+(?=\S\S)|\n"
# Longer words and runs of ideographs are split into sliding windows with 50% overlap.
_WINDOW = 24
# Prior log odds against a word being an insult, and the fraction of its occurrences expected in
# clean rows if it is one.
_PRIOR_ODDS, _CLEAN_USES = 7.0, 0.01
# Increase in a word's log odds per unit of margin between -1 and 1.
_ODDS_PER_MARGIN = 2.0
# Margin violation cost for each training pass, and the cap on the word count that multiplies it.
_COSTS, _MOST_USES = (1.0, 2.0, 4.0), 10
_PLACEHOLDER_CHAR = "_"
# With these logistic weights, the prediction depends only on the sign of the highest margin.
_PRIOR_CALIBRATION_WEIGHTS = (0.0, 3.0, 0.0)


class ToxicityModel:
    """A word-level SVM with logistic weights for an intercept and a text's top two margins."""

    def __init__(self, svm: KernelMachine, weights: np.ndarray) -> None:
        self.machine, self.weights = svm, weights

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic. Text with no words scores as clean."""
        scorer = _MarginScorer(self.machine)
        weights = self.weights

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                _logistic(weights[0] + scorer.worst_two(texts) @ weights[1:])
            )

        return apply_text_udf(score_batch, "double", text)


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` for each row's ``text``, and ``predicted`` (1 if score >= 0.5).

    Null text is treated as empty. All rows are preserved, including duplicates. Existing columns
    are preserved unless a new column of the same name overwrites them.
    """
    scored_df = documents.withColumn("score", model.score("text"))
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that `with_toxicity` predicts to be toxic, leaving the rest unchanged."""
    return documents.filter(model.score("text") < 0.5)


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> DataFrame:
    """Return ``text`` and ``toxic`` for a hash-based sample of at most ``max_rows`` labelled ids.

    A quarter of the sample is reserved for toxic ids, so all are included when they are rare. Null
    ids and labels are ignored, and an id with conflicting labels is treated as toxic.
    """
    resolved_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    )
    toxic_df, clean_df = (
        resolved_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(quota)
        for label, quota in ((True, max_rows // 4), (False, max_rows - max_rows // 4))
    )
    sample_df = broadcast(toxic_df.union(clean_df))
    return documents.select("doc_id", "text").join(sample_df, "doc_id").drop("doc_id")


def train_toxicity(labelled_df: DataFrame, landmarks: int = 512) -> ToxicityModel:
    """Train on sentences or documents with ``text`` and ``toxic`` (see `sample_labelled_texts`).

    Every witness and every clean word is included in the fit. Words are counted on the cluster, but
    toxic candidates and clean words near the margin are collected to the driver, so the input must
    be a bounded sample. Rows are deduplicated and unlabelled rows are dropped. If no word separates
    the classes, every text gets the same score: the smoothed fraction of toxic rows.
    """
    train_df = stage(
        labelled_df.select(
            sanitize_text("text").alias("text"), col("toxic").cast("boolean")
        )
        .dropna()
        .distinct()
    )
    sentences = stage(
        train_df.filter("toxic").select(
            xxhash64("text").alias("row"),
            explode(split("text", _SENTENCE_END)).alias("text"),
        )
    )
    # Deduplicate sentences shared by near-duplicate rows, or their rare words would look toxic.
    distinct_sentences = sentences.select("text", lit(True).alias("toxic")).distinct()
    word_counts = stage(
        distinct_sentences.union(train_df.filter(~col("toxic")))
        .mapInArrow(_count_words, "word string, toxic long, clean long")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )

    candidates = _find_toxic_candidates(sentences, word_counts)
    if not candidates:
        n_toxic, n_rows = train_df.agg(count_if("toxic"), F.count("*")).first()
        empty_svm = KernelMachine(pa.array([], pa.string()), np.zeros(0), -1.0)
        return ToxicityModel(
            empty_svm,
            np.array([math.log((n_toxic + 1) / (n_rows - n_toxic + 2)), 0, 0]),
        )

    svm = _fit_witnesses(candidates, word_counts.filter(col("clean") > 0), landmarks)
    return ToxicityModel(svm, _calibrate(train_df, svm))


def _find_toxic_candidates(
    sentences: DataFrame, word_counts: DataFrame
) -> list[dict[str, float]]:
    """For each toxic row, map the most likely insult in each sentence to its log odds.

    Only words whose counts suggest toxicity are candidates, so a mislabelled row may have none.
    """
    n_toxic, n_clean = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not (n_toxic and n_clean):
        return []
    toxic_fraction = n_toxic / (n_toxic + n_clean)
    log_odds = (
        col("toxic")
        * math.log((1 - _CLEAN_USES * (1 - toxic_fraction)) / toxic_fraction)
        + col("clean") * math.log(_CLEAN_USES)
        - _PRIOR_ODDS
    )
    odds_lookup = LookupTable(
        word_counts.filter(log_odds > -_PRIOR_ODDS).select(
            "word", log_odds.alias("odds")
        ),
        ["word"],
    )
    words = sentences.select(
        "row",
        xxhash64("text").alias("sentence"),
        explode(apply_text_udf(_word_lists, "array<string>", "text")).alias("word"),
    )
    candidates = (
        odds_lookup.attach_to(words)
        .groupBy("row", "sentence")
        .agg(F.max(struct("odds", "word")).alias("nominee"))
        .select("row", "nominee.word", "nominee.odds")
        .distinct()
    )
    sort_keys = [("row", "ascending"), ("odds", "descending"), ("word", "ascending")]
    table = candidates.toArrow().sort_by(sort_keys)
    pairs = list(zip(table["word"].to_pylist(), table["odds"].to_pylist(), strict=True))
    return [
        dict(pairs[i : i + n])
        for i, n in zip(*find_runs(table["row"].to_numpy()), strict=True)
    ]


def _fit_witnesses(
    candidates: list[dict[str, float]], clean_words: DataFrame, n_landmarks: int
) -> KernelMachine:
    """Alternate between selecting witnesses, mining hard negatives and fitting the SVM."""
    log_odds = {word: value for row in candidates for word, value in row.items()}
    scores, hardness = log_odds, col("clean")
    negatives, negatives_by_pass = {}, []
    for cost in _COSTS:
        witnesses = Counter()
        for row in candidates:
            top_word = max(row, key=scores.get)
            witnesses.update(
                word for word in row if word == top_word or scores[word] > 0
            )
        positives = dict(witnesses.most_common())

        hard_negatives = _get_hard_negatives(
            clean_words.withColumn("hardness", hardness), n_landmarks
        )
        negatives |= hard_negatives
        negatives_by_pass.append(list(hard_negatives))

        top_positives = list(positives)[: max(1, n_landmarks // 2)]
        landmark_pool = dict.fromkeys(
            filter(
                None, chain(top_positives, *zip_longest(*reversed(negatives_by_pass)))
            )
        )
        examples = [
            (word, 1, min(count, _MOST_USES)) for word, count in positives.items()
        ]
        examples += [
            (
                word[:i] + _PLACEHOLDER_CHAR + word[i:],
                1,
                min(count, _MOST_USES) / len(word),
            )
            for word, count in positives.items()
            for i in range(1, len(word))
        ]
        landmarks = pa.array(list(landmark_pool)[:n_landmarks])
        svm, negatives = _fit_with_hard_negative_mining(
            examples, negatives, clean_words, cost, landmarks
        )

        gains = _ODDS_PER_MARGIN * (
            svm.margins(pa.array(list(log_odds))).clip(max=1) + 1
        )
        scores = {
            word: log_odds[word] + gain
            for word, gain in zip(log_odds, gains, strict=True)
        }
        hardness = _word_margin(svm)
    return svm


def _fit_with_hard_negative_mining(
    positives: list[tuple[str, int, float]],
    negatives: dict[str, int],
    clean_words: DataFrame,
    cost: float,
    landmarks: pa.Array,
) -> tuple[KernelMachine, dict[str, int]]:
    """Fit an SVM against all ``clean_words``, and return it with the negatives actually used.

    Words beyond the margin add nothing to the loss, so margin violators are mined on the cluster
    and added to ``negatives`` until no new ones are found.
    """
    while True:
        examples = [
            (word, -1, min(count, _MOST_USES)) for word, count in negatives.items()
        ]
        words, labels, weights = zip(*examples, *positives, strict=True)
        svm = fit_machine(
            pa.array(words), np.array(labels), cost * np.array(weights), landmarks
        )
        scored_df = clean_words.withColumn("hardness", _word_margin(svm))
        violators = _get_hard_negatives(
            scored_df.filter(col("hardness") > -1), 4 * len(negatives)
        )
        if violators.keys() <= negatives.keys():
            return svm, negatives
        negatives = negatives | violators


def _get_hard_negatives(clean_words: DataFrame, limit: int) -> dict[str, int]:
    """Return the top ``limit`` words by ``hardness``, mapped to their counts in clean rows."""
    ranked_df = clean_words.orderBy(desc("hardness"), "word").limit(limit)
    return {row.word: row.clean for row in ranked_df.collect()}


def _word_margin(svm: KernelMachine) -> Column:
    return apply_text_udf(lambda words: pa.array(svm.margins(words)), "double", "word")


def _calibrate(train_df: DataFrame, svm: KernelMachine) -> np.ndarray:
    """Fit Platt scaling on the top two margins. With few rows, predictions stay near the SVM's."""
    scorer = _MarginScorer(svm)

    def get_top_margins(texts: pa.Array) -> pa.Array:
        return pa.array(scorer.worst_two(texts).tolist())

    table = train_df.select(
        "toxic", apply_text_udf(get_top_margins, "array<double>", "text").alias("worst")
    ).toArrow()
    labels = np.where(table["toxic"].to_numpy(), 1, -1)[:, None]
    signed_features = labels * np.insert(table["worst"].to_pylist(), 0, 1, axis=1)
    # np.unique sorts the samples, so the result is exactly reproducible regardless of row order.
    samples, counts = np.unique(signed_features, axis=0, return_counts=True)

    def loss(weights: np.ndarray) -> float:
        penalty = np.square(weights - _PRIOR_CALIBRATION_WEIGHTS).sum() / 2
        return counts @ np.logaddexp(0, -samples @ weights) + penalty

    weights, step = np.array(_PRIOR_CALIBRATION_WEIGHTS), np.inf
    while np.abs(step).max() > 1e-6:
        errors = _logistic(-samples @ weights)
        hessian = samples.T * (counts * errors * (1 - errors)) @ samples + np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, counts * errors @ samples + _PRIOR_CALIBRATION_WEIGHTS - weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
    return weights


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


class _MarginScorer:
    """Applies an SVM to texts, caching word margins up to a size limit without eviction."""

    _MEMORY = 400_000
    # Lower margins are clipped to this value, which also pads texts with too few words.
    _FLOOR = -1.0

    def __init__(self, svm: KernelMachine) -> None:
        self._machine = svm
        self._known = pa.array([], pa.large_string())
        self._margins = np.zeros(0)

    def worst_two(self, texts: pa.Array) -> np.ndarray:
        """Return the two highest word margins for each text, in descending order."""
        words, text_ids = _extract_words(texts)
        encoded = words.dictionary_encode()
        margins = self._margins_of(encoded.dictionary)[encoded.indices.to_numpy()]
        candidates = np.flatnonzero(margins > self._FLOOR)
        candidates = candidates[
            np.lexsort((-margins[candidates], text_ids[candidates]))
        ]
        ranks = concat_ranges(0, find_runs(text_ids[candidates])[1])
        top_margins = np.full((len(texts), 2), self._FLOOR)
        top_margins[text_ids[candidates[ranks < 2]], ranks[ranks < 2]] = margins[
            candidates[ranks < 2]
        ]
        return top_margins

    def _margins_of(self, words: pa.Array) -> np.ndarray:
        indices = pc.index_in(words, self._known).fill_null(-1).to_numpy().copy()
        cache_misses = words.filter(indices < 0)
        indices[indices < 0] = len(self._known) + np.arange(len(cache_misses))
        margins = np.append(self._margins, self._machine.margins(cache_misses))
        if len(margins) <= self._MEMORY:
            self._known, self._margins = (
                pa.concat_arrays([self._known, cache_misses]),
                margins,
            )
        return margins[indices]


def _extract_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words to score and the index of the text each one comes from.

    In addition to the individual words, each run of single characters or of fragments separated
    only by punctuation is concatenated into one extra word.
    """
    words, offsets, spaced = split_words(texts)
    text_ids = segment_ids(np.diff(offsets))
    is_single = pc.utf8_length(words).to_numpy() == 1
    is_run_start = spaced & ~(
        is_single & np.roll(is_single, 1) & (text_ids == np.roll(text_ids, 1))
    )
    starts, counts = find_runs(np.cumsum(is_run_start))
    data, bounds = to_utf8_bytes(words)
    joined = from_utf8_bytes(Ragged(data, np.append(bounds[starts], len(data)))).filter(
        counts > 1
    )
    words = pa.concat_arrays([words, joined])
    text_ids = np.append(text_ids, text_ids[starts[counts > 1]])

    is_long = pc.utf8_length(words).to_numpy() > _WINDOW
    windows = [
        [
            word[i : i + _WINDOW]
            for i in range(0, len(word) - _WINDOW // 2, _WINDOW // 2)
        ]
        for word in words.filter(is_long).to_pylist()
    ]
    windows = pa.array(windows, pa.list_(words.type))
    return (
        pa.concat_arrays([words.filter(~is_long), windows.flatten()]),
        np.append(
            text_ids[~is_long],
            text_ids[is_long][windows.value_parent_indices().to_numpy()],
        ),
    )


def _word_lists(texts: pa.Array) -> pa.Array:
    words, text_ids = _extract_words(texts)
    grouped_words = words.take(np.argsort(text_ids, kind="stable")).cast(pa.string())
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_ids, minlength=len(texts))), grouped_words
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_batch_slices(batch["text"]):
            words, text_ids = _extract_words(batch["text"][chunk])
            encoded = words.cast(pa.string()).dictionary_encode()
            bins = (
                2 * encoded.indices.to_numpy()
                + np.asarray(batch["toxic"][chunk])[text_ids]
            )
            n_clean, n_toxic = (
                np.bincount(bins, minlength=2 * len(encoded.dictionary))
                .reshape(-1, 2)
                .T
            )
            yield pa.record_batch(
                {"word": encoded.dictionary, "toxic": n_toxic, "clean": n_clean}
            )
