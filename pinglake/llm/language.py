"""Identify the language of web pages by Bayesian fusion of four signals.

    posterior = text likelihood x declared likelihood x host prior

- The *text* likelihood comes from a naive Bayes model of character n-grams.
- The language *declared* in the markup is weighted by how often declarations agree with the text
  across the crawl.
- The prior starts from the crawl-wide distribution, boosted for the language of the country-code
  *suffix*. It is smoothed hierarchically through the suffix and the registered domain to the
  *host*, with each level adding the votes of its pages. A page's vote depends only on its text and
  is left out of its own host prior.

The text likelihood dominates for long pages; the other signals resolve short, mixed and empty ones.
"""

import html
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    count,
    element_at,
    exp,
    get,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    substring_index,
    transform,
    when,
    zip_with,
)

from pinglake.distributed.joins import LookupTable
from pinglake.llm.ragged import segment_ids
from pinglake.llm.texts import (
    mix,
    padded_code_points,
    apply_text_udf,
    sanitize_text,
    iter_batch_slices,
    split_words,
)
from pinglake.llm.url_filter import url_host
from pinglake.workspace import stage

UNDETERMINED = "und"

# Country-code TLDs with one clearly dominant language.
_COUNTRY_SUFFIXES = {
    "ar": ("ae", "eg", "sa"),
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}
_COUNTRY_ODDS = 20.0
# Weight of the parent level's prior, as a pseudo-count of pages.
_SMOOTHING = 4.0
_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
_MAX_LANGUAGES = 256

_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[a-z/!?][^>]*+>?"
)
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
# Match the last two labels of a host, or three under a country second-level domain such as "co.uk".
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++))\z"
)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log probability per language and character n-gram hash bucket."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log likelihoods per text and language; all zero if a text has no known n-grams."""
        words, offsets, _ = split_words(texts)
        encoded = words.dictionary_encode()
        text_indices = segment_ids(np.diff(offsets))
        ngram_word_ids, buckets = _hash_ngrams(encoded.dictionary)
        totals = np.zeros((len(texts), len(self.languages)))
        word_ids = encoded.indices.to_numpy()
        for language_idx, log_probs in enumerate(self.log_probabilities):
            word_scores = np.bincount(
                ngram_word_ids, log_probs[buckets], len(encoded.dictionary)
            )
            totals[:, language_idx] = np.bincount(
                text_indices, word_scores[word_ids], len(texts)
            )
        # The n-grams overlap, so an unscaled sum would count every character several times.
        return totals / _MAX_NGRAM_LENGTH


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train a model from the n-gram counts of ``text`` per ``lang``, ignoring unlabelled rows.

    With no labelled rows, the model's only language is ``und``. Raises ``ValueError`` if there are
    more than 256 languages.
    """
    labelled = documents.select(lower("lang").alias("lang"), "text").filter(
        col("lang") != ""
    )
    language_rows = (
        labelled.select("lang").distinct().limit(_MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > _MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {_MAX_LANGUAGES} values")
    languages = sorted(language for (language,) in language_rows) or [UNDETERMINED]

    totals = (
        labelled.select(
            (_language_position(languages, col("lang")) - 1).alias("language"),
            sanitize_text("text"),
        )
        .mapInArrow(_count_ngrams, "cell long, n double")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    is_known = counts.any(axis=0)
    probs = (counts + 0.5) / (
        counts.sum(axis=1, keepdims=True) + 0.5 * max(1, is_known.sum())
    )
    return LanguageModel(languages, (np.log(probs) * is_known).astype(np.float32))


def identify_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the ``language`` of each row's ``html``, with its posterior as ``confidence``.

    Also returns ``page_id``, ``host``, ``text_language`` (the text-only prediction, if any) and
    ``declared_language`` (from the markup, if any). A null url, null html or a declared language
    unknown to the model is treated as a missing signal. Ties are broken alphabetically. Duplicate
    rows are kept and each contributes a vote; other columns are ignored.
    """
    languages = model.languages
    n = len(model.languages)
    signals = stage(_extract_language_signals(pages, model))
    declared_pos = _language_position(languages, col("declared"))
    agreement = when(col("has_text"), get("vote", (declared_pos - 1).cast("int")))
    votes, total_agreement, n_declared = signals.agg(
        _sum_vectors("vote", n), F.sum(agreement), count(agreement)
    ).first()
    crawl_prior = [(vote + 1) / (sum(votes) + n) for vote in votes]
    # Smooth the observed agreement rate with a prior of four correct declarations out of five.
    reliability = ((total_agreement or 0) + 4) / (n_declared + 5)

    hosts = LookupTable(
        stage(_compute_host_priors(signals, languages, crawl_prior)), ["host"]
    )
    host_prior = _smooth_votes(
        _subtract_votes("host_votes", "vote"), col("domain_prior")
    )
    declared_log_odds = math.log(reliability * max(1, n - 1) / (1 - reliability))
    log_posterior = zip_with(
        transform(
            "text",
            lambda score, k: score
            + declared_log_odds * (k + 1 == declared_pos).cast("int"),
        ),
        coalesce(host_prior, lit(crawl_prior)),
        lambda log_likelihood, prior: log_likelihood + log(prior),
    )
    posteriors = hosts.attach_to(signals, "left").withColumn(
        "posterior", _softmax(log_posterior)
    )
    return posteriors.select(
        "page_id",
        _most_likely_language(languages, "posterior").alias("language"),
        array_max("posterior").alias("confidence"),
        when(col("has_text"), _most_likely_language(languages, "vote")).alias(
            "text_language"
        ),
        col("declared").alias("declared_language"),
        "host",
    )


def _extract_language_signals(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Extract each page's host, declared language, ``text`` log likelihoods and ``vote``."""

    def score_texts(texts: pa.Array) -> pa.Array:
        unescaped = pa.array(map(html.unescape, texts.to_pylist()), pa.large_string())
        return pa.array(model.log_likelihoods(unescaped).tolist())

    markup = sanitize_text("html")
    # Also strip numeric entities of 20+ digits, which are invalid and too long to convert.
    visible_text = regexp_replace(markup, _MARKUP_PATTERN + r"|&#\d{20,}", " ")
    declarations = (
        _first_match(markup, pattern) for pattern in _LANGUAGE_DECLARATION_PATTERNS
    )
    host = regexp_replace(url_host("url"), r"(?s)\A.*@|\.?(?::\d*)?\z", "")
    signals = pages.select(
        "page_id",
        nullif(host, lit("")).alias("host"),
        lower(coalesce(*declarations)).alias("declared"),
        apply_text_udf(score_texts, "array<double>", visible_text).alias("text"),
    ).withColumn("has_text", array_min("text") < 0)
    zero_vote = lit([0.0] * len(model.languages))
    vote = when(col("has_text"), _softmax(col("text"))).otherwise(zero_vote)
    return signals.withColumn("vote", vote)


def _compute_host_priors(
    signals: DataFrame, languages: list[str], crawl_prior: list[float]
) -> DataFrame:
    """Compute each host's vote totals and a leave-one-out domain prior from the other hosts."""
    n = len(languages)
    hosts = stage(
        signals.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(_sum_vectors("vote", n).alias("host_votes"))
        .withColumn(
            "domain", coalesce(_first_match(col("host"), _DOMAIN_PATTERN), "host")
        )
        .withColumn("suffix", substring_index("host", ".", -1))
    )
    with_totals = hosts
    for level in ("domain", "suffix"):
        totals = stage(
            hosts.groupBy(level).agg(
                _sum_vectors("host_votes", n).alias(f"{level}_votes")
            )
        )
        with_totals = LookupTable(totals, [level]).attach_to(with_totals)

    suffix_matches = (
        col("suffix").isin(*_COUNTRY_SUFFIXES.get(language, ()))
        for language in languages
    )
    boosted_prior = (
        when(is_match, prob * _COUNTRY_ODDS).otherwise(prob)
        for is_match, prob in zip(suffix_matches, crawl_prior, strict=True)
    )
    return (
        with_totals.withColumn("prior", _normalise(array(*boosted_prior)))
        .withColumn(
            "prior",
            _smooth_votes(
                _subtract_votes("suffix_votes", "domain_votes"), col("prior")
            ),
        )
        .withColumn(
            "prior",
            _smooth_votes(_subtract_votes("domain_votes", "host_votes"), col("prior")),
        )
        .select("host", "host_votes", col("prior").alias("domain_prior"))
    )


def _first_match(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))


def _sum_vectors(vector_col: str, n: int) -> Column:
    return array(*(coalesce(F.sum(col(vector_col)[k]), lit(0.0)) for k in range(n)))


def _subtract_votes(total_col: str, excluded_col: str) -> Column:
    return zip_with(
        total_col,
        excluded_col,
        lambda total, excluded: greatest(total - excluded, lit(0.0)),
    )


def _smooth_votes(votes: Column, parent_prior: Column) -> Column:
    return _normalise(
        zip_with(votes, parent_prior, lambda vote, prior: vote + _SMOOTHING * prior)
    )


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        return aggregate(
            values,
            lit(0.0),
            lambda total, weight: total + weight,
            lambda total: transform(values, lambda weight: weight / total),
        )

    # Bind the weights to a lambda variable via a one-element array so they are evaluated only once.
    return transform(array(weights), divide_by_sum)[0]


def _softmax(logits: Column) -> Column:
    def exponentiate(values: Column) -> Column:
        max_logits = array_repeat(array_max(values), size(values))
        return zip_with(
            values, max_logits, lambda logit, max_logit: exp(logit - max_logit)
        )

    return _normalise(transform(array(logits), exponentiate)[0])


def _language_position(languages: list[str], language: Column) -> Column:
    """Return the 1-based position of ``language`` in ``languages``, or 0 if not found."""
    return coalesce(array_position(lit(languages), language), lit(0))


def _most_likely_language(languages: list[str], probs_col: str) -> Column:
    return element_at(
        lit(languages), array_position(probs_col, array_max(probs_col)).cast("int")
    )


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of each n-gram, including word boundary markers."""
    code_points, offsets = padded_code_points(words)
    word_indices = segment_ids(np.diff(offsets)).astype(np.int32)
    hashes = np.ones(len(code_points), np.uint64)
    ngrams = []
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = mix(hashes[: len(code_points[shift:])], code_points[shift:])
        in_same_word = word_indices[: len(hashes)] == word_indices[shift:]
        buckets = (hashes >> (64 - _BUCKET_BITS)).astype(np.int32)
        ngrams.append((word_indices[shift:][in_same_word], buckets[in_same_word]))
    return tuple(map(np.concatenate, zip(*ngrams, strict=True)))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count one partition's n-grams by ``cell``, a packed (language index, hash bucket) key."""
    counts = np.zeros(0)
    for languages, texts in (batch.columns for batch in batches):
        for batch_slice in iter_batch_slices(texts):
            words, offsets, _ = split_words(texts[batch_slice])
            encoded = words.dictionary_encode()
            language_indices = np.repeat(
                languages[batch_slice].to_numpy(), np.diff(offsets)
            )
            pairs, pair_counts = np.unique(
                language_indices << 32 | encoded.indices.to_numpy(), return_counts=True
            )
            pair_indices, buckets = _hash_ngrams(
                encoded.dictionary.take(pairs & 0xFFFFFFFF)
            )
            slice_counts = np.bincount(
                (pairs >> 32 << _BUCKET_BITS)[pair_indices] | buckets,
                pair_counts[pair_indices],
            )
            counts = np.pad(counts, (0, max(0, len(slice_counts) - len(counts))))
            counts[: len(slice_counts)] += slice_counts
    yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})
