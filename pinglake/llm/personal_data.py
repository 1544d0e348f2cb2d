"""Detect and mask personal data (PII) by anchor expansion, in one pass and without a shuffle.

A single Aho-Corasick automaton finds every *anchor* in a text: at-signs, URL schemes, number
prefixes, and keywords such as "IBAN". Each anchor triggers small parsers that expand it to the
boundaries of an address or account number and validate the match.

The four base PII types are the leftmost, non-overlapping matches of these patterns, evaluated
separately for each type. A match that fails validation is discarded entirely.

=========  ====================================================  ==================================
``email``  ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``
``ip``     ``[0-9]+(\\.[0-9]+){3}``                               No octet above 255
``card``   ``[0-9]([ -]?[0-9])+``                                16 to 19 digits that pass Luhn
``phone``  ``\\+[0-9][ ().0-9-]+[0-9]``                           8 to 15 digits
=========  ====================================================  ==================================

Other types require a URL scheme or keyword: ``spelled_email`` (``jo [at] example [dot] org``),
``login`` (the username and password in a URL), ``cued_phone`` (a national number after "tel" or
"phone"), ``iban`` (checksum validated), ``ssn`` and ``account`` (a number after "account" or
"acct").
"""

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, struct

from pinglake.llm.identifiers import ANCHORS
from pinglake.llm.texts import apply_text_udf

PII_TYPES = tuple(ANCHORS)
BASE_PII_TYPES = ("email", "ip", "card", "phone")

_Span = tuple[str, int, int]
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def find_pii_spans(text: Column | str) -> Column:
    """Return the ``kind``, ``start`` and ``end`` of every PII span in the full text.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans are sorted in
    `PII_TYPES` order and then by start. Different types may overlap. Null text yields no spans.
    """

    def find_batch_spans(texts: pa.Array) -> pa.Array:
        return pa.array(list(_find_spans_per_text(texts)), _SPANS_TYPE)

    return apply_text_udf(
        find_batch_spans, "array<struct<kind string, start long, end long>>", text
    )


def mask_pii(documents: DataFrame) -> DataFrame:
    """Replace each `find_pii_spans` match in ``text`` with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged and use the placeholder of the earliest span, or the longest on a
    tie. If there is an ``n_chars`` column, it is updated for masked rows. No rows are dropped, and
    all other values, including null texts, are unchanged.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts, _find_spans_per_text(texts), strict=True)
        masked_texts = [
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in texts_with_spans
        ]
        return pa.array(masked_texts, pa.string())

    masked_text = apply_text_udf(mask_batch, "string", "text").alias("new")
    masked_df = documents.select(struct("*").alias("row"), masked_text)
    row = col("row").withField("text", coalesce("new", "row.text"))
    if n_chars_type := dict(documents.dtypes).get("n_chars"):
        row = row.withField(
            "n_chars", coalesce(length("new").cast(n_chars_type), "row.n_chars")
        )
    return masked_df.select(row.alias("row")).select("row.*")


def _find_spans_per_text(texts: pa.Array) -> Iterator[list[_Span]]:
    parsers_by_anchor = defaultdict(list)
    for pii_type, (anchors, parse) in ANCHORS.items():
        for anchor in anchors:
            parsers_by_anchor[anchor].append((pii_type, parse))
    automaton = ahocorasick.Automaton()
    for anchor, parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return (_find_spans(text, automaton) for text in pc.ascii_lower(texts).to_pylist())


def _find_spans(text: str, automaton: ahocorasick.Automaton) -> list[_Span]:
    """Find PII spans in linear time by skipping anchors in text a parser has already consumed."""
    spans, cursors = [], dict.fromkeys(PII_TYPES, 0)
    for last_index, (anchor_length, parsers) in automaton.iter(text):
        for pii_type, parse in parsers:
            if last_index + 1 - anchor_length >= cursors[pii_type]:
                start, cursors[pii_type] = parse(
                    text,
                    last_index + 1 - anchor_length,
                    last_index + 1,
                    cursors[pii_type],
                )
                if start is not None:
                    spans.append((pii_type, start, cursors[pii_type]))
    return sorted(spans, key=lambda span: (PII_TYPES.index(span[0]), span[1]))


def _mask_spans(text: str, spans: list[_Span]) -> str:
    parts, cursor = [], 0
    for pii_type, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{pii_type.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
