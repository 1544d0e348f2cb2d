"""Helpers for passing text columns to NumPy in bounded slices and splitting them into words."""

import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.types import DataType

from pinglake.llm.ragged import Ragged, lengths_to_offsets, find_runs

# Intermediate arrays use a few dozen times as much memory as the slice itself.
_SLICE_BYTES = 2 << 20
_UNSEEN = 255
_SPACE, _MARK, _LETTER, _IDEOGRAPH = range(4)


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    text: Column | str,
) -> Column:
    """Apply ``func`` to slices of whole, sanitized texts in an Arrow UDF of ``return_type``."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_batch_slices(texts)]
        )

    # Mark as nondeterministic so that filter pushdown does not evaluate the UDF a second time.
    return arrow_udf(apply, return_type).asNondeterministic()(sanitize_text(text))


def iter_batch_slices(
    texts: pa.Array, target_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts, each at most ``target_bytes`` excluding its last text."""
    starts, _ = find_runs(to_utf8_bytes(texts).offsets[:-1] // target_bytes)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def to_utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of the bytes of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)
    return Ragged(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def from_utf8_bytes(encoded: Ragged) -> pa.Array:
    """Build a string array from UTF-8 bytes; the inverse of `to_utf8_bytes`."""
    buffers = pa.py_buffer(encoded.offsets), pa.py_buffer(encoded.values)
    return pa.LargeStringArray.from_buffers(len(encoded.offsets) - 1, *buffers)


def as_binary(sequences: Ragged) -> pa.Array:
    """Return the raw bytes of each numeric sequence as a binary array."""
    offsets = sequences.offsets * sequences.values.itemsize
    return from_utf8_bytes(Ragged(sequences.values.view(np.uint8), offsets)).cast(
        pa.binary()
    )


def padded_code_points(words: pa.Array) -> Ragged:
    """Return each word's code points, with a space at both ends as a boundary marker."""
    lengths = pc.utf8_length(words).to_numpy()
    boundaries = np.repeat(lengths_to_offsets(lengths), 2)[1:-1]
    characters = np.insert(
        _code_points(to_utf8_bytes(words).values), boundaries, ord(" ")
    )
    return Ragged(characters.astype(np.uint64), lengths_to_offsets(lengths + 2))


def mix(hashes: np.ndarray | int, characters: np.ndarray) -> np.ndarray:
    """Extend 64-bit hashes by one character each. The high bits are the best distributed."""
    mixed = (hashes ^ characters) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> 32)


class CharacterClassCache:
    """A lookup table of character class ids that calls ``classify`` once per character."""

    def __init__(self, classify: Callable[[str], int]) -> None:
        self._classify = classify
        self._known = np.array([classify(chr(code)) for code in range(256)], np.uint8)

    def of_bytes(self, data: np.ndarray) -> np.ndarray:
        """Map each byte of valid UTF-8 to the class of the character it belongs to."""
        classes = np.frombuffer(bytearray(data).translate(self._known[:256]), np.uint8)
        non_ascii = np.flatnonzero(data >= 0x80)
        codes = _code_points(data[non_ascii])
        n_missing = int(codes.max(initial=0)) + 1 - len(self._known)
        if n_missing > 0:
            self._known = np.pad(self._known, (0, n_missing), constant_values=_UNSEEN)
        for code in np.unique(codes[self._known[codes] == _UNSEEN]):
            self._known[code] = self._classify(chr(code))
        classes[non_ascii] = np.repeat(
            self._known[codes], 2 + (codes >= 0x800) + (codes >= 0x10000)
        )
        return classes


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts. Text ``i`` has ``words[offsets[i]:offsets[i + 1]]``."""

    words: pa.Array
    offsets: np.ndarray
    # True if a word is the first in its text or is separated from the previous one by whitespace.
    spaced: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric runs. Each Chinese/Japanese character is a word."""
    data, offsets = to_utf8_bytes(pc.utf8_lower(texts))
    classes = _WORD_CLASSES.of_bytes(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[:-1] |= (classes == _IDEOGRAPH) & (data >= 0xC0)
    is_boundary[offsets] = True

    bounds = np.flatnonzero(is_boundary)
    run_classes = classes[bounds[:-1]]
    word_runs = np.flatnonzero(run_classes >= _LETTER)
    starts = bounds[word_runs]
    words = Ragged(
        data[classes >= _LETTER], lengths_to_offsets(bounds[word_runs + 1] - starts)
    )
    word_offsets = np.searchsorted(starts, offsets)
    spaced = (
        np.diff(np.cumsum(run_classes == _SPACE)[word_runs], prepend=0, append=0) > 0
    )
    spaced[word_offsets] = True
    return TokenizedTexts(from_utf8_bytes(words), word_offsets, spaced[:-1])


def word_list(text: Column | str) -> Column:
    """Return the words from `split_words` as an array column."""

    def to_word_lists(texts: pa.Array) -> pa.Array:
        words, offsets, _ = split_words(texts)
        return pa.ListArray.from_arrays(offsets, words.cast(pa.string()))

    return apply_text_udf(to_word_lists, "array<string>", text)


def _code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def _word_class(character: str) -> int:
    if character.isspace():
        return _SPACE
    if unicodedata.category(character)[0] not in "LMN":
        return _MARK
    is_ideograph = unicodedata.name(character, "").startswith(
        ("CJK", "HIRAGANA", "KATAKANA")
    )
    return _IDEOGRAPH if is_ideograph else _LETTER


_WORD_CLASSES = CharacterClassCache(_word_class)
