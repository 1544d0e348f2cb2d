"""Vectorized byte-level BPE for batches of text, using rank-synchronous merging.

A batch's distinct pre-tokens are stored in one ragged array of symbols. Each iteration merges all
occurrences of the lowest-ranked pair within each pre-token and removes pre-tokens with no remaining
merges from the active set. Token IDs match those of the ``tokenizers`` library.
"""

import json
import re
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from pinglake.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, find_runs
from pinglake.llm.texts import CharacterClassCache, from_utf8_bytes, to_utf8_bytes

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
# Contraction suffixes that form a single pre-token with their leading apostrophe.
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
# Sentinel for a failed lookup: -1 cast to uint32, which ranks after every valid merge.
_NO_MERGE = np.uint32(0xFFFFFFFF)


class BytePairEncoder:
    """Byte-level BPE tokenizer built from the contents of a ``tokenizer.json``.

    Added tokens such as ``<|endoftext|>`` are recognised in the input but never inserted.
    Unsupported tokenizer configurations raise a ``ValueError``.
    """

    def __init__(self, description: str) -> None:
        config = json.loads(description)
        _validate_byte_level_config(config)
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        merge_rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        left_ids, right_ids, merged_ids = (
            np.array(merge_rules, np.int32).reshape(-1, 3).T
        )

        self.added_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.vocabulary_size = max([*vocab.values(), *self.added_ids.values()]) + 1
        rank_by_id = np.full(self.vocabulary_size, -1)
        rank_by_id[merged_ids] = np.arange(len(merged_ids))
        if (
            np.maximum(rank_by_id[left_ids], rank_by_id[right_ids])
            >= np.arange(len(merged_ids))
        ).any():
            raise ValueError(
                "Every merge must rank after the merges that make its two parts"
            )

        alphabet = _byte_alphabet()
        self._byte_ids = np.array(
            [vocab[character] for character in alphabet], np.int32
        )
        self._pairs = pd.Index(_pair_keys(left_ids, right_ids))
        self._merged_ids = merged_ids.copy()
        bigrams = {pair for token in vocab for pair in pairwise(token)}
        self._may_join = np.array(
            [[(a, b) in bigrams for b in alphabet] for a in alphabet]
        )
        self._classes = CharacterClassCache(_character_class)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pre_tokens, tokens = self._tokenize(texts)
        return np.diff(
            lengths_to_offsets(tokens.lengths[pre_tokens.values])[pre_tokens.offsets]
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token IDs for each text."""
        pre_tokens, tokens = self._tokenize(texts)
        token_ids, offsets = tokens.take(pre_tokens.values)
        return Ragged(token_ids, offsets[pre_tokens.offsets])

    def _tokenize(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return dictionary-encoded pre-tokens per text and token IDs per dictionary entry."""
        data, offsets = to_utf8_bytes(texts)
        bounds = self._pre_token_bounds(data, offsets)
        encoded = from_utf8_bytes(Ragged(data, bounds)).dictionary_encode()
        tokens = self._merge_parts(to_utf8_bytes(encoded.dictionary))

        indices = encoded.indices.to_numpy()
        for content, token_id in self.added_ids.items():
            if (index := pc.index(encoded.dictionary, content).as_py()) >= 0:
                indices = np.where(indices == index, len(tokens.lengths), indices)
                token_ids = np.append(tokens.values, np.int32(token_id))
                tokens = Ragged(token_ids, np.append(tokens.offsets, len(token_ids)))
        return Ragged(indices, np.searchsorted(bounds, offsets)), tokens

    def _pre_token_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the byte-level split pattern's boundary offsets from character classes."""
        content = data.tobytes()
        added_spans = self._added_spans(content, offsets)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[offsets] = True
        is_hard_boundary[added_spans] = True

        classes = self._classes.of_bytes(data)
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before text; a plain space attaches to that text.
        after_space = 1 + np.flatnonzero(
            (classes[:-1] == _SPACE) & is_boundary[1:-1] & ~is_hard_boundary[1:-1]
        )
        last_space = after_space - 1
        while (is_continuation_byte := data[last_space] >> 6 == 0b10).any():
            last_space -= is_continuation_byte
        is_boundary[last_space] = True
        is_boundary[after_space] = data[last_space] != ord(" ")

        for start in np.flatnonzero((data == ord("'")) & is_boundary[:-1]).tolist():
            contraction = _CONTRACTION.match(content, start)
            if (
                contraction
                and not is_hard_boundary[start + 1]
                and not is_hard_boundary[contraction.end() - 1]
            ):
                is_boundary[start + 1], is_boundary[contraction.end()] = False, True
        for start, end in added_spans:
            is_boundary[start + 1 : end] = False
        return np.flatnonzero(is_boundary)

    def _added_spans(self, content: bytes, offsets: np.ndarray) -> np.ndarray:
        present_tokens = [
            token for token in map(str.encode, self.added_ids) if token in content
        ]
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(present_tokens, key=len, reverse=True)))
        )
        text_bounds = pairwise(offsets.tolist()) if present_tokens else ()
        spans = [
            match.span()
            for bounds in text_bounds
            for match in pattern.finditer(content, *bounds)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _merge_parts(self, pre_tokens: Ragged) -> Ragged:
        """Apply BPE, first splitting at byte pairs found in no token to reduce merge iterations."""
        data, offsets = pre_tokens
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._may_join[data[:-1], data[1:]]
        is_boundary[offsets] = True
        token_ids = self._merge(
            Ragged(self._byte_ids[data], np.flatnonzero(is_boundary))
        )
        is_token_start = token_ids >= 0
        return Ragged(
            token_ids[is_token_start], lengths_to_offsets(is_token_start)[offsets]
        )

    def _merge(self, sequences: Ragged) -> np.ndarray:
        """Apply merges and return the ID of the token starting at each position, or -1 if none."""
        symbols = sequences.values
        lengths = sequences.lengths
        token_ids = symbols.copy()
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = self._ranks(symbols, positions)
        while len(symbols):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            is_active = min_ranks != _NO_MERGE
            keep_mask = np.repeat(is_active, lengths)
            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )

            token_ids[positions[pair_starts]] = symbols[pair_starts] = self._merged_ids[
                ranks[pair_starts]
            ]
            token_ids[positions[pair_starts + 1]] = -1
            keep_mask[pair_starts + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[pair_starts] = is_stale[pair_starts - 1] = True

            lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32)[
                is_active
            ]
            keep_indices = np.flatnonzero(keep_mask)
            symbols = symbols[keep_indices]
            positions = positions[keep_indices]
            ranks = ranks[keep_indices]
            stale_indices = np.flatnonzero(is_stale[keep_indices])
            ranks[stale_indices] = self._ranks(symbols, stale_indices)
        return token_ids

    def _ranks(self, symbols: np.ndarray, pair_starts: np.ndarray) -> np.ndarray:
        keys = _pair_keys(
            symbols[pair_starts], symbols.take(pair_starts + 1, mode="clip")
        )
        return self._pairs.get_indexer(keys).astype(np.uint32)


def _pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return left_ids.astype(np.int64) << 32 | right_ids


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in each overlapping run, as in ``aaaa``, starting with the leftmost."""
    _, run_lengths = find_runs(pair_starts - np.arange(len(pair_starts)))
    return pair_starts[concat_ranges(0, run_lengths) & 1 == 0]


def _character_class(character: str) -> int:
    """Classify a character with the library's pre-tokenizer to match its Unicode version."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE


def _byte_alphabet() -> list[str]:
    """Map bytes to vocabulary characters: printable ones unchanged, the rest from U+0100 onward."""
    alphabet = set(ByteLevel.alphabet())
    placeholders = map(chr, range(0x100, 0x200))
    return [
        chr(byte) if chr(byte) in alphabet else next(placeholders)
        for byte in range(256)
    ]


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(
            "Only byte-level BPE with the standard split and no normalizer is known"
        )
