"""A support vector machine on the gap-weighted subsequence kernel, using Nyström landmarks.

See Lodhi et al., "Text Classification using String Kernels", 2002, and Williams and Seeger, "Using
the Nyström Method to Speed Up Kernel Machines", 2001. Two words are similar if they share
characters in the same order. A gap only reduces a subsequence's weight, so ``idi_ot`` and
``idiiot`` stay close to ``idiot``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pinglake.llm.ragged import segment_ids, concat_ranges, find_runs
from pinglake.llm.texts import mix, padded_code_points, iter_batch_slices

# Subsequence lengths, including the boundary markers at both ends of a word.
_SUBSEQUENCE_LENGTHS = (3, 4)
_MAX_SKIPS = 2
_DECAY = 0.7
# Number of hash bits used to map a subsequence to a feature id.
_HASH_BITS = 22
_SLICE_BYTES = 1 << 14


class _SparseFeatures(NamedTuple):
    """A sparse COO matrix with one L2-normalised row per word and one column per subsequence."""

    words: np.ndarray
    subsequences: np.ndarray
    weights: np.ndarray


class KernelMachine:
    """The decision function ``sum(coefficient * kernel(word, landmark)) + bias``.

    The kernel is an inner product over subsequences, so the landmarks are pre-aggregated into one
    weight per subsequence. The cost of scoring a word is independent of the number of landmarks.
    """

    def __init__(
        self, landmarks: pa.Array, coefficients: np.ndarray, bias: float
    ) -> None:
        self.landmarks = landmarks
        self.coefficients = coefficients
        self.bias = bias
        self._folded: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return vars(self) | {"_folded": None}

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return each word's decision value: >= 1 is confidently positive, <= -1 negative."""
        if self._folded is None:
            landmarks, subsequences, weights = _extract_features(self.landmarks)
            weights = weights * self.coefficients[landmarks]
            self._folded = np.bincount(subsequences, weights, 1 << _HASH_BITS).astype(
                np.float32
            )
        margins = np.full(len(words), self.bias, np.float64)
        for chunk, (rows, subsequences, weights) in _iter_feature_batches(words):
            contributions = weights * self._folded[subsequences]
            margins[chunk] += np.bincount(rows, contributions, chunk.stop - chunk.start)
        return margins


def kernel_matrix(words: pa.Array, landmarks: pa.Array) -> np.ndarray:
    """Compute the normalised kernel between every word and every landmark."""
    landmark_features = _extract_features(landmarks)
    order = np.argsort(landmark_features.subsequences, kind="stable")
    columns, landmark_hashes, landmark_weights = (
        column[order] for column in landmark_features
    )
    matrix = np.zeros((len(words), len(landmarks)))
    for chunk, (rows, subsequences, weights) in _iter_feature_batches(words):
        starts = np.searchsorted(landmark_hashes, subsequences)
        counts = np.searchsorted(landmark_hashes, subsequences, side="right") - starts
        matches = concat_ranges(starts, counts)
        flat_indices = np.repeat(rows, counts) * len(landmarks) + columns[matches]
        products = np.repeat(weights, counts) * landmark_weights[matches]
        matrix[chunk].flat = np.bincount(flat_indices, products, matrix[chunk].size)
    return matrix


def fit_machine(
    words: pa.Array, labels: np.ndarray, costs: np.ndarray, landmarks: pa.Array
) -> KernelMachine:
    """Fit an SVM with squared hinge loss to words whose ``labels`` are 1 or -1."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel_matrix(landmarks, landmarks))
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    solution = _solve_primal(
        _NystromFeatures(words, landmarks, whitening), labels, costs
    )
    return KernelMachine(landmarks, whitening @ solution[:-1], float(solution[-1]))


class _NystromFeatures:
    """The matrix ``kernel(words, landmarks) @ whitening``, followed by a bias column of ones.

    Most words share no subsequence with most landmarks, so only nonzero kernel entries are stored.
    """

    def __init__(
        self, words: pa.Array, landmarks: pa.Array, whitening: np.ndarray
    ) -> None:
        self._basis = np.pad(whitening, (0, 1))
        self._basis[-1, -1] = 1
        self.width = self._basis.shape[1]
        self._blocks = []
        for chunk in iter_batch_slices(words, _SLICE_BYTES):
            block = np.insert(
                kernel_matrix(words[chunk], landmarks), len(landmarks), 1, axis=1
            )
            rows, columns = np.nonzero(block)
            values = block[rows, columns].astype(np.float32)
            columns = columns.astype(np.min_scalar_type(len(landmarks)))
            self._blocks.append((chunk, *find_runs(rows), columns, values))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        coefficients = self._basis @ weights
        products = [
            np.add.reduceat(values * coefficients.take(columns), starts)
            for _, starts, _, columns, values in self._blocks
        ]
        return np.concatenate(products)

    def moments(
        self, row_weights: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sum ``weight * outer(row, row)`` and ``weight * label * row`` over all rows."""
        size = len(self._basis)
        gram, rhs = np.zeros((size, size)), np.zeros(size)
        for chunk, starts, counts, columns, values in self._blocks:
            rows = np.flatnonzero(row_weights[chunk])
            entries = concat_ranges(starts[rows], counts[rows])
            block = np.zeros((len(rows), size))
            block[segment_ids(counts[rows]), columns[entries]] = values[entries]
            scaled = block.T * row_weights[chunk][rows]
            gram += scaled @ block
            rhs += scaled @ labels[chunk][rows]
        return self._basis.T @ gram @ self._basis, rhs @ self._basis


def _solve_primal(
    features: _NystromFeatures, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Solve by Newton's method, repeating ridge regression on margin violators to convergence."""

    def loss(weights: np.ndarray, margins: np.ndarray) -> float:
        return weights @ weights + costs @ np.maximum(1 - labels * margins, 0) ** 2

    weights, margins = np.zeros(features.width), np.zeros(len(labels))
    hessian = np.eye(features.width)
    rhs = np.zeros(features.width)
    previous_costs = 0
    while True:
        # Only the words that have crossed the margin since the last step change the regression.
        active_costs = costs * (labels * margins < 1)
        hessian_delta, rhs_delta = features.moments(
            active_costs - previous_costs, labels
        )
        hessian = hessian + hessian_delta
        rhs = rhs + rhs_delta
        previous_costs = active_costs
        step = np.linalg.solve(hessian, rhs) - weights
        margin_delta = features.times(step)
        previous_loss = loss(weights, margins)
        while loss(weights + step, margins + margin_delta) > previous_loss:
            step, margin_delta = step / 2, margin_delta / 2
        weights, margins = weights + step, margins + margin_delta
        if previous_loss - loss(weights, margins) <= 1e-6 * previous_loss:
            return weights


def _iter_feature_batches(words: pa.Array) -> Iterator[tuple[slice, _SparseFeatures]]:
    return (
        (chunk, _extract_features(words[chunk]))
        for chunk in iter_batch_slices(words, _SLICE_BYTES)
    )


def _extract_features(words: pa.Array) -> _SparseFeatures:
    padded = padded_code_points(words)
    word_ids = segment_ids(padded.lengths)
    remaining = padded.offsets[word_ids + 1] - np.arange(len(word_ids))
    characters = np.pad(padded.values, (0, max(_SUBSEQUENCE_LENGTHS) + _MAX_SKIPS))
    row_keys = word_ids.astype(np.uint64) << (_HASH_BITS + 2)

    # One array per gap pattern, holding the hash of the subsequence starting at each position.
    gap_patterns, keys = [(0, mix(1, padded.values))], []
    for length in range(2, max(_SUBSEQUENCE_LENGTHS) + 1):
        gap_patterns = [
            (skips, mix(hashes, characters[length - 1 + skips :][: len(hashes)]))
            for previous_skips, hashes in gap_patterns
            for skips in range(previous_skips, _MAX_SKIPS + 1)
        ]
        if length in _SUBSEQUENCE_LENGTHS:
            keys += [
                (row_keys | hashes >> (64 - _HASH_BITS) << 2 | skips)[
                    remaining >= length + skips
                ]
                for skips, hashes in gap_patterns
            ]

    keys = np.sort(np.concatenate(keys).view(np.int64))
    starts, _ = find_runs(keys >> 2)
    weights = np.add.reduceat((_DECAY ** np.arange(4))[keys & 3], starts)
    flat_indices = keys[starts] >> 2
    rows = flat_indices >> _HASH_BITS
    weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
    return _SparseFeatures(rows, flat_indices & ((1 << _HASH_BITS) - 1), weights)
