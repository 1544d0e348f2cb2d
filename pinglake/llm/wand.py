"""Block-max WAND, vectorized over a batch of queries.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", SIGIR 2011. Here each
document has a fixed threshold instead of a dynamic top-k threshold, and every step advances the
cursors of all queries together, which amortizes interpreter overhead over thousands of queries.
"""

import numpy as np

from pinglake.llm.ragged import concat_ranges, find_runs

_LOW_32_BITS_MASK = (1 << 32) - 1


class BlockMaxIndex:
    """Posting lists of integer impacts, with the maximum impact of each list and each block.

    Term and document IDs start at 0. Documents must be numbered in ascending order of their
    positive ``thresholds``, so a bound that is too low for one is too low for all later ones.
    """

    def __init__(
        self,
        term_ids: np.ndarray,
        doc_ids: np.ndarray,
        impacts: np.ndarray,
        thresholds: np.ndarray,
        block_size: int = 8,
    ) -> None:
        # End every list with a sentinel posting so that no cursor can run past its list.
        self._end = len(thresholds)
        n_terms = int(term_ids.max(initial=-1)) + 1
        sentinels = np.arange(n_terms) << 32 | self._end
        keys = np.append(term_ids.astype(np.int64) << 32 | doc_ids, sentinels)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._impacts = np.pad(impacts, (0, n_terms))[order]
        self._thresholds = thresholds
        self._list_starts, sizes = find_runs(self._keys >> 32)

        block_starts = np.flatnonzero(concat_ranges(0, sizes) % block_size == 0)
        self._block_max = np.maximum.reduceat(self._impacts, block_starts)
        self._block_last = np.maximum.reduceat(self._keys, block_starts)

        # A cursor packs its query ID and its posting's rank by document, so one sort orders them all.
        doc_order = np.argsort(self._keys & _LOW_32_BITS_MASK, kind="stable")
        self._places = np.argsort(doc_order)
        self._n_postings = len(term_ids)
        self._key_at = self._keys[doc_order]
        list_max = np.maximum.reduceat(self._impacts, self._list_starts)
        self._bound_at = np.repeat(list_max, sizes)[doc_order]

    def search(self, query_ids: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
        """Return (query, document, score) rows for scores that reach the document's threshold.

        The arguments list each query's distinct terms, and a score is the sum of their impacts.
        """
        hits = [np.empty((0, 3), np.int64)]
        cursors = self._cursors(query_ids, self._list_starts[term_ids])
        while len(cursors):
            cursors, step_hits = self._step(np.sort(cursors))
            hits.append(step_hits)
        return np.concatenate(hits)

    def _cursors(self, query_ids: np.ndarray, postings: np.ndarray) -> np.ndarray:
        ranks = self._places[postings]
        return (query_ids << 32 | ranks)[ranks < self._n_postings]

    def _step(self, cursors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Process one pivot per query and return the remaining cursors and the hits."""
        ranks = cursors & _LOW_32_BITS_MASK
        keys = self._key_at[ranks]
        doc_ids = keys & _LOW_32_BITS_MASK
        offsets, sizes = find_runs(cursors >> 32)

        # The pivot is the first document whose cumulative upper bound reaches its threshold.
        bounds = self._bound_at[ranks]
        bounds[offsets[1:]] -= np.add.reduceat(bounds, offsets)[:-1]
        is_candidate = np.cumsum(bounds) >= self._thresholds[doc_ids]
        pivots = np.minimum.reduceat(
            np.where(is_candidate, doc_ids, self._end), offsets
        )
        has_pivot = pivots < self._end
        after_pivot = doc_ids > np.repeat(pivots, sizes)
        next_doc_ids = np.minimum.reduceat(
            np.where(after_pivot, doc_ids, self._end), offsets
        )[has_pivot]

        active = np.flatnonzero(np.repeat(has_pivot, sizes) & ~after_pivot)
        query_ids = cursors[active] >> 32
        term_keys = keys[active] & ~_LOW_32_BITS_MASK
        pivots = pivots[has_pivot]
        offsets, sizes = find_runs(query_ids)

        # If the block-max bound is too low, skip past the earliest block end or to the next cursor.
        blocks = np.searchsorted(self._block_last, term_keys | np.repeat(pivots, sizes))
        passes_block_max = (
            np.add.reduceat(self._block_max[blocks], offsets)
            >= self._thresholds[pivots]
        )
        block_ends = np.minimum.reduceat(
            self._block_last[blocks] & _LOW_32_BITS_MASK, offsets
        )
        targets = np.where(
            passes_block_max, pivots, np.minimum(block_ends + 1, next_doc_ids)
        )

        postings = np.searchsorted(self._keys, term_keys | np.repeat(targets, sizes))
        on_pivot = self._keys[postings] & _LOW_32_BITS_MASK == np.repeat(pivots, sizes)
        scores = np.add.reduceat(self._impacts[postings] * on_pivot, offsets)
        scored = np.column_stack([query_ids[offsets], pivots, scores])
        advanced = self._cursors(query_ids, postings + on_pivot)
        return (
            np.append(advanced, cursors[after_pivot]),
            scored[scores >= self._thresholds[pivots]],
        )
