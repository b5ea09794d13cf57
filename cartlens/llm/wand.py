"""A BM25 inverted index that uses block-max WAND to find every item that meets its score threshold.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011. The maximum possible score
varies widely between items, so each has its own threshold. Posting weights are normalized by that
threshold, which gives all items a common threshold of 1 and keeps pruning exact.
"""

from __future__ import annotations

from bisect import bisect_left
from operator import attrgetter

import numpy as np
import pandas as pd

from cartlens.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_bounds

K1, B = 1.2, 0.75
BLOCK_SIZE = 64
# Slightly below 1, so that floating-point summation order cannot drop an item exactly at its threshold.
NORMALIZED_THRESHOLD = 1 - 1e-9
_EXHAUSTED = np.iinfo(np.int64).max


class _Cursor:
    """A cursor over the posting list of one term."""

    def __init__(self, index: Bm25Index, term_id: int) -> None:
        self._index = index
        self._place, self._end = index.postings.offsets[term_id : term_id + 2].tolist()
        self._block, self._last_block = index.block_ends.offsets[
            term_id : term_id + 2
        ].tolist()
        self.bound = float(index.term_bounds[term_id])
        self.item = int(index.postings.values[self._place])

    def weight(self) -> float:
        return float(self._index.weights[self._place])

    def block_at(self, item: int) -> tuple[float, int]:
        """Advance to the block that would contain ``item``, and return its maximum weight and the first item past it."""
        ends = self._index.block_ends.values
        self._block = bisect_left(ends, item, self._block, self._last_block)
        if self._block == self._last_block:
            return 0.0, _EXHAUSTED
        return float(self._index.block_bounds[self._block]), int(ends[self._block]) + 1

    def skip_to(self, item: int) -> None:
        items = self._index.postings.values
        self._place = bisect_left(items, item, self._place, self._end)
        self.item = int(items[self._place]) if self._place < self._end else _EXHAUSTED


class Bm25Index:
    """A BM25 index over ``items``, which must be non-empty rows of term hashes.

    An item's threshold is the fraction ``share`` of its score when queried with itself. It is capped at the
    score of ``term_cap`` of its average terms, so that an excerpt of a long item still matches.
    """

    def __init__(
        self, items: Ragged, share: float, term_cap: float, block_size: int = BLOCK_SIZE
    ) -> None:
        terms, term_ids = np.unique(items.values, return_inverse=True)
        posting_keys, term_freqs = np.unique(
            term_ids * len(items) + items.row_numbers(), return_counts=True
        )
        self._terms = pd.Index(terms)
        self.postings = postings = Ragged(
            posting_keys % len(items), run_bounds(posting_keys // len(items))
        )

        idf = np.log1p((len(items) - postings.lengths + 0.5) / (postings.lengths + 0.5))
        length_norm = (
            K1 * (1 - B + B * items.lengths / items.lengths.mean())[postings.values]
        )
        scores = (
            np.repeat(idf, postings.lengths)
            * term_freqs
            * (K1 + 1)
            / (term_freqs + length_norm)
        )
        self.thresholds = np.bincount(postings.values, scores) * np.minimum(
            share, term_cap / items.lengths
        )
        self.weights = scores / self.thresholds[postings.values]

        block_counts = -(-postings.lengths // block_size)
        block_starts = np.repeat(
            postings.offsets[:-1], block_counts
        ) + block_size * concat_ranges(0, block_counts)
        self.block_ends = Ragged(
            np.maximum.reduceat(postings.values, block_starts),
            lengths_to_offsets(block_counts),
        )
        self.block_bounds = np.maximum.reduceat(self.weights, block_starts)
        self.term_bounds = np.maximum.reduceat(self.weights, postings.offsets[:-1])

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term id of each hash, or -1 if it is not in the index."""
        return self._terms.get_indexer(hashes)

    def search(self, term_ids: np.ndarray) -> list[tuple[int, float]]:
        """Return the row index and BM25 score of each item that meets its threshold for the query ``term_ids``."""
        cursors = [_Cursor(self, term_id) for term_id in set(term_ids.tolist())]
        hits = []
        while leading := _cursors_up_to_pivot(cursors):
            pivot = leading[-1].item
            block_bounds, block_ends = zip(
                *(cursor.block_at(pivot) for cursor in leading)
            )
            if sum(block_bounds) < NORMALIZED_THRESHOLD:
                next_item = (
                    cursors[len(leading)].item
                    if len(leading) < len(cursors)
                    else _EXHAUSTED
                )
                target = min(*block_ends, next_item)
            elif leading[0].item < pivot:
                target = pivot
            else:
                normalized_score = sum(cursor.weight() for cursor in leading)
                if normalized_score >= NORMALIZED_THRESHOLD:
                    hits.append(
                        (pivot, normalized_score * float(self.thresholds[pivot]))
                    )
                target = pivot + 1
            for cursor in leading:
                cursor.skip_to(target)
        return hits

    def search_spans(
        self, term_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list[tuple[int, int, float]]:
        """Run ``search`` for each query ``term_ids[start:end]``, returning (query index, item, score) tuples.

        The first pivot check is vectorized across all queries. Most have no pivot and are pruned at that step.
        """
        bounds = np.concatenate([[0], np.cumsum(self.term_bounds[term_ids])])
        tolerance = 1e-12 * bounds[-1]
        candidates = np.flatnonzero(
            bounds[ends] - bounds[starts] + tolerance >= NORMALIZED_THRESHOLD
        ).tolist()
        return [
            (query, *hit)
            for query in candidates
            for hit in self.search(term_ids[starts[query] : ends[query]])
        ]


def _cursors_up_to_pivot(cursors: list[_Cursor]) -> list[_Cursor]:
    """Sort the cursors in place and return those at or before the pivot.

    The pivot is the first item at which the cumulative upper bound reaches the threshold.
    """
    cursors.sort(key=attrgetter("item"))
    upper_bound = 0.0
    for cursor in cursors:
        upper_bound += cursor.bound
        if upper_bound >= NORMALIZED_THRESHOLD and cursor.item != _EXHAUSTED:
            return [other for other in cursors if other.item <= cursor.item]
    return []
