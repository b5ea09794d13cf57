"""DivideSkip T-occurrence search: find the sets that appear in at least T of a query's posting lists.

See Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches", 2008.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from heapq import heapify, heappop, heappush

import numpy as np

from cartlens.llm.ragged import Ragged, search_sorted, run_bounds

# Cost of a binary search probe relative to a heap operation. It is low because NumPy vectorizes the probes.
PROBE_COST = 0.002


def merge_skip(posting_lists: list[list[int]], min_count: int) -> dict[int, int]:
    """Return counts for IDs found in at least ``min_count`` lists. Each list must be ascending and non-empty."""
    heap = [
        (postings[0], list_idx, 0) for list_idx, postings in enumerate(posting_lists)
    ]
    heapify(heap)
    counts = {}
    while len(heap) >= min_count:
        min_id, popped = heap[0][0], []
        while heap and heap[0][0] == min_id:
            popped.append(heappop(heap))
        if len(popped) >= min_count:
            counts[min_id], target = len(popped), min_id + 1
        else:
            # IDs below the remaining heap minimum can only occur in the popped lists, too few to reach min_count.
            while len(popped) < min_count - 1:
                popped.append(heappop(heap))
            target = heap[0][0]
        for _, list_idx, pos in popped:
            postings = posting_lists[list_idx]
            pos = bisect_left(postings, target, pos)
            if pos < len(postings):
                heappush(heap, (postings[pos], list_idx, pos))
    return counts


class InvertedLists:
    """Inverted index that maps each element in ``sets`` to the sorted indices of the rows containing it."""

    def __init__(self, sets: Ragged) -> None:
        self._size = len(sets)
        order = np.argsort(sets.values, kind="stable")
        self._lists = Ragged(sets.row_numbers()[order], run_bounds(sets.values[order]))
        self._elements = sets.values[order[self._lists.offsets[:-1]]]
        self._lengths = self._lists.lengths
        # Flatten the posting lists into one sorted array so a single binary search call can probe many lists.
        self._entries = self._lists.row_numbers() * self._size + self._lists.values

    def search(
        self, query: np.ndarray, min_overlap: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows sharing at least ``min_overlap`` (>= 1) elements with ``query``, and their overlap counts."""
        positions, found = search_sorted(self._elements, query)
        list_ids = positions[found]
        if len(list_ids) < min_overlap:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        list_ids = list_ids[np.argsort(-self._lengths[list_ids], kind="stable")]
        num_long = min(
            int(min_overlap / (PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1)),
            min_overlap - 1,
        )
        long_list_ids = list_ids[:num_long]
        short_list_ids = list_ids[num_long:]

        counts = merge_skip(
            [rows.tolist() for rows in self._lists.take(short_list_ids)],
            min_overlap - num_long,
        )
        rows = np.fromiter(counts, np.int64)
        overlaps = np.fromiter(counts.values(), np.int64)
        overlaps += search_sorted(
            self._entries, long_list_ids[:, None] * self._size + rows
        )[1].sum(axis=0)
        return rows[overlaps >= min_overlap], overlaps[overlaps >= min_overlap]
