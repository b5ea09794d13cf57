"""Byte-level prediction by partial matching (PPM) with a static model.

A byte is coded in the longest context in which it was seen, after an escape from each longer one. Escapes
follow method C (Moffat, "Implementing the PPM Data Compression Scheme", 1990) with full exclusion, so the
probabilities of the 256 bytes sum to one and a text's cost is its exact code length.

An n-gram is a byte and its preceding context, packed into one integer with that byte as the least significant.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cartlens.llm.ragged import Ragged, search_sorted, run_bounds

MAX_ORDER = 6
# This byte never occurs in UTF-8, so it is safe to use as start-of-text padding.
_START = 0xFF


def _last_bytes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * n_bytes) - 1)


def extract_byte_ngrams(texts: Ragged, order: int) -> np.ndarray:
    """Return the packed n-gram ending at each byte of ``texts``, with ``order`` bytes of context."""
    padded = np.concatenate([np.zeros(8, np.uint8), texts.values])
    ngrams = np.ndarray(len(texts.values), ">i8", padded, offset=1, strides=1).astype(
        np.int64
    )
    for position in range(order):
        ngrams[texts.offsets[:-1][texts.lengths > position] + position] |= (
            ~_START << 8 * position
        )
    return _last_bytes(ngrams, order + 1)


@dataclass(frozen=True)
class _Level:
    """One level of the context tree: the contexts of one length and their observed n-grams, sorted ascending."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    symbols: np.ndarray
    # Total count of this context's symbols in its parent context. They are all excluded after an escape.
    totals_in_parent: np.ndarray


class ContextTree:
    """PPM model of one language, with contexts of up to ``order`` bytes. A context's parent is one byte shorter."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._levels: list[_Level] = []
        for depth in range(order + 1):
            suffixes, inverse = np.unique(
                _last_bytes(ngrams, depth + 1), return_inverse=True
            )
            freqs = np.bincount(inverse, counts)
            parent_freqs = np.zeros(len(suffixes))
            if depth:
                parent = self._levels[-1]
                parent_freqs = parent.counts[
                    np.searchsorted(parent.grams, _last_bytes(suffixes, depth))
                ]
            nodes = Ragged(suffixes, run_bounds(suffixes >> 8))
            contexts = suffixes[nodes.offsets[:-1]] >> 8
            self._levels.append(
                _Level(
                    suffixes,
                    freqs,
                    contexts,
                    nodes.sums(freqs),
                    nodes.lengths,
                    nodes.sums(parent_freqs),
                )
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        probs = np.ones(len(ngrams))
        excluded_total = np.zeros(len(ngrams))
        excluded_symbols = np.zeros(len(ngrams))
        is_uncoded = np.ones(len(ngrams), bool)
        for depth, level in reversed(list(enumerate(self._levels))):
            rows = np.flatnonzero(is_uncoded)
            nodes, has_context = search_sorted(
                level.contexts, _last_bytes(ngrams[rows] >> 8, depth)
            )
            rows = rows[has_context]
            nodes = nodes[has_context]
            escapes = level.symbols[nodes] - excluded_symbols[rows]
            indices, seen = search_sorted(
                level.grams, _last_bytes(ngrams[rows], depth + 1)
            )
            weights = np.where(seen, level.counts[indices], escapes)
            totals = level.totals[nodes] - excluded_total[rows]
            # A context whose symbols are all excluded is skipped at no cost, like an unseen context.
            probs[rows] *= np.divide(
                weights, totals + escapes, out=np.ones(len(rows)), where=escapes > 0
            )
            excluded_total[rows], excluded_symbols[rows] = (
                level.totals_in_parent[nodes],
                level.symbols[nodes],
            )
            is_uncoded[rows[seen]] = False
        probs[is_uncoded] /= 256 - excluded_symbols[is_uncoded]
        return -np.log2(probs)
