"""Vectorized 64-bit hashing of the words and word n-grams in a batch of texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlens.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

_NOT_SPACE = ~np.isin(np.arange(256), list(string.whitespace.encode()))
_ALPHANUMERIC = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
) | (np.arange(256) > 127)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The odd 64-bit integer nearest to 2^64 divided by the golden ratio.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijection in which every input bit affects every output bit."""
    mixed = values.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty span ``data[start:end]`` in eight-byte blocks."""
    windows = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )

    def hash_blocks(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(windows[pos] & _LOW_BYTES[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64)
        )

    hashes = hash_blocks(starts, ends - starts)
    long = np.flatnonzero(ends - starts > 8)
    n_tail = (ends[long] - starts[long] - 1) // 8
    pos = np.repeat(starts[long], n_tail) + 8 * concat_ranges(1, n_tail)
    hashes[long] += Ragged(pos, lengths_to_offsets(n_tail)).sums(
        hash_blocks(pos, np.repeat(ends[long], n_tail) - pos)
    )
    return hashes


def _hash_runs(texts: Ragged, is_token_byte: np.ndarray) -> Ragged:
    """Hash each run of consecutive bytes accepted by the ``is_token_byte`` lookup table."""
    in_token = np.concatenate([[False], is_token_byte[texts.values], [False]])
    is_continuation = in_token[:-1] & in_token[1:]
    is_continuation[texts.offsets] = False
    starts = np.flatnonzero(in_token[1:] & ~is_continuation)
    ends = np.flatnonzero(in_token[:-1] & ~is_continuation)
    return Ragged(
        hash_spans(texts.values, starts, ends), np.searchsorted(starts, texts.offsets)
    )


def hash_whitespace_tokens(texts: pa.Array) -> Ragged:
    """Lowercase A-Z, split on ASCII whitespace and hash each token."""
    return _hash_runs(Ragged.of_bytes(pc.ascii_lower(texts)), _NOT_SPACE)


def hash_alphanumeric_tokens(texts: pa.Array) -> Ragged:
    """Hash lowercased runs of letters and digits in any script. Each Chinese or Japanese character is one token."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    texts = pc.replace_substring_regex(
        texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    return _hash_runs(Ragged.of_bytes(texts), _ALPHANUMERIC)


def hash_ngrams(tokens: Ragged, width: int) -> Ragged:
    """Return a signed hash of each n-gram of ``width`` tokens, in order. A shorter non-empty row yields one n-gram."""
    counts = np.maximum(tokens.lengths - width + 1, np.minimum(tokens.lengths, 1))
    padded = np.insert(tokens.values, np.repeat(tokens.offsets[1:], width), 0)
    hashes = padded[: len(padded) - width].copy()
    for step in range(1, width):
        hashes *= _GOLDEN_GAMMA
        hashes += padded[step : step + len(hashes)]
    starts = tokens.offsets[:-1] + width * np.arange(len(tokens))
    return Ragged(
        mix64(hashes[concat_ranges(starts, counts)]).view(np.int64),
        lengths_to_offsets(counts),
    )


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the distinct n-gram hashes of each text's whitespace-delimited tokens, sorted ascending."""
    shingles = hash_ngrams(hash_whitespace_tokens(texts), width)
    for row in shingles:
        row.sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.offsets] = True
    return shingles.where(is_first[:-1])
