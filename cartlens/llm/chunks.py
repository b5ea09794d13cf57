"""Cached tokenization that encodes each distinct word in a batch only once.

Byte-level tokenizers split text with ``SPLIT_PATTERN`` and encode each match independently. The pattern has no
lookbehind, and no match crosses from a visible character into whitespace, or from an alphanumeric character
into punctuation. Text can therefore be split at these boundaries into chunks whose concatenated token IDs
exactly match those of the full text.
"""

from __future__ import annotations

import string
from abc import ABC, abstractmethod
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlens.llm.ragged import Ragged, lengths_to_offsets
from cartlens.llm.shingles import hash_spans

# Pre-tokenization pattern for GPT-2-style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Size limit in bytes and hash table slot count for each worker's cache of chunks and their token IDs.
REMEMBERED_BYTES = 32 << 20
_SLOTS = 1 << 22
_CHUNKS_PER_TEXT = 64

_OTHER, _SPACE, _PUNCTUATION, _ALPHANUMERIC, _WIDE = range(5)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASSES[list(string.punctuation.encode())] = _PUNCTUATION
_BYTE_CLASSES[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
_BYTE_CLASSES[128:] = _WIDE
# Second-to-last UTF-8 byte of the non-ASCII whitespace characters.
_IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return whether each UTF-8 byte offset, including the end, is a safe split point. Ambiguous ones are not."""
    byte_classes = _BYTE_CLASSES[data]
    before = byte_classes[:-1]
    after = byte_classes[1:]
    can_split = np.zeros(len(byte_classes) + 1, bool)
    can_split[1:-1] = (after == _SPACE) & (before > _SPACE) | (
        after == _PUNCTUATION
    ) & (before == _ALPHANUMERIC)
    after_multibyte = np.flatnonzero(can_split[1:-1] & (before == _WIDE)) + 1
    can_split[after_multibyte] = ~_IS_UNICODE_SPACE_BYTE[data[after_multibyte - 2]]
    return can_split


class ChunkEncoder(ABC):
    """Base encoder that splits text into chunks and calls ``encode_plainly`` only for cache misses."""

    def __init__(self, token_lengths: np.ndarray) -> None:
        """``token_lengths`` holds the byte length of each token, indexed by token ID."""
        self._token_bytes = token_lengths
        # Real chunks are never empty, so the empty chunk serves as a sentinel for unused slots.
        self._chunks = pa.array([b""], pa.large_binary())
        self._ids = Ragged.of_rows([[]], np.int32)

    @cached_property
    def _slots(self) -> np.ndarray:
        return np.zeros(_SLOTS, np.int32)

    @abstractmethod
    def encode_plainly(self, texts: list[str]) -> Ragged:
        """Encode each text as 32-bit token IDs without using the cache."""

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token IDs. A null text yields an empty row."""
        text_bytes = Ragged.of_bytes(texts)
        can_split = _safe_split_mask(text_bytes.values)
        can_split[text_bytes.offsets] = True
        chunks = Ragged(text_bytes.values, np.flatnonzero(can_split))
        dict_encoded = chunks.to_binary().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(
            dict_encoded.indices.to_numpy()
        )
        return ids.joined(np.searchsorted(chunks.offsets, text_bytes.offsets))

    def _look_up(self, chunks: pa.Array) -> Ragged:
        """Return token IDs for distinct chunks. Cache entries are compared bytewise to rule out hash collisions."""
        data = Ragged.of_bytes(chunks)
        slots = hash_spans(data.values, data.offsets[:-1], data.offsets[1:]) % _SLOTS
        entries = self._slots[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._chunks.take(entries), chunks).to_numpy(
                zero_copy_only=False
            )
        )
        empty_slot_misses = misses[entries[misses] == 0]
        entries[misses] = len(self._chunks) + np.arange(len(misses))

        ids = self._ids.followed_by(
            self._encode_together(Ragged.of_bytes(chunks.take(misses)))
        )
        if self._chunks.nbytes + ids.values.nbytes < REMEMBERED_BYTES:
            self._chunks, self._ids = (
                pa.concat_arrays([self._chunks, chunks.take(misses)]),
                ids,
            )
            self._slots[slots[empty_slot_misses]] = entries[empty_slot_misses]
        return ids.take(entries)

    def _encode_together(self, chunks: Ragged) -> Ragged:
        """Concatenate chunks at safe boundaries to reduce encoder calls, then split the IDs by byte offset."""
        is_break = ~_safe_split_mask(chunks.values)[chunks.offsets]
        is_break[::_CHUNKS_PER_TEXT] = True
        texts = (
            chunks.joined(np.flatnonzero(is_break)).to_binary().cast(pa.large_string())
        )
        ids = self.encode_plainly(texts.to_pylist()).values
        return Ragged(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), chunks.offsets),
        )
