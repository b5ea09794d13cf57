"""Byte-level byte-pair encoding (BPE) and decoding with a given merge rank table.

Each piece of text starts as one token per byte. A segment tree over the byte positions stores the rank of the
pair starting at each unmerged position, so the root is the lowest-ranked pair (the leftmost on ties). A merge
updates three leaves, so encoding n bytes takes O(n log n) instead of the O(n^2) needed for rescanning.
"""

from __future__ import annotations

import base64
from array import array
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession

from cartlens.llm.chunks import SPLIT_PATTERN, ChunkEncoder
from cartlens.llm.ragged import Ragged, concat_ranges
from cartlens.llm.workers import map_column, broadcast_value, to_struct_array

# Minimum number of similar-length pieces for their trees to be stacked and processed as one vectorized batch.
PIECES_PER_STACK = 24

# Each tree node packs a rank into its high 32 bits and a position into its low 32 bits.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_RANK = (1 << 31) - 1
_NO_PAIR = _NO_RANK << _POSITION_BITS
_MERGED = -1
_SPLIT = regex.compile(SPLIT_PATTERN)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line has a base64-encoded token and its rank, which is also its token ID."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def pack_ids(ids: Ragged) -> pa.Array:
    """Pack each row of token IDs as little-endian unsigned 32-bit integers."""
    return Ragged(ids.values.astype("<u4"), ids.offsets).to_binary().cast(pa.binary())


class Vocabulary(ChunkEncoder):
    """BPE vocabulary that encodes and decodes batches within a single Spark task."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )
        super().__init__(Ragged.of_bytes(self._tokens).lengths)
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(pair_ranks), dtype=np.int64)
        self._pair_ranks = np.array([*pair_ranks.values(), _NO_RANK])

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of token IDs to bytes. Raise ``IndexError`` for an out-of-vocabulary ID."""
        tokens = self._tokens.take(ids.values)
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        return Ragged.of_bytes(tokens).joined(ids.offsets)

    def encode_plainly(self, texts: list[str]) -> Ragged:
        matches = pa.array(map(_SPLIT.findall, texts), pa.list_(pa.large_binary()))
        return self._encode_pieces(matches.flatten()).joined(matches.offsets.to_numpy())

    def _encode_pieces(self, pieces: pa.Array) -> Ragged:
        """Encode pieces, writing each token ID at its first byte's offset. Single-token pieces skip merging."""
        data = Ragged.of_bytes(pieces)
        ids = np.full(len(data.values), _MERGED, np.int32)
        ids[data.offsets[:-1]] = piece_ids = (
            pc.index_in(pieces, self._tokens).fill_null(_MERGED).to_numpy()
        )
        depths = np.where(
            piece_ids == _MERGED, np.ceil(np.log2(data.lengths)), 0
        ).astype(int)
        for depth in np.unique(depths[depths > 0]).tolist():
            rows = np.flatnonzero(depths == depth)
            if len(rows) >= PIECES_PER_STACK:
                merged = self._merge_stack(data.take(rows), depth)
            else:
                merged = np.concatenate(
                    [self._merge(data[row].tobytes(), depth) for row in rows]
                )
            ids[concat_ranges(data.offsets[rows], data.lengths[rows])] = merged
        return Ragged(ids, data.offsets).where(ids != _MERGED)

    def _merge(self, piece: bytes, depth: int) -> array:
        """Apply BPE merges to one piece.

        Uses packed arrays because text without whitespace can form a single piece of many megabytes.
        """
        size, num_leaves = len(piece), 1 << depth
        ids = array("i", self._byte_ids[np.frombuffer(piece, np.uint8)])
        prev_pos = array("i", range(-1, size))
        next_pos = array("i", range(1, size + 1))
        tree = array("q", [_NO_PAIR]) * (2 * num_leaves)

        def update_leaf(pos: int) -> None:
            is_pair = ids[pos] != _MERGED and next_pos[pos] < size
            rank = (
                self._ranks.get(piece[pos : next_pos[next_pos[pos]]], _NO_RANK)
                if is_pair
                else _NO_RANK
            )
            node = num_leaves + pos
            min_key = rank << _POSITION_BITS | pos
            while node and tree[node] != min_key:
                tree[node] = min_key
                node, min_key = node >> 1, min(min_key, tree[node ^ 1])

        for pos in range(size):
            update_leaf(pos)
        while tree[1] < _NO_PAIR:
            left = tree[1] & _POSITION_MASK
            right = next_pos[left]
            ids[left], ids[right] = tree[1] >> _POSITION_BITS, _MERGED
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[right]] = left
            for pos in (right, left, max(prev_pos[left], 0)):
                update_leaf(pos)
        return ids

    def _merge_stack(self, pieces: Ragged, depth: int) -> np.ndarray:
        """Run a vectorized ``_merge`` over a batch of pieces, applying one merge per piece per iteration.

        All arrays are flat, with ``2 * num_leaves`` slots per piece. Padding slots stay marked as merged.
        """
        num_leaves = 1 << depth
        offsets = 2 * num_leaves * np.arange(len(pieces))
        slots = concat_ranges(offsets, pieces.lengths)
        ids = np.full(2 * num_leaves * len(pieces), _MERGED)
        ids[slots] = self._byte_ids[pieces.values]
        prev_pos = np.arange(-1, len(ids) - 1)
        next_pos = np.arange(1, len(ids) + 1)
        prev_pos[offsets] = offsets

        def get_leaf_keys(positions: np.ndarray) -> np.ndarray:
            ranks = self._pair_ranks[
                self._pairs.get_indexer(ids[positions] << 32 | ids[next_pos[positions]])
            ]
            return ranks << _POSITION_BITS | positions & (num_leaves - 1)

        tree = np.full(len(ids), _NO_PAIR)
        tree[slots + num_leaves] = get_leaf_keys(slots)
        stacked = tree.reshape(len(pieces), -1)
        for width in (num_leaves >> level for level in range(1, depth + 1)):
            children = stacked[:, 2 * width : 4 * width]
            stacked[:, width : 2 * width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        while len(offsets := offsets[tree[offsets + 1] < _NO_PAIR]):
            roots = tree[offsets + 1]
            left = offsets + (roots & _POSITION_MASK)
            right = next_pos[left]
            ids[left], ids[right] = roots >> _POSITION_BITS, _MERGED
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[right]] = left
            for positions, min_keys in (
                (right, _NO_PAIR),
                (left, get_leaf_keys(left)),
                (prev_pos[left], get_leaf_keys(prev_pos[left])),
            ):
                nodes = positions - offsets + num_leaves
                for level in range(depth + 1):
                    tree_indices = offsets + (nodes >> level)
                    tree[tree_indices] = min_keys
                    min_keys = np.minimum(min_keys, tree[tree_indices ^ 1])
        return ids[slots]


class BytePairCodec:
    """BPE column functions for a rank file that is read on the driver and broadcast once to each executor.

    Special tokens are not recognized and are encoded as ordinary text. Rows are processed independently and
    never truncated, so duplicate rows, extra columns and empty DataFrames need no special handling.
    """

    def __init__(self, spark: SparkSession, rank_file: str) -> None:
        self._vocabulary = broadcast_value(spark, Vocabulary(read_ranks(rank_file)))

    def encode(self, text: Column | str) -> Column:
        """Encode ``text`` as token IDs. Null or empty text yields an empty array."""
        vocabulary = self._vocabulary

        def encode_texts(texts: pa.Array) -> pa.Array:
            return vocabulary.value.encode(texts).to_lists()

        return map_column(text, encode_texts, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode ``ids`` to bytes, which may contain partial UTF-8 characters. Null yields empty bytes."""
        vocabulary = self._vocabulary

        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return (
                vocabulary.value.decode(Ragged.of_lists(id_lists))
                .to_binary()
                .cast(pa.binary())
            )

        return map_column(ids, decode_ids, "binary")

    def round_trip(self, text: Column | str, packed: bool = False) -> Column:
        """Encode and decode ``text``, returning a struct of the token ``ids`` and the ``decoded`` bytes.

        Selecting both ``encode`` and ``decode`` gives the same result, but makes Spark encode each text twice.
        The IDs are returned as an array or, if ``packed``, as binary with four little-endian bytes per ID.
        """
        vocabulary = self._vocabulary

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = vocabulary.value.encode(texts)
            decoded = vocabulary.value.decode(ids).to_binary().cast(pa.binary())
            return to_struct_array(
                ids=pack_ids(ids) if packed else ids.to_lists(), decoded=decoded
            )

        ids_type = "binary" if packed else "array<int>"
        return map_column(
            text, encode_and_decode, f"struct<ids: {ids_type}, decoded: binary>"
        )
