"""Vectorized utilities for splitting a batch of texts into flat arrays of words or lines and hashing them."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from docloom.llm.batches import (
    count_true_per_segment,
    flatten_bytes,
    flatten_lists,
    join_segments,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_segments,
)

# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
# Chunk size small enough to stay in the CPU cache across consecutive array operations.
_CACHED_VALUES = 1 << 14


@dataclass(frozen=True)
class Pieces:
    """The flattened words or lines of a batch. Text ``i`` spans ``items[offsets[i]:offsets[i + 1]]``."""

    items: pa.Array
    offsets: np.ndarray

    @classmethod
    def words(cls, texts: pa.Array) -> "Pieces":
        tokens = cls(*flatten_lists(pc.ascii_split_whitespace(texts)))
        return tokens.without(pc.binary_length(tokens.items).to_numpy() == 0)

    @classmethod
    def lines(cls, texts: pa.Array) -> "Pieces":
        return cls(*flatten_lists(pc.split_pattern(texts, "\n")))

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each item's source text."""
        return offsets_to_segment_ids(self.offsets)

    def without(self, drop_mask: np.ndarray) -> "Pieces":
        if not drop_mask.any():
            return self
        return Pieces(
            self.items.filter(~drop_mask),
            self.offsets
            - lengths_to_offsets(count_true_per_segment(drop_mask, self.offsets)),
        )

    def joined(self, separator: str) -> pa.Array:
        return join_segments(self.items, self.offsets, separator)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` items that fits within a single text."""
        rows = self.rows()
        end_rows = rows[width - 1 :]
        return np.flatnonzero(rows[: len(end_rows)] == end_rows)

    def covered(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the items covered by windows of ``width`` at ``starts``, which must be distinct."""
        deltas = np.zeros(len(self.items) + 1, np.int32)
        deltas[starts] += 1
        deltas[starts + width] -= 1
        return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def remove_words(texts: pa.Array, drop_mask: np.ndarray) -> pa.Array:
    """Remove the flagged words and their trailing whitespace. ``drop_mask`` aligns with ``Pieces.words(texts)``."""
    data, offsets = flatten_bytes(texts)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] & ~in_word[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    lengths = np.diff(boundaries)
    keep_mask = np.ones(len(boundaries) - 1, bool)
    keep_mask[in_word[boundaries[:-1]]] = ~drop_mask
    new_offsets = lengths_to_offsets(lengths * keep_mask)[
        np.searchsorted(boundaries, offsets)
    ]
    return pack_segments(data[np.repeat(keep_mask, lengths)], new_offsets).view(
        pa.string()
    )


def hash_strings_128(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the high and low halves of each string's 128-bit hash.

    Strings shorter than 16 bytes fit in 128 bits along with their length, so they only go through a bijective mix.
    """
    data, offsets = flatten_bytes(strings)
    starts, lengths = offsets[:-1], np.diff(offsets)
    uint64_view = np.ndarray(len(data) + 9, "<u8", np.pad(data, (0, 16)), strides=1)
    high = uint64_view[starts] & _BYTE_MASKS.take(lengths, mode="clip")
    low = (uint64_view[starts + 8] & _BYTE_MASKS.take(lengths - 8, mode="clip")) | (
        lengths.view(np.uint64) << 56
    )
    long_indices = np.flatnonzero(lengths >= 16)
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            strings.take(long_indices).cast(pa.binary()).to_numpy(False),
        )
    )
    high[long_indices], low[long_indices] = (
        np.frombuffer(digests, "<u8").reshape(-1, 2).T
    )
    low ^= mix_hashes(high)
    high ^= mix_hashes(low)
    return high, low ^ mix_hashes(high)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    mixed = hashes ^ (hashes >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` values by repeatedly doubling the hashed span."""
    result = np.empty(max(0, len(hashes) - width + 1), np.uint64)
    for start in range(0, len(result), _CACHED_VALUES):
        chunk = hashes[start : start + _CACHED_VALUES + width - 1]
        span = 1
        while span < width:
            step = min(span, width - span)
            chunk = mix_hashes(chunk[:-step]) + chunk[step:] * np.uint64(2 * span + 1)
            span += step
        result[start : start + _CACHED_VALUES] = mix_hashes(chunk)
    return result


def factorize_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize rows of integer columns in first-seen order. Return each row's group id and each group's first index."""
    first_indices = _find_first_occurrences(columns[0])
    for column in columns[1:]:
        if not np.array_equal(column, column[first_indices]):
            first_indices = _find_first_occurrences(
                first_indices.astype(np.int64) * len(column)
                + _find_first_occurrences(column)
            )
    is_first = first_indices == np.arange(len(first_indices), dtype=np.int32)
    return np.cumsum(is_first, dtype=np.int32)[first_indices] - 1, np.flatnonzero(
        is_first
    )


def min_per_group(
    group_ids: np.ndarray, first_indices: np.ndarray, values: np.ndarray
) -> np.ndarray:
    min_values = values[first_indices]
    np.minimum.at(min_values, group_ids, values)
    return min_values


def _find_first_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence, using a hash table and recursively rehashing collisions."""
    keys = mix_hashes(values.astype(np.uint64, copy=False))
    bits = len(values).bit_length() + 1
    slots = (keys >> (64 - bits)).view(np.int64)
    table = np.empty(1 << bits, np.int32)
    table[slots[::-1]] = np.arange(len(keys) - 1, -1, -1, dtype=np.int32)
    first_indices = table[slots]
    if len(collisions := np.flatnonzero(keys[first_indices] != keys)):
        first_indices[collisions] = collisions[
            _find_first_occurrences(keys[collisions])
        ]
    return first_indices
