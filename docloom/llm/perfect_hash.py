"""A minimal perfect hash using multi-level bit arrays, at about 3.3 bits per key (BBHash, Limasset et al., 2017)."""

from dataclasses import dataclass

import numpy as np

from docloom.llm.batches import lengths_to_offsets
from docloom.llm.pieces import mix_hashes

_BITS_PER_KEY = 2
_MAX_LEVELS = 200


@dataclass(frozen=True)
class PerfectHash:
    """Maps ``n`` distinct 128-bit keys, given as high and low halves, to unique slots from 0 to ``n - 1``.

    At each level, keys that hash to a unique position set that bit, and colliding keys move on to the next level.
    A key's slot is the rank of its bit, i.e. the number of set bits before it.
    """

    words: np.ndarray
    level_sizes: list[int]

    @classmethod
    def of(cls, high: np.ndarray, low: np.ndarray) -> "PerfectHash":
        levels = []
        while len(high):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            size = 64 * (_BITS_PER_KEY * len(high) // 64 + 1)
            positions = _places(high, low, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            collided = ~levels[-1][positions]
            high, low = high[collided], low[collided]
        bits = np.concatenate([np.zeros(0, bool), *levels])
        return cls(
            np.packbits(bits, bitorder="little").view("<u8"),
            [len(level) for level in levels],
        )

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. Unknown keys return either -1 or another key's slot."""
        ranks = lengths_to_offsets(np.bitwise_count(self.words))
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        level_start = 0
        for level, size in enumerate(self.level_sizes):
            word, bit = np.divmod(
                level_start + _places(high[pending], low[pending], level, size), 64
            )
            prefix_bits = self.words[word] << (63 - bit).view(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (ranks[word] + np.bitwise_count(prefix_bits) - 1)[
                is_set
            ]
            pending = pending[~is_set]
            level_start = level_start + size
        return slots


def _places(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix_hashes(mix_hashes(high + np.uint64(level)) ^ low) % size).view(np.int64)
