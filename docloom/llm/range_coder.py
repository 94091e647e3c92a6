"""An adaptive context-mixing range coder for one block of token ids.

Arithmetic coding is sequential, so a block is split into lanes that are coded in lockstep with vectorized operations.
Each lane has its own coder state and context, and all lanes update one shared model, which starts untrained.
"""

import math
import struct
import zlib

import numpy as np
import pyarrow as pa

from docloom.llm.batches import lengths_to_offsets

MAX_ALPHABET = 1 << 19

# A lane's range stays between 2**30 and 2**62, so renormalization reads or writes one 32-bit word at a time.
_FLOOR_BITS, _WORD_BITS = 30, 32
_FLOOR = 1 << _FLOOR_BITS
_WORD_MASK = (1 << _WORD_BITS) - 1
_WEIGHT_BITS = 10
_LANE_IDS = 512
_CREDIT_STEPS, _REFRESH_STEPS = 8, 32
_HIT_BITS = 3
_HIT_MASK = (1 << _HIT_BITS) - 1
_CONFIDENCES = 2 << (2 * _HIT_BITS)
_PAIR_MULTIPLIER = 40_503
# Header fields: id count, compressed size of the alphabet, compressed size of the lane lengths.
_HEADER = "<III"


def compress_ids(ids: np.ndarray) -> bytes:
    """Compress a non-empty array of unsigned 32-bit ids with at most ``MAX_ALPHABET`` distinct values."""
    alphabet, symbols = _dictionary_encode(ids)
    num_lanes, num_steps = _lane_shape(len(ids))
    symbol_matrix = (
        np.pad(symbols, (0, num_lanes * num_steps - len(ids)))
        .reshape(num_lanes, num_steps)
        .T.copy()
    )
    model = _ContextModel(len(alphabet), num_lanes, num_steps)
    low = np.zeros(num_lanes, np.int64)
    width = np.full(num_lanes, _FLOOR << _WORD_BITS)
    words, word_lanes = [], []
    for step, step_symbols in enumerate(symbol_matrix):
        model.predict()
        start, size = model.observe(step_symbols)
        width >>= model.bits
        low += width * start
        width *= size
        (renorm_lanes,) = (width < _FLOOR).nonzero()
        word_lanes.append(renorm_lanes)
        words.append(low[renorm_lanes] >> _FLOOR_BITS)
        low[renorm_lanes] = (low[renorm_lanes] & (_FLOOR - 1)) << _WORD_BITS
        width[renorm_lanes] <<= _WORD_BITS
    words += [low >> _FLOOR_BITS, (low & (_FLOOR - 1)) << (_WORD_BITS - _FLOOR_BITS)]
    word_lanes = np.concatenate(
        [*word_lanes, np.arange(num_lanes), np.arange(num_lanes)]
    ).astype(np.min_scalar_type(num_lanes))
    stream = np.concatenate(words)[np.argsort(word_lanes, kind="stable")]
    # Propagate carries to the preceding word. A lane's first word cannot overflow, so carries never cross lanes.
    while len(carries := np.flatnonzero(stream > _WORD_MASK)):
        stream[carries] &= _WORD_MASK
        stream[carries - 1] += 1
    tables = zlib.compress(alphabet.astype("<u4")), zlib.compress(
        np.bincount(word_lanes).astype("<u2")
    )
    return b"".join(
        [
            struct.pack(_HEADER, len(ids), *map(len, tables)),
            *tables,
            stream.astype("<u4").tobytes(),
        ]
    )


def decompress_ids(compressed: bytes) -> np.ndarray:
    num_ids, *table_sizes = struct.unpack_from(_HEADER, compressed)
    _, alphabet_offset, lengths_offset, stream_offset = lengths_to_offsets(
        [struct.calcsize(_HEADER), *table_sizes]
    )
    alphabet = np.frombuffer(
        zlib.decompress(compressed[alphabet_offset:lengths_offset]), "<u4"
    )
    cursors = lengths_to_offsets(
        np.frombuffer(zlib.decompress(compressed[lengths_offset:stream_offset]), "<u2")
    )[:-1]
    stream = np.frombuffer(compressed[stream_offset:], "<u4").astype(np.int64)
    windows = (stream[:-1] << _FLOOR_BITS) | (stream[1:] >> (_WORD_BITS - _FLOOR_BITS))
    num_lanes, num_steps = _lane_shape(num_ids)
    model = _ContextModel(len(alphabet), num_lanes, num_steps)
    symbol_matrix = np.empty((num_steps, num_lanes), np.int32)
    code = windows[cursors]
    width = np.full(num_lanes, _FLOOR << _WORD_BITS)
    for step in range(num_steps):
        model.predict()
        width >>= model.bits
        step_symbols = model.symbol_at((code // width).astype(np.int32))
        start, size = model.observe(step_symbols)
        code -= width * start
        width *= size
        (renorm_lanes,) = (width < _FLOOR).nonzero()
        cursors[renorm_lanes] += 1
        code[renorm_lanes] = (code[renorm_lanes] << _WORD_BITS) | (
            windows[cursors[renorm_lanes]] & _WORD_MASK
        )
        width[renorm_lanes] <<= _WORD_BITS
        symbol_matrix[step] = step_symbols
    return alphabet.take(symbol_matrix.T.ravel()[:num_ids])


class _ContextModel:
    """A linear mixture of three predictors, using only integer arithmetic so results are identical on all machines.

    Order 0 uses running symbol frequencies. Orders 1 and 2 predict the symbol that last followed the current one- or
    two-symbol context, and track their recent hit history in that context. The hit histories, and whether the two
    predictions agree, select the mixture weights, which adapt to each order's contribution to the observed symbols'
    probability.
    """

    def __init__(self, alphabet_size: int, num_lanes: int, num_steps: int):
        self._total_bits = min(
            max(16, alphabet_size.bit_length() + 3), _FLOOR_BITS - _WEIGHT_BITS
        )
        self.bits = self._total_bits + _WEIGHT_BITS
        self._counts = np.zeros(alphabet_size, np.int64)
        self._credits = np.zeros((3, _CONFIDENCES), np.int64)
        self._after_one = np.zeros(alphabet_size, np.int32)
        self._after_two = np.zeros(
            1 << min(18, (num_lanes * num_steps).bit_length()), np.int32
        )
        self._one = np.zeros(num_lanes, np.int64)
        self._two = np.zeros(num_lanes, np.int64)
        self._step, self._recent = 0, []
        self._refresh()

    def predict(self) -> None:
        entry1 = self._after_one[self._one]
        entry2 = self._after_two[self._two]
        self._guess1, self._hits1 = entry1 >> _HIT_BITS, entry1 & _HIT_MASK
        self._guess2, self._hits2 = entry2 >> _HIT_BITS, entry2 & _HIT_MASK
        self._confidence = (self._hits1 << _HIT_BITS | self._hits2) << 1 | (
            self._guess1 == self._guess2
        )
        self._scale0, self._mass1, self._mass2 = self._weights.take(
            self._confidence, axis=1
        )

    def symbol_at(self, cum_freq: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains ``cum_freq``.

        Subtracts the probability mass of the order-1 and order-2 predictions, then looks up the order-0 table.
        """
        order2_precedes = self._guess2 < self._guess1
        offset1 = (
            cum_freq
            - self._scale0 * self._starts.take(self._guess1)
            - self._mass2 * order2_precedes
        )
        offset2 = (
            cum_freq
            - self._scale0 * self._starts.take(self._guess2)
            - self._mass1 * ~order2_precedes
        )
        predicted_mass = np.minimum(np.maximum(offset1, 0), self._mass1) + np.minimum(
            np.maximum(offset2, 0), self._mass2
        )
        return self._symbols.take((cum_freq - predicted_mass) // self._scale0)

    def observe(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with each lane's symbol. Return its pre-update interval start and size, out of 2**bits."""
        hit1 = self._guess1 == symbols
        hit2 = self._guess2 == symbols
        indices = symbols.astype(np.int64)
        contributions = (
            self._scale0 * self._sizes[indices],
            self._mass1 * hit1,
            self._mass2 * hit2,
        )
        size = contributions[0] + contributions[1] + contributions[2]
        start = self._scale0 * self._starts[indices]
        start += self._mass1 * (self._guess1 < symbols) + self._mass2 * (
            self._guess2 < symbols
        )
        entry = symbols << _HIT_BITS
        self._after_one[self._one] = entry | ((self._hits1 << 1) & _HIT_MASK) | hit1
        self._after_two[self._two] = entry | ((self._hits2 << 1) & _HIT_MASK) | hit2
        self._one, self._two = indices, (self._one * _PAIR_MULTIPLIER + indices) & (
            len(self._after_two) - 1
        )
        self._recent.append(symbols)
        self._step += 1
        is_power_of_two = self._step.bit_count() == 1
        if is_power_of_two or self._step % _CREDIT_STEPS == 0:
            for credits, contribution in zip(self._credits, contributions):
                np.add.at(
                    credits,
                    self._confidence,
                    (contribution.astype(np.int64) << _WEIGHT_BITS) // size,
                )
        if is_power_of_two or self._step % _REFRESH_STEPS == 0:
            self._counts += np.bincount(
                np.concatenate(self._recent), minlength=len(self._counts)
            )
            self._recent = []
            self._refresh()
        return start, size

    def _refresh(self) -> None:
        """Rebuild the symbol intervals and mixture weights. Every interval and the order-0 weight stay nonzero."""
        counts = 8 * self._counts + 1
        self._sizes = (
            1 + counts * ((1 << self._total_bits) - len(counts)) // counts.sum()
        ).astype(np.int32)
        self._starts = np.cumsum(self._sizes, dtype=np.int32) - self._sizes
        self._symbols = np.repeat(np.arange(len(counts), dtype=np.int32), self._sizes)
        self._credits = self._credits // 2 + (1 << _WEIGHT_BITS) // 8
        weight1, weight2 = (
            self._credits[1:] * ((1 << _WEIGHT_BITS) - 1) // self._credits.sum(axis=0)
        )
        weight0 = (1 << _WEIGHT_BITS) - weight1 - weight2
        self._weights = np.array(
            [weight0, weight1 << self._total_bits, weight2 << self._total_bits],
            np.int32,
        )


def _lane_shape(num_ids: int) -> tuple[int, int]:
    num_lanes = math.ceil(num_ids / _LANE_IDS)
    return num_lanes, math.ceil(num_ids / num_lanes)


def _dictionary_encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(ids).dictionary_encode()
    if len(encoded.dictionary) > MAX_ALPHABET:
        raise ValueError(f"a block may hold at most {MAX_ALPHABET} distinct ids")
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()
