"""An adaptive context-mixing range coder for one block of token ids.

The block is split into lanes that advance in lockstep, one id per step, so each step is a few vectorized operations.
Every lane has its own coder; all share one model, which starts empty and is updated after each step. It mixes

- order 0: the frequency of each id so far,
- order 1: the id that last followed the previous id,
- order 2: the id that last followed the previous two ids,

with adaptive weights based on each order's hit rate, conditioned on the recent hit history.
"""

import zlib

import numpy as np

from kerbside.llm import ragged

LANE_LENGTH = 500

WEIGHT_BITS = 10
MAX_FREQUENCY_BITS = 20
MAX_ALPHABET = 1 << (MAX_FREQUENCY_BITS - 1)
RECORD_BITS = 5
ORDER_2_SLOTS = 1 << 17
REFRESH_STEPS = 64

_RECORD_MASK = (1 << RECORD_BITS) - 1
_NUM_MIXING_CONTEXTS = 2 << (2 * RECORD_BITS)
_DIGIT_BITS = np.uint64(32)
_DIGIT_MASK = np.uint64(0xFFFFFFFF)
_LENGTH_BYTES = 4


class _ContextModel:
    """Assigns each symbol a subinterval of [0, 2 ** `total_bits`). Integer-only arithmetic keeps decoding portable.

    Arrays with two rows hold order 1 and order 2.
    """

    def __init__(self, n_symbols: int, n_lanes: int):
        self._frequency_bits = min(n_symbols.bit_length() + 4, MAX_FREQUENCY_BITS)
        self.total_bits = np.uint64(WEIGHT_BITS + self._frequency_bits)
        # Each entry packs a predicted symbol in the high bits and its recent hit/miss history in the low bits.
        self._table = np.zeros(ORDER_2_SLOTS + n_symbols, np.int32)
        self._slots = np.zeros((2, n_lanes), np.int64)
        self._unguessed = np.zeros(n_symbols, np.int64)
        self._outcomes = np.tile([2, 1, 1], (_NUM_MIXING_CONTEXTS, 1))
        self._recent, self._steps = [], 0
        self._refresh()
        self._predict()

    def _refresh(self) -> None:
        """Update the order-0 frequencies and the mixing weights from the buffered steps."""
        n_symbols = len(self._unguessed)
        if self._recent:
            symbol_outcomes, context_outcomes = map(np.concatenate, zip(*self._recent))
            self._unguessed += np.bincount(symbol_outcomes, minlength=3 * n_symbols)[
                ::3
            ]
            self._outcomes += np.bincount(
                context_outcomes, minlength=3 * _NUM_MIXING_CONTEXTS
            ).reshape(-1, 3)
            self._recent = []
        counts = 4 * self._unguessed + 1
        self._frequencies = (
            1 + counts * ((1 << self._frequency_bits) - n_symbols) // counts.sum()
        ).astype(np.int32)
        self._below = ragged.lengths_to_offsets(self._frequencies).astype(np.int32)
        self._symbol_at = None
        weights = (
            self._outcomes.T[1:]
            * ((1 << WEIGHT_BITS) - 1)
            // self._outcomes.sum(axis=1)
        ).astype(np.int32, "C")
        self._bonuses = weights << self._frequency_bits

    def _predict(self) -> None:
        entries = self._table.take(self._slots)
        self._guesses, self._records = entries >> RECORD_BITS, entries & _RECORD_MASK
        orders_agree = self._guesses[0] == self._guesses[1]
        self._situation = (
            self._records[0] << RECORD_BITS | self._records[1]
        ) << 1 | orders_agree
        self._bonus = self._bonuses.take(self._situation, axis=1)
        self._weight = (1 << WEIGHT_BITS) - (
            (self._bonus[0] + self._bonus[1]) >> self._frequency_bits
        )

    def symbols_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each lane's target: subtract both bonuses, then look up order 0."""
        if self._symbol_at is None:
            self._symbol_at = np.repeat(
                np.arange(len(self._frequencies), dtype=np.int32), self._frequencies
            )
        bonus_offsets = targets - self._weight * self._below.take(self._guesses)
        bonus_offsets[0] -= self._bonus[1] * (self._guesses[1] < self._guesses[0])
        bonus_offsets[1] -= self._bonus[0] * (self._guesses[0] <= self._guesses[1])
        bonus_below = np.minimum(
            np.maximum(bonus_offsets, np.zeros_like(bonus_offsets)), self._bonus
        )
        return self._symbol_at.take(
            (targets - bonus_below[0] - bonus_below[1]).view(np.uint32)
            // self._weight.view(np.uint32)
        )

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with each lane's symbol, and return the start and width of its pre-update interval.

        The interval is the symbol's weighted order-0 frequency, widened by the bonus of each order that predicted it.
        """
        symbol_idx = symbols.astype(np.int64)
        hits = self._guesses == symbols
        bonus_below = self._bonus * (self._guesses < symbols)
        hit_bonus = self._bonus * hits
        starts = (
            self._weight * self._below.take(symbol_idx)
            + bonus_below[0]
            + bonus_below[1]
        )
        widths = (
            self._weight * self._frequencies.take(symbol_idx)
            + hit_bonus[0]
            + hit_bonus[1]
        )

        self._table[self._slots.ravel()] = (
            symbols << RECORD_BITS | (self._records << 1) & _RECORD_MASK | hits
        ).ravel()
        hit_order = np.maximum(hits[0].view(np.int8), 2 * hits[1].view(np.int8)).astype(
            np.int32
        )
        self._recent.append((3 * symbols + hit_order, 3 * self._situation + hit_order))
        self._slots[1] = (self._slots[0] * 40503 + symbol_idx) & (ORDER_2_SLOTS - 1)
        self._slots[0] = symbol_idx + ORDER_2_SLOTS
        self._steps += 1
        if self._steps % REFRESH_STEPS == 0 or self._steps.bit_count() == 1:
            self._refresh()
        self._predict()
        return starts.astype(np.uint64), widths.astype(np.uint64)


def _lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = -(-n_ids // LANE_LENGTH)
    return n_lanes, -(-n_ids // n_lanes)


def _encode_lanes(
    symbols_by_step: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode all lanes and return their concatenated 32-bit digits and the digit count per lane."""
    n_steps, n_lanes = symbols_by_step.shape
    model = _ContextModel(n_symbols, n_lanes)
    lane_capacity = n_steps + 2
    low = np.zeros(n_lanes, np.uint64)
    range_size = ~np.zeros(n_lanes, np.uint64)
    digits = np.empty(n_lanes * lane_capacity, np.uint64)
    lane_starts = np.arange(n_lanes) * lane_capacity
    cursors = lane_starts.copy()
    for symbols in symbols_by_step:
        scale = range_size >> model.total_bits
        starts, widths = model.advance(symbols)
        increment = scale * starts
        range_size = scale * widths
        low += increment
        digits[cursors[np.flatnonzero(low < increment)] - 1] += np.uint64(1)
        renorm_lanes = np.flatnonzero(range_size <= _DIGIT_MASK)
        digits[cursors[renorm_lanes]] = low[renorm_lanes] >> _DIGIT_BITS
        cursors[renorm_lanes] += 1
        low[renorm_lanes] <<= _DIGIT_BITS
        range_size[renorm_lanes] <<= _DIGIT_BITS
    digits[cursors], digits[cursors + 1] = low >> _DIGIT_BITS, low & _DIGIT_MASK

    # Propagate carries: a digit that received one may overflow into the previous digit. A lane's first never does.
    digit_counts = cursors + 2 - lane_starts
    stream = digits[ragged.concat_ranges(lane_starts, digit_counts)]
    while (carries := stream >> _DIGIT_BITS).any():
        stream &= _DIGIT_MASK
        stream[:-1] += carries[1:]
    return stream, digit_counts


def _decode_lanes(
    stream: np.ndarray, digit_counts: np.ndarray, n_steps: int, n_symbols: int
) -> np.ndarray:
    n_lanes = len(digit_counts)
    model = _ContextModel(n_symbols, n_lanes)
    lane_starts = ragged.lengths_to_offsets(digit_counts)[:-1]
    value = (
        stream[lane_starts].astype(np.uint64) << _DIGIT_BITS | stream[lane_starts + 1]
    )
    range_size = ~np.zeros(n_lanes, np.uint64)
    cursors = lane_starts + 2
    symbols_by_step = np.empty((n_steps, n_lanes), np.int32)
    for symbols in symbols_by_step:
        scale = range_size >> model.total_bits
        symbols[:] = model.symbols_at((value // scale).astype(np.int32))
        starts, widths = model.advance(symbols)
        value -= scale * starts
        range_size = scale * widths
        renorm_lanes = np.flatnonzero(range_size <= _DIGIT_MASK)
        value[renorm_lanes] = (
            value[renorm_lanes] << _DIGIT_BITS | stream[cursors[renorm_lanes]]
        )
        cursors[renorm_lanes] += 1
        range_size[renorm_lanes] <<= _DIGIT_BITS
    return symbols_by_step


def encode(ids: np.ndarray) -> bytes:
    """Encode a non-empty id array as a zlib-compressed bitmap of the ids in use, per-lane digit counts and digits."""
    in_use = np.bincount(ids) > 0
    n_symbols = int(in_use.sum())
    if n_symbols > MAX_ALPHABET:
        raise ValueError(f"a block can hold at most {MAX_ALPHABET} different ids")
    n_lanes, n_steps = _lane_shape(len(ids))
    symbols = np.pad(
        (np.cumsum(in_use, dtype=np.int32) - 1)[ids], (0, n_lanes * n_steps - len(ids))
    )
    stream, digit_counts = _encode_lanes(
        np.ascontiguousarray(symbols.reshape(n_lanes, n_steps).T), n_symbols
    )
    bitmap = zlib.compress(np.packbits(in_use))
    length_prefix = len(bitmap).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        [length_prefix, bitmap, digit_counts.astype("<u2"), stream.astype("<u4")]
    )


def decode(data: bytes, n_ids: int) -> np.ndarray:
    """Decode `n_ids` token ids from the output of `encode`."""
    n_lanes, n_steps = _lane_shape(n_ids)
    counts_offset = _LENGTH_BYTES + int.from_bytes(data[:_LENGTH_BYTES], "little")
    bitmap = np.frombuffer(zlib.decompress(data[_LENGTH_BYTES:counts_offset]), np.uint8)
    alphabet = np.flatnonzero(np.unpackbits(bitmap)).astype("<u4")
    digit_counts = np.frombuffer(data, "<u2", n_lanes, counts_offset)
    stream = np.frombuffer(
        data, "<u4", offset=counts_offset + digit_counts.nbytes
    ).copy()
    return alphabet[
        _decode_lanes(stream, digit_counts, n_steps, len(alphabet)).T.ravel()[:n_ids]
    ]
