"""An adaptive context-mixing range coder for blocks of token ids.

Three models predict the next id. The order-0 model tracks the frequency of each id. The order-1 and
order-2 models each predict the most likely id given the previous one or two, with a confidence
level. The predictions are mixed linearly, weighted by each model's past accuracy at the current
confidence levels. The mixed distribution drives an arithmetic coder. All state is reset for each
block, so blocks can be decoded independently.

A block is split into lanes of consecutive ids. The lanes share the models, have their own coder
state, and advance in lockstep, so each NumPy operation is vectorized over thousands of ids. Only
integer arithmetic is used, so the output is byte-identical on every machine.
"""

from __future__ import annotations

import numpy as np

from oddsmill.llm.arrays import lengths_to_offsets, concat_ranges

IDS_PER_LANE = 512
MAX_ALPHABET_SIZE = 1 << 19

# Order-0 frequencies sum to 2**20 and weights to 2**10, so mixed frequencies sum to 2**30.
_FREQUENCY_BITS, _WEIGHT_BITS = 20, 10
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
# A coder renormalizes and emits a word whenever its range falls below that total.
_WORD_BITS = 32
_FULL_RANGE = 1 << (_TOTAL_BITS + _WORD_BITS)

# An order-1 or order-2 table entry packs an id in the low bits and a confidence in the high bits.
_ID_BITS = 19
_CONFIDENCE_LEVELS = 8
_ORDER_2_BITS = 18
_ORDER_2_MULTIPLIER = 0x278DD
_STEPS_PER_WEIGHT_UPDATE = 4


class _ContextPredictor:
    """Predicts the next id for each context by majority vote over its recent successors."""

    def __init__(self, num_contexts: int):
        self._table = np.zeros(num_contexts, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        self._contexts = contexts
        self._entries = self._table.take(contexts)
        self.guess = self._entries & (MAX_ALPHABET_SIZE - 1)
        self.confidence = self._entries >> _ID_BITS

    def learn(self, ids: np.ndarray) -> np.ndarray:
        """Raise confidence on a hit; lower it or replace the prediction on a miss. Return the hit mask."""
        hits = ids == self.guess
        vote = (hits & (self.confidence < _CONFIDENCE_LEVELS - 1)).astype(
            np.int32
        ) - ~hits
        entries = self._entries + (vote << _ID_BITS)
        entries += (ids - entries) * (entries < 0)
        # When lanes share a context, keep the highest-confidence entry regardless of lane order.
        self._table[self._contexts] = 0
        np.maximum.at(self._table, self._contexts, entries)
        return hits


class _MixtureModel:
    """Each lane's next-id distribution: order 0 plus point masses at the order-1 and -2 predictions."""

    def __init__(self, alphabet_size: int, num_lanes: int):
        self._steps = 0
        self._last = self._before_last = np.zeros(num_lanes, np.int64)
        self._counts = np.zeros(alphabet_size, np.int64)
        self._order_1 = _ContextPredictor(alphabet_size)
        self._order_2 = _ContextPredictor(1 << _ORDER_2_BITS)
        # How often order 0, 1 or 2 was needed, keyed by both confidences and whether predictions agree.
        self._outcomes = np.ones((2 * _CONFIDENCE_LEVELS**2, 3), np.int64)

    def predict(self) -> None:
        if self._steps & (self._steps - 1) == 0:
            self._rescale_order_0()
        if (
            self._steps % _STEPS_PER_WEIGHT_UPDATE == 0
            or self._steps < _STEPS_PER_WEIGHT_UPDATE
        ):
            self._reweigh()
        order_1, order_2 = self._order_1, self._order_2
        bigram_hashes = self._before_last * _ORDER_2_MULTIPLIER + self._last
        order_1.look_up(self._last)
        order_2.look_up(bigram_hashes & ((1 << _ORDER_2_BITS) - 1))
        state = 2 * (order_2.confidence * _CONFIDENCE_LEVELS + order_1.confidence) + (
            order_1.guess == order_2.guess
        )
        self._state = state.astype(np.int64)
        self._spike_1 = self._spikes[0].take(self._state)
        self._spike_2 = self._spikes[1].take(self._state)
        self._weight_0 = (
            (1 << _TOTAL_BITS) - self._spike_1 - self._spike_2
        ) >> _FREQUENCY_BITS

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each id's interval: the cumulative mixed frequency below it, and its own frequency."""
        indices = ids.astype(np.int64)
        start = self._weight_0 * self._below.take(indices)
        width = self._weight_0 * self._frequencies.take(indices)
        for predictor, point_mass in (
            (self._order_1, self._spike_1),
            (self._order_2, self._spike_2),
        ):
            start += point_mass * (ids > predictor.guess)
            width += point_mass * (ids == predictor.guess)
        return start, width

    def ids_at(self, targets: np.ndarray) -> np.ndarray:
        """Find the ids whose intervals contain `targets`: subtract point masses, then invert order 0."""
        if self._id_at is None:
            ids = np.arange(
                len(self._counts), dtype=np.min_scalar_type(len(self._counts))
            )
            self._id_at = np.repeat(ids, self._frequencies)
        pred_1 = self._order_1.guess
        pred_2 = self._order_2.guess
        start_1 = self._weight_0 * self._below.take(pred_1) + self._spike_2 * (
            pred_2 < pred_1
        )
        start_2 = self._weight_0 * self._below.take(pred_2) + self._spike_1 * (
            pred_1 <= pred_2
        )
        mass_below = np.minimum(np.maximum(targets - start_1, 0), self._spike_1)
        mass_below += np.minimum(np.maximum(targets - start_2, 0), self._spike_2)
        return self._id_at.take((targets - mass_below) // self._weight_0).astype(
            np.int32
        )

    def learn(self, ids: np.ndarray) -> None:
        hits_1 = self._order_1.learn(ids)
        hits_2 = self._order_2.learn(ids)
        outcome = (hits_1 | hits_2).view(np.int8) + hits_2.view(np.int8)
        outcome_counts = np.bincount(
            3 * self._state + outcome, minlength=self._outcomes.size
        )
        self._outcomes += outcome_counts.reshape(-1, 3)
        self._before_last, self._last = self._last, ids.astype(np.int64)
        np.add.at(self._counts, self._last, 1)
        self._steps += 1

    def _rescale_order_0(self) -> None:
        smoothed_counts = 64 * self._counts + 1
        remaining_mass = (1 << _FREQUENCY_BITS) - len(smoothed_counts)
        self._frequencies = (
            1 + smoothed_counts * remaining_mass // smoothed_counts.sum()
        ).astype(np.int32)
        self._below = lengths_to_offsets(self._frequencies).astype(np.int32)
        self._id_at = None

    def _reweigh(self) -> None:
        totals = self._outcomes.sum(axis=1)
        weights = self._outcomes.T[1:] * ((1 << _WEIGHT_BITS) - 1) // totals
        self._spikes = np.ascontiguousarray(weights << _FREQUENCY_BITS, np.int32)


def encode(ids: np.ndarray, alphabet_size: int) -> bytes:
    """Encode ids below `alphabet_size` as per-lane word counts followed by each lane's words."""
    if alphabet_size > MAX_ALPHABET_SIZE:
        raise ValueError(f"ids must be below {MAX_ALPHABET_SIZE}")
    num_lanes, num_steps = _lane_shape(len(ids))
    id_matrix = np.zeros((num_lanes, num_steps), np.int32)
    id_matrix.reshape(-1)[: len(ids)] = ids
    model = _MixtureModel(alphabet_size, num_lanes)
    low = np.zeros(num_lanes, np.int64)
    range_size = np.full(num_lanes, _FULL_RANGE)
    words = np.zeros(num_lanes * (num_steps + 1), np.int64)
    cursor = np.arange(num_lanes)
    for step_ids in np.ascontiguousarray(id_matrix.T):
        model.predict()
        start, width = model.interval(step_ids)
        model.learn(step_ids)
        range_size >>= _TOTAL_BITS
        low += range_size * start
        range_size *= width
        renorm_lanes = np.flatnonzero(range_size < 1 << _TOTAL_BITS)
        renorm_low = low[renorm_lanes]
        positions = cursor[renorm_lanes]
        words[positions] = renorm_low >> _TOTAL_BITS
        cursor[renorm_lanes] = positions + num_lanes
        low[renorm_lanes] = (renorm_low & ((1 << _TOTAL_BITS) - 1)) << _WORD_BITS
        range_size[renorm_lanes] <<= _WORD_BITS
    # Flush a final word, rounded up to fall inside the range. The decoder pads it with zeros.
    words[cursor] = (low + ((1 << _TOTAL_BITS) - 1)) >> _TOTAL_BITS
    word_counts = cursor // num_lanes + 1
    words_by_lane = words.reshape(-1, num_lanes)[: word_counts.max()].T
    emitted_words = words_by_lane[np.arange(word_counts.max()) < word_counts[:, None]]
    return (
        word_counts.astype("<u2").tobytes()
        + _propagate_carries(emitted_words).astype("<u4").tobytes()
    )


def decode(encoded: bytes, count: int, alphabet_size: int) -> np.ndarray:
    """Decode `count` ids from the output of `encode`."""
    num_lanes, num_steps = _lane_shape(count)
    word_counts = np.frombuffer(encoded, "<u2", num_lanes).astype(np.int64)
    cursor = lengths_to_offsets(word_counts + 1)[:-1]
    words = np.zeros(word_counts.sum() + num_lanes, np.int64)
    words[concat_ranges(cursor, word_counts)] = np.frombuffer(
        encoded, "<u4", offset=2 * num_lanes
    )
    # The coder's window ends two bits before a word boundary, so each read spans two words.
    leftover_bits = _WORD_BITS - _TOTAL_BITS
    shifted = (words[:-1] << _TOTAL_BITS) | (words[1:] >> leftover_bits)
    code = shifted[cursor]
    range_size = np.full(num_lanes, _FULL_RANGE)
    shifted = shifted.astype(np.uint32)
    model = _MixtureModel(alphabet_size, num_lanes)
    id_matrix = np.empty((num_steps, num_lanes), np.int32)
    for step_ids in id_matrix:
        model.predict()
        range_size >>= _TOTAL_BITS
        step_ids[:] = model.ids_at((code // range_size).astype(np.int32))
        start, width = model.interval(step_ids)
        model.learn(step_ids)
        code -= range_size * start
        range_size *= width
        renorm_lanes = np.flatnonzero(range_size < 1 << _TOTAL_BITS)
        cursor[renorm_lanes] = positions = cursor[renorm_lanes] + 1
        code[renorm_lanes] = (code[renorm_lanes] << _WORD_BITS) | shifted[positions]
        range_size[renorm_lanes] <<= _WORD_BITS
    return id_matrix.T.reshape(-1)[:count].view(np.uint32)


def _lane_shape(count: int) -> tuple[int, int]:
    num_lanes = max(1, -(-count // IDS_PER_LANE))
    return num_lanes, -(-count // num_lanes)


def _propagate_carries(words: np.ndarray) -> np.ndarray:
    """Carry each word's overflow into the preceding word. A lane's first word never overflows."""
    while len(overflowed := np.flatnonzero(words >> _WORD_BITS)):
        words[overflowed] -= 1 << _WORD_BITS
        words[overflowed - 1] += 1
    return words
