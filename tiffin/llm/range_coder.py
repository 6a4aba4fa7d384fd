"""An adaptive context-mixing range coder for one block of token ids.

Three models predict each id. Order 0 uses the id frequencies seen so far. Orders 1 and 2 each predict
the id that recently followed the previous one or two ids, with a confidence level. The coder uses their
weighted sum and learns the weights for each combination of confidence levels from the hit rates. All
model state is reset for each block, so blocks can be decoded independently.

A block is split into stripes that advance in lockstep. Each stripe has its own range coder, but all
share the models, which lets a serial algorithm be vectorized. All arithmetic is exact, so
every machine computes the same probabilities.

Layout, little-endian: CRC-32 of the rest; number of ids, stripes and vocabulary size; CRC-32 of the
ids; each stripe's number of digits (16 bits); the stripes' digits (32 bits).
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np

MAX_VOCABULARY_SIZE = 1 << 19
# Avoid a power of two, which would thrash the CPU cache when transposing stripes into steps.
STRIPE_IDS = 1000

_HEADER = struct.Struct("<4I")
_FREQUENCY_BITS, _WEIGHT_BITS = 20, 8
_PROBABILITY_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
# A stripe's range is at most 2^62 wide and is renormalized by one digit when it falls below 2^30.
_FULL_WIDTH = 1 << 62
_LEAST_WIDTH = 1 << 30
_DIGIT_BITS = 32
_DIGIT_MASK = (1 << _DIGIT_BITS) - 1
# Each context slot packs three fields into 31 bits, high to low: last update step, confidence and predicted id.
_ID_BITS, _CONFIDENCE_BITS = 19, 2
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_PAIR_SLOTS = 1 << 18
_STEPS_AT_ONCE, _ROWS_AT_ONCE = 4, 16
_COARSE_BITS = 5

# Store per-step operands as arrays so NumPy does not convert a Python integer on every operation.
_as_int32 = partial(np.array, dtype=np.int32)
_ID = _as_int32((1 << _ID_BITS) - 1)
_PREDICTION = _as_int32((1 << _ID_BITS + _CONFIDENCE_BITS) - 1)
_ONE_LEVEL = _as_int32(1 << _ID_BITS)
_TWO_LEVELS = _as_int32(2 << _ID_BITS)
_TOP_LEVEL = _as_int32(_MAX_CONFIDENCE << _ID_BITS)
_ID_SHIFT = _as_int32(_ID_BITS)
_FREQUENCY_SHIFT = _as_int32(_FREQUENCY_BITS)
_SIGN_SHIFT = _as_int32(31)
_PAIR = _as_int32(_PAIR_SLOTS - 1)
_PAIR_FACTORS = (_as_int32(0x9E3B), _as_int32(0x2545))
_PROBABILITY_SCALE = _as_int32(1 << _PROBABILITY_BITS)
_LEVELS = np.array(_MAX_CONFIDENCE + 1, np.uint8)
_OUTCOMES = np.array(4, np.uint8)


class CorruptBlock(ValueError):
    """Raised when stored bytes or decoded ids do not match their checksum."""


class _ContextPredictor:
    """Predicts the id that recently followed each context. Row 0 is the order-1 model and row 1 is order 2."""

    def __init__(self, vocabulary_size: int, num_stripes: int):
        self._step = 0
        self._first_pair = vocabulary_size
        self._slots = np.zeros(vocabulary_size + _PAIR_SLOTS, np.int32)
        self._contexts = np.zeros((2, num_stripes), np.intp)
        self._contexts[1] = vocabulary_size
        self._previous = np.zeros(num_stripes, np.int32)

    def predict(self) -> np.ndarray:
        """Return each stripe's predictions, with the confidence in the high bits and the id in the low bits."""
        predictions = self._slots.take(self._contexts, mode="wrap")
        predictions &= _PREDICTION
        return predictions

    def learn(self, predictions: np.ndarray, ids: np.ndarray, hits: np.ndarray) -> None:
        """Update the slots with the observed ids (repeated for each order) and advance the contexts."""
        self._step += 1
        # A miss decrements the confidence, or replaces the predicted id if the confidence is already zero.
        slots = hits.astype(np.int32)
        slots *= _TWO_LEVELS
        slots -= _ONE_LEVEL
        slots += predictions
        bound = slots >> _SIGN_SHIFT
        bound &= ids
        np.maximum(slots, bound, out=slots)
        np.minimum(slots, np.add(ids, _TOP_LEVEL, out=bound), out=slots)
        slots |= self._step << _ID_BITS + _CONFIDENCE_BITS
        # Resolve conflicting writes to a slot by taking the maximum, which is independent of stripe order.
        np.maximum.at(self._slots, self._contexts.ravel(), slots.ravel())

        current_ids = ids[0]
        pair_slots = self._previous * _PAIR_FACTORS[0]
        pair_slots += current_ids * _PAIR_FACTORS[1]
        pair_slots &= _PAIR
        pair_slots += self._first_pair
        self._contexts[0], self._contexts[1], self._previous = (
            current_ids,
            pair_slots,
            current_ids,
        )


class _InverseCdf:
    """Maps cumulative frequencies to ids. Most lookups are served by a coarse table that fits in the CPU cache."""

    def __init__(self, frequencies: np.ndarray):
        self._several = len(frequencies)
        self._fine = np.repeat(
            np.arange(len(frequencies), dtype=np.min_scalar_type(self._several)),
            frequencies,
        )
        first_ids = self._fine[:: 1 << _COARSE_BITS]
        self._coarse = np.where(
            first_ids == np.append(first_ids[1:], self._fine[-1]),
            first_ids,
            self._several,
        )

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        ids = self._coarse.take(positions >> _COARSE_BITS)
        (ambiguous,) = (ids == self._several).nonzero()
        ids[ambiguous] = self._fine.take(positions[ambiguous])
        return ids


class _MixtureModel:
    """The order-0 model and the mixing weights of all three orders. Both are fixed between calls to ``learn``.

    Each step calls ``weigh``, then ``id_at`` (decoding only), then ``intervals``.
    """

    def __init__(self, vocabulary_size: int):
        self._counts = np.zeros(vocabulary_size, np.int64)
        # Hit counts by confidence levels and agreement. Columns: neither order, order 1 only, order 2 only, both.
        self._outcomes = np.zeros((2 << 2 * _CONFIDENCE_BITS, 4), np.int64)
        self._uncounted = []
        self._rescale(np.ones_like(self._counts))

    def weigh(self, predictions: np.ndarray) -> None:
        self._guess = predicted_ids = predictions & _ID
        confidence = (predictions >> _ID_SHIFT).astype(np.uint8)
        confidence_key = confidence[0] * _LEVELS + confidence[1]
        self._case = (
            confidence_key
            + confidence_key
            + (predicted_ids[0] == predicted_ids[1]).view(np.uint8)
        )
        # Order 0 distributes its weight over all ids by frequency; orders 1 and 2 each put theirs on a single id.
        self._weight = weight = self._weights.take(self._case, axis=1, mode="wrap")
        self._base_weight = _PROBABILITY_SCALE - weight[0]
        self._base_weight -= weight[1]
        self._base_weight >>= _FREQUENCY_SHIFT

    def id_at(self, target: np.ndarray) -> np.ndarray:
        """Find the ids whose intervals contain the targets: subtract the prediction weights, then invert the order-0 CDF."""
        if self._inverse is None:
            self._inverse = _InverseCdf(self._mass)
        predicted_ids, weight = self._guess, self._weight
        offsets = self._below.take(predicted_ids, mode="wrap")
        in_order = predicted_ids[0] <= predicted_ids[1]
        for offset, other_weight, other_first in (
            (offsets[0], weight[1], ~in_order),
            (offsets[1], weight[0], in_order),
        ):
            offset *= self._base_weight
            offset += other_weight * other_first
            np.minimum(offset, target, out=offset)
            np.subtract(target, offset, out=offset)
        weight_below_target = np.minimum(offsets, weight, out=offsets)
        residual = target - weight_below_target[0]
        residual -= weight_below_target[1]
        return self._inverse.ids_at(
            residual.view(np.uint32) // self._base_weight.view(np.uint32)
        )

    def intervals(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the interval starts, interval sizes and prediction hit mask for ``ids`` (repeated for each order)."""
        hits = self._guess == ids
        index = ids[0].astype(np.intp)
        outcome = hits.view(np.uint8)
        self._uncounted.append(
            self._case * _OUTCOMES + outcome[1] + outcome[1] + outcome[0]
        )
        return (
            self._mixed(self._below, index, self._guess < ids),
            self._mixed(self._mass, index, hits),
            hits,
        )

    def learn(self, ids: np.ndarray) -> None:
        """Update the frequencies and mixing weights from a span's ids and prediction outcomes."""
        self._counts += np.bincount(ids.ravel(), minlength=len(self._counts))
        outcomes, self._uncounted = np.concatenate(self._uncounted, axis=None), []
        self._outcomes += np.bincount(outcomes, minlength=self._outcomes.size).reshape(
            self._outcomes.shape
        )
        self._rescale(self._counts)

    def _mixed(
        self, base_table: np.ndarray, index: np.ndarray, prediction_mask: np.ndarray
    ) -> np.ndarray:
        """Return the weighted order-0 term plus the weights of the selected predictions."""
        total = base_table.take(index, mode="wrap")
        weight = self._weight * prediction_mask
        total *= self._base_weight
        total += weight[0]
        total += weight[1]
        return total

    def _rescale(self, counts: np.ndarray) -> None:
        """Normalize the counts to probabilities, smoothed so that every id and order 0 itself have nonzero mass."""
        unseen_mass = (np.count_nonzero(counts) << _FREQUENCY_BITS) // (
            2 * counts.sum()
        )
        min_frequency = max(unseen_mass // len(counts), 1)
        self._mass = (
            min_frequency
            + counts
            * ((1 << _FREQUENCY_BITS) - min_frequency * len(counts))
            // counts.sum()
        ).astype(np.int32)
        self._below = np.cumsum(self._mass, dtype=np.int32) - self._mass
        self._inverse = None
        _, order1_hits, order2_hits, joint_hits = self._outcomes.T
        hit_rates = (
            np.stack([order1_hits, order2_hits + joint_hits]) << _WEIGHT_BITS
        ) // (self._outcomes.sum(axis=1) + 2)
        self._weights = hit_rates.astype(np.int32) << _FREQUENCY_BITS


def _repeat_for_both_orders(ids: np.ndarray) -> np.ndarray:
    repeated_ids = np.empty((2, *ids.shape), np.int32)
    repeated_ids[:] = ids
    return repeated_ids


def _blocked_transpose(matrix: np.ndarray, dtype) -> np.ndarray:
    """Return a transposed copy, built a few rows at a time so that each row is fetched from memory only once."""
    result = np.empty(matrix.shape[::-1], dtype)
    for row in range(0, len(matrix), _ROWS_AT_ONCE):
        result[:, row : row + _ROWS_AT_ONCE] = matrix[row : row + _ROWS_AT_ONCE].T
    return result


def _spans(ids_by_step: np.ndarray) -> list[np.ndarray]:
    """Split the steps into spans between mixture updates. Early spans are short so the model adapts quickly."""
    return np.split(
        ids_by_step,
        [
            step
            for step in range(1, len(ids_by_step))
            if step & (step - 1) == 0 or step % 128 == 0
        ],
    )


def _iter_intervals(
    ids_by_step: np.ndarray, vocabulary_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each step's interval starts and sizes. Each model processes a whole span at a time for cache locality."""
    predictor = _ContextPredictor(vocabulary_size, ids_by_step.shape[1])
    mixture = _MixtureModel(vocabulary_size)
    for span in _spans(ids_by_step):
        predictions = np.empty((2, *span.shape), np.int32)
        for step, ids in enumerate(map(_repeat_for_both_orders, span)):
            predictions[:, step] = step_predictions = predictor.predict()
            predictor.learn(step_predictions, ids, step_predictions & _ID == ids)
        for step in range(0, len(span), _STEPS_AT_ONCE):
            mixture.weigh(predictions[:, step : step + _STEPS_AT_ONCE])
            starts, sizes, _ = mixture.intervals(
                _repeat_for_both_orders(span[step : step + _STEPS_AT_ONCE])
            )
            yield from zip(starts.astype(np.uint64), sizes.astype(np.uint64))
        if len(span):
            mixture.learn(span)


def encode_block(ids: np.ndarray, vocabulary_size: int) -> bytes:
    """Compress a possibly empty array of ids, all of which must be less than ``vocabulary_size``."""
    if (
        not 0 < vocabulary_size <= MAX_VOCABULARY_SIZE
        or ids.max(initial=0) >= vocabulary_size
    ):
        raise ValueError(
            f"ids must lie below the vocabulary size, which may be at most {MAX_VOCABULARY_SIZE}"
        )
    ids = np.ascontiguousarray(ids, "<u4")
    num_stripes = max(-(-len(ids) // STRIPE_IDS), 1)
    num_steps = -(-len(ids) // num_stripes)
    ids_by_step = _blocked_transpose(
        np.pad(ids, (0, num_stripes * num_steps - len(ids))).reshape(
            num_stripes, num_steps
        ),
        np.int32,
    )

    low = np.zeros(num_stripes, np.uint64)
    width = np.full(num_stripes, _FULL_WIDTH, np.uint64)
    # Accumulate each stripe's lower bound at the position of its last digit; propagate carries at the end.
    sums = np.zeros((num_steps + 2) * num_stripes, np.uint64)
    write_pos = np.arange(num_stripes, 2 * num_stripes)
    for start, size in _iter_intervals(ids_by_step, vocabulary_size):
        width >>= _PROBABILITY_BITS
        start *= width
        low += start
        width *= size
        (to_renormalize,) = (width < _LEAST_WIDTH).nonzero()
        width[to_renormalize] <<= _DIGIT_BITS
        flush_pos = write_pos[to_renormalize]
        sums[flush_pos], low[to_renormalize], write_pos[to_renormalize] = (
            low[to_renormalize],
            0,
            flush_pos + num_stripes,
        )
    sums[write_pos] = low

    lengths = write_pos // num_stripes + 1
    sums = sums.reshape(-1, num_stripes)[: lengths.max()]
    for row in range(len(sums) - 1, 0, -1):
        sums[row - 1] += sums[row] >> _DIGIT_BITS
    digits = (
        (sums & _DIGIT_MASK).astype("<u4").T[np.arange(len(sums)) < lengths[:, None]]
    )
    header = _HEADER.pack(len(ids), num_stripes, vocabulary_size, zlib.crc32(ids))
    body = header + lengths.astype("<u2").tobytes() + digits.tobytes()
    return zlib.crc32(body).to_bytes(4, "little") + body


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into its ids. Raises ``CorruptBlock`` on a checksum mismatch."""
    body = block[4:]
    if len(body) < _HEADER.size or zlib.crc32(body) != int.from_bytes(
        block[:4], "little"
    ):
        raise CorruptBlock("the bytes of a block do not match their checksum")
    num_ids, num_stripes, vocabulary_size, checksum = _HEADER.unpack_from(body)
    lengths = np.frombuffer(body, "<u2", num_stripes, _HEADER.size).astype(np.int64)
    digits = np.frombuffer(body, "<u4", offset=_HEADER.size + 2 * num_stripes).astype(
        np.uint32
    )

    predictor = _ContextPredictor(vocabulary_size, num_stripes)
    mixture = _MixtureModel(vocabulary_size)
    width = np.full(num_stripes, _FULL_WIDTH, np.uint64)
    read_pos = np.cumsum(lengths) - lengths + 1
    offset = digits[read_pos - 1].astype(np.uint64) << _DIGIT_BITS | digits[read_pos]
    ids_by_step = np.empty((-(-num_ids // num_stripes), num_stripes), np.int32)
    for span in _spans(ids_by_step):
        for step_ids in span:
            predictions = predictor.predict()
            mixture.weigh(predictions)
            width >>= _PROBABILITY_BITS
            step_ids[:] = mixture.id_at((offset // width).astype(np.int32))
            repeated_ids = _repeat_for_both_orders(step_ids)
            start, size, hits = mixture.intervals(repeated_ids)
            predictor.learn(predictions, repeated_ids, hits)
            offset -= width * start.astype(np.uint64)
            width *= size.astype(np.uint64)
            (to_renormalize,) = (width < _LEAST_WIDTH).nonzero()
            width[to_renormalize] <<= _DIGIT_BITS
            read_pos[to_renormalize] = next_pos = read_pos[to_renormalize] + 1
            offset[to_renormalize] = (
                offset[to_renormalize] << _DIGIT_BITS | digits[next_pos]
            )
        if len(span):
            mixture.learn(span)

    ids = _blocked_transpose(ids_by_step, "<u4").ravel()[:num_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlock("the ids of a block do not match their checksum")
    return ids
