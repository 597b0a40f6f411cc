"""Compress blocks of token ids with a range coder driven by an adaptive context-mixing model.

A block is split into equal-length *lanes* that are coded in parallel, so every step is vectorised across all lanes.
Each lane has its own coder state and context. All lanes share one model, which is reset for each block.

Block layout (little-endian): ``_HEADER``; each lane's initial 64-bit code value; the coders' 32-bit words
in decoding order; a CRC-32 of all preceding bytes.
"""

import struct
import zlib

import numpy as np

MAX_VOCABULARY = 1 << 19

# Magic bytes, id count, vocabulary size and CRC-32 of the ids.
_HEADER = "<4sIII"
_MAGIC = b"CMR1"

_LANE_LENGTH = 384

# Probabilities are weighted sums of frequencies, in fixed point with denominator 2 ** _TOTAL_BITS.
_FREQUENCY_BITS, _WEIGHT_BITS = 20, 8
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS

# A range that drops below _NARROW is renormalised by shifting it left one word.
_WORD_BITS = 32
_NARROW = 1 << 30

_CONTEXT_BITS = 17
_CONTEXT_MULTIPLIERS = np.uint32(0x9E3779B1), np.uint32(0x85EBCA77)

# A context table entry packs the predicted id with a confidence counter in the low bits.
_CONFIDENCE_BITS = 2
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_MIXER_CONTEXT_COUNT = 2 << 2 * _CONFIDENCE_BITS

_WEIGHT_UPDATE_INTERVAL = 16


class CorruptBlock(ValueError):
    """Raised when a block fails format or checksum validation."""


class _MixtureModel:
    """``P(id) = w0 * frequency(id) + w1 * [id == order-1 prediction] + w2 * [id == order-2 prediction]``.

    Order 0 counts the ids seen so far. Orders 1 and 2 store one prediction per context (the last id and a hash of the
    last two, respectively), updated by majority vote. Weights are learned per *mixer context* (``_situations``): the
    two confidences and whether the predictions agree. Integer arithmetic keeps decoding reproducible across machines.
    """

    def __init__(self, vocab_size: int, num_lanes: int) -> None:
        self._counts = np.zeros(vocab_size, np.int64)
        self._uncounted: list[np.ndarray] = []
        self._tables = np.zeros(vocab_size, np.int32), np.zeros(
            1 << _CONTEXT_BITS, np.int32
        )
        self._contexts = np.zeros(num_lanes, np.intp), np.zeros(num_lanes, np.intp)
        self._previous = np.zeros(num_lanes, np.uint32)
        self._credit = np.full((3, _MIXER_CONTEXT_COUNT), 1 << _WEIGHT_BITS, np.int64)
        self._steps = 0
        self._recount()
        self._reweigh()
        self._predict()

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower bound and width of each lane's id in the cumulative distribution."""
        low = self._weight * self._starts.take(ids)
        width = self._weight * self._frequencies.take(ids)
        for predicted, mass in zip(self._guesses, self._masses):
            low += mass * (predicted < ids)
            width += mass * (predicted == ids)
        return low, width

    def id_at(self, targets: np.ndarray) -> np.ndarray:
        """Find the id whose interval contains each target: remove the prediction masses and invert the order-0 CDF."""
        if self._owners is None:
            self._owners = np.repeat(
                np.arange(len(self._counts), dtype=np.int32), self._frequencies
            )
        (order1_id, order2_id), (order1_mass, order2_mass) = self._guesses, self._masses
        order2_start = self._weight * self._starts.take(order2_id) + order1_mass * (
            order1_id <= order2_id
        )
        targets = np.maximum(np.minimum(targets, order2_start), targets - order2_mass)
        targets = np.maximum(
            np.minimum(targets, self._weight * self._starts.take(order1_id)),
            targets - order1_mass,
        )
        return self._owners.take((targets / self._weight).astype(np.intp), mode="clip")

    def advance(self, ids: np.ndarray, width: np.ndarray) -> None:
        """Update the model with the ids just coded and their interval widths, then predict the next ids."""
        self._steps += 1
        if (
            self._steps < _WEIGHT_UPDATE_INTERVAL // 4
            or self._steps % _WEIGHT_UPDATE_INTERVAL == 0
        ):
            self._give_credit(ids, width)
            self._reweigh()
        for table, context, entry, predicted in zip(
            self._tables, self._contexts, self._entries, self._guesses
        ):
            confidence = entry & _MAX_CONFIDENCE
            hit = predicted == ids
            updated_entry = entry + (
                (hit & (confidence < _MAX_CONFIDENCE)).view(np.int8)
                - (~hit).view(np.int8)
            )
            should_replace = (confidence == 0) & ~hit
            table[context] = updated_entry + should_replace * (
                (ids << _CONFIDENCE_BITS) - updated_entry
            )
        current = ids.view(np.uint32)
        hashes = (
            self._previous * _CONTEXT_MULTIPLIERS[0] + current
        ) * _CONTEXT_MULTIPLIERS[1]
        self._contexts, self._previous = (
            ids.astype(np.intp),
            (hashes >> 32 - _CONTEXT_BITS).astype(np.intp),
        ), current
        self._uncounted.append(ids)
        if self._steps.bit_count() == 1:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=len(self._counts)
            )
            self._uncounted = []
            self._recount()
        self._predict()

    def _predict(self) -> None:
        order1, order2 = self._entries = [
            table.take(context) for table, context in zip(self._tables, self._contexts)
        ]
        self._guesses = order1 >> _CONFIDENCE_BITS, order2 >> _CONFIDENCE_BITS
        confidences = (
            order1 & _MAX_CONFIDENCE
        ) << _CONFIDENCE_BITS | order2 & _MAX_CONFIDENCE
        self._situations = (
            2 * confidences + (self._guesses[0] == self._guesses[1])
        ).astype(np.intp)
        self._weight, *self._masses = (
            weights.take(self._situations) for weights in self._weights
        )

    def _give_credit(self, ids: np.ndarray, width: np.ndarray) -> None:
        """Run one online expectation-maximisation step, accumulating each order's responsibility for the coded ids."""
        masses = [
            (mass * (predicted == ids)).astype(np.int64)
            for predicted, mass in zip(self._guesses, self._masses)
        ]
        self._credit -= self._credit >> 2
        for responsibilities, component_mass in zip(
            self._credit, [width - sum(masses), *masses]
        ):
            np.add.at(
                responsibilities,
                self._situations,
                (component_mass << _WEIGHT_BITS) // width,
            )

    def _reweigh(self) -> None:
        # Keep the order-0 weight at 1 or more so that no id has zero probability.
        prediction_weights = (
            self._credit[1:] * ((1 << _WEIGHT_BITS) - 1) // self._credit.sum(axis=0)
        )
        weights = [
            (1 << _WEIGHT_BITS) - prediction_weights.sum(axis=0),
            *(prediction_weights << _FREQUENCY_BITS),
        ]
        self._weights = np.array(weights, np.int32)

    def _recount(self) -> None:
        # Good-Turing estimate: reserve about as much probability mass for unseen ids as for ids seen once.
        unseen_count = 1 + np.count_nonzero(self._counts == 1)
        budget = (1 << _FREQUENCY_BITS) - len(self._counts)
        scaled = self._counts * budget // (int(self._counts.sum()) + unseen_count)
        self._frequencies = (
            scaled + 1 + (budget - int(scaled.sum())) // len(scaled)
        ).astype(np.int32)
        self._starts = np.cumsum(self._frequencies, dtype=np.int32) - self._frequencies
        self._owners = None


def _get_lane_shape(num_ids: int) -> tuple[int, int]:
    """Return the lane count and lane length for ``num_ids`` ids."""
    num_lanes = max(1, -(-num_ids // _LANE_LENGTH))
    return num_lanes, -(-num_ids // num_lanes)


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Compress ids below ``vocab_size`` into an independently decodable block."""
    ids = np.ascontiguousarray(ids, "<u4")
    if not ids.max(initial=0) < vocab_size <= MAX_VOCABULARY:
        raise ValueError(
            f"Ids must lie below the size of the vocabulary, which must not exceed {MAX_VOCABULARY}."
        )
    num_lanes, length = _get_lane_shape(len(ids))
    steps = (
        np.pad(ids, (0, num_lanes * length - len(ids)))
        .reshape(num_lanes, length)
        .T.astype(np.int32, order="C")
    )
    model = _MixtureModel(vocab_size, num_lanes)
    ranges = np.full(num_lanes, _NARROW << _WORD_BITS)
    low_offsets = np.empty((length, num_lanes), np.int64)
    renorm_history = []
    for step_ids, low_offset in zip(steps, low_offsets):
        low, width = model.interval(step_ids)
        ranges >>= _TOTAL_BITS
        np.multiply(ranges, low, out=low_offset)
        ranges *= width
        renorm_history.append(np.flatnonzero(ranges < _NARROW))
        ranges[renorm_history[-1]] <<= _WORD_BITS
        model.advance(step_ids, width)

    # Sum the lower-bound offsets in reverse so that every carry is propagated before its word is written.
    codes, words = np.zeros(num_lanes, "<i8"), []
    for low_offset, renorm_lanes in zip(low_offsets[::-1], renorm_history[::-1]):
        words.append(codes[renorm_lanes].astype("<u4").tobytes())
        codes[renorm_lanes] >>= _WORD_BITS
        codes += low_offset
    header = struct.pack(_HEADER, _MAGIC, len(ids), vocab_size, zlib.crc32(ids))
    body = b"".join([header, codes.tobytes(), *words[::-1]])
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into ids. Raises ``CorruptBlock`` unless both its bytes and the ids match their checksums."""
    body = block[:-4]
    checksum = int.from_bytes(block[-4:], "little")
    if not body.startswith(_MAGIC) or zlib.crc32(body) != checksum:
        raise CorruptBlock("A block of token ids is damaged or of another format.")
    _, num_ids, vocab_size, ids_checksum = struct.unpack_from(_HEADER, body)
    num_lanes, length = _get_lane_shape(num_ids)
    codes = np.frombuffer(body, "<i8", num_lanes, struct.calcsize(_HEADER)).copy()
    words = np.frombuffer(body, "<u4", offset=struct.calcsize(_HEADER) + codes.nbytes)
    model = _MixtureModel(vocab_size, num_lanes)
    ranges = np.full(num_lanes, _NARROW << _WORD_BITS)
    steps = np.empty((length, num_lanes), np.int32)
    for step_ids in steps:
        ranges >>= _TOTAL_BITS
        step_ids[:] = model.id_at(
            (codes.view(np.uint64) // ranges.view(np.uint64)).astype(np.int32)
        )
        low, width = model.interval(step_ids)
        codes -= ranges * low
        ranges *= width
        renorm_lanes = np.flatnonzero(ranges < _NARROW)
        ranges[renorm_lanes] <<= _WORD_BITS
        codes[renorm_lanes] = (
            codes[renorm_lanes] << _WORD_BITS | words[: len(renorm_lanes)]
        )
        words = words[len(renorm_lanes) :]
        model.advance(step_ids, width)
    ids = steps.T.astype("<u4", order="C").ravel()[:num_ids]
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlock("A block decodes to other ids than were written.")
    return ids
