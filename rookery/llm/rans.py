"""Static range asymmetric numeral systems (rANS) coding with interleaved lanes.

Symbol ``i`` of a block goes to lane ``i % lanes``. The lanes advance together, one array operation
per step, and share one stream of 32-bit words (Giesen, "Interleaved entropy coders", 2014). Their
final states form the block's *checkpoint*. A block can be decoded independently given its
checkpoint and the frequency table.
"""

import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_PRECISION = 20
_STATE_LOWER_BOUND = 1 << 31
_SYMBOLS_PER_LANE = 512


class CorruptBlockError(ValueError):
    """Raised when a block or its frequency table fails an integrity check."""


@dataclass(frozen=True)
class FrequencyTable:
    """Symbol frequencies, normalised to a total of ``2 ** 20`` slots."""

    frequencies: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalise counts, giving every observed symbol at least one slot."""
        free_slots = (1 << _PRECISION) - np.count_nonzero(counts)
        if free_slots < 0:
            raise ValueError(f"more than {1 << _PRECISION} distinct symbols")
        frequencies = counts * free_slots // counts.sum() + (counts > 0)
        frequencies[counts.argmax()] += (1 << _PRECISION) - frequencies.sum()
        return cls(frequencies.astype(np.uint64))

    @classmethod
    def from_bytes(cls, packed: bytes) -> "FrequencyTable":
        try:
            return cls(np.frombuffer(zlib.decompress(packed), "<u4").astype(np.uint64))
        except zlib.error as error:
            raise CorruptBlockError("the frequency table is damaged") from error

    @cached_property
    def packed(self) -> bytes:
        """The table as compressed bytes, including zlib's built-in checksum."""
        return zlib.compress(self.frequencies.astype("<u4").tobytes())

    @cached_property
    def first_slots(self) -> np.ndarray:
        return np.cumsum(self.frequencies) - self.frequencies

    @cached_property
    def symbol_at(self) -> np.ndarray:
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(symbols, self.frequencies.view(np.int64))


def encode(symbols: np.ndarray, table: FrequencyTable) -> tuple[bytes, bytes]:
    """Encode a block and return its checkpoint and payload. All symbols must occur in the table."""
    n_lanes = len(symbols) // _SYMBOLS_PER_LANE + 1
    states = np.full(n_lanes, _STATE_LOWER_BOUND, np.uint64)
    words = []
    for start in reversed(range(0, len(symbols), n_lanes)):
        batch = symbols[start : start + n_lanes]
        state = states[: len(batch)]
        frequency = table.frequencies.take(batch)
        renorm_lanes = np.flatnonzero(state >= frequency << (63 - _PRECISION))
        words.append(state[renorm_lanes].astype("<u4").tobytes())
        state[renorm_lanes] >>= 32
        quotient, remainder = np.divmod(state, frequency)
        state[:] = (quotient << _PRECISION) + remainder + table.first_slots.take(batch)
    return states.astype("<u8").tobytes(), b"".join(reversed(words))


def decode(
    checkpoint: bytes, payload: bytes, length: int, table: FrequencyTable
) -> np.ndarray:
    """Decode ``length`` symbols and verify that every lane ends in the encoder's initial state."""
    n_lanes = length // _SYMBOLS_PER_LANE + 1
    if len(checkpoint) != 8 * n_lanes or len(payload) % 4:
        raise CorruptBlockError("the block has the wrong size")
    states = np.frombuffer(checkpoint, "<u8").copy()
    words = np.frombuffer(payload, "<u4")
    symbols = np.empty(length, "<u4")
    for start in range(0, length, n_lanes):
        state = states[: length - start]
        slot = state & ((1 << _PRECISION) - 1)
        batch = symbols[start : start + n_lanes] = table.symbol_at.take(
            slot.view(np.int64)
        )
        slot_offset = slot - table.first_slots.take(batch)
        state[:] = table.frequencies.take(batch) * (state >> _PRECISION) + slot_offset
        renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
        if len(renorm_lanes) > len(words):
            raise CorruptBlockError("the payload ends too early")
        state[renorm_lanes] = (state[renorm_lanes] << 32) | words[: len(renorm_lanes)]
        words = words[len(renorm_lanes) :]
    if len(words) or (states != _STATE_LOWER_BOUND).any():
        raise CorruptBlockError("the lanes do not end in their first state")
    return symbols
