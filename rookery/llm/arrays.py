"""Represent text batches as flat NumPy arrays for vectorised word and character operations."""

import sys
import unicodedata
from collections.abc import Iterable
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# The SplitMix64 increment: an odd constant with no regular bit pattern.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: Iterable[int]) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> "Ragged":
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls.from_lengths(lists.flatten().to_numpy(), lengths)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    @property
    def places(self) -> np.ndarray:
        """The position of each value within its row."""
        return np.arange(self.offsets[-1]) - np.repeat(self.offsets[:-1], self.lengths)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        return gather(
            self.values, self.offsets[row_indices], self.offsets[row_indices + 1]
        )

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean ``mask``, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def ended_with(self, value: int) -> "Ragged":
        """Return a copy with ``value`` appended to each row."""
        values = np.insert(self.values, self.offsets[1:], value)
        return Ragged(values, self.offsets + np.arange(len(self.offsets)))

    def sums(self, terms: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        """Sum ``terms`` by row. ``terms`` must have one entry per value."""
        non_empty = self.lengths > 0
        totals = np.zeros((len(non_empty), *terms.shape[1:]), dtype)
        totals[non_empty] = np.add.reduceat(
            terms, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Return a zero-copy Arrow binary array with one element per row."""
        item_size = self.values.nbytes // max(1, len(self.values))
        offsets = pa.array(self.offsets * item_size, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(self.values.ravel())]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)


def gather(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Ragged:
    """Gather slices of ``values`` into a ragged array with one row per slice."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    indices = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return Ragged(values[indices], offsets)


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each key, and the index of one occurrence of each code."""
    codes, unique_keys = pd.factorize(keys)
    unique_indices = np.empty(len(unique_keys), np.int64)
    unique_indices[codes] = np.arange(len(keys))
    return codes, unique_indices


def sum_by(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum each column of ``values``, grouped by ``group_ids``."""
    return np.column_stack([np.bincount(group_ids, column) for column in values.T])


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text. Nulls become empty rows."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Ragged(values, offsets - offsets[0])


def code_points(texts: pa.Array) -> Ragged:
    """Decode texts to code points. Nulls become empty rows and invalid UTF-8 becomes U+FFFD."""
    decoded = [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.binary()).to_pylist()
    ]
    values = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    return Ragged.from_lengths(values, [len(text) for text in decoded])


class CharKind(IntEnum):
    """Character categories. Those up to and including ``DIGIT`` are word characters."""

    LETTER = 0
    CAPITAL = 1
    ACCENT = 2
    DIGIT = 3
    SPACE = 4
    SENTENCE_END = 5
    PUNCTUATION = 6
    SYMBOL = 7


def classify(characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``CharKind`` and lowercase form of each code point."""
    kinds, lowercase = _character_tables(int(characters.max(initial=0)).bit_length())
    return kinds.take(characters), lowercase.take(characters)


@cache
def _character_tables(bits: int) -> tuple[np.ndarray, np.ndarray]:
    codes = range(min(1 << bits, sys.maxunicode + 1))
    kinds = np.fromiter((_classify_character(chr(code)) for code in codes), np.uint8)
    return kinds, np.fromiter((ord(chr(code).lower()[0]) for code in codes), np.uint32)


def _classify_character(character: str) -> CharKind:
    if character.isalpha():
        return CharKind.CAPITAL if character.isupper() else CharKind.LETTER
    if character.isspace():
        return CharKind.SPACE
    if character in ".!?。！？।؟":
        return CharKind.SENTENCE_END
    if character in ",;:'\"()-–—‘’“”«»¿¡、，،":
        return CharKind.PUNCTUATION
    return {"M": CharKind.ACCENT, "N": CharKind.DIGIT}.get(
        unicodedata.category(character)[0], CharKind.SYMBOL
    )


class Words(NamedTuple):
    """The 64-bit ``hashes`` of each text's words, with their offsets in the flattened text."""

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray


def find_words(text: Ragged, in_word: np.ndarray) -> Words:
    """Find and hash runs of bytes or characters where ``in_word`` is true, within each row."""
    boundary = np.ones(len(in_word) + 1, bool)
    boundary[1:-1] = in_word[1:] != in_word[:-1]
    boundary[text.offsets] = True
    starts = np.flatnonzero(boundary[:-1] & in_word)
    ends = np.flatnonzero(boundary[1:] & in_word) + 1
    item_size = text.values.itemsize
    hashes = _hash_slices(
        text.values.view(np.uint8), starts * item_size, ends * item_size
    )
    return Words(Ragged(hashes, np.searchsorted(starts, text.offsets)), starts, ends)


def hash_whitespace_tokens(texts: pa.Array) -> Ragged:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each token."""
    text = utf8_bytes(pc.ascii_lower(texts))
    is_whitespace = (text.values == 0x20) | (
        (text.values >= 0x09) & (text.values <= 0x0D)
    )
    return find_words(text, ~is_whitespace).hashes


def _hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash non-empty byte slices by summing the hashes of their 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunk_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    num_chunks = (ends - starts + 7) >> 3
    chunk_offsets = np.cumsum(num_chunks) - num_chunks
    positions = np.repeat(starts - 8 * chunk_offsets, num_chunks) + 8 * np.arange(
        num_chunks.sum()
    )
    remaining_bytes = (np.repeat(ends, num_chunks) - positions).view(np.uint64)
    chunks = chunk_view[positions] << (64 - 8 * np.minimum(remaining_bytes, 8))
    return np.add.reduceat(
        mix(mix(chunks) + remaining_bytes * HASH_MULTIPLIER), chunk_offsets
    )
