"""A log-frequency Bloom filter that stores an approximate count for each key.

Each count is quantised to its bit length, called its *level*, and a key of level ``q`` is inserted
once for each level from 1 to ``q`` (Talbot and Osborne, "Smoothed Bloom filter language models",
2007). A lookup probes successive levels until the first miss. It never underestimates the level,
and each additional level of overestimation is about a hundred times less likely.
"""

from typing import NamedTuple

import numpy as np

from rookery.llm.arrays import HASH_MULTIPLIER, mix

BITS_PER_ENTRY = 12
_BITS_PER_PROBE = 6

EMPTY_SEGMENT = np.zeros(1, np.uint64)

# The geometric mean of the minimum and maximum count at each level.
TYPICAL_COUNTS = np.array(
    [0.0, *(np.sqrt(2.0 ** (q - 1) * (2.0**q - 1)) for q in range(1, 65))]
)


def get_segment_ids(keys: np.ndarray, segments: int) -> np.ndarray:
    """Assign each key to one of ``segments`` equal ranges, each with its own filter."""
    return (((keys >> 32) * segments) >> 32).view(np.int64)


def build_segment(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter segment from distinct keys and their counts, sized to fit its entries."""
    levels = np.frexp(counts)[1]
    cells = np.zeros(levels.sum() * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(cells, *_probe(keys, level, len(cells)))
    return cells


def query_segment(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up key levels in a single segment. All keys must belong to that segment."""
    return Shard.of(np.array([0]), cells, np.array([len(cells)]), 1, range(1)).levels(
        keys
    )


class Shard(NamedTuple):
    """The concatenated filter segments in ``span``. ``sizes`` is 0 for all other segments."""

    span: range
    cells: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(
        cls,
        segment_ids: np.ndarray,
        cells: np.ndarray,
        sizes: np.ndarray,
        segments: int,
        span: range,
    ) -> "Shard":
        """Build a shard from segment ids, their concatenated ``cells`` and their cell counts."""
        starts = np.zeros(segments, np.int64)
        all_sizes = np.zeros(segments, np.uint64)
        starts[segment_ids], all_sizes[segment_ids] = np.cumsum(sizes) - sizes, sizes
        return cls(span, cells, starts, all_sizes)

    def covers(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys in this shard's range, whether or not they were inserted."""
        segment_ids = get_segment_ids(keys, len(self.sizes))
        return (segment_ids >= self.span.start) & (segment_ids < self.span.stop)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the level of each key, or 0 if it is absent or belongs to another shard."""
        levels = np.zeros(len(keys), np.uint8)
        segment_ids = get_segment_ids(keys, len(self.sizes))
        active = np.flatnonzero(self.sizes[segment_ids])
        for level in range(1, len(TYPICAL_COUNTS)):
            active_segments = segment_ids[active]
            cell_indices, masks = _probe(
                keys[active], level, self.sizes[active_segments]
            )
            active = active[
                self.cells[self.starts[active_segments] + cell_indices] & masks == masks
            ]
            if not len(active):
                break
            levels[active] = level
        return levels


def _probe(
    keys: np.ndarray, level: int, num_cells: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return cell indices and bitmasks. An entry's bits share a cell, so a probe is one read."""
    hashes = mix(keys + level * HASH_MULTIPLIER % 2**64)
    bit_hashes = hashes * HASH_MULTIPLIER
    masks = np.zeros(len(keys), np.uint64)
    for i in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << ((bit_hashes >> (58 - 6 * i)) & 63)
    return (((hashes >> 32) * num_cells) >> 32).view(np.int64), masks
