"""Executor-side near-duplicate detection: sketch texts, prune candidate pairs and verify the rest."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
import xxhash

from rookery.llm.arrays import HASH_MULTIPLIER, Ragged, hash_whitespace_tokens, mix

SKETCH_SCHEMA = pa.schema(
    {"n_shingles": pa.int64(), "fingerprint": pa.binary(), "signature": pa.binary()}
)

BYTES_PER_HASH = 2

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters that define near-duplicates and control recall.

    Texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. A pair is a candidate if one of its ``bands`` matches on all
    ``band_rows`` hashes. It is pruned once the probability that it reaches the threshold, given the
    batches of ``batch_hashes`` compared so far, falls below the per-batch share of ``miss_probability``.

    With the defaults, the false negative rate is three in a million for a pair exactly at the
    threshold, and less than one in a hundred million at similarity 0.8.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 48
    band_rows: int = 5
    batch_hashes: int = 40
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not 0 < self.threshold < 1:
            raise ValueError("the threshold must lie between 0 and 1")

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    @cached_property
    def looks(self) -> list[tuple[int, int, int]]:
        """The pruning schedule: start, end and minimum cumulative matches for each batch of hashes.

        Under a uniform prior, ``m`` matches among ``n`` hashes give the similarity a Beta(m + 1,
        n - m + 1) posterior. Its mass above ``t`` is P(Binomial(n + 1, t) <= m) (after Satuluri and
        Parthasarathy, "Bayesian locality sensitive hashing", 2012). A pair at the threshold has so
        few matches with at most ``1 / (1 - t)`` times that probability, which the cutoff accounts for.
        """
        starts = range(0, self.hashes, self.batch_hashes)
        t = self.threshold
        cutoff = self.miss_probability * (1 - t) / len(starts)

        def compute_min_matches(n: int) -> int:
            log_binomials = (
                lgamma(n + 2) - lgamma(m + 1) - lgamma(n + 2 - m) for m in range(n + 1)
            )
            pmf = (
                exp(c + m * log(t) + (n + 1 - m) * log(1 - t))
                for m, c in enumerate(log_binomials)
            )
            return sum(cdf < cutoff for cdf in accumulate(pmf))

        ends = [*starts[1:], self.hashes]
        return [
            (start, end, compute_min_matches(end)) for start, end in zip(starts, ends)
        ]

    def sketch(self, texts: pa.Array) -> dict:
        """Return each text's distinct shingle count, 128-bit shingle set hash and MinHash signature."""
        shingles = self.shingle_hashes(texts)
        factors = (
            mix(
                np.arange(1, self.hashes + 1, dtype=np.uint64) * HASH_MULTIPLIER
            ).astype(np.uint32)
            | 1
        )
        min_hashes = np.full((len(texts), self.hashes), 2**32 - 1, np.uint32)
        shingle_counts, fingerprints = [], []
        for i, signature in enumerate(min_hashes):
            sorted_hashes = np.sort(shingles.row(i))
            distinct = np.delete(
                sorted_hashes, np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
            )
            shingle_counts.append(len(distinct))
            fingerprints.append(xxhash.xxh3_128_digest(distinct))
            values = distinct.astype(np.uint32)[:, None]
            for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
                permuted = values[start : start + _SHINGLE_BATCH_SIZE] * factors
                np.minimum(signature, permuted.min(axis=0), out=signature)
        signatures = [
            row.tobytes() for row in (min_hashes ^ (min_hashes >> 16)).astype("<u2")
        ]
        return {
            "n_shingles": shingle_counts,
            "fingerprint": fingerprints,
            "signature": signatures,
        }

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate row pairs that meet the minimum match count after every batch."""
        matches = np.zeros(len(left), np.int64)
        for start, end, min_matches in self.looks:
            batch = np.ascontiguousarray(signatures[:, start:end])
            matches += np.count_nonzero(
                batch.take(left, axis=0) == batch.take(right, axis=0), axis=1
            )
            keep_mask = matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
        return left, right

    def meet_before(
        self,
        bands: np.ndarray,
        signatures: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Flag the row pairs that also collide in an earlier band, and so are handled there."""
        factors = mix(
            np.arange(1, self.band_rows + 1, dtype=np.uint64) * HASH_MULTIPLIER
        )
        keys = signatures.reshape(-1, self.bands, self.band_rows) @ factors
        has_earlier_match = np.zeros(len(left), bool)
        for band, band_keys in enumerate(keys.T[: bands.max(initial=0)]):
            has_earlier_match |= (band_keys[left] == band_keys[right]) & (band < bands)
        return has_earlier_match

    def shingle_set(self, text: bytes) -> set[bytes]:
        """Return a text's unhashed shingles, for the exact Jaccard comparison."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[offset:] for offset in range(width)))))

    def linked(self, intersection_size: int, union_size: int) -> bool:
        """Check whether the Jaccard similarity reaches the threshold, using integer arithmetic."""
        return (
            intersection_size * self._ratio.denominator
            >= union_size * self._ratio.numerator
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    def shingle_hashes(self, texts: pa.Array) -> Ragged:
        """Return the 64-bit hashes of each text's shingles, including duplicates."""
        words = hash_whitespace_tokens(texts)
        width = self.shingle_words
        # Pad short, non-empty texts to one full shingle.
        padding = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
        values = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
        hashes = values
        for offset in range(1, width):
            hashes = mix(hashes) + np.roll(values, -offset)
        windows = Ragged.from_lengths(mix(hashes), words.lengths + padding)
        return windows.keep(
            windows.places <= np.repeat(windows.lengths - width, windows.lengths)
        )
