"""Two interpolated Kneser-Ney language models, one per class, with shared backoff counts.

Each class has its own highest-order counts. Both back off to the same lower-order continuation
counts, so an n-gram unseen in one class is scored using the pooled data from both.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from rookery.llm.arrays import HASH_MULTIPLIER, Ragged, mix, factorize_keys, sum_by

DISCOUNT = 0.75

_START, _END = 0, 1


def ngrams(sequences: Ragged, order: int) -> Ragged:
    """Return the left-padded n-gram ending at each symbol, including each sequence's end marker."""
    terminated = sequences.ended_with(_END)
    pad_indices = np.repeat(terminated.offsets[:-1], order - 1)
    padded = np.append(
        np.insert(terminated.values, pad_indices, _START), np.zeros(order, np.uint32)
    )
    starts = np.arange(len(terminated.values)) + terminated.owners * (order - 1)
    return Ragged(sliding_window_view(padded, order)[starts], terminated.offsets)


def hash_ngrams(grams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each n-gram (one per row)."""
    multipliers = (
        mix(np.arange(1, grams.shape[1] + 1, dtype=np.uint64) * HASH_MULTIPLIER) | 1
    )
    return np.einsum("ij,j->i", grams, multipliers)


class _NgramTable(NamedTuple):
    """Log probabilities and log backoff weights for one order. Unseen keys map to the last row."""

    grams: pd.Index
    log_probabilities: np.ndarray
    contexts: pd.Index
    log_backoffs: np.ndarray


@dataclass(frozen=True)
class KneserNeyPair:
    """N-gram tables from highest to lowest order, and the log probability of an unseen symbol."""

    levels: tuple[_NgramTable, ...]
    log_uniform: float

    @classmethod
    def estimate(cls, grams: np.ndarray, counts: np.ndarray) -> "KneserNeyPair":
        """Fit both models from distinct n-grams and their ``counts`` (one column per class)."""
        count_tables = [(grams, counts)]
        suffix_maps = []
        while grams.shape[1] > 1:
            suffix_ids, unique_indices = factorize_keys(hash_ngrams(grams[:, 1:]))
            grams = grams[unique_indices, 1:]
            count_tables.append((grams, np.bincount(suffix_ids)[:, None]))
            suffix_maps.append(suffix_ids)
        suffix_maps.append(np.zeros(len(grams), np.int64))

        uniform = 1 / (len(grams) + 1)
        probabilities, levels = np.array([[uniform]]), []
        for (grams, counts), suffix_ids in zip(
            reversed(count_tables), reversed(suffix_maps)
        ):
            context_ids, context_keys = pd.factorize(hash_ngrams(grams[:, :-1]))
            totals = sum_by(context_ids, counts)
            discounted_probs = (
                np.maximum(counts - DISCOUNT, 0) / np.maximum(totals, 1)[context_ids]
            )
            backoffs = 1 - sum_by(context_ids, discounted_probs)
            probabilities = (
                discounted_probs + backoffs[context_ids] * probabilities[suffix_ids]
            )
            gram_keys = pd.Index(hash_ngrams(grams))
            context_keys = pd.Index(context_keys)
            levels.append(
                _NgramTable(
                    gram_keys,
                    _padded_log(probabilities),
                    context_keys,
                    _padded_log(backoffs),
                )
            )
        return cls(tuple(reversed(levels)), float(np.log(uniform)))

    def log_likelihoods(self, sequences: Ragged) -> np.ndarray:
        """Return the natural log probability of each sequence, with one column per class."""
        grams = ngrams(sequences, len(self.levels))
        codes, unique_indices = factorize_keys(hash_ngrams(grams.values))
        return grams.sums(
            self.log_probabilities(grams.values[unique_indices]).take(codes, axis=0)
        )

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return the per-class log probability of each n-gram's last symbol given its context."""
        log_probs = np.zeros((len(grams), 2), np.float32)
        unmatched_rows = np.arange(len(grams))
        for level in self.levels:
            gram_ids = level.grams.get_indexer(hash_ngrams(grams))
            log_terms = level.log_probabilities.take(gram_ids, axis=0)
            unseen = np.flatnonzero(gram_ids < 0)
            grams = grams[unseen]
            context_ids = level.contexts.get_indexer(hash_ngrams(grams[:, :-1]))
            log_terms[unseen] = level.log_backoffs.take(context_ids, axis=0)
            log_probs[unmatched_rows] += log_terms
            unmatched_rows = unmatched_rows[unseen]
            grams = grams[:, 1:]
        log_probs[unmatched_rows] += self.log_uniform
        return log_probs


def _padded_log(values: np.ndarray) -> np.ndarray:
    return np.pad(np.log(values), ((0, 1), (0, 0))).astype(np.float32)
