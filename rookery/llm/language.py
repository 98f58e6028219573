"""Language identification from averaged embeddings of hashed subwords.

A text is represented by the mean embedding of its character n-grams, and a linear softmax classifier
maps that to probabilities (Joulin et al., "Bag of tricks for efficient text classification", 2017).
The model is trained by stochastic gradient descent on a bounded sample. Part of the sample is held
out to calibrate the probabilities and choose the confidence threshold for rejecting predictions.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm.arrays import CharKind, Ragged, classify, code_points, factorize_keys
from rookery.llm.sampling import labelled_sample
from rookery.llm.workers import iter_text_slices, with_text_metrics
from rookery.sources.scratch import scratch_scope

UNDETERMINED = "und"
MAX_SAMPLE_BYTES = 4_000_000

_MAX_SUBWORD_LENGTH = 4
_BUCKET_BITS = 18
_EMBEDDING_DIM = 16
_BATCH_SIZE = 32
_SUBWORDS_PER_EXAMPLE = 256
_MIN_SPAN_LENGTH = 16
_CALIBRATION_SPANS = 4000

_RESULT_SCHEMA = pa.schema(
    {"lang_pred": pa.string(), "lang_score": pa.float64(), "rejected": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier. Logits are scaled by ``sharpness * num_subwords ** growth``."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    threshold: float = 0.0

    def __call__(self, texts: pa.Array) -> dict[str, np.ndarray]:
        subwords = _hash_subwords(texts)
        logits = _mean_logits(subwords, self.embeddings, self.weights)
        probs = _softmax(
            logits * self.sharpness * subwords.lengths[:, None] ** self.growth
        )
        is_scorable = (subwords.lengths > 0) & (self.languages != (UNDETERMINED,))
        predictions = np.array(self.languages, object)[probs.argmax(axis=1)]
        score = np.where(is_scorable, probs.max(axis=1), 0.0)
        return {
            "lang_pred": np.where(is_scorable, predictions, UNDETERMINED),
            "lang_score": score,
            "rejected": ~is_scorable | (score < self.threshold),
        }


def fit_identifier(
    docs: DataFrame,
    label_column: str = "lang",
    text_column: str = "text",
    max_sample_bytes: int = MAX_SAMPLE_BYTES,
    precision: float = 0.99,
    steps_per_language: int = 500,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train on at most ``max_sample_bytes`` of whole texts, split evenly across languages.

    The rejection threshold is the lowest at which the accepted calibration spans reach
    ``precision``. Rows with no label or no letters are ignored, and duplicates count once. If no
    usable rows remain, the model labels every text as undetermined.
    """
    with scratch_scope(docs.sparkSession):
        label = F.col(label_column).cast("string")
        sample = labelled_sample(docs, label, text_column, max_sample_bytes)
        sample = (
            sample.withColumn("order", F.xxhash64("text", "label"))
            .toArrow()
            .sort_by("order")
        )
    parts = [
        _hash_subwords(texts)
        for texts in iter_text_slices(sample["text"].combine_chunks())
    ]
    lengths = np.concatenate([[], *(part.lengths for part in parts)]).astype(np.int64)
    if not lengths.any():
        zero_embeddings = np.zeros((1 << _BUCKET_BITS, 1), np.float32)
        return LanguageIdentifier((UNDETERMINED,), zero_embeddings, zero_embeddings[:1])
    subwords = Ragged.from_lengths(
        np.concatenate([p.values for p in parts]), lengths[lengths > 0]
    )
    languages, labels = np.unique(
        sample["label"].to_numpy()[lengths > 0], return_inverse=True
    )

    rng = np.random.default_rng(seed)
    indices_by_language = [
        np.flatnonzero(labels == label_id) for label_id in range(len(languages))
    ]
    holdout_indices = np.concatenate([indices[5::6] for indices in indices_by_language])
    train_indices = np.setdiff1d(np.arange(len(labels)), holdout_indices)
    embeddings, weights = _train(
        subwords, labels, train_indices, steps_per_language, rng
    )
    if not len(holdout_indices):
        return LanguageIdentifier(tuple(languages), embeddings, weights)

    calibration_indices = rng.choice(holdout_indices, _CALIBRATION_SPANS)
    starts, sizes = _sample_spans(subwords, calibration_indices, rng)
    bucket_logits = embeddings @ weights
    spans = (
        subwords.values[start : start + size] for start, size in zip(starts, sizes)
    )
    logits = np.array([bucket_logits.take(span, axis=0).mean(axis=0) for span in spans])
    calibration = _calibrate(logits, sizes, labels[calibration_indices], precision)
    return LanguageIdentifier(tuple(languages), embeddings, weights, *calibration)


def identify_language(
    docs: DataFrame, model: LanguageIdentifier, text_column: str = "text"
) -> DataFrame:
    """Add the most likely language as ``lang_pred``, its ``lang_score`` and a ``rejected`` flag.

    A text that is null or has no letters is labelled ``und``, scored 0 and rejected. Ties go to the
    language that sorts first.
    """
    return with_text_metrics(docs, text_column, model, _RESULT_SCHEMA)


def _hash_subwords(texts: pa.Array) -> Ragged:
    """Hash each text's within-word n-grams, including word boundaries, to buckets in text order."""
    chars = code_points(texts).ended_with(ord(" "))
    kinds, lowercased = classify(chars.values)
    has_letter = chars.sums(kinds <= CharKind.CAPITAL, np.int64) > 0
    is_word_char = (kinds <= CharKind.ACCENT) & np.repeat(has_letter, chars.lengths)
    size = len(is_word_char)
    is_word_char = np.pad(is_word_char, (1, _MAX_SUBWORD_LENGTH))
    symbols = np.pad(lowercased, (1, _MAX_SUBWORD_LENGTH)) * is_word_char + np.uint32(1)

    buckets = np.empty((size, _MAX_SUBWORD_LENGTH - 1), np.int32)
    valid = np.empty(buckets.shape, bool)
    hashes = symbols[:size] * 0x85EBCA6B
    within_word = is_word_char[:size] | is_word_char[1 : size + 1]
    for offset in range(1, _MAX_SUBWORD_LENGTH):
        hashes = (
            hashes ^ (hashes >> 15) ^ symbols[offset : size + offset]
        ) * 0x9E3779B1
        buckets[:, offset - 1], valid[:, offset - 1] = (
            hashes >> (32 - _BUCKET_BITS),
            within_word,
        )
        within_word = within_word & is_word_char[offset : size + offset]
    return Ragged(buckets.ravel(), chars.offsets * buckets.shape[1]).keep(valid.ravel())


def _mean_logits(
    subwords: Ragged, embeddings: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    means = np.zeros((len(subwords.lengths), embeddings.shape[1]), np.float32)
    for i in np.flatnonzero(subwords.lengths):
        buckets = subwords.row(i)
        means[i] = np.full(
            len(buckets), 1 / len(buckets), np.float32
        ) @ embeddings.take(buckets, axis=0)
    return (means[:, :, None] * weights.astype(np.float64)).sum(axis=1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _sample_spans(
    subwords: Ragged, texts: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of one random span per text, from about a word to the full text."""
    lengths = subwords.lengths[texts]
    target_sizes = _MIN_SPAN_LENGTH * (lengths / _MIN_SPAN_LENGTH) ** rng.uniform(
        0, 1.5, len(texts)
    )
    sizes = np.clip(target_sizes.astype(np.int64), 1, lengths)
    return subwords.offsets[texts] + rng.integers(lengths - sizes + 1), sizes


def _train(
    subwords: Ragged,
    labels: np.ndarray,
    texts: np.ndarray,
    steps_per_language: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimize cross entropy on random spans with SGD, decaying the learning rate linearly to zero."""
    num_languages = labels.max() + 1
    # Unseen subwords keep zero embeddings, so an unknown script gets a low-confidence prediction.
    embeddings = np.zeros((1 << _BUCKET_BITS, _EMBEDDING_DIM), np.float32)
    weights = rng.normal(
        0, _EMBEDDING_DIM**-0.5, (_EMBEDDING_DIM, num_languages)
    ).astype(np.float32)
    example_ids = np.repeat(np.arange(_BATCH_SIZE), _SUBWORDS_PER_EXAMPLE)
    for learning_rate in np.linspace(
        1, 0, steps_per_language * num_languages, False, dtype=np.float32
    ):
        batch_indices = rng.choice(texts, _BATCH_SIZE)
        starts, sizes = _sample_spans(subwords, batch_indices, rng)
        sampled_subwords = subwords.values[
            starts[example_ids] + rng.integers(sizes[example_ids])
        ]
        codes, positions = factorize_keys(sampled_subwords)
        buckets = sampled_subwords[positions]
        counts = np.bincount(
            example_ids * len(buckets) + codes, minlength=_BATCH_SIZE * len(buckets)
        )
        frequencies = (
            counts.reshape(_BATCH_SIZE, -1).astype(np.float32) / _SUBWORDS_PER_EXAMPLE
        )

        hidden = frequencies @ embeddings[buckets]
        errors = _softmax(hidden @ weights)
        errors[np.arange(_BATCH_SIZE), labels[batch_indices]] -= 1
        embeddings[buckets] -= (
            4 * learning_rate * (frequencies.T @ (errors @ weights.T))
        )
        weights -= learning_rate * (hidden.T @ errors) / _BATCH_SIZE
    return embeddings, weights


def _calibrate(
    logits: np.ndarray, sizes: np.ndarray, labels: np.ndarray, precision: float
) -> tuple[float, float, float]:
    """Find the scaling that minimizes cross entropy and the lowest threshold meeting ``precision``."""

    def compute_probs(scaling: tuple[float, float]) -> np.ndarray:
        return _softmax(logits * scaling[0] * sizes[:, None] ** scaling[1])

    def cross_entropy(scaling: tuple[float, float]) -> float:
        return -np.log(
            compute_probs(scaling)[np.arange(len(labels)), labels] + 1e-6
        ).sum()

    best = min(
        product(np.geomspace(1 / 64, 4, 25), np.linspace(0, 0.5, 5)), key=cross_entropy
    )
    probs = compute_probs(best)
    order = np.argsort(-probs.max(axis=1), kind="stable")
    cumulative_correct = np.cumsum((probs.argmax(axis=1) == labels)[order])
    cutoff_indices = order[
        cumulative_correct >= precision * np.arange(1, len(order) + 1)
    ]
    return (
        float(best[0]),
        float(best[1]),
        float(probs.max(axis=1)[cutoff_indices].min(initial=1.0)),
    )
