"""Document quality scoring with a conditional random field (CRF) over lines.

Each line is labelled good or bad from its own features and those of its neighbours, and adjacent
lines tend to share a label. A document's score is the expected fraction of its characters that are
in good lines.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.llm import crf
from rookery.llm.arrays import CharKind, Ragged, classify, code_points, find_words, mix
from rookery.llm.sampling import labelled_sample
from rookery.llm.workers import make_text_udf, with_text_metrics
from rookery.sources.scratch import scratch_scope

MAX_SAMPLE_BYTES = 8_000_000

LINE_FEATURES = (
    *(f"share of {kind.name.lower()}" for kind in CharKind),
    "log length",
    "log word length",
    "share of short words",
    "share of words that occur earlier in the line",
    "share of words equal to the one before",
    "share of word triples that occur earlier in the text",
    "line occurs earlier in the text",
    "starts with a capital",
    "ends a sentence",
)

# Ratio features are noisy on lines much shorter than this, so those lines are down-weighted.
_TELLING_CHARACTERS = 50

_LINE_FEATURES_SCHEMA = pa.schema(
    {"features": pa.list_(pa.float32()), "lengths": pa.list_(pa.int64())}
)
_SCORE_SCHEMA = pa.schema({"quality_score": pa.float64()})
_LINE_SCORES_SCHEMA = pa.schema({"line_scores": pa.list_(pa.float64())})


class LineFeatures(NamedTuple):
    """Line ``lengths`` grouped by text, and one row of ``LINE_FEATURES`` per line."""

    lengths: Ragged
    features: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF, with the mean (``centre``) and scale (``spread``) to standardise features."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    coupling: float

    def __call__(self, texts: pa.Array) -> dict:
        lines = extract_line_features(texts)
        lengths = lines.lengths
        unary_scores = (
            _build_context_features(lines, self.centre, self.spread) @ self.weights
        )
        p_good = crf.marginals(Ragged(unary_scores, lengths.offsets), self.coupling)
        score = lengths.sums(p_good * lengths.values) / np.maximum(
            lengths.sums(lengths.values), 1
        )
        return {
            "quality_score": score,
            "line_scores": Ragged(p_good, lengths.offsets).to_lists(),
        }


def fit_quality(
    docs: DataFrame,
    label_column: str = "quality",
    text_column: str = "text",
    max_sample_bytes: int = MAX_SAMPLE_BYTES,
    penalty: float = 1.0,
) -> QualityModel:
    """Fit a quality model on at most ``max_sample_bytes`` of untruncated texts.

    The budget is split evenly between labels 1 (good) and 0 (bad). Lines inherit their document's
    label. Documents are concatenated in random pairs so that the CRF sees label transitions;
    otherwise it would learn that quality never changes within a text.

    Rows with any other label are ignored, and duplicates count once. With no training data, the
    model scores every line 0.5.
    """
    spark = docs.sparkSession
    raw_label = F.col(label_column).cast("int")
    label = F.when(raw_label.isin(0, 1), raw_label)
    with scratch_scope(spark):
        sample = labelled_sample(docs, label, text_column, max_sample_bytes)
        with_features = sample.select(
            "label",
            F.xxhash64("label", "text").alias("order"),
            make_text_udf(spark, _extract_feature_columns, _LINE_FEATURES_SCHEMA)(
                "text"
            ).alias("lines"),
        )
        examples = (
            with_features.select("label", "order", "lines.*").toArrow().sort_by("order")
        )
    lengths = Ragged.from_lists(examples["lengths"].combine_chunks())
    features = examples["features"].combine_chunks().flatten().to_numpy()
    features = features.reshape(-1, len(LINE_FEATURES))

    mean = features.sum(axis=0, dtype=np.float64) / max(1, len(features))
    scale = np.sqrt(
        ((features - mean) ** 2).sum(axis=0) / max(1, len(features)) + 0.05**2
    )
    pair_offsets = np.append(lengths.offsets[:-1:2], lengths.offsets[-1])
    sequences = Ragged(
        _build_context_features(LineFeatures(lengths, features), mean, scale),
        pair_offsets,
    )
    labels = np.repeat(examples["label"].to_numpy(), lengths.lengths)
    return QualityModel(mean, scale, *crf.fit(sequences, labels, penalty))


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``quality_score`` column from 0 to 1. A null, empty or blank text scores 0."""
    return with_text_metrics(docs, text_column, model, _SCORE_SCHEMA)


def score_lines(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``line_scores`` column with the probability that each non-blank line is good."""
    return with_text_metrics(docs, text_column, model, _LINE_SCORES_SCHEMA)


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Compute features for each non-blank line, ignoring leading and trailing whitespace."""
    text = code_points(texts).ended_with(ord("\n"))
    kinds, lowercased = classify(text.values)
    words = find_words(Ragged(lowercased, text.offsets), kinds != CharKind.SPACE)
    hashes = words.hashes.values
    line_offsets = np.searchsorted(
        words.starts, np.flatnonzero(text.values == ord("\n"))
    )
    line_words = Ragged(hashes, np.unique(np.append(0, line_offsets)))
    starts = words.starts[line_words.offsets[:-1]]
    ends = words.ends[line_words.offsets[1:] - 1]
    lengths = Ragged(ends - starts, np.searchsorted(starts, text.offsets))

    def compute_char_fraction(kind: CharKind) -> np.ndarray:
        bounds = np.column_stack([starts, ends]).ravel()
        return (
            np.add.reduceat(kinds == kind, bounds, dtype=np.int32)[::2] / lengths.values
        )

    def average_per_line(word_values: np.ndarray) -> np.ndarray:
        return line_words.sums(word_values) / line_words.lengths

    def mark_duplicates(keys: np.ndarray, groups: Ragged) -> np.ndarray:
        return pd.Index(keys + groups.owners.view(np.uint64)).duplicated()

    word_lengths = words.ends - words.starts
    trigrams = mix(mix(mix(np.roll(hashes, 2)) + np.roll(hashes, 1)) + hashes)
    line_hashes = line_words.sums(
        mix(hashes + line_words.places.view(np.uint64)), np.uint64
    )
    features = [
        *map(compute_char_fraction, CharKind),
        np.log(lengths.values),
        np.log(average_per_line(word_lengths)),
        average_per_line(word_lengths <= 3),
        average_per_line(mark_duplicates(hashes, line_words)),
        average_per_line((hashes == np.roll(hashes, 1)) & (line_words.places > 0)),
        average_per_line(
            mark_duplicates(trigrams, words.hashes) & (words.hashes.places > 1)
        ),
        mark_duplicates(line_hashes, lengths),
        kinds[starts] == CharKind.CAPITAL,
        kinds[ends - 1] == CharKind.SENTENCE_END,
    ]
    return LineFeatures(lengths, np.column_stack(features).astype(np.float32))


def _extract_feature_columns(texts: pa.Array) -> dict:
    lines = extract_line_features(texts)
    flat_features = Ragged(
        lines.features.ravel(), lines.lengths.offsets * len(LINE_FEATURES)
    )
    return {"features": flat_features.to_lists(), "lengths": lines.lengths.to_lists()}


def _build_context_features(
    lines: LineFeatures, mean: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Concatenate each line's standardised features with those of the previous and next lines."""
    lengths = lines.lengths.values
    positions = lines.lengths.places
    weight = (lengths / (lengths + _TELLING_CHARACTERS))[:, None]
    current = (
        np.column_stack([(lines.features - mean) / scale, np.ones(len(lengths))])
        * weight
    )
    previous = np.roll(current, 1, axis=0) * (positions > 0)[:, None]
    following = np.roll(current * (positions > 0)[:, None], -1, axis=0)
    return np.column_stack(
        [current, previous / 2, following / 2, np.ones(len(lengths))]
    )
