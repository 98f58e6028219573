"""Score toxicity as a likelihood ratio between Kneser-Ney models of toxic and non-toxic text.

Each class has two models. A character n-gram model generalises to unseen variants of an insult,
and a word n-gram model captures toxic phrases made of harmless words. A text's *margin* is its
toxic minus its non-toxic (``ordinary``) log-likelihood per word. A logistic calibration curve
fitted on held-out margins converts it to a probability.

The toxic class has little training data. With independent counts, many rare terms would differ
between classes by chance, and that noise would outweigh the few informative ones. Only
*discriminative* terms therefore keep per-class counts; all others use the pooled count in both.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rookery.llm.arrays import (
    CharKind,
    Ragged,
    classify,
    code_points,
    find_words,
    gather,
    factorize_keys,
    sum_by,
    utf8_bytes,
)
from rookery.llm.crf import minimise, sigmoid
from rookery.llm.kneser_ney import KneserNeyPair, hash_ngrams, ngrams
from rookery.llm.sampling import labelled_sample
from rookery.llm.workers import (
    prepare_workers,
    iter_text_slices,
    make_text_udf,
    with_text_metrics,
)
from rookery.sources.scratch import scratch_scope

MAX_SAMPLE_BYTES = 8_000_000
THRESHOLD = 0.3

SPELLING_ORDER = 7
PHRASE_ORDER = 2

# An n-gram is discriminative if its toxic rate exceeds MIN_RATIO times its non-toxic rate, with a
# G statistic of at least SIGNIFICANCE_THRESHOLD. The test uses document frequency rather than term
# frequency, so one text that repeats a word cannot make it significant.
MIN_RATIO = 2.0
SIGNIFICANCE_THRESHOLD = 14.0

# Margins are compressed beyond this many nats per word, where larger values add little evidence.
_MARGIN_SCALE = 0.02
# Default slope and intercept: a probability of 0.5 at about 0.04 nats per word.
_DEFAULT_CALIBRATION = (3.0, -4.5)
_CALIBRATION_SHARE = 4

_COUNTS_SCHEMA = pa.schema(
    {
        "is_word": pa.bool_(),
        "symbols": pa.binary(),
        "part": pa.int64(),
        "count": pa.int64(),
        "texts": pa.int64(),
    }
)
_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(
        ["toxic_score", "toxic_log_likelihood", "ordinary_log_likelihood"], pa.float64()
    )
)


@dataclass(frozen=True)
class ToxicityModel:
    """Language models for both classes, with the calibration ``curve`` as (slope, intercept)."""

    spelling: KneserNeyPair
    phrasing: KneserNeyPair
    curve: tuple[float, float] = _DEFAULT_CALIBRATION

    def __call__(self, texts: pa.Array) -> dict[str, np.ndarray]:
        words, vocab, word_ids = _tokenize(texts)
        char_model_scores = self.spelling.log_likelihoods(vocab).take(word_ids, axis=0)
        totals = words.sums(char_model_scores) + self.phrasing.log_likelihoods(words)
        has_words = words.lengths > 0
        non_toxic, toxic = totals.T * has_words / np.maximum(words.lengths, 1)
        return {
            "toxic_score": sigmoid(
                _build_calibration_features(toxic - non_toxic) @ self.curve
            )
            * has_words,
            "toxic_log_likelihood": toxic,
            "ordinary_log_likelihood": non_toxic,
        }


def fit_toxicity(
    docs: DataFrame,
    label_column: str = "toxic",
    text_column: str = "text",
    max_sample_bytes: int = MAX_SAMPLE_BYTES,
) -> ToxicityModel:
    """Train on at most ``max_sample_bytes`` of whole texts, half labelled 1 (toxic) and half 0.

    Spark counts the words and phrases; n-grams seen only once are handled by backoff. Calibration
    uses a held-out quarter of the sample, scored by models trained on the rest, with the classes
    reweighted to their proportions among all labelled rows.

    Rows with any other label are ignored, and duplicates count once. If either class is missing,
    the models are identical and no text is classified as toxic.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    label = F.col(label_column).cast("int")
    labelled = docs.filter(label.isin(0, 1)).select(label.alias("label"), text_column)
    labelled = labelled.toDF("label", "text")
    is_holdout = F.pmod(F.hash("text"), _CALIBRATION_SHARE) == 0
    with scratch_scope(spark):
        sample = labelled_sample(labelled, F.col("label"), "text", max_sample_bytes)
        counts = _count_terms(sample, part=F.col("label") + 2 * is_holdout.cast("int"))
        margins = score_toxicity(
            sample.filter(is_holdout), _fit_from_counts(counts, parts=2)
        ).select(
            "label", F.expr("toxic_log_likelihood - ordinary_log_likelihood AS margin")
        )
        curve = _fit_calibration_curve(
            margins.toArrow(), labelled.agg(F.avg("label")).first()[0]
        )
    return replace(_fit_from_counts(counts, parts=4), curve=curve)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``toxic_score`` (0 to 1) and both per-word log-likelihoods to every row.

    Words are lowercased runs of letters and digits. All three columns are 0 for text without words.
    """
    return with_text_metrics(docs, text_column, model, _RESULT_SCHEMA)


def remove_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, including duplicates and null texts."""
    scores = make_text_udf(docs.sparkSession, model, _RESULT_SCHEMA)(
        F.col(text_column).cast("string")
    )
    return docs.filter(scores["toxic_score"] < threshold)


def _tokenize(texts: pa.Array) -> tuple[Ragged, Ragged, np.ndarray]:
    """Return word hashes per text, the vocabulary as code points, and each word's index in it."""
    text = code_points(texts)
    char_kinds, lowered = classify(text.values)
    words = find_words(Ragged(lowered, text.offsets), char_kinds <= CharKind.DIGIT)
    word_ids, first_idx = factorize_keys(words.hashes.values)
    symbols = Ragged(words.hashes.values.astype(np.uint32), words.hashes.offsets)
    return (
        symbols,
        gather(lowered, words.starts[first_idx], words.ends[first_idx]),
        word_ids,
    )


def _count_terms(sample: DataFrame, part: Column) -> pa.Table:
    """Compute term frequency (``count``) and document frequency (``texts``) per part.

    Includes all words, and phrases that occur in more than one text. Parts 0 and 1 are the
    non-toxic and toxic training texts; parts 2 and 3 are the corresponding held-out texts.
    """

    def sum_by_part(column: str) -> Column:
        sums = [
            F.sum(F.when(F.col("part") == n, F.col(column)).otherwise(0))
            for n in range(4)
        ]
        return F.array(*sums).cast("array<int>").alias(column)

    return (
        sample.select("text", part.alias("part"))
        .mapInArrow(_count_in_batches, from_arrow_schema(_COUNTS_SCHEMA))
        .groupBy("is_word", "symbols")
        .agg(
            sum_by_part("count"),
            sum_by_part("texts"),
            F.sum("texts").alias("all_texts"),
        )
        .filter("is_word OR all_texts > 1")
        .drop("all_texts")
        .toArrow()
        .sort_by("symbols")
    )


def _count_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pc.unique(batch["part"]).to_pylist():
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["part"], part))
            ):
                words, vocab, word_ids = _tokenize(texts)
                distinct_words = map(vocab.row, range(len(vocab.lengths)))
                yield _build_count_batch(
                    distinct_words, word_ids, words.owners, part, is_word=True
                )
                phrases = ngrams(words, PHRASE_ORDER)
                phrase_ids, first_idx = factorize_keys(hash_ngrams(phrases.values))
                distinct_phrases = phrases.values[first_idx]
                yield _build_count_batch(
                    distinct_phrases, phrase_ids, phrases.owners, part, is_word=False
                )


def _build_count_batch(
    terms: Iterable,
    term_ids: np.ndarray,
    doc_indices: np.ndarray,
    part: int,
    is_word: bool,
) -> pa.RecordBatch:
    symbols = [term.tobytes() for term in terms]
    _, first_idx_per_doc = factorize_keys(doc_indices * len(symbols) + term_ids)
    columns = {
        "is_word": np.full(len(symbols), is_word),
        "symbols": symbols,
        "part": np.full(len(symbols), part),
        "count": np.bincount(term_ids),
        "texts": np.bincount(term_ids[first_idx_per_doc]),
    }
    return pa.record_batch(columns, _COUNTS_SCHEMA)


def _fit_from_counts(term_counts: pa.Table, parts: int) -> ToxicityModel:
    """Fit the language models on the first ``parts`` parts of the ``_count_terms`` output."""

    def unpack(is_word: bool) -> tuple[Ragged, np.ndarray, np.ndarray]:
        terms = term_counts.filter(pc.equal(term_counts["is_word"], is_word))
        counts, doc_freqs = (
            pc.list_flatten(terms[name])
            .to_numpy()
            .reshape(-1, 2, 2)[:, : parts // 2]
            .sum(axis=1)
            for name in ("count", "texts")
        )
        packed = utf8_bytes(terms["symbols"].combine_chunks())
        observed = np.flatnonzero(counts.any(axis=1))
        symbols = Ragged(packed.values.view(np.uint32), packed.offsets // 4)
        return symbols.take(observed), counts[observed], doc_freqs[observed]

    phrases, counts, doc_freqs = unpack(is_word=False)
    normalised_counts = _normalise_class_counts(_is_discriminative(doc_freqs), counts)
    word_model = KneserNeyPair.estimate(
        phrases.values.reshape(-1, PHRASE_ORDER), normalised_counts
    )
    return ToxicityModel(
        KneserNeyPair.estimate(*_count_char_ngrams(*unpack(is_word=True))), word_model
    )


def _count_char_ngrams(
    words: Ragged, counts: np.ndarray, doc_freqs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the character n-grams that occur more than once, with their per-class counts.

    A word is discriminative if any of its n-grams is.
    """
    char_ngrams = ngrams(words, SPELLING_ORDER)
    ngram_ids, first_idx = factorize_keys(hash_ngrams(char_ngrams.values))

    def sum_by_ngram(per_word: np.ndarray) -> np.ndarray:
        return sum_by(
            ngram_ids,
            np.repeat(per_word.astype(np.float32), char_ngrams.lengths, axis=0),
        )

    discriminative = (
        char_ngrams.sums(
            _is_discriminative(sum_by_ngram(doc_freqs))[ngram_ids], np.int32
        )
        > 0
    )
    ngram_counts = sum_by_ngram(_normalise_class_counts(discriminative, counts))
    is_repeated = ngram_counts.max(axis=1) > 1
    return char_ngrams.values[first_idx[is_repeated]], ngram_counts[is_repeated]


def _is_discriminative(doc_freqs: np.ndarray) -> np.ndarray:
    class_weights = np.maximum(doc_freqs.sum(axis=0), 1) * [1, MIN_RATIO]
    expected = (
        doc_freqs.sum(axis=1, keepdims=True) * class_weights / class_weights.sum()
    )
    ratio = np.divide(
        doc_freqs, expected, out=np.ones(doc_freqs.shape), where=doc_freqs > 0
    )
    return (ratio[:, 1] > 1) & (
        2 * (doc_freqs * np.log(ratio)).sum(axis=1) >= SIGNIFICANCE_THRESHOLD
    )


def _normalise_class_counts(
    discriminative: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Scale discriminative terms' per-class counts to the total corpus size and pool the rest."""
    class_sizes = np.maximum(counts.sum(axis=0), 1)
    scaled_counts = counts * (class_sizes.sum() / class_sizes)
    return np.where(
        discriminative[:, None], scaled_counts, counts.sum(axis=1, keepdims=True)
    )


def _build_calibration_features(margins: np.ndarray) -> np.ndarray:
    return np.column_stack([np.arcsinh(margins / _MARGIN_SCALE), np.ones(len(margins))])


def _fit_calibration_curve(
    holdout: pa.Table, toxic_rate: float | None
) -> tuple[float, float]:
    """Fit a weighted logistic regression, regularised towards the default for small samples."""
    holdout = holdout.sort_by([("margin", "ascending"), ("label", "ascending")])
    labels = holdout["label"].to_numpy()
    features = _build_calibration_features(holdout["margin"].to_numpy())
    if len(set(labels)) < 2:
        return _DEFAULT_CALIBRATION
    holdout_rate = labels.mean()
    weights = np.where(
        labels == 1, toxic_rate / holdout_rate, (1 - toxic_rate) / (1 - holdout_rate)
    )

    def objective(curve: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ curve
        delta = curve - _DEFAULT_CALIBRATION
        loss = (
            weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + delta @ delta / 2
        )
        return loss, (weights * (sigmoid(log_odds) - labels)) @ features + delta

    slope, intercept = minimise(objective, np.array(_DEFAULT_CALIBRATION))
    return float(slope), float(intercept)
