"""An n-gram language model whose counts are stored in a log-frequency Bloom filter.

Texts are split on ASCII whitespace, A to Z are lowercased, and one end token is appended. Each task
pre-aggregates its n-gram counts and shuffles them as packed ranges of their 64-bit hashes. Each
range is summed in one task, which builds the corresponding segment of the filter.

For scoring, the filter is broadcast in shards of a bounded size, one at a time, and the texts are
scanned once per shard. Each shard holds a subset of the highest-order n-grams and all lower-order
ones, so it computes a partial score independently, and only one number per text is shuffled.

The filter grows with the corpus, so that approach would become quadratic. Beyond a few shards the
filter stays distributed: chunks of texts shuffle their distinct n-grams to the segments, which return
a one-byte level (quantized count) for each. The lookups and scores are the same, at linear cost.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, starmap
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rookery.llm import bloom
from rookery.llm.arrays import (
    HASH_MULTIPLIER,
    Ragged,
    hash_whitespace_tokens,
    mix,
    utf8_bytes,
)
from rookery.llm.rows import document_key
from rookery.llm.workers import (
    split_ranges_by_size,
    materialize_text_metrics,
    prepare_workers,
    iter_text_slices,
)
from rookery.operators.joins import lookup_join
from rookery.operators.summaries import union_by_name
from rookery.sources.scratch import materialize

MAX_SHARD_BYTES = 48 << 20
MAX_SHARDS = 4
MAX_BROADCAST_WORDS = 1_000_000

# Pseudocount added to every word, and to one extra entry for all out-of-vocabulary words.
WORD_PRIOR = 0.1

# Two flag bits in a key mark multi-token n-grams and highest-order n-grams. The upper half of the
# segments is therefore reserved for the highest-order n-grams.
_SEVERAL = np.uint64(1)
_LONGEST = np.uint64(1 << 63)

_END, _START = 1, 2
_TEXT_BYTES_PER_BATCH = 12 << 20
_TEXT_BYTES_PER_SEGMENT = 8 << 20
_TEXT_BYTES_PER_CHUNK = 2 << 20
# Per-row overhead added to the text size, so that a chunk of empty texts is also bounded.
_ROW_BYTES = 64

_RANGE_SCHEMA = pa.schema(
    {"segment": pa.int64(), "keys": pa.binary(), "counts": pa.binary()}
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "cells": pa.binary(),
        "bytes": pa.int64(),
        "words": pa.list_(pa.int64()),
        "counts": pa.list_(pa.int64()),
    }
)
_SCORE_SCHEMA = pa.schema({"score": pa.float64()})
# ``packed`` holds a chunk's lookup keys, their levels, or the segment's cells if ``chunk`` is null.
_LOOKUP_PAYLOAD_SCHEMA = pa.schema(
    {"segment": pa.int64(), "chunk": pa.int64(), "packed": pa.binary()}
)
_WORD_LOOKUP_SCHEMA = pa.schema(
    {"n_tokens": pa.int64(), "log_counts": pa.float64(), "rare": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class NgramModel:
    """A materialized ``table`` of Bloom filter segments, with token totals from training."""

    table: DataFrame
    order: int
    segments: int
    tokens: int
    distinct_tokens: int

    @property
    def word_counts(self) -> DataFrame:
        """The exact ``count`` of each ``word`` hash."""
        return _word_counts(self.table)

    @property
    def word_mass(self) -> float:
        """The denominator of the smoothed unigram probabilities."""
        return self.tokens + WORD_PRIOR * (self.distinct_tokens + 1)


@dataclass(frozen=True)
class Interpolation:
    """Jelinek-Mercer smoothing with weights that increase with the context count.

    Each order's relative frequency is weighted by up to ``weight``, reaching half of that at a
    context count of ``half_trust``. The remaining weight goes to the next lower order.
    """

    weight: float = 0.3
    half_trust: float = 100.0


def fit_ngrams(
    docs: DataFrame, order: int = 2, text_column: str = "text", min_count: int = 1
) -> NgramModel:
    """Count all n-grams up to ``order`` across all rows. A null text yields only the end token.

    A ``min_count`` above 1 makes the filter several times smaller: rarer n-grams of two or more
    tokens are pruned and handled by smoothing.
    """
    if order < 2:
        raise ValueError(
            "the order must be 2 or more; score_words scores by single words"
        )
    prepare_workers(docs.sparkSession)
    texts = docs.select(F.col(text_column).cast("string").alias("text"))
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    segments = 2 * (text_bytes * order // _TEXT_BYTES_PER_SEGMENT + 1)
    partial_counts = texts.mapInArrow(
        partial(_count_ngrams_by_range, order=order, segments=segments),
        from_arrow_schema(_RANGE_SCHEMA),
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _build_segment(batches, min_count)

    segment_rows = partial_counts.groupBy("segment").applyInArrow(
        build, from_arrow_schema(_SEGMENT_SCHEMA)
    )
    table = materialize(segment_rows, "ngram_filter")
    num_tokens, vocabulary_size = (
        _word_counts(table).agg(F.sum("count"), F.count("*")).first()
    )
    return NgramModel(table, order, segments, num_tokens or 0, vocabulary_size)


def score_ngrams(
    docs: DataFrame,
    model: NgramModel,
    smoothing: Interpolation = Interpolation(),
    id_column: str = "doc_id",
    text_column: str = "text",
    max_shard_bytes: int = MAX_SHARD_BYTES,
    max_shards: int = MAX_SHARDS,
) -> DataFrame:
    """Return each document's ``key`` (see ``document_key``) and log10 probability as ``score``.

    A shard may exceed ``max_shard_bytes`` by less than one segment, about a megabyte. A filter that
    needs more than ``max_shards`` shards is queried through a shuffle instead, with the same scores.

    A null or empty text yields only the end token. Duplicate rows produce one result row.
    """
    texts = _select_keyed_texts(docs, id_column, text_column)
    smooth = partial(
        _smoothed_log_probs, word_mass=model.word_mass, smoothing=smoothing
    )
    midpoint = model.segments // 2
    is_highest_order = F.col("segment") >= midpoint
    byte_totals = dict(model.table.groupBy(is_highest_order).sum("bytes").collect())
    available_bytes = max_shard_bytes - byte_totals.get(False, 0)
    if byte_totals.get(True, 0) >= max_shards * available_bytes:
        return _score_in_chunks(texts, model, smooth)

    segment_stats = (
        model.table.filter(is_highest_order).select("segment", "bytes").toArrow()
    )
    sizes = np.zeros(midpoint, np.int64)
    sizes[segment_stats["segment"].to_numpy() - midpoint] = segment_stats[
        "bytes"
    ].to_numpy()
    lower_order_shard = _fetch_shard(model, 0, midpoint)

    def score_shard(start: int, stop: int) -> DataFrame:
        shards = lower_order_shard, _fetch_shard(
            model, midpoint + start, midpoint + stop
        )
        score_fn = partial(
            _compute_partial_scores, shards=shards, order=model.order, smooth=smooth
        )
        return materialize_text_metrics(texts, score_fn, _SCORE_SCHEMA, "score_shares")

    partial_scores = union_by_name(
        starmap(score_shard, split_ranges_by_size(sizes, available_bytes))
    )
    return partial_scores.groupBy("key").agg(F.sum("score").alias("score"))


def score_words(
    docs: DataFrame,
    model: NgramModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Compute the exact unigram baseline: ``key``, ``n_tokens``, ``n_known`` and ``base_score``.

    At most ``max_broadcast_words`` frequent words are broadcast for map-side lookup. All other
    tokens are joined with the rest of the vocabulary; they are rare, so the join has no hot keys.
    Duplicate rows produce one result row.
    """
    vocabulary = model.word_counts
    magnitude = F.floor(F.log2("count"))
    cumulative_words = F.sum("words").over(Window.orderBy(F.desc("magnitude")))
    excess_magnitudes = (
        vocabulary.groupBy(magnitude.alias("magnitude"))
        .agg(F.count("*").alias("words"))
        .withColumn("words", cumulative_words)
        .filter(F.col("words") > max_broadcast_words)
    )
    is_frequent = (
        magnitude
        > excess_magnitudes.agg(F.coalesce(F.max("magnitude"), F.lit(-1))).first()[0]
    )
    frequent_words = vocabulary.filter(is_frequent).toArrow()
    lookup_fn = partial(
        _look_up_words,
        words=pd.Index(frequent_words["word"].to_numpy()),
        log_counts=np.append(
            np.log10(frequent_words["count"].to_numpy() + WORD_PRIOR), 0
        ),
    )

    texts = _select_keyed_texts(docs, id_column, text_column)
    partial_scores = materialize_text_metrics(
        texts, lookup_fn, _WORD_LOOKUP_SCHEMA, "word_scores"
    )
    rare_tokens = partial_scores.select("key", F.explode("rare").alias("word"))
    rare_scores = (
        lookup_join(rare_tokens, vocabulary.filter(~is_frequent), "word")
        .groupBy("key")
        .agg(
            F.count("*").alias("known_rare"),
            F.sum(F.log10(F.col("count") + WORD_PRIOR)).alias("rare_log_counts"),
        )
    )
    num_unknown = F.col("rare") - F.col("known_rare")
    log_counts = (
        F.col("log_counts") + F.col("rare_log_counts") + num_unknown * log10(WORD_PRIOR)
    )
    return (
        partial_scores.withColumn("rare", F.size("rare"))
        .join(rare_scores, "key", "left")
        .fillna(0)
        .select(
            "key",
            "n_tokens",
            (F.col("n_tokens") - num_unknown).alias("n_known"),
            (log_counts - F.col("n_tokens") * log10(model.word_mass)).alias(
                "base_score"
            ),
        )
    )


def _select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.col(text_column).cast("string").alias("text")
    return docs.select(document_key(id_column, text_column).alias("key"), text)


def _word_counts(table: DataFrame) -> DataFrame:
    return table.select(F.inline(F.arrays_zip("words", "counts"))).toDF("word", "count")


def _hash_tokens(texts: pa.Array) -> Ragged:
    """Return the hash keys of each text's tokens."""
    words = hash_whitespace_tokens(texts).ended_with(_END)
    return Ragged(mix(words.values) & ~(_LONGEST | _SEVERAL), words.offsets)


def _ngram_keys(texts: pa.Array, order: int) -> Ragged:
    """Return one row per token with the keys of the n-grams ending at it, lowest order first."""
    tokens = _hash_tokens(texts)
    keys = [tokens.values]
    for _ in range(1, order):
        context = np.roll(keys[-1], 1)
        context[tokens.offsets[:-1]] = _START + len(keys)
        keys.append(
            mix(context * HASH_MULTIPLIER + tokens.values) & ~_LONGEST | _SEVERAL
        )
    keys[-1] |= _LONGEST
    return Ragged(np.column_stack(keys), tokens.offsets)


def _count_ngrams_by_range(
    batches: Iterator[pa.RecordBatch], order: int, segments: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_text_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
            yield _pack_ranges(*_count_ngrams(texts, order), segments)


def _count_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-gram keys in ascending order, and their counts."""
    keys = np.concatenate(
        [_ngram_keys(batch, order).values.ravel() for batch in iter_text_slices(texts)]
    )
    keys.sort()
    run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[run_starts], np.diff(
        run_starts.astype(np.uint32), append=np.uint32(len(keys))
    )


def _pack_ranges(keys: np.ndarray, counts: np.ndarray, segments: int) -> pa.RecordBatch:
    segment_ids = bloom.get_segment_ids(keys, segments)
    run_starts = np.flatnonzero(np.append(True, segment_ids[1:] != segment_ids[:-1]))
    packed = [
        Ragged(values, np.append(run_starts, len(keys))).to_binary()
        for values in (keys, counts)
    ]
    return pa.record_batch([segment_ids[run_starts], *packed], _RANGE_SCHEMA)


def _build_segment(batches: Iterator[pa.RecordBatch], min_count: int) -> pa.RecordBatch:
    keys, counts = np.empty(0, np.uint64), np.empty(0)
    for batch in batches:
        keys = np.append(keys, utf8_bytes(batch["keys"]).values.view(np.uint64))
        counts = np.append(counts, utf8_bytes(batch["counts"]).values.view(np.uint32))
        codes, keys = pd.factorize(keys)
        counts = np.bincount(codes, counts)
        segment_id = batch["segment"][:1]
    is_unigram = keys & _SEVERAL == 0
    keep_mask = is_unigram | (counts >= min_count)
    cells = bloom.build_segment(keys[keep_mask], counts[keep_mask])
    columns = {
        "segment": segment_id,
        "cells": [cells.tobytes()],
        "bytes": [cells.nbytes],
        "words": [keys[is_unigram].view(np.int64)],
        "counts": [counts[is_unigram].astype(np.int64)],
    }
    return pa.record_batch(columns, _SEGMENT_SCHEMA)


def _fetch_shard(model: NgramModel, start: int, stop: int) -> bloom.Shard:
    segment_rows = model.table.filter(
        F.col("segment").between(int(start), int(stop) - 1)
    )
    arrow_table = segment_rows.select("segment", "bytes", "cells").toArrow()
    parts = (utf8_bytes(chunk).values for chunk in arrow_table["cells"].chunks)
    cells = np.concatenate([np.empty(0, np.uint8), *parts]).view(np.uint64)
    segment_ids = arrow_table["segment"].to_numpy()
    sizes = arrow_table["bytes"].to_numpy() // 8
    return bloom.Shard.of(segment_ids, cells, sizes, model.segments, range(start, stop))


def _look_up_levels(keys: np.ndarray, shard: bloom.Shard) -> np.ndarray:
    codes, distinct_keys = pd.factorize(keys.ravel())
    return shard.levels(distinct_keys)[codes].reshape(keys.shape)


def _compute_partial_scores(
    texts: pa.Array,
    shards: tuple[bloom.Shard, bloom.Shard],
    order: int,
    smooth: Callable,
) -> dict:
    """Score each text over the tokens whose highest-order n-gram belongs to the second shard."""
    (lower_order, highest_order), keys = shards, _ngram_keys(texts, order)
    levels = [
        _look_up_levels(keys.values[:, :-1], lower_order),
        _look_up_levels(keys.values[:, -1], highest_order),
    ]
    token_log_probs = smooth(Ragged(np.column_stack(levels), keys.offsets))
    return {
        "score": keys.sums(token_log_probs * highest_order.covers(keys.values[:, -1]))
    }


def _score_in_chunks(
    texts: DataFrame, model: NgramModel, smooth: Callable
) -> DataFrame:
    """Shuffle each chunk's distinct n-grams to their segments, and score it from the returned levels.

    A chunk's keys are sorted, so levels are matched by position and returned without keys. Neither
    depends on row order, so a retried task produces the same requests and responses.
    """
    prepare_workers(texts.sparkSession)
    order = model.order
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES
    num_chunks = (
        texts.agg(F.sum(row_bytes)).first()[0] or 0
    ) // _TEXT_BYTES_PER_CHUNK + 1
    # Rows are deduplicated before the shuffle; identical texts with different ids spread across chunks.
    chunks = texts.groupBy(F.pmod(F.xxhash64("key"), num_chunks).alias("chunk")).agg(
        F.collect_set(F.struct("key", "text")).alias("docs")
    )

    payload_schema = from_arrow_schema(_LOOKUP_PAYLOAD_SCHEMA)
    build_requests = partial(
        _build_segment_requests, order=order, segments=model.segments
    )
    cells = model.table.select("segment", F.lit(None), "cells")
    levels = (
        chunks.select("chunk", "docs.text")
        .mapInArrow(build_requests, payload_schema)
        .union(cells)
        .repartition("segment")
        .sortWithinPartitions("segment", F.asc_nulls_first("chunk"))
        .mapInArrow(_answer_chunks, payload_schema)
        .groupBy("chunk")
        .agg(
            F.sort_array(F.collect_list(F.struct("segment", "packed")))["packed"].alias(
                "levels"
            )
        )
    )

    @F.arrow_udf("array<double>")
    def score_chunks(batch_texts: pa.Array, batch_levels: pa.Array) -> pa.Array:
        scores = [
            _score_chunk(
                chunk_texts.values,
                utf8_bytes(chunk_levels.values).values,
                order,
                smooth,
            )
            for chunk_texts, chunk_levels in zip(batch_texts, batch_levels)
        ]
        return pa.array(scores, pa.list_(pa.float64()))

    chunks_with_levels = chunks.join(levels.hint("merge"), "chunk", "left")
    scored = chunks_with_levels.select(
        "docs.key", score_chunks("docs.text", "levels").alias("score")
    )
    return scored.select(F.inline(F.arrays_zip("key", "score")))


def _build_segment_requests(
    batches: Iterator[pa.RecordBatch], order: int, segments: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_id, texts in zip(batch["chunk"], batch["text"]):
            ranges = _pack_ranges(*_count_ngrams(texts.values, order), segments)
            columns = [
                ranges["segment"],
                pa.repeat(chunk_id, len(ranges)),
                ranges["keys"],
            ]
            yield pa.record_batch(columns, _LOOKUP_PAYLOAD_SCHEMA)


def _answer_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up the levels of the requested keys. A non-empty segment's cells must precede its keys."""
    segment_cache = {}
    for batch in batches:
        segment_ids = batch["segment"].to_numpy()
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(segment_ids, prepend=-1)), len(batch)]
        ):
            segment_id = segment_ids[start]
            requests = batch[start:stop]
            if not requests["chunk"][0].is_valid:
                segment_cache = {
                    segment_id: np.frombuffer(requests["packed"][0].as_py(), np.uint64)
                }
                requests = requests[1:]
            if len(requests):
                keys = utf8_bytes(requests["packed"])
                cells = segment_cache.get(segment_id, bloom.EMPTY_SEGMENT)
                levels = bloom.query_segment(cells, keys.values.view(np.uint64))
                packed = Ragged(levels, keys.offsets // 8).to_binary()
                yield pa.record_batch(
                    [requests["segment"], requests["chunk"], packed],
                    _LOOKUP_PAYLOAD_SCHEMA,
                )


def _score_chunk(
    texts: pa.Array, levels: np.ndarray, order: int, smooth: Callable
) -> np.ndarray:
    """Score each text, given the levels of the chunk's distinct keys in ascending key order."""
    keys = _ngram_keys(texts, order)
    _, codes = np.unique(keys.values.ravel(), return_inverse=True)
    return keys.sums(smooth(Ragged(levels[codes].reshape(-1, order), keys.offsets)))


def _smoothed_log_probs(
    levels: Ragged, word_mass: float, smoothing: Interpolation
) -> np.ndarray:
    """Return the log10 probability of each token, given the levels of the n-grams ending at it."""
    counts = bloom.TYPICAL_COUNTS[levels.values[:, 0]]
    # Every training text has one start and one end, so the end token's count is also the start count.
    start_counts = counts[levels.offsets[1:] - 1]
    probabilities = np.minimum((counts + WORD_PRIOR) / word_mass, 1)
    for ngram_levels in levels.values.T[1:]:
        context_counts = np.roll(counts, 1)
        context_counts[levels.offsets[:-1]] = start_counts
        # Cap each count by those of its sub-n-grams, which removes many false positives.
        counts = np.minimum(
            bloom.TYPICAL_COUNTS[ngram_levels], np.minimum(context_counts, counts)
        )
        weight_per_count = smoothing.weight / (context_counts + smoothing.half_trust)
        probabilities = (
            weight_per_count * counts
            + (1 - weight_per_count * context_counts) * probabilities
        )
    return np.log10(probabilities)


def _look_up_words(texts: pa.Array, words: pd.Index, log_counts: np.ndarray) -> dict:
    keys = _hash_tokens(texts)
    tokens = Ragged(keys.values.view(np.int64), keys.offsets)
    word_indices = words.get_indexer(tokens.values)
    return {
        "n_tokens": tokens.lengths,
        "log_counts": tokens.sums(log_counts[word_indices]),
        "rare": tokens.keep(word_indices < 0).to_lists(),
    }
