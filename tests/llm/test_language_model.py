"""Tests comparing the Bloom filter language model against exact n-gram counts."""

import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from rookery.llm import bloom, queries
from rookery.llm.language_model import (
    Interpolation,
    fit_ngrams,
    score_ngrams,
    score_words,
)
from tests.helpers import assert_same_rows, get_executed_plan, rows, settings
from tests.llm.corpora import (
    documents,
    generate_text,
    read_rows,
    tokenize_on_whitespace,
    with_conflicting_columns,
)


class ExactModel:
    """Reference model that applies the same smoothing to exact, unquantised in-memory counts."""

    def __init__(self, texts, order: int):
        self.order = order
        self.counts = Counter(
            g for text in texts for grams in self.ngrams(text) for g in grams
        )
        self.contexts = Counter(gram[:-1] for gram in self.counts.elements())
        self.mass = self.contexts[()] + 0.1 * (
            sum(len(gram) == 1 for gram in self.counts) + 1
        )

    def ngrams(self, text):
        tokens = [*[" start"] * (self.order - 1), *tokenize_on_whitespace(text), " end"]
        ends = range(self.order, len(tokens) + 1)
        return [
            [tuple(tokens[end - n : end]) for n in range(1, self.order + 1)]
            for end in ends
        ]

    def base(self, text) -> tuple:
        counts = [self.counts[unigram] for unigram, *_ in self.ngrams(text)]
        return (
            len(counts),
            sum(map(bool, counts)),
            sum(log10((c + 0.1) / self.mass) for c in counts),
        )

    def score(self, text, smoothing=Interpolation()) -> float:
        log_prob = 0
        for unigram, *higher_order_grams in self.ngrams(text):
            prob = (self.counts[unigram] + 0.1) / self.mass
            for gram in higher_order_grams:
                context_count = self.contexts[gram[:-1]]
                count_weight = smoothing.weight / (context_count + smoothing.half_trust)
                prob = (
                    count_weight * self.counts[gram]
                    + (1 - count_weight * context_count) * prob
                )
            log_prob += log10(prob)
        return log_prob


def test_bloom_levels_are_never_underestimated_and_rarely_overestimated():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**64, 100_000, np.uint64)
    counts = np.where(np.arange(len(keys)) % 2, rng.zipf(1.8, len(keys)), 0)
    cells = bloom.build_segment(keys[counts > 0], counts[counts > 0])
    shard = bloom.Shard.of(
        np.array([0]), cells, np.array([len(cells)]), segments=1, span=range(1)
    )
    levels = shard.levels(keys)
    errors = levels - np.array([int(count).bit_length() for count in counts])
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.015
        and (errors > 1).mean() < 0.0005
    )


def test_sample_base_scores_are_exact_and_model_scores_are_within_tolerance(
    spark, medium_tables
):
    docs = sorted(read_rows(medium_tables, "documents", "doc_id", "text"))
    held_out = {
        doc_id for doc_id, _ in docs if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ExactModel(
        [text for doc_id, text in docs if doc_id not in held_out], order=2
    )
    actual = rows(queries.ngram_scores(spark, medium_tables))
    expected = [
        (
            doc_id,
            doc_id in held_out,
            n_tokens,
            n_known,
            reference.contexts[()],
            base_score,
        )
        for doc_id, text in docs
        for n_tokens, n_known, base_score in [reference.base(text)]
    ]
    assert_same_rows([row[:6] for row in actual], expected)
    # Quantisation error is at most a factor of sqrt(2) per count, or 2 for a ratio of counts.
    errors = [
        abs(row[6] - reference.score(text)) / row[2]
        for row, (_, text) in zip(actual, docs)
    ]
    assert max(errors) < log10(2) and np.mean(errors) < 0.03
    base_score, model_score = np.sum(
        [row[5:] for row in actual if row[0] in held_out], axis=0
    )
    assert model_score > base_score


def test_scores_are_independent_of_sharding_and_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr("rookery.llm.language_model._TEXT_BYTES_PER_SEGMENT", 40_000)
    phrase = "every word in its own place"
    texts = [
        (1, phrase),
        (2, " ".join(reversed(phrase.split()))),
        (3, None),
        (4, " "),
        (None, "?"),
    ]
    texts.append((5, generate_text(1, 50_000)))
    training_rows = [*[texts[0]] * 200, *texts[2:4], texts[5]]
    model = fit_ngrams(documents(spark, training_rows), order=3)
    reference = ExactModel([text for _, text in training_rows], order=3)
    docs = with_conflicting_columns(documents(spark, texts + texts[:1]))

    unsharded = rows(score_ngrams(docs, model), "key.id", "score")
    segment_sizes = rows(model.table, "segment", "bytes")
    first_half_bytes = sum(
        size for segment, size in segment_sizes if segment < model.segments / 2
    )
    sharded_df = score_ngrams(docs, model, max_shard_bytes=2 * first_half_bytes)
    in_place_df = score_ngrams(docs, model, max_shard_bytes=first_half_bytes)
    assert get_executed_plan(sharded_df).count("FileScan") > 1
    assert "_answer_chunks" in get_executed_plan(in_place_df)
    for scores_df in (sharded_df, in_place_df):
        assert_same_rows(rows(scores_df, "key.id", "score"), unsharded)
    assert dict(unsharded) == pytest.approx(
        {n: reference.score(t) for n, t in texts}, rel=0.05, abs=0.5
    )
    assert len(unsharded) == len(texts) and unsharded[0][1] > unsharded[1][1] + 10
    for broadcast_limit in (0, 50):
        actual = score_words(docs, model, max_broadcast_words=broadcast_limit)
        actual = rows(actual, "key.id", "n_tokens", "n_known", "base_score")
        assert_same_rows(actual, [(n, *reference.base(text)) for n, text in texts])


@pytest.mark.parametrize("rows_per_batch", [1, 10_000])
def test_in_place_filter_lookup_matches_broadcast_scores(
    spark, monkeypatch, rows_per_batch
):
    monkeypatch.setattr("rookery.llm.language_model._TEXT_BYTES_PER_SEGMENT", 100)
    monkeypatch.setattr("rookery.llm.language_model._TEXT_BYTES_PER_CHUNK", 20_000)
    model = fit_ngrams(documents(spark, enumerate(["ba de ki", "de ba", None] * 40)))
    assert 1 < model.table.count() < model.segments

    texts = [
        *enumerate(generate_text(n, n * n) for n in range(30)),
        (30, generate_text(30, 20_000)),
    ]
    texts += [
        (31, None),
        (None, "ba de"),
        (None, None),
        (32, "BA\tde ké"),
        (32, "same id"),
    ]
    docs = with_conflicting_columns(documents(spark, texts + texts[5:6] * 100))
    expected = rows(score_ngrams(docs, model), "key.id", "key.text_hash", "score")
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_per_batch)}
    ):
        actual = rows(
            score_ngrams(docs, model, max_shards=0), "key.id", "key.text_hash", "score"
        )
    assert len(actual) == len(texts)
    assert_same_rows(actual, expected)


def test_min_count_prunes_rare_ngrams_but_keeps_unigrams(spark):
    training_df = documents(spark, [(1, "a b"), (2, "a b"), (3, "c d")])
    docs = documents(spark, enumerate(["a b", "b a", "c d", "d c", "e f"]))
    actual = rows(
        score_ngrams(docs, fit_ngrams(training_df, min_count=2)), "key.id", "score"
    )
    common, common_reversed, rare, rare_reversed, unknown = (
        score for _, score in actual
    )
    assert (
        common > common_reversed
        and rare == pytest.approx(rare_reversed)
        and rare > unknown
    )


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "a b")])
    model = fit_ngrams(empty_df)
    assert rows(score_ngrams(single_doc_df, model), "score") == [(0.0,)]
    assert rows(score_ngrams(single_doc_df, model, max_shards=0), "score") == [(0.0,)]
    assert rows(score_ngrams(empty_df, model, max_shards=0)) == []
    assert rows(
        score_words(single_doc_df, model), "n_tokens", "n_known", "base_score"
    ) == [(3, 0, 0.0)]
    assert (
        rows(score_ngrams(empty_df, model)) == rows(score_words(empty_df, model)) == []
    )
