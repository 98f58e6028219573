"""Tests for mixing sources according to target weights."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rookery.llm import queries
from rookery.llm.mixing import Mixer
from tests.helpers import get_executed_plan, create_df, rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    generate_text,
    read_rows,
    tokenize_on_whitespace,
    with_conflicting_columns,
)


def test_default_mix_is_within_half_a_document_of_each_target(spark, medium_tables):
    columns = "doc_id", "size", "source", "source_size", "target", "taken"
    actual = rows(queries.source_mix(spark, medium_tables), *columns)
    texts = read_rows(medium_tables, "documents", "doc_id", "text")
    assert [row[:2] for row in actual] == sorted(
        (n, len(tokenize_on_whitespace(text))) for n, text in texts
    )
    by_source = defaultdict(list)
    for _, size, *source_key, sampled_size in actual:
        assert sampled_size in (0, size, 2 * size)
        by_source[tuple(source_key)].append((size, sampled_size))
    for (_, source_size, target), docs in by_source.items():
        sizes, sampled_size = zip(*docs)
        assert (
            sum(sizes) == source_size
            and abs(sum(sampled_size) - target) <= max(sizes) / 2
        )
    _, source_sizes, targets = zip(*by_source)
    assert sum(targets) == pytest.approx(1.5 * sum(source_sizes))


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 500, "é": 220, None: 270}
    texts = [
        (n, generate_text(n, size), source)
        for n, (source, size) in enumerate(sizes.items())
    ]
    mixer = Mixer(documents(spark, texts, "source string"))
    weights = mixer.repeating_weights([3, 1, 2])
    assert rows(weights) == [("B", 3), ("a", 1), ("é", 2), (None, 3)]
    targets = rows(mixer.plan(weights, budget=1500), "key.source", "target")
    assert targets == [("B", 20), ("a", 500), ("é", 440), (None, 540)]


def test_samples_are_exact_and_nested_with_multiple_rows_per_bucket(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'word' AS text", "IF(id % 3 = 0, 'small', 'hot') AS source"
    )
    mixer = Mixer(docs)
    weights = create_df(spark, "source string, weight int", ("hot", 3), ("small", 1))
    mixes = [mixer.mix(mixer.plan(weights, budget)) for budget in (4004, 40_000)]
    assert not any(
        op in get_executed_plan(mixes[0]) for op in ("Sort", "hashpartition", "Python")
    )
    smaller, larger = (Counter(rows(mix, "source", "doc_id")) for mix in mixes)
    assert smaller < larger
    assert Counter(source for source, _ in smaller.elements()) == {
        "hot": 3003,
        "small": 1001,
    }
    assert Counter(source for source, _ in larger.elements()) == {
        "hot": 30_000,
        "small": 10_000,
    }


def test_handles_edge_case_rows_and_excludes_unweighted_sources(spark):
    upsampled = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, None, "x"),
        (2, generate_text(1, 50_000), None),
    ]
    excluded = [(3, "c", "unweighted"), (4, "", "wordless")]
    docs = with_conflicting_columns(
        documents(spark, upsampled + excluded, "source string")
    )
    weights = create_df(
        spark, "source string, weight int", ("x", 1), (None, 1), ("wordless", 1)
    )
    mixer = Mixer(docs)
    mixed_df = mixer.mix(mixer.plan(weights, budget=10**9))
    assert Counter(rows(mixed_df, "doc_id", "text", "source")) == Counter(upsampled * 2)
    assert_extra_columns_preserved(mixed_df, docs)


def test_empty_corpus_returns_empty_mix(spark):
    mixer = Mixer(documents(spark, [], "source string"), size=F.length("text"))
    plan = queries.mix_plan(mixer)
    assert rows(mixer.mix(plan)) == rows(mixer.allot(plan)) == []
