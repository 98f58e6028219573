"""Tests for the helpers shared by the operators."""

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rookery.llm.arrays import hash_whitespace_tokens
from rookery.llm.rows import document_key, anti_join_keys
from rookery.llm.sampling import labelled_sample, with_labels
from tests.helpers import LARGE_TABLE_CONF, get_executed_plan, rows
from tests.helpers import settings as spark_settings
from tests.llm.corpora import documents, generate_text, tokenize_on_whitespace


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.text(" \n\x0b\x1c\0aAéÉ😀", max_size=40)))
def test_token_hashes_are_equal_iff_tokens_are_equal(texts):
    hashes = hash_whitespace_tokens(pa.array(["skipped", *texts], pa.string())[1:])
    token_lists = [tokenize_on_whitespace(text) for text in texts]
    assert list(hashes.lengths) == [len(tokens) for tokens in token_lists]
    pairs = set(zip(sum(token_lists, []), hashes.values))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values))


def test_sample_respects_size_limit_and_keeps_entire_minority_class(spark):
    majority = [(n, generate_text(n, 50), "many") for n in range(2000)]
    minority = [(n, generate_text(n, 50), "few") for n in range(10)]
    edge_cases = [
        *minority[:1] * 500,
        (1, generate_text(1, 50_000), "few"),
        (2, "unlabelled", None),
    ]
    docs = documents(spark, majority + minority + edge_cases, "kind string")
    sample = rows(labelled_sample(docs, F.col("kind"), "text", 100_000))
    assert sample == rows(
        labelled_sample(docs.repartition(5), F.col("kind"), "text", 100_000)
    )
    assert Counter(label for label, _ in sample if label != "many") == {"few": 10}
    assert (
        30_000 < sum(len(text) for label, text in sample if label == "many") <= 50_000
    )


def test_labels_above_row_limit_are_downsampled_evenly(spark):
    docs = spark.range(9000)
    labels = spark.range(6000).selectExpr("id", "id DIV 3000 AS label")
    assert with_labels(docs, labels, "id").count() == 6000
    first_count, second_count = Counter(
        rows(with_labels(docs, labels, "id", max_rows=1000), "label")
    ).values()
    assert first_count + second_count <= 1000 and min(first_count, second_count) > 400


def test_anti_join_skips_broadcast_above_limit_and_removes_same_rows(
    spark, monkeypatch
):
    docs = documents(spark, [(1, "a"), (None, None), (2, "b")])
    key = document_key("doc_id", "text")
    keys_to_remove = docs.filter("doc_id IS NULL OR doc_id = 1").select(
        key.alias("key")
    )
    for broadcast_limit in (2, 1):
        monkeypatch.setattr("rookery.llm.rows.MAX_BROADCAST_ROWS", broadcast_limit)
        with spark_settings(spark, LARGE_TABLE_CONF):
            result_df = anti_join_keys(docs, key, keys_to_remove)
            assert ("Broadcast" in get_executed_plan(result_df)) == (
                broadcast_limit == 2
            )
            assert rows(result_df) == [(2, "b")]
