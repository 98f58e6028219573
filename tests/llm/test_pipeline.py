"""End-to-end tests for the corpus pipeline. Texts, toxic terms and benchmark items are synthetic."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rookery.llm import queries
from rookery.llm.token_files import read_token_files
from rookery.llm.tokenizing import tokenizer_path
from tests.helpers import create_df, rows
from tests.llm.corpora import documents, generate_text, with_conflicting_columns

BENCHMARK_ITEM = generate_text(999, 15)
CLEAN_DOCS = [
    (n, generate_text(n, 40), ("web", "books", None)[n % 3]) for n in range(90)
]
EDGE_CASE_DOCS = [
    (90, None, "books"),
    (91, "", "books"),
    (None, generate_text(92, 40), "books"),
]
TOXIC_DOCS = [
    (n, f"{generate_text(n, 15)} zorq {generate_text(n + 1000, 5)}", "books")
    for n in range(100, 130)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[1],
    (200, CLEAN_DOCS[0][1].upper(), "books"),
    (201, f"{CLEAN_DOCS[4][1]} ba", "books"),
]
CONTAMINATED_DOCS = [(300, f"{generate_text(300, 20_000)} {BENCHMARK_ITEM}", "books")]


def write_corpus(spark, data_dir, records) -> str:
    labels = [(n, int(100 <= n < 130)) for n in {n for n, *_ in records} - {None}]
    tables = {
        "documents": with_conflicting_columns(
            documents(spark, records, "source string")
        ),
        "labels": create_df(spark, "doc_id bigint, toxic int", *labels),
        "benchmark": create_df(
            spark, "item_id bigint, text string", (1, BENCHMARK_ITEM)
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture
def stage_results(monkeypatch) -> dict:
    """Capture the document ID counts and columns of each stage's materialized output."""
    results = {}
    original_materialize = corpus_pipeline.materialize

    def materialize_spy(docs, stage, **options):
        materialized_df = original_materialize(docs, stage, **options)
        results[stage] = (
            Counter(n for (n,) in rows(materialized_df, "doc_id")),
            materialized_df.columns,
        )
        return materialized_df

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    return results


def test_pipeline_applies_every_stage_and_writes_token_files(
    spark, tmp_path, stage_results
):
    data_dir = write_corpus(
        spark,
        tmp_path,
        CLEAN_DOCS + EDGE_CASE_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
    )
    index_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/tokens")

    columns = spark.read.parquet(f"{data_dir}/documents.parquet").columns
    expected_by_stage = {
        "toxicity": CLEAN_DOCS + EDGE_CASE_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
        "near_duplicates": CLEAN_DOCS + EDGE_CASE_DOCS + CONTAMINATED_DOCS,
        "decontamination": CLEAN_DOCS + EDGE_CASE_DOCS,
    }
    for stage, records in expected_by_stage.items():
        assert stage_results[stage] == (Counter(n for n, *_ in records), columns)
    mixed_counts, mixed_columns = stage_results["mixing"]
    assert mixed_columns == columns
    assert all(
        mixed_counts[n] == 2
        for n, _, source in CLEAN_DOCS + EDGE_CASE_DOCS
        if source == "books"
    )
    assert (
        0 < sum(mixed_counts[n] for n, _, source in CLEAN_DOCS if source == "web") < 30
    )

    assert Counter(n for (n,) in rows(index_df, "doc_id")) == mixed_counts
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER))
    text_by_id = {n: text or "" for n, text, _ in CLEAN_DOCS + EDGE_CASE_DOCS}
    for doc_id, packed_ids in rows(
        read_token_files(spark, f"{tmp_path}/tokens"), "doc_id", "ids"
    ):
        *token_ids, end_id = np.frombuffer(packed_ids, "<u4").tolist()
        assert (tokenizer.decode(token_ids), end_id) == (
            text_by_id[doc_id],
            queries.END_ID,
        )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))) == []
