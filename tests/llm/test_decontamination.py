"""Tests for benchmark decontamination. All texts and benchmark items are synthetic."""

import pytest
from pyspark.sql import functions as F

from rookery.llm import decontamination, queries, sql
from rookery.llm.decontamination import benchmark_windows, find_contamination
from tests.helpers import get_executed_plan, create_df, rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    assert_matches_corpus_sql,
    documents,
    generate_text,
    with_conflicting_columns,
)

NUMBER_WORDS_TEXT = "one two three four five six seven eight nine ten eleven twelve"
LONG_TEXT = generate_text(1, 60_000)

TEXTS = [
    (1, f"¿Really? {NUMBER_WORDS_TEXT.upper().replace(' ', ', ')}! Yes."),
    (2, NUMBER_WORDS_TEXT.replace("four", "4")),
    (3, "A short-ITEM; über short item"),
    (4, "Über alles"),
    (5, None),
    (6, ""),
    (7, " ...  "),
    (8, f"{LONG_TEXT} {NUMBER_WORDS_TEXT.removeprefix('one two')}"),
    (None, "short item"),
    (9, "short item"),
    (9, "short item"),
    (9, "clean, with the id of a contaminated text"),
]


@pytest.fixture(scope="module")
def windows(spark):
    items = [
        (10, NUMBER_WORDS_TEXT),
        (9, "Short item."),
        (11, "short  item"),
        (12, "über alles"),
    ]
    edge_cases = [(13, None), (14, "?!"), (None, "yes"), (9, "Short item.")]
    return benchmark_windows(
        create_df(spark, "item_id int, text string", *items, *edge_cases)
    )


def test_overlap_matches_reference_sql(spark, medium_tables):
    overlap_df = queries.benchmark_overlap(spark, medium_tables)
    assert_matches_corpus_sql(overlap_df, medium_tables, sql.BENCHMARK_OVERLAP)


@pytest.mark.parametrize("max_broadcast_hashes", [2, 1000])
def test_reports_hit_counts_spans_and_matched_items(
    spark, windows, max_broadcast_hashes
):
    docs = with_conflicting_columns(documents(spark, TEXTS))
    result_df = find_contamination(
        docs, windows, max_broadcast_hashes=max_broadcast_hashes
    )
    assert rows(
        result_df, "key.id", "n_words", "n_hit", "spans.start", "spans.end", "items"
    ) == [
        (1, 14, 13, [1], [14], ["10"]),
        (2, 12, 0, [], [], []),
        (3, 6, 4, [1, 4], [3, 6], ["11", "9"]),
        (4, 2, 0, [], [], []),
        *((doc_id, 0, 0, [], [], []) for doc_id in (5, 6, 7)),
        (8, 60_010, 10, [60_000], [60_010], ["10"]),
        (9, 2, 2, [0], [2], ["11", "9"]),
        (9, 8, 0, [], [], []),
        (None, 2, 2, [0], [2], ["11", "9"]),
    ]


def test_remove_documents_filters_each_row_by_its_own_text(spark, windows):
    docs = with_conflicting_columns(documents(spark, [*TEXTS, TEXTS[1]]))
    clean_df = decontamination.remove_documents(docs, windows)
    assert rows(clean_df, "doc_id") == [(2,), (2,), (4,), (5,), (6,), (7,), (9,)]
    assert_extra_columns_preserved(clean_df, docs)


def test_remove_spans_preserves_remaining_text(spark, windows):
    docs = with_conflicting_columns(documents(spark, TEXTS[:8]))
    clean_df = decontamination.remove_spans(docs, windows)
    expected_changes = {1: "¿Really? ", 3: "A über ", 8: f"{LONG_TEXT}  "}
    assert dict(rows(clean_df, "doc_id", "text")) == dict(TEXTS[:8]) | expected_changes
    assert_extra_columns_preserved(clean_df, docs)
    assert "Python" not in get_executed_plan(clean_df)


def test_hash_collisions_do_not_cause_false_positives(spark, windows, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda *columns: F.pmod(F.hash(*columns), 2).cast("bigint")
    )
    result_df = find_contamination(documents(spark, TEXTS[:4]), windows)
    assert rows(result_df, "key.id", "n_hit") == [(1, 13), (2, 0), (3, 4), (4, 0)]


def test_handles_empty_corpus_and_empty_benchmark(spark, windows):
    assert rows(find_contamination(documents(spark, []), windows)) == []
    empty_windows = benchmark_windows(create_df(spark, "item_id int, text string"))
    assert decontamination.remove_documents(
        documents(spark, TEXTS), empty_windows
    ).count() == len(TEXTS)
