"""Tests for exact top-k search against brute-force pairwise scoring."""

from math import inf, nan

import numpy as np
import pytest

from rookery.llm import queries, sql
from rookery.llm.search import CandidateBlock, PivotIndex, quantize
from tests.helpers import create_df, rows
from tests.llm.corpora import assert_matches_corpus_sql, with_conflicting_columns


def build_index(spark, records, scale: float = 1) -> PivotIndex:
    vectors_df = with_conflicting_columns(
        create_df(spark, "vec_id bigint, embedding array<double>", *records)
    )
    return PivotIndex(quantize(vectors_df, scale))


def test_nearest_neighbours_match_reference_sql(spark, medium_tables):
    result_df = queries.nearest_vectors(spark, medium_tables)
    assert_matches_corpus_sql(result_df, medium_tables, sql.NEAREST_VECTORS)


@pytest.mark.parametrize(
    "scale", [1, 123_456_789], ids=["small", "beyond double precision"]
)
def test_top_k_breaks_ties_by_smaller_id_across_blocks(spark, scale):
    vectors = np.random.default_rng(1).integers(-3, 4, (900, 3))
    index = build_index(spark, enumerate(vectors.astype(float).tolist()), scale)
    result_df = index.top_k(
        index.table.filter("id < 30"), 7, 16, candidates_per_block=300
    )
    scores = vectors @ vectors.T * scale**2
    assert rows(result_df) == [
        (query_id, rank, neighbour_id, scores[query_id, neighbour_id])
        for query_id in range(30)
        for ranked_ids in [
            sorted(
                set(range(900)) - {query_id}, key=lambda n: (-scores[query_id, n], n)
            )
        ]
        for rank, neighbour_id in enumerate(ranked_ids[:7], start=1)
    ]


def test_search_prunes_most_clustered_candidates():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-100, 100, (40, 32))
    vectors = centroids[np.arange(8000) % 40] + rng.integers(-3, 4, (8000, 32))
    distances = np.linalg.norm(vectors[:, None] - vectors[:40], axis=2)
    block = CandidateBlock(np.arange(8000), vectors, distances)
    for query_id in range(100, 120):
        _, scores = block.best(query_id, vectors[query_id], distances[query_id], k=10)
        assert (
            list(scores)
            == sorted(np.delete(vectors @ vectors[query_id], query_id))[::-1][:10]
        )
    assert block.scored < 0.1 * 20 * 8000


def test_excludes_invalid_vectors_and_pads_short_vectors(spark):
    valid_rows = [
        (1, [1.9, -0.1]),
        (2, [2.0]),
        (2, [2.0]),
        (3, []),
        (4, [0.0, 1.0, 5.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [nan]),
        (8, [-inf]),
        (9, [1e300]),
        (None, [1.0]),
    ]
    index = build_index(spark, valid_rows + invalid_rows)
    assert rows(index.top_k(index.table.filter("id IN (1, 2, 6)"), 20)) == [
        *[(1, 1, 2, 2), (1, 2, 2, 2), (1, 3, 3, 0), (1, 4, 4, -1)],
        *[(2, 1, 1, 2), (2, 2, 3, 0), (2, 3, 4, 0)],
    ]


@pytest.mark.parametrize("values", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_top_k_returns_no_rows_without_candidates(spark, values):
    index = build_index(spark, values)
    assert rows(index.top_k(index.table, 20)) == []
