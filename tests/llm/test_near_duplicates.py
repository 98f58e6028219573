"""Tests for near-duplicate detection against an exact pairwise comparison."""

from math import comb
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rookery.llm import near_duplicates, queries
from rookery.llm.minhash import MinHash
from rookery.llm.near_duplicates import find_duplicate_groups, keep_one_per_group
from tests.helpers import LARGE_TABLE_CONF, sort_rows, rows, settings
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    compute_exact_clusters,
    generate_text,
    read_rows,
    shingle_set,
    with_conflicting_columns,
)


def make_numbered_text(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def apply_random_edits(text: str, seed: int, edits: int) -> str:
    words, rng = text.split(), Random(seed)
    for index in rng.sample(range(len(words)), edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def compute_signatures(*texts: str) -> np.ndarray:
    signatures = MinHash().sketch(pa.array(texts))["signature"]
    return np.frombuffer(b"".join(signatures), "<u2").reshape(len(texts), -1)


def test_sample_groups_match_exact_clusters(spark, medium_tables):
    expected = compute_exact_clusters(
        read_rows(medium_tables, "documents", "doc_id", "text")
    )
    actual = rows(queries.near_duplicate_groups(spark, medium_tables))
    assert actual == [(*row, row[0] == row[2]) for row in expected]


def test_small_tiles_cluster_chains_threshold_cases_and_shared_passages_exactly(spark):
    texts = [
        *(
            make_numbered_text("chain", 12 * step, 12 * step + 100)
            for step in range(20)
        ),
        *(make_numbered_text("at", 0, n_words) for n_words in (104, 79)),
        *(make_numbered_text("below", 0, n_words) for n_words in (104, 78)),
        *(
            apply_random_edits(generate_text(1, 120), seed, edits=1 + seed % 5)
            for seed in range(60)
        ),
        *(
            f"{generate_text(2, 60)} {generate_text(seed, seed % 25)}"
            for seed in range(100, 160)
        ),
    ]
    docs = list(zip(Random(1).sample(range(1000), len(texts)), texts))
    with settings(spark, LARGE_TABLE_CONF):
        groups_df = find_duplicate_groups(documents(spark, docs), nodes_per_side=8)
    assert rows(
        groups_df, "key.id", "n_shingles", "first.id"
    ) == compute_exact_clusters(docs)


def test_large_group_and_common_passage_avoid_all_pairs_comparison(spark, monkeypatch):
    def materialize_and_count(table, label, **options):
        materialized_df = original_materialize(table, label, **options)
        if label == "survivors":
            verified_pair_counts.extend(
                len(pairs) for (pairs,) in rows(materialized_df, "a")
            )
        row_counts[label] = materialized_df.count()
        return materialized_df

    original_materialize = near_duplicates.materialize
    verified_pair_counts = []
    row_counts = {}
    monkeypatch.setattr(near_duplicates, "materialize", materialize_and_count)
    base_text = generate_text(1, 200)
    docs = [(n, apply_random_edits(base_text, n, edits=n % 3)) for n in range(3000)]
    docs += [
        (n, f"{generate_text(2, 60)} {generate_text(n, 30)}") for n in range(3000, 5000)
    ]
    actual = rows(find_duplicate_groups(documents(spark, docs)), "key.id", "first.id")
    assert actual == [(n, n if n >= 3000 else 0) for n in range(5000)]
    assert 2000 <= sum(verified_pair_counts) < 6000
    assert row_counts["open_nodes"] > 1900 and row_counts["linkable"] == 0


def test_deduplication_keeps_one_row_per_group_for_edge_cases(spark):
    long_text = generate_text(1, 50_000)
    expected = [
        (1, "Two Words"),
        (3, "two words É"),
        (4, None),
        (5, None),
        (6, " \t"),
        (8, long_text),
    ]
    expected += [(3, "two words é"), (None, "no id")]
    duplicates = [
        (2, " two\r\nwords"),
        (9, f"{long_text} more"),
        (7, "no id"),
        expected[0],
        expected[2],
    ]
    docs = with_conflicting_columns(documents(spark, expected + duplicates))
    deduplicated_df = keep_one_per_group(docs)
    assert rows(deduplicated_df, "doc_id", "text") == sort_rows(expected)
    assert_extra_columns_preserved(deduplicated_df, docs)


def test_empty_input_returns_no_groups(spark):
    assert rows(keep_one_per_group(documents(spark, []))) == []


def test_shingle_counts_match_reference_implementation():
    texts = [
        "",
        "a",
        "a a a a a a a",
        "A\x0bb\x1cc\xa0d e f g",
        "x" * 100_000,
        generate_text(1, 2000),
    ]
    expected_counts = [len(shingle_set(text)) for text in texts]
    assert MinHash().sketch(pa.array(texts))["n_shingles"] == expected_counts
    assert [
        len(MinHash().shingle_set(text.encode())) for text in texts
    ] == expected_counts


def test_signature_matches_are_binomial_and_only_dissimilar_pairs_are_pruned():
    lengths = (104, 79, 44)
    signatures = compute_signatures(
        *(make_numbered_text(f"p{pair}_", 0, n) for pair in range(500) for n in lengths)
    )
    originals, at_threshold, dissimilar = (
        np.arange(offset, 1500, 3) for offset in range(3)
    )
    matches = (signatures[originals] == signatures[at_threshold]).sum(axis=1)
    assert matches.mean() == pytest.approx(240 * 0.75, abs=1)
    assert matches.var() == pytest.approx(240 * 0.75 * 0.25, rel=0.2)
    assert len(MinHash().survivors(signatures, originals, at_threshold)[0]) == 500
    assert len(MinHash().survivors(signatures, originals, dissimilar)[0]) == 0


@pytest.mark.parametrize("miss_probability", [1e-2, 1e-6])
def test_pruning_respects_configured_miss_probability(miss_probability):
    false_negative_bound = sum(
        comb(n_compared, m) * 0.75**m * 0.25 ** (n_compared - m)
        for _, n_compared, min_matches in MinHash(
            miss_probability=miss_probability
        ).looks
        for m in range(min_matches)
    )
    assert miss_probability / 10 < false_negative_bound <= miss_probability
