"""Tests for the line-level quality model. The low-quality text is synthetic."""

from itertools import product

import numpy as np
import pytest

from rookery.llm import crf, queries
from rookery.llm.arrays import Ragged
from rookery.llm.quality import fit_quality, score_lines, score_quality
from tests.helpers import rows
from tests.llm.corpora import (
    documents,
    count_held_out_outcomes,
    generate_text,
    with_conflicting_columns,
)


def good(seed: int, words: int = 20) -> str:
    return f"{generate_text(seed, words).capitalize()}."


def junk(seed: int, words: int = 20) -> str:
    return generate_text(seed, words).upper().replace(" ", " ### ")


@pytest.fixture(scope="module")
def model(spark):
    records = [
        (n, "\n".join(generate_line(10 * n + k) for k in range(4)), label)
        for n in range(40)
        for label, generate_line in enumerate((junk, good))
    ]
    edge_cases = [
        (None, None, 1),
        (1, "", 0),
        (2, junk(1), None),
        (3, junk(2), 7),
        records[0],
    ]
    return fit_quality(
        with_conflicting_columns(documents(spark, records + edge_cases, "quality int"))
    )


def test_crf_marginals_and_likelihood_match_brute_force():
    rng, coupling = np.random.default_rng(1), 1.3
    features = Ragged.from_lengths(rng.normal(size=(10, 3)), [3, 0, 1, 6])
    weights = rng.normal(size=3)
    labels = Ragged(rng.integers(0, 2, 10), features.offsets)
    emissions = Ragged(features.values @ weights, features.offsets)
    expected_marginals, expected_loss = [], 0
    for chain in (0, 2, 3):
        labellings = np.array(list(product((0, 1), repeat=emissions.lengths[chain])))
        potentials = np.exp(
            labellings @ emissions.row(chain)
            + coupling * (np.diff(labellings) == 0).sum(axis=1)
        )
        expected_marginals.extend(potentials @ labellings / potentials.sum())
        expected_loss -= np.log(
            potentials[(labellings == labels.row(chain)).all(axis=1)].item()
            / potentials.sum()
        )
    assert crf.marginals(emissions, coupling) == pytest.approx(expected_marginals)

    def compute_loss(delta: np.ndarray):
        return crf.log_loss(
            features, labels.values, weights + delta[:3], coupling + delta[3]
        )

    actual_loss, gradient = compute_loss(np.zeros(4))
    assert actual_loss == pytest.approx(expected_loss)
    assert gradient == pytest.approx(
        [(compute_loss(h)[0] - compute_loss(-h)[0]) / 2e-5 for h in np.eye(4) * 1e-5]
    )


def test_classifies_held_out_sample_documents(spark, medium_tables):
    scores_df = queries.quality_scores(spark, medium_tables)
    confusion = count_held_out_outcomes(
        scores_df, medium_tables, "quality", fold=0, folds=5
    )
    assert (
        confusion[0, 0] >= 9 * confusion[0, 1]
        and confusion[1, 1] >= 30 * confusion[1, 0]
    )


def test_line_scores_use_adjacent_lines_and_are_weighted_by_length(spark, model):
    lines = [good(1, 60), "ba", good(2), junk(3), "ba", junk(4, 10)]
    docs_df = documents(spark, [(1, "\n \n".join(lines))])
    ((doc_score, line_scores),) = rows(
        score_lines(score_quality(docs_df, model), model),
        "quality_score",
        "line_scores",
    )
    assert [round(probability) for probability in line_scores] == [1, 1, 1, 0, 0, 0]
    assert doc_score == pytest.approx(
        np.average(line_scores, weights=[len(line) for line in lines])
    )


def test_scores_edge_case_documents(spark, model):
    low_quality_text = "\n".join([good(1)] * 200 + [junk(n) for n in range(20_000)])
    records = [
        (1, None),
        (2, ""),
        (3, "\n \n"),
        *[(4, good(1))] * 2,
        (None, low_quality_text),
    ]
    docs_df = with_conflicting_columns(documents(spark, records)).selectExpr(
        "*", "'' AS quality_score"
    )
    scores = [
        score
        for _, score in rows(score_quality(docs_df, model), "doc_id", "quality_score")
    ]
    assert scores == pytest.approx([0, 0, 0, 1, 1, 0], abs=0.05) and not any(scores[:3])


def test_model_fitted_on_empty_input_returns_neutral_score(spark):
    empty_df = documents(spark, [], "quality int")
    model = fit_quality(empty_df)
    assert rows(score_quality(empty_df, model)) == []
    assert rows(score_quality(documents(spark, [(1, "a")]), model)) == [(1, "a", 0.5)]
