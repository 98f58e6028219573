"""Tests for the toxicity model. The toxic terms are synthetic."""

import numpy as np
import pytest

from rookery.llm import queries
from rookery.llm.arrays import Ragged
from rookery.llm.kneser_ney import KneserNeyPair, ngrams
from rookery.llm.toxicity import fit_toxicity, remove_toxic, score_toxicity
from tests.helpers import rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    count_held_out_outcomes,
    generate_text,
    with_conflicting_columns,
)


def generate_text_with_terms(seed: int, first_term: str, second_term: str) -> str:
    return f"{generate_text(seed, 10)} {first_term} {generate_text(seed + 1000, 10)} {second_term}"


@pytest.fixture(scope="module")
def model(spark):
    clean_rows = [
        (n, generate_text_with_terms(n, "moss", "muncher"), 0) for n in range(1, 400)
    ]
    toxic_word_rows = [
        (n, generate_text_with_terms(n, f"zorq{generate_text(n, 1)}", "ba"), 1)
        for n in range(400, 450)
    ]
    toxic_phrase_rows = [
        (n, generate_text_with_terms(n, "moss muncher", "ba"), 1)
        for n in range(450, 500)
    ]
    edge_cases = [
        (None, None, 1),
        (1, "", 0),
        (2, "zorq", None),
        (3, "zorq", 7),
        clean_rows[0],
    ]
    docs_df = documents(
        spark,
        clean_rows + toxic_word_rows + toxic_phrase_rows + edge_cases,
        "toxic int",
    )
    return fit_toxicity(with_conflicting_columns(docs_df))


def test_probabilities_match_kneser_ney_formula():
    bigrams = np.array([[5, 6], [5, 7], [8, 7]], np.uint32)
    model_pair = KneserNeyPair.estimate(bigrams, np.array([[3, 1], [1, 0], [2, 0]]))
    # Symbol 7 ends two of the three bigrams; 6, 7 and the unknown symbol share the discounted mass.
    backoff = (2 - 0.75) / 3 + 2 * 0.75 / 3 / 3
    expected = [(1 - 0.75) / 4 + 2 * 0.75 / 4 * backoff, 0.75 * backoff]
    assert np.exp(model_pair.log_probabilities(bigrams[1:2])[0]) == pytest.approx(
        expected
    )


def test_probabilities_of_both_models_sum_to_one_for_any_context():
    rng = np.random.default_rng(1)
    sequences = Ragged.from_lengths(rng.integers(2, 6, 90, np.uint32), [0, 1, 9] * 9)
    trigrams = np.unique(ngrams(sequences, 3).values, axis=0)
    model_pair = KneserNeyPair.estimate(
        trigrams, rng.integers(0, 4, (len(trigrams), 2))
    )
    for context in ([0, 0], [2, 3], [9, 4], [9, 9]):
        continuations = np.array(
            [[*context, symbol] for symbol in range(1, 7)], np.uint32
        )
        assert np.exp(model_pair.log_probabilities(continuations)).sum(
            axis=0
        ) == pytest.approx([1, 1])


def test_classifies_held_out_sample_documents(spark, large_tables):
    scores_df = queries.toxicity_scores(spark, large_tables)
    confusion = count_held_out_outcomes(
        scores_df, large_tables, "toxic", fold=2, folds=4
    )
    assert confusion[1, 1] >= 9 * max(confusion[1, 0], confusion[0, 1])


def test_detects_unseen_word_forms_and_toxic_phrases_of_benign_words(spark, model):
    term_pairs = [("moss", "muncher"), ("ZORQISH", ""), ("Moss-muncher", "")]
    texts = [
        generate_text_with_terms(900 + n, *terms) for n, terms in enumerate(term_pairs)
    ]
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    assert rows(scored_df.filter("toxic_score >= 0.3"), "doc_id") == [(1,), (2,)]


def test_retains_edge_case_rows_and_scores_long_text_without_truncation(spark, model):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        *[(4, generate_text(1, 30))] * 2,
        (None, generate_text(2, 50_000)),
    ]
    toxic_rows = [(4, "zorqba"), (5, generate_text(3, 45_000) + " zorqde" * 5000)]
    docs_df = with_conflicting_columns(documents(spark, clean_rows + toxic_rows))
    result_df = remove_toxic(docs_df, model)
    assert rows(result_df, "doc_id", "text") == clean_rows
    assert_extra_columns_preserved(result_df, docs_df)
    assert (
        rows(score_toxicity(docs_df.filter("doc_id < 4"), model), "toxic_score")
        == [(0.0,)] * 3
    )


@pytest.mark.parametrize(
    "labelled", [[], [(1, "zorq zorq", 1)]], ids=["nothing", "one class"]
)
def test_removes_no_rows_when_training_data_lacks_a_class(spark, labelled):
    model = fit_toxicity(documents(spark, labelled, "toxic int"))
    assert rows(remove_toxic(documents(spark, [(1, "zorq")]), model)) == [(1, "zorq")]
    assert rows(remove_toxic(documents(spark, []), model)) == []
