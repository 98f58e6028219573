"""Tests for language identification."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from rookery.llm import queries
from rookery.llm.language import fit_identifier, identify_language
from tests.helpers import rows
from tests.llm.corpora import (
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

# Syllables for three synthetic languages, two of which are closely related.
SYLLABLES = {
    "north": "ba de ki lo mu ra",
    "south": "ba de ki lo mu zé",
    "east": "жа ки ло",
}


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        (n, generate_text(n, 40, SYLLABLES[lang]), lang)
        for n in range(120)
        for lang in SYLLABLES
    ]
    edge_cases = [
        (None, None, "north"),
        (1, "123", "digits"),
        (2, "ba ba", None),
        texts[0],
    ]
    return with_conflicting_columns(documents(spark, texts + edge_cases, "lang string"))


@pytest.fixture(scope="module")
def model(labelled):
    return fit_identifier(labelled)


def test_accuracy_on_held_out_sample_documents(spark, medium_tables):
    labels = dict(read_rows(medium_tables, "documents", "doc_id", "lang"))
    actual = rows(
        queries.languages(spark, medium_tables), "doc_id", "held_out", "lang_pred"
    )
    expected_split = [(n, zlib.crc32(b"%d" % n) % 3 == 1) for n in sorted(labels)]
    assert [row[:2] for row in actual] == expected_split
    assert (
        np.mean([lang == labels[n] for n, held_out, lang in actual if held_out]) > 0.98
    )


def test_scores_are_calibrated_and_low_confidence_predictions_are_rejected(model):
    labels = np.array(["north", "south"] * 1000)
    texts = [
        generate_text(1000 + n, 2 + n // 2 % 12, SYLLABLES[lang])
        for n, lang in enumerate(labels)
    ]
    predictions = model(pa.array(texts))
    is_correct = predictions["lang_pred"] == labels
    assert predictions["lang_score"].mean() == pytest.approx(
        is_correct.mean(), abs=0.04
    )
    assert is_correct[~predictions["rejected"]].mean() > max(
        0.93, is_correct[predictions["rejected"]].mean()
    )


def test_handles_edge_case_texts(spark, model):
    mixed_language_text = f"{generate_text(1, 5000, SYLLABLES['north'])} {generate_text(2, 50_000, SYLLABLES['east'])}"
    texts = [
        (1, None),
        (2, ""),
        (3, "42 !? ́"),
        *[(4, "ЖАКИ ЛО")] * 2,
        (None, mixed_language_text),
    ]
    docs = with_conflicting_columns(documents(spark, texts)).selectExpr(
        "*", "1 AS lang_pred"
    )
    actual = rows(
        identify_language(docs, model), "doc_id", "lang_pred", "rejected", "lang_score"
    )
    assert actual[:3] == [(n, "und", True, 0.0) for n in (1, 2, 3)]
    assert [row[1:3] for row in actual[3:]] == [("east", False)] * 3


def test_fit_is_independent_of_partitioning(labelled, model):
    assert np.array_equal(
        fit_identifier(labelled.repartition(7)).embeddings, model.embeddings
    )


def test_model_fit_on_empty_corpus_predicts_undetermined(spark):
    empty_df = documents(spark, [], "lang string")
    model = fit_identifier(empty_df)
    assert rows(identify_language(empty_df, model)) == []
    assert rows(identify_language(documents(spark, [(1, "a")]), model)) == [
        (1, "a", "und", 0.0, True)
    ]
