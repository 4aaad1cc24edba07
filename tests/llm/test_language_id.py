from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from cartilha.llm.crf import forward_backward
from cartilha.llm.language_id import (
    LanguageModel,
    identify_languages,
    label_words,
    train_language_model,
)
from tests.llm.support import SYLLABLES, documents, prose
from tests.support.spark import values


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    texts = [prose(rng, 300, language) for _ in range(40) for language in SYLLABLES]
    lang = expr(
        "CASE WHEN doc_id = 80 THEN 'mute' WHEN doc_id < 80 THEN IF(doc_id % 2 = 0, 'north', 'south') END"
    )
    return train_language_model(
        documents(spark, [*texts, "123", "unlabelled", None]).withColumn("lang", lang)
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(9)
    lengths = np.array([3, 0, 5, 1, 5])
    scores = 3 * rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for positions in np.split(np.arange(len(scores)), np.cumsum(lengths)[:-1]):
        paths = list(product(range(3), repeat=len(positions)))
        transition_scores = [
            sum(transitions[label_pair] for label_pair in pairwise(path))
            for path in paths
        ]
        weights = np.exp(
            np.add(transition_scores, [scores[positions, path].sum() for path in paths])
        )
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            marginals[positions, path] += probability
            for label_pair in pairwise(path):
                transition_counts[label_pair] += probability
    for actual, expected in zip(
        forward_backward(scores, lengths, transitions),
        (marginals, transition_counts),
        strict=True,
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-12)


def test_labels_language_per_word_in_code_switched_text(spark, model):
    rng = random.Random(10)
    languages = [language for _ in range(50) for language in SYLLABLES]
    text = ", ".join(prose(rng, 12, language) for language in languages)
    labelled_row = label_words(documents(spark, [text]), model).first()
    assert labelled_row.words == text.replace(",", "").split()
    assert np.mean(np.array(labelled_row.languages) == np.repeat(languages, 12)) > 0.97


def test_learned_transitions_resolve_ambiguous_words_from_context(spark, model):
    labelled_df = label_words(
        documents(spark, ["krastu velnok mita drikra", "ñola bési mita quora"]), model
    )
    assert values(labelled_df, "languages") == [["north"] * 4, ["south"] * 4]


def test_classifies_full_text_and_returns_undetermined_without_letters(spark, model):
    rng = random.Random(11)
    mostly_south = f"{prose(rng, 10_000)} {prose(rng, 30_000, 'south')}"
    texts = [
        None,
        "",
        "12 ... ́",
        "KRASTU",
        mostly_south,
        "kra" * 50_000,
        "другой язык",
    ]
    predictions_df = identify_languages(
        documents(spark, texts, rows=[(None, "ñola")] * 2), model
    )
    actual = values(predictions_df, "doc_id", "lang_pred", "score")
    assert [row[1] for row in actual] == ["south"] * 2 + ["und"] * 3 + [
        "north",
        "south",
        "north",
        "north",
    ]
    assert [row[2] for row in actual[2:]] == pytest.approx(
        [0, 0, 0, 1, 0.75, 1, 0], abs=0.03
    )
    assert model.languages == ["north", "south"]


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    docs_df = documents(spark, ["krastu mita ñola", "bési quora", "другой", None])
    path = str(tmp_path / "model.json")
    with pytest.raises(FileNotFoundError):
        LanguageModel.load(spark, path)
    model.save(spark, path)
    loaded_model = LanguageModel.load(spark, path)
    assert (
        identify_languages(docs_df, loaded_model).collect()
        == identify_languages(docs_df, model).collect()
    )


def test_learns_language_from_only_duplicate_rows(spark):
    docs_df = documents(spark, rows=[(0, "krastu velnok"), (1, "ñola bési")] * 500)
    trained_model = train_language_model(
        docs_df.withColumn("lang", expr("IF(doc_id = 0, 'north', 'south')")), 5
    )
    assert values(
        identify_languages(docs_df, trained_model).distinct(), "doc_id", "lang_pred"
    ) == [(0, "north"), (1, "south")]


def test_predicts_undetermined_without_training_data(spark):
    empty_model = train_language_model(
        documents(spark).withColumn("lang", lit("north"))
    )
    predictions_df = identify_languages(documents(spark, ["kra", None]), empty_model)
    assert values(predictions_df, "lang_pred", "score") == [("und", 0)] * 2
    assert identify_languages(documents(spark), empty_model).collect() == []
