"""Test toxicity scoring. The insults and their obfuscated variants are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from cartilha.llm.toxicity import (
    SEED_TERMS,
    ToxicityLexicon,
    learn_lexicon,
    score_toxicity,
)
from cartilha.operators.frames import create_local_df
from tests.llm.support import documents, prose
from tests.support.spark import values

LEXICON = ToxicityLexicon(
    {
        "idiot*": 1.0,
        "loser": 0.5,
        "sore loser": 0.2,
        "idiotic": 2.0,
        "ñu": 1.0,
        "ass": 1.0,
    }
)


@pytest.mark.parametrize(
    ("text", "matches"),
    [
        ("IDIOT!!! Idiots, idiot$$$", ["idiot*"] * 3),
        (
            "1d10t id!ot ídíót ＩＤＩＯＴ \N{CYRILLIC SMALL LETTER BYELORUSSIAN-UKRAINIAN I}diоt",
            ["idiot*"] * 5,
        ),
        ("id\N{ZERO WIDTH SPACE}io\N{COMBINING LONG STROKE OVERLAY}t", ["idiot*"]),
        ("1o$3r a$$ ioser losers closer class 455", ["loser", "ass"]),
        ("sore \n loser, idiotic", ["sore loser", "loser", "idiotic"]),
        ("an idiot-proof idiot", ["idiot*"]),
        ("ñu n\N{COMBINING TILDE}u nu", ["ñu"] * 2),
        ("", []),
    ],
)
def test_matches_obfuscated_terms_but_skips_substrings_and_exceptions(text, matches):
    assert LEXICON.match(pa.record_batch({"text": ["idi", text, "ot"]}))["matches"] == [
        [],
        matches,
        [],
    ]


def test_score_increases_with_term_weight_and_decreases_with_text_length(spark):
    filler = " word" * 100
    texts = [
        None,
        "",
        "word " * 200_000 + "idiot",
        "loser" + filler,
        "idiot" + filler,
        "you idiot",
    ]
    scored_df = score_toxicity(documents(spark, texts, rows=[(None, "")] * 2), LEXICON)
    scores = [score for _, score in values(scored_df, "doc_id", "score")]
    assert (
        len(set(scores[:4])) == 1
        and 0 < scores[3] < scores[4] < scores[5] < scores[6] < scores[7] <= 1
    )
    assert scores[4] < 0.3 < scores[6]


def test_learns_new_toxic_terms_from_labels_but_not_co_occurring_words(spark):
    rng = random.Random(12)

    def make_text(is_toxic):
        words = prose(rng, rng.randrange(30, 300)).split()
        insults = [
            f"zorg{rng.choice('aeiou')}{rng.choice('nkt')}"
            for _ in range(is_toxic * (2 + len(words) // 60))
        ]
        return " ".join(rng.sample(words + insults, len(words + insults)))

    duplicated_text = f"{make_text(True)} zorgan zorgik zorgut bystander"
    texts = [
        *(make_text(doc_id % 5 == 0) for doc_id in range(400)),
        *[duplicated_text] * 30,
    ]
    label_rows = [
        (doc_id, int("zorg" in text))
        for doc_id, text in enumerate(texts)
        if doc_id >= 100
    ]
    labels_df = create_local_df(
        spark,
        [*label_rows, (None, 1), (0, None), label_rows[0]],
        "doc_id long, toxic int",
    )
    lexicon = learn_lexicon(documents(spark, texts, rows=[(101, None)]), labels_df)
    flagged_df = score_toxicity(
        documents(spark, [*texts[:100], "a bystander"]), lexicon
    ).filter("score >= 0.3")
    assert values(flagged_df, "doc_id") == list(range(0, 100, 5))


def test_save_and_load_preserves_lexicon(spark, tmp_path):
    lexicon = ToxicityLexicon(LEXICON.terms, ("sore loser",), -3.25, 7.5)
    path = str(tmp_path / "lexicon.json")
    lexicon.save(spark, path)
    assert ToxicityLexicon.load(spark, path) == lexicon


def test_falls_back_to_seed_terms_without_both_label_classes(spark):
    docs_df = documents(spark, ["you moron", "good morning"])
    for label_rows in ([], [(0, 1)]):
        assert (
            learn_lexicon(
                docs_df, create_local_df(spark, label_rows, "doc_id long, toxic int")
            ).terms
            == SEED_TERMS
        )
    assert values(score_toxicity(docs_df).filter("score >= 0.3"), "doc_id") == [0]
    assert score_toxicity(documents(spark)).collect() == []
