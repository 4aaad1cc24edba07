"""URL filter tests. All URLs are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from cartilha.llm.boosting import fit_boosted_trees
from cartilha.llm.queries import URL_RULES
from cartilha.llm.url_filter import UrlModel, filter_urls, seed_labels, train_url_model
from cartilha.operators.frames import create_local_df
from tests.llm.support import prose, has_python_operator, with_conflicting_columns
from tests.support.spark import plan_of, values

# URLs with their expected host, path, rule and verdict, given a model that allows everything.
URL_CASES = [
    (None, "", "", None, "allow"),
    ("example.net/en/", "", "", None, "allow"),
    (
        "http://A.Example.NET/en/X?y=/#z",
        "a.example.net",
        "/en/X",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    (
        "http://example.net?next=http://example.com/de/",
        "example.net",
        "",
        None,
        "allow",
    ),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("://É.example.com/de/\nx", "É.example.com", "/de/\nx", "example.com/de/", "block"),
    (
        "ftp://org/fr/" + "a1/" * 30_000,
        "org",
        "/fr/" + "a1/" * 30_000,
        "org/fr/",
        "allow",
    ),
    ("http://planet/", "planet", "/", None, "allow"),
]


def _make_pages(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string")
    )


@pytest.fixture(scope="module")
def untaught(spark):
    return train_url_model(seed_labels(_make_pages(spark, [])))


def test_longest_matching_rule_takes_precedence(spark, untaught):
    rows = [
        (None, None),
        (None, None),
        *((page_id, case[0]) for page_id, case in enumerate(URL_CASES)),
    ]
    result_df = filter_urls(_make_pages(spark, rows), untaught, URL_RULES)
    actual = values(result_df, "page_id", "host", "path", "rule", "verdict")
    assert [row[1:] for row in actual] == [
        case[1:] for case in URL_CASES[:1] * 2 + URL_CASES
    ]
    assert not has_python_operator(plan_of(result_df))
    assert filter_urls(_make_pages(spark, []), untaught).collect() == []


def test_seed_labels_match_whole_words_in_host(spark):
    urls = [
        "http://free-bets7.example.com/",
        "http://alphabets.example.com/casino",
        None,
    ]
    assert values(
        seed_labels(_make_pages(spark, enumerate(urls))), "blocked", "url"
    ) == [(False, urls[1]), (True, urls[0])]


def test_boosting_outperforms_single_shallow_tree_on_additive_target(spark):
    grid_df = spark.range(4_000).selectExpr(
        "int(id % 20) AS x", "int(id DIV 20 % 20) AS y", "x + y > 19 AS high"
    )
    model = fit_boosted_trees(grid_df, ["x", "y"], "high", n_trees=8, depth=2)

    def count_errors():
        return grid_df.filter((model.probability() > 0.5) != col("high")).count()

    boosted_errors = count_errors()
    del model.trees[1:]
    assert boosted_errors < 250 < 500 < count_errors()


def test_model_blocks_unseen_urls_by_structure_and_suffix_before_and_after_reload(
    spark, tmp_path
):
    rng = random.Random(17)

    def make_labeled_url(index):
        name, path = (prose(rng, 2).replace(" ", separator) for separator in ("", "/"))
        generated_url = (
            f"http://{rng.getrandbits(48):x}.example/{path}?a=1&b={index}&c=3"
        )
        benign_example = f"http://{name}.example/{path}", False
        return [
            (generated_url, True),
            (f"http://{name}.invalid/{path}", True),
            benign_example,
            benign_example,
        ][index % 4]

    rows = list(map(make_labeled_url, range(1_000)))
    train_df = create_local_df(
        spark,
        [*rows[200:], (None, False), ("http://x/", None)],
        "url string, blocked boolean",
    )
    holdout_df = _make_pages(spark, enumerate(url for url, _ in rows[:200]))
    model = train_url_model(train_df, n_trees=3)
    result_df = filter_urls(holdout_df, model)
    assert values(result_df.filter("verdict = 'block'"), "page_id") == [
        page_id for page_id in range(200) if rows[page_id][1]
    ]
    model.save(spark, str(tmp_path))
    reloaded_result_df = filter_urls(holdout_df, UrlModel.load(spark, str(tmp_path)))
    assert values(reloaded_result_df, "page_id", "block_score") == values(
        result_df, "page_id", "block_score"
    )
