"""Allow or block pages by URL using explicit rules, falling back to boosted trees on lexical features.

The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end of the URL, and is ASCII-lowercased.
The path runs from there to ``?``, ``#`` or the end. Both are empty if the URL is null or has no ``://``; the model
still scores it as usual. URLs are never truncated. Every row gets a verdict, regardless of its ``page_id`` or any
duplicates. Other columns are ignored, and empty input produces empty output. All processing stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    split,
    substring_index,
    transform,
    when,
    xxhash64,
)

from cartilha.llm.boosting import BoostedTrees, Node, fit_boosted_trees
from cartilha.llm.columns import case_when, lower_ascii, total
from cartilha.llm.corpus import build_lookup, sample_per_class, load_metadata
from cartilha.operators.frames import with_columns_once, make_struct
from cartilha.operators.joins import LookupTable
from cartilha.sources.storage import write_json

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult, pharmaceutical, advertising or spam sites.
ABUSE_TERMS = (
    "casino",
    "poker",
    "bet",
    "bets",
    "betting",
    "lottery",
    "adult",
    "porn",
    "xxx",
    "escort",
    "pills",
    "viagra",
    "ads",
    "adserver",
    "tracker",
    "spam",
    "warez",
    "phishing",
)

_MAX_FEATURE_VALUE = 255
# Host suffix levels to aggregate statistics for, mapped to their number of DNS labels.
_SUFFIX_DEPTHS = {"tld": 1, "domain": 2, "site": 3}
_LEXICAL_FEATURES = (
    "length",
    "host_length",
    "path_length",
    "host_depth",
    "path_depth",
    "digit_ratio",
    "host_digit_ratio",
    "host_hyphens",
    "entropy",
    "host_entropy",
    "n_parameters",
    "extension_length",
)
FEATURES = (
    *_LEXICAL_FEATURES,
    *(
        f"{suffix}_{statistic}"
        for suffix in _SUFFIX_DEPTHS
        for statistic in ("seen", "blocked")
    ),
)


class Rule(NamedTuple):
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def _parse_urls(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return with_columns_once(
        pages.select(*passthrough_cols, url.alias("url")),
        host=lower_ascii(host),
        path=path,
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule. Ties go to the rule listed first."""

    def matches_rule(rule: Rule) -> Column:
        host = concat(lit("."), col("host"))
        return host.endswith(f".{rule.host.lower()}") & col("path").startswith(
            rule.path
        )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    cases = (
        (
            matches_rule(rule),
            make_struct(rule=lit(rule.host + rule.path), verdict=lit(rule.verdict)),
        )
        for rule in sorted_rules
    )
    return case_when(cases).cast("struct<rule: string, verdict: string>")


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of ``text`` in bits per character."""
    symbols = array_remove(array_distinct(split(text, "")), "")
    probs = transform(
        symbols, lambda symbol: 1 - length(replace(text, symbol)) / length(text)
    )
    return total(transform(probs, lambda p: -p * log2(p)))


def _lexical_features() -> dict[str, Column]:
    def count_matches(name: str, pattern: str) -> Column:
        return regexp_count(name, lit(pattern))

    def percent_digits(name: str) -> Column:
        return 100.0 * count_matches(name, "[0-9]") / greatest(length(name), lit(1))

    features = {
        "length": length("url"),
        "host_length": length("host"),
        "path_length": length("path"),
        "host_depth": count_matches("host", "[^.]+"),
        "path_depth": count_matches("path", "[^/]+"),
        "digit_ratio": percent_digits("url"),
        "host_digit_ratio": percent_digits("host"),
        "host_hyphens": count_matches("host", "-"),
        "entropy": 10 * _entropy(col("url")),
        "host_entropy": 10 * _entropy(col("host")),
        "n_parameters": regexp_count(
            regexp_extract("url", r"^[^?#]*\?([^#]*)", 1), lit("[^&;]+")
        ),
        "extension_length": length(regexp_extract("path", r"\.([A-Za-z0-9]{1,8})$", 1)),
    }
    return {
        name: least(floor(features[name]), lit(_MAX_FEATURE_VALUE)).cast("int")
        for name in _LEXICAL_FEATURES
    }


def _suffix_hash(name: str) -> Column:
    return xxhash64(substring_index("host", ".", -_SUFFIX_DEPTHS[name]), lit(name))


def _host_fold() -> Column:
    return pmod(xxhash64("host"), lit(2))


def _suffix_statistics(labeled_urls: DataFrame) -> LookupTable:
    """Count total and blocked URLs per suffix in each of the two host folds, using all labeled URLs."""
    suffixes = explode(array(*map(_suffix_hash, _SUFFIX_DEPTHS))).alias("suffix")
    url_suffixes = labeled_urls.select("blocked", _host_fold().alias("half"), suffixes)
    counts = [
        count_if((col("half") == fold) & condition).alias(f"{name}_{fold}")
        for name, condition in (("seen", lit(True)), ("blocked", col("blocked")))
        for fold in (0, 1)
    ]
    return build_lookup(url_suffixes.groupBy("suffix").agg(*counts), "suffix")


def _with_features(
    urls: DataFrame, suffix_stats: LookupTable, training: bool
) -> DataFrame:
    """Add suffix and lexical features. Training rows use out-of-fold suffix counts to prevent label leakage."""

    def get_suffix_count(name: str) -> Column:
        fold_0 = col(f"{name}_0")
        fold_1 = col(f"{name}_1")
        return coalesce(
            (
                when(_host_fold() == 0, fold_1).otherwise(fold_0)
                if training
                else (fold_0 + fold_1) / 2
            ),
            lit(0),
        )

    for name in _SUFFIX_DEPTHS:
        suffix_features = {
            f"{name}_seen": log2(get_suffix_count("seen") + 1).cast("int"),
            f"{name}_blocked": (
                20
                * (get_suffix_count("blocked") + 0.25)
                / (get_suffix_count("seen") + 1)
            ).cast("int"),
        }
        urls_with_counts = suffix_stats.join(
            urls.withColumn("suffix", _suffix_hash(name))
        )
        urls = urls_with_counts.withColumns(suffix_features).drop(
            *suffix_stats.rows.columns
        )
    return urls.withColumns(_lexical_features())


def seed_labels(pages: DataFrame, terms: Sequence[str] = ABUSE_TERMS) -> DataFrame:
    """Generate weak labels for an unlabeled crawl: each ``url`` with a host is ``blocked`` if a host word is in ``terms``.

    The keywords are not model features, so the trees generalize to hosts with similar characteristics.
    """
    is_blocked = arrays_overlap(split("host", "[^a-z]+"), lit(list(terms)))
    return (
        _parse_urls(pages)
        .filter("host != ''")
        .select("url", is_blocked.alias("blocked"))
    )


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees and labeled URL counts per suffix. The counts grow with the number of hosts, so they stay in a table."""

    suffixes: LookupTable
    forest: BoostedTrees

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> UrlModel:
        forest = BoostedTrees(
            list(map(Node.from_dict, load_metadata(spark, f"{path}/trees.json")))
        )
        return cls(
            build_lookup(spark.read.parquet(f"{path}/suffixes"), "suffix"), forest
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        self.suffixes.rows.write.parquet(f"{path}/suffixes")
        write_json(spark, f"{path}/trees.json", list(map(asdict, self.forest.trees)))


def train_url_model(
    labeled_urls: DataFrame, examples_per_class: int = 100_000, n_trees: int = 12
) -> UrlModel:
    """Train a URL classifier on the ``url`` and ``blocked`` columns, dropping rows with a null label.

    Suffix statistics use all labeled rows. The trees are fitted on at most ``examples_per_class`` examples per class.
    """
    valid_urls = labeled_urls.select("url", col("blocked").cast("boolean")).dropna(
        subset=["blocked"]
    )
    suffix_stats = _suffix_statistics(_parse_urls(valid_urls, "blocked"))
    sample = _parse_urls(
        sample_per_class(valid_urls, "blocked", "url", examples_per_class),
        "blocked",
        "weight",
    )
    examples = _with_features(sample, suffix_stats, training=True)
    return UrlModel(
        suffix_stats,
        fit_boosted_trees(examples, FEATURES, "blocked", col("weight"), n_trees),
    )


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_score`` for each row.

    A URL that matches no rule is blocked if its score exceeds ``threshold``.
    """
    scored = _with_features(
        _parse_urls(pages, "page_id"), model.suffixes, training=False
    ).select(
        "page_id",
        "host",
        "path",
        _longest_matching_rule(rules).alias("ruling"),
        model.forest.probability().alias("block_score"),
    )
    model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    verdict = coalesce("ruling.verdict", model_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "ruling.rule", verdict, "block_score"
    )
