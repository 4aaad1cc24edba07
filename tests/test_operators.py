"""Check table-agnostic operators against brute-force results and on skewed data."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from cartilha.operators.frames import create_local_df
from cartilha.operators.joins import null_safe_join, join_lookup, semi_join
from cartilha.operators.ranking import sample_per_group, rank_values
from cartilha.operators.skew import SALT_COLUMN, HotKeys
from cartilha.operators.versions import latest_by
from tests.support.rows import timestamp_at
from tests.support.spark import plan_of, values
from tests.support.sql import assert_same_rows


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where half the rows have key 0 and some have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 7 != 0, col("id") % 50)
    return spark.range(0, 4_000, numPartitions=16).select(
        key.cast("long").alias("key"), "id"
    )


@pytest.fixture
def names(spark):
    return create_local_df(
        spark,
        [(None, "none"), *((key, f"name-{key}") for key in range(30))],
        "key long, name string",
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_lookup_matches_unsalted_join(
    facts, names, nothing_is_small, how, match_nulls
):
    expected_df = (
        null_safe_join(facts, names, ["key"], how)
        if match_nulls
        else facts.join(names, "key", how)
    )
    salted_df = join_lookup(facts, names, ["key"], how, match_nulls=match_nulls)
    assert SALT_COLUMN in plan_of(salted_df)
    assert_same_rows(salted_df, expected_df)


def test_small_lookup_is_broadcast_without_shuffling_facts(facts, names):
    plan = plan_of(join_lookup(facts, names, ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_salting_splits_hot_key_in_single_partition(facts):
    salted_df = HotKeys(facts, ["key"]).split(facts.coalesce(1))
    assert (
        max(values(salted_df.groupBy("key", SALT_COLUMN).count(), "count")) <= 4_000 / 8
    )


def test_salting_limits_hot_key_rows_per_bucket(facts):
    hot_keys = HotKeys(facts, ["key"])
    assert values(facts.filter(hot_keys.is_hot()).select("key").distinct(), "key") == [
        0
    ]
    assert (
        max(values(hot_keys.split(facts).groupBy("key", SALT_COLUMN).count(), "count"))
        <= 4_000 / 8
    )
    assert not HotKeys(facts, ["key"], at_least=2_000)


@pytest.mark.parametrize(
    ("hours", "pushed"), [(2, "In(key, "), (300, "GreaterThanOrEqual(key,1)")]
)
def test_semi_join_matches_nulls_and_pushes_down_filters(
    spark, tmp_path, hours, pushed
):
    rows = [
        (key, timestamp_at(hours=hour), None)
        for key in (None, 1, 2, 3)
        for hour in range(hours)
    ]
    create_local_df(spark, rows, "key int, seen timestamp, unset string").write.parquet(
        str(tmp_path / "rows")
    )
    source_df = spark.read.parquet(str(tmp_path / "rows"))
    expected = [
        (key, ts, None) for key, ts, _ in rows if key != 2 and ts.hour % 2 == (key == 1)
    ]
    keys_df = create_local_df(spark, expected * 2, source_df.schema)
    matched_df = semi_join(source_df, keys_df, most_listed=200)
    assert values(matched_df, *source_df.columns) == expected
    assert pushed in plan_of(matched_df)
    assert values(semi_join(source_df, keys_df.select("key")), "key") == [
        key for key, *_ in rows if key != 2
    ]
    assert "Scan parquet" not in plan_of(semi_join(source_df, keys_df.limit(0)))


def test_latest_by_deduplicates_before_shuffle(facts):
    latest_df = latest_by(facts, ["key"], ["id"])
    assert_same_rows(latest_df, facts.groupBy("key").agg(F.max("id").alias("id")))
    assert "row_number(), 1, Partial" in plan_of(latest_df)


def test_rank_values_matches_brute_force_counts(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, "a", "b"]), rng.choice([0.0, round(rng.gauss(0, 3), 1)]))
        for _ in range(600)
    ]
    ranks_df = rank_values(
        create_local_df(spark, rows, "kind string, x double"), ["kind"], "x", floor("x")
    )
    group_sizes = Counter(kind for kind, _ in rows)
    assert set(map(tuple, ranks_df.collect())) == {
        (
            kind,
            x,
            sum(other_kind == kind and y < x for other_kind, y in rows),
            tie_count,
            group_sizes[kind],
        )
        for (kind, x), tie_count in Counter(rows).items()
    }


def test_sample_per_group_has_exact_size_and_is_order_independent(facts):
    def draw_sample(df, seed):
        return values(
            sample_per_group(df, ["key"], ["id"], ceil(col("group_size") / 10), seed),
            "key",
            "id",
        )

    sampled_rows = draw_sample(facts, 0)
    group_sizes = Counter(values(facts, "key"))
    assert Counter(key for key, _ in sampled_rows) == {
        key: math.ceil(size / 10) for key, size in group_sizes.items()
    }
    assert sampled_rows == draw_sample(facts.repartition(3), 0) != draw_sample(facts, 1)
