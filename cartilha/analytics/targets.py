"""Analyses of the agreed literacy targets, their revision history and progress toward them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lag,
    lit,
    row_number,
    struct,
    try_divide,
)

from cartilha.functions.geography import geographic_unit
from cartilha.functions.indicators import (
    STATUS_PENDING,
    STATUS_NO_TARGET,
    is_percentage,
    two_decimals,
)
from cartilha.gold.products import (
    get_latest_targets,
    unpivot_targets,
    with_gap_and_status,
)
from cartilha.operators.frames import make_struct, explode_records, union_with_label
from cartilha.operators.versions import latest_by
from cartilha.schema import (
    FIRST_YEAR,
    LAST_YEAR,
    RATE,
    RESULT_KEY,
    SERIES_KEY,
    SNAPSHOTS,
    TARGET_COLUMNS,
)
from cartilha.sources.dataset import Tables

_TARGET_KEY = ("level", "unit", "rede")


def filter_valid_results(results: DataFrame) -> DataFrame:
    """Return municipal results with non-null key columns and a valid percentage rate."""
    return results.dropna(subset=RESULT_KEY).filter(is_percentage(RATE))


def _union_target_statements(silver: Tables, levels: Iterable[str]) -> DataFrame:
    """Union the yearly target versions of the given levels under a common schema."""

    def read_level(level: str) -> DataFrame:
        spec = SNAPSHOTS[f"meta_{level}"]
        return silver.read(spec.name).select(
            geographic_unit(spec), "rede", "ano", RATE, *TARGET_COLUMNS.values()
        )

    return union_with_label({level: read_level(level) for level in levels}, "level")


def build_long_targets(silver: Tables) -> DataFrame:
    """Unpivot targets at all three levels to one row per version and target year, flagging the latest version."""
    recency_rank = row_number().over(
        Window.partitionBy(*_TARGET_KEY).orderBy(desc_nulls_last("ano"))
    )
    versions = _union_target_statements(
        silver, ("brasil", "uf", "municipio")
    ).withColumn("is_latest", recency_rank == 1)
    unpivoted = unpivot_targets(versions, (*_TARGET_KEY, "ano", "is_latest"))
    return unpivoted.select(*_TARGET_KEY, "ano", "ano_meta", "meta", "is_latest")


def compare_state_national_targets(silver: Tables) -> DataFrame:
    """Compare the latest state and national targets with the results reported in each yearly version."""
    versions = _union_target_statements(silver, ("brasil", "uf")).dropna(
        subset=[*_TARGET_KEY, "ano"]
    )
    latest_targets = unpivot_targets(
        latest_by(versions, _TARGET_KEY, ["ano"]), _TARGET_KEY
    )
    actuals = versions.select(
        *_TARGET_KEY, col("ano").alias("ano_meta"), col(RATE).alias("resultado")
    )
    joined = latest_targets.join(actuals, [*_TARGET_KEY, "ano_meta"], "left")
    return with_gap_and_status(
        joined, "resultado", "meta", STATUS_PENDING, STATUS_NO_TARGET
    )


def find_target_revisions(targets: DataFrame) -> DataFrame:
    """Find targets that differ from the previous version for the same municipality and network."""
    version_window = Window.partitionBy("id_municipio", "rede").orderBy("ano")
    previous = col("before")
    pairs = (
        make_struct(ano_meta=lit(y), old_meta=previous[name], new_meta=col(name))
        for y, name in TARGET_COLUMNS.items()
    )
    change = two_decimals(col("new_meta") - col("old_meta")).alias("change_pp")
    return (
        targets.dropna(subset=["ano", "id_municipio", "rede"])
        .withColumn(
            "before", lag(struct("ano", *TARGET_COLUMNS.values())).over(version_window)
        )
        .filter(previous.isNotNull())
        .select(
            "id_municipio",
            "rede",
            "ano",
            previous["ano"].alias("previous_ano"),
            explode_records(pairs),
        )
        .filter(~col("old_meta").eqNullSafe(col("new_meta")))
        .select(
            "id_municipio",
            "rede",
            "ano",
            "ano_meta",
            "previous_ano",
            "old_meta",
            "new_meta",
            change,
        )
    )


def pace_to_final_target(results: DataFrame, targets: DataFrame) -> DataFrame:
    """Compare each series' observed annual gain with the annual gain required to meet its final target."""
    first = col("first")
    last = col("last")
    target_column = f"meta_{LAST_YEAR}"
    year_rate = struct("ano", RATE)
    endpoints = (
        filter_valid_results(results)
        .filter(col("ano").between(FIRST_YEAR, LAST_YEAR - 1))
        .groupBy(*SERIES_KEY)
        .agg(F.min(year_rate).alias("first"), F.max(year_rate).alias("last"))
    )
    final_targets = get_latest_targets(targets).select(
        "id_municipio", "rede", col(TARGET_COLUMNS[LAST_YEAR]).alias(target_column)
    )
    progress = endpoints.join(final_targets, ["id_municipio", "rede"], "left").select(
        *SERIES_KEY,
        last["ano"].alias("last_year"),
        last[RATE].alias("last_rate"),
        target_column,
        try_divide(last[RATE] - first[RATE], last["ano"] - first["ano"]).alias(
            "observed_pace"
        ),
        ((col(target_column) - last[RATE]) / (LAST_YEAR - last["ano"])).alias(
            "required_pace"
        ),
    )
    return progress.withColumn("on_track", col("observed_pace") >= col("required_pace"))
