"""Municipal target attainment, rankings and peer benchmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    floor,
    lag,
    row_number,
    when,
)

from cartilha.analytics.targets import filter_valid_results
from cartilha.functions.indicators import (
    STATUS_CRITICAL,
    STATUS_MET,
    STATUS_NEAR,
    STATUS_NO_TARGET,
    is_percentage,
    percent,
)
from cartilha.operators.joins import LookupTable
from cartilha.operators.ranking import rank_values
from cartilha.schema import LAST_YEAR, RATE, RESULT_KEY, SERIES_KEY
from cartilha.session import run_concurrently
from cartilha.silver.tables import DIMENSION, with_location
from cartilha.sources.dataset import Tables
from cartilha.sources.storage import materialize


def count_by_status(indicator: DataFrame) -> DataFrame:
    """Count municipal results by target status per year, state and network."""
    status = col("status_meta")
    return indicator.groupBy("ano", "sigla_uf", "rede").agg(
        *(
            count_if(status == name).alias(name.lower())
            for name in (STATUS_MET, STATUS_NEAR, STATUS_CRITICAL, STATUS_NO_TARGET)
        ),
        percent(
            count_if(status == STATUS_MET), count_if(status != STATUS_NO_TARGET)
        ).alias("met_pct"),
        F.min("gap_meta_pp").alias("worst_gap_pp"),
    )


def transitions(indicator: DataFrame) -> DataFrame:
    """Count the series making each status transition between consecutive years."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("ano")
    is_consecutive = lag("ano").over(series_window) == col("ano").cast("long") - 1
    previous_status = when(is_consecutive, lag("status_meta").over(series_window))
    return (
        indicator.dropna(subset=RESULT_KEY)
        .select(
            "ano",
            previous_status.alias("from_status"),
            col("status_meta").alias("to_status"),
        )
        .dropna(subset="from_status")
        .groupBy("ano", "from_status", "to_status")
        .agg(count("*").alias("pairs"))
        .withColumn(
            "share_pct",
            percent(
                col("pairs"),
                F.sum("pairs").over(Window.partitionBy("ano", "from_status")),
            ),
        )
    )


def find_worst_gaps(indicator: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the results furthest below target per state and year. Each map task shuffles only its local top N."""
    rank_window = Window.partitionBy("ano", "sigla_uf").orderBy(
        "gap_meta_pp", *map(asc_nulls_last, SERIES_KEY)
    )
    output_columns = (
        "id_municipio",
        "nome_municipio",
        "serie",
        "rede",
        RATE,
        "meta_ano",
        "gap_meta_pp",
    )
    return (
        indicator.filter(
            col("sigla_uf").isNotNull() & is_percentage(RATE) & (col("gap_meta_pp") < 0)
        )
        .select(
            "ano",
            "sigla_uf",
            row_number().over(rank_window).alias("position"),
            *output_columns,
        )
        .filter(col("position") <= top_n)
    )


def find_critical_streaks(indicator: DataFrame, min_years: int = 2) -> DataFrame:
    """Find streaks of at least ``min_years`` consecutive years in which a series was critically below target."""
    series_window = Window.partitionBy(*SERIES_KEY)
    return (
        indicator.withColumn(
            "last_reported",
            F.max(when(col("ano") <= LAST_YEAR, col("ano"))).over(series_window),
        )
        .filter(
            (col("status_meta") == STATUS_CRITICAL) & col("gap_meta_pp").isNotNull()
        )
        # Gaps and islands: year minus row number is constant across consecutive years.
        .withColumn(
            "streak", col("ano") - row_number().over(series_window.orderBy("ano"))
        )
        .groupBy(*SERIES_KEY, "streak")
        .agg(
            F.min("ano").alias("first_year"),
            F.max("ano").alias("last_year"),
            count("*").cast("int").alias("years"),
            F.min("gap_meta_pp").alias("worst_gap_pp"),
            (F.max("ano") == F.max("last_reported")).alias("ongoing"),
        )
        .filter(col("years") >= min_years)
        .drop("streak")
    )


def compute_benchmarks(silver: Tables) -> DataFrame:
    """Join state and national rates to each municipal rate, and rank it within its year, grade and network."""
    peer_key = ["ano", "serie", "rede"]
    rates = with_location(
        filter_valid_results(silver.read("municipio")),
        silver.read(DIMENSION),
        "sigla_uf",
    )
    rates = materialize(rates.select(*RESULT_KEY, "sigla_uf", RATE))

    def build_rank_lookup(scope: str, group_key: list[str]) -> LookupTable:
        rank = (col("group_size") - col("below") - col("ties") + 1).alias(
            f"{scope}_rank"
        )
        ranked = rank_values(rates, group_key, RATE, bucket=floor(col(RATE) * 10))
        return LookupTable(
            ranked.select(
                *group_key, RATE, rank, col("group_size").alias(f"{scope}_peers")
            ),
            [*group_key, RATE],
        )

    def build_rate_lookup(
        scope: str, table_name: str, join_key: list[str]
    ) -> LookupTable:
        return LookupTable(
            silver.read(table_name).select(*join_key, col(RATE).alias(f"{scope}_rate")),
            join_key,
        )

    lookups = run_concurrently(
        rates.sparkSession,
        lambda: build_rank_lookup("national", peer_key),
        lambda: build_rank_lookup("state", [*peer_key, "sigla_uf"]),
        lambda: build_rate_lookup("national", "meta_brasil", ["ano", "rede"]),
        lambda: build_rate_lookup("state", "uf", [*peer_key, "sigla_uf"]),
    )
    enriched = rates
    for lookup in lookups:
        enriched = lookup.join(enriched)
    benchmark_columns = (
        "state_rate",
        "national_rate",
        "state_rank",
        "national_rank",
        "national_peers",
    )
    return enriched.select(*rates.columns, *benchmark_columns)
