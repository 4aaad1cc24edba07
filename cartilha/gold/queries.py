"""Gold jobs exposed as queries over a directory of input tables. All writes go to a scratch lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from cartilha.gold import build
from cartilha.gold.products import (
    INDICATOR,
    MONITOR,
    PRODUCTS,
    municipal_evolution,
    state_summary,
)
from cartilha.gold.refresh import refresh_monitor
from cartilha.layers import open_silver
from cartilha.operators.frames import union_with_label
from cartilha.schema import INBOX, TARGET_COLUMNS
from cartilha.silver.build import rebuild_silver
from cartilha.silver.tables import DIMENSION, SilverView, event_versions
from cartilha.sources.lake import Lake
from cartilha.streaming.messages import get_accepted_events


def _build_lake_with_product(spark: SparkSession, data_dir: str, name: str) -> Lake:
    lake = Lake.scratch(spark, data_dir)
    build.write_product(lake, SilverView(lake.history), name)
    return lake


def _rebuild_product(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return build.read_product(_build_lake_with_product(spark, data_dir, name), name)


def gold_indicador_municipio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's yearly literacy rate with its target, gap and status."""
    return _rebuild_product(spark, data_dir, INDICATOR)


def gold_meta_resultado_municipio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each municipality's latest targets for 2024 to 2030 with the available results."""
    return _rebuild_product(spark, data_dir, "meta_resultado_municipio")


def gold_evolucao_municipio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each municipality's literacy rate between consecutive results."""
    return _rebuild_product(spark, data_dir, "evolucao_municipio")


def gold_resumo_uf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's literacy rate, mean score, participation and gap to the 2024 target."""
    return _rebuild_product(spark, data_dir, "resumo_uf")


def gold_monitoramento_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return student volume, attendance, literacy rate and mean score by municipality, school network and year."""
    return _rebuild_product(spark, data_dir, MONITOR)


def gold_evolucao_serie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each municipality's literacy rate, computed separately for each grade."""
    silver = open_silver(spark, data_dir)
    return municipal_evolution(
        silver.read("municipio"), silver.read(DIMENSION), by_grade=True
    )


def gold_resumo_uf_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state summary with the target and gap for every target year, not only 2024."""
    silver = open_silver(spark, data_dir)
    return state_summary(silver.read("uf"), silver.read("meta_uf"), TARGET_COLUMNS)


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the five products and the preview from stored Silver, and return row counts by product and year."""
    lake = Lake.scratch(spark, data_dir)
    rebuild_silver(
        lake,
        lake.history,
        tuple({name: None for product in PRODUCTS.values() for name in product.inputs}),
    )
    build.rebuild_gold(lake)
    year_dfs = {
        name: lake.gold.read(name).select(col(product.year).alias("ano"))
        for name, product in PRODUCTS.items()
    }
    return (
        union_with_label(year_dfs)
        .groupBy("table_name", "ano")
        .agg(count("*").alias("row_count"))
    )


def export_gold_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the municipal indicator as Snappy Parquet and return the exported rows."""
    lake = _build_lake_with_product(spark, data_dir, INDICATOR)
    build.export_indicator(lake, lake.gold)
    return build.export_table(lake).read()


def gold_preview_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the municipal indicator as a sorted CSV and return its rows with line numbers."""
    lake = _build_lake_with_product(spark, data_dir, INDICATOR)
    build.write_preview(lake)
    return build.read_preview(lake)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the monitor table from inbox events and return the changed groups."""
    lake = Lake.scratch(spark, data_dir)
    rebuild_silver(lake, lake.history, PRODUCTS[MONITOR].inputs)
    build.write_product(lake, lake.silver, MONITOR)
    return refresh_monitor(
        lake, event_versions(get_accepted_events(lake.history.read(INBOX)))
    )
