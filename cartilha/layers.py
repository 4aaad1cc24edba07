"""Read access to Bronze, Silver and Gold, whether stored in a lake or computed from input tables.

Read-only queries work with either source. Given the root of a built lake, they read the stored tables,
so the expensive deduplication to current versions runs once per build instead of once per query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cartilha.bronze.daily import open_lake_bronze
from cartilha.gold.build import export_table
from cartilha.gold.products import INDICATOR, PRODUCTS, GoldView
from cartilha.operators.frames import create_local_df, union_with_label
from cartilha.quality.gate import get_served_gold
from cartilha.schema import DIRECTORY, EVENTS, SNAPSHOTS
from cartilha.silver.tables import SILVER_TABLES, SilverView
from cartilha.sources.dataset import Dataset, Tables
from cartilha.sources.lake import Lake


def open_bronze(spark: SparkSession, data_dir: str) -> Tables:
    lake = Lake.open(spark, data_dir)
    return open_lake_bronze(lake) if lake.has("bronze") else Dataset(spark, data_dir)


def open_silver(spark: SparkSession, data_dir: str) -> Tables:
    lake = Lake.open(spark, data_dir)
    return (
        lake.silver if lake.has("silver") else SilverView(open_bronze(spark, data_dir))
    )


def open_gold(spark: SparkSession, data_dir: str) -> Tables:
    """Open Gold. On a lake with a quality gate, return the latest release, never a failed or unvalidated build."""
    lake = Lake.open(spark, data_dir)
    return (
        get_served_gold(lake)
        if lake.has("gold") or lake.has("releases")
        else GoldView(open_silver(spark, data_dir))
    )


def open_candidate_gold(spark: SparkSession, data_dir: str) -> Tables:
    """Open the latest Gold build, released or not, for debugging quality gate failures."""
    lake = Lake.open(spark, data_dir)
    return lake.gold if lake.has("gold") else GoldView(open_silver(spark, data_dir))


def create_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register every table as a temporary view, such as ``gold_resumo_uf``, and return the view names."""
    layers = {
        "bronze": (open_bronze(spark, data_dir), (*SNAPSHOTS, EVENTS, DIRECTORY)),
        "silver": (open_silver(spark, data_dir), SILVER_TABLES),
        "gold": (open_gold(spark, data_dir), PRODUCTS),
    }
    views = {
        f"{layer}_{name}": source.read(name)
        for layer, (source, names) in layers.items()
        for name in names
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def summarize_served_tables(lake: Lake) -> DataFrame:
    """Return the row count, latest year and latest ingestion time of each served Silver table, product and export."""

    def select_summary_columns(df: DataFrame) -> DataFrame:
        year_expr = next(
            (name for name in ("ano", "ano_meta") if name in df.columns), "NULL"
        )
        ingested_at_expr = "_ingested_at" if "_ingested_at" in df.columns else "NULL"
        return df.selectExpr(
            "1 AS counted",
            f"int({year_expr}) AS year",
            f"timestamp({ingested_at_expr}) AS arrival",
        )

    silver = lake.silver.as_now()
    gold = get_served_gold(lake).as_now()
    layers = {
        "silver": {
            name: select_summary_columns(silver.read(name)) for name in SILVER_TABLES
        },
        "gold": {name: select_summary_columns(gold.read(name)) for name in PRODUCTS},
        "export": {INDICATOR: select_summary_columns(export_table(lake).read())},
    }
    table_keys = [(layer, name) for layer in layers for name in layers[layer]]
    tables_df = create_local_df(
        lake.spark, table_keys, "layer string, table_name string"
    )
    labeled_df = union_with_label(
        {layer: union_with_label(tables) for layer, tables in layers.items()}, "layer"
    )
    return (
        labeled_df.unionByName(tables_df, allowMissingColumns=True)
        .groupBy(*tables_df.columns)
        .agg(
            count("counted").alias("row_count"),
            F.max("year").alias("last_year"),
            F.max("arrival").alias("last_ingested_at"),
        )
    )
