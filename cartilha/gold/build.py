"""Write the Gold tables, the Parquet export and the CSV preview."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    current_timestamp,
    monotonically_increasing_id,
    row_number,
)

from cartilha.gold.products import INDICATOR, PRODUCTS, GoldView
from cartilha.operators.frames import create_local_df
from cartilha.operators.joins import join_lookup
from cartilha.session import map_concurrently
from cartilha.sources import storage
from cartilha.sources.csv_files import read_csv, write_csv
from cartilha.sources.dataset import Tables
from cartilha.sources.lake import Lake
from cartilha.sources.layer import Layer, ServedTable, TableVersion
from cartilha.sources.table import Table, part_file_sort_keys

PROCESSED_AT = "_gold_processed_at"
PREVIEW_PATH = f"evidence/gold_{INDICATOR}.csv"
PREVIEW_ORDER = ("ano", "sigla_uf", "nome_municipio")

_EXPORTS_DIR = f"exports/{INDICATOR}"


def gold_table(lake: Lake, name: str, clustered: bool = False) -> ServedTable:
    """Return a product's table, partitioned by year and optionally clustered by location and school network."""
    product = PRODUCTS[name]
    return ServedTable(
        lake.gold,
        name,
        (product.year,),
        product.clustering if clustered else (),
        product.grain,
    )


def export_table(lake: Lake) -> Table:
    """Return the latest export, which is unpartitioned so that each file contains every column.

    Falls back to the previous export if ``export_indicator`` is between its two renames or was interrupted there.
    """
    latest = lake.table(f"{_EXPORTS_DIR}/latest")
    archived_paths = (
        []
        if latest.exists()
        else storage.glob_paths(lake.spark, lake.path(f"{_EXPORTS_DIR}/until-*"))
    )
    return Table(lake.spark, archived_paths[-1]) if archived_paths else latest


def list_superseded_exports(lake: Lake) -> list[str]:
    current_path = storage.qualify_path(lake.spark, export_table(lake).path)
    return [
        path
        for path in storage.glob_paths(lake.spark, lake.path(f"{_EXPORTS_DIR}/*"))
        if path != current_path
    ]


def with_processed_at(df: DataFrame) -> DataFrame:
    return df.withColumn(PROCESSED_AT, current_timestamp())


def read_product(lake: Lake, name: str) -> DataFrame:
    """Read a stored product without its processing timestamp."""
    return lake.gold.read(name).drop(PROCESSED_AT)


def write_product(
    lake: Lake, silver: Tables, name: str, clustered: bool = False
) -> int:
    """Overwrite one product and return its row count."""
    return gold_table(lake, name, clustered).replace(
        with_processed_at(GoldView(silver).read(name))
    )


def rebuild_gold(lake: Lake, clustered: bool = False) -> dict[str, int]:
    """Rebuild Gold and the preview from stored Silver, publish the products atomically and return their row counts."""
    view = GoldView(lake.silver.as_now())
    # Build all query plans first, so that a missing Silver table fails the job before anything is written.
    plans = map_concurrently(
        lake.spark, lambda name: with_processed_at(view.read(name)), PRODUCTS
    )

    def stage_product(name: str) -> TableVersion:
        version = gold_table(lake, name, clustered).stage(plans[name])
        if name == INDICATOR:
            write_preview(lake, Layer(lake.spark, lake.gold.path, {name: version}))
        return version

    return lake.gold.publish(map_concurrently(lake.spark, stage_product, PRODUCTS))


def export_indicator(lake: Lake, gold: Tables) -> int:
    """Replace the export with the indicator table from ``gold`` and return its row count.

    External consumers read a fixed path, not a version pointer, so the export is staged and then renamed into place.
    """
    spark = lake.spark
    latest_path = lake.path(f"{_EXPORTS_DIR}/latest")
    staged = Table(
        spark,
        storage.ManagedFolder(spark, lake.path(_EXPORTS_DIR), "staged").path,
        compression="snappy",
    )
    row_count = staged.replace(gold.read(INDICATOR).drop(PROCESSED_AT))
    if storage.exists(spark, latest_path):
        storage.move(
            spark,
            latest_path,
            lake.path(f"{_EXPORTS_DIR}/until-{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"),
        )
    storage.move(spark, staged.path, latest_path)
    return row_count


def write_preview(lake: Lake, gold: Tables | None = None) -> None:
    """Overwrite the indicator's CSV preview. Rows are globally sorted when part files are read in numeric order."""
    indicator_df = (gold or lake.gold).read(INDICATOR).drop(PROCESSED_AT)
    write_csv(
        indicator_df.orderBy(*map(asc_nulls_last, PREVIEW_ORDER)),
        lake.path(PREVIEW_PATH),
    )


def read_preview(lake: Lake) -> DataFrame:
    """Read the CSV preview and add a global ``line_no`` across all part files."""
    schema = read_product(lake, INDICATOR).schema
    df = read_csv(lake.spark, lake.path(PREVIEW_PATH), schema).withColumn(
        "file", col("_metadata.file_name")
    )
    file_offsets, offset = [], 0
    # Collects only one row per part file, and each part file has a bounded row count.
    for file, count in (
        df.groupBy("file").count().orderBy(*part_file_sort_keys("file")).collect()
    ):
        file_offsets.append((file, offset))
        offset += count
    # A single task reads each file sequentially, so this ID preserves line order within the file.
    df = df.withColumn("position", monotonically_increasing_id())
    df = df.withColumn(
        "position", row_number().over(Window.partitionBy("file").orderBy("position"))
    )
    df = join_lookup(
        df,
        create_local_df(lake.spark, file_offsets, "file string, lines_before long"),
        ["file"],
    )
    return df.select(
        (col("lines_before") + col("position")).alias("line_no"), *schema.names
    )
