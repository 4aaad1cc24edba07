"""Quarantine Silver rows that fail a critical check, so that Gold can be built from the valid rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from cartilha.operators.joins import LookupTable, null_safe_join
from cartilha.quality.checks import CRITICAL, standard_checks
from cartilha.quality.findings import MUNICIPAL_TABLES, find_rate_mismatches
from cartilha.schema import RESULT_KEY, SNAPSHOTS
from cartilha.session import map_concurrently, run_concurrently
from cartilha.silver.build import silver_table, with_processed_at
from cartilha.silver.tables import DIMENSION, SilverView
from cartilha.sources.dataset import Tables
from cartilha.sources.lake import Lake
from cartilha.sources.layer import Layer, ServedTable, TableVersion
from cartilha.sources.storage import materialize

# A row is quarantined under the first of these checks that it fails.
CHECK_PRECEDENCE = (
    "not_null_key",
    "taxa_range",
    "participacao_range",
    "municipality_fk",
    "literacy_cutoff_consistency",
    "cross_table_rate",
    "enrichment_complete",
)


def quarantine_layer(lake: Lake) -> Layer:
    """Return the layer with each snapshot table's latest quarantined rows: all fields, lineage and ``check_name``."""
    return Layer(lake.spark, lake.path("quarantine/silver"))


def _with_failed_check(
    silver: Tables, name: str, municipality_lookup: LookupTable
) -> DataFrame:
    """Return a table's rows with ``check_name`` set to the first failed check, or null for valid rows."""
    df = silver.read(name)
    critical_checks = (
        check
        for check in standard_checks()
        if check.table == name and check.severity == CRITICAL
    )
    violations = {
        check.name: check.counts
        for check in critical_checks
        if isinstance(check.counts, Column)
    }
    enriched_df = df
    if name in MUNICIPAL_TABLES:
        enriched_df, violations["municipality_fk"] = municipality_lookup.join(
            enriched_df
        ), isnull("_named")
    if name == "municipio":
        mismatches_df = find_rate_mismatches(df, silver.read("meta_municipio")).select(
            *RESULT_KEY, "diff_pp"
        )
        enriched_df = null_safe_join(enriched_df, mismatches_df, RESULT_KEY, "left")
        violations |= {
            "cross_table_rate": isnotnull("diff_pp"),
            "enrichment_complete": ~col("_named"),
        }
    first_failure = coalesce(
        *(
            when(violations[check], check)
            for check in CHECK_PRECEDENCE
            if check in violations
        )
    )
    return enriched_df.select(*df.columns, first_failure.alias("check_name"))


def rebuild_silver_with_quarantine(
    lake: Lake, bronze: Tables
) -> dict[str, dict[str, int]]:
    """Rebuild Silver without its invalid rows, and return the valid and quarantined row counts per table.

    The rebuild is idempotent: it always starts from Bronze and validates all rows before removing any.
    """
    view = SilverView(bronze)
    quarantine = quarantine_layer(lake)
    has_name_and_state = (isnotnull("nome_municipio") & isnotnull("sigla_uf")).alias(
        "_named"
    )
    municipality_lookup = LookupTable(
        view.read(DIMENSION).select("id_municipio", has_name_and_state),
        ["id_municipio"],
    )

    def split_and_stage(name: str) -> list[TableVersion]:
        checked_df = materialize(
            with_processed_at(_with_failed_check(view, name, municipality_lookup))
        )
        return run_concurrently(
            lake.spark,
            lambda: silver_table(lake, name).stage(
                checked_df.filter("check_name IS NULL").drop("check_name")
            ),
            lambda: ServedTable(quarantine, name, ("check_name",)).stage(
                checked_df.filter("check_name IS NOT NULL")
            ),
        )

    staged = map_concurrently(lake.spark, split_and_stage, SNAPSHOTS)
    staged_dimension = {
        DIMENSION: silver_table(lake, DIMENSION).stage(
            with_processed_at(view.read(DIMENSION))
        )
    }
    return {
        "quarantine": quarantine.publish(
            {name: invalid for name, (_, invalid) in staged.items()}
        ),
        "silver": lake.silver.publish(
            {name: valid for name, (valid, _) in staged.items()} | staged_dimension
        ),
    }
