"""Diagnostic queries that return the rows failing a Silver or Gold quality check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    regexp_replace,
    when,
)

from cartilha.functions.cleaning import LABELS
from cartilha.functions.geography import geographic_unit
from cartilha.functions.indicators import (
    contradicts_cutoff,
    is_percentage,
    level_sum,
    is_level_sum_valid,
    reaches_cutoff,
    two_decimals,
)
from cartilha.gold.products import PRODUCTS
from cartilha.operators.frames import count_by_key, union_with_label, union_all
from cartilha.operators.versions import latest_by
from cartilha.schema import (
    LEVEL_COLUMNS,
    NETWORK_YEAR_KEY,
    PARTICIPATION,
    RATE,
    RESULT_KEY,
    RESULT_TABLES,
    SNAPSHOTS,
    TARGET_TABLES,
    TARGET_COLUMNS,
    SnapshotSpec,
)
from cartilha.silver.tables import DIMENSION
from cartilha.sources.dataset import Tables
from cartilha.sources.storage import materialize

# Maximum allowed difference, in percentage points, between a published rate and its copy in the target table.
RATE_TOLERANCE = 0.01

# Tables with a foreign key to the municipality dimension, mapped to their row count column names.
MUNICIPAL_TABLES = {
    "municipio": "result_rows",
    "meta_municipio": "target_rows",
    "alunos": "student_rows",
}


def find_range_violations(silver: Tables) -> DataFrame:
    """Return every rate, target and participation value outside the range 0 to 100."""
    percentage_columns = (RATE, PARTICIPATION, *TARGET_COLUMNS.values())
    unpivoted_tables = {}
    for table in (*RESULT_TABLES, *TARGET_TABLES):
        grade = (
            col("serie")
            if "serie" in table.fields
            else lit(None).cast("string").alias("serie")
        )
        id_columns = [
            "ano",
            geographic_unit(table),
            grade,
            "rede",
            col("_run_id").alias("run_id"),
        ]
        value_columns = [
            column for column in percentage_columns if column in table.fields
        ]
        unpivoted_tables[table.name] = silver.read(table.name).unpivot(
            id_columns, value_columns, "column_name", "value"
        )
    violations_df = union_with_label(unpivoted_tables).filter(~is_percentage("value"))
    return violations_df.select(
        "table_name", "ano", "unit", "serie", "rede", "column_name", "value", "run_id"
    )


def find_level_sum_violations(silver: Tables) -> DataFrame:
    """Return the results whose nine performance levels do not sum to 100."""
    null_level_count = sum(col(level).isNull().cast("int") for level in LEVEL_COLUMNS)
    measures = (level_sum().alias("level_sum"), null_level_count.alias("null_levels"))
    is_invalid = ~is_level_sum_valid()
    return union_with_label(
        {
            table.name: silver.read(table.name)
            .filter(is_invalid)
            .select("ano", geographic_unit(table), "serie", "rede", *measures)
            for table in RESULT_TABLES
        }
    )


def find_orphan_rows(aggregated_df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the per-municipality aggregates whose code is null or missing from the dimension table."""
    return aggregated_df.join(dimension, "id_municipio", "left_anti")


def find_orphan_municipalities(silver: Tables) -> DataFrame:
    """Return the codes missing from the dimension table, with the counts and year range of the referencing rows."""
    references_df = union_with_label(
        {
            name: silver.read(name).select("id_municipio", "ano")
            for name in MUNICIPAL_TABLES
        }
    )
    aggregated_df = references_df.groupBy("id_municipio").agg(
        *(
            count_if(col("table_name") == name).alias(column)
            for name, column in MUNICIPAL_TABLES.items()
        ),
        F.min("ano").alias("first_year"),
        F.max("ano").alias("last_year"),
    )
    return find_orphan_rows(aggregated_df, silver.read(DIMENSION))


def find_cutoff_violations(students_df: DataFrame) -> DataFrame:
    """Return the students whose literacy label contradicts their score, with the source run or event ID."""
    labels = LABELS["alfabetizado"]
    expected_label = (
        when(reaches_cutoff(), labels.yes).otherwise(labels.no).alias("expected")
    )
    return students_df.filter(contradicts_cutoff()).select(
        "ano",
        "id_aluno",
        "id_municipio",
        "proficiencia",
        "alfabetizado",
        expected_label,
        "_run_id",
        "event_id",
    )


def find_rate_mismatches(results_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Return the published municipal rates that do not match the target table's rate for the same year."""
    result_rates_df = results_df.select(*RESULT_KEY, col(RATE).alias("result_rate"))
    target_rates_df = targets_df.select(
        *NETWORK_YEAR_KEY, col(RATE).alias("target_table_rate")
    )
    difference = col("result_rate") - col("target_table_rate")
    return (
        result_rates_df.join(target_rates_df, list(NETWORK_YEAR_KEY))
        .filter(F.abs(difference) > RATE_TOLERANCE)
        .select(
            *RESULT_KEY,
            "result_rate",
            "target_table_rate",
            two_decimals(difference).alias("diff_pp"),
        )
    )


def find_unmatched_targets(results_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Return the municipal networks that have results but no targets for a year, or vice versa."""
    join_key = list(NETWORK_YEAR_KEY)
    result_counts_df = results_df.groupBy(*join_key).agg(count("*").alias("results"))
    target_keys_df = targets_df.select(*join_key)
    unmatched_by_finding = {
        "no_targets": result_counts_df.join(target_keys_df, join_key, "left_anti"),
        "no_results": target_keys_df.join(
            result_counts_df, join_key, "left_anti"
        ).withColumn("results", lit(0)),
    }
    return union_with_label(unmatched_by_finding, "finding").select(
        *join_key, "results", "finding"
    )


def find_category_variants(silver: Tables) -> DataFrame:
    """Return the grade and network values that differ from a more frequent value only in case or whitespace.

    Silver treats these as distinct values, so each variant splits a series and fails to join to its targets.
    """

    def unpivot_categories(table: SnapshotSpec) -> DataFrame:
        columns = [column for column in ("serie", "rede") if column in table.fields]
        return silver.read(table.name).unpivot([], columns, "column_name", "spelling")

    normalized_key = ["column_name", "folded"]
    spellings_df = materialize(
        union_all(map(unpivot_categories, SNAPSHOTS.values()))
        .groupBy("column_name", "spelling")
        .agg(
            count("*").alias("row_count"),
            lower(regexp_replace("spelling", r"\s", "")).alias("folded"),
        )
    )
    most_frequent_df = latest_by(
        spellings_df, normalized_key, ("row_count", "spelling")
    )
    canonical_df = most_frequent_df.select(
        *normalized_key, col("spelling").alias("usual_spelling")
    )
    return (
        spellings_df.join(canonical_df, normalized_key)
        .filter(col("spelling") != col("usual_spelling"))
        .drop("folded")
    )


def _sum_or_zero(column: Column | str) -> Column:
    """Sum ``column``, returning 0 instead of null for empty input."""
    return coalesce(F.sum(column), lit(0))


def profile_grain(df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Return a single-row summary of row, distinct key and duplicate counts at the given ``grain``."""
    return count_by_key(df, grain).agg(
        _sum_or_zero("rows").alias("row_count"),
        count("*").alias("distinct_keys"),
        _sum_or_zero(col("rows") - 1).alias("surplus_rows"),
        count_if(col("rows") > 1).alias("repeated_keys"),
    )


def gold_grain(gold: Tables) -> DataFrame:
    """Check each Gold product for duplicates at its declared grain."""
    profiles_df = union_with_label(
        {
            name: profile_grain(gold.read(name), product.grain)
            for name, product in PRODUCTS.items()
        }
    )
    return profiles_df.withColumn("passed", col("surplus_rows") == 0)
