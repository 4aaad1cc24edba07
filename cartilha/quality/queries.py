"""Data quality jobs exposed as queries over a directory of input tables. All writes go to a scratch lake.

A job raises on a critical failure, but its query returns the stored results whether it passes or fails.
"""

from __future__ import annotations

from contextlib import suppress
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cartilha.gold.build import rebuild_gold, write_product
from cartilha.gold.products import INDICATOR, PRODUCTS
from cartilha.layers import open_bronze, open_candidate_gold, open_silver
from cartilha.operators.frames import create_local_df
from cartilha.quality import findings, gate, profiling
from cartilha.quality.backfill import backfill_student_checks, backfill_table
from cartilha.quality.checks import RESULT_SCHEMA
from cartilha.quality.schedule import check_gold_freshness
from cartilha.schema import DIRECTORY, STAGE_RUNS
from cartilha.session import tune_session
from cartilha.silver.build import rebuild_silver
from cartilha.sources.dataset import Dataset
from cartilha.sources.lake import Lake, new_run_id

_VERDICT_SCHEMA = "status string, score_pct double, checks long, passed long, critical_failures long, warnings long"


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 35 checks over stored Silver and Gold, and write the audit report."""
    lake = Lake.scratch(spark, data_dir)
    rebuild_silver(lake, lake.history)
    write_product(lake, lake.silver, INDICATOR)
    return create_local_df(
        spark, map(astuple, gate.write_report(lake, new_run_id())), RESULT_SCHEMA
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate, and return its score, its status and whether Gold was released to consumers."""
    lake = Lake.scratch(spark, data_dir)
    rebuild_silver(lake, lake.history)
    rebuild_gold(lake)
    with suppress(gate.QualityFailure):
        gate.enforce_gate(lake, new_run_id())
    report = lake.latest_evidence("quality")
    schema = StructType.fromDDL(_VERDICT_SCHEMA)
    summary_df = create_local_df(
        spark, [[report[name] for name in schema.names]], schema
    )
    return summary_df.withColumn(
        "released", lit(gate.get_released_gold(lake) is not None)
    )


def quality_daily_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven daily checks, and return the results stored for the day."""
    lake = Lake.scratch(spark, data_dir)
    rebuild_silver(lake, lake.history, ("alunos", *PRODUCTS[INDICATOR].inputs))
    write_product(lake, lake.silver, INDICATOR)
    with suppress(gate.QualityFailure):
        gate.run_daily_checks(lake)
    return gate.daily_results_table(lake).read().drop("checked_at", "check_date")


def quality_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the student checks, and return their results as of each past load date."""
    lake = Lake.scratch(spark, data_dir)
    backfill_student_checks(lake, lake.history)
    return backfill_table(lake).read()


def dq_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current rate, target and participation values outside the range 0 to 100."""
    return findings.find_range_violations(open_silver(spark, data_dir))


def dq_level_sum_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current results whose nine performance levels do not sum to 100."""
    return findings.find_level_sum_violations(open_silver(spark, data_dir))


def dq_orphan_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return municipality codes missing from the directory, with the rows that reference each."""
    return findings.find_orphan_municipalities(open_silver(spark, data_dir))


def dq_cutoff_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return students whose literacy label is inconsistent with their score."""
    return findings.find_cutoff_violations(open_silver(spark, data_dir).read("alunos"))


def dq_cross_rate_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published municipal rates that differ from the rate in the targets table."""
    silver = open_silver(spark, data_dir)
    return findings.find_rate_mismatches(
        silver.read("municipio"), silver.read("meta_municipio")
    )


def dq_unmatched_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return municipal networks with results but no targets in a year, or with targets but no results."""
    silver = open_silver(spark, data_dir)
    return findings.find_unmatched_targets(
        silver.read("municipio"), silver.read("meta_municipio")
    )


def dq_category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spelling variants of grades and networks that split a series because Silver treats them as distinct."""
    return findings.find_category_variants(open_silver(spark, data_dir))


def dq_directory_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return municipalities in the directory with conflicting entries, no name, an unknown state or a wrong region."""
    return profiling.find_directory_defects(
        open_bronze(spark, data_dir).read(DIRECTORY)
    )


def dq_gold_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the five Gold products for duplicates at their declared grain."""
    return findings.gold_grain(open_candidate_gold(spark, data_dir))


def dq_key_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, duplicate and conflicting keys in each Bronze load."""
    return profiling.count_key_defects(open_bronze(spark, data_dir))


def dq_parse_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each load's numeric nulls were missing at the source or failed to parse."""
    return profiling.parse_losses(open_bronze(spark, data_dir))


def dq_label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw value of the yes/no student fields with its normalized Silver value."""
    return profiling.profile_label_values(open_bronze(spark, data_dir))


def snapshot_volume_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's Bronze row count with the previous load to reveal incomplete and duplicate loads."""
    return profiling.compute_volume_drift(open_bronze(spark, data_dir))


def batch_freshness_slo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether all six tables were ready by 06:00 UTC on each load date."""
    return profiling.check_load_freshness(open_bronze(spark, data_dir))


def gold_freshness_slo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each site's Gold had the day's data by 06:00 UTC, or was late, stale or not built."""
    return check_gold_freshness(Dataset(tune_session(spark), data_dir).read(STAGE_RUNS))
