"""Quality reports, daily check results, and the quality gate for Gold releases."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, astuple
from datetime import UTC, datetime
from typing import Any

from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cartilha.operators.frames import create_local_df
from cartilha.quality.checks import (
    CRITICAL,
    RESULT_SCHEMA,
    WARNING,
    Check,
    CheckResult,
    daily_checks,
    evaluate_checks,
    standard_checks,
)
from cartilha.sources.lake import Lake, validate_run_id
from cartilha.sources.layer import Layer, TableVersion
from cartilha.sources.table import Table

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"

_CURRENT_RELEASE_PATH = "releases/current.json"


class QualityFailure(RuntimeError):
    """A critical check failed. Raised only after the results have been persisted."""


def verdict(results: Sequence[CheckResult]) -> dict[str, Any]:
    """Summarize check results. Any critical failure fails the run; warnings lower the score without failing it."""
    failure_counts = Counter(result.severity for result in results if not result.passed)
    passed_count = len(results) - failure_counts.total()
    return {
        "status": (
            FAIL
            if failure_counts[CRITICAL]
            else WARN if failure_counts[WARNING] else PASS
        ),
        "score_pct": round(100 * passed_count / len(results), 2),
        "checks": len(results),
        "passed": passed_count,
        "critical_failures": failure_counts[CRITICAL],
        "warnings": failure_counts[WARNING],
    }


def raise_on_critical(results: Sequence[CheckResult]) -> None:
    failures = [
        result
        for result in results
        if result.severity == CRITICAL and not result.passed
    ]
    if failures:
        details = ", ".join(
            f"{failure.check_name} on {failure.table_name} ({failure.observed} rows)"
            for failure in failures
        )
        raise QualityFailure(f"Critical checks failed: {details}")


def write_report(
    lake: Lake,
    run_id: str,
    checks: Sequence[Check] | None = None,
    gold: Layer | None = None,
) -> list[CheckResult]:
    """Validate the stored Silver and Gold tables, and write the results and summary as the run's quality report."""
    run_id = validate_run_id(run_id)
    results = evaluate_checks(
        checks or standard_checks(), lake.silver.as_now(), gold or lake.gold
    )
    metadata = {"run_id": run_id, "generated_at": datetime.now(UTC).isoformat()}
    lake.write_evidence(
        "quality",
        run_id,
        metadata | verdict(results) | {"results": list(map(asdict, results))},
    )
    return results


def enable_gate(lake: Lake) -> None:
    """Enable the quality gate so that readers see only released Gold versions."""
    if not lake.has(_CURRENT_RELEASE_PATH):
        lake.write_json(_CURRENT_RELEASE_PATH, {"run_id": None, "products": {}})


def get_served_gold(lake: Lake) -> Layer:
    """Return the Gold layer served to readers: the latest release if the gate is enabled, else the latest build."""
    release = lake.read_json(_CURRENT_RELEASE_PATH)
    if release is None:
        return lake.gold
    return Layer(
        lake.spark,
        lake.gold.path,
        {name: TableVersion(**entry) for name, entry in release["products"].items()},
    )


def get_released_gold(lake: Lake) -> Layer | None:
    """Return the Gold layer from the latest run that passed the gate, or ``None`` if no run has."""
    served_gold = get_served_gold(lake)
    return served_gold if served_gold.pinned else None


def check_and_release(
    lake: Lake, run_id: str, checks: Sequence[Check] | None = None
) -> list[CheckResult]:
    """Write the quality report and, unless a critical check failed, release the exact versions that were validated."""
    enable_gate(lake)
    candidate = lake.gold.as_now()
    results = write_report(lake, run_id, checks, candidate)
    if verdict(results)["status"] != FAIL:
        products = {
            name: asdict(version) for name, version in candidate.versions().items()
        }
        lake.write_json(_CURRENT_RELEASE_PATH, {"run_id": run_id, "products": products})
    return results


def enforce_gate(
    lake: Lake, run_id: str, checks: Sequence[Check] | None = None
) -> dict[str, Any]:
    """Run ``check_and_release`` as a standalone job. Return the summary, or raise if the release was blocked."""
    results = check_and_release(lake, run_id, checks)
    raise_on_critical(results)
    return verdict(results)


def daily_results_table(lake: Lake) -> Table:
    return lake.table(
        "monitoring/quality_results",
        schema=StructType.fromDDL(
            f"{RESULT_SCHEMA}, checked_at timestamp, check_date date"
        ),
        split_by=("check_date",),
        sort_by=("layer", "table_name", "severity"),
        gathered=True,
    )


def run_daily_checks(lake: Lake, now: datetime | None = None) -> list[CheckResult]:
    """Run the daily checks, overwrite the results for the UTC date of ``now``, then raise on any critical failure."""
    now = (now or datetime.now(UTC)).astimezone(UTC)
    results = evaluate_checks(daily_checks(), lake.silver, lake.gold)
    results_df = create_local_df(lake.spark, map(astuple, results), RESULT_SCHEMA)
    audit_columns = {"checked_at": lit(now), "check_date": lit(now.date())}
    daily_results_table(lake).replace_partitions(results_df.withColumns(audit_columns))
    raise_on_critical(results)
    return results
