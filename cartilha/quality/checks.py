"""Data quality check definitions and evaluation."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, reduce
from itertools import chain, starmap, zip_longest
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, explode, lit, when

from cartilha.functions.cleaning import is_blank
from cartilha.functions.indicators import (
    LEVEL_SUM_TOLERANCE,
    contradicts_cutoff,
    is_percentage,
    is_level_sum_valid,
)
from cartilha.gold.products import INDICATOR, PRODUCTS
from cartilha.operators.frames import count_by_key, union_all
from cartilha.quality.findings import (
    MUNICIPAL_TABLES,
    RATE_TOLERANCE,
    find_rate_mismatches,
    find_orphan_rows,
)
from cartilha.schema import (
    LITERACY_CUTOFF,
    PARTICIPATION,
    RATE,
    RESULT_TABLES,
    SNAPSHOTS,
    TARGET_TABLES,
    TARGET_COLUMNS,
)
from cartilha.session import map_concurrently
from cartilha.silver.tables import DIMENSION
from cartilha.sources.dataset import Tables

CRITICAL = "critical"
WARNING = "warning"

TableReader = Callable[[str], DataFrame]
ViolationCounter = Callable[[TableReader], DataFrame]
IndexedChecks = Mapping[int, "Check"]


@dataclass(frozen=True)
class DuplicateCounter:
    """Counts duplicate rows per ``key``, excluding the first occurrence."""

    key: Sequence[str]


class OrphanCounter:
    """Counts rows whose municipality is missing from the dimension table."""

    key = ("id_municipio",)


@dataclass(frozen=True, eq=False)
class Check:
    """A check that passes when its row count is zero, or greater than zero if ``expects_rows`` is set.

    ``counts`` is a row-level predicate, a ``DuplicateCounter``, an ``OrphanCounter``, or a function that
    takes a table reader and returns a DataFrame whose ``rows`` column sums to the count.
    """

    name: str
    table: str
    expectation: str
    counts: Column | DuplicateCounter | OrphanCounter | ViolationCounter
    severity: str = CRITICAL
    expects_rows: bool = False

    def judged(self, row_count: int) -> CheckResult:
        passed = (row_count > 0) == self.expects_rows
        return CheckResult(
            self.name,
            _layer_of(self.table),
            self.table,
            self.severity,
            passed,
            row_count,
            self.expectation,
        )


@dataclass(frozen=True)
class CheckResult:
    check_name: str
    layer: str
    table_name: str
    severity: str
    passed: bool
    observed: int
    expectation: str


RESULT_SCHEMA = (
    "check_name string, layer string, table_name string, severity string, "
    "passed boolean, observed long, expectation string"
)


def _layer_of(table: str) -> str:
    return "gold" if table in PRODUCTS else "silver"


def _mismatched_rates(read: TableReader) -> DataFrame:
    return find_rate_mismatches(read("municipio"), read("meta_municipio")).select(
        lit(1).alias("rows")
    )


def has_blank_key(key: Sequence[str]) -> Column:
    return reduce(or_, (is_blank(col(column)) for column in key))


def _standard_checks() -> Iterator[Check]:
    for name, table in SNAPSHOTS.items():
        yield Check(
            "row_count", name, "the table has rows", lit(True), expects_rows=True
        )
        yield Check(
            "not_null_key",
            name,
            "no key column is null or empty",
            has_blank_key(table.key),
        )
        yield Check(
            "unique_key", name, "each key has one row", DuplicateCounter(table.key)
        )
    for table in (*RESULT_TABLES, *TARGET_TABLES):
        yield Check(
            "taxa_range", table.name, "rates lie from 0 to 100", ~is_percentage(RATE)
        )
    for table in RESULT_TABLES:
        expectation = (
            f"the nine levels add up to 100, give or take {LEVEL_SUM_TOLERANCE}"
        )
        yield Check(
            "level_distribution_sum",
            table.name,
            expectation,
            ~is_level_sum_valid(),
            WARNING,
        )
    for table in TARGET_TABLES:
        yield Check(
            "participacao_range",
            table.name,
            "participation lies from 0 to 100",
            ~is_percentage(PARTICIPATION),
        )
    for name in MUNICIPAL_TABLES:
        yield Check(
            "municipality_fk",
            name,
            "every municipality is in the dimension",
            OrphanCounter(),
        )
    expectation = (
        f"students are labelled literate exactly from {LITERACY_CUTOFF:g} points"
    )
    yield Check(
        "literacy_cutoff_consistency", "alunos", expectation, contradicts_cutoff()
    )
    expectation = (
        f"target statements repeat the published rate to within {RATE_TOLERANCE}"
    )
    yield Check("cross_table_rate", "municipio", expectation, _mismatched_rates)
    yield Check(
        "gold_grain",
        INDICATOR,
        "each result has one row",
        DuplicateCounter(PRODUCTS[INDICATOR].grain),
    )
    is_unenriched = col("nome_municipio").isNull() | col("sigla_uf").isNull()
    yield Check(
        "enrichment_complete",
        INDICATOR,
        "every result has its municipality's name and state",
        is_unenriched,
    )


def standard_checks() -> list[Check]:
    """Return the 35 checks that gate a Gold release."""
    return list(_standard_checks())


def target_range_checks() -> list[Check]:
    """Return optional checks that target values are between 0 and 100."""
    is_out_of_range = reduce(
        or_, (~is_percentage(column) for column in TARGET_COLUMNS.values())
    )
    return [
        Check("meta_range", table.name, "targets lie from 0 to 100", is_out_of_range)
        for table in TARGET_TABLES
    ]


# The standard checks that also run daily, mapped to the names under which their results are stored.
_DAILY_CHECK_NAMES = {
    ("unique_key", "municipio"): "municipio_unique_key",
    ("not_null_key", "alunos"): "alunos_not_null_key",
    ("taxa_range", "municipio"): "municipio_taxa_range",
    ("municipality_fk", "municipio"): "municipio_fk",
    ("literacy_cutoff_consistency", "alunos"): "literacy_cutoff_consistency",
    ("gold_grain", INDICATOR): "gold_unique_key",
    ("enrichment_complete", INDICATOR): "gold_enrichment",
}


def daily_checks() -> list[Check]:
    """Return the seven checks run by the daily pipeline."""
    checks_by_key = {(check.name, check.table): check for check in _standard_checks()}
    return [
        replace(checks_by_key[key], name=name)
        for key, name in _DAILY_CHECK_NAMES.items()
    ]


def _count_row_violations(checks: IndexedChecks, read: TableReader) -> DataFrame:
    """Evaluate all row-level predicates with a single scan per table."""

    def find_violations(table: str) -> DataFrame:
        violated_indices = (
            when(check.counts, index)
            for index, check in checks.items()
            if check.table == table
        )
        return read(table).select(
            explode(array(*violated_indices)).alias("position"), lit(1).alias("rows")
        )

    return union_all(
        map(find_violations, dict.fromkeys(check.table for check in checks.values()))
    ).dropna()


def _count_rows_per_key(
    checks: IndexedChecks, read: TableReader, key_aliases: Sequence[str]
) -> DataFrame:
    def select_keys(index: int, check: Check) -> DataFrame:
        key_exprs = (
            f"string({column}) AS {alias}"
            for column, alias in zip_longest(
                check.counts.key, key_aliases, fillvalue="NULL"
            )
        )
        return read(check.table).selectExpr(f"{index} AS position", *key_exprs)

    return count_by_key(
        union_all(starmap(select_keys, checks.items())), ["position", *key_aliases]
    )


def _count_duplicates(checks: IndexedChecks, read: TableReader) -> DataFrame:
    key_aliases = [
        f"key_{i}"
        for i in range(max(len(check.counts.key) for check in checks.values()))
    ]
    return _count_rows_per_key(checks, read, key_aliases).selectExpr(
        "position", "rows - 1 AS rows"
    )


def _count_orphans(checks: IndexedChecks, read: TableReader) -> DataFrame:
    return find_orphan_rows(
        _count_rows_per_key(checks, read, OrphanCounter.key), read(DIMENSION)
    )


def _count_custom_violations(checks: IndexedChecks, read: TableReader) -> DataFrame:
    return union_all(
        check.counts(read).selectExpr(f"{index} AS position", "rows")
        for index, check in checks.items()
    )


# Maps each check type to a function returning row counts (``rows``) tagged with the check's index (``position``).
_COUNTERS = {
    Column: _count_row_violations,
    DuplicateCounter: _count_duplicates,
    OrphanCounter: _count_orphans,
    object: _count_custom_violations,
}


def evaluate_checks(
    checks: Sequence[Check], silver: Tables, gold: Tables
) -> list[CheckResult]:
    """Run the checks as concurrent Spark queries, one per check type across all tables."""
    layers = {"silver": silver, "gold": gold}
    read = cache(lambda table: layers[_layer_of(table)].read(table))
    spark = read(checks[0].table).sparkSession
    map_concurrently(spark, read, {check.table for check in checks})
    checks_by_type: dict[type, dict[int, Check]] = defaultdict(dict)
    for index, check in enumerate(checks):
        checks_by_type[
            next(
                check_type
                for check_type in _COUNTERS
                if isinstance(check.counts, check_type)
            )
        ][index] = check

    def collect_counts(check_type: type) -> list[Row]:
        return (
            _COUNTERS[check_type](checks_by_type[check_type], read)
            .groupBy("position")
            .sum("rows")
            .collect()
        )

    observed_counts = dict(
        chain.from_iterable(
            map_concurrently(spark, collect_counts, checks_by_type).values()
        )
    )
    return [
        check.judged(observed_counts.get(index, 0))
        for index, check in enumerate(checks)
    ]
