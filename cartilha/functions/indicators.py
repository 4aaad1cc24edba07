"""Column expressions for the assessment's business rules: eligibility, literacy and target status."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from cartilha.functions.cleaning import LABELS
from cartilha.schema import LEVEL_COLUMNS, LITERACY_CUTOFF, TARGET_COLUMNS

# Statuses of a result against its target.
STATUS_MET = "ATINGIDA"
STATUS_NEAR = "ATENCAO"
STATUS_CRITICAL = "CRITICO"
STATUS_NO_TARGET = "SEM_META"
STATUS_PENDING = "AGUARDANDO_RESULTADO"

# Tolerances in percentage points for a near miss and for the nine levels summing to 100.
NEAR_MARGIN = 3
LEVEL_SUM_TOLERANCE = 0.5


def two_decimals(value: Column) -> Column:
    """Round the binary value to match published figures: 0.285 gives 0.28, whereas ``round(x, 2)`` gives 0.29."""
    return F.round(value * 100) / 100


def round_mean(mean: Column) -> Column:
    """Round a mean to two decimals, with ties away from zero regardless of summation order."""
    return F.round(F.round(mean * 100, 6)) / 100


def percent(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator, or null if the denominator is zero."""
    return try_divide(100.0 * numerator, denominator)


def is_percentage(field: str) -> Column:
    return col(field).between(0, 100)


def is_yes(field: str) -> Column:
    return col(field) == LABELS[field].yes


def is_present() -> Column:
    return is_yes("presenca")


def is_scored() -> Column:
    """True if the student was present and has a score."""
    return is_present() & col("proficiencia").isNotNull()


def is_assessed() -> Column:
    """True if the student is scored and has a positive weight, and so is included in weighted estimates."""
    return is_scored() & (col("peso_aluno") > 0)


def reaches_cutoff() -> Column:
    return col("proficiencia") >= LITERACY_CUTOFF


def contradicts_cutoff() -> Column:
    """True if a scored student's literacy label is inconsistent with the score."""
    return is_scored() & (reaches_cutoff() != is_yes("alfabetizado"))


def level_sum() -> Column:
    return reduce(add, (coalesce(level, lit(0.0)) for level in LEVEL_COLUMNS))


def is_level_sum_valid() -> Column:
    return F.abs(level_sum() - 100) <= LEVEL_SUM_TOLERANCE


def target_for(
    year: Column, target_years: Iterable[int] = tuple(TARGET_COLUMNS)
) -> Column:
    """Return the row's target for ``year``, or null if it is not in ``target_years``."""
    return coalesce(
        *(
            when(year == target_year, col(TARGET_COLUMNS[target_year]))
            for target_year in target_years
        )
    )


def target_status(rate: Column, target: Column, *null_statuses: str) -> Column:
    """Classify a rate against its target as met, near or critical.

    ``null_statuses`` lists the statuses for missing values in order of precedence: ``STATUS_NO_TARGET``
    for a null target and ``STATUS_PENDING`` for a null rate. Nulls not covered by it are classified as critical.
    """
    columns_by_status = {STATUS_NO_TARGET: target, STATUS_PENDING: rate}
    rate_status = (
        when(rate >= target, STATUS_MET)
        .when(rate >= target - NEAR_MARGIN, STATUS_NEAR)
        .otherwise(STATUS_CRITICAL)
    )
    return coalesce(
        *(when(columns_by_status[status].isNull(), status) for status in null_statuses),
        rate_status,
    )
