"""Monitor metrics for each municipal network, maintained incrementally with signed deltas.

A micro-batch adds its students' current contributions and retracts their previous ones, so its cost
scales with the batch size rather than the network size. Only the maximum event time cannot be retracted:
a network is recomputed if the student with that timestamp leaves it or is updated to an earlier one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    try_divide,
    when,
)

from cartilha.functions.indicators import (
    is_present,
    is_scored,
    is_yes,
    percent,
    round_mean,
    two_decimals,
)
from cartilha.operators.frames import create_local_df
from cartilha.operators.joins import SemiJoinFilter
from cartilha.schema import NETWORK_YEAR_KEY, STUDENTS
from cartilha.session import run_concurrently
from cartilha.sources.lake import Lake
from cartilha.sources.storage import materialize, materialize_with_metrics
from cartilha.streaming.changelog import ChangeLog
from cartilha.streaming.runner import run_stream

# Sum scores as decimals to avoid floating-point drift. Extreme scores would overflow and are summed separately.
_EXTREME_SCORE_THRESHOLD = 1e12
_SCORE_TYPE = "decimal(38, 12)"
_SUM_COLUMNS = ("students", "present", "literate", "scored", "score_sum", "wild_sum")


def _compute_deltas(students: DataFrame, sign: int = 1) -> DataFrame:
    """Aggregate students into deltas to their network totals. A sign of -1 produces retractions."""
    score = when(is_scored(), col("proficiencia"))
    extreme_score = when(F.abs(score) >= _EXTREME_SCORE_THRESHOLD, score)
    aggregates = {
        "students": count("*"),
        "present": count_if(is_present()),
        "literate": count_if(is_yes("alfabetizado")),
        "scored": count(score),
        "score_sum": F.sum(when(extreme_score.isNull(), score).cast(_SCORE_TYPE)),
        "wild_sum": F.sum(extreme_score),
    }
    signed_aggregates = (
        (expr if sign > 0 else -expr).alias(name) for name, expr in aggregates.items()
    )
    return students.groupBy(*NETWORK_YEAR_KEY).agg(
        *signed_aggregates, F.max("event_ts").alias("latest")
    )


def _compute_metrics(totals: DataFrame) -> DataFrame:
    """Derive the columns of ``gold.products.compute_monitor_metrics`` from the running totals."""
    total_score = coalesce(col("score_sum").cast("double"), lit(0.0)) + coalesce(
        "wild_sum", lit(0.0)
    )
    return totals.select(
        *NETWORK_YEAR_KEY,
        col("students").alias("alunos_recebidos"),
        col("present").alias("alunos_presentes"),
        two_decimals(percent(col("literate"), col("present"))).alias(
            "taxa_alfabetizacao_amostra"
        ),
        round_mean(try_divide(total_score, "scored")).alias("media_proficiencia"),
        col("latest").alias("ultimo_evento"),
    )


@dataclass(frozen=True)
class LiveMonitor:
    """Maintains ``present(metrics)`` under ``live/<name>``. ``present`` must keep one row per network and year."""

    lake: Lake
    name: str
    present: Callable[[DataFrame], DataFrame]

    @property
    def table(self) -> ChangeLog:
        return ChangeLog(
            self.lake.spark,
            self.lake.path(f"live/{self.name}"),
            NETWORK_YEAR_KEY,
            ("ano",),
        )

    def follow(self, students: DataFrame) -> DataFrame:
        """Apply a stream of current student versions. Every version after a student's first must be flagged ``resent``."""
        run_stream(self.lake, self.name, students, self.apply)
        if self.table.exists():
            return self.table.read()
        return self.present(
            _compute_metrics(
                _compute_deltas(create_local_df(self.lake.spark, [], students.schema))
            )
        )

    def apply(self, updates: DataFrame, micro_batch_id: int) -> None:
        members = self._state("members", STUDENTS.key)
        totals = self._state("totals", NETWORK_YEAR_KEY)
        if members.exists(micro_batch_id - 1):
            updated_totals = self._changed_totals(materialize(updates), micro_batch_id)
        else:
            members.commit(micro_batch_id, updates)
            updated_totals = materialize(_compute_deltas(members.read()))
        nonempty_totals = updated_totals.filter("students > 0")
        affected_keys = updated_totals.select(*NETWORK_YEAR_KEY)
        run_concurrently(
            self.lake.spark,
            lambda: totals.commit(micro_batch_id, nonempty_totals, affected_keys),
            lambda: self.table.commit(
                micro_batch_id,
                self.present(_compute_metrics(nonempty_totals)),
                affected_keys,
            ),
        )

    def _state(self, state_name: str, key: tuple[str, ...]) -> ChangeLog:
        # Store state with the stream's checkpoint rather than the monitor table, since members contain student ids.
        return ChangeLog(
            self.lake.spark,
            self.lake.path(f"checkpoints/{self.name}/{state_name}"),
            key,
            ("ano",),
        )

    def _changed_totals(self, updates: DataFrame, micro_batch_id: int) -> DataFrame:
        """Return the updated totals of every network in which a student was added, updated or removed."""
        members = self._state("members", STUDENTS.key)
        totals = self._state("totals", NETWORK_YEAR_KEY)
        previous_versions = members.read(
            micro_batch_id - 1,
            SemiJoinFilter(updates.filter("resent").select(*STUDENTS.key)),
        )
        members.commit(micro_batch_id, updates)
        additions = _compute_deltas(updates).withColumn("sign", lit(1))
        retractions = _compute_deltas(previous_versions, sign=-1).withColumn(
            "sign", lit(-1)
        )
        deltas = materialize(additions.unionByName(retractions))
        previous_totals = totals.read(
            micro_batch_id - 1, SemiJoinFilter(deltas.select(*NETWORK_YEAR_KEY))
        ).withColumn("sign", lit(0))

        retracted_ts, stored_ts, added_ts = (
            F.max(when(col("sign") == sign, col("latest"))) for sign in (-1, 0, 1)
        )
        latest_retracted = (retracted_ts >= stored_ts) & ~coalesce(
            added_ts >= retracted_ts, lit(False)
        )
        extreme_retracted = bool_or((col("sign") < 0) & col("wild_sum").isNotNull())
        needs_recompute = coalesce(
            (latest_retracted | extreme_retracted) & (F.sum("students") > 0), lit(False)
        )
        merged = (
            deltas.unionByName(previous_totals)
            .groupBy(*NETWORK_YEAR_KEY)
            .agg(
                *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
                greatest(stored_ts, added_ts).alias("latest"),
                needs_recompute.alias("unsure"),
            )
        )
        merged, (any_needs_recompute,) = materialize_with_metrics(
            merged, bool_or("unsure")
        )
        valid_totals = merged.filter("NOT unsure").drop("unsure")
        if not any_needs_recompute:
            return valid_totals
        recomputed = _compute_deltas(
            SemiJoinFilter(merged.filter("unsure").select(*NETWORK_YEAR_KEY))(
                members.read(micro_batch_id)
            )
        )
        return valid_totals.unionByName(materialize(recomputed))
