"""Incrementally maintain an exact daily latency percentile without re-ranking the whole day.

Latencies are grouped into ordered histogram buckets, whose counts are updated with signed deltas. The
counts identify the buckets containing the percentile and the maximum, and only their events are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, floor, lit, when

from cartilha.operators.frames import create_local_df
from cartilha.operators.joins import SemiJoinFilter
from cartilha.session import run_concurrently
from cartilha.sources.lake import Lake
from cartilha.sources.storage import materialize
from cartilha.streaming.changelog import ChangeLog
from cartilha.streaming.runner import run_stream

_TABLE_NAME = "latency-objective"
_BUCKET_KEYS = ("ingest_date", "bucket")
_COUNT_COLUMNS = ("events", "on_time", "early")


@dataclass(frozen=True)
class LiveLatency:
    """Tracks the latency ``percentile`` per ``ingest_date`` and whether it meets the SLO of ``limit`` seconds."""

    lake: Lake
    percentile: int
    limit: float

    @property
    def table(self) -> ChangeLog:
        return ChangeLog(
            self.lake.spark, self.lake.path(f"live/{_TABLE_NAME}"), _BUCKET_KEYS[:1]
        )

    def follow(self, events: DataFrame) -> DataFrame:
        """Process a stream of event days and latencies. Every row after an event's first must be flagged ``resent``."""
        # Latencies span many orders of magnitude on both sides of zero, so bucket width grows with magnitude.
        events = events.withColumn("bucket", floor(asinh("latency") * 128))
        run_stream(self.lake, _TABLE_NAME, events, self.apply)
        if self.table.exists():
            return self.table.read()
        empty_df = create_local_df(self.lake.spark, [], events.schema)
        return self._days(self._deciding(self._counted(empty_df, 1)), empty_df)

    def apply(self, updates: DataFrame, commit_id: int) -> None:
        by_event = self._state("by-event", "event_id")
        by_bucket = self._state("by-bucket", *_BUCKET_KEYS, "event_id")
        buckets, updates = self._state("buckets", *_BUCKET_KEYS), materialize(updates)
        previous, deltas = None, self._counted(updates, 1)
        if by_event.exists(commit_id - 1):
            previous = materialize(
                by_event.read(
                    commit_id - 1,
                    SemiJoinFilter(updates.filter("resent").select("event_id")),
                )
            )
            deltas = deltas.unionByName(self._counted(previous, -1))
            deltas = deltas.unionByName(
                buckets.read(
                    commit_id - 1, SemiJoinFilter(deltas.select(*_BUCKET_KEYS))
                )
            )
        counts = materialize(
            deltas.groupBy(*_BUCKET_KEYS).agg(
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
            )
        )
        *_, day_filter = run_concurrently(
            self.lake.spark,
            lambda: by_event.commit(commit_id, updates),
            # Range-partition so that reading a bucket does not cost one page from every file.
            lambda: by_bucket.commit(
                commit_id, updates.repartitionByRange(*by_bucket.key), retired=previous
            ),
            lambda: buckets.commit(
                commit_id, counts.filter("events > 0"), retired=counts
            ),
            lambda: SemiJoinFilter(counts.select("ingest_date")),
        )
        target_buckets = materialize(
            self._deciding(buckets.read(commit_id, day_filter))
        )
        bucket_events = by_bucket.read(
            commit_id, SemiJoinFilter(target_buckets.select(*_BUCKET_KEYS))
        )
        self.table.commit(
            commit_id,
            self._days(target_buckets, bucket_events),
            retired=day_filter.values,
        )

    def _state(self, name: str, *key: str) -> ChangeLog:
        return ChangeLog(
            self.lake.spark, self.lake.path(f"checkpoints/{_TABLE_NAME}/{name}"), key
        )

    def _counted(self, events: DataFrame, sign: int) -> DataFrame:
        conditions = lit(True), col("latency") <= self.limit, col("latency") < 0
        return events.select(
            *_BUCKET_KEYS, *(sign * cond.cast("long") for cond in conditions)
        ).toDF(*_BUCKET_KEYS, *_COUNT_COLUMNS)

    def _deciding(self, buckets: DataFrame) -> DataFrame:
        """Return the buckets containing each day's percentile and maximum, with cumulative counts and daily totals."""
        day_window = Window.partitionBy("ingest_date")
        cumulative_count = F.sum("events").over(day_window.orderBy("bucket"))
        histogram = buckets.select(
            *_BUCKET_KEYS,
            (cumulative_count - col("events")).alias("below"),
            cumulative_count.alias("through"),
            *(F.sum(name).over(day_window).alias(name) for name in _COUNT_COLUMNS),
        )
        scaled_rank = col("events") * self.percentile
        contains_percentile = (col("below") * 100 < scaled_rank) & (
            scaled_rank <= col("through") * 100
        )
        return histogram.filter(contains_percentile | (col("through") == col("events")))

    def _days(self, target_buckets: DataFrame, bucket_events: DataFrame) -> DataFrame:
        value_counts = (
            bucket_events.groupBy(*_BUCKET_KEYS, "latency")
            .count()
            .join(target_buckets, list(_BUCKET_KEYS))
        )
        rank = col("below") + F.sum("count").over(
            Window.partitionBy(*_BUCKET_KEYS).orderBy("latency")
        )
        tail_latency = when(
            col("rank") * 100 >= col("events") * self.percentile, col("latency")
        )
        return (
            value_counts.withColumn("rank", rank)
            .groupBy("ingest_date", *_COUNT_COLUMNS)
            .agg(
                F.min(tail_latency).alias(f"p{self.percentile}_seconds"),
                F.max("latency").alias("max_seconds"),
                (F.min(tail_latency) <= self.limit).alias("slo_met"),
            )
        )
