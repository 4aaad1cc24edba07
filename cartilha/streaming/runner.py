"""Helpers for running a streaming query from its checkpoint."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from cartilha.session import is_local_mode, tune_session
from cartilha.sources.lake import Lake, validate_run_id

_CLEAN_CHECKPOINTS_CONF = "spark.cleaner.referenceTracking.cleanCheckpoints"

_log = logging.getLogger(__name__)


def get_stream_id(lake: Lake, name: str) -> str:
    """Get or create the id that names the stream's output. It changes if the checkpoint is lost and micro-batch ids reset."""
    id_path = f"checkpoints/{validate_run_id(name)}/identity.json"
    stream_id = lake.read_json(id_path)
    if stream_id is None:
        stream_id = f"{name}-{uuid.uuid4().hex[:8]}"
        lake.write_json(id_path, stream_id)
    return stream_id


def run_stream(
    lake: Lake, name: str, stream: DataFrame, on_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``on_batch`` with each new micro-batch and its id, and return once all available input is processed.

    For an aggregation, a micro-batch contains only the updated keys. Spark commits offsets to the checkpoint
    in the lake only after ``on_batch`` returns. On restart it replays the unfinished micro-batch with the
    same rows and id, so ``on_batch`` must be idempotent, writing to a location determined by that id.
    """
    errors: list[Exception] = []

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        try:
            on_batch(batch_df, micro_batch_id)
        except Exception as error:
            errors.append(error)
            raise

    if tune_session(lake.spark).conf.get(
        _CLEAN_CHECKPOINTS_CONF, "false"
    ) != "true" and not is_local_mode(lake.spark):
        _log.warning(
            "Start the application with %s=true, or each micro-batch leaves its checkpoints behind",
            _CLEAN_CHECKPOINTS_CONF,
        )
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
        .option("checkpointLocation", lake.path(f"checkpoints/{validate_run_id(name)}"))
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        # Spark reports a callback failure as text, so re-raise the original exception for callers.
        if errors:
            raise errors[0] from None
        raise
    finally:
        query.stop()
