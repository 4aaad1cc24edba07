"""Tests that task count scales with input size while task size stays bounded."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, rand, spark_partition_id

from cartilha.bronze.store import Bronze, event_table
from cartilha.operators.frames import create_local_df
from cartilha.operators.joins import BROADCAST_LIMIT_CONF
from cartilha.operators.versions import latest_by
from cartilha.schema import EVENTS, INPUT_SCHEMAS
from cartilha.session import INPUT_BYTES_PER_PARTITION_CONF, tune_session
from cartilha.silver.build import rebuild_silver
from cartilha.sources.lake import Lake
from cartilha.sources.layer import ServedTable
from cartilha.sources.storage import size_in_bytes
from cartilha.streaming.runner import run_stream
from cartilha.streaming.students import get_current_events
from tests.support.rows import make_event, make_stub_table, write_tables
from tests.support.spark import plan_of, values


def test_scan_is_partitioned_by_size_even_with_low_parallelism(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    lake = Lake.scratch(session, make_stub_table(tmp_path, "alunos", 2**28))
    assert lake.history.read("alunos").rdd.getNumPartitions() == 16


def test_scheduled_rebuild_partitions_highly_compressed_input_by_row_count(
    spark, tmp_path
):
    session = spark.newSession()
    original_stage = ServedTable.stage
    rows_per_task = []
    session.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in INPUT_SCHEMAS["alunos"]
    )
    session.range(1_000_000, numPartitions=4).select(*null_columns).write.parquet(
        f"{tmp_path}/alunos.parquet"
    )
    lake = Lake.scratch(session, str(tmp_path))

    def record_task_sizes(table, df):
        partition_counts_df = (
            lake.history.read("alunos").groupBy(spark_partition_id()).count()
        )
        rows_per_task.extend(row["count"] for row in partition_counts_df.collect())
        return original_stage(table, df)

    with patch.object(ServedTable, "stage", record_task_sizes):
        assert rebuild_silver(lake, lake.history, ("alunos",), scheduled=True) == {
            "alunos": 1
        }
    assert rows_per_task == [500_000, 500_000]
    assert lake.history.read("alunos").rdd.getNumPartitions() == 1


def test_shuffle_partitions_are_not_coalesced_into_oversized_tasks(spark):
    session = tune_session(spark.newSession())
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    approx_50mb_df = session.range(180_000).select(
        "id", array(*(rand(seed) for seed in range(32))).alias("scores")
    )
    assert approx_50mb_df.repartition("id").rdd.getNumPartitions() == 2


def test_rows_per_sort_task_stay_bounded_when_input_quadruples(spark, tmp_path):
    def get_max_rows_per_task(num_students):
        session = spark.newSession()
        folder = str(tmp_path / str(num_students))
        session.conf.set("spark.cartilha.inputBytesPerPartition", "16384")
        session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
        session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
        session.range(num_students).selectExpr(
            "md5(string(id)) AS id_aluno", "id AS version"
        ).write.parquet(folder)
        Lake.open(session, folder)
        latest_df = latest_by(session.read.parquet(folder), ["id_aluno"], ["version"])
        return (
            latest_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    assert get_max_rows_per_task(20_000) < 1.5 * get_max_rows_per_task(5_000)


def test_keys_of_large_patches_are_not_broadcast(spark, tmp_path):
    session = spark.newSession()
    schema = "id string, version int"
    table = ServedTable(
        Lake(session, str(tmp_path)).silver, "rows", key=("id",), rank=("version",)
    )
    table.replace(
        create_local_df(session, [(None, 1), ("a", 1), ("b", 3), ("c", 1)], schema)
    )
    table.patch(
        create_local_df(
            session, [(None, 2), ("a", 2), ("a", 2), ("b", 2), ("d", 2)], schema
        )
    )
    for limit, expect_broadcast in (
        (2**20, True),
        (size_in_bytes(session, f"{table.path}-patches"), False),
    ):
        session.conf.set(BROADCAST_LIMIT_CONF, limit)
        assert ("BroadcastExchange" in plan_of(table.read())) == expect_broadcast
        assert values(table.read(), "id", "version") == [
            (None, 2),
            ("a", 2),
            ("b", 3),
            ("c", 1),
            ("d", 2),
        ]


def test_new_state_store_partitions_scale_with_stream_size(spark, tmp_path):
    session = spark.newSession()
    folder = write_tables(
        tmp_path / "input",
        alunos_stream=[make_event(str(n), id_aluno=str(n)) for n in range(300)],
    )
    lake = Lake.scratch(session, folder)
    partition_ids = []
    session.conf.set(
        INPUT_BYTES_PER_PARTITION_CONF,
        size_in_bytes(session, f"{folder}/{EVENTS}.parquet") // 6,
    )

    def record_partition_ids(batch_df, batch_id):
        partition_ids.extend(
            row[0] for row in batch_df.select(spark_partition_id()).collect()
        )

    run_stream(
        lake,
        "students",
        get_current_events(lake.history.stream(EVENTS)),
        record_partition_ids,
    )
    assert (len(partition_ids), set(partition_ids)) == (300, set(range(12)))


def test_stream_partitions_scale_with_landed_events_and_never_decrease(spark, tmp_path):
    session = spark.newSession()
    lake = Lake.scratch(
        session, write_tables(tmp_path / "input", alunos_stream=[make_event("1")])
    )
    landed_table = event_table(lake)
    landed_table.partition("first").replace(
        lake.history.read(EVENTS).withColumn("message_id", lit(1).cast("long"))
    )
    for bytes_per_partition in (size_in_bytes(session, landed_table.path) // 6, 2**30):
        session.conf.set(INPUT_BYTES_PER_PARTITION_CONF, bytes_per_partition)
        Bronze(Lake(session, lake.root)).stream_events(landed_table.layout())
        assert session.conf.get("spark.sql.shuffle.partitions") == "12"
