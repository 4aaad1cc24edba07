from __future__ import annotations

from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error, upper

from cartilha.operators.frames import create_local_df
from cartilha.session import (
    get_shuffle_partitions,
    scale_shuffle_partitions,
    run_concurrently,
    tune_session,
)
from cartilha.sources import storage
from cartilha.sources.csv_files import read_csv, write_csv
from cartilha.sources.lake import Lake, validate_run_id
from cartilha.sources.layer import ServedTable
from tests.support.awkward import TEXTS
from tests.support.spark import list_data_files, settings, stopping_at, values

ROWS = [(None, "a"), (2024, "b"), (2025, "c")]


@pytest.fixture
def rows(spark):
    return create_local_df(spark, ROWS, "ano int, name string")


@pytest.fixture
def table(lake, rows):
    table = lake.table("things", split_by=("ano",))
    assert table.replace(rows) == 3
    return table


def test_replace_overwrites_all_rows_and_empty_table_is_readable(table, rows):
    assert values(table.read(), "ano", "name") == ROWS
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in list_data_files(table.path)
    } == {"ZSTD"}
    assert table.replace(rows.limit(0)) == 0
    assert table.read().dtypes == rows.dtypes and table.read().isEmpty()


def test_read_raises_after_interrupted_write(spark, table):
    failing_df = spark.range(1).select(
        lit(2024).alias("ano"), raise_error(lit("stop")).cast("string").alias("name")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    with pytest.raises(FileNotFoundError, match="did not finish"):
        table.read()


@pytest.fixture
def served(lake, rows):
    table = ServedTable(lake.silver, "things", ("ano",), key=("ano",))
    assert table.replace(rows) == 3
    return table


def test_served_table_replace_is_atomic_and_preserves_reader_snapshots(lake, served):
    snapshot_df = served.read()
    uppercase_df = served.read().withColumn("name", upper("name"))
    with stopping_at("cartilha.sources.layer.Layer.publish"):
        served.replace(uppercase_df)
    with pytest.raises(PySparkException):
        served.replace(
            snapshot_df.withColumn("name", raise_error(lit("stop")).cast("string"))
        )
    assert values(served.read(), "ano", "name") == ROWS
    served.replace(uppercase_df)
    assert (values(served.read(), "name"), values(snapshot_df, "name")) == (
        ["A", "B", "C"],
        ["a", "b", "c"],
    )
    assert len(lake.silver.superseded_folders()) == 3


def test_patch_is_atomic_and_writes_only_affected_keys(spark, served):
    base_files = list_data_files(served.path)
    updates_df = create_local_df(spark, [(None, "z")], "ano int, name string")
    with stopping_at("cartilha.sources.layer.Layer.publish"):
        served.patch(updates_df.fillna(2024))
    served.patch(updates_df, retired=create_local_df(spark, [(2025,)], "ano int"))
    assert values(served.read(), "ano", "name") == [(None, "z"), (2024, "b")]
    assert list_data_files(served.path) == base_files


@pytest.mark.parametrize("size", [3, 30_000])
def test_excess_patches_are_compacted_together_or_into_small_base_table(
    spark, lake, size
):
    table = ServedTable(lake.silver, "things", key=("id",), rank=("age",))
    table.replace(
        spark.range(size, numPartitions=1).selectExpr(
            "id", "1 AS age", "xxhash64(id) AS filling"
        )
    )
    original_path = table.path
    with patch("cartilha.sources.layer._MOST_PATCHES", 2):
        for key, age in ((0, 5), (0, 3), (1, 0), (2, 2)):
            table.patch(
                create_local_df(
                    spark, [(key, age, 0)], "id long, age int, filling long"
                )
            )
    assert values(table.read().filter("id < 3"), "id", "age") == [
        (0, 5),
        (1, 1),
        (2, 2),
    ]
    assert (
        table.path == original_path,
        len(lake.silver.version("things").patches),
    ) == ((True, 2) if size > 3 else (False, 1))


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    csv_edge_cases = (
        "\r",
        "\n",
        "a\rb",
        " padded ",
        '"',
        '""',
        "\\",
        '\\"',
        "#",
        "null",
        "x" * 50_000,
    )
    expected_rows = list(enumerate((None, *TEXTS, *csv_edge_cases)))
    df = create_local_df(spark, expected_rows, "place int, text string").coalesce(1)
    write_csv(df, str(tmp_path / "texts.csv"))
    assert (
        values(read_csv(spark, str(tmp_path / "texts.csv"), df.schema), "place", "text")
        == expected_rows
    )


def test_evidence_is_stored_per_run_and_as_latest(lake):
    assert lake.latest_evidence("run") is None
    for run_id in ("first", "second"):
        lake.write_evidence("run", run_id, {"run_id": run_id, "place": "São Paulo"})
    assert lake.latest_evidence("run") == {"run_id": "second", "place": "São Paulo"}
    assert lake.read_json("evidence/run_first.json")["run_id"] == "first"


@pytest.mark.parametrize("run_id", ["", "a b", "../a", "a\n", "ação"])
def test_unsafe_run_ids_are_rejected(run_id):
    with pytest.raises(ValueError):
        validate_run_id(run_id)


def test_intermediate_data_is_written_to_checkpoint_dir(spark, tmp_path):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files_before = list_data_files(checkpoint_dir)
    assert storage.materialize(spark.range(5)).count() == 5
    assert list_data_files(checkpoint_dir) - files_before
    assert Lake.scratch(spark, str(tmp_path)).root.startswith(checkpoint_dir)


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(cluster_session)


def test_tuning_preserves_explicit_session_config(spark):
    with settings(spark, {"spark.sql.files.openCostInBytes": "7m"}):
        assert tune_session(spark).conf.get("spark.sql.files.openCostInBytes") == "7m"


def test_cluster_tuning_scales_partitions_with_cores_and_skips_local_settings():
    cluster_session = Mock(
        **{"conf.get.return_value": None},
        sparkContext=Mock(master="yarn", defaultParallelism=4_000),
    )
    applied_conf = dict(
        call.args for call in tune_session(cluster_session).conf.set.call_args_list
    )
    assert (
        applied_conf["spark.sql.shuffle.partitions"] == "16000"
        and "spark.sql.files.openCostInBytes" not in applied_conf
    )


def test_shuffle_partitions_scale_with_input_size_and_never_decrease(spark):
    session = spark.newSession()
    for input_bytes, expected_partitions in (
        (2**20, 8),
        (2**45, 2**21),
        (2**40, 2**21),
    ):
        scale_shuffle_partitions(session, input_bytes)
        assert get_shuffle_partitions(session) == expected_partitions


def test_run_concurrently_waits_for_remaining_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(9).count())
        )
    assert results == [9]
