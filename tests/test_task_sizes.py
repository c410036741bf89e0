"""Tests for input split sizes and task parallelism."""

import re

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from pulselake.jobs import ingest
from pulselake.operators import documents, screening
from pulselake.plans.reuse import checkpointed
from pulselake.sources.snapshot import Snapshot
from pulselake.sources.tables import OBSERVATIONS
from pulselake.sources.warehouse import UpdateThresholds, Warehouse
from tests.support import (
    NOW,
    TODAY,
    list_data_files,
    observations,
    payload,
    make_payloads_df,
    get_query_plan,
    make_reading,
    collect_sorted_tuples,
)


@pytest.fixture
def plain(spark):
    """Return a session that packs files into partitions using Spark's default file open cost."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "4m")
    return session


def make_large_readings_df(spark, num_rows, day_expr="0"):
    return spark.range(num_rows).selectExpr(
        "id AS user_id",
        f"timestamp_seconds(({day_expr}) * 86400) AS ts",
        "'a' AS data_type",
        "'a.b' AS metric_name",
        "sha2(string(id), 256) AS value_json",
    )


def get_max_partition_fraction(df):
    partition_sizes = [
        size
        for (size,) in collect_sorted_tuples(
            df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_large_date_partitions_are_read_by_separate_tasks(plain, tmp_path):
    warehouse = Warehouse(plain, str(tmp_path))
    warehouse.create(
        OBSERVATIONS,
        make_large_readings_df(plain, 80_000, "if(id < 12, 4 + id, id % 4)"),
    )
    assert get_max_partition_fraction(warehouse.read(OBSERVATIONS)) < 0.3


def test_split_size_is_capped_when_session_allows_large_splits(plain, tmp_path):
    plain.conf.set("spark.sql.files.minPartitionNum", 1)
    original_conf = plain.conf.getAll
    make_large_readings_df(plain, 400_000).write.parquet(
        str(tmp_path / "observations.parquet")
    )
    snapshot = Snapshot(plain, str(tmp_path))
    for df in (
        snapshot.read(OBSERVATIONS),
        snapshot.working_copy(OBSERVATIONS).read(OBSERVATIONS),
    ):
        assert df.count() == 400_000 and get_max_partition_fraction(df) < 0.45
        assert df.sparkSession is plain
    assert plain.conf.getAll == original_conf


def test_read_respects_smaller_session_split_size(plain, tmp_path):
    make_large_readings_df(plain, 20_000).write.parquet(
        str(tmp_path / "observations.parquet")
    )
    snapshot = Snapshot(plain, str(tmp_path))
    assert snapshot.read(OBSERVATIONS).rdd.getNumPartitions() < 10
    plain.conf.set("spark.sql.files.maxPartitionBytes", "32KB")
    assert snapshot.read(OBSERVATIONS).rdd.getNumPartitions() > 20


def test_task_count_scales_with_periods_without_changing_documents(plain, monkeypatch):
    num_tasks = 3 * plain.sparkContext.defaultParallelism
    plain.conf.set("spark.sql.shuffle.partitions", num_tasks)
    plain.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    period_columns = {"time_range": lit("week"), "as_of": lit(NOW)}
    periods_arrow = (
        plain.range(num_tasks).toDF("user_id").withColumns(period_columns).toArrow()
    )
    periods_df = plain.createDataFrame(periods_arrow)
    metric_columns = {
        "metric_date": lit(TODAY),
        "metric_name": lit("steps"),
        "metric_value": lit(5.0),
    }
    expected = collect_sorted_tuples(
        documents.build_documents_by_end_date(
            periods_df.withColumns(metric_columns), periods_df
        )
    )
    monkeypatch.setattr(documents, "PERIODS_PER_TASK", 1)
    documents_df = documents.build_documents_by_end_date(
        periods_df.withColumns(metric_columns), periods_df
    )
    assert re.search(
        rf", {num_tasks}\), REPARTITION_BY_NUM", get_query_plan(documents_df)
    )
    assert collect_sorted_tuples(documents_df) == expected


def test_large_update_only_table_is_scanned_once_without_broadcast(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), UpdateThresholds(broadcast_rows=1))
    for batch_number in (1, 2):
        batch = make_reading("a.b", batch_number), make_reading(
            "a.c", batch_number, user=batch_number
        )
        warehouse.upsert(OBSERVATIONS, observations(spark, *batch))
    result_df = warehouse.read(OBSERVATIONS).select(
        "user_id", "metric_name", "value_json"
    )
    assert (
        "Broadcast" not in get_query_plan(result_df)
        and get_query_plan(result_df).count("ReadSchema") == 1
    )
    assert collect_sorted_tuples(result_df) == [
        (1, "a.b", "2"),
        (1, "a.c", "1"),
        (2, "a.c", "2"),
    ]


def test_highly_compressible_payloads_are_flattened_by_multiple_tasks(spark, warehouse):
    array_payloads = [
        payload(user_id, "steps", ["a" * 1000] * 50, user=user_id)
        for user_id in range(400)
    ]
    accepted_df = checkpointed(
        screening.filter_parseable(make_payloads_df(spark, *array_payloads)).coalesce(1)
    )
    assert (
        get_max_partition_fraction(ingest.store_readings(warehouse, accepted_df)) < 0.4
    )
    assert warehouse.read(OBSERVATIONS).count() == 400 * 51


def test_large_date_partition_is_copied_by_multiple_tasks(plain, tmp_path):
    original_conf = plain.conf.getAll
    make_large_readings_df(plain, 700_000).write.parquet(
        str(tmp_path / "observations.parquet")
    )
    target_warehouse = Snapshot(plain, str(tmp_path)).copy_to(
        str(tmp_path / "copy"), [OBSERVATIONS]
    )
    assert len(list_data_files(target_warehouse.path(OBSERVATIONS))) > 1
    assert target_warehouse.read(OBSERVATIONS).count() == 700_000
    assert plain.conf.getAll == original_conf
