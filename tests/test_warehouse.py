"""Tests for merge-on-read cost and read isolation during writes."""

import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from pulselake.plans.bloom import GroupedBloomFilter
from pulselake.sources.table_files import TableFiles, origin_write
from pulselake.sources.tables import DETAILED_METRICS, OBSERVATIONS
from pulselake.sources.warehouse import UpdateThresholds, Warehouse
from tests.support import (
    SimulatedCrash,
    make_daily_metrics_df,
    delete_files,
    observations,
    get_query_plan,
    make_reading,
    collect_sorted_tuples,
    make_users_df,
)

DAYS = ["2025-06-07", "2025-06-08", "2025-06-09"]


def make_daily_observations_df(spark, value):
    return observations(spark, *[make_reading("a.b", value, day) for day in DAYS])


def values(rows):
    return [value for (value,) in collect_sorted_tuples(rows, "value_json")]


def get_scan_row_counts(executed_df):
    """Yield the output row count of each Parquet scan in an already collected DataFrame."""
    stack = [executed_df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName().startswith("Scan parquet"):
            yield node.metrics().apply("numOutputRows").value()
        stack += map(node.children().apply, range(node.children().size()))


def stop(table):
    raise SimulatedCrash


def test_read_shuffles_under_five_percent_with_one_percent_of_each_day_updated(
    spark, warehouse
):
    base_df = spark.range(100_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS user_id",
        "timestamp_seconds(id % 20 * 86400 + id DIV 20) AS ts",
        "'a' AS data_type",
        "'a.b' AS metric_name",
        "id DIV 20 % 100 = 0 AS is_updated",
    )
    warehouse.create(OBSERVATIONS, base_df.withColumn("value_json", lit("old")))
    warehouse.upsert(
        OBSERVATIONS, base_df.filter("is_updated").withColumn("value_json", lit("new"))
    )
    merged_df = replace(warehouse, limits=UpdateThresholds(broadcast_rows=999)).read(
        OBSERVATIONS
    )
    counts_df = merged_df.groupBy("obs_date", "value_json").count()
    assert (
        sorted(row[1:] for row in counts_df.collect())
        == [("new", 50)] * 20 + [("old", 4950)] * 20
    )
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", get_query_plan(counts_df)
    )
    assert 1000 < sum(map(float, shuffle_row_counts)) < 5000
    assert "Python" not in get_query_plan(counts_df)
    single_day_df = merged_df.filter("obs_date = DATE '1970-01-03'")
    assert (
        len(
            re.findall(r"PartitionFilters: .*1970-01-03", get_query_plan(single_day_df))
        )
        == 2
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_only_updated_partitions_are_scanned_twice(spark, tmp_path, broadcast_rows):
    warehouse = Warehouse.start(spark, str(tmp_path / "bucketed"), user_buckets=4)
    rows = [
        make_reading("a.b", 1, day, user_id) for day in DAYS for user_id in range(20)
    ]
    warehouse.create(OBSERVATIONS, observations(spark, *rows))
    warehouse.upsert(
        OBSERVATIONS, observations(spark, make_reading("a.b", 2, DAYS[1], user=7))
    )
    limits = UpdateThresholds(broadcast_rows=broadcast_rows)
    merged_df = replace(warehouse, limits=limits).read(OBSERVATIONS)
    merged_rows = merged_df.collect()
    (updated_row,) = [row for row in merged_rows if row.value_json == "2"]
    assert len(merged_rows) == len(rows) and updated_row.user_id == 7
    partition_keys = [(row.obs_date, row.user_bucket) for row in merged_rows]
    updated_partition_size = partition_keys.count(
        (updated_row.obs_date, updated_row.user_bucket)
    )
    assert sorted(get_scan_row_counts(merged_df))[-2:] == [
        updated_partition_size + 1,
        len(rows) + 1,
    ]


def test_bucket_read_avoids_shuffle_when_updates_are_in_other_buckets(spark, tmp_path):
    warehouse = Warehouse.start(spark, str(tmp_path / "bucketed"), user_buckets=1000)
    rows = [make_reading("a.b", 1, user=user_id) for user_id in (1, 2)]
    warehouse.create(OBSERVATIONS, observations(spark, *rows))
    warehouse.upsert(OBSERVATIONS, observations(spark, make_reading("a.b", 2, user=2)))
    bucket_df = warehouse.read_buckets_of(OBSERVATIONS, make_users_df(spark, 1))
    assert values(bucket_df) == ["1"] and "Exchange" not in get_query_plan(bucket_df)


def test_only_largest_groups_bypass_bloom_filter_when_over_size_limit(spark):
    df = spark.range(40_000).selectExpr("id", "id % 4 AS part")
    members_df = df.filter("part = 0 OR (part < 3 AND id < 400)")
    candidates_df, unmatched_df = GroupedBloomFilter(
        members_df, ["part"], ["id"], max_bytes=1000
    ).split(df)
    group_sizes = dict(collect_sorted_tuples(candidates_df.groupBy("part").count()))
    assert (
        group_sizes.pop(0) == 10_000
        and set(group_sizes) == {1, 2}
        and max(group_sizes.values()) < 300
    )
    assert members_df.exceptAll(candidates_df).isEmpty()
    assert collect_sorted_tuples(
        candidates_df.union(unmatched_df)
    ) == collect_sorted_tuples(df)


def test_only_committed_writes_are_visible(spark, warehouse):
    warehouse.create(OBSERVATIONS, make_daily_observations_df(spark, 1))
    crashing_warehouse = replace(warehouse, before_commit=stop)
    pre_commit_dfs = []
    for write in (crashing_warehouse.upsert, crashing_warehouse.append):
        with pytest.raises(SimulatedCrash):
            write(
                OBSERVATIONS,
                observations(spark, make_reading("a.lost", 0)),
                bookmark=(9,),
            )
    assert (
        warehouse.bookmark(OBSERVATIONS) == ()
        and warehouse.unused_files(OBSERVATIONS) == []
    )

    spy_warehouse = replace(
        warehouse,
        before_commit=lambda table: pre_commit_dfs.append(warehouse.read(table)),
    )
    spy_warehouse.upsert(
        OBSERVATIONS, make_daily_observations_df(spark, 2), bookmark=(7, -8)
    )
    assert (
        values(*pre_commit_dfs) == ["1"] * 3
        and values(warehouse.read(OBSERVATIONS)) == ["2"] * 3
    )
    assert warehouse.bookmark(OBSERVATIONS) == (7, -8)
    assert len(warehouse.unused_files(OBSERVATIONS)) == 2


def test_interrupted_compaction_leaves_table_readable_and_completes_on_rerun(
    spark, warehouse
):
    warehouse.create(OBSERVATIONS, make_daily_observations_df(spark, 1))
    warehouse.upsert(OBSERVATIONS, make_daily_observations_df(spark, 2))
    snapshot_dfs = [warehouse.read(OBSERVATIONS)]

    def crash_on_second_step(table):
        snapshot_dfs.append(warehouse.read(table))
        if len(snapshot_dfs) == 3:
            raise SimulatedCrash

    limits = UpdateThresholds(partitions_per_step=1)
    crashing_warehouse = replace(
        warehouse, limits=limits, before_commit=crash_on_second_step
    )
    with pytest.raises(SimulatedCrash):
        crashing_warehouse.compact(OBSERVATIONS)
    crashing_warehouse.compact(OBSERVATIONS)
    assert list(map(values, snapshot_dfs)) == [["2"] * 3] * 5

    compacted_df = warehouse.read(OBSERVATIONS)
    delete_files(warehouse.unused_files(OBSERVATIONS))
    raw_parquet_df = spark.read.parquet(warehouse.path(OBSERVATIONS))
    assert values(compacted_df) == values(raw_parquet_df) == ["2"] * 3
    assert "Exchange" not in get_query_plan(compacted_df)


def test_origin_write_resolves_write_id_without_try_cast(spark, warehouse):
    warehouse.create(OBSERVATIONS, make_daily_observations_df(spark, 1))
    warehouse.upsert(OBSERVATIONS, make_daily_observations_df(spark, 2))
    stored_df = TableFiles(
        spark, warehouse.path(OBSERVATIONS), "value_json string", 1
    ).read()
    write_ids_df = stored_df.select("value_json", origin_write())
    assert collect_sorted_tuples(write_ids_df) == [("1", 0)] * 3 + [("2", 1)] * 3
    assert "try_cast" not in get_query_plan(write_ids_df)


def test_large_update_files_are_compacted_regardless_of_file_count(spark, warehouse):
    warehouse = replace(warehouse, limits=UpdateThresholds(bytes_per_partition=20_000))
    large_value = [str(hash((index,))) for index in range(5000)]
    updates_df = observations(
        spark,
        make_reading("a.b", large_value, DAYS[0]),
        make_reading("a.b", 1, DAYS[1]),
    )
    for batch_df in (updates_df, observations(spark)):
        warehouse.upsert(OBSERVATIONS, batch_df)
    (superseded_file,) = warehouse.unused_files(OBSERVATIONS)
    assert Path(superseded_file).parent.name == f"obs_date={DAYS[0]}"


def test_fully_tombstoned_partition_stays_empty_after_compaction(spark, warehouse):
    metrics_df = make_daily_metrics_df(spark, steps=[5])
    warehouse.create(DETAILED_METRICS, metrics_df)
    warehouse.upsert(DETAILED_METRICS, metrics_df.withColumn("is_withdrawn", lit(True)))
    warehouse.compact(DETAILED_METRICS)
    assert warehouse.read(DETAILED_METRICS).isEmpty()
    assert len(warehouse.unused_files(DETAILED_METRICS)) == 2
