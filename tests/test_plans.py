"""Tests for the query plan properties that the jobs rely on at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, floor, lit, row_number, spark_partition_id, when

from pulselake.jobs import dashboard
from pulselake.jobs.dashboard import publish_pages
from pulselake.operators import (
    daily,
    documents,
    fetch_requests,
    ranges,
    screening,
    series,
    shredding,
    validation,
    versions,
)
from pulselake.plans import joins, ordering, reuse
from pulselake.queries.analytics import analytics_document
from pulselake.queries.quality import validate_with_rule_table
from pulselake.sources import landing
from pulselake.sources.snapshot import Snapshot
from pulselake.sources.tables import (
    FETCH_TRIGGERS,
    OBSERVATION_FEED,
    OBSERVATIONS,
    PAYLOADS,
)
from tests.support import (
    NOW,
    TODAY,
    assert_same_table,
    frame,
    observations,
    payload,
    make_payloads_df,
    get_query_plan,
    make_reading,
    collect_sorted_tuples,
)


def get_plan_operators(df) -> list[str]:
    """Return the physical plan's operator names, from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.fixture(scope="module")
def snapshot(spark, sample):
    return Snapshot(spark, sample)


@pytest.fixture(scope="module")
def stored(snapshot):
    return snapshot.working_copy(OBSERVATIONS).read(OBSERVATIONS)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows belong to user 0."""
    user_id = when(col("id") % 3 == 0, 0).otherwise(col("id") % 50)
    return spark.range(6000).withColumn("user_id", user_id)


def test_daily_values_prune_dates_types_and_columns_in_one_scan(stored):
    plan = get_query_plan(ranges.daily_values(stored, NOW))
    (schema,) = re.findall(r"ReadSchema: .*", plan)
    assert "created_at" not in schema
    assert re.search(r"PartitionFilters: .*obs_date#\d+ >= 2025-03-12", plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(ts.*In\(data_type", plan)


def test_read_after_upsert_prunes_partitions_and_shuffles_only_updated_keys(
    spark, warehouse
):
    warehouse.upsert(OBSERVATIONS, observations(spark, make_reading("a.b", 1)))
    df = warehouse.read(OBSERVATIONS).filter("obs_date = DATE '2025-06-09'")
    assert len(re.findall(r"PartitionFilters: .*2025-06-09", get_query_plan(df))) == 2
    assert get_plan_operators(df).count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in get_plan_operators(df)


def test_ingest_and_backfill_prune_landing_partitions_by_date(spark, tmp_path):
    days = [
        "2025-06-03",
        "2025-06-04",
        "2025-06-04T01:00:00+02:00",
        "2025-06-11T01:00:00+02:00",
        "?",
    ]
    rows = [payload(payload_id, "spo2", 96, day) for payload_id, day in enumerate(days)]
    landing.write_landing(make_payloads_df(spark, *rows), PAYLOADS, str(tmp_path))
    # Deliberately corrupt: scanning this file would add a malformed record to the result.
    (tmp_path / "report_day=2025-06-03" / "broken.json").write_text("{")
    landing_df = landing.read_landing(spark, PAYLOADS, str(tmp_path))
    requests_df = fetch_requests.pending_requests(
        frame(spark, FETCH_TRIGGERS, [(1, 1, None, "pending", 7)])
    )
    ingest_df = screening.filter_recent_days(landing_df, TODAY, 7, or_undated=True)
    backfill_df = fetch_requests.covered_payloads(landing_df, requests_df, TODAY)
    assert all(
        re.search(r"PartitionFilters: .*report_day", get_query_plan(df))
        for df in (ingest_df, backfill_df)
    )
    assert collect_sorted_tuples(ingest_df, "payload_id") == [(1,), (3,), (4,)]
    assert collect_sorted_tuples(backfill_df, "payload_id") == [(1,), (3,)]


def with_scan_counter(df):
    """Return an equivalent DataFrame and an accumulator that counts its scanned rows."""
    scan_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            scan_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), scan_counter


def test_daily_values_and_observed_periods_share_one_scan(spark):
    df, scan_counter = with_scan_counter(
        observations(
            spark,
            make_reading("spo2.value", {"value": 96}),
            make_reading("floors.up", 1, user=2),
        )
    )
    values_df, periods_df = ranges.values_and_periods(df, NOW)
    assert (values_df.count(), periods_df.count(), scan_counter.value) == (1, 6, 2)


def test_dashboard_pages_share_one_scan_across_ranges(spark, tmp_path):
    steps_row = make_reading("steps.item_0", {"steps": 5}, "2025-06-01")
    df, scan_counter = with_scan_counter(
        observations(spark, make_reading("spo2.value", {"value": 96}), steps_row)
    )
    pages = publish_pages(df, NOW, str(tmp_path))
    assert (pages["overview"].count(), pages["detail"].count(), scan_counter.value) == (
        2,
        5,
        2,
    )


def test_document_flattening_uses_no_python_udfs(spark, sample):
    assert not [
        op
        for op in get_plan_operators(analytics_document(spark, sample))
        if "Python" in op
    ]


def test_document_flattening_scales_partitions_with_period_count(
    spark, sample, monkeypatch
):
    monkeypatch.setattr(documents, "PERIODS_PER_TASK", 20)
    leaves_df = analytics_document(spark, sample)
    (num_partitions,) = set(
        re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_query_plan(leaves_df))
    )
    assert (
        int(num_partitions) * 20
        >= leaves_df.select("user_id", "time_range").distinct().count()
        > 100
    )


def test_rule_table_is_broadcast_only_within_size_limit(spark, sample, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "BroadcastHashJoin" in get_plan_operators(
        validate_with_rule_table(session, sample)
    )
    monkeypatch.setattr(validation, "MAX_RULE_TABLE_BYTES", 100)
    with pytest.raises(ValueError, match="too many"):
        validate_with_rule_table(session, sample)


def test_partial_aggregation_precedes_every_shuffle(snapshot, stored):
    latest_df = versions.get_latest_feed_rows(snapshot.read(OBSERVATION_FEED))
    for df in (daily.daily_metrics(stored), series.chart_points(stored), latest_df):
        operators = get_plan_operators(df)
        pre_shuffle_ops = [
            child for child, op in zip(operators, operators[1:]) if op == "Exchange"
        ]
        assert pre_shuffle_ops
        assert all(op.endswith(("Aggregate", "GroupLimit")) for op in pre_shuffle_ops)


def test_small_file_scans_add_no_shuffle(snapshot):
    assert "Exchange" not in get_plan_operators(
        snapshot.observations()
    ) + get_plan_operators(snapshot.read(PAYLOADS))


def test_shredding_and_validation_use_no_shuffle_or_python_udfs(snapshot, stored):
    parseable_df = reuse.checkpointed(
        screening.filter_parseable(snapshot.read(PAYLOADS))
    )
    for df in (shredding.shred(parseable_df), validation.validate(stored)):
        assert not [
            op for op in get_plan_operators(df) if "Exchange" in op or "Python" in op
        ]


def test_filtering_validation_results_does_not_reparse_json(stored):
    validated_df = validation.validate(stored)
    invalid_df = validated_df.filter("NOT is_valid AND user_id = 7")
    assert (
        get_query_plan(invalid_df).count("parseJson")
        == get_query_plan(validated_df).count("parseJson")
        > 0
    )
    assert "EqualTo(user_id,7)" in get_query_plan(invalid_df)


def test_trends_and_correlations_share_one_observations_scan(stored):
    documents_df = documents.build_period_documents(
        ranges.explode_by_range(ranges.daily_values(stored, NOW), NOW)
    )
    documents_df.collect()
    final_plan = get_query_plan(documents_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_broadcast_join(spark, skewed, how):
    users_df = spark.range(0, 50, 2).select(
        col("id").alias("user_id"), lit(1).alias("mark")
    )
    salted_df = joins.join_users(skewed, users_df, how, ["id"], broadcast_limit=10)
    assert "_salt" in get_query_plan(salted_df)
    assert_same_table(
        salted_df.toArrow(), joins.join_users(skewed, users_df, how, ["id"]).toArrow()
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.createDataFrame(skewed.toArrow())
    joined_df = joins.join_users(
        df, session.range(50).toDF("user_id"), "inner", ["id"], 0
    )
    sizes = [
        size
        for (size,) in collect_sorted_tuples(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert len(sizes) > 1 and max(sizes) < 1.2 * min(sizes)


def test_bucketed_preceding_count_matches_single_window(skewed):
    result_df = ordering.with_preceding_count(
        skewed, "user_id", ["id"], floor(col("id") / 70)
    )
    expected_count = row_number().over(Window.partitionBy("user_id").orderBy("id")) - 1
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        skewed.withColumn("count_before", expected_count)
    )


def test_surrogate_ids_are_unique_and_independent_of_partitioning(spark, skewed):
    existing_df = spark.range(100).toDF("new_id")
    original, repartitioned = (
        collect_sorted_tuples(
            ordering.with_surrogate_ids(df, "id", "new_id", existing_df), "new_id", "id"
        )
        for df in (skewed, skewed.repartition(5))
    )
    assert (
        original == repartitioned
        and len(dict(original)) == 6000
        and original[0][0] > 99
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        reuse.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_observed_days_use_one_shuffle_and_match_daily_metrics(stored):
    daily_df = daily.observed_days(
        stored.filter(col("data_type").isin(*daily.DAILY_TYPES))
    )
    assert get_plan_operators(daily_df).count(
        "Exchange"
    ) == 1 and "HashAggregate" in get_plan_operators(daily_df)
    assert_same_table(
        daily_df.drop("last_ts").toArrow(), daily.daily_metrics(stored).toArrow()
    )


def test_pages_aggregate_step_intervals_once_for_all_ranges(
    spark, tmp_path, monkeypatch
):
    checkpoints = []

    def record_checkpoint(df):
        checkpoints.append(reuse.checkpointed(df))
        return checkpoints[-1]

    monkeypatch.setattr(dashboard, "checkpointed", record_checkpoint)
    # The week starts at noon on this date. The last interval is null but still counts as recorded.
    values = [{"steps": 2}] * 79 + [None]
    intervals = [
        make_reading(f"steps.item_{index}", value, f"2025-06-03T{index // 4:02}:00")
        for index, value in enumerate(values)
    ]
    duplicates = [make_reading("spo2.value", {"value": 96})] * 2
    pages = publish_pages(
        observations(spark, *intervals, *duplicates), NOW, str(tmp_path)
    )
    assert [df.count() for df in checkpoints] == [4]
    assert collect_sorted_tuples(
        pages["overview"], "time_range", "point_value", "data_status"
    ) == [
        ("month", 158, series.COMPLETE_DATA),
        ("quarter", 158, series.COMPLETE_DATA),
        ("week", 62, series.PARTIAL_DATA),
    ]
    spo2_df = pages["detail"].filter("data_type = 'spo2'")
    assert collect_sorted_tuples(spo2_df, "mean_value", "point_count") == [(96, 2)] * 3


def test_updated_days_are_deduplicated_and_recomputed_in_one_shuffle(spark, warehouse):
    for value in (90, 95):
        warehouse.upsert(
            OBSERVATIONS,
            observations(spark, make_reading("spo2.value", {"value": value})),
        )
    updated_df = warehouse.read_days_of(
        OBSERVATIONS, warehouse.written_after(OBSERVATIONS, 1)
    )
    daily_df = daily.observed_days(updated_df)
    assert get_plan_operators(daily_df).count("Exchange") == 1
    assert collect_sorted_tuples(daily_df, "avg_spo2") == [(95,)]


def test_daily_metrics_diff_joins_before_unpivoting(spark):
    def build_daily_df(**values):
        rows = [
            make_reading(f"{name}.value", {"value": value})
            for name, value in values.items()
        ]
        return reuse.checkpointed(daily.daily_metrics(observations(spark, *rows)))

    diff_df = daily.diff_daily_metrics(
        build_daily_df(spo2=90, stress=9), build_daily_df(spo2=95, resting_hr=60)
    )
    assert [
        op for op in get_plan_operators(diff_df) if "Join" in op or op == "Generate"
    ] == [
        "SortMergeJoin",
        "Generate",
    ]
    assert collect_sorted_tuples(
        diff_df, "metric_name", "old_value", "new_value", "outcome"
    ) == [
        ("avg_spo2", 90, 95, "changed"),
        ("avg_stress", 9, None, "withdrawn"),
        ("resting_hr", None, 60, "added"),
    ]
