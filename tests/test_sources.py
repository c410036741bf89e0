"""Tests for warehouse tables, landing directories, relational stores and SQL."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pulselake.queries.time_series import hourly_heart_rate
from pulselake.sources import landing
from pulselake.sources.editions import get_current_edition_path, new_edition
from pulselake.sources.snapshot import Snapshot
from pulselake.sources.sql import run_sql
from pulselake.sources.tables import OBSERVATIONS, PAYLOADS, USERS
from pulselake.sources.warehouse import UpdateThresholds, Warehouse
from tests.support import (
    SimulatedCrash,
    assert_same_table,
    at,
    list_data_files,
    days_ago,
    delete_files,
    frame,
    observations,
    payload,
    make_payloads_df,
    make_reading,
    collect_sorted_tuples,
    make_users_df,
)


def read_values_by_metric(warehouse):
    return dict(
        collect_sorted_tuples(warehouse.read(OBSERVATIONS), "metric_name", "value_json")
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_upsert_keeps_latest_version_before_and_after_compaction(
    spark, tmp_path, broadcast_rows
):
    warehouse = Warehouse(
        spark, str(tmp_path), UpdateThresholds(broadcast_rows=broadcast_rows)
    )
    other_day_row = make_reading("a.other", "stored", "2025-06-01")
    existing_rows = [
        make_reading(name, "stored", created="2025-06-09")
        for name in ("a.new", "a.old", "a.tie")
    ]
    warehouse.create(OBSERVATIONS, observations(spark, other_day_row, *existing_rows))
    untouched_partition = f"{warehouse.path(OBSERVATIONS)}/obs_date=2025-06-01"
    files_before = list_data_files(untouched_partition)

    created_at_by_name = {
        "new": "2025-06-10",
        "old": None,
        "tie": "2025-06-09",
        "unseen": None,
    }
    for value in ("superseded", "incoming"):
        rows = [
            make_reading(f"a.{name}", value, created=created_at)
            for name, created_at in created_at_by_name.items()
        ]
        warehouse.upsert(OBSERVATIONS, observations(spark, *rows))
    expected = {
        "a.new": "incoming",
        "a.old": "stored",
        "a.other": "stored",
        "a.tie": "incoming",
        "a.unseen": "incoming",
    }
    assert read_values_by_metric(warehouse) == expected
    assert warehouse.read(OBSERVATIONS).count() == len(expected)
    warehouse.compact(OBSERVATIONS)
    assert read_values_by_metric(warehouse) == expected
    delete_files(warehouse.unused_files(OBSERVATIONS))
    assert spark.read.parquet(warehouse.path(OBSERVATIONS)).count() == len(expected)
    assert files_before and list_data_files(untouched_partition) == files_before


def test_upserting_late_rows_across_ninety_days_rewrites_no_files(spark, warehouse):
    days = [days_ago(age).isoformat() for age in range(90)]
    existing_rows = [
        make_reading(name, "stored", day)
        for day in days
        for name in ("a.kept", "a.late")
    ]
    warehouse.create(OBSERVATIONS, observations(spark, *existing_rows))
    files_before = list_data_files(warehouse.path(OBSERVATIONS))
    warehouse.upsert(
        OBSERVATIONS,
        observations(spark, *[make_reading("a.late", "late", day) for day in days]),
    )
    assert files_before.items() < list_data_files(warehouse.path(OBSERVATIONS)).items()
    counts_df = (
        warehouse.read(OBSERVATIONS).groupBy("metric_name", "value_json").count()
    )
    assert collect_sorted_tuples(counts_df) == [
        ("a.kept", "stored", 90),
        ("a.late", "late", 90),
    ]


def test_compacts_only_partitions_at_file_threshold(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), UpdateThresholds(files_per_partition=2))
    warehouse.upsert(
        OBSERVATIONS, observations(spark, make_reading("a.quiet", 0, "2025-06-01"))
    )
    for value in range(4):
        warehouse.upsert(
            OBSERVATIONS, observations(spark, make_reading("a.busy", value))
        )
    delete_files(warehouse.unused_files(OBSERVATIONS))
    file_prefixes = sorted(
        name.partition("-000")[0]
        for name in list_data_files(warehouse.path(OBSERVATIONS))
    )
    assert [prefix.removeprefix("obs_date=2025-06-") for prefix in file_prefixes] == [
        "01/update",
        "09/merged",
        "09/update",
    ]
    assert read_values_by_metric(warehouse) == {"a.busy": "3", "a.quiet": "0"}


def test_bucket_count_scales_with_input_size_when_no_tables_are_copied(
    spark, sample, monkeypatch
):
    monkeypatch.setattr("pulselake.sources.warehouse.BYTES_PER_USER_BUCKET", 100_000)
    assert Snapshot(spark, sample).working_copy().user_buckets > 1


def test_single_user_upsert_and_read_touch_only_one_bucket(spark, tmp_path):
    observations_df = observations(
        spark, *[make_reading("a.b", 1, user=user_id) for user_id in range(40)]
    )
    Warehouse.start(spark, str(tmp_path), user_buckets=4).create(
        OBSERVATIONS, observations_df
    )
    reopened = Warehouse(spark, str(tmp_path))
    files_before = list_data_files(reopened.path(OBSERVATIONS))

    reopened.upsert(OBSERVATIONS, observations(spark, make_reading("a.b", 2, user=7)))
    changed_files = (
        files_before.items() ^ list_data_files(reopened.path(OBSERVATIONS)).items()
    )
    bucket_df = reopened.read_buckets_of(OBSERVATIONS, make_users_df(spark, 7))
    assert (
        len(files_before) == 4
        and len({Path(file).parent for file, _ in changed_files}) == 1
    )
    assert (7, "2") in collect_sorted_tuples(bucket_df, "user_id", "value_json")
    assert bucket_df.count() < reopened.read(OBSERVATIONS).count() == 40
    with pytest.raises(FileExistsError):
        Warehouse.start(spark, str(tmp_path), user_buckets=8)


def test_reading_missing_table_or_recreating_existing_table_raises(spark, warehouse):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        warehouse.read(USERS)
    assert warehouse.open(USERS).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        warehouse.create(USERS, make_users_df(spark, 1))


def test_edition_is_published_atomically(spark, tmp_path):
    output_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        get_current_edition_path(spark, output_dir)

    def publish(user_id, crash=False):
        with new_edition(spark, output_dir) as edition_path:
            make_users_df(spark, user_id).write.parquet(f"{edition_path}/part")
            if crash:
                raise SimulatedCrash

    def read_published_user_ids():
        return collect_sorted_tuples(
            spark.read.parquet(f"{get_current_edition_path(spark, output_dir)}/part"),
            "user_id",
        )

    publish(1)
    with pytest.raises(SimulatedCrash):
        publish(2, crash=True)
    assert read_published_user_ids() == [(1,)]
    publish(3)
    assert read_published_user_ids() == [(3,)]


def test_landing_round_trip_preserves_payloads(spark, tmp_path):
    # These payload strings are synthetic.
    payload_texts = [None, "", "null", ' {"é": "\\u00e9\n\r\u2028', "\x00😀"]
    fetched_at = "2025-06-09T01:02:03.000004"
    rows = [
        payload(index, "hrv", text, fetched=fetched_at)
        for index, text in enumerate(payload_texts)
    ]
    landing.write_landing(make_payloads_df(spark, *rows), PAYLOADS, str(tmp_path))
    landed_df = landing.read_landing(spark, PAYLOADS, str(tmp_path))
    assert_same_table(
        landed_df.select(*PAYLOADS.columns).toArrow(),
        make_payloads_df(spark, *rows).toArrow(),
    )


def test_read_landing_includes_files_outside_date_partitions(spark, tmp_path):
    landing.write_landing(
        make_payloads_df(spark, payload(1, "hrv", {})), PAYLOADS, str(tmp_path)
    )
    (tmp_path / "flat.json").write_text('{"payload_id": 2}')
    assert collect_sorted_tuples(
        landing.read_landing(spark, PAYLOADS, str(tmp_path)), "payload_id"
    ) == [(1,), (2,)]


SCORES_SCHEMA = "id bigint, name string, score double"


def test_run_sql_binds_parameters_as_literals_and_propagates_errors(spark, warehouse):
    warehouse.create(USERS, make_users_df(spark, 1, 2))
    statement = "SELECT user_id FROM Users WHERE email = ?"
    assert collect_sorted_tuples(
        run_sql(warehouse, statement, ["user2@example.com"])
    ) == [(2,)]
    assert collect_sorted_tuples(run_sql(warehouse, statement, ["x' OR '1'='1"])) == []
    with pytest.raises(AnalysisException):
        run_sql(warehouse, "SELECT shoe_size FROM users")


def test_run_sql_resolves_tables_only_from_given_warehouse(spark, warehouse, tmp_path):
    warehouse.create(USERS, make_users_df(spark, 1))
    result_df = run_sql(warehouse, "SELECT user_id FROM IDENTIFIER(:t)", {"t": "users"})
    assert collect_sorted_tuples(result_df) == [(1,)]
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        run_sql(Warehouse(spark, str(tmp_path / "empty")), "SELECT * FROM users")
