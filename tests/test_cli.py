"""End-to-end CLI tests, from user registration to reporting."""

import pytest

from pulselake.cli import main
from pulselake.queries.daily import daily_steps
from pulselake.sources import landing, tables
from pulselake.sources.editions import get_current_edition_path
from pulselake.sources.warehouse import Warehouse
from tests.support import (
    list_data_files,
    delete_files,
    make_feed_row,
    frame,
    collect_single_record,
    payload,
    make_payloads_df,
    collect_sorted_tuples,
    make_users_df,
)

FEED = tables.OBSERVATION_FEED


@pytest.fixture
def run(spark, warehouse):
    def run_command(*args):
        common_args = [
            "--warehouse",
            warehouse.root,
            "--as-of",
            "2025-06-10T14:00+02:00",
        ]
        assert main([*common_args, *map(str, args)], spark) == 0

    return run_command


@pytest.fixture
def landed(spark, warehouse, tmp_path):
    """Register a user and return a landing directory with their steps and SpO2 payloads."""
    warehouse.create(tables.USERS, make_users_df(spark, 1))
    rows = [
        payload(1, "steps", [{"steps": 70}, {"steps": 30}]),
        payload(2, "spo2", {"avgSpo2": 96}),
    ]
    landing.write_landing(
        make_payloads_df(spark, *rows), tables.PAYLOADS, str(tmp_path / "payloads")
    )
    return tmp_path / "payloads"


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Register a user and return a landing directory with their heart rate and steps feed rows."""
    warehouse.create(tables.USERS, make_users_df(spark, 1))
    rows = [
        make_feed_row(1, "heart_rate.heartRate", {"value": 60}),
        make_feed_row(2, "steps.item_0", {"steps": 5}),
    ]
    landing.write_landing(frame(spark, FEED, rows), FEED, str(tmp_path / "feed"))
    return tmp_path / "feed"


def read_published_table(spark, output_dir, name):
    return spark.read.parquet(
        f"{get_current_edition_path(spark, str(output_dir))}/{name}"
    )


def test_new_warehouse_is_loaded_and_queried_end_to_end(
    spark, warehouse, run, tmp_path, capsys
):
    signups_dir, landing_dir, reports_dir = (
        str(tmp_path / name) for name in ("signups", "landed", "reports")
    )
    # The email address is synthetic.
    landing.write_landing(
        frame(spark, tables.SIGNUPS, [("sam@example.com",)]),
        tables.SIGNUPS,
        signups_dir,
    )
    run("start", "--user-buckets", "4")
    run("register-users", "--source", signups_dir)
    user_id = collect_single_record(warehouse.read(tables.USERS))["user_id"]
    steps_payload = payload(
        1, "steps", [{"steps": 12000}, {"steps": 345}], user=user_id
    )
    landing.write_landing(
        make_payloads_df(spark, steps_payload), tables.PAYLOADS, landing_dir
    )

    run("ingest", "--source", landing_dir, "--days-back", "1")
    assert warehouse.read(tables.OBSERVATIONS).isEmpty()
    run("request", "--user-id", str(user_id), "--days-back", "3")
    run("backfill", "--source", landing_dir)
    run("analytics")
    run("insights", "--output", reports_dir)
    statement = "SELECT metric_value FROM detailed_metrics WHERE metric_name = :name"
    run("sql", statement, "--parameters", '{"name": "steps"}')

    cards_df = spark.read.parquet(
        f"{get_current_edition_path(spark, reports_dir)}/kpi_summary"
    )
    card = collect_single_record(
        cards_df.filter("time_range = 'week' AND kpi = 'avg_steps'")
    )
    assert card["display_text"] == "12,345"
    assert "12345.0" in capsys.readouterr().out


def test_pages_and_queries_read_live_warehouse(
    spark, warehouse, run, landed, tmp_path, capsys
):
    run("ingest-and-publish", "--source", landed, "--output", tmp_path / "pages")
    assert collect_single_record(daily_steps(spark, warehouse.root))["steps"] == 100
    run("compact")
    run("unused-files")
    delete_files(capsys.readouterr().out.split())
    assert not [name for name in list_data_files(warehouse.root) if "update-" in name]
    run("pages", "--output", tmp_path / "pages")
    overview_df, detail_df = (
        read_published_table(spark, tmp_path / "pages", name)
        for name in ("overview", "detail")
    )
    assert collect_sorted_tuples(overview_df, "point_value") == [(100,)] * 3
    assert collect_sorted_tuples(detail_df, "mean_value") == [(96,)] * 3 + [(100,)] * 3


def test_rebuild_refresh_and_restore(spark, run, landed, tmp_path):
    run(
        "rebuild",
        "--source",
        landed,
        "--output",
        tmp_path / "rebuilt",
        "--max-items",
        1,
    )
    rebuilt_df = Warehouse(spark, str(tmp_path / "rebuilt")).read(tables.OBSERVATIONS)
    assert collect_sorted_tuples(rebuilt_df, "metric_name") == [
        ("spo2.avgSpo2",),
        ("steps.count",),
    ]
    run("request")
    run("refresh", "--source", landed, "--output", tmp_path / "cards")
    assert (
        collect_single_record(read_published_table(spark, tmp_path / "cards", "cards"))[
            "avg_steps"
        ]
        == 100
    )
    run("restore-lists", "--source", landed, "--output", tmp_path / "restored")
    assert read_published_table(spark, tmp_path / "restored", "cut_lists").isEmpty()


def test_bare_rows_are_loaded_migrated_and_validated(spark, run, landed, tmp_path):
    run("load-bare", "--source", landed)
    run("migrate-bare")
    run("validated-daily", "--output", tmp_path / "daily")
    assert (
        collect_single_record(
            read_published_table(spark, tmp_path / "daily", "validated_daily_metrics")
        )["avg_spo2"]
        == 96
    )
    date_args = ["--start-date", "2025-06-09", "--end-date", "2025-06-09"]
    run("quality-report", *date_args, "--output", tmp_path / "report")
    assert get_current_edition_path(spark, str(tmp_path / "report"))


def test_merged_feed_is_rolled_up(warehouse, run, feed):
    run("merge-feed", "--source", feed)
    run("build-rollup")
    run("refresh-rollup")
    assert (
        collect_single_record(warehouse.read(tables.HEART_RATE_HOURLY))[
            "avg_heart_rate"
        ]
        == 60
    )


@pytest.mark.parametrize(
    ("stream", "source", "table", "rows"),
    [
        ("ingest", "landed", tables.OBSERVATIONS, 4),
        ("analytics", "feed", tables.OBSERVATIONS, 2),
        ("daily-figures", "feed", tables.DAILY_FIGURES, 1),
        ("append-only-heart-rate", "feed", tables.HEART_RATE_TOTALS, 1),
        ("heart-rate", "feed", tables.HEART_RATE_HOURLY, 1),
        ("sliding-heart-rate", "feed", tables.HEART_RATE_HOURLY, 1),
        ("steps", "feed", tables.DAILY_STEPS, 1),
        ("validation", "feed", tables.FEED_ERROR_COUNTS, 2),
    ],
)
def test_each_stream_processes_backlog(
    request, warehouse, run, stream, source, table, rows
):
    source_dir = request.getfixturevalue(source)
    # Simulate a truncated JSON line.
    (source_dir / "torn.json").write_text('{"user_id": 1, "da')
    run("stream", stream, "--source", source_dir)
    assert warehouse.read(table).count() == rows
    assert collect_single_record(warehouse.read(tables.TORN_LINES))["file"].endswith(
        "/torn.json"
    )


def test_pending_ingest_cycles_are_processed_and_audited(
    spark, warehouse, run, landed, tmp_path
):
    run("cycles", "--source", landed, "--minutes", 7)
    run("daily-figures")
    run("audit", "--source", landed, "--output", tmp_path / "audit")
    assert collect_single_record(warehouse.read(tables.DAILY_FIGURES))["steps"] == 100
    assert warehouse.read(tables.USER_ANALYTICS).count() == 3
    fetches_df = read_published_table(spark, tmp_path / "audit", "fetches").filter(
        "answered_days = 1"
    )
    assert collect_sorted_tuples(fetches_df, "data_type", "missing_days") == [
        ("spo2", 6),
        ("steps", 6),
    ]
    assert collect_sorted_tuples(
        read_published_table(spark, tmp_path / "audit", "lines"), "stored_rows"
    ) == [(1,), (3,)]


def test_failed_job_returns_nonzero_exit_code(spark, warehouse, tmp_path):
    date_args = ["--start-date", "2025-06-01", "--end-date", "2025-06-02"]
    args = [
        "--warehouse",
        warehouse.root,
        "quality-report",
        *date_args,
        "--output",
        str(tmp_path),
    ]
    assert main(args, spark) == 1
