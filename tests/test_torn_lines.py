"""Tests for ingesting landing files with corrupt records. All corruption is synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pulselake.jobs import ingest
from pulselake.sources import landing, tables
from pulselake.sources.warehouse import Warehouse
from pulselake.streaming.ingest import start_payload_ingest
from tests.support import NOW, crash_on_write, collect_sorted_tuples, make_users_df


def make_payload_line(payload_id, **overrides):
    record = {
        "payload_id": payload_id,
        "user_id": 1,
        "report_date": "2025-06-09",
        "data_type": "spo2",
        "payload": json.dumps({f"é{payload_id}": 96}, ensure_ascii=False),
        "fetched_at": "2025-06-10T00:00:00Z",
    }
    return json.dumps(record | overrides, ensure_ascii=False).encode()


def test_valid_line_requires_exactly_one_complete_record(spark, tmp_path):
    valid_line = make_payload_line(1)
    corrupt_lines = [valid_line[:length] for length in range(1, len(valid_line))]
    corrupt_lines += [
        valid_line + valid_line,
        valid_line[:30] + valid_line,
        valid_line + b" x",
        valid_line + b"}",
        b"[%b]" % valid_line,
    ]
    corrupt_lines += [
        b"null",
        b"7",
        b"{}",
        b"\0\0\0",
        make_payload_line("one"),
        make_payload_line(1, fetched_at="soon"),
    ]
    (tmp_path / "a.json").write_bytes(
        b"\n".join(
            [*corrupt_lines, b"", b" ", valid_line + b"\r", make_payload_line(2, new=1)]
        )
    )
    landed_df = landing.read_landing(spark, tables.PAYLOADS, str(tmp_path))
    assert collect_sorted_tuples(
        landed_df.filter(~landing.is_corrupt_record(landed_df)), "payload_id"
    ) == [(1,), (2,)]
    assert collect_sorted_tuples(
        landed_df.filter(landing.is_corrupt_record(landed_df)),
        "torn_line.text",
        "payload_id",
    ) == sorted((line.decode(errors="replace"), None) for line in corrupt_lines)


def test_streaming_and_batch_ingest_quarantine_same_lines_exactly_once(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    truncated_line = make_payload_line(2)[:40]
    landing_dir.mkdir()
    (landing_dir / "a.json").write_bytes(
        b"\n".join(
            [make_payload_line(1), truncated_line, truncated_line, make_payload_line(2)]
        )
    )
    (landing_dir / "b.json").write_bytes(
        b"\n".join(
            [make_payload_line(3, payload="{"), make_payload_line(4), truncated_line]
        )
    )
    batch_warehouse = Warehouse(spark, str(tmp_path / "batch"))
    for target_warehouse in (warehouse, batch_warehouse):
        target_warehouse.create(tables.USERS, make_users_df(spark, 1))

    def process_available():
        stream_df = landing.read_landing_stream(
            spark, tables.PAYLOADS, str(landing_dir), files_per_batch=1
        )
        start_payload_ingest(stream_df, warehouse).awaitTermination()

    with crash_on_write("append", tables.TORN_LINES, after=True), pytest.raises(
        StreamingQueryException
    ):
        process_available()
    process_available()
    ingest.run_ingest_cycle(
        batch_warehouse,
        landing.read_landing(spark, tables.PAYLOADS, str(landing_dir)),
        NOW,
    )
    for target_warehouse in (warehouse, batch_warehouse):
        quarantined_rows = collect_sorted_tuples(
            target_warehouse.read(tables.TORN_LINES), "file", "line_count"
        )
        assert [(Path(file).stem, count) for file, count in quarantined_rows] == [
            ("a", 2),
            ("b", 1),
        ]
        assert collect_sorted_tuples(ingest.get_line_outcomes(target_warehouse)) == [
            (1, "accepted", 1, None),
            (2, "accepted", 1, None),
            (3, "bad_json", 0, None),
            (4, "accepted", 1, None),
            *[(None, "torn_line", 0, truncated_line.decode())] * 3,
        ]
