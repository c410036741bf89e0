"""Tests for WARC bundles: lossless round trips, file format and random access."""

import io
import random
from datetime import UTC, datetime
from hashlib import sha256

import pytest
import zstandard

from pulselake.llm import queries
from pulselake.llm.queries_sql import ARCHIVED_PAGES
from pulselake.llm.seekable_zstd import SeekableReader, SeekableWriter
from pulselake.llm.warc import archive_inventory, read_archive, write_archive
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic payload that looks like the start of another WARC record.
FAKE_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"


def make_pages_df(spark, htmls):
    rows = [
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def test_report_matches_sql(spark, sample, tmp_path, either_join):
    duplicate_htmls = [
        "é" * 50,
        "x" * 99,
        "x" * 100,
        generate_text(1, 400_000),
        *EDGE_CASE_TEXTS,
    ] * 3 + ["hot" * 40] * 900
    extra_pages_df = make_pages_df(spark, duplicate_htmls).selectExpr(
        "-1 - page_id AS page_id", "url", "html"
    )
    pages_df = queries.read_table(spark, sample, "pages").union(extra_pages_df)
    with_conflicting_columns(pages_df).write.parquet(f"{tmp_path}/pages.parquet")
    assert_matches_sql(
        queries.archived_pages(spark, str(tmp_path)), str(tmp_path), ARCHIVED_PAGES
    )


def test_inventory_matches_brute_force_deduplication(spark, tmp_path, either_join):
    rng = random.Random(0)
    htmls = [rng.choice("aé") * rng.choice([49, 50, 99, 100, 101]) for _ in range(200)]
    htmls += EDGE_CASE_TEXTS * 2
    write_archive(make_pages_df(spark, htmls), str(tmp_path))
    payloads = [(html or "").encode() for html in htmls]
    expected = []
    for page_id, payload in enumerate(payloads):
        first_id = payloads.index(payload)
        record = (
            ("revisit", first_id)
            if len(payload) >= 100 and first_id < page_id
            else ("response", None)
        )
        expected.append((page_id, len(payload), sha256(payload).hexdigest(), *record))
    assert (
        sorted(map(tuple, archive_inventory(spark, str(tmp_path)).collect()))
        == expected
    )


def test_payloads_round_trip_across_frames_and_bundles(spark, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS,
        FAKE_WARC_RECORD,
        *(generate_text(seed, 100) for seed in range(200)),
    ]
    archive_dir = tmp_path / "an archive é"
    captured_at = datetime(2025, 6, 10, 12, tzinfo=UTC)
    write_archive(
        make_pages_df(spark, htmls),
        str(archive_dir),
        captured_at,
        frame_bytes=3000,
        bundle_bytes=6000,
    )
    records = collect_by_id(
        read_archive(spark, str(archive_dir)).selectExpr(
            "page_id", "payload", "unix_seconds(captured_at)"
        )
    )
    assert [records[page_id][1:] for page_id in range(len(htmls))] == [
        ((html or "").encode(), captured_at.timestamp()) for html in htmls
    ]
    bundles = [path.read_bytes() for path in archive_dir.glob("bundles/*.warc.zst")]
    assert len(bundles) > 8
    for bundle in bundles:
        reader = SeekableReader(io.BytesIO(bundle))
        frames = [reader.frame(index) for index in range(len(reader))]
        assert all(frame.startswith(b"WARC/1.1\r\n") for frame in frames)
        standard_reader = zstandard.ZstdDecompressor().stream_reader(
            bundle, read_across_frames=True
        )
        assert standard_reader.read() == b"".join(frames)


def test_record_lookup_skips_other_frames(spark, tmp_path):
    htmls = [generate_text(seed, 100) for seed in range(30)]
    write_archive(
        make_pages_df(spark, htmls).coalesce(1), str(tmp_path), frame_bytes=2000
    )
    (last_id,) = (
        read_archive(spark, str(tmp_path))
        .filter("page_id = 29")
        .select("record_id")
        .first()
    )
    (bundle,) = tmp_path.glob("bundles/*")
    # Deliberately corrupt the first frame and simulate an orphaned bundle from a failed attempt.
    bundle.write_bytes(bytes(100) + bundle.read_bytes()[100:])
    (tmp_path / "bundles/lost.warc.zst").write_bytes(b"cut off")
    record_ids_df = spark.createDataFrame(
        [(last_id,), ("unknown",), (None,)], "record_id string"
    )
    (record,) = read_archive(spark, str(tmp_path), record_ids_df).collect()
    assert record.payload == htmls[29].encode()


def test_handles_null_ids_invalid_urls_and_duplicate_rows(spark, tmp_path):
    html = "p" * 100
    rows = [
        (None, None, html),
        (7, "a b\r\nX: é", html),
        (7, "a b\r\nX: é", html),
        (8, "", html),
    ]
    write_archive(spark.createDataFrame(rows, PAGES_SCHEMA), str(tmp_path))
    urls = {
        row.page_id: row.url for row in read_archive(spark, str(tmp_path)).collect()
    }
    assert urls == {None: "about:blank", 7: "a%20b%0D%0AX:%20%C3%A9", 8: ""}
    digest = sha256(html.encode()).hexdigest()
    assert sorted(
        map(tuple, archive_inventory(spark, str(tmp_path)).collect()), key=str
    ) == [
        (7, 100, digest, "response", None),
        (7, 100, digest, "response", None),
        (8, 100, digest, "revisit", 7),
        (None, 100, digest, "revisit", 7),
    ]


def test_empty_table(spark, tmp_path):
    write_archive(make_pages_df(spark, []), str(tmp_path))
    assert archive_inventory(spark, str(tmp_path)).collect() == []


def test_seek_table_layout():
    stream = io.BytesIO()
    writer = SeekableWriter(stream)
    writer.add_frame(b"abc")
    frame_size = stream.tell()
    writer.finish()
    expected = f"5e2a4d18 11000000 {frame_size:02x}000000 03000000 01000000 00 b1ea928f"
    assert stream.getvalue()[frame_size:] == bytes.fromhex(expected)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(stream.getvalue()[:-1]))
