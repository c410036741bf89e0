"""Read and write WARC 1.1 archives as seekable Zstandard bundles with a record index.

An archive is a directory. ``bundles/*.warc.zst`` hold the records, a few hundred per frame, and the
Parquet table ``index`` maps each record id to its bundle, frame and offset within the frame.
Fetching a record therefore reads one seek table and one frame, regardless of archive size.

Each task attempt writes uniquely named bundles, and Spark commits the index rows of only one
attempt per task. Bundles from uncommitted attempts are never indexed or read. The directory must be
accessible to PyArrow on every executor, e.g. via ``hdfs://``, ``s3a://`` or a shared mount.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    format_string,
    length,
    lit,
    nullif,
    sha2,
    sort_array,
    struct,
)

from pulselake.llm.batches import buffers, iter_slices, text_or_empty
from pulselake.llm.locations import arrow_uri
from pulselake.llm.lookup import Lookup
from pulselake.llm.seekable_zstd import SeekableReader, SeekableWriter
from pulselake.plans.reuse import checkpointed

MIN_REVISIT_BYTES = 100
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30

_INDEX_SCHEMA = "record_id string, bundle string, frame long, offset long"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

# Maps each record column to its WARC header field.
_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "captured_at": "WARC-Date",
    "url": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "page_id": "Page-ID",
}
_RECORD_SCHEMA = pa.schema(
    {**dict.fromkeys(_FIELDS, pa.string()), "payload": pa.binary()}
)


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> None:
    """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    stored as a response and the others as revisits of it. Null ids sort last and the record id
    breaks ties; exact duplicate rows write the same record again. Null html is an empty payload.
    A null URL becomes ``about:blank``, and characters not allowed in a URI are percent-encoded.
    An oversized page gets its own frame, and other columns are ignored. An empty table produces
    an archive with no records. Raises an error if the archive already exists.
    """
    rows = pages.select(
        col("page_id").cast("long"),
        coalesce("url", lit("about:blank")).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("payload_digest", concat(lit("sha256:"), sha2("payload", 256)))
    rows = rows.withColumn("record_id", _record_id("page_id", "payload_digest", "url"))
    sort_key = struct(col("page_id").isNull(), "page_id", "record_id")
    originals = Lookup(
        rows.filter(length("payload") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.min(sort_key)["record_id"].alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    captured_at_utc = (captured_at or datetime.now(UTC)).astimezone(UTC)
    records = originals.join(
        rows, "payload_digest", "left", spread_by="record_id"
    ).withColumns(
        {
            "refers_to": nullif("original", "record_id"),
            "captured_at": lit(captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")),
        }
    )
    write_partition = partial(
        _write_bundles,
        arrow_uri(pages.sparkSession, archive_dir),
        frame_bytes,
        bundle_bytes,
    )
    records.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
        f"{archive_dir}/index"
    )


def read_archive(
    spark: SparkSession, archive_dir: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read an archive's records, optionally only those whose ``record_id`` is in ``record_ids``.

    The columns are ``record_type``, ``record_id``, ``captured_at``, ``url``, ``payload_digest``,
    ``refers_to``, ``page_id`` and ``payload``. A revisit has the id of its response in
    ``refers_to`` and a null payload. Each required frame is decompressed once.
    """
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{archive_dir}/index")
    if record_ids is not None:
        index = Lookup(record_ids.select("record_id")).join(
            index, "record_id", "left_semi"
        )
    # Index rows are tiny compared with their frames, so their partitions must not be coalesced.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    frames = (
        index.repartition(n_partitions, "bundle", "frame")
        .groupBy("bundle", "frame")
        .agg(sort_array(collect_list("offset")).alias("offsets"))
        .sortWithinPartitions("bundle", "frame")
    )
    schema = ", ".join([*(f"{column} string" for column in _FIELDS), "payload binary"])
    records = frames.mapInArrow(
        partial(_read_frames, arrow_uri(spark, archive_dir)), schema
    )
    return records.withColumns(
        {
            "page_id": col("page_id").cast("long"),
            "captured_at": col("captured_at").cast("timestamp"),
        }
    )


def archive_inventory(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List each record's ``page_id``, ``payload_bytes``, ``payload_digest``, type and ``refers_to``.

    Size and SHA-256 are computed from the payload as read back. A revisit uses the payload of the
    response it references, and ``refers_to`` is the page id of that response.
    """
    records = checkpointed(
        read_archive(spark, archive_dir).select(
            "record_id",
            "record_type",
            "page_id",
            col("refers_to").alias("response_id"),
            length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
        )
    )
    payload_columns = ["payload_bytes", "payload_digest"]
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop(*payload_columns)
    referenced_ids = Lookup(revisits.select("response_id").distinct())
    originals = referenced_ids.join(responses, "record_id", "left_semi").select(
        "record_id", *payload_columns, col("page_id").alias("refers_to")
    )
    resolved_revisits = Lookup(originals.distinct()).join(
        revisits, "response_id", "left", "record_id"
    )
    inventory = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return inventory.select("page_id", *payload_columns, "record_type", "refers_to")


def _record_id(*columns: str) -> Column:
    """Build a name-based version 8 UUID, so that record ids are deterministic across reruns."""
    digest = sha2(concat_ws("\n", *columns), 256)
    parts = [
        digest.substr(start, size)
        for start, size in [(1, 8), (9, 4), (14, 3), (18, 3), (21, 12)]
    ]
    return format_string("<urn:uuid:%s-%s-8%s-8%s-%s>", *parts)


def _write_bundles(
    archive_uri: str,
    frame_bytes: int,
    bundle_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, root = pyarrow.fs.FileSystem.from_uri(archive_uri)
    file_system.create_dir(f"{root}/bundles")
    frames = (
        batch[rows].to_pylist()
        for batch in batches
        for rows in iter_slices(buffers(batch["payload"])[1], frame_bytes)
    )
    for first_frame in frames:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        with file_system.open_output_stream(
            f"{root}/bundles/{bundle}", compression=None
        ) as stream:
            writer = SeekableWriter(stream)
            for records in chain([first_frame], frames):
                content, offsets = bytearray(), []
                for record in records:
                    offsets.append(len(content))
                    content += _serialise_record(record)
                yield pa.record_batch(
                    {
                        "record_id": [record["record_id"] for record in records],
                        "bundle": [bundle] * len(records),
                        "frame": [writer.add_frame(content)] * len(records),
                        "offset": offsets,
                    }
                )
                if stream.tell() >= bundle_bytes:
                    break
            writer.finish()


def _read_frames(
    archive_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = pyarrow.fs.FileSystem.from_uri(archive_uri)
    frames = (frame for batch in batches for frame in batch.to_pylist())
    for bundle, bundle_frames in groupby(frames, itemgetter("bundle")):
        with file_system.open_input_file(f"{root}/bundles/{bundle}") as file:
            reader = SeekableReader(file)
            for frame in bundle_frames:
                content = reader.frame(frame["frame"])
                records = [
                    _parse_record(content, offset) for offset in frame["offsets"]
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _serialise_record(record: dict) -> bytes:
    """Serialise a record as a WARC response, or as a revisit with only the HTTP header."""
    is_revisit = record["refers_to"] is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(record["payload"]),
    }
    block = _build_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else record["payload"]
    )
    values = record | {
        "record_type": "revisit" if is_revisit else "response",
        "url": quote(record["url"], safe=punctuation),
    }
    fields = {name: values[column] for column, name in _FIELDS.items()} | {
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _build_header("WARC/1.1", fields) + block + _BLANK_LINE


def _build_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_record(content: bytes, offset: int) -> dict:
    header_end = content.index(_BLANK_LINE, offset)
    version, *lines = content[offset:header_end].decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"no record starts at offset {offset} of the frame")
    fields = dict(line.split(": ", 1) for line in lines)
    block_start = header_end + len(_BLANK_LINE)
    block = content[block_start : block_start + int(fields["Content-Length"])]
    record = {column: fields.get(name) for column, name in _FIELDS.items()}
    if record["record_type"] == "response":
        record["payload"] = block.partition(_BLANK_LINE)[2]
    return record
