"""Read and write the landing directories where collectors deliver payloads and feed rows.

An interrupted collector can leave a corrupt line: one that is not exactly one JSON record matching
the table schema with a non-null key. Corrupt lines never fail a read. Each becomes a row that is
null except for ``torn_line``, which holds the file path and raw text. Jobs quarantine these rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from pulselake.functions.times import report_time, utc_date
from pulselake.plans.reuse import with_column_evaluated_once
from pulselake.sources import files
from pulselake.sources.tables import PAYLOADS, Table

# Spark's default format truncates to milliseconds, but readings can differ by only microseconds.
JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
FILE_FORMATS = ("json", "parquet")

_JSON_READ_OPTIONS = {"timeZone": "UTC", "columnNameOfCorruptRecord": "refused"}


def write_landing(df: DataFrame, table: Table, landing_dir: str) -> None:
    """Append rows to a landing directory as JSON Lines.

    Payloads are partitioned by ``report_day``, their UTC report date. Payloads without a valid
    date go to the null partition.
    """
    partition_cols = (
        {"report_day": utc_date(report_time(col("report_date")))}
        if table is PAYLOADS
        else {}
    )
    rebalanced = (
        df.select(*table.columns)
        .withColumns(partition_cols)
        .hint("rebalance", *partition_cols)
    )
    rebalanced.write.partitionBy(*partition_cols).options(**JSON_WRITE_OPTIONS).json(
        landing_dir, mode="append"
    )


def read_landing(
    spark: SparkSession, table: Table, landing_dir: str, file_format: str = "json"
) -> DataFrame:
    """Read a landing directory using the table's declared schema.

    If all data is partitioned by ``report_day``, the result includes that column so date filters
    can prune partitions. Any other layout is scanned in full.
    """
    names = [
        path.rpartition("/")[2] for path in files.find(spark, f"{landing_dir}/[^_.]*")
    ]
    is_partitioned = bool(names) and all(
        name.startswith("report_day=") for name in names
    )
    source_format, schema = _get_format_and_schema(table, file_format)
    schema += ", report_day date" if is_partitioned else ""
    df = spark.read.load(
        landing_dir, source_format, schema, recursiveFileLookup=not is_partitioned
    )
    return _parse_json_lines(df, table) if file_format == "json" else df


def read_landing_stream(
    spark: SparkSession,
    table: Table,
    landing_dir: str,
    file_format: str = "json",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a landing directory as a stream using the table's declared schema."""
    reader = spark.readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.load(
        landing_dir,
        *_get_format_and_schema(table, file_format),
        recursiveFileLookup=True,
    )
    return _parse_json_lines(df, table) if file_format == "json" else df


def is_corrupt_record(df: DataFrame) -> Column:
    """Return a predicate for corrupt records, always false if ``df`` lacks ``torn_line``."""
    return col("torn_line").isNotNull() if "torn_line" in df.columns else lit(False)


def _get_format_and_schema(table: Table, file_format: str) -> tuple[str, str]:
    return {"json": ("text", "line string"), "parquet": ("parquet", table.schema)}[
        file_format
    ]


def _parse_json_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse each non-blank line as a JSON record.

    Spark's parser ignores trailing content, so a missing newline would silently drop the next
    record. To detect this, each line is wrapped in an object whose last field is its checksum.
    """
    line, parsed = col("line"), col("parsed")
    checksum = xxhash64(line)
    envelope = concat(lit('{"record":'), line, lit(',"seal":'), checksum, lit("}"))
    schema = f"record struct<{table.schema}>, seal bigint, refused string"
    is_valid = (
        (parsed["seal"] == checksum)
        & parsed["refused"].isNull()
        & parsed["record"].isNotNull()
    )
    for column in table.key:
        is_valid &= parsed["record"][column].isNotNull()

    non_blank_lines = lines.filter(line.rlike(r"\S")).withColumn(
        "file", col("_metadata.file_path")
    )
    parsed_lines = with_column_evaluated_once(
        non_blank_lines, "parsed", from_json(envelope, schema, _JSON_READ_OPTIONS)
    )
    corrupt_record = struct("file", make_valid_utf8(line).alias("text"))
    return parsed_lines.select(
        *[when(is_valid, parsed["record"][name]).alias(name) for name in table.columns],
        *lines.drop("line").columns,
        when(is_valid, None).otherwise(corrupt_record).alias("torn_line"),
    )
