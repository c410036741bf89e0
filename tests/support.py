"""Helpers for building test data and comparing results."""

import json
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager, redirect_stdout
from datetime import UTC, date, datetime, timedelta
from io import StringIO
from pathlib import Path
from unittest.mock import patch
from urllib.parse import unquote, urlparse

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulselake.sources.tables import (
    DETAILED_METRICS,
    OBSERVATIONS,
    PAYLOADS,
    USERS,
    Table,
)
from pulselake.sources.warehouse import Warehouse

NOW = datetime(2025, 6, 10, 12, tzinfo=UTC)
TODAY = NOW.date()


def at(text: str) -> datetime:
    """Parse an ISO string without a time zone as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def days_ago(days: int) -> date:
    return TODAY - timedelta(days=days)


def make_arrow_table(schema: str | Table, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the given schema, padding short rows with nulls."""
    ddl = schema.schema if isinstance(schema, Table) else schema
    arrow_schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(
    spark: SparkSession, schema: str | Table, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def as_json(value: object) -> str | None:
    """Serialize to JSON, passing strings and None through so tests can supply malformed JSON."""
    return value if value is None or isinstance(value, str) else json.dumps(value)


def make_reading(
    name, value, ts="2025-06-09", user=1, data_type=None, created=None, delivery=None
):
    """Build an observation row; ``data_type`` defaults to the first segment of ``name``."""
    data_type = data_type or name.partition(".")[0]
    return (
        user,
        at(ts),
        data_type,
        name,
        as_json(value),
        created and at(created),
        delivery,
    )


def make_feed_row(feed_id, *args, **kwargs):
    """Build a feed row from ``feed_id`` and the arguments of :func:`make_reading`."""
    return feed_id, *make_reading(*args, **kwargs)[:-1]


def payload(
    payload_id, data_type, document, day="2025-06-09", user=1, fetched="2025-06-10"
):
    return payload_id, user, day, data_type, as_json(document), at(fetched)


def observations(spark: SparkSession, *rows: Sequence) -> DataFrame:
    return frame(spark, OBSERVATIONS, rows)


def make_payloads_df(spark: SparkSession, *rows: Sequence) -> DataFrame:
    return frame(spark, PAYLOADS, rows)


def make_users_df(spark: SparkSession, *user_ids: int) -> DataFrame:
    # The email addresses are synthetic.
    return frame(spark, USERS, [(user, f"user{user}@example.com") for user in user_ids])


def make_series_rows(
    user: int = 1, last_day: date = TODAY, **series: Sequence
) -> list[tuple]:
    """Build daily metric rows for consecutive days ending on ``last_day``; None skips a day."""
    return [
        (user, last_day - timedelta(days=days_back), name, float(value))
        for name, values in series.items()
        for days_back, value in enumerate(reversed(values))
        if value is not None
    ]


def make_daily_metrics_df(spark: SparkSession, **series: Sequence) -> DataFrame:
    return frame(spark, DETAILED_METRICS, make_series_rows(**series))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns of a small DataFrame as sorted tuples, with nulls last."""
    table = _sort_table(df.select(*columns or "*").toArrow())
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_single_record(df: DataFrame) -> dict:
    (record,) = collect_dicts(df)
    return record


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_on_write(
    method: str, table: Table, after: bool = False
) -> AbstractContextManager:
    """Patch a Warehouse method to raise SimulatedCrash before or ``after`` writing to ``table``."""
    original_write = getattr(Warehouse, method)

    def write_with_crash(warehouse, target, *args, **kwargs):
        if target is not table:
            return original_write(warehouse, target, *args, **kwargs)
        if after:
            original_write(warehouse, target, *args, **kwargs)
        raise SimulatedCrash

    return patch.object(Warehouse, method, write_with_crash)


def list_data_files(directory: str) -> dict[str, int]:
    """Map the relative path of each Parquet file under ``directory`` to its modification time."""
    files = Path(directory).rglob("*.parquet")
    return {str(file.relative_to(directory)): file.stat().st_mtime_ns for file in files}


def delete_files(files: Iterable[str]) -> None:
    """Delete files created by a test, simulating a warehouse owner's cleanup of unused files."""
    for file in files:
        Path(unquote(urlparse(file).path)).unlink()


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_duckdb(snapshot: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(snapshot).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df: DataFrame, snapshot: str, statement: str) -> None:
    assert_same_table(df.toArrow(), run_duckdb(snapshot, statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point error."""
    assert _get_column_types(actual) == _get_column_types(expected)
    actual, expected = _sort_table(actual), _sort_table(expected)
    min_rows = min(len(actual), len(expected))
    row_matches = np.all(
        list(
            map(_compare_values, actual[:min_rows].columns, expected[:min_rows].columns)
        ),
        0,
    )
    if not row_matches.all():
        first_mismatch = int(row_matches.argmin())
        actual_row, expected_row = (
            table.slice(first_mismatch, 1).to_pylist() for table in (actual, expected)
        )
        raise AssertionError(
            f"first difference:\n  got    {actual_row}\n  wanted {expected_row}"
        )
    assert len(actual) == len(expected)


def _compare_values(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_floating(actual.type):
        equal = np.isclose(actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-9)
    else:
        equal = pc.equal(actual, expected.cast(actual.type)).fill_null(False).to_numpy()
    return equal | pc.and_(actual.is_null(), expected.is_null()).to_numpy()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the scalar columns, with floats last so rounding errors do not reorder rows."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
