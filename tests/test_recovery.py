"""Tests that jobs write the same rows when Spark recomputes stages after losing shuffle output."""

import pytest

from pulselake.queries import loading
from tests.faults import losing_shuffle_output
from tests.support import assert_same_table


@pytest.mark.parametrize(
    "query", [loading.ingest_payloads, loading.upsert_observations]
)
def test_lost_shuffle_output_does_not_change_written_rows(spark, sample, query):
    with losing_shuffle_output(spark):
        recovered = query(spark, sample).toArrow()
    assert_same_table(recovered, query(spark, sample).toArrow())
