"""Tests for running a corpus report from the command line."""

from pulselake.llm.__main__ import main


def test_writes_report_as_parquet(spark, sample, sample_texts, tmp_path):
    main(["licenses", "--tables", sample, "--output", f"{tmp_path}/report"], spark)
    assert spark.read.parquet(f"{tmp_path}/report").count() == len(sample_texts)
