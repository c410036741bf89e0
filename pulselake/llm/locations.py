"""Convert Spark file system paths to URIs that PyArrow can open inside a task."""

from pyspark.sql import SparkSession

from pulselake.sources import files


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI with a PyArrow-compatible scheme."""
    return files.qualify_path(spark, path).replace("s3a://", "s3://", 1)
