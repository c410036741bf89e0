"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from functools import cache

from py4j.java_gateway import JavaClass, JVMView
from pyspark.sql import DataFrame, SparkSession


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, including hidden paths."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    file_util = _java_class(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    return _as_strings(spark, file_util.stat2Paths(file_system.globStatus(path)))


def list_input_files(df: DataFrame) -> list[str]:
    """Return a DataFrame's input files, fetched in bulk to avoid one Py4J call per file."""
    return _as_strings(df.sparkSession, df._jdf.inputFiles())


def get_input_size_bytes(df: DataFrame) -> int:
    """Return the total input size from Spark's file listing. ``df`` must be a plain file scan."""
    return int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute URI, falling back to the session's default file system."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def touch(spark: SparkSession, file_path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, path = _get_filesystem_and_path(spark, file_path)
    file_system.createNewFile(path)


def _get_filesystem_and_path(spark: SparkSession, location: str) -> tuple:
    path = _java_class(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _as_strings(spark: SparkSession, paths: object) -> list[str]:
    if paths is None:
        return []
    joined = (
        _java_class(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return joined.split("\0") if joined else []


@cache
def _java_class(jvm: JVMView, name: str) -> JavaClass:
    return getattr(jvm, name)
