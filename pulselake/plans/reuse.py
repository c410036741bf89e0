"""Reuse intermediate results without recomputation, in ways that tolerate executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="pulselake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/pulselake-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared checkpoint directory.

    The result survives executor loss and is unaffected when its source tables are overwritten.
    """
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind a sibling session's DataFrame to ``spark``, so later operations use its settings."""
    view = f"pulselake_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        ).select("*")
    finally:
        spark.catalog.dropGlobalTempView(view)


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream operations.

    Predicate pushdown inlines a projected expression wherever a filter references it, which would
    repeat a JSON parse many times. Producing the column with a generator (``explode``) prevents
    that, while filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, value).withColumn(name, explode(array(name)))
