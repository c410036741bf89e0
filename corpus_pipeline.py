"""Prepare raw documents for training: filter, deduplicate, decontaminate and tokenize.

Each stage takes a session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Filter stages preserve all input columns,
regardless of their names. In every stage, null text is treated as empty, null ids sort last, and
empty input produces empty output. Duplicate rows get the same filter result, and the two
deduplication stages keep one of them. Long texts are never truncated.

Stages that use Python workers lower the session's Arrow batch size and do not restore it, because
their results are evaluated lazily. :func:`run` restores the original setting.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from pulselake.llm import decontamination, exact_dedup, near_dedup, toxicity
from pulselake.llm.queries import piece_digests, read_table, train_toxicity_model
from pulselake.plans.reuse import new_scratch_path

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4_000_000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_arrow_batch_limit(stage: Stage) -> Stage:
    """Decorate a stage to limit the session's Arrow batches to a few megabytes.

    Each batch is copied several times in off-heap memory. The batch size does not affect results.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_arrow_batch_limit
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop rows that score 0.5 or more."""
    training_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return toxicity.drop_toxic(docs, train_toxicity_model(training_docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace, and keep the longest document in each group."""
    return exact_dedup.drop_exact_copies(docs, exact_dedup.IGNORE_WHITESPACE)


@_with_arrow_batch_limit
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates."""
    return near_dedup.drop_near_copies(docs)


@_with_arrow_batch_limit
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark, since the surrounding text may leak answers."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


@_with_arrow_batch_limit
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, with digests of the ids and the decoded text."""
    return piece_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to shared scratch storage."""
    scratch_dir = new_scratch_path(spark)
    original_batch_bytes = spark.conf.get(ARROW_BATCH_SETTING)
    docs = read_table(spark, sf_dir, "documents")
    try:
        for name, stage in STAGES:
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
            docs = spark.read.parquet(f"{scratch_dir}/{name}")
    finally:
        spark.conf.set(ARROW_BATCH_SETTING, original_batch_bytes)
    return docs
