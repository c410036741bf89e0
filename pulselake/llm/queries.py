"""Predefined corpus reports over a directory of ``<table>.parquet`` exports.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label). Every report
except hard negatives returns one row per input row. Large outputs are replaced with digests so
that two runs or two implementations are cheap to compare.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_sort,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from pulselake.llm import personal_data, secret_scan
from pulselake.llm.batches import text_or_empty
from pulselake.llm.decontamination import find_contamination
from pulselake.llm.embedding_dedup import find_near_duplicate_vectors
from pulselake.llm.exact_dedup import IGNORE_WHITESPACE, find_exact_duplicates
from pulselake.llm.fill_in_middle import fill_in_middle, restore
from pulselake.llm.hard_negatives import mine_hard_negatives
from pulselake.llm.licenses import find_licenses
from pulselake.llm.near_dedup import find_near_duplicates
from pulselake.llm.piece_model import PieceModel
from pulselake.llm.sentence_pieces import encode_and_decode
from pulselake.llm.spans import Detector
from pulselake.llm.starter_examples import personal_data_examples, secret_examples
from pulselake.llm.token_counts import Tokenizer, count_tokens
from pulselake.llm.toxicity import (
    ToxicityModel,
    fit_toxicity,
    label_sentences,
    score_toxicity,
)
from pulselake.llm.warc import archive_inventory, write_archive
from pulselake.plans.reuse import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
ANCHOR_INTERVAL = 50


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_digests(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return each document's SentencePiece ``ids``, token count, and id and decoded-text digests."""
    model = PieceModel.load(model_path or get_tokenizer_path(PIECE_MODEL))
    return docs.select(
        "doc_id", encode_and_decode(model, "text").alias("coded")
    ).select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        _list_digest(col("coded.ids").cast("array<string>")).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
        "coded.ids",
    )


def sentence_piece_digests(
    spark: SparkSession, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode every document; report the token count and digests of both results."""
    return piece_digests(read_table(spark, sf_dir, "documents"), model_path).drop("ids")


def personal_data_spans(
    spark: SparkSession, sf_dir: str, detector: Detector | None = None
) -> DataFrame:
    """Report each document's PII spans, sorted by kind and then by position.

    If no ``detector`` is given, one is fitted on the starter examples.
    """
    detector = detector or personal_data.fit_pii_detector(personal_data_examples(spark))
    docs = read_table(spark, sf_dir, "documents")
    kinds = personal_data.KINDS
    base_kinds = personal_data.BASE_KINDS
    return _build_span_report(
        docs, detector, kinds, base_kinds, order=["rank", "start"]
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the count and spans of each document's words covered by benchmark 10-grams."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _list_digest(col("item_ids")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        _listed(col("spans"), "start", "end").alias("removal_spans"),
    )


def archived_pages(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC (to shared scratch by default) and list the records read back."""
    output_dir = output_dir or new_scratch_path(spark)
    write_archive(read_table(spark, sf_dir, "pages"), output_dir)
    return archive_inventory(spark, output_dir)


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's detected licenses, maximum template coverage and match spans."""
    docs = read_table(spark, sf_dir, "documents")
    return docs.select("doc_id", find_licenses("text").alias("found")).select(
        "doc_id",
        size("found").cast("long").alias("n_findings"),
        array_join(array_sort(array_distinct("found.license")), ",").alias("licenses"),
        array_max("found.coverage").alias("coverage"),
        _listed(col("found"), "license", "start", "end").alias("spans"),
    )


def secret_spans(
    spark: SparkSession, sf_dir: str, detector: Detector | None = None
) -> DataFrame:
    """Report each document's secret spans, sorted by position and then by kind.

    If no ``detector`` is given, one is fitted on the starter examples.
    """
    detector = detector or secret_scan.fit_secret_detector(secret_examples(spark))
    docs = read_table(spark, sf_dir, "documents")
    kinds = secret_scan.KINDS
    base_kinds = secret_scan.BASE_KINDS
    return _build_span_report(
        docs, detector, kinds, base_kinds, order=["start", "rank"]
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the longest in each group as kept."""
    rule = IGNORE_WHITESPACE
    digest = sha2(rule.content(text_or_empty("text")), 256)
    flagged_docs = find_exact_duplicates(
        read_table(spark, sf_dir, "documents"), rule, carry=digest
    )
    return flagged_docs.withColumnRenamed("carried", "text_sha256")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster (5-word shingles, weighted Jaccard >= 0.8)."""
    clusters = find_near_duplicates(read_table(spark, sf_dir, "documents"))
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents, excluding the 20% holdout set."""
    return fit_toxicity(label_sentences(docs, labels.filter(~_is_held_out())))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    scored = docs.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        score_toxicity(model, "text").alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def token_counts(
    spark: SparkSession,
    sf_dir: str,
    tokenizer_path: str | None = None,
    cache_dir: str | None = None,
    limit: int = TOKEN_LIMIT,
) -> DataFrame:
    """Report byte and token counts per document, using a new cache if ``cache_dir`` is not set."""
    counts = count_tokens(
        read_table(spark, sf_dir, "documents"),
        Tokenizer(tokenizer_path or get_tokenizer_path(COUNTING_TOKENIZER)),
        cache_dir or new_scratch_path(spark),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each vector's edge count (cosine similarity >= 0.95) and connected component."""
    return find_near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))


def infilling_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's fill-in-the-middle split, with output and restored-text digests."""
    docs = read_table(spark, sf_dir, "documents")
    examples = docs.select(
        "doc_id", fill_in_middle("text", col("doc_id")).alias("example")
    )
    return examples.select(
        "doc_id",
        col("example.n_units").alias("n"),
        "example.form",
        "example.prefix_chars",
        "example.middle_chars",
        sha2("example.output", 256).alias("output_sha256"),
        sha2(restore("example.output", col("example.form")), 256).alias(
            "restored_sha256"
        ),
    )


def mine_training_triplets(
    embeddings: DataFrame, anchor_interval: int = ANCHOR_INTERVAL
) -> DataFrame:
    """Mine positives and hard negatives from all rows for each anchor.

    Anchors are the rows whose id is a multiple of ``anchor_interval``.
    """
    return mine_hard_negatives(embeddings, col("vec_id") % anchor_interval == 0)


def hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``mine_training_triplets`` on the ``embeddings`` table."""
    return mine_training_triplets(read_table(spark, sf_dir, "embeddings"))


def _build_span_report(
    docs: DataFrame,
    detector: Detector,
    kinds: Sequence[str],
    base_kinds: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Report counts and a digest of the base spans, plus all spans as ``kind:start:end``.

    Base spans cover the full pattern match, so an assignment's span starts at the variable name.
    ``order`` lists the span sort keys: ``start`` and ``rank`` (the kind's position in ``kinds``).
    """

    def to_sortable_struct(span: Column) -> Column:
        full_match = span.withField("start", span["match_start"])
        ranked = full_match.withField(
            "rank", array_position(lit(list(kinds)), span["kind"])
        )
        return struct(
            *(ranked[name].alias(name) for name in [*order, "end", "kind", "is_base"])
        )

    def count_base_spans(kind: str) -> Column:
        return size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    return (
        docs.select("doc_id", detector.scan("text").alias("scan"))
        .select(
            "doc_id",
            sort_array(transform("scan.spans", to_sortable_struct)).alias("spans"),
        )
        .withColumn("base", F.filter("spans", lambda span: span["is_base"]))
        .select(
            "doc_id",
            *(count_base_spans(kind).alias(f"n_{kind}") for kind in base_kinds),
            sha2(_listed(col("base"), "kind", "start", "end"), 256).alias(
                "base_sha256"
            ),
            _listed(col("spans"), "kind", "start", "end").alias("spans"),
        )
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _list_digest(strings: Column) -> Column:
    return sha2(array_join(strings, ","), 256)


def _listed(spans: Column, *fields: str) -> Column:
    """Serialize spans as a comma-separated string, joining the given fields of each with colons."""
    items = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(items, ",")
