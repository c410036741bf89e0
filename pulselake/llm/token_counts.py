"""Cached token counting, so that each distinct text is encoded only once.

The cache is a Parquet directory of (content digest, count) rows, partitioned by tokenizer digest.
Each run anti-joins its content digests against that partition, encodes one text per missing
digest, and appends the new counts. The cache is append-only and a given key always has the same
count, so repeated or interrupted runs are safe.
"""

import hashlib
import json
import os
from collections.abc import Callable
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, sha2, unhex

from pulselake.llm.batches import map_texts, lengths_to_offsets, text_or_empty
from pulselake.llm.lookup import Lookup
from pulselake.llm.words import WordCache, split_before_spaces
from pulselake.plans.reuse import checkpointed
from pulselake.sources import files

_CACHE_SCHEMA = "content_digest binary, n_tokens long"
_ENCODE_BATCH_SIZE = 2048


class Tokenizer:
    """A tokenizer loaded from a tokenizers ``.json`` file or a sentencepiece ``.model`` file.

    No BOS, EOS or other special tokens are added, and truncation and padding are disabled.
    """

    def __init__(self, path: str):
        suffix = Path(path).suffix
        if suffix not in (".json", ".model"):
            raise ValueError(f"expected a .json or .model tokenizer file, got {path}")
        self._is_json = suffix == ".json"
        self._definition = Path(path).read_bytes()

    def digest(self) -> str:
        """Hash the tokenizer file and library version, since either can change the counts."""
        library = tokenizers if self._is_json else sentencepiece
        version = f"{library.__name__} {library.__version__}\n".encode()
        return hashlib.sha256(version + self._definition).hexdigest()

    def count(self, text: Column | str) -> Column:
        """Return a column of token counts, bypassing the Parquet cache."""
        counter_factory = _json_counter if self._is_json else _piece_counter
        return map_texts(partial(counter_factory, self._definition), "long", text)


def count_tokens(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    cache_dir: str,
    normalise: Callable[[Column], Column] = lambda text: text,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the content's ``n_bytes`` and ``n_tokens`` for each input row.

    The content is the text after replacing nulls with empty strings and applying ``normalise``.
    The same content is both hashed and encoded, so cached counts are always exact. Null ids and
    duplicate rows are preserved, long texts are not truncated, and empty input returns no rows.
    The cache supports only one writer per tokenizer at a time.
    """
    spark = docs_df.sparkSession
    partition_path = f"{cache_dir}/tokenizer_digest={tokenizer.digest()}"
    contents_df = docs_df.select(
        col(id_column).alias("doc_id"),
        normalise(text_or_empty(text_column)).alias("content"),
    ).withColumn("content_digest", unhex(sha2("content", 256)))
    doc_metadata_df = checkpointed(
        contents_df.select(
            "doc_id",
            "content_digest",
            octet_length("content").cast("long").alias("n_bytes"),
        )
    )
    digests_df = doc_metadata_df.select("content_digest").distinct()
    cached_counts_df = _read_cached_counts(spark, partition_path).hint("merge")
    cache_misses = Lookup(
        digests_df.join(cached_counts_df, "content_digest", "left_anti")
    )
    if cache_misses.size:
        if files.find(spark, partition_path):
            contents_df = cache_misses.narrowed(contents_df, "content_digest")
        deduplicated_df = contents_df.drop("doc_id").dropDuplicates(["content_digest"])
        cache_misses.join(deduplicated_df, "content_digest", "left_semi").select(
            "content_digest", tokenizer.count("content").alias("n_tokens")
        ).write.mode("append").parquet(partition_path)
    counts_lookup = Lookup(
        _read_cached_counts(spark, partition_path)
        .dropDuplicates(["content_digest"])
        .join(digests_df.hint("merge"), "content_digest", "left_semi")
    )
    doc_counts_df = counts_lookup.join(
        doc_metadata_df, "content_digest", spread_by="doc_id"
    )
    return doc_counts_df.select("doc_id", "n_bytes", "n_tokens")


def _read_cached_counts(spark: SparkSession, partition_path: str) -> DataFrame:
    if not files.find(spark, partition_path):
        return spark.range(0).select(
            lit(b"").alias("content_digest"), col("id").alias("n_tokens")
        )
    return spark.read.schema(_CACHE_SCHEMA).parquet(partition_path)


def _piece_counter(definition: bytes) -> Callable[[pa.Array], pa.Array]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=definition)
    return lambda texts: pa.array(
        [len(processor.encode(text)) for text in texts.to_pylist()], pa.int64()
    )


def _json_counter(definition: bytes) -> Callable[[pa.Array], pa.Array]:
    # Default to a single thread, since Spark allocates one core to this task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count(texts: pa.Array) -> pa.Array:
        batches = batched(texts.to_numpy(zero_copy_only=False), _ENCODE_BATCH_SIZE)
        encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
        return pa.array(
            [len(tokens) for batch in batches for tokens in encode(batch)], pa.int64()
        )

    if not _encodes_word_by_word(json.loads(definition)):
        return count
    word_cache = WordCache(count)

    def count_by_words(texts: pa.Array) -> pa.Array:
        words, offsets = split_before_spaces(texts)
        counts = word_cache(words.dictionary).take(words.indices).to_numpy()
        return pa.array(np.diff(lengths_to_offsets(counts)[offsets]))

    return count_by_words


def _encodes_word_by_word(config: dict) -> bool:
    """Return whether encoding each ``split_before_spaces`` word separately gives the same tokens."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            " " in token["content"] or token["rstrip"]
            for token in config.get("added_tokens", ())
        )
    )
