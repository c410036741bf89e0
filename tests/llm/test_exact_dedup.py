"""Tests for exact deduplication against SQL and brute force, including hash collisions."""

import random
import re
from dataclasses import replace
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql.functions import length

from pulselake.llm import queries
from pulselake.llm.exact_dedup import (
    EXACT_MATCH,
    drop_exact_copies,
    find_exact_duplicates,
)
from pulselake.llm.near_dedup import drop_near_copies
from pulselake.llm.queries_sql import EXACT_DUPLICATES
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_query_plan


def test_report_matches_sql(spark, sample_texts, tmp_path, either_join):
    long_text = generate_text(1, 300_000)
    texts = [
        *sample_texts.values(),
        *EDGE_CASE_TEXTS,
        "a b",
        "ab",
        "a\x0bb",
        "a\xa0b",
        long_text,
        f"{long_text}\n",
    ]
    rows = [
        *enumerate(texts),
        (None, "a  b"),
        (None, "x"),
        (-1, "twice"),
        (-1, "twice"),
    ]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    conn = duckdb.connect()
    conn.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
        "documents"
    )
    expected = conn.sql(EXACT_DUPLICATES)
    report_df = queries.exact_duplicates(spark, str(tmp_path))
    assert report_df.columns == expected.columns
    assert sorted(map(tuple, report_df.collect()), key=str) == sorted(
        expected.fetchall(), key=str
    )


def test_report_matches_brute_force(spark, tmp_path, either_join):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aé🙂 \t\x0b\xa0", k=rng.randrange(6))) for _ in range(600)
    ]
    texts += EDGE_CASE_TEXTS * 2
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    normalized_texts = [re.sub("[ \t-\r]", "", text or "") for text in texts]
    expected = []
    for doc_id, content in enumerate(normalized_texts):
        group = [
            other_id
            for other_id, other_content in enumerate(normalized_texts)
            if other_content == content
        ]
        canonical_id = max(group, key=lambda other_id: len(texts[other_id] or ""))
        digest = sha256(content.encode()).hexdigest()
        expected.append(
            (doc_id, canonical_id, len(group), doc_id == canonical_id, digest)
        )
    assert (
        sorted(map(tuple, queries.exact_duplicates(spark, str(tmp_path)).collect()))
        == expected
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, either_join):
    colliding_config = replace(EXACT_MATCH, content_hash=length)
    result_df = find_exact_duplicates(
        make_documents_df(spark, ["aa", "bb", "aa", "cc", "bb", "d"]), colliding_config
    )
    assert sorted(row[:4] for row in result_df.collect()) == [
        (0, 0, 2, True),
        (1, 1, 2, True),
        (2, 0, 2, False),
        (3, 3, 1, True),
        (4, 1, 2, False),
        (5, 5, 1, True),
    ]


def test_keeps_one_unmodified_row_per_group(spark, either_join):
    rows = [(7, "hot")] * 3 + [(doc_id, "hot") for doc_id in range(8, 3000)]
    rows += [(None, "no id"), (None, "no id"), (2, None), (3, ""), (4, "alone")]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    deduped_df = drop_exact_copies(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert deduped_df.exceptAll(docs_df).isEmpty()
    assert sorted((row[:2] for row in deduped_df.collect()), key=str) == [
        (2, None),
        (4, "alone"),
        (7, "hot"),
        (None, "no id"),
    ]


@pytest.mark.parametrize("either_join", ["salted"], indirect=True)
@pytest.mark.parametrize(
    ("drop", "share"), [(drop_exact_copies, 1), (drop_near_copies, 1 / 6)]
)
def test_dedup_shuffles_corpus_once_or_only_duplicates(
    spark, tmp_path, either_join, drop, share
):
    texts = [generate_text(seed % 200, 500) for seed in range(240)]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents")
    deduped_df = drop(spark.read.parquet(f"{tmp_path}/documents"))
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(200))
    shuffle_sizes = re.findall(
        r"ShuffleQueryStage .*sizeInBytes=([\d.]+) (\w+)", get_query_plan(deduped_df)
    )
    shuffle_bytes = sum(
        float(size) * 1024 ** ["B", "KiB", "MiB"].index(unit)
        for size, unit in shuffle_sizes
    )
    assert share <= shuffle_bytes / len("".join(texts).encode()) < 1.1 * share


def test_empty_table(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []
