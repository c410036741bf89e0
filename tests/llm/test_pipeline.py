"""End-to-end tests for the corpus pipeline, with a synthetic case for each stage."""

from contextlib import nullcontext

import pytest
import sentencepiece

import corpus_pipeline
from pulselake.llm import queries
from tests.faults import losing_shuffle_output
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)


def write_input_tables(spark, data_dir, rows, labels, benchmark_items):
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = spark.createDataFrame(benchmark_items, "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")


@pytest.mark.parametrize("conditions", [nullcontext, losing_shuffle_output])
def test_removes_only_duplicate_toxic_and_contaminated_documents(
    spark, tmp_path, conditions
):
    clean_texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(40)} | {
        None: generate_text(40, 50),
        41: " ",
    }
    clean_texts[42] = " ".join([clean_texts[0]] * 1000) + f" {clean_texts[1]}"
    # The insult is synthetic test data.
    toxic_texts = {
        doc_id: f"{generate_text(doc_id, 30)} dimwit. {generate_text(-doc_id, 30)}"
        for doc_id in range(100, 110)
    }
    benchmark_text = generate_text(500, 20)
    exact_duplicates = [
        (3, clean_texts[3]),
        (200, clean_texts[4].replace(" ", "", 9)),
        (201, None),
        (202, ""),
    ]
    overlapping_rows = [
        (300, apply_random_edits(clean_texts[5], 1, 2)),
        (400, f"{generate_text(400, 90)} {benchmark_text}"),
    ]
    labels = [(doc_id, 0) for doc_id in range(20)] + [
        (doc_id, 1) for doc_id in range(100, 108)
    ]
    rows = [
        *clean_texts.items(),
        *toxic_texts.items(),
        *exact_duplicates,
        *overlapping_rows,
    ]
    write_input_tables(spark, tmp_path, rows, labels, [(1, benchmark_text)])

    with conditions(spark):
        result_df = corpus_pipeline.run(spark, str(tmp_path))
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        queries.get_tokenizer_path(queries.PIECE_MODEL)
    )
    assert result_df.count() == len(clean_texts)
    assert {doc_id: row.ids for doc_id, row in collect_by_id(result_df).items()} == {
        doc_id: reference_tokenizer.encode(text) for doc_id, text in clean_texts.items()
    }


def test_empty_tables(spark, tmp_path):
    write_input_tables(spark, tmp_path, [], [], [])
    default_batch_bytes = spark.newSession().conf.get(
        corpus_pipeline.ARROW_BATCH_SETTING
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert spark.conf.get(corpus_pipeline.ARROW_BATCH_SETTING) == default_batch_bytes
