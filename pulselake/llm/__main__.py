"""Run one corpus report over a folder of tables and write it as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pulselake.llm import queries
from pulselake.session import build_session

REPORTS = {
    "sentence-pieces": queries.sentence_piece_digests,
    "personal-data": queries.personal_data_spans,
    "contamination": queries.benchmark_contamination,
    "archive": queries.archived_pages,
    "licenses": queries.license_findings,
    "secrets": queries.secret_spans,
    "exact-duplicates": queries.exact_duplicates,
    "near-duplicates": queries.near_duplicates,
    "toxicity": queries.toxicity_scores,
    "token-counts": queries.token_counts,
    "near-duplicate-embeddings": queries.near_duplicate_embeddings,
    "infilling": queries.infilling_examples,
    "hard-negatives": queries.hard_negatives,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the report specified in ``argv``."""
    parser = argparse.ArgumentParser(
        prog="python -m pulselake.llm", description=__doc__
    )
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument(
        "--tables", required=True, help="folder with one <table>.parquet per table"
    )
    parser.add_argument("--output", required=True, help="new folder to write to")
    args = parser.parse_args(argv)
    REPORTS[args.report](spark or build_session(), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
