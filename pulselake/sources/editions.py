"""Atomic publishing of multi-part reports, so readers always see the complete output of one run.

Each run writes a new numbered version (an *edition*) under the report directory, then writes a
commit marker. The latest edition with a marker is the current report. A rerun therefore replaces
the report atomically, an interrupted run leaves it unchanged, and existing files are never deleted.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from pulselake.sources import files

_EDITION_DIGITS = 8
_EDITION_GLOB = "edition-" + "[0-9]" * _EDITION_DIGITS
_PUBLISHED_MARKER = "_PUBLISHED"


@contextmanager
def new_edition(spark: SparkSession, report_dir: str) -> Iterator[str]:
    """Yield the path for a new edition and publish it if the block exits without an error."""
    edition_numbers = [
        int(path[-_EDITION_DIGITS:])
        for path in files.find(spark, f"{report_dir}/{_EDITION_GLOB}")
    ]
    edition_dir = (
        f"{report_dir}/edition-{max(edition_numbers, default=0) + 1:0{_EDITION_DIGITS}}"
    )
    yield edition_dir
    files.touch(spark, f"{edition_dir}/{_PUBLISHED_MARKER}")


def get_current_edition_path(spark: SparkSession, report_dir: str) -> str:
    """Return the directory of the latest published edition."""
    marker_paths = files.find(
        spark, f"{report_dir}/{_EDITION_GLOB}/{_PUBLISHED_MARKER}"
    )
    if not marker_paths:
        raise FileNotFoundError(f"nothing has been published in {report_dir}")
    return max(marker_paths).removesuffix(f"/{_PUBLISHED_MARKER}")
