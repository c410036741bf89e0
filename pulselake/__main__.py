"""CLI entry point for ``python -m pulselake`` and ``spark-submit``."""

import sys

from pulselake.cli import main

sys.exit(main())
