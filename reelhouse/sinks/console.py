"""Console sink for previewing a job's output."""

import contextlib
import sys

from pyspark.sql import DataFrame


def show(df: DataFrame, n_rows: int = 20) -> None:
    """Print untruncated rows to stderr alongside the logs, leaving stdout free for the caller."""
    with contextlib.redirect_stdout(sys.stderr):
        df.show(n_rows, truncate=False)
