"""Load a backlog in consecutive batches, in its original arrival order."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The id of the empty batch used to initialize a table when there are no rows.
MIN_ROW_ID = -(1 << 63)


class IncrementalTable(Protocol):
    """A persisted table that is loaded incrementally from batches of landing rows."""

    def last_batch(self) -> int | None:
        """Return the id of the last fully merged batch."""

    def merge(self, landing_df: DataFrame, batch_id: int) -> None:
        """Merge a batch, skipping it if its id is at or below the last merged id."""


def split_into_batches(
    df: DataFrame, sequence_col: str, n_batches: int
) -> list[tuple[DataFrame, int]]:
    """Split ``df`` into up to ``n_batches`` similarly sized batches, each with its upper bound.

    ``sequence_col`` must be a non-null integer column; a batch's upper bound is its maximum value.
    Each batch is a range filter, so it reads only its own files. The boundaries depend on how the
    input is partitioned.
    """
    percentiles = [i / n_batches for i in range(1, n_batches)] or [1.0]
    split_points, max_value = df.agg(
        F.percentile_approx(sequence_col, percentiles, 100), F.max(sequence_col)
    ).first()
    upper_bounds = sorted({*split_points, max_value}) if split_points else []
    lower_filters = [F.lit(True), *(F.col(sequence_col) > end for end in upper_bounds)]
    return [
        (df.where(cond & (F.col(sequence_col) <= end)), end)
        for cond, end in zip(lower_filters, upper_bounds)
    ]


def merge_backlog(
    table: IncrementalTable, landing_df: DataFrame, n_batches: int = 1
) -> DataFrame:
    """Merge the rows not yet in the table, in ascending ``row_id`` order.

    A batch's id is its highest ``row_id`` and is committed atomically with its rows. An interrupted
    run therefore resumes from that high-water mark, even if the batch boundaries change.

    Returns:
        The last batch, which is empty if there was nothing to merge.
    """
    last_batch_id = table.last_batch()
    pending_df = (
        landing_df
        if last_batch_id is None
        else landing_df.where(F.col("row_id") > last_batch_id)
    )
    batches = split_into_batches(pending_df, "row_id", n_batches)
    if not batches and last_batch_id is None:
        batches = [(pending_df, MIN_ROW_ID)]
    for batch_df, batch_id in batches:
        table.merge(batch_df, batch_id)
    return batches[-1][0] if batches else pending_df
