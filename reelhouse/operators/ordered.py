"""Skew-aware row positions, running totals and exact medians per group.

A window sorts a whole group in one task, and Spark's ``median`` keeps it in that task's memory.
Non-skewed groups are handled that way, in one shuffle. Hot groups are range-partitioned by their
sort columns instead: windows run within each range, and one summary row per range provides the
offsets for the ranges that follow.

Every function here reads its input more than once, so it should be a scan or materialized.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.values import integer_divide
from reelhouse.operators.rows import lookup
from reelhouse.operators.skew import transform_with_skew_split
from reelhouse.sinks.scratch import save

ColumnNames = Sequence[str]
Measures = Mapping[str, Column]


def with_running_totals(
    rows: DataFrame, group: ColumnNames, order: ColumnNames, measures: Measures
) -> DataFrame:
    """Add ``<name>_before``, the sum over the group's preceding rows, and ``<name>_total``.

    Args:
        group: The grouping columns.
        order: Ascending sort columns that uniquely order the rows of a group.
        measures: The expressions to sum, keyed by output name.
    """
    return transform_with_skew_split(
        rows,
        group,
        ordinary=lambda ordinary_df: totals_in_windows(
            ordinary_df, group, order, measures
        ),
        hot=lambda hot_df: totals_in_ranges(hot_df, group, order, measures),
    )


def totals_in_windows(
    rows: DataFrame, group: ColumnNames, order: ColumnNames, measures: Measures
) -> DataFrame:
    """Compute ``with_running_totals`` for groups that are known to be small."""
    window = Window.partitionBy(*group).orderBy(*order)
    frames = {
        "before": window.rowsBetween(Window.unboundedPreceding, -1),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    totals = {
        f"{name}_{suffix}": F.coalesce(F.sum(measure).over(frame), F.lit(0))
        for name, measure in measures.items()
        for suffix, frame in frames.items()
    }
    return rows.withColumns(totals)


def totals_in_ranges(
    rows: DataFrame, group: ColumnNames, order: ColumnNames, measures: Measures
) -> DataFrame:
    """Compute ``with_running_totals`` for groups that are too large for one task."""
    # Spark resamples the range boundaries on each execution, so materialize the partitioning.
    partitioned_df = rows.repartitionByRange(*group, *order)
    ranged_df = save(partitioned_df.withColumn("_range", F.spark_partition_id()))
    keys = [*group, "_range"]
    sums = {f"_{name}": F.sum(measure) for name, measure in measures.items()}
    range_totals_df = totals_in_windows(
        ranged_df.groupBy(*keys).agg(
            *(total.alias(name) for name, total in sums.items())
        ),
        group,
        ["_range"],
        {name: F.col(name) for name in sums},
    )
    totals = {}
    for name in measures:
        totals[f"{name}_before"] = F.col(f"_{name}_before") + F.col(f"{name}_before")
        totals[f"{name}_total"] = F.col(f"_{name}_total")
    local_totals_df = totals_in_windows(ranged_df, keys, order, measures)
    return (
        lookup(local_totals_df, range_totals_df, keys)
        .withColumns(totals)
        .select(*rows.columns, *totals)
    )


def with_position(rows: DataFrame, group: ColumnNames, order: ColumnNames) -> DataFrame:
    """Add ``pos``, each row's zero-based position in its group."""
    return _counts_to_positions(
        with_running_totals(rows, group, order, {"rows": F.lit(1)})
    )


def with_preceding_values(
    rows: DataFrame,
    group: ColumnNames,
    order: ColumnNames,
    value_col: str,
    n: int,
    chunk_size: int = 50_000,
) -> DataFrame:
    """Add ``preceding``, an array of ``value_col`` from up to ``n`` rows directly before each row.

    Hot groups are processed in chunks that each overlap the previous chunk by ``n`` rows.
    """
    if n > chunk_size:
        raise ValueError("a chunk must be at least as long as the look back")

    def collect_preceding(df: DataFrame, keys: ColumnNames) -> DataFrame:
        frame = Window.partitionBy(*keys).orderBy(*order).rowsBetween(-n, -1)
        return df.withColumn("preceding", F.collect_list(value_col).over(frame))

    def collect_in_chunks(hot_df: DataFrame) -> DataFrame:
        primary_chunk, overlap_chunk = (
            integer_divide(F.col("pos") + offset, chunk_size) for offset in (0, n)
        )
        indexed_df = _counts_to_positions(
            totals_in_ranges(hot_df, group, order, {"rows": F.lit(1)})
        )
        chunked_df = indexed_df.withColumn(
            "_chunk", F.explode(F.sequence(primary_chunk, overlap_chunk))
        )
        windowed_df = collect_preceding(chunked_df, [*group, "_chunk"])
        return windowed_df.where(F.col("_chunk") == primary_chunk).drop("_chunk", "pos")

    return transform_with_skew_split(
        rows, group, lambda df: collect_preceding(df, group), collect_in_chunks
    )


def aggregate_with_median(
    rows: DataFrame,
    group: ColumnNames,
    value_col: str,
    median_col: str,
    *aggregates: Column,
) -> DataFrame:
    """Compute ``aggregates`` per group, plus the exact median of non-null ``value_col`` as ``median_col``."""

    def aggregate_in_memory(ordinary_df: DataFrame) -> DataFrame:
        return ordinary_df.groupBy(*group).agg(
            *aggregates, F.median(value_col).alias(median_col)
        )

    def aggregate_by_rank(hot_df: DataFrame) -> DataFrame:
        counts_df = hot_df.dropna(subset=value_col).groupBy(*group, value_col).count()
        ranked_df = totals_in_ranges(
            counts_df, group, [value_col], {"n": F.col("count")}
        )
        n_before = F.col("n_before")
        n_total = F.col("n_total")
        middle_df = ranked_df.where(
            (2 * n_before <= n_total) & (2 * (n_before + F.col("count")) >= n_total)
        )
        medians_df = middle_df.groupBy(*group).agg(F.avg(value_col).alias(median_col))
        return lookup(
            hot_df.groupBy(*group).agg(*aggregates), medians_df, group, "left"
        )

    return transform_with_skew_split(
        rows, group, aggregate_in_memory, aggregate_by_rank
    )


def array_median(values: Column) -> Column:
    """Return the median of a small numeric array, or null if it is empty."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    low, high = (
        F.get(sorted_values, F.shiftright(index, 1)) for index in (size - 1, size)
    )
    return (low + high) / 2


def _counts_to_positions(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumnRenamed("rows_before", "pos").drop("rows_total")
