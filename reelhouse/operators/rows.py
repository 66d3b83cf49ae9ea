"""Skew-aware helpers for selecting, deduplicating and joining rows."""

import datetime as dt
import functools
import math
import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# One task can sort this many landing rows in about 100 MB, without spilling.
ROWS_PER_TASK = 500_000

# Salted keys are hash-partitioned, so each task needs several to balance the partition sizes.
_SHARES_PER_TASK = 10


def fits_one_task(n_rows: int) -> bool:
    """Return whether ``n_rows`` rows can be sorted in a single task, without repartitioning."""
    return n_rows <= ROWS_PER_TASK


def repartition_by_size(rows: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count to the estimated ``n_rows``.

    The session's shuffle partition count doesn't grow with the data, and adaptive execution
    coalesces partitions by compressed size, which is a fraction of the memory needed to sort them.
    """
    if fits_one_task(n_rows):
        return rows.repartition(*keys)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        n_cores * math.ceil(n_rows / ROWS_PER_TASK / n_cores), *keys
    )


def top(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, with their one-based row number in ``rank_col``.

    For ``n`` up to 1,000, Spark also applies the limit before the shuffle, so each task writes at
    most ``n`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ranked_df = rows.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)
    return ranked_df.withColumn(rank_col, F.col(rank_col).cast("bigint"))


def prefilter_top_n(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    id_col: str,
    key_counts: Sequence[int],
) -> DataFrame:
    """Return a superset of the top ``n`` rows per key that is small enough for ``top``.

    With many keys, the map-side limit in ``top`` drops few rows, and the rest are sorted in the
    session's shuffle partitions. If those would be too large, the keys are salted and each salted
    key is reduced to its top ``n`` rows in partitions of bounded size.

    Args:
        id_col: A column that uniquely identifies a row within its key.
        key_counts: The estimated row count of each key. Doesn't affect the result of ``top``.
    """
    n_rows = sum(key_counts)
    n_shuffled = sum(
        min(count, n * math.ceil(n_rows / ROWS_PER_TASK)) for count in key_counts
    )
    if fits_one_task(
        n_shuffled // int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ):
        return rows
    n_salts = math.ceil(_SHARES_PER_TASK * max(key_counts) / ROWS_PER_TASK)
    salted_df = rows.withColumn("_share", F.pmod(F.xxhash64(id_col), F.lit(n_salts)))
    salted_key = [*keys, "_share"]
    return top(
        repartition_by_size(salted_df, salted_key, n_rows),
        salted_key,
        order,
        n,
        "_place",
    ).drop("_share", "_place")


def first(rows: DataFrame, keys: Sequence[str], *order: Column | str) -> DataFrame:
    """Return the first row per key according to ``order``."""
    return top(rows, keys, order, 1, "_place").drop("_place")


def newest(rows: DataFrame, keys: Sequence[str], *recency_cols: str) -> DataFrame:
    """Return the latest row per key, ordered by ``recency_cols`` descending."""
    return first(rows, keys, *map(F.desc, recency_cols))


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, using null-safe equality.

    Adaptive execution broadcasts the table if it turns out to be small, and otherwise splits the
    skewed partitions of ``rows``. The latter requires the join to have its own shuffles. The
    null-safe condition guarantees that, even when an adjacent step groups by the same keys.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = functools.reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()),
    )
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def lookup_unsorted(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``lookup`` as a shuffle hash join.

    Use this for a narrow table that is much smaller than ``rows`` but grows with it. Each task
    builds a hash table from its partition of ``table`` and streams ``rows`` against it, so
    ``rows`` is neither sorted nor spilled.
    """
    return lookup(rows, table.hint("shuffle_hash"), keys, how)


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse them instead of recomputing them.

    Predicate pushdown inlines a projected expression into every filter pushed through the
    projection. A filter can't be pushed through the generator that produces the filtered column.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return functools.reduce(lambda left, right: left.unionByName(right), dfs)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    )
    return spark.range(1).select(*null_columns).limit(0)


def collect_distinct_dates(
    rows: DataFrame, date_col: str = "snapshot_date"
) -> list[dt.date]:
    """Collect a column's distinct dates, ascending. The result is bounded at one value per day."""
    return sorted(row[0] for row in rows.select(date_col).distinct().collect())
