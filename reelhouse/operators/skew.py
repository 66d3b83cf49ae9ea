"""Detect hot keys so that only they incur the cost of skew handling."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Transform = Callable[[DataFrame], DataFrame]

# A key with at most this many rows always fits in one task.
HOT_ROWS = 100_000

# A key with more rows than this is always hot, regardless of the table size.
MAX_ORDINARY_ROWS = 2_000_000

_BUCKETS = 1 << 16


def transform_with_skew_split(
    rows: DataFrame, keys: Sequence[str], ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply ``hot`` to skewed keys and ``ordinary`` to the rest, then union the results.

    The transforms must be equivalent. ``ordinary`` may process all rows of a key in one task;
    ``hot`` must not. All rows of a key go through the same transform.

    Key sizes are estimated by counting rows in a fixed number of hash buckets. This reads only the
    key columns, and the data shuffled and collected doesn't grow with key cardinality. If the
    buckets are large enough to mask a key above ``MAX_ORDINARY_ROWS``, rows are counted per key
    instead. ``rows`` is read more than once, so it should be a scan or materialized.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_BUCKETS))
    bucket_counts = dict(
        rows.groupBy(bucket).count().where(F.col("count") > HOT_ROWS).collect()
    )
    skew_threshold = 2 * sum(bucket_counts.values()) / _BUCKETS
    hot_buckets = [
        bucket_id
        for bucket_id, count in bucket_counts.items()
        if count > skew_threshold
    ]
    if skew_threshold > MAX_ORDINARY_ROWS:
        key_counts_df = rows.groupBy(*keys).agg(F.count("*").alias("_n_rows"))
        key_counts_df = key_counts_df.where(F.col("_n_rows") > MAX_ORDINARY_ROWS)
        hot_buckets = [
            row[0] for row in key_counts_df.select(bucket).distinct().collect()
        ]
    if not hot_buckets:
        return ordinary(rows)
    is_hot = bucket.isin(hot_buckets)
    return ordinary(rows.where(~is_hot)).unionByName(hot(rows.where(is_hot)))
