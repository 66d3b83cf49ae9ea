"""Test that skew handling distributes hot keys across tasks without changing query results."""

import pytest
from pyspark.sql import functions as F

from reelhouse.operators import skew
from reelhouse.operators.files import parse_file_records
from reelhouse.operators.ordered import with_position
from reelhouse.operators.rows import lookup
from reelhouse.operators.skew import transform_with_skew_split
from reelhouse.queries import sql
from reelhouse.queries.directory import discover_queries
from tests.comparing import assert_matches_sql
from tests.tables import (
    build_csv_content,
    create_df,
    make_landing_file_row,
    make_csv_record,
)


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame of 60,000 rows, about a third of which have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    return spark.range(0, 60_000, 1, 8).withColumn("key", key)


@pytest.mark.parametrize(
    "name",
    [
        "breakout_videos",
        "channel_daily_summary",
        "daily_counter_deltas",
        "engagement_by_duration",
        "id_batches",
        "incremental_fetch_plan",
        "snapshot_diff",
        "tag_performance",
        "upload_cadence",
        "video_history_merge",
        "view_concentration",
    ],
)
def test_results_match_sql_with_hot_keys(spark, awkward_dir, hot_above, name):
    hot_above(8)
    actual = discover_queries()[name](spark, awkward_dir).toArrow()
    assert_matches_sql(actual, awkward_dir, sql.get_query_sql(name))


def test_only_hot_key_is_routed_to_skew_transform(skewed, hot_above):
    hot_above(1000)
    transforms = (
        lambda df, is_hot=is_hot: df.withColumn("hot", F.lit(is_hot))
        for is_hot in (False, True)
    )
    routed_df = transform_with_skew_split(skewed, ["key"], *transforms)
    assert routed_df.count() == 60_000
    assert [
        row.key for row in routed_df.where("hot").select("key").distinct().collect()
    ] == [0]


def test_key_exceeding_max_ordinary_rows_is_hot(spark, hot_above, monkeypatch):
    hot_above(1)
    monkeypatch.setattr(skew, "_BUCKETS", 64)
    monkeypatch.setattr(skew, "MAX_ORDINARY_ROWS", 50)
    input_df = spark.range(64_000).withColumn("key", F.greatest("id", F.lit(60)))
    transforms = (
        lambda df, is_hot=is_hot: df.withColumn("hot", F.lit(is_hot))
        for is_hot in (False, True)
    )
    hot_df = transform_with_skew_split(input_df, ["key"], *transforms).where("hot")
    assert hot_df.where("key = 60").count() == 61
    assert hot_df.count() < 2000


def test_file_content_is_scanned_once(spark, sample_dir):
    plan = get_final_plan(discover_queries()["landing_csv_scan"](spark, sample_dir))
    assert plan.count("FileScan") == 1


def test_with_position_distributes_hot_key_across_partitions(skewed, hot_above):
    hot_above(1000)
    numbered_df = with_position(skewed, ["key"], ["id"]).withColumn(
        "task", F.spark_partition_id()
    )
    hot_key_counts = numbered_df.where("key = 0").groupBy("task").count().collect()
    assert (
        max(row["count"] for row in hot_key_counts)
        <= sum(row["count"] for row in hot_key_counts) / 2
    )


def test_large_file_records_are_distributed_across_partitions(spark, hot_above):
    files = [
        make_landing_file_row(
            n, build_csv_content(make_csv_record(f"v{i}") for i in range(n))
        )
        for n in (2, 500)
    ]
    records_df = parse_file_records(
        create_df(spark, "landing_files", files), ["file_id"], large_bytes=1000
    )
    rows = records_df.select(
        "file_id", "record_no", "video_id", F.spark_partition_id()
    ).collect()
    assert sorted(row[:3] for row in rows) == [
        (n, i + 1, f"v{i}") for n in (2, 500) for i in range(n)
    ]
    assert len({row[3] for row in rows if row.file_id == 500}) > 4


def test_lookup_uses_skew_join_between_aggregations_on_join_key(skewed, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    totals_df = skewed.groupBy("key").agg(F.sum("id").alias("total"))
    shares_df = (
        lookup(skewed, totals_df, ["key"])
        .groupBy("key")
        .agg(F.max(F.col("id") / F.col("total")))
    )
    assert "skew=true" in get_final_plan(shares_df)


@pytest.mark.parametrize(
    "name, n_shuffles",
    [
        ("narrow_projection", 0),
        ("video_flatten", 1),
        ("id_batches", 1),
        ("daily_counter_deltas", 1),
        ("channel_daily_summary", 1),
        ("retitle_view_effect", 1),
        ("first_week_views", 1),
        ("view_growth_fit", 1),
    ],
)
def test_shuffle_count_without_skew(spark, sample_dir, name, n_shuffles):
    plan = get_final_plan(discover_queries()[name](spark, sample_dir))
    assert plan.count("Exchange ") == n_shuffles


def test_json_is_parsed_once_and_filters_are_pushed_down(spark, sample_dir):
    flatten_plan = get_final_plan(
        discover_queries()["video_flatten"](spark, sample_dir)
    )
    assert flatten_plan.count("from_json(") == 1
    assert "LessThan(status,400)" in flatten_plan
    staging_plan = get_final_plan(
        discover_queries()["duration_seconds"](spark, sample_dir)
    )
    assert "StringStartsWith(duration,PT)" in staging_plan
    assert "title" not in staging_plan
