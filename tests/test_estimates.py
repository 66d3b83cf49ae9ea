"""Tests that compare sketches with exact counts and evaluate models on held-out data."""

import collections
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.models import categories, forecast, likes, segments
from reelhouse.queries import estimates, sql
from reelhouse.reports import sketches, tags
from reelhouse.sources.tables import read_table
from tests.comparing import assert_same_rows, collect_sorted_rows, query_duckdb_rows
from tests.tables import (
    make_call_log_row,
    offset_date,
    create_df,
    make_landing_video_row,
    make_video_item,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir: str, query: str) -> list[tuple]:
    return query_duckdb_rows(data_dir, sql.with_shared_ctes(query))


def mean_absolute_log_error(pairs) -> float:
    return np.mean(
        [abs(math.log1p(predicted) - math.log1p(actual)) for predicted, actual in pairs]
    )


def test_approx_distinct_videos_within_five_percent(spark, data_dir):
    landing_rows = query_duckdb_rows(
        data_dir, "SELECT snapshot_date, video_id FROM landing_videos"
    )
    result = estimates.approx_distinct_videos(spark, data_dir).collect()
    assert {row.snapshot_date: row.n_rows for row in result} == collections.Counter(
        d for d, _ in landing_rows
    )
    for date, _, *approx_counts in result:
        for estimate, window_days in zip(approx_counts, (1, 7, math.inf)):
            exact_count = len(
                {
                    video_id
                    for d, video_id in landing_rows
                    if 0 <= (date - d).days < window_days
                }
            )
            assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_stored_sketches_support_range_queries_and_reruns(spark, tmp_path):
    def make_videos_df(day_offset, start, end):
        return spark.range(start, end).select(
            F.lit(offset_date(day_offset)).alias("snapshot_date"),
            F.hex("id").alias("video_id"),
        )

    sketch_store = sketches.DailyVideoSketches(spark, str(tmp_path))
    sketch_store.update(
        make_videos_df(0, 0, 200_000).union(make_videos_df(1, 0, 900_000))
    )
    sketch_store.update(
        make_videos_df(1, 100_000, 300_000).union(make_videos_df(2, 0, 10))
    )
    assert sketch_store.videos_between(offset_date(0), offset_date(1)) == pytest.approx(
        300_000, rel=0.03
    )
    assert sketch_store.videos_between(offset_date(2), offset_date(9)) == 10
    assert sketch_store.videos_between(offset_date(8), offset_date(9)) == 0


def test_duration_percentiles_within_rank_error_bound(spark, data_dir):
    videos = query_exact_rows(
        data_dir, "SELECT year(published_at), length_seconds FROM current_videos"
    )
    durations_by_year = collections.defaultdict(list)
    for year, duration in videos:
        if year is not None and duration is not None:
            durations_by_year[year].append(duration)
            durations_by_year[None].append(duration)
    result = estimates.approx_duration_quantiles(spark, data_dir).collect()
    assert {row.year: row.n_videos for row in result} == {
        year: len(v) for year, v in durations_by_year.items()
    }
    for year, n, *quantiles in result:
        assert quantiles == sorted(quantiles)
        for estimate, p in zip(quantiles, sketches.PERCENTILES.values()):
            ranks = [
                i
                for i, duration in enumerate(sorted(durations_by_year[year]), 1)
                if duration == estimate
            ]
            assert any(abs(rank - p * n) <= 0.01 * n + 1 for rank in ranks)


def assert_frequent_tags(result, exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    approx_counts = {row.tag: row.est_videos for row in result}
    assert {row.total_pairs for row in result} == {total}
    assert {tag for tag, n in exact_counts.items() if n >= 0.002 * total} <= set(
        approx_counts
    )
    for tag, estimate in approx_counts.items():
        assert exact_counts[tag] >= 0.001 * total >= abs(estimate - exact_counts[tag])


def test_frequent_tags(spark, data_dir):
    exact_counts = dict(
        query_exact_rows(data_dir, "SELECT tag, count(*) FROM video_tags GROUP BY tag")
    )
    assert_frequent_tags(
        estimates.approx_frequent_tags(spark, data_dir).collect(), exact_counts
    )


def test_frequent_tags_when_rare_tags_exceed_sketch_capacity(spark):
    common_tag = F.floor(F.sqrt(F.col("id") % 40_000)).cast("string")
    videos_df = spark.range(200_000).select(
        F.array(common_tag, F.concat(F.lit("rare"), "id")).alias("tags")
    )
    exact_counts = dict(
        videos_df.select(F.explode("tags")).groupBy("col").count().collect()
    )
    assert_frequent_tags(tags.estimate_frequent_tags(videos_df).collect(), exact_counts)


def test_forecast_covers_every_video_with_base_views(spark, data_dir):
    backtest_df = estimates.view_gain_forecast(spark, data_dir)
    expected_sql = """
        SELECT b.video_id, b.views, a.views FROM video_days b
        LEFT JOIN video_days a ON a.video_id = b.video_id AND a.snapshot_date = b.snapshot_date + 7
        WHERE b.views IS NOT NULL AND b.snapshot_date = (SELECT max(snapshot_date) - 7 FROM typed)
    """
    assert_same_rows(
        collect_sorted_rows(backtest_df.drop("predicted_views")),
        query_exact_rows(data_dir, expected_sql),
    )
    assert all(0 <= row.predicted_views < math.inf for row in backtest_df.collect())


def test_forecast_beats_naive_baseline_without_data_leakage(spark, sample_dir):
    history_df = read_table(spark, sample_dir, "landing_videos")
    backtest_df = forecast.backtest_views(history_df).cache()
    test_rows = backtest_df.dropna().collect()
    model_error = mean_absolute_log_error(
        (row.predicted_views, row.actual_views) for row in test_rows
    )
    baseline_error = mean_absolute_log_error(
        (row.base_views, row.actual_views) for row in test_rows
    )
    assert model_error < 0.8 * baseline_error
    assert tuple(
        forecast.compute_forecast_errors(backtest_df).first()
    ) == pytest.approx((len(test_rows), model_error, baseline_error))

    is_last_week = F.col("snapshot_date") > F.date_sub(
        F.lit(history_df.agg(F.max("snapshot_date")).first()[0]), 7
    )
    overrides = {"viewCount": "5", "publishedAt": "2001-01-01T00:00:00Z"}
    perturbed_df = history_df.withColumns(
        {c: F.when(is_last_week, v).otherwise(F.col(c)) for c, v in overrides.items()}
    )
    predictions = (
        collect_sorted_rows(df.select("video_id", "predicted_views"))
        for df in (backtest_df, forecast.backtest_views(perturbed_df))
    )
    assert next(predictions) == next(predictions)


def test_likes_are_estimated_for_every_video_with_views(spark, data_dir):
    imputed_df = estimates.like_count_imputation(spark, data_dir).cache()
    expected_sql = """
        SELECT video_id, CASE WHEN likes IS NULL THEN 'hidden'
          WHEN right(video_id, 1) IN ('A', 'E', 'I') THEN 'test' ELSE 'train' END, views, likes
        FROM current_videos WHERE views IS NOT NULL
    """
    assert_same_rows(
        collect_sorted_rows(imputed_df.drop("predicted_likes")),
        query_exact_rows(data_dir, expected_sql),
    )
    assert all(0 <= row.predicted_likes <= row.views for row in imputed_df.collect())


def test_like_imputation_beats_global_rate_without_label_leakage(spark, sample_dir):
    history_df = read_table(spark, sample_dir, "landing_videos")
    imputed_rows = likes.impute_likes(history_df).collect()
    train_rows, test_rows = (
        [row for row in imputed_rows if row.role == role] for role in ("train", "test")
    )
    global_rate = sum(row.likes for row in train_rows) / sum(
        row.views for row in train_rows
    )
    model_error = mean_absolute_log_error(
        (row.predicted_likes, row.likes) for row in test_rows
    )
    assert model_error < 0.8 * mean_absolute_log_error(
        (row.views * global_rate, row.likes) for row in test_rows
    )

    perturbed_likes = F.when(F.col("video_id").rlike("[AEI]$"), "1").otherwise(
        F.col("likeCount")
    )
    reimputed_df = likes.impute_likes(
        history_df.withColumn("likeCount", perturbed_likes)
    )
    predictions = {row.video_id: row.predicted_likes for row in imputed_rows}
    assert dict(
        reimputed_df.select("video_id", "predicted_likes").collect()
    ) == pytest.approx(predictions)


@pytest.mark.parametrize("like_counts", [[None], ["5"], ["5", "5", None]])
def test_like_imputation_with_minimal_training_data(spark, like_counts):
    rows = [
        make_landing_video_row(n, f"v{n}", viewCount="10", likeCount=count)
        for n, count in enumerate(like_counts)
    ]
    imputed_rows = likes.impute_likes(
        create_df(spark, "landing_videos", rows)
    ).collect()
    assert [row.predicted_likes for row in imputed_rows] == pytest.approx(
        [int(like_counts[0] or 0)] * len(rows)
    )


def test_classifier_assigns_known_category_to_every_video(spark, data_dir):
    classified_df = estimates.category_classifier(spark, data_dir).cache()
    expected_sql = """
        WITH labelled AS (
          SELECT video_id, if(right(video_id, 1) IN ('A', 'E', 'I'), 'test', 'train') AS role,
            item->>'$.snippet.categoryId' AS category FROM latest_items WHERE category IS NOT NULL)
        SELECT * FROM labelled UNION ALL
        SELECT video_id, 'unlabelled', NULL FROM current_videos ANTI JOIN labelled USING (video_id)
    """
    assert_same_rows(
        collect_sorted_rows(classified_df.drop("predicted")),
        query_exact_rows(data_dir, expected_sql),
    )
    rows = classified_df.collect()
    assert {row.predicted for row in rows} <= {
        row.category for row in rows if row.role == "train"
    }


def test_classifier_beats_majority_class_baseline(spark, sample_dir):
    rows = estimates.category_classifier(spark, sample_dir).collect()
    ((majority_class, _),) = collections.Counter(
        r.category for r in rows if r.role == "train"
    ).most_common(1)
    test_rows = [row for row in rows if row.role == "test"]
    assert (
        np.mean([r.predicted == r.category for r in test_rows])
        > np.mean([r.category == majority_class for r in test_rows]) + 0.2
    )


def test_classifier_ignores_case_and_handles_null_titles(spark):
    labelled_videos = [
        ("v1", "goal match", "sport"),
        ("v2", "soup", "food"),
        ("v3", None, "food"),
        ("vA", "goal", "secret"),
    ]
    items = [
        make_video_item(video_id, title, categoryId=category)
        for video_id, title, category in labelled_videos
    ]
    calls_df = create_df(
        spark, "video_responses", [make_call_log_row(1, 1, {"items": items}, ids="v")]
    )
    unlabelled_df = create_df(
        spark,
        "landing_videos",
        [
            make_landing_video_row(1, "loud", title="GOAL MATCH"),
            make_landing_video_row(2, "none", title=None),
        ],
    )
    predictions = dict(
        categories.classify_videos(calls_df, unlabelled_df)
        .select("video_id", "predicted")
        .collect()
    )
    assert (predictions["v1"], predictions["loud"], predictions["none"]) == (
        "sport",
        "sport",
        "food",
    )
    assert "secret" not in predictions.values()


def test_classifier_uses_rare_words_when_vocabulary_exceeds_feature_count(
    spark, monkeypatch
):
    monkeypatch.setattr(categories, "N_FEATURES", 256)
    common_title = " ".join(f"w{n}" for n in range(300))
    items = [
        make_video_item(f"v{n}", common_title, categoryId=str(n % 2)) for n in range(4)
    ]
    items += [make_video_item(f"r{n}", f"rare{n}", categoryId=str(n)) for n in range(2)]
    calls_df = create_df(
        spark, "video_responses", [make_call_log_row(1, 1, {"items": items}, ids="v")]
    )
    classified_df = categories.classify_videos(
        calls_df, create_df(spark, "landing_videos", [])
    )
    assert {
        row.video_id: row.predicted
        for row in classified_df.collect()
        if "r" in row.video_id
    } == {
        "r0": "0",
        "r1": "1",
    }


def test_segments_include_features_for_every_channel(spark, data_dir):
    expected_sql = """
        SELECT handle, count(*), avg(ln(1 + views)), avg(ln(1 + length_seconds)) FROM current_videos
        WHERE views IS NOT NULL AND length_seconds IS NOT NULL GROUP BY handle
    """
    segments_df = estimates.channel_segments(spark, data_dir)
    assert_same_rows(
        collect_sorted_rows(segments_df.drop("segment")),
        query_exact_rows(data_dir, expected_sql),
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, scale):
    rows = estimates.channel_segments(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)
    ).collect()
    features = np.array(
        [(math.log(row.n_videos), row.log_views, row.log_length) for row in rows]
    )
    features, labels = (features - features.mean(0)) / features.std(0), np.array(
        [row.segment for row in rows]
    )
    assert set(labels) == set(range(5))
    squared_distances = np.stack(
        [((features - features[labels == s].mean(0)) ** 2).sum(1) for s in range(5)], 1
    )
    assert np.mean(squared_distances.argmin(1) == labels) >= 0.95
    assert (
        squared_distances[np.arange(len(rows)), labels].sum()
        <= 0.55 * (features**2).sum()
    )


def test_identical_channels_share_a_segment(spark):
    rows = [make_landing_video_row(n, f"v{n}", handle=f"h{n}") for n in range(3)]
    assert {
        row.segment
        for row in segments.segment_channels(
            create_df(spark, "landing_videos", rows)
        ).collect()
    } == {0}
