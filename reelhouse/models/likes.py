"""Impute hidden like counts.

Likes per view depend largely on the channel's audience. A linear model adjusts the channel's mean
like rate by how far the video's comments, views and length deviate from the channel's means.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.models.holdout import assign_train_test_split
from reelhouse.operators.rows import lookup
from reelhouse.operators.snapshots import get_current_videos
from reelhouse.sinks.scratch import checkpoint

# Weight of the global mean, as a number of videos, when smoothing each channel's mean.
_PRIOR_WEIGHT = 1.0

# Keeps the fit solvable when features are constant or collinear.
_RIDGE_REG_PARAM = 1e-4

_NUMERIC_FEATURES = ("comment_rate", "log_views", "log_length")


def impute_likes(landed: DataFrame) -> DataFrame:
    """Return ``predicted_likes`` for each video with a view count, fitted on ``train`` likes only."""
    role = F.when(F.col("likes").isNull(), "hidden").otherwise(
        assign_train_test_split(F.col("video_id"))
    )
    log_views = F.log1p("views")
    videos = get_current_videos(landed).select(
        "video_id",
        "handle",
        role.alias("role"),
        "views",
        "likes",
        F.when(role == "train", F.log1p("likes") - log_views).alias("like_rate"),
        (F.log1p("comments") - log_views).alias("comment_rate"),
        log_views.alias("log_views"),
        F.log1p("length").alias("log_length"),
    )
    videos = checkpoint(videos.dropna(subset="views"))
    global_means = videos.agg(
        *(F.avg(name).alias(name) for name in ("like_rate", *_NUMERIC_FEATURES))
    ).first()
    if global_means["like_rate"] is None:
        # Predict zero likes when there is no training data.
        predictions = videos.withColumn("prediction", F.lit(float("-inf")))
    else:
        examples = _with_features(videos, global_means.asDict())
        estimator = LinearRegression(
            labelCol="like_rate", regParam=_RIDGE_REG_PARAM, solver="normal"
        )
        predictions = estimator.fit(examples.where("role = 'train'")).transform(
            examples
        )
    likes = F.expm1(F.col("log_views") + F.col("prediction"))
    clipped = F.least(F.greatest(likes, F.lit(0.0)), F.col("views").cast("double"))
    return predictions.select(
        "video_id", "role", "views", "likes", clipped.alias("predicted_likes")
    )


def _with_features(
    videos: DataFrame, global_means: dict[str, float | None]
) -> DataFrame:
    measures = ("like_rate", *_NUMERIC_FEATURES)
    channel_stats = videos.groupBy("handle").agg(
        *(
            F.coalesce(F.sum(name), F.lit(0.0)).alias(f"{name}_sum")
            for name in measures
        ),
        *(F.count(name).alias(f"{name}_count") for name in measures),
    )
    features = {}
    for name in measures:
        # Use a leave-one-out mean to avoid target leakage.
        value = F.col(name)
        total = F.col(f"{name}_sum") - F.coalesce(value, F.lit(0.0))
        count = F.col(f"{name}_count") - value.isNotNull().cast("int")
        mean = (total + _PRIOR_WEIGHT * (global_means[name] or 0.0)) / (
            count + _PRIOR_WEIGHT
        )
        features[f"usual_{name}"] = mean
        if name in _NUMERIC_FEATURES:
            features[f"unusual_{name}"] = F.coalesce(value - mean, F.lit(0.0))
    features_df = lookup(videos, channel_stats, ["handle"]).withColumns(features)
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        features_df
    )
