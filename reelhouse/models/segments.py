"""Cluster channels into segments by video count, views and video length."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.snapshots import get_current_videos
from reelhouse.sinks.scratch import checkpoint

# A standard deviation below this is floating-point noise in a constant feature.
_MIN_STDDEV = 1e-9


def segment_channels(
    landed: DataFrame, n_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster channels by k-means on standardized log video count and mean log views and length.

    Segments are numbered in ascending order of their centroid's video count.
    """
    channels = checkpoint(
        get_current_videos(landed)
        .dropna(subset=["views", "length"])
        .groupBy("handle")
        .agg(
            F.count("*").alias("n_videos"),
            F.avg(F.log1p("views")).alias("log_views"),
            F.avg(F.log1p("length")).alias("log_length"),
        )
    )
    features = [F.ln("n_videos"), F.col("log_views"), F.col("log_length")]
    moments = channels.agg(
        *(F.struct(F.avg(f), F.stddev_pop(f)) for f in features)
    ).first()
    if moments[0][0] is None:
        return channels.withColumn("segment", F.lit(0))
    scaled_features = [
        (feature - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, moments)
    ]
    features_df = channels.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=n_segments, seed=seed, maxIter=100, tol=0.01).fit(features_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = F.get(segment_ids, "prediction").alias("segment")
    return model.transform(features_df).select(*channels.columns, segment)
