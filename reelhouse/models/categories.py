"""Predict each landed video's category from its title, since snapshots don't store categories."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.models.holdout import assign_train_test_split
from reelhouse.operators.replies import get_latest_video_items
from reelhouse.operators.snapshots import get_current_videos
from reelhouse.sinks.scratch import checkpoint

# Feature hashing covers every word without having to build a vocabulary.
N_FEATURES = 1 << 18

# Kept small because smoothing applies to every feature, including the many empty hash buckets.
_SMOOTHING = 0.02

_WORD_PATTERN = r"[\p{L}\p{N}]+"


def classify_videos(video_calls: DataFrame, landed: DataFrame) -> DataFrame:
    """Return each video's ``predicted`` category, using naive Bayes on the words in its title.

    Videos with a category from the API are ``train`` or ``test``; other landed videos are
    ``unlabelled``. If the training set is empty, ``predicted`` is null.
    """
    items = get_latest_video_items(video_calls, schemas.VIDEO_CATEGORY_RESPONSE_SCHEMA)
    labelled = checkpoint(
        items.select(
            "video_id",
            assign_train_test_split(F.col("video_id")).alias("role"),
            F.col("item.snippet.categoryId").alias("category"),
            "item.snippet.title",
        ).dropna(subset="category")
    )
    unlabelled = (
        get_current_videos(landed)
        .join(labelled, "video_id", "anti")
        .select("video_id", F.lit("unlabelled").alias("role"), "title")
    )
    words = _words(F.col("title"))
    train = labelled.where("role = 'train'").withColumn("words", words)
    videos = labelled.unionByName(unlabelled, allowMissingColumns=True).withColumn(
        "words", words
    )
    if train.isEmpty():
        return videos.withColumn("predicted", F.lit(None).cast("string")).drop(
            "title", "words"
        )

    label_indexer = StringIndexer(inputCol="category", outputCol="label").fit(train)
    stages = [
        HashingTF(inputCol="words", outputCol="features", numFeatures=N_FEATURES),
        NaiveBayes(smoothing=_SMOOTHING),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
        ),
    ]
    model = Pipeline(stages=stages).fit(label_indexer.transform(train))
    return model.transform(videos).select("video_id", "role", "category", "predicted")


def _words(title: Column) -> Column:
    """Tokenize a title into distinct words, plus an empty token so the array is never empty."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce(title, F.lit(""))), F.lit(_WORD_PATTERN), 0
    )
    return F.array_append(F.array_distinct(words), "")
