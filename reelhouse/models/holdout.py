"""Train/test split for videos and the evaluation metric for predicted counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Video ids are random and end in one of 16 characters, so these suffixes hold out about 20%.
TEST_ID_SUFFIXES = ("A", "E", "I")


def assign_train_test_split(video_id: Column) -> Column:
    """Return ``test`` or ``train`` based only on the id, so the split is stable across runs."""
    return F.when(
        F.right(video_id, F.lit(1)).isin(*TEST_ID_SUFFIXES), "test"
    ).otherwise("train")


def mean_absolute_log_error(predicted: Column, actual: Column) -> Column:
    """Compute the mean absolute error on a log scale, weighting small and large videos equally."""
    return F.avg(F.abs(F.log1p(predicted) - F.log1p(actual)))
