"""Row-level transformations from raw landing strings to the staging schemas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import durations
from reelhouse.functions.values import counter, missing_as_null, parse_utc_timestamp
from reelhouse.operators.rows import evaluate_once
from reelhouse.schemas import COUNTER_COLUMNS, LANDING_COLUMNS, NARROW_COLUMNS


def filter_time_only_durations(df: DataFrame) -> DataFrame:
    """Keep the records eligible for staging: those whose duration starts with ``PT``."""
    return df.where(durations.is_time_only(F.col("duration")))


def to_wide_schema(df: DataFrame) -> DataFrame:
    """Stage records with all their columns plus the duration components and ``total_seconds``."""
    duration_parts = durations.parse_duration_parts(F.col("duration"))
    total_seconds = durations.to_seconds(*map(F.col, duration_parts))
    return (
        filter_time_only_durations(df)
        .withColumns(duration_parts)
        .withColumn("total_seconds", total_seconds)
    )


def to_narrow_schema(df: DataFrame, *keep: str) -> DataFrame:
    """Stage records with the ``keep`` columns followed by the eight narrow schema columns."""
    total_seconds = durations.total_seconds(F.col("duration"))
    staged_df = filter_time_only_durations(df).withColumn(
        "duration_total_seconds", total_seconds
    )
    return staged_df.select(*keep, *NARROW_COLUMNS)


def replace_na_tokens_with_null(df: DataFrame) -> DataFrame:
    """Replace tokens such as ``NA`` and ``null`` with null in every landing column."""
    return df.withColumns(
        {name: missing_as_null(F.col(name)) for name in LANDING_COLUMNS}
    )


def with_typed_columns(df: DataFrame) -> DataFrame:
    """Parse the landing values into typed columns and record parse failures in ``problems``.

    ``problems`` is a comma-separated list of the landing columns that failed to parse. A null
    counter only means that the count is hidden, so it is not a failure.
    """
    typed_df = evaluate_once(
        df,
        published_at=parse_utc_timestamp(F.col("publishedAt")),
        length_seconds=durations.length_seconds(F.col("duration")),
        **{name: counter(F.col(raw_col)) for name, raw_col in COUNTER_COLUMNS.items()},
    )
    parse_failures = {
        "publishedAt": F.col("published_at").isNull(),
        "duration": F.col("length_seconds").isNull(),
        **{
            raw_col: F.col(name).isNull() & F.col(raw_col).isNotNull()
            for name, raw_col in COUNTER_COLUMNS.items()
        },
    }
    failed_columns = F.concat_ws(
        ",", *(F.when(failed, name) for name, failed in parse_failures.items())
    )
    return typed_df.withColumn("problems", failed_columns)
