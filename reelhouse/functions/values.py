"""Convert raw strings from API responses and landing files to typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values with more digits are treated as corrupt, and summing them could overflow a bigint.
MAX_DIGITS = 12

SECONDS_PER_DAY = 86400

# Strings that dataframe libraries treat as null when reading CSV.
NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_COUNTER_PATTERN = rf"\A[0-9]{{1,{MAX_DIGITS}}}\z"
_UTC_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
)


def counter(text: Column) -> Column:
    """Parse a cumulative counter as a bigint; null unless the text is 1 to 12 ASCII digits."""
    return F.when(text.rlike(_COUNTER_PATTERN), text.try_cast("bigint"))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a timestamp in the exact format ``YYYY-MM-DDTHH:MM:SSZ``; null if invalid."""
    return F.when(text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY)) / 3600).cast(
        "int"
    )


def is_null_marker(text: Column) -> Column:
    """Return whether the text exactly matches one of ``NULL_MARKERS``."""
    return text.isin(*NULL_MARKERS)


def missing_as_null(text: Column) -> Column:
    """Replace empty strings and ``NULL_MARKERS`` with null."""
    return F.when(~text.isin("", *NULL_MARKERS), text)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double; null unless the denominator is positive."""
    return F.when(denominator > 0, F.try_divide(numerator.cast("double"), denominator))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the implicit cast to double that ``/`` applies."""
    return F.call_function("div", dividend, F.lit(divisor))


def to_wide_decimal(value: Column) -> Column:
    """Cast to ``decimal(38, 0)`` for sums and products that would overflow a bigint."""
    return value.cast("decimal(38, 0)")
