"""Parse ISO 8601 durations such as ``PT7M9S``, leniently for staging and strictly for audits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.values import MAX_DIGITS, SECONDS_PER_DAY

# Maps the staging column for each duration component to its ISO 8601 unit designator.
UNIT_DESIGNATORS = {"hours": "H", "minutes": "M", "seconds": "S"}

_NUMBER_PATTERN = f"[0-9]{{1,{MAX_DIGITS}}}"
_DURATION_PATTERN = rf"\AP(?!\z)(?:{_NUMBER_PATTERN}D)?(?:T(?!\z)(?:{_NUMBER_PATTERN}H)?(?:{_NUMBER_PATTERN}M)?(?:{_NUMBER_PATTERN}S)?)?\z"


def is_time_only(duration: Column) -> Column:
    """Return whether the duration starts with ``PT``, as staging requires.

    This excludes live streams (``P0D``) and videos lasting a day or more.
    """
    return duration.startswith("PT")


def extract_part_digits(duration: Column, designator: str) -> Column:
    """Extract the first digit sequence directly before ``designator``, or an empty string."""
    return F.regexp_extract(duration, f"(?<![0-9])([0-9]++){designator}", 1)


def parse_duration_part(duration: Column, designator: str) -> Column:
    """Parse one component as a bigint without normalising it: 0 if absent, null over 12 digits."""
    digits = extract_part_digits(duration, designator)
    # Most durations are too short to exceed the digit limit, which saves a second regex search.
    is_within_limit = (F.octet_length(duration) <= MAX_DIGITS + 1) | (
        F.length(digits) <= MAX_DIGITS
    )
    value = F.concat(F.lit("0"), digits).try_cast("bigint")
    return F.when(~duration.contains(designator), 0).when(is_within_limit, value)


def parse_duration_parts(duration: Column) -> dict[str, Column]:
    """Parse a duration into ``hours``, ``minutes`` and ``seconds`` columns."""
    return {
        name: parse_duration_part(duration, designator)
        for name, designator in UNIT_DESIGNATORS.items()
    }


def to_seconds(hours: Column, minutes: Column, seconds: Column) -> Column:
    """Convert duration components to total seconds."""
    return 3600 * hours + 60 * minutes + seconds


def total_seconds(duration: Column) -> Column:
    """Leniently parse a duration to seconds, ignoring signs, decimal points and unit order."""
    return to_seconds(**parse_duration_parts(duration))


def length_seconds(duration: Column) -> Column:
    """Return ``total_seconds`` for the time-only durations that staging accepts, otherwise null."""
    return F.when(is_time_only(duration), total_seconds(duration))


def strict_seconds(duration: Column) -> Column:
    """Parse a duration of days, hours, minutes and seconds to total seconds; null if malformed."""
    days = parse_duration_part(duration, "D")
    return F.when(
        duration.rlike(_DURATION_PATTERN),
        SECONDS_PER_DAY * days + total_seconds(duration),
    )
