"""Build and parse the names of landing and export files.

The landing directory holds one file per snapshot and rerun. Each path encodes metadata that isn't
in the seven landing columns::

    snapshot_date=2024-03-21/4711.1-of-1.~40some.handle.csv
                             file id, part, handle

A plain ``<name>_2024-03-21.csv`` is also accepted, as a snapshot of the handle ``<name>``. Reruns
overwrite such files, so the modification time is used as the file id.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# File systems limit file name length, so long handles are split across subdirectories.
_MAX_NAME_LENGTH = 180
_NAME_SPLIT_MARKER = "~/~"

DATE_PATTERN = "([0-9]{4}-[0-9]{2}-[0-9]{2})"
_LANDING_PATH_PATTERN = (
    rf"/snapshot_date={DATE_PATTERN}/(-?[0-9]+)\.([0-9]+)-of-([0-9]+)\.([^=]*)\.csv\z"
)
_PLAIN_PATH_PATTERN = rf"/([^/]*?)_?{DATE_PATTERN}\.csv\z"


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes. Unlike form decoding, this preserves plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def decode_path(uri: Column) -> Column:
    """Convert a file URI listed by Spark to Hadoop path format."""
    return percent_decode(F.regexp_replace(uri, r"\A(\w+):///", "$1:/"))


def snapshot_name(snapshot_date: Column) -> Column:
    """Return the logical file name for one day's landing data."""
    return F.concat(F.lit("video_data_"), snapshot_date.cast("string"), F.lit(".csv"))


def landing_file_name(
    handle: Column,
    snapshot_date: Column,
    file_id: Column,
    part: Column,
    n_parts: Column,
) -> Column:
    """Build the path of a snapshot part, relative to the landing directory. Parts are 1-based."""
    escaped_handle = F.translate(
        F.replace(F.url_encode(handle), F.lit("*"), F.lit("%2A")), "%", "~"
    )
    handle_path = F.regexp_replace(
        escaped_handle, f"(.{{{_MAX_NAME_LENGTH}}})", f"$1{_NAME_SPLIT_MARKER}"
    )
    return F.printf(
        F.lit("snapshot_date=%s/%d.%d-of-%d.%s.csv"),
        snapshot_date.cast("string"),
        file_id,
        part,
        n_parts,
        handle_path,
    )


def parse_landing_path(path: Column, modified_at: Column) -> dict[str, Column]:
    """Extract metadata from a landing file path. The date is null if neither format matches."""

    def extract_field(group_index: int, fallback: Column) -> Column:
        value = F.regexp_extract(path, _LANDING_PATH_PATTERN, group_index)
        return F.when(path.rlike(_LANDING_PATH_PATTERN), value).otherwise(fallback)

    escaped_handle = extract_field(
        5, F.url_encode(F.regexp_extract(path, _PLAIN_PATH_PATTERN, 1))
    )
    return {
        "file_id": extract_field(2, F.unix_micros(modified_at).cast("string")).try_cast(
            "bigint"
        ),
        "handle": F.try_url_decode(
            F.translate(F.replace(escaped_handle, F.lit(_NAME_SPLIT_MARKER)), "~", "%")
        ),
        "snapshot_date": extract_field(
            1, F.regexp_extract(path, _PLAIN_PATH_PATTERN, 2)
        ).try_cast("date"),
        "part": extract_field(3, F.lit("1")).try_cast("int"),
        "n_parts": extract_field(4, F.lit("1")).try_cast("int"),
    }


def channel_file_name(handle: Column) -> Column:
    """Build a deterministic export file name from a readable slug and a hash of the exact handle.

    The hash distinguishes ``Name``, ``name`` and ``@name``, even on case-insensitive file systems.
    """
    slug = F.substring(F.regexp_replace(handle, "[^A-Za-z0-9]+", ""), 1, 40)
    digest = F.substring(F.sha2(handle, 256), 1, 32)
    return F.concat(F.lit("channel-"), slug, F.lit("-"), digest, F.lit(".csv"))
