"""The CSV dialect of all landing and published files: RFC 4180 in UTF-8, written with LF.

Spark's CSV reader silently repairs malformed quoting and drops a NUL before a quote, so external
files are validated and split with the regexes below. Atomic groups and possessive quantifiers
prevent backtracking, so matching takes linear time and constant stack space for any file size.
"""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WRITE_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}

_CHARS_REQUIRING_QUOTES = ',"\n\r'
_LINE_END = r"(?:\r?\n)"
# An escaped quote ("") matches as the end of one quoted segment and the start of the next.
_QUOTED = r'"[^"]*"'
_FIELD = rf'(?>{_QUOTED}(?:{_QUOTED})*+|[^",\r\n]*)'
_RECORD = rf'(?=[^\r\n])[^"\r\n]*(?>{_QUOTED}[^"\r\n]*)*+'


def validate_csv(content: Column, header: Sequence[str]) -> Column:
    """Validate the full content of a CSV file that must have exactly the given columns.

    Returns ``ok`` or the first applicable error: ``unreadable``, ``empty``, ``bad_quoting``,
    ``bad_header``, ``bad_field_count``. Blank lines are skipped, lines end in LF or CRLF, and the
    trailing newline is optional. A valid file is scanned only once.
    """
    names_pattern = ",".join(rf'(?:\Q{name}\E|"\Q{name}\E")' for name in header)
    header_pattern = rf"\A{_LINE_END}*+{names_pattern}"
    record_pattern = ",".join([_FIELD] * len(header))
    return (
        F.when(content.isNull(), "unreadable")
        .when(
            content.rlike(
                rf"{header_pattern}(?:{_LINE_END}++{record_pattern})*+{_LINE_END}*+\z"
            ),
            "ok",
        )
        .when(content.rlike(rf"\A{_LINE_END}*+\z"), "empty")
        .when(
            ~content.rlike(rf"\A(?:{_FIELD}(?:,|{_LINE_END}))*+{_FIELD}\z"),
            "bad_quoting",
        )
        .when(~content.rlike(rf"{header_pattern}(?:{_LINE_END}|\z)"), "bad_header")
        .otherwise("bad_field_count")
    )


def validate_csv_by_name(
    content: Column, header: Column, names: Sequence[str]
) -> Column:
    """Validate like ``validate_csv``, but allow any column order and extra columns.

    ``header`` is the result of ``parse_csv_header`` for the file.
    """
    strict_status = validate_csv(content, names)
    has_required_columns = F.size(
        F.filter(header, lambda name: name.isin(*names))
    ) == len(names)
    has_required_columns &= F.size(
        F.array_intersect(header, F.lit(list(names)))
    ) == len(names)
    record_pattern = F.concat(
        F.lit(f"{_FIELD}(?:,{_FIELD}){{"), F.size(header) - 1, F.lit("}")
    )
    pattern_parts = [
        rf"\A{_LINE_END}*+",
        record_pattern,
        f"(?:{_LINE_END}++",
        record_pattern,
        rf")*+{_LINE_END}*+\z",
    ]
    return (
        F.when(~strict_status.isin("bad_header", "bad_field_count"), strict_status)
        .when(~has_required_columns, "bad_header")
        .when(F.regexp_like(content, F.concat(*map(F.lit, pattern_parts))), "ok")
        .otherwise("bad_field_count")
    )


def parse_csv_header(content: Column) -> Column:
    """Parse the column names from the first record of a correctly quoted file."""
    return F.transform(
        split_csv_fields(F.regexp_extract(content, _RECORD, 0)), csv_value
    )


def split_csv_records(content: Column) -> Column:
    """Split a correctly quoted file into an array of record strings, header first."""
    return F.regexp_extract_all(content, F.lit(_RECORD), 0)


def split_csv_fields(record: Column) -> Column:
    """Split a correctly quoted record into an array of raw fields, preserving their quotes."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), fields).otherwise(F.split(record, ","))


def csv_value(cell: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    unquoted = F.substr(cell, F.lit(2), F.length(cell) - 2)
    return (
        F.when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"')))
        .otherwise(cell)
    )


def format_csv_record(columns: Sequence[str]) -> Column:
    """Format the columns as a CSV record with no trailing newline. Nulls become empty fields.

    Unlike ``to_csv``, this supports whole-stage code generation. A record is never a blank line.
    """

    def format_field(name: str) -> Column:
        text = F.coalesce(
            F.col(f"`{name.replace('`', '``')}`").cast("string"), F.lit("")
        )
        needs_quoting = functools.reduce(
            operator.or_, map(text.contains, _CHARS_REQUIRING_QUOTES)
        )
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(needs_quoting, quoted).otherwise(text)

    record = F.concat_ws(",", *map(format_field, columns))
    return record if len(columns) > 1 else F.when(record == "", '""').otherwise(record)


def format_csv_line(columns: Sequence[str]) -> Column:
    """Return ``format_csv_record`` with a trailing newline."""
    return F.concat(format_csv_record(columns), F.lit("\n"))


def format_header_line(columns: Sequence[str]) -> str:
    """Format the column names as a CSV header with a trailing newline."""

    def format_field(name: str) -> str:
        return (
            '"' + name.replace('"', '""') + '"'
            if set(name) & set(_CHARS_REQUIRING_QUOTES)
            else name
        )

    return ",".join(map(format_field, columns)) + "\n"
