"""Tests that check column expressions against hand-written cases and standard library parsers."""

import csv
import datetime as dt
import io
import itertools
import urllib.parse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.endpoints import PLAYLIST_ITEMS, build_page_url
from reelhouse.functions import csv_text, durations, file_names, text, values
from reelhouse.functions.json_text import parse_json_object
from tests.awkward_data import HANDLES
from tests.tables import BASE_DATE

# Each Hypothesis example triggers a Spark job, so batch many values into a few examples.
few_examples = settings(max_examples=5, deadline=None, database=None)


@pytest.fixture(scope="module")
def evaluate(spark):
    def apply(column_fn, inputs):
        df = spark.createDataFrame(
            [(value,) for value in inputs], "value string"
        ).coalesce(1)
        return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()

    return apply


def assert_cases(evaluate, column_fn, cases):
    assert dict(zip(cases, evaluate(column_fn, cases))) == cases


def test_lenient_duration_parsing(evaluate):
    cases = {
        "PT11H48M40S": 42520,
        "PT1H5S": 3605,
        "PT90M": 5400,
        "PT007S": 7,
        "PT": 0,
        "PTxyz": 0,
        "PT2.75S": 75,
        "PT-5S": 5,
        "PT5S3M": 185,
        "PT1M2M": 60,
        "PT596524H": 2147486400,
        "PT999999999999H": 3599999999996400,
        "PT0000000000001S": None,
        "PT٣S": 0,
        **dict.fromkeys(["P0D", "P1DT2H", "pt5s", " PT5S", "", None]),
    }
    assert_cases(evaluate, durations.length_seconds, cases)


def test_strict_duration_parsing(evaluate):
    valid = {"P0D": 0, "P2DT4H": 187200, "PT1H5S": 3605, "PT90M": 5400}
    invalid = [
        "P",
        "PT",
        "P1DT",
        "PT5S3M",
        "PT1.5S",
        "PT5S\n",
        "P1W",
        "P1M",
        "PT" + "1" * 13 + "S",
        None,
    ]
    assert_cases(
        evaluate, durations.strict_seconds, {**valid, **dict.fromkeys(invalid)}
    )


@few_examples
@given(st.lists(st.integers(0, 10**12 - 1), min_size=30))
def test_duration_format_and_parse_round_trip(evaluate, expected_seconds):
    def format_duration(seconds):
        parts = zip((seconds // 3600, seconds // 60 % 60, seconds % 60), "HMS")
        return "PT" + "".join(f"{n}{unit}" for n, unit in parts if n)

    assert (
        evaluate(durations.length_seconds, map(format_duration, expected_seconds))
        == expected_seconds
    )


def test_counter_parsing(evaluate):
    invalid = [
        None,
        "",
        " 5",
        "5 ",
        "5\n",
        "+5",
        "-1",
        "12.0",
        "1,200",
        "1e3",
        "N/A",
        "٣",
        "0" * 13,
    ]
    cases = {"0": 0, "007": 7, "9" * 12: 10**12 - 1, **dict.fromkeys(invalid)}
    assert_cases(evaluate, values.counter, cases)


def test_timestamp_parsing_requires_valid_value_and_exact_format(evaluate):
    valid = [
        "2024-02-29T23:59:59Z",
        "1969-12-31T23:59:59Z",
        "0001-01-01T00:00:00Z",
        "1582-10-10T05:00:00Z",
    ]
    invalid = [
        *(
            "2023-02-29T00:00:00Z",
            "2024-13-01T00:00:00Z",
            "2024-00-01T00:00:00Z",
            "0000-01-01T00:00:00Z",
        ),
        *(
            "2024-01-01T24:00:00Z",
            "2024-01-01T00:60:00Z",
            "2024-01-01T00:00:60Z",
            "2024-01-01T00:00:00",
        ),
        *(
            "2024-01-01 00:00:00Z",
            "2024-01-01T00:00:00.0Z",
            "2024-01-01T00:00:00Z\n",
            "2024-1-1T0:0:0Z",
        ),
    ]
    timestamps = {raw: dt.datetime.fromisoformat(raw[:-1] + "+00:00") for raw in valid}
    epoch_seconds = {raw: int(ts.timestamp()) for raw, ts in timestamps.items()}
    assert_cases(
        evaluate,
        lambda c: F.unix_seconds(values.parse_utc_timestamp(c)),
        {**epoch_seconds, **dict.fromkeys(invalid)},
    )
    dates = {raw: ts.date() for raw, ts in timestamps.items()}
    assert_cases(
        evaluate, lambda c: values.utc_date(values.parse_utc_timestamp(c)), dates
    )
    hours = {raw: ts.hour for raw, ts in timestamps.items()}
    assert_cases(
        evaluate, lambda c: values.utc_hour(values.parse_utc_timestamp(c)), hours
    )


def test_json_parsing_requires_single_complete_object(evaluate):
    # Synthetic response bodies, deliberately invalid.
    invalid = [
        *(
            None,
            "",
            "null",
            "12",
            '"a"',
            '[{"a":"x"}]',
            '{"a":"x"',
            '{"a":"x","b":[1,',
            '{"a":"x",}',
        ),
        *(
            '{"a":"x"} x',
            '{"a":"x"}{}',
            '{"a":"x"},{}',
            '{"a":"x"}]}',
            "{'a':'x'}",
            '{"b":NaN}',
        ),
        *(
            '{"a":"x"}],"x":[1',
            '{"a":"x"}],"closed":true} junk',
            '{"a":"x"},{}],"x":[{}',
        ),
    ]
    valid = {
        "{}": {"a": None},
        ' {"A":"y","a":"\\u00e9"}\n': {"a": "é"},
        '{"damage":1,"a":""}': {"a": ""},
    }
    assert_cases(
        evaluate,
        lambda c: parse_json_object(c, "a: string"),
        {**valid, **dict.fromkeys(invalid)},
    )


def reference_validate_csv(content: str) -> str:
    """Validate CSV text with a character-level state machine, expecting the header ``a,a``."""
    records, fields, field, state = [], [], "", "start"
    for char in content.replace("\r\n", "\n") + "\n":
        if state == "quoted":
            field, state = (field, "closed") if char == '"' else (field + char, state)
        elif char == '"' and state != "plain":
            field = field + '"' * (state == "closed")
            state = "quoted"
        elif char == "," or (char == "\n" and (fields or state != "start")):
            fields = [*fields, field]
            field = ""
            state = "start"
            if char == "\n":
                records, fields = [*records, fields], []
        elif char in '"\r' or state == "closed":
            return "bad_quoting"
        elif char != "\n":
            field, state = field + char, "plain"
    if state == "quoted":
        return "bad_quoting"
    if not records:
        return "empty"
    if records[0] != ["a", "a"]:
        return "bad_header"
    return "ok" if all(len(record) == 2 for record in records) else "bad_field_count"


def test_validate_csv_matches_reference_on_all_short_inputs(evaluate):
    suffixes = [
        "".join(chars)
        for n in range(6)
        for chars in itertools.product('a,"\r\n', repeat=n)
    ]
    contents = [
        prefix + suffix for prefix in ("", "a,a", '\r\n"a",a\n') for suffix in suffixes
    ]
    statuses = evaluate(lambda c: csv_text.validate_csv(c, ["a", "a"]), contents)
    assert [
        (c, status)
        for c, status in zip(contents, statuses)
        if status != reference_validate_csv(c)
    ] == []
    assert set(statuses) == {
        "ok",
        "empty",
        "bad_quoting",
        "bad_header",
        "bad_field_count",
    }


def test_large_files_do_not_overflow_the_stack(evaluate):
    content = "a,a\n" + '"x""y\nz",1\n' * 200_000 + '"' + '""' * 200_000 + '",2\n'
    assert evaluate(
        lambda c: csv_text.validate_csv(c, ["a", "a"]), [content, content + '"']
    ) == [
        "ok",
        "bad_quoting",
    ]
    assert evaluate(lambda c: F.size(csv_text.split_csv_records(c)), [content]) == [
        200_002
    ]


edge_case_text = st.text(st.sampled_from('ab ,"\\\r\n\t#\ufeff\uffff😱'), max_size=6)


@few_examples
@given(st.lists(st.tuples(edge_case_text, edge_case_text), min_size=100))
def test_csv_lines_round_trip_through_python_and_column_parsers(spark, pairs):
    df = spark.createDataFrame(pairs, "x string, y string").coalesce(1)
    content = "".join(
        line for (line,) in df.select(csv_text.format_csv_line(["x", "y"])).collect()
    )
    assert (
        list(map(tuple, csv.reader(io.StringIO(content, newline=""), strict=True)))
        == pairs
    )

    records_df = spark.range(1).select(
        F.explode(csv_text.split_csv_records(F.lit(content))).alias("record")
    )
    fields_df = records_df.select(
        F.transform(csv_text.split_csv_fields(F.col("record")), csv_text.csv_value)
    )
    assert [tuple(row[0]) for row in fields_df.collect()] == [
        (x or None, y or None) for x, y in pairs
    ]


@few_examples
@given(st.lists(st.text(), min_size=30))
def test_url_parameters_are_form_encoded(evaluate, param_values):
    param_values = [*param_values, "a b*~-_.%7E&=é"]
    url_prefix = (
        "https://api.example/v3/playlistItems?part=contentDetails&maxResults=50&"
    )
    expected = [
        url_prefix + urllib.parse.urlencode({"playlistId": v, "pageToken": v})
        for v in param_values
    ]
    assert (
        evaluate(lambda c: build_page_url(PLAYLIST_ITEMS.url(c), c), param_values)
        == expected
    )


def test_landing_file_names_encode_snapshot_metadata(evaluate):
    def build_file_name(handle):
        return file_names.landing_file_name(
            handle, F.lit(BASE_DATE), F.lit(-7), F.lit(2), F.lit(3)
        )

    def round_trip_metadata(handle):
        path = F.concat(F.lit("/landing/"), build_file_name(handle))
        fields = file_names.parse_landing_path(path, F.current_timestamp())
        return F.struct(*(value.alias(key) for key, value in fields.items()))

    common_fields = {"file_id": -7, "snapshot_date": BASE_DATE, "part": 2, "n_parts": 3}
    handles = [*HANDLES, "x" * 180, "~/~", "2024-01-01"]
    assert_cases(
        evaluate,
        round_trip_metadata,
        {handle: {**common_fields, "handle": handle} for handle in handles},
    )
    path_segments = [
        segment
        for path in evaluate(build_file_name, handles)
        for segment in path.split("/")
    ]
    assert all(
        segment.isascii() and len(segment) <= 255 and segment[0] not in "._"
        for segment in path_segments
    )


def test_extracts_mentioned_handles(evaluate):
    cases = {
        "@One and\t@two.three... or @ONE": ["one", "two.three"],
        "mail@example @ @... (@bracket) @@twice": [],
        "@Ünï_9-x, @канал!": ["ünï_9-x", "канал"],
    }
    assert_cases(evaluate, text.mentioned_handles, cases)
