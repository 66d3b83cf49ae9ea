"""Helpers for building small input tables. All handles, IDs, titles and responses are synthetic."""

import csv
import datetime as dt
import io
import json
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelhouse import schemas
from reelhouse.sources.tables import table_path

BASE_DATE = dt.date(2024, 3, 1)
BASE_TIMESTAMP = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
HEADER = ",".join(schemas.LANDING_COLUMNS)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def offset_date(days: int) -> dt.date:
    return BASE_DATE + dt.timedelta(days=days)


def create_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns are null."""
    fields = (field.split() for field in schemas.TABLE_SCHEMAS[table_name].split(","))
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in fields}
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), schemas.TABLE_SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    for table_name in schemas.TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            table_path(str(folder), table_name),
        )
    return str(folder)


def make_landing_video_row(
    row_id: int, video_id: str, on: int = 0, handle: str = "a", **overrides: str | None
) -> dict:
    """Build a ``landing_videos`` row dated ``on`` days after ``BASE_DATE``."""
    defaults = {
        "title": "t",
        "publishedAt": "2024-01-01T00:00:00Z",
        "duration": "PT1S",
        "viewCount": "1",
    }
    key_fields = {
        "row_id": row_id,
        "handle": handle,
        "snapshot_date": offset_date(on),
        "video_id": video_id,
    }
    return {**key_fields, **defaults, **overrides}


def build_csv_content(
    records: Iterable[Sequence[str | None]], **dialect: object
) -> str:
    """Return the CSV content of a landing file, including the header."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n", **dialect})
    writer.writerows([schemas.LANDING_COLUMNS, *records])
    return buffer.getvalue()


def make_csv_record(
    video_id: str, title: str = "t", duration: str = "PT1S"
) -> list[str | None]:
    return [video_id, title, "2024-01-01T00:00:00Z", duration, "1", None, "3"]


def make_landing_file_row(
    file_id: int, content: str | None, handle: str = "a", on: int = 0
) -> dict:
    """Build a ``landing_files`` row dated ``on`` days after ``BASE_DATE``."""
    snapshot_key = {"handle": handle, "snapshot_date": offset_date(on)}
    return {
        "file_id": file_id,
        **snapshot_key,
        "arrived_at": BASE_TIMESTAMP,
        "content": content,
    }


def read_csv_file(path: Path) -> list[list[str]]:
    with open(path, encoding="utf-8", newline="") as file:
        return list(csv.reader(file, strict=True))


def make_channel_body(playlist_id: str | None, channel_id: str = "UC1") -> dict:
    return {
        "items": [
            {
                "id": channel_id,
                "contentDetails": {"relatedPlaylists": {"uploads": playlist_id}},
            }
        ]
    }


def make_page_body(
    video_ids: Iterable[str | None], next_token: str | None = None
) -> dict:
    items = [{"contentDetails": {"videoId": video_id}} for video_id in video_ids]
    return {"items": items, "nextPageToken": next_token}


def make_video_item(
    video_id: str | None, title: str | None = "t", **snippet: object
) -> dict:
    return {
        "id": video_id,
        "snippet": {"title": title, "publishedAt": "2024-01-01T00:00:00Z", **snippet},
        "contentDetails": {"duration": "PT1M1S"},
        "statistics": {"viewCount": "7"},
    }


def make_call_log_row(
    response_id: int,
    run_id: int,
    body: dict | str | None,
    status: int | None = 200,
    **request_fields: object,
) -> dict:
    """Build a row for any of the three API call log tables."""
    return {
        "response_id": response_id,
        "run_id": run_id,
        "fetched_at": BASE_TIMESTAMP,
        "logged_at": BASE_TIMESTAMP,
        "status": status,
        "body": json.dumps(body) if isinstance(body, dict) else body,
        **request_fields,
    }
