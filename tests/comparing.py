"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import datetime as dt
import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from reelhouse import schemas
from reelhouse.sources.tables import table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in schemas.TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
        )
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps converted to naive UTC."""
    return _sorted_rows(df.toArrow())


def query_duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    """Query the input tables with DuckDB and return rows in ``collect_sorted_rows`` format."""
    with connect_duckdb(data_dir) as connection:
        return _sorted_rows(connection.sql(sql).to_arrow_table())


def assert_matches_sql(actual: pa.Table, data_dir: str, sql: str) -> None:
    """Assert that the schema and rows match the DuckDB query result, within float tolerance."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(_sorted_rows(actual), _sorted_rows(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, within float tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        assert left == right or all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def normalize_value(value: object) -> object:
        if isinstance(value, dt.datetime) and value.tzinfo:
            return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value

    columns = (
        [normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sorted(zip(*columns), key=_sort_key)


def _sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-9)
    return left == right
