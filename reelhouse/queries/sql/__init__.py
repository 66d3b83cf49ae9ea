"""DuckDB SQL equivalents of the queries, written against views named after the input tables."""

from importlib import resources

_SHARED_CTES_NAME = "shared_steps"

# Warehouse facts joined to their dimensions. Omits surrogate keys, whose values are unspecified.
WAREHOUSE_FACTS_SQL = """
SELECT video_id, d.snapshot_date, lower(regexp_replace(d.handle, '^@', '')) AS channel, c.title,
  item->>'$.snippet.categoryId' AS category_id, d.views, d.likes, d.comments
FROM video_days d JOIN current_videos c USING (video_id) LEFT JOIN latest_items USING (video_id)
"""


def _read_sql_file(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL file. Estimates and models have none."""
    filenames = (file.name for file in resources.files(__name__).iterdir())
    query_names = {
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    }
    return sorted(query_names - {_SHARED_CTES_NAME})


def with_shared_ctes(query: str) -> str:
    """Prepend the CTEs in ``shared_steps.sql`` to make a query self-contained."""
    return f"{_read_sql_file(_SHARED_CTES_NAME)}SELECT * FROM (\n{query})"


def get_query_sql(name: str) -> str:
    """Return the self-contained SQL for the named query."""
    return with_shared_ctes(_read_sql_file(name))
