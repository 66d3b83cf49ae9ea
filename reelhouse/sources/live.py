"""Serve extraction requests by calling the live API."""

import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelhouse import schemas
from reelhouse.endpoints import DEFAULT_BASE_URL, PAGE_PARAMETER, Endpoint
from reelhouse.sinks.table import Table
from reelhouse.sources.http_client import RetryingHttpClient, HttpTransport

# Response bodies reach about 100 KB, so this limits a task's buffer to a few megabytes.
_CALLS_PER_BATCH = 64

_CALL_ARROW_SCHEMA = pa.schema(
    {
        "run_id": pa.int64(),
        "subject": pa.string(),
        "page_token": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "status": pa.int32(),
        "elapsed_ms": pa.int32(),
        "body": pa.string(),
    }
)
_CALL_SPARK_SCHEMA = (
    "run_id bigint, subject string, page_token string, "
    "fetched_at timestamp, status int, elapsed_ms int, body string"
)


class LiveResponseSource:
    """Calls the API from the executors and archives every response before it is consumed.

    Spark recomputes a lazy DataFrame for each action, which would consume API quota again.
    Downstream steps therefore read the archive, and already archived requests are skipped. A
    retried task repeats its own calls, but only one task attempt is archived.

    Args:
        archive_dir: The output directory, with one table per endpoint.
        caller: The HTTP client, which defines the transport and retry policy.
        concurrency: The maximum number of in-flight calls across the cluster.
    """

    def __init__(
        self,
        spark: SparkSession,
        archive_dir: str,
        caller: RetryingHttpClient | None = None,
        base_url: str = DEFAULT_BASE_URL,
        concurrency: int = 8,
    ):
        self._spark = spark
        self._archive_dir = archive_dir
        self._caller = caller or RetryingHttpClient(HttpTransport())
        self._base_url = base_url
        self._concurrency = concurrency

    def archive(self, endpoint: Endpoint) -> Table:
        """Return the table of the endpoint's archived calls."""
        return Table(self._spark, f"{self._archive_dir}/{endpoint.table}")

    def calls(self, endpoint: Endpoint, requests: DataFrame) -> DataFrame:
        """Send the requests that aren't archived yet and return the endpoint's archive."""
        archive = self.archive(endpoint)
        join_keys = ["run_id", endpoint.subject]
        next_id = 0
        pending = requests.select(*join_keys).distinct()
        if archive.exists():
            pending = pending.join(archive.read(), join_keys, "left_anti")
            next_id = (archive.read().agg(F.max("response_id")).first()[0] or 0) + 1
        # A request's attempts run sequentially in one task, so later attempts get higher IDs.
        calls = self._fetch(endpoint, pending).withColumns(
            {
                "response_id": F.monotonically_increasing_id() + next_id,
                endpoint.subject: F.col("subject"),
                "logged_at": F.timestamp_millis(
                    F.unix_millis("fetched_at") + F.col("elapsed_ms")
                ),
            }
        )
        archive.append(
            calls.select(
                StructType.fromDDL(schemas.TABLE_SCHEMAS[endpoint.table]).names
            )
        )
        return archive.read()

    def _fetch(self, endpoint: Endpoint, requests: DataFrame) -> DataFrame:
        client, paged = self._caller, endpoint.paged

        def fetch_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            calls = (
                {"run_id": run_id, "subject": subject, **call}
                for batch in batches
                for run_id, subject, url in zip(*batch.to_pydict().values())
                for call in (
                    client.pages(url, PAGE_PARAMETER) if paged else client.attempts(url)
                )
            )
            while chunk := list(itertools.islice(calls, _CALLS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, _CALL_ARROW_SCHEMA)

        subject = F.col(endpoint.subject)
        return (
            requests.repartition(self._concurrency, "run_id", endpoint.subject)
            .select(
                "run_id", subject, endpoint.url(subject, self._base_url).alias("url")
            )
            .mapInArrow(fetch_partition, _CALL_SPARK_SCHEMA)
        )
