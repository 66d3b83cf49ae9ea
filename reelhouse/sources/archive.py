"""Serve extraction requests from archived API calls."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.endpoints import Endpoint


class ResponseSource(Protocol):
    """Provides the API responses for an extraction's requests."""

    def calls(self, endpoint: Endpoint, requests: DataFrame) -> DataFrame:
        """Return calls in the endpoint's table schema for requests keyed by ``run_id`` and subject.

        A paginated request covers all of its pages. The result may include retries and unrelated
        calls, and has no row for a request that was never answered.
        """


class ArchivedResponseSource:
    """Replays runs from the call logs, without any network access."""

    def __init__(self, logs: Mapping[Endpoint, DataFrame], runs: DataFrame):
        self._logs = logs
        self._least, self._greatest = runs.agg(F.min("run_id"), F.max("run_id")).first()

    def calls(self, endpoint: Endpoint, requests: DataFrame) -> DataFrame:
        """Return the endpoint's call log, filtered to the range of replayed run IDs.

        Run IDs increase over time, so the range filter skips most of the archive.
        """
        return self._logs[endpoint].where(
            F.col("run_id").between(self._least, self._greatest)
        )
