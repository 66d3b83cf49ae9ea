"""Executor-side HTTP requests and retries for live extractions."""

import datetime as dt
import http.client
import json
import os
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a URL without the API key. Returns the status and body, both None if there is no response.
Transport = Callable[[str], tuple[int | None, str | None]]


@dataclass(frozen=True)
class HttpTransport:
    """Calls the API using a key read from the executor's environment.

    Only the environment variable's name is configured, so the key never appears in plans, tasks,
    logs or tables. It is also redacted from response bodies that echo the request.
    """

    key_variable: str = "REELHOUSE_API_KEY"
    timeout_seconds: float = 30.0

    def __call__(self, url: str) -> tuple[int | None, str | None]:
        api_key = os.environ.get(self.key_variable)
        if not api_key:
            raise RuntimeError(
                f"set {self.key_variable} in the environment of the executors"
            )
        encoded_key = urllib.parse.quote_plus(api_key)
        try:
            status, body = self._get(f"{url}&key={encoded_key}")
        except (OSError, ValueError, http.client.HTTPException):
            # Suppress these errors because their messages may contain the URL and API key.
            return None, None
        text = body.decode(errors="replace")
        return status, text.replace(api_key, "REDACTED").replace(
            encoded_key, "REDACTED"
        )

    def _get(self, url: str) -> tuple[int, bytes]:
        try:
            response = urllib.request.urlopen(url, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read()


@dataclass(frozen=True)
class RetryingHttpClient:
    """Sends requests sequentially, retrying transient failures with exponential backoff."""

    transport: Transport
    max_attempts: int = 3
    first_pause_seconds: float = 1.0

    def attempts(self, url: str) -> Iterator[dict]:
        """Send a request with retries, yielding the call log fields for each attempt."""
        for attempt in range(self.max_attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            fetched_at = dt.datetime.now(dt.timezone.utc)
            start_time = time.monotonic()
            status, body = self.transport(url)
            yield {
                "fetched_at": fetched_at,
                "status": status,
                "elapsed_ms": int((time.monotonic() - start_time) * 1000),
                "body": body,
            }
            if not _is_transient(status, body):
                return

    def pages(self, url: str, token_param: str) -> Iterator[dict]:
        """Yield every attempt for each page until pagination ends, fails or repeats a token."""
        token, seen_tokens = None, set()
        while token not in seen_tokens:
            seen_tokens.add(token)
            page_query = (
                ""
                if token is None
                else "&" + urllib.parse.urlencode({token_param: token})
            )
            for call in self.attempts(url + page_query):
                yield {**call, "page_token": token}
            token = (_decode_response(call["status"], call["body"]) or {}).get(
                "nextPageToken"
            )


def _decode_response(status: int | None, body: str | None) -> dict | None:
    if status is None or status >= 400 or body is None:
        return None
    try:
        payload = json.loads(body)
    except ValueError:
        return None
    return payload if isinstance(payload, dict) else None


def _is_transient(status: int | None, body: str | None) -> bool:
    """Return whether the call failed with a retryable error.

    Connection failures, rate limits, server errors and truncated bodies are retryable. Client
    errors other than 429 are not.
    """
    if status is None or status == 429 or status >= 500:
        return True
    return status < 400 and _decode_response(status, body) is None
