"""Executor-side HTTP client for paginated downloads."""

import http.client
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FetchResult = tuple[int | None, str | None]


@dataclass(frozen=True)
class Fetcher:
    """Fetches URLs, retrying transient failures with exponential backoff. Times are in seconds."""

    timeout: float = 60.0
    attempts: int = 3
    first_wait: float = 1.0

    def answer_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fetch each row's ``address`` and replace it with the ``http_status`` and ``body``."""
        for batch in batches:
            for index, url in enumerate(batch["address"].to_pylist()):
                status, body = self.get(url)
                yield (
                    batch.slice(index, 1)
                    .drop_columns("address")
                    .append_column("http_status", pa.array([status], pa.int32()))
                    .append_column("body", pa.array([body], pa.string()))
                )

    def get(self, url: str) -> FetchResult:
        """Return the last attempt's status and body, both None if it got no readable response."""
        status, body = self._request(url)
        for retry in range(self.attempts - 1):
            if (
                status is not None
                and status < 500
                and status != http.HTTPStatus.TOO_MANY_REQUESTS
            ):
                break
            time.sleep(self.first_wait * 2**retry)
            status, body = self._request(url)
        return status, body

    def _request(self, url: str) -> FetchResult:
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as response:
                return response.status or 200, response.read().decode("utf-8-sig")
        except urllib.error.HTTPError as error:
            return error.code, str(error.reason)
        except (OSError, http.client.HTTPException, UnicodeDecodeError):
            return None, None
