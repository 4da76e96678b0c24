"""Calling the metadata service from the executors."""

from __future__ import annotations

import http.client
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.operators.tasks import register_module_by_value

register_module_by_value(__name__)

# How the service is asked for a title by its key.
FIND_PATH = "/3/find/"
FIND_PARAMETERS = {"external_source": "imdb_id"}
CREDENTIAL_PARAMETER = "api_key"

URL_ENV_VAR = "REELFORGE_LOOKUP_URL"
CREDENTIAL_ENV_VAR = "REELFORGE_LOOKUP_KEY"

CALL_SCHEMA = "tconst string, request_path string, http_status int, body string"

# From a request path to the HTTP status and the body. A retried task calls it again.
Lookup = Callable[[str], tuple[int, str]]


class CredentialError(RuntimeError):
    """The service refuses the credential, so no further call can succeed."""


@dataclass(frozen=True)
class HttpLookup:
    """A :data:`Lookup` over HTTP that tries again when throttled, out of service or cut off.

    It waits as long as ``Retry-After`` asks, up to ``longest_wait`` seconds.
    """

    base_url: str
    credential: str = field(repr=False)
    timeout_seconds: float = 30.0
    retry_waits: tuple[float, ...] = (1.0, 4.0, 16.0)
    longest_wait: float = 300.0

    @classmethod
    def from_environment(cls) -> HttpLookup | None:
        """The service that the environment names, or ``None`` if it names none."""
        url = os.environ.get(URL_ENV_VAR)
        credential = os.environ.get(CREDENTIAL_ENV_VAR)
        if bool(url) != bool(credential):
            raise ValueError(
                f"Set both {URL_ENV_VAR} and {CREDENTIAL_ENV_VAR}, or neither."
            )
        return cls(url, credential) if url else None

    def __call__(self, path: str) -> tuple[int, str]:
        for seconds in self.retry_waits:
            try:
                status, body, asked_wait = self._get(path)
            except (OSError, http.client.HTTPException):
                asked_wait = 0
            else:
                if status != 429 and status < 500:
                    return status, body
            time.sleep(max(seconds, min(asked_wait, self.longest_wait)))
        return self._get(path)[:2]

    def _get(self, path: str) -> tuple[int, str, int]:
        query = urllib.parse.urlencode(
            {CREDENTIAL_PARAMETER: self.credential, **FIND_PARAMETERS}
        )
        url = f"{self.base_url.rstrip('/')}{urllib.parse.quote(path)}?{query}"
        try:
            response = urllib.request.urlopen(url, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as refusal:
            response = refusal
        with response:
            if response.status in (401, 403):
                raise CredentialError(
                    f"The service refuses the credential: status {response.status}."
                )
            wait = response.headers.get("Retry-After", "")
            body = response.read().decode("utf-8", errors="replace")
            return response.status, body, int(wait) if wait.isdecimal() else 0


def build_request_paths(keys: DataFrame) -> DataFrame:
    """``tconst`` and its ``request_path``. Host and credential never enter a column."""
    requests = keys.select(
        "tconst", F.concat(F.lit(FIND_PATH), "tconst").alias("request_path")
    )
    return requests.filter(F.col("tconst").isNotNull())


def call_service(
    keys: DataFrame, lookup: Lookup, concurrency: int | None = None
) -> DataFrame:
    """Add each key's ``request_path``, ``http_status`` and ``body``; nulls where the call raised.

    ``concurrency`` tasks make one call at a time each; by default there is one per core. Every
    evaluation of the result calls again, so save it before using it.
    """

    def call_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            replies = [
                _try_lookup(lookup, path) for path in batch["request_path"].to_pylist()
            ]
            statuses = pa.array([status for status, _ in replies], pa.int32())
            bodies = pa.array([body for _, body in replies], pa.string())
            yield batch.append_column("http_status", statuses).append_column(
                "body", bodies
            )

    n_tasks = concurrency or keys.sparkSession.sparkContext.defaultParallelism
    requests = build_request_paths(keys).repartition(n_tasks, "tconst")
    return requests.mapInArrow(call_each, CALL_SCHEMA)


def _try_lookup(lookup: Lookup, path: str) -> tuple[int | None, str | None]:
    try:
        status, body = lookup(path)
    except CredentialError:
        raise
    except Exception:
        # The error's text is left out on purpose: it may hold the address with the credential.
        return None, None
    return status, body
