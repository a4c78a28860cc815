"""Transports that send requests over HTTP or replay recorded responses.

A transport takes a DataFrame of requests, each with its ``try_number``, and a timeout in milliseconds.
It returns the same rows with the response columns added. An attempt with no response within the timeout
has a null status and body; a transport never raises because a single request failed.
"""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourmill.schemas import RESPONSE_SCHEMA
from hourmill.session import register_pickle_by_value

Transport = Callable[[DataFrame, int | None], DataFrame]
Getter = Callable[[str, float | None], tuple[int, str]]

RESPONSE_COLUMNS = ["fetched_ts", "status_code", "elapsed_ms", "body"]


def http_get(url: str, timeout_seconds: float | None) -> tuple[int, str]:
    """Send a GET request and return its status code and body. HTTP error statuses do not raise."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout_seconds)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode(errors="replace")


def _send_request(
    get: Getter, url: str, timeout_ms: int | None
) -> tuple[datetime, int | None, int, str | None]:
    fetched_ts = datetime.now(UTC).replace(tzinfo=None)
    start_time = time.monotonic()
    try:
        status, body = get(url, timeout_ms and timeout_ms / 1000)
    except (OSError, http.client.HTTPException):
        status, body = None, None
    elapsed_ms = int((time.monotonic() - start_time) * 1000)
    if timeout_ms is not None and elapsed_ms > timeout_ms:
        status, body = None, None
    return fetched_ts, status, elapsed_ms, body


def make_http_transport(
    url: str, tasks: int = 8, threads_per_task: int = 4, get: Getter = http_get
) -> Transport:
    """Build a transport that GETs ``url`` once per attempt from the executors.

    At most ``tasks * threads_per_task`` requests run concurrently.
    """
    if not url.startswith(("http://", "https://")):
        raise ValueError("the service's address must start with http:// or https://")
    register_pickle_by_value(__name__)

    def send(requests: DataFrame, timeout_ms: int | None) -> DataFrame:
        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            with ThreadPoolExecutor(threads_per_task) as pool:
                for batch in batches:
                    responses = pool.map(
                        lambda _: _send_request(get, url, timeout_ms), batch.index
                    )
                    yield batch.join(
                        pd.DataFrame(list(responses), batch.index, RESPONSE_COLUMNS)
                    )

        schema = StructType(
            [*requests.schema, *(RESPONSE_SCHEMA[name] for name in RESPONSE_COLUMNS)]
        )
        return requests.repartition(tasks, "request_id").mapInPandas(
            fetch_partition, schema
        )

    return send


def make_replay_transport(recorded_df: DataFrame) -> Transport:
    """Build a transport that replays the first recorded response for each attempt, without network access."""

    def send(requests: DataFrame, timeout_ms: int | None) -> DataFrame:
        first_response = F.min_by(F.struct(*RESPONSE_COLUMNS), "response_id").alias(
            "answer"
        )
        # Broadcast the few distinct try numbers to filter out other attempts' bodies before the shuffle.
        matched_df = recorded_df.join(
            F.broadcast(requests.select("try_number").distinct()),
            "try_number",
            "left_semi",
        )
        responses = matched_df.groupBy("request_id", "try_number").agg(first_response)
        joined_df = requests.join(
            responses, ["request_id", "try_number"], "left"
        ).select(*requests.columns, "answer.*")
        if timeout_ms is None:
            return joined_df
        within_timeout = F.coalesce(F.col("elapsed_ms") <= timeout_ms, F.lit(True))
        return joined_df.withColumns(
            {
                name: F.when(within_timeout, F.col(name))
                for name in ("status_code", "body")
            }
        )

    return send
