"""Per-row HTTP requests to an external service, sent from the executors.

Functions that run in tasks are nested so that they are pickled by value, and executors do not need
this package installed.
"""

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from http.client import HTTPException

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

Sender = Callable[[str], str]


def make_json_sender(url: str, timeout_seconds: float = 30) -> Sender:
    """Create a sender that POSTs a JSON payload to `url` and returns the response body.

    HTTP 429 and 5xx errors are raised; for other HTTP errors the body is returned as usual.
    """

    def post(payload: str) -> str:
        headers = {"Content-Type": "application/json"}
        request = urllib.request.Request(url, payload.encode(), headers)
        try:
            with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
                return response.read().decode(errors="replace")
        except urllib.error.HTTPError as error:
            if error.code == 429 or error.code >= 500:
                raise
            return error.read().decode(errors="replace")

    return post


def send_requests(
    requests_df: DataFrame,
    send: Sender,
    tasks: int,
    threads_per_task: int = 8,
    attempts: int = 3,
    backoff_seconds: float = 0.5,
) -> DataFrame:
    """Send each row's `payload` and replace it with the response `body`, null if all attempts fail.

    At most `tasks * threads_per_task` requests are in flight. Spark task retries resend their
    requests, so requests must be free of side effects.
    """

    def send_with_retries(payload: str) -> str | None:
        for attempt in range(attempts):
            time.sleep(backoff_seconds * (2**attempt - 1))
            try:
                return send(payload)
            except (OSError, HTTPException):
                continue
        return None

    def send_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(threads_per_task) as pool:
            for batch in batches:
                bodies = list(pool.map(send_with_retries, batch.pop("payload")))
                yield batch.assign(
                    body=pd.Series(bodies, index=batch.index, dtype=object)
                )

    schema = StructType(
        [*requests_df.drop("payload").schema, StructField("body", StringType())]
    )
    return requests_df.repartition(tasks).mapInPandas(send_batches, schema)
