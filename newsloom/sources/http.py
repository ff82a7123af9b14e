"""Distributed HTTP fetching for a DataFrame column of URLs."""

import json
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, nullcontext
from datetime import datetime
from functools import partial
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from newsloom.session import temporary_settings
from newsloom.storage import materialize

# Takes a URL and a timeout in seconds, and returns the response body or raises.
Download = Callable[[str, float], str]

REQUESTS_PER_TASK = 8

# Limits memory use: each task buffers the responses for one Arrow batch.
URLS_PER_BATCH = 128

_RESPONSE_FIELDS = {
    "text": "string",
    "error": "string",
    "attempts": "bigint",
    "fetched_at": "timestamp_ntz",
}


def require_http(url: str) -> None:
    """Reject non-HTTP(S) URLs. Crawled URLs are untrusted, and other schemes could access local files."""
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError(f"Not an HTTP url: {url}")


def download_text(url: str, timeout: float) -> str:
    """Send a GET request and return the decoded body. Raises on an HTTP error status."""
    require_http(url)
    with urlopen(url, timeout=timeout) as response:
        return response.read().decode(
            response.headers.get_content_charset("utf-8"), errors="replace"
        )


def download_json(download: Download, url: str, timeout: float) -> str:
    """Return the response body from ``download``, raising if it is truncated or otherwise invalid JSON."""
    text = download(url, timeout)
    json.loads(text)
    return text


def fetch_with_retries(
    download: Download,
    url: str,
    timeout: float,
    delays: Sequence[float],
    sleep: Callable[[float], None] = time.sleep,
) -> tuple[str | None, str | None, int, datetime]:
    """Fetch a URL with retries and return ``(text, error, attempts, fetched_at)``.

    If every attempt fails, the last error is returned instead of the text. Only ``ImportError`` is re-raised.
    """
    for attempt, delay in enumerate((*delays, None), start=1):
        try:
            return download(url, timeout), None, attempt, datetime.now()
        except ImportError:
            raise
        except Exception as exc:
            if delay is None:
                return None, f"{type(exc).__name__}: {exc}", attempt, datetime.now()
            sleep(delay)


def fetch_urls(
    requests_df: DataFrame,
    timeout: float,
    retry_delays: Sequence[float] = (),
    download: Download = download_text,
    browser: Callable[[], AbstractContextManager[Download]] | None = None,
) -> DataFrame:
    """Fetch each row's ``url`` and add the ``text``, ``error``, ``attempts`` and ``fetched_at`` columns.

    Failed requests are retried after each delay in ``retry_delays`` (seconds), then recorded in ``error``. If
    ``browser`` is given, each task opens one browser and fetches its URLs sequentially. Responses are materialized so
    that reusing the result does not repeat the requests.
    """

    @pandas_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _RESPONSE_FIELDS.items())
    )
    def fetch_udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        with browser() if browser else nullcontext(download) as get, ThreadPoolExecutor(
            REQUESTS_PER_TASK
        ) as pool:
            fetch = partial(
                fetch_with_retries, get, timeout=timeout, delays=retry_delays
            )
            for urls in batches:
                yield pd.DataFrame(
                    (map if browser else pool.map)(fetch, urls),
                    columns=list(_RESPONSE_FIELDS),
                )

    # A request is a few bytes but takes seconds, so Spark's size-based partitioning would leave most cores idle.
    spark = requests_df.sparkSession
    repartitioned_df = requests_df.repartition(
        spark.sparkContext.defaultParallelism, "url"
    )
    responses_df = repartitioned_df.withColumn(
        "response", fetch_udf.asNondeterministic()("url")
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(URLS_PER_BATCH)}
    ):
        return materialize(
            responses_df.select(*requests_df.columns, "response.*"), "responses"
        )
