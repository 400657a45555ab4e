"""Fetching feed documents for a request manifest, in parallel on executors.

Each manifest row becomes one URL (built with ``format_string`` from the
provider's template); the manifest is spread over ``partitions`` tasks, and
each task fetches its requests one after another, so the partition count is
both the parallelism and the cap on concurrent requests to the providers.
Every request lands as one row with its HTTP status, body and error, so a
failed request stays visible to the pending-request report instead of
stopping the run.

Spark may run a task twice; store the fetched rows once and parse the stored
copy rather than fetching again inside later jobs.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Public endpoints of the two providers: the central bank's time-series
# service (series code, first date, last date; dates dd/MM/yyyy) and the
# statistics office's table service (table, variable, first and last yyyyMM).
SERIES_URL_TEMPLATE = "https://api.bcb.gov.br/dados/serie/bcdata.sgs.%s/dados?formato=json&dataInicial=%s&dataFinal=%s"
PERIOD_URL_TEMPLATE = "https://apisidra.ibge.gov.br/values/t/%s/n1/all/v/%s/p/%s-%s"

FETCHED_SCHEMA = (
    "request_id bigint, url string, http_status int, body string, error string, fetched_at timestamp"
)


def request_urls(requests: DataFrame, series_template: str = SERIES_URL_TEMPLATE,
                 period_template: str = PERIOD_URL_TEMPLATE) -> DataFrame:
    """The manifest with the URL of each request."""
    url = (
        F.when(F.col("feed") == "series",
               F.format_string(series_template, "series_code", "range_start", "range_end"))
        .when(F.col("feed") == "period",
              F.format_string(period_template, "table_code", "variable_code", "range_start", "range_end"))
    )
    return requests.withColumn("url", url)


def _fetch_one(url: str | None, timeout: float) -> tuple[int | None, str | None, str | None]:
    if url is None:
        return None, None, "no url for this feed"
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            status = getattr(response, "status", None)
            return status, response.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as exc:
        body = exc.read().decode("utf-8", errors="replace") if exc.fp is not None else None
        return exc.code, body, f"HTTP {exc.code}"
    except Exception as exc:  # network failures are data: they land as an error row
        return None, None, f"{type(exc).__name__}: {exc}"


def fetch_payloads(requests_with_url: DataFrame, timeout: float = 30.0, partitions: int | None = None,
                   on_error: str = "keep") -> DataFrame:
    """Fetch one document per request row (columns ``request_id`` and ``url``).

    ``on_error='keep'`` lands failed requests as rows with their error;
    ``on_error='raise'`` fails the task, and after Spark's retries the job.
    """
    if on_error not in ("keep", "raise"):
        raise ValueError("on_error must be 'keep' or 'raise'")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            results = [_fetch_one(u, timeout) for u in pdf["url"]]
            errors = [r[2] for r in results]
            if on_error == "raise" and any(e is not None for e in errors):
                raise RuntimeError(next(e for e in errors if e is not None))
            yield pd.DataFrame(
                {
                    "request_id": pdf["request_id"],
                    "url": pdf["url"],
                    "http_status": pd.array([r[0] for r in results], dtype="Int32"),
                    "body": [r[1] for r in results],
                    "error": errors,
                    "fetched_at": [datetime.now(timezone.utc)] * len(pdf),
                }
            )

    manifest = requests_with_url.select("request_id", "url")
    n = partitions or manifest.sparkSession.sparkContext.defaultParallelism
    return manifest.repartition(n, "request_id").mapInPandas(fetch, FETCHED_SCHEMA)


def recorded_answers(recordings: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A fetcher that replays recorded responses (response_id, url, http_status, body) instead of asking the services.

    An address answers with its latest recording; one never recorded lands as an error.
    """
    latest = recordings.where(F.col("url").isNotNull()).groupBy("url").agg(
        F.max_by(F.struct("http_status", "body"), "response_id").alias("answer")
    )

    def replay(requests_with_url: DataFrame) -> DataFrame:
        return requests_with_url.select("request_id", "url").join(latest, "url", "left").select(
            "request_id", "url", "answer.http_status", "answer.body",
            F.when(F.col("answer").isNull(), "no response recorded").alias("error"), F.current_timestamp().alias("fetched_at"),
        )

    return replay
