"""Ingest jobs: received feed documents to typed bronze rows, and the
bookkeeping reports over requests and payloads."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_warehouse.operators import bronze as bronze_ops
from indicator_warehouse.operators import quality
from indicator_warehouse.operators import requests as request_ops
from indicator_warehouse.operators.silver import conform_periods, conform_series, unify
from indicator_warehouse.plans.layers import in_parallel, silver_rows
from indicator_warehouse.functions.coercion import parse_day_first_date, parse_decimal_text, parse_period_code
from indicator_warehouse.plans.reference_sql import day_first_date_sql, decimal_text_sql, over_layers, period_code_sql
from indicator_warehouse.sources import landed, payloads
from indicator_warehouse.sources.fetch import (
    PERIOD_URL_TEMPLATE, SERIES_URL_TEMPLATE, fetch_payloads, recorded_answers, request_urls,
)
from indicator_warehouse.sources.tables import Warehouse

# Ingestion instant stamped on payload-derived rows unless the caller passes
# one: a fixed instant keeps reruns of the same input identical.
DEFAULT_INGESTED_AT = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return landed.feed_payloads(spark, folder), landed.feed_requests(spark, folder)


def payload_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted or rejected, with reason and element count, for every received document."""
    docs, reqs = _inputs(spark, folder)
    return payloads.classify_payloads(docs, reqs)


_VALID_JSON_ARRAY = "(json_type(TRY_CAST(body AS JSON)) = 'ARRAY')"

PAYLOAD_VALIDATION_SQL = f"""
SELECT p.payload_id, p.request_id, r.feed,
       (p.http_status IS NULL OR p.http_status = 200) AND coalesce({_VALID_JSON_ARRAY}, false) AS accepted,
       CASE WHEN p.http_status IS NOT NULL AND p.http_status <> 200 THEN 'http_status'
            WHEN NOT coalesce({_VALID_JSON_ARRAY}, false) THEN 'not_json_array' ELSE 'ok' END AS reason,
       CASE WHEN (p.http_status IS NULL OR p.http_status = 200) AND coalesce({_VALID_JSON_ARRAY}, false)
            THEN CAST(json_array_length(TRY_CAST(body AS JSON)) AS INTEGER) END AS elements
FROM feed_payloads p LEFT JOIN feed_requests r ON p.request_id = r.request_id
"""


def explode_series(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text rows of every accepted series-feed document, tagged from the request."""
    docs, reqs = _inputs(spark, folder)
    return payloads.explode_series(docs, reqs)


def explode_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text rows of every accepted period-feed document, captions skipped."""
    docs, reqs = _inputs(spark, folder)
    return payloads.explode_periods(docs, reqs)


def series_rows_from_payloads(spark: SparkSession, folder: str, ingested_at: datetime = DEFAULT_INGESTED_AT):
    """Typed series-feed rows from the received documents, without storing them."""
    docs, reqs = _inputs(spark, folder)
    return bronze_ops.series_bronze(payloads.explode_series(docs, reqs), ingested_at)


def period_rows_from_payloads(spark: SparkSession, folder: str, ingested_at: datetime = DEFAULT_INGESTED_AT):
    """Typed period-feed rows from the received documents, without storing them."""
    docs, reqs = _inputs(spark, folder)
    return bronze_ops.period_bronze(payloads.explode_periods(docs, reqs), ingested_at)


def ingest_series_feed(spark: SparkSession, folder: str, ingested_at: datetime = DEFAULT_INGESTED_AT,
                       warehouse: Warehouse | None = None) -> DataFrame:
    """Type accepted series-feed documents into ``bronze.series_feed`` and
    store its null census and coverage beside it; return the stored rows."""
    wh = warehouse or Warehouse.for_landing(spark, folder)
    stored = wh.write(series_rows_from_payloads(spark, folder, ingested_at), "bronze", "series_feed")
    wh.write(quality.null_census({"series": stored}), "bronze", "series_feed_nulls")
    wh.write(quality.coverage(stored, ["indicator", "series_code"]), "bronze", "series_feed_coverage")
    return stored


def ingest_period_feed(spark: SparkSession, folder: str, ingested_at: datetime = DEFAULT_INGESTED_AT,
                       warehouse: Warehouse | None = None) -> DataFrame:
    """Type accepted period-feed documents (headers skipped) into
    ``bronze.period_feed`` with its null census and coverage; return the rows."""
    wh = warehouse or Warehouse.for_landing(spark, folder)
    stored = wh.write(period_rows_from_payloads(spark, folder, ingested_at), "bronze", "period_feed")
    wh.write(quality.null_census({"period": stored}), "bronze", "period_feed_nulls")
    wh.write(quality.coverage(stored, ["indicator"], order=False), "bronze", "period_feed_coverage")
    return stored


def request_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: attempts, accepted documents, elements received and completeness."""
    docs, reqs = _inputs(spark, folder)
    return request_ops.request_status(reqs, docs)


REQUEST_STATUS_REPORT_SQL = f"""
WITH p AS (
    SELECT request_id, fetched_at,
           (http_status IS NULL OR http_status = 200) AND coalesce({_VALID_JSON_ARRAY}, false) AS ok,
           json_array_length(TRY_CAST(body AS JSON)) AS n
    FROM feed_payloads)
SELECT r.request_id, r.feed, r.indicator, count(p.request_id) AS attempts,
       count(*) FILTER (WHERE p.ok) AS accepted_payloads,
       CAST(coalesce(sum(CASE WHEN p.ok THEN p.n END), 0) AS BIGINT) AS elements,
       min(p.fetched_at) AS first_fetched_at, max(p.fetched_at) AS last_fetched_at,
       count(*) FILTER (WHERE p.ok) >= 1 AS complete
FROM feed_requests r LEFT JOIN p ON r.request_id = p.request_id
GROUP BY r.request_id, r.feed, r.indicator
"""


def pending_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that still lack an accepted document, to resume an interrupted fetch."""
    docs, reqs = _inputs(spark, folder)
    return request_ops.pending_requests(reqs, docs)


def duplicate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat another document of the same request byte for byte."""
    return request_ops.duplicate_payloads(landed.feed_payloads(spark, folder))


DUPLICATE_PAYLOADS_SQL = """
SELECT request_id, min(payload_id) AS kept_payload_id, count(*) AS copies,
       list_sort(list(payload_id)) AS payload_ids
FROM feed_payloads GROUP BY request_id, body HAVING count(*) > 1
"""


def payload_window_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted series document: elements dated outside the requested window."""
    docs, reqs = _inputs(spark, folder)
    return request_ops.payload_window_check(docs, reqs)


def resume_fetch(spark: SparkSession, folder: str, timeout: float = 30.0, partitions: int | None = None,
                 series_template: str = SERIES_URL_TEMPLATE, period_template: str = PERIOD_URL_TEMPLATE) -> DataFrame:
    """Fetch again only the requests that still lack an accepted payload, so an
    interrupted ingest resumes without re-fetching what already arrived."""
    docs, reqs = _inputs(spark, folder)
    pending = reqs.join(request_ops.pending_requests(reqs, docs).select("request_id"), "request_id", "left_semi")
    return fetch_payloads(request_urls(pending, series_template, period_template), timeout, partitions)


ANSWERS = ("bronze", "answers")


def fetch_missing(wh: Warehouse, requests: DataFrame, fetch: Callable[[DataFrame], DataFrame], steps: int) -> DataFrame:
    """Fetch the requests that lack an accepted answer and store what arrives, in ``steps``; return all stored answers.

    Each step is stored as soon as it is fetched, so a stopped run loses one step at most.
    """
    step = F.pmod(F.xxhash64("request_id"), F.lit(steps))
    for number in range(steps):
        mine = request_urls(requests).where(step == number)
        if wh.version(*ANSWERS):
            mine = mine.join(accepted_answers(wh.read(*ANSWERS)), "request_id", "left_anti")
        wh.append(fetch(mine), *ANSWERS, part=uuid.uuid4().hex)
    return wh.read(*ANSWERS)


def accepted_answers(answers: DataFrame) -> DataFrame:
    """The stored documents that can be typed: status 200 and a JSON array."""
    return answers.where((F.col("http_status") == 200) & F.coalesce(payloads.is_json_array(F.col("body")), F.lit(False)))


def services_to_bronze(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None,
    fetch: Callable[[DataFrame], DataFrame] = fetch_payloads, steps: int = 4, ingested_at: datetime = DEFAULT_INGESTED_AT,
) -> DataFrame:
    """Fetch every request of the manifest, store the answers, and type them into both bronze tables.

    Answers are stored before they are parsed and are never fetched twice: after
    a stop, the next call fetches only what lacks an accepted document. Returns, per
    requested series, its requests, those that failed, and the rows, dates and missing values that arrived.
    """
    wh = warehouse or Warehouse.for_landing(spark, folder)
    requests = landed.feed_requests(spark, folder)
    answers = accepted_answers(fetch_missing(wh, requests, fetch, steps)).select(
        F.col("request_id").alias("payload_id"), "request_id", "http_status", "body"
    )
    series, periods = payloads.explode_series(answers, requests), payloads.explode_periods(answers, requests)
    in_parallel(
        lambda: wh.write(bronze_ops.series_bronze(series, ingested_at), "bronze", "series_feed"),
        lambda: wh.write(bronze_ops.period_bronze(periods, ingested_at), "bronze", "period_feed"),
    )
    rows = series.select("payload_id", parse_day_first_date("data").alias("ref_date"), parse_decimal_text("valor").alias("value")).unionByName(
        periods.select("payload_id", parse_period_code("d3c").alias("ref_date"), parse_decimal_text("v").alias("value"))
    )
    arrived = rows.groupBy(F.col("payload_id").alias("request_id")).agg(
        F.count("*").alias("rows"), F.min("ref_date").alias("first"), F.max("ref_date").alias("last"), F.count_if(F.col("value").isNull()).alias("nulls")
    )
    accepted = answers.select("request_id", F.lit(True).alias("accepted"))
    code = F.when(F.col("feed") == "series", F.col("series_code")).otherwise(F.col("variable_code"))
    return requests.join(accepted, "request_id", "left").join(arrived, "request_id", "left").groupBy(
        "feed", "indicator", "source", code.alias("code")
    ).agg(
        F.count("*").alias("requests"), F.count_if(F.col("accepted").isNull()).alias("failed"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"), F.min("first").alias("first_date"), F.max("last").alias("last_date"),
        F.coalesce(F.sum("nulls"), F.lit(0)).alias("null_values"),
    )


def recorded_services_to_bronze(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """:func:`services_to_bronze` with the landing's recorded responses in place of the services."""
    wh = warehouse or Warehouse.for_landing(spark, f"{folder.rstrip('/')}#recorded")
    return services_to_bronze(spark, folder, wh, recorded_answers(landed.read_landed(spark, folder, "recorded_responses")))


def backfill_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests for the days and months that no accepted answer covers yet."""
    docs, reqs = _inputs(spark, folder)
    return request_ops.uncovered_windows(reqs, docs)


def reconcile_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Per answered series: figures that landed as answered, landed differently, or are missing.

    Answered and landed figures are grouped together instead of joined, so
    missing codes compare as equal and repeats collapse before the shuffle.
    """
    answered = unify(conform_series(series_rows_from_payloads(spark, folder)), conform_periods(period_rows_from_payloads(spark, folder)))
    return quality.reconcile_figures(answered, silver_rows(spark, folder))


_ANSWERED_SQL = f"""
answered AS (
    SELECT r.indicator, 'BCB_SGS' AS source, r.series_code AS source_code,
           {day_first_date_sql("json_extract_string(e, '$.data')")} AS ref_date,
           {decimal_text_sql("json_extract_string(e, '$.valor')")} AS value
    FROM accepted p JOIN feed_requests r USING (request_id), LATERAL (SELECT unnest(CAST(p.body AS JSON[])) AS e)
    WHERE r.feed = 'series'
    UNION ALL
    SELECT r.indicator, r.source, r.variable_code, {period_code_sql("json_extract_string(e, '$.D3C')")},
           {decimal_text_sql("json_extract_string(e, '$.V')")}
    FROM accepted p JOIN feed_requests r USING (request_id), LATERAL (SELECT unnest(CAST(p.body AS JSON[])[2:]) AS e)
    WHERE r.feed = 'period')
"""

RECONCILE_ANSWERS_SQL = over_layers(f"""
, accepted AS (
    SELECT * FROM feed_payloads WHERE (http_status IS NULL OR http_status = 200) AND coalesce({_VALID_JSON_ARRAY}, false)),
{_ANSWERED_SQL},
figures AS (SELECT DISTINCT * FROM answered WHERE ref_date IS NOT NULL AND value IS NOT NULL),
judged AS (
    SELECT f.*, CASE
        WHEN EXISTS (SELECT 1 FROM silver s WHERE s.indicator IS NOT DISTINCT FROM f.indicator AND s.source IS NOT DISTINCT FROM f.source
                     AND s.source_code IS NOT DISTINCT FROM f.source_code AND s.ref_date = f.ref_date AND s.value = f.value) THEN 'landed'
        WHEN EXISTS (SELECT 1 FROM silver s WHERE s.indicator IS NOT DISTINCT FROM f.indicator AND s.source IS NOT DISTINCT FROM f.source
                     AND s.source_code IS NOT DISTINCT FROM f.source_code AND s.ref_date = f.ref_date AND s.value IS NOT NULL) THEN 'different'
        ELSE 'missing' END AS verdict
    FROM figures f)
SELECT indicator, source, source_code, count(*) AS figures, count(*) FILTER (WHERE verdict = 'landed') AS landed,
       count(*) FILTER (WHERE verdict = 'different') AS different, count(*) FILTER (WHERE verdict = 'missing') AS missing,
       min(ref_date) FILTER (WHERE verdict = 'missing') AS first_missing, max(ref_date) FILTER (WHERE verdict = 'missing') AS last_missing
FROM judged GROUP BY indicator, source, source_code
""")
