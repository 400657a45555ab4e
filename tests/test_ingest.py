"""Payload validation, decoding and request bookkeeping."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from compare import assert_same_bag, duckdb_rows
from indicator_warehouse import schemas
from indicator_warehouse.plans import ingest_jobs as jobs


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_payload_validation_matches_reference(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    assert_same_bag(jobs.payload_validation(spark, folder), folder, jobs.PAYLOAD_VALIDATION_SQL)


def test_request_status_matches_reference(spark, medium):
    assert_same_bag(jobs.request_status_report(spark, medium), medium, jobs.REQUEST_STATUS_REPORT_SQL)


def test_duplicate_payloads_matches_reference(spark, medium):
    assert_same_bag(jobs.duplicate_payloads(spark, medium), medium, jobs.DUPLICATE_PAYLOADS_SQL)


def test_pending_partitions_requests(spark, medium):
    pending = {r.request_id for r in jobs.pending_requests(spark, medium).collect()}
    complete = {r.request_id for r in jobs.request_status_report(spark, medium).collect() if r.complete}
    _, all_ids = duckdb_rows(medium, "SELECT request_id FROM feed_requests")
    assert pending.isdisjoint(complete)
    assert pending | complete == {r[0] for r in all_ids}


def _python_elements(body):
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return None
    return doc if isinstance(doc, list) else None


def test_explode_series_by_brute_force(spark, medium):
    """Rows per accepted payload equal its element count, fields as text."""
    _, rows = duckdb_rows(medium, """
SELECT p.payload_id, p.http_status, p.body, r.indicator, r.series_code
FROM feed_payloads p JOIN feed_requests r USING (request_id) WHERE r.feed = 'series'""")
    want = {}
    for pid, status, body, ind, code in rows:
        elems = _python_elements(body)
        if (status is None or status == 200) and elems is not None:
            for pos, e in enumerate(elems):
                def text(v):
                    if v is None:
                        return None
                    return v if isinstance(v, str) else json.dumps(v)
                want[(pid, pos)] = (ind, code, text(e.get("data")), text(e.get("valor")))
    got = {(r.payload_id, r.pos): (r.indicator, r.series_code, r.data, r.valor)
           for r in jobs.explode_series(spark, medium).collect()}
    assert got == want


def test_ingest_series_feed_stores_typed_rows(spark, medium):
    stored = jobs.ingest_series_feed(spark, medium)
    exploded = jobs.explode_series(spark, medium)
    assert stored.count() == exploded.count()
    assert stored.schema.simpleString() == schemas.SERIES_BRONZE.simpleString()
    assert stored.select("ingested_at").distinct().count() == 1


def test_ingest_period_feed_has_no_headers(spark, medium):
    stored = jobs.ingest_period_feed(spark, medium)
    assert stored.where(F.col("period_code") == "Mês (Código)").count() == 0
    assert stored.count() == jobs.explode_periods(spark, medium).count()


def test_window_check_counts(spark, medium):
    rows = jobs.payload_window_check(spark, medium).collect()
    assert rows
    for r in rows:
        assert r.elements == r.dated + r.unparsed
        assert r.in_window is None or r.in_window == (r.outside == 0)
    accepted = [r for r in jobs.payload_validation(spark, medium).collect() if r.accepted and r.feed == "series"]
    assert {r.payload_id for r in rows} == {r.payload_id for r in accepted}
