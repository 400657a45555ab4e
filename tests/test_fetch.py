"""The fetcher lands one row per request, keeps failures as rows, or raises."""

from __future__ import annotations

import os
import tempfile

import pytest

from indicator_warehouse.sources.fetch import fetch_payloads, request_urls
from indicator_warehouse import schemas


@pytest.fixture()
def documents():
    folder = tempfile.mkdtemp(prefix="run-")
    # made-up documents for the test: a series array, an empty array and an error object
    bodies = {1: '[{"data":"01/01/2020","valor":"1,5"}]', 2: "[]", 3: '{"erro": "made up"}'}
    for rid, body in bodies.items():
        with open(os.path.join(folder, f"{rid}.json"), "w", encoding="utf-8") as fh:
            fh.write(body)
    return folder, bodies


def _manifest(spark, folder, ids):
    return spark.createDataFrame([(i, f"file://{folder}/{i}.json") for i in ids], "request_id bigint, url string")


def test_fetch_lands_bodies_and_errors(spark, documents):
    folder, bodies = documents
    rows = {r.request_id: r for r in fetch_payloads(_manifest(spark, folder, [1, 2, 3, 4]), partitions=2).collect()}
    assert set(rows) == {1, 2, 3, 4}
    for rid, body in bodies.items():
        assert rows[rid].body == body and rows[rid].error is None and rows[rid].http_status is None
    assert rows[4].body is None and rows[4].error and rows[4].fetched_at is not None


def test_fetch_can_fail_the_job(spark, documents):
    folder, _ = documents
    with pytest.raises(Exception):
        fetch_payloads(_manifest(spark, folder, [1, 99]), on_error="raise").collect()


def test_request_urls_by_feed(spark):
    reqs = spark.createDataFrame(
        [(1, "series", "selic", "BCB_SGS", "432", None, None, "01/01/2015", "31/12/2024", None),
         (2, "period", "taxa", "IBGE_SIDRA", None, "6381", "4099", "201201", "202412", None),
         (3, "other", "x", "y", None, None, None, "a", "b", None)],
        schemas.FEED_REQUESTS,
    )
    urls = {r.request_id: r.url for r in request_urls(reqs).collect()}
    assert urls[1].endswith("bcdata.sgs.432/dados?formato=json&dataInicial=01/01/2015&dataFinal=31/12/2024")
    assert urls[2].endswith("/values/t/6381/n1/all/v/4099/p/201201-202412")
    assert urls[3] is None
