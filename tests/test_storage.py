"""The warehouse leaves other owners' tables alone and loses no rows when settings change."""

from __future__ import annotations

import pytest
from indicator_warehouse.sources.tables import ForeignTableError, Warehouse, shared_folder


def test_a_table_of_another_owner_is_refused(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS gold")
    spark.range(3).write.saveAsTable("gold.owned_elsewhere")
    wh = Warehouse(spark, f"{shared_folder(spark)}/warehouse/ownership")
    with pytest.raises(ForeignTableError):
        wh.write(spark.range(1), "gold", "owned_elsewhere")
    with pytest.raises(ForeignTableError):
        wh.read("gold", "owned_elsewhere")
    assert spark.table("gold.owned_elsewhere").count() == 3


# Made-up documents: headers and elements that are no objects, and bare JSON numbers.
SERIES = '["note", null, 7, {"data": "01/02/2020", "valor": 8.10}, {"data": "02/02/2020", "valor": 1e3}]'
PERIOD = '["header", {"V": 8.10, "D3C": 202001, "D3N": "janeiro 2020"}]'


@pytest.fixture()
def made_up(spark):
    documents = spark.createDataFrame(
        [(1, 1, None, SERIES), (2, 2, None, PERIOD)], "payload_id long, request_id long, http_status int, body string"
    )
    requests = spark.createDataFrame(
        [(1, "series", "selic", "A", "11", None, None, "01/01/2020", "01/02/2020"),
         (2, "period", "pib", "B", None, "5", "6", "202001", "202012")],
        "request_id long, feed string, indicator string, source string, series_code string, table_code string, "
        "variable_code string, range_start string, range_end string",
    )
    return documents, requests


def test_history_filter_reaches_the_scan(spark, small):
    from indicator_warehouse.plans import report_jobs

    plan = report_jobs.indicator_history(spark, small, "selic")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(indicator,selic)" in plan
