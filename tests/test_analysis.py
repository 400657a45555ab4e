"""Analytical jobs over the warehouse against reference SQL, and their laws."""

from __future__ import annotations

import datetime as dt

import pytest

from indicator_warehouse.operators import labels, timeseries
from indicator_warehouse.plans import layers, publication_jobs, report_jobs
from indicator_warehouse.sources import landed
from indicator_warehouse.sources.tables import Warehouse, shared_folder


def test_every_published_figure_has_an_origin(spark, small):
    monthly = publication_jobs.monthly_rows(spark, small)
    lineage = publication_jobs.publication_lineage(spark, small)
    assert monthly.join(lineage, ["date", "indicator"], "left_anti").isEmpty()


def test_lineage_needs_every_part_of_a_published_key(spark, tmp_path):
    """A later figure whose series code is unknown is not published, so it neither has an origin nor hides the month's own."""
    # Made-up landed rows.
    at, columns = dt.datetime(2020, 2, 1), "batch_id long, indicator string, series_code string, data string, valor string, ingested_at timestamp"
    rows = [(1, "x", "7", "30/01/2020", "1,5", at), (2, "x", "7", "30/01/2020", "1.5", at), (2, "x", "7", "30/01/2020", "1.5", at),
            (3, "x", None, "30/01/2020", "1.5", at), (3, "x", None, "31/01/2020", "9", at), (3, "x", "7", "29/01/2020", "8", at)]
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/series_points.parquet")
    for name in ("period_points", "indicator_catalog"):
        spark.createDataFrame([], landed.LANDED_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    lineage = publication_jobs.publication_lineage(spark, str(tmp_path))
    plan = lineage._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1  # every landed row moves once
    found = {(r["batch_id"], r["source_code"], r["value_text"], r["copies"]) for r in lineage.collect()}
    assert found == {(1, "7", "1,5", 1), (2, "7", "1.5", 2), (3, None, "1.5", 1)}


def test_panel_has_no_figure_without_its_parts(spark):
    months = [f"2020-{m:02d}" for m in range(1, 13)]
    rows = [(d, "IPCA", 1.0) for d in months] + [("2020-12", "SELIC", 5.0), ("2021-02", "UNEMPLOYMENT", 8.0)]
    panel = {r["date"]: r for r in timeseries.macro_panel(spark.createDataFrame(rows, "date string, indicator string, value double")).collect()}
    assert len(panel) == 13 and panel["2020-11"]["inflation_12m"] is None
    last, lone = panel["2020-12"], panel["2021-02"]
    assert last["inflation_12m"] == pytest.approx((1.01**12 - 1) * 100) and last["misery_index"] is None
    assert last["real_rate"] == pytest.approx((1.05 / 1.01**12 - 1) * 100)
    assert tuple(lone)[1:] == (None, None, 8.0, None, None)


def test_repaired_names_need_no_repair(spark, small):
    wh = Warehouse(spark, f"{shared_folder(spark)}/warehouse/names")
    layers.repair_indicator_names(spark, small, wh)
    repaired = wh.read("silver", "repaired_observations")
    assert labels.name_repairs(repaired).isEmpty()
    assert repaired.count() == layers.silver_rows(spark, small).count()


def test_quality_checks_see_a_lost_row(spark, small):
    wh = report_jobs.stored_warehouse(spark, small)
    overview = wh.read("gold", "overview")
    wh.write(overview.limit(overview.count() - 1), "gold", "overview")
    verdicts = {r["check_name"]: r["status"] for r in report_jobs.quality_checks(spark, small).collect()}
    assert verdicts["silver_vs_gold"] == "FAIL"
    wh.write(overview, "gold", "overview")
    verdicts = {r["check_name"]: r["status"] for r in report_jobs.quality_checks(spark, small).collect()}
    assert verdicts["silver_vs_gold"] == "PASS"
