"""Operators on small hand-built rows, including odd ones, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from indicator_warehouse import schemas
from indicator_warehouse.operators import quality, reports, timeseries

D = dt.date
T = dt.datetime


@pytest.fixture(scope="module")
def catalog(spark):
    # made-up catalog: one indicator with a published name, the rest upper-cased
    rows = [("selic", "BCB_SGS", "70432", "SELIC", None, "daily", "%", "made-up description")]
    return spark.createDataFrame(rows, schemas.INDICATOR_CATALOG)


def _overview(spark, rows):
    """Overview-shaped rows from (indicator, source, ref_date, value)."""
    data = []
    for ind, src, d, v in rows:
        ym = f"{d.year:04d}-{d.month:02d}" if d else None
        data.append((None, None, ind, src, "c", "l", d, d.year if d else None, d.month if d else None,
                     (d.month - 1) // 3 + 1 if d else None, ym, None, v, T(2025, 1, 1)))
    return spark.createDataFrame(data, schemas.OVERVIEW)


def _monthly(spark, rows):
    return spark.createDataFrame(rows, schemas.MONTHLY)


def test_monthly_table_last_value_and_ties(spark, catalog):
    ov = _overview(spark, [
        ("selic", "BCB_SGS", D(2020, 1, 2), 1.0),
        ("selic", "BCB_SGS", D(2020, 1, 30), 2.0),
        ("selic", "OTHER", D(2020, 1, 30), 3.0),     # same latest date from another source: larger wins
        ("SELIC", "BCB_SGS", D(2020, 1, 31), None),  # NULL value is not usable
        ("selic ", "BCB_SGS", D(2020, 2, 1), 5.0),   # trailing blank kept: its own name
        (None, "BCB_SGS", D(2020, 3, 1), 9.0),       # NULL indicator is not usable
    ])
    got = {(r.indicator, r.date): r.value for r in reports.monthly_table(ov, catalog).collect()}
    assert got == {("SELIC", "2020-01"): 3.0, ("SELIC ", "2020-02"): 5.0}
    mean = {(r.indicator, r.date): (r.value, r.observations)
            for r in reports.monthly_mean_table(ov, catalog).collect()}
    assert mean == {("SELIC", "2020-01"): (2.0, 3), ("SELIC ", "2020-02"): (5.0, 1)}


def test_changes_do_not_bridge_gaps(spark):
    m = _monthly(spark, [("2020-01", "X", 10.0), ("2020-02", "X", 0.0), ("2020-04", "X", 5.0),
                         ("2021-01", "X", 20.0), ("2021-02", "X", 1.0)])
    mom = {r.date: (r.prev_value, r.change, r.pct_change) for r in timeseries.month_over_month(m).collect()}
    assert mom["2020-02"] == (10.0, -10.0, -100.0)
    assert mom["2020-04"] == (None, None, None)
    assert mom["2020-01"] == (None, None, None)
    assert mom["2021-01"] == (None, None, None)
    yoy = {r.date: (r.year_ago_value, r.change, r.pct_change) for r in timeseries.year_over_year(m).collect()}
    assert yoy["2021-01"] == (10.0, 10.0, 100.0)
    assert yoy["2021-02"] == (0.0, 1.0, None)   # zero base: no percentage


def test_accumulated_needs_twelve_months(spark):
    rows = [(f"2020-{k:02d}", "IPCA", 1.0) for k in range(1, 13)] + [("2021-02", "IPCA", 1.0), ("2020-12", "X", 1.0)]
    acc = timeseries.accumulated_12m(_monthly(spark, rows)).collect()
    got = {r.date: (r.accumulated, r.months_present) for r in acc}
    assert set(got) == {f"2020-{k:02d}" for k in range(1, 13)} | {"2021-02"}
    assert math.isclose(got["2020-12"][0], (1.01 ** 12 - 1) * 100, rel_tol=1e-12)
    assert got["2020-12"][1] == 12
    assert got["2020-11"] == (None, 11)
    assert got["2021-02"] == (None, 11)


def test_rolling_mean_skips_missing_months(spark):
    m = _monthly(spark, [("2020-01", "X", 1.0), ("2020-03", "X", 3.0), ("2021-01", "X", 5.0), ("2021-02", "X", 7.0)])
    got = {r.date: (r.mean_12m, r.months_used) for r in timeseries.rolling_mean_12m(m).collect()}
    assert got == {"2020-01": (1.0, 1), "2020-03": (2.0, 2), "2021-01": (4.0, 2), "2021-02": (5.0, 3)}


def test_interpolation_and_gaps(spark):
    m = _monthly(spark, [("2019-11", "X", 0.0), ("2020-03", "X", 8.0), ("2020-04", "X", 1.0)])
    got = sorted((r.date, r.value, r.filled) for r in timeseries.interpolate_missing_months(m).collect())
    assert got == [("2019-11", 0.0, False), ("2019-12", 2.0, True), ("2020-01", 4.0, True),
                   ("2020-02", 6.0, True), ("2020-03", 8.0, False), ("2020-04", 1.0, False)]
    ov = _overview(spark, [
        ("a", "s", D(2019, 11, 5), 1.0), ("a", "s", D(2019, 11, 6), 1.0), ("a", "s", D(2020, 3, 1), 1.0),
        ("a", "s", D(2020, 1, 1), None),          # no usable value: still a gap
        ("b", "s", D(2020, 1, 1), 1.0), ("b", "s", D(2020, 2, 1), 1.0),
        ("c", None, D(2020, 1, 1), 1.0), ("c", None, D(2020, 6, 1), 1.0),  # NULL source: not usable
    ])
    gaps = sorted(tuple(r) for r in timeseries.monthly_gaps(ov).collect())
    assert gaps == [("a", "s", "2019-12", 3), ("a", "s", "2020-01", 3), ("a", "s", "2020-02", 3)]


def test_calendar_rollup_laws(spark):
    ov = _overview(spark, [
        ("a", "s", D(2020, 1, 1), 1.0), ("a", "s", D(2020, 5, 1), None), ("a", "s", D(2021, 1, 1), 3.0),
        (None, "s", D(2020, 1, 1), 4.0), ("a", "s", None, 100.0),
    ])
    rows = {(r.indicator, r.grain, r.year, r.quarter): r for r in reports.calendar_rollup(ov).collect()}
    assert rows[("a", "all", None, None)].row_count == 3
    assert rows[("a", "all", None, None)].mean_value == 2.0
    assert rows[("a", "year", 2020, None)].row_count == 2 and rows[("a", "year", 2020, None)].max_value == 1.0
    assert rows[("a", "quarter", 2020, 2)].mean_value is None and rows[("a", "quarter", 2020, 2)].row_count == 1
    assert rows[(None, "all", None, None)].row_count == 1
    assert sum(r.row_count for k, r in rows.items() if k[0] == "a" and k[1] == "quarter") == 3


def test_outliers_quantiles_and_constant_series(spark):
    values = [10.0] * 20 + [1000.0]
    ov = _overview(spark, [("a", "s", D(2020, 1, k + 1), v) for k, v in enumerate(values)]
                   + [("c", "s", D(2020, 1, 1), 5.0), ("c", "s", D(2020, 1, 2), 5.0), ("one", "s", D(2020, 1, 1), 7.0)])
    out = timeseries.value_outliers(ov).collect()
    assert [(r.indicator, r.value) for r in out] == [("a", 1000.0)]
    assert out[0].z > 4
    q = {r.indicator: (r.q25, r.q50, r.q75) for r in timeseries.approx_value_quantiles(ov).collect()}
    assert q["one"] == (7.0, 7.0, 7.0) and q["c"] == (5.0, 5.0, 5.0) and q["a"] == (10.0, 10.0, 10.0)


def test_latest_observations_keeps_null_value_and_ties(spark):
    ov = _overview(spark, [("a", "s1", D(2020, 1, 1), 1.0), ("a", "s2", D(2020, 2, 1), None),
                           ("a", "s2", D(2020, 2, 1), None), ("b", "s", None, 1.0)])
    got = [tuple(r) for r in reports.latest_observations(ov).collect()]
    assert got == [("a", "s2", D(2020, 2, 1), None), ("a", "s2", D(2020, 2, 1), None)]


def test_catalog_reconciliation_sides(spark, catalog):
    silver = spark.createDataFrame(
        [("ipca", "BCB_SGS", "433", "ipca", D(2020, 1, 1), 2020, 1, 1, "2020-01", 1.0, T(2025, 1, 1)),
         (None, "BCB_SGS", "433", "x", D(2020, 1, 1), 2020, 1, 1, "2020-01", 1.0, T(2025, 1, 1))],
        schemas.SILVER,
    )
    got = {(r.indicator, r.source): (r.in_catalog, r.in_data, r.row_count, r.published_name)
           for r in quality.catalog_reconciliation(silver, catalog).collect()}
    assert got == {("selic", "BCB_SGS"): (True, False, 0, "SELIC"), ("ipca", "BCB_SGS"): (False, True, 1, None),
                   (None, "BCB_SGS"): (False, True, 1, None)}
