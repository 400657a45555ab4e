"""Monthly publication table and its reports and analytics."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from compare import assert_same_bag, duckdb_rows
from indicator_warehouse.operators import timeseries
from indicator_warehouse.operators.timeseries import hp_filter
from indicator_warehouse.plans import publication_jobs as jobs
from indicator_warehouse.plans.reference_sql import over_layers, over_monthly

CASES = [
    (jobs.monthly_rows, jobs.MONTHLY_TABLE_SQL, None),
    (jobs.chronological_listing, jobs.CHRONOLOGICAL_LISTING_SQL, ["date", "indicator"]),
    (jobs.latest_date, jobs.LATEST_DATE_SQL, None),
    (jobs.indicator_trend, jobs.INDICATOR_TREND_SQL, ["date", "indicator"]),
    (jobs.monthly_pivot, jobs.MONTHLY_PIVOT_SQL, ["date"]),
    (jobs.month_over_month_change, jobs.MONTH_OVER_MONTH_CHANGE_SQL, None),
    (jobs.year_over_year_change, jobs.YEAR_OVER_YEAR_CHANGE_SQL, None),
    (jobs.monthly_gaps, jobs.MONTHLY_GAPS_SQL, None),
]


@pytest.mark.parametrize("job,sql,order", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, medium, job, sql, order):
    assert_same_bag(job(spark, medium), medium, sql, ordered_by=order)


def test_indicator_mean(spark, medium):
    sql = over_monthly("SELECT indicator, avg(value) AS avg_value FROM monthly GROUP BY indicator")
    assert_same_bag(jobs.indicator_mean(spark, medium), medium, sql, digits=6)


def test_monthly_mean_table(spark, medium):
    sql = over_layers("""
SELECT o.year_month AS date, coalesce(c.published_name, upper(o.indicator)) AS indicator,
       avg(o.value) AS value, count(*) AS observations
FROM overview o LEFT JOIN indicator_catalog c ON o.indicator = c.indicator
WHERE o.indicator IS NOT NULL AND o.ref_date IS NOT NULL AND o.value IS NOT NULL
GROUP BY 1, 2
""")
    assert_same_bag(jobs.monthly_mean_table(spark, medium), medium, sql, digits=6)


def _monthly(spark, folder):
    rows = jobs.monthly_rows(spark, folder).collect()
    series = defaultdict(dict)
    for r in rows:
        y, m = int(r.date[:4]), int(r.date[5:7])
        series[r.indicator][y * 12 + m - 1] = r.value
    return series


def test_rolling_and_accumulated_by_brute_force(spark, medium):
    series = _monthly(spark, medium)
    for r in jobs.rolling_mean_12m(spark, medium).collect():
        idx = int(r.date[:4]) * 12 + int(r.date[5:7]) - 1
        vals = [series[r.indicator][k] for k in range(idx - 11, idx + 1) if k in series[r.indicator]]
        assert r.months_used == len(vals)
        assert math.isclose(r.mean_12m, sum(vals) / len(vals), rel_tol=1e-9, abs_tol=1e-9)
    acc = jobs.accumulated_12m(spark, medium).collect()
    assert acc and {r.indicator for r in acc} == {"IPCA"}
    for r in acc:
        idx = int(r.date[:4]) * 12 + int(r.date[5:7]) - 1
        window = [series["IPCA"].get(k) for k in range(idx - 11, idx + 1)]
        present = [v for v in window if v is not None]
        assert r.months_present == len(present)
        if len(present) < 12:
            assert r.accumulated is None
        else:
            want = (np.prod([1 + v / 100 for v in present]) - 1) * 100
            assert math.isclose(r.accumulated, want, rel_tol=1e-9, abs_tol=1e-9)


def test_interpolation_by_brute_force(spark, medium):
    series = _monthly(spark, medium)
    filled = jobs.missing_month_interpolation(spark, medium).collect()
    got = {(r.indicator, r.date): (r.value, r.filled) for r in filled}
    expected_count = sum(max(s) - min(s) + 1 for s in series.values())
    assert len(got) == expected_count
    for ind, s in series.items():
        months = sorted(s)
        for a, b in zip(months, months[1:]):
            for k in range(1, b - a):
                m = a + k
                key = (ind, f"{m // 12:04d}-{m % 12 + 1:02d}")
                want = s[a] + (s[b] - s[a]) * k / (b - a)
                assert got[key][1] is True and math.isclose(got[key][0], want, rel_tol=1e-9, abs_tol=1e-9)
        for m in months:
            assert got[(ind, f"{m // 12:04d}-{m % 12 + 1:02d}")] == (s[m], False)


def test_hp_filter_minimises_objective():
    rng = np.random.default_rng(7)
    y = np.cumsum(rng.normal(size=40))
    t = hp_filter(y, 14400.0)

    def objective(tr):
        return np.sum((y - tr) ** 2) + 14400.0 * np.sum((tr[2:] - 2 * tr[1:-1] + tr[:-2]) ** 2)

    base = objective(t)
    for _ in range(20):
        assert objective(t + rng.normal(scale=1e-3, size=40)) >= base
    assert np.allclose(hp_filter(np.array([1.0, 2.0]), 14400.0), [1.0, 2.0])


def test_hp_trend_rows(spark, medium):
    out = jobs.hp_trend(spark, medium).collect()
    assert len(out) == jobs.monthly_rows(spark, medium).count()
    assert all(math.isclose(r.value - r.trend, r.cycle, abs_tol=1e-9) for r in out)


def test_pairwise_correlation_by_brute_force(spark, medium):
    series = _monthly(spark, medium)
    got = {(r.indicator_a, r.indicator_b): r for r in jobs.pairwise_correlation(spark, medium).collect()}
    names = sorted(series)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            common = sorted(set(series[a]) & set(series[b]))
            if len(common) < 24:
                assert (a, b) not in got
                continue
            x = np.array([series[a][m] for m in common])
            y = np.array([series[b][m] for m in common])
            r = got[(a, b)]
            assert r.months == len(common)
            if x.std() == 0 or y.std() == 0:
                assert r.correlation is None
            else:
                assert math.isclose(r.correlation, float(np.corrcoef(x, y)[0, 1]), abs_tol=1e-9)


def test_value_outliers(spark, medium):
    sql = over_layers("""
, s AS (SELECT indicator, source, avg(value) AS mean, stddev_pop(value) AS std FROM overview
        WHERE value IS NOT NULL GROUP BY indicator, source)
SELECT o.indicator, o.source, o.ref_date, o.value, s.mean, s.std, (o.value - s.mean) / s.std AS z
FROM overview o JOIN s ON o.indicator IS NOT DISTINCT FROM s.indicator AND o.source IS NOT DISTINCT FROM s.source
WHERE o.value IS NOT NULL AND s.std > 0 AND abs((o.value - s.mean) / s.std) > 4
""")
    assert_same_bag(jobs.value_outliers(spark, medium), medium, sql, digits=6)


def test_outliers_are_found_without_sorting_a_series(spark):
    """Also where the statistics of all series are too many to broadcast."""
    rows = [("hot", None, 1.0 + k % 2) for k in range(200)] + [("hot", None, 99.0), ("flat", "s", 1.0), (None, "s", None)]
    overview = spark.createDataFrame(rows, "indicator string, source string, value double").selectExpr("*", "date'2020-01-01' AS ref_date")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = timeseries.value_outliers(overview)
        assert [(r.indicator, r.source, r.value) for r in found.collect()] == [("hot", None, 99.0)]
        assert "Sort" not in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_quantiles_within_rank_error(spark, medium):
    _, rows = duckdb_rows(medium, over_layers(
        "SELECT indicator, source, list(value ORDER BY value) FROM overview WHERE value IS NOT NULL GROUP BY 1, 2"))
    exact = {(r[0], r[1]): r[2] for r in rows}
    for r in jobs.approx_value_quantiles(spark, medium).collect():
        vals = exact[(r.indicator, r.source)]
        n = len(vals)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_distinct_dates_within_five_percent(spark, medium):
    from indicator_warehouse.plans.reference_sql import LAYERS_CTE_SQL
    _, rows = duckdb_rows(medium, LAYERS_CTE_SQL + """
SELECT indicator, series_code, count(DISTINCT ref_date) FROM series_bronze GROUP BY 1, 2""")
    exact = {(r[0], r[1]): r[2] for r in rows}
    got = jobs.approx_distinct_dates(spark, medium).collect()
    assert len(got) == len(exact)
    for r in got:
        want = exact[(r.indicator, r.series_code)]
        assert abs(r.dates_estimate - want) <= 0.05 * want


def test_forecast_and_seasonal_shapes(spark, medium):
    monthly = jobs.monthly_rows(spark, medium)
    fc = jobs.forecast_next_month(spark, medium).collect()
    assert len(fc) == monthly.select("indicator").distinct().count()
    latest = {r.indicator: r.latest_date for r in jobs.latest_date(spark, medium).collect()}
    for r in fc:
        y, m = int(latest[r.indicator][:4]), int(latest[r.indicator][5:7])
        assert r.date == (f"{y + 1:04d}-01" if m == 12 else f"{y:04d}-{m + 1:02d}")
        assert r.forecast is not None
    sa = jobs.seasonal_adjustment(spark, medium)
    assert sa.count() == monthly.count()
    per_month = (
        sa.where("seasonal IS NOT NULL")
        .selectExpr("indicator", "substring(date, 6, 2) AS moy", "seasonal")
        .distinct()
        .collect()
    )
    sums = defaultdict(list)
    for r in per_month:
        sums[r.indicator].append(r.seasonal)
    # each indicator has one factor per calendar month, and the twelve are centred
    for ind, factors in sums.items():
        assert len(factors) == 12, ind
        assert abs(sum(factors)) < 1e-6 * max(1.0, max(abs(f) for f in factors))


def _ses_path(y, alpha):
    level, preds = y[0], []
    for v in y[1:]:
        preds.append(level)
        level = alpha * v + (1 - alpha) * level
    return preds, level


def test_forecast_by_brute_force(spark, medium):
    series = _monthly(spark, medium)
    for r in jobs.forecast_next_month(spark, medium).collect():
        s = series[r.indicator]
        y = [s[m] for m in sorted(s)]
        if len(y) == 1:
            assert r.forecast == y[0] and r.backtest_mae is None
            continue
        window = min(24, len(y) - 1)
        scores = {}
        for alpha in (1.0, 0.9, 0.7, 0.5, 0.3, 0.2, 0.1):
            preds, level = _ses_path(y, alpha)
            errs = [abs(p - v) for p, v in zip(preds, y[1:])][-window:]
            scores[f"smoothing {alpha:g}"] = (sum(errs) / len(errs), level)
        drift_preds = [y[t - 1] + ((y[t - 1] - y[0]) / (t - 1) if t > 1 else 0.0) for t in range(1, len(y))]
        errs = [abs(p - v) for p, v in zip(drift_preds, y[1:])][-window:]
        scores["drift"] = (sum(errs) / len(errs), y[-1] + (y[-1] - y[0]) / (len(y) - 1))
        best = min(scores.values(), key=lambda v: v[0])[0]
        assert math.isclose(r.backtest_mae, best, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(scores[r.method][0], best, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r.forecast, scores[r.method][1], rel_tol=1e-9, abs_tol=1e-9)
        assert r.months_used == len(y)


def test_forecast_held_out_accuracy(spark, medium):
    """Forecast each series' last month from the months before it: the error
    stays within a tenth of the naive last-value forecast."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from indicator_warehouse.operators import timeseries

    monthly = jobs.monthly_rows(spark, medium)
    ranked = monthly.withColumn("_r", F.row_number().over(Window.partitionBy("indicator").orderBy(F.desc("date"))))
    held = ranked.where("_r = 1").select("indicator", F.col("date").alias("held"), F.col("value").alias("actual"))
    fc = timeseries.forecast_next_month(ranked.where("_r > 1").drop("_r"))
    r = fc.join(held, "indicator").where(F.col("date") == F.col("held")).agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae"),
        F.avg(F.abs(F.col("last_value") - F.col("actual"))).alias("naive"),
    ).collect()[0]
    assert r.mae <= 1.1 * r.naive


def test_seasonal_adjustment_by_brute_force(spark, medium):
    series = _monthly(spark, medium)
    rows = jobs.seasonal_adjustment(spark, medium).collect()
    got = {(r.indicator, int(r.date[:4]) * 12 + int(r.date[5:7]) - 1): r for r in rows}
    for ind, s in series.items():
        trend = {}
        for m in s:
            window = [m + k for k in range(-6, 7)]
            if all(k in s for k in window):
                trend[m] = (0.5 * s[m - 6] + sum(s[m + k] for k in range(-5, 6)) + 0.5 * s[m + 6]) / 12
        raw = {}
        for moy in range(12):
            vals = [s[m] - trend[m] for m in trend if m % 12 == moy]
            if vals:
                raw[moy] = sum(vals) / len(vals)
        factors = {}
        if len(raw) == 12:
            centre = sum(raw.values()) / 12
            factors = {k: v - centre for k, v in raw.items()}
        for m, v in s.items():
            r = got[(ind, m)]
            if m in trend:
                assert math.isclose(r.trend, trend[m], rel_tol=1e-9, abs_tol=1e-9)
            else:
                assert r.trend is None
            if m % 12 in factors:
                assert math.isclose(r.seasonal, factors[m % 12], rel_tol=1e-6, abs_tol=1e-9)
                assert math.isclose(r.adjusted, v - factors[m % 12], rel_tol=1e-9, abs_tol=1e-6)
            else:
                assert r.seasonal is None and r.adjusted is None


def test_hp_trend_values_by_brute_force(spark, medium):
    series = _monthly(spark, medium)
    got = {}
    for r in jobs.hp_trend(spark, medium).collect():
        got.setdefault(r.indicator, []).append((r.date, r.trend))
    for ind, s in series.items():
        months = sorted(s)
        want = hp_filter(np.array([s[m] for m in months]), 14400.0)
        trend = [t for _, t in sorted(got[ind])]
        assert np.allclose(trend, want, rtol=1e-9, atol=1e-9)


def test_correlation_of_series_in_many_groups(spark):
    """Every pair is found whichever groups its series are dealt to, and no join makes a row per pair and month."""
    rng = np.random.default_rng(3)
    months = [f"{y}-{m:02d}" for y in range(2000, 2004) for m in range(1, 13)]
    series = {f"s{k:02d}": dict(zip(months[k % 5:], rng.normal(size=48 - k % 5) + 1e4 * k)) for k in range(12)}
    series["flat"] = dict.fromkeys(months, 0.1)
    series["jump"] = {m: 0.3 for m in months[5:]} | {months[0]: 1e9}  # constant over the months it shares with s04
    series["peak"] = dict(zip(months, rng.normal(size=48))) | {months[0]: 1e9}
    series["short"] = dict.fromkeys(months[:23], 1.0)
    rows = [(m, name, float(v)) for name, held in series.items() for m, v in held.items()]
    found = timeseries.pairwise_correlation(spark.createDataFrame(rows, "date string, indicator string, value double"), block=3)
    got = {(r.indicator_a, r.indicator_b): r for r in found.collect()}
    names = sorted(set(series) - {"short"})
    assert len(got) == found.count() == len(names) * (len(names) - 1) // 2
    for (a, b), r in got.items():
        common = sorted(set(series[a]) & set(series[b]))
        x, y = (np.array([series[n][m] for m in common]) for n in (a, b))
        assert a < b and r.months == len(common)
        if np.ptp(x) == 0 or np.ptp(y) == 0:
            assert r.correlation is None
        else:
            assert math.isclose(r.correlation, float(np.corrcoef(x, y)[0, 1]), abs_tol=1e-9)
    assert got["jump", "s04"].correlation is None
    assert "SortMergeJoin" not in found._jdf.queryExecution().toString()
