"""Time-series analytics over published monthly series and the overview.

Monthly operators work on a month index (months since year 0), so "the
previous calendar month" is a range-window offset of one and a missing month
is simply absent from the frame. Windows are partitioned by indicator over
the monthly table, whose groups are bounded by the calendar (twelve rows per
year of history), never by the number of landed rows. The two per-series
numerical steps (the Hodrick-Prescott solve and the forecaster's backtest)
run in ``applyInPandas`` on exactly those bounded groups; correlations are
worked out for two bounded groups of series at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicator_warehouse.functions.calendar import month_index, month_index_from_text, month_text_from_index

SERIES_KEY = ("indicator", "source")


def _with_month(monthly: DataFrame) -> DataFrame:
    return monthly.withColumn("_m", month_index_from_text("date"))


def _months(offset_from: int, offset_to: int):
    return Window.partitionBy("indicator").orderBy("_m").rangeBetween(offset_from, offset_to)


def _change(monthly: DataFrame, lag_months: int, prev_name: str) -> DataFrame:
    prev = F.first("value").over(_months(-lag_months, -lag_months))
    out = _with_month(monthly).withColumn(prev_name, prev)
    change = F.col("value") - F.col(prev_name)
    pct = F.when(F.col(prev_name) != 0, change / F.col(prev_name) * 100)
    return out.select("date", "indicator", "value", prev_name, change.alias("change"), pct.alias("pct_change"))


def month_over_month(monthly: DataFrame) -> DataFrame:
    """Change from the immediately preceding calendar month (gaps not bridged)."""
    return _change(monthly, 1, "prev_value")


def year_over_year(monthly: DataFrame) -> DataFrame:
    """Change from the same month one year earlier."""
    return _change(monthly, 12, "year_ago_value")


def accumulated_12m(monthly: DataFrame, names: Sequence[str] = ("IPCA",)) -> DataFrame:
    """Monthly percentage rates compounded over the twelve calendar months
    ending at each month; NULL unless all twelve months have a row."""
    w = _months(-11, 0)
    factors = F.collect_list(1 + F.col("value") / 100).over(w)
    product = F.aggregate(factors, F.lit(1.0), lambda acc, x: acc * x)
    out = _with_month(monthly.where(F.col("indicator").isin(list(names)))).select(
        "date", "indicator", product.alias("_product"), F.count(F.lit(1)).over(w).cast("int").alias("months_present")
    )
    return out.select(
        "date",
        "indicator",
        F.when(F.col("months_present") == 12, (F.col("_product") - 1) * 100).alias("accumulated"),
        "months_present",
    )


def rolling_mean_12m(monthly: DataFrame) -> DataFrame:
    """Trailing twelve-calendar-month mean over the months that have a row."""
    w = _months(-11, 0)
    return _with_month(monthly).select(
        "date",
        "indicator",
        F.avg("value").over(w).alias("mean_12m"),
        F.count(F.lit(1)).over(w).cast("int").alias("months_used"),
    )


def monthly_gaps(overview: DataFrame, by: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Calendar months without a usable observation inside each series' span.

    Observed months are first reduced to one row per series and month (partial
    aggregation), so the window sees at most twelve rows per series-year."""
    usable = overview.where(
        F.col("indicator").isNotNull() & F.col("source").isNotNull()
        & F.col("ref_date").isNotNull() & F.col("value").isNotNull()
    )
    months = usable.select(*by, month_index("ref_date").alias("_m")).distinct()
    w = Window.partitionBy(*by).orderBy("_m")
    runs = months.withColumn("_prev", F.lag("_m").over(w)).where(F.col("_m") - F.col("_prev") > 1)
    gaps = runs.select(
        *by,
        F.explode(F.sequence(F.col("_prev") + 1, F.col("_m") - 1)).alias("_gap"),
        (F.col("_m") - F.col("_prev") - 1).cast("int").alias("gap_length"),
    )
    return gaps.select(*by, month_text_from_index("_gap").alias("gap_month"), "gap_length")


def interpolate_missing_months(monthly: DataFrame) -> DataFrame:
    """One row per calendar month from each indicator's first to last month;
    missing months get the straight-line value between their neighbours."""
    w = Window.partitionBy("indicator").orderBy("_m")
    base = _with_month(monthly).withColumns(
        {"_next_m": F.lead("_m").over(w), "_next_v": F.lead("value").over(w)}
    )
    present = base.select("indicator", "_m", "value", F.lit(False).alias("filled"))
    gaps = base.where(F.col("_next_m") - F.col("_m") > 1).select(
        "indicator", "_m", "value", "_next_m", "_next_v",
        F.explode(F.sequence(F.lit(1), F.col("_next_m") - F.col("_m") - 1)).alias("_k"),
    )
    filled = gaps.select(
        "indicator",
        (F.col("_m") + F.col("_k")).alias("_m"),
        (F.col("value") + (F.col("_next_v") - F.col("value")) * F.col("_k") / (F.col("_next_m") - F.col("_m")))
        .alias("value"),
        F.lit(True).alias("filled"),
    )
    return present.unionByName(filled).select(
        month_text_from_index("_m").alias("date"), "indicator", "value", "filled"
    )


def hp_filter(values: np.ndarray, lamb: float) -> np.ndarray:
    """Hodrick-Prescott trend of evenly spaced values: the solution of
    (I + lamb * D'D) t = y, with D the second-difference operator."""
    n = len(values)
    if n < 3:
        return values.astype(float).copy()
    d = np.zeros((n - 2, n))
    idx = np.arange(n - 2)
    d[idx, idx] = 1.0
    d[idx, idx + 1] = -2.0
    d[idx, idx + 2] = 1.0
    return np.linalg.solve(np.eye(n) + lamb * d.T @ d, values.astype(float))


def hp_trend(monthly: DataFrame, lamb: float = 14400.0) -> DataFrame:
    """Trend and cycle of each indicator's monthly values (taken in date order
    as evenly spaced) by the Hodrick-Prescott filter.

    Each indicator's series is one group of at most twelve rows per year, so
    the per-group solve in ``applyInPandas`` is small and the indicators are
    spread over tasks by the shuffle."""

    def per_indicator(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="mergesort").reset_index(drop=True)
        trend = hp_filter(pdf["value"].to_numpy(dtype=float), lamb)
        return pd.DataFrame(
            {"date": pdf["date"], "indicator": pdf["indicator"], "value": pdf["value"],
             "trend": trend, "cycle": pdf["value"].to_numpy(dtype=float) - trend}
        )

    return monthly.select("date", "indicator", "value").groupBy("indicator").applyInPandas(
        per_indicator, "date string, indicator string, value double, trend double, cycle double"
    )


def seasonal_adjustment(monthly: DataFrame) -> DataFrame:
    """Classical additive seasonal adjustment of each monthly series.

    The trend is the centred 2x12 moving average (defined where the thirteen
    surrounding months all have rows); each calendar month's seasonal factor is
    the mean detrended value of that month, centred so the twelve factors sum
    to zero. The adjusted value is the value minus its month's factor, NULL
    where the factor cannot be estimated."""
    base = _with_month(monthly)
    inner = _months(-5, 5)
    trend = (
        F.sum("value").over(inner)
        + 0.5 * F.first("value").over(_months(-6, -6))
        + 0.5 * F.first("value").over(_months(6, 6))
    ) / 12
    complete = (F.count(F.lit(1)).over(_months(-6, 6)) == 13)
    detrended = base.withColumn("_trend", F.when(complete, trend)).withColumn(
        "_moy", F.pmod(F.col("_m"), F.lit(12))
    )
    factors = (
        detrended.where(F.col("_trend").isNotNull())
        .groupBy("indicator", "_moy")
        .agg(F.avg(F.col("value") - F.col("_trend")).alias("_raw"))
    )
    centred = factors.withColumn(
        "seasonal",
        F.when(
            F.count(F.lit(1)).over(Window.partitionBy("indicator")) == 12,
            F.col("_raw") - F.avg("_raw").over(Window.partitionBy("indicator")),
        ),
    ).select("indicator", "_moy", "seasonal")
    joined = detrended.join(centred, ["indicator", "_moy"], "left")
    return joined.select(
        "date", "indicator", "value", F.col("_trend").alias("trend"), "seasonal",
        (F.col("value") - F.col("seasonal")).alias("adjusted"),
    )


# Smoothing weights tried by the forecaster; 1.0 is the last value itself.
SMOOTHING_ALPHAS = (0.1, 0.2, 0.3, 0.5, 0.7, 0.9, 1.0)


def _one_step_predictions(y: np.ndarray, method: str, alpha: float) -> np.ndarray:
    """Prediction of y[t] from y[:t] for t = 1..n-1 under one method."""
    if method == "drift":
        steps = np.arange(1, len(y))
        cumulative = np.cumsum(np.diff(y))
        mean_step = np.concatenate([[0.0], cumulative[:-1] / steps[:-1]])
        return y[:-1] + mean_step
    level = np.empty(len(y) - 1)
    current = y[0]
    for t in range(1, len(y)):
        level[t - 1] = current
        current = alpha * y[t] + (1 - alpha) * current
    return level


def _next_value(y: np.ndarray, method: str, alpha: float) -> float:
    if method == "drift":
        return float(y[-1] + (y[-1] - y[0]) / (len(y) - 1)) if len(y) > 1 else float(y[-1])
    current = y[0]
    for value in y[1:]:
        current = alpha * value + (1 - alpha) * current
    return float(current)


def forecast_next_month(monthly: DataFrame, backtest_months: int = 24) -> DataFrame:
    """Next-month forecast per published indicator, by the method that would
    have forecast its own recent past best.

    Candidates are simple exponential smoothing over a grid of weights (weight
    1.0 is the last value carried forward) and the drift method (last value
    plus the mean monthly change). Each is scored by its mean absolute
    one-step-ahead error over the last ``backtest_months`` months of the
    series; the best (the simplest on a tie) forecasts the month after the
    latest published one. Months are taken in order as consecutive steps. Each
    indicator's series is one group of at most twelve rows per year."""

    def per_indicator(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="mergesort").reset_index(drop=True)
        y = pdf["value"].to_numpy(dtype=float)
        last = pdf["date"].iloc[-1]
        year, month = int(last[:4]), int(last[5:7])
        next_date = f"{year + month // 12:04d}-{month % 12 + 1:02d}"
        candidates = [("smoothing", a) for a in sorted(SMOOTHING_ALPHAS, reverse=True)] + [("drift", 0.0)]
        best = ("smoothing", 1.0, None)
        if len(y) > 1:
            window = min(backtest_months, len(y) - 1)
            scored = []
            for method, alpha in candidates:
                errors = np.abs(_one_step_predictions(y, method, alpha) - y[1:])[-window:]
                scored.append((float(errors.mean()), method, alpha))
            error, method, alpha = min(scored, key=lambda c: c[0])
            best = (method, alpha, error)
        method, alpha, error = best
        return pd.DataFrame({
            "indicator": [pdf["indicator"].iloc[0]],
            "date": [next_date],
            "forecast": [_next_value(y, method, alpha)],
            "last_value": [float(y[-1])],
            "method": ["drift" if method == "drift" else f"smoothing {alpha:g}"],
            "backtest_mae": [error],
            "months_used": [len(y)],
        })

    return monthly.select("date", "indicator", "value").groupBy("indicator").applyInPandas(
        per_indicator,
        "indicator string, date string, forecast double, last_value double, method string, "
        "backtest_mae double, months_used int",
    )


def _correlate_row(x: np.ndarray, y: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Correlation of one series with each row of ``y`` over their common months, by sums around the exact means."""
    n = common.sum(1)
    constant = np.zeros(len(y), bool)
    spread = []
    with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
        for values in (np.broadcast_to(x, y.shape), y):
            mean = np.where(common, values, 0).sum(1) / n
            spread.append(np.where(common, values - mean[:, None], 0))
            constant |= np.where(common, values, np.inf).min(1) == np.where(common, values, -np.inf).max(1)
        dx, dy = spread
        out = (dx * dy).sum(1) / np.sqrt((dx**2).sum(1)) / np.sqrt((dy**2).sum(1))
    return np.where(constant, np.inf, out)


def correlate(x: np.ndarray, y: np.ndarray, min_months: int) -> tuple[np.ndarray, np.ndarray]:
    """Common months of every row of ``x`` with every row of ``y`` (NaN: no value), and their correlation.

    The correlation is infinite where either side is constant. The sums of all pairs are matrix products; pairs that
    hardly vary over their common months, compared with the whole series, would lose digits so and are worked out singly."""

    def standard(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        held = ~np.isnan(rows)
        with np.errstate(invalid="ignore", over="ignore"):
            centred = np.where(held, rows - (np.where(held, rows, 0).sum(1) / held.sum(1))[:, None], 0)
            scaled = centred / np.maximum(np.abs(centred).max(1), np.finfo(float).tiny)[:, None]
        return held.astype(float), np.where(np.isfinite(scaled).all(1)[:, None], scaled, 0)

    (hx, sx), (hy, sy) = standard(x), standard(y)
    months = np.rint(hx @ hy.T)
    n = np.maximum(months, 1)
    mean_x, mean_y = sx @ hy.T / n, hx @ sy.T / n
    var_x, var_y = sx**2 @ hy.T / n - mean_x**2, hx @ (sy**2).T / n - mean_y**2
    with np.errstate(invalid="ignore", divide="ignore"):
        out = (sx @ sy.T / n - mean_x * mean_y) / np.sqrt(var_x * var_y)
    unsure = (months >= min_months) & (np.minimum(var_x, var_y) < 1e-6)
    for i in np.flatnonzero(unsure.any(1)):
        at = np.flatnonzero(unsure[i])
        out[i, at] = _correlate_row(x[i], y[at], (hx[i] * hy[at]) > 0)
    return months.astype(np.int32), out


def pairwise_correlation(monthly: DataFrame, min_months: int = 24, block: int = 512) -> DataFrame:
    """Pearson correlation of every pair of published indicators over their
    common months (pairs with at least ``min_months`` shared months).

    Each indicator with enough months becomes one row that holds its series.
    These are dealt into groups of about ``block``, and every two groups meet in
    one place, where all their pairs are worked out together. So a task holds
    two groups, and no row per pair and month is ever made; only the result has
    a row per pair."""
    series = (
        _with_month(monthly).where(F.col("indicator").isNotNull()).groupBy("indicator")
        .agg(F.collect_list(F.struct("_m", "value")).alias("_held")).where(F.size("_held") >= min_months)
    )
    groups = series.agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_groups"))
    own, other = F.pmod(F.xxhash64("indicator"), F.col("_groups")).cast("int"), F.col("_other")
    meetings = series.crossJoin(F.broadcast(groups)).select(
        "indicator", F.col("_held._m").alias("_months"), F.col("_held.value").alias("_values"), own.alias("_own"),
        F.explode(F.sequence(F.lit(0), F.col("_groups") - 1)).alias("_other"),
    ).withColumns({"_a": F.least("_own", other), "_b": F.greatest("_own", other)}).drop("_other")

    def pairs(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("indicator").combine_chunks()
        months, values = (rows.column(c).combine_chunks() for c in ("_months", "_values"))
        columns, at = np.unique(months.flatten().to_numpy(), return_inverse=True)
        table = np.full((len(rows), len(columns)), np.nan)
        table[np.repeat(np.arange(len(rows)), months.value_lengths().to_numpy()), at] = values.flatten().to_numpy()
        in_a, in_b = (np.flatnonzero(rows.column("_own").to_numpy() == rows.column(c)[0].as_py()) for c in ("_a", "_b"))
        shared, correlation = correlate(table[in_a], table[in_b], min_months)
        wanted = shared >= min_months
        if rows.column("_a")[0].as_py() == rows.column("_b")[0].as_py():
            wanted = np.triu(wanted, 1)
        i, j = np.nonzero(wanted)
        first, second = np.minimum(in_a[i], in_b[j]), np.maximum(in_a[i], in_b[j])
        names, found = rows.column("indicator").combine_chunks(), correlation[i, j]
        return pa.table({
            "indicator_a": names.take(pa.array(first)), "indicator_b": names.take(pa.array(second)),
            "months": shared[i, j], "correlation": pa.array(found, mask=np.isinf(found)),
        })

    return meetings.groupBy("_a", "_b").applyInArrow(
        pairs, "indicator_a string, indicator_b string, months int, correlation double"
    )


def value_outliers(overview: DataFrame, k: float = 4.0, by: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Observations more than ``k`` population standard deviations from their
    series' mean. Per-series statistics are a small aggregate joined back with
    NULL-safe keys. A task holds the statistics of its series and streams the
    observations past them, so a hot series is never sorted."""
    rows = overview.where(F.col("value").isNotNull()).select(*by, "ref_date", "value")
    stats = rows.groupBy(*by).agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))
    s = stats.select(*[F.col(c).alias(f"_s_{c}") for c in by], "mean", "std").where(F.col("std") > 0)
    cond = None
    for c in by:
        e = rows[c].eqNullSafe(s[f"_s_{c}"])
        cond = e if cond is None else cond & e
    joined = rows.join(s.hint("shuffle_hash"), cond, "inner")
    z = (F.col("value") - F.col("mean")) / F.col("std")
    return joined.select(*by, "ref_date", "value", "mean", "std", z.alias("z")).where(F.abs(F.col("z")) > k)


def approx_value_quantiles(overview: DataFrame, by: Sequence[str] = SERIES_KEY, accuracy: int = 10000) -> DataFrame:
    """Quartiles per series from a mergeable quantile sketch (rank error about
    n / accuracy), each an actual value of the series."""
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    out = overview.where(F.col("value").isNotNull()).groupBy(*by).agg(q.alias("_q"))
    return out.select(*by, *[F.col("_q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75"))])


def approx_distinct_dates(bronze: DataFrame, by: Sequence[str] = ("indicator", "series_code"),
                          rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null reference dates per series (HyperLogLog++
    with relative standard deviation ``rsd``; 0 when none)."""
    return bronze.groupBy(*by).agg(F.approx_count_distinct("ref_date", rsd).alias("dates_estimate"))


def constant_spells(state: DataFrame) -> DataFrame:
    """The spans in which each series kept one value: first and last date, the value, observations and the change before it.

    ``state`` has one row per indicator, source and date; rows without a value are
    left out, and dates without one do not end a spell.
    """
    by_date = Window.partitionBy(*SERIES_KEY).orderBy("ref_date")
    changed = F.coalesce(F.col("value") != F.lag("value").over(by_date), F.lit(True)).cast("int")
    numbered = state.where("value IS NOT NULL").select(*SERIES_KEY, "ref_date", "value", changed.alias("_new")).withColumn(
        "_spell", F.sum("_new").over(by_date)
    )
    spells = numbered.groupBy(*SERIES_KEY, "_spell").agg(
        F.min("ref_date").alias("first_date"), F.max("ref_date").alias("last_date"), F.first("value").alias("value"),
        F.count("*").alias("observations"),
    )
    before = F.lag("value").over(Window.partitionBy(*SERIES_KEY).orderBy("first_date"))
    return spells.withColumn("change", F.col("value") - before).drop("_spell")


def macro_panel(monthly: DataFrame) -> DataFrame:
    """Policy rate, twelve-month inflation and unemployment per month, with the real rate and the misery index.

    A month without one of the figures has no value for what depends on it.
    """
    inflation = accumulated_12m(monthly).select("date", F.col("accumulated").alias("inflation_12m"))
    levels = monthly.where(F.col("indicator").isin("SELIC", "IPCA", "UNEMPLOYMENT")).groupBy("date").agg(
        F.max(F.when(F.col("indicator") == "SELIC", F.col("value"))).alias("policy_rate"),
        F.max(F.when(F.col("indicator") == "UNEMPLOYMENT", F.col("value"))).alias("unemployment"),
    )
    real = (F.try_divide(1 + F.col("policy_rate") / 100, 1 + F.col("inflation_12m") / 100) - 1) * 100
    return levels.join(inflation, "date", "left").select(
        "date", "policy_rate", "inflation_12m", "unemployment", real.alias("real_rate"),
        (F.col("inflation_12m") + F.col("unemployment")).alias("misery_index"),
    ).orderBy("date")


def response_to_decisions(monthly: DataFrame, spells: DataFrame, months: int = 12) -> DataFrame:
    """Mean change of each indicator, up to ``months`` after rises and cuts, from the month before the decision.

    ``spells`` are those of the policy rate; each with a change is a decision. There
    are at most a few per month, so they are broadcast to the monthly values.
    """
    decisions = spells.where("change IS NOT NULL").groupBy(
        month_index("first_date").alias("_month"), F.when(F.col("change") > 0, "rise").otherwise("cut").alias("direction")
    ).agg(F.count("*").alias("_times"))
    asked = decisions.select("*", F.explode(F.sequence(F.lit(0), F.lit(months))).alias("months_after")).select(
        "direction", "_times", "months_after", (F.col("_month") + F.col("months_after")).alias("_m"), (F.col("_month") - 1).alias("_base")
    )
    held = _with_month(monthly).select("indicator", "_m", "value")
    base = held.select("indicator", F.col("_m").alias("_base"), F.col("value").alias("_before"))
    found = held.join(F.broadcast(asked), "_m").join(base, ["indicator", "_base"])
    return found.groupBy("indicator", "direction", "months_after").agg(
        F.sum("_times").alias("decisions"),
        F.round(F.sum((F.col("value") - F.col("_before")) * F.col("_times")) / F.sum("_times"), 9).alias("mean_response"),
    )
