"""Monthly publication table and the reports and analytics built on it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_warehouse.functions.coercion import parse_day_first_date, parse_decimal_text, parse_period_code
from indicator_warehouse.operators import reports, star, timeseries
from indicator_warehouse.plans.history_jobs import SPELLS_CTE_SQL, current_state_rows
from indicator_warehouse.plans.layers import overview_rows, series_bronze_rows
from indicator_warehouse.plans.reference_sql import (
    MONTHLY_BODY_SQL, day_first_date_sql, decimal_text_sql, over_layers, over_monthly, period_code_sql,
)
from indicator_warehouse.sources import landed
from indicator_warehouse.sources.tables import Warehouse, export_csv


def monthly_rows(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The monthly publication table computed from the landed feeds."""
    return reports.monthly_table(overview_rows(spark, folder, warehouse), landed.indicator_catalog(spark, folder))


def monthly_table(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build the monthly publication table and store it as ``gold.monthly``."""
    wh = warehouse or Warehouse.for_landing(spark, folder)
    return wh.write(monthly_rows(spark, folder), "gold", "monthly")


MONTHLY_TABLE_SQL = over_monthly("SELECT date, indicator, value FROM monthly")


def monthly_mean_table(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly publication table with each month's mean and observation count."""
    return reports.monthly_mean_table(overview_rows(spark, folder), landed.indicator_catalog(spark, folder))


def monthly_export(spark: SparkSession, folder: str, path: str | None = None,
                   warehouse: Warehouse | None = None) -> DataFrame:
    """Store the monthly table, export it as CSV (replacing an earlier export)
    and return the stored rows. The export folder defaults to
    ``exports/monthly`` under the warehouse root."""
    wh = warehouse or Warehouse.for_landing(spark, folder)
    stored = wh.write(monthly_rows(spark, folder), "gold", "monthly")
    export_csv(stored, path or f"{wh.root}/exports/monthly")
    return stored


def chronological_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every monthly publication row by month, then indicator."""
    return reports.chronological(monthly_rows(spark, folder))


CHRONOLOGICAL_LISTING_SQL = over_monthly("SELECT date, indicator, value FROM monthly ORDER BY date, indicator")


def indicator_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each published indicator's monthly values."""
    return reports.indicator_mean(monthly_rows(spark, folder))


def latest_date(spark: SparkSession, folder: str) -> DataFrame:
    """Latest published month per indicator."""
    return reports.latest_date(monthly_rows(spark, folder))


LATEST_DATE_SQL = over_monthly("SELECT indicator, max(date) AS latest_date FROM monthly GROUP BY indicator")


def indicator_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly values of the headline indicators by month."""
    return reports.indicator_trend(monthly_rows(spark, folder))


INDICATOR_TREND_SQL = over_monthly("""
SELECT date, indicator, value FROM monthly WHERE indicator IN ('IPCA', 'SELIC', 'UNEMPLOYMENT')
ORDER BY date, indicator
""")


def monthly_pivot(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The headline indicators side by side, one row per month."""
    return reports.monthly_pivot(monthly_rows(spark, folder, warehouse))


MONTHLY_PIVOT_SQL = over_monthly("""
SELECT date,
       max(value) FILTER (WHERE indicator = 'IPCA') AS IPCA,
       max(value) FILTER (WHERE indicator = 'SELIC') AS SELIC,
       max(value) FILTER (WHERE indicator = 'UNEMPLOYMENT') AS UNEMPLOYMENT
FROM monthly WHERE indicator IN ('IPCA', 'SELIC', 'UNEMPLOYMENT')
GROUP BY date ORDER BY date
""")


def month_over_month_change(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each published value from the preceding calendar month."""
    return timeseries.month_over_month(monthly_rows(spark, folder))


_MONTH_IDX = "(CAST(substr({t}.date, 1, 4) AS INTEGER) * 12 + CAST(substr({t}.date, 6, 2) AS INTEGER) - 1)"


def _change_sql(lag: int, prev: str) -> str:
    cur = _MONTH_IDX.format(t="c")
    old = _MONTH_IDX.format(t="p")
    return over_monthly(f"""
SELECT c.date, c.indicator, c.value, p.value AS {prev}, c.value - p.value AS change,
       CASE WHEN p.value <> 0 THEN (c.value - p.value) / p.value * 100 END AS pct_change
FROM monthly c LEFT JOIN monthly p ON c.indicator = p.indicator AND {old} = {cur} - {lag}
""")


MONTH_OVER_MONTH_CHANGE_SQL = _change_sql(1, "prev_value")


def year_over_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each published value from the same month a year earlier."""
    return timeseries.year_over_year(monthly_rows(spark, folder))


YEAR_OVER_YEAR_CHANGE_SQL = _change_sql(12, "year_ago_value")


def accumulated_12m(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rates compounded over the twelve months ending at each month."""
    return timeseries.accumulated_12m(monthly_rows(spark, folder))


def rolling_mean_12m(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing twelve-month mean of each published indicator."""
    return timeseries.rolling_mean_12m(monthly_rows(spark, folder))


def missing_month_interpolation(spark: SparkSession, folder: str) -> DataFrame:
    """Published series with missing months filled by linear interpolation."""
    return timeseries.interpolate_missing_months(monthly_rows(spark, folder))


def hp_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Trend and cycle of each published series by the Hodrick-Prescott filter."""
    return timeseries.hp_trend(monthly_rows(spark, folder))


def seasonal_adjustment(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonally adjusted published series (classical additive decomposition)."""
    return timeseries.seasonal_adjustment(monthly_rows(spark, folder))


def forecast_next_month(spark: SparkSession, folder: str) -> DataFrame:
    """Next-month forecast of each published indicator by its best backtested simple method."""
    return timeseries.forecast_next_month(monthly_rows(spark, folder))


def pairwise_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of every pair of published indicators over their common months."""
    return timeseries.pairwise_correlation(monthly_rows(spark, folder))


def monthly_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar months without a usable observation inside each series' span."""
    return timeseries.monthly_gaps(overview_rows(spark, folder))


MONTHLY_GAPS_SQL = over_layers("""
, months AS (
    SELECT DISTINCT indicator, source, year(ref_date) * 12 + month(ref_date) - 1 AS m
    FROM overview
    WHERE indicator IS NOT NULL AND source IS NOT NULL AND ref_date IS NOT NULL AND value IS NOT NULL),
spans AS (SELECT indicator, source, m, lag(m) OVER (PARTITION BY indicator, source ORDER BY m) AS prev FROM months)
SELECT indicator, source,
       lpad(CAST(CAST(floor(g / 12) AS INTEGER) AS VARCHAR), 4, '0') || '-' || lpad(CAST(g % 12 + 1 AS VARCHAR), 2, '0')
           AS gap_month,
       CAST(m - prev - 1 AS INTEGER) AS gap_length
FROM spans, LATERAL (SELECT unnest(range(prev + 1, m)) AS g)
WHERE m - prev > 1
""")


def value_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Observations more than four standard deviations from their series' mean."""
    return timeseries.value_outliers(overview_rows(spark, folder))


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of each series' values."""
    return timeseries.approx_value_quantiles(overview_rows(spark, folder))


def approx_distinct_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct reference dates per series-feed series."""
    return timeseries.approx_distinct_dates(series_bronze_rows(spark, folder))


def macro_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Policy rate, inflation, unemployment, real rate and misery index per month."""
    return timeseries.macro_panel(monthly_rows(spark, folder))


MACRO_PANEL_SQL = over_monthly("""
, months AS (SELECT DISTINCT date FROM monthly WHERE indicator IN ('SELIC', 'IPCA', 'UNEMPLOYMENT')),
rates AS (
    SELECT a.date, CASE WHEN count(*) = 12 THEN (product(1 + b.value / 100) - 1) * 100 END AS inflation_12m
    FROM monthly a JOIN monthly b ON b.indicator = 'IPCA'
     AND CAST(b.date || '-01' AS DATE) BETWEEN CAST(a.date || '-01' AS DATE) - INTERVAL 11 MONTH AND CAST(a.date || '-01' AS DATE)
    WHERE a.indicator = 'IPCA' GROUP BY a.date)
SELECT m.date, s.value AS policy_rate, r.inflation_12m, u.value AS unemployment,
       CASE WHEN r.inflation_12m <> -100 THEN ((1 + s.value / 100) / (1 + r.inflation_12m / 100) - 1) * 100 END AS real_rate,
       r.inflation_12m + u.value AS misery_index
FROM months m LEFT JOIN monthly s ON s.date = m.date AND s.indicator = 'SELIC'
LEFT JOIN monthly u ON u.date = m.date AND u.indicator = 'UNEMPLOYMENT' LEFT JOIN rates r ON r.date = m.date
ORDER BY m.date
""")


def policy_rate_response(spark: SparkSession, folder: str) -> DataFrame:
    """How each published indicator moved in the year after rises and cuts of the policy rate."""
    rate = current_state_rows(spark, folder).where("indicator = 'selic' AND source = 'BCB_SGS'")
    return timeseries.response_to_decisions(monthly_rows(spark, folder), timeseries.constant_spells(rate))


POLICY_RATE_RESPONSE_SQL = SPELLS_CTE_SQL.rstrip() + f""",
monthly AS ({MONTHLY_BODY_SQL}),
indexed AS (SELECT indicator, CAST(left(date, 4) AS INTEGER) * 12 + CAST(right(date, 2) AS INTEGER) AS m, value FROM monthly),
decisions AS (
    SELECT year(first_date) * 12 + month(first_date) AS m, CASE WHEN change > 0 THEN 'rise' ELSE 'cut' END AS direction
    FROM changes WHERE indicator = 'selic' AND source = 'BCB_SGS' AND change IS NOT NULL)
SELECT a.indicator, d.direction, CAST(a.m - d.m AS INTEGER) AS months_after, count(*) AS decisions,
       round(avg(a.value - b.value), 9) AS mean_response
FROM decisions d JOIN indexed a ON a.m BETWEEN d.m AND d.m + 12 JOIN indexed b ON b.indicator = a.indicator AND b.m = d.m - 1
GROUP BY ALL
"""


def publication_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """The landing runs and raw texts behind every published monthly figure."""
    series = landed.series_points(spark, folder).select(
        F.lit("series").alias("feed"), "batch_id", "indicator", F.lit("BCB_SGS").alias("source"), F.col("series_code").alias("source_code"),
        F.col("indicator").alias("source_label"), F.col("data").alias("date_text"), F.col("valor").alias("value_text"),
        parse_day_first_date("data").alias("ref_date"), parse_decimal_text("valor").alias("value"), "ingested_at",
    )
    periods = landed.period_points(spark, folder).where("pos > 0").select(
        F.lit("period").alias("feed"), "batch_id", "indicator", "source", F.col("variable_code").alias("source_code"),
        F.col("d3n").alias("source_label"), F.col("d3c").alias("date_text"), F.col("v").alias("value_text"),
        parse_period_code("d3c").alias("ref_date"), parse_decimal_text("v").alias("value"), "ingested_at",
    )
    # The overview, and so the publication, has an indicator only where every part of its key is known.
    known = reduce(Column.__and__, [F.col(part).isNotNull() for part in star.INDICATOR_KEY])
    rows = star.with_canonical_label(series.unionByName(periods)).withColumns({"raw_indicator": F.col("indicator"), "publishable": known})
    return reports.publication_lineage(rows, landed.indicator_catalog(spark, folder))


PUBLICATION_LINEAGE_SQL = over_monthly(f"""
, ends AS ({MONTHLY_BODY_SQL.replace('SELECT year_month AS date', 'SELECT ref_date, year_month AS date', 1).replace('SELECT o.year_month', 'SELECT o.ref_date, o.year_month', 1)}),
raw AS (
    SELECT 'series' AS feed, batch_id, indicator, 'BCB_SGS' AS source, series_code AS source_code, data AS date_text, valor AS value_text,
           {day_first_date_sql('data')} AS ref_date, {decimal_text_sql('valor')} AS value, ingested_at FROM series_points
    UNION ALL
    SELECT 'period', batch_id, indicator, source, variable_code, d3c, v, {period_code_sql('d3c')}, {decimal_text_sql('v')}, ingested_at
    FROM period_points WHERE pos > 0)
SELECT e.date, e.indicator, e.value, e.ref_date, r.feed, r.batch_id, r.indicator AS raw_indicator, r.source, r.source_code,
       r.date_text, r.value_text, count(*) AS copies, min(r.ingested_at) AS first_ingested_at
FROM raw r LEFT JOIN indicator_catalog c ON r.indicator = c.indicator
JOIN ends e ON e.indicator = coalesce(c.published_name, upper(r.indicator)) AND e.ref_date = r.ref_date AND e.value = r.value
GROUP BY ALL
""")
