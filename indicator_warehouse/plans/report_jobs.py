"""Report and quality jobs over the silver table and the gold overview.

Each job takes a SparkSession and a landing folder and returns a lazy
DataFrame planned from the Parquet scans of the landed feeds to the report; given
a warehouse, it reads the silver and gold tables stored there instead.
Beside each job is its reference SQL (DuckDB), which the tests compare with.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_warehouse.operators import quality, reports
from indicator_warehouse.plans import refresh
from indicator_warehouse.plans.layers import (
    in_parallel, indicator_overview, overview_rows, silver_rows, silver_to_gold_job,
)
from indicator_warehouse.plans.reference_sql import over_layers, round2_sql
from indicator_warehouse.sources import landed
from indicator_warehouse.sources.tables import Warehouse


def indicator_summary(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Per indicator and source: date span, row count and rounded value range and mean."""
    return reports.indicator_summary(overview_rows(spark, folder, warehouse))


INDICATOR_SUMMARY_SQL = over_layers(f"""
SELECT indicator, source, min(ref_date) AS first_date, max(ref_date) AS last_date,
       count(*) AS row_count, {round2_sql('min(value)')} AS min_value,
       {round2_sql('max(value)')} AS max_value, {round2_sql('avg(value)')} AS mean_value
FROM overview GROUP BY indicator, source ORDER BY indicator, source
""")


def latest_observations(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every row at each indicator's latest date, ties kept, value rounded."""
    return reports.latest_observations(overview_rows(spark, folder, warehouse))


LATEST_OBSERVATIONS_SQL = over_layers(f"""
SELECT o.indicator, o.source, o.ref_date, {round2_sql('o.value')} AS value
FROM overview o
JOIN (SELECT indicator, max(ref_date) AS last_date FROM overview
      WHERE indicator IS NOT NULL AND ref_date IS NOT NULL GROUP BY indicator) m
  ON o.indicator = m.indicator AND o.ref_date = m.last_date
ORDER BY o.indicator
""")


def indicator_history(spark: SparkSession, folder: str, name: str = "taxa_desocupacao",
                      warehouse: Warehouse | None = None) -> DataFrame:
    """One indicator's full history by date, value column named after it."""
    return reports.indicator_history(indicator_overview(spark, folder, name, warehouse), name)


def _history_sql(name: str) -> str:
    return over_layers(f"""
SELECT year, month, ref_date, {round2_sql('value')} AS {name}
FROM overview WHERE indicator = '{name}' ORDER BY ref_date NULLS FIRST
""")


INDICATOR_HISTORY_SQL = _history_sql("taxa_desocupacao")


def series_first_n(spark: SparkSession, folder: str, name: str = "selic", n: int = 20,
                   warehouse: Warehouse | None = None) -> DataFrame:
    """The n earliest rows of one indicator's history."""
    history = reports.indicator_history(indicator_overview(spark, folder, name, warehouse), name)
    return reports.first_rows(history, name, n)


def coverage_silver(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """First date, last date and rows per indicator and source of silver."""
    return quality.coverage(silver_rows(spark, folder, warehouse), ["indicator", "source"])


COVERAGE_SILVER_SQL = over_layers("""
SELECT indicator, source, min(ref_date) AS first_date, max(ref_date) AS last_date, count(*) AS row_count
FROM silver GROUP BY indicator, source ORDER BY indicator, source
""")


def coverage_gold(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """First date, last date and rows per indicator and source of the overview."""
    return quality.coverage(overview_rows(spark, folder, warehouse), ["indicator", "source"])


COVERAGE_GOLD_SQL = over_layers("""
SELECT indicator, source, min(ref_date) AS first_date, max(ref_date) AS last_date, count(*) AS row_count
FROM overview GROUP BY indicator, source ORDER BY indicator, source
""")


def null_counts(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """NULL counts of the overview's indicator, source, date and value."""
    return quality.null_counts(overview_rows(spark, folder, warehouse))


NULL_COUNTS_SQL = over_layers("""
SELECT count(*) FILTER (WHERE indicator IS NULL) AS indicator_nulls,
       count(*) FILTER (WHERE source IS NULL) AS source_nulls,
       count(*) FILTER (WHERE ref_date IS NULL) AS ref_date_nulls,
       count(*) FILTER (WHERE value IS NULL) AS value_nulls
FROM overview
""")


def duplicate_keys(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Overview keys held by more than one row, largest groups first."""
    return quality.duplicate_keys(overview_rows(spark, folder, warehouse))


DUPLICATE_KEYS_SQL = over_layers("""
SELECT indicator, source, ref_date, count(*) AS row_count
FROM overview GROUP BY indicator, source, ref_date HAVING count(*) > 1 ORDER BY row_count DESC
""")


def volume(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Overview rows per indicator and source."""
    return quality.volume(overview_rows(spark, folder, warehouse))


VOLUME_SQL = over_layers("""
SELECT indicator, source, count(*) AS row_count FROM overview GROUP BY indicator, source ORDER BY indicator, source
""")


def date_range(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """First and last reference date per indicator and source."""
    return quality.date_range(overview_rows(spark, folder, warehouse))


DATE_RANGE_SQL = over_layers("""
SELECT indicator, source, min(ref_date) AS first_date, max(ref_date) AS last_date
FROM overview GROUP BY indicator, source ORDER BY indicator, source
""")


def value_range(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rounded minimum, maximum and mean value per indicator and source."""
    return quality.value_range(overview_rows(spark, folder, warehouse))


VALUE_RANGE_SQL = over_layers(f"""
SELECT indicator, source, {round2_sql('min(value)')} AS min_value, {round2_sql('max(value)')} AS max_value,
       {round2_sql('avg(value)')} AS mean_value
FROM overview GROUP BY indicator, source ORDER BY indicator, source
""")


def reconcile_counts(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Row counts of the stored silver and overview tables and their difference.

    Without a warehouse, the landing's layers are built and stored first."""
    if warehouse is None:
        warehouse = Warehouse.for_landing(spark, folder)
        silver_to_gold_job(spark, folder, warehouse)
    return quality.reconcile_counts(silver_rows(spark, folder, warehouse), overview_rows(spark, folder, warehouse))


RECONCILE_COUNTS_SQL = over_layers("""
SELECT s.n AS silver_rows, g.n AS gold_rows, g.n - s.n AS difference
FROM (SELECT count(*) AS n FROM silver) s, (SELECT count(*) AS n FROM overview) g
""")


def stored_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse stored from a landing; a full refresh stores it where that has not been done."""
    warehouse = Warehouse.for_landing(spark, folder)
    if not all(warehouse.version(*table) for table in (("silver", "observations"), ("gold", "overview"), ("gold", "monthly"))):
        refresh.full_refresh(spark, folder, warehouse)
    return warehouse


def quality_checks(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The six named quality checks, with observed figure and verdict, on the stored silver and overview tables."""
    warehouse = warehouse or stored_warehouse(spark, folder)
    return quality.quality_report(silver_rows(spark, folder, warehouse), overview_rows(spark, folder, warehouse))


QUALITY_CHECKS_SQL = over_layers("""
, nulls AS (
    SELECT count(*) FILTER (WHERE indicator IS NULL) + count(*) FILTER (WHERE source IS NULL)
         + count(*) FILTER (WHERE ref_date IS NULL) + count(*) FILTER (WHERE value IS NULL) AS n
    FROM overview),
dups AS (SELECT count(*) AS n FROM (SELECT 1 FROM overview GROUP BY indicator, source, ref_date
                                     HAVING count(*) > 1)),
pairs AS (SELECT count(*) AS n FROM (SELECT 1 FROM overview GROUP BY indicator, source)),
diff AS (SELECT abs((SELECT count(*) FROM overview) - (SELECT count(*) FROM silver)) AS n)
SELECT 'nulos_colunas_criticas' AS check_name, n AS observed, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM nulls
UNION ALL SELECT 'duplicidade_indicador_fonte_data', n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END FROM dups
UNION ALL SELECT 'volume_por_indicador', n, 'INFO' FROM pairs
UNION ALL SELECT 'intervalo_temporal', n, 'INFO' FROM pairs
UNION ALL SELECT 'faixa_de_valores', n, 'INFO' FROM pairs
UNION ALL SELECT 'silver_vs_gold', n, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END FROM diff
""")


def calendar_rollup(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Counts and value statistics per series at quarter, year and all-time grain."""
    return reports.calendar_rollup(overview_rows(spark, folder, warehouse))


CALENDAR_ROLLUP_SQL = over_layers("""
SELECT indicator, source,
       CASE grouping(year, quarter) WHEN 0 THEN 'quarter' WHEN 1 THEN 'year' ELSE 'all' END AS grain,
       year, quarter, count(*) AS row_count, avg(value) AS mean_value, min(value) AS min_value,
       max(value) AS max_value
FROM overview WHERE ref_date IS NOT NULL
GROUP BY GROUPING SETS ((indicator, source, year, quarter), (indicator, source, year), (indicator, source))
""")


def ipca_history(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The IPCA history, value column named ``ipca``."""
    return indicator_history(spark, folder, "ipca", warehouse)


def selic_history(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The SELIC history, value column named ``selic``."""
    return indicator_history(spark, folder, "selic", warehouse)


IPCA_HISTORY_SQL = _history_sql("ipca")
SELIC_HISTORY_SQL = _history_sql("selic")


def catalog_reconciliation(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Catalogued series against the series present in silver."""
    catalog = landed.indicator_catalog(spark, folder)
    return quality.catalog_reconciliation(silver_rows(spark, folder, warehouse), catalog)


CATALOG_RECONCILIATION_SQL = over_layers("""
, present AS (SELECT indicator, source, count(*) AS n FROM silver GROUP BY indicator, source)
SELECT CASE WHEN p.n IS NOT NULL THEN p.indicator ELSE c.indicator END AS indicator,
       CASE WHEN p.n IS NOT NULL THEN p.source ELSE c.source END AS source,
       c.indicator IS NOT NULL AS in_catalog, p.n IS NOT NULL AS in_data,
       coalesce(p.n, 0) AS row_count, c.published_name
FROM present p FULL OUTER JOIN indicator_catalog c ON p.indicator = c.indicator AND p.source = c.source
""")


def frequency_check(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Observed dates per month of catalogued series against their declared frequency."""
    return quality.frequency_check(silver_rows(spark, folder, warehouse), landed.indicator_catalog(spark, folder))


FREQUENCY_CHECK_SQL = over_layers("""
, per_month AS (
    SELECT indicator, source, year_month, count(DISTINCT ref_date) AS dates FROM silver
    WHERE indicator IS NOT NULL AND source IS NOT NULL AND ref_date IS NOT NULL AND value IS NOT NULL
    GROUP BY indicator, source, year_month),
per_series AS (
    SELECT indicator, source, count(*) AS months_observed, avg(dates) AS mean_dates_per_month,
           max(dates) AS max_dates_per_month
    FROM per_month GROUP BY indicator, source)
SELECT c.indicator, c.source, c.frequency, p.months_observed, p.mean_dates_per_month, p.max_dates_per_month,
       CASE WHEN c.frequency = 'monthly' THEN p.max_dates_per_month = 1
            WHEN c.frequency = 'daily' THEN p.mean_dates_per_month > 1 END AS consistent
FROM indicator_catalog c JOIN per_series p ON c.indicator = p.indicator AND c.source = p.source
""")


def stored_reports(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store the nine analytical reports, made from the stored gold tables alone, and count their rows.

    Each report is stored in the gold layer as ``report_`` and its name. Rows landed since the last refresh change nothing.
    """
    wh = warehouse or stored_warehouse(spark, folder)
    overview, monthly = wh.read("gold", "overview"), wh.read("gold", "monthly")
    made = {
        "indicator_summary": reports.indicator_summary(overview),
        "latest_observations": reports.latest_observations(overview),
        **{f"history_{name}": indicator_history(spark, folder, name, wh) for name in ("taxa_desocupacao", "ipca", "selic")},
        "chronological_listing": reports.chronological(monthly),
        "indicator_mean": reports.indicator_mean(monthly),
        "latest_date": reports.latest_date(monthly),
        "indicator_trend": reports.indicator_trend(monthly),
    }
    stored = in_parallel(*[lambda n=name, rows=rows: wh.write(rows, "gold", f"report_{n}") for name, rows in made.items()])
    counts = [rows.agg(F.lit(name).alias("report"), F.count("*").alias("row_count")) for name, rows in zip(made, stored)]
    return reduce(DataFrame.unionByName, counts)
