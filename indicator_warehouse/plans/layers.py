"""Layer jobs: landed feeds to bronze, silver and gold.

Two kinds of entry point live here:

* ``*_rows`` builders return lazy DataFrames computed straight from a landing
  folder. Reports compose them, so Catalyst sees one plan from the Parquet
  scan to the result, prunes columns and pushes filters into the scan.
* ``*_job`` functions run a layer step the way the warehouse does: they store
  the layer's tables (replacing earlier contents) and return what was stored.
  Each step reads the stored tables of the layer before it, which cuts the
  lineage at every layer boundary.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_warehouse.operators import bronze as bronze_ops
from indicator_warehouse.operators import labels, quality, star
from indicator_warehouse.operators.silver import clustered, conform_periods, conform_series, unify
from indicator_warehouse.plans.reference_sql import (
    day_first_date_sql,
    decimal_text_sql,
    natural_key_id_sql,
    over_layers,
    period_code_sql,
)
from indicator_warehouse.sources import landed
from indicator_warehouse.sources.tables import Warehouse

# ------------------------------------------------------------ lazy builders


def series_bronze_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed series-feed rows of a landing folder (lazy, nothing stored)."""
    return bronze_ops.series_bronze(landed.series_points(spark, folder))


def period_bronze_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed period-feed rows of a landing folder, captions dropped (lazy, nothing stored)."""
    return bronze_ops.period_bronze(landed.period_points(spark, folder))


def silver_rows(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Unified silver observations of both feeds, or those stored in ``warehouse`` if one is given."""
    if warehouse is not None:
        return warehouse.read("silver", "observations")
    return unify(
        conform_series(series_bronze_rows(spark, folder)),
        conform_periods(period_bronze_rows(spark, folder)),
    )


def overview_rows(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The gold overview computed from the landed feeds, or the one stored in ``warehouse`` if one is given."""
    if warehouse is not None:
        return warehouse.read("gold", "overview")
    return star.build_overview(silver_rows(spark, folder))


def indicator_overview(spark: SparkSession, folder: str, name: str, warehouse: Warehouse | None = None) -> DataFrame:
    """One indicator's overview rows; the filter on its name reaches the scans of the landed feeds or stored table."""
    if warehouse is not None:
        return overview_rows(spark, folder, warehouse).where(F.col("indicator") == name)
    return star.build_overview(silver_rows(spark, folder).where(F.col("indicator") == name))


# ----------------------------------------------------------- storing jobs


def in_parallel(*writes: Callable[[], DataFrame]) -> list[DataFrame]:
    """Run independent table writes as concurrent Spark jobs and return their
    results in order. The scheduler interleaves their tasks, so small writes
    and the tails of large ones overlap instead of queueing; an error in any
    write is raised here."""
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        futures = [pool.submit(w) for w in writes]
        return [f.result() for f in futures]


def series_bronze_job(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Type the landed series feed and store it as ``bronze.series_feed``."""
    wh = warehouse or Warehouse.for_landing(spark, folder)
    return wh.write(series_bronze_rows(spark, folder), "bronze", "series_feed")


def period_bronze_job(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Type the landed period feed and store it as ``bronze.period_feed``."""
    wh = warehouse or Warehouse.for_landing(spark, folder)
    return wh.write(period_bronze_rows(spark, folder), "bronze", "period_feed")


def silver_from_bronze(wh: Warehouse, series_bronze: DataFrame, period_bronze: DataFrame) -> DataFrame:
    """Store both conformed feeds (concurrently), then their union, and return the stored union."""
    wh.ensure_layer("silver")
    series, periods = in_parallel(
        lambda: wh.write(conform_series(series_bronze), "silver", "series_feed"),
        lambda: wh.write(conform_periods(period_bronze), "silver", "period_feed"),
    )
    return wh.write(unify(series, periods), "silver", "observations")


def bronze_to_silver_job(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build and store bronze and silver; return the stored unified silver table."""
    wh = warehouse or Warehouse.for_landing(spark, folder)
    return silver_from_bronze(wh, *bronze_jobs(spark, folder, wh))


def bronze_jobs(spark: SparkSession, folder: str, wh: Warehouse) -> list[DataFrame]:
    """Type and store both landed feeds concurrently; return (series, period)."""
    wh.ensure_layer("bronze")
    return in_parallel(lambda: series_bronze_job(spark, folder, wh), lambda: period_bronze_job(spark, folder, wh))


class KeyIntegrityError(RuntimeError):
    """A surrogate key is duplicated or a fact key is missing from its dimension."""


def check_key_integrity(dim_time: DataFrame, dim_indicator: DataFrame, fact: DataFrame) -> None:
    """Dimension keys are unique and every non-null fact key is in its stored
    dimension. Distinct fact keys are compared with anti joins, so the check
    shuffles keys, not observations."""
    dup_time = dim_time.groupBy("time_id").count().where("count > 1").limit(1).count()
    dup_ind = dim_indicator.groupBy("indicator_id").count().where("count > 1").limit(1).count()
    if dup_time or dup_ind:
        raise KeyIntegrityError("surrogate key collision in a gold dimension")
    orphan_time = (
        fact.select("time_id").where(F.col("time_id").isNotNull()).distinct()
        .join(dim_time.select("time_id"), "time_id", "left_anti").limit(1).count()
    )
    orphan_ind = (
        fact.select("indicator_id").where(F.col("indicator_id").isNotNull()).distinct()
        .join(dim_indicator.select("indicator_id"), "indicator_id", "left_anti").limit(1).count()
    )
    if orphan_time or orphan_ind:
        raise KeyIntegrityError("fact key without a row in its stored dimension")


def gold_from_silver(wh: Warehouse, silver: DataFrame, check_keys: bool = True) -> dict[str, DataFrame]:
    """Store the gold tables built from stored silver and return them.

    The time dimension, the indicator dimension, the fact and the overview are
    independent projections or DISTINCTs of silver and are written
    concurrently. The source-label draft of the indicator dimension is stored
    first and then replaced, schema included, by the canonical-label dimension
    the fact uses. Key integrity and row counts are checked afterwards.
    """
    wh.ensure_layer("gold")

    def indicator_dimensions() -> DataFrame:
        wh.write(star.source_label_dimension(silver), "gold", "dim_indicator", replace_schema=True)
        return wh.write(star.indicator_dimension(silver), "gold", "dim_indicator", replace_schema=True)

    dim_time, dim_indicator, fact, overview = in_parallel(
        lambda: wh.write(star.time_dimension(silver), "gold", "dim_time"),
        indicator_dimensions,
        lambda: wh.write(star.build_fact(silver), "gold", "fact"),
        lambda: wh.write(star.build_overview(clustered(silver)), "gold", "overview"),
    )
    if check_keys:
        check_key_integrity(dim_time, dim_indicator, fact)
    return {"dim_time": dim_time, "dim_indicator": dim_indicator, "fact": fact, "overview": overview}


def silver_to_gold_job(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build and store bronze, silver and gold; return the stored overview."""
    wh = warehouse or Warehouse.for_landing(spark, folder)
    silver = bronze_to_silver_job(spark, folder, wh)
    return gold_from_silver(wh, silver)["overview"]


def time_dimension_job(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store the gold time dimension built from the landed feeds."""
    wh = warehouse or Warehouse.for_landing(spark, folder)
    return wh.write(star.time_dimension(silver_rows(spark, folder)), "gold", "dim_time")


def source_label_dimension_job(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store the first-draft (source-label grain) indicator dimension."""
    wh = warehouse or Warehouse.for_landing(spark, folder)
    return wh.write(star.source_label_dimension(silver_rows(spark, folder)), "gold", "dim_indicator",
                    replace_schema=True)


def indicator_dimension_job(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store the indicator dimension, replacing the stored schema, and check
    its keys are unique."""
    wh = warehouse or Warehouse.for_landing(spark, folder)
    dim = wh.write(star.indicator_dimension(silver_rows(spark, folder)), "gold", "dim_indicator",
                   replace_schema=True)
    if dim.groupBy("indicator_id").count().where("count > 1").limit(1).count():
        raise KeyIntegrityError("indicator_id collision")
    return dim


def fact_table_job(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store the gold fact table built from the landed feeds, and the two dimensions its keys refer to."""
    wh = warehouse or Warehouse.for_landing(spark, folder)
    silver = silver_rows(spark, folder)
    wh.write(star.time_dimension(silver), "gold", "dim_time")
    wh.write(star.indicator_dimension(silver), "gold", "dim_indicator", replace_schema=True)
    return wh.write(star.build_fact(silver), "gold", "fact")


def canonical_label_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct silver series with their canonical indicator label."""
    return star.canonical_label(silver_rows(spark, folder))


# --------------------------------------------------------- bronze reports


def coverage_series_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """First date, last date and rows per indicator and series code of the typed series feed."""
    return quality.coverage(series_bronze_rows(spark, folder), ["indicator", "series_code"])


def coverage_period_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """First date, last date and rows per indicator of the typed period feed."""
    return quality.coverage(period_bronze_rows(spark, folder), ["indicator"], order=False)


def null_census_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of both typed bronze feeds."""
    return quality.null_census(
        {"series": series_bronze_rows(spark, folder), "period": period_bronze_rows(spark, folder)}
    )


def quarantine_job(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store the landed rows that cannot be typed as ``bronze.quarantine``."""
    wh = warehouse or Warehouse.for_landing(spark, folder)
    rows = bronze_ops.quarantine(landed.series_points(spark, folder), landed.period_points(spark, folder))
    return wh.write(rows, "bronze", "quarantine")


def deduplicate_landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct landed series-feed rows with the number of copies of each."""
    return bronze_ops.deduplicate_landed(landed.series_points(spark, folder))


def period_label_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Per period-feed series: labels that match, contradict or cannot be checked against their codes."""
    return labels.label_consistency(landed.period_points(spark, folder))


def repair_indicator_names(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store the silver observations under repaired names as ``silver.repaired_observations``;
    return each stray spelling with what its repair recovered."""
    wh = warehouse or Warehouse.for_landing(spark, folder)
    silver = silver_rows(spark, folder)
    repairs = labels.name_repairs(silver)
    wh.write(labels.repair_names(silver, repairs), "silver", "repaired_observations")
    return labels.recovered_dates(silver, repairs)


# ------------------------------------------------------- reference SQL

SERIES_BRONZE_SQL = over_layers("SELECT * FROM series_bronze")
PERIOD_BRONZE_SQL = over_layers("SELECT * FROM period_bronze")
BRONZE_TO_SILVER_SQL = over_layers("SELECT * FROM silver")
SILVER_TO_GOLD_SQL = over_layers("SELECT * FROM overview")

_LABELLED = "(SELECT *, CASE WHEN source = 'IBGE_SIDRA' THEN 'taxa_desocupacao' ELSE source_label END " \
            "AS indicator_label FROM silver)"

CANONICAL_LABEL_SQL = over_layers(f"""
SELECT DISTINCT indicator, source, source_code, source_label, indicator_label FROM {_LABELLED}
""")

TIME_DIMENSION_SQL = over_layers("""
SELECT coalesce(CAST(year(ref_date) * 10000 + month(ref_date) * 100 + day(ref_date) AS BIGINT), -1) AS time_id,
       ref_date, CAST(year(ref_date) AS INTEGER) AS year, CAST(month(ref_date) AS INTEGER) AS month,
       CAST(quarter(ref_date) AS INTEGER) AS quarter, strftime(ref_date, '%Y-%m') AS year_month,
       monthname(ref_date) AS month_name
FROM (SELECT DISTINCT ref_date FROM silver)
""")

SOURCE_LABEL_DIMENSION_SQL = over_layers(f"""
SELECT {natural_key_id_sql('indicator', 'source', 'source_code', 'source_label')} AS indicator_id,
       indicator, source, source_code, source_label
FROM (SELECT DISTINCT indicator, source, source_code, source_label FROM silver)
""")

INDICATOR_DIMENSION_SQL = over_layers(f"""
SELECT {natural_key_id_sql('indicator', 'source', 'source_code', 'indicator_label')} AS indicator_id,
       indicator, source, source_code, indicator_label
FROM (SELECT DISTINCT indicator, source, source_code, indicator_label FROM {_LABELLED})
""")

FACT_TABLE_SQL = over_layers("SELECT time_id, indicator_id, ref_date, value, ingested_at FROM overview")

COVERAGE_SERIES_BRONZE_SQL = over_layers("""
SELECT indicator, series_code, min(ref_date) AS first_date, max(ref_date) AS last_date, count(*) AS row_count
FROM series_bronze GROUP BY indicator, series_code ORDER BY indicator
""")

COVERAGE_PERIOD_BRONZE_SQL = over_layers("""
SELECT indicator, min(ref_date) AS first_date, max(ref_date) AS last_date, count(*) AS row_count
FROM period_bronze GROUP BY indicator
""")

_SERIES_COLUMNS = ("indicator", "series_code", "ref_date", "value", "ingested_at")
_PERIOD_COLUMNS = ("indicator", "source", "table_code", "variable_code", "period_code", "period_label",
                   "ref_date", "value", "ingested_at")


def _census(table: str, view: str, columns: tuple[str, ...]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
        f"count(*) AS row_count FROM {view}"
        for c in columns
    )


NULL_CENSUS_SQL = over_layers(
    _census("series", "series_bronze", _SERIES_COLUMNS) + "\nUNION ALL "
    + _census("period", "period_bronze", _PERIOD_COLUMNS)
)

BAD_ROWS_QUARANTINE_SQL = f"""
SELECT * FROM (
    SELECT 'series' AS feed, batch_id, indicator, series_code AS source_code, data AS date_text,
           valor AS value_text, ingested_at,
           CASE WHEN d IS NULL AND v IS NULL THEN 'bad_date_and_value' WHEN d IS NULL THEN 'bad_date'
                WHEN v IS NULL THEN 'bad_value' END AS reason
    FROM (SELECT *, {day_first_date_sql('data')} AS d, {decimal_text_sql('valor')} AS v FROM series_points)
    UNION ALL
    SELECT 'period', batch_id, indicator, variable_code, d3c, v, ingested_at,
           CASE WHEN d IS NULL AND val IS NULL THEN 'bad_date_and_value' WHEN d IS NULL THEN 'bad_date'
                WHEN val IS NULL THEN 'bad_value' END
    FROM (SELECT *, {period_code_sql('d3c')} AS d, {decimal_text_sql('v')} AS val FROM period_points WHERE pos > 0)
) WHERE reason IS NOT NULL
"""

DEDUPLICATE_LANDED_ROWS_SQL = """
SELECT batch_id, indicator, series_code, data, valor, ingested_at, count(*) AS copies
FROM series_points GROUP BY ALL
"""


def silver_series_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The conformed series feed alone: the silver per-feed table of the series provider."""
    return conform_series(series_bronze_rows(spark, folder))


def silver_period_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The conformed period feed alone: the silver per-feed table of the period provider."""
    return conform_periods(period_bronze_rows(spark, folder))


_CALENDAR_SQL = """CAST(year(ref_date) AS INTEGER) AS year, CAST(month(ref_date) AS INTEGER) AS month,
       CAST(quarter(ref_date) AS INTEGER) AS quarter, strftime(ref_date, '%Y-%m') AS year_month"""

SILVER_SERIES_FEED_SQL = over_layers(f"""
SELECT indicator, 'BCB_SGS' AS source, series_code AS source_code, indicator AS source_label, ref_date,
       {_CALENDAR_SQL}, value, ingested_at
FROM series_bronze
""")

SILVER_PERIOD_FEED_SQL = over_layers(f"""
SELECT indicator, source, variable_code AS source_code, period_label AS source_label, ref_date,
       {_CALENDAR_SQL}, value, ingested_at
FROM period_bronze
""")


REPAIR_INDICATOR_NAMES_SQL = over_layers("""
, names AS (
    SELECT source, source_code, indicator, lower(regexp_replace(indicator, '^\\s+|\\s+$', '', 'g')) AS plain, count(*) AS row_count
    FROM silver WHERE indicator IS NOT NULL GROUP BY source, source_code, indicator),
repairs AS (
    SELECT *, first_value(indicator) OVER (PARTITION BY source, source_code, plain
                                           ORDER BY row_count DESC, length(indicator), indicator DESC) AS repaired_name FROM names)
SELECT r.source, r.source_code, r.indicator, r.repaired_name, r.row_count,
       (SELECT count(DISTINCT s.ref_date) FROM silver s
        WHERE s.source IS NOT DISTINCT FROM r.source AND s.source_code IS NOT DISTINCT FROM r.source_code AND s.indicator = r.indicator
          AND s.value IS NOT NULL AND s.ref_date NOT IN (
              SELECT o.ref_date FROM silver o WHERE o.source IS NOT DISTINCT FROM r.source AND o.source_code IS NOT DISTINCT FROM r.source_code
                 AND o.indicator = r.repaired_name AND o.value IS NOT NULL AND o.ref_date IS NOT NULL)) AS recovered_dates
FROM repairs r WHERE r.indicator <> r.repaired_name
""")
