"""Reference SQL (DuckDB dialect) of the layers, used by the tests as an
independent statement of what the jobs compute.

The queries run over the landed tables registered as views under their own
names (``series_points``, ``period_points``, ``indicator_catalog``, ...).
Each layer is a CTE, so a report's reference SQL is the layer CTEs followed by
its own SELECT. Typing is restated with the same rules as the Spark column
functions (plain-decimal pattern, day-first dates, period-code slicing) but
written independently, so a slip in either shows up as a mismatch.
"""

from __future__ import annotations

_DECIMAL = r"'^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$'"


def decimal_text_sql(column: str) -> str:
    """DuckDB expression typing locale number text into a finite double or NULL."""
    raw = f"TRY_CAST(NULLIF(regexp_extract(replace({column}, ',', '.'), {_DECIMAL}, 1), '') AS DOUBLE)"
    return f"(CASE WHEN isfinite({raw}) THEN {raw} END)"


def day_first_date_sql(column: str) -> str:
    """DuckDB expression typing 'd/M/yyyy' text into a date or NULL."""
    return (
        f"(CASE WHEN regexp_full_match({column}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
        f"THEN TRY_CAST(split_part({column}, '/', 3) || '-' || lpad(split_part({column}, '/', 2), 2, '0') "
        f"|| '-' || lpad(split_part({column}, '/', 1), 2, '0') AS DATE) END)"
    )


def period_code_sql(column: str) -> str:
    """DuckDB expression typing a period code into the first day of its month."""
    y = f"substr({column}, 1, 4)"
    m = f"substr({column}, 5, 2)"
    return (
        f"(CASE WHEN regexp_full_match({y}, '\\d{{4}}') AND regexp_full_match({m}, '\\d{{1,2}}') "
        f"THEN TRY_CAST({y} || '-' || lpad({m}, 2, '0') || '-01' AS DATE) END)"
    )


def _key_part(column: str) -> str:
    return f"coalesce(CAST(length({column}) AS VARCHAR) || ':' || {column}, '~')"


def natural_key_id_sql(*columns: str) -> str:
    """DuckDB form of the 64-bit key of a natural key tuple."""
    encoded = " || '|' || ".join(_key_part(c) for c in columns)
    return f"CAST('0x' || substr(md5({encoded}), 1, 15) AS BIGINT)"


SERIES_BRONZE_SQL = f"""
SELECT indicator, series_code,
       {day_first_date_sql('data')} AS ref_date,
       {decimal_text_sql('valor')} AS value,
       ingested_at
FROM series_points
"""

PERIOD_BRONZE_SQL = f"""
SELECT indicator, source, table_code, variable_code,
       d3c AS period_code, d3n AS period_label,
       {period_code_sql('d3c')} AS ref_date,
       {decimal_text_sql('v')} AS value,
       ingested_at
FROM period_points
WHERE pos > 0
"""

_SILVER_BODY = """
SELECT indicator, source, source_code, source_label, ref_date,
       CAST(year(ref_date) AS INTEGER) AS year,
       CAST(month(ref_date) AS INTEGER) AS month,
       CAST(quarter(ref_date) AS INTEGER) AS quarter,
       strftime(ref_date, '%Y-%m') AS year_month,
       value, ingested_at
FROM (
    SELECT indicator, 'BCB_SGS' AS source, series_code AS source_code, indicator AS source_label,
           ref_date, value, ingested_at
    FROM series_bronze
    UNION ALL
    SELECT indicator, source, variable_code, period_label, ref_date, value, ingested_at
    FROM period_bronze
)
"""

_ALL_PARTS = (
    "indicator IS NOT NULL AND source IS NOT NULL AND source_code IS NOT NULL AND indicator_label IS NOT NULL"
)

_OVERVIEW_BODY = f"""
SELECT CAST(year(ref_date) * 10000 + month(ref_date) * 100 + day(ref_date) AS BIGINT) AS time_id,
       CASE WHEN {_ALL_PARTS} THEN {natural_key_id_sql('indicator', 'source', 'source_code', 'indicator_label')}
       END AS indicator_id,
       CASE WHEN {_ALL_PARTS} THEN indicator END AS indicator,
       CASE WHEN {_ALL_PARTS} THEN source END AS source,
       CASE WHEN {_ALL_PARTS} THEN source_code END AS source_code,
       CASE WHEN {_ALL_PARTS} THEN indicator_label END AS indicator_label,
       ref_date, year, month, quarter, year_month, monthname(ref_date) AS month_name,
       value, ingested_at
FROM (
    SELECT *, CASE WHEN source = 'IBGE_SIDRA' THEN 'taxa_desocupacao' ELSE source_label END AS indicator_label
    FROM silver
)
"""

# Layer CTEs; a report appends its SELECT over ``silver`` or ``overview``.
LAYERS_CTE_SQL = f"""
WITH series_bronze AS ({SERIES_BRONZE_SQL}),
period_bronze AS ({PERIOD_BRONZE_SQL}),
silver AS ({_SILVER_BODY}),
overview AS ({_OVERVIEW_BODY})
"""

MONTHLY_BODY_SQL = """
SELECT year_month AS date, published AS indicator, value
FROM (
    SELECT o.year_month, coalesce(c.published_name, upper(o.indicator)) AS published, o.value,
           row_number() OVER (PARTITION BY coalesce(c.published_name, upper(o.indicator)), o.year_month
                              ORDER BY o.ref_date DESC, o.value DESC) AS rn
    FROM overview o LEFT JOIN indicator_catalog c ON o.indicator = c.indicator
    WHERE o.indicator IS NOT NULL AND o.ref_date IS NOT NULL AND o.value IS NOT NULL
)
WHERE rn = 1
"""

# Layer CTEs plus the monthly publication table as ``monthly``.
MONTHLY_CTE_SQL = LAYERS_CTE_SQL + f", monthly AS ({MONTHLY_BODY_SQL})\n"


def round2_sql(expr: str) -> str:
    """DuckDB rounding to 2 places, halves away from zero, through DECIMAL(28,9)."""
    return f"CAST(round(CAST({expr} AS DECIMAL(28,9)), 2) AS DOUBLE)"


def over_layers(select: str) -> str:
    """A report's SELECT preceded by the layer CTEs."""
    return LAYERS_CTE_SQL + select


def over_monthly(select: str) -> str:
    """A report's SELECT preceded by the layer and monthly-table CTEs."""
    return MONTHLY_CTE_SQL + select
