"""Data-quality profiles and checks over the warehouse layers.

Every check is a grouped aggregate with map-side partial aggregation, so a
hot series costs one partial row per task rather than a skewed shuffle.
Multi-figure reports combine their figures by a tagged union followed by one
aggregate, not by joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from indicator_warehouse.functions.rounding import round_measures

SERIES_KEY = ("indicator", "source")
OBSERVATION_KEY = ("indicator", "source", "ref_date")


def coverage(df: DataFrame, by: Sequence[str], order: bool = True) -> DataFrame:
    """First date, last date and row count per group (NULLs group together;
    the count includes rows with NULL dates or values)."""
    out = df.groupBy(*by).agg(
        F.min("ref_date").alias("first_date"),
        F.max("ref_date").alias("last_date"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return out.orderBy(*by) if order else out


def null_census(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing values in every column of each named table: one row per table
    and column with the NULL count (NaN counts as missing in floating
    columns) and the table's row count. One aggregate pass per table."""
    parts = []
    for table_name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for field in df.schema.fields:
            c = F.col(field.name)
            missing = c.isNull()
            if isinstance(field.dataType, (DoubleType, FloatType)):
                missing = missing | F.isnan(c)
            aggs.append(F.count_if(missing).alias(field.name))
        counts = df.agg(*aggs)
        cols = [f.name for f in df.schema.fields]
        long = counts.unpivot("__rows", cols, "column_name", "nulls")
        parts.append(
            long.select(
                F.lit(table_name).alias("table_name"),
                "column_name",
                F.col("nulls").cast("bigint").alias("nulls"),
                F.col("__rows").cast("bigint").alias("row_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_counts(
    overview: DataFrame, columns: Sequence[str] = ("indicator", "source", "ref_date", "value")
) -> DataFrame:
    """A single row with the NULL count of each critical column (NaN is not NULL)."""
    return overview.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"{c}_nulls") for c in columns])


def duplicate_keys(overview: DataFrame, key: Sequence[str] = OBSERVATION_KEY) -> DataFrame:
    """Keys held by more than one row, largest groups first. Reports only."""
    return (
        overview.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .orderBy(F.desc("row_count"))
    )


def volume(overview: DataFrame, by: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Row count per group."""
    return overview.groupBy(*by).agg(F.count(F.lit(1)).alias("row_count")).orderBy(*by)


def date_range(overview: DataFrame, by: Sequence[str] = SERIES_KEY) -> DataFrame:
    """First and last non-null reference date per group; gaps are not examined."""
    return (
        overview.groupBy(*by)
        .agg(F.min("ref_date").alias("first_date"), F.max("ref_date").alias("last_date"))
        .orderBy(*by)
    )


def value_range(overview: DataFrame, by: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Minimum, maximum and mean value per group, rounded half away from zero."""
    out = overview.groupBy(*by).agg(
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )
    return round_measures(out, ["min_value", "max_value", "mean_value"]).orderBy(*by)


def reconcile_counts(silver: DataFrame, overview: DataFrame) -> DataFrame:
    """Row counts of silver and the overview and their difference, in one row.

    The two counts come from one aggregate over a tagged union, so each side
    is scanned once and nothing is joined.
    """
    tagged = silver.select(F.lit(1).alias("s"), F.lit(0).alias("g")).unionByName(
        overview.select(F.lit(0).alias("s"), F.lit(1).alias("g"))
    )
    counts = tagged.agg(F.sum("s").cast("bigint").alias("silver_rows"), F.sum("g").cast("bigint").alias("gold_rows"))
    return counts.select(
        F.coalesce("silver_rows", F.lit(0).cast("bigint")).alias("silver_rows"),
        F.coalesce("gold_rows", F.lit(0).cast("bigint")).alias("gold_rows"),
    ).withColumn("difference", F.col("gold_rows") - F.col("silver_rows"))


# Names of the six checks as the quality report publishes them (Portuguese, like the feeds).
CHECK_NULLS = "nulos_colunas_criticas"
CHECK_DUPLICATES = "duplicidade_indicador_fonte_data"
CHECK_VOLUME = "volume_por_indicador"
CHECK_DATES = "intervalo_temporal"
CHECK_VALUES = "faixa_de_valores"
CHECK_COUNTS = "silver_vs_gold"


def quality_report(silver: DataFrame, overview: DataFrame) -> DataFrame:
    """The six named checks as (check_name, observed, status) rows.

    * null cells among the overview's indicator, source, date and value: PASS when 0;
    * overview (indicator, source, date) groups with more than one row: PASS when 0;
    * absolute difference of silver and overview row counts: PASS when 0;
    * volume, date range and value range profiles: INFO, with the number of
      (indicator, source) groups they cover.

    The overview is aggregated once to observation-key grain and that result
    once more to series grain, a single chain whose last step is tiny; the
    silver count joins it through a tagged union, not a join.
    """
    per_key = overview.groupBy(*OBSERVATION_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("value").isNull()).alias("value_nulls")
    )
    null_cells = (
        F.when(F.col("indicator").isNull(), F.col("n")).otherwise(0)
        + F.when(F.col("source").isNull(), F.col("n")).otherwise(0)
        + F.when(F.col("ref_date").isNull(), F.col("n")).otherwise(0)
        + F.col("value_nulls")
    )
    per_series = per_key.groupBy(*SERIES_KEY).agg(
        F.sum("n").alias("gold_rows"),
        F.sum(null_cells).alias("null_cells"),
        F.count_if(F.col("n") > 1).alias("dup_groups"),
    )
    zero = F.lit(0).cast("bigint")
    from_overview = per_series.select(
        F.col("null_cells").cast("bigint").alias("null_cells"),
        F.col("dup_groups").cast("bigint").alias("dup_groups"),
        F.col("gold_rows").cast("bigint").alias("gold_rows"),
        F.lit(1).cast("bigint").alias("series_groups"),
        zero.alias("silver_rows"),
    )
    from_silver = silver.select(
        zero.alias("null_cells"), zero.alias("dup_groups"), zero.alias("gold_rows"), zero.alias("series_groups"),
        F.lit(1).cast("bigint").alias("silver_rows"),
    )
    totals = from_overview.unionByName(from_silver).agg(
        *[F.coalesce(F.sum(c), zero).alias(c) for c in
          ("null_cells", "dup_groups", "gold_rows", "series_groups", "silver_rows")]
    )

    def verdict(observed: str) -> Column:
        return F.when(F.col(observed) == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))

    def check(name: str, observed: str, status: Column) -> Column:
        return F.struct(
            F.lit(name).alias("check_name"),
            F.col(observed).cast("bigint").alias("observed"),
            status.alias("status"),
        )

    checks = totals.select(
        F.abs(F.col("gold_rows") - F.col("silver_rows")).alias("count_diff"), "null_cells", "dup_groups",
        "series_groups",
    ).select(
        F.explode(
            F.array(
                check(CHECK_NULLS, "null_cells", verdict("null_cells")),
                check(CHECK_DUPLICATES, "dup_groups", verdict("dup_groups")),
                check(CHECK_VOLUME, "series_groups", F.lit("INFO")),
                check(CHECK_DATES, "series_groups", F.lit("INFO")),
                check(CHECK_VALUES, "series_groups", F.lit("INFO")),
                check(CHECK_COUNTS, "count_diff", verdict("count_diff")),
            )
        ).alias("c")
    )
    return checks.select(
        F.col("c.check_name").alias("check_name"),
        F.col("c.observed").cast("bigint").alias("observed"),
        F.col("c.status").alias("status"),
    )


def catalog_reconciliation(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalogued (indicator, source) pairs against those present in silver,
    with the gaps on both sides. Silver is reduced to one row per pair before
    the full outer join, so only pairs meet the catalog."""
    present = silver.groupBy("indicator", "source").agg(F.count(F.lit(1)).alias("_rows"))
    cat = catalog.select(
        F.col("indicator").alias("_c_indicator"), F.col("source").alias("_c_source"), "published_name"
    )
    joined = present.join(
        cat, (present["indicator"] == cat["_c_indicator"]) & (present["source"] == cat["_c_source"]), "full_outer"
    )
    in_data = F.col("_rows").isNotNull()
    return joined.select(
        F.when(in_data, F.col("indicator")).otherwise(F.col("_c_indicator")).alias("indicator"),
        F.when(in_data, F.col("source")).otherwise(F.col("_c_source")).alias("source"),
        F.col("_c_indicator").isNotNull().alias("in_catalog"),
        in_data.alias("in_data"),
        F.coalesce(F.col("_rows"), F.lit(0).cast("bigint")).alias("row_count"),
        "published_name",
    )


def frequency_check(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Observed dates per month of each catalogued series against its declared
    frequency: a monthly series should have one dated value per month, a daily
    one more than one on average. Observations are reduced to distinct dates
    per series before anything meets the catalog."""
    dated = silver.where(
        F.col("indicator").isNotNull() & F.col("source").isNotNull()
        & F.col("ref_date").isNotNull() & F.col("value").isNotNull()
    )
    per_month = (
        dated.select("indicator", "source", "ref_date", "year_month").distinct()
        .groupBy("indicator", "source", "year_month").agg(F.count(F.lit(1)).alias("_dates"))
    )
    per_series = per_month.groupBy("indicator", "source").agg(
        F.count(F.lit(1)).alias("months_observed"),
        F.avg("_dates").alias("mean_dates_per_month"),
        F.max("_dates").alias("max_dates_per_month"),
    )
    declared = catalog.select("indicator", "source", "frequency")
    joined = declared.join(per_series, ["indicator", "source"], "inner")
    consistent = (
        F.when(F.col("frequency") == "monthly", F.col("max_dates_per_month") == 1)
        .when(F.col("frequency") == "daily", F.col("mean_dates_per_month") > 1)
    )
    return joined.select(
        "indicator", "source", "frequency", "months_observed", "mean_dates_per_month",
        F.col("max_dates_per_month").cast("bigint").alias("max_dates_per_month"), consistent.alias("consistent"),
    )


def reconcile_figures(answered: DataFrame, landed: DataFrame) -> DataFrame:
    """Per series, how many distinct answered figures landed, landed with another value, or are missing.

    Both inputs have indicator, source, source_code, ref_date and value; rows without a date or value are no figures.
    """
    series = ["indicator", "source", "source_code"]

    def figures(rows: DataFrame, of_answer: bool) -> DataFrame:
        return rows.where("ref_date IS NOT NULL AND value IS NOT NULL").select(
            *series, "ref_date", "value", F.lit(of_answer).alias("answered"), F.lit(not of_answer).alias("landed")
        )

    values = figures(answered, True).unionByName(figures(landed, False)).groupBy(*series, "ref_date", "value").agg(
        F.max("answered").alias("answered"), F.max("landed").alias("landed")
    )
    dates = values.groupBy(*series, "ref_date").agg(
        F.count_if("answered").alias("figures"), F.count_if(F.col("answered") & F.col("landed")).alias("same"), F.max("landed").alias("any")
    )
    lost = ~F.col("any") & (F.col("figures") > 0)
    return dates.groupBy(*series).agg(
        F.sum("figures").alias("figures"), F.sum("same").alias("landed"),
        F.sum(F.when(F.col("any"), F.col("figures") - F.col("same")).otherwise(0)).alias("different"),
        F.sum(F.when(lost, F.col("figures")).otherwise(0)).alias("missing"),
        F.min(F.when(lost, F.col("ref_date"))).alias("first_missing"), F.max(F.when(lost, F.col("ref_date"))).alias("last_missing"),
    ).where("figures > 0")
