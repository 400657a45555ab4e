"""Reports over the overview and the monthly publication table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicator_warehouse.functions.calendar import year_month
from indicator_warehouse.functions.rounding import round_half_away, round_measures

SERIES_KEY = ("indicator", "source")

# Published names of the three headline indicators of the monthly publication.
HEADLINE_INDICATORS = ("IPCA", "SELIC", "UNEMPLOYMENT")


def indicator_summary(overview: DataFrame, by: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Per group: first and last date, row count (NULL values and repeats
    included), and minimum, maximum and mean of the non-null values, rounded
    to 2 places. One grouped aggregate with partial aggregation before the
    shuffle, so its cost does not depend on how skewed the series are."""
    out = overview.groupBy(*by).agg(
        F.min("ref_date").alias("first_date"),
        F.max("ref_date").alias("last_date"),
        F.count(F.lit(1)).alias("row_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )
    return round_measures(out, ["min_value", "max_value", "mean_value"]).orderBy(*by)


def latest_observations(overview: DataFrame, by: Sequence[str] = ("indicator",)) -> DataFrame:
    """Every row at each group's latest reference date, ties across sources
    and repeats included, value rounded to 2 places.

    Written as a rank filter: Spark plans it with a partial window-group
    limit before the shuffle, so each task forwards only its rows at its own
    latest date per group, however many rows a hot indicator has.
    """
    w = Window.partitionBy(*by).orderBy(F.col("ref_date").desc())
    valid = overview.where(F.col("ref_date").isNotNull())
    for c in by:
        valid = valid.where(F.col(c).isNotNull())
    ranked = valid.select("indicator", "source", "ref_date", "value", F.rank().over(w).alias("_rank"))
    return (
        ranked.where(F.col("_rank") == 1)
        .select("indicator", "source", "ref_date", round_half_away("value").alias("value"))
        .orderBy(*by)
    )


def indicator_history(overview: DataFrame, name: str) -> DataFrame:
    """One indicator's rows (exact name match) by ascending date, NULL dates
    first, with the rounded value in a column named after the indicator. The
    equality filter reaches the Parquet scan of a stored overview."""
    return (
        overview.where(F.col("indicator") == F.lit(name))
        .select("year", "month", "ref_date", round_half_away("value").alias(name))
        .orderBy(F.col("ref_date").asc_nulls_first())
    )


def first_rows(history: DataFrame, value_column: str, n: int = 20) -> DataFrame:
    """The ``n`` earliest rows of a history, ties on date broken by value.
    Planned as a top-k (TakeOrderedAndProject): each task keeps n rows."""
    return history.orderBy(
        F.col("ref_date").asc_nulls_first(), F.col(value_column).asc_nulls_first()
    ).limit(n)


def published_names(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Observation rows with their published name: the catalog's name for the
    indicator (exact match), else the indicator upper-cased with blanks kept.

    The catalog is a fixed configuration table (one row per configured
    indicator), so Spark broadcasts it from its file size; the observations
    are never shuffled for this lookup.
    """
    names = catalog.select(F.col("indicator").alias("_cat_indicator"), "published_name")
    joined = observations.join(names, observations["indicator"] == names["_cat_indicator"], "left")
    return joined.withColumn("published", F.coalesce(F.col("published_name"), F.upper("indicator")))


def _usable(overview: DataFrame) -> DataFrame:
    return overview.where(
        F.col("indicator").isNotNull() & F.col("ref_date").isNotNull() & F.col("value").isNotNull()
    ).select("indicator", "ref_date", "year_month", "value")


def monthly_table(overview: DataFrame, catalog: DataFrame, reduce: str = "last") -> DataFrame:
    """Monthly publication table: one value per published name and month.

    ``reduce='last'`` takes the value on the month's latest reference date
    (largest value on a tie); ``max(struct(ref_date, value))`` is an ordinary
    aggregate, so the reduction is partially aggregated on the map side.
    ``reduce='mean'`` takes the month's mean (see :func:`monthly_mean_table`)."""
    if reduce == "mean":
        return monthly_mean_table(overview, catalog).select("date", "indicator", "value")
    if reduce != "last":
        raise ValueError("reduce must be 'last' or 'mean'")
    return month_ends(overview, catalog).drop("ref_date")


def month_ends(overview: DataFrame, catalog: DataFrame) -> DataFrame:
    """The publication table with the reference date that each value is from."""
    named = published_names(_usable(overview), catalog)
    last = named.groupBy(F.col("published").alias("indicator"), F.col("year_month").alias("date")).agg(
        F.max(F.struct("ref_date", "value")).alias("_last")
    )
    return last.select("date", "indicator", "_last.value", "_last.ref_date")


def monthly_mean_table(overview: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly publication table with the month's mean and observation count."""
    named = published_names(_usable(overview), catalog)
    return named.groupBy(F.col("published").alias("indicator"), F.col("year_month").alias("date")).agg(
        F.avg("value").alias("value"), F.count(F.lit(1)).alias("observations")
    ).select("date", "indicator", "value", "observations")


def chronological(monthly: DataFrame) -> DataFrame:
    """Every monthly row by month, then indicator."""
    return monthly.select("date", "indicator", "value").orderBy("date", "indicator")


def indicator_mean(monthly: DataFrame) -> DataFrame:
    """Unrounded mean of each indicator's monthly values."""
    return monthly.groupBy("indicator").agg(F.avg("value").alias("avg_value"))


def latest_date(monthly: DataFrame) -> DataFrame:
    """Latest published month per indicator ('yyyy-MM' text orders like months)."""
    return monthly.groupBy("indicator").agg(F.max("date").alias("latest_date"))


def indicator_trend(monthly: DataFrame, names: Sequence[str] = HEADLINE_INDICATORS) -> DataFrame:
    """Monthly rows of the chosen published names by month, then indicator."""
    return (
        monthly.where(F.col("indicator").isin(list(names)))
        .select("date", "indicator", "value")
        .orderBy("date", "indicator")
    )


def monthly_pivot(monthly: DataFrame, names: Sequence[str] = HEADLINE_INDICATORS) -> DataFrame:
    """The chosen indicators side by side, one row per month in which any of
    them has a row. The pivot values are given, so no extra job lists them."""
    names = list(names)
    return (
        monthly.where(F.col("indicator").isin(names))
        .groupBy("date")
        .pivot("indicator", names)
        .agg(F.first("value"))
        .select("date", *[F.col(n).cast("double").alias(n) for n in names])
        .orderBy("date")
    )


def calendar_rollup(overview: DataFrame) -> DataFrame:
    """Counts and value statistics per (indicator, source) at quarter, year and
    all-time grain. Rows are reduced to quarters first, so the grouping sets
    repeat one row per quarter instead of every observation."""
    dated = overview.where(F.col("ref_date").isNotNull()).select(
        "indicator", "source", "year", "quarter", "value"
    )
    quarters = dated.groupBy("indicator", "source", "year", "quarter").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("value").alias("_values"),
        F.sum("value").alias("_sum"),
        F.min("value").alias("_min"),
        F.max("value").alias("_max"),
    )
    cube = quarters.groupingSets(
        [["indicator", "source", "year", "quarter"], ["indicator", "source", "year"], ["indicator", "source"]],
        "indicator",
        "source",
        "year",
        "quarter",
    ).agg(
        (F.grouping("year") * 2 + F.grouping("quarter")).alias("_gid"),
        F.sum("_rows").alias("row_count"),
        F.try_divide(F.sum("_sum"), F.sum("_values")).alias("mean_value"),
        F.min("_min").alias("min_value"),
        F.max("_max").alias("max_value"),
    )
    grain = F.when(F.col("_gid") == 0, "quarter").when(F.col("_gid") == 1, "year").otherwise("all")
    return cube.select(
        "indicator",
        "source",
        grain.alias("grain"),
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
        "row_count",
        "mean_value",
        "min_value",
        "max_value",
    )


def publication_lineage(landed: DataFrame, catalog: DataFrame) -> DataFrame:
    """The landed rows behind every published figure, equal ones counted together.

    ``landed`` has the typed ref_date and value, the raw texts and the origin of every landed row, and whether it is
    ``publishable``: whether the publication table counts it. A month's figure is its last date's largest publishable
    value, so each month's rows meet once and only those that equal its figure go on.
    """
    named = published_names(landed.where("ref_date IS NOT NULL AND value IS NOT NULL"), catalog).withColumn("date", year_month("ref_date"))
    observed = F.struct("ref_date", "value")
    figure = F.max(F.when(F.col("publishable"), observed)).over(Window.partitionBy("published", "date"))
    origin = ["feed", "batch_id", "raw_indicator", "source", "source_code", "date_text", "value_text"]
    behind = named.select("published", "date", "ref_date", "value", *origin, "ingested_at", (observed == figure).alias("_behind"))
    return behind.where("_behind AND published IS NOT NULL").groupBy(
        "date", F.col("published").alias("indicator"), "value", "ref_date", *origin
    ).agg(F.count("*").alias("copies"), F.min("ingested_at").alias("first_ingested_at"))
