"""Consistency of the period feed's labels with its period codes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicator_warehouse.functions.calendar import portuguese_month_label
from indicator_warehouse.functions.coercion import parse_period_code


def normalised_label(label) -> F.Column:
    """Label trimmed of outer blanks, lower-cased, its cedilla composed.

    "ç" is the only letter beyond ASCII in the month names, so no other
    composed form can make a label equal to an expected one."""
    trimmed = F.regexp_replace(label, r"(?U)^\s+|\s+$", "")
    return F.replace(F.lower(trimmed), F.lit("c\u0327"), F.lit("\u00e7"))


def label_consistency(period_points: DataFrame, by: Sequence[str] = ("indicator", "source", "variable_code"),
                      header_pos: int = 0) -> DataFrame:
    """Per period-feed series: rows whose label names the same month and year
    as the period code, rows that name another, and rows whose code cannot be
    typed. The counts add up to the series' rows."""
    rows = period_points.where(F.col("pos") > header_pos).select(
        *by, parse_period_code("d3c").alias("_date"), "d3n"
    )
    expected = portuguese_month_label("_date")
    matches = F.when(F.col("_date").isNotNull(), normalised_label(F.col("d3n")) == expected)
    flagged = rows.withColumn("_match", matches)
    return flagged.groupBy(*by).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("_match")).alias("matched"),
        F.count_if(F.col("_date").isNotNull() & ~F.coalesce(F.col("_match"), F.lit(False))).alias("mismatched"),
        F.count_if(F.col("_date").isNull()).alias("untyped"),
    )


def name_repairs(silver: DataFrame) -> DataFrame:
    """Stray spellings of indicator names and the name that each should have.

    Names of one source and code that differ only in case and outer white space
    are one series. The spelling with most rows is right; then the shortest,
    then the greatest by code point.
    """
    names = silver.where("indicator IS NOT NULL").groupBy("source", "source_code", "indicator").agg(F.count("*").alias("row_count"))
    plain = F.lower(F.regexp_replace("indicator", r"(?U)^\s+|\s+$", ""))
    best = Window.partitionBy("source", "source_code", "_plain").orderBy(
        F.desc("row_count"), F.length("indicator"), F.desc("indicator")
    )
    return names.withColumn("_plain", plain).withColumn("repaired_name", F.first("indicator").over(best)).where(
        "indicator <> repaired_name"
    ).drop("_plain")


SPELLING = ("source", "source_code", "indicator")


def _matched(rows: DataFrame, others: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    """Join on columns of which a missing value equals another."""
    others = others.withColumnsRenamed({c: f"_{c}" for c in on})
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in on])
    return rows.join(others, same, how).drop(*[f"_{c}" for c in on])


def repair_names(silver: DataFrame, repairs: DataFrame) -> DataFrame:
    """Silver rows under their repaired names; a source label equal to the stray name is repaired too."""
    joined = _matched(silver, repairs.select(*SPELLING, "repaired_name"), SPELLING, "left")
    name = F.coalesce("repaired_name", "indicator")
    label = F.when(F.col("source_label") == F.col("indicator"), name).otherwise(F.col("source_label"))
    changed = {"indicator": name, "source_label": label}
    return joined.select(*[changed.get(c, F.col(c)).alias(c) for c in silver.columns])


def recovered_dates(silver: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repairs with the number of dates on which only the stray name had a value."""
    dates = silver.where("ref_date IS NOT NULL AND value IS NOT NULL").select(*SPELLING, "ref_date").distinct()
    stray = _matched(dates, repairs.select(*SPELLING, "repaired_name"), SPELLING, "inner")
    own = dates.withColumnRenamed("indicator", "repaired_name")
    new = _matched(stray, own, ["source", "source_code", "repaired_name", "ref_date"], "left_anti")
    counts = new.groupBy(*SPELLING).agg(F.count("*").alias("_dates"))
    return _matched(repairs, counts, SPELLING, "left").select(
        *SPELLING, "repaired_name", "row_count", F.coalesce("_dates", F.lit(0)).cast("bigint").alias("recovered_dates")
    )
