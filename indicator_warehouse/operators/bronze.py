"""Bronze layer: landed feed text typed into dates and doubles.

Typing never filters. A row whose date or value text cannot be read keeps its
place in bronze with a NULL, and :func:`quarantine` lists such rows with their
raw text so they can be chased up with the provider.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicator_warehouse.functions.coercion import parse_day_first_date, parse_decimal_text, parse_period_code


def series_bronze(points: DataFrame, ingested_at: datetime | None = None) -> DataFrame:
    """Type series-feed rows: ``data`` (day-first text) becomes ``ref_date``
    and ``valor`` (locale number text) becomes ``value``.

    One output row per input row. ``ingested_at`` is kept from the rows, or
    set to one instant for all rows when given.
    """
    stamp = F.lit(ingested_at).cast("timestamp") if ingested_at is not None else F.col("ingested_at")
    return points.select(
        "indicator",
        "series_code",
        parse_day_first_date("data").alias("ref_date"),
        parse_decimal_text("valor").alias("value"),
        stamp.alias("ingested_at"),
    )


def period_bronze(points: DataFrame, ingested_at: datetime | None = None, header_pos: int = 0) -> DataFrame:
    """Type period-feed rows, dropping each document's header element.

    ``d3c`` (the period code) becomes ``ref_date`` at the first of its month,
    ``v`` becomes ``value``; the code and label text stay as
    ``period_code`` and ``period_label``.
    """
    stamp = F.lit(ingested_at).cast("timestamp") if ingested_at is not None else F.col("ingested_at")
    return points.where(F.col("pos") > header_pos).select(
        "indicator",
        "source",
        "table_code",
        "variable_code",
        F.col("d3c").alias("period_code"),
        F.col("d3n").alias("period_label"),
        parse_period_code("d3c").alias("ref_date"),
        parse_decimal_text("v").alias("value"),
        stamp.alias("ingested_at"),
    )


def _reason(bad_date, bad_value):
    return (
        F.when(bad_date & bad_value, F.lit("bad_date_and_value"))
        .when(bad_date, F.lit("bad_date"))
        .when(bad_value, F.lit("bad_value"))
    )


def quarantine(series_points: DataFrame, period_points: DataFrame, header_pos: int = 0) -> DataFrame:
    """Landed rows whose date or value text cannot be typed, with the raw text
    and the reason. The rows stay in bronze as well; this is a side report."""

    def bad_rows(df, feed, code, date_text, value_text, date_expr, value_expr):
        typed = df.select(
            F.lit(feed).alias("feed"),
            "batch_id",
            "indicator",
            F.col(code).alias("source_code"),
            F.col(date_text).alias("date_text"),
            F.col(value_text).alias("value_text"),
            "ingested_at",
            _reason(date_expr.isNull(), value_expr.isNull()).alias("reason"),
        )
        return typed.where(F.col("reason").isNotNull())

    series = bad_rows(
        series_points, "series", "series_code", "data", "valor",
        parse_day_first_date("data"), parse_decimal_text("valor"),
    )
    periods = bad_rows(
        period_points.where(F.col("pos") > header_pos), "period", "variable_code", "d3c", "v",
        parse_period_code("d3c"), parse_decimal_text("v"),
    )
    return series.unionByName(periods)


def deduplicate_landed(points: DataFrame) -> DataFrame:
    """One row per distinct landed row (all columns compared, NULL equal to
    NULL) with the number of copies. Partial aggregation collapses repeats
    before the shuffle."""
    return points.groupBy(*points.columns).agg(F.count(F.lit(1)).alias("copies"))
