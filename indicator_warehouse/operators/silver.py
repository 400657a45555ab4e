"""Silver layer: both feeds conformed to one observation schema.

Conforming is a projection and the union is a bag union by column name; no
shuffle happens between bronze and silver, and no row is filtered, merged or
deduplicated. :func:`clustered` orders observations for tables that are searched
by indicator.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicator_warehouse import schemas
from indicator_warehouse.functions.calendar import with_calendar

#: Observations that one task sorts at a time, and about as many as one file of the stored table holds.
SHARE_ROWS = 1_000_000


def _as_column(spec: str | Column) -> Column:
    return F.col(spec) if isinstance(spec, str) else spec


def conform(bronze: DataFrame, source: str | Column, code: str | Column, label: str | Column) -> DataFrame:
    """Map a bronze feed to the 11 silver columns.

    ``source``, ``code`` and ``label`` are column names of ``bronze`` or
    Column expressions (such as ``F.lit('BCB_SGS')``); calendar parts come
    from ``ref_date``.
    """
    shaped = bronze.select(
        "indicator",
        _as_column(source).cast("string").alias("source"),
        _as_column(code).cast("string").alias("source_code"),
        _as_column(label).cast("string").alias("source_label"),
        "ref_date",
        "value",
        "ingested_at",
    )
    return with_calendar(shaped).select(*schemas.SILVER.fieldNames())


def conform_series(bronze: DataFrame, source: str = "BCB_SGS") -> DataFrame:
    """Series feed: the provider is a constant, the code is the series code
    and the label is the indicator name."""
    return conform(bronze, F.lit(source), "series_code", "indicator")


def conform_periods(bronze: DataFrame) -> DataFrame:
    """Period feed: provider kept, the code is the variable code and the label
    is the period label; table and period codes are dropped."""
    return conform(bronze, "source", "variable_code", "period_label")


def clustered(silver: DataFrame, share: int = SHARE_ROWS) -> DataFrame:
    """The same observations ordered by indicator and date across the whole table.

    A filter on the indicator then skips most of a table stored in this order. Each task sorts about ``share`` rows, so
    its memory depends neither on the table's size nor on how well the rows compress. A large indicator takes several
    tasks; a small one lies in one, or in two neighbouring ones. Small tables are dealt out too, to keep all cores busy.
    The rows are counted first, so ``silver`` should be a stored table. Calendar parts are left out on the way and made again.
    """
    count = silver.count()
    tasks = max(ceil(count / share), min(silver.sparkSession.sparkContext.defaultParallelism, ceil(count / 50_000)), 1)
    rows = silver.select("indicator", "source", "source_code", "source_label", "ref_date", "value", "ingested_at")
    # The instant of ingestion parts the deliveries of one date, should these be many.
    dealt = rows.repartitionByRange(tasks, "indicator", "ref_date", "ingested_at")
    return with_calendar(dealt.sortWithinPartitions("indicator", "ref_date")).select(*schemas.SILVER.fieldNames())


def unify(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates stay and a missing column is an error."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=False), frames)
