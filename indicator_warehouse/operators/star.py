"""Gold layer: time and indicator dimensions, fact table and wide overview.

Surrogate keys are pure functions of the natural key (see
:mod:`indicator_warehouse.functions.keys`). A fact row therefore finds its
keys by computing them, and the overview takes its dimension attributes from
the same silver row, blanked exactly where a plain-equality lookup would have
failed. Building gold costs one pass over silver plus two small DISTINCT
aggregations for the dimensions: no join of the observations with anything,
so a hot indicator cannot skew a join, and nothing has to be broadcast.

:func:`lookup_key` and :func:`attach_dimensions` keep the join form for
dimensions whose keys come from elsewhere; the tests use them to show that the
projection gives the same rows as the lookups.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicator_warehouse import schemas
from indicator_warehouse.functions.calendar import month_name, with_calendar
from indicator_warehouse.functions.keys import NULL_DATE_KEY, date_key, lookup_id, natural_key_id

# Label that replaces the per-period source label for each listed provider.
DEFAULT_LABEL_OVERRIDES: Mapping[str, str] = {"IBGE_SIDRA": "taxa_desocupacao"}

INDICATOR_KEY = ("indicator", "source", "source_code", "indicator_label")
SOURCE_LABEL_KEY = ("indicator", "source", "source_code", "source_label")


def label_expression(overrides: Mapping[str, str] = DEFAULT_LABEL_OVERRIDES) -> Column:
    """indicator_label: the override for a listed source (exact, case-sensitive),
    else the source label. A NULL source takes the source label."""
    expr: Column | None = None
    for source, label in overrides.items():
        cond = F.col("source") == F.lit(source)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.col("source_label") if expr is None else expr.otherwise(F.col("source_label"))


def with_canonical_label(silver: DataFrame, overrides: Mapping[str, str] = DEFAULT_LABEL_OVERRIDES) -> DataFrame:
    """Silver rows with their canonical indicator label added."""
    return silver.withColumn("indicator_label", label_expression(overrides))


def canonical_label(silver: DataFrame, overrides: Mapping[str, str] = DEFAULT_LABEL_OVERRIDES) -> DataFrame:
    """One row per distinct series (indicator, source, code, source label) with
    its canonical indicator label."""
    return (
        silver.select(*SOURCE_LABEL_KEY)
        .distinct()
        .withColumn("indicator_label", label_expression(overrides))
    )


def time_dimension(silver: DataFrame) -> DataFrame:
    """One row per observed reference date (plus one for NULL when present),
    with calendar parts, the English month name and a yyyymmdd key. It is not
    a gap-free calendar."""
    dates = silver.select("ref_date").distinct()
    keyed = with_calendar(dates, with_month_name=True).withColumn(
        "time_id", F.coalesce(date_key("ref_date"), F.lit(NULL_DATE_KEY).cast("bigint"))
    )
    return keyed.select(*schemas.DIM_TIME.fieldNames())


def dimension(rows: DataFrame, natural_key: tuple[str, ...], key_name: str = "indicator_id") -> DataFrame:
    """Distinct natural keys (NULLs as values) with a deterministic 64-bit key."""
    return (
        rows.select(*natural_key)
        .distinct()
        .withColumn(key_name, natural_key_id(*natural_key))
        .select(key_name, *natural_key)
    )


def source_label_dimension(silver: DataFrame) -> DataFrame:
    """First-draft indicator dimension at source-label grain: a period-feed
    series gets one row per distinct period label."""
    return dimension(silver, SOURCE_LABEL_KEY)


def indicator_dimension(silver: DataFrame, overrides: Mapping[str, str] = DEFAULT_LABEL_OVERRIDES) -> DataFrame:
    """Indicator dimension of the fact table: one row per indicator, source,
    code and canonical label."""
    return dimension(with_canonical_label(silver, overrides), INDICATOR_KEY)


def build_fact(silver: DataFrame, overrides: Mapping[str, str] = DEFAULT_LABEL_OVERRIDES) -> DataFrame:
    """Each silver row with its time and indicator keys; exactly one row per
    silver row. A NULL date or any NULL indicator part gives a NULL key, as a
    plain-equality lookup would."""
    labelled = with_canonical_label(silver, overrides)
    return labelled.select(
        date_key("ref_date").alias("time_id"),
        lookup_id(*INDICATOR_KEY).alias("indicator_id"),
        "ref_date",
        "value",
        "ingested_at",
    )


def build_overview(silver: DataFrame, overrides: Mapping[str, str] = DEFAULT_LABEL_OVERRIDES) -> DataFrame:
    """The wide overview: fact keys with the attributes of both dimensions.

    Indicator attributes are NULL where the indicator key is NULL, and date
    attributes where the time key is NULL, exactly as left joins to the
    dimensions on the keys would leave them.
    """
    labelled = with_canonical_label(silver, overrides).withColumns(
        {"time_id": date_key("ref_date"), "indicator_id": lookup_id(*INDICATOR_KEY)}
    )
    # Tested on the parts, not on the key, so a report that never selects the
    # key never computes its hash.
    has_ind = F.lit(True)
    for c in INDICATOR_KEY:
        has_ind = has_ind & F.col(c).isNotNull()
    return labelled.select(
        "time_id",
        "indicator_id",
        *[F.when(has_ind, F.col(c)).alias(c) for c in INDICATOR_KEY],
        "ref_date",
        "year",
        "month",
        "quarter",
        "year_month",
        month_name("ref_date").alias("month_name"),
        "value",
        "ingested_at",
    )


def lookup_key(df: DataFrame, dim: DataFrame, on: list[str], key: str) -> DataFrame:
    """Left-join ``df`` to a dimension on plain equality of ``on`` and add the
    dimension's ``key``; a NULL in any ``on`` column finds nothing. The
    dimension must be unique on ``on``, so the row count never changes."""
    return df.join(dim.select(key, *on), on, "left")


def attach_dimensions(fact: DataFrame, dim_time: DataFrame, dim_indicator: DataFrame) -> DataFrame:
    """Overview by joining a fact table to stored dimensions on their keys."""
    t = dim_time.select("time_id", *[c for c in schemas.DIM_TIME.fieldNames() if c != "time_id"])
    joined = fact.drop("ref_date").join(t, "time_id", "left").join(dim_indicator, "indicator_id", "left")
    return joined.select(*schemas.OVERVIEW.fieldNames())
