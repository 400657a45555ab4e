"""Declared schemas of every table the warehouse reads or writes.

Nothing is inferred: landed feeds, payload manifests and each layer's tables
have a fixed StructType, so a reader never pays for schema inference and a
writer can compare what it stores against what the layer promises.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# ---------------------------------------------------------------- landed feeds

SERIES_POINTS = _schema(
    ("batch_id", LongType()),
    ("indicator", StringType()),
    ("series_code", StringType()),
    ("data", StringType()),
    ("valor", StringType()),
    ("ingested_at", TimestampType()),
)

PERIOD_POINTS = _schema(
    ("doc_id", LongType()),
    ("pos", IntegerType()),
    ("indicator", StringType()),
    ("source", StringType()),
    ("table_code", StringType()),
    ("variable_code", StringType()),
    ("v", StringType()),
    ("d3c", StringType()),
    ("d3n", StringType()),
    ("batch_id", LongType()),
    ("ingested_at", TimestampType()),
)

RECORDED_RESPONSES = _schema(
    ("response_id", LongType()),
    ("url", StringType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

FEED_REQUESTS = _schema(
    ("request_id", LongType()),
    ("feed", StringType()),
    ("indicator", StringType()),
    ("source", StringType()),
    ("series_code", StringType()),
    ("table_code", StringType()),
    ("variable_code", StringType()),
    ("range_start", StringType()),
    ("range_end", StringType()),
    ("requested_at", TimestampType()),
)

FEED_PAYLOADS = _schema(
    ("payload_id", LongType()),
    ("request_id", LongType()),
    ("attempt", IntegerType()),
    ("fetched_at", TimestampType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

INDICATOR_CATALOG = _schema(
    ("indicator", StringType()),
    ("source", StringType()),
    ("source_code", StringType()),
    ("published_name", StringType()),
    ("label_override", StringType()),
    ("frequency", StringType()),
    ("unit", StringType()),
    ("description", StringType()),
)

# ---------------------------------------------------------- payload documents

# Only the fields the typing steps read are declared, so from_json skips the rest.
SERIES_ELEMENT = _schema(("data", StringType()), ("valor", StringType()))
PERIOD_ELEMENT = _schema(("V", StringType()), ("D3C", StringType()), ("D3N", StringType()))

# ---------------------------------------------------------------------- bronze

SERIES_BRONZE = _schema(
    ("indicator", StringType()),
    ("series_code", StringType()),
    ("ref_date", DateType()),
    ("value", DoubleType()),
    ("ingested_at", TimestampType()),
)

PERIOD_BRONZE = _schema(
    ("indicator", StringType()),
    ("source", StringType()),
    ("table_code", StringType()),
    ("variable_code", StringType()),
    ("period_code", StringType()),
    ("period_label", StringType()),
    ("ref_date", DateType()),
    ("value", DoubleType()),
    ("ingested_at", TimestampType()),
)

# ---------------------------------------------------------------------- silver

SILVER = _schema(
    ("indicator", StringType()),
    ("source", StringType()),
    ("source_code", StringType()),
    ("source_label", StringType()),
    ("ref_date", DateType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("quarter", IntegerType()),
    ("year_month", StringType()),
    ("value", DoubleType()),
    ("ingested_at", TimestampType()),
)

# ------------------------------------------------------------------------ gold

DIM_TIME = _schema(
    ("time_id", LongType()),
    ("ref_date", DateType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("quarter", IntegerType()),
    ("year_month", StringType()),
    ("month_name", StringType()),
)

DIM_SOURCE_LABEL = _schema(
    ("indicator_id", LongType()),
    ("indicator", StringType()),
    ("source", StringType()),
    ("source_code", StringType()),
    ("source_label", StringType()),
)

DIM_INDICATOR = _schema(
    ("indicator_id", LongType()),
    ("indicator", StringType()),
    ("source", StringType()),
    ("source_code", StringType()),
    ("indicator_label", StringType()),
)

FACT = _schema(
    ("time_id", LongType()),
    ("indicator_id", LongType()),
    ("ref_date", DateType()),
    ("value", DoubleType()),
    ("ingested_at", TimestampType()),
)

OVERVIEW = _schema(
    ("time_id", LongType()),
    ("indicator_id", LongType()),
    ("indicator", StringType()),
    ("source", StringType()),
    ("source_code", StringType()),
    ("indicator_label", StringType()),
    ("ref_date", DateType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("quarter", IntegerType()),
    ("year_month", StringType()),
    ("month_name", StringType()),
    ("value", DoubleType()),
    ("ingested_at", TimestampType()),
)

MONTHLY = _schema(
    ("date", StringType()),
    ("indicator", StringType()),
    ("value", DoubleType()),
)

QUALITY_REPORT = _schema(
    ("check_name", StringType()),
    ("observed", LongType()),
    ("status", StringType()),
)

CURRENT_STATE = _schema(
    ("indicator", StringType()),
    ("source", StringType()),
    ("ref_date", DateType()),
    ("source_code", StringType()),
    ("value", DoubleType()),
    ("ingested_at", TimestampType()),
    ("revisions", IntegerType()),
)

# Stored form of the current-state table: the distinct values seen per key are
# kept so a later merge can count revisions without re-reading history.
CURRENT_STATE_STORED = StructType(
    CURRENT_STATE.fields + [StructField("seen_values", ArrayType(DoubleType(), False), True)]
)

PAYLOAD_VALIDATION = _schema(
    ("payload_id", LongType()),
    ("request_id", LongType()),
    ("feed", StringType()),
    ("accepted", BooleanType()),
    ("reason", StringType()),
    ("elements", IntegerType()),
)
