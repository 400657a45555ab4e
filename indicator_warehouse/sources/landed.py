"""Readers for the landed feed tables.

A landing folder holds one Parquet dataset per table (``series_points``,
``period_points``, ``feed_requests``, ``feed_payloads``,
``indicator_catalog``), either as a single ``<name>.parquet`` file or as a
``<name>.parquet`` / ``<name>`` directory of part files. Each is read with its
declared schema, so the scan reads exactly the columns a job selects and
filters are pushed into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from indicator_warehouse import schemas

LANDED_SCHEMAS: dict[str, StructType] = {
    "series_points": schemas.SERIES_POINTS,
    "period_points": schemas.PERIOD_POINTS,
    "feed_requests": schemas.FEED_REQUESTS,
    "feed_payloads": schemas.FEED_PAYLOADS,
    "indicator_catalog": schemas.INDICATOR_CATALOG,
    "recorded_responses": schemas.RECORDED_RESPONSES,
}


def landed_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a landing folder."""
    candidate = f"{folder.rstrip('/')}/{name}.parquet"
    if "://" in folder or os.path.exists(candidate):
        return candidate
    return f"{folder.rstrip('/')}/{name}"


def read_landed(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one landed table with its declared schema."""
    schema = schema or LANDED_SCHEMAS[name]
    return spark.read.schema(schema).parquet(landed_path(folder, name))


def series_points(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """Landed series-feed rows. A landing of few, large row groups can be spread over ``partitions``."""
    rows = read_landed(spark, folder, "series_points")
    return rows.repartition(partitions, "series_code", "data") if partitions else rows


def period_points(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """Landed period-feed rows. A landing of few, large row groups can be spread over ``partitions``."""
    rows = read_landed(spark, folder, "period_points")
    return rows.repartition(partitions, "doc_id", "pos") if partitions else rows


def feed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The request manifest."""
    return read_landed(spark, folder, "feed_requests")


def feed_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The received documents."""
    return read_landed(spark, folder, "feed_payloads")


def indicator_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The configured indicators with their published names."""
    return read_landed(spark, folder, "indicator_catalog")
