"""Bronze, silver and gold layers: typing rules, reference SQL and storage laws."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from compare import assert_same_bag, duckdb_rows
from indicator_warehouse import schemas
from indicator_warehouse.functions.calendar import PORTUGUESE_MONTHS, with_calendar
from indicator_warehouse.functions.coercion import parse_day_first_date, parse_decimal_text, parse_period_code
from indicator_warehouse.operators import quality, reports, star
from indicator_warehouse.operators.silver import clustered
from indicator_warehouse.plans import layers
from indicator_warehouse.sources.tables import Warehouse


def _typed(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn("t")).collect()]


def test_decimal_text(spark):
    # made-up value texts covering the locale forms and placeholders feeds send
    cases = {
        "7,25": 7.25, "7.25": 7.25, "-0,4": -0.4, " 3,5 ": 3.5, "1e3": 1000.0, ".5": 0.5, "1.234": 1.234,
        "1.234,56": None, "...": None, "-": None, "X": None, "NaN": None, "1d": None, "0x1p3": None,
        "": None, None: None, "inf": None, "1e999": None, "..": None,
    }
    got = _typed(spark, list(cases), parse_decimal_text)
    assert dict(zip(cases, got)) == cases


def test_day_first_dates(spark):
    # made-up date texts: padded, unpadded, impossible, ISO, two-digit years
    cases = {
        "05/03/2020": dt.date(2020, 3, 5), "5/3/2020": dt.date(2020, 3, 5), "29/02/2020": dt.date(2020, 2, 29),
        "31/02/2020": None, "2020-03-05": None, "05/03/20": None, "05/03/2020 x": None, "": None, None: None,
        "01/01/1500": dt.date(1500, 1, 1), " 5/3/2020": None, "05/03/12345": None,
    }
    got = _typed(spark, list(cases), parse_day_first_date)
    assert dict(zip(cases, got)) == cases


def test_period_codes(spark):
    cases = {
        "202003": dt.date(2020, 3, 1), "20203": dt.date(2020, 3, 1), "20200315": dt.date(2020, 3, 1),
        "202013": None, "2020": None, "abc": None, "": None, None: None, "199512": dt.date(1995, 12, 1),
    }
    got = _typed(spark, list(cases), parse_period_code)
    assert dict(zip(cases, got)) == cases


CASES = [
    (layers.series_bronze_rows, layers.SERIES_BRONZE_SQL),
    (layers.period_bronze_rows, layers.PERIOD_BRONZE_SQL),
    (layers.silver_rows, layers.BRONZE_TO_SILVER_SQL),
    (layers.overview_rows, layers.SILVER_TO_GOLD_SQL),
    (layers.canonical_label_rows, layers.CANONICAL_LABEL_SQL),
    (lambda s, f: star.time_dimension(layers.silver_rows(s, f)), layers.TIME_DIMENSION_SQL),
    (lambda s, f: star.source_label_dimension(layers.silver_rows(s, f)), layers.SOURCE_LABEL_DIMENSION_SQL),
    (lambda s, f: star.indicator_dimension(layers.silver_rows(s, f)), layers.INDICATOR_DIMENSION_SQL),
    (lambda s, f: star.build_fact(layers.silver_rows(s, f)), layers.FACT_TABLE_SQL),
    (layers.coverage_series_bronze, layers.COVERAGE_SERIES_BRONZE_SQL),
    (layers.coverage_period_bronze, layers.COVERAGE_PERIOD_BRONZE_SQL),
    (layers.null_census_bronze, layers.NULL_CENSUS_SQL),
    (lambda s, f: layers.quarantine_job(s, f), layers.BAD_ROWS_QUARANTINE_SQL),
    (layers.deduplicate_landed_rows, layers.DEDUPLICATE_LANDED_ROWS_SQL),
    (layers.silver_series_feed, layers.SILVER_SERIES_FEED_SQL),
    (layers.silver_period_feed, layers.SILVER_PERIOD_FEED_SQL),
]
IDS = ["series_bronze", "period_bronze", "silver", "overview", "canonical_label", "time_dimension",
       "source_label_dimension", "indicator_dimension", "fact", "coverage_series", "coverage_period",
       "null_census", "quarantine", "deduplicate", "silver_series_feed", "silver_period_feed"]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_layer_matches_reference(spark, data_dir, folder_name, job, sql):
    folder = f"{data_dir}/{folder_name}"
    assert_same_bag(job(spark, folder), folder, sql)


def test_label_consistency_by_brute_force(spark, data_dir):
    folder = f"{data_dir}/odd"
    _, rows = duckdb_rows(folder, "SELECT indicator, source, variable_code, d3c, d3n FROM period_points WHERE pos >= 1")
    want: dict = {}
    for ind, src, var, code, label in rows:
        c = want.setdefault((ind, src, var), [0, 0, 0, 0])
        c[0] += 1
        y, m = (code or "")[:4], (code or "")[4:6]
        ok = len(y) == 4 and y.isdigit() and 1 <= len(m) <= 2 and m.isdigit() and 1 <= int(m) <= 12
        if not ok:
            c[3] += 1
            continue
        expected = f"{PORTUGUESE_MONTHS[int(m) - 1]} {y}"
        got_label = unicodedata.normalize("NFC", (label or "").strip().lower())
        c[1 if got_label == expected else 2] += 1
    got = {(r.indicator, r.source, r.variable_code): [r.row_count, r.matched, r.mismatched, r.untyped]
           for r in layers.period_label_consistency(spark, folder).collect()}
    assert got == want
    assert any(v[2] for v in got.values())


# Hand-written observations covering null keys, duplicates, ties and an early-ending source.
EDGE = [
    ("a", "src1", dt.date(2020, 1, 1), 1.0),
    ("a", "src1", dt.date(2020, 2, 1), 2.0),
    ("a", "src1", dt.date(2020, 2, 1), 4.0),
    ("a", "src2", dt.date(2020, 2, 1), 5.0),
    ("a", "src3", dt.date(2020, 1, 1), 9.0),
    ("b", "src1", dt.date(2020, 1, 1), -0.5),
    ("b", "src1", dt.date(2020, 3, 1), None),
    ("c", "src1", None, 7.0),
    ("c", "src1", None, 8.0),
    (None, "src1", dt.date(2020, 1, 1), 3.0),
]


@pytest.fixture(scope="module")
def edge_silver(spark):
    rows = [(i, s, "code", "label", d, v, dt.datetime(2025, 1, 1)) for i, s, d, v in EDGE]
    df = spark.createDataFrame(rows, "indicator string, source string, source_code string, source_label string, "
                                     "ref_date date, value double, ingested_at timestamp")
    from indicator_warehouse.functions.calendar import with_calendar
    return with_calendar(df).select(*schemas.SILVER.fieldNames())


def test_edge_cases(edge_silver):
    overview = star.build_overview(edge_silver)
    assert star.time_dimension(edge_silver).count() == 4
    assert star.indicator_dimension(edge_silver).count() == 6
    assert overview.count() == 10
    nulls = quality.null_counts(overview).collect()[0]
    assert tuple(nulls) == (1, 1, 2, 1)
    dups = {(r.indicator, r.source, r.ref_date, r.row_count) for r in quality.duplicate_keys(overview).collect()}
    assert dups == {("a", "src1", dt.date(2020, 2, 1), 2), ("c", "src1", None, 2)}
    latest = sorted((r.indicator, r.source, r.value) for r in reports.latest_observations(overview).collect()
                    if r.indicator == "a")
    assert latest == [("a", "src1", 2.0), ("a", "src1", 4.0), ("a", "src2", 5.0)]
    b_latest = [tuple(r) for r in reports.latest_observations(overview).collect() if r.indicator == "b"]
    assert b_latest == [("b", "src1", dt.date(2020, 3, 1), None)]
    summary = {(r.indicator, r.source): r for r in reports.indicator_summary(overview).collect()}
    assert len(summary) == 6
    assert (summary[("a", "src1")].row_count, summary[("a", "src1")].mean_value) == (3, 2.33)
    assert (summary[("b", "src1")].row_count, summary[("b", "src1")].mean_value) == (2, -0.5)


def test_projection_equals_dimension_lookups(spark, medium):
    silver = layers.silver_rows(spark, medium)
    fact = star.build_fact(silver)
    joined = star.attach_dimensions(fact, star.time_dimension(silver), star.indicator_dimension(silver))
    projected = star.build_overview(silver)
    assert joined.count() == projected.count()
    assert joined.exceptAll(projected).count() == 0 and projected.exceptAll(joined).count() == 0


def _warehouse(spark, name):
    return Warehouse(spark, root=f"{spark.conf.get('spark.checkpoint.dir')}/{name}")


def test_stored_overview_keeps_an_indicator_together(spark):
    """However the observations are split, one file holds all rows of a small indicator, by date."""
    rows = spark.range(400).repartition(4).selectExpr(
        "concat('i', id % 2) AS indicator", "'s' AS source", "'c' AS source_code", "'l' AS source_label",
        "date_add(DATE'2020-01-01', int(id)) AS ref_date", "double(id) AS value", "TIMESTAMP'2021-01-01' AS ingested_at",
    )
    wh = _warehouse(spark, "clustered")
    silver = wh.write(with_calendar(rows).select(*schemas.SILVER.fieldNames()), "silver", "observations")
    stored = layers.gold_from_silver(wh, silver)["overview"]
    assert stored.count() == 400
    files = stored.select("indicator", F.input_file_name().alias("file")).distinct()
    assert [r["n"] for r in files.groupBy("indicator").agg(F.count("*").alias("n")).collect()] == [1, 1]
    for place in files.select("file").distinct().collect():
        held = [(r["indicator"], r["ref_date"]) for r in spark.read.parquet(place["file"]).collect()]
        assert held == sorted(held)


def test_clustered_tasks_sort_a_bounded_number_of_rows(spark):
    """Rows that compress to nearly nothing, most of them of one indicator and date, still take several tasks."""
    rows = spark.range(40_000).selectExpr(
        "if(id % 10 = 0, 'small', 'large') AS indicator", "'s' AS source", "'c' AS source_code", "'l' AS source_label",
        "DATE'2020-01-01' AS ref_date", "1.0D AS value", "timestamp_seconds(id) AS ingested_at",
    )
    silver = with_calendar(rows).select(*schemas.SILVER.fieldNames())
    dealt = clustered(silver, share=5_000)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 40_000 and max(sizes) < 10_000
    assert dealt.exceptAll(silver).isEmpty()


def test_monthly_export_reads_back(spark, small):
    from indicator_warehouse.plans import publication_jobs
    from indicator_warehouse.sources.tables import read_csv_export

    wh = _warehouse(spark, "export")
    path = f"{wh.root}/exports/monthly"
    stored = publication_jobs.monthly_export(spark, small, path=path, warehouse=wh)
    back = read_csv_export(spark, path)
    assert back.count() == stored.count()
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0
    import glob
    parts = sorted(glob.glob(path.replace("file:", "") + "/part-*.csv"))
    assert open(parts[0], encoding="utf-8").readline().strip() == "date,indicator,value"
    import csv
    keys = []
    for part in parts:
        with open(part, encoding="utf-8", newline="") as fh:
            keys += [(row["indicator"], row["date"]) for row in csv.DictReader(fh)]
    assert keys == sorted(keys) and len(keys) == stored.count()
    rows = stored.count()
    publication_jobs.monthly_export(spark, small, path=path, warehouse=wh)
    assert read_csv_export(spark, path).count() == rows
