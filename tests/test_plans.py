"""Plan shape: built-in expressions in the hot path, pruned scans, pushed filters,
partial aggregation, and integrity checks that fail loudly."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from indicator_warehouse.operators import quality, reports, star
from indicator_warehouse.plans import layers, report_jobs
from indicator_warehouse.plans.layers import KeyIntegrityError, check_key_integrity
from indicator_warehouse.sources.tables import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_runs_without_python(spark, medium):
    plan = _plan(report_jobs.indicator_summary(spark, medium))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "partial_avg" in plan


def test_scans_read_only_needed_columns(spark, medium):
    plan = _plan(report_jobs.indicator_summary(spark, medium))
    series_scan = [line for line in plan.split("\n") if "FileScan parquet" in line and "series_points" in line]
    assert series_scan and "batch_id" not in series_scan[0] and "ingested_at" not in series_scan[0]
    assert "GreaterThan(pos,0)" in plan or "(pos#" in plan


def test_latest_observations_scans_each_feed_once(spark, medium):
    plan = _plan(report_jobs.latest_observations(spark, medium))
    assert plan.count("FileScan parquet") == 2
    assert "WindowGroupLimit" in plan


def test_history_filter_reaches_stored_overview(spark, medium):
    wh = Warehouse(spark, root=f"{spark.conf.get('spark.checkpoint.dir')}/plans")
    stored = wh.write(layers.overview_rows(spark, medium), "gold", "overview")
    plan = _plan(reports.indicator_history(stored, "selic"))
    assert "PushedFilters: [IsNotNull(indicator), EqualTo(indicator,selic)]" in plan


def test_reports_read_stored_tables(spark, small):
    wh = Warehouse(spark, root=f"{spark.conf.get('spark.checkpoint.dir')}/stored-reports")
    layers.silver_to_gold_job(spark, small, wh)
    plan = _plan(report_jobs.indicator_history(spark, small, "selic", wh))
    assert "series_points" not in plan and "period_points" not in plan
    assert "PushedFilters: [IsNotNull(indicator), EqualTo(indicator,selic)]" in plan
    stored = report_jobs.indicator_summary(spark, small, wh).collect()
    assert stored == report_jobs.indicator_summary(spark, small).collect()
    assert report_jobs.reconcile_counts(spark, small, wh).first().difference == 0
    kept = wh.read("gold", "overview").where("indicator <> 'selic'").checkpoint()
    wh.write(kept, "gold", "overview")
    assert report_jobs.reconcile_counts(spark, small, wh).first().difference < 0
    verdicts = {r.check_name: r.status for r in report_jobs.quality_checks(spark, small, wh).collect()}
    assert verdicts["silver_vs_gold"] == "FAIL"


def test_gold_has_no_join_of_observations(spark, medium):
    plan = _plan(star.build_overview(layers.silver_rows(spark, medium)))
    assert "Join" not in plan


def test_lookup_key_matches_computed_key(spark, medium):
    silver = star.with_canonical_label(layers.silver_rows(spark, medium))
    dim = star.indicator_dimension(layers.silver_rows(spark, medium))
    looked = star.lookup_key(silver, dim, list(star.INDICATOR_KEY), "indicator_id")
    fact = star.build_fact(layers.silver_rows(spark, medium))
    assert looked.count() == fact.count()
    a = looked.groupBy("indicator_id").count()
    b = fact.groupBy("indicator_id").count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_key_integrity_detects_orphans(spark, small):
    silver = layers.silver_rows(spark, small)
    dim_time = star.time_dimension(silver)
    dim_ind = star.indicator_dimension(silver)
    fact = star.build_fact(silver)
    check_key_integrity(dim_time, dim_ind, fact)
    with pytest.raises(KeyIntegrityError):
        check_key_integrity(dim_time, dim_ind.limit(1), fact)
    with pytest.raises(KeyIntegrityError):
        check_key_integrity(dim_time.unionByName(dim_time.limit(1)), dim_ind, fact)


def test_quality_report_fails_on_lost_row(spark, small):
    silver = layers.silver_rows(spark, small)
    overview = star.build_overview(silver)
    first_key = overview.where(F.col("ref_date").isNotNull()).select("ref_date").limit(1).collect()[0][0]
    shorter = overview.where(F.col("ref_date") != F.lit(first_key))
    report = {r.check_name: (r.observed, r.status) for r in quality.quality_report(silver, shorter).collect()}
    assert report["silver_vs_gold"][1] == "FAIL" and report["silver_vs_gold"][0] > 0


def test_keys_survive_repartitioning(spark, small):
    silver = layers.silver_rows(spark, small)
    a = star.indicator_dimension(silver.repartition(3))
    b = star.indicator_dimension(silver.repartition(11, "ref_date"))
    assert a.count() == b.count() == a.select("indicator_id").distinct().count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    t1 = star.time_dimension(silver.repartition(5))
    t2 = star.time_dimension(silver.coalesce(1))
    assert t1.exceptAll(t2).count() == 0 and t2.exceptAll(t1).count() == 0


def test_command_line_report(spark, small, capsys):
    from indicator_warehouse.__main__ import main

    main(["report", small, "--name", "quality_checks"])
    out = capsys.readouterr().out
    assert "silver_vs_gold" in out and "PASS" in out


def test_shared_folder_prefers_the_session_setting_and_falls_back_once():
    from indicator_warehouse.sources.tables import shared_folder

    class Conf:
        def __init__(self, value):
            self.value = value

        def get(self, key, default=None):
            return self.value if key == "spark.checkpoint.dir" else default

    class Context:
        master = "local[4]"

        def __init__(self):
            self.dir = None

        def getConf(self):
            return Conf(None)

        def getCheckpointDir(self):
            return self.dir

        def setCheckpointDir(self, folder):
            self.dir = folder + "/uuid"

    class Session:
        def __init__(self, value):
            self.conf = Conf(value)
            self.sparkContext = Context()

    assert shared_folder(Session("hdfs://nn/shared/")) == "hdfs://nn/shared"
    unset = Session(None)
    first = shared_folder(unset)
    assert first.endswith("/uuid") and shared_folder(unset) == first
    cluster = Session(None)
    cluster.sparkContext.master = "spark://head:7077"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(cluster)
