"""Reports over the overview agree with their reference SQL on the landed tables."""

from __future__ import annotations

import pytest

from compare import assert_same_bag
from indicator_warehouse.plans import report_jobs as jobs

CASES = [
    (jobs.indicator_summary, jobs.INDICATOR_SUMMARY_SQL, ["indicator", "source"]),
    (jobs.latest_observations, jobs.LATEST_OBSERVATIONS_SQL, ["indicator"]),
    (jobs.indicator_history, jobs.INDICATOR_HISTORY_SQL, ["ref_date"]),
    (jobs.coverage_silver, jobs.COVERAGE_SILVER_SQL, ["indicator", "source"]),
    (jobs.coverage_gold, jobs.COVERAGE_GOLD_SQL, ["indicator", "source"]),
    (jobs.null_counts, jobs.NULL_COUNTS_SQL, None),
    (jobs.duplicate_keys, jobs.DUPLICATE_KEYS_SQL, None),
    (jobs.volume, jobs.VOLUME_SQL, ["indicator", "source"]),
    (jobs.date_range, jobs.DATE_RANGE_SQL, ["indicator", "source"]),
    (jobs.value_range, jobs.VALUE_RANGE_SQL, ["indicator", "source"]),
    (jobs.reconcile_counts, jobs.RECONCILE_COUNTS_SQL, None),
    (jobs.quality_checks, jobs.QUALITY_CHECKS_SQL, None),
    (jobs.calendar_rollup, jobs.CALENDAR_ROLLUP_SQL, None),
    (jobs.ipca_history, jobs.IPCA_HISTORY_SQL, ["ref_date"]),
    (jobs.selic_history, jobs.SELIC_HISTORY_SQL, ["ref_date"]),
    (jobs.catalog_reconciliation, jobs.CATALOG_RECONCILIATION_SQL, None),
    (jobs.frequency_check, jobs.FREQUENCY_CHECK_SQL, None),
]


@pytest.mark.parametrize("job,sql,order", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference(spark, medium, job, sql, order):
    assert_same_bag(job(spark, medium), medium, sql, ordered_by=order)


def test_duplicate_keys_largest_first(spark, medium):
    rows = jobs.duplicate_keys(spark, medium).collect()
    counts = [r.row_count for r in rows]
    assert counts == sorted(counts, reverse=True)
    assert all(c > 1 for c in counts)


def test_series_first_n_is_prefix_of_history(spark, medium):
    first = jobs.series_first_n(spark, medium).collect()
    history = jobs.indicator_history(spark, medium, "selic").collect()
    assert len(first) == min(20, len(history))
    assert [r.ref_date for r in first] == [r.ref_date for r in history[: len(first)]]
