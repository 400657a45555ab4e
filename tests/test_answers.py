"""From requests to bronze: stored answers, backfill windows and reconciliation."""

from __future__ import annotations

import datetime as dt

import pytest

from indicator_warehouse.plans import ingest_jobs as jobs
from indicator_warehouse.sources import landed
from indicator_warehouse.sources.fetch import recorded_answers
from indicator_warehouse.sources.tables import Warehouse, shared_folder
from tests.compare import assert_same_bag


def contents(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_stopped_ingest_fetches_only_what_is_missing(spark, medium):
    whole = Warehouse(spark, f"{shared_folder(spark)}/warehouse/answers-whole")
    want = contents(jobs.recorded_services_to_bronze(spark, medium, whole))
    replay, asked = recorded_answers(landed.read_landed(spark, medium, "recorded_responses")), []

    def fetch(requests):
        if len(asked) == 2:
            asked.append(set())
            raise RuntimeError("the process ends")
        asked.append({r["request_id"] for r in requests.select("request_id").collect()})
        return replay(requests)

    wh = Warehouse(spark, f"{shared_folder(spark)}/warehouse/answers-stopped")
    with pytest.raises(RuntimeError):
        jobs.services_to_bronze(spark, medium, wh, fetch)
    accepted = {r["request_id"] for r in jobs.accepted_answers(wh.read(*jobs.ANSWERS)).collect()}
    assert accepted and contents(jobs.services_to_bronze(spark, medium, wh, fetch)) == want
    assert not accepted & set().union(*asked[3:])
    for name in ("series_feed", "period_feed"):
        assert contents(wh.read("bronze", name)) == contents(whole.read("bronze", name))
    rows = [r[6] for r in want]
    assert sum(rows) == sum(whole.read("bronze", n).count() for n in ("series_feed", "period_feed"))


def days_without_answer(folder_rows: list, accepted: set) -> set[tuple]:
    """Mark every single day or month of each series."""
    spans: dict = {}
    for r in folder_rows:
        try:
            if r["feed"] == "series":
                lo, hi = (dt.datetime.strptime(r[c], "%d/%m/%Y").toordinal() for c in ("range_start", "range_end"))
            elif r["feed"] == "period":
                lo, hi = (int(r[c][:4]) * 12 + dt.datetime.strptime(r[c][4:6], "%m").month - 1 for c in ("range_start", "range_end"))
            else:
                continue
        except (TypeError, ValueError):
            continue
        if lo > hi:
            continue
        key = tuple(r[c] for c in ("feed", "indicator", "source", "series_code", "table_code", "variable_code"))
        every, covered = spans.setdefault(key, (set(), set()))
        every |= {lo, hi}
        if r["request_id"] in accepted:
            covered |= set(range(lo, hi + 1))
    out = set()
    for key, (ends, covered) in spans.items():
        run = []
        for n in range(min(ends), max(ends) + 2):
            if n <= max(ends) and n not in covered:
                run.append(n)
            elif run:
                out.add((*key, *(dt.date.fromordinal(x).strftime("%d/%m/%Y") if key[0] == "series" else f"{x // 12:04d}{x % 12 + 1:02d}"
                                 for x in (run[0], run[-1]))))
                run = []
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_backfill_equals_a_walk_through_every_day(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    accepted = {r["request_id"] for r in jobs.payload_validation(spark, folder).where("accepted").collect()}
    want = days_without_answer(landed.feed_requests(spark, folder).collect(), accepted)
    got = jobs.backfill_requests(spark, folder).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_reconciled_answers(spark, data_dir, name):
    rows = assert_same_bag(jobs.reconcile_answers(spark, f"{data_dir}/{name}"), f"{data_dir}/{name}", jobs.RECONCILE_ANSWERS_SQL)
    assert all(r["landed"] + r["different"] + r["missing"] == r["figures"] for r in rows)
