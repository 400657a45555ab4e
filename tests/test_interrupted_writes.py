"""A write stopped at any step leaves the old table or the new one, and can be run again."""

from __future__ import annotations

import pytest

from indicator_warehouse.sources.tables import SchemaMismatchError, Warehouse, shared_folder


def values(df) -> list[int]:
    return sorted(r["n"] for r in df.collect())


def numbers(spark, *values: int):
    return spark.createDataFrame([(v,) for v in values], "n int")


@pytest.fixture()
def wh(spark, request):
    return Warehouse(spark, f"{shared_folder(spark)}/warehouse/{request.node.name.replace('[', '-').rstrip(']')}")


class Stopped(RuntimeError):
    """Stands for the end of the job's process."""


@pytest.mark.parametrize("step, stored", [("_store", [1, 2]), ("_switch", [1, 2]), ("_show", [3])])
def test_a_stopped_write_leaves_a_whole_table(spark, wh, monkeypatch, step, stored):
    wh.write(numbers(spark, 1, 2), "silver", "interrupted")

    def stop(*args, **kwargs):
        raise Stopped

    monkeypatch.setattr(wh, step, stop)
    with pytest.raises(Stopped):
        wh.write(numbers(spark, 3), "silver", "interrupted")
    monkeypatch.undo()
    assert values(wh.read("silver", "interrupted")) == stored
    assert values(wh.write(numbers(spark, 3), "silver", "interrupted")) == [3]
    assert values(spark.table("silver.interrupted")) == [3]


def test_a_table_can_be_made_from_itself_and_readers_keep_their_version(spark, wh):
    first = wh.write(numbers(spark, 1, 2), "silver", "own_rows")
    wh.write(wh.read("silver", "own_rows").where("n > 1"), "silver", "own_rows")
    assert values(wh.read("silver", "own_rows")) == [2]
    assert values(first) == [1, 2]


def test_a_part_is_appended_once(spark, wh):
    wh.append(numbers(spark, 1), "silver", "parts", "a")
    wh.append(numbers(spark, 2), "silver", "parts", "b")
    assert values(wh.append(numbers(spark, 2), "silver", "parts", "b")) == [1, 2]
    assert values(spark.table("silver.parts")) == [1, 2]
    with pytest.raises(SchemaMismatchError):
        wh.append(spark.range(1), "silver", "parts", "c")
    assert values(wh.write(numbers(spark, 5), "silver", "parts")) == [5]
    assert values(wh.append(numbers(spark, 1), "silver", "parts", "a")) == [1, 5]


def test_an_empty_table_keeps_its_schema(spark, wh):
    assert wh.write(numbers(spark), "silver", "no_rows").schema.simpleString() == "struct<n:int>"
