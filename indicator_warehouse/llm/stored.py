"""Intermediate tables and memory-mapped sorted arrays in the session's shared folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_warehouse.llm.batches import per_worker


def shared_folder(spark: SparkSession) -> str:
    """The folder ``spark.checkpoint.dir`` names, which driver and executors share.

    Where it is unset, a local session gets a folder of its own; a cluster must name one.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        return named.rstrip("/")
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return context.getCheckpointDir().rstrip("/")


def written(table: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """The table, computed once and read back from the shared folder, or from a scratch folder in it."""
    path = f"{folder or shared_folder(table.sparkSession) + '/llm'}/{name}-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[str]:
    """A new folder for tables that nothing reads once the block ends; it is removed then.

    So are the shuffle files behind them: Spark deletes these once the driver's garbage collector has met their tables."""
    folder = f"{shared_folder(spark)}/llm/scratch-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        spark._jvm.System.gc()


def array_folder(spark: SparkSession, name: str) -> str:
    """A new folder for array files, as a path that every machine can open.

    Workers map the files into memory, so the shared folder must be mounted."""
    folder = shared_folder(spark)
    if "://" in folder and not folder.startswith("file://"):
        raise ValueError(f"arrays are memory-mapped by workers: {folder} must be a mounted folder (file://...)")
    path = folder.removeprefix("file://") if folder.startswith("file://") else folder.removeprefix("file:")
    return f"{path}/llm/{name}-{uuid.uuid4().hex}"


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write one array file whole: a task run twice leaves one complete file."""
    os.makedirs(folder, exist_ok=True)
    part = f"{folder}/{name}.{uuid.uuid4().hex}.part"
    with open(part, "wb") as f:
        np.save(f, values)
    os.replace(part, f"{folder}/{name}.npy")


def mapped(folder: str, name: str) -> np.ndarray:
    """An array file mapped into memory, opened once per worker; no file is an empty array."""

    def load() -> np.ndarray:
        path = f"{folder}/{name}.npy"
        return np.load(path, mmap_mode="r") if os.path.exists(path) else np.zeros(0, np.uint64)

    return per_worker((folder, name), load)


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``wanted`` in the sorted ``keys``, and which of them are there.
    Fast where ``wanted`` is sorted too."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def by_shard(blocks: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``work`` to the rows of each ``shard``."""
    return blocks.groupBy("shard").applyInArrow(work, schema)


def merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys of several runs, with their counts added up."""
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key, kind="stable")  # the runs are sorted already
    key, count = key[order], count[order]
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.zeros(0, np.int64)
    return key[first], np.add.reduceat(count, first) if len(first) else count


def id_filter(ids: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A function for use in tasks that tells which ids are among those of the table's only column.

    The ids are stored as sorted arrays that workers map into memory, so rows with
    large columns can be filtered where they lie, without a shuffle or a broadcast.
    """
    spark = ids.sparkSession
    shards, spread = int(spark.conf.get("spark.sql.shuffle.partitions")), 1_000_003
    folder = array_folder(spark, "ids")

    def store(rows: pa.Table) -> pa.Table:
        shard = rows.column("shard")[0].as_py()
        save_array(folder, f"ids-{shard}", np.sort(rows.column("id").to_numpy()))
        return pa.table({"shard": [shard]})

    id_ = F.col(ids.columns[0])
    distinct = ids.select(id_.alias("id"), F.pmod(F.pmod(id_, F.lit(spread)), F.lit(shards)).alias("shard")).distinct()
    by_shard(distinct, store, "shard bigint").collect()

    def among(wanted: np.ndarray) -> np.ndarray:
        out, shard = np.zeros(len(wanted), bool), wanted % spread % shards
        order = np.argsort(shard, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
            if len(part):
                out[part] = find(mapped(folder, f"ids-{shard[part[0]]}"), wanted[part])[1]
        return out

    return among


def filter_by_key(documents: DataFrame, key: str, keys: DataFrame, among: bool) -> DataFrame:
    """The documents whose ``key`` is among those of the other table's only column, or is not; the key is left out.

    No text is shuffled. Neither table's key is ever null.
    """
    known, schema = id_filter(keys), documents.drop(key).schema
    names = schema.names

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(known(batch.column(key).to_numpy()) == among)).select(names)

    return documents.mapInArrow(keep, schema)
