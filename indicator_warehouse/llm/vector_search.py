"""Nearest neighbours by inverted lists and an adaptive scan of dimensions.

Vectors are rotated at random, which spreads every distance evenly over the
dimensions, and dealt to the list of their nearest centre. Within a list they
lie in column blocks: all vectors' first dimensions together, then the next
ones. A query scans a probed list block by block; after each, a hypothesis test
on the partial distance drops the candidates that are, with high confidence,
farther than the tenth best so far. Survivors are measured exactly on the
original vectors, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_warehouse.llm.stored import written

#: Dimensions in a column block.
BLOCK = 16
#: Of the test: a candidate is dropped if it would be nearer than it looks by this many deviations.
CONFIDENCE = 2.1
#: Rows of a list that one task scans; longer lists are cut, so that a hot one is shared.
PART_ROWS = 20_000


def usable(vector: Column) -> Column:
    """Not null, not zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def centres(sample: np.ndarray, lists: int, seed: int, rounds: int = 8) -> np.ndarray:
    """Centres of the sample by k-means."""
    pick = np.random.default_rng(seed)
    distinct = np.unique(sample, axis=0)
    found = distinct[pick.permutation(len(distinct))[:lists]].copy()
    for _ in range(rounds):
        near = nearest_lists(sample, found, 1)[:, 0]
        size = np.bincount(near, minlength=len(found))
        total = np.zeros_like(found)
        np.add.at(total, near, sample)
        found[size > 0] = total[size > 0] / size[size > 0, None]
    return found


def nearest_lists(vectors: np.ndarray, found: np.ndarray, probes: int) -> np.ndarray:
    """The ``probes`` nearest centres of each vector."""
    distance = (found**2).sum(1) - 2 * vectors @ found.T
    return np.argsort(distance, axis=1, kind="stable")[:, :probes]


def scan(query: np.ndarray, columns: list[np.ndarray], k: int) -> np.ndarray:
    """Rows of a list that may be among the ``k`` nearest to a rotated query.

    The first rows are measured in full for a first bound. Each block's partial
    distance is scaled up to all dimensions and compared with the bound, with a
    margin that shrinks as more dimensions are known.
    """
    rows, width = columns[0].shape[1], len(query)
    first = min(rows, 8 * k)
    full = sum(((c[:, :first] - query[at: at + len(c), None]) ** 2).sum(0) for at, c in zip(range(0, width, BLOCK), columns))
    if rows <= first:
        return np.arange(rows)
    bound = np.partition(full, k - 1)[k - 1]
    alive, partial = np.arange(first, rows), np.zeros(rows - first)
    for at, column in zip(range(0, width, BLOCK), columns):
        partial += ((column[:, alive] - query[at: at + len(column), None]) ** 2).sum(0)
        seen = at + len(column)
        keep = partial * (width / seen) <= bound * (1 + (CONFIDENCE / np.sqrt(seen) if seen < width else 1e-6)) ** 2
        alive, partial = alive[keep], partial[keep]
    return np.concatenate([np.flatnonzero(full <= bound * (1 + 1e-6)), alive])


def nearest(
    vectors: DataFrame, queries: Column, k: int = 10, lists: int = 64, probes: int = 44, sample: int = 20_000, seed: int = 11
) -> DataFrame:
    """The ``k`` nearest other vectors found for every row where ``queries`` holds.

    ``vectors`` has vec_id and embedding. Returns query_id, rank (from 1), vec_id
    and score, the Euclidean distance; ties go to the smaller vec_id. Null, zero
    and non-finite vectors take no part, nor do those of another length than
    most of the sample. The centres are fitted on at most ``sample`` vectors
    (by hash of vec_id); every vector is indexed.
    """
    held = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & usable(F.col("embedding"))
    )
    drawn = [r["embedding"] for r in held.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").collect()]
    result = "query_id bigint, vec_id bigint, score double"
    if not drawn:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    width = int(np.bincount([len(v) for v in drawn]).argmax())
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, width)))[0]
    found = centres(np.array([v for v in drawn if len(v) == width]) @ turn, lists, seed)
    held = held.where(F.size("embedding") == width)

    def placed(wanted: int):
        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    flat = batch.column("embedding").flatten().to_numpy().reshape(batch.num_rows, width)
                    near = nearest_lists(flat @ turn, found, wanted)
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, pa.array(list(near.astype(np.int32)), pa.list_(pa.int32()))], [*batch.schema.names, "lists"]
                    )

        return place

    schema = "vec_id bigint, embedding array<double>, lists array<int>"
    indexed = written(
        held.mapInArrow(placed(1), schema).select("vec_id", "embedding", F.col("lists")[0].alias("list")), "vector-lists"
    )
    # One row per list: how many parts it is cut into.
    parts = indexed.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    members = indexed.join(F.broadcast(parts), "list").select(
        "list", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int").alias("part"), "vec_id", "embedding"
    )
    asked = held.where(queries).mapInArrow(placed(min(probes, len(found))), schema).select(
        "vec_id", "embedding", F.explode("lists").alias("list")
    ).join(F.broadcast(parts), "list").select(
        "list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "vec_id", "embedding"
    )

    def search(questions: pa.Table, rows: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        if questions.num_rows and rows.num_rows:
            wanted, original = (
                t.column("embedding").combine_chunks().flatten().to_numpy().reshape(-1, width) for t in (questions, rows)
            )
            ids, rotated = rows.column("vec_id").to_numpy(), (original @ turn).T
            columns = [np.ascontiguousarray(rotated[at: at + BLOCK]) for at in range(0, width, BLOCK)]
            for query, vector in zip(questions.column("vec_id").to_pylist(), wanted):
                near = scan(vector @ turn, columns, k + 1)  # one more, for the query's own row
                near = near[ids[near] != query]
                score = np.sqrt(((original[near] - vector) ** 2).sum(1))
                best = np.lexsort((ids[near], score))[:k]
                out += zip([query] * len(best), ids[near][best].tolist(), score[best].tolist())
        query_id, vec_id, score = zip(*out) if out else ((), (), ())
        return pa.table({
            "query_id": pa.array(query_id, pa.int64()), "vec_id": pa.array(vec_id, pa.int64()), "score": pa.array(score, pa.float64())
        })

    found_near = asked.groupBy("list", "part").cogroup(members.groupBy("list", "part")).applyInArrow(search, result)
    # At most k rows per query and probed part.
    return found_near.selectExpr(
        "query_id", "row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank", "vec_id", "score"
    ).where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every row whose vec_id is divisible by 100."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
