"""Cluster vectors by Lloyd's algorithm, sharded by dimension.

A shard holds one column block of a group of vectors. In each round every shard
adds up the exact squared distances of its columns to its slice of the centroids;
the partial distances are summed by group of vectors, which gives each vector its
nearest centroid. The choices go back to the shards, and each column block
replaces its own slice of the centroids. Vectors never move after they have been
dealt to the shards: what travels is a number per vector and centroid, and the
chosen cluster.

Components are integers, so every sum is exact and no order of adding changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_warehouse.llm.stored import written

#: Dimensions in a column block.
BLOCK = 16
#: Vectors in a group: a shard works on this many at a time.
GROUP = 4096


def whole_numbers(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """vec_id and x, the components as floor(scale * component), of the vectors that can be clustered:
    those of exactly ``width`` components, none of them null or non-finite."""
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & (F.size("embedding") == width) & finite
    ).select("vec_id", F.transform("embedding", lambda v: F.floor(v * scale)).alias("x"))


def column_blocks(vectors: DataFrame, width: int) -> RDD:
    """((group, block), (ids, columns)) of all vectors, dealt to the shards once.

    The shuffle that deals them is read again in every round; where an executor
    is lost, its part is made anew from the table.
    """

    def cut(number: int, rows: Iterator) -> Iterator[tuple]:
        held: list = []

        def blocks() -> Iterator[tuple]:
            ids, x = np.array([r[0] for r in held], np.int64), np.array([r[1] for r in held], np.int64)
            for at in range(0, width, BLOCK):
                yield (group, at // BLOCK), (ids, np.ascontiguousarray(x[:, at: at + BLOCK]))

        group = number << 32
        for row in rows:
            held.append(row)
            if len(held) == GROUP:
                yield from blocks()
                held, group = [], group + 1
        if held:
            yield from blocks()

    shards = max(vectors.rdd.getNumPartitions(), int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return vectors.rdd.mapPartitionsWithIndex(cut).partitionBy(shards)


def chosen(blocks: RDD, slices: list[np.ndarray]) -> RDD:
    """(group, (ids, nearest centroid, squared distance)); ties go to the smaller number."""

    def partial(held: tuple) -> tuple:
        (group, block), (ids, x) = held
        return group, (ids, np.stack([((x - centroid) ** 2).sum(1) for centroid in slices[block]], 1))

    def nearest(held: tuple) -> tuple:
        ids, distance = held
        best = distance.argmin(1)
        return ids, best, distance[np.arange(len(best)), best]

    return blocks.map(partial).reduceByKey(lambda a, b: (a[0], a[1] + b[1]), blocks.getNumPartitions()).mapValues(nearest)


def moved(blocks: RDD, choice: RDD, slices: list[np.ndarray]) -> list[np.ndarray]:
    """Every column block's new slice: the floored mean of each cluster's members; an empty one stays."""
    count = len(slices)

    def members(held: tuple) -> tuple:
        (_, block), ((_, x), best) = held
        total = np.zeros_like(slices[block])
        np.add.at(total, best, x)
        return block, (total, np.bincount(best, minlength=len(total)))

    def mean(block: int, held: tuple) -> tuple:
        total, size = held
        return block, np.where(size[:, None] > 0, total // np.maximum(size, 1)[:, None], slices[block])

    best = choice.flatMap(lambda held: [((held[0], block), held[1][1]) for block in range(count)])
    sums = blocks.join(best.partitionBy(blocks.getNumPartitions()), blocks.getNumPartitions()).map(members).reduceByKey(
        lambda a, b: (a[0] + b[0], a[1] + b[1]), count
    )
    # As many rows as column blocks: together the centroids.
    new = dict(sums.map(lambda held: mean(*held)).collect())
    return [new[block] for block in range(count)]


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024, seed: int = 3
) -> tuple[DataFrame, np.ndarray]:
    """Clusters of the vectors, and the final centroids (one row each).

    ``vectors`` has vec_id and embedding. The table has a row per vector: vec_id,
    cluster (from 0) and distance, squared, to that centroid, in units of 1 / ``scale``. Left out
    are vectors of another ``width`` and those with a null id or a null or
    non-finite component. The first centroids are the vectors whose ids have the
    smallest SHA-256 with the ``seed``; where there are fewer vectors than
    ``clusters``, so are the centroids. Repeated rows are clustered each; an empty
    table gives no rows and no centroids.
    """
    held = whole_numbers(vectors, width, scale)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = [r["x"] for r in held.orderBy(drawn, "x").limit(clusters).collect()]
    schema = "ids array<bigint>, clusters array<int>, distances array<bigint>"
    centroids = np.array(first, np.int64).reshape(-1, width)
    if not first:
        return vectors.sparkSession.createDataFrame([], "vec_id bigint, cluster int, distance bigint"), centroids
    blocks = column_blocks(held, width)
    slices = [centroids[:, at: at + BLOCK] for at in range(0, width, BLOCK)]
    for _ in range(rounds):
        slices = moved(blocks, chosen(blocks, slices), slices)
    last = chosen(blocks, slices).map(lambda held: tuple(column.tolist() for column in held[1]))
    found = vectors.sparkSession.createDataFrame(last, schema).select(F.inline(F.arrays_zip("ids", "clusters", "distances")))
    return written(found.toDF("vec_id", "cluster", "distance"), "clusters"), np.concatenate(slices, 1)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in eight clusters, with the inertia of each cluster and a checksum of its centroid."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())  # one row per cluster
    rows = [(i, sums.get(i), sum(sums.values()), ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())]
    each = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid string")
    return found.join(F.broadcast(each), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256")
    )
