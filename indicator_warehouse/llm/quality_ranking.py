"""Rank documents by quality, learned from pairs of a better and a worse one.

Bradley-Terry model: a document's score is a weighted sum of its features, and
the chance that one document beats another is the logistic function of the
difference of their scores. The weights are fitted by logistic loss on feature
differences of all (good, bad) pairs of labelled documents. The cut between
keeping and rejecting is the score quantile that matches the share of bad ones.

The features describe a text's form (characters, words, lines, repeats), never
where it comes from. Every text is read whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_warehouse.llm.batches import SMALL_SLICE, Bytes, distinct_sorted, sums, text_bytes, text_slices, windows, words_of
from indicator_warehouse.llm.stored import scratch, written

#: Classes of bytes: each ASCII mark on its own, then digits, capitals, small letters, blanks, controls, other bytes.
CLASSES = np.full(256, 37, np.int64)
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]
CLASSES[_MARKS] = np.arange(len(_MARKS))
CLASSES[48:58], CLASSES[65:91], CLASSES[97:123] = 32, 33, 34
CLASSES[[9, 10, 11, 12, 13, 32]] = 35
CLASSES[:9] = CLASSES[14:32] = CLASSES[127] = 36
_IN_CLASS = np.eye(38)[CLASSES]


def distinct(doc: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """Distinct hashes of each text."""
    keys = distinct_sorted((doc.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    return np.bincount((keys >> np.uint64(44)).astype(np.int64), minlength=n)


def features(text: Bytes) -> np.ndarray:
    """One row of form features per text; an empty text has zeros."""
    n = len(text.offsets) - 1
    edges = text.offsets.tolist()
    bytes_ = np.stack([np.bincount(text.data[s:e], minlength=256) for s, e in zip(edges, edges[1:])])
    shares = (bytes_ @ _IN_CLASS) / np.maximum(np.diff(text.offsets), 1)[:, None]
    words = words_of(text)
    total = np.maximum(words.counts, 1)
    pairs, at = windows(words, 2)
    lengths = (words.ends - words.starts).astype(float)
    mean = sums(lengths, words.doc, n) / total
    spread = np.sqrt(np.maximum(sums(lengths**2, words.doc, n) / total - mean**2, 0))
    more = np.stack([
        np.log1p(words.counts),
        mean / 10,
        spread / 10,
        distinct(words.doc, words.hashes, n) / total,
        distinct(words.doc[at], pairs, n) / total,
        np.sqrt(shares[:, 33]),
    ], axis=1)
    return np.concatenate([np.sqrt(shares), more], axis=1)


@dataclass
class Ranking:
    """Weights of standardised features, and the score below which a document is rejected."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def of(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.mean) / self.scale, -8, 8) @ self.weights


#: Features of a text; and scores in a bin of this width count as their mean when pairs are compared.
WIDTH, BIN, BINS = 44, 1 / 8, 640


def summed(table: DataFrame, work: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``work(features, good)`` over all slices of the labelled documents, as a flat array.

    ``work`` gives arrays of one shape; each task adds up its own, and Spark those of the tasks."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1)
        for batch in batches:
            if batch.num_rows:
                rows = batch.column("features").flatten().to_numpy().reshape(-1, WIDTH)
                total = total + work(rows, batch.column("quality").to_numpy() == 1).ravel()
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": at, "value": total[at]})

    found = table.mapInArrow(add, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(len(work(np.zeros((1, WIDTH)), np.ones(1, bool)).ravel()))
    out[found["place"].to_numpy(np.int64)] = found["value"].to_numpy(float)
    return out


def at_rank(scores: DataFrame, rank: int) -> float:
    """The score at this place in ascending order (from 1), found by counting in ever narrower ranges."""
    low, high = scores.agg(F.min("score"), F.max("score")).first()
    while low < high:
        place = F.floor((F.col("score") - low) / (high - low) * 1000)
        found = scores.where(F.col("score").between(low, high)).groupBy(place.alias("place")).agg(
            F.count("*").alias("n"), F.min("score").alias("low"), F.max("score").alias("high")
        )
        for r in sorted(found.collect(), key=lambda r: r["place"]):
            if rank <= r["n"]:
                low, high = r["low"], r["high"]
                break
            rank -= r["n"]
    return low


def fit_ranking(table: DataFrame, folder: str, steps: int = 12) -> Ranking:
    """Fit the Bradley-Terry weights by Newton's method on every pair of a good and a bad document.

    ``table`` has quality (1 or 0) and the features of each labelled document; their scores are stored in ``folder``. Pairs are not listed: how a document
    fares against all of the other kind depends on its score alone, so each step counts both kinds by score first.
    Without documents of both kinds nothing can be learned: every score is then equal and none is rejected.
    """
    kinds = {r["quality"]: r["count"] for r in table.groupBy("quality").count().collect()}
    n_bad, n_good = kinds.get(0, 0), kinds.get(1, 0)
    if not n_good or not n_bad:
        return Ranking(np.zeros(WIDTH), np.ones(WIDTH), np.zeros(WIDTH), 0.0)
    n, pairs = n_good + n_bad, n_good * n_bad
    mean = summed(table, lambda rows, good: rows.sum(0)) / n
    scale = np.sqrt(summed(table, lambda rows, good: ((rows - mean) ** 2).sum(0)) / n) + 1e-3
    ranking, ridge = Ranking(mean, scale, np.zeros(WIDTH), 0.0), 1e-3

    def placed(rows: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = np.clip((rows - mean) / scale, -8, 8)
        return x, np.clip(np.floor(x @ ranking.weights / BIN) + BINS // 2, 0, BINS - 1).astype(np.int64) + BINS * good

    def by_score(rows: np.ndarray, good: np.ndarray) -> np.ndarray:
        x, at = placed(rows, good)
        out = np.zeros((2 * BINS, WIDTH + 1))
        np.add.at(out, at, np.column_stack([np.ones(len(x)), x]))
        return out

    for _ in range(steps):
        bins = summed(table, by_score).reshape(2, BINS, WIDTH + 1)
        count, held = bins[:, :, 0], bins[:, :, 1:]
        score = held @ ranking.weights / np.maximum(count, 1)
        lose = 1 / (1 + np.exp(np.clip(score[1][:, None] - score[0], -30, 30)))  # a good document (row) against a bad one
        slope = ridge * ranking.weights - ((lose @ count[0]) @ held[1] - (count[1] @ lose) @ held[0]) / pairs
        curve = lose * (1 - lose)
        weight = np.concatenate([count[1] @ curve, curve @ count[0]]) / pairs

        def spread(rows: np.ndarray, good: np.ndarray) -> np.ndarray:
            x, at = placed(rows, good)
            return (x * weight[at][:, None]).T @ x

        across = held[1].T @ curve @ held[0] / pairs
        bend = summed(table, spread).reshape(WIDTH, WIDTH) - across - across.T + ridge * np.eye(WIDTH)
        step = np.linalg.solve(bend, slope)
        ranking.weights = ranking.weights - step
        if np.abs(step).max() < 1e-3:
            break

    def score_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"score": ranking.of(batch.column("features").flatten().to_numpy().reshape(-1, WIDTH))})

    # As many documents lie below the cut as are labelled bad.
    scores = written(table.mapInArrow(score_all, "score double"), "scores", folder)
    ranking.cut = (at_rank(scores, n_bad) + at_rank(scores, n_bad + 1)) / 2
    return ranking


def learn_ranking(documents: DataFrame, labels: DataFrame, learn: Column) -> Ranking:
    """Fit on every labelled document.

    ``labels`` has doc_id and quality (1 good, 0 bad; rows with null are left
    out), of which those where ``learn`` holds are used. Texts are described
    where they lie; only their features meet the labels.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where(
        learn & F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=SMALL_SLICE):
            rows = features(text_bytes(batch.column("text")))
            held = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * WIDTH), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), held], ["doc_id", "features"])

    described = documents.select(F.col("doc_id").cast("bigint"), "text").where(learn & F.col("doc_id").isNotNull()).mapInArrow(
        describe, "doc_id bigint, features array<double>"
    )
    with scratch(documents.sparkSession) as folder:
        return fit_ranking(written(described.join(known, "doc_id").select("quality", "features"), "features", folder), folder)


def score_quality(documents: DataFrame, ranking: Ranking) -> DataFrame:
    """doc_id, score (0 to 1; 0.5 at the cut) and rank_score (the model's own scale) of every document.

    Null and empty texts have the features of no text at all and are scored like the rest.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=SMALL_SLICE):
            raw = ranking.of(features(text_bytes(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(1 / (1 + np.exp(np.clip(ranking.cut - raw, -30, 30)))), pa.array(raw)
            ], ["doc_id", "score", "rank_score"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        score, "doc_id bigint, score double, rank_score double"
    )


def keep_good(documents: DataFrame, ranking: Ranking) -> DataFrame:
    """The documents at or above the ranking's cut, all their columns unchanged."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=SMALL_SLICE):
            yield batch.filter(pa.array(ranking.of(features(text_bytes(batch.column("text")))) >= ranking.cut))

    return documents.mapInArrow(keep, documents.schema)


def remainder(divisor: int) -> Column:
    """crc32 of doc_id as text, modulo ``divisor``: how documents are dealt to learning and held-out sets."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    ranking = learn_ranking(documents, spark.read.parquet(f"{folder}/labels.parquet"), remainder(3) != 1)
    return score_quality(documents, ranking).select(
        "doc_id", F.coalesce(remainder(3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "rank_score",
    )
