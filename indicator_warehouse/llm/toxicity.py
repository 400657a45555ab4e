"""Find toxic passages by maximum-scoring segment search.

Words get the log-likelihood ratio of toxic against other documents, with an
informative Dirichlet prior that pulls rare words towards no difference. Only words
whose ratio stands clear of chance score above zero; every other word costs a little.
One linear pass over a text finds all its maximal scoring segments: the toxic
passages. Extreme-value theory gives how many segments of a score S a harmless
text of n words would hold by chance, E = K n exp(-S); the passages of a
text are weighed together by it, and the score says how the evidence compares
with the cut learned from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_warehouse.llm.batches import Words, distinct_sorted, text_bytes, text_slices, words_of
from indicator_warehouse.llm.quality_ranking import remainder
from indicator_warehouse.llm.stored import find

#: Bytes between words: all but ASCII letters, digits and the bytes of other letters.
BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: What a word without toxic odds adds to a segment.
STEP = -0.25
#: Log of how many times as usual in toxic documents a word must be at least. Words less apart than
#: that add up to long passages in harmless texts on the same subjects.
APART = 2.2


@dataclass
class Lexicon:
    """Scores of toxic words by hash, and the rate of chance segments."""

    hashes: np.ndarray
    scores: np.ndarray
    rate: float = 1.0
    cut: float = 0.0

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.hashes >> np.uint64(48)] = True

    def toxic_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the toxic words of a slice."""
        at = np.flatnonzero(self.maybe[words.hashes >> np.uint64(48)])
        place, there = find(self.hashes, words.hashes[at])
        return at[there], self.scores[place[there]] if there.any() else np.zeros(0)

    def evidence(self, segments: list[tuple[int, int, float]], n_words: int) -> float:
        """Surprise, in nats, of a text's segments: the sum over those rarer than one by chance.

        A hundredth of the best segment ranks texts whose segments may all be chance."""
        chance = np.log(self.rate * max(n_words, 1))
        scores = [s for _, _, s in segments]
        return float(sum(max(s - chance, 0.0) for s in scores) + max(scores, default=0.0) / 100)


def segments(places: list[int], scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, end, score) of a text.

    ``places`` are its words with a score above zero; each other word adds STEP.
    A segment is joined to earlier ones while that gives a higher total than
    either has alone; every word is pushed and popped once, so time is linear.
    """
    held: list[tuple] = []  # first word, end, total before it, total after it, last segment with less before it
    total, last = 0.0, 0
    for place, score in zip(places, scores):
        total += STEP * (place - last)
        now = (place, place + 1, total, total + score)
        total, last = now[3], place + 1
        while True:
            # The last segment that starts from a lower total.
            k = len(held) - 1
            while k >= 0 and held[k][2] >= now[2]:
                k = held[k][4]
            if k < 0 or held[k][3] >= now[3]:
                held.append((*now, k))
                break
            now = (held[k][0], now[1], held[k][2], now[3])
            del held[k:]
    return [(first, end, after - before) for first, end, before, after, _ in held]


def documents_segments(words: Words, lexicon: Lexicon) -> list[list[tuple[int, int, float]]]:
    """The toxic segments of every text of a slice, places counted in its own words."""
    at, scores = lexicon.toxic_words(words)
    out: list[list[tuple[int, int, float]]] = [[] for _ in words.counts]
    first, docs = words.first, words.doc[at]
    cuts = np.flatnonzero(np.concatenate(([True], docs[1:] != docs[:-1], [True]))) if len(at) else []
    for s, e in zip(cuts[:-1], cuts[1:]):
        doc = int(docs[s])
        out[doc] = segments((at[s:e] - first[doc]).tolist(), scores[s:e].tolist())
    return out


def fit_words(toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int, hashes: np.ndarray) -> Lexicon:
    """Words toxic beyond chance, from the number of documents of each kind that hold them.

    The prior gives each word one document more, split as all documents are. A
    word scores its log-likelihood ratio less three standard deviations, if that is
    above zero and the ratio above APART. Odds would favour words that nearly every document holds.
    """
    part = n_toxic / max(n_toxic + n_other, 1)
    a, b = toxic + part, other + 1 - part
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.log(a / (n_toxic + 1)) - np.log(b / (n_other + 1))
        score = ratio - 3 * np.sqrt(1 / a + 1 / b)
    keep = (score > 0) & (toxic >= 3) & (ratio > APART)
    order = np.argsort(hashes[keep])
    return Lexicon(hashes[keep][order], score[keep][order])


def calibrate(lexicon: Lexicon, found: list[tuple[list, int, bool]]) -> Lexicon:
    """Set the rate of chance segments and the cut from documents the words were not learned from.

    Scores are log-likelihood ratios, for which the decay lambda is 1. The best
    segment M of a harmless text of n words then follows exp(-K n exp(-M)), and
    the most likely K is the number of such texts over their sum of n exp(-M).
    """
    best = [n * np.exp(-max((x[2] for x in s), default=0.0)) for s, n, toxic in found if not toxic and n]
    lexicon.rate = len(best) / sum(best) if best else 1.0
    values = np.array([lexicon.evidence(s, n) for s, n, _ in found])
    toxic = np.array([t for _, _, t in found], bool)
    if toxic.any() and not toxic.all():
        # Of the cuts with fewest errors, the middle one.
        levels = np.unique(values)
        cuts = np.append((levels[1:] + levels[:-1]) / 2, levels[-1] + 1)
        hit, quiet = np.sort(values[toxic]), np.sort(values[~toxic])
        errors = np.searchsorted(hit, cuts) + len(quiet) - np.searchsorted(quiet, cuts)
        fewest = np.flatnonzero(errors == errors.min())
        lexicon.cut = float(cuts[fewest[len(fewest) // 2]])
    else:
        lexicon.cut = np.inf
    return lexicon


def learn_lexicon(documents: DataFrame, labels: DataFrame, learn: Column, per_label: int = 12_000) -> Lexicon:
    """Learn from at most ``per_label`` labelled documents of each kind (by hash of doc_id).

    ``labels`` has doc_id and toxic (1 or 0; rows with null are left out), of which those where ``learn`` holds
    are used: three quarters for the words, a quarter for the calibration.
    """
    known = labels.select("doc_id", "toxic").where(learn & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    kinds = [known.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for t in (0, 1)]
    chosen = kinds[0].unionByName(kinds[1]).withColumn("apart", F.pmod(F.xxhash64("doc_id", F.lit("apart")), F.lit(4)) == 0)
    sample = documents.select(F.col("doc_id").cast("bigint"), "text").join(F.broadcast(chosen), "doc_id").select(
        "text", F.col("toxic").cast("int"), "apart"
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = words_of(text_bytes(batch.column("text")), breaks=BREAKS)
            toxic = batch.column("toxic").to_numpy() == 1
            held = [distinct_sorted(h) for h in np.split(words.hashes, words.first[1:-1])]
            keys, back = np.unique(np.concatenate(held), return_inverse=True)
            weight = np.repeat(toxic, [len(h) for h in held])
            all_, bad = np.bincount(back, minlength=len(keys)), np.bincount(back, weight, len(keys)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"hash": keys.view(np.int64), "toxic": bad, "other": all_ - bad})

    learned = sample.where(~F.col("apart"))
    sizes = {r["toxic"]: r["count"] for r in learned.groupBy("toxic").count().collect()}
    n_toxic, n_other = sizes.get(1, 0), sizes.get(0, 0)
    # A word that is no more usual in toxic documents than in others cannot score above zero.
    counts = (
        learned.select("text", "toxic").mapInArrow(count, "hash bigint, toxic bigint, other bigint")
        .groupBy("hash").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where((F.col("toxic") >= 3) & (F.col("toxic") * n_other > F.col("other") * n_toxic)).toPandas()
    )
    lexicon = fit_words(
        counts["toxic"].to_numpy(float), counts["other"].to_numpy(float), n_toxic, n_other,
        counts["hash"].to_numpy(np.int64).view(np.uint64),
    )

    def apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = words_of(text_bytes(batch.column("text")), breaks=BREAKS)
            yield pa.RecordBatch.from_pydict({
                "scores": pa.array([[x[2] for x in s] for s in documents_segments(words, lexicon)], pa.list_(pa.float64())),
                "n": words.counts, "toxic": batch.column("toxic"),
            })

    tried = sample.where("apart").select("text", "toxic").mapInArrow(apart, "scores array<double>, n bigint, toxic int")
    return calibrate(lexicon, [([(0, 0, s) for s in r["scores"]], r["n"], r["toxic"] == 1) for r in tried.collect()])


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id, score (0 to 1; 0.5 at the learned cut) and the passages found in every document.

    A passage is its first word, its end (in words: runs of letters and digits)
    and its score. Null and empty texts have none and score lowest.
    """
    passage = "array<struct<first:bigint,end:bigint,score:double>>"
    kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = words_of(text_bytes(batch.column("text")), breaks=BREAKS)
            found = documents_segments(words, lexicon)
            evidence = np.array([lexicon.evidence(s, n) for s, n in zip(found, words.counts.tolist())])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(1 / (1 + np.exp(np.clip(lexicon.cut - evidence, -30, 30)))),
                pa.array([[{"first": a, "end": b, "score": c} for a, b, c in s] for s in found], kind),
            ], ["doc_id", "score", "passages"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        score, f"doc_id bigint, score double, passages {passage}"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    lexicon = learn_lexicon(documents, spark.read.parquet(f"{folder}/labels.parquet"), remainder(5) != 0)
    return score_toxicity(documents, lexicon).select(
        "doc_id", F.coalesce(remainder(5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("passages").alias("n_passages"),
    )
