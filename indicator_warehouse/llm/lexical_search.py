"""Ranked lexical search with range-maximum tables.

Documents are indexed in blocks. For every searched term a block lists the documents
that hold it, each with its impact: what the term adds to the document's score. A
sparse table over the impacts tells the highest one in any stretch of a list at
once. Summed over a query's terms, these maxima bound the score of every
document in an interval of the block. The search opens the interval with the
highest bound first, scores the document with its largest impact, and goes on with
the intervals before and after it, until no bound reaches the k-th best score.

Scores are whole numbers: weights and impacts are computed as in :func:`weights`
and :func:`impacts`, so results do not depend on how documents are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_warehouse.llm.batches import distinct_sorted, text_bytes, text_slices, words_of
from indicator_warehouse.llm.stored import find, written

#: Bytes between terms: ASCII other than letters and digits.
BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Queries answered in one pass over the documents, which bounds what every task is sent.
QUERIES = 5000
#: About how many postings a block holds.
POSTINGS = 400_000
#: Intervals opened at once, at first; the number doubles while a search goes on.
OPENED = 16


def weights(n_documents: int, holding: np.ndarray) -> np.ndarray:
    """A term's weight: a thousand times the logarithm of its rarity, floored."""
    return np.floor(1000 * np.log((2 * n_documents + 2) / (2 * holding + 1))).astype(np.int64)


def impacts(weight: np.ndarray, times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term found so many ``times`` adds to the score of a document of relative ``length``."""
    return weight * (1_000_000_000 * times // (1000 * times + 8 * length))


class Index:
    """The posting lists of one block: sorted by term, then by document."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impact: np.ndarray, n_docs: int) -> None:
        self.keys, self.docs, self.impact, self.n_docs = terms.astype(np.int64) * n_docs + docs, docs, impact, n_docs
        longest = int(np.bincount(terms).max()) if len(terms) else 0
        levels = max(longest, 1).bit_length()
        #: Row k holds, for each posting, where the highest impact of the 2 ** k postings from there on lies.
        self.highest = np.zeros((levels, len(terms)), np.int32)
        self.highest[0] = np.arange(len(terms))
        for k in range(1, levels):
            half, n = 1 << (k - 1), len(terms) - (1 << k) + 1
            one, other = self.highest[k - 1, :n], self.highest[k - 1, half: half + n]
            self.highest[k, :n] = np.where(impact[one] >= impact[other], one, other)
        self.level = np.frompyfunc(int.bit_length, 1, 1)(np.arange(longest + 1)).astype(np.int64) - 1

    def bounds(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest possible score in intervals given as stretches of each term's list, and the document to split at."""
        size = right - left
        level = self.level[size]
        held = size > 0
        level, at, end = np.where(held, level, 0), np.where(held, left, 0), np.where(held, right, 1)
        one, other = self.highest[level, at], self.highest[level, end - (1 << level)]
        first = self.impact[one] >= self.impact[other]
        top = np.where(first, one, other)
        value = np.where(held, self.impact[top], 0)
        row = np.arange(len(value))
        return value.sum(1), self.docs[top[row, value.argmax(1)]]

    def search(self, terms: np.ndarray, ids: np.ndarray, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """The ``k`` best (-score, doc_id) of the block's documents and those found before."""
        if not len(self.keys):
            return best
        lists = np.searchsorted(self.keys, np.stack([terms, terms + 1]) * self.n_docs)
        used = lists[1] > lists[0]
        terms, left, right = terms[used], lists[0][None, used], lists[1][None, used]
        if not len(terms):
            return best
        bound, split = self.bounds(left, right)
        first, opened = np.zeros(1, np.int64), OPENED
        while len(bound):
            # An interval that can only equal the k-th best is of use if it starts at a smaller id.
            least, last = (-best[-1][0], best[-1][1]) if len(best) == k else (0, 0)
            alive = np.flatnonzero((bound > least) | ((bound == least) & (ids[first] < last)))
            if not len(alive):
                break
            order = alive[np.argsort(-bound[alive], kind="stable")]
            now, later = order[:opened], order[opened:]
            opened *= 2
            place = terms * self.n_docs + split[now, None]
            at = np.searchsorted(self.keys, place)
            there = self.keys[np.minimum(at, len(self.keys) - 1)] == place
            score = np.where(there, self.impact[np.minimum(at, len(self.keys) - 1)], 0).sum(1)
            reached = score >= max(least, 1)
            best = sorted([*best, *zip((-score[reached]).tolist(), ids[split[now][reached]].tolist())])[:k]
            lefts = np.concatenate([left[now], at + there])
            rights = np.concatenate([at, right[now]])
            firsts = np.concatenate([first[now], np.minimum(split[now] + 1, self.n_docs - 1)])
            new_bound, new_split = self.bounds(lefts, rights)
            left, right = np.concatenate([left[later], lefts]), np.concatenate([right[later], rights])
            bound, split = np.concatenate([bound[later], new_bound]), np.concatenate([split[later], new_split])
            first = np.concatenate([first[later], firsts])
        return best


BLOCKS = "ids binary, lengths binary, terms binary, docs binary, times binary, documents bigint, length bigint, " \
         "held array<int>, holding array<bigint>"


def index_blocks(documents: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Blocks of posting lists for the ``wanted`` term hashes (sorted), with the counts behind the weights."""
    shared = documents.sparkSession.sparkContext.broadcast(wanted)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        maybe = np.zeros(1 << 16, bool)
        maybe[wanted >> np.uint64(48)] = True
        held: list[tuple] = []

        def block() -> pa.RecordBatch:
            ids, lengths, doc, term, times = (np.concatenate(c) for c in zip(*held))
            start = np.cumsum([0, *[len(h[0]) for h in held[:-1]]])
            doc = doc + np.repeat(start, [len(h[2]) for h in held])
            counted = len(lengths), int(lengths.sum())
            # Documents by id, so that of equal scores the smaller id is met first.
            order = np.argsort(ids, kind="stable")
            rank = np.empty_like(order)
            rank[order] = np.arange(len(order))
            doc = rank[doc]
            posts = np.lexsort((doc, term))
            terms, holding = np.unique(term, return_counts=True)
            columns = ids[order], lengths[order], term[posts].astype(np.int32), doc[posts].astype(np.int32), times[posts]
            return pa.RecordBatch.from_arrays(
                [*[pa.array([c.tobytes()], pa.binary()) for c in columns], pa.array([counted[0]]), pa.array([counted[1]]),
                 pa.array([terms], pa.list_(pa.int32())), pa.array([holding], pa.list_(pa.int64()))],
                ["ids", "lengths", "terms", "docs", "times", "documents", "length", "held", "holding"],
            )

        size = 0
        for batch in text_slices(batches):
            words = words_of(text_bytes(batch.column("text")), breaks=BREAKS)
            full = np.flatnonzero(words.counts)
            number = np.cumsum(words.counts > 0) - 1
            at = np.flatnonzero(maybe[words.hashes >> np.uint64(48)])
            place, there = find(wanted, words.hashes[at])
            key, times = np.unique(number[words.doc[at[there]]] * max(len(wanted), 1) + place[there], return_counts=True)
            doc, term = np.divmod(key, max(len(wanted), 1))
            held.append((batch.column("doc_id").to_numpy()[full], words.counts[full].astype(np.int64), doc, term, times.astype(np.int64)))
            size += len(key)
            if size > POSTINGS:
                yield block()
                held, size = [], 0
        if held:
            yield block()

    return written(documents.mapInArrow(index, BLOCKS), "postings")


def search_block(documents: DataFrame, queries: list[np.ndarray], k: int) -> DataFrame:
    """(query, doc_id, score): the ``k`` best documents of every task for each query, given as term hashes."""
    wanted = distinct_sorted(np.concatenate([np.zeros(0, np.uint64), *queries]))
    blocks = index_blocks(documents, wanted)
    total = blocks.agg(F.sum("documents"), F.sum("length")).first()
    n_documents, length = total[0] or 0, total[1] or 1
    # At most one row per wanted term.
    holding = np.zeros(len(wanted), np.int64)
    for row in blocks.select(F.inline(F.arrays_zip("held", "holding"))).groupBy("held").agg(F.sum("holding")).collect():
        holding[row[0]] = row[1]
    shared = documents.sparkSession.sparkContext.broadcast(
        (weights(n_documents, holding), [np.searchsorted(wanted, q) for q in queries])
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, asked = shared.value
        best: list[list] = [[] for _ in asked]
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths, times = (np.frombuffer(row[c], np.int64) for c in ("ids", "lengths", "times"))
                terms, docs = (np.frombuffer(row[c], np.int32) for c in ("terms", "docs"))
                relative = 10 + 90 * lengths * n_documents // length
                index = Index(terms, docs, impacts(weight[terms], times, relative[docs]), len(ids))
                best = [index.search(q, ids, found, k) for q, found in zip(asked, best)]
        found = [(q, doc, -score) for q, each in enumerate(best) for score, doc in each]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in (zip(*found) if found else ((), (), ()))], ["query", "doc_id", "score"]
        )

    return blocks.select("ids", "lengths", "terms", "docs", "times").mapInArrow(search, "query bigint, doc_id bigint, score bigint")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for every item: item_id, rank (from 1), doc_id and score.

    ``items`` has item_id and text. Terms are runs of letters, digits and characters
    beyond ASCII, A-Z lower-cased; each counts once in an item. Documents without a
    common term are left out, so an item without terms gives no rows. Equal scores are ranked
    by doc_id. Equal items are answered once; items that share an id but not a
    text are answered each. Documents with a null doc_id take no part.
    """
    spark = documents.sparkSession
    held = documents.select(F.col("doc_id").cast("bigint"), "text").where(F.col("doc_id").isNotNull())
    rows, out = items.select("item_id", "text").distinct().toLocalIterator(), None
    while asked := list(islice(rows, QUERIES)):
        words = words_of(text_bytes(pa.array([r["text"] for r in asked], pa.string())), breaks=BREAKS)
        queries = [distinct_sorted(h) for h in np.split(words.hashes, words.first[1:-1])]
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(asked)], f"query bigint, item_id {items.schema['item_id'].dataType.simpleString()}")
        found = search_block(held, queries, k).selectExpr(
            "query", "row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id) AS rank", "doc_id", "score"
        ).where(F.col("rank") <= k)
        found = found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        out = found if out is None else out.unionByName(found)
    return out if out is not None else spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by its words."""
    return rank_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
