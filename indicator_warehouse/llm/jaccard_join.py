"""Link documents whose sets of word n-grams overlap, by vertical partitioning.

All n-grams have one global order, that of their hashes. It is cut into
fragments, and every document's set with it. Two sets that differ in at most d
n-grams cannot differ in each of d + 1 fragments, so documents to compare are
those with an equal fragment, for as many fragments as their size demands. Their
overlaps are counted fragment by fragment and summed per pair.

Only links between different sets are sought: documents with equal sets form a
class with one representative. An n-gram that one class alone has cannot be part
of an overlap, so a document whose other n-grams are too few for any link is left
out at once: most documents are, also those that merely share a passage. Within a
group that shares a fragment, members are compared with one of them; only where
that leaves the group in several components are links sought across these, among
members that differ from the pivot in the same way. A large group of near copies
thus costs about one comparison per member, yet no link that joins components is
lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicator_warehouse.llm.batches import SMALL_SLICE, Words, distinct_sorted, mix, text_bytes, text_slices, windows, words_of
from indicator_warehouse.llm.components import components
from indicator_warehouse.llm.stored import array_folder, by_shard, find, id_filter, mapped, save_array, scratch, written

#: Independent cuts tried for sets that leave fragments empty, before falling back on single n-grams.
CUTS = 3
#: Keys a task holds before it sends them on.
HELD = 1_000_000
#: N-grams per shard when those that several documents have are sought.
SHARD_KEYS = 4_000_000
#: Fragments in which the overlap of a pair is counted.
PARTS = 8


def shingles(words: Words, size: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of every text; a shorter text's whole word sequence is its only one."""
    hashes, at = windows(words, size)
    cuts = np.searchsorted(words.doc[at], np.arange(len(words.counts) + 1)).tolist()
    out = [distinct_sorted(hashes[s:e]) for s, e in zip(cuts, cuts[1:])]
    first = words.first
    for i in np.flatnonzero((words.counts > 0) & (words.counts < size)).tolist():
        own = np.uint64(words.counts[i])
        for h in words.hashes[first[i]: first[i + 1]].tolist():
            own = mix(np.array([own ^ np.uint64(h)]) + np.uint64(1))[0]
        out[i] = np.array([own])
    return out


def size_classes(n: int, share: tuple[int, int]) -> Iterator[tuple[int, int]]:
    """(number, largest size) of the size classes in which a set of n may have partners.

    Classes grow by half; partners differ in size by less, so they meet in the class of the larger.
    """
    kept, whole = share
    low, number = 1, 0
    while True:
        after = max(low + 1, low * 3 // 2)
        if low <= n * whole // kept and n < after:
            yield number, after - 1
        if low > n * whole // kept:
            return
        low, number = after, number + 1


def signatures(grams: np.ndarray, share: tuple[int, int]) -> np.ndarray:
    """Keys of which two sets that overlap by ``share`` have at least one in common."""
    kept, whole = share
    n, out = len(grams), []
    for number, largest in size_classes(n, share):
        # Most n-grams two sets can differ in: by the class, and by this set's own size.
        apart = 2 * largest * (whole - kept) // (whole + kept)
        own = min(apart, n * (whole - kept) // kept)
        fragments = apart + 1 + apart // 20
        for cut in range(CUTS):
            order = grams if not cut else np.sort(mix(grams + np.uint64(cut)))
            fragment = ((order >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
            first = np.flatnonzero(np.concatenate(([True], fragment[1:] != fragment[:-1])))
            content = np.add.reduceat(mix(order ^ np.uint64(0xA5A5)), first)
            out.append(mix(content ^ mix(fragment[first] + np.uint64((number * CUTS + cut + 1) << 40))))
            # Fragments empty in both sets are equal too but tell nothing: unless the others
            # outnumber the differences, another cut is needed.
            if len(first) > own:
                break
        else:
            prefix = grams[: n - -(-n * kept // whole) + 1]
            out.append(mix(prefix + np.uint64(0x5EED)))
    return np.concatenate(out)


def set_key(grams: np.ndarray) -> int:
    """The same for equal sets, and different otherwise but for a chance of one in 2**64."""
    return int(mix(np.array([mix(grams).sum() + np.uint64(len(grams))])).view(np.int64)[0])


def whole_sets(documents: DataFrame, size: int) -> DataFrame:
    """doc, n (n-grams) and key of its whole set, for every document; sets are equal where their keys are."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=SMALL_SLICE):
            sets = shingles(words_of(text_bytes(batch.column("text"))), size)
            key = [set_key(g) if len(g) else None for g in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(g) for g in sets], pa.int64()), pa.array(key, pa.int64())], ["doc", "n", "key"]
            )

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(work, "doc bigint, n bigint, key bigint")


def sets_of(
    batches: Iterator[pa.RecordBatch], among: Callable[[np.ndarray], np.ndarray], size: int
) -> Iterator[list[np.ndarray]]:
    """The n-gram sets of the documents that are ``among`` those wanted, slice by slice."""
    for batch in text_slices((b.filter(pa.array(among(b.column("doc_id").to_numpy()))) for b in batches), size=SMALL_SLICE):
        if batch.num_rows:
            yield shingles(words_of(text_bytes(batch.column("text"))), size)


def repeated_grams(
    texts: DataFrame, among: Callable[[np.ndarray], np.ndarray], grams: int, size: int
) -> Callable[[np.ndarray], np.ndarray]:
    """A function for use in tasks that tells which n-grams more than one document has.

    Tasks send four bytes of each n-gram, without its document, in one block per
    shard. Now and then two different n-grams agree in these, which only keeps a
    document too many. The shards grow in number with ``grams``, the n-grams of all
    sets, and not in size.
    """
    shards = np.uint64(grams // SHARD_KEYS + 1)
    half, folder = np.uint64(32), array_folder(texts.sparkSession, "repeated-grams")

    def sharded(keys: np.ndarray) -> np.ndarray:
        """The shard in the upper half, by the key's upper half, and the key's lower half."""
        return (((keys >> half) * shards) & ~np.uint64(2**32 - 1)) | (keys & np.uint64(2**32 - 1))

    def blocks(keys: list[np.ndarray]) -> pa.RecordBatch:
        held = np.sort(sharded(np.concatenate(keys)))
        held = held[np.concatenate(([True, True], held[2:] != held[:-2]))[: len(held)]]  # two tell as much as many
        first = np.flatnonzero(np.concatenate(([True], np.diff(held >> half) > 0)))
        low = held.astype(np.uint32)
        parts = [low[s:e].tobytes() for s, e in zip(first.tolist(), [*first[1:].tolist(), len(low)])]
        return pa.RecordBatch.from_arrays([pa.array((held[first] >> half).astype(np.int64)), pa.array(parts, pa.binary())], ["shard", "keys"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, held = [], 0
        for sets in sets_of(batches, among, size):
            keys += sets
            held += sum(map(len, sets))
            if held > HELD:
                yield blocks(keys)
                keys, held = [], 0
        if held:
            yield blocks(keys)

    def store(rows: pa.Table) -> pa.Table:
        held = np.sort(np.frombuffer(b"".join(rows.column("keys").to_pylist()), np.uint32))
        save_array(folder, f"keys-{rows.column('shard')[0].as_py()}", distinct_sorted(held[1:][held[1:] == held[:-1]]))
        return rows.select(["shard"]).slice(0, 1)

    with scratch(texts.sparkSession):
        by_shard(texts.mapInArrow(send, "shard bigint, keys binary"), store, "shard bigint").write.format("noop").mode("overwrite").save()

    def repeated(keys: np.ndarray) -> np.ndarray:
        held = sharded(keys)
        order = np.argsort(held)
        held, out = held[order], np.zeros(len(keys), bool)
        first = np.flatnonzero(np.concatenate(([True], np.diff(held >> half) > 0))) if len(held) else []
        for s, e in zip(first, [*first[1:], len(held)]):
            out[order[s:e]] = find(mapped(folder, f"keys-{held[s] >> half}"), held[s:e].astype(np.uint32))[1]
        return out

    return repeated


def linkable_sets(documents: DataFrame, chosen: DataFrame, size: int, share: tuple[int, int]) -> DataFrame:
    """node, n and fragments of the sets that have enough n-grams in common with others for a link.

    The ``chosen`` (doc, n) name one document for each set. node is the set's key, and
    fragments holds the set in the global order of n-grams, cut at the same places for every document.
    """
    kept, whole = share
    texts = documents.select(F.col("doc_id").cast("bigint"), "text").where(F.col("doc_id").isNotNull())
    among = id_filter(chosen.select("doc"))
    repeated = repeated_grams(texts, among, chosen.agg(F.sum("n")).first()[0] or 0, size)
    borders = np.array([k * (2**64 // PARTS) for k in range(1, PARTS)], np.uint64)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in sets_of(batches, among, size):
            n = np.array([len(grams) for grams in sets])
            common = np.bincount(np.repeat(np.arange(len(n)), n), repeated(np.concatenate(sets)), len(n))
            held = np.flatnonzero((n > 0) & (common * whole >= n * kept))
            if not len(held):
                continue
            grams = [sets[i] for i in held.tolist()]
            sizes = np.concatenate([np.diff([0, *np.searchsorted(g, borders), len(g)]) for g in grams])
            fragments = pa.ListArray.from_arrays(
                pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(np.concatenate(grams).view(np.int64))
            )
            fragments = pa.ListArray.from_arrays(pa.array(np.arange(0, len(sizes) + 1, PARTS), pa.int32()), fragments)
            yield pa.RecordBatch.from_arrays([pa.array([set_key(g) for g in grams]), pa.array(n[held]), fragments], ["node", "n", "fragments"])

    return texts.mapInArrow(work, "node bigint, n bigint, fragments array<array<bigint>>").dropDuplicates(["node"])


def describe(sets: DataFrame, share: tuple[int, int]) -> DataFrame:
    """(node, key, pivot) for every signature of the sets.

    A task pairs sets of its own that share a signature: only the first keeps its row
    open (no pivot) to meet other tasks' sets. So however many sets share a
    signature, each task sends one.
    """

    def paired(nodes: list[np.ndarray], keys: list[np.ndarray]) -> pa.RecordBatch:
        key, node = np.concatenate(keys), np.concatenate(nodes)
        order = np.argsort(key, kind="stable")
        key, node = key[order], node[order]
        opens = np.concatenate(([True], key[1:] != key[:-1]))
        pivot = node[np.flatnonzero(opens)[np.cumsum(opens) - 1]]
        keep = opens | (node != pivot)
        return pa.RecordBatch.from_arrays(
            [pa.array(node[keep]), pa.array(key[keep].view(np.int64)), pa.array(pivot[keep], mask=opens[keep])], ["node", "key", "pivot"]
        )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, keys, held = [], [], 0
        for batch in batches:
            for node, grams in zip(batch.column("node").to_pylist(), batch.column("grams")):
                keys.append(signatures(grams.values.to_numpy().view(np.uint64), share))
                nodes.append(np.full(len(keys[-1]), node))
                held += len(keys[-1])
                if held > HELD:
                    yield paired(nodes, keys)
                    nodes, keys, held = [], [], 0
        if nodes:
            yield paired(nodes, keys)

    return sets.select("node", F.flatten("fragments").alias("grams")).mapInArrow(work, "node bigint, key bigint, pivot bigint")


def meet(open_rows: DataFrame) -> DataFrame:
    """(node, key, pivot) for all but the first set of every key, in one pass over sorted rows."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, pivot = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            key, node = batch.column("key").to_numpy(), batch.column("node").to_numpy()
            opens = np.concatenate(([key[0] != last], key[1:] != key[:-1]))
            firsts = node[opens]
            at = np.cumsum(opens) - 1
            pivots = np.where(at < 0, pivot if pivot is not None else 0, firsts[np.maximum(at, 0)] if len(firsts) else 0)
            last, pivot = key[-1], pivots[-1]
            keep = node != pivots
            yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (node, key, pivots)], ["node", "key", "pivot"])

    return open_rows.select("key", "node").repartition("key").sortWithinPartitions("key", "node").mapInArrow(
        work, "node bigint, key bigint, pivot bigint"
    )


def side(table: DataFrame, name: str, *columns: str) -> DataFrame:
    """The table's node and columns under names of one side of a pair."""
    return table.select(F.col("node").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])


def linked(pairs: DataFrame, sets: DataFrame, share: tuple[int, int]) -> DataFrame:
    """Those of the pairs (a, b) whose sets overlap by ``share``.

    Each pair's overlap is counted apart in every fragment of the n-gram order, then summed.
    A quarter of the order goes first: pairs that merely have a passage in common differ there
    in more n-grams than two linked sets do in all, and their other fragments are never sent.
    """
    kept, whole = share
    with scratch(sets.sparkSession) as held:
        pairs = written(
            pairs.join(side(sets, "a", "n"), "a").join(side(sets, "b", "n"), "b")
            .where(F.least("n_a", "n_b") * whole >= F.greatest("n_a", "n_b") * kept)
            .withColumn("before", F.lit(0).cast("bigint")), "pairs", held,
        )
        apart = F.size("grams_a") + F.size("grams_b") - 2 * F.size(F.array_intersect("grams_a", "grams_b"))
        for first, count in ((1, PARTS // 4), (PARTS // 4 + 1, PARTS - PARTS // 4)):
            parts = sets.select("node", F.posexplode(F.slice("fragments", first, count)).alias("part", "grams"))
            pairs = written(
                pairs.join(side(parts, "a", "part", "grams").withColumnRenamed("part_a", "part"), "a")
                .join(side(parts, "b", "part", "grams").withColumnRenamed("part_b", "part"), ["b", "part"])
                .groupBy("a", "b", "n_a", "n_b", "before").agg(F.sum(apart).alias("apart"))
                .select("a", "b", "n_a", "n_b", (F.col("before") + F.col("apart")).alias("before"))
                .where(F.col("before") * (whole + kept) <= (F.col("n_a") + F.col("n_b")) * (whole - kept)), "pairs", held,
            )
        return written(pairs.select("a", "b"), "linked-pairs")


def close_pairs(stars: DataFrame, sets: DataFrame, share: tuple[int, int]) -> tuple[DataFrame, DataFrame]:
    """Links to pivots, and how members differ from them, for groups given as (pivot, node).

    Returns (a, b) links, and (pivot, node, n, far, apart) for :func:`rare_partners`: apart
    holds the n-grams that only one of pivot and member has, and far is their number.
    """
    kept, whole = share
    whole_sets = sets.select("node", "n", F.flatten("fragments").alias("grams"))
    pivots = whole_sets.select(F.col("node").alias("pivot"), F.col("grams").alias("of_pivot"), F.col("n").alias("n_pivot"))
    apart = F.concat(F.array_except("grams", "of_pivot"), F.array_except("of_pivot", "grams"))
    differing = written(
        stars.join(whole_sets, "node").join(pivots, "pivot").withColumn("apart", apart).select(
            "pivot", "node", "n", "n_pivot", F.size("apart").alias("far"), "apart"
        ),
        "differences",
    )
    links = differing.where(F.col("far") * (whole + kept) <= (F.col("n") + F.col("n_pivot")) * (whole - kept))
    return links.select(F.col("pivot").alias("a"), F.col("node").alias("b")), differing


def rare_partners(differing: DataFrame, place: DataFrame, share: tuple[int, int]) -> DataFrame:
    """Pairs (a, b) of members in different components that may link, by their rarest differences.

    Two members that differ from each other in few n-grams, but not both from the
    pivot, must share many of their differences from it. So they share one among the
    rarest of each, which near copies with edits of their own do not: of a large
    group of these, hardly any pairs are left.
    """
    kept, whole = share
    columns = ["pivot", "node", "n", "far"]
    each = differing.select(*columns, F.explode("apart").alias("gram"))
    often = each.groupBy("pivot", "gram").agg(F.count("*").alias("often"))
    # Partners share all but so many of a member's differences, hence one of its first. Written, so that
    # the shuffled differences can go before the rest starts.
    with scratch(differing.sparkSession):
        held = written(each.join(often, ["pivot", "gram"]).selectExpr(
            *columns, "row_number() OVER (PARTITION BY pivot, node ORDER BY often, gram) - 1 AS place", "gram", "often"
        ).where(f"often > 1 AND place <= floor(n * {whole - kept} / {kept})").drop("often"), "ordered-differences")
    held = held.join(place, "node", "left").withColumn("component", F.coalesce("component", "node"))
    # Members that are in one component already need no comparison: near copies that all link to their
    # pivot share its own edits, and are left out here before they meet.
    together = Window.partitionBy("pivot", "gram")
    held = held.withColumns({"least": F.min("component").over(together), "most": F.max("component").over(together)}).where(
        "least < most"
    ).drop("least", "most")
    columns = ["n", "far", "place", "component"]
    one = side(held, "a", "pivot", "gram", *columns).withColumnsRenamed({"pivot_a": "pivot", "gram_a": "gram"})
    other = side(held, "b", "pivot", "gram", *columns).withColumnsRenamed({"pivot_b": "pivot", "gram_b": "gram"})
    # Differences that a linked pair shares at least: the first such one has no more than the rest before it.
    shared = f"ceil((far_a + far_b - floor((n_a + n_b) * {whole - kept} / {whole + kept})) / 2)"
    return one.join(other, ["pivot", "gram"]).where(
        f"a < b AND component_a <> component_b AND place_a <= far_a - {shared} AND place_b <= far_b - {shared}"
    ).select("a", "b").distinct()


def across(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """The pairs (a, b) whose two nodes are not in one component."""
    a, b = (found.select(F.col("node").alias(x), F.col("component").alias(f"component_{x}")) for x in "ab")
    return pairs.join(a, "a", "left").join(b, "b", "left").where(F.coalesce("component_a", "a") != F.coalesce("component_b", "b"))


def set_components(sets: DataFrame, share: tuple[int, int]) -> DataFrame:
    """node and component (its smallest node) of all sets that link with another."""
    described = written(describe(sets, share), "signatures")
    shared = described.where("pivot IS NOT NULL").unionByName(meet(described.where("pivot IS NULL")))
    groups = written(shared.select("key", F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")), "fragment-groups")
    tried = groups.select("a", "b").distinct()
    # A near copy shares fragments with many others: first it is compared with the lowest of them alone,
    # then with those that this has not put into its component.
    links = linked(tried.groupBy("b").agg(F.min("a").alias("a")), sets, share)
    found = written(components(links), "components")
    links = written(links.unionByName(linked(across(tried, found).select("a", "b"), sets, share)), "found-links")
    found = written(components(links), "components")

    # Groups that this leaves in several components: look for links across these.
    split = across(groups, found).select("key").distinct()
    members = groups.join(split, "key").select("key", F.explode(F.array("a", "b")).alias("node")).distinct()
    # The one pair of a group of two has been compared.
    pivots = members.groupBy("key").agg(F.min("node").alias("pivot"), F.count("*").alias("held")).where("held > 2")
    stars = written(members.join(pivots, "key").where("node <> pivot").select("pivot", "node").distinct(), "stars")
    near, differing = close_pairs(stars, sets, share)
    links = written(links.unionByName(near), "found-links")
    found = written(components(links), "components")
    return components(links.unionByName(linked(rare_partners(differing, found, share), sets, share)))


def jaccard_components(documents: DataFrame, size: int = 5, share: tuple[int, int] = (4, 5)) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Two documents link when their sets of ``size``-word n-grams (A-Z lower-cased)
    have at least ``share`` (a fraction, two thirds or more) of their union in
    common. component_id is the smallest doc_id reached by links. Null and blank
    texts have no n-grams and link with nothing; a null doc_id links with nothing
    either. A repeated doc_id gives a row each time.
    """
    with scratch(documents.sparkSession) as held:
        found = written(whole_sets(documents, size), "whole-sets", held)
        classes = found.where("key IS NOT NULL AND doc IS NOT NULL").groupBy("key").agg(F.min("doc").alias("first"))
        placed = written(found.join(classes, "key", "left"), "classes")
    with scratch(documents.sparkSession) as held:
        # One document stands for all with its set.
        chosen = placed.where("doc = first").select("doc", "n").distinct()
        sets = written(linkable_sets(documents, chosen, size, share), "linkable-sets", held)
        found = written(set_components(sets, share), "components")
    firsts = placed.where("first IS NOT NULL").select("key", "first").distinct()
    least = found.join(firsts, found["node"] == firsts["key"]).groupBy("component").agg(F.min("first").alias("least"))
    found = found.join(least, "component").select(F.col("node").alias("key"), "least")
    return placed.join(found, "key", "left").select(
        F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("least", "first", "doc").alias("component_id")
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by sharing nine tenths of their three-word n-grams."""
    return jaccard_components(spark.read.parquet(f"{folder}/documents.parquet"), size=3, share=(9, 10))
