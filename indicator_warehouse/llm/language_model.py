"""Score texts by an n-gram model of words with interpolated modified Kneser-Ney smoothing.

Spark counts words and word pairs over all training texts. Each task adds up its
own counts and sends them as sorted runs; each shard's runs are merged into sorted
arrays in the shared folder, which workers map into memory to score texts. The
model thus never passes through the driver and may exceed any machine's memory.

Words are numbered by their place in the sorted vocabulary, so a pair packs into
one 64-bit key. Pairs are dealt to shards by their first word; those of a very
frequent first word are spread over all shards. How often a pair's second word
follows different first words, and what each first word leaves to the shorter
model, is added up from all shards and stored beside the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_warehouse.llm.batches import mix, sums, text_bytes, text_slices, words_of
from indicator_warehouse.llm.quality_ranking import remainder
from indicator_warehouse.llm.stored import array_folder, by_shard, find, mapped, merged, save_array

#: Hash of the token that ends every text.
END = np.uint64(0x5851F42D4C957F2D)
#: Number of the context before a text's first word.
START = np.uint64((1 << 32) - 1)
#: A first word with more than this share of all tokens has its pairs spread over all shards.
FREQUENT = 1e-3
#: Words a task holds before it sends their counts on.
HELD = 4_000_000
BLOCK = "shard bigint, keys binary, counts binary"


def tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice with each text's end token, and the place after each end."""
    words = words_of(text_bytes(batch.column("text")))
    hashes = np.insert(words.hashes, words.first[1:], END)
    return hashes, words.first[1:] + np.arange(1, batch.num_rows + 1)


def counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))[: len(keys)]
    return keys[first], np.diff(np.append(first, len(keys)))


def blocks(shard: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The columns cut by shard, their order kept."""
    order = np.argsort(shard.astype(np.uint16), kind="stable")
    sizes = np.bincount(shard, minlength=1)
    ends = np.cumsum(sizes)
    for s in np.flatnonzero(sizes).tolist():
        part = order[ends[s] - sizes[s]: ends[s]]
        yield s, [c[part] for c in columns]


def runs(table: pa.Table, name: str, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in table.column(name).to_pylist()]


def discounts(often: np.ndarray) -> np.ndarray:
    """What counts of 0, 1, 2 and 3 or more give away, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (float(x) for x in often)
    if min(n1, n2, n3, n4) <= 0:
        return np.array([0, 0.5, 1.0, 1.5])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 1, 2, 3])


def often(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5]


@dataclass
class LanguageModel:
    """Where the arrays are, and the few numbers that describe them."""

    folder: str
    shards: int
    starts: np.ndarray  # number of each shard's first word, and the vocabulary's size
    tokens: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    kinds: int  # distinct pairs
    word_left: float  # probability the word model leaves to unseen words

    def word_shard(self, hashes: np.ndarray) -> np.ndarray:
        return (((hashes >> np.uint64(32)) * np.uint64(self.shards)) >> np.uint64(32)).astype(np.int64)

    def words(self, hashes: np.ndarray, *columns: str) -> tuple[np.ndarray, ...]:
        """Number (or -1) of each of the sorted hashes, and its values in the named arrays (0 if unknown)."""
        number, values = np.full(len(hashes), -1), [np.zeros(len(hashes)) for _ in columns]
        cuts = np.searchsorted(self.word_shard(hashes), np.arange(self.shards + 1))
        for shard in np.flatnonzero(np.diff(cuts)).tolist():
            part = slice(cuts[shard], cuts[shard + 1])
            at, there = find(mapped(self.folder, f"words-{shard}"), hashes[part])
            number[part][there] = self.starts[shard] + at[there]
            for value, name in zip(values, columns):
                value[part][there] = mapped(self.folder, f"{name}-{shard}")[at[there]]
        return number, *values

    def pair_shard(self, keys: np.ndarray, first_count: np.ndarray) -> np.ndarray:
        """Shard of each pair, given how often its first word occurs."""
        first = keys >> np.uint64(32)
        spread = (first == START) | (first_count > FREQUENT * self.tokens)
        return (mix(np.where(spread, keys, first)) % np.uint64(self.shards)).astype(np.int64)

    def pairs(self, keys: np.ndarray, first_count: np.ndarray) -> np.ndarray:
        """How often each of the sorted pairs occurs."""
        out = np.zeros(len(keys))
        for shard, (part, at) in blocks(self.pair_shard(keys, first_count), keys, np.arange(len(keys))):
            place, there = find(mapped(self.folder, f"pairs-{shard}"), part)
            out[at[there]] = mapped(self.folder, f"pair-counts-{shard}")[place[there]]
        return out


def pair_keys(numbers: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Each token's number with that of the token before it."""
    before = np.empty(len(numbers), np.uint64)
    before[1:] = numbers[:-1]
    before[np.concatenate(([0], ends[:-1]))] = START
    return (before << np.uint64(32)) | numbers.astype(np.uint64)


def fit_model(documents: DataFrame) -> LanguageModel:
    """Count and store the model of the words of ``text``; a null text counts as empty."""
    spark = documents.sparkSession
    shards = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 60_000)
    folder = array_folder(spark, "language-model")
    model = LanguageModel(folder, shards, np.zeros(shards + 1, np.int64), 0, np.zeros(4), np.zeros(4), 0, 1.0)
    texts = documents.select("text")

    def sent(keys: list[np.ndarray], shard_of) -> Iterator[pa.RecordBatch]:
        key, count = counted(np.concatenate(keys))
        parts = list(blocks(shard_of(key), key, count.astype(np.uint32)))
        yield pa.RecordBatch.from_pydict({
            "shard": [s for s, _ in parts], "keys": [k.tobytes() for _, (k, _) in parts], "counts": [c.tobytes() for _, (_, c) in parts],
        })

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in text_slices(batches):
            held.append(tokens(batch)[0])
            size += len(held[-1])
            if size > HELD:
                yield from sent(held, model.word_shard)
                held, size = [], 0
        if held:
            yield from sent(held, model.word_shard)

    def store_words(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        words, counts = merged(runs(table, "keys", np.uint64), runs(table, "counts", np.uint32))
        save_array(folder, f"words-{shard}", words)
        save_array(folder, f"counts-{shard}", counts.astype(np.int64))
        return pa.table({"shard": [shard], "size": [len(words)], "tokens": [int(counts.sum(dtype=np.int64))]})

    for row in by_shard(texts.mapInArrow(count_words, BLOCK), store_words, "shard bigint, size bigint, tokens bigint").collect():
        model.starts[row["shard"] + 1] = row["size"]
        model.tokens += row["tokens"]
    model.starts = np.cumsum(model.starts)
    if model.starts[-1] >= int(START):
        raise ValueError("the vocabulary exceeds 32-bit numbers")

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:

        def shard_of(keys: np.ndarray) -> np.ndarray:
            first = (keys >> np.uint64(32)).astype(np.int64)
            frequent = np.zeros(len(keys))
            known = first < int(START)
            shard = np.searchsorted(model.starts, first[known], side="right") - 1
            value = np.empty(len(shard))
            cuts = np.searchsorted(shard, np.arange(shards + 1))  # keys are sorted by first word
            for s in np.flatnonzero(np.diff(cuts)).tolist():
                part = slice(cuts[s], cuts[s + 1])
                value[part] = mapped(folder, f"counts-{s}")[first[known][part] - model.starts[s]]
            frequent[known] = value
            return model.pair_shard(keys, frequent)

        held, size = [], 0
        for batch in text_slices(batches):
            hashes, ends = tokens(batch)
            distinct, back = np.unique(hashes, return_inverse=True)
            held.append(pair_keys(model.words(distinct)[0][back], ends))
            size += len(hashes)
            if size > HELD:
                yield from sent(held, shard_of)
                held, size = [], 0
        if held:
            yield from sent(held, shard_of)

    def store_pairs(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        keys, counts = merged(runs(table, "keys", np.uint64), runs(table, "counts", np.uint32))
        save_array(folder, f"pairs-{shard}", keys)
        save_array(folder, f"pair-counts-{shard}", np.minimum(counts, (1 << 32) - 1).astype(np.uint32))
        return pa.table({"shard": [shard], "kinds": [len(keys)], "often": [often(counts).tolist()]})

    found = by_shard(texts.mapInArrow(count_pairs, BLOCK), store_pairs, "shard bigint, kinds bigint, often array<bigint>").collect()
    model.kinds = sum(r["kinds"] for r in found)
    model.pair_discounts = discounts(sum((np.array(r["often"]) for r in found), np.zeros(4)))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of each pair shard: first words with what they leave, second words with their number of first words."""
        for batch in batches:
            for pair_shard in batch.column("id").to_pylist():
                keys = np.asarray(mapped(folder, f"pairs-{pair_shard}"))
                if not len(keys):
                    continue
                taken = model.pair_discounts[np.minimum(np.asarray(mapped(folder, f"pair-counts-{pair_shard}")), 3)]
                first = keys >> np.uint64(32)
                opens = np.flatnonzero(np.concatenate(([True], first[1:] != first[:-1])))
                left = np.add.reduceat(taken, opens)
                second, kinds = counted(keys & np.uint64(START))
                for kind, number, value in (("left", first[opens], left), ("kinds", second, kinds.astype(float))):
                    shard = np.minimum(np.searchsorted(model.starts, number.astype(np.int64), side="right") - 1, shards)
                    for s, (k, v) in blocks(shard, number, value.astype(np.float32)):
                        yield pa.RecordBatch.from_pydict({"shard": [s], "kind": [kind], "keys": [k.astype(np.uint32).tobytes()], "counts": [v.tobytes()]})

    def store_gathered(table: pa.Table) -> pa.Table:
        shard, kinds = table.column("shard")[0].as_py(), table.column("kind").to_pylist()
        size = int(model.starts[shard + 1] - model.starts[shard]) if shard < shards else 1
        start = int(model.starts[shard]) if shard < shards else int(START)
        values = {"left": np.zeros(size), "kinds": np.zeros(size)}
        for kind, keys, value in zip(kinds, runs(table, "keys", np.uint32), runs(table, "counts", np.float32)):
            values[kind][keys.astype(np.int64) - start] += value
        for kind, value in values.items():
            save_array(folder, f"{kind}-{shard}", value.astype(np.float32))
        return pa.table({"often": [often(values["kinds"]).tolist()], "three": [int((values["kinds"] > 2).sum())]})

    found = by_shard(
        spark.range(0, shards, 1, shards).mapInArrow(gather, "shard bigint, kind string, keys binary, counts binary"),
        store_gathered, "often array<bigint>, three bigint",
    ).collect()
    seen = sum((np.array(r["often"]) for r in found), np.zeros(4))
    model.word_discounts = discounts(seen)
    given = model.word_discounts[1:] @ [seen[0], seen[1], sum(r["three"] for r in found)]
    model.word_left = float(given / model.kinds) if model.kinds else 1.0
    return model


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Log10 probability of every text under the model and under single-word frequencies.

    Returns doc_id, n_tokens (words and the end), n_known (tokens seen in
    training), base_score (word frequencies with half a count added to each) and
    score. A null or empty text is its end token alone.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = int(model.starts[-1])
        for batch in text_slices(batches):
            hashes, ends = tokens(batch)
            distinct, back = np.unique(hashes, return_inverse=True)
            number, count, kinds, left = model.words(distinct, "counts", "kinds", "left")
            base = np.log10((count + 0.5) / (model.tokens + 0.5 * (size + 1)))
            own = np.maximum(kinds - model.word_discounts[np.minimum(kinds, 3).astype(np.int64)], 0)
            word = own / max(model.kinds, 1) + model.word_left / (size + 1)
            texts = len(ends)
            doc = np.repeat(np.arange(texts), np.diff(ends, prepend=0))
            starts = np.concatenate(([0], ends[:-1]))

            def before(values: np.ndarray, first: float) -> np.ndarray:
                out = np.roll(values[back], 1)
                out[starts] = first
                return out

            total = before(count, float(np.asarray(model.words(np.array([END]), "counts")[1])[0]))
            opening = mapped(model.folder, f"left-{model.shards}")
            rest = before(left, float(opening[0]) if len(opening) else 0.0)
            known = np.flatnonzero((total > 0) & (before(number, 0) >= 0) & (number[back] >= 0))
            keys = pair_keys(np.maximum(number, 0)[back], ends)[known]
            pair, first, again = np.unique(keys, return_index=True, return_inverse=True)
            times = np.zeros(len(hashes))
            times[known] = model.pairs(pair, total[known][first])[again]
            taken = model.pair_discounts[np.minimum(times, 3).astype(np.int64)]
            with np.errstate(divide="ignore", invalid="ignore"):
                p = np.where(total > 0, (times - taken + rest * word[back]) / total, word[back])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_tokens": np.diff(ends, prepend=0),
                "n_known": sums(count[back] > 0, doc, texts).astype(np.int64),
                "base_score": sums(base[back], doc, texts),
                "score": sums(np.log10(p), doc, texts),
            })

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        score, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learned from four fifths of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(remainder(5) == 1, F.lit(False))
    model = fit_model(documents.where(~held_out))
    return score_texts(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score", "score",
    )
