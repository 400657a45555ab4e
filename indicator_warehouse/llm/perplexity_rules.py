"""Quality rules: plain text rules, then language-specific perplexity bands.

The perplexity comes from an n-gram model of bytes with interpolated modified
Kneser-Ney smoothing, one per language, counted by Spark over all documents and
stored as sorted arrays that workers map into memory, a language's n-grams dealt
to as many of them as their number asks for. Bytes keep the model
small: it grows with the languages' spelling, not with the corpus. Text far
harder to predict than the language's other documents (noise, symbols, foreign
text) lies above the band, text far easier (repeats, templates) below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicator_warehouse.llm.batches import (
    SMALL_SLICE, Bytes, Words, distinct_sorted, mix, sums, text_bytes, text_slices, windows, words_of,
)
from indicator_warehouse.llm.stored import array_folder, by_shard, find, mapped, merged, save_array, scratch, written

#: Bytes in an n-gram.
ORDER = 5
#: About how many n-grams one stored array holds.
PART = 250_000
#: N-grams that a task adds up before it sends them on.
HELD = 1_000_000
#: N-grams are dealt to parts by their remainder of this prime.
SPREAD = 1_000_003
#: Log10 probability of a byte whose n-gram the model lacks.
UNSEEN = -4.0
SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True


def byte_grams(text: Bytes) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ORDER bytes within a text, packed with its first byte lowest, and its text."""
    n = len(text.data) - ORDER + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    held = np.concatenate([text.data, np.zeros(8, np.uint8)])
    grams = np.ndarray((n,), "<u8", held, strides=(1,)) & np.uint64((1 << 8 * ORDER) - 1)
    doc = np.repeat(np.arange(len(text.offsets) - 1), np.diff(text.offsets))
    inside = doc[:n] == doc[ORDER - 1:]
    return grams[inside], doc[:n][inside]


def count_grams(documents: DataFrame) -> DataFrame:
    """lang, gram and count over all texts; each task adds up its own first, HELD at a time."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, (keys, counts) in held.items():
                for at in range(0, len(keys), 100_000):
                    part = slice(at, at + 100_000)
                    yield pa.RecordBatch.from_pydict({
                        "lang": [lang] * len(keys[part]), "gram": keys[part].astype(np.int64), "count": counts[part],
                    })
            held.clear()

        for batch in text_slices(batches, size=SMALL_SLICE):
            grams, doc = byte_grams(text_bytes(batch.column("text")))
            langs, code = np.unique(np.array(batch.column("lang").to_pylist(), object).astype(str), return_inverse=True)
            for i, lang in enumerate(langs.tolist()):
                keys = np.sort(grams[code[doc] == i])
                first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))[: len(keys)]
                keys, counts = keys[first], np.diff(np.append(first, len(keys)))
                before = held.get(lang, (keys[:0], counts[:0]))
                held[lang] = merged([before[0], keys], [before[1], counts])
            if sum(len(keys) for keys, _ in held.values()) > HELD:
                yield from counted()
        yield from counted()

    return (
        documents.select(F.coalesce("lang", F.lit("")).alias("lang"), "text")
        .mapInArrow(count, "lang string, gram bigint, count bigint")
        .groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )


def discounts(counts: DataFrame) -> DataFrame:
    """The three modified Kneser-Ney discounts of each language, from how many
    n-grams occur once, twice, three and four times; 0.5, 1 and 1.5 where too few do."""
    often = [F.count_if(F.col("count") == k).cast("double").alias(f"n{k}") for k in (1, 2, 3, 4)]
    y = F.try_divide(F.col("n1"), F.col("n1") + 2 * F.col("n2"))

    def discount(k: int) -> Column:
        value = k - (k + 1) * y * F.try_divide(F.col(f"n{k + 1}"), F.col(f"n{k}"))
        usable = F.least(*[F.col(f"n{i}") for i in range(1, k + 2)]) > 0
        return F.when(usable, F.greatest(F.least(value, F.lit(float(k))), F.lit(0.1))).otherwise(k / 2).alias(f"d{k}")

    return counts.groupBy("lang").agg(*often).select("lang", discount(1), discount(2), discount(3))


def smoothed(counts: DataFrame, order: int, lower: DataFrame | None) -> DataFrame:
    """lang, gram and probability of each n-gram's last byte after the others."""
    context = Window.partitionBy("lang", F.col("gram").bitwiseAND((1 << 8 * (order - 1)) - 1))
    taken = F.when(F.col("count") == 1, F.col("d1")).when(F.col("count") == 2, F.col("d2")).otherwise(F.col("d3"))
    held = counts.join(discounts(counts), "lang").select(
        "lang", "gram", (F.greatest(F.col("count") - taken, F.lit(0.0)) / F.sum("count").over(context)).alias("own"),
        (F.sum(F.least(taken, F.col("count"))).over(context) / F.sum("count").over(context)).alias("left"),
        F.shiftrightunsigned("gram", 8).alias("shorter"),
    )
    if lower is None:
        return held.select("lang", "gram", (F.col("own") + F.col("left") / 256).alias("p"))
    below = lower.select("lang", F.col("gram").alias("shorter"), F.col("p").alias("p_shorter"))
    return held.join(below, ["lang", "shorter"]).select(
        "lang", "gram", (F.col("own") + F.col("left") * F.col("p_shorter")).alias("p")
    )


@dataclass
class ByteModel:
    """Where the arrays are, and to how many parts each language's n-grams are dealt."""

    folder: str
    parts: dict[int, int]

    def scores(self, lang: int, grams: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each of the language's sorted n-grams."""
        out = np.full(len(grams), UNSEEN)
        part = (grams % np.uint64(SPREAD) % np.uint64(self.parts.get(lang, 1))).astype(np.int64)
        order = np.argsort(part, kind="stable")
        for of in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            if len(of):
                shard = f"{lang}-{part[of[0]]}"
                at, there = find(mapped(self.folder, f"grams-{shard}"), grams[of])
                out[of[there]] = mapped(self.folder, f"scores-{shard}")[at[there]]
        return out


def fit_byte_model(documents: DataFrame) -> ByteModel:
    """Count, smooth and store the model of all documents.

    Orders below the longest count in how many longer n-grams they end, as Kneser-Ney asks.
    """
    folder = array_folder(documents.sparkSession, "byte-model")

    def store(rows: pa.Table) -> pa.Table:
        shard, grams = rows.column("shard")[0].as_py(), rows.column("gram").to_numpy()
        order = np.argsort(grams)
        save_array(folder, f"grams-{shard}", grams[order].astype(np.uint64))
        save_array(folder, f"scores-{shard}", rows.column("score").to_numpy()[order])
        return pa.table({"shard": [shard]})

    with scratch(documents.sparkSession) as held:
        counts = [written(count_grams(documents), "byte-grams", held)]
        for _ in range(ORDER - 1):
            shorter = counts[-1].groupBy("lang", F.shiftrightunsigned("gram", 8).alias("gram")).count()
            counts.append(written(shorter, "byte-grams", held))
        model = None
        for order, table in enumerate(reversed(counts), 1):
            model = written(smoothed(table, order, model), "byte-model", held)
        model = model.select(lang_code().alias("code"), "gram", F.log10("p").alias("score"))
        sizes = model.groupBy("code").agg(F.ceil(F.count("*") / PART).alias("parts"))
        part = F.pmod(F.pmod("gram", F.lit(SPREAD)), "parts")
        by_shard(
            model.join(F.broadcast(sizes), "code").select(F.concat_ws("-", "code", part).alias("shard"), "gram", "score"),
            store, "shard string",
        ).collect()
        return ByteModel(folder, {r["code"]: r["parts"] for r in sizes.collect()})


def lang_code() -> Column:
    return F.crc32(F.encode(F.coalesce("lang", F.lit("")), "UTF-8"))


def byte_scores(text: Bytes, lang: np.ndarray, model: ByteModel) -> tuple[np.ndarray, np.ndarray]:
    """Summed log10 probability of each text's bytes, and how many were scored."""
    n = len(text.offsets) - 1
    total, scored = np.zeros(n), np.zeros(n)
    grams, doc = byte_grams(text)
    code = lang[doc]
    for one in distinct_sorted(lang).tolist():
        of = code == one
        # Sorted by n-gram, each is looked up once; the text's number rides in the low bits.
        both = np.sort((grams[of] << np.uint64(24)) | doc[of].astype(np.uint64))
        sorted_grams = both >> np.uint64(24)
        first = np.flatnonzero(np.concatenate(([True], sorted_grams[1:] != sorted_grams[:-1])))[: len(both)]
        value = model.scores(one, sorted_grams[first])
        texts = (both & np.uint64((1 << 24) - 1)).astype(np.int64)
        total += sums(np.repeat(value, np.diff(np.append(first, len(both)))), texts, n)
        scored += np.bincount(texts, minlength=n)
    return total, scored


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    seen, repeats = set(), 0
    for line in text.split(b"\n"):
        if line in seen:
            repeats += bool(line.strip(b" \t\n\r\v\f"))
        else:
            seen.add(line)
    return repeats


def repeated_words(words: Words, size: int = 5) -> np.ndarray:
    """Words of each text that lie in a window of ``size`` words found twice or more in it."""
    hashes, at = windows(words, size)
    keys = mix(hashes ^ (words.doc[at].astype(np.uint64) << np.uint64(32)))
    ordered = np.sort(keys)
    twice = distinct_sorted(ordered[1:][ordered[1:] == ordered[:-1]])
    edge = np.zeros(len(words.hashes) + 1, np.int64)
    if len(twice):
        first = at[find(twice, keys)[1]]
        edge[first] += 1
        np.subtract.at(edge, first + size, 1)
    return sums(np.cumsum(edge[:-1]) > 0, words.doc, len(words.counts)).astype(np.int64)


def measure(documents: DataFrame, model: ByteModel) -> DataFrame:
    """Per document the counts behind the plain rules, and the log10 probability of its bytes.

    A null text counts as empty; words are runs of characters other than ASCII white space.
    """

    def rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=SMALL_SLICE):
            text = text_bytes(batch.column("text"))
            words = words_of(text, lower=False)
            chars = np.concatenate(([0], np.cumsum((text.data & 0xC0) != 0x80)))
            symbols = np.concatenate(([0], np.cumsum(SYMBOLS[text.data])))
            held, edges = text.data.tobytes(), text.offsets.tolist()
            total, scored = byte_scores(text, batch.column("lang_code").to_numpy().astype(np.int64), model)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "lang": batch.column("lang"),
                "n_words": words.counts,
                "word_chars": sums(chars[words.ends] - chars[words.starts], words.doc, len(words.counts)).astype(np.int64),
                "n_symbols": symbols[text.offsets[1:]] - symbols[text.offsets[:-1]],
                "n_dup_lines": [repeated_lines(held[s:e]) for s, e in zip(edges, edges[1:])],
                "n_repeat_words": repeated_words(words),
                "log_probability": total,
                "scored_bytes": scored.astype(np.int64),
            })

    return documents.select(
        F.col("doc_id").cast("bigint"), "text", F.coalesce("lang", F.lit("")).alias("lang"), lang_code().alias("lang_code")
    ).mapInArrow(
        rules,
        "doc_id bigint, lang string, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, log_probability double, scored_bytes bigint",
    )


def judge(measured: DataFrame, width: float = 2.5) -> DataFrame:
    """Add base_failed, perplexity (per byte), its language's band and kept.

    The band spans the language's median log perplexity plus and minus ``width``
    times the spread of the middle half of its documents that pass the plain
    rules, and is wider for short texts, whose perplexity varies more. A text too
    short to have a perplexity is judged by the plain rules alone.
    """
    rated = measured.withColumns({
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
        "bits": F.try_divide(-F.col("log_probability"), F.col("scored_bytes")),
    })
    bands = rated.where(~F.col("base_failed")).groupBy("lang").agg(
        F.percentile_approx("bits", [0.25, 0.5, 0.75], 1000).alias("q"),
        F.percentile_approx("scored_bytes", 0.5, 1000).alias("usual_bytes"),
    )
    half = (
        width * F.greatest(F.col("q")[2] - F.col("q")[0], F.lit(0.002))
        * F.greatest(F.sqrt(F.try_divide("usual_bytes", "scored_bytes")), F.lit(1.0))
    )
    inside = F.abs(F.col("bits") - F.col("q")[1]) <= half
    return rated.join(bands, "lang", "left").select(
        *measured.columns, "base_failed", F.pow(F.lit(10.0), "bits").alias("perplexity"),
        F.pow(F.lit(10.0), F.col("q")[1] - half).alias("lowest_perplexity"),
        F.pow(F.lit(10.0), F.col("q")[1] + half).alias("highest_perplexity"),
        (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"),
    )


def apply_rules(documents: DataFrame) -> DataFrame:
    """Judge every document by the plain rules and the perplexity band of its language.

    Reads doc_id, text and lang; a null language is one of its own.
    """
    return judge(written(measure(documents, fit_byte_model(documents)), "text-rules"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The rules' counts and verdict for every document."""
    return apply_rules(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "perplexity", "lowest_perplexity", "highest_perplexity",
    )
