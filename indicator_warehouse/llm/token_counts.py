"""Count tokens without encoding whole texts or shuffling their words.

A text is cut, in NumPy, into the pieces a byte-level BPE tokenizer can encode
apart: words with their leading space and runs of white space. Their token
counts come from a compact hash table of frequent pieces, which is broadcast,
then from the worker's own cache; only a piece that a worker meets for the first
time is encoded.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_warehouse.llm.batches import _SPACE, Bytes, per_worker, span_hashes, sums, text_bytes, text_slices
from indicator_warehouse.llm.byte_bpe import Encoder, tokenizer_path, worker_encoder

#: UTF-8 of white space beyond ASCII: U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
#: The frequent table has 2 ** TABLE_BITS slots of nine bytes.
TABLE_BITS = 16
#: A worker's cache starts anew beyond this many pieces.
CACHED = 1_000_000


def pieces(text: Bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the pieces of all texts that can be encoded apart.

    A piece starts with each text, where white space begins, at the last white
    space before a word, and at a word whose white space is no plain space.
    """
    data, n = text.data, len(text.data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    space = _SPACE[data]
    cut = np.zeros(n, bool)
    cut[1:] = space[1:] & ~space[:-1]
    before_word = np.zeros(n, bool)
    before_word[:-1] = space[:-1] & ~space[1:]
    before_word[text.offsets[1:][text.offsets[1:] > 0] - 1] = False
    cut |= before_word
    cut[1:] |= before_word[:-1] & (data[:-1] != 32)
    cut[text.offsets[:-1][text.offsets[:-1] < n]] = True
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], n)


def wide_spaced(text: Bytes) -> np.ndarray:
    """Which texts hold other white space: beside ASCII white space, their pieces depend on each other."""
    out = np.zeros(len(text.offsets) - 1, bool)
    at = [m.start() for m in WIDE_SPACE.finditer(text.data.tobytes())]
    out[np.searchsorted(text.offsets, at, side="right") - 1] = True
    return out


def encoded_lengths(encoder: Encoder, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Token count of each piece. Those with a word are encoded together, a line each."""
    out = np.zeros(len(starts), np.int64)
    blank = _SPACE[data[ends - 1]]
    held = data.tobytes()
    for i in np.flatnonzero(blank).tolist():
        out[i] = len(encoder.ids(held[starts[i]: ends[i]].decode()))
    words = np.flatnonzero(~blank)
    if len(words):
        lines = b"\n".join(held[s:e] for s, e in zip(starts[words].tolist(), ends[words].tolist()))
        ids = encoder.ids(lines.decode())
        breaks = np.flatnonzero(ids == encoder.ids("\n")[0])
        out[words] = np.diff(np.concatenate(([-1], breaks, [len(ids)]))) - 1
    return out


class Counts:
    """Token counts of pieces by hash: the frequent table, then this worker's cache."""

    def __init__(self, keys: np.ndarray, lengths: np.ndarray) -> None:
        self.keys, self.lengths = keys, lengths

    @classmethod
    def of_frequent(cls, hashes: np.ndarray, lengths: np.ndarray) -> Counts:
        """Table of pieces given the most frequent first; the first to claim a slot keeps it."""
        fits = lengths < 256
        hashes, lengths = hashes[fits][::-1], lengths[fits][::-1]
        keys, held = np.zeros(1 << TABLE_BITS, np.uint64), np.zeros(1 << TABLE_BITS, np.uint8)
        slots = hashes >> np.uint64(64 - TABLE_BITS)
        keys[slots], held[slots] = hashes, lengths
        return cls(keys, held)

    def of(self, text: Bytes, encoder: Encoder, cache: dict[int, int]) -> np.ndarray:
        """Token count of every text of a slice."""
        n = len(text.offsets) - 1
        whole = wide_spaced(text)
        starts, ends = pieces(text)
        doc = np.searchsorted(text.offsets, starts, side="right") - 1
        if whole.any():
            apart = ~whole[doc]
            starts, ends, doc = starts[apart], ends[apart], doc[apart]
        hashes = span_hashes(text.data, starts, ends)
        slots = hashes >> np.uint64(64 - TABLE_BITS)
        known = self.keys[slots] == hashes
        counts = np.where(known, self.lengths[slots], 0).astype(np.int64)
        missed = np.flatnonzero(~known)
        if len(missed):
            distinct, first, back = np.unique(hashes[missed], return_index=True, return_inverse=True)
            names = distinct.tolist()
            held = np.array([cache.get(x, -1) for x in names], np.int64)
            new = np.flatnonzero(held < 0)
            if len(new):
                at = missed[first[new]]
                held[new] = encoded_lengths(encoder, text.data, starts[at], ends[at])
                if len(cache) > CACHED:
                    cache.clear()
                cache.update(zip(distinct[new].tolist(), held[new].tolist()))
            counts[missed] = held[back]
        out = sums(counts, doc, n).astype(np.int64)
        for i in np.flatnonzero(whole).tolist():
            held = text.data[text.offsets[i]: text.offsets[i + 1]].tobytes().decode()
            out[i] = len(encoder.ids(held))
        return out


def frequent_pieces(documents: DataFrame, path: str) -> Counts:
    """Table of the pieces most frequent in all documents; each task sends only its own most frequent ones.
    What the table holds affects speed only, never a count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, total, lengths = worker_encoder(path), Counter(), {}
        for batch in text_slices(batches):
            text = text_bytes(batch.column("text"))
            starts, ends = pieces(text)
            apart = ~wide_spaced(text)[np.searchsorted(text.offsets, starts, side="right") - 1]
            starts, ends = starts[apart], ends[apart]
            distinct, first, times = np.unique(
                span_hashes(text.data, starts, ends), return_index=True, return_counts=True
            )
            top = np.argsort(-times)[: 1 << TABLE_BITS]
            names = distinct[top].tolist()
            total.update(dict(zip(names, times[top].tolist())))
            new = top[np.array([h not in lengths for h in names], bool)]
            lengths.update(zip(
                distinct[new].tolist(), encoded_lengths(encoder, text.data, starts[first[new]], ends[first[new]]).tolist()
            ))
            if len(total) > CACHED:
                total = Counter(dict(total.most_common(1 << TABLE_BITS)))
                lengths = {h: lengths[h] for h in total}
        best = [h for h, _ in total.most_common(1 << TABLE_BITS)]
        yield pa.RecordBatch.from_pydict({
            "hash": pa.array(np.array(best, np.uint64).view(np.int64)),
            "times": pa.array([total[h] for h in best], pa.int64()),
            "length": pa.array([lengths[h] for h in best], pa.int64()),
        })

    found = (
        documents.select("text")
        .mapInArrow(count, "hash bigint, times bigint, length bigint")
        .groupBy("hash").agg(F.sum("times").alias("times"), F.first("length").alias("length"))
        .orderBy(F.desc("times"), "hash").limit(1 << TABLE_BITS).toPandas()
    )
    return Counts.of_frequent(found["hash"].to_numpy(np.int64).view(np.uint64), found["length"].to_numpy(np.int64))


def count_tokens(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every document.

    Counts equal those of the tokenizer over the whole text, special tokens in
    it included. Null and empty texts have none. Repeated rows are counted each.
    """
    path = tokenizer_path(tokenizer, "byte_bpe_50k.json")
    table = frequent_pieces(documents, path)
    shared = documents.sparkSession.sparkContext.broadcast((table.keys, table.lengths))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, cache = worker_encoder(path), per_worker(("token counts", path), dict)
        counts = Counts(*shared.value)
        for batch in text_slices(batches):
            text = text_bytes(batch.column("text"))
            tokens = counts.of(text, encoder, cache)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(text.offsets)), pa.array(tokens)], ["doc_id", "n_bytes", "n_tokens"]
            )

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        count, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1024."""
    counted = count_tokens(spark.read.parquet(f"{folder}/documents.parquet"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)
