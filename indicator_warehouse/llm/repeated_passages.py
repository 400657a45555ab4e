"""Find passages that repeat across documents, with run-length compressed indexes.

Every text is cut into overlapping phrases so that each passage of ``length`` bytes
lies whole in one phrase, together with its minimizer: the smallest hash of its
short grams. Equal passages have equal minimizers, so all phrases with a minimizer meet in one
place, and phrases whose minimizer no other document has are dropped before
any text moves.

There, the distinct phrases become an index: the Burrows-Wheeler transform of
their suffixes, kept as runs of equal bytes, with the suffix sampled at both ends
of every run. Phrases are then streamed backwards against it. The matching
statistics say for each position how long a match starts there and where in the
index it lies; matches of ``length`` bytes or more are marked with the smallest
document that holds them. Repetitive text adds few runs and few distinct phrases,
however many copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_warehouse.llm.batches import Bytes, mix, span_hashes, text_bytes, text_slices
from indicator_warehouse.llm.stored import array_folder, by_shard, find, mapped, save_array

#: Bytes of the grams of which a passage's minimizer is the smallest by hash.
GRAM = 19
#: Texts are cut this many bytes at a time.
STRETCH = 1 << 20
#: Bytes of text behind one stored part of the shared minimizers.
PART_BYTES = 64_000_000
#: Phrases that one task indexes, about; they are indexed INDEXED bytes at a time.
PART_PHRASES = 200_000
INDEXED = 700_000
#: Bytes or minimizers that a task holds before it sends them on.
HELD = 16_000_000
#: Ends every phrase in an index; no byte of UTF-8.
END = 255


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each position on."""
    n = len(data) - GRAM + 1
    eights = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))
    out = eights[:n] * np.uint64(0x9E3779B97F4A7C15)
    for at, odd in ((8, 0xC2B2AE3D27D4EB4F), (GRAM - 8, 0x165667B19E3779F9)):
        out ^= out >> np.uint64(31)
        out += eights[at: at + n]
        out *= np.uint64(odd)
    out ^= out >> np.uint64(32)
    return out


def phrases(text: Bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, passages, minimizer and text number of every phrase.

    A phrase with n passages spans n + length - 1 bytes. It holds successive
    passages with one minimizer, no more than a gram can be the smallest of.
    """
    window, found = length - GRAM + 1, []
    doc = np.repeat(np.arange(len(text.offsets) - 1, dtype=np.int32), np.diff(text.offsets))
    for at in range(0, len(text.data) - length + 1, STRETCH):
        least = gram_hashes(text.data[at: at + STRETCH + length - 1])
        reach = 1
        while 2 * reach <= window:
            least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
        if reach < window:
            least = np.minimum(least[: reach - window], least[window - reach:])
        own = doc[at: at + len(least)]
        inside = own == doc[at + length - 1: at + length - 1 + len(least)]
        opens = np.ones(len(least), bool)
        opens[1:] = (least[1:] != least[:-1]) | (own[1:] != own[:-1]) | (inside[1:] != inside[:-1])
        first = np.flatnonzero(opens)
        size = np.diff(np.append(first, len(least)))
        first, size = first[inside[first]], size[inside[first]]
        # A run of one repeated gram can be longer: it is cut.
        parts = -(-size // window)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first, size = np.repeat(first, parts) + nth * window, np.minimum(np.repeat(size, parts) - nth * window, window)
        found.append((first + at, size, least[first], own[first]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int32)
    return tuple(np.concatenate(c) for c in zip(*found))


def by_part(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part number and the positions that have it."""
    order = np.argsort(part, kind="stable")
    for of in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
        if len(of):
            yield int(part[of[0]]), of


def part_of(minimizers: np.ndarray, parts: int) -> np.ndarray:
    return (mix(minimizers) % np.uint64(parts)).astype(np.int64)


#: The lowest bit of a minimizer says whether several texts have it.
SEVERAL = np.uint64(1)


def united(held: list[np.ndarray]) -> np.ndarray:
    """The distinct minimizers of different texts, marked where several have them."""
    every = np.sort(np.concatenate(held))
    first = np.flatnonzero(np.concatenate(([True], (every[1:] | SEVERAL) != (every[:-1] | SEVERAL))))[: len(every)]
    if not len(every):
        return every
    again = np.diff(np.append(first, len(every))) > 1
    return every[first] | np.bitwise_or.reduceat(every & SEVERAL, first) | again.astype(np.uint64)


@dataclass
class Shared:
    """The minimizers that several documents have, stored in sorted parts."""

    folder: str
    parts: int
    phrases: int  # about how many phrases have them

    def has(self, minimizers: np.ndarray) -> np.ndarray:
        out = np.zeros(len(minimizers), bool)
        for part, of in by_part(part_of(minimizers, self.parts)):
            out[of] = find(mapped(self.folder, f"shared-{part}"), minimizers[of])[1]
        return out


def shared_minimizers(documents: DataFrame, length: int) -> Shared:
    """Find the minimizers that more than one document has. A task sends each of its own once."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    folder, parts = array_folder(documents.sparkSession, "minimizers"), 1 + size // PART_BYTES

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0

        def sent() -> pa.RecordBatch:
            every = united(held)
            number, blocks = zip(*((part, every[of].tobytes()) for part, of in by_part(part_of(every | SEVERAL, parts))))
            return pa.RecordBatch.from_arrays([pa.array(number, pa.int32()), pa.array(blocks, pa.binary())], ["shard", "block"])

        for batch in text_slices(batches):
            _, _, least, doc = phrases(text_bytes(batch.column("text")), length)
            order = np.lexsort((doc, least))
            least, doc = least[order], doc[order]
            once = np.ones(len(least), bool)  # each text's own only once
            once[1:] = ((least[1:] ^ least[:-1]) > SEVERAL) | (doc[1:] != doc[:-1])
            held.append(united([least[once] & ~SEVERAL]))
            count += len(held[-1])
            if count * 8 > HELD:
                yield sent()
                held, count = [], 0
        if count:
            yield sent()

    def store(rows: pa.Table) -> pa.Table:
        blocks = [np.frombuffer(b.as_py(), np.uint64) for b in rows.column("block")]
        every = united(blocks)
        shared = every[every & SEVERAL == SEVERAL]
        part = rows.column("shard")[0].as_py()
        save_array(folder, f"shared-{part}", shared)
        return pa.table({"phrases": [sum(int(find(shared, b | SEVERAL)[1].sum()) for b in blocks)]})

    blocks = documents.select("text").mapInArrow(gather, "shard int, block binary")
    return Shared(folder, parts, sum(r[0] for r in by_shard(blocks, store, "phrases bigint").collect()))


class RunLengthIndex:
    """The run-compressed Burrows-Wheeler transform of phrases that END closes, with the smallest
    ``owner`` of every passage of ``length`` bytes."""

    def __init__(self, text: np.ndarray, ends: np.ndarray, owners: np.ndarray, length: int) -> None:
        n, phrase = len(text), np.repeat(np.arange(len(ends)), np.diff(np.concatenate(([0], ends))))
        left = ends[phrase] - np.arange(n)  # bytes to the end of the phrase, END included
        # Suffixes are ranked by their first 4, 8, 16 ... bytes, up to the end of their phrase.
        padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.int64)
        key = np.zeros(n, np.int64)
        for at in range(4):
            key = key << 8 | np.where(left > at, padded[at: at + n], 0)
        reach, longest, near = 4, int(left.max(initial=1)), None
        order, rank = self.ranked(key)
        while reach < longest:
            if 2 * reach > length and near is None:
                near = reach, rank
            after = np.zeros(n, np.int64)
            after[:-reach] = np.where(left[:-reach] > reach, rank[reach:] + 1, 0)
            order, rank = self.ranked(rank, after)
            reach *= 2
        # Neighbours that agree in ``length`` bytes form one passage.
        same, (reach, rank) = np.zeros(n, bool), near or (reach, rank)
        one, other = order[:-1], order[1:]
        shift = np.minimum(length - reach, n - 1 - np.maximum(one, other)) if n > 1 else 0
        same[1:] = (np.minimum(left[one], left[other]) > length) & (rank[one] == rank[other]) & (rank[one + shift] == rank[other + shift])
        self.passage = np.cumsum(~same, dtype=np.int32) - 1
        self.owners = np.minimum.reduceat(owners[phrase[order]], np.flatnonzero(~same))

        before = text[order - 1]
        self.first = np.flatnonzero(np.concatenate(([True], before[1:] != before[:-1])))
        size = np.diff(np.append(self.first, n))
        self.run = np.repeat(np.arange(len(size), dtype=np.int32), size)  # of each row
        self.bytes, self.last = before[self.first].astype(np.int64), self.first + size - 1
        self.text_first, self.text_last = order[self.first], order[self.last]  # the sampled suffixes
        runs = np.argsort(self.bytes, kind="stable")
        self.runs, self.run_keys = runs, self.bytes[runs] * n + runs
        #: The row that precedes a run's first row in the text.
        self.step = np.zeros(len(runs), np.int64)
        self.step[runs] = np.cumsum(size[runs]) - size[runs]
        self.n, self.eights = n, np.ndarray((n + 1,), "<u8", np.concatenate([text, np.zeros(8, np.uint8)]), strides=(1,))

    @staticmethod
    def ranked(key: np.ndarray, after: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Positions ordered by key, by what comes after and by place, and the rank of each by the first two."""
        n = len(key)
        bits = n.bit_length()
        both = key if after is None else (key << bits | after)
        if (bits * 3 if after is not None else int(key.max(initial=0)).bit_length() + bits) < 64:
            # Packed into one number with the place, which sorts several times faster.
            both = np.sort(both << bits | np.arange(n))
            order = both & ((1 << bits) - 1)
            both >>= bits
        else:
            order = np.argsort(both, kind="stable")
            both = both[order]
        rank = np.zeros(n, np.int64)
        rank[order[1:]] = np.cumsum(both[1:] != both[:-1])
        return order, rank

    def common(self, one: np.ndarray, other: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Bytes, up to ``most``, in which the suffixes at two positions agree."""
        out, going, at = np.zeros(len(one), np.int64), np.arange(len(one)), 0
        while len(going):
            x, y = one[going] + at, other[going] + at
            apart = self.eights[np.minimum(x, self.n)] ^ self.eights[np.minimum(y, self.n)]
            low = (apart & (~apart + np.uint64(1))).astype(np.float64)
            equal = np.where(apart == 0, 8, np.log2(np.maximum(low, 1)).astype(np.int64) // 8)
            out[going] += equal
            at += 8
            going = going[(equal == 8) & (most[going] > at)]
        return np.minimum(out, most)

    def stream(self, texts: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Matching statistics of many texts at once, from their last bytes backwards.

        Yields the texts reached, their position, the length of the match that
        starts there, and the index row where it lies.
        """
        order = np.argsort(starts - ends, kind="stable")  # the longest first
        at, starts = ends[order].copy(), starts[order]
        size = at - starts
        row, match = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        place = np.full(len(order), self.text_first[0])
        for step in range(int(size.max(initial=0))):
            active = int(np.searchsorted(-size, -step))
            at[:active] -= 1
            byte = texts[at[:active]].astype(np.int64)
            run = self.run[row[:active]]
            missed = np.flatnonzero(self.bytes[run] != byte)
            if len(missed):
                # Go on from the nearest run of that byte, above or below, with the longer match.
                near = np.searchsorted(self.run_keys, byte[missed] * self.n + run[missed])
                choice = []
                for k, rows, samples in ((near - 1, self.last, self.text_last), (near, self.first, self.text_first)):
                    other = self.runs[np.clip(k, 0, len(self.runs) - 1)]
                    fits = (k >= 0) & (k < len(self.runs)) & (self.bytes[other] == byte[missed])
                    long = np.where(fits, self.common(place[missed], samples[other], match[missed]), -1)
                    choice.append((long, other, rows[other], samples[other]))
                above = choice[0][0] >= choice[1][0]
                long, run[missed], row[missed], place[missed] = (np.where(above, a, b) for a, b in zip(*choice))
                match[missed] = long
            row[:active] = self.step[run] + row[:active] - self.first[run]
            place[:active] -= 1
            match[:active] += 1
            lost = missed[match[missed] == 0]  # a byte the index lacks
            row[lost], place[lost] = 0, self.text_first[0]
            yield order[:active], at[:active], match[:active], row[:active]

    def smallest_owner(self, row: np.ndarray) -> np.ndarray:
        return self.owners[self.passage[row]]


def joined(texts: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans of ``texts`` one after the other, and their ends there."""
    size = ends - starts
    to = np.cumsum(size)
    return texts[np.arange(to[-1] if len(to) else 0) + np.repeat(starts - (to - size), size)], to


def marked(texts: np.ndarray, ends: np.ndarray, minimizers: np.ndarray, least: np.ndarray, greatest: np.ndarray, length: int) -> tuple:
    """(phrase, first passage, passage after the last, owner) of passages that a smaller document holds too.

    Phrases are given by text, minimizer and the ``least`` and ``greatest`` document that have them, sorted by minimizer.
    """
    starts = np.concatenate(([0], ends[:-1]))
    group = np.flatnonzero(np.concatenate(([True], minimizers[1:] != minimizers[:-1])))
    count = np.diff(np.append(group, len(ends)))
    # What only a minimizer's last document has is not indexed, what only its first has is not streamed.
    source = np.flatnonzero(least < np.repeat(np.maximum.reduceat(greatest, group), count))
    target = np.flatnonzero(greatest > np.repeat(np.minimum.reduceat(least, group), count))
    owner = np.full((len(ends), int((ends - starts).max()) - length + 1), np.iinfo(np.int64).max)
    if len(source):
        held, to = joined(texts, starts[source], ends[source])
        with_end = np.full(len(held) + len(to), END, np.uint8)
        with_end[np.arange(len(held)) + np.repeat(np.arange(len(to)), np.diff(np.concatenate(([0], to))))] = held
        index = RunLengthIndex(with_end, to + np.arange(1, len(to) + 1), least[source], length)
        for streamed, at, match, row in index.stream(texts, starts[target], ends[target]):
            long = np.flatnonzero(match >= length)
            phrase = target[streamed[long]]
            owner[phrase, at[long] - starts[phrase]] = index.smallest_owner(row[long])
    owner[owner >= greatest[:, None]] = np.iinfo(np.int64).max
    edge = np.ones(owner.shape, bool)
    edge[:, 1:] = owner[:, 1:] != owner[:, :-1]
    phrase, first = np.nonzero(edge)
    after = np.append(first[1:], 0)
    after[np.append(phrase[1:] != phrase[:-1], True)] = owner.shape[1]
    value = owner[phrase, first]
    keep = value < np.iinfo(np.int64).max
    return phrase[keep], first[keep], after[keep], value[keep]


@dataclass
class Marks:
    """Marked passages of phrases, by the phrases' hash, stored in sorted parts."""

    folder: str
    parts: int

    def of(self, phrase: np.ndarray, minimizers: np.ndarray) -> tuple[np.ndarray, ...]:
        """(position among the phrases, first passage, passage after the last, owner)."""
        out = [(np.zeros(0, np.int64),) * 4]
        for part, of in by_part(part_of(minimizers, self.parts)):
            keys = mapped(self.folder, f"phrases-{part}")
            low = np.searchsorted(keys, phrase[of])
            count = np.searchsorted(keys, phrase[of], side="right") - low
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            found = mapped(self.folder, f"marks-{part}")[np.repeat(low, count) + nth] if len(nth) else np.zeros((0, 3), np.int64)
            out.append((np.repeat(of, count), *found.T))
        return tuple(np.concatenate(c) for c in zip(*out))


def index_phrases(documents: DataFrame, shared: Shared, length: int) -> Marks:
    """Index all phrases with shared minimizers and mark their repeated passages. A task sends equal phrases once."""
    folder, parts = array_folder(documents.sparkSession, "repeats"), 1 + shared.phrases // PART_PHRASES
    schema = "shard int, texts binary, phrases binary"

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            text = text_bytes(batch.column("text"))
            start, size, least, doc = phrases(text, length)
            kept = np.flatnonzero(shared.has(least | SEVERAL))
            start, size, least = start[kept], size[kept], least[kept]
            ids = batch.column("doc_id").to_numpy()[doc[kept]]
            end = start + size + length - 1
            order = np.lexsort((ids, span_hashes(text.data, start, end)))
            key = span_hashes(text.data, start[order], end[order])
            first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))[: len(key)]
            last = np.append(first[1:], len(key))[: len(first)] - 1
            one = order[first]
            rows = np.stack([least[one].view(np.int64), key[first].view(np.int64), ids[one], ids[order[last]], end[one] - start[one]], 1)
            for part, of in by_part(part_of(least[one] | SEVERAL, parts)):
                held, _ = joined(text.data, start[one[of]], end[one[of]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([held.tobytes()], pa.binary()), pa.array([rows[of].tobytes()], pa.binary())],
                    ["shard", "texts", "phrases"],
                )

    def store(blocks: pa.Table) -> pa.Table:
        part = blocks.column("shard")[0].as_py()
        texts = np.concatenate([np.frombuffer(b.as_py(), np.uint8) for b in blocks.column("texts")])
        rows = np.concatenate([np.frombuffer(b.as_py(), np.int64).reshape(-1, 5) for b in blocks.column("phrases")])
        to = np.cumsum(rows[:, 4])
        order = np.lexsort((rows[:, 1], rows[:, 0]))
        rows, to = rows[order], to[order]
        first = np.flatnonzero(np.concatenate(([True], (rows[1:, :2] != rows[:-1, :2]).any(1))))
        least, greatest = np.minimum.reduceat(rows[:, 2], first), np.maximum.reduceat(rows[:, 3], first)
        rows, to = rows[first], to[first]
        # Cut between minimizers, into indexes of about INDEXED bytes.
        share = np.cumsum(rows[:, 4]) // INDEXED
        group = np.flatnonzero(np.concatenate(([True], rows[1:, 0] != rows[:-1, 0])))
        share = np.repeat(share[group], np.diff(np.append(group, len(rows))))
        keys, marks = [], []
        for _, of in by_part(share):
            held, ends = joined(texts, to[of] - rows[of, 4], to[of])
            phrase, start, after, owner = marked(held, ends, rows[of, 0], least[of], greatest[of], length)
            keys.append(rows[of, 1][phrase].view(np.uint64))
            marks.append(np.stack([start, after, owner], 1))
        key, mark = np.concatenate(keys), np.concatenate(marks)
        order = np.argsort(key, kind="stable")
        save_array(folder, f"phrases-{part}", key[order])
        save_array(folder, f"marks-{part}", mark[order])
        return pa.table({"shard": [part]})

    by_shard(documents.select("doc_id", "text").mapInArrow(send, schema), store, "shard bigint").collect()
    return Marks(folder, parts)


def remove_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """Take out every passage of ``length`` bytes that a document with a smaller id holds too.

    Returns doc_id, n_bytes (UTF-8), spans (first byte and end of what is removed,
    longest possible, in order) and kept, the bytes left. Passages are sought in the
    whole texts as given, overlaps included, and never cross documents. A null
    text is empty. Rows with a null doc_id lose nothing and take nothing from
    others; rows that share a doc_id take nothing from each other. An empty table gives no rows.
    """
    if length < GRAM + 8:
        raise ValueError(f"passages must have at least {GRAM + 8} bytes")
    held = documents.select(F.col("doc_id").cast("bigint"), "text")
    known = held.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    shared = shared_minimizers(known, length)
    marks = index_phrases(known, shared, length)
    kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            text = text_bytes(batch.column("text"))
            ids = pa.compute.fill_null(batch.column("doc_id"), np.iinfo(np.int64).min).to_numpy()
            start, size, least, doc = phrases(text, length)
            kept = np.flatnonzero(shared.has(least | SEVERAL))
            start, doc = start[kept], doc[kept]
            phrase, first, after, owner = marks.of(
                span_hashes(text.data, start, start + size[kept] + length - 1), least[kept] | SEVERAL
            )
            mine = owner < ids[doc[phrase]]
            at = start[phrase[mine]]
            edge = np.bincount(at + first[mine], minlength=len(text.data) + 1)
            edge -= np.bincount(at + after[mine] + length - 1, minlength=len(text.data) + 1)
            gone = np.cumsum(edge)[:-1] > 0
            opens, closes = gone.copy(), gone.copy()
            opens[1:] &= ~gone[:-1]
            closes[:-1] &= ~gone[1:]
            full = np.flatnonzero(np.diff(text.offsets))  # a span ends with its text
            opens[text.offsets[full]] = gone[text.offsets[full]]
            closes[text.offsets[full + 1] - 1] = gone[text.offsets[full + 1] - 1]
            opens, closes = np.flatnonzero(opens), np.flatnonzero(closes) + 1
            of = np.searchsorted(text.offsets, opens, side="right") - 1
            spans = pa.ListArray.from_arrays(
                np.searchsorted(opens, text.offsets).astype(np.int32),
                pa.StructArray.from_arrays([opens - text.offsets[of], closes - text.offsets[of]], fields=list(kind.value_type)),
            )
            left = np.concatenate(([0], np.cumsum(~gone)))[text.offsets]
            bytes_ = pa.Array.from_buffers(
                pa.large_binary(), len(left) - 1, [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(text.data[~gone])]
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(text.offsets)), spans, bytes_.cast(pa.binary())], ["doc_id", "n_bytes", "spans", "kept"]
            )

    return held.mapInArrow(remove, "doc_id bigint, n_bytes bigint, spans array<struct<first:bigint,end:bigint>>, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when passages of 50 bytes are kept once, with a checksum of the rest."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
