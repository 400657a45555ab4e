"""Pack tokenised documents into training sequences of several window sizes.

A document's tokens first fill whole windows of the longest size. What remains
is routed to the smallest window size that holds it. Windows are then packed
from the longest size down: each opens with the longest remainder left and its
gap is filled with the longest shorter remainders that fit, the last one cut
to fit exactly. Every window is therefore full; the tokens left at the very end
fill windows of smaller powers of two. Windows are dealt to step groups of about
equal token count and attention work.

Each task packs its own documents, so nothing is shuffled and no document,
however long or often copied, gathers anything in one place.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_warehouse.llm.batches import text_slices
from indicator_warehouse.llm.byte_bpe import tokenizer_path, worker_encoder

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("window", pa.int32()), ("step_group", pa.int64()),
])
PIECES_DDL = (
    "doc_id bigint, start bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, window int, step_group bigint"
)
#: A task packs the remainders of this many documents at a time, which bounds its memory.
POOL = 8192


class Remainders:
    """Pieces waiting for a window, found by length."""

    def __init__(self, longest: int) -> None:
        self.by_length: list[list] = [[] for _ in range(longest + 1)]
        self.lengths = 0  # bit n is set while a piece of length n waits
        self.count = 0

    def add(self, piece: tuple) -> None:
        n = len(piece[2]) // 4
        self.by_length[n].append(piece)
        self.lengths |= 1 << n
        self.count += 1

    def take(self, n: int) -> tuple:
        piece = self.by_length[n].pop()
        if not self.by_length[n]:
            self.lengths ^= 1 << n
        self.count -= 1
        return piece

    def fitting(self, room: int) -> tuple | None:
        """The longest piece of at most ``room`` tokens; else the head of the shortest longer one."""
        if fits := self.lengths & ((2 << room) - 1):
            return self.take(fits.bit_length() - 1)
        if not self.lengths:
            return None
        doc, start, ids, total = self.take((self.lengths & -self.lengths).bit_length() - 1)
        self.add((doc, start + room, ids[4 * room:], total))
        return doc, start, ids[: 4 * room], total


def fill_windows(waiting: Remainders, windows: tuple[int, ...]) -> Iterator[list[tuple]]:
    """Full windows, each a list of pieces, until no piece waits."""
    while waiting.lengths:
        longest = waiting.lengths.bit_length() - 1
        size = min(w for w in windows if w >= longest)
        held, room = [waiting.take(longest)], size - longest
        while room and (piece := waiting.fitting(room)):
            held.append(piece)
            room -= len(piece[2]) // 4
        if not room:
            yield held
            continue
        # Nothing is left to fill this one: cut it into windows of powers of two.
        rest = Remainders(windows[0])
        for piece in held:
            rest.add(piece)
        left = size - room
        while left:
            part = room = 1 << (left.bit_length() - 1)
            held = []
            while room:
                held.append(rest.fitting(room))
                room -= len(held[-1][2]) // 4
            yield held
            left -= part


def step_groups(sequences: list[list[tuple]], step_tokens: int) -> list[int]:
    """Deal sequences to groups: the costliest first, each to the group with least work.

    The work of a sequence is its tokens plus the squared lengths of its pieces
    over the group size, for attention within documents.
    """
    sizes = [[len(p[2]) // 4 for p in s] for s in sequences]
    groups = max(1, round(sum(map(sum, sizes)) / step_tokens))
    work = [sum(s) + sum(n * n for n in s) / step_tokens for s in sizes]
    heap = [(0.0, g) for g in range(groups)]
    out = [0] * len(sequences)
    for i in sorted(range(len(sequences)), key=lambda i: -work[i]):
        done, g = heap[0]
        out[i] = g
        heapq.heapreplace(heap, (done + work[i], g))
    return out


def pack_documents(
    documents: DataFrame,
    tokenizer: str | None = None,
    windows: tuple[int, ...] = (1024, 512, 256, 128),
    end_id: int = 0,
    step_tokens: int = 65536,
) -> DataFrame:
    """Pieces of all documents and their places in sequences.

    One row per piece: doc_id, start (tokens of its document before it), ids
    (little-endian unsigned 32-bit), doc_tokens (with the closing ``end_id``),
    sequence_id, offset within the sequence, window (the sequence's length,
    always a full power of two) and step_group. A null or empty text is its
    ``end_id`` alone; repeated rows are packed as documents of their own; an
    empty table gives no rows.
    """
    windows = tuple(sorted(windows, reverse=True))
    if any(w & (w - 1) or w < 1 for w in windows):
        raise ValueError("window sizes must be powers of two")
    path, longest = tokenizer_path(tokenizer, "byte_bpe_50k.json"), windows[0]
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(path)
        sequence = group = TaskContext.get().partitionId() << 36
        waiting, whole = Remainders(longest), []

        def placed() -> pa.RecordBatch:
            nonlocal sequence, group, whole
            sequences = [*whole, *fill_windows(waiting, windows)]
            groups = step_groups(sequences, step_tokens)
            rows = []
            for held, g in zip(sequences, groups):
                at, size = 0, sum(len(p[2]) for p in held) // 4
                for doc, start, ids, total in held:
                    rows.append((doc, start, ids, total, sequence, at, size, group + g))
                    at += len(ids) // 4
                sequence += 1
            group += max(groups, default=-1) + 1
            whole = []
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES
            )

        for batch in text_slices(batches):
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encoder.ids(text or "").astype("<u4").tobytes() + end
                total = len(ids) // 4
                full = total - total % longest
                whole += [[(doc, at, ids[4 * at: 4 * (at + longest)], total)] for at in range(0, full, longest)]
                if full < total:
                    waiting.add((doc, full, ids[4 * full:], total))
                if waiting.count + len(whole) >= POOL:
                    yield placed()
        if waiting.count or whole:
            yield placed()

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pack, PIECES_DDL)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens, with a checksum per piece."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset", "window", "step_group",
    )
