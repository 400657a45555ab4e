"""Arrow batches of documents as NumPy word tables, and objects kept per worker."""

from __future__ import annotations

import ctypes
import sys
import types
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 4_000_000
#: The same where every word or byte of a slice needs many numbers.
SMALL_SLICE = 1_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def per_worker(key: tuple, make: Callable[[], object]) -> object:
    """The object made once in this Python worker and reused by its later tasks."""
    kept = sys.modules.setdefault("indicator_warehouse_kept", types.ModuleType("indicator_warehouse_kept")).__dict__
    if key not in kept:
        kept[key] = make()
    return kept[key]


def give_back() -> None:
    """Return memory that this worker has freed to the system, so that it holds little while it waits for its next task."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or a single longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0), dtype=np.int64)
        part = np.cumsum(sizes) // size
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(part)) + 1, [len(sizes)]))
        for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            yield batch.slice(start, end - start)
    give_back()


@dataclass
class Bytes:
    """The texts of a slice as one byte array; text i is ``data[offsets[i]:offsets[i+1]]``."""

    data: np.ndarray
    offsets: np.ndarray


def text_bytes(texts: pa.Array) -> Bytes:
    texts = pa.compute.fill_null(texts.cast(pa.large_string()), "")
    texts = pa.concat_arrays([texts])  # an array of its own, starting at offset 0
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0]: offsets[-1]] if held is not None else np.zeros(0, np.uint8)
    return Bytes(data, offsets - offsets[0])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    """Distinct values in ascending order."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, taken eight bytes at a time."""
    held = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), dtype="<u8", buffer=held, strides=(1,))
    left = ends - starts
    out = left.astype(np.uint64) * _ODD
    todo, at = np.flatnonzero(left > 0), 0
    while len(todo):
        rest = left[todo] - at
        taken = eights[starts[todo] + at] & (_ALL >> (np.uint64(64) - np.minimum(rest, 8).astype(np.uint64) * np.uint64(8)))
        now = (out[todo] ^ taken) * _ODD
        out[todo] = now ^ (now >> np.uint64(29))
        at += 8
        todo = todo[rest > 8]
    return mix(out)


@dataclass
class Words:
    """The words of a slice, in order: ``doc`` is the text's position in the slice."""

    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray  # words of each text

    @property
    def first(self) -> np.ndarray:
        """Position of each text's first word, and the end."""
        return np.concatenate(([0], np.cumsum(self.counts)))


def words_of(text: Bytes, lower: bool = True, breaks: np.ndarray = _SPACE) -> Words:
    """Maximal runs of bytes that are no ``breaks`` (ASCII white space), A-Z lower-cased if asked."""
    data = _LOWER[text.data] if lower else text.data
    n = len(data)
    solid = ~breaks[data]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    edge = text.offsets[:-1][text.offsets[:-1] < n]
    opens[edge] = solid[edge]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:]
    last = text.offsets[1:][text.offsets[1:] > 0] - 1
    closes[last] = solid[last]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(starts, text.offsets)
    counts = np.diff(first)
    doc = np.repeat(np.arange(len(counts)), counts)
    return Words(starts, ends, doc, span_hashes(data, starts, ends), counts)


def sums(values: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """Sum of values by text."""
    return np.bincount(doc, weights=values, minlength=n)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every window of ``size`` words that lies in one text."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(words.doc[:n] == words.doc[size - 1:])
    out = np.full(len(at), np.uint64(size))
    for k in range(size):
        out = (out ^ words.hashes[at + k]) * _ODD
        out ^= out >> np.uint64(32)
    return mix(out), at
