"""Byte-pair encoding in linear time by backtracking, and decoding by table.

A word is encoded from left to right with the longest vocabulary token that
starts at each place, found for the whole word by one pass of an Aho-Corasick
automaton. A token may follow another only if merging their joined text would
keep the border between them; such answers are kept in a pair table. Where no
token fits, the last one is taken back for a shorter one, and a place that led
nowhere is not tried again. The result is exactly that of merging pairs by rank.

Decoding gathers tokens from one byte array by their offsets.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_warehouse.llm.batches import per_worker, text_slices
from indicator_warehouse.llm.byte_bpe import byte_symbols, tokenizer_path

#: How a text is cut into words before merging; white space is dropped.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Added to the last character of a word, so that word ends are symbols of their own.
LAST = 0x1000
NEVER = 1 << 40
#: A worker's caches start anew beyond this many stretches of text.
CACHED = 500_000


class OffsetTable:
    """Strings in one byte array, looked up by id many at a time."""

    def __init__(self, strings: list[str]) -> None:
        parts = [s.encode() for s in strings]
        self.data = np.frombuffer(b"".join(parts), np.uint8)
        self.sizes = np.array([len(p) for p in parts], np.int64)
        self.offsets = np.cumsum(self.sizes) - self.sizes

    def joined(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        if not len(ids):
            return b""
        at = np.repeat(self.offsets[ids] - ends + sizes, sizes)
        at += np.arange(ends[-1])
        return self.data[at].tobytes()


class WordEncoder:
    """Encoder and decoder of a lower-casing BPE ``tokenizer.json`` with word ends."""

    def __init__(self, content: str) -> None:
        parts = json.loads(content)
        vocabulary, suffix = parts["model"]["vocab"], parts["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        names = {i: t for t, i in (vocabulary | self.special).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        #: Every token with the space that parts it from the next.
        self.text = OffsetTable([f"{t} " for t in self.names])
        self.digits = OffsetTable([f"{i} " for i in range(len(self.names))])
        self.bytes = {b: c for c, b in byte_symbols().items()}

        def symbols(token: str) -> str:
            ends = token.endswith(suffix) and token != suffix
            body = token.removesuffix(suffix) if ends else token
            return body[:-1] + chr(ord(body[-1]) + LAST) if ends else body

        plain = {symbols(t): i for t, i in vocabulary.items() if t not in self.special}
        n = len(self.names)
        self.length, self.left, self.right, self.born = [0] * n, [*range(n)], [*range(n)], [-1] * n
        for s, i in plain.items():
            self.length[i] = len(s)
        self.merged: dict[tuple[int, int], int] = {}
        for rank, (a, b) in enumerate(parts["model"]["merges"]):
            a, b, both = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self.merged.setdefault((a, b), rank)
            if self.born[both] < 0:
                self.left[both], self.right[both], self.born[both] = a, b, rank
        #: The longest token that a token starts with, other than itself.
        self.prefix = [-1] * n
        for s, i in plain.items():
            self.prefix[i] = next((plain[s[:k]] for k in range(len(s) - 1, 0, -1) if s[:k] in plain), -1)
        self.matches = ahocorasick.Automaton()
        for s, i in plain.items():
            self.matches.add_word(s, (i, len(s) - 1))
        self.matches.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.chunks: dict[str, bytes] = {}

    def keeps_border(self, a: int, b: int) -> bool:
        """Whether merging by rank leaves the border between two tokens alone.

        Follows both tokens back in time to their parts at the border; a border
        pair is joined if its merge comes before either part goes elsewhere, the
        pair further left first where ranks tie.
        """
        a_gone = b_gone = NEVER
        while True:
            rank = self.merged.get((a, b), NEVER)
            if rank < a_gone and rank <= b_gone and rank < NEVER:
                return False
            if self.born[a] > self.born[b]:
                a_gone, a = self.born[a], self.right[a]
            elif self.born[b] >= 0:
                b_gone, b = self.born[b], self.left[b]
            else:
                return True

    def word(self, word: str) -> list[int]:
        """Ids of one word, given as vocabulary symbols."""
        word = word[:-1] + chr(ord(word[-1]) + LAST)
        size = len(word)
        longest = [-1] * size
        for end, (token, before) in self.matches.iter(word):
            longest[end - before] = token
        token = longest[0]
        length, prefix, pairs = self.length, self.prefix, self.pairs
        if length[token] == size:
            return [token]
        out, at, barred = [token], length[token], set()
        token = longest[at]
        while at < size:
            last = out[-1] if out else -1
            while token >= 0:
                end = at + length[token]
                if end not in barred:
                    fits = last < 0 or pairs.get((last, token))
                    if fits is None:
                        fits = pairs[last, token] = self.keeps_border(last, token)
                    if fits:
                        break
                token = prefix[token]
            if token >= 0:
                out.append(token)
                at = end
                token = longest[at] if at < size else -1
            else:
                barred.add(at)
                token = out.pop()
                at -= length[token]
                token = prefix[token]
        return out

    def chunk(self, chunk: str) -> bytes:
        """Ids, as bytes, of a stretch of text between spaces."""
        if chunk.isascii() and chunk.isalpha():
            return np.array(self.word(chunk.lower()), np.int32).tobytes()
        ids: list[int] = []
        for part in re.split("(" + "|".join(map(re.escape, self.special)) + ")", chunk) if "<|" in chunk else [chunk]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            # Lower case character by character: a final sigma is no case of its own.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for w in WORD.findall(part):
                ids += self.word("".join(map(self.bytes.__getitem__, w.encode())))
        return np.array(ids, np.int32).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; special tokens in it are recognised."""
        chunks, out = self.chunks, []
        for c in text.replace("\n", " ").split(" "):
            ids = chunks.get(c)
            if ids is None:
                if len(chunks) > CACHED:
                    chunks.clear()
                    self.pairs.clear()
                ids = chunks[c] = self.chunk(c)
            out.append(ids)
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of the ids, a space between them."""
        return self.text.joined(ids)[:-1].decode()


def worker_words(path: str) -> WordEncoder:

    def load() -> WordEncoder:
        with open(path, encoding="utf-8") as f:
            return WordEncoder(f.read())

    return per_worker(("words", path), load)


def encode_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id and token ids (array<int>) of every document; none for null and empty texts."""
    path = tokenizer_path(tokenizer, "word_bpe_49k.json")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_words(path)
        for batch in text_slices(batches):
            ids = [encoder.encode(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id, the ids as decimal text and the text they decode to."""
    path = tokenizer_path(tokenizer, "word_bpe_49k.json")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_words(path)
        for batch in batches:
            for row in range(0, batch.num_rows, 512):
                part = batch.slice(row, 512)
                ids = [np.asarray(x.values if x.values is not None else [], np.int32) for x in part.column("ids")]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([encoder.digits.joined(x)[:-1].decode() for x in ids], pa.large_string()),
                    pa.array([encoder.decode(x) for x in ids], pa.large_string()),
                ], ["doc_id", "n_tokens", "digits", "text"])

    return encoded.select(F.col("doc_id").cast("bigint"), "ids").mapInArrow(
        decode, "doc_id bigint, n_tokens bigint, digits string, text string"
    )


def document_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    decoded = decode_documents(encode_documents(spark.read.parquet(f"{folder}/documents.parquet")))
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("digits", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )
