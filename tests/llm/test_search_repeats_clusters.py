"""Lexical search, repeated passages and clustering against plain versions, on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from indicator_warehouse.llm import clustering, lexical_search, packing, repeated_passages, token_counts
from indicator_warehouse.llm.repeated_passages import RunLengthIndex

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: chr(c + 32) for c in range(65, 91)})
DOCUMENTS = "doc_id long, text string, rank int, score double, shard int, spans string"


def made_up_texts() -> list[str | None]:
    """Words in any order, with passages that several texts share, copies, and odd texts."""
    pick = random.Random(5)
    words = ["rain", "Rain", "it's", "naïve", "Straße", "日本", "x1", "the", "falls", "ÉTÉ", "\n", "--"]
    shared = [" ".join(pick.choices(words, k=25)) for _ in range(4)]
    texts = [" ".join(pick.choices(words, k=pick.randint(0, 60)) + pick.choices([*shared, ""], k=2) + pick.choices(words, k=9)) for _ in range(60)]
    odd = [None, "", " ", "a" * 49, "a" * 50, "a" * 5000, "ab" * 300, " " * 400, "same", "same"]
    return texts + texts[:6] + odd


@pytest.fixture(scope="module")
def documents(spark):
    rows = [((i * 37) % 101, t, 1, 0.5, 2, "x") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, (None, rows[0][1], None, None, None, None)], DOCUMENTS).repartition(5)


def texts_of(documents) -> list[tuple[int, str]]:
    return [(r["doc_id"], r["text"] or "") for r in documents.collect() if r["doc_id"] is not None]


def test_ranking_equals_scoring_every_document(spark, documents, monkeypatch):
    monkeypatch.setattr(lexical_search, "OPENED", 1)
    counts = [(i, c, sum(c.values())) for i, t in texts_of(documents) if (c := collections.Counter(x.translate(LOWER) for x in TERM.findall(t)))]
    n, length = len(counts), sum(c[2] for c in counts)
    holding = collections.Counter(t for _, c, _ in counts for t in c)
    items = [(1, "The rain's x1"), (2, "été ÉTÉ 日本"), (3, None), (4, "unknown"), (5, "naïve Straße falls rain the"), (5, "naïve Straße falls rain the")]
    want = []
    for item, text in dict(items).items():
        scores = []
        for doc, c, size in counts:
            m = 10 + 90 * size * n // length
            scores.append((-sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in {x.translate(LOWER) for x in TERM.findall(text or "")} if c[t]
            ), doc))
        want += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(x for x in scores if x[0])[:10], 1)]
    found = lexical_search.rank_documents(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == want and len(want) > 25


def without_repeats(texts: list[tuple[int, bytes]], length: int) -> list[tuple[int, bytes, int]]:
    owner: dict[bytes, int] = {}
    for i, b in texts:
        for p in range(len(b) - length + 1):
            owner[b[p: p + length]] = min(i, owner.get(b[p: p + length], i))
    out = []
    for i, b in texts:
        gone = [False] * len(b)
        for p in range(len(b) - length + 1):
            if owner[b[p: p + length]] < i:
                gone[p: p + length] = [True] * length
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((i, bytes(c for c, g in zip(b, gone) if not g), spans))
    return sorted(out)


@pytest.mark.parametrize("length", [27, 50, 81])
def test_repeats_equal_a_comparison_of_all_passages(documents, length):
    rows = repeated_passages.remove_repeats(documents, length).collect()
    got = sorted((r["doc_id"], bytes(r["kept"]), len(r["spans"])) for r in rows if r["doc_id"] is not None)
    want = without_repeats([(i, t.encode()) for i, t in texts_of(documents)], length)
    assert got == want and sum(w[2] for w in want) > 20
    for r in rows:
        assert sum(s["end"] - s["first"] for s in r["spans"]) == r["n_bytes"] - len(r["kept"])
    (lone,) = [r for r in rows if r["doc_id"] is None]
    assert not lone["spans"]


def test_matching_statistics_of_texts_that_are_not_indexed():
    """Each match is as long as the longest found by search, and lies where the index says."""
    pick, end = random.Random(1), bytes([repeated_passages.END])
    held = ["".join(pick.choices("ab", k=30)) for _ in range(5)]
    text = b"".join(t.encode() + end for t in held)
    index = RunLengthIndex(np.frombuffer(text, np.uint8), np.cumsum([31] * 5), np.arange(5), 8)
    asked = "".join(pick.choices("abc", weights=[9, 9, 1], k=80))
    for _, at, match, row in index.stream(np.frombuffer(asked.encode(), np.uint8), np.array([0]), np.array([80])):
        rest = asked[at[0]:]
        longest = max(n for n in range(81 - at[0]) if any(rest[:n] in t for t in held))
        assert match[0] == longest
        if longest >= 8:
            assert index.smallest_owner(row)[0] == next(i for i, t in enumerate(held) if rest[:8] in t)


VECTORS = "vec_id long, embedding array<float>, cluster int, distance string"


def test_clusters_equal_a_plain_loop(spark):
    pick = np.random.default_rng(2)
    vectors = pick.normal(size=(300, 64)).astype(np.float32).round(3)
    vectors[200:] = vectors[:100]  # ties
    odd = [None, [], [1.0] * 63, [float("nan")] * 64, [None] * 64, [float("inf")] * 64]
    rows = [(i, v, 1, "x") for i, v in enumerate([*vectors.tolist(), *odd])] + [(None, [1.0] * 64, 1, "x")]
    found, centroids = clustering.cluster_vectors(spark.createDataFrame(rows, VECTORS).repartition(4), clusters=5, rounds=3)
    x = np.floor(vectors.astype(float) * 1024).astype(np.int64)
    order = sorted(range(300), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:5]
    centre = x[order].copy()
    for last in (False, False, False, True):
        distance = ((x[:, None] - centre) ** 2).sum(2)
        best = distance.argmin(1)
        for c in set(best.tolist()) if not last else ():
            centre[c] = x[best == c].sum(0) // (best == c).sum()
    assert (centroids == centre).all()
    assert {tuple(r) for r in found.collect()} == set(zip(range(300), best.tolist(), distance.min(1).tolist()))


def test_empty_tables(spark):
    documents = spark.createDataFrame([], DOCUMENTS)
    items = spark.createDataFrame([(1, "rain")], "item_id long, text string")
    assert lexical_search.rank_documents(documents, items).isEmpty()
    assert lexical_search.rank_documents(documents, items.limit(0)).isEmpty()
    assert repeated_passages.remove_repeats(documents).isEmpty()
    found, centroids = clustering.cluster_vectors(spark.createDataFrame([], VECTORS))
    assert found.isEmpty() and not len(centroids)


def test_two_million_blanks_have_the_tokenizer_s_ids(spark):
    text = "a" + " " * 2_000_000 + "b\n"
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    documents = spark.createDataFrame([(1, text)], "doc_id long, text string")
    pieces = packing.pack_documents(documents).orderBy("start").collect()
    assert np.frombuffer(b"".join(bytes(p["ids"]) for p in pieces), "<u4").tolist() == [*ids, 0]
    assert token_counts.count_tokens(documents).first()["n_tokens"] == len(ids)
