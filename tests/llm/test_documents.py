"""Training-data operators against plain versions of the same rules, on small made-up rows."""

from __future__ import annotations

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from indicator_warehouse.llm import (
    jaccard_join, language_model, packing, perplexity_rules, quality_ranking, sharding, token_counts, toxicity,
    vector_search, word_bpe,
)
from indicator_warehouse.llm.batches import span_hashes, text_bytes, words_of

SCHEMA = "doc_id long, text string, lang string, score double, n long, shard int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def made_up_texts() -> list[str | None]:
    pick = random.Random(3)
    words = ["The", "rain", "it's", "falls", "naïve", "Straße", "日本", "12", "x", "…", "end.", "Σας"]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 90))) for _ in range(40)]
    odd = [None, "", " ", "\n", "a  b   c\n \n d", "word " * 3000, "z" * 4000, "a  　b", "<|endoftext|> x", "same", "same"]
    return texts + texts[:5] + odd


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents with nulls, repeats, long texts and columns named like results."""
    rows = [(i, t, None if i % 7 == 0 else "en", 0.5, 1, 2) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_every_operator_takes_an_empty_table(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    everyone = quality_ranking.remainder(2) >= 0
    assert packing.pack_documents(empty).count() == 0
    assert sharding.shard_documents(empty, 4).count() == 0
    assert perplexity_rules.apply_rules(empty).count() == 0
    assert token_counts.count_tokens(empty).count() == 0
    assert language_model.score_texts(empty, language_model.fit_model(empty)).count() == 0
    assert quality_ranking.score_quality(empty, quality_ranking.learn_ranking(empty, labels, everyone)).count() == 0
    assert jaccard_join.jaccard_components(empty).count() == 0
    assert toxicity.score_toxicity(empty, toxicity.learn_lexicon(empty, labels, everyone)).count() == 0
    assert word_bpe.encode_documents(empty).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.nearest(vectors, vectors["vec_id"] >= 0).count() == 0


def test_packing_holds_every_token_once_in_full_windows(documents):
    encoder = tokenizer("byte_bpe_50k.json")
    rows = packing.pack_documents(documents).collect()
    pieces, windows = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        windows[r["sequence_id"]].append((r["offset"], len(r["ids"]) // 4, r["window"]))
    for i, text in enumerate(made_up_texts()):
        whole = encoder.encode(text or "", add_special_tokens=False).ids + [0]
        at = 0
        for start, ids in sorted(pieces[i]):
            assert start == at and ids == whole[at: at + len(ids)]
            at += len(ids)
        assert at == len(whole)
    for held in windows.values():
        at = 0
        for offset, length, window in sorted(held):
            assert offset == at
            at += length
        assert at == window and window & (window - 1) == 0


def test_shards_depend_on_the_key_and_grow_into_the_new_one(spark):
    keys = spark.range(20_000).selectExpr("id AS doc_id", "if(id % 3 = 0, NULL, 'é') AS text")
    rows = sharding.shard_documents(keys, 7, slot_groups=5).collect()
    moved = [r for r in rows if r["shard"] != r["grown_shard"]]
    assert {r["grown_shard"] for r in moved} == {7} and abs(len(moved) / len(rows) - 1 / 8) < 0.02
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert (r["size"], r["text_crc32"]) == ((1, 0) if r["doc_id"] % 3 == 0 else (3, zlib.crc32("é".encode())))
    assert set(slots) == set(range(7)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_token_counts_equal_the_tokenizers(documents):
    encoder = tokenizer("byte_bpe_50k.json")
    counts = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(documents).collect()}
    for i, text in enumerate(made_up_texts()):
        assert counts[i] == (len((text or "").encode()), len(encoder.encode(text or "").ids))


def test_frequent_pieces_come_from_all_documents(spark):
    documents = spark.range(0, 9000, 1, 3).selectExpr("if(id < 6000, 'one', 'zebra') AS text")
    table = token_counts.frequent_pieces(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = text_bytes(pa.array(["one", "zebra"]))
    assert np.isin(span_hashes(text.data, text.offsets[:-1], text.offsets[1:]), table.keys).all()


def test_backtracking_equals_merging_and_decodes(documents):
    encoder = tokenizer("word_bpe_49k.json")
    rows = {r["doc_id"]: r for r in word_bpe.decode_documents(word_bpe.encode_documents(documents)).collect()}
    for i, text in enumerate(made_up_texts()):
        ids = encoder.encode(text or "", add_special_tokens=False).ids
        assert rows[i]["digits"] == " ".join(map(str, ids))
        assert rows[i]["text"] == encoder.decode(ids, skip_special_tokens=False)


def test_rules_count_what_a_plain_version_counts(documents):
    rows = {r["doc_id"]: r for r in perplexity_rules.apply_rules(documents).collect()}
    for i, text in enumerate(made_up_texts()):
        text = text or ""
        words = WORD.findall(text)
        seen, repeats = set(), 0
        for line in text.split("\n"):
            repeats += bool(WORD.search(line)) and line in seen
            seen.add(line)
        windows = collections.Counter(tuple(words[k: k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k: k + 5])] > 1 for j in range(5)}
        got = rows[i]
        assert (got["n_words"], got["word_chars"], got["n_dup_lines"], got["n_repeat_words"]) == (
            len(words), sum(map(len, words)), repeats, len(covered)
        )
        assert not (got["base_failed"] and got["kept"])


def test_perplexity_bands_reject_junk_that_passes_the_plain_rules(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    passed = perplexity_rules.document_rules(spark, medium).where("NOT base_failed").join(labels, "doc_id")
    shares = {r["quality"]: r["kept"] for r in passed.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[0] < 0.85 and shares[1] > 0.97


def test_byte_model_probabilities_add_up(spark):
    documents = spark.createDataFrame([(1, "abracadabra abracadabra", "en"), (2, "banana bandana cabana", "en")], "doc_id long, text string, lang string")
    counts = perplexity_rules.count_grams(documents)
    one = counts.groupBy("lang", perplexity_rules.F.shiftrightunsigned("gram", 32).alias("gram")).count()
    total = perplexity_rules.smoothed(one, 1, None).selectExpr("sum(p)", "count(*)", "min(p)").first()
    assert 0.5 < total[0] <= 1 and total[2] > 0


def test_byte_model_of_one_language_is_stored_in_bounded_parts(spark, monkeypatch):
    # Made-up random strings: nearly every n-gram is new.
    pick = random.Random(4)
    texts = ["".join(pick.choices("abcdefghijklmnop", k=400)) for _ in range(20)]
    documents = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    whole = perplexity_rules.fit_byte_model(documents)
    monkeypatch.setattr(perplexity_rules, "PART", 500)
    cut = perplexity_rules.fit_byte_model(documents)
    sizes = [len(np.load(f"{cut.folder}/{f}")) for f in os.listdir(cut.folder) if f.startswith("grams-")]
    assert len(sizes) > 10 and max(sizes) < 2 * 500
    scores = [{r["doc_id"]: r["log_probability"] for r in perplexity_rules.measure(documents, m).collect()} for m in (whole, cut)]
    assert scores[0] == pytest.approx(scores[1], rel=1e-9) and min(scores[0].values()) > 400 * perplexity_rules.UNSEEN / 2


def test_language_model_adds_up_and_base_score_is_exact(spark):
    texts = ["a b a b c", "a b d", "b a", None, "the A b", "c c c a"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = language_model.fit_model(documents)
    words = ["a", "b", "c", "d", "the", "unseen"]
    asked = spark.createDataFrame([(i, f"a {w}") for i, w in enumerate(words)] + [(9, "a")], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in language_model.score_texts(asked, model).collect()}
    assert all(s < 0 for s in scores.values()) and scores[1] > scores[3] > scores[5]
    tokens = [t for text in texts for t in [*(text or "").lower().split(), "</s>"]]
    counts, n = collections.Counter(tokens), len(tokens)
    for r in language_model.score_texts(documents, model).collect():
        own = [*(texts[r["doc_id"]] or "").lower().split(), "</s>"]
        want = sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (len(counts) + 1))) for t in own)
        assert math.isclose(r["base_score"], want, rel_tol=1e-9) and r["n_known"] == r["n_tokens"] == len(own)


@pytest.mark.parametrize("size,share", [(3, (9, 10)), (2, (4, 5))])
def test_components_equal_comparing_all_pairs(spark, size, share):
    pick, texts = random.Random(5), [None, " ", "one", "one", "One  two", "one two"]
    for _ in range(60):
        base = [pick.choice("abcdefghij") + pick.choice("xyz") for _ in range(pick.randint(3, 60))]
        for _ in range(5):
            copy = list(base)
            for _ in range(pick.randint(0, 3)):
                copy[pick.randrange(len(copy))] = pick.choice("qrs")
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append(set(zip(*[words[k:] for k in range(size)])) if len(words) >= size else {tuple(words)} - {()})
    parent = list(range(len(texts)))

    def root(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and share[1] * len(sets[a] & sets[b]) >= share[0] * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    found = jaccard_join.jaccard_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), size, share)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == {
        i: (len(s), root(i)) for i, s in enumerate(sets)
    }


def test_documents_that_share_only_a_passage_are_left_out_before_comparing(spark):
    passage = " ".join(f"p{k}" for k in range(50))
    texts = [f"{passage} " + " ".join(f"own{i}-{k}" for k in range(30)) for i in range(40)]
    texts += [f"{texts[0]} end", f"{texts[0]} stop"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sizes = jaccard_join.whole_sets(documents, 5).select("doc", "n")
    sets = jaccard_join.linkable_sets(documents, sizes, 5, (4, 5)).collect()
    assert sorted(r["n"] for r in sets) == [76, 77, 77] and all(sum(map(len, r["fragments"])) == r["n"] for r in sets)
    found = {r["doc_id"]: r["component_id"] for r in jaccard_join.jaccard_components(documents).collect()}
    assert found == {i: 0 if i >= 40 else i for i in range(42)}


def test_a_repeated_id_with_two_texts_links_by_each(spark):
    one, other = (" ".join(f"{x}{k}" for k in range(40)) for x in "ab")
    rows = [(1, one), (1, other), (2, f"{one} end"), (3, f"{other} end"), (4, other), (4, other), (None, one)]
    found = jaccard_join.jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in found) == [(0, 1), (1, 1), (1, 1), (2, 1), (3, 1), (4, 1), (4, 1)]


def test_segments_equal_the_recursive_definition():
    def maximal(scores: list[float], at: int = 0) -> list[tuple[int, int]]:
        """The best segment, then those to its left and right."""
        sums = [(sum(scores[s:e]), s - e, s, e) for s in range(len(scores)) for e in range(s + 1, len(scores) + 1)]
        if not sums or max(sums)[0] <= 0:
            return []
        _, _, s, e = max(sums)
        return [*maximal(scores[:s], at), (at + s, at + e), *maximal(scores[e:], at + e)]

    pick = random.Random(2)
    for _ in range(300):
        toxic = {k: pick.choice([0.3, 0.9, 1.7]) + pick.random() / 100 for k in range(14) if pick.random() < 0.4}
        found = toxicity.segments(list(toxic), list(toxic.values()))
        assert [(s, e) for s, e, _ in found] == maximal([toxic.get(k, toxicity.STEP) for k in range(14)])


def test_toxic_words_are_learned_where_toxic_labels_are_rare(spark):
    # Made-up documents: the insult is in every toxic one and in a tenth of the many others.
    documents = spark.range(1000).selectExpr("id AS doc_id", "if(id < 40 OR id % 10 = 0, 'you grubwort there', 'you over there') AS text")
    labels = spark.range(1000).selectExpr("id AS doc_id", "int(id < 40) AS toxic")
    lexicon = toxicity.learn_lexicon(documents, labels, F.lit(True))
    assert lexicon.hashes.tolist() == words_of(text_bytes(pa.array(["grubwort"]))).hashes.tolist()


def test_quality_weights_are_the_best_over_all_pairs(spark):
    # Made-up documents: bad ones shout more often, but not always.
    rng = np.random.default_rng(5)
    good = rng.random(240) < 0.7
    texts = [" ".join("WORD" if x < (0.2 if g else 0.4) else "word" for x in rng.random(rng.integers(5, 40))) for g in good]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)], "doc_id long, quality int")
    ranking = quality_ranking.learn_ranking(documents, labels, F.lit(True))
    rows = quality_ranking.features(text_bytes(pa.array(texts)))
    assert np.allclose(ranking.mean, rows.mean(0), atol=1e-6)
    x, scores = np.clip((rows - ranking.mean) / ranking.scale, -8, 8), ranking.of(rows)
    lose = 1 / (1 + np.exp(scores[good][:, None] - scores[~good]))
    slope = 1e-3 * ranking.weights - (lose.sum(1) @ x[good] - lose.sum(0) @ x[~good]) / lose.size
    assert np.abs(slope).max() < 5e-4


def test_held_out_quality(spark, medium):
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{medium}/labels.parquet").collect()}
    rows = quality_ranking.document_quality(spark, medium).collect()
    held = [r["predicted"] == labels[r["doc_id"]] for r in rows if r["held_out"] and r["doc_id"] in labels]
    assert len(held) > 20 and sum(held) / len(held) > 0.93


def test_held_out_toxic_documents_are_found(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    held = [r for r in toxicity.document_toxicity(spark, folder).collect() if r["held_out"] and r["doc_id"] in labels]
    toxic, other = ([r for r in held if labels[r["doc_id"]] == kind] for kind in (1, 0))
    assert len(toxic) > 50 and sum(r["predicted"] for r in toxic) > 0.85 * len(toxic)
    assert sum(r["predicted"] for r in other) < 0.02 * len(other)
    cut = sorted(r["score"] for r in other)[int(0.9 * len(other))]
    assert sum(r["score"] > cut for r in toxic) > 0.9 * len(toxic)


def test_neighbours_reach_nine_tenths_of_the_true_ones(spark, medium):
    vectors = {r["vec_id"]: np.array(r["embedding"], float) for r in spark.read.parquet(f"{medium}/embeddings.parquet").collect()}
    found = collections.defaultdict(list)
    for r in vector_search.embedding_neighbours(spark, medium).orderBy("query_id", "rank").collect():
        assert math.isclose(r["score"], np.linalg.norm(vectors[r["query_id"]] - vectors[r["vec_id"]]), rel_tol=1e-12)
        found[r["query_id"]].append(r["vec_id"])
    hits = 0
    for query, near in found.items():
        others = sorted((np.linalg.norm(vectors[query] - v), i) for i, v in vectors.items() if i != query)
        hits += len(set(near) & {i for _, i in others[:10]})
    assert set(found) == {i for i in vectors if i % 100 == 0} and hits >= 0.9 * 10 * len(found)
