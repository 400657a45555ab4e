"""The corpus pipeline keeps clean documents, drops junk and copies, and packs the rest."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from indicator_warehouse.llm import quality_ranking


def test_stages_filter_whole_documents_and_pack_them(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    kept = corpus_pipeline.keep_quality(spark, docs, medium)
    assert kept.columns == docs.columns
    good, bad = (kept.join(labels.where(f"quality = {q}"), "doc_id").count() / labels.where(f"quality = {q}").count() for q in (1, 0))
    assert good > 0.97 and bad < 0.1
    fluent = corpus_pipeline.keep_fluent(spark, kept, medium)
    assert fluent.columns == docs.columns and fluent.count() > 0.95 * kept.count()
    single = corpus_pipeline.keep_one_of_each(spark, docs, medium)
    assert single.columns == docs.columns and single.select("text").distinct().count() == single.count()
    assert corpus_pipeline.pack(spark, single, medium).select("doc_id").distinct().count() == single.count()


def test_rows_with_null_or_repeated_ids_get_their_own_verdict(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").where("lang = 'en' AND n_chars BETWEEN 500 AND 3000").limit(60)
    rows = docs.select("text", "lang").distinct().collect()
    # Made-up junk: one word over and over.
    junk = "spam " * 50
    made = [(5, r["text"], r["lang"]) for r in rows] + [(None, junk, "en"), (5, junk, "en")]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string")
    fluent = corpus_pipeline.keep_fluent(spark, table, medium)
    assert fluent.where(f"text = '{junk}'").count() == 0 and fluent.where("doc_id = 5").count() > len(rows) / 2
    copies = [(7, "a b c d e f g"), (7, "a b c d e f g"), (None, "a b c d e f g"), (3, "a b c d e f g"), (7, "h i j k l m n"), (None, None)]
    single = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(copies, "doc_id long, text string"), medium)
    assert sorted(map(tuple, single.collect()), key=str) == [(3, "a b c d e f g"), (7, "h i j k l m n"), (None, None)]


def test_quality_cut_counts_every_labelled_document(spark, tmp_path):
    """With every document labelled, the cut lies where as many score lower as are labelled bad."""
    # Made-up documents: words of random digits, more of them in good ones.
    spark.range(14_000).selectExpr("id AS doc_id", "id % 7 > 0 AS good").selectExpr(
        "doc_id", "int(good) AS quality",
        "array_join(transform(sequence(1, 3 + int(good) + int(pmod(xxhash64(doc_id), 9))), i -> hex(xxhash64(doc_id, i))), ' ') AS text",
    ).write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    rows.select("doc_id", "quality").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_quality(spark, rows.select("doc_id", "text"), str(tmp_path))
    ranking = quality_ranking.learn_ranking(rows.select("doc_id", "text"), rows.select("doc_id", "quality"), F.lit(True))
    scores = sorted(r["rank_score"] for r in quality_ranking.score_quality(rows, ranking).collect())
    assert abs(ranking.cut - (scores[1999] + scores[2000]) / 2) < 1e-9
    assert scores[2000] < scores[2050] and 11_950 < kept.count() < 12_050
