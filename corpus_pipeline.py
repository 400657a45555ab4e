"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written
as Parquet and read again as the next stage's documents. All stages but the last
return whole documents. Every row is judged for itself, also where its doc_id is
null or repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_warehouse.llm import jaccard_join, packing, perplexity_rules, quality_ranking
from indicator_warehouse.llm.stored import filter_by_key, shared_folder, written


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the pairwise quality ranking puts above its cut."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality_ranking.keep_good(docs, quality_ranking.learn_ranking(docs, labels, F.lit(True)))


def free_name(docs: DataFrame) -> str:
    """A column name that the documents do not have."""
    name = "row_key"
    while name in docs.columns:
        name += "_"
    return name


def keep_fluent(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the plain text rules and lie in their language's perplexity band."""
    # The verdict depends on text and language alone, so their hash can stand for the row.
    key = free_name(docs)
    keyed = docs.withColumn(key, F.xxhash64(F.coalesce("text", F.lit("")), F.coalesce("lang", F.lit(""))))
    judged = perplexity_rules.apply_rules(keyed.select(F.col(key).alias("doc_id"), "text", "lang"))
    return filter_by_key(keyed, key, judged.where("NOT kept").select("doc_id"), among=False)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the lowest doc_id of every group linked by sharing four fifths of their five-word n-grams.

    Of rows with the same doc_id and text one stays. Texts without a word link with nothing and all stay.
    """
    key = free_name(docs)
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    found = jaccard_join.jaccard_components(keyed.select(F.col(key).alias("doc_id"), "text"))
    found = written(found.select(F.col("doc_id").alias("row_key"), "n_shingles", "component_id").distinct(), "groups")
    rows = keyed.groupBy(F.col(key).alias("row_key")).agg(F.first("doc_id").alias("doc_id"), (F.count("*") > 1).alias("repeated"))
    least = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key", "repeated")).alias("least")
    first = written(
        found.where("n_shingles > 0").join(rows, "row_key").groupBy("component_id").agg(least).select("least.row_key", "least.repeated"),
        "first-of-groups",
    )
    alone = first.where("NOT repeated").select("row_key").unionByName(found.where("n_shingles = 0").select("row_key"))
    repeated = filter_by_key(keyed, key, first.where("repeated").select("row_key"), among=True)
    return filter_by_key(keyed, key, alone, among=True).unionByName(repeated.dropDuplicates(["doc_id", "text"]))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of every document and their places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("quality rules", keep_fluent),
    ("near duplicates", keep_one_of_each),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; the results lie in the session's shared folder."""
    root = f"{shared_folder(spark)}/corpus-pipeline-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{root}/stage-{number}")
        docs = spark.read.parquet(f"{root}/stage-{number}")
    return docs
