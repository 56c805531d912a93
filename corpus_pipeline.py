"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return the columns
of the documents table, and each stage's result is written before the next one
reads it, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.llm import decontamination, packing, quality, secrets, simhash
from geotrail.workspace import fresh_path

SHORTEST_ITEM = 5


def set_aside(docs: DataFrame) -> DataFrame:
    """The text beside a struct of all other columns, which so never clash with an operator's own."""
    return docs.select("text", F.struct(*(c for c in docs.columns if c != "text")).alias("document"))


def restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select("text", "document.*").select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that satisfy the latest quality policy.

    Rows are judged one by one, repeated ones too; null and empty texts go.
    """
    rows = quality.ledger(set_aside(docs).withColumn("body", F.col("text")))
    return restored(rows.filter(quality.passes("1")).withColumnRenamed("body", "text"), docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Of repeated rows one stays. Different texts under one id are documents of
    their own: each stays unless it is a near-duplicate of another. Documents
    without an id have no place in the order of ids, and all stay.
    """
    key = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    groups = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"))
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("document"), key.alias("key"))
    kept = rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select("document.*")
    return kept.unionByName(docs.filter("doc_id is null"))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of test items out of the texts, and count the characters anew.

    A document that consists of such passages by half or more goes. Items of
    under ``SHORTEST_ITEM`` words are common phrases and mark nothing. Null and
    empty texts repeat no passage and stay, like repeated rows.
    """
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.overlaps(set_aside(docs), items, clean=True, shortest=SHORTEST_ITEM)
    rest = restored(found.filter("n_hit = 0 or 2 * n_hit < n_words"), docs)
    return rest.withColumn("n_chars", F.length("text").cast("bigint"))


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of every secret, and count the characters anew. All rows stay, null texts too."""
    found = secrets.scan(set_aside(docs))
    clean = found.withColumn("text", secrets.redacted(F.col("text"), F.col("secrets")))
    return restored(clean, docs).withColumn("n_chars", F.length("text").cast("bigint"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the training sequence that holds them."""
    return packing.packed_documents(spark, docs, packing.default_tokenizer())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("benchmark_decontamination", benchmark_decontamination),
    ("secret_scans", secret_scans),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, "corpus", name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
