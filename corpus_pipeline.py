"""From raw documents to packed training sequences, in stages that each read what the last one wrote.

A stage takes a session, the documents left so far and the folder of input tables, and returns a DataFrame. All
but the last return the columns of the documents they got. Every stage works on any input: null texts count as
empty, an empty table stays empty, and other columns than doc_id and text pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakecat.llm import exact_dedup, jobs, near_duplicates, packing, secrets, text_quality
from quakecat.plans.tables import table
from quakecat.session import job_folder


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier finds more likely good than not."""
    scored = text_quality.score_quality(docs, jobs.quality_model(docs, sf_dir), score="_quality")
    return scored.where(F.col("_quality") >= 0.5).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group with identical texts, the one with the largest id.

    Rows repeated with one id and text are copies too, and one of them stays.
    """
    found = exact_dedup.exact_duplicates(docs, keep="largest").where("kept")
    kept = found.select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest"))
    rows = docs.withColumns({"_digest": exact_dedup.text_digest()})
    same = rows["doc_id"].eqNullSafe(kept["_id"]) & (rows["_digest"] == kept["_digest"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_digest"]).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group linked by 80 in a hundred equal five-word shingles, the one with the smallest id."""
    dropped = near_duplicates.near_duplicates(docs).where("doc_id is not null and not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with `[secret]` in place of each secret in their texts."""
    found = secrets.find_secrets(docs, known="_known", spans="_spans")
    return found.withColumn("text", secrets.masked(F.col("text"), F.col("_spans"))).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens: every piece of every document, with its ids and its place."""
    pieces = packing.token_pieces(docs, jobs.tokenizer_file("word_bpe_49k.json"))
    return packing.pack_pieces(pieces)


STAGES = [
    ("quality", good_quality),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents` of the folder `sf_dir`, each written before the next one reads it."""
    folder, docs = job_folder(spark, "corpus"), table(spark, sf_dir, "documents")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
