"""Runnable jobs over the tables of a folder: documents, labels, pages, embeddings and benchmark.

Each takes a session and the folder that holds the tables, one Parquet table each, and returns one row
per document, page, vector or length. Tokenizer files are read from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakecat.llm import exact_dedup, importance, near_duplicates, packing, page_text, piece_codec, secrets, text_quality, token_lengths, url_rules
from quakecat.llm.close_vectors import close_vectors
from quakecat.plans.tables import table

#: Rules for hosts and paths; the longest that fits a URL decides.
PATH_RULES = [
    url_rules.path_rule("allow", "org", "/"),
    url_rules.path_rule("block", "example.org", "/es/"),
    url_rules.path_rule("block", "example.org", "/en/1"),
    url_rules.path_rule("allow", "com", "/fr/"),
    url_rules.path_rule("block", "com", "/de/"),
]
#: Words of spam addresses, which decide where no path rule fits.
SPAM_WORDS = [
    "ads-track", "adserver", "adult", "bets", "casino", "cheap-pills", "free-bets", "free-download", "payday-loans", "pills", "porn", "replica-watches",
    "torrent", "tracker", "viagra", "xxx",
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, their number, and whether decoding them gives the text back."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digests = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))
    encoded = piece_codec.encode_pieces(digests, model)
    decoded = piece_codec.decode_pieces(encoded.withColumn("kept_ids", F.col("ids")), model)
    return decoded.select(
        "doc_id",
        F.size("kept_ids").cast("long").alias("n_tokens"),
        F.col("kept_ids").alias("ids"),
        (F.xxhash64("text") == F.col("digest")).alias("round_trip"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 in a hundred of their two-word shingles."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=2, percent=80)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), window=2048, end_id=1)
    digested = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack_pieces(digested, window=2048)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return page_text.extract_pages(pages).withColumn("n_chars", F.length("text").cast("long"))


def token_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents by encoded length, with what each context limit keeps of the corpus."""
    counts = token_lengths.token_counts(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return token_lengths.length_histogram(counts)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.9."""
    return close_vectors(table(spark, tables_dir, "embeddings"), cosine=0.9)


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds secrets: counts of the known kinds, their digest, and all spans."""
    found = secrets.find_secrets(table(spark, tables_dir, "documents").select("doc_id", "text"))

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("known_secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(secrets.listed(F.col("known_secrets")).cast("binary"), 256)
    return found.select("doc_id", *map(of_kind, secrets.KINDS), digest.alias("base_sha256"), secrets.listed(F.col("secrets")).alias("spans"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, by a checksum of their id, whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_model(docs: DataFrame, tables_dir: str) -> text_quality.QualityModel:
    """A quality model that has learned from the labels of documents that aren't held out."""
    labels = table(docs.sparkSession, tables_dir, "labels").where(~held_out())
    return text_quality.train_quality_model(docs, labels)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is of good quality, judged by its text alone."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = text_quality.score_quality(docs, quality_model(docs, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL may be used, and the host and path rule that says so, if any."""
    rules = [*PATH_RULES, *(url_rules.word_rule("block", words) for words in SPAM_WORDS)]
    judged = url_rules.judge_urls(table(spark, tables_dir, "pages").select("page_id", "url"), rules)
    by_path = F.when(F.col("rule").isin([r.name for r in PATH_RULES]), F.col("rule"))
    return judged.select("page_id", "host", "path", by_path.alias("rule"), "verdict")


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with identical texts; the one with the largest id stays."""
    found = exact_dedup.exact_duplicates(table(spark, tables_dir, "documents"), keep="largest")
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they resemble the texts of the benchmark."""
    docs, target = (table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return importance.resample(docs, target, percent=25, least_words=20).select("doc_id", "n_features", "weight", "score", "rank")
