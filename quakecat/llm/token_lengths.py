"""Exact histogram of encoded document lengths, and what it says about every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quakecat.llm.word_tokens import word_encoder
from quakecat.session import reliable_checkpoint

#: Lengths per block of the suffix sums: blocks are summed first, so no task holds all lengths.
BLOCK = 4096


def token_counts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """One row per document: n_tokens, its length in ids of the `tokenizer` file (null text: 0)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            sizes = [len(ids) // 4 for ids in encoder.encode(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.int64())], ["n_tokens"])

    return docs.select(F.col(text).cast("string")).mapInArrow(counted, "n_tokens long")


def length_histogram(counts: DataFrame, length: str = "n_tokens") -> DataFrame:
    """For each length that occurs, totals of the corpus read at that context limit.

    Columns: n_tokens; n_docs of exactly this length; docs_longer and tokens_longer, suffix sums over
    greater lengths; docs_up_to; tokens_total of the corpus; tokens_kept when every document is cut to
    this many tokens; quantile, the share of documents no longer than this. Lengths between two rows
    follow from the next longer row, so every limit can be answered. An empty input gives no rows.
    """
    hist = reliable_checkpoint(
        counts.groupBy(F.col(length).cast("long").alias("n_tokens")).agg(F.count(F.lit(1)).alias("n_docs"))
    ).withColumn("_block", F.floor(F.col("n_tokens") / BLOCK))
    tokens = F.sum(F.col("n_docs") * F.col("n_tokens"))
    blocks = hist.groupBy("_block").agg(F.sum("n_docs").alias("_docs"), tokens.alias("_tokens"))
    # One row per 4096 possible lengths: a document of a billion tokens gives 250,000 rows at most.
    later = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "_block",
        F.coalesce(F.sum("_docs").over(later), F.lit(0)).alias("_docs_after"),
        F.coalesce(F.sum("_tokens").over(later), F.lit(0)).alias("_tokens_after"),
        F.sum("_docs").over(everything).alias("_docs_all"),
        F.sum("_tokens").over(everything).alias("tokens_total"),
    )
    inside = Window.partitionBy("_block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.col("_docs_after") + F.coalesce(F.sum("n_docs").over(inside), F.lit(0))
    tokens_longer = F.col("_tokens_after") + F.coalesce(
        F.sum(F.col("n_docs") * F.col("n_tokens")).over(inside), F.lit(0)
    )
    return (
        hist.join(blocks, "_block")
        .select("*", longer.alias("docs_longer"), tokens_longer.alias("tokens_longer"))
        .select(
            "n_tokens",
            "n_docs",
            "docs_longer",
            "tokens_longer",
            (F.col("_docs_all") - F.col("docs_longer")).alias("docs_up_to"),
            "tokens_total",
            (F.col("tokens_total") - F.col("tokens_longer") + F.col("docs_longer") * F.col("n_tokens")).alias("tokens_kept"),
            (1 - F.col("docs_longer") / F.col("_docs_all")).alias("quantile"),
        )
    )
