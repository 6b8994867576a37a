"""Exact duplicates of whole texts, found by merging sorted runs of digests up a tree.

Each run holds the digests of one shard of the documents, in order and once each. In every round, groups of runs
come together and are merged in order, and of equal digests the row with the id to retain stays. So a text
that a third of all documents share enters each round as one row per run, never as its many copies. Runs are
cut into lanes by digest: each lane has a tree of its own, and the last round is as wide as the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakecat.session import reliable_checkpoint

#: How many runs merge into one in each round.
FAN_IN = 8


def text_digest(text: str = "text") -> Column:
    """SHA-256 of the text in UTF-8, in lowercase hex; a null text counts as empty."""
    return F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary"), 256)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", keep: str = "smallest", runs: int | None = None, fan_in: int = FAN_IN
) -> DataFrame:
    """Which document stays for every group of identical texts.

    Columns: `id_col`, keep_id, group_size, kept, text_sha256, n_chars_verified. Texts are equal when their
    SHA-256 digest and their length agree. `keep` is `smallest` or `largest` id. Null texts count as empty
    texts. Rows repeated with the same id and text are one document and give one row. A null id loses
    against any other id. Other columns of `docs` are ignored; an empty table gives no rows. There are `runs` runs
    at the lowest level, by default as many as the session has shuffle partitions.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    best = F.min if keep == "smallest" else F.max
    runs = runs or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    digests = reliable_checkpoint(
        docs.select(
            F.col(id_col).alias("_id"),
            F.unhex(text_digest(text)).alias("_digest"),
            F.length(whole).cast("long").alias("_chars"),
        )
        .distinct()
        .withColumn("_run", F.pmod(F.xxhash64("_id"), F.lit(runs)).cast("int"))
    )
    key = ["_digest", "_chars"]
    lowest = digests.groupBy("_run", *key).agg(best("_id").alias("_keep"), F.count(F.lit(1)).alias("_size"))
    merged, left = lowest.withColumn("_lane", F.pmod(F.xxhash64("_digest"), F.lit(runs))), runs
    while left > 1:
        left = -(-left // fan_in)
        merged = _merged(merged.withColumn("_run", F.floor(F.col("_run") / fan_in)), key, keep)
    # The answer goes back down by run: at most one row per run and digest meets the top of the tree,
    # and the copies of a text then meet their own run's row, so no key gathers all copies.
    top = merged.select(*key, "_keep", "_size")
    answers = lowest.select("_run", *key).join(top, key)
    return digests.join(answers, ["_run", *key]).select(
        F.col("_id").alias(id_col),
        F.col("_keep").alias("keep_id"),
        F.col("_size").alias("group_size"),
        F.col("_id").eqNullSafe(F.col("_keep")).alias("kept"),
        F.lower(F.hex("_digest")).alias("text_sha256"),
        F.col("_chars").alias("n_chars_verified"),
    )


def _merged(runs: DataFrame, key: list[str], keep: str) -> DataFrame:
    """Bring rows of one lane and run together, in order, and keep the first of those that are equal in `key`.

    Each run had a digest once, so no more rows are equal than runs were merged.
    """
    order = F.asc_nulls_last("_keep") if keep == "smallest" else F.desc_nulls_last("_keep")
    equal = Window.partitionBy("_lane", "_run", *key).orderBy(order)
    all_equal = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    merged = runs.repartition("_lane", "_run").withColumns({"_size": F.sum("_size").over(all_equal), "_nth": F.row_number().over(equal)})
    return merged.where("_nth = 1").drop("_nth")
