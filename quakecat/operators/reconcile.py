"""Compare fed events with the archived catalog, id by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _side(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("id").agg(
        F.max("updated").alias(f"{name}_updated"),
        F.count_distinct("updated").alias(f"{name}_versions"),
        F.lit(True).alias(f"in_{name}"),
    )


def reconcile(archive: DataFrame, fed: DataFrame) -> DataFrame:
    """Per id of either side: presence, newest `updated` and version counts, and which is newer."""
    both = _side(archive, "archive").join(_side(fed, "feed"), "id", "full")
    a, f = F.col("archive_updated"), F.col("feed_updated")
    in_a = F.coalesce(F.col("in_archive"), F.lit(False))
    in_f = F.coalesce(F.col("in_feed"), F.lit(False))
    state = (
        F.when(~in_f, "archive_only")
        .when(~in_a, "feed_only")
        .when(f > a, "feed_newer")
        .when(a > f, "archive_newer")
        .otherwise("same")
    )
    return both.select(
        "id",
        in_a.alias("in_archive"),
        in_f.alias("in_feed"),
        "archive_updated",
        "feed_updated",
        F.coalesce(F.col("archive_versions"), F.lit(0)).alias("archive_versions"),
        F.coalesce(F.col("feed_versions"), F.lit(0)).alias("feed_versions"),
        state.alias("state"),
    )
