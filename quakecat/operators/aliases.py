"""Ids that mean the same earthquake, from the feed's lists of alternative ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakecat.operators.components import connected_components


def event_aliases(features: DataFrame) -> DataFrame:
    """For each distinct archived id the smallest archived id of its earthquake, and how many archived ids that has.

    `features` has the columns id and ids, a text that lists ids between commas; white space around them and
    empty entries don't count. A row ties its id to all ids of its list. Ties work both ways and chain, also over ids
    that aren't archived themselves.
    """
    listed = F.transform(F.split(F.coalesce("ids", F.lit("")), ","), lambda entry: F.regexp_replace(entry, r"(?U)^\s+|\s+$", ""))
    others = F.filter(listed, lambda entry: entry != "")
    archived = features.where("id is not null")
    # An id is also tied to itself, so that rows that list it are tied to its own.
    ties = archived.select("id", F.explode(F.array_union(F.array("id"), others)).alias("other"))
    # Most listed ids stand in the rows of one archived id and tie nothing. The others tie all ids that list
    # them to the smallest of these, so only archived ids that have company are grouped.
    shared = ties.groupBy("other").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    links = ties.join(shared.select("other", "first"), "other").where("id > first").select("id", "first")
    groups = connected_components(links, "id", "first").select(F.col("node").alias("id"), F.col("component").alias("event_id"))
    sizes = groups.groupBy("event_id").agg(F.count(F.lit(1)).alias("archived_ids"))
    grouped = archived.select("id").distinct().join(groups.join(sizes, "event_id"), "id", "left")
    return grouped.select("id", F.coalesce("event_id", "id").alias("event_id"), F.coalesce("archived_ids", F.lit(1)).cast("bigint").alias("archived_ids"))
