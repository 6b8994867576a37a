"""Which members the feed's features carry, with which kinds of value, so that a changed format is noticed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakecat.session import reliable_checkpoint
from quakecat.sources.feed import FEED_AUDIT_SQL, STRICT_JSON, read_bodies


def _kind(value: Column) -> Column:
    """The JSON kind of a VARIANT: string, number, boolean, null, object or array."""
    typ = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | F.is_variant_null(value), "null")
        .when(typ == "STRING", "string")
        .when(typ == "BOOLEAN", "boolean")
        .when(typ.startswith("OBJECT"), "object")
        .when(typ.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def feed_schema_drift(responses: DataFrame) -> DataFrame:
    """One row for each member of the features' properties and kind of value: how many features, and fetched from when to when.

    The kind `missing` counts the features without the member, so the counts of a member add up to all features.
    Features without properties lack every member. Names are found in the data: new ones appear by themselves.
    """
    texts = read_bodies(responses).where("http_status = 200").select("fetched_at", F.explode("features").alias("text"))
    members = F.coalesce(
        F.from_json("text", "properties map<string, variant>", STRICT_JSON)["properties"], F.create_map().cast("map<string, variant>")
    )
    # A repeated member counts once, with its first value. Features alike in all kinds of value are counted together.
    named = texts.select("fetched_at", F.map_entries(members).alias("entries"))
    kinds = F.transform("entries", lambda e: F.struct(e["key"].alias("member"), _kind(e["value"]).alias("kind")))
    shape = F.array_sort(F.filter(kinds, lambda k, n: F.array_position(F.transform("entries", lambda e: e["key"]), k["member"]) == n + 1))
    shapes = reliable_checkpoint(
        named.groupBy(shape.alias("shape")).agg(
            F.count(F.lit(1)).alias("features"), F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at")
        )
    )
    # As with a schema that Spark infers, the driver gets the names alone.
    names = sorted(r[0] for r in shapes.select(F.explode("shape.member")).distinct().collect())
    absent = F.array_except(F.array(*map(F.lit, names)).cast("array<string>"), F.col("shape.member"))
    missing = F.transform(absent, lambda name: F.struct(name.alias("member"), F.lit("missing").alias("kind")))
    each = shapes.select(F.explode(F.concat("shape", missing)).alias("m"), "features", "first_fetched_at", "last_fetched_at")
    return each.groupBy("m.member", "m.kind").agg(
        F.sum("features").alias("features"), F.min("first_fetched_at").alias("first_fetched_at"), F.max("last_fetched_at").alias("last_fetched_at")
    )


# Reference SQL (DuckDB): every feature beside every member.
FEED_SCHEMA_DRIFT_SQL = f"""
WITH audited AS ({FEED_AUDIT_SQL}),
features AS (SELECT r.fetched_at, unnest(json_extract(body, '$.features[*]')) AS f
  FROM feed_responses r JOIN audited a USING (request_id) WHERE a.status = 'ok'),
props AS (SELECT fetched_at, CASE WHEN json_type(f, '$.properties') = 'OBJECT' THEN json_extract(f, '$.properties') ELSE '{{}}' END AS p FROM features),
members AS (SELECT DISTINCT unnest(json_keys(p)) AS member FROM props)
SELECT member, CASE coalesce(json_type(p, '$."' || member || '"'), 'missing') WHEN 'missing' THEN 'missing' WHEN 'VARCHAR' THEN 'string'
    WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS kind,
  count(*) AS features, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM props CROSS JOIN members GROUP BY ALL
"""
