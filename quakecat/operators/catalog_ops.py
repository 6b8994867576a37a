"""Catalog maintenance and summaries: newest version per event, version history, merges,
rollups, approximate distinct counts, top events per group, spelling variants and place classes."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quakecat.functions.places import RULE_SETS, classify
from quakecat.operators.sequence import with_global_position
from quakecat.schema import CATALOG_NAMES


def newest_per_id(rows: DataFrame, columns: list[str] = CATALOG_NAMES) -> DataFrame:
    """One row per id: the one with the greatest `updated` (a null `updated` ranks lowest).

    The max of a struct led by `updated` is an ordinary aggregate: map tasks combine their rows
    first, so an id repeated in a third of all rows still shuffles one row per map task.
    """
    rest = [c for c in columns if c not in ("id", "updated")]
    best = F.max(F.struct(F.col("updated"), *[F.col(c) for c in rest])).alias("best")
    return rows.groupBy("id").agg(best).select(
        *[F.col("id") if c == "id" else F.col("best").getField(c).alias(c) for c in columns]
    )


def dedupe_catalog(catalog: DataFrame) -> DataFrame:
    """Reduce the catalog to one row per event id, keeping each event's newest version."""
    return newest_per_id(catalog)


def upsert_catalog(catalog: DataFrame, fed: DataFrame) -> DataFrame:
    """Merge fed rows into the catalog so each id keeps only its newest version (idempotent)."""
    return newest_per_id(catalog.select(*CATALOG_NAMES).unionByName(fed.select(*CATALOG_NAMES)))


def catalog_versions(catalog: DataFrame) -> DataFrame:
    """Every (id, updated) version with its validity period.

    version is the 1-based rank of `updated` within the id, superseded_at the id's next greater
    `updated`. Versions are numbered by a global (id, updated) position rather than a window per id,
    so an id with a huge history is spread over many tasks.
    """
    versions = (
        catalog.where(F.col("updated").isNotNull())
        .groupBy("id", "updated")
        .agg(F.max(F.struct("magnitude", "status", "place")).alias("v"))
    )
    pos = with_global_position(versions, ["id", "updated"])
    nxt = pos.select((F.col("pos") - 1).alias("pos"), F.col("id").alias("next_id"), F.col("updated").alias("next_updated"))
    first = pos.groupBy("id").agg(F.min("pos").alias("first_pos"))
    superseded = F.when(F.col("next_id") == F.col("id"), F.col("next_updated"))
    return (
        pos.join(nxt, "pos", "left")
        .join(first, "id")
        .select(
            "id",
            "updated",
            (F.col("pos") - F.col("first_pos") + 1).cast("int").alias("version"),
            superseded.alias("superseded_at"),
            superseded.isNull().alias("is_current"),
            F.col("v.magnitude").alias("magnitude"),
            F.col("v.status").alias("status"),
            F.col("v.place").alias("place"),
        )
    )


def magnitude_revisions(versions: DataFrame, min_change: float = 0.3) -> DataFrame:
    """Versions whose magnitude differs by at least `min_change` from the id's previous version.

    `versions` holds (id, updated, magnitude) rows; repeated (id, updated) pairs count once.
    Neighbouring versions meet through a global (id, updated) position, not a window per id.
    """
    distinct = versions.groupBy("id", "updated").agg(F.max("magnitude").alias("magnitude"))
    pos = with_global_position(distinct, ["id", "updated"])
    prev = pos.select(
        (F.col("pos") + 1).alias("pos"),
        F.col("id").alias("prev_id"),
        F.col("updated").alias("prev_updated"),
        F.col("magnitude").alias("prev_magnitude"),
    )
    change = F.col("magnitude") - F.col("prev_magnitude")
    return (
        pos.join(prev, "pos")
        .where(F.col("prev_id") == F.col("id"))
        .select("id", "prev_updated", "updated", "prev_magnitude", "magnitude", change.alias("change"))
        .where(F.abs(F.col("change")) >= F.lit(min_change - 1e-9))
    )


def strongest_per_group(events: DataFrame, k: int = 3, group: tuple[str, ...] = ("country", "year")) -> DataFrame:
    """The k strongest events of each group (ties: id ascending).

    A row_number filter below Spark's window-group-limit threshold is planned with a partial
    per-group limit before the shuffle, so a hot group ships only k rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(F.desc("magnitude"), F.asc("id"))
    return (
        events.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*group, F.col("rank").cast("int"), "id", "magnitude", "depth_km", "place", "time")
    )


def yearly_network_rollup(catalog: DataFrame) -> DataFrame:
    """Counts and magnitudes by (year, network), with a subtotal per year and a grand total."""
    g = F.grouping_id()
    agg = catalog.rollup("year", "network").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("magnitude").alias("avg_magnitude"),
        F.max("magnitude").alias("max_magnitude"),
        g.alias("g"),
    )
    level = F.when(F.col("g") == 0, "year_network").when(F.col("g") == 1, "year").otherwise("all")
    return agg.select(level.alias("level"), "year", "network", "events", "avg_magnitude", "max_magnitude")


def distinct_events_approx(catalog: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an approximate distinct-id count (HyperLogLog++) per (network, year)."""
    return catalog.groupBy("network", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.greatest(F.approx_count_distinct("id", rsd), F.lit(1)).cast("bigint").alias("approx_events"),
    )


def fold_spelling(s: str | None) -> str | None:
    """NFKC, white-space runs to one space, trimmed, then full Unicode case folding."""
    if s is None:
        return None
    s = unicodedata.normalize("NFKC", s)
    s = re.sub(r"\s+", " ", s).strip()
    return s.casefold()


def _fold_udf():
    # Built per call so the function ships to Python workers by value, with no package import.
    def fold(values: pd.Series) -> pd.Series:
        import re as re_
        import unicodedata as ud

        def one(s):
            if s is None:
                return None
            return re_.sub(r"\s+", " ", ud.normalize("NFKC", s)).strip().casefold()

        return values.map(one)

    return F.pandas_udf(fold, T.StringType())


def country_variants(catalog: DataFrame) -> DataFrame:
    """Country spellings that fold to the same form, with their row counts and the top spelling.

    Only distinct spellings (already counted) pass through the vectorised folding UDF.
    """
    spellings = catalog.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    folded = spellings.withColumn("folded", _fold_udf()("country"))
    top = F.min(F.struct((-F.col("n")).alias("neg"), F.col("country").alias("c")))
    return (
        folded.groupBy("folded")
        .agg(
            F.array_sort(F.collect_list("country")).alias("spellings"),
            F.sum("n").alias("rows"),
            top.getField("c").alias("top_spelling"),
            F.count(F.lit(1)).alias("k"),
        )
        .where(F.col("k") >= 2)
        .select("folded", "spellings", "rows", "top_spelling")
    )


def classify_places(catalog: DataFrame) -> DataFrame:
    """Each distinct place with its class under every fixed keyword rule set."""
    places = catalog.select("place").distinct()
    return places.select("place", *[classify("place", rules).alias(name) for name, rules in RULE_SETS.items()])


def country_selection_popularity(selections: DataFrame) -> DataFrame:
    """How many saved selections, and how many sessions, chose each exact country entry."""
    entries = selections.select(
        "selection_id", "session_id", "selected_at", F.explode(F.array_distinct("countries")).alias("country")
    ).where(F.col("country").isNotNull())
    return entries.groupBy("country").agg(
        F.count(F.lit(1)).alias("selections"),
        F.count_distinct("session_id").alias("sessions"),
        F.min("selected_at").alias("first_selected_at"),
        F.max("selected_at").alias("last_selected_at"),
    )


def _catalog_sql(body: str) -> str:
    from quakecat.operators.curate import CATALOG_CTE_SQL

    return CATALOG_CTE_SQL + " " + body


def _place_classes_sql() -> str:
    from quakecat.functions.places import classify_sql

    cols = ", ".join(f"{classify_sql('place', rules)} AS {name}" for name, rules in RULE_SETS.items())
    return _catalog_sql(f"SELECT place, {cols} FROM (SELECT DISTINCT place FROM catalog)")


# Reference SQL (DuckDB): the newest row of each id, as a CTE fragment named `newest` behind `catalog`.
NEWEST_CTE_SQL = (
    "newest AS (SELECT * FROM catalog QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST, "
    + ", ".join(f"{c} DESC NULLS LAST" for c in CATALOG_NAMES if c not in ("id", "updated"))
    + ") = 1)"
)

# Reference SQL (DuckDB) for the rollup, the place classes and the selection popularity.
YEARLY_NETWORK_ROLLUP_SQL = _catalog_sql(
    "SELECT CASE grouping(year, network) WHEN 0 THEN 'year_network' WHEN 1 THEN 'year' ELSE 'all' END AS level, "
    "year, network, count(*) AS events, avg(magnitude) AS avg_magnitude, max(magnitude) AS max_magnitude "
    "FROM catalog GROUP BY ROLLUP (year, network)"
)
PLACE_CLASSES_SQL = _place_classes_sql()
COUNTRY_SELECTION_POPULARITY_SQL = """
SELECT country, count(*) AS selections, count(DISTINCT session_id) AS sessions,
  min(selected_at) AS first_selected_at, max(selected_at) AS last_selected_at
FROM (SELECT selection_id, session_id, selected_at, unnest(list_distinct(countries)) AS country
      FROM dashboard_selections)
WHERE country IS NOT NULL GROUP BY 1
"""
