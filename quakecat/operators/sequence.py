"""Operators over events in one global order: position numbering, consecutive pairs and runs.

A global `lag` would move every event into one partition. Instead the events are range-partitioned
on the full ordering key (Spark samples the key, so even one hot hour is split across tasks), each
row gets a dense global position from per-partition counts, and neighbours meet through an
equi-join on position. Every shuffle is balanced because positions are unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakecat.functions.geo import haversine_km
from quakecat.functions.timecols import seconds_between
from quakecat.session import reliable_checkpoint

EVENT_ORDER = ["time", "id", "latitude", "longitude"]


def with_global_position(df: DataFrame, order: list[str], name: str = "pos") -> DataFrame:
    """Add a dense 0-based position of each row in ascending `order` (ties keep an arbitrary order).

    Rows are range-partitioned and sorted within partitions; `monotonically_increasing_id` then
    grows with the order inside each partition. The tagged rows are checkpointed so the ids cannot
    change if a task reruns, and per-partition row counts (one row per partition, a table bounded
    by the partition count and therefore broadcast) turn them into dense positions.
    """
    cols = [F.asc_nulls_first(c) for c in order]
    tagged = (
        df.repartitionByRange(*cols)
        .sortWithinPartitions(*cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    tagged = reliable_checkpoint(tagged)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        tagged.join(F.broadcast(offsets.select("_part", "_first", "_offset")), "_part")
        .withColumn(name, F.col("_offset") + F.col("_mono") - F.col("_first"))
        .drop("_part", "_mono", "_first", "_offset")
    )


def distinct_events(catalog: DataFrame) -> DataFrame:
    """Distinct (id, time, latitude, longitude) of events with a time; repeats count once."""
    return catalog.where(F.col("time").isNotNull()).select(*EVENT_ORDER).distinct()


def consecutive_steps(catalog: DataFrame) -> DataFrame:
    """Every event with the event just before it in (time, id, latitude, longitude) order.

    Columns: pos, prev_id, id, prev_time, time, gap_seconds, distance_km (the first event has none).
    """
    events = with_global_position(distinct_events(catalog), EVENT_ORDER)
    prev = events.select(
        (F.col("pos") + 1).alias("pos"),
        F.col("id").alias("prev_id"),
        F.col("time").alias("prev_time"),
        F.col("latitude").alias("prev_latitude"),
        F.col("longitude").alias("prev_longitude"),
    )
    return events.join(prev, "pos").select(
        "pos",
        "prev_id",
        "id",
        "prev_time",
        "time",
        seconds_between(F.col("prev_time"), F.col("time")).alias("gap_seconds"),
        haversine_km(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude")).alias(
            "distance_km"
        ),
    )


def _close(max_seconds: float, max_km: float) -> Column:
    return (F.col("gap_seconds") <= max_seconds) & (F.col("distance_km") <= max_km)


def consecutive_pairs(catalog: DataFrame, max_km: float = 50, max_seconds: float = 3600) -> DataFrame:
    """Events adjacent in time order that are at most `max_seconds` and `max_km` apart."""
    return (
        consecutive_steps(catalog)
        .where(_close(max_seconds, max_km))
        .select("prev_id", "id", "prev_time", "time", "gap_seconds", "distance_km")
    )


def close_event_runs(catalog: DataFrame, max_km: float = 50, max_seconds: float = 3600) -> DataFrame:
    """Maximal runs of consecutive events in which every step is a close pair.

    Kept steps get a second dense position among themselves; `pos - step_pos` is constant along a
    run of adjacent positions (the gaps-and-islands rule), and the runs are then ordinary groups
    aggregated with map-side combining, so one very long run is no problem.
    """
    steps = consecutive_steps(catalog).where(_close(max_seconds, max_km))
    ranked = with_global_position(steps, ["pos"], name="step_pos")
    first = F.min_by(F.struct("prev_id", "prev_time"), "pos")
    last = F.max_by(F.struct("id", "time"), "pos")
    runs = ranked.groupBy((F.col("pos") - F.col("step_pos")).alias("island")).agg(
        first.alias("first"),
        last.alias("last"),
        (F.count(F.lit(1)) + 1).alias("n_events"),
        F.max("distance_km").alias("max_step_km"),
    )
    return runs.select(
        F.col("first.prev_id").alias("first_id"),
        F.col("first.prev_time").alias("first_time"),
        F.col("last.id").alias("last_id"),
        F.col("last.time").alias("last_time"),
        "n_events",
        seconds_between(F.col("first.prev_time"), F.col("last.time")).alias("span_seconds"),
        "max_step_km",
    )


def _steps_sql() -> str:
    from quakecat.functions.geo import EARTH_RADIUS_KM
    from quakecat.operators.curate import CATALOG_CTE_SQL

    dist = (
        f"2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1.0, pow(sin(radians(latitude - plat) / 2), 2) + "
        "cos(radians(plat)) * cos(radians(latitude)) * pow(sin(radians(longitude - plon) / 2), 2))))"
    )
    return (
        CATALOG_CTE_SQL
        + """, ev AS (SELECT DISTINCT id, time, latitude, longitude FROM catalog WHERE time IS NOT NULL),
seq AS (SELECT row_number() OVER w AS pos, lag(id) OVER w AS prev_id, id, lag(time) OVER w AS prev_time, time,
  lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon, latitude, longitude
  FROM ev WINDOW w AS (ORDER BY time, id, latitude, longitude)),
steps AS (SELECT pos, prev_id, id, prev_time, time, (epoch_us(time) - epoch_us(prev_time)) / 1e6 AS gap_seconds, """
        + dist
        + """ AS distance_km FROM seq WHERE prev_id IS NOT NULL),
kept AS (SELECT * FROM steps WHERE gap_seconds <= 3600 AND distance_km <= 50)"""
    )


# Reference SQL (DuckDB) for consecutive close pairs, by a global window in one process.
CONSECUTIVE_PAIRS_SQL = _steps_sql() + " SELECT prev_id, id, prev_time, time, gap_seconds, distance_km FROM kept"

# Reference SQL (DuckDB) for runs of consecutive close pairs (gaps and islands).
CLOSE_EVENT_RUNS_SQL = (
    _steps_sql()
    + """, islands AS (SELECT *, pos - row_number() OVER (ORDER BY pos) AS island FROM kept)
SELECT first(prev_id ORDER BY pos) AS first_id, first(prev_time ORDER BY pos) AS first_time,
  last(id ORDER BY pos) AS last_id, last(time ORDER BY pos) AS last_time, count(*) + 1 AS n_events,
  (epoch_us(last(time ORDER BY pos)) - epoch_us(first(prev_time ORDER BY pos))) / 1e6 AS span_seconds,
  max(distance_km) AS max_step_km
FROM islands GROUP BY island"""
)
