"""Streaming alert for earthquake swarms: several fed events close together in place and time.

Events of one cell of a degree that follow each other within the gap form a group, and a large enough group is a
swarm. The stream keeps the events that later responses can still add to or revise, one stored copy
for each batch. Swarms that can't change any more are stored once, and their events are forgotten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quakecat.functions.timecols import epoch_ms_to_ntz
from quakecat.session import reliable_checkpoint
from quakecat.sources import feed
from quakecat.sources.files import path_exists
from quakecat.streaming.feed_stream import response_stream

CELL = ["cell_lat", "cell_lon"]
EVENTS_DDL = "id string, fetched long, request_id long, time long, cell_lat long, cell_lon long, mag double"
SWARMS_DDL = "cell_lat long, cell_lon long, start long, end long, events long, max_magnitude double"
DAY_MS = 86_400_000


def on_time_events(responses: DataFrame) -> DataFrame:
    """Fed events with an id, a time and a place that were fetched within a day of their time; times in milliseconds."""
    fed = feed.parse_feed_features(responses, keep=("request_id", "fetched_at"))
    placed = fed.dropna(subset=["id", "time", "latitude", "longitude"]).where(F.unix_micros("fetched_at") - F.col("time") * 1000 <= DAY_MS * 1000)
    cells = [F.floor(c).cast("long").alias(name) for c, name in zip(("latitude", "longitude"), CELL, strict=True)]
    return placed.select("id", F.unix_micros("fetched_at").alias("fetched"), "request_id", F.col("time").cast("long"), *cells, "mag")


def first_versions(events: DataFrame) -> DataFrame:
    """One row per id: its version fetched first, ties by the least request id."""
    rest = [c for c in events.columns if c != "id"]
    return events.groupBy("id").agg(F.min(F.struct(*rest)).alias("v")).select("id", "v.*")


def _slot(gap_ms: int) -> Column:
    return F.col("time") - F.pmod("time", F.lit(gap_ms))


def grouped_slots(events: DataFrame, gap_ms: int) -> DataFrame:
    """Events summed up by cell and slot, with the `start` and `end` of the group that each slot belongs to.

    A slot is as long as the gap, so its events always belong together, and a busy cell has one row per slot here.
    """
    slots = events.groupBy(*CELL, _slot(gap_ms).alias("slot")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("events"), F.max("mag").alias("max_magnitude")
    )
    order = Window.partitionBy(*CELL).orderBy("slot")
    follows = F.col("first") - F.lag("last").over(order) <= gap_ms
    starts = slots.withColumn("opens", F.when(follows, F.lit(None)).otherwise(F.col("first")))
    begun = starts.withColumn("start", F.last("opens", ignorenulls=True).over(order))
    return begun.withColumn("end", F.max("last").over(Window.partitionBy(*CELL, "start"))).drop("opens")


def _swarms(slots: DataFrame, min_events: int) -> DataFrame:
    groups = slots.groupBy(*CELL, "start", "end").agg(F.sum("events").alias("events"), F.max("max_magnitude").alias("max_magnitude"))
    return groups.where(F.col("events") >= min_events)


def stream_swarm_alerts(
    spark: SparkSession,
    source: str,
    root: str,
    min_events: int = 3,
    gap_seconds: int = 3600,
    files_per_batch: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """One row per swarm of at least `min_events` events, once all responses at hand have streamed; open swarms too.

    Responses arrive in the order of fetched_at. An event counts once, as first fetched, and not at all if that was
    over a day after its time. A group is final when no response of the last two days can touch it: one
    day for late events, and one for versions that move an event's time. A batch that is repeated
    after a stop stores the same rows again, and readers take each row once.
    """
    gap_ms = gap_seconds * 1000

    def stored(name: str, ddl: str, batch: int | None = None) -> DataFrame:
        path = f"{root}/{name}" if batch is None else f"{root}/{name}/batch={batch}"
        return spark.read.schema(ddl).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], ddl)

    def advance(fed: DataFrame, batch: int) -> None:
        events = reliable_checkpoint(first_versions(stored("open", EVENTS_DDL, batch - 1).union(fed)))
        newest = events.agg(F.max("fetched")).first()[0] or 0
        final = F.col("end") < newest // 1000 - 2 * DAY_MS - gap_ms
        slots = reliable_checkpoint(grouped_slots(events, gap_ms))
        _swarms(slots.where(final), min_events).write.mode("append").parquet(f"{root}/finished/batch={batch}")
        kept = events.withColumn("slot", _slot(gap_ms)).join(slots.where(~final).select(*CELL, "slot"), [*CELL, "slot"], "left_semi")
        kept.drop("slot").write.mode("append").parquet(f"{root}/open/batch={batch}")

    responses = response_stream(spark, source, files_per_batch, pattern)
    progress = on_time_events(responses).writeStream.foreachBatch(advance).option("checkpointLocation", f"{root}/_checkpoints/swarms")
    progress.trigger(availableNow=True).start().awaitTermination()

    last = stored("open", f"{EVENTS_DDL}, batch int").agg(F.max("batch")).first()[0]
    still_open = first_versions(stored("open", EVENTS_DDL, -1 if last is None else last))
    open_swarms = _swarms(grouped_slots(still_open, gap_ms), min_events)
    found = stored("finished", SWARMS_DDL).drop("batch").distinct().unionByName(open_swarms)
    return found.select(*CELL, epoch_ms_to_ntz("start").alias("first_time"), epoch_ms_to_ntz("end").alias("last_time"), "events", "max_magnitude")


# Reference SQL (DuckDB): swarms of at least three events over the whole table at once.
SWARMS_SQL = """
WITH fed AS (
  SELECT request_id, fetched_at, unnest(CAST(json_extract(body, '$.features') AS JSON[])) AS f FROM feed_responses
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body, '$.features') = 'ARRAY' END),
events AS (
  SELECT f->>'$.id' AS id, request_id, fetched_at, TRY_CAST(f->>'$.properties.time' AS BIGINT) AS t, TRY_CAST(f->>'$.properties.mag' AS DOUBLE) AS mag,
    CAST(floor(TRY_CAST(f->>'$.geometry.coordinates[1]' AS DOUBLE)) AS BIGINT) AS cell_lat,
    CAST(floor(TRY_CAST(f->>'$.geometry.coordinates[0]' AS DOUBLE)) AS BIGINT) AS cell_lon
  FROM fed),
once AS (
  SELECT * FROM events WHERE id IS NOT NULL AND cell_lat IS NOT NULL AND cell_lon IS NOT NULL AND epoch_ms(fetched_at) - t <= 86400000
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, request_id) = 1),
steps AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY cell_lat, cell_lon ORDER BY t) > 3600000, true) AS opens FROM once),
numbered AS (SELECT *, sum(CAST(opens AS INT)) OVER (PARTITION BY cell_lat, cell_lon ORDER BY t ROWS UNBOUNDED PRECEDING) AS g FROM steps)
SELECT cell_lat, cell_lon, make_timestamp(min(t) * 1000) AS first_time, make_timestamp(max(t) * 1000) AS last_time,
  count(*) AS events, max(mag) AS max_magnitude
FROM numbered GROUP BY cell_lat, cell_lon, g HAVING count(*) >= 3
"""
