"""Space-time proximity between events: aftershocks of large events.

Distances are haversine km on the Earth sphere. Candidate partners are found by an equi-join on
space cells (cubes on the sphere, so the 180th meridian and the poles need no special case) and
time buckets; only the small side (the large events) is replicated to neighbouring cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakecat.functions.geo import haversine_km, neighbour_offsets, sphere_cell
from quakecat.functions.timecols import epoch_micros_ntz, seconds_between

THIRTY_DAYS_S = 2_592_000


def aftershock_counts(
    events: DataFrame,
    min_magnitude: float = 6.0,
    max_km: float = 100.0,
    max_seconds: float = THIRTY_DAYS_S,
) -> DataFrame:
    """For each event of at least `min_magnitude`, the smaller events that followed it within
    `max_seconds` and `max_km`: their count, largest magnitude and latest time.

    `events` is one row per id (the deduplicated catalog). Every event is keyed by its own cell and
    time bucket; each large event is copied to the 27 neighbouring cells and to its own and the next
    time bucket, which together hold every possible partner.
    """
    ev = events.where(F.col("time").isNotNull()).select("id", "time", "magnitude", "latitude", "longitude")
    bucket = F.floor(epoch_micros_ntz(F.col("time")) / F.lit(int(max_seconds * 1_000_000)))
    keyed = ev.withColumn("cell", sphere_cell(F.col("latitude"), F.col("longitude"), max_km)).withColumn("tb", bucket)
    main = keyed.where(F.col("magnitude") >= min_magnitude)
    offsets = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(k).alias("k")) for i, j, k in neighbour_offsets()])
    spread = (
        main.select(
            F.col("id").alias("m_id"), F.col("time").alias("m_time"), F.col("magnitude").alias("m_mag"),
            F.col("latitude").alias("m_lat"), F.col("longitude").alias("m_lon"), "cell", "tb",
            F.explode(offsets).alias("o"), F.explode(F.array(F.lit(0), F.lit(1))).alias("dt"),
        )
        .select(
            "m_id", "m_time", "m_mag", "m_lat", "m_lon",
            F.struct(
                (F.col("cell.cx") + F.col("o.i")).alias("cx"),
                (F.col("cell.cy") + F.col("o.j")).alias("cy"),
                (F.col("cell.cz") + F.col("o.k")).alias("cz"),
            ).alias("cell"),
            (F.col("tb") + F.col("dt")).alias("tb"),
        )
    )
    gap = seconds_between(F.col("m_time"), F.col("time"))
    dist = haversine_km(F.col("m_lat"), F.col("m_lon"), F.col("latitude"), F.col("longitude"))
    hits = (
        spread.join(keyed, ["cell", "tb"])
        .where((gap > 0) & (gap <= max_seconds) & (F.col("magnitude") < F.col("m_mag")) & (dist <= max_km))
        .groupBy("m_id")
        .agg(
            F.count(F.lit(1)).alias("aftershocks"),
            F.max("magnitude").alias("largest_aftershock"),
            F.max("time").alias("last_aftershock"),
        )
    )
    return (
        main.select("id", "time", "magnitude")
        .join(hits.withColumnRenamed("m_id", "id"), "id", "left")
        .select(
            "id", "time", "magnitude",
            F.coalesce(F.col("aftershocks"), F.lit(0)).alias("aftershocks"),
            "largest_aftershock", "last_aftershock",
        )
    )
