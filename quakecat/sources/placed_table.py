"""The catalog stored by place and time, so that a search for a small area and period opens few files.

Events are ordered along a Z-curve through latitude, longitude and time and cut into files of about equal size.
A small table beside them has the bounds of every file. A search reads the bounds first, and then
only files that can hold a match.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakecat.functions.timecols import epoch_micros_ntz
from quakecat.schema import CATALOG_DDL, CATALOG_NAMES

#: Steps that each axis is divided into, as a power of two.
AXIS_BITS = 12
ROWS_PER_FILE = 2_000_000
AXES = ("latitude", "longitude", "time")


def curve_position(shares: list[Column], bits: int = AXIS_BITS) -> Column:
    """Where a point lies on the Z-curve, given its share (0 to 1) of the way along each axis; a null share counts as 0."""
    steps = [F.least(F.greatest(F.floor(s * (1 << bits)), F.lit(0)), F.lit((1 << bits) - 1)).cast("long") for s in shares]
    spread = [
        F.shiftleft(F.shiftright(step, bit).bitwiseAND(F.lit(1)), bit * len(steps) + axis) for bit in range(bits) for axis, step in enumerate(steps)
    ]
    return sum(spread[1:], spread[0])


def store_by_place_and_time(catalog: DataFrame, root: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write the catalog to a new folder under `root`, and return one row per file: its path, rows and bounds.

    Events without a place or time are stored too, at the start of that axis. The bounds are written last, so a search never
    sees an unfinished copy. Any number of events may share a place and time; their ids spread them over files.
    """
    spark, data = catalog.sparkSession, f"{root}/data/{uuid.uuid4().hex}"
    rows, first, last = catalog.agg(F.count(F.lit(1)), F.min(epoch_micros_ntz("time")), F.max(epoch_micros_ntz("time"))).first()
    since = (epoch_micros_ntz("time") - F.lit(first or 0)) / F.lit(max(1, (last or 0) - (first or 0)))
    curve = curve_position([(F.col("latitude") + 90) / 180, (F.col("longitude") + 180) / 360, since])
    placed = catalog.select(*CATALOG_NAMES, curve.alias("_curve"), F.xxhash64("id", "updated").alias("_spread"))
    files = placed.repartitionByRange(rows // rows_per_file + 1, "_curve", "_spread").sortWithinPartitions("_curve", "_spread")
    files.drop("_curve", "_spread").write.parquet(data)
    bounds = [f(c).alias(f"{name}_{c}") for c in AXES for name, f in (("min", F.min), ("max", F.max))]
    stored = spark.read.schema(CATALOG_DDL).parquet(data)
    found = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"), *bounds)
    found.write.parquet(f"{data}-bounds")
    return spark.read.schema(found.schema).parquet(f"{data}-bounds")


def search(
    spark: SparkSession, bounds: DataFrame, latitude: tuple[float, float], longitude: tuple[float, float], time: tuple[dt.datetime, dt.datetime]
) -> DataFrame:
    """Stored events within an area and period, limits included, read only from files whose bounds meet them.

    `bounds` is what storing the catalog returned. An area across the date line takes two searches.
    """
    limits = dict(zip(AXES, (latitude, longitude, time), strict=True))
    meets, within = F.lit(True), F.lit(True)
    for axis, (least, most) in limits.items():
        kind = "timestamp_ntz" if axis == "time" else "double"
        low, high = F.lit(least).cast(kind), F.lit(most).cast(kind)
        meets &= (F.col(f"min_{axis}") <= high) & (F.col(f"max_{axis}") >= low)
        within &= F.col(axis).between(low, high)
    files = [r["file"] for r in bounds.where(meets).select("file").collect()]  # paths of the files to open
    stored = spark.read.schema(CATALOG_DDL).parquet(*files) if files else spark.createDataFrame([], CATALOG_DDL)
    return stored.where(within)
