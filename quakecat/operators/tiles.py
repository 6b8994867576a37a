"""Map layers for every zoom level: how many events lie in each web map tile, and how strong the strongest is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakecat.operators.curate import CATALOG_CTE_SQL
from quakecat.operators.dashboard import dashboard_base

#: Web maps end at this latitude, where the world is a square.
MAP_LATITUDE = 85.0511


def _tile(share: Column, tiles: int) -> Column:
    """The tile in a row of `tiles` that a point lies in, given its share of the way across the map."""
    return F.least(F.greatest(F.floor(share * tiles), F.lit(0)), F.lit(tiles - 1)).cast("bigint")


def map_tiles(catalog: DataFrame, max_zoom: int = 10) -> DataFrame:
    """Points and greatest magnitude for each year, country, zoom (0 to `max_zoom`) and tile that has any.

    Events are counted once, in the tiles of the deepest zoom. A tile of any other zoom sums up those that lie in it:
    halving a tile's numbers gives the tile around it. Rows without a year are left out.
    """
    p = F.radians(F.least(F.greatest(F.col("latitude"), F.lit(-MAP_LATITUDE)), F.lit(MAP_LATITUDE)))
    across, down = (F.col("longitude") + 180) / 360, (1 - F.log(F.tan(p) + 1 / F.cos(p)) / F.pi()) / 2
    group = ["year", "dash_country"]
    deepest = (
        dashboard_base(catalog.where(F.col("year").isNotNull()))
        .groupBy(*group, _tile(across, 1 << max_zoom).alias("x"), _tile(down, 1 << max_zoom).alias("y"))
        .agg(F.count(F.lit(1)).alias("points"), F.max("magnitude").alias("max_magnitude"))
    )
    zooms = deepest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
    around = [F.expr(f"shiftright({axis}, {max_zoom} - zoom)").alias(f"tile_{axis}") for axis in ("x", "y")]
    return zooms.groupBy(*group, "zoom", *around).agg(F.sum("points").alias("points"), F.max("max_magnitude").alias("max_magnitude"))


# Reference SQL (DuckDB): every event in the tile of every zoom.
MAP_TILES_SQL = (
    CATALOG_CTE_SQL
    + f""", placed AS (SELECT year, coalesce(country, 'Unknown') AS dash_country, magnitude, longitude,
  radians(greatest(least(latitude, {MAP_LATITUDE}), -{MAP_LATITUDE})) AS p FROM catalog WHERE year IS NOT NULL),
zooms AS (SELECT CAST(range AS INTEGER) AS zoom, 2 ** range AS n FROM range(11))
SELECT year, dash_country, zoom, CAST(greatest(least(floor((longitude + 180) / 360 * n), n - 1), 0) AS BIGINT) AS tile_x,
  CAST(greatest(least(floor((1 - ln(tan(p) + 1 / cos(p)) / pi()) / 2 * n), n - 1), 0) AS BIGINT) AS tile_y,
  count(*) AS points, max(magnitude) AS max_magnitude
FROM placed CROSS JOIN zooms GROUP BY ALL
"""
)
