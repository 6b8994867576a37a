"""What was known at a given time: joins to the newest earlier row of the same key.

Both sides are put into one order by key and time and cut into ranges of it. Inside a range, the last version is
carried forward to the rows behind it. A range also starts with what the one before it ended with, so a key may have
any share of the rows: its versions and reports lie in as many ranges as they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quakecat.functions.timecols import epoch_micros_ntz
from quakecat.operators.catalog_ops import catalog_versions
from quakecat.operators.curate import CATALOG_CTE_SQL
from quakecat.session import reliable_checkpoint


def as_of_join(rows: DataFrame, versions: DataFrame, key: str, time: str, name: str = "known") -> DataFrame:
    """`rows` with the struct `name`: the row of `versions` with the same `key` and the greatest `time` that isn't later.

    `versions` has at most one row for each key and time, and both frames have the columns `key` and `time`
    in comparable types. The struct is null where the key or time is null or there is no version so early.
    """
    asked = rows.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(1).alias("_side"), F.struct(*rows.columns).alias("_row"))
    given = versions.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(0).alias("_side"), F.struct(*versions.columns).alias("_version")
    )
    order = ["_key", "_time", "_side"]
    together = given.unionByName(asked, allowMissingColumns=True).repartitionByRange(*order)
    ranges = reliable_checkpoint(together.withColumn("_range", F.spark_partition_id()))
    last = F.last("_version", ignorenulls=True)
    # One row for each range, so this window is as small as the number of tasks.
    ends = ranges.where("_side = 0").groupBy("_range").agg(F.max_by("_version", F.struct(*order)).alias("_version"))
    every = ranges.select("_range").distinct().join(ends, "_range", "left")
    before = every.select("_range", last.over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    here = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    carried = ranges.withColumn("_last", last.over(here)).where("_side = 1").join(F.broadcast(before), "_range")
    newest = F.coalesce("_last", "_before")
    same = (newest[key] == F.col("_key")) & F.col("_time").isNotNull()
    return carried.select("_row.*", F.when(same, newest).alias(name))


def impact_reports_as_of(reports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each loss report with its event's magnitude as the catalog gave it when the report was filed, and today's.

    Also counts the versions that came later. Reports sharing an id are copies and count once. A report that
    names no event of the catalog stays, with null magnitudes.
    """
    history = catalog_versions(catalog).select("id", "updated", "version", "magnitude", "is_current")
    versions = reliable_checkpoint(history.withColumn("at", epoch_micros_ntz("updated")))
    filed = reports.dropDuplicates(["report_id"]).select("report_id", "event_id", "reported_at")
    asked = filed.select("*", F.col("event_id").alias("id"), F.unix_micros("reported_at").alias("at"))
    known = as_of_join(asked, versions, "id", "at")
    current = versions.where("is_current").select("id", F.col("magnitude").alias("current_magnitude"), F.col("version").alias("versions"))
    later = F.coalesce(F.col("versions"), F.lit(0)) - F.coalesce(F.col("known.version"), F.lit(0))
    return known.join(current, "id", "left").select(
        "report_id",
        "event_id",
        "reported_at",
        F.col("known.updated").alias("known_updated"),
        F.col("known.magnitude").alias("known_magnitude"),
        "current_magnitude",
        later.cast("bigint").alias("later_versions"),
    )


# Reference SQL (DuckDB): every report beside all versions of its event.
IMPACT_REPORTS_AS_OF_SQL = (
    CATALOG_CTE_SQL
    + """, versions AS (SELECT id, updated, max(magnitude) AS magnitude FROM catalog WHERE updated IS NOT NULL GROUP BY ALL),
reports AS (SELECT DISTINCT report_id, event_id, reported_at, timezone('UTC', reported_at) AS filed FROM impact_reports)
SELECT report_id, event_id, reported_at, max(updated) FILTER (WHERE updated <= filed) AS known_updated,
  arg_max(magnitude, updated) FILTER (WHERE updated <= filed) AS known_magnitude,
  arg_max(magnitude, updated) AS current_magnitude, count(*) FILTER (WHERE updated > filed) AS later_versions
FROM reports LEFT JOIN versions ON id = event_id GROUP BY ALL
"""
)
