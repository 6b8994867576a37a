"""Checks of archived events against what was requested and what is possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quakecat.operators.curate import UNFILLED_CATALOG_SQL


def archive_checks(min_magnitude: float = 4.5, first_year: int = 2020, last_year: int = 2025) -> dict[str, Column]:
    """For each check the condition under which a catalog row fails it; a null value fails only the missing_ ones."""
    time, latitude, longitude = F.col("time"), F.col("latitude"), F.col("longitude")
    start, end = (F.lit(f"{year}-01-01").cast("timestamp_ntz") for year in (first_year, last_year + 1))
    return {
        "missing_time": time.isNull(),
        "missing_magnitude": F.col("magnitude").isNull(),
        "missing_location": latitude.isNull() | longitude.isNull(),
        "below_minimum": F.col("magnitude") < min_magnitude,
        "outside_period": (time < start) | (time >= end),
        "impossible_location": ~latitude.between(-90, 90) | ~longitude.between(-180, 180),
        "impossible_gap": ~F.col("azimuthal_gap").between(0, 360),
        "updated_too_early": F.col("updated") < time,
    }


def validate_archive(unfilled: DataFrame, folder: str, checks: dict[str, Column] | None = None) -> DataFrame:
    """Write `unfilled` catalog rows into the new folder `folder`, clean and failing ones apart, and sum up each check.

    `folder/quarantined=false` has the rows that pass all checks, and `folder/quarantined=true` the others; the column
    failed names the checks that a row fails. Rows are counted while they are written, so the input is read
    once. Returns one row for each check: check_name, failed_rows and failed_ids, the distinct ids among them.
    """
    checks = checks or archive_checks()
    failed = F.array_compact(F.array(*[F.when(condition, name) for name, condition in checks.items()]))
    judged = unfilled.withColumn("failed", failed).withColumn("quarantined", F.size("failed") > 0)
    counted = Observation()
    sums = [F.count_if(F.array_contains("failed", name)).alias(name) for name in checks]
    judged.observe(counted, *sums).write.partitionBy("quarantined").parquet(folder)

    spark = unfilled.sparkSession
    rows = spark.createDataFrame([(name, counted.get[name]) for name in checks], "check_name string, failed_rows bigint")
    stored = spark.read.schema(judged.schema).parquet(folder).where("quarantined")
    ids = stored.select(F.explode("failed").alias("check_name"), "id").groupBy("check_name").agg(F.count_distinct("id").alias("failed_ids"))
    return rows.join(ids, "check_name", "left").select("check_name", "failed_rows", F.coalesce("failed_ids", F.lit(0)).alias("failed_ids"))


# Reference SQL (DuckDB): one pass over the catalog for each check.
VALIDATE_ARCHIVE_SQL = f"WITH rows AS ({UNFILLED_CATALOG_SQL}) " + " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS failed_rows, count(DISTINCT id) AS failed_ids FROM rows WHERE {condition}"
    for name, condition in [
        ("missing_time", "time IS NULL"),
        ("missing_magnitude", "magnitude IS NULL"),
        ("missing_location", "latitude IS NULL OR longitude IS NULL"),
        ("below_minimum", "magnitude < 4.5"),
        ("outside_period", "time < TIMESTAMP '2020-01-01' OR time >= TIMESTAMP '2026-01-01'"),
        ("impossible_location", "abs(latitude) > 90 OR abs(longitude) > 180"),
        ("impossible_gap", "azimuthal_gap < 0 OR azimuthal_gap > 360"),
        ("updated_too_early", "updated < time"),
    ]
)
