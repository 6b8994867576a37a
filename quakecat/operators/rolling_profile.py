"""Profiles of long periods from small summaries of each month, which are stored once and never computed again.

A month's summary of a column has its count, sum, least and greatest value, and two sketches: one of its quantiles
(KLL) and one of its distinct values (HyperLogLog). All of them can be merged, so any period is built from a dozen
rows for each column, and a new month costs no more than reading that month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakecat.functions.timecols import epoch_ms_to_ntz
from quakecat.operators.profile import numeric_columns
from quakecat.sources.files import path_exists

PROFILE_DDL = (
    "month date, column_name string, count bigint, distinct_values bigint, mean double, min double, max double, p25 double, p50 double, p75 double"
)
SUMMARY_DDL = "column_name string, count bigint, total double, min double, max double, quantiles binary, distinct_values binary, month date"
#: Sizes of the sketches: a rank is off by well under 1%, and a distinct count by about 1%.
QUANTILE_SIZE, DISTINCT_SIZE = 600, 14


def _read(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return spark.read.schema(ddl).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], ddl)


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The stored summaries: one row for each month and column."""
    return _read(spark, f"{folder}/summaries", SUMMARY_DDL)


def store_month_summaries(flat: DataFrame, folder: str) -> None:
    """Sum up the numeric columns of raw rows by the UTC month of their time, and store the months that `folder` lacks.

    Pass the rows of whole months; a month that is stored already stays as it is, so a load can be run again.
    Rows without a time are left out, and so are the columns time and updated. NaN counts as null.
    """
    names = [n for n in numeric_columns(flat) if n not in ("time", "updated")]
    stored = [r["month"] for r in read_summaries(flat.sparkSession, folder).select("month").distinct().collect()]  # calendar months
    month = F.trunc(epoch_ms_to_ntz("time"), "month").cast("date")
    rows = flat.where(F.col("time").isNotNull()).withColumn("month", month).where(~F.col("month").isin(stored))
    cells = F.array(*[F.struct(F.lit(n).alias("column_name"), F.nanvl(F.col(n).cast("double"), F.lit(None)).alias("x")) for n in names])
    x = F.col("x")
    summaries = rows.select("month", F.inline(cells)).groupBy("month", "column_name").agg(
        F.count(x).alias("count"),
        F.sum(x).alias("total"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.kll_sketch_agg_double(x, QUANTILE_SIZE).alias("quantiles"),
        F.hll_sketch_agg((x + 0.0).cast("string"), DISTINCT_SIZE).alias("distinct_values"),
    )
    summaries.write.mode("append").partitionBy("month").parquet(f"{folder}/summaries")


def rolling_profile(spark: SparkSession, folder: str, months: int = 12) -> DataFrame:
    """For each stored month and column a profile of the `months` calendar months that end with it, from summaries alone.

    count, mean, min and max are exact, distinct_values and the quartiles approximate. A column without values has
    a count and distinct_values of 0 and is null otherwise. A month's profile is stored when it is first made
    and never changes, so store months in their order.
    """
    summaries, stored = read_summaries(spark, folder), f"{folder}/profiles-{months}"
    ends = summaries.select(F.col("month").alias("end")).distinct()
    ends = ends.join(_read(spark, stored, PROFILE_DDL).select(F.col("month").alias("end")), "end", "left_anti")
    reached = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda n: F.add_months("month", n)))
    periods = summaries.withColumn("end", reached).join(ends, "end")
    filled = F.col("count") > 0
    merged = periods.groupBy("end", "column_name").agg(
        F.sum("count").alias("count"),
        F.sum("total").alias("total"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.kll_merge_agg_double(F.when(filled, F.col("quantiles")), QUANTILE_SIZE).alias("quantiles"),
        F.hll_union_agg("distinct_values").alias("distinct_values"),
    )
    quartiles = [
        F.when(filled, F.kll_sketch_get_quantile_double("quantiles", F.lit(share))).alias(name)
        for name, share in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75))
    ]
    profiles = merged.select(
        F.col("end").alias("month"),
        "column_name",
        "count",
        F.when(filled, F.hll_sketch_estimate("distinct_values")).otherwise(0).alias("distinct_values"),
        F.when(filled, F.col("total") / F.col("count")).alias("mean"),
        "min",
        "max",
        *quartiles,
    )
    profiles.write.mode("append").parquet(stored)
    return _read(spark, stored, PROFILE_DDL)
