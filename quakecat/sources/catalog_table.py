"""The stored catalog table: Parquet partitioned by year, or a JDBC table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakecat.schema import CATALOG_COLUMNS, CATALOG_NAMES, CATALOG_DDL


def append_catalog(df: DataFrame, path: str, mode: str = "append", partition_by: tuple[str, ...] = ("year",)) -> None:
    """Append catalog rows to the Parquet table at `path`, creating it on first use.

    No de-duplication: appending the same rows twice stores them twice. `mode="overwrite"` gives
    repeatable loads. Partitioning by year lets year filters prune whole folders.
    """
    df.select(*CATALOG_NAMES).write.mode(mode).partitionBy(*partition_by).parquet(path)


def read_catalog_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the whole Parquet catalog table back, in catalog column order and types."""
    df = spark.read.schema(CATALOG_DDL).parquet(path)
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in CATALOG_COLUMNS])


def append_catalog_jdbc(df: DataFrame, url: str, table: str = "earthquakes", mode: str = "append", **options: str) -> None:
    """Append catalog rows to a JDBC table; the table is created on first append."""
    df.select(*CATALOG_NAMES).write.mode(mode).jdbc(url, table, properties=dict(options))


def read_catalog_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "earthquakes",
    years: tuple[int, int] | None = None,
    num_partitions: int = 8,
    **options: str,
) -> DataFrame:
    """Read the catalog from a JDBC table; with `years=(first, last)` the read splits on `year`."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in options.items():
        reader = reader.option(k, v)
    if years is not None:
        reader = (
            reader.option("partitionColumn", "year")
            .option("lowerBound", str(years[0]))
            .option("upperBound", str(years[1] + 1))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in CATALOG_COLUMNS])


def sql_query(df: DataFrame, sql: str, view: str = "earthquakes") -> DataFrame:
    """Run caller-supplied Spark SQL against the catalog registered as the view `earthquakes`."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)
