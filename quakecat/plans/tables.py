"""Reading the input tables of a data folder and the catalog derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quakecat.operators.curate import curate, flatten_features
from quakecat.operators.impacts import attach_impacts


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` in the folder `tables_dir`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "quake_features")


def raw_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 26 raw columns of the archived features, nothing filled."""
    return flatten_features(features(spark, tables_dir))


def catalog(spark: SparkSession, tables_dir: str, fill_nulls: bool = True) -> DataFrame:
    """The curated 33-column catalog of the archived features."""
    return curate(features(spark, tables_dir), fill_nulls=fill_nulls)


def impacted_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows with casualties, economic loss and alert level attached."""
    with_alert = curate(features(spark, tables_dir), keep_alert=True)
    return attach_impacts(with_alert, table(spark, tables_dir, "impact_reports"))
