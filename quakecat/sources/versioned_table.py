"""The catalog as a table that is changed in place, one whole version after the other.

Rows lie in one folder for each year and write. A version is a list of such folders. A change writes new
folders for the years it touches and then publishes a list with them in place of the old ones, as a single
file. So readers see all of a change or nothing, a stop at any point leaves the version before, and earlier
versions stay readable. The table takes one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakecat.operators.catalog_ops import newest_per_id
from quakecat.schema import CATALOG_DDL, CATALOG_NAMES
from quakecat.session import reliable_checkpoint
from quakecat.sources.files import path_exists


class VersionedCatalog:
    """The catalog table at `root`; one that doesn't exist yet has version 0 and no rows."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root.rstrip("/")

    def _lists(self) -> DataFrame:
        path, ddl = f"{self._root}/versions", "year int, load string, version int"
        return self._spark.read.schema(ddl).parquet(path) if path_exists(self._spark, path) else self._spark.createDataFrame([], ddl)

    def version(self) -> int:
        """The number of the newest version."""
        return self._lists().agg(F.max("version")).first()[0] or 0

    def _folders(self, version: int) -> dict[int | None, str]:
        """Which write holds each year of a version. A list has a row without a write, so that it is never empty."""
        rows = self._lists().where((F.col("version") == version) & F.col("load").isNotNull()).collect()
        return {r["year"]: r["load"] for r in rows}

    def read(self, version: int | None = None, years: list[int | None] | None = None) -> DataFrame:
        """The rows of the newest or a given version; with `years`, only their folders."""
        folders = self._folders(self.version() if version is None else version)
        data = f"{self._root}/data"
        paths = [
            f"{data}/year={'__HIVE_DEFAULT_PARTITION__' if year is None else year}/load={load}"
            for year, load in folders.items()
            if years is None or year in years
        ]
        if not paths:
            return self._spark.createDataFrame([], CATALOG_DDL)
        return self._spark.read.schema(CATALOG_DDL).option("basePath", data).parquet(*paths).select(*CATALOG_NAMES)

    def publish(self, rows: DataFrame, years: list[int | None] | None = None) -> int:
        """Make `rows` the content of `years`, or of the whole table, and return the new version's number."""
        before, load = self.version(), uuid.uuid4().hex
        data = f"{self._root}/data"
        rows.select(*CATALOG_NAMES, F.lit(load).alias("load")).write.mode("append").partitionBy("year", "load").parquet(data)
        written = self._spark.read.schema(f"{CATALOG_DDL}, load string").parquet(data).where(F.col("load") == load)
        folders = {} if years is None else {y: was for y, was in self._folders(before).items() if y not in years}
        folders |= {r["year"]: load for r in written.select("year").distinct().collect()}
        listed = self._spark.createDataFrame([(None, None), *folders.items()], "year int, load string").coalesce(1)
        listed.write.mode("error").parquet(f"{self._root}/versions/version={before + 1}")
        return before + 1

    def merge(self, changes: DataFrame) -> int:
        """Put in rows with new ids, and rows newer than those stored under their id; return the newest version's number.

        A null `updated` is older than any other. Merging rows that bring nothing new publishes nothing, so a
        merge can be run again after a stop. Only years that lose or gain rows are written.
        """
        stored = self.read().select(F.col("id").alias("_id"), F.col("updated").alias("_updated"), F.col("year").alias("_year"), F.lit(True).alias("_known"))
        fed = newest_per_id(changes.select(*CATALOG_NAMES))
        newer = F.col("updated").isNotNull() & (F.col("_updated").isNull() | (F.col("updated") > F.col("_updated")))
        news = reliable_checkpoint(fed.join(stored, F.col("id").eqNullSafe(F.col("_id")), "left").where(F.col("_known").isNull() | newer))
        touched = news.select("year").union(news.where("_known").select("_year")).distinct()
        years = [r["year"] for r in touched.collect()]  # calendar years
        if not years:
            return self.version()
        ids = news.select(F.col("id").alias("_id"))
        kept = self.read(years=years).join(ids, F.col("id").eqNullSafe(F.col("_id")), "left_anti")
        return self.publish(kept.unionByName(news.select(*CATALOG_NAMES)), years)
