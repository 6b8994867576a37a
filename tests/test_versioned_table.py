"""The catalog table that is changed in place: merges, stops and reruns."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from quakecat.operators.catalog_ops import upsert_catalog
from quakecat.operators.curate import curate_flat
from quakecat.plans import loads
from quakecat.plans.tables import catalog, table
from quakecat.schema import CATALOG_DDL, CATALOG_NAMES
from quakecat.sources import feed
from quakecat.sources.versioned_table import VersionedCatalog


def rows(spark, *events):
    """Catalog rows of (id, updated day of 2024 or None, year, magnitude); the other columns are null."""
    frame = spark.createDataFrame(events, "id string, day int, year int, magnitude double")
    updated = F.make_timestamp_ntz(F.lit(2024), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0))
    known = frame.withColumn("updated", updated)
    return known.select(*[(F.col(n) if n in known.columns else F.lit(None)).cast(t).alias(n) for n, t in spark.createDataFrame([], CATALOG_DDL).dtypes])


def content(frame):
    return sorted((str(r["id"]), str(r["year"]), r["magnitude"]) for r in frame.select("id", "year", "magnitude").collect())


def test_merge_touches_only_what_changes(spark, scratch):
    stored = VersionedCatalog(spark, scratch)
    assert stored.version() == 0 and stored.read().count() == 0
    stored.publish(rows(spark, ("a", 1, 2020, 5.0), ("b", 1, 2021, 5.1), ("c", None, None, 5.2), ("d", 3, 2022, 5.3)))
    files = set(stored.read().inputFiles())
    changes = rows(spark, ("a", 2, 2021, 6.0), ("c", 1, None, 6.2), ("d", 2, 2022, 6.3), ("e", None, 2023, 6.4), ("e", 1, 2023, 6.5), (None, 1, 2020, 6.6))
    assert stored.merge(changes) == 2
    after = [("None", "2020", 6.6), ("a", "2021", 6.0), ("b", "2021", 5.1), ("c", "None", 6.2), ("d", "2022", 5.3), ("e", "2023", 6.5)]
    assert content(stored.read()) == after
    assert {f for f in files if "year=2022" in f} <= set(stored.read().inputFiles())  # nothing new for that year
    assert stored.merge(changes) == 2 and stored.merge(changes.limit(0)) == 2
    assert content(stored.read(version=1)) == [("a", "2020", 5.0), ("b", "2021", 5.1), ("c", "None", 5.2), ("d", "2022", 5.3)]
    assert content(stored.read(years=[2021])) == [("a", "2021", 6.0), ("b", "2021", 5.1)]


def test_a_stopped_merge_leaves_the_version_before(spark, scratch, monkeypatch):
    stored = VersionedCatalog(spark, scratch)
    stored.publish(rows(spark, ("a", 1, 2020, 5.0), ("b", 1, 2021, 5.1)))
    before, changes = content(stored.read()), rows(spark, ("a", 2, 2020, 6.0))
    write = DataFrameWriter.parquet
    for stop_at in ("/data", "/versions/version=2"):

        def stopped(self, path, *args, _stop_at=stop_at, **kwargs):
            if path.endswith("/data"):
                write(self, path, *args, **kwargs)
            if path.endswith(_stop_at):
                raise KeyboardInterrupt

        with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
            m.setattr(DataFrameWriter, "parquet", stopped)
            stored.merge(changes)
        assert stored.version() == 1 and content(stored.read()) == before
    assert stored.merge(changes) == 2
    assert content(stored.read()) == [("a", "2020", 6.0), ("b", "2021", 5.1)]


def test_feed_merged_in_any_order(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    archived = catalog(spark, folder)
    fed = curate_flat(feed.parse_feed_features(table(spark, folder, "feed_responses")), extra=("request_id",))
    whole = upsert_catalog(archived, fed).select("id", "updated")
    once = loads.upsert_catalog(spark, archived, fed, f"{scratch}/once")
    assert once.columns == CATALOG_NAMES
    for part in (2, 0, 1, 2):
        parts = loads.upsert_catalog(spark, archived, fed.where(F.col("request_id") % 3 == part), f"{scratch}/parts")
    for found in (once, parts):
        assert found.count() == whole.count() and found.select("id", "updated").exceptAll(whole).count() == 0
