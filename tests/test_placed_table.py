"""The catalog stored by place and time: whole, and searched by opening few files."""

import datetime as dt

from pyspark.sql import functions as F

from quakecat.plans.tables import catalog
from quakecat.sources.placed_table import curve_position, search, store_by_place_and_time


def test_curve_interleaves_the_bits_of_its_axes(spark):
    points = [(a / 4, b / 4) for a in range(4) for b in range(4)] + [(-1.0, 9.0), (None, 0.5)]
    found = spark.createDataFrame(points, "a double, b double").select(curve_position([F.col("a"), F.col("b")], bits=2)).collect()
    assert [r[0] for r in found] == [0, 2, 8, 10, 1, 3, 9, 11, 4, 6, 12, 14, 5, 7, 13, 15, 10, 8]  # a null counts as 0


def test_searches_find_every_event_in_few_files(spark, data_dir, scratch):
    events = catalog(spark, f"{data_dir}/sf0.01").cache()
    total = events.count()
    bounds = store_by_place_and_time(events, scratch, rows_per_file=total // 60).cache()
    assert bounds.agg(F.sum("rows")).first()[0] == total and bounds.count() > 40
    opened = 0
    for lat, lon, month in [(-40.0, -80.0, 1), (30.0, 130.0, 6), (0.0, 90.0, 9), (-90.0, -180.0, 3)]:
        start = dt.datetime(2023, month, 1)
        area = (lat, lat + 12), (lon, lon + 12), (start, start + dt.timedelta(days=30))
        got = search(spark, bounds, *area)
        inside = F.lit(True)
        for axis, (least, most) in zip(("latitude", "longitude", "time"), area, strict=True):
            inside &= F.col(axis).between(F.lit(least), F.lit(most).cast("timestamp_ntz") if axis == "time" else F.lit(most))
        assert sorted(r["id"] for r in got.select("id").collect()) == sorted(r["id"] for r in events.where(inside).select("id").collect())
        opened += len(got.inputFiles())
    assert opened < bounds.count() * 4 / 8
    everything = search(spark, bounds, (-90, 90), (-180, 180), (dt.datetime(1900, 1, 1), dt.datetime(2100, 1, 1)))
    assert everything.count() == events.dropna(subset=["latitude", "longitude", "time"]).where("abs(latitude) <= 90 and abs(longitude) <= 180").count()
    empty = store_by_place_and_time(events.limit(0), f"{scratch}/empty")
    assert empty.count() == 0 and search(spark, empty, *area).count() == 0
