import datetime as dt

from pyspark.sql import functions as F

from quakecat.functions.places import RULE_SETS, classify
from quakecat.operators.curate import curate, flatten_features
from quakecat.schema import CATALOG_COLUMNS, RAW_COLUMNS
from tests.features import feature, features_df

PLACES = {
    # place: (country, country7a, country7b, belt_wide, belt_narrow)
    "Izu Islands, Japan region": ("Japan region", "Japan", "Japan", "Pacific Ring of Fire", "Pacific Ring of Fire"),
    "Nusa Dua, Indonesia": ("Indonesia", "Indonesia", "Indonesia", "Pacific Ring of Fire", "Pacific Ring of Fire"),
    "Ridgecrest, CA, USA": ("USA", "USA", "USA", "Other", "Other"),
    "Lusaka, Zambia": ("Zambia", "USA", "USA", "Other", "Other"),
    "Pusa, India": ("India", "India", "USA", "Himalayan Belt", "Himalayan Belt"),
    "Whites City, New Mexico": ("New Mexico", "Mexico", "Mexico", "Other", "Other"),
    "Mid-Indian Ridge": (None, "India", "India", "Himalayan Belt", "Himalayan Belt"),
    "India-China border region": (None, "China", "China", "Himalayan Belt", "Himalayan Belt"),
    "central Mediterranean Sea": (None, "Other", "Other", "Mediterranean Belt", "Other"),
    "offshore,": (None, "Other", "Other", "Other", "Other"),
    "unknown": (None, "Other", "Other", "Other", "Other"),
    "12 km N of Town, Chile": ("Chile", "Chile", "Chile", "Pacific Ring of Fire", "Pacific Ring of Fire"),
}


def test_place_rules(spark):
    df = spark.createDataFrame([(p,) for p in PLACES], "place string")
    got = curate(
        features_df(spark, [feature(f"e{i}", place=p, time=0) for i, p in enumerate(PLACES)])
    ).select(
        "place",
        "country",
        classify("place", RULE_SETS["country7a"]),
        classify("place", RULE_SETS["country7b"]),
        classify("place", RULE_SETS["belt_wide"]),
        classify("place", RULE_SETS["belt_narrow"]),
    )
    assert df.count() == len(PLACES)
    for row in got.collect():
        assert tuple(row[1:]) == PLACES[row[0]], row


def test_flags_fill_and_time(spark):
    rows = [
        feature("a", coords=(1.0, 2.0, 69.9), mag=5.9, time=1577836800123),
        feature("b", coords=(1.0, 2.0, 70.0), mag=6.0, time=1577836800123),
        feature("c", coords=(1.0, 2.0), time=None),
        feature("d", geometry=False),
        feature("e", coords=None),
    ]
    cat = {r["id"]: r for r in curate(features_df(spark, rows)).collect()}
    assert (cat["a"].depth_flag, cat["a"].magflag) == ("shallow", "strong")
    assert (cat["b"].depth_flag, cat["b"].magflag) == ("deep", "destructive")
    assert (cat["c"].depth_km, cat["c"].depth_flag, cat["c"].magnitude, cat["c"].magflag) == (0.0, "shallow", 0.0, "strong")
    assert cat["a"].time == dt.datetime(2020, 1, 1, 0, 0, 0, 123000)
    assert (cat["a"].year, cat["a"].month, cat["a"].day, cat["a"].day_of_week) == (2020, 1, 1, "Wednesday")
    assert cat["c"].time is None and cat["c"].year is None
    assert cat["d"].latitude == 0.0 and cat["e"].longitude == 0.0
    assert cat["a"].place == "unknown" and cat["a"].tsunami is None and cat["a"].station_count == 0


def test_time_is_zone_independent(spark):
    rows = [feature("a", time=1577836800123)]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        r = curate(features_df(spark, rows)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r.time == dt.datetime(2020, 1, 1, 0, 0, 0, 123000) and r.day_of_week == "Wednesday"


def test_unfilled_keeps_nulls(spark):
    rows = [feature("c", coords=(1.0, 2.0), time=None)]
    r = curate(features_df(spark, rows), fill_nulls=False).first()
    assert r.depth_km is None and r.depth_flag is None and r.magflag is None and r.place is None


def test_schemas(spark):
    df = features_df(spark, [feature("a")])
    flat = flatten_features(df)
    assert [(f.name, f.dataType.simpleString()) for f in flat.schema.fields] == RAW_COLUMNS
    cat = curate(df)
    assert [(f.name, f.dataType.simpleString()) for f in cat.schema.fields] == CATALOG_COLUMNS


def test_no_python_udf_in_catalog_plan(spark, data_dir):
    from quakecat.plans.tables import catalog

    plan = catalog(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEval" not in plan
    assert F is not None
