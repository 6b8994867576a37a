"""As-of joins, archive checks, magnitude fits and the feed's format, on rows made up for the tests."""

import datetime as dt
import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from quakecat.operators.as_of import as_of_join
from quakecat.operators.feed_schema import feed_schema_drift
from quakecat.operators.frequency import frequency_magnitude
from quakecat.operators.validate import validate_archive
from quakecat.plans.tables import catalog, table
from quakecat.sources import archive, feed
from tests.test_feed import body_frame


def test_as_of_join_with_a_key_that_holds_a_third_of_all_rows(spark):
    draw = random.Random(11)
    keys = ["hot"] * 500 + [f"k{n}" for n in range(300)] + [None] * 5
    versions = {(draw.choice(keys), draw.randrange(4000)): n for n in range(1500)}
    asked = [(n, draw.choice([*keys, "none"]), draw.choice([None, *range(0, 4000, 7)])) for n in range(1500)]
    found = as_of_join(
        spark.createDataFrame(asked, "n long, key string, at long").repartition(3),
        spark.createDataFrame([(*k, v) for k, v in versions.items()], "key string, at long, value long"),
        "key",
        "at",
    )
    got = {r["n"]: r["known"] and (r["known"]["at"], r["known"]["value"]) for r in found.collect()}
    for n, key, at in asked:
        earlier = [(t, v) for (k, t), v in versions.items() if k == key is not None and at is not None and t <= at]
        assert got[n] == max(earlier, default=None)
    assert len(got) == 1500 and sum(v is not None for v in got.values()) > 500


def test_archive_is_split_in_one_pass(spark, data_dir, scratch):
    rows = catalog(spark, f"{data_dir}/odd", fill_nulls=False)
    checked = validate_archive(rows, f"{scratch}/checked").collect()
    assert len(checked) == 8 and any(r["failed_rows"] for r in checked)
    stored = spark.read.parquet(f"{scratch}/checked")
    assert stored.select(*rows.columns).exceptAll(rows).count() == 0 and stored.count() == rows.count()
    assert stored.where("quarantined != (size(failed) > 0)").count() == 0
    assert {r["check_name"] for r in validate_archive(rows.limit(0), f"{scratch}/none").where("failed_rows = 0 and failed_ids = 0").collect()} == {
        r["check_name"] for r in checked
    }


def test_fit_of_made_up_magnitudes(spark):
    draw = random.Random(2)
    magnitudes = [round(4.4 + draw.expovariate(2.3), 2) for _ in range(2000)] + [4.65, 4.75, 0.0]
    rows = spark.createDataFrame([("earthquake", "near Chile", m) for m in magnitudes], "event_type string, place string, magnitude double")
    (fit,) = frequency_magnitude(rows).collect()
    rounded = [Decimal(str(m)).quantize(Decimal("0.1"), ROUND_HALF_UP) for m in magnitudes if m > 0]
    complete = max(set(rounded), key=lambda m: (rounded.count(m), m))
    above = [m for m in rounded if m >= complete]
    mean = float(sum(above)) / len(above)
    b = math.log10(math.e) / (mean - float(complete) + 0.05)
    assert (fit["region"], fit["completeness"], fit["events"]) == ("Pacific Ring of Fire", float(complete), len(above))
    assert (fit["mean_magnitude"], fit["b_value"], fit["a_value"]) == pytest.approx((mean, b, math.log10(len(above)) + b * float(complete)))
    assert 0.9 < b < 1.1


def test_new_members_and_kinds_appear(spark):
    bodies = [
        '{"features":[{"properties":{"mag":4.7,"place":"a","new":[1]}},{"properties":{"mag":"4.7","place":null,"mag":true}}]}',
        '{"features":[{"properties":null},{"properties":[1]},{},{"properties":{"mag":5,"odd name\\"":{}}}]}',
        '{"features":[{"properties":{"mag":5',
    ]
    later = F.col("fetched_at") + F.make_dt_interval(F.col("request_id").cast("int"))
    responses = body_frame(spark, bodies).withColumn("fetched_at", later)
    found = {(r["member"], r["kind"]): (r["features"], r["first_fetched_at"].day, r["last_fetched_at"].day) for r in feed_schema_drift(responses).collect()}
    assert found == {
        ("mag", "number"): (2, 1, 2), ("mag", "string"): (1, 1, 1), ("mag", "missing"): (3, 2, 2),
        ("place", "string"): (1, 1, 1), ("place", "null"): (1, 1, 1), ("place", "missing"): (4, 2, 2),
        ("new", "array"): (1, 1, 1), ("new", "missing"): (5, 1, 2),
        ('odd name"', "object"): (1, 2, 2), ('odd name"', "missing"): (5, 1, 2),
    }
    assert feed_schema_drift(responses.limit(0)).count() == 0


def test_archive_is_replaced_as_a_whole(spark, data_dir, scratch):
    responses = table(spark, f"{data_dir}/odd", "feed_responses")
    direct = feed.parse_feed_features(responses, keep=())
    for _ in range(2):
        rebuilt = archive.rebuild_from_archive(spark, responses, scratch)
        assert rebuilt.exceptAll(direct).count() == direct.exceptAll(rebuilt).count() == 0
    odd = body_frame(spark, ['{"features":[{"id":5,"properties":{"mag":"strong","nst":"12","place":"x\\ny"}}]}'])
    (row,) = archive.rebuild_from_archive(spark, odd, scratch).select("id", "mag", "nst", "place").collect()
    assert tuple(row) == ("5", None, 12, "x\ny")
    assert archive.read_replaced_archive(spark, f"{scratch}/none").count() == 0


def test_days_are_compared_in_utc(spark):
    from quakecat.operators.as_of import impact_reports_as_of
    from tests.test_versioned_table import rows

    noon = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    reports = [(1, "a", noon), (1, "a", noon), (2, "a", noon - dt.timedelta(seconds=1)), (3, None, noon), (4, "z", noon)]
    filed = spark.createDataFrame(reports, "report_id long, event_id string, reported_at timestamp")
    found = impact_reports_as_of(filed, rows(spark, ("a", 1, 2020, 5.0), ("a", 2, 2020, 5.5), ("a", 3, 2020, 6.0))).orderBy("report_id")
    assert [tuple(r)[4:] for r in found.collect()] == [(5.5, 6.0, 1), (5.0, 6.0, 2), (None, None, 0), (None, None, 0)]
