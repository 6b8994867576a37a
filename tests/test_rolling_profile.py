"""Rolling profiles from stored months against values gathered row by row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quakecat.functions.timecols import epoch_ms_to_ntz
from quakecat.operators.rolling_profile import rolling_profile, store_month_summaries
from quakecat.plans.tables import raw_flat


def test_twelve_months_from_stored_summaries(spark, data_dir, scratch):
    flat = raw_flat(spark, f"{data_dir}/sf0.01")
    month = F.trunc(epoch_ms_to_ntz("time"), "month").cast("date")
    early, folder = month < "2025-06-01", f"{scratch}/months"
    store_month_summaries(flat.where(early), folder)
    before = {(r["month"], r["column_name"]): r for r in rolling_profile(spark, folder).collect()}
    for _ in range(2):  # a load that is run again changes nothing
        store_month_summaries(flat, folder)
    found = {(r["month"], r["column_name"]): r for r in rolling_profile(spark, folder).collect()}
    assert len({c for _, c in found}) == 13 and len(found) > len(before) > 700
    assert all(found[k] == r for k, r in before.items())

    rows = flat.where("time is not null").select(month.alias("month"), "mag", "gap", "nst", "tsunami").toPandas()
    number = np.array([m.year * 12 + m.month for m in rows["month"]])
    for (end, name), got in found.items():
        if name not in rows:
            continue
        at = end.year * 12 + end.month
        values = np.sort(rows[name][(number <= at) & (number > at - 12)].dropna().astype(float).to_numpy())
        assert got["count"] == len(values)
        if not len(values):
            assert got["distinct_values"] == 0 and got["mean"] is None and got["p50"] is None
            continue
        assert (got["mean"], got["min"], got["max"]) == pytest.approx((values.mean(), values[0], values[-1]), rel=1e-12)
        distinct = len(np.unique(values))
        assert abs(got["distinct_values"] - distinct) <= 0.05 * distinct + 1
        for share, quartile in ((0.25, got["p25"]), (0.5, got["p50"]), (0.75, got["p75"])):
            low, high = (np.searchsorted(values, quartile, side) / len(values) for side in ("left", "right"))
            assert low - 0.01 - 1 / len(values) <= share <= high + 0.01 + 1 / len(values)


def test_columns_without_values(spark, scratch):
    flat = spark.createDataFrame([(0, None, 1.0), (None, 2.0, 2.0), (1, None, float("nan"))], "time long, a double, b double")
    store_month_summaries(flat, f"{scratch}/months")
    rows = {r["column_name"]: tuple(r)[2:] for r in rolling_profile(spark, f"{scratch}/months").collect()}
    assert rows == {"a": (0, 0, None, None, None, None, None, None), "b": (1, 1, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)}
    assert rolling_profile(spark, f"{scratch}/none").count() == 0
