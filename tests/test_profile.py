"""Numeric profiles of small frames with odd columns, and of values spread over many tasks."""

import random

import numpy as np
import pytest

from quakecat.operators import profile
from quakecat.operators.profile import exact_quartiles, profile_numeric
from quakecat.plans.loads import write_profiles


@pytest.mark.parametrize("n", [1, 2, 5, 4001])
def test_exact_quartiles_match_numpy(spark, n):
    draw = random.Random(n)
    rows = [(draw.choice([0.0, 1.5, draw.gauss(0, 9)]), draw.randrange(10_000), None, "x") for _ in range(n)]
    df = spark.createDataFrame([*rows, (None, None, None, None)], "`a.b` double, whole long, empty int, text string")
    found = {r["column_name"]: r for r in profile_numeric(df).collect()}
    assert set(found) == {"a.b", "whole", "empty"}
    for k, name in enumerate(["a.b", "whole"]):
        quartiles = [found[name][q] for q in ("p25", "p50", "p75")]
        assert quartiles == pytest.approx(np.percentile([r[k] for r in rows], [25, 50, 75]).tolist())
        assert found[name]["count"] == n
    assert [found["empty"][c] for c in ("count", "mean", "std", "min", "p25", "p50", "p75", "max")] == [0, *[None] * 7]


def test_profile_of_an_empty_frame(spark):
    assert [tuple(r)[:3] for r in profile_numeric(spark.createDataFrame([], "x double, t string")).collect()] == [("x", 0, None)]


def test_quartiles_never_meet_in_one_task(spark):
    df = spark.range(100_000).selectExpr("cast(id as double) x")
    plan = exact_quartiles(df, ["x"])._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan and "percentile" not in plan


@pytest.mark.parametrize("rows", [[], [(1.5, "x"), (1.5, "x"), (float("nan"), None), (None, "y")]])
def test_stored_profiles_read_the_frame_twice_and_match_single_ones(spark, tmp_path, rows):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    frame = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), "`a.b` double, text string")
    write_profiles(frame, str(tmp_path))
    assert read.value == 2 * len(rows)
    for name in ("columns", "nulls", "numeric"):
        alone = getattr(profile, f"profile_{name}")(frame)
        stored = spark.read.parquet(f"{tmp_path}/{name}")
        assert stored.columns == alone.columns and sorted(map(str, stored.collect())) == sorted(map(str, alone.collect()))
