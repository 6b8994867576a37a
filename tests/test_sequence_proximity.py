"""Consecutive pairs, runs and aftershocks checked against brute force in pandas."""

import numpy as np
import pandas as pd

from quakecat.functions.geo import EARTH_RADIUS_KM
from quakecat.operators.catalog_ops import dedupe_catalog
from quakecat.operators.curate import curate
from quakecat.operators.proximity import aftershock_counts
from quakecat.operators.sequence import close_event_runs, consecutive_pairs
from quakecat.plans.tables import catalog
from tests.features import feature, features_df


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(a, 1.0)))


def brute_pairs(cat: pd.DataFrame, max_km=50, max_s=3600) -> set:
    ev = cat[cat.time.notna()][["id", "time", "latitude", "longitude"]].drop_duplicates()
    ev = ev.sort_values(["time", "id", "latitude", "longitude"]).reset_index(drop=True)
    prev = ev.shift(1)
    gap = (ev.time - prev.time).dt.total_seconds()
    dist = haversine(prev.latitude, prev.longitude, ev.latitude, ev.longitude)
    keep = (gap <= max_s) & (dist <= max_km)
    return {(p, c) for p, c in zip(prev.id[keep], ev.id[keep])}


def test_pairs_match_brute_force(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        cat = catalog(spark, f"{data_dir}/{folder}")
        got = consecutive_pairs(cat).toPandas()
        expected = brute_pairs(cat.toPandas())
        assert set(zip(got.prev_id, got.id)) == expected
        assert len(got) == len(expected)
        runs = close_event_runs(cat).toPandas()
        assert int((runs.n_events - 1).sum()) == len(expected)
        assert (runs.n_events >= 2).all()


def test_pairs_across_midnight_and_meridian(spark):
    day = 1577836800000
    rows = [
        feature("a", coords=(179.9, 0.0, 10.0), time=day - 600_000),
        feature("b", coords=(-179.9, 0.0, 10.0), time=day + 600_000),
        feature("c", coords=(10.0, 10.0, 10.0), time=day + 10 * 86_400_000),
        feature("d", coords=(179.9, 0.0, 10.0), time=day + 20 * 86_400_000),
        feature("e", coords=(0.0, 60.0, 10.0), time=day + 20 * 86_400_000 + 60_000),
        feature("f", coords=(-179.9, 0.0, 10.0), time=day + 20 * 86_400_000 + 120_000),
    ]
    got = consecutive_pairs(curate(features_df(spark, rows))).collect()
    assert [(r.prev_id, r.id) for r in got] == [("a", "b")]
    assert abs(got[0].distance_km - 22.24) < 0.01 and got[0].gap_seconds == 1200.0


def test_runs_chain(spark):
    t0 = 1600000000000
    rows = [feature(f"r{i}", coords=(0.0, 0.1 * i, 10.0), time=t0 + i * 60_000) for i in range(5)]
    rows.append(feature("far", coords=(90.0, 45.0, 10.0), time=t0 + 5 * 60_000))
    runs = close_event_runs(curate(features_df(spark, rows))).collect()
    assert len(runs) == 1
    r = runs[0]
    assert (r.first_id, r.last_id, r.n_events, r.span_seconds) == ("r0", "r4", 5, 240.0)


def test_aftershocks_match_brute_force(spark, data_dir):
    cat = catalog(spark, f"{data_dir}/sf0.001")
    events = dedupe_catalog(cat)
    got = aftershock_counts(events, min_magnitude=5.5).toPandas().set_index("id").sort_index()
    ev = events.where("time is not null").toPandas()
    main = ev[ev.magnitude >= 5.5]
    pairs = main.merge(ev, how="cross", suffixes=("_m", ""))
    gap = (pairs.time - pairs.time_m).dt.total_seconds()
    dist = haversine(pairs.latitude_m, pairs.longitude_m, pairs.latitude, pairs.longitude)
    hit = pairs[(gap > 0) & (gap <= 2_592_000) & (pairs.magnitude < pairs.magnitude_m) & (dist <= 100)]
    agg = hit.groupby("id_m").agg(n=("id", "size"), big=("magnitude", "max"))
    assert set(got.index) == set(main.id)
    for mid, row in got.iterrows():
        n = agg.n.get(mid, 0)
        assert row.aftershocks == n
        if n:
            assert row.largest_aftershock == agg.big[mid]
        else:
            assert pd.isna(row.largest_aftershock) and pd.isna(row.last_aftershock)
