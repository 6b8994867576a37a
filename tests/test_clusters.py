"""Connected components and close-event clusters checked against brute force in Python."""

import itertools
import math
import random

import numpy as np
import pytest

from quakecat.operators import components
from quakecat.operators.catalog_ops import newest_per_id
from quakecat.functions.geo import clique_cell_km
from quakecat.operators.clusters import BLOCK, CLOSE_EVENT_CLUSTERS_SQL, _in_reachable_blocks, _neighbour_offsets, close_event_clusters
from quakecat.operators.components import connected_components
from quakecat.operators.curate import curate
from quakecat.plans import jobs
from quakecat.plans.tables import catalog
from tests.conftest import duck, rows_of, same_rows
from tests.features import feature, features_df
from tests.test_sequence_proximity import haversine


def union_find(nodes, edges) -> dict:
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in edges:
        ra, rb = root(a), root(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: root(n) for n in nodes}


def brute_clusters(events, max_s=3600.0, max_km=50.0) -> set:
    """(id, cluster_id, cluster_size) from every pair of events tested directly."""
    ev = [e for e in events if e[1] is not None and e[2] is not None and e[3] is not None]
    if not ev:
        return set()
    ids = [e[0] for e in ev]
    t = np.array([e[1] for e in ev], dtype=np.int64)
    lat = np.array([e[2] for e in ev], dtype=np.float64)
    lon = np.array([e[3] for e in ev], dtype=np.float64)
    near = np.abs(t[:, None] - t[None, :]) <= int(max_s * 1_000_000)
    close = haversine(lat[:, None], lon[:, None], lat[None, :], lon[None, :]) <= max_km
    a, b = np.nonzero(near & close)
    edges = [(ids[i], ids[j]) for i, j in zip(a, b) if i < j]
    roots = union_find(ids, edges)
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    return {(i, r, sizes[r]) for i, r in roots.items() if sizes[r] >= 2}


def events_of(df) -> list:
    import calendar

    out = []
    for r in df.select("id", "time", "latitude", "longitude").collect():
        t = None
        if r.time is not None:
            t = calendar.timegm(r.time.timetuple()) * 1_000_000 + r.time.microsecond
        out.append((r.id, t, r.latitude, r.longitude))
    return out


def clusters_of(df) -> set:
    return {(r.id, r.cluster_id, r.cluster_size) for r in df.collect()}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    chain = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(300)]
    rng.shuffle(chain)
    star = [("hub", f"s{i}") for i in range(50)]
    noise = [(f"r{rng.randrange(200)}", f"r{rng.randrange(200)}") for _ in range(150)]
    repeats = [("x", "y"), ("y", "x"), ("x", "y"), ("z", "z")]
    edges = chain + star + noise + repeats
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    nodes = {n for e in edges for n in e}
    assert got == union_find(nodes, edges)


def test_components_of_numbers(spark):
    edges = [(5, 3), (3, 9), (10, 11), (11, 10), (7, 7)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {3: 3, 5: 3, 9: 3, 10: 10, 11: 10, 7: 7}


def test_a_round_of_components_has_a_small_plan(spark, capsys):
    links = spark.createDataFrame([(2, 1), (3, 2)], "u bigint, v bigint")
    components._small_star(components._large_star(links)).explain()
    plan = capsys.readouterr().out
    assert 1 <= plan.count("Join") <= 3


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clusters_match_brute_force(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    newest = newest_per_id(catalog(spark, tables), ["id", "updated", "time", "latitude", "longitude"])
    expected = brute_clusters(events_of(newest))
    got = jobs.close_event_clusters(spark, tables)
    assert clusters_of(got) == expected
    assert got.count() == len(expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clusters_match_reference_sql(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    got = rows_of(jobs.close_event_clusters(spark, tables))
    expected = [tuple(r) for r in duck(tables).execute(CLOSE_EVENT_CLUSTERS_SQL).fetchall()]
    assert same_rows(got, expected)


def edge_case_rows():
    """Made-up events: a dense swarm, a long chain, exact limits, the 180th meridian and a pole."""
    t0 = 1_600_000_000_000
    rows = []
    # A swarm of 60 events in a few hundred metres and minutes: one clique cell, one cluster.
    for i in range(60):
        rows.append(feature(f"sw{i:02d}", coords=(20.0 + 0.001 * i, 10.0, 5.0), time=t0 + i * 1000))
    # A chain 45 km and 50 minutes per step: far ends are days and hundreds of km apart.
    for i in range(40):
        rows.append(feature(f"ch{i:02d}", coords=(40.0 + 0.4045 * i, 0.0, 5.0), time=t0 + i * 3_000_000))
    # Exactly 3600 s apart at the same place is linked; one millisecond more is not.
    rows.append(feature("lim_a", coords=(-60.0, -20.0, 5.0), time=t0))
    rows.append(feature("lim_b", coords=(-60.0, -20.0, 5.0), time=t0 + 3_600_000))
    rows.append(feature("lim_c", coords=(-60.0, -20.0, 5.0), time=t0 + 7_200_001))
    # Across the 180th meridian, about 22 km apart.
    rows.append(feature("mer_a", coords=(179.9, 30.0, 5.0), time=t0))
    rows.append(feature("mer_b", coords=(-179.9, 30.0, 5.0), time=t0 + 60_000))
    # Near the north pole, on opposite longitudes.
    rows.append(feature("pol_a", coords=(0.0, 89.9, 5.0), time=t0))
    rows.append(feature("pol_b", coords=(180.0, 89.9, 5.0), time=t0 + 60_000))
    # No time, so never linked; and a lone event.
    rows.append(feature("notime", coords=(20.0, 10.0, 5.0)))
    rows.append(feature("alone", coords=(100.0, -40.0, 5.0), time=t0))
    # Two versions of one id: only the newer position (in the swarm) counts.
    rows.append(feature("ver", coords=(120.0, 50.0, 5.0), time=t0, updated=t0))
    rows.append(feature("ver", coords=(20.0, 10.0, 5.0), time=t0 + 5000, updated=t0 + 1))
    return rows


@pytest.mark.parametrize("chunk_points", [4096, 2])
def test_clusters_edge_cases(spark, chunk_points):
    cat = curate(features_df(spark, edge_case_rows()))
    newest = newest_per_id(cat, ["id", "updated", "time", "latitude", "longitude"])
    expected = brute_clusters(events_of(newest))
    got = clusters_of(close_event_clusters(newest, chunk_points=chunk_points))
    assert got == expected
    by_id = {i: (c, n) for i, c, n in got}
    assert by_id["sw00"] == ("sw00", 61) and by_id["ver"] == ("sw00", 61)
    assert by_id["ch39"] == ("ch00", 40)
    assert by_id["lim_b"] == ("lim_a", 2) and "lim_c" not in by_id
    assert by_id["mer_b"] == ("mer_a", 2) and by_id["pol_b"] == ("pol_a", 2)
    assert "notime" not in by_id and "alone" not in by_id


def test_clusters_of_random_points(spark):
    """Dense random events, so many neighbouring cells need their events compared."""
    rng = random.Random(11)
    t0 = 1_600_000_000_000
    rows = [
        feature(
            f"p{i:04d}",
            coords=(rng.uniform(10.0, 12.0), rng.uniform(-1.0, 1.0), 5.0),
            time=t0 + rng.randrange(0, 6 * 3_600_000),
        )
        for i in range(800)
    ]
    cat = curate(features_df(spark, rows))
    newest = newest_per_id(cat, ["id", "updated", "time", "latitude", "longitude"])
    expected = brute_clusters(events_of(newest))
    assert clusters_of(close_event_clusters(newest, chunk_points=16)) == expected


@pytest.mark.parametrize("max_km,time_reach", [(50.0, 1), (50.0, 2), (100.0, 3)])
def test_neighbour_offsets_match_enumeration(spark, max_km, time_reach):
    side = clique_cell_km(max_km)
    r = math.ceil(max_km / side)
    expected = set()
    for off in itertools.product(range(-time_reach, time_reach + 1), *[range(-r, r + 1)] * 3):
        gap = side * math.sqrt(sum(max(0, abs(d) - 1) ** 2 for d in off[1:]))
        if off > (0, 0, 0, 0) and gap <= max_km:
            expected.add(off)
    rows = _neighbour_offsets(spark.range(1), side, max_km, time_reach).collect()
    assert {(x.o_dt, x.o_i, x.o_j, x.o_k) for x in rows} == expected
    assert len(rows) == len(expected)


def test_cells_are_copied_to_few_blocks(spark):
    """Single events all over the globe: on average a cell stands in fewer than four blocks, its own among them."""
    rng = random.Random(3)
    km, us = 230.0, 4 * 3_600_000_000
    rows = []
    for i in range(2000):
        v = [rng.gauss(0, 1) for _ in range(3)]
        p = [6371.0 * c / math.sqrt(sum(c * c for c in v)) for c in v]
        t = rng.randrange(10**15)
        rows.append((*[math.floor(c / km) for c in p], t // us, i, *p, *p, t, t))
    box = ", ".join(f"a_{m}{c} double" for m in ("min", "max") for c in "xyz")
    cells = spark.createDataFrame(rows, ", ".join(f"{b} bigint" for b in BLOCK) + f", a_id int, {box}, a_mint bigint, a_maxt bigint")
    found = _in_reachable_blocks(cells, km, us, 50.0, 3_600_000_000)
    assert found.where("own").count() == 2000
    assert found.count() < 4 * 2000
