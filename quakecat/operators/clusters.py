"""Clusters of close events: connected components of the "close in time and space" relation.

Two events are linked when their times differ by at most `max_seconds` and their haversine distance
is at most `max_km`. A cluster is a connected component of these links, however long the chain.

Emitting every linked pair would be quadratic inside a swarm, so the work is done on space-time
cells instead of events:

1. Every event falls in a cell: a cube on the sphere of side `max_km / sqrt(3)` (slightly less) and
   a time bucket `max_seconds` wide. Any two events in one cell are linked, so a cell is a clique
   and joins a cluster as a whole. A cell is named by its smallest event id.
2. Cells are gathered in blocks of several cubes and time buckets. Each cell is compared with the cells
   of its own block and of those neighbouring blocks that its events' bounding box can reach (half of
   the neighbourhood, so each pair is seen once). Blocks are much larger than the link distance, so a cell
   is copied to few of them, and a block holds a bounded number of cells. One real pair of events, the
   two cells' smallest ids, is tested exactly. If it is linked, or both cells hold a single event, the
   pair is decided.
3. Undecided pairs are settled from the events themselves. Where two cells have at most `chunk_points`
   pairs of events, a join tests these. Otherwise each side is cut into chunks of at most about
   `chunk_points` events, and a vectorised test runs per pair of chunks. It returns at most one link,
   so no group is unbounded and no pair list is materialised.
4. The cell links go through distributed connected components. The smallest cell name of a
   component is its smallest event id.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakecat.functions.geo import EARTH_RADIUS_KM, clique_cell_km, haversine_km, sphere_xyz
from quakecat.functions.timecols import epoch_micros_ntz
from quakecat.operators.components import connected_components
from quakecat.session import reliable_checkpoint

LINK_SECONDS = 3600.0
LINK_KM = 50.0
CHUNK_POINTS = 4096
KEY = ["fx", "fy", "fz", "tb"]
# A block is so many cubes wide and so many time buckets long.
BLOCK_CUBES = 8
BLOCK_BUCKETS = 4
BLOCK = ["bx", "by", "bz", "bt"]
# Allowance for rounding when a straight-line lower bound is compared with the link distance.
CHORD_SLACK_KM = 1e-6


def _neighbour_offsets(df: DataFrame, side_km: float, max_km: float, time_reach: int) -> DataFrame:
    """`df` with one row per offset (o_dt, o_i, o_j, o_k) to a later cell or block (in tuple order) that
    can hold a partner: cubes whose nearest faces are within `max_km`, buckets within `time_reach`.

    The offsets are numbered in mixed radix, so "later in tuple order" is "larger number", and they
    come from one generated sequence rather than a literal array.
    """
    r = math.ceil(max_km / side_km)
    w = 2 * r + 1
    n = (2 * time_reach + 1) * w**3
    code = F.col("_offset")
    out = df.select("*", F.explode(F.sequence(F.lit((n - 1) // 2 + 1), F.lit(n - 1))).alias("_offset"))
    out = out.select(
        "*",
        (F.floor(code / w**3) - time_reach).alias("o_dt"),
        (F.pmod(F.floor(code / w**2), F.lit(w)) - r).alias("o_i"),
        (F.pmod(F.floor(code / w), F.lit(w)) - r).alias("o_j"),
        (F.pmod(code, F.lit(w)) - r).alias("o_k"),
    )
    gaps = [F.greatest(F.lit(0), F.abs(F.col(f"o_{d}")) - 1) for d in "ijk"]
    return out.where(F.lit(side_km) * F.sqrt(sum(g * g for g in gaps)) <= max_km).drop("_offset")


def _gap(lo: F.Column, hi: F.Column, other_lo: F.Column, other_hi: F.Column) -> F.Column:
    """Distance between the intervals [lo, hi] and [other_lo, other_hi] (0 if they overlap)."""
    return F.greatest(F.lit(0.0), other_lo - hi, lo - other_hi)


def _box_gap_km(a: str, b: str) -> F.Column:
    """Straight-line lower bound on the distance between points of two bounding boxes."""
    parts = [_gap(F.col(f"{a}min{c}"), F.col(f"{a}max{c}"), F.col(f"{b}min{c}"), F.col(f"{b}max{c}")) for c in "xyz"]
    return F.sqrt(sum(p * p for p in parts))


def _in_reachable_blocks(cells: DataFrame, block_km: float, block_us: int, max_km: float, max_us: int) -> DataFrame:
    """`cells` in their own block (`own` is true) and in each later block that their bounding box a_min*, a_max* can reach."""
    names = [c for c in cells.columns if c not in BLOCK]
    offsets = _neighbour_offsets(cells.sparkSession.range(1), block_km, max_km, math.ceil(max_us / block_us)).drop("id")
    later = cells.crossJoin(F.broadcast(offsets)).select(
        *[(F.col(b) + F.col(o)).alias(b) for b, o in zip(BLOCK, ["o_i", "o_j", "o_k", "o_dt"])], *names
    )
    gaps = [_gap(F.col(f"a_min{c}"), F.col(f"a_max{c}"), F.col(f"b{c}") * block_km, (F.col(f"b{c}") + 1) * block_km) for c in "xyz"]
    time_gap = _gap(F.col("a_mint"), F.col("a_maxt"), F.col("bt") * block_us, (F.col("bt") + 1) * block_us - 1)
    later = later.where((F.sqrt(sum(g * g for g in gaps)) <= max_km + CHORD_SLACK_KM) & (time_gap <= max_us))
    return later.withColumn("own", F.lit(False)).unionByName(cells.withColumn("own", F.lit(True)))


def _any_link(max_us: int, max_km: float):
    """Pandas function: one (node_a, node_b) row if any event of side 0 is linked to one of side 1."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"node_a": pd.Series(dtype=object), "node_b": pd.Series(dtype=object)})
        a, b = pdf[pdf["side"] == 0], pdf[pdf["side"] == 1]
        if a.empty or b.empty:
            return empty
        tb = b["t"].to_numpy(np.int64)
        latb, lonb = b["lat"].to_numpy(np.float64), b["lon"].to_numpy(np.float64)
        cos_b = np.cos(np.radians(latb))
        ta = a["t"].to_numpy(np.int64)
        lata, lona = a["lat"].to_numpy(np.float64), a["lon"].to_numpy(np.float64)
        step = max(1, 1_000_000 // len(b))
        for s in range(0, len(a), step):
            near = np.abs(ta[s : s + step, None] - tb[None, :]) <= max_us
            if not near.any():
                continue
            la, lo = lata[s : s + step, None], lona[s : s + step, None]
            h = np.sin(np.radians(latb[None, :] - la) / 2) ** 2 + np.cos(np.radians(la)) * cos_b[None, :] * np.sin(
                np.radians(lonb[None, :] - lo) / 2
            ) ** 2
            dist = 2.0 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1.0)))
            if (near & (dist <= max_km)).any():
                return pd.DataFrame({"node_a": [pdf["node_a"].iloc[0]], "node_b": [pdf["node_b"].iloc[0]]})
        return empty

    return run


def close_event_clusters(
    events: DataFrame,
    max_seconds: float = LINK_SECONDS,
    max_km: float = LINK_KM,
    chunk_points: int = CHUNK_POINTS,
) -> DataFrame:
    """id, cluster_id, cluster_size for every event in a cluster of two or more.

    `events` holds one row per id with `time`, `latitude` and `longitude`. Events without a time or
    a position cannot be linked and are left out, like every unlinked event. cluster_id is the
    smallest id of the cluster in binary string order.
    """
    side = clique_cell_km(max_km)
    max_us = int(round(max_seconds * 1_000_000))
    width = max(1, int(math.floor(max_seconds * 1_000_000)))
    x, y, z = sphere_xyz(F.col("lat"), F.col("lon"))

    pts = (
        events.where(F.col("time").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select("id", epoch_micros_ntz(F.col("time")).alias("t"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
        .select("id", "t", "lat", "lon", x.alias("x"), y.alias("y"), z.alias("z"))
        .select(
            "*",
            F.floor(F.col("x") / side).alias("fx"),
            F.floor(F.col("y") / side).alias("fy"),
            F.floor(F.col("z") / side).alias("fz"),
            F.floor(F.col("t") / F.lit(width)).alias("tb"),
        )
    )
    pts = reliable_checkpoint(pts)

    bbox = [F.min(c).alias(f"min{c}") for c in ("x", "y", "z", "t")] + [F.max(c).alias(f"max{c}") for c in ("x", "y", "z", "t")]
    # A fixed partition count keeps the comparison of cells spread over every task, although the cells
    # are small in bytes. Dealing them out by block saves a shuffle of one side of that join.
    parts = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = [F.floor(F.col(c) / size).alias(b) for b, c, size in zip(BLOCK, KEY, [BLOCK_CUBES] * 3 + [BLOCK_BUCKETS])]
    cells = reliable_checkpoint(
        pts.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "t", "lat", "lon")).alias("rep"), *bbox)
        .select("*", *blocks)
        .repartition(parts, *BLOCK)
    )

    # Step 2: each cell in its own block and in the later blocks reachable from its bounding box.
    a_cells = cells.select(*BLOCK, *[F.col(c).alias(f"a_{c}") for c in cells.columns if c not in BLOCK])
    spread = _in_reachable_blocks(a_cells, side * BLOCK_CUBES, width * BLOCK_BUCKETS, max_km, max_us)
    # Neither side has a size bound, so the join is dealt out by block and builds its hash table from the cells.
    b_cells = cells.select(*BLOCK, *[F.col(c).alias(f"b_{c}") for c in cells.columns if c not in BLOCK])
    pairs = (
        spread.join(b_cells.hint("shuffle_hash"), BLOCK)
        .where(
            (~F.col("own") | (F.col("a_rep.id") < F.col("b_rep.id")))
            & (_box_gap_km("a_", "b_") <= max_km + CHORD_SLACK_KM)
            & (_gap(F.col("a_mint"), F.col("a_maxt"), F.col("b_mint"), F.col("b_maxt")) <= max_us)
        )
        .drop("own", *BLOCK)
    )
    rep_linked = (F.abs(F.col("a_rep.t") - F.col("b_rep.t")) <= max_us) & (
        haversine_km(F.col("a_rep.lat"), F.col("a_rep.lon"), F.col("b_rep.lat"), F.col("b_rep.lon")) <= max_km
    )
    # Both the representative test and the event test read the pairs, so they are built once.
    pairs = reliable_checkpoint(pairs.withColumn("rep_linked", rep_linked))
    rep_edges = pairs.where("rep_linked").select(F.col("a_rep.id").alias("src"), F.col("b_rep.id").alias("dst"))

    # Step 3: settle the remaining pairs from the events, by a join or chunk pair by chunk pair.
    undecided = pairs.where(~F.col("rep_linked") & ((F.col("a_n") > 1) | (F.col("b_n") > 1))).select(
        F.col("a_rep.id").alias("node_a"),
        F.col("b_rep.id").alias("node_b"),
        F.ceil(F.col("a_n") / chunk_points).alias("k_a"),
        F.ceil(F.col("b_n") / chunk_points).alias("k_b"),
        *[F.col(f"{s}_{c}") for s in "ab" for c in KEY],
        *[F.col(f"{s}_{m}{c}") for s in "ab" for m in ("min", "max") for c in ("x", "y", "z", "t")],
        (F.col("a_n") * F.col("b_n") <= chunk_points).alias("few"),
    )

    def reaches(other: str) -> F.Column:
        """Whether the event t, x, y, z is near enough to the other cell's bounding box."""
        gaps = [_gap(F.col(c), F.col(c), F.col(f"{other}_min{c}"), F.col(f"{other}_max{c}")) for c in "xyz"]
        return (F.sqrt(sum(g * g for g in gaps)) <= max_km + CHORD_SLACK_KM) & (
            _gap(F.col("t"), F.col("t"), F.col(f"{other}_mint"), F.col(f"{other}_maxt")) <= max_us
        )

    def points_of(own: str, *columns: str) -> DataFrame:
        return pts.select(*[F.col(c).alias(f"{own}_{c}") for c in KEY], *columns)

    from_a = (
        undecided.where("few")
        .join(points_of("a", "t", "lat", "lon", "x", "y", "z"), [f"a_{c}" for c in KEY])
        .where(reaches("b"))
        .select("node_a", "node_b", *[f"b_{c}" for c in KEY], F.col("t").alias("t_a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"))
    )
    few_edges = (
        from_a.join(points_of("b", "t", "lat", "lon"), [f"b_{c}" for c in KEY])
        .where((F.abs(F.col("t_a") - F.col("t")) <= max_us) & (haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat"), F.col("lon")) <= max_km))
        .select(F.col("node_a").alias("src"), F.col("node_b").alias("dst"))
        .distinct()
    )

    def side_rows(own: str, other: str, side_no: int) -> DataFrame:
        own_chunk = F.pmod(F.xxhash64("id"), F.col(f"k_{own}"))
        other_chunks = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"k_{other}") - 1))
        chunk_a, chunk_b = (own_chunk, other_chunks) if own == "a" else (other_chunks, own_chunk)
        return (
            undecided.where("not few")
            .join(points_of(own, "id", "t", "lat", "lon", "x", "y", "z"), [f"{own}_{c}" for c in KEY])
            .where(reaches(other))
            .select("node_a", "node_b", chunk_a.alias("chunk_a"), chunk_b.alias("chunk_b"),
                    F.lit(side_no).alias("side"), "t", "lat", "lon")
        )

    point_edges = (
        side_rows("a", "b", 0)
        .unionByName(side_rows("b", "a", 1))
        .groupBy("node_a", "node_b", "chunk_a", "chunk_b")
        .applyInPandas(_any_link(max_us, max_km), "node_a string, node_b string")
        .select(F.col("node_a").alias("src"), F.col("node_b").alias("dst"))
    )

    # Step 4: components over cells, then back to events.
    components = connected_components(rep_edges.unionByName(few_edges).unionByName(point_edges), "src", "dst")
    named = (
        cells.select(*KEY, F.col("rep.id").alias("node"), "n")
        .join(components, "node", "left")
        .select(*KEY, "n", F.coalesce(F.col("component"), F.col("node")).alias("cluster_id"))
    )
    sizes = named.groupBy("cluster_id").agg(F.sum("n").alias("cluster_size")).where(F.col("cluster_size") >= 2)
    kept = named.join(sizes, "cluster_id").select(*KEY, "cluster_id", "cluster_size")
    return pts.select("id", *KEY).join(kept, KEY).select("id", "cluster_id", "cluster_size")


def _clusters_sql() -> str:
    from quakecat.operators.curate import CATALOG_CTE_SQL

    dist = (
        f"2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2) + "
        "cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))"
    )
    return (
        CATALOG_CTE_SQL.replace("WITH ", "WITH RECURSIVE ", 1)
        + """, newest AS (SELECT id, time, latitude, longitude, row_number() OVER (PARTITION BY id
  ORDER BY updated DESC NULLS LAST, time DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) AS rn
  FROM catalog),
ev AS (SELECT id, epoch_us(time) AS t, latitude AS lat, longitude AS lon FROM newest
  WHERE rn = 1 AND time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
links AS (SELECT a.id AS a, b.id AS b FROM ev a JOIN ev b
  ON b.t BETWEEN a.t - 3600000000 AND a.t + 3600000000 AND a.id <> b.id WHERE """
        + dist
        + """ <= 50),
reach(a, b) AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
members AS (SELECT a AS id, b AS other FROM reach UNION SELECT a, a FROM links)
SELECT id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size FROM members GROUP BY id"""
    )


# Reference SQL (DuckDB) for close-event clusters: every linked pair and its transitive closure.
CLOSE_EVENT_CLUSTERS_SQL = _clusters_sql()
