"""Swarm alerts: against plain Python over made-up responses, in any batches, and against SQL over the tables."""

import datetime as dt
import json
import random
from itertools import groupby

import pytest

from quakecat.streaming.swarm_stream import SWARMS_SQL, stream_swarm_alerts
from tests.conftest import duck, rows_of, same_rows

START = dt.datetime(2024, 1, 1, tzinfo=dt.UTC)
HOUR = 3_600_000


def made_up_responses() -> list[tuple]:
    """Ten days of responses in order, made up for the test: events on time and late, repeated, moved and incomplete."""
    draw, begin, rows = random.Random(3), int(START.timestamp() * 1000), []
    for n in range(240):
        now = begin + n * HOUR
        features = []
        for _ in range(draw.randint(0, 9)):
            time = now - draw.choice([0, HOUR // 2, HOUR, HOUR, 5 * HOUR, 24 * HOUR, 24 * HOUR + 1])
            place = [draw.choice([-70.5, 10.0, None]), draw.choice([-0.5, 3.2]), 5]
            id_ = draw.choice([f"e{n}-{draw.random()}", f"e{draw.randint(max(0, n - 9), n)}", None])
            features.append({"id": id_, "properties": {"time": time, "mag": draw.choice([None, "4.5", 3.25])}, "geometry": {"coordinates": place}})
        rows.append((n, START + dt.timedelta(hours=n), 500 if n % 17 == 5 else 200, json.dumps({"features": features})))
    return rows


def swarms_of(rows: list[tuple]) -> list[tuple]:
    first = {}
    for _, fetched, status, body in rows:
        for f in json.loads(body)["features"] if status == 200 else []:
            (lon, lat, _), time = f["geometry"]["coordinates"], f["properties"]["time"]
            if f["id"] and lon is not None and fetched.timestamp() * 1000 - time <= 24 * HOUR:
                mag = f["properties"]["mag"]
                first.setdefault(f["id"], (lat // 1, lon // 1, time, None if mag is None else float(mag)))
    found = []
    for cell, events in groupby(sorted(first.values(), key=lambda e: e[:3]), key=lambda e: e[:2]):
        groups = []
        for e in events:
            if not groups or e[2] - groups[-1][-1][2] > HOUR:
                groups.append([])
            groups[-1].append(e)
        for g in groups:
            if len(g) >= 3:
                times = [dt.datetime.fromtimestamp(g[k][2] / 1000, dt.UTC).replace(tzinfo=None) for k in (0, -1)]
                found.append((int(cell[0]), int(cell[1]), *times, len(g), max((e[3] for e in g if e[3]), default=None)))
    return found


@pytest.mark.parametrize("files", [1, 4])
def test_swarms_are_the_same_in_any_batches_and_over_restarts(spark, scratch, files):
    rows = made_up_responses()
    # One response has the same id twice at most by chance; only its first place would be open, so drop such repeats.
    for n, (request, fetched, status, body) in enumerate(rows):
        once = {f["id"]: f for f in json.loads(body)["features"]}
        rows[n] = (request, fetched, status, json.dumps({"features": list(once.values())}))
    ddl = "request_id long, fetched_at timestamp, http_status int, body string"
    step = len(rows) // files
    for n in range(files):
        spark.createDataFrame(rows[n * step : (n + 1) * step], ddl).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        if n != 1:  # the second file waits for the third, and then they come one at a time
            got = stream_swarm_alerts(spark, f"{scratch}/in", f"{scratch}/out", files_per_batch=1)
    expected = swarms_of(rows)
    assert len(expected) > 10 and same_rows(rows_of(got), expected)
    if files > 1:  # events too old to matter are no longer kept
        kept = spark.read.parquet(f"{scratch}/out/open").groupBy("batch").agg({"time": "min"}).orderBy("batch").collect()
        assert kept[-1][1] > kept[0][1]


def test_swarms_of_the_tables(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    got = rows_of(stream_swarm_alerts(spark, folder, scratch, pattern="feed_responses.parquet"))
    assert got and same_rows(got, [tuple(r) for r in duck(folder).execute(SWARMS_SQL).fetchall()])
