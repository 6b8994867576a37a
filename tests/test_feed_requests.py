"""Requests to the feed: as a batch, as a stream that is stopped and restarted, from a log and over HTTP."""

import datetime as dt
import io
import urllib.error
import urllib.parse

import pytest
from pyspark.sql import functions as F

from quakecat.plans.tables import table
from quakecat.sources.feed_requests import ANSWER_DDL, Answer, http_fetch, replay_feed, scan_feed, stream_feed

T0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
TEN = dt.timedelta(minutes=10)


def plan(spark, n):
    rows = [(T0 + k * TEN, T0 + (k + 1) * TEN) for k in range(n)]
    return spark.createDataFrame(rows + rows[:3], "window_start timestamp, window_end timestamp")


def made_up_feed(start, end):
    """Some windows answer, some refuse, some break off and some stay silent."""
    assert end - start == TEN
    n = (start - T0) // TEN
    if n % 7 == 3:
        raise TimeoutError(f"timed out in window {n}")
    return [Answer(200, None, f'{{"features":[{n}]}}'), Answer(503, None, "busy"), None][n % 3]


def told(answers):
    return {(r["window_start"], r["http_status"], r["error"], r["body"]) for r in answers.collect()}


def expected(spark, n):
    rows = []
    for k in range(n):
        start = T0 + k * TEN
        try:
            answer = made_up_feed(start, start + TEN) or Answer(error="no answer")
        except TimeoutError as failure:
            answer = Answer(error=str(failure))
        rows.append((start, start + TEN, answer.http_status, answer.error, answer.body))
    return told(spark.createDataFrame(rows, ANSWER_DDL))


def test_every_window_has_one_answer(spark):
    found = scan_feed(plan(spark, 50), made_up_feed, windows_per_task=7)
    assert found.count() == 50 and told(found) == expected(spark, 50)
    assert scan_feed(plan(spark, 3).limit(0), made_up_feed).count() == 0


def test_stream_gives_the_same_rows_over_restarts(spark, scratch):
    out, stops = f"{scratch}/out", {"left": 1}

    def keep(batch, n):
        if stops["left"]:
            stops["left"] -= 1
            raise RuntimeError("made-up stop")
        batch.write.mode("overwrite").parquet(f"{out}/n={n}")

    def run(windows):
        stream = stream_feed(plan(spark, windows), made_up_feed, windows_per_task=9)
        started = stream.writeStream.foreachBatch(keep).option("checkpointLocation", f"{scratch}/progress").trigger(availableNow=True).start()
        started.awaitTermination()

    with pytest.raises(Exception, match="made-up stop"):
        run(20)
    for windows in (20, 20, 45):  # restarted, run again without news, and with later windows
        run(windows)
        found = spark.read.parquet(out)
        assert found.count() == windows and told(found) == expected(spark, windows)


def test_replayed_log(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    windows, responses = table(spark, folder, "feed_plan"), table(spark, folder, "feed_responses")
    found = replay_feed(spark, windows, responses, scratch)
    key = ["window_start", "window_end"]
    answer = F.struct("http_status", "error", "body")
    first = responses.groupBy(*key).agg(F.min_by(answer, F.struct("fetched_at", "request_id")).alias("a"), F.lit(True).alias("asked"))
    error = F.when(F.col("asked").isNull(), "no answer").otherwise(F.col("a.error"))
    wanted = windows.select(*key).distinct().join(first, key, "left").select(*key, "a.http_status", error.alias("error"), "a.body")
    assert found.exceptAll(wanted).count() == wanted.exceptAll(found).count() == 0
    assert found.where("error = 'no answer'").count() > 0 and found.where("http_status = 200").count() > 0


def test_http_requests(monkeypatch):
    asked = []

    def urlopen(url, timeout):
        asked.append(dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(url).query)) | {"timeout": timeout})
        if len(asked) == 2:
            raise urllib.error.HTTPError(url, 429, "slow down", None, io.BytesIO(b"too many"))
        answer = io.BytesIO('{"features":["é"]}'.encode())
        answer.status = 200
        return answer

    monkeypatch.setattr("urllib.request.urlopen", urlopen)
    fetch = http_fetch("https://feed.example/query", min_magnitude=5, row_limit=3)
    assert fetch(T0, T0 + TEN) == Answer(200, None, '{"features":["é"]}')
    assert fetch(T0, T0 + TEN) == Answer(429, None, "too many")
    assert asked[0] == {
        "format": "geojson", "starttime": "2024-05-01T00:00:00.000", "endtime": "2024-05-01T00:09:59.999",
        "minmagnitude": "5", "orderby": "time", "limit": "3", "timeout": 30.0,
    }
