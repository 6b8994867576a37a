"""Feed response audit, parsing and the restartable loads."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from quakecat.operators.curate import curate_flat
from quakecat.plans import loads
from quakecat.plans.tables import catalog, features, table
from quakecat.sources import archive, feed
from quakecat.streaming import feed_stream

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Made-up feed bodies: a good one with string numbers, a cut-off one, null features and an error page.
GOOD = (
    '{"type":"FeatureCollection","features":[{"id":"aa1","properties":{"mag":"4.7","time":1704067200000,'
    '"updated":1704067300000,"place":"10 km E of X, Chile"},"geometry":{"coordinates":[-70.5,"-30.25"]}},'
    '{"id":"aa2","properties":{"mag":6.1}}]}'
)
RESPONSES = [
    (1, T0, 200, None, GOOD, 2),
    (2, T0, 200, None, GOOD[:60], 10000),
    (3, T0, 200, None, '{"features":null}', 10000),
    (4, T0, 503, None, "<html>busy</html>", 10000),
    (5, T0, None, "timed out", None, 10000),
    (6, T0, 200, None, '{"type":"FeatureCollection","features":[]}', 10000),
]


def responses_df(spark):
    rows = [
        (rid, ws, ws + dt.timedelta(minutes=10), 4.5, lim, "time", ws + dt.timedelta(minutes=30), 1, code, err, body)
        for rid, ws, code, err, body, lim in RESPONSES
    ]
    return spark.createDataFrame(
        rows,
        "request_id bigint, window_start timestamp, window_end timestamp, min_magnitude double, row_limit int, "
        "order_by string, fetched_at timestamp, attempt int, http_status int, error string, body string",
    )


def test_audit_and_quarantine(spark):
    r = responses_df(spark)
    audit = {x.request_id: x for x in feed.audit_responses(r).collect()}
    assert [audit[i].status for i in range(1, 7)] == ["ok", "unparseable", "unparseable", "http_error", "transport_error", "ok"]
    assert (audit[1].records, audit[1].truncated) == (2, True)
    assert (audit[6].records, audit[6].truncated) == (0, False)
    q = {x.request_id: x.reason for x in feed.quarantine_bad_responses(r).collect()}
    assert q == {2: "invalid_json", 3: "no_features"}
    refetch = feed.windows_to_refetch(r).collect()
    assert refetch == []


def test_parse_features(spark):
    flat = feed.parse_feed_features(responses_df(spark))
    rows = {x.id: x for x in curate_flat(flat, extra=("request_id",)).collect()}
    assert set(rows) == {"aa1", "aa2"}
    a = rows["aa1"]
    assert (a.magnitude, a.latitude, a.longitude, a.depth_km, a.country) == (4.7, -30.25, -70.5, 0.0, "Chile")
    assert a.time == dt.datetime(2024, 1, 1) and a.request_id == 1


def test_ingest_restart_loads_each_request_once(spark, data_dir, scratch):
    responses = table(spark, f"{data_dir}/sf0.001", "feed_responses")
    first = responses.where(F.col("request_id") % 2 == 0)
    loads.ingest_feed_responses(spark, first, scratch)
    again = loads.ingest_feed_responses(spark, responses, scratch)
    fresh = loads.ingest_feed_responses(spark, responses, f"{scratch}-whole")
    assert again.count() == fresh.count()
    assert again.groupBy("request_id").count().orderBy("request_id").collect() == fresh.groupBy("request_id").count().orderBy("request_id").collect()


def test_monthly_load_restart(spark, data_dir, scratch):
    feats = features(spark, f"{data_dir}/sf0.001")
    first = loads.load_archive_by_month(spark, feats, scratch, 2020, 2025).toPandas()
    again = loads.load_archive_by_month(spark, feats, scratch, 2020, 2025).toPandas()
    assert len(first) == 73 and first.rows_loaded.sum() == feats.count()
    assert (first.sort_values("window_start", na_position="first").rows_loaded.values
            == again.sort_values("window_start", na_position="first").rows_loaded.values).all()
    stored = spark.read.parquet(f"{scratch}/catalog").count()
    no_month = spark.read.parquet(f"{scratch}/no_month").count()
    assert stored + no_month == feats.count()


def split_into_files(path: str, folder: str, parts: int) -> None:
    t = pq.read_table(path)
    os.makedirs(folder, exist_ok=True)
    step = (t.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")


def test_stream_ingest_survives_restart(spark, data_dir, scratch):
    src = f"{scratch}/source"
    split_into_files(f"{data_dir}/sf0.001/feed_responses.parquet", src, 4)
    later = sorted(glob.glob(f"{src}/*.parquet"))[2:]
    held = f"{scratch}/held"
    os.makedirs(held)
    for p in later:
        os.rename(p, f"{held}/{os.path.basename(p)}")
    root = f"{scratch}/out"
    feed_stream.stream_feed_ingest(spark, src, root, files_per_batch=1)
    for p in later:
        os.rename(f"{held}/{os.path.basename(p)}", f"{src}/{os.path.basename(p)}")
    got = feed_stream.stream_feed_ingest(spark, src, root, files_per_batch=1)
    batch = curate_flat(feed.parse_feed_features(table(spark, f"{data_dir}/sf0.001", "feed_responses"), keep=()))
    assert got.count() == batch.select("id", "updated").distinct().count()
    assert got.select("id", "updated").distinct().count() == got.count()

    daily = feed_stream.stream_daily_counts(spark, src, f"{scratch}/daily", files_per_batch=1)
    exp = (
        batch.where("id is not null and time is not null")
        .select("id", F.to_date("time").alias("d")).distinct().groupBy("d").count()
    )
    assert sorted(map(tuple, daily.collect())) == sorted(map(tuple, exp.collect()))

    alerts = feed_stream.stream_significant_alerts(spark, src, f"{scratch}/alerts", files_per_batch=2)
    fed = feed.parse_feed_features(table(spark, f"{data_dir}/sf0.001", "feed_responses"), keep=("fetched_at",))
    assert alerts.count() == fed.where("id is not null and mag >= 6.0").select("id").distinct().count()

    rev = feed_stream.stream_magnitude_revisions(spark, src, catalog(spark, f"{data_dir}/sf0.001"), f"{scratch}/rev", files_per_batch=3)
    assert rev.where(F.abs("change") < 0.3 - 1e-9).count() == 0


def body_frame(spark, bodies):
    rows = [(i, T0, T0 + dt.timedelta(minutes=10), 10_000, T0, 1, 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(
        rows,
        "request_id bigint, window_start timestamp, window_end timestamp, row_limit int, fetched_at timestamp, attempt int, "
        "http_status int, body string",
    )


def test_large_bodies_and_repeated_members(spark):
    # Made-up bodies: a large one (built by Spark), one with a repeated member, and kinds of unreadable ones.
    twice = '{"features":[{"id":"x","id":"y","properties":{"mag":1,"mag":5.5}}],"features":[{"id":"x","id":"z","properties":{"mag":1,"mag":5.5}}]}'
    small = body_frame(spark, [twice, '{"features":"x"}', "[]", "5", '{"features":[{"id"', None, "{}"])
    large = body_frame(spark, [""]).withColumns({
        "request_id": F.lit(100).cast("bigint"),
        "body": F.concat(F.lit('{"features":['), F.array_join(F.transform(F.sequence(F.lit(1), F.lit(70)), lambda i: F.concat(
            F.lit('{"id":"big'), i.cast("string"), F.lit('","properties":{"mag":5.1,"title":"'), F.repeat(F.lit("x"), 300_000), F.lit('"}}'))), ","), F.lit("]}")),
    })
    status = {r.request_id: (r.status, r.records) for r in feed.audit_responses(small.unionByName(large)).collect()}
    assert status[0] == ("ok", 1) and status[100] == ("ok", 70) and {status[i][0] for i in range(1, 7)} == {"unparseable"}
    reasons = {r.request_id: r.reason for r in feed.quarantine_bad_responses(small).collect()}
    assert reasons == {1: "no_features", 2: "no_features", 3: "no_features", 4: "invalid_json", 5: "invalid_json", 6: "no_features"}
    parsed = feed.parse_feed_features(small.unionByName(large)).select("id", "mag").collect()
    assert ("z", 5.5) in [tuple(r) for r in parsed] and sum(r.mag == 5.1 for r in parsed) == 70

@pytest.mark.parametrize("stop_at", ["audit_responses", "quarantine_bad_responses", "features_as_json", "parse_feed_features"])
def test_ingest_stopped_anywhere_ends_like_an_uninterrupted_one(spark, data_dir, scratch, monkeypatch, stop_at):
    responses = table(spark, f"{data_dir}/sf0.001", "feed_responses")

    def stop(*_args, **_kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(feed, stop_at, stop)
        loads.ingest_feed_responses(spark, responses, scratch)
    assert loads.ingest_feed_responses(spark, responses, scratch).count() == feed.parse_feed_features(responses).count()
    loads.ingest_feed_responses(spark, responses, scratch)
    ids = responses.select("request_id").orderBy("request_id").collect()
    assert loads.read_ingested(spark, scratch, "audit", "request_id long").orderBy("request_id").collect() == ids
    quarantined = loads.read_ingested(spark, scratch, "quarantine", "request_id long")
    assert quarantined.count() == feed.quarantine_bad_responses(responses).count()
    lines = archive.flat_features(loads.read_ingested(spark, scratch, "archive", "value string"))
    assert lines.where("mag is not null").count() == feed.parse_feed_features(responses).where("mag is not null").count()


def test_a_stopped_write_shows_nothing(spark, data_dir, scratch, monkeypatch):
    """Stop each of the load's writes in turn, after it has written its files."""
    responses = table(spark, f"{data_dir}/sf0.001", "feed_responses").limit(40)
    for nth in range(6):
        done = []
        with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
            for name in ("parquet", "text"):

                def write(self, path, *args, _write=getattr(DataFrameWriter, name), **kwargs):
                    _write(self, path, *args, **kwargs)
                    done.append(path)
                    if len(done) == nth + 1 and not path.endswith("/done"):
                        raise KeyboardInterrupt

                m.setattr(DataFrameWriter, name, write)
            loads.ingest_feed_responses(spark, responses, f"{scratch}/{nth}")
            raise KeyboardInterrupt
        read = loads.read_ingested(spark, f"{scratch}/{nth}", "audit", "request_id long")
        assert read.count() == (0 if nth < 5 else 40)
        loads.ingest_feed_responses(spark, responses, f"{scratch}/{nth}")
        assert loads.read_ingested(spark, f"{scratch}/{nth}", "audit", "request_id long").count() == 40


def test_only_whole_json_values_are_read(spark):
    # Made-up bodies. Those in the first group hold more or less than one JSON value.
    broken = ["{'features':[]}", '{"features":[]} trailing', '{"features":[]}{"a":1}', '{"features":[NaN]}', '{"features":[]},{"features":[]}', "", "  ",
              '{"features":[]}]', '{"features":[]} ] [', '{"features":[]},', '{"features":[],}', None]
    other = ["[]", "null", "5", '"features"', "{}", '{"features":null}', '[{"features":[]}]']
    good = ['{"features":[]}', ' {"features":[]}\n', '{"a":[{"features":1}],"features":[{}]}']
    read = feed.read_bodies(body_frame(spark, [*broken, *other, *good])).orderBy("request_id").collect()
    assert [r["fault"] for r in read] == ["invalid_json"] * len(broken) + ["no_features"] * len(other) + [None] * len(good)
    assert [len(r["features"]) for r in read[-3:]] == [0, 0, 1]


def test_texts_of_any_length(spark):
    body = F.concat(F.lit('{"features":[{"id":"a","properties":{"mag":"4.5","nst":7,"title":"'), F.repeat(F.lit("x"), 25_000_000), F.lit('"},"geometry":{"coordinates":[1.5,2]}}]}'))
    found = feed.parse_feed_features(body_frame(spark, [""]).withColumn("body", body)).select("id", "mag", "nst", "longitude", "depth_km").collect()
    assert [tuple(r) for r in found] == [("a", 4.5, 7, 1.5, None)]


def test_ingest_without_any_good_response(spark, scratch):
    assert loads.ingest_feed_responses(spark, responses_df(spark).where("http_status is null"), scratch).count() == 0


def test_monthly_load_names_failed_months(spark, data_dir, scratch, monkeypatch):
    feats = features(spark, f"{data_dir}/sf0.001")
    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="2021-03"):
        m.setattr(loads.log, "exception", lambda *a: None)
        write = DataFrameWriter.parquet

        def failing(self, path, *args, **kwargs):
            if path.endswith("year=2021/month=3"):
                raise OSError("made-up failure")
            return write(self, path, *args, **kwargs)

        m.setattr(DataFrameWriter, "parquet", failing)
        loads.load_archive_by_month(spark, feats, scratch)
    assert loads.load_archive_by_month(spark, feats, scratch).agg(F.sum("rows_loaded")).first()[0] == feats.count()


def test_streams_read_tables_of_one_or_many_files(spark, data_dir, scratch):
    split_into_files(f"{data_dir}/sf0.001/feed_responses.parquet", f"{scratch}/in/feed_responses.parquet", 3)
    name = "feed_responses.parquet"
    many = feed_stream.stream_daily_counts(spark, f"{scratch}/in", f"{scratch}/many", pattern=name)
    one = feed_stream.stream_daily_counts(spark, f"{data_dir}/sf0.001", f"{scratch}/one", pattern=name)
    assert sorted(map(tuple, many.collect())) == sorted(map(tuple, one.collect())) and one.count() > 0
