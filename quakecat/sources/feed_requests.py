"""Requesting the feed itself, window by window, as a Spark data source.

The caller says how a window is fetched: over HTTP, from a log, or from a function made for a test. Tasks request
some windows each, and every window gives one row whatever happens to it, so a failed request neither stops nor
changes the others. As a stream, the source remembers how far it has asked, and goes on from there.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from quakecat.functions.timecols import utc_date

ANSWER_DDL = "window_start timestamp, window_end timestamp, http_status int, error string, body string"
NO_ANSWER = "no answer"
#: Bodies that a task gathers before it hands them on, in characters.
_HELD_CHARS = 16 << 20
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class Answer:
    """What a request came to: a status and a body, or the text of a transport error."""

    http_status: int | None = None
    error: str | None = None
    body: str | None = None


#: Fetches the window [start, end). None means that nobody answered; what it raises is kept as the window's error.
Fetch = Callable[[dt.datetime, dt.datetime], Answer | None]


def http_fetch(url: str, min_magnitude: float = 4.5, row_limit: int = 10_000, timeout: float = 30.0) -> Fetch:
    """Requests an FDSN event service at `url` for GeoJSON, newest events first."""

    def fetch(start: dt.datetime, end: dt.datetime) -> Answer:
        # The service's end time is included, while a window's isn't.
        times = {"starttime": start, "endtime": end - dt.timedelta(milliseconds=1)}
        asked = {k: t.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] for k, t in times.items()}
        asked |= {"format": "geojson", "minmagnitude": min_magnitude, "orderby": "time", "limit": row_limit}
        try:
            with urllib.request.urlopen(f"{url}?{urllib.parse.urlencode(asked)}", timeout=timeout) as response:
                return Answer(response.status, None, response.read().decode("utf-8", "replace"))
        except urllib.error.HTTPError as refused:
            return Answer(refused.code, None, refused.read().decode("utf-8", "replace"))

    return fetch


@dataclass
class _Windows(InputPartition):
    """Windows that one task requests, as microseconds since the epoch."""

    spans: list[tuple[int, int]]


def _time(micros: int) -> dt.datetime:
    return _EPOCH + dt.timedelta(microseconds=micros)


def _answers(fetch: Fetch, spans: list[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    stamp = pa.timestamp("us", tz="UTC")
    schema = pa.schema(
        [("window_start", stamp), ("window_end", stamp), ("http_status", pa.int32()), ("error", pa.string()), ("body", pa.string())]
    )
    held, chars = [], 0
    for start, end in spans:
        try:
            answer = fetch(_time(start), _time(end)) or Answer(error=NO_ANSWER)
        except Exception as failure:  # whatever a caller's function raises belongs to its window alone
            answer = Answer(error=str(failure) or type(failure).__name__)
        held.append((start, end, answer.http_status, answer.error, answer.body))
        chars += len(answer.body or "")
        if chars > _HELD_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


class _BatchReader(DataSourceReader):
    """Requests windows in order of time, `at_once` in a task."""

    def __init__(self, spans: list[tuple[int, int]], fetch: Fetch, at_once: int):
        self._spans, self._fetch, self._at_once = spans, fetch, at_once

    def partitions(self) -> list[InputPartition]:
        starts = range(0, max(len(self._spans), 1), self._at_once)  # Spark wants one task even for nothing
        return [_Windows(self._spans[n : n + self._at_once]) for n in starts]

    def read(self, partition: _Windows) -> Iterator[pa.RecordBatch]:
        return _answers(self._fetch, partition.spans)


class _StreamReader(DataSourceStreamReader):
    """As _BatchReader, for the windows behind an offset, which is the last window that was asked for."""

    def __init__(self, spans: list[tuple[int, int]], fetch: Fetch, at_once: int):
        self._spans, self._fetch, self._at_once = spans, fetch, at_once

    def initialOffset(self) -> dict:
        return {"start": -(2**62), "end": -(2**62)}

    def latestOffset(self) -> dict:
        return dict(zip(("start", "end"), self._spans[-1], strict=True)) if self._spans else self.initialOffset()

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        after, last = (start["start"], start["end"]), (end["start"], end["end"])
        return _BatchReader([s for s in self._spans if after < s <= last], self._fetch, self._at_once).partitions()

    def read(self, partition: _Windows) -> Iterator[pa.RecordBatch]:
        return _answers(self._fetch, partition.spans)


def _register(windows: DataFrame, fetch: Fetch, windows_per_task: int) -> str:
    """Make a data source for these windows known to the session and return its name."""
    micros = [F.unix_micros("window_start").alias("a"), F.unix_micros("window_end").alias("b")]
    # A list of times alone, two numbers each: a year has 52,560 windows of ten minutes.
    spans = sorted((r["a"], r["b"]) for r in windows.select(*micros).distinct().collect())

    class FeedSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "feed_requests"

        def schema(self) -> str:
            return ANSWER_DDL

        def reader(self, schema) -> DataSourceReader:
            return _BatchReader(spans, fetch, windows_per_task)

        def streamReader(self, schema) -> DataSourceStreamReader:
            return _StreamReader(spans, fetch, windows_per_task)

    windows.sparkSession.dataSource.register(FeedSource)
    return FeedSource.name()


def scan_feed(windows: DataFrame, fetch: Fetch, windows_per_task: int = 100) -> DataFrame:
    """Request every distinct (window_start, window_end) of `windows` once: one row of ANSWER_DDL for each.

    A window that nobody answered has the error `no answer`, and one whose request raised an error has its text.
    Each action on the result requests the windows again, so store it before using it twice.
    """
    return windows.sparkSession.read.format(_register(windows, fetch, windows_per_task)).load()


def stream_feed(windows: DataFrame, fetch: Fetch, windows_per_task: int = 100) -> DataFrame:
    """The same rows as scan_feed(), as a stream.

    A restarted stream asks for the windows behind the last one of its checkpoint. Windows may be added to the plan
    between two runs if they lie later than those asked for already.
    """
    return windows.sparkSession.readStream.format(_register(windows, fetch, windows_per_task)).load()


def store_answers(responses: DataFrame, path: str) -> None:
    """Store the first answer of every logged window by day, for LoggedAnswers to find."""
    answer = F.struct("http_status", "error", "body")
    first = responses.groupBy("window_start", "window_end").agg(F.min_by(answer, F.struct("fetched_at", "request_id")).alias("answer"))
    days = first.select(utc_date(F.col("window_start")).alias("day"), "window_start", "window_end", "answer.*")
    days.repartition("day").write.partitionBy("day").parquet(path)


class LoggedAnswers:
    """A fetch function that replays a log: the answers that store_answers() left at `path`.

    Tasks read the files themselves, so `path` has to lie in storage that they all can open.
    """

    def __init__(self, path: str):
        self._path = path
        self._day: tuple[str, dict] = ("", {})

    def __call__(self, start: dt.datetime, end: dt.datetime) -> Answer | None:
        day = f"{start:%Y-%m-%d}"
        if self._day[0] != day:
            self._day = day, self._answers_of(day)
        return self._day[1].get((start, end))

    def _answers_of(self, day: str) -> dict[tuple[dt.datetime, dt.datetime], Answer]:
        plain = self._path.removeprefix("file:") if self._path.startswith("file:/") else self._path
        store, path = pyarrow.fs.FileSystem.from_uri(plain)
        folder = f"{path}/day={day}"
        if store.get_file_info(folder).type == pyarrow.fs.FileType.NotFound:
            return {}
        files = [f.path for f in store.get_file_info(pyarrow.fs.FileSelector(folder)) if f.path.endswith(".parquet")]
        rows = [row for f in files for row in pq.read_table(store.open_input_file(f)).to_pylist()]
        return {(_utc(r["window_start"]), _utc(r["window_end"])): Answer(r["http_status"], r["error"], r["body"]) for r in rows}


def _utc(time: dt.datetime) -> dt.datetime:
    return time.replace(tzinfo=dt.timezone.utc) if time.tzinfo is None else time.astimezone(dt.timezone.utc)


def replay_feed(spark: SparkSession, plan: DataFrame, responses: DataFrame, folder: str) -> DataFrame:
    """Request all planned windows from the log `responses`, whose first answers are stored in the new folder `folder`."""
    store_answers(responses, f"{folder}/answers")
    scan_feed(plan, LoggedAnswers(f"{folder}/answers")).write.parquet(f"{folder}/scan")
    return spark.read.schema(ANSWER_DDL).parquet(f"{folder}/scan")
