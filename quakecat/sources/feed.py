"""The GeoJSON feed: request windows, logged responses, their audit and the features they carry.

A response body is read only as far as its features, each kept as its own JSON text, so a body may be
of any size. Each feature is then parsed into Spark's VARIANT type, whose typed extraction casts numbers
sent as strings ("4.7") like real numbers. All of it runs JVM-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakecat.functions.timecols import seconds_between, utc_date
from quakecat.schema import RAW_COLUMNS


def month_windows(spark: SparkSession, first_year: int = 2020, last_year: int = 2025) -> DataFrame:
    """Calendar-month request windows [window_start, window_end) covering the years given."""
    start, end = dt.date(first_year, 1, 1), dt.date(last_year, 12, 1)
    months = F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 MONTH")))
    return (
        spark.range(1)
        .select(months.alias("window_start"))
        .select("window_start", F.add_months("window_start", 1).alias("window_end"))
    )


#: Only JSON as the standard has it, with texts of any length.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": "2147483647"}


def _parsed(body: Column, kind: str) -> Column:
    """The JSON value in `body`, and null unless the whole of it is one value.

    The parser stops where a value ends. So the body is read as the first of two elements of an array: whatever
    follows its value spoils the array or changes the number of elements.
    """
    pair = F.from_json(F.concat(F.lit("["), body, F.lit(',{"features":["end"]}]')), f"array<{kind}>", STRICT_JSON)
    return F.when(F.size(pair) == 2, pair)


def read_bodies(responses: DataFrame) -> DataFrame:
    """Logged responses with their body replaced by what it holds.

    Adds features (the JSON text of each, null unless the body is an object with an array of them),
    fault (`invalid_json` or `no_features`, else null) and body_chars. Frames that already have these
    columns come back as they are, so a stored copy spares parsing the bodies again.
    """
    if "features" in responses.columns:
        return responses
    body = F.col("body")
    features = _parsed(body, "struct<features:array<string>>")[0]["features"]
    readable = _parsed(body, "string").isNotNull()
    fault = F.when(features.isNotNull(), F.lit(None)).when(readable, "no_features").otherwise("invalid_json")
    return responses.withColumns({"features": features, "fault": fault.cast("string"), "body_chars": F.length(body)}).drop("body")


def audit_responses(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Status of every logged request: ok, unparseable, http_error or transport_error.

    records counts the features of ok bodies and truncated marks ok bodies that hit the row limit.
    The columns in `keep` are carried along.
    """
    status = (
        F.when(F.col("http_status").isNull(), "transport_error")
        .when(F.col("http_status") != 200, "http_error")
        .when(F.col("features").isNotNull(), "ok")
        .otherwise("unparseable")
    )
    audited = read_bodies(responses).withColumn("status", status).withColumn(
        "records", F.when(F.col("status") == "ok", F.size("features")).cast("int")
    )
    return audited.select(
        "request_id",
        "window_start",
        "fetched_at",
        "attempt",
        "http_status",
        "status",
        "records",
        F.when(F.col("status") == "ok", F.col("records") == F.col("row_limit")).alias("truncated"),
        *keep,
    )


def quarantine_bad_responses(responses: DataFrame) -> DataFrame:
    """Responses that report success but whose body is not a feature collection, with the reason."""
    return (
        read_bodies(responses)
        .where((F.col("http_status") == 200) & F.col("features").isNull())
        .select("request_id", "window_start", "fetched_at", F.col("fault").alias("reason"), "body_chars")
    )


def feed_window_coverage(plan: DataFrame, responses: DataFrame) -> DataFrame:
    """Per month the planned windows, how many of them were requested, and how many have a complete response.

    Repeated plans and fetches of a window count once, and windows that were never planned don't count.
    """
    ok = (F.col("status") == "ok") & ~F.col("truncated")
    fetched = audit_responses(responses).groupBy("window_start").agg(F.max(F.coalesce(ok, F.lit(False))).alias("complete"))
    planned = plan.select("window_start").distinct().join(fetched, "window_start", "left")
    months = planned.groupBy(F.trunc(utc_date(F.col("window_start")), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("windows_planned"),
        F.count("complete").alias("windows_requested"),
        F.count_if("complete").alias("windows_complete"),
    )
    return months.withColumn("coverage", F.col("windows_complete") / F.col("windows_planned"))


def windows_to_refetch(responses: DataFrame) -> DataFrame:
    """Requested windows still lacking an ok, untruncated response, with their last attempt."""
    audited = audit_responses(responses, keep=("window_end",))
    complete = F.max((F.col("status") == "ok") & ~F.col("truncated")).alias("complete")
    last = F.max(F.struct("fetched_at", "request_id", "status")).alias("last")
    any_trunc = F.coalesce(F.max((F.col("status") == "ok") & F.col("truncated")), F.lit(False))
    return (
        audited.groupBy("window_start")
        .agg(
            F.max("window_end").alias("window_end"),
            F.count(F.lit(1)).alias("requests"),
            F.max("fetched_at").alias("last_fetched_at"),
            last,
            any_trunc.alias("any_truncated"),
            complete,
        )
        .where(~F.coalesce(F.col("complete"), F.lit(False)))
        .select(
            "window_start", "window_end", "requests", "last_fetched_at",
            F.col("last.status").alias("last_status"), "any_truncated",
        )
    )


def feed_latency_daily(responses: DataFrame) -> DataFrame:
    """Per UTC date of window_start: windows, windows loaded, requests, retries, failures and the
    delay from window end to the first good response."""
    audited = audit_responses(responses, keep=("window_end",))
    ok = F.col("status") == "ok"
    per_window = audited.groupBy("window_start").agg(
        F.max("window_end").alias("window_end"),
        F.min(F.when(ok, F.col("fetched_at"))).alias("first_ok"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
        F.count_if(~ok).alias("failures"),
    )
    delay = seconds_between(F.col("window_end"), F.col("first_ok"))
    return (
        per_window.groupBy(utc_date(F.col("window_start")).alias("window_date"))
        .agg(
            F.count(F.lit(1)).alias("windows"),
            F.count("first_ok").alias("windows_ok"),
            F.sum("requests").alias("requests"),
            F.sum("retries").alias("retries"),
            F.sum("failures").alias("failures"),
            F.avg(delay).alias("avg_delay_seconds"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def feature_values(feature: Column) -> list[Column]:
    """The 26 raw columns and the alert of a feature that parse_feature() gave."""
    parsed, members = feature["parsed"], feature["members"]

    def value(path: str, typ: str, member: Column) -> Column:
        return F.coalesce(F.try_variant_get(parsed, path, typ), member.try_cast(typ))

    cols = [value("$.id", "string", members["id"]).alias("id")]
    for name, typ in RAW_COLUMNS[1:23]:
        cols.append(value(f"$.properties.{name}", typ, members["properties"][name]).alias(name))
    for i, (name, typ) in enumerate(RAW_COLUMNS[23:]):
        cols.append(value(f"$.geometry.coordinates[{i}]", typ, F.get(members["geometry"]["coordinates"], F.lit(i))).alias(name))
    return [*cols, value("$.properties.alert", "string", members["properties"]["alert"]).alias("alert")]


def parse_feature(text: Column) -> Column:
    """A feature's JSON text as a VARIANT `parsed`.

    A VARIANT takes no object that repeats a member and no text of over 20 million characters. Such a feature's known
    `members` are read as texts instead; where one is repeated, its last value counts.
    """
    names = ", ".join(f"{name}: string" for name, _ in RAW_COLUMNS[1:23])
    known = f"id string, properties struct<{names}, alert: string>, geometry struct<coordinates: array<string>>"
    parsed = F.try_parse_json(text)
    return F.struct(parsed.alias("parsed"), F.when(parsed.isNull(), F.from_json(text, known, STRICT_JSON)).alias("members"))


def parse_feed_features(responses: DataFrame, keep: tuple[str, ...] = ("request_id",), keep_alert: bool = False) -> DataFrame:
    """The 26 raw columns of every feature of every ok response body, plus the columns in `keep`.

    Numbers sent as strings count as numbers; missing keys, a null geometry or a short coordinate
    list give nulls. Bodies that are not feature collections give no rows.
    """
    exploded = read_bodies(responses).where(F.col("http_status") == 200).select(*keep, F.explode("features").alias("text"))
    values = feature_values(F.col("f"))
    return exploded.select(*keep, parse_feature(F.col("text")).alias("f")).select(*(values if keep_alert else values[:-1]), *keep)


def features_as_json(responses: DataFrame) -> DataFrame:
    """Each feature of each ok body as its JSON text (a lossless archive line) with its request_id."""
    return read_bodies(responses).where(F.col("http_status") == 200).select("request_id", F.explode("features").alias("value"))


# Reference SQL (DuckDB) for the audit of logged responses.
FEED_AUDIT_SQL = """
WITH a AS (
  SELECT request_id, window_start, fetched_at, attempt, http_status, row_limit,
    CASE WHEN http_status IS NULL THEN 'transport_error'
         WHEN http_status <> 200 THEN 'http_error'
         WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
              AND json_type(body, '$.features') = 'ARRAY' THEN 'ok'
         ELSE 'unparseable' END AS status,
    body
  FROM feed_responses)
SELECT request_id, window_start, fetched_at, attempt, http_status, status,
  CASE WHEN status = 'ok' THEN CAST(json_array_length(body, '$.features') AS INTEGER) END AS records,
  CASE WHEN status = 'ok' THEN json_array_length(body, '$.features') = row_limit END AS truncated
FROM a
"""

# Reference SQL (DuckDB) for responses set aside as unreadable.
QUARANTINE_SQL = """
SELECT request_id, window_start, fetched_at,
  CASE WHEN body IS NULL OR NOT json_valid(body) THEN 'invalid_json' ELSE 'no_features' END AS reason,
  CAST(length(body) AS INTEGER) AS body_chars
FROM feed_responses
WHERE http_status = 200 AND NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
  AND json_type(body, '$.features') = 'ARRAY' END, false)
"""

# Reference SQL (DuckDB) for the monthly share of planned windows with a complete response.
FEED_WINDOW_COVERAGE_SQL = (
    "WITH audited AS ("
    + FEED_AUDIT_SQL
    + """), fetched AS (
  SELECT window_start, bool_or(coalesce(status = 'ok' AND NOT truncated, false)) AS complete FROM audited GROUP BY 1)
SELECT CAST(date_trunc('month', timezone('UTC', window_start)) AS DATE) AS month, count(*) AS windows_planned,
  count(complete) AS windows_requested, count(*) FILTER (WHERE complete) AS windows_complete,
  count(*) FILTER (WHERE complete) / count(*) AS coverage
FROM (SELECT DISTINCT window_start FROM feed_plan) LEFT JOIN fetched USING (window_start) GROUP BY 1
"""
)

_AUDITED_CTE = (
    "WITH audited AS (SELECT a.*, r.window_end FROM ("
    + FEED_AUDIT_SQL
    + ") a JOIN feed_responses r USING (request_id))"
)

# Reference SQL (DuckDB) for windows still lacking a complete response.
WINDOWS_TO_REFETCH_SQL = (
    _AUDITED_CTE
    + """
SELECT window_start, max(window_end) AS window_end, count(*) AS requests, max(fetched_at) AS last_fetched_at,
  first(status ORDER BY fetched_at DESC, request_id DESC) AS last_status,
  coalesce(bool_or(status = 'ok' AND truncated), false) AS any_truncated
FROM audited GROUP BY window_start
HAVING NOT coalesce(bool_or(status = 'ok' AND NOT truncated), false)
"""
)

# Reference SQL (DuckDB) for the daily health of the feed load.
FEED_LATENCY_DAILY_SQL = (
    _AUDITED_CTE
    + """, per_window AS (
  SELECT window_start, max(window_end) AS window_end, min(fetched_at) FILTER (WHERE status = 'ok') AS first_ok,
    count(*) AS requests, count(*) FILTER (WHERE attempt > 1) AS retries, count(*) FILTER (WHERE status <> 'ok') AS failures
  FROM audited GROUP BY window_start)
SELECT CAST(timezone('UTC', window_start) AS DATE) AS window_date, count(*) AS windows, count(first_ok) AS windows_ok,
  CAST(sum(requests) AS BIGINT) AS requests, CAST(sum(retries) AS BIGINT) AS retries, CAST(sum(failures) AS BIGINT) AS failures,
  avg((epoch_us(first_ok) - epoch_us(window_end)) / 1e6) AS avg_delay_seconds,
  max((epoch_us(first_ok) - epoch_us(window_end)) / 1e6) AS max_delay_seconds
FROM per_window GROUP BY 1
"""
)
