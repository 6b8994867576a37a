"""Load jobs that write tables: the main archive load, the restartable monthly load, the feed
ingest, the version history, the dashboard refresh and the batch of catalog questions.

Every write is a Spark file-commit job, so a failed job leaves no visible output. Jobs that are
restarted after a stop consult what they recorded as finished and skip it.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakecat.operators import catalog_ops, dashboard, profile
from quakecat.operators.curate import curate_flat, flatten_features
from quakecat.operators.impacts import attach_impacts
from quakecat.plans import questions as qs
from quakecat.schema import CATALOG_DDL, CATALOG_NAMES
from quakecat.sources import feed
from quakecat.sources.catalog_table import append_catalog, read_catalog_table
from quakecat.sources.files import path_exists
from quakecat.sources.versioned_table import VersionedCatalog

log = logging.getLogger(__name__)


def _read_if_exists(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(ddl).parquet(path)
    return spark.createDataFrame([], ddl)


def write_profiles(flat: DataFrame, folder: str) -> None:
    """Store the raw-frame profiles (columns, nulls, numeric summaries) under `folder`."""
    summary = profile.summary(flat)
    profile.profile_columns(flat, summary).write.mode("overwrite").parquet(f"{folder}/columns")
    profile.profile_nulls(flat, summary).write.mode("overwrite").parquet(f"{folder}/nulls")
    profile.profile_numeric(flat, stats=summary).write.mode("overwrite").parquet(f"{folder}/numeric")


def load_archive_catalog(
    spark: SparkSession, features: DataFrame, table_path: str, profile_folder: str | None = None, mode: str = "append"
) -> DataFrame:
    """Profile the raw features, curate them, append them to the catalog table and read it back.

    A rerun appends every row again (the table keeps no keys), as the catalog load always has;
    `mode="overwrite"` makes the load repeatable instead.
    """
    flat = flatten_features(features)
    if profile_folder:
        write_profiles(flat, profile_folder)
    append_catalog(curate_flat(flat), table_path, mode=mode)
    return read_catalog_table(spark, table_path)


def table_roundtrip(spark: SparkSession, catalog: DataFrame, table_path: str, times: int = 2) -> DataFrame:
    """Append the catalog `times` times to the table at `table_path` and read the whole table back."""
    for _ in range(times):
        append_catalog(catalog, table_path)
    return read_catalog_table(spark, table_path)


def load_archive_by_month(
    spark: SparkSession,
    features: DataFrame,
    root: str,
    first_year: int = 2020,
    last_year: int = 2025,
    max_parallel_months: int = 8,
) -> DataFrame:
    """Restartable monthly load into `root/catalog`, partitioned by year and month.

    One pass curates the rows of all months not yet recorded in `root/completed` and stages them by
    month; then each month is copied from its staged partition (a pruned read) into its own
    `year=/month=` folder of the catalog by a separate write job, so a month appears whole or not at
    all, and is then recorded; a restart skips recorded months before it curates anything.
    When months fail, the others are still loaded, and an error then names the failed ones. Rows outside
    every window go to `root/no_month`. Returns the stored rows of each window, plus a null window for the rest.
    """
    windows = feed.month_windows(spark, first_year, last_year)
    completed_path = f"{root}/completed"
    done = {r[0] for r in _read_if_exists(spark, completed_path, "done boolean, window_start date").select("window_start").collect()}
    pending = [r[0] for r in windows.orderBy("window_start").collect() if r[0] not in done]

    curated = curate_flat(flatten_features(features))
    month = F.trunc(F.col("time"), "month").cast("date")
    in_range = (month >= F.lit(f"{first_year}-01-01").cast("date")) & (month <= F.lit(f"{last_year}-12-01").cast("date"))
    window = F.when(in_range, month)
    outside = curated.where(window.isNull())
    outside.select(*CATALOG_NAMES).write.mode("overwrite").parquet(f"{root}/no_month")
    failed = []
    if pending:
        staged = curated.withColumn("window_start", window).where(F.col("window_start").isin(pending))
        staged.write.mode("overwrite").partitionBy("window_start").parquet(f"{root}/staging")
        staged = spark.read.schema(staged.schema).parquet(f"{root}/staging")

    def load_month(start) -> None:
        # Each month is its own write job into its own partition folder: the file committer makes
        # it visible only when complete, and months can run side by side.
        try:
            rows = staged.where(F.col("window_start") == F.lit(start)).select(
                *[c for c in CATALOG_NAMES if c not in ("year", "month")]
            )
            rows.write.mode("overwrite").parquet(f"{root}/catalog/year={start.year}/month={start.month}")
            marker = spark.createDataFrame([(True,)], "done boolean")
            marker.write.mode("overwrite").parquet(f"{completed_path}/window_start={start.isoformat()}")
        except Exception:
            log.exception("month %s failed; it stays pending", start)
            failed.append(start)

    with ThreadPoolExecutor(max_workers=max_parallel_months) as pool:
        list(pool.map(load_month, pending))
    if failed:
        raise RuntimeError(f"months not loaded: {', '.join(f'{m:%Y-%m}' for m in sorted(failed))}; run the load again for these")

    stored = _read_if_exists(spark, f"{root}/catalog", "id string, year int, month int")
    counts = stored.groupBy(F.make_date("year", "month", F.lit(1)).alias("window_start")).agg(F.count(F.lit(1)).alias("rows_loaded"))
    per_window = windows.select("window_start").join(counts, "window_start", "left").select(
        "window_start", F.coalesce(F.col("rows_loaded"), F.lit(0)).alias("rows_loaded")
    )
    rest = spark.read.schema("id string").parquet(f"{root}/no_month").agg(F.count(F.lit(1)).alias("rows_loaded")).where("rows_loaded > 0")
    return per_window.unionByName(rest.select(F.lit(None).cast("date").alias("window_start"), "rows_loaded"))


def read_ingested(spark: SparkSession, root: str, kind: str, ddl: str) -> DataFrame:
    """What the finished loads under `root` stored of a kind: responses, audit, quarantine, archive or catalog.

    Reads nothing that a stopped or running load has written.
    """
    done = [r["load"] for r in _read_if_exists(spark, f"{root}/done", "load string").collect()]  # one row for each load
    folders = [f"{root}/{kind}/load={load}" for load in done]
    if not folders:
        return spark.createDataFrame([], ddl)
    reader = spark.read.schema(ddl)
    if kind == "archive":
        return reader.text(folders)
    return reader.option("basePath", f"{root}/{kind}").parquet(*folders).drop("load")


def ingest_feed_responses(spark: SparkSession, responses: DataFrame, root: str) -> DataFrame:
    """Whole feed load into `root`: audit, quarantine, archive and catalog rows of every request.

    Each run writes folders of its own and records them in `root/done` last. What a stopped run left is never
    read, and the next run loads the same requests: every request is loaded exactly once, wherever a run stops.
    Bodies are parsed once, into `root/responses`. Returns the catalog rows loaded under `root`; without any ok
    response there are none. read_ingested() gives the other results.
    """
    loaded = read_ingested(spark, root, "responses", "request_id bigint")
    todo = responses.join(loaded, "request_id", "left_anti")
    load = uuid.uuid4().hex

    read = feed.read_bodies(todo)
    read.write.parquet(f"{root}/responses/load={load}")
    read = spark.read.schema(read.schema).parquet(f"{root}/responses/load={load}")
    feed.audit_responses(read).write.parquet(f"{root}/audit/load={load}")
    feed.quarantine_bad_responses(read).write.parquet(f"{root}/quarantine/load={load}")
    feed.features_as_json(read).select("value").write.option("compression", "gzip").text(f"{root}/archive/load={load}")
    curated = curate_flat(feed.parse_feed_features(read), extra=("request_id",))
    curated.write.partitionBy("year").parquet(f"{root}/catalog/load={load}")
    spark.createDataFrame([(load,)], "load string").coalesce(1).write.mode("append").parquet(f"{root}/done")

    return read_ingested(spark, root, "catalog", f"{CATALOG_DDL}, request_id bigint").select(*CATALOG_NAMES, "request_id")


def upsert_catalog(spark: SparkSession, catalog: DataFrame, fed: DataFrame, root: str) -> DataFrame:
    """Merge fed rows into the stored catalog at `root`, which starts as the newest rows of `catalog`; returns its rows.

    Running it again with the same rows, after a stop or not, changes nothing.
    """
    table = VersionedCatalog(spark, root)
    if table.version() == 0:
        table.publish(catalog_ops.dedupe_catalog(catalog))
    table.merge(fed)
    return table.read()


def write_version_history(spark: SparkSession, catalog: DataFrame, path: str) -> DataFrame:
    """Store the catalog's version history at `path` and read it back."""
    catalog_ops.catalog_versions(catalog).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dashboard_refresh(spark: SparkSession, catalog: DataFrame, selections: DataFrame, folder: str) -> DataFrame:
    """Write the datasets the dashboard's charts, map and preview read, and return the KPI tiles
    of every saved selection.

    The columns the dashboard reads are stored once as a flat table in `folder/_base`, so the six
    outputs scan that instead of parsing the nested features six times.
    """
    cols = ["id", "time", "year", "magnitude", "depth_km", "latitude", "longitude", "place", "country"]
    dashboard.dashboard_base(catalog.select(*cols)).write.mode("overwrite").parquet(f"{folder}/_base")
    base = spark.read.parquet(f"{folder}/_base")
    dashboard.filter_options(base).write.mode("overwrite").parquet(f"{folder}/filter_options")
    dashboard.events_per_year(base).write.mode("overwrite").parquet(f"{folder}/events_per_year")
    dashboard.magnitude_histogram(base, selections).write.mode("overwrite").parquet(f"{folder}/magnitude_histogram")
    dashboard.map_points(base, selections).write.mode("overwrite").parquet(f"{folder}/map_points")
    dashboard.data_preview(base, selections).write.mode("overwrite").parquet(f"{folder}/data_preview")
    return dashboard.selection_kpis(base, selections)


QUESTIONS = {
    "q01_strongest": qs.strongest,
    "q02_deepest": qs.deepest,
    "q03_shallow_major": qs.shallow_major,
    "q04_depth_by_continent": qs.depth_by_continent,
    "q05_magnitude_by_type": qs.magnitude_by_type,
    "q06_busiest_year": qs.busiest_year,
    "q07_busiest_month": qs.busiest_month,
    "q08_busiest_weekday": qs.busiest_weekday,
    "q09_events_by_hour": qs.events_by_hour,
    "q10_busiest_network": qs.busiest_network,
    "q11_casualties_by_place": qs.casualties_by_place,
    "q12_loss_by_continent": qs.loss_by_continent,
    "q13_loss_by_alert": qs.loss_by_alert,
    "q14_events_by_status": qs.events_by_status,
    "q15_events_by_type": qs.events_by_type,
    "q16_events_by_products": qs.events_by_products,
    "q17_quality_by_continent": qs.quality_by_continent,
    "q18_high_coverage": qs.high_coverage,
    "q19_tsunamis_by_year": qs.tsunamis_by_year,
    "q20_events_by_alert": qs.events_by_alert,
    "q21_top_countries": qs.top_countries,
    "q22_top_countries_usa_first": qs.top_countries_usa_first,
    "q23_yoy_growth": qs.yoy_growth,
    "q24_active_regions": qs.active_regions,
    "q25_equatorial_depth": qs.equatorial_depth,
    "q26_shallow_deep_ratio": qs.shallow_deep_ratio,
    "q27_tsunami_magnitude_gap": qs.tsunami_magnitude_gap,
    "q28_least_reliable": qs.least_reliable,
    "q30_deep_focus_regions": qs.deep_focus_regions,
}


def question_batch(spark: SparkSession, catalog_with_alert: DataFrame, reports: DataFrame, folder: str) -> DataFrame:
    """Answer the catalog questions as one batch and store each answer under `folder/<question>`.

    The catalog (with impacts attached) is written once and every question reads that table, so
    the features are parsed once instead of thirty times. Returns (question, rows) per answer.
    """
    from quakecat.operators.sequence import consecutive_pairs

    table_path = f"{folder}/_catalog"
    attach_impacts(catalog_with_alert, reports).write.mode("overwrite").partitionBy("year").parquet(table_path)
    table = spark.read.parquet(table_path)
    answers = dict(QUESTIONS)
    answers["q29_consecutive_pairs"] = consecutive_pairs
    summaries = []
    for name, question in sorted(answers.items()):
        question(table).write.mode("overwrite").parquet(f"{folder}/{name}")
        summaries.append(spark.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("question"), "rows"))
    result = summaries[0]
    for s in summaries[1:]:
        result = result.unionByName(s)
    return result
