"""Runnable jobs: each takes a session and the folder holding the input tables and returns the
result as a DataFrame. Jobs that also store datasets write them under a new folder inside the
session's shared checkpoint folder (`spark.checkpoint.dir`)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakecat.operators import catalog_ops, clusters, dashboard, impacts, profile, proximity, sequence
from quakecat.plans import questions as qs
from quakecat.plans.tables import catalog, features, impacted_catalog, raw_flat, table
from quakecat.sources import feed
from quakecat.sources.catalog_table import sql_query


# Catalog questions -------------------------------------------------------------------------

def strongest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.strongest(catalog(spark, tables_dir))


def deepest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.deepest(catalog(spark, tables_dir))


def shallow_major_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.shallow_major(catalog(spark, tables_dir))


def depth_by_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.depth_by_continent(catalog(spark, tables_dir))


def magnitude_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.magnitude_by_type(catalog(spark, tables_dir))


def busiest_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.busiest_year(catalog(spark, tables_dir))


def busiest_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.busiest_month(catalog(spark, tables_dir))


def busiest_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.busiest_weekday(catalog(spark, tables_dir))


def events_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.events_by_hour(catalog(spark, tables_dir))


def busiest_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.busiest_network(catalog(spark, tables_dir))


def casualties_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.casualties_by_place(impacted_catalog(spark, tables_dir))


def loss_by_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.loss_by_continent(impacted_catalog(spark, tables_dir))


def loss_by_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.loss_by_alert(impacted_catalog(spark, tables_dir))


def events_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.events_by_status(catalog(spark, tables_dir))


def events_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.events_by_type(catalog(spark, tables_dir))


def events_by_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.events_by_products(catalog(spark, tables_dir))


def quality_by_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.quality_by_continent(catalog(spark, tables_dir))


def high_coverage_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.high_coverage(catalog(spark, tables_dir))


def tsunamis_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.tsunamis_by_year(catalog(spark, tables_dir))


def events_by_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.events_by_alert(impacted_catalog(spark, tables_dir))


def top_countries(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return qs.top_countries(catalog(spark, tables_dir), as_of=as_of)


def top_countries_usa_first(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return qs.top_countries_usa_first(catalog(spark, tables_dir), as_of=as_of)


def yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.yoy_growth(catalog(spark, tables_dir))


def active_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.active_regions(catalog(spark, tables_dir))


def equatorial_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.equatorial_depth(catalog(spark, tables_dir))


def shallow_deep_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.shallow_deep_ratio(catalog(spark, tables_dir))


def tsunami_magnitude_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.tsunami_magnitude_gap(catalog(spark, tables_dir))


def least_reliable_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.least_reliable(catalog(spark, tables_dir))


def consecutive_close_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequence.consecutive_pairs(catalog(spark, tables_dir))


def deep_focus_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.deep_focus_regions(catalog(spark, tables_dir))


# Catalog maintenance and summaries --------------------------------------------------------------

def curated_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog(spark, tables_dir)


def curated_unfilled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog(spark, tables_dir, fill_nulls=False)


def flattened_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_flat(spark, tables_dir)


def dedupe_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_ops.dedupe_catalog(catalog(spark, tables_dir))


def strongest_per_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_ops.strongest_per_group(catalog_ops.dedupe_catalog(catalog(spark, tables_dir)))


def yearly_network_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_ops.yearly_network_rollup(catalog(spark, tables_dir))


def distinct_events_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_ops.distinct_events_approx(catalog(spark, tables_dir))


def country_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_ops.country_variants(catalog(spark, tables_dir))


def classify_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_ops.classify_places(catalog(spark, tables_dir))


def close_event_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequence.close_event_runs(catalog(spark, tables_dir))


def aftershock_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Only five columns of each event's newest version are needed, which keeps the struct small.
    cols = ["id", "updated", "time", "magnitude", "latitude", "longitude"]
    return proximity.aftershock_counts(catalog_ops.newest_per_id(catalog(spark, tables_dir), cols))


def close_event_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Each event's newest version, narrowed to what linking needs.
    cols = ["id", "updated", "time", "latitude", "longitude"]
    return clusters.close_event_clusters(catalog_ops.newest_per_id(catalog(spark, tables_dir), cols))


def preview_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.preview_rows(catalog(spark, tables_dir))


def catalog_sql(spark: SparkSession, tables_dir: str, sql: str = "SELECT year, count(*) AS events FROM earthquakes GROUP BY year") -> DataFrame:
    """Caller-supplied Spark SQL over the catalog registered as `earthquakes`."""
    return sql_query(catalog(spark, tables_dir), sql)


# Impacts ---------------------------------------------------------------------------------------

def attach_impacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return impacted_catalog(spark, tables_dir)


def latest_impacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current impact record per event; reports that name no event or an unknown one are stored apart."""
    from quakecat.session import job_folder

    reports = table(spark, tables_dir, "impact_reports").distinct()
    ids = features(spark, tables_dir).select("id")
    impacts.quarantined_reports(reports, ids).write.parquet(f"{job_folder(spark, 'impacts')}/quarantine")
    return impacts.latest_impacts(reports, ids)


# Profiles --------------------------------------------------------------------------------------

def rolling_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A profile of the twelve months up to each month, merged from stored summaries."""
    from quakecat.operators import rolling_profile as rolling
    from quakecat.session import job_folder

    folder = job_folder(spark, "month-summaries")
    rolling.store_month_summaries(raw_flat(spark, tables_dir), folder)
    return rolling.rolling_profile(spark, folder)


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_columns(raw_flat(spark, tables_dir))


def profile_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_nulls(raw_flat(spark, tables_dir))


def profile_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_numeric(raw_flat(spark, tables_dir))


def profile_numeric_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_numeric(raw_flat(spark, tables_dir), approx=True)


# Dashboard -------------------------------------------------------------------------------------

def _base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.dashboard_base(catalog(spark, tables_dir))


def _selections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "dashboard_selections")


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.filter_options(_base(spark, tables_dir))


def events_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.events_per_year(_base(spark, tables_dir))


def filter_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.filter_events(_base(spark, tables_dir), _selections(spark, tables_dir))


def magnitude_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.magnitude_histogram(_base(spark, tables_dir), _selections(spark, tables_dir))


def map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.map_points(_base(spark, tables_dir), _selections(spark, tables_dir))


def map_density_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.map_density_cells(_base(spark, tables_dir), _selections(spark, tables_dir))


def data_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.data_preview(_base(spark, tables_dir), _selections(spark, tables_dir))


def kpis_by_year_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.kpis_by_year_country(_base(spark, tables_dir))


def country_selection_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_ops.country_selection_popularity(_selections(spark, tables_dir))


# Feed ------------------------------------------------------------------------------------------

def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "feed_responses")


def feed_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.audit_responses(_responses(spark, tables_dir))


def feed_window_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_window_coverage(table(spark, tables_dir, "feed_plan"), _responses(spark, tables_dir))


def quarantine_bad_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.quarantine_bad_responses(_responses(spark, tables_dir))


def windows_to_refetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.windows_to_refetch(_responses(spark, tables_dir))


def feed_latency_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_latency_daily(_responses(spark, tables_dir))


def fed_catalog_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated rows of every feature of every ok response, with its request_id."""
    from quakecat.operators.curate import curate_flat

    flat = feed.parse_feed_features(_responses(spark, tables_dir))
    return curate_flat(flat, extra=("request_id",))


def reconcile_feed_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    from quakecat.operators.reconcile import reconcile

    return reconcile(catalog(spark, tables_dir), fed_catalog_rows(spark, tables_dir))


def upsert_catalog_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored catalog after the newest version of every fed event was merged into it."""
    from quakecat.plans import loads
    from quakecat.session import job_folder

    return loads.upsert_catalog(spark, catalog(spark, tables_dir), fed_catalog_rows(spark, tables_dir), job_folder(spark, "upsert"))


def map_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events for each year, country and web map tile, at every zoom level."""
    from quakecat.operators import tiles

    return tiles.map_tiles(catalog(spark, tables_dir))


def catalog_by_place_and_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and bounds of each file of the catalog, once it is stored by place and time."""
    from quakecat.session import job_folder
    from quakecat.sources import placed_table

    return placed_table.store_by_place_and_time(catalog(spark, tables_dir), job_folder(spark, "placed")).drop("file")


def event_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived ids grouped by the earthquake that they mean."""
    from quakecat.operators import aliases

    return aliases.event_aliases(features(spark, tables_dir).select("id", "properties.ids"))


def impact_reports_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loss report with its event's magnitude when it was filed, and today's."""
    from quakecat.operators import as_of

    return as_of.impact_reports_as_of(table(spark, tables_dir, "impact_reports"), catalog(spark, tables_dir))


def feed_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members and kinds of value that the fed features carry, with the time they were seen."""
    from quakecat.operators import feed_schema

    return feed_schema.feed_schema_drift(_responses(spark, tables_dir))


def frequency_magnitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How common strong earthquakes are against weak ones in each seismic belt."""
    from quakecat.operators import frequency

    return frequency.frequency_magnitude(catalog_ops.dedupe_catalog(catalog(spark, tables_dir)))


def validate_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many archived events fail each check; clean and failing rows are stored apart."""
    from quakecat.operators import validate
    from quakecat.session import job_folder

    return validate.validate_archive(catalog(spark, tables_dir, fill_nulls=False), job_folder(spark, "validate"))


def rebuild_from_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw columns of all fed features, read from the JSON archive that they were saved to."""
    from quakecat.session import job_folder
    from quakecat.sources import archive

    return archive.rebuild_from_archive(spark, _responses(spark, tables_dir), job_folder(spark, "archive"))


def feed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The answer to one request for every planned window, replayed from the log of responses."""
    from quakecat.session import job_folder
    from quakecat.sources.feed_requests import replay_feed

    return replay_feed(spark, table(spark, tables_dir, "feed_plan"), _responses(spark, tables_dir), job_folder(spark, "feed-scan"))


def month_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly request windows covering the years of the archived events."""
    years = catalog(spark, tables_dir).where(F.col("year").isNotNull()).agg(F.min("year"), F.max("year")).first()
    first, last = (years[0], years[1]) if years[0] is not None else (2020, 2025)
    return feed.month_windows(spark, first, last)


# Jobs that write tables ------------------------------------------------------------------------

def load_archive_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    from quakecat.plans import loads
    from quakecat.session import job_folder

    folder = job_folder(spark, "archive-load")
    return loads.load_archive_catalog(spark, features(spark, tables_dir), f"{folder}/catalog", f"{folder}/profiles")


def table_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    from quakecat.plans import loads
    from quakecat.session import job_folder

    return loads.table_roundtrip(spark, catalog(spark, tables_dir), f"{job_folder(spark, 'roundtrip')}/catalog")


def load_archive_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    from quakecat.plans import loads
    from quakecat.session import job_folder

    return loads.load_archive_by_month(spark, features(spark, tables_dir), job_folder(spark, "monthly-load"))


def ingest_feed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    from quakecat.plans import loads
    from quakecat.session import job_folder

    return loads.ingest_feed_responses(spark, _responses(spark, tables_dir), job_folder(spark, "feed-ingest"))


def catalog_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    from quakecat.plans import loads
    from quakecat.session import job_folder

    return loads.write_version_history(spark, catalog(spark, tables_dir), f"{job_folder(spark, 'versions')}/history")


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    from quakecat.plans import loads
    from quakecat.session import job_folder

    return loads.dashboard_refresh(spark, catalog(spark, tables_dir), _selections(spark, tables_dir), job_folder(spark, "dashboard"))


def question_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    from quakecat.operators.curate import curate
    from quakecat.plans import loads
    from quakecat.session import job_folder

    with_alert = curate(features(spark, tables_dir), keep_alert=True)
    reports = table(spark, tables_dir, "impact_reports")
    return loads.question_batch(spark, with_alert, reports, job_folder(spark, "questions"))


# Streaming jobs --------------------------------------------------------------------------------

RESPONSES_FILE = "feed_responses.parquet"


def stream_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from quakecat.session import job_folder
    from quakecat.streaming import feed_stream

    return feed_stream.stream_feed_ingest(spark, tables_dir, job_folder(spark, "stream-ingest"), pattern=RESPONSES_FILE)


def stream_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from quakecat.session import job_folder
    from quakecat.streaming import feed_stream

    return feed_stream.stream_daily_counts(spark, tables_dir, job_folder(spark, "stream-daily"), pattern=RESPONSES_FILE)


def stream_significant_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from quakecat.session import job_folder
    from quakecat.streaming import feed_stream

    return feed_stream.stream_significant_alerts(spark, tables_dir, job_folder(spark, "stream-alerts"), pattern=RESPONSES_FILE)


def stream_magnitude_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    from quakecat.session import job_folder
    from quakecat.streaming import feed_stream

    return feed_stream.stream_magnitude_revisions(
        spark, tables_dir, catalog(spark, tables_dir), job_folder(spark, "stream-revisions"), pattern=RESPONSES_FILE
    )


def stream_swarm_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earthquake swarms among the fed events: three or more in a cell of a degree, each within an hour of the last."""
    from quakecat.session import job_folder
    from quakecat.streaming import swarm_stream

    return swarm_stream.stream_swarm_alerts(spark, tables_dir, job_folder(spark, "stream-swarms"), pattern=RESPONSES_FILE)
