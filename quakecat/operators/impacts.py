"""Impact reports: the current report per event, quarantine of unusable reports, and attaching
casualties, economic loss and the feed's alert level to catalog rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ordered so that the struct maximum is the newest report: reported_at first, then report_id.
REPORT_VALUES = ["reported_at", "report_id", "agency", "casualties", "economic_loss", "alert_level"]


def newest_report_per_event(reports: DataFrame) -> DataFrame:
    """One row per non-null event_id: the report with the greatest reported_at, then report_id.

    A max over a struct ordered (reported_at, report_id, ...) is an ordinary aggregate, so each map
    task combines its rows first: an event with a huge number of reports never lands whole in one
    task. Exact duplicate rows cannot change a maximum.
    """
    best = F.max(F.struct(*[F.col(c) for c in REPORT_VALUES])).alias("best")
    return (
        reports.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(best, F.count_distinct("report_id").alias("reports"))
        .select("event_id", *[F.col("best").getField(c).alias(c) for c in REPORT_VALUES], "reports")
    )


def latest_impacts(reports: DataFrame, feature_ids: DataFrame) -> DataFrame:
    """Current impact record per event, flagged `known` when the id names an archived event."""
    ids = feature_ids.select(F.col("id").alias("event_id")).distinct().withColumn("known", F.lit(True))
    latest = newest_report_per_event(reports)
    return latest.join(ids, "event_id", "left").select(
        "event_id", "report_id", "reported_at", "agency", "casualties", "economic_loss", "alert_level", "reports",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
    )


def quarantined_reports(reports: DataFrame, feature_ids: DataFrame) -> DataFrame:
    """Reports set aside: a null event_id, or an event_id that names no archived event."""
    ids = feature_ids.select(F.col("id").alias("event_id")).distinct()
    orphans = reports.where(F.col("event_id").isNotNull()).join(ids, "event_id", "left_anti")
    return (
        reports.where(F.col("event_id").isNull())
        .withColumn("reason", F.lit("null_event_id"))
        .unionByName(orphans.withColumn("reason", F.lit("unknown_event")))
    )


def attach_impacts(catalog_with_alert: DataFrame, reports: DataFrame) -> DataFrame:
    """Every catalog row plus casualties and economic_loss of its event's newest report, and
    alert_level from the feed's `alert` property (catalog must carry `alert`)."""
    latest = newest_report_per_event(reports).select(
        F.col("event_id").alias("id"), "casualties", "economic_loss"
    )
    cols = [c for c in catalog_with_alert.columns if c != "alert"]
    return catalog_with_alert.join(latest, "id", "left").select(
        *cols, "casualties", "economic_loss", F.col("alert").alias("alert_level")
    )


# Reference SQL (DuckDB): newest report per event, as a CTE fragment named `latest`.
LATEST_REPORT_CTE_SQL = """
latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM impact_reports WHERE event_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY reported_at DESC, report_id DESC) = 1
)"""


# Reference SQL (DuckDB) for the current impact record per event.
LATEST_IMPACTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM impact_reports WHERE event_id IS NOT NULL),
n AS (SELECT event_id, count(DISTINCT report_id) AS reports FROM r GROUP BY 1),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY reported_at DESC, report_id DESC) = 1),
ids AS (SELECT DISTINCT id FROM quake_features)
SELECT l.event_id, l.report_id, l.reported_at, l.agency, l.casualties, l.economic_loss, l.alert_level,
  n.reports, ids.id IS NOT NULL AS known
FROM l JOIN n USING (event_id) LEFT JOIN ids ON ids.id = l.event_id
"""


def _attached_sql() -> str:
    from quakecat.operators.curate import CATALOG_CTE_SQL

    return (
        CATALOG_CTE_SQL
        + ","
        + LATEST_REPORT_CTE_SQL
        + " SELECT c.* EXCLUDE (alert), l.casualties, l.economic_loss, c.alert AS alert_level "
        "FROM catalog c LEFT JOIN latest l ON c.id = l.event_id"
    )


# Reference SQL (DuckDB) for catalog rows with impacts attached.
ATTACHED_IMPACTS_SQL = _attached_sql()
