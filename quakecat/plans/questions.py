"""The thirty catalog questions as lazy DataFrames over the curated catalog.

Each function takes the catalog (and, for the impact questions, the catalog with impacts attached)
and returns a plan: partial/final hash aggregates for the group questions, TakeOrderedAndProject for
top-k, and a filter pushed into the scan where the question has one. Ties are always broken by a key
so results are repeatable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quakecat.functions.places import (
    BELT_NARROW,
    BELT_WIDE,
    CONTINENT5,
    CONTINENT6,
    COUNTRY5,
    COUNTRY7A,
    COUNTRY7B,
    Rules,
    classify,
    classify_sql,
)
from quakecat.operators.curate import CATALOG_CTE_SQL
from quakecat.operators.impacts import LATEST_REPORT_CTE_SQL


def strongest(catalog: DataFrame, k: int = 10) -> DataFrame:
    """The k highest magnitudes (ties: id, then time)."""
    return (
        catalog.select("id", "magnitude", "depth_km", "place", "time")
        .orderBy(F.desc("magnitude"), "id", "time")
        .limit(k)
    )


def deepest(catalog: DataFrame, k: int = 10) -> DataFrame:
    """The k greatest depths (ties: id, then time)."""
    return (
        catalog.select("id", "depth_km", "magnitude", "place", "time")
        .orderBy(F.desc("depth_km"), "id", "time")
        .limit(k)
        .select("id", "depth_km", "magnitude", "place")
    )


def shallow_major(catalog: DataFrame, depth_below: float = 50, magnitude_above: float = 7.5) -> DataFrame:
    """Events shallower than `depth_below` and stronger than `magnitude_above`, strongest first."""
    return (
        catalog.where((F.col("depth_km") < depth_below) & (F.col("magnitude") > magnitude_above))
        .select("id", "magnitude", "depth_km", "place", "time")
        .orderBy(F.desc("magnitude"), "id")
    )


def depth_by_continent(catalog: DataFrame, rules: Rules = CONTINENT6) -> DataFrame:
    """Mean depth per continent class of the place text."""
    return (
        catalog.groupBy(classify("place", rules).alias("continent"))
        .agg(F.avg("depth_km").alias("avg_depth_km"))
    )


def magnitude_by_type(catalog: DataFrame) -> DataFrame:
    """Mean magnitude per magnitude type, highest first."""
    return (
        catalog.groupBy("magnitude_type")
        .agg(F.avg("magnitude").alias("avg_magnitude"))
        .orderBy(F.desc("avg_magnitude"), "magnitude_type")
    )


def _busiest(catalog: DataFrame, key, name: str, k: int) -> DataFrame:
    return (
        catalog.groupBy(key.alias(name))
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.desc("total"), F.asc_nulls_first(name))
        .limit(k)
    )


def busiest_year(catalog: DataFrame, k: int = 1) -> DataFrame:
    """The k years with the most events (a null-time group competes)."""
    return _busiest(catalog, F.year("time"), "year", k)


def busiest_month(catalog: DataFrame, k: int = 1) -> DataFrame:
    """The k calendar months, all years pooled, with the most events."""
    return _busiest(catalog, F.month("time"), "month", k)


def busiest_weekday(catalog: DataFrame, k: int = 1) -> DataFrame:
    """The k weekdays with the most events."""
    return _busiest(catalog, F.date_format("time", "EEEE"), "day_of_week", k)


def events_by_hour(catalog: DataFrame) -> DataFrame:
    """Events per UTC hour of day, in hour order (null hour first)."""
    return (
        catalog.groupBy(F.hour("time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.asc_nulls_first("hour"))
    )


def busiest_network(catalog: DataFrame, k: int = 1) -> DataFrame:
    """The k networks that reported the most events."""
    return (
        catalog.groupBy("network")
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.desc("total"), "network")
        .limit(k)
    )


def casualties_by_place(impacted: DataFrame, k: int = 5) -> DataFrame:
    """The k places with the highest casualty sums (null sums last)."""
    return (
        impacted.groupBy("place")
        .agg(F.sum("casualties").alias("total_casualties"))
        .orderBy(F.desc_nulls_last("total_casualties"), "place")
        .limit(k)
    )


def loss_by_continent(impacted: DataFrame, rules: Rules = CONTINENT5) -> DataFrame:
    """Total economic loss per continent class."""
    return (
        impacted.groupBy(classify("place", rules).alias("continent"))
        .agg(F.sum("economic_loss").alias("total_loss"))
    )


def loss_by_alert(impacted: DataFrame) -> DataFrame:
    """Mean economic loss per alert level (null is a level)."""
    return impacted.groupBy("alert_level").agg(F.avg("economic_loss").alias("avg_loss"))


def events_by_status(catalog: DataFrame) -> DataFrame:
    """Events per review status."""
    return catalog.groupBy("status").agg(F.count(F.lit(1)).alias("total"))


def events_by_type(catalog: DataFrame) -> DataFrame:
    """Events per event type, most frequent first."""
    return (
        catalog.groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.desc("total"), "event_type")
    )


def events_by_products(catalog: DataFrame) -> DataFrame:
    """Events per whole product-list string (not split), most frequent first."""
    return (
        catalog.groupBy("types")
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.desc("total"), "types")
    )


def quality_by_continent(catalog: DataFrame, rules: Rules = CONTINENT6) -> DataFrame:
    """Mean location residual and azimuthal gap per continent class."""
    return (
        catalog.groupBy(classify("place", rules).alias("continent"))
        .agg(F.avg("rms_error").alias("avg_rms"), F.avg("azimuthal_gap").alias("avg_gap"))
    )


def high_coverage(catalog: DataFrame, stations_above: int = 100) -> DataFrame:
    """Events recorded by more than `stations_above` stations, most first."""
    return (
        catalog.where(F.col("station_count") > stations_above)
        .select("id", "station_count", "magnitude", "place", "time")
        .orderBy(F.desc("station_count"), "id")
    )


def tsunamis_by_year(catalog: DataFrame) -> DataFrame:
    """Tsunami-flagged events per year, in year order."""
    return (
        catalog.where(F.col("tsunami") == 1)
        .groupBy(F.year("time").alias("year"))
        .agg(F.count(F.lit(1)).alias("tsunami_count"))
        .orderBy(F.asc_nulls_first("year"))
    )


def events_by_alert(impacted: DataFrame) -> DataFrame:
    """Events per alert level, most frequent first (null level is a group)."""
    return (
        impacted.groupBy("alert_level")
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.desc("total"), F.asc_nulls_first("alert_level"))
    )


def _lookback_start(as_of: dt.date | None, years: int):
    day = F.current_date() if as_of is None else F.lit(as_of)
    return F.add_months(day, -12 * years).cast("timestamp_ntz")


def top_countries(
    catalog: DataFrame,
    as_of: dt.date | None = None,
    years: int = 10,
    k: int = 5,
    rules: Rules = COUNTRY7A,
) -> DataFrame:
    """The k keyword countries with the highest mean magnitude since `years` before `as_of`."""
    return (
        catalog.where(F.col("time") >= _lookback_start(as_of, years))
        .groupBy(classify("place", rules).alias("country"))
        .agg(F.avg("magnitude").alias("avg_magnitude"))
        .orderBy(F.desc("avg_magnitude"), "country")
        .limit(k)
    )


def top_countries_usa_first(catalog: DataFrame, as_of: dt.date | None = None, years: int = 10, k: int = 5) -> DataFrame:
    """As `top_countries`, with the USA keywords tested before China and India."""
    return top_countries(catalog, as_of=as_of, years=years, k=k, rules=COUNTRY7B)


def yoy_growth(catalog: DataFrame) -> DataFrame:
    """Growth in percent of each year's count over the previous year present.

    The window runs over one row per year, so its single partition holds a handful of rows.
    """
    yearly = catalog.groupBy(F.year("time").alias("year")).agg(F.count(F.lit(1)).alias("total"))
    prev = F.lag("total").over(Window.orderBy(F.asc_nulls_first("year")))
    return yearly.select(
        "year", ((F.col("total") - prev) / prev * 100).cast("double").alias("yoy_growth_pct")
    )


def active_regions(catalog: DataFrame, k: int = 3, rules: Rules = BELT_WIDE) -> DataFrame:
    """The k belts with the highest count times mean magnitude."""
    return (
        catalog.groupBy(classify("place", rules).alias("region"))
        .agg(F.count(F.lit(1)).alias("frequency"), F.avg("magnitude").alias("avg_magnitude"))
        .withColumn("activity_score", F.col("frequency") * F.col("avg_magnitude"))
        .orderBy(F.desc("activity_score"), "region")
        .limit(k)
    )


def equatorial_depth(catalog: DataFrame, band: float = 5, rules: Rules = COUNTRY5) -> DataFrame:
    """Mean depth per keyword country for latitudes within `band` degrees of the equator."""
    return (
        catalog.where(F.col("latitude").between(-band, band))
        .groupBy(classify("place", rules).alias("country"))
        .agg(F.avg("depth_km").alias("avg_depth"))
    )


def shallow_deep_ratio(
    catalog: DataFrame, shallow_below: float = 70, deep_above: float = 300, rules: Rules = COUNTRY5
) -> DataFrame:
    """Shallow over deep-focus counts per keyword country; null when none is deep."""
    shallow = F.count_if(F.col("depth_km") < shallow_below).cast("double")
    deep = F.nullif(F.count_if(F.col("depth_km") > deep_above), F.lit(0)).cast("double")
    return (
        catalog.groupBy(classify("place", rules).alias("country"))
        .agg((shallow / deep).alias("shallow_to_deep_ratio"))
        .orderBy(F.desc_nulls_last("shallow_to_deep_ratio"), "country")
    )


def tsunami_magnitude_gap(catalog: DataFrame) -> DataFrame:
    """Mean magnitude of tsunami-flagged events minus that of the others, in one pass."""
    t = F.col("tsunami")
    return catalog.agg(
        (F.avg(F.when(t == 1, F.col("magnitude"))) - F.avg(F.when(t == 0, F.col("magnitude")))).alias(
            "avg_magnitude_difference"
        )
    )


def least_reliable(catalog: DataFrame, k: int = 10) -> DataFrame:
    """The k events with the largest mean of azimuthal gap and rms residual."""
    return (
        catalog.select("id", "place", ((F.col("azimuthal_gap") + F.col("rms_error")) / 2).alias("avg_error"))
        .orderBy(F.desc("avg_error"), "id")
        .limit(k)
    )


def deep_focus_regions(catalog: DataFrame, deep_above: float = 300, rules: Rules = BELT_NARROW) -> DataFrame:
    """Events deeper than `deep_above` km per belt, most first."""
    return (
        catalog.where(F.col("depth_km") > deep_above)
        .groupBy(classify("place", rules).alias("region"))
        .agg(F.count(F.lit(1)).alias("deep_event_count"))
        .orderBy(F.desc("deep_event_count"), "region")
    )


# Reference SQL (DuckDB) for each question, over the archived features (and impact reports).

def _over_catalog(body: str) -> str:
    return CATALOG_CTE_SQL + " " + body


def _over_impacts(body: str) -> str:
    return (
        CATALOG_CTE_SQL
        + ","
        + LATEST_REPORT_CTE_SQL
        + """, impacted AS (
  SELECT c.*, l.casualties, l.economic_loss, c.alert AS alert_level
  FROM catalog c LEFT JOIN latest l ON c.id = l.event_id) """
        + body
    )


STRONGEST_SQL = _over_catalog(
    "SELECT id, magnitude, depth_km, place, time FROM catalog ORDER BY magnitude DESC, id, time LIMIT 10"
)
DEEPEST_SQL = _over_catalog(
    "SELECT id, depth_km, magnitude, place FROM catalog ORDER BY depth_km DESC, id, time LIMIT 10"
)
SHALLOW_MAJOR_SQL = _over_catalog(
    "SELECT id, magnitude, depth_km, place, time FROM catalog WHERE depth_km < 50 AND magnitude > 7.5 "
    "ORDER BY magnitude DESC, id"
)
DEPTH_BY_CONTINENT_SQL = _over_catalog(
    f"SELECT {classify_sql('place', CONTINENT6)} AS continent, avg(depth_km) AS avg_depth_km FROM catalog GROUP BY 1"
)
MAGNITUDE_BY_TYPE_SQL = _over_catalog(
    "SELECT magnitude_type, avg(magnitude) AS avg_magnitude FROM catalog GROUP BY 1 ORDER BY 2 DESC, 1"
)
BUSIEST_YEAR_SQL = _over_catalog(
    "SELECT CAST(year(time) AS INTEGER) AS year, count(*) AS total FROM catalog GROUP BY 1 "
    "ORDER BY total DESC, year ASC NULLS FIRST LIMIT 1"
)
BUSIEST_MONTH_SQL = _over_catalog(
    "SELECT CAST(month(time) AS INTEGER) AS month, count(*) AS total FROM catalog GROUP BY 1 "
    "ORDER BY total DESC, month ASC NULLS FIRST LIMIT 1"
)
BUSIEST_WEEKDAY_SQL = _over_catalog(
    "SELECT dayname(time) AS day_of_week, count(*) AS total FROM catalog GROUP BY 1 "
    "ORDER BY total DESC, day_of_week ASC NULLS FIRST LIMIT 1"
)
EVENTS_BY_HOUR_SQL = _over_catalog(
    "SELECT CAST(hour(time) AS INTEGER) AS hour, count(*) AS total FROM catalog GROUP BY 1 ORDER BY 1 NULLS FIRST"
)
BUSIEST_NETWORK_SQL = _over_catalog(
    "SELECT network, count(*) AS total FROM catalog GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1"
)
CASUALTIES_BY_PLACE_SQL = _over_impacts(
    "SELECT place, CAST(sum(casualties) AS BIGINT) AS total_casualties FROM impacted GROUP BY 1 "
    "ORDER BY 2 DESC NULLS LAST, 1 LIMIT 5"
)
LOSS_BY_CONTINENT_SQL = _over_impacts(
    f"SELECT {classify_sql('place', CONTINENT5)} AS continent, CAST(sum(economic_loss) AS BIGINT) AS total_loss "
    "FROM impacted GROUP BY 1"
)
LOSS_BY_ALERT_SQL = _over_impacts("SELECT alert_level, avg(economic_loss) AS avg_loss FROM impacted GROUP BY 1")
EVENTS_BY_STATUS_SQL = _over_catalog("SELECT status, count(*) AS total FROM catalog GROUP BY 1")
EVENTS_BY_TYPE_SQL = _over_catalog(
    "SELECT event_type, count(*) AS total FROM catalog GROUP BY 1 ORDER BY 2 DESC, 1"
)
EVENTS_BY_PRODUCTS_SQL = _over_catalog("SELECT types, count(*) AS total FROM catalog GROUP BY 1 ORDER BY 2 DESC, 1")
QUALITY_BY_CONTINENT_SQL = _over_catalog(
    f"SELECT {classify_sql('place', CONTINENT6)} AS continent, avg(rms_error) AS avg_rms, "
    "avg(azimuthal_gap) AS avg_gap FROM catalog GROUP BY 1"
)
HIGH_COVERAGE_SQL = _over_catalog(
    "SELECT id, station_count, magnitude, place, time FROM catalog WHERE station_count > 100 "
    "ORDER BY station_count DESC, id"
)
TSUNAMIS_BY_YEAR_SQL = _over_catalog(
    "SELECT CAST(year(time) AS INTEGER) AS year, count(*) AS tsunami_count FROM catalog WHERE tsunami = 1 "
    "GROUP BY 1 ORDER BY 1 NULLS FIRST"
)
EVENTS_BY_ALERT_SQL = _over_impacts(
    "SELECT alert_level, count(*) AS total FROM impacted GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST"
)


TOP_COUNTRIES_SQL = _over_catalog(
    f"SELECT {classify_sql('place', COUNTRY7A)} AS country, avg(magnitude) AS avg_magnitude FROM catalog "
    "WHERE time >= CAST(current_date - INTERVAL 10 YEAR AS TIMESTAMP) GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5"
)
TOP_COUNTRIES_USA_FIRST_SQL = _over_catalog(
    f"SELECT {classify_sql('place', COUNTRY7B)} AS country, avg(magnitude) AS avg_magnitude FROM catalog "
    "WHERE time >= CAST(current_date - INTERVAL 10 YEAR AS TIMESTAMP) GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5"
)
YOY_GROWTH_SQL = _over_catalog(
    "SELECT year, CAST((total - lag(total) OVER w) / lag(total) OVER w * 100 AS DOUBLE) AS yoy_growth_pct "
    "FROM (SELECT CAST(year(time) AS INTEGER) AS year, count(*) AS total FROM catalog GROUP BY 1) "
    "WINDOW w AS (ORDER BY year ASC NULLS FIRST)"
)
ACTIVE_REGIONS_SQL = _over_catalog(
    f"SELECT {classify_sql('place', BELT_WIDE)} AS region, count(*) AS frequency, avg(magnitude) AS avg_magnitude, "
    "count(*) * avg(magnitude) AS activity_score FROM catalog GROUP BY 1 ORDER BY 4 DESC, 1 LIMIT 3"
)
EQUATORIAL_DEPTH_SQL = _over_catalog(
    f"SELECT {classify_sql('place', COUNTRY5)} AS country, avg(depth_km) AS avg_depth FROM catalog "
    "WHERE latitude BETWEEN -5 AND 5 GROUP BY 1"
)
SHALLOW_DEEP_RATIO_SQL = _over_catalog(
    f"SELECT {classify_sql('place', COUNTRY5)} AS country, "
    "CAST(count(*) FILTER (WHERE depth_km < 70) AS DOUBLE) / "
    "CAST(nullif(count(*) FILTER (WHERE depth_km > 300), 0) AS DOUBLE) AS shallow_to_deep_ratio "
    "FROM catalog GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1"
)
TSUNAMI_MAGNITUDE_GAP_SQL = _over_catalog(
    "SELECT avg(magnitude) FILTER (WHERE tsunami = 1) - avg(magnitude) FILTER (WHERE tsunami = 0) "
    "AS avg_magnitude_difference FROM catalog"
)
LEAST_RELIABLE_SQL = _over_catalog(
    "SELECT id, place, (azimuthal_gap + rms_error) / 2 AS avg_error FROM catalog ORDER BY 3 DESC, 1 LIMIT 10"
)
DEEP_FOCUS_REGIONS_SQL = _over_catalog(
    f"SELECT {classify_sql('place', BELT_NARROW)} AS region, count(*) AS deep_event_count FROM catalog "
    "WHERE depth_km > 300 GROUP BY 1 ORDER BY 2 DESC, 1"
)
