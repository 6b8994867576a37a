"""Column names, types and cleaning rules of the raw feature frame and of the curated catalog."""

from __future__ import annotations

# The 26 raw columns taken from each feature, in order, with their Spark types.
RAW_COLUMNS: list[tuple[str, str]] = [
    ("id", "string"),
    ("time", "bigint"),
    ("updated", "bigint"),
    ("mag", "double"),
    ("magType", "string"),
    ("place", "string"),
    ("status", "string"),
    ("tsunami", "int"),
    ("sig", "bigint"),
    ("net", "string"),
    ("nst", "bigint"),
    ("dmin", "double"),
    ("rms", "double"),
    ("gap", "double"),
    ("magError", "double"),
    ("depthError", "double"),
    ("magNst", "bigint"),
    ("locationSource", "string"),
    ("magSource", "string"),
    ("types", "string"),
    ("ids", "string"),
    ("sources", "string"),
    ("type", "string"),
    ("longitude", "double"),
    ("latitude", "double"),
    ("depth_km", "double"),
]

# Raw numeric columns whose nulls become 0 during cleaning (tsunami, time and updated keep nulls).
NUMERIC_FILL_COLUMNS = [
    "mag", "depth_km", "nst", "dmin", "rms", "gap",
    "magError", "depthError", "magNst", "sig", "latitude", "longitude",
]

# Raw text columns whose nulls become 'unknown' during cleaning.
TEXT_FILL_COLUMNS = [
    "place", "magType", "status", "type", "net",
    "sources", "ids", "types", "locationSource", "magSource",
]

TEXT_FILL_VALUE = "unknown"

# Raw (lower-cased) column name -> catalog column name.
RENAMES = {
    "mag": "magnitude",
    "magtype": "magnitude_type",
    "nst": "station_count",
    "dmin": "min_station_distance",
    "rms": "rms_error",
    "gap": "azimuthal_gap",
    "sig": "significance",
    "net": "network",
    "type": "event_type",
    "magerror": "magnitude_error",
    "deptherror": "depth_error",
    "magnst": "magnitude_station_count",
    "locationsource": "location_source",
    "magsource": "magnitude_source",
}

# The 33 catalog columns, in stored order, with their Spark types.
CATALOG_COLUMNS: list[tuple[str, str]] = [
    ("id", "string"),
    ("time", "timestamp_ntz"),
    ("updated", "timestamp_ntz"),
    ("magnitude", "double"),
    ("magnitude_type", "string"),
    ("place", "string"),
    ("status", "string"),
    ("tsunami", "int"),
    ("significance", "bigint"),
    ("network", "string"),
    ("station_count", "bigint"),
    ("min_station_distance", "double"),
    ("rms_error", "double"),
    ("azimuthal_gap", "double"),
    ("magnitude_error", "double"),
    ("depth_error", "double"),
    ("magnitude_station_count", "bigint"),
    ("location_source", "string"),
    ("magnitude_source", "string"),
    ("types", "string"),
    ("ids", "string"),
    ("sources", "string"),
    ("event_type", "string"),
    ("longitude", "double"),
    ("latitude", "double"),
    ("depth_km", "double"),
    ("country", "string"),
    ("year", "int"),
    ("month", "int"),
    ("day", "int"),
    ("day_of_week", "string"),
    ("depth_flag", "string"),
    ("magflag", "string"),
]

CATALOG_NAMES = [name for name, _ in CATALOG_COLUMNS]

# Optional columns some questions need; they come from impact reports and the feed's alert.
IMPACT_COLUMNS: list[tuple[str, str]] = [
    ("casualties", "bigint"),
    ("economic_loss", "bigint"),
    ("alert_level", "string"),
]


def ddl(columns: list[tuple[str, str]]) -> str:
    """A DDL schema string such as 'id string, time bigint'."""
    return ", ".join(f"`{n}` {t}" for n, t in columns)


RAW_DDL = ddl(RAW_COLUMNS)
CATALOG_DDL = ddl(CATALOG_COLUMNS)

# Nested schema of one archived GeoJSON feature, as the feed sends it.
FEATURE_DDL = (
    "id string, type string, "
    "properties struct<mag: double, place: string, time: bigint, updated: bigint, felt: bigint, "
    "cdi: double, mmi: double, alert: string, status: string, tsunami: int, sig: bigint, net: string, "
    "code: string, ids: string, sources: string, types: string, nst: bigint, dmin: double, rms: double, "
    "gap: double, magType: string, type: string, title: string, magError: double, depthError: double, "
    "magNst: bigint, locationSource: string, magSource: string>, "
    "geometry struct<type: string, coordinates: array<double>>"
)
