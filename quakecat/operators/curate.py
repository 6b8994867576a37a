"""Flatten nested GeoJSON features and curate them into the 33-column catalog.

Everything here is a narrow projection: no shuffle, fused into one whole-stage-codegen stage with
the Parquet scan, and nested-schema pruning keeps unused feature fields out of the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakecat.functions.places import extract_country
from quakecat.functions.timecols import epoch_ms_to_ntz
from quakecat.schema import (
    CATALOG_COLUMNS,
    NUMERIC_FILL_COLUMNS,
    RAW_COLUMNS,
    RENAMES,
    TEXT_FILL_COLUMNS,
    TEXT_FILL_VALUE,
)

PROPERTY_COLUMNS = RAW_COLUMNS[1:23]
COORDINATE_COLUMNS = RAW_COLUMNS[23:]


def flatten_features(features: DataFrame, keep_alert: bool = False) -> DataFrame:
    """The 26 raw columns of each feature: id, 22 properties and the three coordinates.

    A null `properties` or `geometry`, or a coordinate list that is too short, gives nulls. Nothing
    is filled or converted. With `keep_alert`, the feed's `alert` property is kept as `alert`.
    """
    cols: list[Column] = [F.col("id").cast("string").alias("id")]
    cols += [F.col("properties").getField(name).cast(typ).alias(name) for name, typ in PROPERTY_COLUMNS]
    coords = F.col("geometry").getField("coordinates")
    cols += [F.get(coords, i).cast(typ).alias(name) for i, (name, typ) in enumerate(COORDINATE_COLUMNS)]
    if keep_alert:
        cols.append(F.col("properties").getField("alert").cast("string").alias("alert"))
    return features.select(*cols)


def fill_numeric(df: DataFrame, cols: list[str] = NUMERIC_FILL_COLUMNS, value: float = 0) -> DataFrame:
    """Null (and NaN) becomes `value` in the given numeric columns."""
    return df.fillna(value, subset=cols)


def fill_text(df: DataFrame, cols: list[str] = TEXT_FILL_COLUMNS, value: str = TEXT_FILL_VALUE) -> DataFrame:
    """Null becomes `value` in the given text columns."""
    return df.fillna(value, subset=cols)


def coerce_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Turn values that do not parse as numbers into nulls (opt-in; not part of `curate`)."""
    return df.withColumns({c: F.col(c).try_cast("double") for c in cols})


def normalize_names(df: DataFrame) -> DataFrame:
    """Lower-case column names and turn spaces into underscores."""
    return df.toDF(*[c.lower().replace(" ", "_") for c in df.columns])


def depth_flag(depth: Column, threshold: float = 70) -> Column:
    """'shallow' below the threshold, else 'deep'; null for a null depth."""
    return F.when(depth.isNull(), F.lit(None)).when(depth < threshold, "shallow").otherwise("deep")


def magnitude_flag(magnitude: Column, threshold: float = 6.0) -> Column:
    """'destructive' at or above the threshold, else 'strong'; null for a null magnitude."""
    return F.when(magnitude.isNull(), F.lit(None)).when(magnitude >= threshold, "destructive").otherwise("strong")


def curate_flat(flat: DataFrame, fill_nulls: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """Clean and derive the 33 catalog columns from the 26 raw ones.

    Times become zone-less UTC timestamps; with `fill_nulls` the twelve numeric columns get 0 and
    the ten text columns 'unknown'; then country, calendar parts and the depth and magnitude flags
    are derived and the columns take their catalog names. Columns named in `extra` are carried
    through unchanged after the 33.
    """
    df = flat
    if fill_nulls:
        df = fill_text(fill_numeric(df))
    df = normalize_names(df)
    time = epoch_ms_to_ntz("time")
    derived = df.select(
        *[F.col(c) for c in df.columns if c not in ("time", "updated")],
        time.alias("time"),
        epoch_ms_to_ntz("updated").alias("updated"),
    )
    derived = derived.withColumnsRenamed(RENAMES)
    t = F.col("time")
    derived = derived.withColumns(
        {
            "country": extract_country(F.col("place")),
            "year": F.year(t),
            "month": F.month(t),
            "day": F.dayofmonth(t),
            "day_of_week": F.date_format(t, "EEEE"),
            "depth_flag": depth_flag(F.col("depth_km")),
            "magflag": magnitude_flag(F.col("magnitude")),
        }
    )
    return derived.select(*[F.col(n).cast(t_).alias(n) for n, t_ in CATALOG_COLUMNS], *[F.col(c.lower()) for c in extra])


def curate(features: DataFrame, fill_nulls: bool = True, keep_alert: bool = False) -> DataFrame:
    """The whole cleaning pipeline from nested features to the catalog (plus `alert` if asked)."""
    flat = flatten_features(features, keep_alert=keep_alert)
    return curate_flat(flat, fill_nulls=fill_nulls, extra=("alert",) if keep_alert else ())


# Reference SQL (DuckDB) for the raw flat frame over the archived features table.
FLAT_FEATURES_SQL = """
SELECT id,
  properties.time AS time, properties.updated AS updated, properties.mag AS mag,
  properties.magType AS magType, properties.place AS place, properties.status AS status,
  CAST(properties.tsunami AS INTEGER) AS tsunami, properties.sig AS sig, properties.net AS net,
  properties.nst AS nst, properties.dmin AS dmin, properties.rms AS rms, properties.gap AS gap,
  properties.magError AS magError, properties.depthError AS depthError, properties.magNst AS magNst,
  properties.locationSource AS locationSource, properties.magSource AS magSource,
  properties.types AS types, properties.ids AS ids, properties.sources AS sources,
  properties.type AS type,
  geometry.coordinates[1] AS longitude, geometry.coordinates[2] AS latitude,
  geometry.coordinates[3] AS depth_km, properties.alert AS alert
FROM quake_features
"""

# Regex of the country suffix for RE2-based engines: Java's Unicode white space spelled out.
_COUNTRY_RE2 = r",[\s\x{0B}\x{85}\p{Z}]*([^,]+)$"


def _num(col: str) -> str:
    return f"coalesce(CASE WHEN isnan({col}) THEN NULL ELSE {col} END, 0)"


def _curated_sql(fill: bool) -> str:
    def num(c: str) -> str:
        return _num(c) if fill else c

    def num_int(c: str) -> str:
        return f"coalesce({c}, 0)" if fill else c

    def txt(c: str) -> str:
        return f"coalesce({c}, 'unknown')" if fill else c

    depth = num("depth_km")
    mag = num("mag")
    return f"""
SELECT id,
  epoch_ms(time) AS time, epoch_ms(updated) AS updated,
  {mag} AS magnitude, {txt('magType')} AS magnitude_type, {txt('place')} AS place,
  {txt('status')} AS status, tsunami, {num_int('sig')} AS significance, {txt('net')} AS network,
  {num_int('nst')} AS station_count, {num('dmin')} AS min_station_distance, {num('rms')} AS rms_error,
  {num('gap')} AS azimuthal_gap, {num('magError')} AS magnitude_error, {num('depthError')} AS depth_error,
  {num_int('magNst')} AS magnitude_station_count, {txt('locationSource')} AS location_source,
  {txt('magSource')} AS magnitude_source, {txt('types')} AS types, {txt('ids')} AS ids,
  {txt('sources')} AS sources, {txt('type')} AS event_type,
  {num('longitude')} AS longitude, {num('latitude')} AS latitude, {depth} AS depth_km,
  nullif(regexp_extract({txt('place')}, '{_COUNTRY_RE2}', 1), '') AS country,
  CAST(year(epoch_ms(time)) AS INTEGER) AS year, CAST(month(epoch_ms(time)) AS INTEGER) AS month,
  CAST(day(epoch_ms(time)) AS INTEGER) AS day, dayname(epoch_ms(time)) AS day_of_week,
  CASE WHEN {depth} IS NULL THEN NULL WHEN {depth} < 70 THEN 'shallow' ELSE 'deep' END AS depth_flag,
  CASE WHEN {mag} IS NULL THEN NULL WHEN {mag} >= 6.0 THEN 'destructive' ELSE 'strong' END AS magflag,
  alert
FROM flat
"""


# Reference SQL (DuckDB) for the filled catalog, as a CTE prefix named `catalog`.
CATALOG_CTE_SQL = f"WITH flat AS ({FLAT_FEATURES_SQL}), catalog AS ({_curated_sql(True)})"
CURATED_CATALOG_SQL = CATALOG_CTE_SQL + " SELECT * EXCLUDE (alert) FROM catalog"
UNFILLED_CATALOG_SQL = f"WITH flat AS ({FLAT_FEATURES_SQL}), unfilled AS ({_curated_sql(False)}) SELECT * EXCLUDE (alert) FROM unfilled"
FLATTENED_FEATURES_SQL = f"WITH flat AS ({FLAT_FEATURES_SQL}) SELECT * EXCLUDE (alert) FROM flat"
