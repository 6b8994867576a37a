"""The raw feature archive: Parquet or JSON (JSON Lines, or one indented array with multiline)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakecat.schema import FEATURE_DDL, RAW_COLUMNS
from quakecat.sources.feed import FEED_AUDIT_SQL, feature_values, features_as_json, parse_feature
from quakecat.sources.files import path_exists


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Archived features stored as Parquet (the nested feature schema)."""
    return spark.read.parquet(path)


def write_archive(features: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Save features as JSON Lines, replacing the previous archive; splittable on read."""
    features.write.mode(mode).option("compression", "gzip").json(path)


def read_archive(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Load archived features with the declared feature schema (no inference pass).

    `multiline=True` reads one indented JSON array of features per file.
    """
    return spark.read.schema(FEATURE_DDL).option("multiLine", multiline).json(path)


def flat_features(lines: DataFrame) -> DataFrame:
    """The 26 raw columns of features given as JSON texts in the column `value`, with numbers sent as strings read as numbers."""
    return lines.select(parse_feature(F.col("value")).alias("f")).select(*feature_values(F.col("f"))[:-1])


def read_archive_flat(spark: SparkSession, path: str) -> DataFrame:
    """The 26 raw columns of every feature in a JSON Lines archive."""
    return flat_features(spark.read.text(path))


def replace_archive(lines: DataFrame, root: str) -> None:
    """Make JSON texts in the column `value` the whole archive at `root`, as JSON Lines.

    The lines go into a new folder, which is recorded as the archive when it is complete. Until then, and
    after a stop, readers see the archive before it.
    """
    folder = uuid.uuid4().hex
    lines.select("value").write.option("compression", "gzip").text(f"{root}/lines/{folder}")
    record = lines.sparkSession.range(1).select(F.current_timestamp().alias("written_at"), F.lit(folder).alias("folder"))
    record.coalesce(1).write.mode("append").parquet(f"{root}/written")


def read_replaced_archive(spark: SparkSession, root: str) -> DataFrame:
    """The 26 raw columns of every feature in the archive that replace_archive() wrote last."""
    if not path_exists(spark, f"{root}/written"):
        return flat_features(spark.createDataFrame([], "value string"))
    newest = spark.read.parquet(f"{root}/written").agg(F.max_by("folder", "written_at")).first()[0]
    return read_archive_flat(spark, f"{root}/lines/{newest}")


def rebuild_from_archive(spark: SparkSession, responses: DataFrame, root: str) -> DataFrame:
    """Archive all features of readable responses whole, then read their raw columns from the archive alone."""
    replace_archive(features_as_json(responses), root)
    return read_replaced_archive(spark, root)


def _rebuilt_sql() -> str:
    columns = ["json_extract_string(f, '$.id') AS id"]
    for name, typ in RAW_COLUMNS[1:23]:
        text = f"json_extract_string(f, '$.properties.{name}')"
        columns.append(f"{text if typ == 'string' else f'TRY_CAST({text} AS {typ})'} AS {name}")
    columns += [f"TRY_CAST(json_extract_string(f, '$.geometry.coordinates[{n}]') AS DOUBLE) AS {name}" for n, (name, _) in enumerate(RAW_COLUMNS[23:])]
    return f"""
WITH audited AS ({FEED_AUDIT_SQL}), features AS (SELECT unnest(json_extract(body, '$.features[*]')) AS f
  FROM feed_responses JOIN audited a USING (request_id) WHERE a.status = 'ok')
SELECT {", ".join(columns)} FROM features
"""


# Reference SQL (DuckDB): the raw columns straight from the responses.
REBUILT_FEATURES_SQL = _rebuilt_sql()
