"""Streaming jobs that read logged feed responses as they arrive (in fetched_at order).

Each job keeps its progress and state in a checkpoint folder, writes through an exactly-once sink
(the Parquet file sink, or foreachBatch with an idempotent overwrite of the complete result), and
is drained with `availableNow`, so stopping and restarting at any point neither loses nor doubles
rows. State lives in the RocksDB state store, which spills to disk and scales with the key count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakecat.operators.catalog_ops import magnitude_revisions
from quakecat.operators.curate import curate_flat
from quakecat.schema import CATALOG_NAMES
from quakecat.sources import feed
from quakecat.functions.timecols import epoch_ms_to_ntz

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _prepare(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def response_stream(
    spark: SparkSession, source: str, files_per_batch: int | None = None, pattern: str | None = None
) -> DataFrame:
    """Logged responses arriving as Parquet files in the folder `source`, as a stream in arrival order.

    With `pattern`, only the table of that name in the folder: one file, or a folder of part files.
    """
    if pattern:
        # A table is one file or a folder of part files; the stream reads the folder that holds the files.
        whole = f"{source.rstrip('/')}/{pattern}"
        if any(not name.endswith(f"/{pattern}") for name in spark.read.parquet(whole).inputFiles()):
            source, pattern = whole, None
    batch_reader = spark.read
    reader = spark.readStream
    if pattern:
        batch_reader = batch_reader.option("pathGlobFilter", pattern)
        reader = reader.option("pathGlobFilter", pattern)
    reader = reader.schema(batch_reader.parquet(source).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _overwrite_sink(path: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def stream_feed_ingest(
    spark: SparkSession, source: str, root: str, files_per_batch: int | None = None, pattern: str | None = None
) -> DataFrame:
    """Keep every distinct (id, updated) version of the fed features once, and audit and
    quarantine every response; returns the stored versions (the 33 catalog columns)."""
    _prepare(spark)
    responses = response_stream(spark, source, files_per_batch, pattern)
    versions = curate_flat(feed.parse_feed_features(responses, keep=())).dropDuplicates(["id", "updated"])
    queries = [
        versions.writeStream.format("parquet").partitionBy("year")
        .option("path", f"{root}/catalog").option("checkpointLocation", f"{root}/_checkpoints/catalog")
        .trigger(availableNow=True).start(),
        feed.audit_responses(responses).writeStream.format("parquet")
        .option("path", f"{root}/audit").option("checkpointLocation", f"{root}/_checkpoints/audit")
        .trigger(availableNow=True).start(),
        feed.quarantine_bad_responses(responses).writeStream.format("parquet")
        .option("path", f"{root}/quarantine").option("checkpointLocation", f"{root}/_checkpoints/quarantine")
        .trigger(availableNow=True).start(),
    ]
    for q in queries:
        _run(q)
    return spark.read.schema(versions.schema).parquet(f"{root}/catalog").select(*CATALOG_NAMES)


def stream_daily_counts(
    spark: SparkSession, source: str, root: str, files_per_batch: int | None = None, pattern: str | None = None
) -> DataFrame:
    """Distinct fed event ids per UTC date of event time, kept current as responses arrive."""
    _prepare(spark)
    feats = feed.parse_feed_features(response_stream(spark, source, files_per_batch, pattern), keep=())
    keyed = feats.where(F.col("id").isNotNull() & F.col("time").isNotNull()).select(
        "id", F.to_date(epoch_ms_to_ntz(F.col("time"))).alias("event_date")
    )
    counts = keyed.dropDuplicates(["id", "event_date"]).groupBy("event_date").agg(F.count(F.lit(1)).alias("events"))
    out = f"{root}/daily_counts"
    _run(
        counts.writeStream.outputMode("complete").foreachBatch(_overwrite_sink(out))
        .option("checkpointLocation", f"{root}/_checkpoints/daily_counts").trigger(availableNow=True).start()
    )
    return spark.read.parquet(out)


def stream_significant_alerts(
    spark: SparkSession,
    source: str,
    root: str,
    min_magnitude: float = 6.0,
    files_per_batch: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """One alert per event id: the first response (by fetched_at) holding a version at or above
    `min_magnitude`, with the greatest such magnitude at that time and the least request_id."""
    _prepare(spark)
    feats = feed.parse_feed_features(response_stream(spark, source, files_per_batch, pattern), keep=("request_id", "fetched_at"))
    hits = feats.where(F.col("id").isNotNull() & (F.col("mag") >= min_magnitude))
    first = hits.groupBy("id").agg(
        F.min(F.struct("fetched_at", (-F.col("mag")).alias("neg_mag"))).alias("first"),
        F.min(F.struct("fetched_at", "request_id")).alias("first_request"),
    )
    alerts = first.select(
        "id",
        F.col("first.fetched_at").alias("alerted_at"),
        (-F.col("first.neg_mag")).alias("magnitude"),
        F.col("first_request.request_id").alias("request_id"),
    )
    out = f"{root}/alerts"
    _run(
        alerts.writeStream.outputMode("complete").foreachBatch(_overwrite_sink(out))
        .option("checkpointLocation", f"{root}/_checkpoints/alerts").trigger(availableNow=True).start()
    )
    return spark.read.parquet(out)


def stream_magnitude_revisions(
    spark: SparkSession,
    source: str,
    catalog: DataFrame,
    root: str,
    min_change: float = 0.3,
    files_per_batch: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Versions whose magnitude moved by at least `min_change` from the id's previous version.

    The stream stores each fed (id, updated, magnitude) version once (exactly-once file sink with
    de-duplication state); the report is computed over the catalog's versions and the stored fed
    ones, so it does not depend on arrival order, batch sizes or restarts.
    """
    _prepare(spark)
    fed = curate_flat(feed.parse_feed_features(response_stream(spark, source, files_per_batch, pattern), keep=()))
    fed_versions = (
        fed.where(F.col("updated").isNotNull()).select("id", "updated", "magnitude").dropDuplicates(["id", "updated"])
    )
    path = f"{root}/fed_versions"
    _run(
        fed_versions.writeStream.format("parquet").option("path", path)
        .option("checkpointLocation", f"{root}/_checkpoints/fed_versions").trigger(availableNow=True).start()
    )
    known = catalog.where(F.col("updated").isNotNull()).select("id", "updated", "magnitude")
    return magnitude_revisions(known.unionByName(spark.read.schema(fed_versions.schema).parquet(path)), min_change)
