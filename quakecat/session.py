"""Session settings and the shared working folder for checkpoints and job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job here benefits from: adaptive execution (runtime broadcast conversion behind a
# measured size, partition coalescing, skew-join splitting) and UTC for the few instant columns.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app: str = "quakecat", **conf: str) -> SparkSession:
    """A session with the recommended settings (tests and local runs; clusters bring their own)."""
    builder = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    When the setting is absent, a local-mode session gets a fresh temporary folder; a cluster session
    must name a shared folder, because executors on other machines cannot see a local one.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="quakecat-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/quakecat/{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared checkpoint folder and cut its lineage (survives lost executors)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
