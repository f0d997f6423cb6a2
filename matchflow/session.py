"""Session construction and shared storage locations."""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import SparkSession

# Settings every matchflow job relies on: UTC timestamps, adaptive execution
# (runtime coalescing and skew-join splitting), Arrow for pandas UDFs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "matchflow",
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the matchflow defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs cut lineage and stage intermediate tables here, never in a
    machine-local temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "checkpoints and staged tables")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/matchflow/{name}-{uuid.uuid4().hex[:12]}"


def kept_path(spark: SparkSession, base: str, name: str) -> str:
    """Where jobs over the input folder ``base`` keep the table or models ``name`` for later jobs.

    The setting ``spark.matchflow.tables`` names a shared folder that outlives the application.
    Without it they lie with the application's checkpoints, and only its own jobs reuse them.
    """
    root = spark.conf.get("spark.matchflow.tables", None) or f"{checkpoint_root(spark)}/matchflow/kept"
    return f"{root.rstrip('/')}/{zlib.crc32(base.rstrip('/').encode()):08x}/{name}"
