"""Session helpers: a tuned SparkSession and the shared folder for durable state."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package assumes: UTC timestamps, adaptive query
# execution (runtime broadcast decisions, partition coalescing, skew-join
# splitting), streaming state kept in RocksDB on local disk rather than on the
# JVM heap (the revision-id deduplication state grows with the feed), and no
# web UI.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tailcat", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def durable_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    On a single machine without that setting it is a folder in the SQL warehouse. On
    a cluster the setting is required, as the warehouse may be a local folder there.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the Spark driver and all executors share")
    path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_tailcat_state"
    spark.conf.set("spark.checkpoint.dir", path)
    sc.setCheckpointDir(path)
    return path


def table_path(spark: SparkSession, name: str, source: str | None = None, run_scoped: bool = False) -> str:
    """Location of a table the package writes, inside the shared folder.

    ``source`` (usually the input folder) gives every input its own sub-folder,
    so results derived from different inputs never overwrite each other while a
    rerun on the same input replaces its own table. ``run_scoped`` gives a
    fresh sub-folder per call instead.
    """
    base = f"{durable_dir(spark)}/tables/{name}"
    if source is not None:
        base = f"{base}/{hashlib.sha1(source.encode('utf-8')).hexdigest()[:16]}"
    return f"{base}/{uuid.uuid4().hex}" if run_scoped else base
