"""Session settings and the shared working folder for results and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins, coalesces
# small shuffle partitions and splits skewed ones at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Stream state lives in RocksDB on executor disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "logscope", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, val in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, val)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (to a distributed file system); results,
    stream checkpoints and replay inputs live under it so any executor can
    read them after another is lost. Only a local session without the
    setting gets a fresh temporary folder, which every job of that session
    then shares.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running on a cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="logscope-"))
    return context.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the checkpoint root private to this application run.

    Jobs of the same run share it; a new run never touches an earlier one's.
    """
    app = spark.sparkContext.applicationId
    return "/".join([checkpoint_root(spark), "logscope", app, *parts])


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under this run's folder."""
    return run_folder(spark, *parts, uuid.uuid4().hex[:12])
