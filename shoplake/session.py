"""Session helpers: where jobs keep their tables and recommended settings."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings that suit these jobs on any cluster size. Adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions (one product sits on many lines)
# and turns a join into a broadcast only after measuring the small side.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "snappy",
    # Streaming state (the current header of every cart) can be as large as the carts;
    # RocksDB keeps it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Batch jobs need no web UI; pass spark.ui.enabled="true" to build_session to get one.
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "shoplake", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables, checkpoints and stream state.

    It is the cluster's ``spark.checkpoint.dir``. When that is unset, a local session gets a
    fresh temporary folder, set as the checkpoint folder; on a cluster, whose machines do not
    share such a folder, this is an error.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    folder = tempfile.mkdtemp(prefix="shoplake-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def lake_root(spark: SparkSession, source_root: str) -> str:
    """A stable folder, under the work folder, for the lake built from ``source_root``.

    Rerunning a job on the same source reuses (and replaces) the same tables.
    """
    return f"{work_dir(spark)}/shoplake/{short_hash(source_root)}"


def short_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]
