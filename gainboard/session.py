"""Session defaults and shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for report text, adaptive
# execution for partition coalescing, skewed-join splitting and runtime
# broadcast decisions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "gainboard",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (executor disk) unless the session chose a store.

    The boards keep one state entry per document id or per series with no
    watermark, so state grows with the data; RocksDB holds it off the JVM
    heap and checkpoints it incrementally.  A query restarted from an
    existing checkpoint keeps the store it was started with.
    """
    if spark.conf.get(STATE_STORE_KEY, None) is None:
        spark.conf.set(STATE_STORE_KEY, DISK_STATE_STORE)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for lineage cuts and job outputs.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh folder of its own;
    on a cluster the setting is required, since a machine-local folder is
    not visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="gainboard-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared root, one per job run."""
    return f"{shared_root(spark)}/gainboard/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The file-system path behind ``path`` when it is local, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)
