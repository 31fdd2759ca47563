"""Session construction and the shared work folder.

Jobs that write tables place them under the folder the cluster names in
``spark.checkpoint.dir`` (a shared, fault-tolerant file system on a cluster),
unless the caller passes an explicit output folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "loadstar",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session configured for these jobs.

    Adaptive execution stays on so Spark coalesces small shuffles, splits skewed
    join partitions and converts joins to broadcast only after it has measured
    the build side at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
        # Checkpoint files this application wrote are removed once no
        # DataFrame refers to them any more.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared work folder, read from the session.

    Raises when none is configured: writing to a machine-local folder would
    lose data when an executor or the driver host goes away.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared work folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach, "
            "or pass an explicit output folder.")
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the shared work folder for one job run."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point Dataset checkpoints at the shared work folder if not already set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(spark)}/checkpoints")
