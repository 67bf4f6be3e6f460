"""Session helpers: recommended settings and the shared folder for job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins from runtime sizes
# (broadcasting a side only when it is measured small) and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


# Settings for a large cluster reading a very large archive (a starting point, per job):
# many initial shuffle partitions that adaptive execution coalesces to ~256 MB each; file
# splits of 256 MB; a RocksDB state store so streaming de-duplication state can exceed memory;
# broadcast joins only below 64 MB measured at run time.
CLUSTER_CONF = {
    **RECOMMENDED_CONF,
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str = "local[*]", app_name: str = "probelake", **extra: str) -> SparkSession:
    """Start or reuse a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
    for k, v in {**RECOMMENDED_CONF, **extra}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, manifests and streaming checkpoints under it, so every
    executor sees them and a lost executor loses nothing. When the setting is missing on
    a local master (tests, notebooks) a fresh folder is created and set; on a cluster a
    missing setting is an error, since a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="probelake-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, name: str, target: str | None = None) -> str:
    """The output folder of a run of the job ``name``: ``target``, or a new one under the work folder."""
    base = work_dir(spark)
    return (target or f"{base.rstrip('/')}/{name}/run-{uuid.uuid4().hex}").rstrip("/")
