"""Session settings the jobs are tuned for, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for large inputs: adaptive execution re-plans joins and coalesces
# small partitions at run time, and splits skewed join partitions (a handful
# of home addresses and the terminal stop carry a large share of all rows).
TUNED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above and the UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName("railreach")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in {**TUNED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables (``spark.checkpoint.dir``).

    Only a local-mode session without the setting (a test or a laptop run) gets a fresh folder of its own;
    on a cluster the setting must name a folder every executor can reach.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="railreach-"))
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        # A session built on an already running context can carry the setting without the context having
        # it; DataFrame.checkpoint() reads it from the context.
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/railreach/{job}/{uuid.uuid4().hex}"
