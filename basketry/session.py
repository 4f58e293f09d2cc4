"""Session settings and the shared storage folder for stored tables and checkpoints."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

# Settings the library's jobs are tuned for; a cluster's own values win where set.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session for scripts and tests; clusters pass their own builder settings."""
    builder = SparkSession.builder.master(master).appName("basketry")
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def store_root(spark: SparkSession) -> str:
    """The shared folder for stored models, tables and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``; failing that, the folder given
    to ``SparkContext.setCheckpointDir``; failing that, the SQL warehouse.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/") + "/basketry"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``checkpoint()`` at the shared folder if the session has none yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(store_root(spark) + "/_rdd_checkpoints")


def job_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Store folder of one job over one input folder; folders whose names look alike get their own."""
    slug = re.sub(r"[^A-Za-z0-9._-]+", "_", tables_dir.strip("/")) or "root"
    return f"{store_root(spark)}/{job}/{slug}-{hashlib.sha256(tables_dir.encode()).hexdigest()[:12]}"
