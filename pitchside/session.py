"""Session settings and the shared storage folder used for stored tables."""

from __future__ import annotations

import logging
import tempfile

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings the jobs are tuned for.  Adaptive execution coalesces small shuffle
# partitions, turns joins with a small runtime side into broadcast joins and
# splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
}


def build_session(master: str | None = None, app_name: str = "pitchside", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """Folder for stored tables, models and stream checkpoints.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``.
    When a local session names none, a fresh folder is created and set as its
    checkpoint folder, so later calls agree; on a cluster that is an error.  Either way
    the context's checkpoint folder is set, so ``checkpoint()`` works.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="pitchside-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the storage root for one run of a job."""
    import uuid

    return f"{storage_root(spark)}/{purpose}/{uuid.uuid4().hex}"
