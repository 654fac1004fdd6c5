"""Session settings and the shared scratch folder.

``build_session`` is a convenience for scripts and tests; library functions
always accept the caller's session as it is and never change its settings,
except that ``scratch_root`` names a checkpoint folder when the session has none.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit this workload on any cluster size: adaptive execution
# re-plans joins from runtime sizes (broadcasting only what is measured small),
# splits skewed shuffle partitions and coalesces tiny ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "storeweek", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, naming a fresh local one only when unset.

    On a cluster ``spark.checkpoint.dir`` names shared storage that every
    executor can reach; without it a RuntimeError is raised there. A local folder
    is only chosen for single-machine runs such as tests.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        current = tempfile.mkdtemp(prefix="storeweek-ckpt-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint folder for one run's outputs."""
    return f"{checkpoint_dir(spark)}/storeweek/{purpose}-{uuid.uuid4().hex[:12]}"
