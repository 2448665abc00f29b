"""Spark session settings the jobs rely on, and the shared work folder.

The jobs are plain DataFrame programs; the settings below only make their
semantics explicit:

* ``spark.sql.mapKeyDedupPolicy=LAST_WIN`` - a later repeated label in a
  specification list replaces the earlier value, as a dict would.
* AQE with skew-join handling - lookup joins are converted to broadcast joins
  at run time when the measured side is small, and hot keys are split.
* ``spark.sql.session.timeZone=UTC`` - all timestamps in the tables are
  zone-less; pinning the zone keeps date arithmetic stable across clusters.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

JOB_CONF = {
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs depend on to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(app_name: str = "settlekit", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables that cut lineage, job progress logs and stream checkpoints
    live below it. The setting is read from the session. Only a single-process
    session without it gets a temporary folder; on a cluster executors on other
    hosts could not see one, so there the setting is required.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not re.match(r"local(\[|$)", context.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
        path = tempfile.mkdtemp(prefix="checkpoints-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path.rstrip("/")


def settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it back from the shared folder from then on; survives lost executors."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def local_fs_path(path: str) -> str:
    """Strip a ``file:`` scheme so small progress logs can use plain file I/O."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
