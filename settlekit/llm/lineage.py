"""Cutting the lineage of intermediate results that are used more than once."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame

from settlekit.session import shared_dir


def settled(df: DataFrame) -> DataFrame:
    """Compute `df` once and read it back from the shared checkpoint folder from then on.

    The copy survives lost executors. Only a single-process session without a
    `spark.checkpoint.dir` gets a temporary folder of its own.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not configured and re.match(r"local(\[|$)", context.master):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    else:
        shared_dir(spark)
    return df.checkpoint()
