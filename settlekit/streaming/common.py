"""Shared pieces of the streaming jobs: file sources and idempotent table sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from settlekit.sources.partitioned import ProgressLog, delete_staged


def file_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Parquet files arriving under ``source`` as a stream, oldest files first.

    Upstream writes each arrival (a set of sheets, a day of settlements...) as
    files of its own; a micro-batch takes ``files_per_batch`` of them.
    """
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(source))


def each_batch_once(spark: SparkSession, log: ProgressLog, checkpoint: str, apply: Callable[[DataFrame, str], None],
                    copied: bool = True):
    """foreachBatch body that calls ``apply(batch, name)`` and records the batch, so that a replay is skipped.

    Batch numbers restart with a new checkpoint, so they count per stream: the
    id that Spark writes into the checkpoint is part of what is recorded and of
    ``name``. The batch is computed and written once, however often ``apply`` reads it.
    Without ``copied`` each use reads the arrived files again, which is cheaper
    where ``apply`` needs few of their columns.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        stream = spark.read.json(f"{checkpoint}/metadata").first()["id"]
        if log.reached(stream, batch_id):
            return
        name = f"{stream}-{batch_id:09d}"
        if not copied:
            apply(batch, name)
            log.add(stream, batch_id)
            return
        copy = f"{log.path}_batches/{name}"
        batch.write.mode("overwrite").parquet(copy)
        apply(spark.read.schema(batch.schema).parquet(copy), name)
        log.add(stream, batch_id)
        delete_staged(spark, copy)
    return run


def run_to_end(query: StreamingQuery) -> None:
    """Block until an available-now query has consumed all input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
