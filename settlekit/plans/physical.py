"""Distributed ordered numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlekit.session import settled


def ordered_row_number(df: DataFrame, group_cols: list[str], order_cols: list, out: str) -> DataFrame:
    """1-based row number within ``group_cols`` by ``order_cols`` (a total order), without
    funnelling a group through one task.

    Rows are range-partitioned and sorted by (group, order), and written once
    with their partition and place. A row's number is its place plus the number
    of rows of its group in earlier partitions. Rows and counts come from the
    same written copy: sorting again could cut the partitions elsewhere. The
    counts form a table of at most partitions + groups rows.
    """
    keys = [*group_cols, *order_cols]
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = settled(placed.withColumn("_part", F.spark_partition_id()).withColumn("_place", F.monotonically_increasing_id()))
    groups = [F.col(c) for c in group_cols]
    counts = placed.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_rows"), F.min("_place").alias("_first"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        F.col("_part").alias("_in"), *[F.col(c).alias(f"_of_{c}") for c in group_cols],
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    same = placed["_part"] == counts["_in"]
    for c in group_cols:
        same &= placed[c].eqNullSafe(counts[f"_of_{c}"])
    numbered = placed.join(counts, same).withColumn(out, (F.col("_place") + F.col("_shift")).cast("bigint"))
    return numbered.select(*df.columns, out)
