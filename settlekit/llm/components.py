"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.llm.lineage import settled


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in the link columns `a` and `b`.

    Every round moves each node onto its smallest neighbour and keeps only the
    links between different targets. With hash-valued node ids a round removes
    a fixed share of the nodes, so the number of rounds grows with the
    logarithm of the largest component. Nothing is gathered on the driver.

    The links are cached while a round uses them, because Spark then plans with
    their real size. Estimates of joins multiply from round to round otherwise,
    until planning takes longer than the work.
    """
    links = settled(links.where("a <> b").select("a", "b").distinct()).persist()
    links.count()
    placed = None
    while True:
        ends = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        hop = settled(ends.groupBy(F.col("e.a").alias("node")).agg(F.least(F.min("e.b"), F.col("e.a")).alias("to")))
        if placed is None:
            placed = hop.withColumnRenamed("to", "component")
        else:
            step = hop.select(F.col("node").alias("component"), "to")
            placed = settled(placed.join(step, "component", "left").select("node", F.coalesce("to", "component").alias("component")))
        fewer = settled(
            links.join(hop.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(hop.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        ).persist()
        links.unpersist()
        links = fewer
        if not links.count():
            links.unpersist()
            return placed
