"""The first settlement line of every order and order item, kept from one fee audit to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlekit.operators.audit import pick_one, settlement_lines
from settlekit.session import settled
from settlekit.sources.partitioned import PartitionedTable

FIRST_LINES = (T.StructType().add("bucket", "integer").add("store_id", "string").add("key", "string").add("payment_id", "long")
               .add("shipping_fee", "decimal(18,2)").add("handling_fee", "double").add("pay_zone", "string"))
SEEN = T.StructType().add("payment_id", "long")
SETTLED_KEYS = ("order_id", "order_item_id")


class FirstSettlements:
    """Tables of the settlement line with the smallest payment_id per store and order, and per store and item.

    Audits charge an order by its first line with details. A load parses only
    the lines that no earlier load has seen and merges them by key, so lines
    may come in any order and a load that was cut short can be repeated. Lines
    are taken as final: a payment_id that was seen is not read again. The
    tables are split by a hash of the key into ``buckets``, which stays the same for a path.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 256):
        self.buckets = buckets
        self.tables = {key: PartitionedTable(spark, f"{path}/{key}", FIRST_LINES, "bucket") for key in SETTLED_KEYS}
        self.seen_path = f"{path}/seen"
        self.spark = spark

    def _unseen(self, payments: DataFrame) -> DataFrame:
        """New lines. The ids are compared first; the wide details are then read from the first new day on."""
        self.spark.createDataFrame([], SEEN).write.mode("append").parquet(self.seen_path)
        seen = self.spark.read.schema(SEEN).parquet(self.seen_path)
        ids = settled(payments.select("payment_id", "settled_at").join(seen, "payment_id", "left_anti"))
        start = F.lit(ids.agg(F.min("settled_at")).first()[0]).cast("timestamp_ntz")
        from_start = F.col("settled_at").isNull() | (F.col("settled_at") >= start)
        return payments.where(from_start).join(ids.select("payment_id"), "payment_id", "left_semi")

    def load(self, payments: DataFrame) -> int:
        """Take in the lines not seen yet; returns their number."""
        new = settled(self._unseen(payments))
        count = new.count()
        if count:
            for key, table in self.tables.items():
                bucket = F.pmod(F.xxhash64("store_id", "key"), F.lit(self.buckets)).cast("int")
                lines = settled(pick_one(settlement_lines(new, key).withColumn("bucket", bucket), ["bucket", "store_id", "key"], F.col("payment_id")))
                merged = table.partitions_of(lines).unionByName(lines)
                table.replace_partitions(pick_one(merged, ["bucket", "store_id", "key"], F.col("payment_id")), lines)
            new.select("payment_id").write.mode("append").parquet(self.seen_path)
        return count

    def read(self) -> dict[str, DataFrame]:
        """The kept lines by the kind of key, as ``AuditInputs.first_lines`` takes them."""
        return {key: table.read().drop("bucket") for key, table in self.tables.items()}
