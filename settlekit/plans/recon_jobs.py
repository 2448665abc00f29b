"""Reconciliation jobs over a folder of tables.

Each job takes the Spark session and the folder holding the tables and
returns the classified DataFrame; ``write_*`` variants also persist the three
problem reports from a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlekit.functions.dates import DEFAULT_FROM, DEFAULT_TO
from settlekit.functions.nulls import null_safe_key
from settlekit.operators import recon
from settlekit.session import new_run_dir, settled
from settlekit.sources.partitioned import PartitionedTable, ProgressLog
from settlekit.sources.tables import Tables


def flipkart_statement_recon(spark: SparkSession, base_dir: str, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    t = Tables(spark, base_dir)
    return recon.flipkart_recon(t.fk_sales_report, t.ledger_sales, t.seller_channels, date_from, date_to)


LEDGER_SUMS = (T.StructType().add("bucket", "integer").add("tenant_id", "long").add("nk", "string")
               .add("amount", "decimal(28,2)").add("rows", "long"))
STATEMENT_SUMS = T.StructType([*LEDGER_SUMS.fields]).add("store_id", "string").add("event_sub_type", "string").add(
    "upload_id", "long").add("piece", "string")
ITEM_RESULTS = (T.StructType().add("bucket", "integer").add("tenant_id", "long").add("order_item_id", "string")
                .add("statement_amount", "decimal(18,2)").add("ledger_amount", "decimal(18,2)")
                .add("difference", "decimal(18,2)").add("recon_class", "string"))


class RunningStatementRecon:
    """The sales-report reconciliation as a table that arriving report lines keep current.

    Below ``path`` lie the ledger's sums per item, the statement's sums per item
    and the result, all split by a hash of the item key. A load opens only the
    buckets of the items it brings and computes only these items again.
    Sums of an upload that a later one replaces are dropped, so what is kept
    grows with the items, not with the uploads. Sums carry the name of the
    piece they came with: loading a piece again after a stop counts nothing twice.

    ``buckets`` is fixed when the tables are first written. More of them mean
    fewer rows to read and write for a small load; a large bucket is shared by several tasks.
    """

    def __init__(self, spark: SparkSession, path: str, ledger: DataFrame, channels: DataFrame,
                 date_from=DEFAULT_FROM, date_to=DEFAULT_TO, buckets: int = 1024):
        self.buckets = buckets
        self.ledger = PartitionedTable(spark, f"{path}/ledger", LEDGER_SUMS, "bucket")
        self.statement = PartitionedTable(spark, f"{path}/statement", STATEMENT_SUMS, "bucket")
        self.results = PartitionedTable(spark, f"{path}/results", ITEM_RESULTS, "bucket")
        log = ProgressLog(spark, f"{path}/progress")
        first = {tag for tag in log.tags() if tag.startswith("buckets:")}
        if first and first != {f"buckets:{buckets}"}:
            raise ValueError(f"the tables at {path} were written with {first}, not with {buckets} buckets")
        if not first:
            lines = recon.flipkart_ledger_lines(ledger, channels, date_from, date_to)
            sums = lines.groupBy("tenant_id", "nk").agg(F.sum("amount").alias("amount"), F.sum("rows").alias("rows"))
            self.ledger.create(self._placed(sums))
            self.statement.create(spark.createDataFrame([], STATEMENT_SUMS))
            self.results.create(self._reconciled(self.statement.read(), self.ledger.read()))
            log.add(f"buckets:{buckets}")

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Rows with the bucket of their item key."""
        return rows.withColumn("bucket", F.pmod(F.xxhash64("nk"), F.lit(self.buckets)).cast("int"))

    def _reconciled(self, statement: DataFrame, ledger: DataFrame) -> DataFrame:
        rows = recon.flipkart_recon_from_lines(statement, ledger)
        return self._placed(rows.withColumn("nk", null_safe_key(F.col("order_item_id")))).drop("nk")

    def load(self, report: DataFrame, piece: str) -> None:
        """Take in report lines; ``piece`` names them, so that a repeated load replaces its own sums."""
        sums = recon.flipkart_statement_lines(report).groupBy("tenant_id", "store_id", "nk", "event_sub_type", "upload_id").agg(
            F.sum("amount").cast("decimal(28,2)").alias("amount"), F.count(F.lit(1)).alias("rows"))
        new = settled(self._placed(sums.withColumn("piece", F.lit(piece))))
        items = new.select("bucket", "nk").distinct()
        before = self.statement.partitions_of(new).where(F.col("piece") != piece)
        self.statement.replace_partitions(recon.latest_uploads(before.unionByName(new)), new)

        changed = self._reconciled(self.statement.partitions_of(new).join(items, ["bucket", "nk"], "left_semi"),
                                   self.ledger.partitions_of(new).join(items, ["bucket", "nk"], "left_semi"))
        others = self.results.partitions_of(new).withColumn("nk", null_safe_key(F.col("order_item_id"))).join(
            items, ["bucket", "nk"], "left_anti").drop("nk")
        self.results.replace_partitions(others.unionByName(changed), new)

    def read(self) -> DataFrame:
        return self.results.read().drop("bucket")


def amazon_statement_recon(spark: SparkSession, base_dir: str, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    t = Tables(spark, base_dir)
    return recon.amazon_recon(t.amz_tax_report, t.ledger_sales, t.seller_channels, date_from, date_to)


def paytm_statement_recon(spark: SparkSession, base_dir: str, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    t = Tables(spark, base_dir)
    return recon.paytm_recon(t.paytm_orders, t.ledger_sales, t.seller_channels, date_from, date_to)


def recon_store_summary(spark: SparkSession, base_dir: str, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    return recon.store_summary(flipkart_statement_recon(spark, base_dir, date_from, date_to))


def all_marketplace_problems(spark: SparkSession, base_dir: str, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    """Non-equal rows of the three reconciliations in one table."""
    fk = flipkart_statement_recon(spark, base_dir, date_from, date_to).select(
        F.lit("flipkart").alias("marketplace"), "tenant_id", F.lit(None).cast("string").alias("report_type"),
        F.col("order_item_id").alias("key"), "statement_amount", "ledger_amount", "difference", "recon_class")
    az = amazon_statement_recon(spark, base_dir, date_from, date_to).select(
        F.lit("amazon").alias("marketplace"), "tenant_id", "report_type",
        F.col("invoice_number").alias("key"), "statement_amount", "ledger_amount", "difference", "recon_class")
    pt = paytm_statement_recon(spark, base_dir, date_from, date_to).select(
        F.lit("paytm").alias("marketplace"), "tenant_id", F.lit(None).cast("string").alias("report_type"),
        F.col("order_id").alias("key"), "statement_amount", "ledger_amount", "difference", "recon_class")
    return fk.unionByName(az).unionByName(pt).where(F.col("recon_class") != "equal")


def recon_export(spark: SparkSession, base_dir: str, date_from=DEFAULT_FROM, date_to=DEFAULT_TO,
                 path: str | None = None) -> DataFrame:
    """Write the problems of all marketplaces as CSV files for download, by default in a new folder below the shared one."""
    problems = settled(all_marketplace_problems(spark, base_dir, date_from, date_to))
    write_recon_export(problems, path or new_run_dir(spark, "recon_export"))
    return problems


def write_recon_export(problems: DataFrame, path: str) -> None:
    """Header-bearing CSV per marketplace, tenant and class, written in one pass.

    The partition columns become folders (``marketplace=.../tenant_id=.../recon_class=...``);
    the files keep every listed column, so a copy of the partition columns is written.
    Rows of a folder are brought together first, in several tasks if there are many, so that it gets few files.
    """
    out = problems.select(
        "marketplace", "tenant_id", "report_type", "key", "statement_amount", "ledger_amount",
        "difference", "recon_class",
        F.col("marketplace").alias("p_marketplace"), F.col("tenant_id").alias("p_tenant_id"),
        F.col("recon_class").alias("p_recon_class"),
    )
    folders = ["p_marketplace", "p_tenant_id", "p_recon_class"]
    (out.hint("rebalance", *map(F.col, folders)).write.mode("overwrite").option("header", True)
     .partitionBy(*folders).csv(path))
