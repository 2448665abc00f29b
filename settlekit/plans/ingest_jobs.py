"""Loading jobs: sales-report sheets into the ledger and snapshots from the operational database."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlekit.functions.dates import DEFAULT_DAY, date_lit
from settlekit.operators import ingest
from settlekit.session import new_run_dir, settled
from settlekit.sources import relational
from settlekit.sources.partitioned import PartitionedTable, ProgressLog
from settlekit.sources.tables import LEDGER, SALES_REPORT, Tables

LEDGER_TABLE = T.StructType([LEDGER[c] for c in ingest.LEDGER_OUT])
PIECES = T.StructType([SALES_REPORT[c] for c in ("tenant_id", "upload_id", "uploaded_at")])


def sales_report_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ledger after applying every uploaded sheet (one pass)."""
    t = Tables(spark, base_dir)
    return ingest.apply_sheets(t.ledger_sales, t.fk_sales_report)


class SheetLedger:
    """A ledger table that sheets are loaded into piece by piece, in any order.

    Beside the ledger lie the ledger as it was at first, the kept lines of all
    sheets so far (see ``operators.ingest``) and a list of the pieces that came.
    A piece is the rows of one sheet and tenant with one upload time. Each load
    adds its lines to the kept ones and recomputes the folders of the tenants whose
    sheets it touches. A load that was cut short can be repeated: nothing counts twice.
    """

    #: Files of kept lines in a folder, on average, beyond which a load merges them.
    LINE_FILES = 32

    def __init__(self, spark: SparkSession, path: str, ledger: DataFrame):
        self.spark = spark
        self.ledger = PartitionedTable(spark, path, LEDGER_TABLE)
        self.first = PartitionedTable(spark, f"{path}_first", LEDGER_TABLE)
        lines = ingest.sheet_lines(spark.createDataFrame([], SALES_REPORT)).schema
        self.lines = PartitionedTable(spark, f"{path}_lines", lines)
        self.pieces_path = f"{path}_pieces"
        log = ProgressLog(spark, f"{path}_progress")
        if "initial" not in log.tags():
            self.first.create(ledger.select(*ingest.LEDGER_OUT))
            self.ledger.create(self.first.read())
            self.lines.create(spark.createDataFrame([], lines))
            spark.createDataFrame([], PIECES).write.mode("overwrite").parquet(self.pieces_path)
            log.add("initial")

    def pieces(self) -> DataFrame:
        return self.spark.read.schema(PIECES).parquet(self.pieces_path)

    def load(self, report: DataFrame) -> None:
        """Apply report lines; what came before of their sheets may be anywhere in the order."""
        new = settled(report.select(*PIECES.fieldNames()).distinct())
        known = self.pieces().unionByName(new)
        touched = settled(known.join(new.select("upload_id").distinct(), "upload_id", "left_semi").select("tenant_id").distinct())
        folders = self.ledger.folders_of(touched)
        self.lines.append(ingest.sheet_lines(report))
        if len(self.lines.in_folders(folders).inputFiles()) > self.LINE_FILES * len(folders):
            self.lines.replace_partitions(ingest.merged_lines(self.lines.partitions_of(touched)), touched)
        after = ingest.ledger_after(self.first.in_folders(folders), self.lines.in_folders(folders), ingest.sheet_times(known))
        self.ledger.overwrite_folders(after)
        new.write.mode("append").parquet(self.pieces_path)


def ingest_sheets_resumable(spark: SparkSession, ledger: DataFrame, report: DataFrame, table_path: str,
                            months_per_step: int = 12) -> DataFrame:
    """Load the pieces of sheets in ``report`` that the ledger table at ``table_path`` hasn't seen yet.

    Each step loads the new pieces of some months of upload time. A restarted
    or later run takes exactly the pieces that no finished step has listed.
    """
    table = SheetLedger(spark, table_path, ledger)
    new = report.join(table.pieces(), PIECES.fieldNames(), "left_anti")
    month = F.trunc("uploaded_at", "month")
    months = [r.month for r in new.select(month.alias("month")).distinct().sort("month").collect()]
    for at in range(0, len(months), months_per_step):
        step = months[at:at + months_per_step]
        table.load(new.where(month.between(step[0], step[-1])))
    return table.ledger.read()


def run_sales_report_ingest(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Resumable load of every sheet into a ledger table, by default a new one below the shared folder."""
    t = Tables(spark, base_dir)
    return ingest_sheets_resumable(spark, t.ledger_sales, t.fk_sales_report,
                                   table_path or new_run_dir(spark, "ledger"))


def ledger_snapshot_load(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write the ledger by tenant to ``path``, sorted by sale month, and read it back; by default in a new folder below the shared one."""
    t = Tables(spark, base_dir)
    rows = relational.snapshot_frame(t.ledger_sales, t.seller_channels)
    path = path or new_run_dir(spark, "ledger_snapshot")
    relational.write_snapshot(rows, path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def snapshot_tables(tables: dict[str, DataFrame], channels: DataFrame, path: str, snapshot_date) -> DataFrame:
    """Write each table below ``path`` as it is, under a date and tenant, and count what was written.

    A table without a tenant_id takes that of its store (the store's smallest
    channel_id), or null if it has no store either. Writing a date again
    replaces it in every table and leaves other dates alone. To read a snapshot
    back, open ``<path>/<table>`` with the table's schema and choose the date.
    """
    spark, day = channels.sparkSession, date_lit(snapshot_date)
    owners = channels.groupBy(F.col("store_id").alias("owned_store")).agg(F.min_by("tenant_id", "channel_id").alias("snapshot_tenant"))
    counts = []
    for name, rows in tables.items():
        if "tenant_id" in rows.columns:
            placed = rows.withColumn("snapshot_tenant", F.col("tenant_id"))
        elif "store_id" in rows.columns:
            placed = rows.join(owners, rows["store_id"] == owners["owned_store"], "left").drop("owned_store")
        else:
            placed = rows.withColumn("snapshot_tenant", F.lit(None).cast("bigint"))
        schema = T.StructType([*rows.schema.fields, T.StructField("snapshot_tenant", T.LongType()), T.StructField("snapshot_date", T.DateType())])
        table = PartitionedTable(spark, f"{path}/{name}", schema, partition_col="snapshot_date")
        table.replace_partitions(placed.withColumn("snapshot_date", day), spark.range(1).select(day.alias("snapshot_date")))
        written = table.read().where(F.col("snapshot_date") == day)
        counts.append(written.groupBy(F.lit(name).alias("table_name"), F.col("snapshot_tenant").alias("tenant_id"), "snapshot_date").agg(
            F.count(F.lit(1)).alias("row_count")))
    return reduce(DataFrame.unionByName, counts)


LOOKUP_TABLES = ("seller_channels", "channel_warehouses", "catalog_products", "seller_tiers", "pincode_map", "rate_cards", "fee_slabs")


def lookup_snapshot(spark: SparkSession, base_dir: str, snapshot_date: str = DEFAULT_DAY, path: str | None = None) -> DataFrame:
    """Dated snapshot of the lookup tables of the fee audits, by default in a new folder below the shared one."""
    t = Tables(spark, base_dir)
    tables = {name: getattr(t, name) for name in LOOKUP_TABLES}
    return snapshot_tables(tables, t.seller_channels, path or new_run_dir(spark, "lookups"), snapshot_date)
