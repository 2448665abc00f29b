"""Streaming jobs: sheet ingest, live reconciliation, latest product state, late uploads,
and the settlement-driven fee audit.

Every job reads a file stream, keeps its progress in a Structured Streaming
checkpoint below the shared folder, and writes through ``foreachBatch`` into a
partitioned table, replacing only the partitions a micro-batch touches; the
batch is then recorded in a progress log, so a batch replayed after a restart
is skipped and each input is applied exactly once. A micro-batch takes
``files_per_batch`` files, oldest first: more files, fewer rewrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from settlekit.functions import text
from settlekit.functions.dates import DEFAULT_FROM, DEFAULT_TO, month_key
from settlekit.operators import audit
from settlekit.plans.ingest_jobs import SheetLedger
from settlekit.plans.recon_jobs import RunningStatementRecon
from settlekit.session import settled
from settlekit.sources.partitioned import PartitionedTable, ProgressLog
from settlekit.sources.tables import PAYMENTS, PRODUCT_RECORDS, SALES_REPORT
from settlekit.streaming.common import each_batch_once, file_stream


def _start(df_writer, checkpoint: str, available_now: bool, spark: SparkSession | None = None,
           state_partitions: int | None = None) -> StreamingQuery:
    """Start a query; ``state_partitions`` fixes the number of state-store partitions of a stateful query.

    A stateful query keeps the partition count it started with for the life of
    its checkpoint, so it is chosen from the expected number of keys, not taken
    from whatever the session's shuffle setting is at the time.
    """
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    if spark is None or state_partitions is None:
        return w.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return w.start()
    finally:
        spark.conf.set(key, before)


def sales_report_ingest_stream(spark: SparkSession, source: str, ledger: DataFrame, table_path: str,
                               checkpoint: str, available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Load arriving pieces of sheets into a tenant-partitioned ledger, with the batch load's result at any time.

    Each micro-batch rewrites only the tenants whose sheets it touches; the
    batch id is then recorded, so a batch replayed after a restart is skipped.
    """
    table = SheetLedger(spark, table_path, ledger)
    log = ProgressLog(spark, f"{table_path}_progress")

    stream = file_stream(spark, source, SALES_REPORT, files_per_batch)
    sink = each_batch_once(spark, log, checkpoint, lambda batch, _: table.load(batch), copied=False)
    return _start(stream.writeStream.foreachBatch(sink), checkpoint, available_now)


def statement_recon_stream(spark: SparkSession, source: str, table: RunningStatementRecon, batches: str,
                           checkpoint: str, available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Keep the sales-report reconciliation in ``table`` current as report lines stream in.

    Each micro-batch reconciles only the items it brings lines of, so a late
    upload that replaces an earlier one takes effect when it arrives. The
    batches applied are listed at ``batches``.
    """
    log = ProgressLog(spark, batches)
    stream = file_stream(spark, source, SALES_REPORT, files_per_batch)
    sink = each_batch_once(spark, log, checkpoint, table.load, copied=False)
    return _start(stream.writeStream.foreachBatch(sink), checkpoint, available_now)


CAPTURE_BUCKETS = 64
LATEST_CAPTURES = T.StructType([
    T.StructField("asin", T.StringType()), T.StructField("iso_code", T.StringType()),
    T.StructField("capture_id", T.LongType()), T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("price", T.DecimalType(18, 2)), T.StructField("rating_avg", T.DoubleType()),
    T.StructField("reviews_count", T.IntegerType()), T.StructField("bucket", T.IntegerType()),
])
LATE_UPLOADS = T.StructType([
    T.StructField("store_id", T.StringType()), T.StructField("month_key", T.StringType()),
    T.StructField("lines", T.LongType()), T.StructField("late_lines", T.LongType()),
    T.StructField("max_delay_days", T.IntegerType()),
])


def _partitioned(spark: SparkSession, path: str, schema: T.StructType, partition_col: str):
    table = PartitionedTable(spark, path, schema, partition_col)
    log = ProgressLog(spark, f"{path}_progress")
    if "initial" not in log.tags():
        table.create(spark.createDataFrame([], schema))
        log.add("initial")
    return table, log


def capture_latest_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                          available_now: bool = True, state_partitions: int | None = None, files_per_batch: int = 1) -> StreamingQuery:
    """Latest capture per (asin, iso_code); late captures only win if they are newer.

    The state store keeps one row per product; each micro-batch upserts the
    changed products into a table partitioned by a hash bucket of the product,
    so only the buckets a batch touches are rewritten.
    """
    caps = file_stream(spark, source, PRODUCT_RECORDS, files_per_batch).select(
        "asin", "iso_code", F.struct(
            "fetched_at", "capture_id",
            text.parse_money(F.col("price_text")).alias("price"),
            text.first_number(F.col("rating_avg_text")).alias("rating_avg"),
            F.size("review_texts").alias("reviews_count")).alias("c"))
    latest = caps.groupBy("asin", "iso_code").agg(
        F.max_by("c", F.struct(F.col("c.fetched_at"), F.col("c.capture_id"))).alias("c")).select(
        "asin", "iso_code", "c.capture_id", "c.fetched_at", "c.price", "c.rating_avg", "c.reviews_count",
        F.pmod(F.xxhash64("asin", "iso_code"), F.lit(CAPTURE_BUCKETS)).cast("int").alias("bucket"))
    table, log = _partitioned(spark, table_path, LATEST_CAPTURES, "bucket")
    sink = each_batch_once(spark, log, checkpoint, lambda batch, _: table.upsert_rows(batch, ["bucket", "asin", "iso_code"]))
    return _start(latest.writeStream.outputMode("update").foreachBatch(sink), checkpoint, available_now, spark,
                  state_partitions)


def late_upload_stream(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                       lateness_days: int = 45, available_now: bool = True,
                       state_partitions: int | None = None, files_per_batch: int = 1) -> StreamingQuery:
    """Lines, late lines and largest delay per store and upload month.

    The upload month is the event time: with a watermark on it, a month's
    aggregation state is dropped once later months have arrived, so state
    stays bounded by the stores active in the open months. Results land in a
    table partitioned by month; a batch rewrites only the months it updates.
    """
    lines = file_stream(spark, source, SALES_REPORT, files_per_batch).select(
        "store_id", "uploaded_at", "order_date",
        F.date_trunc("month", F.col("uploaded_at")).cast("timestamp").alias("month_start"),
        F.expr("timestampdiff(SECOND, order_date, uploaded_at)").alias("delay_s"))
    agg = (lines.withWatermark("month_start", "31 days")
           .groupBy("store_id", "month_start").agg(
               F.count(F.lit(1)).alias("lines"),
               F.count(F.when(F.col("delay_s") > lateness_days * 86400, 1)).alias("late_lines"),
               F.max(F.floor(F.col("delay_s") / 86400)).cast("int").alias("max_delay_days"))
           .select("store_id", month_key(F.col("month_start")).alias("month_key"), "lines", "late_lines",
                   "max_delay_days"))
    table, log = _partitioned(spark, table_path, LATE_UPLOADS, "month_key")
    sink = each_batch_once(spark, log, checkpoint, lambda batch, _: table.upsert_rows(batch, ["month_key", "store_id"]))
    return _start(agg.writeStream.outputMode("update").foreachBatch(sink), checkpoint, available_now, spark,
                  state_partitions)


VARIANCE_COLUMNS = ["tenant_id", "marketplace", "item_id", "order_id", "applied_fee", "applicable_fee", "gap"]
VARIANCE_TABLE = T.StructType([
    T.StructField("tenant_id", T.LongType()), T.StructField("marketplace", T.StringType()),
    T.StructField("item_id", T.StringType()), T.StructField("order_id", T.StringType()),
    T.StructField("applied_fee", T.DoubleType()), T.StructField("applicable_fee", T.DoubleType()),
    T.StructField("gap", T.DoubleType()),
])
SWITCH_ON = "warehouse-switch:on"


def payment_fee_audit_stream(spark: SparkSession, source: str, inputs: audit.AuditInputs, payments_path: str,
                             table_path: str, checkpoint: str, date_from=DEFAULT_FROM, date_to=DEFAULT_TO,
                             available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Audit shipping fees as settlement lines arrive, keeping a tenant-partitioned variance table current.

    Arriving lines are stored per micro-batch. A batch re-audits only the
    orders (amazon) and order items (flipkart) its lines settle: their ledger
    rows and settlement lines are selected by key, audited, and replace those
    keys' rows in the partitions of the tenants involved. The flipkart audit's
    warehouse switch is a whole-set decision; it can only turn on as lines
    arrive, and it is checked on each batch's own lines. The batch that turns
    it on re-audits the whole set once; later batches audit with it fixed.
    """
    from dataclasses import replace

    variance = PartitionedTable(spark, table_path, VARIANCE_TABLE)
    log = ProgressLog(spark, f"{table_path}_progress")
    if "initial" not in log.tags():
        variance.create(spark.createDataFrame([], VARIANCE_TABLE))
        log.add("initial")

    def work(batch: DataFrame, name: str) -> None:
        batch.write.mode("overwrite").parquet(f"{payments_path}/batch={name}")
        seen = spark.read.schema(PAYMENTS).parquet(payments_path).select(*PAYMENTS.fieldNames())
        switch_was_on = SWITCH_ON in log.tags()
        turns_on = (not switch_was_on) and audit.warehouse_sourced(
            replace(inputs, payments=batch), date_from, date_to).where("_from_wh").limit(1).count() > 0
        if turns_on:
            rows = audit.both_audits(replace(inputs, payments=seen), date_from, date_to, switch=True)
            variance.create(rows.select(*VARIANCE_COLUMNS))
            log.add(SWITCH_ON)
        else:
            by_order = batch.select("store_id", "order_id").distinct()
            by_item = batch.select("store_id", "order_item_id").distinct()
            led = inputs.ledger.select(*audit.LEDGER_COLUMNS)
            # Both are read many times below.
            sub = settled(led.join(by_order, (led["sellerId"] == by_order["store_id"]) & (led["order_id"] == by_order["order_id"]),
                            "left_semi")
                   .unionByName(led.join(by_item, (led["sellerId"] == by_item["store_id"])
                                         & (led["order_item_id"] == by_item["order_item_id"]), "left_semi"))
                   .dropDuplicates(["sales_id"]))
            pays = settled(seen.join(by_order, ["store_id", "order_id"], "left_semi")
                    .unionByName(seen.join(by_item, ["store_id", "order_item_id"], "left_semi"))
                    .dropDuplicates(["payment_id"]))
            rows = audit.both_audits(replace(inputs, ledger=sub, payments=pays), date_from, date_to,
                                     switch=switch_was_on).select(*VARIANCE_COLUMNS)
            stale_orders = sub.select("tenant_id", "order_id", F.lit("amazon").alias("marketplace"))
            stale_items = sub.select("tenant_id", F.col("order_item_id").alias("item_id"),
                                     F.lit("flipkart").alias("marketplace"))
            kept = (variance.partitions_of(sub)
                    .join(stale_orders, ["tenant_id", "marketplace", "order_id"], "left_anti")
                    .join(stale_items, ["tenant_id", "marketplace", "item_id"], "left_anti"))
            variance.replace_partitions(kept.unionByName(rows), sub)

    stream = file_stream(spark, source, PAYMENTS, files_per_batch)
    return _start(stream.writeStream.foreachBatch(each_batch_once(spark, log, checkpoint, work)), checkpoint, available_now)
