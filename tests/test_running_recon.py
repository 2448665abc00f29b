"""The reconciliation kept current by arriving lines equals the one over the whole report."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from settlekit.plans.recon_jobs import RunningStatementRecon, flipkart_statement_recon
from settlekit.sources.tables import Tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _folder():
    return tempfile.mkdtemp(prefix="running-recon-", dir="/tmp")


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_any_split_of_the_report_gives_the_same_result(spark, tables, request):
    folder = request.getfixturevalue(tables)
    t = Tables(spark, folder)
    table = RunningStatementRecon(spark, _folder(), t.ledger_sales, t.seller_channels, buckets=8)
    part = F.pmod(F.xxhash64("upload_id", "order_id", "event_sub_type"), F.lit(3))
    for k in (2, 0, 1, 0):  # pieces in any order, one of them twice
        table.load(t.fk_sales_report.where(part == k), f"piece {k}")
    assert _rows(table.read()) == _rows(flipkart_statement_recon(spark, folder))


def _report(spark, rows):
    """Made-up report lines (store, item, event, upload, amount) of tenant 1."""
    return spark.createDataFrame([(1, *r) for r in rows], "tenant_id long, store_id string, order_item_id string, "
                                 "event_sub_type string, upload_id long, final_invoice_amount double").withColumn(
        "final_invoice_amount", F.col("final_invoice_amount").cast("decimal(18,2)"))


def _ledger(spark, rows):
    """Made-up ledger rows (item, amount) of tenant 1 and store s."""
    return spark.createDataFrame(rows, "order_item_id string, amount double").select(
        F.lit(1).cast("long").alias("tenant_id"), F.lit("s").alias("sellerId"), "order_item_id",
        F.lit("Delivered").alias("sale_status"), F.col("amount").cast("decimal(18,2)").alias("grand_total"),
        F.lit("2021-01-05 00:00:00").cast("timestamp_ntz").alias("sale_date"))


def test_a_load_changes_only_the_items_it_brings(spark):
    channels = spark.createDataFrame([(1, "s", "flipkart")], "tenant_id long, store_id string, channel_type string")
    path = _folder()
    table = RunningStatementRecon(spark, path, _ledger(spark, [("a", 10.0), ("b", 5.0), (None, 1.0)]), channels, buckets=64)
    assert {r.order_item_id: r.recon_class for r in table.read().collect()} == {
        "a": "only_ledger", "b": "only_ledger", None: "only_ledger"}

    def written():
        return {d: sorted(os.listdir(f"{path}/results/{d}")) for d in os.listdir(f"{path}/results") if d.startswith("bucket=")}

    before = written()
    table.load(_report(spark, [("s", "'a", "Sale", 7, 12.0)]), "first")
    after = written()
    assert sum(before.get(d) != files for d, files in after.items()) == 1
    table.load(_report(spark, [("s", "a", "Cancellation", 8, 2.0), ("s", None, "Sale", 8, 1.0)]), "second")
    assert {r.order_item_id: r.recon_class for r in table.read().collect()} == {"a": "equal", "b": "only_ledger", None: "equal"}
    # A later upload replaces the sale, an earlier one that comes late does not.
    table.load(_report(spark, [("s", "a", "Sale", 9, 20.0)]), "third")
    table.load(_report(spark, [("s", "a", "Sale", 6, 99.0)]), "fourth")
    a = table.read().where("order_item_id = 'a'").first()
    assert (float(a.statement_amount), a.recon_class) == (18.0, "mismatch")
    assert table.statement.read().where("nk = '=a' and event_sub_type = 'Sale'").count() == 1


def test_other_bucket_counts_are_refused(spark):
    channels = spark.createDataFrame([(1, "s", "flipkart")], "tenant_id long, store_id string, channel_type string")
    path = _folder()
    RunningStatementRecon(spark, path, _ledger(spark, [("a", 10.0)]), channels, buckets=4)
    with pytest.raises(ValueError):
        RunningStatementRecon(spark, path, _ledger(spark, [("a", 10.0)]), channels, buckets=8)


def test_several_tasks_write_a_large_bucket(spark):
    channels = spark.createDataFrame([(1, "s", "flipkart")], "tenant_id long, store_id string, channel_type string")
    items = spark.range(0, 60_000, 1, 8).select(
        F.lit(1).cast("long").alias("tenant_id"), F.lit("s").alias("sellerId"), F.hex(F.xxhash64("id")).alias("order_item_id"),
        F.lit("Delivered").alias("sale_status"), F.lit(1).cast("decimal(18,2)").alias("grand_total"),
        F.lit("2021-01-05 00:00:00").cast("timestamp_ntz").alias("sale_date"))
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB"}
    before = {name: spark.conf.get(name) for name in sizes}
    try:
        for name, size in sizes.items():
            spark.conf.set(name, size)
        table = RunningStatementRecon(spark, _folder(), items, channels, buckets=1)
        assert len(table.ledger.read().inputFiles()) > 1
        assert table.read().count() == 60_000
    finally:
        for name, size in before.items():
            spark.conf.set(name, size)
