"""Null rules of statement collapsing and matching, on small made-up rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from settlekit.functions.nulls import collapsed_sum, not_in_keep_null, null_safe_key
from settlekit.operators import recon

SCHEMA_LEDGER = "sales_id bigint, tenant_id bigint, sellerId string, order_id string, order_item_id string, " \
                "invoice_number string, sale_status string, grand_total decimal(18,2), sale_date timestamp_ntz"


def test_not_in_keeps_null(spark):
    df = spark.createDataFrame([("Refund",), (None,), ("Shipment",)], "s string")
    assert sorted(r.s or "" for r in df.where(not_in_keep_null(F.col("s"), ["Refund"])).collect()) == ["", "Shipment"]


def test_collapsed_sum(spark):
    df = spark.createDataFrame([(1, None), (2, None), (2, None), (3, None), (3, Decimal("2.00"))], "k int, a decimal(18,2)")
    out = {r.k: r.v for r in df.groupBy("k").agg(collapsed_sum(F.sum("a"), F.count(F.lit(1))).alias("v")).collect()}
    assert out[1] is None and out[2] == 0 and out[3] == Decimal("2.00")


def test_null_safe_key_distinguishes_null_and_empty(spark):
    df = spark.createDataFrame([(None,), ("",), ("x",)], "k string")
    assert len({r.nk for r in df.select(null_safe_key(F.col("k")).alias("nk")).collect()}) == 3


def _paytm_inputs(spark):
    # Made-up rows: a null-amount single order, an order split in two items, a ledger-only order.
    orders = spark.createDataFrame([
        ("O1", "I1", 1, "S1", "Delivered", None, Decimal("10.00")),
        ("O2", "I2", 1, "S1", "Delivered", Decimal("5.00"), Decimal("5.00")),
        ("O2", "I3", 1, "S1", None, Decimal("7.00"), Decimal("7.00")),
        ("O4", "I5", 1, "S1", "User Cancelled", Decimal("1.00"), Decimal("1.00")),
    ], "order_id string, order_item_id string, tenant_id bigint, store_id string, item_status string, "
       "total_price decimal(18,2), item_taxable_value decimal(18,2)")
    ledger = spark.createDataFrame([
        (1, 1, "S1", "OI:O1", "x", None, "Delivered", Decimal("10.00"), "2021-01-01 10:00:00"),
        (2, 1, "S1", "OI:O2", "y", None, "Delivered", Decimal("12.00"), "2021-01-01 10:00:00"),
        (3, 1, "S1", "OI:O3", "z", None, "Delivered", Decimal("3.00"), "2021-01-01 10:00:00"),
    ], SCHEMA_LEDGER.replace("timestamp_ntz", "string")).withColumn("sale_date", F.col("sale_date").cast("timestamp_ntz"))
    channels = spark.createDataFrame([(1, 1, "S1", "Paytm")], "channel_id bigint, tenant_id bigint, store_id string, channel_type string")
    return orders, ledger, channels


def test_paytm_classes(spark):
    orders, ledger, channels = _paytm_inputs(spark)
    out = {r.order_id: r for r in recon.paytm_recon(orders, ledger, channels, "2020-07-01", "2022-07-01").collect()}
    assert out["O1"].recon_class == "mismatch" and out["O1"].statement_amount is None
    assert out["O2"].recon_class == "equal" and out["O2"].statement_amount == Decimal("12.00")
    assert out["O3"].recon_class == "only_ledger"
    assert "O4" not in out


def test_classes_partition_the_outer_join(spark, sf001):
    from settlekit.plans import recon_jobs
    df = recon_jobs.flipkart_statement_recon(spark, sf001)
    assert df.where(~F.col("recon_class").isin(*recon.RECON_CLASSES)).count() == 0
    assert df.groupBy("tenant_id", "order_item_id").count().where("count > 1").count() == 0


def test_union_form_equals_null_safe_outer_join(spark, sf001):
    """The one-shuffle union/groupBy plan agrees with the textbook collapse + null-safe full outer join."""
    from settlekit.sources.tables import Tables
    t = Tables(spark, sf001)
    fast = recon.paytm_recon(t.paytm_orders, t.ledger_sales, t.seller_channels, "2020-07-01", "2022-07-01")
    stmt = (t.paytm_orders.where(F.col("item_taxable_value") > 0)
            .where(not_in_keep_null(F.col("item_status"), recon.PAYTM_EXCLUDED))
            .groupBy("tenant_id", "order_id").agg(collapsed_sum(F.sum("total_price"), F.count(F.lit(1))).alias("s")))
    led = recon.ledger_in_scope(t.ledger_sales, t.seller_channels, ("paytm",), "2020-07-01", "2022-07-01",
                                recon.PAYTM_EXCLUDED)
    led = led.withColumn("k", F.regexp_replace("order_id", "^OI:", "")).groupBy("tenant_id", "k").agg(
        collapsed_sum(F.sum("grand_total"), F.count(F.lit(1))).alias("l"))
    j = stmt.join(led, (stmt.tenant_id == led.tenant_id) & stmt.order_id.eqNullSafe(led.k), "full_outer")
    slow = j.select(F.coalesce(stmt.tenant_id, led.tenant_id).alias("tenant_id"),
                    F.coalesce(stmt.order_id, led.k).alias("order_id"), F.col("s").cast("decimal(18,2)").alias("sa"),
                    F.col("l").cast("decimal(18,2)").alias("la"))
    a = sorted((r.tenant_id, r.order_id, r.statement_amount, r.ledger_amount) for r in fast.collect())
    b = sorted((r.tenant_id, r.order_id, r.sa, r.la) for r in slow.collect())
    assert a == b
