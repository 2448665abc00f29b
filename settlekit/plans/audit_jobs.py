"""Shipping audit jobs and the per-row lookups they are built from."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.functions import rates
from settlekit.functions.dates import DEFAULT_FROM, DEFAULT_TO
from settlekit.operators import audit, lookups
from settlekit.plans.charge_jobs import keep_variances
from settlekit.plans.settlement_jobs import FirstSettlements
from settlekit.session import settled
from settlekit.sources.tables import Tables

FEE_SCHEDULE_MAX_KG = 20.0


def order_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    rows = t.ledger_sales.select("sales_id", "tenant_id", "sellerId", "pin_code")
    rows = lookups.with_store_channel(rows, t.seller_channels, cols=("pickup_pincode",))
    rows = lookups.with_zone(rows, t.pincode_map, F.col("store_pickup_pincode"), F.trim(F.col("pin_code")))
    return rows.select("sales_id", "source_pincode", "destination_pincode", "applicable_zone", "error_reason")


def chargeable_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    rows = t.ledger_sales.select("sales_id", "tenant_id", "sku_code", "total_items", "weight",
                                 "shipment_length", "shipment_breadth", "shipment_height")
    rows = lookups.with_weights(lookups.with_product(rows, t.catalog_products))
    return rows.select("sales_id", "az_applied_weight", "az_applicable_weight", "fk_applied_weight",
                       "fk_applicable_weight")


def order_tier_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    rows = t.ledger_sales.select("sales_id", "sellerId", "sale_date")
    rows = lookups.with_multipliers(lookups.with_tier(rows, t.seller_tiers))
    return rows.select("sales_id", "tier", "az_multiplier", "fk_multiplier")


def payment_fee_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.payment_fees(Tables(spark, base_dir).payment_records)


def rate_card_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookups.rate_card_rows(Tables(spark, base_dir).rate_cards)


def fee_schedule(spark: SparkSession, base_dir: str, max_kg: float = FEE_SCHEDULE_MAX_KG) -> DataFrame:
    """Cumulative slab fee before tier at every half kilogram up to ``max_kg``, per zone and card."""
    steps = int(max_kg * 2)
    weights = spark.range(1, steps + 1).select((F.col("id") / 2.0).alias("weight"))
    zones = spark.createDataFrame([(z,) for z in rates.ZONES], "zone string")
    amazon = F.broadcast(zones).crossJoin(weights).select(
        F.lit("amazon").alias("marketplace"), F.lit(None).cast("bigint").alias("card_id"), "zone", "weight",
        rates.amazon_slab_fee(F.col("weight"), F.col("zone")).alias("fee"))
    slabs = lookups.card_slabs(Tables(spark, base_dir).rate_cards)
    flipkart = slabs.crossJoin(F.broadcast(weights)).select(
        F.lit("flipkart").alias("marketplace"), "card_id", "zone", "weight",
        rates.flipkart_slab_fee(F.col("weight"), F.col("labels"), F.col("rates")).alias("fee"))
    return amazon.unionByName(flipkart)


def _inputs(spark: SparkSession, base_dir: str, settlements_path: str | None = None) -> audit.AuditInputs:
    """Tables of an audit. With ``settlements_path`` the first settlement lines are kept there, and only new ones are parsed."""
    inputs = audit.AuditInputs.from_tables(Tables(spark, base_dir))
    if settlements_path is None:
        return inputs
    kept = FirstSettlements(spark, settlements_path)
    kept.load(inputs.payments)
    return replace(inputs, first_lines=kept.read())


def amazon_shipping_fee_audit(spark: SparkSession, base_dir: str, date_from=DEFAULT_FROM,
                              date_to=DEFAULT_TO, table_path: str | None = None,
                              settlements_path: str | None = None) -> DataFrame:
    """Audit the amazon orders of a period and upsert them into the variance table (see ``keep_variances``)."""
    rows = settled(audit.project(audit.amazon_audit_rows(_inputs(spark, base_dir, settlements_path), date_from, date_to)))
    keep_variances(rows, table_path)
    return rows


def flipkart_shipping_fee_audit(spark: SparkSession, base_dir: str, date_from=DEFAULT_FROM,
                                date_to=DEFAULT_TO, table_path: str | None = None,
                                settlements_path: str | None = None) -> DataFrame:
    """Audit the flipkart order items of a period and upsert them into the variance table (see ``keep_variances``)."""
    rows = settled(audit.project(audit.flipkart_audit_rows(_inputs(spark, base_dir, settlements_path), date_from, date_to)))
    keep_variances(rows, table_path)
    return rows


def both_audits(spark: SparkSession, base_dir: str, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    return audit.both_audits(_inputs(spark, base_dir), date_from, date_to)


def zone_mismatch_report(spark: SparkSession, base_dir: str, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    return audit.zone_mismatches(both_audits(spark, base_dir, date_from, date_to))


def gap_summary(spark: SparkSession, base_dir: str, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    return audit.gap_summary(both_audits(spark, base_dir, date_from, date_to))


def overcharge_claims(spark: SparkSession, base_dir: str, date_from=DEFAULT_FROM, date_to=DEFAULT_TO,
                      threshold: float = 0.0) -> DataFrame:
    return audit.overcharges(both_audits(spark, base_dir, date_from, date_to), threshold)


def approx_fee_gap_quantiles(spark: SparkSession, base_dir: str, date_from=DEFAULT_FROM,
                             date_to=DEFAULT_TO) -> DataFrame:
    return audit.gap_quantiles(both_audits(spark, base_dir, date_from, date_to))


BACKFILL_COLUMNS = ["tenant_id", "marketplace", "item_id", "order_id", "applicable_zone", "applied_fee",
                    "applicable_fee", "gap", "order_date"]
VARIANCE_KEYS = ["tenant_id", "marketplace", "item_id"]
BACKFILL_SCHEMA = ("tenant_id bigint, marketplace string, item_id string, order_id string, applicable_zone string, "
                   "applied_fee double, applicable_fee double, gap double, order_date date")


def backfill_into(spark: SparkSession, base_dir: str, table_path: str, month_from, month_to,
                  months_per_step: int = 6) -> DataFrame:
    """Both audits for every month from ``month_from`` to ``month_to`` into a tenant-partitioned variance table.

    Month m audits the window [m 00:00, first of next month 00:00]; its rows are
    upserted by (tenant, marketplace, item_id), a later month replacing an
    earlier one. Months are processed in steps of ``months_per_step``: a step
    audits all its months in one pass (each row tagged with its month), keeps
    the latest month per key, upserts the result into the partitions of the
    tenants it touches, and records the months it completed. A restarted run
    skips recorded months and resumes with the first unfinished one; the final
    table equals a run that upserted month after month.
    """
    from pyspark.sql import types as T

    from settlekit.functions.dates import month_starts
    from settlekit.operators.upsert import upsert
    from settlekit.sources.partitioned import PartitionedTable, ProgressLog

    schema = T._parse_datatype_string(BACKFILL_SCHEMA)
    table = PartitionedTable(spark, table_path, schema)
    log = ProgressLog(spark, f"{table_path}_progress")
    if "initial" not in log.tags():
        table.create(spark.createDataFrame([], schema))
        log.add("initial")
    done = {m for tag in log.tags() if tag.startswith("months:") for m in tag[len("months:"):].split(",")}
    todo = [m for m in month_starts(month_from, month_to) if m.isoformat() not in done]
    inp = _inputs(spark, base_dir)
    if todo:
        # The settlement text is parsed once for all steps.
        inp = replace(inp, first_lines={key: settled(audit.pick_one(audit.settlement_lines(inp.payments, key), ["store_id", "key"], F.col("payment_id")))
                                        for key in ("order_id", "order_item_id")})
    for i in range(0, len(todo), months_per_step):
        step = todo[i:i + months_per_step]
        # Completed months always form a prefix, so a step is a run of consecutive months.
        rows = audit.both_audits(inp, audit.AuditWindows(step[0], step[-1], monthly=True))
        latest = upsert(None, rows.select(*BACKFILL_COLUMNS, "win"), VARIANCE_KEYS, order=F.col("win"))
        table.upsert_rows(latest.drop("win"), VARIANCE_KEYS)
        log.add("months:" + ",".join(m.isoformat() for m in step))
    return table.read().select(*BACKFILL_COLUMNS)


def shipping_audit_backfill(spark: SparkSession, base_dir: str, month_from: str = DEFAULT_FROM,
                            month_to: str = "2022-06-01", table_path: str | None = None) -> DataFrame:
    """Backfill of both audits over [month_from, month_to] (first days of months) into a fresh table."""
    from settlekit.session import new_run_dir

    return backfill_into(spark, base_dir, table_path or new_run_dir(spark, "variance_backfill"), month_from, month_to)


def weight_slab_mismatch(spark: SparkSession, base_dir: str, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    """Flipkart items whose charged weight slab differs from the slab of the recomputed weight.

    The settlement text names the slab the marketplace charged ("Chargeable
    Weight Slab: 1.0-1.5"); the audit knows the weight it would charge. A
    different slab is the usual cause of a weight dispute. Items whose
    settlement names no slab, or without a recomputed weight, are left out.
    """
    t = Tables(spark, base_dir)
    rows = audit.flipkart_audit_rows(audit.AuditInputs.from_tables(t), date_from, date_to)
    fw = rates.fee_weight(F.col("applicable_weight"), F.col("applied_weight"))
    pays = t.payment_records.select(
        F.col("payment_id").alias("_pid"),
        F.regexp_extract("extra_details", r"Chargeable Weight Slab:\s*([^\n]+?)\s*(?:\n|$)", 1).alias("charged_slab"))
    out = rows.withColumn("recomputed_slab", F.when(fw.isNotNull(), rates.flipkart_slab_label(fw)))
    out = out.join(pays, out["payment_id"] == pays["_pid"], "inner")
    return out.where((F.col("charged_slab") != "") & F.col("recomputed_slab").isNotNull()
                     & (F.col("charged_slab") != F.col("recomputed_slab"))).select(
        "tenant_id", "item_id", "order_id", "charged_slab", "recomputed_slab", "applied_fee", "applicable_fee", "gap")


def overcharge_by_store_month(spark: SparkSession, base_dir: str, date_from=DEFAULT_FROM,
                              date_to=DEFAULT_TO) -> DataFrame:
    """Shipping overcharges per marketplace, store and month: audited rows, overcharged rows and amounts.

    Audit rows carry their store, so the totals are one partial (map-side) aggregation.
    """
    rows = both_audits(spark, base_dir, date_from, date_to)
    over = F.col("gap") > 0
    return rows.groupBy("marketplace", "tenant_id", "sellerId",
                        F.date_format("order_date", "yyyy_MM").alias("month_key")).agg(
        F.count(F.lit(1)).alias("audited"), F.count(F.when(over, 1)).alias("overcharged"),
        F.sum(F.when(over, F.col("gap"))).alias("overcharge"), F.sum("applied_fee").alias("charged"))
