"""Ledger, settlement and sales-report reports for the seller's dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settlekit.functions import text
from settlekit.functions.dates import DEFAULT_FROM, DEFAULT_TO, date_lit, month_key
from settlekit.functions.nulls import null_safe_key
from settlekit.operators import lookups, phrases, recon
from settlekit.plans import audit_jobs, recon_jobs
from settlekit.session import new_run_dir, settled
from settlekit.sources.tables import Tables

CANCELLED_STATUSES = ("Cancelled", "Cancel", "Cancellation", "Merchant Cancelled", "User Cancelled")
SETTLED_CHANNELS = ("flipkart", "2gud", "amazon")
# Default reporting date for "as of" jobs: a month after the last order date.
DEFAULT_AS_OF = "2022-07-31"
DEFAULT_WAIT_DAYS = 30
MONEY_SUM = "decimal(28,2)"


def _channel_typed(ledger: DataFrame, channels: DataFrame) -> DataFrame:
    rows = lookups.with_store_channel(ledger, channels, cols=("channel_type",))
    return rows.withColumn("channel_type", lookups.normalised_channel_type(F.col("store_channel_type")))


def monthly_channel_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    rows = t.ledger_sales.select("tenant_id", "sellerId", "order_id", "grand_total", "sale_status", "sale_date")
    rows = _channel_typed(rows, t.seller_channels).withColumn("month_key", month_key(F.col("sale_date")))
    return rows.groupBy("tenant_id", "channel_type", "month_key").agg(
        F.count(F.lit(1)).alias("ledger_rows"), F.countDistinct("order_id").alias("orders"),
        F.sum("grand_total").cast(MONEY_SUM).alias("gross"),
        F.count(F.when(F.col("sale_status").isin(*CANCELLED_STATUSES), 1)).alias("cancelled_rows"))


def return_rate_by_sku(spark: SparkSession, base_dir: str) -> DataFrame:
    report = Tables(spark, base_dir).fk_sales_report
    same_line = [c for c in report.columns if c not in ("upload_id", "uploaded_at")]
    lines = report.dropDuplicates(same_line)
    sku = text.strip_blanks(F.regexp_replace(F.col("sku"), r'SKU:|"', ""))
    qty = F.abs(F.col("item_quantity")).cast("bigint")
    ev = F.col("event_sub_type")
    agg = (lines.where(ev.isin("Sale", "Return")).withColumn("sku_key", sku)
           .groupBy("tenant_id", "sku_key").agg(
               F.coalesce(F.sum(F.when(ev == "Sale", qty)), F.lit(0)).cast("bigint").alias("sold_units"),
               F.coalesce(F.sum(F.when(ev == "Return", qty)), F.lit(0)).cast("bigint").alias("returned_units")))
    return agg.select("tenant_id", F.col("sku_key").alias("sku"), "sold_units", "returned_units",
                      F.when(F.col("sold_units") != 0, F.col("returned_units") / F.col("sold_units")).alias("return_rate"))


def gst_return_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed taxable value and taxes per tenant, month, place of supply and tax rate.

    Sales and return cancellations add, cancellations and returns subtract. A
    line uploaded again counts once.
    """
    report = Tables(spark, base_dir).fk_sales_report
    lines = report.dropDuplicates([c for c in report.columns if c not in ("upload_id", "uploaded_at")])
    event = F.col("event_sub_type")
    sign = F.when(event.isin("Sale", "Return Cancellation"), 1).when(event.isin("Cancellation", "Return"), -1)
    state = F.nullif(F.upper(text.strip_blanks(F.col("delivery_state"))), F.lit(""))
    rate = sum((F.coalesce(c, F.lit(0.0)) for c in ("igst_rate", "cgst_rate", "sgst_rate")), F.lit(0.0))
    lines = lines.withColumn("sign", sign).where(F.col("sign").isNotNull())

    def signed(amount: str, name: str) -> Column:
        return F.coalesce(F.sum(F.abs(F.col(amount)) * F.col("sign")), F.lit(0)).cast(MONEY_SUM).alias(name)

    return lines.groupBy(
        "tenant_id", month_key(F.col("order_date")).alias("month_key"), F.coalesce(state, F.lit("UNKNOWN")).alias("place_of_supply"),
        F.round(rate, 2).cast("decimal(5,2)").alias("tax_rate")).agg(
        F.count(F.lit(1)).alias("lines"), signed("taxable_value", "taxable_value"), signed("igst_amount", "igst"),
        signed("cgst_amount", "cgst"), signed("sgst_amount", "sgst"))


def unsettled_items(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, wait_days: int = DEFAULT_WAIT_DAYS) -> DataFrame:
    t = Tables(spark, base_dir)
    led = t.ledger_sales.where(F.col("sale_status") == "Delivered").where(
        F.to_date("sale_date") <= F.date_sub(date_lit(as_of), wait_days))
    stores = recon.stores_of_types(t.seller_channels, SETTLED_CHANNELS)
    led = led.join(stores, (led["tenant_id"] == stores["tenant_id"]) & (led["sellerId"] == stores["store_id"]),
                   "left_semi")
    pays = t.payment_records.select(F.col("store_id").alias("_ps"), F.col("order_item_id").alias("_pi"))
    led = led.join(pays, (led["sellerId"] == pays["_ps"]) & (led["order_item_id"] == pays["_pi"]), "left_anti")
    return led.select("sales_id", "tenant_id", "sellerId", "order_item_id", "sale_date", "grand_total",
                      F.datediff(date_lit(as_of), F.to_date("sale_date")).alias("days_open"))


def duplicate_settlements(spark: SparkSession, base_dir: str) -> DataFrame:
    pays = Tables(spark, base_dir).payment_records
    return (pays.groupBy("store_id", "order_item_id").agg(
        F.count(F.lit(1)).alias("settlements"), F.sum("shipping_fee").cast(MONEY_SUM).alias("total_fee"),
        F.min("settled_at").alias("first_settled"), F.max("settled_at").alias("last_settled"))
        .where(F.col("settlements") >= 2))


def store_settlement_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settled share and shipping fees of delivered items per store and month.

    Settlements are pre-aggregated per (store, item) before the join, so a
    ledger row meets at most one settlement summary row.
    """
    t = Tables(spark, base_dir)
    led = t.ledger_sales.where(F.col("sale_status") == "Delivered").select(
        "tenant_id", "sellerId", "order_item_id", month_key(F.col("sale_date")).alias("month_key"))
    pays = t.payment_records.groupBy("store_id", "order_item_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("shipping_fee").alias("_fee")).select(
        F.col("store_id").alias("_ps"), F.col("order_item_id").alias("_pi"), "_n", "_fee")
    joined = led.join(pays, (led["sellerId"] == pays["_ps"]) & (led["order_item_id"] == pays["_pi"]), "left")
    agg = joined.groupBy("tenant_id", "sellerId", "month_key").agg(
        F.count(F.lit(1)).alias("delivered"), F.count(F.when(F.col("_n") > 0, 1)).alias("settled"),
        F.sum("_fee").cast(MONEY_SUM).alias("fees"))
    return agg.select("tenant_id", "sellerId", "month_key", "delivered", "settled",
                      (F.col("settled") / F.col("delivered")).alias("settle_rate"), "fees")


def tier_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows without a covering tier range, and overlapping range pairs, per store.

    Overlaps are counted without enumerating pairs: with valid ranges, a pair
    is disjoint exactly when one ends before the other starts, so
    overlapping = C(n, 2) - #{(i, j): end_i < start_j}; the second term is a
    running count of range ends over the store's start/end events.
    """
    t = Tables(spark, base_dir)
    ledger, tiers = t.ledger_sales, t.seller_tiers
    day = F.to_date("sale_date")
    ranges = tiers.groupBy(F.col("store_id").alias("_t_store")).agg(
        F.collect_list(F.struct("start_date", "end_date")).alias("_r"))
    rows = ledger.select("sellerId", "sale_date").join(ranges, F.col("sellerId") == F.col("_t_store"), "left")
    covered = F.coalesce(F.exists("_r", lambda r: (r["start_date"] <= day) & (day <= r["end_date"])), F.lit(False))
    rows = rows.withColumn("_covered", covered)
    per_store = rows.groupBy("sellerId").agg(
        F.count(F.lit(1)).alias("ledger_rows"), F.count(F.when(~F.col("_covered"), 1)).alias("uncovered_rows"))

    valid = tiers.where(F.col("end_date").isNull() | (F.col("start_date") <= F.col("end_date")))
    events = valid.select("store_id", F.col("start_date").alias("d"), F.lit(0).alias("kind")).unionByName(
        valid.where(F.col("end_date").isNotNull()).select("store_id", F.col("end_date").alias("d"), F.lit(1).alias("kind")))
    w = Window.partitionBy("store_id").orderBy("d", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = events.withColumn("_ends_before", F.sum("kind").over(w))
    disjoint = events.where(F.col("kind") == 0).groupBy("store_id").agg(F.sum("_ends_before").alias("_disjoint"))
    n = valid.groupBy("store_id").agg(F.count(F.lit(1)).alias("_n"))
    overlaps = n.join(disjoint, "store_id", "left").select(
        F.col("store_id").alias("_o_store"),
        (F.col("_n") * (F.col("_n") - 1) / 2 - F.coalesce(F.col("_disjoint"), F.lit(0))).cast("bigint").alias("_pairs"))
    out = per_store.join(overlaps, per_store["sellerId"] == overlaps["_o_store"], "left")
    return out.select("sellerId", "ledger_rows", "uncovered_rows",
                      F.coalesce(F.col("_pairs"), F.lit(0)).cast("bigint").alias("overlapping_pairs"))


def pincode_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    pins = Tables(spark, base_dir).pincode_map
    d = F.lower(text.strip_blanks(F.col("district")))
    r = F.lower(text.strip_blanks(F.col("flipkart_region")))
    agg = pins.groupBy("pincode").agg(
        F.sort_array(F.collect_set(d)).alias("districts"), F.sort_array(F.collect_set(r)).alias("regions"),
        F.count(F.lit(1)).alias("office_rows"))
    return agg.where((F.size("districts") > 1) | (F.size("regions") > 1))


def duplicated_statement_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every report row of an item key that repeats within its tenant and event.

    Counts come from an aggregation joined back on the null-safe key, so a hot
    (or null) key is split by AQE's skew-join handling rather than buffered
    whole in one window partition.
    """
    rep = Tables(spark, base_dir).fk_sales_report
    key = F.regexp_replace(F.col("order_item_id"), "'", "")
    rows = rep.select("upload_id", "tenant_id", "store_id", "event_sub_type", key.alias("order_item_id"),
                      "final_invoice_amount").withColumn("_nk", null_safe_key(F.col("order_item_id")))
    counts = rows.groupBy("tenant_id", "event_sub_type", "_nk").agg(F.count(F.lit(1)).alias("copies")).where(
        F.col("copies") >= 2)
    out = rows.join(counts, ["tenant_id", "event_sub_type", "_nk"], "inner")
    return out.select("upload_id", "tenant_id", "store_id", "event_sub_type", "order_item_id",
                      "final_invoice_amount", "copies")


def ledger_fanout_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row multiplication of the ledger by channel and warehouse joins, computed from counts.

    The joined rows are never materialised: per-store match counts are joined
    instead, so the report costs one pass over the ledger.
    """
    t = Tables(spark, base_dir)
    ch = t.seller_channels.groupBy(F.col("tenant_id").alias("_c_tenant"), F.col("store_id").alias("_c_store")).agg(
        F.count(F.lit(1)).alias("_nc"))
    wh = t.channel_warehouses.groupBy(F.col("store_id").alias("_w_store")).agg(F.count(F.lit(1)).alias("_nw"))
    led = t.ledger_sales.select("tenant_id", "sellerId", "grand_total")
    led = led.join(ch, (led["tenant_id"] == F.col("_c_tenant")) & (led["sellerId"] == F.col("_c_store")), "left")
    led = led.join(wh, led["sellerId"] == F.col("_w_store"), "left")
    fan = (F.greatest(F.coalesce("_nc", F.lit(0)), F.lit(1)) * F.greatest(F.coalesce("_nw", F.lit(0)), F.lit(1))).cast("bigint")
    led = led.withColumn("fanout", fan)
    return led.groupBy("tenant_id", "sellerId").agg(
        F.count(F.lit(1)).alias("ledger_rows"), F.sum("fanout").alias("joined_rows"),
        F.sum("grand_total").cast(MONEY_SUM).alias("true_total"),
        F.sum(F.col("grand_total") * F.col("fanout")).cast(MONEY_SUM).alias("inflated_total"),
        F.max("fanout").alias("max_fanout"))


def cross_marketplace_sku_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    rows = t.ledger_sales.select("tenant_id", "sellerId", "sku_code", "total_items", "grand_total")
    rows = _channel_typed(rows, t.seller_channels).withColumn("sku", text.strip_blanks(F.col("sku_code")))
    return rows.groupBy("tenant_id", "sku", "channel_type").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("total_items"), F.lit(0)).cast("bigint").alias("units"),
        F.sum("grand_total").cast(MONEY_SUM).alias("gross"))


def pincode_demand_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    rows = t.ledger_sales.select("tenant_id", "order_id", "grand_total", F.trim(F.col("pin_code")).alias("dest"))
    rows = lookups.with_pincode(rows, lookups.pincode_directory(t.pincode_map), F.col("dest"), "d")
    region = F.when(F.col("d_found"), F.coalesce(F.col("d_region"), F.lit("unknown"))).otherwise(F.lit("unknown"))
    state = F.when(F.col("d_found"), F.upper(text.strip_blanks(F.col("d_state")))).otherwise(F.lit("unknown"))
    rows = rows.withColumn("region", region).withColumn("state", state)
    return rows.groupBy("region", "state").agg(
        F.countDistinct("tenant_id", "order_id").alias("orders"), F.count(F.lit(1)).alias("rows"),
        F.sum("grand_total").cast(MONEY_SUM).alias("gross"))


def approx_distinct_customers(spark: SparkSession, base_dir: str, lg_nom_entries: int = 14) -> DataFrame:
    """Distinct customers per store and month from mergeable theta sketches.

    Each task keeps one sketch per group and sketches merge in the shuffle;
    below 2^lg_nom_entries distinct values a theta sketch is exact, above it
    the relative standard error is about 1/sqrt(2^lg_nom_entries) (0.8%).
    """
    led = Tables(spark, base_dir).ledger_sales
    agg = led.groupBy("sellerId", month_key(F.col("sale_date")).alias("month_key")).agg(
        F.theta_sketch_agg(F.col("customer_id"), lg_nom_entries).alias("_s"))
    return agg.select("sellerId", "month_key", F.theta_sketch_estimate("_s").cast("double").alias("customers_est"))


def phrase_match_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    texts = t.fk_sales_report.select("tenant_id", F.col("product_title").alias("text")).where(F.col("text").isNotNull())
    names = t.catalog_products.select("tenant_id", F.col("name").alias("phrase"))
    return phrases.phrase_matches(texts, names).select(
        "tenant_id", F.col("text").alias("product_title"), "phrase", "start", "span")


DEFAULT_SKU_STEPS = ("prefix d", "prefix S", "lower", "suffix *", "suffix K")


def string_pipe(col, steps):
    """Fold ordered 'prefix s' / 'suffix s' / 'lower' steps into one Column expression."""
    out = col
    for step in steps:
        op, _, arg = step.partition(" ")
        if op == "prefix":
            out = F.concat(F.lit(arg), out)
        elif op == "suffix":
            out = F.concat(out, F.lit(arg))
        elif op == "lower":
            out = F.lower(out)
        else:
            raise ValueError(f"unknown step: {step}")
    return out


def sku_string_pipe(spark: SparkSession, base_dir: str, steps=DEFAULT_SKU_STEPS) -> DataFrame:
    cat = Tables(spark, base_dir).catalog_products
    return cat.select("product_id", string_pipe(F.col("code"), steps).alias("piped"))


def sales_report_validation(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Split the sales report into ``<path>/clean`` and ``<path>/quarantine``; by default in a new folder below the shared one."""
    checked = settled(validate_sales_report(Tables(spark, base_dir).fk_sales_report))
    write_validated(checked, path or new_run_dir(spark, "sales_report"))
    return checked.select("upload_id", "order_item_id", "event_sub_type", "valid", "reason")


KNOWN_EVENTS = ("Sale", "Cancellation", "Return", "Return Cancellation")


def validate_sales_report(rep: DataFrame) -> DataFrame:
    """One row per report line with valid flag and the first failing reason."""
    copy_no = F.row_number().over(Window.partitionBy(*rep.columns).orderBy(F.lit(1)))
    key = F.regexp_replace(F.col("order_item_id"), "'", "")
    reason = (F.when(key.isNull() | (key == ""), F.lit("no item id"))
              .when(F.col("event_sub_type").isNull() | ~F.col("event_sub_type").isin(*KNOWN_EVENTS), F.lit("unknown event"))
              .when(F.col("final_invoice_amount").isNull(), F.lit("no amount"))
              .when(F.col("_copy") > 1, F.lit("exact repeat")))
    out = rep.withColumn("_copy", copy_no).withColumn("reason", reason)
    return out.withColumn("valid", F.col("reason").isNull()).drop("_copy")


def write_validated(checked: DataFrame, path: str) -> None:
    """Lines without a ``reason`` to ``<path>/clean``, the others to ``<path>/quarantine``, replacing what was there."""
    checked.where("reason is null").write.mode("overwrite").parquet(f"{path}/clean")
    checked.where("reason is not null").write.mode("overwrite").parquet(f"{path}/quarantine")


def tax_report_validation(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Split the tax report into ``<path>/clean`` and ``<path>/quarantine``; by default in a new folder below the shared one."""
    checked = settled(validate_tax_report(Tables(spark, base_dir).amz_tax_report))
    write_validated(checked, path or new_run_dir(spark, "tax_report"))
    return checked.select("order_id", "report_type", "transaction_type", "invoice_number", "invoice_ts", "reason")


def validate_tax_report(rep: DataFrame) -> DataFrame:
    """Every report line with its parsed ``invoice_ts`` and the first ``reason`` why it can't be reconciled."""
    d = F.col("invoice_date")
    plain = F.regexp_extract(d, r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})$", 1)
    iso_day = F.regexp_extract(d, r"^(\d{4}-\d{2}-\d{2})T\d{2}:\d{2}:\d{2}(?:[+-]\d{2}:?\d{2}|Z)$", 1)
    iso_time = F.regexp_extract(d, r"^\d{4}-\d{2}-\d{2}T(\d{2}:\d{2}:\d{2})(?:[+-]\d{2}:?\d{2}|Z)$", 1)
    local = F.when(plain != "", plain).when(iso_day != "", F.concat_ws(" ", iso_day, iso_time))
    ts = F.try_to_timestamp(local, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    reason = (F.when(F.col("invoice_ts").isNull(), F.lit("bad date"))
              .when(F.col("invoice_number").isNull(), F.lit("no invoice"))
              .when(F.col("invoice_amount").isNull(), F.lit("no amount")))
    return rep.withColumn("invoice_ts", ts).withColumn("reason", reason)


def ledger_statement_view(spark: SparkSession, base_dir: str, tenant_id: int | None = None,
                          channel_type: str = "flipkart", date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    """Ledger lines of one marketplace and period, newest first (all tenants when ``tenant_id`` is None)."""
    t = Tables(spark, base_dir)
    led = recon.ledger_in_scope(t.ledger_sales, t.seller_channels, (channel_type,), date_from, date_to)
    if tenant_id is not None:
        led = led.where((F.col("tenant_id") == tenant_id) & (F.col("created_by") == str(tenant_id)))
    else:
        led = led.where(F.col("created_by") == F.col("tenant_id").cast("string"))
    return led.select("sales_id", "sellerId", "order_item_id", "sale_status", "grand_total", "sale_date").orderBy(
        F.col("sale_date").desc(), F.col("sales_id").asc())


def store_health_dashboard(spark: SparkSession, base_dir: str, date_from=DEFAULT_FROM, date_to=DEFAULT_TO,
                           as_of=DEFAULT_AS_OF, wait_days: int = DEFAULT_WAIT_DAYS) -> DataFrame:
    """Per-tenant counts of reconciliation problems, audit gap and unsettled items.

    Each input is reduced to one row per tenant before the joins, so the final
    joins are between small per-tenant tables.
    """
    t = Tables(spark, base_dir)
    tenants = t.ledger_sales.select("tenant_id").distinct()
    rc = recon_jobs.flipkart_statement_recon(spark, base_dir, date_from, date_to).groupBy("tenant_id").agg(
        F.count(F.when(F.col("recon_class") == "mismatch", 1)).alias("mismatches"),
        F.count(F.when(F.col("recon_class") == "only_statement", 1)).alias("only_statement"),
        F.count(F.when(F.col("recon_class") == "only_ledger", 1)).alias("only_ledger"))
    gaps = audit_jobs.both_audits(spark, base_dir, date_from, date_to).groupBy("tenant_id").agg(
        F.sum("gap").alias("audit_gap"))
    uns = unsettled_items(spark, base_dir, as_of, wait_days).groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("unsettled"))
    out = tenants.join(rc, "tenant_id", "left").join(gaps, "tenant_id", "left").join(uns, "tenant_id", "left")
    return out.select(
        "tenant_id", F.coalesce("mismatches", F.lit(0)).cast("bigint").alias("mismatches"),
        F.coalesce("only_statement", F.lit(0)).cast("bigint").alias("only_statement"),
        F.coalesce("only_ledger", F.lit(0)).cast("bigint").alias("only_ledger"),
        F.coalesce("audit_gap", F.lit(0.0)).alias("audit_gap"),
        F.coalesce("unsettled", F.lit(0)).cast("bigint").alias("unsettled"))
