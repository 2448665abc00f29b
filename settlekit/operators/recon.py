"""Statement-versus-ledger reconciliation.

Each marketplace statement is collapsed to one amount per tenant and key, the
seller's ledger likewise, and the two are matched with full-outer semantics
(null keys match each other). Every key ends in one class:

``equal``           both sides present and the amounts agree,
``mismatch``        both present, amounts differ (a missing amount is a difference),
``only_statement``  the marketplace reports it, the ledger does not,
``only_ledger``     the ledger has it, the marketplace does not.

Plan shape. Rather than collapsing each side and then running a null-safe full
outer join (which re-shuffles both sides on ``coalesce(key)/isnull(key)``),
both sides are tagged, unioned and aggregated by one ``groupBy(tenant, key)``
with per-side conditional aggregates: partial aggregation happens map-side, a
single exchange does collapse and match together, and null keys meet because
grouping treats null as a value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit.functions.dates import day_start
from settlekit.functions.nulls import collapsed_sum, count_if, not_in_keep_null, null_safe_key, sum_if

MONEY = "decimal(18,2)"
RECON_CLASSES = ("equal", "mismatch", "only_statement", "only_ledger")
PROBLEM_CLASSES = ("mismatch", "only_statement", "only_ledger")

# Status values each marketplace's reconciliation leaves out (null status is kept).
FLIPKART_STATEMENT_EVENTS = ("Sale", "Cancellation")
FLIPKART_LEDGER_EXCLUDED = ("Cancelled", "Cancellation", "Hold", "Cancel")
AMAZON_STATEMENT_EXCLUDED = ("Refund", "Cancel")
AMAZON_LEDGER_EXCLUDED = ("Cancelled", "Cancel", "Unshipped")
PAYTM_EXCLUDED = ("Merchant Cancelled", "User Cancelled")


def stores_of_types(channels: DataFrame, channel_types: Sequence[str]) -> DataFrame:
    """Distinct (tenant_id, store_id) whose channel_type is one of ``channel_types`` (case ignored)."""
    wanted = [t.lower() for t in channel_types]
    return (
        channels.where(F.lower(F.col("channel_type")).isin(wanted))
        .select("tenant_id", "store_id")
        .distinct()
    )


def ledger_in_scope(
    ledger: DataFrame,
    channels: DataFrame,
    channel_types: Sequence[str],
    date_from,
    date_to,
    excluded_statuses: Sequence[str] = (),
    stores: Sequence[str] | None = None,
) -> DataFrame:
    """Ledger rows of the given marketplaces inside ``[date_from 00:00, date_to 00:00]``.

    ``stores`` optionally restricts the ledger to chosen stores (ignored when empty).

    The store filter is a semi join, so a store listed twice never duplicates
    ledger rows; the date and status predicates are pushed to the scan. The
    store list is small and the planner broadcasts it from its size estimate
    (AQE re-checks the measured size at run time).
    """
    rows = ledger.where(F.col("sale_date").between(day_start(date_from), day_start(date_to)))
    if excluded_statuses:
        rows = rows.where(not_in_keep_null(F.col("sale_status"), excluded_statuses))
    if stores:
        rows = rows.where(F.col("sellerId").isin(list(stores)))
    typed = stores_of_types(channels, channel_types)
    return rows.join(
        typed,
        (rows["tenant_id"] == typed["tenant_id"]) & (rows["sellerId"] == typed["store_id"]),
        "left_semi",
    )


def classify(statement_present: Column, ledger_present: Column, difference: Column) -> Column:
    return (
        F.when(~ledger_present, F.lit("only_statement"))
        .when(~statement_present, F.lit("only_ledger"))
        .when(difference == 0, F.lit("equal"))
        .otherwise(F.lit("mismatch"))
    )


def _finish(df: DataFrame, key_cols: list[str], stmt_amt: Column, ledger_amt: Column,
            stmt_present: Column, ledger_present: Column) -> DataFrame:
    out = (
        df.withColumn("statement_amount", stmt_amt.cast(MONEY))
        .withColumn("ledger_amount", ledger_amt.cast(MONEY))
        .withColumn("_sp", stmt_present)
        .withColumn("_lp", ledger_present)
        .where(F.col("_sp") | F.col("_lp"))
        .withColumn("difference", (F.col("statement_amount") - F.col("ledger_amount")).cast(MONEY))
        .withColumn("recon_class", classify(F.col("_sp"), F.col("_lp"), F.col("difference")))
    )
    return out.select(*key_cols, "statement_amount", "ledger_amount", "difference", "recon_class")


def flipkart_statement_lines(report: DataFrame) -> DataFrame:
    """Sale and cancellation lines with the null-safe item key ``nk`` (every ' removed)."""
    item = F.regexp_replace(F.col("order_item_id"), "'", "")
    return (
        report.where(F.col("event_sub_type").isin(list(FLIPKART_STATEMENT_EVENTS)))
        .select("tenant_id", "store_id", "event_sub_type", "upload_id",
                F.col("final_invoice_amount").alias("amount"), null_safe_key(item).alias("nk"))
    )


def flipkart_recon(report: DataFrame, ledger: DataFrame, channels: DataFrame, date_from, date_to) -> DataFrame:
    """Sales report (sales net of cancellations per item) against the ledger, per tenant and item."""
    stmt = flipkart_statement_lines(report).withColumn("rows", F.lit(1))
    return flipkart_recon_from_lines(stmt, flipkart_ledger_lines(ledger, channels, date_from, date_to))


def flipkart_ledger_lines(ledger: DataFrame, channels: DataFrame, date_from, date_to) -> DataFrame:
    """Ledger rows to reconcile as ``(tenant_id, nk, amount, rows)``, with the item key of the statement lines."""
    led = ledger_in_scope(ledger, channels, ("flipkart", "2gud"), date_from, date_to, FLIPKART_LEDGER_EXCLUDED)
    return led.select("tenant_id", null_safe_key(F.regexp_replace(F.col("order_item_id"), "'", "")).alias("nk"),
                      F.col("grand_total").alias("amount"), F.lit(1).alias("rows"))


def latest_uploads(lines: DataFrame) -> DataFrame:
    """Of lines repeating (store, item, event) only those of the latest upload."""
    repeated = Window.partitionBy("store_id", "nk", "event_sub_type")
    return lines.withColumn("_latest", F.max("upload_id").over(repeated)).where("upload_id = _latest").drop("_latest")


def flipkart_recon_from_lines(lines: DataFrame, ledger_lines: DataFrame) -> DataFrame:
    """Reconciliation of statement lines ``(tenant_id, store_id, nk, event_sub_type, upload_id, amount, rows)``
    with ledger lines ``(tenant_id, nk, amount, rows)``.

    ``amount``/``rows`` may be per line (1 row) or already summed; the result is the same.
    """
    stmt = latest_uploads(lines).select("tenant_id", "nk", "event_sub_type", "amount", "rows", F.lit("S").alias("side"))
    led = ledger_lines.select("tenant_id", "nk", F.lit(None).cast("string").alias("event_sub_type"), "amount", "rows",
                              F.lit("L").alias("side"))
    is_sale = (F.col("side") == "S") & (F.col("event_sub_type") == "Sale")
    is_cancel = (F.col("side") == "S") & (F.col("event_sub_type") == "Cancellation")
    is_ledger = F.col("side") == "L"
    agg = stmt.unionByName(led).groupBy("tenant_id", "nk").agg(
        sum_if(is_sale, F.col("amount")).alias("sale_sum"), _rows_if(is_sale).alias("sale_n"),
        sum_if(is_cancel, F.col("amount")).alias("cancel_sum"), _rows_if(is_cancel).alias("cancel_n"),
        sum_if(is_ledger, F.col("amount")).alias("led_sum"), _rows_if(is_ledger).alias("led_n"),
    )
    sale = collapsed_sum(F.col("sale_sum"), F.col("sale_n"))
    cancel = F.when(F.col("cancel_n") > 0, collapsed_sum(F.col("cancel_sum"), F.col("cancel_n")))
    net = sale - F.coalesce(cancel, F.lit(0))
    agg = agg.withColumn("net", net).withColumn(
        "order_item_id", F.when(F.col("nk") == "", None).otherwise(F.expr("substring(nk, 2)")))
    stmt_present = (F.col("sale_n") > 0) & (F.col("net").isNull() | (F.col("net") != 0))
    led_present = F.col("led_n") > 0
    return _finish(agg, ["tenant_id", "order_item_id"], F.when(stmt_present, F.col("net")),
                   F.when(led_present, collapsed_sum(F.col("led_sum"), F.col("led_n"))), stmt_present, led_present)


def _rows_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("rows"))), F.lit(0))


def amazon_recon(tax_report: DataFrame, ledger: DataFrame, channels: DataFrame, date_from, date_to) -> DataFrame:
    """Tax-report invoices (B2C and B2B kept apart) against ledger invoices, per tenant."""
    stmt = (
        tax_report.where(not_in_keep_null(F.col("transaction_type"), AMAZON_STATEMENT_EXCLUDED))
        .groupBy("tenant_id", null_safe_key(F.col("invoice_number")).alias("nk"), "report_type")
        .agg(F.sum("invoice_amount").alias("s"), F.count(F.lit(1)).alias("n"))
        .where((F.col("nk") != "") | (F.col("n") == 1))
        .select("tenant_id", "nk",
                F.struct("report_type", collapsed_sum(F.col("s"), F.col("n")).alias("amount")).alias("stmt"),
                F.lit(None).cast(MONEY).alias("amount"), F.lit("S").alias("side"))
    )
    led = ledger_in_scope(ledger, channels, ("amazon",), date_from, date_to, AMAZON_LEDGER_EXCLUDED)
    led = led.select("tenant_id", null_safe_key(F.col("invoice_number")).alias("nk"),
                     F.lit(None).cast(stmt.schema["stmt"].dataType).alias("stmt"),
                     F.col("grand_total").alias("amount"), F.lit("L").alias("side"))
    is_ledger = F.col("side") == "L"
    # Statement groups per invoice are bounded by the number of report types.
    agg = stmt.unionByName(led).groupBy("tenant_id", "nk").agg(
        F.collect_list("stmt").alias("stmts"),
        sum_if(is_ledger, F.col("amount")).alias("led_sum"), count_if(is_ledger).alias("led_n"),
    )
    agg = agg.where((F.col("nk") != "") | (F.col("led_n") <= 1) | (F.size("stmts") > 0))
    led_present = (F.col("led_n") > 0) & ((F.col("nk") != "") | (F.col("led_n") == 1))
    agg = agg.withColumn("_lp", led_present).select(
        "tenant_id", "nk", "_lp", "led_sum", "led_n", F.explode_outer("stmts").alias("st"))
    agg = agg.withColumn("invoice_number", F.when(F.col("nk") == "", None).otherwise(F.expr("substring(nk, 2)")))
    agg = agg.withColumn("report_type", F.col("st.report_type"))
    return _finish(agg, ["tenant_id", "report_type", "invoice_number"], F.col("st.amount"),
                   F.when(F.col("_lp"), collapsed_sum(F.col("led_sum"), F.col("led_n"))),
                   F.col("st").isNotNull(), F.col("_lp"))


def paytm_recon(orders: DataFrame, ledger: DataFrame, channels: DataFrame, date_from, date_to) -> DataFrame:
    """Third-marketplace orders against ledger orders (``OI:`` prefix removed), per tenant and order."""
    stmt = (
        orders.where(F.col("item_taxable_value") > 0)
        .where(not_in_keep_null(F.col("item_status"), PAYTM_EXCLUDED))
        .select("tenant_id", null_safe_key(F.col("order_id")).alias("nk"),
                F.col("total_price").alias("amount"), F.lit("S").alias("side"))
    )
    led = ledger_in_scope(ledger, channels, ("paytm",), date_from, date_to, PAYTM_EXCLUDED)
    led = led.select("tenant_id", null_safe_key(F.regexp_replace(F.col("order_id"), "^OI:", "")).alias("nk"),
                     F.col("grand_total").alias("amount"), F.lit("L").alias("side"))
    is_stmt, is_ledger = F.col("side") == "S", F.col("side") == "L"
    agg = stmt.unionByName(led).groupBy("tenant_id", "nk").agg(
        sum_if(is_stmt, F.col("amount")).alias("s_sum"), count_if(is_stmt).alias("s_n"),
        sum_if(is_ledger, F.col("amount")).alias("led_sum"), count_if(is_ledger).alias("led_n"),
    )
    keyed = F.col("nk") != ""
    sp = (F.col("s_n") > 0) & (keyed | (F.col("s_n") == 1))
    lp = (F.col("led_n") > 0) & (keyed | (F.col("led_n") == 1))
    agg = agg.withColumn("order_id", F.when(keyed, F.expr("substring(nk, 2)")))
    return _finish(agg, ["tenant_id", "order_id"], F.when(sp, collapsed_sum(F.col("s_sum"), F.col("s_n"))),
                   F.when(lp, collapsed_sum(F.col("led_sum"), F.col("led_n"))), sp, lp)


def write_class_outputs(recon: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write mismatch, only_statement and only_ledger in one pass, one folder per class."""
    (recon.where(F.col("recon_class").isin(list(PROBLEM_CLASSES)))
     .write.mode("overwrite").partitionBy("recon_class").format(fmt).save(path))


def store_summary(recon: DataFrame) -> DataFrame:
    """Counts and amounts per tenant and class."""
    return recon.groupBy("tenant_id", "recon_class").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("statement_amount").alias("statement_total"),
        F.sum("ledger_amount").alias("ledger_total"),
        F.sum(F.abs(F.col("difference"))).alias("abs_difference"),
    )
