"""Audit of the marketplace fees other than shipping, and what products earn after fees.

Collection, fixed and closing fees depend on the order value and on the fee
card valid on the order date. Each audit reduces the ledger to one row per
item, sums the settlement lines per key before they are joined, and picks the
card from the few dated ones inside each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions import text
from settlekit.functions.dates import day_start, month_key
from settlekit.operators import lookups
from settlekit.operators.audit import pick_one
from settlekit.operators.recon import stores_of_types

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"
CLOSING_FEE_KEY = "Closing Fee"
ITEM_COLUMNS = ["sellerId", "order_id", "sales_id", "grand_total", "sale_date", "whid", "sale_status"]


def _or_zero(col: Column) -> Column:
    return F.coalesce(col, F.lit(0))


def audited_items(ledger: DataFrame, channels: DataFrame, channel_type: str, date_from, date_to) -> DataFrame:
    """One ledger row per tenant and order item of a marketplace's stores, sold in the period."""
    rows = ledger.where(F.col("order_item_id").isNotNull() & F.col("sale_date").between(day_start(date_from), day_start(date_to)))
    rows = rows.select("tenant_id", "order_item_id", *ITEM_COLUMNS)
    stores = stores_of_types(channels, (channel_type,))
    rows = rows.join(stores, (rows["tenant_id"] == stores["tenant_id"]) & (rows["sellerId"] == stores["store_id"]), "left_semi")
    return pick_one(rows, ["tenant_id", "order_item_id"], F.col("sales_id"))


def charged_lines(charges: DataFrame, payments: DataFrame, key: str) -> DataFrame:
    """Charges summed per store and ``key`` (order_id or order_item_id) of their settlement line."""
    owner = payments.select("payment_id", F.col("store_id").alias("line_store"), F.col(key).alias("line_key")).distinct()
    cod = F.upper(text.strip_blanks(F.col("payment_mode"))) == "COD"
    return charges.join(owner, "payment_id").groupBy("line_store", "line_key").agg(
        F.sum("collection_fee").alias("collection_fee"), F.sum("fixed_fee").alias("fixed_fee"),
        F.max(F.coalesce(cod, F.lit(False))).alias("cod"))


def fee_cards(slabs: DataFrame, fee_type: str) -> Column:
    """The cards of one fee with their slabs, for `lookups.with_valid_card`."""
    own = slabs.where(F.col("fee_type") == fee_type)
    # Slabs of one card may name different periods; the card then holds in each, with all its slabs.
    periods = own.select("card_id", "valid_from", "valid_to").distinct()
    cards = own.groupBy("card_id").agg(F.collect_list(F.struct("payment_mode", "value_from", "value_to", "fee")).alias("slabs"))
    return lookups.dated_cards(periods.join(cards, "card_id"), "slabs")


def with_applicable_fee(rows: DataFrame, cards: Column, value: str, payment_mode: str | None = None) -> DataFrame:
    """Add the fee that the card of the order date asks for, and the gap to the fee applied.

    Slabs without a payment mode fit every order, others only that of the
    column ``payment_mode``. The fee is null where no card or slab fits.
    """
    def fits(slab: Column) -> Column:
        mode = slab["payment_mode"].isNull()
        if payment_mode:
            mode |= slab["payment_mode"] == F.col(payment_mode)
        return mode & (slab["value_from"] <= F.col(value)) & (slab["value_to"].isNull() | (F.col(value) < slab["value_to"]))

    rows = lookups.with_valid_card(rows, cards, "order_date")
    fee = F.array_max(F.transform(F.filter("card.slabs", fits), lambda slab: slab["fee"])).cast(MONEY)
    rows = rows.withColumn("applicable_fee", fee).drop("card")
    return rows.withColumn("gap", (F.col("applied_fee") - F.col("applicable_fee")).cast(MONEY))


def collection_fees(ledger: DataFrame, channels: DataFrame, payments: DataFrame, charges: DataFrame, slabs: DataFrame,
                    date_from, date_to) -> DataFrame:
    """Cash-on-delivery collection fee per order: charged, asked for by the card, and the gap."""
    items = audited_items(ledger, channels, "flipkart", date_from, date_to)
    # Per store first, so that an order's lines count once however many items it has.
    orders = items.groupBy("tenant_id", "order_id", "sellerId").agg(F.sum("grand_total").alias("value"), F.min("sale_date").alias("sold"))
    lines = charged_lines(charges, payments, "order_id")
    orders = orders.join(lines, (orders["sellerId"] == lines["line_store"]) & (orders["order_id"] == lines["line_key"]), "left")
    orders = orders.groupBy("tenant_id", "order_id").agg(
        F.to_date(F.min("sold")).alias("order_date"), F.max("cod").alias("cod"),
        _or_zero(F.sum("value")).cast(MONEY).alias("order_value"), (-_or_zero(F.sum("collection_fee"))).cast(MONEY).alias("applied_fee"))
    orders = orders.where(F.col("cod").isNotNull()).withColumn("payment_mode", F.when(F.col("cod"), F.lit("COD")).otherwise(F.lit("PREPAID")))
    return with_applicable_fee(orders, fee_cards(slabs, "collection_fee"), "order_value", "payment_mode")


def _item_fees(items: DataFrame, lines: DataFrame, cards: Column) -> DataFrame:
    """Items with settlement lines (line_store, line_key, applied_fee), their applicable fee and the gap."""
    rows = items.join(lines, (items["sellerId"] == lines["line_store"]) & (items["order_item_id"] == lines["line_key"]))
    rows = rows.withColumns({"item_id": F.col("order_item_id"), "order_date": F.to_date("sale_date"), "item_value": F.col("grand_total")})
    return with_applicable_fee(rows, cards, "item_value")


def fixed_fees(ledger: DataFrame, channels: DataFrame, payments: DataFrame, charges: DataFrame, slabs: DataFrame,
               date_from, date_to) -> DataFrame:
    """Fixed fee per order item; repeated charges add up and charges taken back cancel."""
    items = audited_items(ledger, channels, "flipkart", date_from, date_to)
    lines = charged_lines(charges, payments, "order_item_id").select(
        "line_store", "line_key", (-_or_zero(F.col("fixed_fee"))).cast(MONEY).alias("applied_fee"))
    return _item_fees(items, lines, fee_cards(slabs, "fixed_fee"))


def closing_fees(ledger: DataFrame, channels: DataFrame, payments: DataFrame, slabs: DataFrame, date_from, date_to) -> DataFrame:
    """Closing fee per order item, charged in the serialised settlement details."""
    items = audited_items(ledger, channels, "amazon", date_from, date_to)
    fee = lookups.commission_entry(F.col("extra_details"), CLOSING_FEE_KEY).try_cast(lookups.EXACT)
    lines = payments.where(F.col("extra_details").isNotNull()).groupBy(
        F.col("store_id").alias("line_store"), F.col("order_item_id").alias("line_key")).agg(
        F.round(-_or_zero(F.sum(fee)), 2).cast(MONEY).alias("applied_fee"))
    return _item_fees(items, lines, fee_cards(slabs, "closing_fee"))


def net_proceeds(ledger: DataFrame, payments: DataFrame, charges: DataFrame) -> DataFrame:
    """Delivered and settled items, sales, fees and net per tenant, SKU and month.

    Only settled items count towards sales and fees. A line's fee is the total
    of its serialised commission array or, without one, its shipping, collection
    and fixed fee.
    """
    items = ledger.where((F.col("sale_status") == "Delivered") & F.col("order_item_id").isNotNull()).select(
        "tenant_id", "sellerId", "order_item_id", "sales_id", "sku_code", "sale_date", "grand_total")
    items = pick_one(items, ["tenant_id", "sellerId", "order_item_id"], F.col("sales_id"))
    extra = charges.groupBy("payment_id").agg(
        F.max(_or_zero(F.col("collection_fee")) + _or_zero(F.col("fixed_fee"))).alias("charged"))
    lines = payments.select("payment_id", "store_id", "order_item_id", "shipping_fee",
                            F.round(lookups.commission_total(F.col("extra_details")), 2).alias("commission")).join(extra, "payment_id", "left")
    fee = -F.coalesce("commission", _or_zero(F.col("shipping_fee")) + _or_zero(F.col("charged")))
    lines = lines.groupBy(F.col("store_id").alias("line_store"), F.col("order_item_id").alias("line_key")).agg(F.sum(fee).alias("fee"))
    rows = items.join(lines, (items["sellerId"] == lines["line_store"]) & (items["order_item_id"] == lines["line_key"]), "left")
    settled = F.col("line_key").isNotNull()
    totals = rows.groupBy("tenant_id", text.strip_blanks(F.col("sku_code")).alias("sku"), month_key(F.col("sale_date")).alias("month_key")).agg(
        F.count(F.lit(1)).alias("delivered"), F.count("line_key").alias("settled"),
        _or_zero(F.sum(F.when(settled, F.col("grand_total")))).cast(MONEY_SUM).alias("gross"), _or_zero(F.sum("fee")).cast(MONEY_SUM).alias("fees"))
    share = F.when(F.col("gross") != 0, F.col("fees").cast("double") / F.col("gross").cast("double"))
    return totals.withColumn("net", (F.col("gross") - F.col("fees")).cast(MONEY_SUM)).withColumn("fee_share", share).select(
        "tenant_id", "sku", "month_key", "delivered", "settled", "gross", "fees", "net", "fee_share")
