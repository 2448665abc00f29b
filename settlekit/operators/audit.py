"""Shipping fee audit: recompute each order's fee and compare with the fee charged.

For every audited ledger row the job derives the shipping zone (store pickup
or warehouse pincode versus customer pincode), the chargeable weight, the
seller tier valid on the sale date and - for flipkart - the rate card valid on
that date, then computes the applicable fee and the gap to what the
marketplace charged in its settlement line.

The whole audit is one DataFrame plan: the ledger is reduced to audited rows,
matched to its settlement line by a keyed join, and every reference lookup is
a keyed (mostly broadcast) join. Nothing is looked up row by row, and a row
with an unknown source pincode carries an ``error_reason`` instead of stopping
the run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions import rates
from settlekit.operators import lookups
from settlekit.functions.dates import date_lit, day_start, month_starts, next_month
from settlekit.operators.recon import stores_of_types

AUDIT_COLUMNS = [
    "tenant_id", "order_id", "item_id", "marketplace", "warehouse", "applied_zone", "applicable_zone",
    "applied_fee", "applicable_fee", "gap", "sale_status", "order_date", "applied_weight",
    "applicable_weight", "reco_head", "error_reason",
]
RECO_HEAD = "Shipping Fee"
# Ledger columns an audit reads; everything else is pruned before the first shuffle.
LEDGER_COLUMNS = [
    "sales_id", "tenant_id", "sellerId", "order_id", "order_item_id", "sale_status", "sale_date", "pin_code",
    "whid", "shipping_zone", "weight", "shipment_length", "shipment_breadth", "shipment_height", "sku_code",
    "total_items",
]


@dataclass
class AuditInputs:
    ledger: DataFrame
    channels: DataFrame
    warehouses: DataFrame
    payments: DataFrame
    catalog: DataFrame
    pincodes: DataFrame
    tiers: DataFrame
    cards: DataFrame
    # First settlement lines per order_id and order_item_id if they are kept (see ``FirstSettlements``).
    first_lines: dict[str, DataFrame] | None = None

    @classmethod
    def from_tables(cls, t) -> "AuditInputs":
        return cls(t.ledger_sales, t.seller_channels, t.channel_warehouses, t.payment_records,
                   t.catalog_products, t.pincode_map, t.seller_tiers, t.rate_cards)


def pin_is_nonzero(pin: Column) -> Column:
    """A customer pincode that reads as a non-zero integer after trimming blanks."""
    return F.coalesce(F.trim(pin).try_cast("bigint"), F.lit(0)) != 0


def settlement_lines(payments: DataFrame, key: str) -> DataFrame:
    """Settlement lines with details as ``(store_id, key, payment_id, shipping_fee, handling_fee, pay_zone)``.

    The fee and zone are parsed here, so that later shuffles carry a few narrow
    columns instead of the settlement text.
    """
    return payments.where(F.col("extra_details").isNotNull()).select(
        "store_id", F.col(key).alias("key"), "payment_id", "shipping_fee",
        lookups.handling_fee(F.col("extra_details")).alias("handling_fee"),
        lookups.applied_zone_text(F.col("extra_details")).alias("pay_zone"))


def _first_payment(inp: AuditInputs, stores: DataFrame, key: str) -> DataFrame:
    """Smallest payment_id per (store_id, key) among lines of ``stores`` with settlement details."""
    lines = settlement_lines(inp.payments, key) if inp.first_lines is None else inp.first_lines[key]
    lines = lines.join(stores.select("store_id"), "store_id", "left_semi")
    if inp.first_lines is None:
        lines = pick_one(lines, ["store_id", "key"], F.col("payment_id"))
    return lines.withColumnsRenamed({"store_id": "_pay_store", "key": "_pay_key"})


def pick_one(rows: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order``."""
    cols = [c for c in rows.columns if c not in keys]
    picked = rows.groupBy(*keys).agg(F.min_by(F.struct(*cols), order).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def _recomputed(rows: DataFrame, inp: AuditInputs) -> DataFrame:
    """Audit frame of selected rows: zone, weights, tier, fee and gap by the rules of each row's marketplace.

    Selected rows hold LEDGER_COLUMNS, win, payment_id, marketplace, item_id, applied_zone, applied_fee and
    warehouse_pin (null where goods leave from the store). Rows of both marketplaces can be mixed, so every
    reference table is read and joined once for all of them.
    """
    amazon = F.col("marketplace") == "amazon"
    rows = lookups.with_store_channel(rows, inp.channels, cols=("pickup_pincode",))
    source = F.coalesce("warehouse_pin", "store_pickup_pincode")
    rows = lookups.with_zone(rows, inp.pincodes, source, F.trim(F.col("pin_code")))
    rows = lookups.with_weights(lookups.with_product(rows, inp.catalog))
    rows = lookups.with_multipliers(lookups.with_tier(rows, inp.tiers))
    rows = rows.withColumns({
        "order_date": F.to_date("sale_date"),
        "warehouse": F.col("whid"),
        "reco_head": F.lit(RECO_HEAD),
        "applied_weight": F.when(amazon, F.col("az_applied_weight")).otherwise(F.col("fk_applied_weight")),
        "applicable_weight": F.when(amazon, F.col("az_applicable_weight")).otherwise(F.col("fk_applicable_weight")),
    })
    weight = rates.fee_weight(F.col("applicable_weight"), F.col("applied_weight"))
    rows = lookups.with_card_fee(rows, inp.cards, weight)
    amazon_fee = rates.amazon_slab_fee(F.coalesce(weight, F.lit(0.0)), F.col("applicable_zone")) * F.col("az_multiplier")
    flipkart_fee = F.when(weight.isNull(), F.lit(0.0)).otherwise(F.col("card_fee")) * F.col("fk_multiplier")
    fee = F.when(F.col("applicable_zone").isNotNull(), F.when(amazon, amazon_fee).otherwise(flipkart_fee))
    rows = rows.withColumn("applicable_fee", F.round(fee, 2))
    return rows.withColumn("gap", F.col("applied_fee") - F.col("applicable_fee"))


@dataclass(frozen=True)
class AuditWindows:
    """Which sale-date windows an audit covers.

    One window ``[date_from 00:00, date_to 00:00]``, or - with ``monthly`` -
    every month m from ``date_from``'s month to ``date_to``'s month with window
    ``[m 00:00, first of next month 00:00]``. A row sold exactly at midnight on
    a first of month lies in two monthly windows. Each row carries its
    window's start date in column ``win``, and every per-window choice (one
    row per order, the warehouse switch) is keyed by it, so all months are
    audited in one pass over the ledger.
    """
    date_from: object
    date_to: object
    monthly: bool = False

    def apply(self, ledger: DataFrame) -> DataFrame:
        if not self.monthly:
            rows = ledger.where(F.col("sale_date").between(day_start(self.date_from), day_start(self.date_to)))
            # Derived from a column (not a literal) so per-window joins stay hash joins after constant folding.
            return rows.withColumn("win", F.when(F.col("sale_date").isNotNull(), date_lit(self.date_from)))
        first = month_starts(self.date_from, self.date_to)[0]
        last = month_starts(self.date_from, self.date_to)[-1]
        rows = ledger.where(F.col("sale_date").between(day_start(first), day_start(next_month(last))))
        month = F.trunc(F.col("sale_date"), "month")
        at_first_midnight = F.col("sale_date") == month.cast("timestamp_ntz")
        wins = F.filter(F.array(month, F.when(at_first_midnight, F.add_months(month, -1))),
                        lambda w: w.isNotNull() & (w >= date_lit(first)) & (w <= date_lit(last)))
        return rows.withColumn("win", F.explode(wins))


def _as_windows(date_from, date_to) -> AuditWindows:
    return date_from if isinstance(date_from, AuditWindows) else AuditWindows(date_from, date_to)


def _amazon_selected(inp: AuditInputs, date_from, date_to) -> DataFrame:
    """One settled ledger row per amazon order, ready for ``_recomputed``."""
    windows = _as_windows(date_from, date_to)
    stores = stores_of_types(inp.channels, ("amazon",))
    led = windows.apply(inp.ledger.select(*LEDGER_COLUMNS)).where(pin_is_nonzero(F.col("pin_code")))
    led = led.join(stores, (led["tenant_id"] == stores["tenant_id"]) & (led["sellerId"] == stores["store_id"]),
                   "left_semi")
    pay = _first_payment(inp, stores, "order_id")
    led = led.join(pay, (led["sellerId"] == pay["_pay_store"]) & (led["order_id"] == pay["_pay_key"]), "inner")
    led = led.drop("_pay_store", "_pay_key")
    order = F.struct(F.col("order_item_id").isNull(), F.col("order_item_id"), F.col("sales_id"))
    led = pick_one(led, ["win", "tenant_id", "order_id"], order)
    return led.select(
        *LEDGER_COLUMNS, "win", "payment_id", F.lit("amazon").alias("marketplace"), F.col("order_item_id").alias("item_id"),
        F.col("shipping_zone").alias("applied_zone"), F.col("handling_fee").alias("applied_fee"),
        F.lit(None).cast("string").alias("warehouse_pin"))


def amazon_audit_rows(inp: AuditInputs, date_from, date_to=None) -> DataFrame:
    """Audit frame for amazon orders: AUDIT_COLUMNS plus win, tier, payment_id and sales_id."""
    return _recomputed(_amazon_selected(inp, date_from, date_to), inp)


def warehouse_sourced(inp: AuditInputs, date_from, date_to=None) -> DataFrame:
    """Qualified flipkart rows (in scope, with a settlement line) with the warehouse-source flag ``_from_wh``."""
    windows = _as_windows(date_from, date_to)
    stores = stores_of_types(inp.channels, ("flipkart",))
    led = windows.apply(inp.ledger.select(*LEDGER_COLUMNS)).where(
        pin_is_nonzero(F.col("pin_code")) & F.col("shipment_length").isNotNull())
    led = led.join(stores, (led["tenant_id"] == stores["tenant_id"]) & (led["sellerId"] == stores["store_id"]),
                   "left_semi")
    pay = _first_payment(inp, stores, "order_item_id")
    led = led.join(pay, (led["sellerId"] == pay["_pay_store"]) & (led["order_item_id"] == pay["_pay_key"]), "inner")
    led = led.drop("_pay_store", "_pay_key")
    # Warehouse source: the store's smallest known warehouse postal code.
    wh = (inp.warehouses.where(F.col("postal_code").isNotNull())
          .groupBy("store_id").agg(F.min("postal_code").alias("wh_postal")))
    wh = wh.withColumnRenamed("store_id", "_wh_store")
    led = led.join(wh, led["sellerId"] == wh["_wh_store"], "left").drop("_wh_store")
    return led.withColumn("_from_wh", F.col("whid").isNull() & F.col("wh_postal").isNotNull())


def warehouse_switch(inp: AuditInputs, date_from, date_to=None) -> DataFrame:
    """Windows (``_flag_win``) holding at least one warehouse-sourced qualified flipkart row.

    Same rows as ``warehouse_sourced(...).where(_from_wh)``, found with semi joins
    over key columns only (no settlement parsing, no first-payment choice), so
    the switch costs a narrow pass instead of a second full one.
    """
    windows = _as_windows(date_from, date_to)
    led = windows.apply(inp.ledger.select("tenant_id", "sellerId", "order_item_id", "sale_date", "pin_code",
                                          "shipment_length", "whid"))
    led = led.where(pin_is_nonzero(F.col("pin_code")) & F.col("shipment_length").isNotNull() & F.col("whid").isNull())
    stores = stores_of_types(inp.channels, ("flipkart",))
    led = led.join(stores, (led["tenant_id"] == stores["tenant_id"]) & (led["sellerId"] == stores["store_id"]),
                   "left_semi")
    wh = inp.warehouses.where(F.col("postal_code").isNotNull()).select(F.col("store_id").alias("_wh_store"))
    led = led.join(wh, led["sellerId"] == wh["_wh_store"], "left_semi")
    paid = settlement_lines(inp.payments, "order_item_id") if inp.first_lines is None else inp.first_lines["order_item_id"]
    paid = paid.select(F.col("store_id").alias("_pay_store"), F.col("key").alias("_pay_item"))
    led = led.join(paid, (led["sellerId"] == paid["_pay_store"]) & (led["order_item_id"] == paid["_pay_item"]),
                   "left_semi")
    return led.groupBy(F.col("win").alias("_flag_win")).agg(F.lit(True).alias("_switch"))


def _flipkart_selected(inp: AuditInputs, date_from, date_to, switch: bool | None) -> DataFrame:
    """One ledger row per settled flipkart order item with a zone and a fee, ready for ``_recomputed``."""
    led = warehouse_sourced(inp, date_from, date_to)
    if switch is None:
        # Whole-set switch per window: when any row of the window is warehouse-sourced, only
        # those rows are audited. The flag comes from narrow semi joins over key columns, a
        # one-row-per-window table joined back.
        flags = warehouse_switch(inp, date_from, date_to)
        led = led.join(F.broadcast(flags), led["win"] == flags["_flag_win"], "left").drop("_flag_win")
        led = led.withColumn("_switch", F.coalesce(F.col("_switch"), F.lit(False)))
    else:
        led = led.withColumn("_switch", F.lit(switch))
    led = led.where(~F.col("_switch") | F.col("_from_wh")).withColumn("warehouse_pin", F.when(F.col("_switch"), F.col("wh_postal")))
    led = pick_one(led, ["win", "tenant_id", "order_item_id"], F.col("sales_id"))
    fee = F.coalesce(F.abs(F.col("shipping_fee")), F.lit(0)).cast("decimal(18,2)").cast("double")
    led = led.select(
        *LEDGER_COLUMNS, "win", "payment_id", F.lit("flipkart").alias("marketplace"), F.col("order_item_id").alias("item_id"),
        F.col("pay_zone").alias("applied_zone"), fee.alias("applied_fee"), F.col("warehouse_pin").cast("string"))
    return led.where((F.col("applied_zone") != "") & (F.col("applied_fee") != 0))


def flipkart_audit_rows(inp: AuditInputs, date_from, date_to=None, switch: bool | None = None) -> DataFrame:
    """Audit frame for flipkart order items: AUDIT_COLUMNS plus win, tier, payment_id and sales_id.

    ``switch`` fixes the warehouse switch when the caller knows it for the whole
    set (an incremental re-audit of a few items); by default it is derived
    from the rows of each window.
    """
    return _recomputed(_flipkart_selected(inp, date_from, date_to, switch), inp)


def project(audit: DataFrame) -> DataFrame:
    return audit.select(*AUDIT_COLUMNS)


def both_audits(inp: AuditInputs, date_from, date_to=None, switch: bool | None = None) -> DataFrame:
    """Both marketplaces' audit frames (with win, tier, payment_id, sales_id, sellerId), looked up together."""
    rows = _amazon_selected(inp, date_from, date_to).unionByName(_flipkart_selected(inp, date_from, date_to, switch))
    return _recomputed(rows, inp).select(*AUDIT_COLUMNS, "win", "tier", "payment_id", "sales_id", "sellerId")


def zone_mismatches(audits: DataFrame) -> DataFrame:
    differs = ~F.col("applied_zone").eqNullSafe(F.col("applicable_zone"))
    not_return = F.col("sale_status").isNull() | (F.col("sale_status") != "Return")
    fk_ok = (F.col("marketplace") != "flipkart") | (
        F.col("applied_zone").isNotNull() & ~F.col("applied_zone").isin("", "0"))
    return audits.where(differs & not_return & fk_ok).select(
        "marketplace", "tenant_id", "order_id", "item_id", "applied_zone", "applicable_zone", "sale_status")


def gap_summary(audits: DataFrame) -> DataFrame:
    return audits.groupBy("marketplace", "applicable_zone", "tier").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("gap").alias("total_gap"),
        F.count(F.when(F.col("gap") > 0, 1)).alias("overcharged"),
        F.sum("applied_fee").alias("total_applied"),
    )


def overcharges(audits: DataFrame, threshold: float = 0.0) -> DataFrame:
    return audits.where(F.col("gap") > F.lit(threshold)).select(
        "marketplace", "tenant_id", "item_id", "order_id", "payment_id", "gap", "applicable_zone")


def gap_quantiles(audits: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """n and approximate q50/q90/q99 of the gap per marketplace.

    ``percentile_approx`` keeps a bounded-size summary per group (map-side
    merge), returns values that occur in the data, and with ``accuracy``
    10000 its rank error is at most n/10000.
    """
    q = F.percentile_approx("gap", [0.5, 0.9, 0.99], accuracy)
    return (
        audits.where(F.col("gap").isNotNull()).groupBy("marketplace")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("marketplace", "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"),
                F.col("q")[2].alias("q99"))
    )
