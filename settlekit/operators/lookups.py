"""Per-row lookups against the store registry and reference tables.

Every lookup first reduces its table to one row per lookup key, so joining it
never multiplies the fact rows and no post-join deduplication (and shuffle) is
needed. Only the rate cards, a handful of rows, are broadcast explicitly. The
pincode directory and store-level tables grow, so their join strategy is left
to Spark's size checks: the planner broadcasts a side estimated under
``spark.sql.autoBroadcastJoinThreshold`` and AQE re-plans from measured sizes,
splitting skewed partitions of a hot store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions import rates

SOURCE_UNKNOWN = "source pincode unknown"


# --------------------------------------------------------------------------- stores

def channel_per_store(channels: DataFrame) -> DataFrame:
    """One row per (tenant_id, store_id): the channel row with the smallest channel_id."""
    pick = F.min_by(F.struct("channel_id", "channel_type", "pickup_pincode"), F.col("channel_id"))
    return (
        channels.groupBy("tenant_id", "store_id").agg(pick.alias("c"))
        .select("tenant_id", "store_id", "c.channel_id", "c.channel_type", "c.pickup_pincode")
    )


def with_store_channel(rows: DataFrame, channels: DataFrame, cols=("channel_type", "pickup_pincode"),
                       tenant_col: str = "tenant_id", store_col: str = "sellerId") -> DataFrame:
    """Left-join the store's channel attributes (smallest channel_id) onto each row."""
    ch = channel_per_store(channels).select(
        F.col("tenant_id").alias("_ch_tenant"), F.col("store_id").alias("_ch_store"),
        *[F.col(c).alias(f"_ch_{c}") for c in cols])
    out = rows.join(ch, (rows[tenant_col] == ch["_ch_tenant"]) & (rows[store_col] == ch["_ch_store"]), "left")
    for c in cols:
        out = out.withColumnRenamed(f"_ch_{c}", f"store_{c}")
    return out.drop("_ch_tenant", "_ch_store")


def normalised_channel_type(col: Column) -> Column:
    return F.coalesce(F.lower(F.trim(col)), F.lit("unknown"))


# --------------------------------------------------------------------------- pincodes

def pincode_directory(pincodes: DataFrame) -> DataFrame:
    """One row per pincode: first by office_name, district, region ascending, nulls first."""
    order = F.struct("office_name", "district", "flipkart_region")
    pick = F.min_by(F.struct("district", "flipkart_region", "statename"), order)
    return (
        pincodes.groupBy("pincode").agg(pick.alias("p"))
        .select("pincode", F.col("p.district").alias("district"),
                F.col("p.flipkart_region").alias("region"), F.col("p.statename").alias("statename"))
    )


def with_pincode(rows: DataFrame, directory: DataFrame, pin: Column, prefix: str) -> DataFrame:
    """Left-join a pincode's district/region/state as ``<prefix>_district`` etc. plus ``<prefix>_found``."""
    d = directory.select(
        F.col("pincode").alias(f"{prefix}_pin"), F.col("district").alias(f"{prefix}_district"),
        F.col("region").alias(f"{prefix}_region"), F.col("statename").alias(f"{prefix}_state"),
        F.lit(True).alias(f"{prefix}_found"))
    rows = rows.withColumn(f"_{prefix}_key", pin)
    out = rows.join(d, rows[f"_{prefix}_key"] == d[f"{prefix}_pin"], "left")
    return out.withColumn(f"{prefix}_found", F.coalesce(F.col(f"{prefix}_found"), F.lit(False))).drop(
        f"{prefix}_pin", f"_{prefix}_key")


def with_zone(rows: DataFrame, pincodes: DataFrame, source: Column, destination: Column) -> DataFrame:
    """Adds source_pincode, destination_pincode, applicable_zone and error_reason.

    A destination missing from the directory has district and region ''; an
    unknown source gives a null zone and an error reason, and the row goes on.
    """
    directory = pincode_directory(pincodes)
    rows = rows.withColumn("source_pincode", source).withColumn("destination_pincode", destination)
    rows = with_pincode(rows, directory, F.col("source_pincode"), "src")
    rows = with_pincode(rows, directory, F.col("destination_pincode"), "dst")
    dst_district = F.when(F.col("dst_found"), F.col("dst_district")).otherwise(F.lit(""))
    dst_region = F.when(F.col("dst_found"), F.col("dst_region")).otherwise(F.lit(""))
    zone = rates.zone_of(F.col("src_district"), dst_district, F.col("src_region"), dst_region)
    known = F.col("src_found")
    return (
        rows.withColumn("applicable_zone", F.when(known, zone))
        .withColumn("error_reason", F.when(~known, F.lit(SOURCE_UNKNOWN)))
        .drop("src_district", "src_region", "src_state", "src_found",
              "dst_district", "dst_region", "dst_state", "dst_found")
    )


# --------------------------------------------------------------------------- products

def product_per_code(catalog: DataFrame) -> DataFrame:
    """One catalog row per (tenant_id, code): the smallest product_id."""
    pick = F.min_by(F.struct("product_id", "length", "breadth", "height", "weight"), F.col("product_id"))
    return (
        catalog.groupBy("tenant_id", "code").agg(pick.alias("p"))
        .select("tenant_id", "code", F.col("p.length").alias("p_length"), F.col("p.breadth").alias("p_breadth"),
                F.col("p.height").alias("p_height"), F.col("p.weight").alias("p_weight"),
                F.lit(True).alias("p_found"))
    )


def with_product(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    p = product_per_code(catalog).withColumnRenamed("tenant_id", "_p_tenant")
    out = rows.join(p, (rows["tenant_id"] == p["_p_tenant"]) & (rows["sku_code"] == p["code"]), "left")
    return out.withColumn("p_found", F.coalesce(F.col("p_found"), F.lit(False))).drop("_p_tenant", "code")


def with_weights(rows: DataFrame) -> DataFrame:
    """Applied and applicable chargeable weights under both marketplaces' unit rules."""
    qty = F.col("total_items")
    lw, ll, lb, lh = (F.col(c) for c in ("weight", "shipment_length", "shipment_breadth", "shipment_height"))
    pw, pl, pb, ph = (F.col(c) for c in ("p_weight", "p_length", "p_breadth", "p_height"))
    found = F.col("p_found")
    return rows.withColumns({
        "az_applied_weight": rates.with_qty_guard(rates.applied_weight(lw, ll, lb, lh, grams=True, qty=None), qty),
        "az_applicable_weight": rates.with_qty_guard(
            rates.applicable_weight(found, pw, pl, pb, ph, grams=False, qty=qty), qty),
        "fk_applied_weight": rates.with_qty_guard(rates.applied_weight(lw, ll, lb, lh, grams=False, qty=qty), qty),
        "fk_applicable_weight": rates.with_qty_guard(
            rates.applicable_weight(found, pw, pl, pb, ph, grams=True, qty=qty), qty),
    })


# --------------------------------------------------------------------------- tiers

def _best_tier(ranges: Column, day: Column) -> Column:
    cands = F.filter(ranges, lambda r: (r["start_date"] <= day) & (day <= r["end_date"]))
    ordered = F.array_sort(
        cands,
        lambda a, b: F.when(a["start_date"] > b["start_date"], -1).when(a["start_date"] < b["start_date"], 1)
        .when(a["tier"] < b["tier"], -1).when(a["tier"] > b["tier"], 1).otherwise(0),
    )
    return F.coalesce(F.try_element_at(ordered, F.lit(1))["tier"], F.lit(rates.DEFAULT_TIER))


def with_tier(rows: DataFrame, tiers: DataFrame, store_col: str = "sellerId", date_col: str = "sale_date") -> DataFrame:
    """The store's tier on the row's date: latest start wins, ties to the smallest tier; default bronze.

    The tier history is reduced to one array of ranges per store and joined on
    the store, and the choice is made with array functions inside each row:
    the fact rows are never multiplied by candidate ranges and need no
    per-row regrouping. The per-store table is as small as the tier history;
    the planner broadcasts it, and a hot store on the fact side is split by
    AQE's skew-join handling otherwise.
    """
    t = tiers.select(F.col("store_id").alias("_t_store"), F.col("start_date"), F.col("end_date"),
                     rates.normalise_tier(F.col("tier")).alias("tier"))
    per_store = t.groupBy("_t_store").agg(F.collect_list(F.struct("start_date", "end_date", "tier")).alias("_ranges"))
    out = rows.join(per_store, rows[store_col] == per_store["_t_store"], "left")
    return out.withColumn("tier", _best_tier(F.col("_ranges"), F.to_date(F.col(date_col)))).drop("_t_store", "_ranges")


def with_multipliers(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"az_multiplier": rates.amazon_multiplier(F.col("tier")),
                             "fk_multiplier": rates.flipkart_multiplier(F.col("tier"))})


# --------------------------------------------------------------------------- settlements

HANDLING_FEE_KEY = "FBA Weight Handling Fee"
# Wide enough to add the numbers of settlement details without rounding them first.
EXACT = "decimal(28,6)"
_COMMISSION_ARRAY = r's:8:"Commsion";a:\d+:\{([^}]*)\}'
_NUMBER = r'(?:d:|i:|s:\d+:")(-?[0-9]+(?:\.[0-9]*)?)'
_ZONE_LINE = r"Shipping Zone[^\n]*(National|Local|Zonal)"


def commission_entry(extra: Column, name: str) -> Column:
    """Number text stored under ``name`` in the serialised commission array; null if there is none."""
    inner = F.regexp_extract(extra, _COMMISSION_ARRAY, 1)
    return F.nullif(F.regexp_extract(inner, rf's:\d+:"{name}";{_NUMBER}', 1), F.lit(""))


def commission_total(extra: Column) -> Column:
    """Sum of all numbers in the serialised commission array; null if the details hold no such array."""
    numbers = F.regexp_extract_all(F.regexp_extract(extra, _COMMISSION_ARRAY, 1), F.lit(rf's:\d+:"[^"]*";{_NUMBER}'), F.lit(1))
    zero = F.lit(0).cast(EXACT)
    total = F.aggregate(numbers, zero, lambda acc, n: (acc + F.coalesce(n.try_cast(EXACT), zero)).cast(EXACT))
    return F.when(extra.rlike(_COMMISSION_ARRAY), total)


def handling_fee(extra: Column) -> Column:
    """Weight-handling fee inside the serialised commission array, absolute; 0 if absent; null if no details."""
    value = F.abs(commission_entry(extra, HANDLING_FEE_KEY).try_cast("double"))
    return F.when(extra.isNull(), F.lit(None).cast("double")).otherwise(F.coalesce(value, F.lit(0.0)))


def applied_zone_text(extra: Column) -> Column:
    """Last zone word on the first line naming 'Shipping Zone' followed by a zone; '' when none."""
    return F.coalesce(F.regexp_extract(extra, _ZONE_LINE, 1), F.lit(""))


def payment_fees(payments: DataFrame) -> DataFrame:
    return payments.select(
        "payment_id",
        handling_fee(F.col("extra_details")).alias("handling_fee"),
        applied_zone_text(F.col("extra_details")).alias("applied_zone"),
        F.coalesce(F.abs(F.col("shipping_fee")), F.lit(0)).cast("decimal(18,2)").alias("shipping_fee_abs"),
    )


# --------------------------------------------------------------------------- rate cards

CARD_ZONES = ("LOCAL", "ZONAL", "NATIONAL")
# Only these entries are read, so other entries of a card may hold anything.
_CARD_SCHEMA = ", ".join(f"{name} map<string,string>" for name in ("WEIGHT_SLAB", *CARD_ZONES))


def _zone_arrays(cards: DataFrame) -> DataFrame:
    """Per shipping card and zone: slab labels and rates by slab position."""
    parsed = (
        cards.where(F.col("fee_type") == "shipping_fee")
        .withColumn("j", F.from_json(F.col("extra_2"), _CARD_SCHEMA))
        .withColumn("labels", F.map_values(F.col("j")["WEIGHT_SLAB"]))
        .where(F.col("labels").isNotNull())
    )
    zones = F.array(*[F.struct(F.lit(z).alias("zone"), F.map_values(F.col("j")[z]).alias("rates"))
                      for z in CARD_ZONES])
    per_zone = parsed.select("card_id", "valid_from", "valid_to", "labels", F.explode(zones).alias("z"))
    return per_zone.select("card_id", "valid_from", "valid_to", "labels", "z.*").where(F.col("rates").isNotNull())


def rate_card_rows(cards: DataFrame) -> DataFrame:
    """One row per shipping card, zone and slab position present in both the slab list and the zone."""
    pairs = F.arrays_zip(F.col("labels").alias("label"), F.col("rates").alias("rate"))
    out = _zone_arrays(cards).select("card_id", "valid_from", "valid_to", "zone", F.posexplode(pairs).alias("slab_pos", "p"))
    return (
        out.where(F.col("p.label").isNotNull() & F.col("p.rate").isNotNull())
        .select("card_id", "valid_from", "valid_to", "zone", F.col("slab_pos").cast("int"),
                F.col("p.label").alias("slab_label"), F.col("p.rate").try_cast("int").alias("rate"))
    )


def card_slabs(cards: DataFrame) -> DataFrame:
    """Per card and zone (Local/Zonal/National): slab labels and rates in slab order; a missing rate stays a gap."""
    return _zone_arrays(cards).select(
        "card_id", "valid_from", "valid_to", F.initcap(F.col("zone")).alias("zone"), "labels",
        F.transform("rates", lambda r: r.try_cast("int")).alias("rates"))


def dated_cards(periods: DataFrame, *content: str) -> Column:
    """All cards as one array value, the first to hold on a day being the valid one (see `with_valid_card`).

    ``periods`` has card_id, valid_from, valid_to (inclusive, null = open) and
    the ``content`` columns; a card may have several periods. It is a fixed-size
    table, read once per query as a scalar subquery, so rows need no join and
    no row per day. A period that ends before it starts holds on no day.
    """
    latest_first = F.sort_array(F.collect_list(F.struct("valid_from", "card_id", "valid_to", *content)), asc=False)
    return periods.where("valid_from is not null").agg(latest_first).scalar()


def with_valid_card(rows: DataFrame, cards: Column, day: str) -> DataFrame:
    """Add ``card``, the one valid on the date column ``day``: latest valid_from, then largest card_id; null if there is none."""
    def holds(card: Column) -> Column:
        return (card["valid_from"] <= F.col(day)) & (card["valid_to"].isNull() | (F.col(day) <= card["valid_to"]))

    return rows.withColumn("_cards", cards).withColumn("card", F.get(F.filter("_cards", holds), F.lit(0))).drop("_cards")


def shipping_cards(cards: DataFrame) -> Column:
    """Shipping cards with the slabs of their zones; cards without any rate are left out."""
    rated = rate_card_rows(cards).select("card_id", "valid_from", "valid_to").distinct()
    zones = card_slabs(cards).groupBy("card_id").agg(F.collect_list(F.struct("zone", "labels", "rates")).alias("zones"))
    return dated_cards(rated.join(zones, "card_id"), "zones")


def with_card_fee(rows: DataFrame, cards: DataFrame, weight: Column, overage_factor: int = 2) -> DataFrame:
    """Flipkart slab fee of ``weight`` in the row's applicable_zone, from the card valid on order_date."""
    out = with_valid_card(rows, shipping_cards(cards), "order_date")
    out = out.withColumn("_slabs", F.get(F.filter("card.zones", lambda z: z["zone"] == F.col("applicable_zone")), F.lit(0)))
    fee = rates.flipkart_slab_fee(weight, F.col("_slabs.labels"), F.col("_slabs.rates"), overage_factor)
    return out.withColumn("card_fee", fee).drop("_slabs", "card")
