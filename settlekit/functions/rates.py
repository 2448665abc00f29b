"""Shipping fee rules as Column expressions: weights, zones, slab fees, tiers.

All rules are closed-form column arithmetic, so they run inside whole-stage
code generation with no per-row Python.

Chargeable weight (kg) is the larger of actual and volumetric weight rounded
up to the next half kilogram: ``half(x) = 0.5 * ceil(2x)`` with volumetric
weight ``l * b * h / 5000`` (cm).

Slab fees are cumulative over the weight slabs. With ``[c]`` = 1 when c holds:

amazon    fee(w) = [w>0]L0 + [w>0.5]L1 + [w>1]*4*L2 + [w>5]*L3*ceil(w-5)
flipkart  fee(w) = L0 + [w>0.5]L1 + [w>1]L2 + [w>1.5]L3 + [2<w<=3]L4 + [w>3]*2*L4
                   + [w>3]*L5*min(w-3, 9) + [w>12]*2*L6*(w-12)

The flipkart form keeps the marketplace's published quirks: the 2-3 kg slab
counts once inside it and twice above it, and the last rate counts twice past
12 kg (``overage_factor=1`` gives the single-count variant).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from settlekit.functions.nulls import missing

# Amazon slab rates per zone, L0..L3 (first 0.5 kg, next 0.5 kg, per kg to 5 kg, per kg above).
AMAZON_RATES = {
    "Local": (38, 16, 13, 10),
    "Zonal": (48, 21, 18, 11),
    "National": (69, 26, 24, 17),
}

# Flipkart weight slab labels, in slab order (upper bounds inclusive).
FLIPKART_SLAB_LABELS = ("0.0-0.5", "0.5-1.0", "1.0-1.5", "1.5-2.0", "2.0-3.0", "3.0-12.0", ">12.0")

ZONES = ("Local", "Zonal", "National")

# Tier multipliers per marketplace; amazon treats every other tier as 0.9,
# flipkart has no fee for an unknown tier.
AMAZON_TIER = {"bronze": 1.0, "gold": 0.8}
AMAZON_OTHER_TIER = 0.9
FLIPKART_TIER = {"bronze": 1.0, "gold": 0.8, "silver": 0.9}
DEFAULT_TIER = "bronze"


def volumetric(l: Column, b: Column, h: Column) -> Column:
    return l * b * h / F.lit(5000.0)


def half_kg_ceil(x: Column) -> Column:
    return F.lit(0.5) * F.ceil(F.lit(2.0) * x).cast("double")


def any_missing(*cols: Column) -> Column:
    cond = missing(cols[0])
    for c in cols[1:]:
        cond = cond | missing(c)
    return cond


def applied_weight(weight: Column, l: Column, b: Column, h: Column, grams: bool, qty: Column | None) -> Column:
    """Weight from the shipment's own measures; null when any measure is missing."""
    actual = weight / F.lit(1000.0) if grams else weight
    w = half_kg_ceil(F.greatest(actual, volumetric(l, b, h)))
    if qty is not None:
        w = w * qty
    return F.when(any_missing(weight, l, b, h), F.lit(None).cast("double")).otherwise(w)


def applicable_weight(found: Column, weight: Column, l: Column, b: Column, h: Column, grams: bool,
                      qty: Column) -> Column:
    """Weight from the catalog product; a missing product weight counts 0."""
    wt = F.when(missing(weight), F.lit(0.0)).otherwise(weight)
    actual = wt / F.lit(1000.0) if grams else wt
    w = half_kg_ceil(F.greatest(volumetric(l, b, h), actual)) * qty
    return F.when(~found | any_missing(l, b, h), F.lit(None).cast("double")).otherwise(w)


def with_qty_guard(w: Column, qty: Column) -> Column:
    return F.when(qty.isNull(), F.lit(None).cast("double")).otherwise(w)


def fee_weight(applicable: Column, applied: Column) -> Column:
    """Applicable weight when known and non-zero, else applied; null when neither."""
    return F.when(~missing(applicable), applicable).when(~missing(applied), applied)


def zone_of(src_district: Column, dst_district: Column, src_region: Column, dst_region: Column) -> Column:
    return (
        F.when(src_district.eqNullSafe(dst_district), F.lit("Local"))
        .when(src_region.eqNullSafe(dst_region), F.lit("Zonal"))
        .otherwise(F.lit("National"))
    )


def _ind(cond: Column, value: Column) -> Column:
    return F.when(cond, value).otherwise(F.lit(0.0))


def amazon_slab_fee_rates(w: Column, l0: Column, l1: Column, l2: Column, l3: Column) -> Column:
    return (
        _ind(w > 0, l0) + _ind(w > 0.5, l1) + _ind(w > 1, F.lit(4) * l2)
        + _ind(w > 5, l3 * F.ceil(w - F.lit(5.0)))
    ).cast("double")


def amazon_slab_fee(w: Column, zone: Column) -> Column:
    """Amazon cumulative fee at weight ``w`` for a zone name; null for an unknown zone."""
    def rate(i: int) -> Column:
        expr = None
        for z, rates in AMAZON_RATES.items():
            expr = (F.when(zone == z, F.lit(float(rates[i]))) if expr is None
                    else expr.when(zone == z, F.lit(float(rates[i]))))
        return expr
    return amazon_slab_fee_rates(w, rate(0), rate(1), rate(2), rate(3))


def amazon_slab_label(w: Column) -> Column:
    """Amazon weight slab label (lower bound inclusive), as the marketplace labels it: 0.5-1.0 reads '>5.0'."""
    return (F.when((w >= 0) & (w < 0.5), F.lit("0.0-0.5")).when((w >= 1.0) & (w < 5.0), F.lit("1.0-5.0"))
            .otherwise(F.lit(">5.0")))


def flipkart_slab_label(w: Column) -> Column:
    labels = FLIPKART_SLAB_LABELS
    return (
        F.when(w <= 0.5, F.lit(labels[0])).when(w <= 1.0, F.lit(labels[1])).when(w <= 1.5, F.lit(labels[2]))
        .when(w <= 2.0, F.lit(labels[3])).when(w <= 3.0, F.lit(labels[4])).when(w <= 12.0, F.lit(labels[5]))
        .otherwise(F.lit(labels[6]))
    )


def flipkart_slab_fee(w: Column, labels: Column, rates: Column, overage_factor: int = 2) -> Column:
    """Flipkart cumulative fee from a card's slab ``labels`` and ``rates`` arrays (positional).

    Null when the card lacks the slab label of ``w`` or a rate the formula needs.
    """
    def L(i: int) -> Column:
        return F.try_element_at(rates, F.lit(i + 1)).cast("double")

    fee = (
        L(0) + _ind(w > 0.5, L(1)) + _ind(w > 1, L(2)) + _ind(w > 1.5, L(3))
        + _ind((w > 2) & (w <= 3), L(4)) + _ind(w > 3, F.lit(2.0) * L(4))
        + _ind(w > 3, L(5) * F.least(w - F.lit(3.0), F.lit(9.0)))
        + _ind(w > 12, F.lit(float(overage_factor)) * L(6) * (w - F.lit(12.0)))
    )
    return F.when(F.array_contains(labels, flipkart_slab_label(w)), fee)


def normalise_tier(tier: Column) -> Column:
    return F.lower(F.trim(tier))


def amazon_multiplier(tier: Column) -> Column:
    expr = None
    for name, m in AMAZON_TIER.items():
        expr = F.when(tier == name, F.lit(m)) if expr is None else expr.when(tier == name, F.lit(m))
    return expr.otherwise(F.lit(AMAZON_OTHER_TIER))


def flipkart_multiplier(tier: Column) -> Column:
    expr = None
    for name, m in FLIPKART_TIER.items():
        expr = F.when(tier == name, F.lit(m)) if expr is None else expr.when(tier == name, F.lit(m))
    return expr.otherwise(F.lit(None).cast("double"))
