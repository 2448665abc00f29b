"""Hand-computed fee and weight vectors."""

import pytest
from pyspark.sql import functions as F

from settlekit.functions import rates

FLIPKART_LABELS = list(rates.FLIPKART_SLAB_LABELS)


def _eval(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


@pytest.mark.parametrize("w,fee", [(0.0, 0.0), (0.5, 69), (1.0, 95), (1.5, 191), (5.0, 191), (5.5, 208), (7.5, 242)])
def test_amazon_national(spark, w, fee):
    assert _eval(spark, rates.amazon_slab_fee(F.lit(w), F.lit("National"))) == pytest.approx(fee)


def test_amazon_tier_multipliers(spark):
    fee = rates.amazon_slab_fee(F.lit(7.5), F.lit("National"))
    assert _eval(spark, fee * rates.amazon_multiplier(F.lit("gold"))) == pytest.approx(193.6)
    assert _eval(spark, fee * rates.amazon_multiplier(F.lit("platinum"))) == pytest.approx(217.8)


@pytest.mark.parametrize("w,fee", [(0.5, 50), (1.0, 55), (1.5, 61), (2.0, 68), (2.5, 76), (3.0, 76), (3.5, 88.5),
                                   (12.0, 165), (13.0, 173)])
def test_flipkart_synthetic_card(spark, w, fee):
    labels = F.array(*[F.lit(x) for x in FLIPKART_LABELS])
    card = F.array(*[F.lit(x) for x in (50, 5, 6, 7, 8, 9, 4)])
    assert _eval(spark, rates.flipkart_slab_fee(F.lit(w), labels, card)) == pytest.approx(fee)


def test_flipkart_missing_label_gives_null(spark):
    labels = F.array(*[F.lit(x) for x in FLIPKART_LABELS[:6]])
    card = F.array(*[F.lit(x) for x in (50, 5, 6, 7, 8, 9)])
    assert _eval(spark, rates.flipkart_slab_fee(F.lit(13.0), labels, card)) is None
    assert _eval(spark, rates.flipkart_slab_fee(F.lit(3.5), labels, card)) == pytest.approx(88.5)


def test_fee_never_decreases_with_weight(spark):
    ws = spark.range(1, 61).select((F.col("id") / 2.0).alias("w"))
    fees = ws.select("w", rates.amazon_slab_fee(F.col("w"), F.lit("Zonal")).alias("f")).orderBy("w").collect()
    assert all(a["f"] <= b["f"] for a, b in zip(fees, fees[1:]))


def test_chargeable_weight_example(spark):
    w = rates.applied_weight(F.lit(300.0), F.lit(10.0), F.lit(10.0), F.lit(10.0), grams=True, qty=None)
    assert _eval(spark, w) == 0.5


def test_missing_measure_gives_null_weight(spark):
    w = rates.applied_weight(F.lit(0.0), F.lit(10.0), F.lit(10.0), F.lit(10.0), grams=True, qty=None)
    assert _eval(spark, w) is None


def test_zone_null_districts_are_equal(spark):
    z = rates.zone_of(F.lit(None).cast("string"), F.lit(None).cast("string"), F.lit("a"), F.lit("b"))
    assert _eval(spark, z) == "Local"
