"""Text rules with the examples stated for each job."""

import datetime as dt

from pyspark.sql import functions as F

from settlekit.functions import text
from settlekit.operators import lookups
from settlekit.plans import ledger_jobs


def _one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_relative_review_date(spark):
    d = text.review_date(F.lit("3 days ago"), F.lit("2020-03-31").cast("date"))
    assert _one(spark, d) == dt.date(2019, 12, 31)


def test_absolute_review_dates(spark):
    as_of = F.lit("2021-01-01").cast("date")
    assert _one(spark, text.review_date(F.lit("Reviewed in India on 5 March 2020"), as_of)) == dt.date(2020, 3, 5)
    assert _one(spark, text.review_date(F.lit("Reviewed in the United States on March 5, 2020"), as_of)) == dt.date(2020, 3, 5)
    assert _one(spark, text.review_date(F.lit("Mar, 2020"), as_of)) == dt.date(2020, 3, 1)
    assert _one(spark, text.review_date(F.lit("Today"), as_of)) == dt.date(2021, 1, 1)
    assert _one(spark, text.review_date(F.lit("sometime"), as_of)) is None


def test_clean_review_ignores_case(spark):
    # Made-up review text with accents and emoji.
    raw = "Très BON produit!! 😀 The box WAS damaged, but it works"
    a = _one(spark, text.clean_review(F.lit(raw)))
    b = _one(spark, text.clean_review(F.lit(raw.swapcase())))
    assert a == b == "tr s bon produit box damaged works"


def test_zone_text_last_word_of_first_line(spark):
    z = lookups.applied_zone_text(F.lit("Order: 1\nShipping Zone: Local then National\nShipping Zone: Zonal"))
    assert _one(spark, z) == "National"
    assert _one(spark, lookups.applied_zone_text(F.lit("no zone"))) == ""


def test_handling_fee_encodings(spark):
    base = 'a:2:{s:8:"Commsion";a:2:{s:12:"Referral Fee";d:-1;s:23:"FBA Weight Handling Fee";%s}s:6:"Amount";d:9;}'
    for enc, want in (("d:-35.50;", 35.5), ("i:-35;", 35.0), ('s:6:"-35.00";', 35.0)):
        assert _one(spark, lookups.handling_fee(F.lit(base % enc))) == want
    assert _one(spark, lookups.handling_fee(F.lit("Shipping Zone: Local"))) == 0.0
    assert _one(spark, lookups.handling_fee(F.lit(None).cast("string"))) is None


def test_sku_pipe_example(spark):
    assert _one(spark, ledger_jobs.string_pipe(F.lit("Kavora"), ledger_jobs.DEFAULT_SKU_STEPS)) == "sdkavora*K"


def test_tokens(spark):
    assert _one(spark, text.tokens(F.lit("Mini-pan (Green) x2"))) == ["Mini", "-", "pan", "(", "Green", ")", "x2"]
