"""Rate cards and image lists with unusual entries; all rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from settlekit.operators import content, lookups

SLABS = '"WEIGHT_SLAB": {"a": "0.0-0.5", "b": "0.5-1.0", "c": "1.0-1.5"}'


def _cards(spark, extra, valid_from=dt.date(2021, 1, 1), valid_to=None):
    return spark.createDataFrame([(1, "shipping_fee", valid_from, valid_to, extra)],
                                 "card_id long, fee_type string, valid_from date, valid_to date, extra_2 string")


def test_other_entries_of_a_card_are_ignored(spark):
    card = _cards(spark, "{" + SLABS + ', "LOCAL": {"a": 30, "b": 5, "c": 6}, "NAME": "x", "TAGS": [1, 2]}')
    rows = lookups.rate_card_rows(card).orderBy("slab_pos").collect()
    assert [(r.zone, r.slab_pos, r.rate) for r in rows] == [("LOCAL", 0, 30), ("LOCAL", 1, 5), ("LOCAL", 2, 6)]


def test_a_missing_rate_keeps_later_slabs_in_place(spark):
    card = _cards(spark, "{" + SLABS + ', "LOCAL": {"a": 30, "b": null, "c": 6}}')
    row = lookups.card_slabs(card).first()
    assert (row.zone, row.labels, row.rates) == ("Local", ["0.0-0.5", "0.5-1.0", "1.0-1.5"], [30, None, 6])


def test_the_latest_open_nested_or_closed_period_holds(spark):
    cards = spark.createDataFrame(
        [(1, "2021-01-01", None), (2, "2021-03-01", "2021-03-10"), (3, "2021-03-05", "2021-03-06"), (4, "2021-03-05", "2021-03-05"),
         (5, "2021-03-08", "2021-03-02"), (6, None, None), (7, "2020-01-01", "2020-01-31"), (7, "2020-03-01", "2020-03-31")],
        "card_id long, f string, t string").selectExpr("card_id", "date(f) valid_from", "date(t) valid_to", "card_id name")
    days = ["2019-12-31", "2020-01-31", "2020-02-10", "2020-03-01", "2021-02-28", "2021-03-04", "2021-03-05", "2021-03-06", "2021-03-08", "2021-03-11", "2150-01-01"]
    rows = lookups.with_valid_card(spark.createDataFrame([(d,) for d in days], "d string").selectExpr("date(d) d"), lookups.dated_cards(cards, "name"), "d")
    assert {str(r.d): r.card and r.card["name"] for r in rows.collect()} == dict(zip(days, [None, 7, None, 7, 1, 2, 4, 3, 2, 1, 1]))


def test_shipping_fee_of_the_card_and_zone(spark):
    cards = _cards(spark, "{" + SLABS + ', "LOCAL": {"a": 30, "b": 5, "c": 6}}', dt.date(2021, 1, 1), dt.date(2021, 1, 6))
    rows = spark.createDataFrame([("Local", dt.date(2021, 1, 6)), ("Zonal", dt.date(2021, 1, 6)), ("Local", dt.date(2021, 1, 7)), (None, None)], "applicable_zone string, order_date date")
    fees = lookups.with_card_fee(rows, cards, F.lit(0.3)).collect()
    assert [r.card_fee is None for r in fees] == [False, True, True, True] and fees[0].card_fee == 30


def test_only_arrays_give_gallery_images(spark):
    image = '{"variant": "MAIN", "main": {"u": [1, 2]}}'
    rows = spark.createDataFrame([(1, image), (2, f" [{image}]"), (3, None)], "capture_id long, gallery_json string")
    assert [(r.capture_id, r.main_url) for r in content.gallery_images(rows).select("capture_id", F.col("main_url")).collect()] == [(2, "u")]
