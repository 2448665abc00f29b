"""Crawl helpers and the scope of the ledger, on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from settlekit.operators import pages, recon


def test_ids_of_a_store_script(spark):
    scripts = [(1, 'x = {"ASINList":["B01","B0 2",\n"B03",""],"includeOutOfStock":true}'), (2, "no list here"), (3, None), (4, '"ASINList":[],"includeOutOfStock"')]
    rows = pages.script_ids(spark.createDataFrame(scripts, "page long, script string"), ["page"], "script").collect()
    assert sorted((r.page, r.pos, r.item_id) for r in rows) == [(1, 1, "B01"), (1, 2, "B02"), (1, 3, "B03")]


def test_one_address_per_result_page(spark):
    brands = [("Blue Tea", "1-40 of 1,234 results"), ("Few", "1-3 of 3 results"), ("Even", "1-40 of 80 results"), ("None", "no results"), ("Null", None)]
    rows = pages.expand_search_urls(spark.createDataFrame(brands, "brand string, found string"), "brand", "found", "https://shop.example/s?k=%s&page=%d").collect()
    count = {b: sum(r.brand == b for r in rows) for b, _ in brands}
    assert count == {"Blue Tea": 31, "Few": 1, "Even": 3, "None": 0, "Null": 0}
    assert {r.url for r in rows if r.brand == "Blue Tea" and r.page == 31} == {"https://shop.example/s?k=Blue+Tea&page=31"}


def test_ledger_scope_by_store_marketplace_and_status(spark):
    day = dt.datetime(2021, 5, 1)
    ledger = spark.createDataFrame(
        [(1, 7, "A", day, "Shipped"), (2, 7, "B", day, "Shipped"), (3, 7, "A", day, None), (4, 7, "A", day, "Hold"), (5, 8, "A", day, "Shipped"), (6, 7, "C", day, "Shipped"),
         (7, 7, "A", day - dt.timedelta(days=400), "Shipped")],
        "sales_id long, tenant_id long, sellerId string, sale_date timestamp_ntz, sale_status string")
    channels = spark.createDataFrame([(7, "A", "flipkart"), (7, "A", "Flipkart"), (7, "B", "flipkart"), (7, "C", "amazon")], "tenant_id long, store_id string, channel_type string")

    def scope(stores=None):
        found = recon.ledger_in_scope(ledger, channels, ("flipkart",), "2021-01-01", "2021-12-31", ("Hold",), stores)
        return sorted(r.sales_id for r in found.select(F.col("sales_id")).collect())

    assert scope() == scope([]) == [1, 2, 3]
    assert scope(["A", "C"]) == [1, 3]
