"""Fee audits on a few hand-worked rows, and tables that are written in place.

All orders, stores and fees here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from settlekit.operators import charges, content, lookups
from settlekit.plans import charge_jobs, ingest_jobs
from settlekit.sources import tables
from settlekit.sources.partitioned import PartitionedTable

DAY = dt.datetime(2021, 3, 5, 12)
PERIOD = ("2021-03-01", "2021-04-01")


def rows(spark, schema, *given):
    return spark.createDataFrame([tuple(g.get(name) for name in schema.names) for g in given], schema)


def sale(sales_id, item, order="O1", store="S1", value="100", **more):
    return {"sales_id": sales_id, "tenant_id": 1, "sellerId": store, "order_id": order, "order_item_id": item,
            "grand_total": Decimal(value), "sale_date": DAY, "sale_status": "Delivered", "sku_code": " A ", **more}


@pytest.fixture(scope="module")
def slabs(spark):
    def slab(card, kind, low, high, fee, mode=None, start=dt.date(2021, 1, 1)):
        return {"card_id": card, "fee_type": kind, "valid_from": start, "payment_mode": mode, "value_from": Decimal(low),
                "value_to": high and Decimal(high), "fee": Decimal(fee)}
    return rows(spark, tables.FEE_SLABS, slab(1, "collection_fee", 0, None, 0, "PREPAID"), slab(1, "collection_fee", 0, 500, 15, "COD"),
                slab(2, "fixed_fee", 0, None, 99), slab(3, "fixed_fee", 0, 100, 10, start=dt.date(2021, 3, 5)),
                slab(3, "fixed_fee", 100, 200, 12, start=dt.date(2021, 3, 5)), slab(4, "closing_fee", 0, None, 20))


def stores(spark, kind):
    return rows(spark, tables.CHANNELS, {"channel_id": 1, "tenant_id": 1, "store_id": "S1", "channel_type": kind})


def test_collection_fee_counts_an_orders_line_once(spark, slabs):
    ledger = rows(spark, tables.LEDGER, sale(1, "I1"), sale(2, "I2", value="150"), sale(3, "I2", value="999"), sale(4, "I3", order="O2"))
    payments = rows(spark, tables.PAYMENTS, {"payment_id": 7, "store_id": "S1", "order_id": "O1", "order_item_id": "I1"})
    charged = rows(spark, tables.SETTLEMENT_CHARGES, {"payment_id": 7, "payment_mode": " cod", "collection_fee": Decimal(-20)})
    found = charges.collection_fees(ledger, stores(spark, "Flipkart"), payments, charged, slabs, *PERIOD).collect()
    assert [(r.order_id, r.payment_mode, r.order_value, r.applied_fee, r.applicable_fee, r.gap) for r in found] == [("O1", "COD", 250, 20, 15, 5)]


def test_fixed_fee_takes_the_newest_card_even_without_a_fitting_slab(spark, slabs):
    ledger = rows(spark, tables.LEDGER, sale(1, "I1"), sale(2, "I2", value="300"))
    payments = rows(spark, tables.PAYMENTS, *({"payment_id": n, "store_id": "S1", "order_id": "O1", "order_item_id": i} for n, i in [(1, "I1"), (2, "I1"), (3, "I2")]))
    charged = rows(spark, tables.SETTLEMENT_CHARGES, *({"payment_id": n, "fixed_fee": f and Decimal(f)} for n, f in [(1, -12), (2, -12), (3, None)]))
    found = charges.fixed_fees(ledger, stores(spark, "flipkart"), payments, charged, slabs, *PERIOD).sort("item_id").collect()
    assert [(r.item_id, r.applied_fee, r.applicable_fee, r.gap) for r in found] == [("I1", 24, 12, 12), ("I2", 0, None, None)]


DETAILS = 'a:2:{s:8:"Commsion";a:2:{s:12:"Referral Fee";s:6:"-10.50";s:11:"Closing Fee";d:-20;}s:6:"Amount";d:100;}'


def test_closing_fee_and_net_proceeds_read_serialised_details(spark, slabs):
    ledger = rows(spark, tables.LEDGER, sale(1, "I1"), sale(2, "I2"), sale(3, "I3"))
    payments = rows(spark, tables.PAYMENTS, {"payment_id": 1, "store_id": "S1", "order_item_id": "I1", "extra_details": DETAILS},
                    {"payment_id": 2, "store_id": "S1", "order_item_id": "I2", "extra_details": "text", "shipping_fee": Decimal(-5)})
    found = charges.closing_fees(ledger, stores(spark, "amazon"), payments, slabs, *PERIOD).sort("item_id").collect()
    assert [(r.item_id, r.applied_fee, r.gap) for r in found] == [("I1", 20, 0), ("I2", 0, -20)]
    charged = rows(spark, tables.SETTLEMENT_CHARGES, {"payment_id": 2, "fixed_fee": Decimal(-3)}, {"payment_id": 1, "fixed_fee": Decimal(-3)})
    row, = charges.net_proceeds(ledger, payments, charged).collect()
    assert (row.sku, row.delivered, row.settled, row.gross, row.fees, row.net) == ("A", 3, 2, 200, Decimal("38.50"), Decimal("161.50"))


def test_commission_total_is_null_without_the_array(spark):
    found = spark.createDataFrame([(DETAILS,), ("a:0:{}",), (None,)], "d string").select(lookups.commission_total(F.col("d")).alias("t")).collect()
    assert [r.t for r in found] == [Decimal("-30.5"), None, None]


def test_recrawl_queue_joins_links_and_captures(spark):
    caps = rows(spark, tables.PRODUCT_RECORDS,
                {"capture_id": 1, "asin": "A", "iso_code": "IN", "channel": "amazon", "fetched_at": DAY, "page_links": ["/dp/B/x", "/dp/B/y", "/dp/A/x"]},
                {"capture_id": 2, "asin": "C", "iso_code": "IN", "channel": "amazon", "fetched_at": DAY + dt.timedelta(days=9), "page_links": None})
    found = content.recrawl_queue(caps, "2021-03-20 00:00:00", 10).sort("item_id").collect()
    assert [(r.item_id, r.state, r.linked_by) for r in found] == [("A", "stale", 1), ("B", "new", 1)]
    assert content.recrawl_queue(caps, "2030-01-01 00:00:00", 0).count() == 3


def test_variance_run_replaces_its_keys_and_keeps_other_periods(spark, sf001, tmp_path):
    path = str(tmp_path / "variance")
    table = PartitionedTable(spark, path, charge_jobs.VARIANCE_SCHEMA)
    june = charge_jobs.charges_variance_run(spark, sf001, "2021-06-01", "2021-06-30", path)
    once = table.read().count()
    assert once == june.count() > 0
    charge_jobs.charges_variance_run(spark, sf001, "2021-06-01", "2021-06-30", path)
    assert table.read().exceptAll(june).isEmpty() and table.read().count() == once
    july = charge_jobs.charges_variance_run(spark, sf001, "2021-07-02", "2021-07-20", path)
    keys = june.select(*charge_jobs.VARIANCE_KEYS).union(july.select(*charge_jobs.VARIANCE_KEYS)).distinct().count()
    assert table.read().count() == keys


def test_snapshot_of_a_date_is_replaced_and_others_stay(spark, tmp_path):
    path = str(tmp_path / "lookups")
    channels = rows(spark, tables.CHANNELS, {"channel_id": 1, "tenant_id": 5, "store_id": "S1"})
    houses = rows(spark, tables.WAREHOUSES, {"store_id": "S1"}, {"store_id": "S1"}, {"store_id": "other"})

    def counts(given, day):
        return {(r.tenant_id, str(r.snapshot_date)): r.row_count for r in ingest_jobs.snapshot_tables({"houses": given}, channels, path, day).collect()}

    assert counts(houses, "2021-01-01") == {(5, "2021-01-01"): 2, (None, "2021-01-01"): 1}
    assert counts(houses, "2021-01-02") == {(5, "2021-01-02"): 2, (None, "2021-01-02"): 1}
    assert counts(houses.where("store_id = 'other'"), "2021-01-01") == {(None, "2021-01-01"): 1}
    assert spark.read.parquet(f"{path}/houses").where("_row and snapshot_date = '2021-01-02'").count() == 3
