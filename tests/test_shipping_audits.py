"""Shipping fee audits on a few hand-worked rows. All orders, stores, places and fees are made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from settlekit.operators import audit
from settlekit.sources import tables

PERIOD = ("2021-03-01", "2021-04-01")
SLABS = ("0.0-0.5", "0.5-1.0", "1.0-1.5", "1.5-2.0", "2.0-3.0", "3.0-12.0", ">12.0")
CARD = {"WEIGHT_SLAB": SLABS, "LOCAL": (35, 5, 6, 7, 8, 9, 4), "ZONAL": (45, 8, 9, 10, 11, 12, 6), "NATIONAL": (65, 12, 13, 15, 16, 17, 8)}
HANDLING = 'a:1:{s:8:"Commsion";a:1:{s:23:"FBA Weight Handling Fee";d:-88.00;}}'


def rows(spark, schema, *given):
    return spark.createDataFrame([tuple(g.get(name) for name in schema.names) for g in given], schema)


def sale(sales_id, store, order, item, pin, weight, **more):
    return {"sales_id": sales_id, "tenant_id": 1, "sellerId": store, "order_id": order, "order_item_id": item, "pin_code": pin, "weight": weight,
            "sale_date": dt.datetime(2021, 3, 5, 12), "sale_status": "Delivered", "sku_code": "B", "total_items": 1,
            "shipment_length": 10.0, "shipment_breadth": 10.0, "shipment_height": 10.0, **more}


def inputs(spark, warehouses=()):
    ledger = rows(
        spark, tables.LEDGER,
        sale(2, "AZ", "O1", "I2", "220001", 1200.0, sku_code="A"), sale(1, "AZ", "O1", "I1", " 220001 ", 1200.0, sku_code="A", shipping_zone="Local"),
        sale(3, "AZ", "O2", "I3", "0", 500.0), sale(4, "AZ", "unsettled", "I4", "220001", 500.0),
        sale(5, "FK", "O5", "I5", "330001", 2.4, whid="W1"), sale(6, "FK", "O6", "I6", "110002", 0.4), sale(7, "FK", "O7", "I7", "110002", 0.4, whid="W1"),
    )
    payments = rows(
        spark, tables.PAYMENTS,
        *({"payment_id": n, "store_id": "AZ", "order_id": o, "order_item_id": "x", "extra_details": HANDLING} for n, o in [(1, "O1"), (2, "O1"), (3, "O2")]),
        *({"payment_id": n, "store_id": "FK", "order_id": "x", "order_item_id": i, "shipping_fee": Decimal(fee), "extra_details": details}
          for n, i, fee, details in [(5, "I5", -90, "Shipping Zone: Zonal"), (6, "I6", 40, "Shipping Zone: Local"), (7, "I7", 40, "no zone")]),
    )
    return audit.AuditInputs(
        ledger=ledger,
        channels=rows(spark, tables.CHANNELS, *({"channel_id": n, "tenant_id": 1, "store_id": s, "channel_type": kind, "pickup_pincode": "110001"}
                                                for n, s, kind in [(1, "AZ", "Amazon"), (2, "FK", "flipkart")])),
        warehouses=rows(spark, tables.WAREHOUSES, *warehouses),
        payments=payments,
        catalog=rows(spark, tables.CATALOG, {"product_id": 1, "tenant_id": 1, "code": "A", "length": 10.0, "breadth": 10.0, "height": 10.0, "weight": 0.7}),
        pincodes=rows(spark, tables.PINCODES, *({"pincode": p, "office_name": "x", "district": d, "flipkart_region": r}
                                                for p, d, r in [("110001", "A", "N"), ("110002", "A", "N"), ("220001", "B", "N"), ("330001", "C", "S")])),
        tiers=rows(spark, tables.TIERS, {"store_id": "AZ", "start_date": dt.date(2021, 1, 1), "end_date": dt.date(2021, 12, 31), "tier": " Gold"}),
        cards=rows(spark, tables.RATE_CARDS, {"card_id": 1, "fee_type": "shipping_fee", "valid_from": dt.date(2020, 1, 1),
                                              "extra_2": json.dumps({k: dict(enumerate(v)) for k, v in CARD.items()})}),
    )


def found(audited):
    return {r.item_id: (r.marketplace, r.applied_zone, r.applicable_zone, r.applied_weight, r.applicable_weight, r.applied_fee, r.applicable_fee, r.payment_id)
            for r in audited.collect()}


# 1.0 kg in the same region costs 48 + 21, and a gold store pays 80 % of it. The order's other item isn't audited again.
AMAZON = {"I1": ("amazon", "Local", "Zonal", 1.5, 1.0, 88.0, 55.2, 1)}
# 2.5 kg to another region cost 65 + 12 + 13 + 15 + 16; 0.5 kg within the district cost 35.
FLIPKART = {"I5": ("flipkart", "Zonal", "National", 2.5, None, 90.0, 121.0, 5), "I6": ("flipkart", "Local", "Local", 0.5, None, 40.0, 35.0, 6)}


def test_fees_by_hand(spark):
    given = inputs(spark)
    assert found(audit.amazon_audit_rows(given, *PERIOD)) == AMAZON
    assert found(audit.flipkart_audit_rows(given, *PERIOD)) == FLIPKART
    both = audit.both_audits(given, *PERIOD)
    assert found(both) == AMAZON | FLIPKART
    assert {r.item_id: round(r.gap, 2) for r in both.collect()} == {"I1": 32.8, "I5": -31.0, "I6": 5.0}


@pytest.mark.parametrize("postal_code, zone, fee", [("330001", "National", 65.0), ("999999", None, None)])
def test_warehouse_rows_alone_are_audited_from_the_warehouse(spark, postal_code, zone, fee):
    given = inputs(spark, [{"store_id": "FK", "whid": "W2", "postal_code": postal_code}])
    expected = {"I6": ("flipkart", "Local", zone, 0.5, None, 40.0, fee, 6)}
    assert found(audit.both_audits(given, *PERIOD)) == AMAZON | expected
