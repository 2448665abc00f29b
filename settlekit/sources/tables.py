"""Declared schemas of the back-office tables and their readers.

Every job reads its inputs through :func:`read_table` with a declared
``StructType`` - never schema inference - so a drifted upload fails loudly at
the scan instead of silently changing column types. Column selection and
filters applied by the jobs reach the Parquet scan (``ReadSchema`` /
``PushedFilters`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
TS = T.TimestampNTZType()
DT = T.DateType()
MONEY = T.DecimalType(18, 2)
STRS = T.ArrayType(T.StringType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SALES_REPORT = _schema(
    ("upload_id", L), ("uploaded_at", TS), ("tenant_id", L), ("store_id", S), ("order_id", S),
    ("order_item_id", S), ("fulfilment_type", S), ("product_title", S), ("fsn", S), ("sku", S),
    ("hsn_code", S), ("event_type", S), ("event_sub_type", S), ("order_date", TS),
    ("order_approval_date", TS), ("item_quantity", I), ("price_before_discount", MONEY),
    ("shipping_charges", MONEY), ("final_invoice_amount", MONEY), ("taxable_value", MONEY),
    ("igst_rate", D), ("igst_amount", MONEY), ("cgst_rate", D), ("cgst_amount", MONEY),
    ("sgst_rate", D), ("sgst_amount", MONEY), ("cst_rate", D), ("cst_amount", MONEY),
    ("buyer_invoice_id", S), ("buyer_invoice_date", TS), ("buyer_invoice_amount", MONEY),
    ("seller_share", MONEY), ("billing_pincode", S), ("billing_state", S), ("delivery_pincode", S),
    ("delivery_state", S), ("shipped_from_state", S),
)

TAX_REPORT = _schema(
    ("report_type", S), ("tenant_id", L), ("store_id", S), ("transaction_type", S), ("order_id", S),
    ("shipment_id", S), ("invoice_number", S), ("invoice_amount", MONEY), ("invoice_date", S),
    ("asin", S), ("sku", S), ("quantity", I), ("ship_to_state", S), ("ship_to_postal_code", S),
)

PAYTM_ORDERS = _schema(
    ("order_id", S), ("order_item_id", S), ("tenant_id", L), ("store_id", S), ("item_status", S),
    ("total_price", MONEY), ("item_taxable_value", MONEY), ("invoice_generation_date", TS),
    ("quantity", I),
)

LEDGER = _schema(
    ("sales_id", L), ("tenant_id", L), ("sellerId", S), ("order_id", S), ("order_item_id", S),
    ("reference_no", S), ("invoice_number", S), ("sale_status", S), ("grand_total", MONEY),
    ("total", MONEY), ("total_items", I), ("invoice_date", TS), ("sale_date", TS), ("created_by", S),
    ("staff_note", S), ("pin_code", S), ("state", S), ("whid", S), ("warehouse_id", L),
    ("shipping_zone", S), ("weight", D), ("shipment_length", D), ("shipment_breadth", D),
    ("shipment_height", D), ("sku_code", S), ("product_id", L), ("customer_id", L),
)

CHANNELS = _schema(
    ("channel_id", L), ("tenant_id", L), ("store_id", S), ("channel_type", S), ("display_name", S),
    ("pickup_pincode", S), ("user_name", S), ("active", I), ("account_type", S),
    ("account_exp_date", TS), ("account_priority", I),
)

WAREHOUSES = _schema(("store_id", S), ("whid", S), ("postal_code", S), ("warehouse_name", S))

PAYMENTS = _schema(
    ("payment_id", L), ("store_id", S), ("order_id", S), ("order_item_id", S),
    ("shipping_fee", MONEY), ("extra_details", S), ("settled_at", TS),
)

CATALOG = _schema(
    ("product_id", L), ("tenant_id", L), ("code", S), ("name", S), ("length", D), ("breadth", D),
    ("height", D), ("weight", D), ("price", MONEY), ("mrp", MONEY), ("your_selling_price", MONEY),
    ("channel_type", S), ("serial_number", S),
)

PINCODES = _schema(
    ("pincode", S), ("office_name", S), ("district", S), ("flipkart_region", S), ("statename", S),
    ("division", S),
)

RATE_CARDS = _schema(("card_id", L), ("fee_type", S), ("valid_from", DT), ("valid_to", DT), ("extra_2", S))

TIERS = _schema(("store_id", S), ("start_date", DT), ("end_date", DT), ("tier", S))

PRODUCT_RECORDS = _schema(
    ("capture_id", L), ("asin", S), ("iso_code", S), ("channel", S), ("fetched_at", TS),
    ("user_id", L), ("page_url", S), ("title", S), ("price_text", S), ("mrp_text", S),
    ("seller_text", S), ("availability_text", S), ("brand_text", S), ("breadcrumb_text", S),
    ("bullet_text", S), ("spec_cells", STRS), ("detail_names", STRS), ("detail_values", STRS),
    ("offer_sellers", STRS), ("offer_prices", STRS), ("offer_rating_counts", STRS),
    ("rating_count_text", S), ("rating_avg_text", S), ("review_headings", STRS),
    ("review_texts", STRS), ("review_dates", STRS), ("review_ratings", STRS), ("gallery_json", S),
    ("ld_json", S), ("page_links", STRS),
)

FEE_SLABS = _schema(
    ("slab_id", L), ("card_id", L), ("fee_type", S), ("valid_from", DT), ("valid_to", DT), ("payment_mode", S),
    ("value_from", MONEY), ("value_to", MONEY), ("fee", MONEY),
)

SETTLEMENT_CHARGES = _schema(("payment_id", L), ("payment_mode", S), ("collection_fee", MONEY), ("fixed_fee", MONEY))

SEARCH_VOLUMES = _schema(("pull_id", L), ("keyword", S), ("volume_month", DT), ("search_volume", L), ("received_at", TS))

SCHEMAS: dict[str, T.StructType] = {
    "fk_sales_report": SALES_REPORT,
    "amz_tax_report": TAX_REPORT,
    "paytm_orders": PAYTM_ORDERS,
    "ledger_sales": LEDGER,
    "seller_channels": CHANNELS,
    "channel_warehouses": WAREHOUSES,
    "payment_records": PAYMENTS,
    "catalog_products": CATALOG,
    "pincode_map": PINCODES,
    "rate_cards": RATE_CARDS,
    "seller_tiers": TIERS,
    "product_records": PRODUCT_RECORDS,
    "fee_slabs": FEE_SLABS,
    "settlement_charges": SETTLEMENT_CHARGES,
    "search_volumes": SEARCH_VOLUMES,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` (``<base_dir>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).ledger_sales``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
