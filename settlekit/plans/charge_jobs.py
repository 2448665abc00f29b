"""Fee audits beyond shipping, the variance table of all fees, and net proceeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlekit.functions.dates import DEFAULT_FROM, DEFAULT_TO
from settlekit.operators import audit, charges
from settlekit.session import new_run_dir, settled
from settlekit.sources.partitioned import PartitionedTable
from settlekit.sources.tables import Tables

VARIANCE_SCHEMA = (
    T.StructType().add("tenant_id", "long").add("marketplace", "string").add("channel", "string").add("warehouse", "string")
    .add("order_id", "string").add("item_id", "string").add("applied_zone", "string").add("applicable_zone", "string")
    .add("applied_fee", "double").add("applicable_fee", "double").add("gap", "double").add("sale_status", "string")
    .add("payment_status", "string").add("order_date", "date").add("applied_weight", "double")
    .add("applicable_weight", "double").add("reco_head", "string"))
VARIANCE_KEYS = ["tenant_id", "marketplace", "reco_head", "order_id", "item_id"]
ITEM_FEE_COLUMNS = ["tenant_id", "item_id", "order_id", "order_date", "item_value", "applied_fee", "applicable_fee", "gap"]


def _collection(t: Tables, date_from, date_to) -> DataFrame:
    return charges.collection_fees(t.ledger_sales, t.seller_channels, t.payment_records, t.settlement_charges, t.fee_slabs, date_from, date_to)


def _fixed(t: Tables, date_from, date_to) -> DataFrame:
    return charges.fixed_fees(t.ledger_sales, t.seller_channels, t.payment_records, t.settlement_charges, t.fee_slabs, date_from, date_to)


def _closing(t: Tables, date_from, date_to) -> DataFrame:
    return charges.closing_fees(t.ledger_sales, t.seller_channels, t.payment_records, t.fee_slabs, date_from, date_to)


def collection_fee_audit(spark: SparkSession, base_dir: str, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    """Cash-on-delivery collection fee per order against the dated fee card."""
    return _collection(Tables(spark, base_dir), date_from, date_to).select(
        "tenant_id", "order_id", "order_date", "payment_mode", "order_value", "applied_fee", "applicable_fee", "gap")


def fixed_fee_audit(spark: SparkSession, base_dir: str, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    """Fixed fee per order item against the dated fee cards."""
    return _fixed(Tables(spark, base_dir), date_from, date_to).select(*ITEM_FEE_COLUMNS)


def closing_fee_audit(spark: SparkSession, base_dir: str, date_from=DEFAULT_FROM, date_to=DEFAULT_TO) -> DataFrame:
    """Closing fee per order item, read from the settlement details, against the dated fee cards."""
    return _closing(Tables(spark, base_dir), date_from, date_to).select(*ITEM_FEE_COLUMNS)


def sku_net_proceeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each product earns after marketplace fees, per tenant, SKU and month."""
    t = Tables(spark, base_dir)
    return charges.net_proceeds(t.ledger_sales, t.payment_records, t.settlement_charges)


def variance_rows(t: Tables, date_from, date_to) -> DataFrame:
    """The rows of all five fee audits in the columns of the variance table."""
    shipping = audit.both_audits(audit.AuditInputs.from_tables(t), date_from, date_to)
    heads = [
        (_collection, "flipkart", "Collection Fee"),
        (_fixed, "flipkart", "Fixed Fee"),
        (_closing, "amazon", "Closing Fee"),
    ]
    parts = [shipping]
    for fees, marketplace, head in heads:
        rows = fees(t, date_from, date_to).withColumns({"marketplace": F.lit(marketplace), "reco_head": F.lit(head)})
        parts.append(rows.withColumnRenamed("whid", "warehouse"))
    return reduce(DataFrame.unionByName, map(variance_columns, parts))


def variance_columns(rows: DataFrame) -> DataFrame:
    """Audit rows in the columns of the variance table; a column they lack is null."""
    rows = rows.withColumns({"channel": F.col("marketplace"), "payment_status": F.lit("")})
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in VARIANCE_SCHEMA])


def keep_variances(rows: DataFrame, table_path: str | None) -> None:
    """Upsert audit rows into the variance table at ``table_path``, by default a new one below the shared folder."""
    spark = rows.sparkSession
    table = PartitionedTable(spark, table_path or new_run_dir(spark, "fee_variance"), VARIANCE_SCHEMA)
    table.upsert_rows(variance_columns(rows), VARIANCE_KEYS)


def charges_variance_run(spark: SparkSession, base_dir: str, date_from=DEFAULT_FROM, date_to=DEFAULT_TO,
                         table_path: str | None = None) -> DataFrame:
    """Audit all fees of a period and upsert the rows into the variance table at ``table_path``.

    Rows are keyed by tenant, marketplace, fee head, order and item: a run
    replaces the rows with the same key and keeps all others, so running a
    period again changes nothing. Returns the rows of this run. Without a path
    the table goes to a new folder below the shared one.
    """
    rows = settled(variance_rows(Tables(spark, base_dir), date_from, date_to))
    keep_variances(rows, table_path)
    return rows
