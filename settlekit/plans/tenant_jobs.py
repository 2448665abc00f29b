"""Cross-tenant listings over the store registry and catalog (one table, tenant_id as a column)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.functions.dates import DEFAULT_DAY
from settlekit.plans.physical import ordered_row_number
from settlekit.sources.tables import Tables

DEFAULT_AS_OF = f"{DEFAULT_DAY} 00:00:00"
DEFAULT_LINK_PREFIX = "https://www.amazon.in/dp/"
DEFAULT_TERM = "pack"


def unexpired_tenants(channels: DataFrame, as_of) -> DataFrame:
    """Tenants whose account (read from their smallest channel_id row) expires after ``as_of``."""
    acct = F.min_by(F.struct("account_exp_date", "account_type", "account_priority"), F.col("channel_id"))
    t = channels.groupBy("tenant_id").agg(acct.alias("a"))
    return t.where(F.col("a.account_exp_date") > F.lit(str(as_of)).cast("timestamp_ntz")).select(
        "tenant_id", F.col("a.account_type").alias("account_type"),
        F.col("a.account_priority").alias("account_priority"))


def tenant_channel_listing(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unexpired tenants with their enabled, non-POS channels nested; no credential column is read."""
    ch = Tables(spark, base_dir).seller_channels
    live = unexpired_tenants(ch, as_of).select("tenant_id")
    enabled = (F.col("active") == 0) & F.col("channel_type").isNotNull() & (F.lower(F.col("channel_type")) != "pos")
    entry = F.struct("channel_id", "user_name", F.col("channel_type").alias("type"), F.col("store_id").alias("sellerId"))
    per_tenant = ch.groupBy("tenant_id").agg(
        F.sort_array(F.collect_list(F.when(enabled, entry))).alias("channels"))
    return live.join(per_tenant, "tenant_id", "left").select(
        "tenant_id", F.coalesce("channels", F.array().cast(per_tenant.schema["channels"].dataType)).alias("channels"))


def tenant_product_search(spark: SparkSession, base_dir: str, term: str = DEFAULT_TERM, as_of=DEFAULT_AS_OF,
                          link_prefix: str = DEFAULT_LINK_PREFIX) -> DataFrame:
    """Catalog products of unexpired tenants whose name contains ``term`` (literal, case ignored)."""
    t = Tables(spark, base_dir)
    live = unexpired_tenants(t.seller_channels, as_of).select("tenant_id")
    cat = t.catalog_products.join(live, "tenant_id", "left_semi")
    hits = cat.where(F.instr(F.lower(F.col("name")), term.lower()) > 0)
    serial = F.coalesce(F.col("serial_number"), F.lit("None"))
    link = F.when(F.lower(F.col("channel_type")) == "amazon", F.concat(F.lit(link_prefix), serial)).otherwise(serial)
    return hits.select("tenant_id", "product_id", "name", "price", "mrp", "channel_type", "your_selling_price",
                       link.alias("link"))


def tenant_priority_order(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    live = unexpired_tenants(Tables(spark, base_dir).seller_channels, as_of)
    numbered = ordered_row_number(live, [], [F.col("account_priority").desc_nulls_last(), F.col("tenant_id").desc()],
                                  "seq")
    return numbered.select("seq", "tenant_id", "account_type", "account_priority")


def distinct_channel_types(spark: SparkSession, base_dir: str) -> DataFrame:
    ch = Tables(spark, base_dir).seller_channels
    return ch.groupBy("tenant_id", "channel_type").agg(
        F.countDistinct("store_id").alias("stores"), F.count(F.when(F.col("active") == 0, 1)).alias("enabled"))
