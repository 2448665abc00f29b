"""Queries beyond the shipping audit itself, checked against the audit rows they summarise."""

from pyspark.sql import functions as F

from settlekit.plans import audit_jobs


def test_overcharge_totals_equal_positive_gaps(spark, sf001):
    monthly = audit_jobs.overcharge_by_store_month(spark, sf001)
    rows = audit_jobs.both_audits(spark, sf001)
    a = monthly.agg(F.sum("audited"), F.sum("overcharged"), F.sum("overcharge")).first()
    b = rows.agg(F.count(F.lit(1)), F.count(F.when(F.col("gap") > 0, 1)), F.sum(F.when(F.col("gap") > 0, F.col("gap")))).first()
    assert a[0] == b[0] and a[1] == b[1] and abs(a[2] - b[2]) < 1e-6


def test_slab_mismatch_rows_differ_and_come_from_the_audit(spark, sf001):
    out = audit_jobs.weight_slab_mismatch(spark, sf001)
    assert out.where(F.col("charged_slab") == F.col("recomputed_slab")).count() == 0
    audited = audit_jobs.flipkart_shipping_fee_audit(spark, sf001).select("tenant_id", "item_id")
    assert out.select("tenant_id", "item_id").exceptAll(audited).count() == 0
    assert out.count() > 0
