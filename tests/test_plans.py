"""Physical plan properties that matter at scale."""

from settlekit.plans import audit_jobs, content_jobs, recon_jobs
from settlekit.plans.physical import ordered_row_number


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_nested_loop_or_cartesian_joins(spark, sf001):
    for df in (recon_jobs.flipkart_statement_recon(spark, sf001), recon_jobs.amazon_statement_recon(spark, sf001),
               audit_jobs.both_audits(spark, sf001)):
        plan = _plan(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_ledger_filters_reach_the_scan(spark, sf001):
    plan = _plan(recon_jobs.paytm_statement_recon(spark, sf001))
    assert "PushedFilters: [IsNotNull(sale_date), GreaterThanOrEqual(sale_date" in plan


def test_recon_single_exchange_per_side(spark, sf001):
    import re
    plan = _plan(recon_jobs.paytm_statement_recon(spark, sf001))
    # Statement and ledger rows meet in one hash exchange for the combined collapse-and-match
    # aggregation; the only other exchange deduplicates the small store list before its broadcast.
    assert len(re.findall(r"Exchange hashpartitioning\(tenant_id#\d+L, nk#", plan)) == 1
    assert "SortMergeJoin" not in plan


def test_ordered_row_number_matches_window(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    caps = content_jobs._captures(spark, sf001).select("iso_code", "capture_id")
    ours = ordered_row_number(caps, ["iso_code"], ["capture_id"], "rn")
    ref = caps.withColumn("rn", F.row_number().over(Window.partitionBy("iso_code").orderBy("capture_id")))
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, ref.collect()))


def test_numbering_of_many_rows_with_long_columns(spark):
    """Several input partitions, a text column beside the keys, and an unequal share of the groups."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    rows = spark.range(0, 300_000, numPartitions=7).select(
        F.when(F.col("id") % 10 < 7, "IN").when(F.col("id") % 10 < 9, "US").alias("country"),
        F.xxhash64("id").alias("key"), F.repeat(F.col("id").cast("string"), 12).alias("page"))
    for groups in (["country"], []):
        ours = ordered_row_number(rows, groups, [F.col("key").desc()], "n")
        ref = rows.withColumn("n", F.row_number().over(Window.partitionBy(*groups).orderBy(F.col("key").desc())))
        assert ours.count() == 300_000
        assert ours.exceptAll(ref.select(*ours.columns)).isEmpty()
