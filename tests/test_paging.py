"""Pages of captures read from the stored order."""

import tempfile

from pyspark.sql import functions as F

from settlekit.plans import content_jobs


def test_a_page_opens_only_its_folders(spark):
    # Made-up captures: 25 of IN with gaps in their ids, 3 of US.
    captures = spark.range(28).select(
        F.when(F.col("id") < 25, "IN").otherwise("US").alias("iso_code"), (1000 - 7 * F.col("id")).alias("capture_id"),
        F.concat(F.lit("page "), "id").alias("page_url")).repartition(5)
    path = tempfile.mkdtemp(prefix="paging-", dir="/tmp")
    content_jobs.write_capture_order(captures, path, rows_per_folder=10)
    ids = sorted(r.capture_id for r in captures.where("iso_code = 'IN'").collect())
    for n in (1, 4, 12):
        for page in (1, 2, 3, 30):
            got = content_jobs.read_capture_page(spark, path, "IN", page, n, rows_per_folder=10)
            assert [r.capture_id for r in got.collect()] == ids[(page - 1) * n:page * n]
    third = content_jobs.read_capture_page(spark, path, "IN", 3, 4, rows_per_folder=10)  # numbers 9 to 12
    plan = third._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(iso_code" in plan and "(block" in plan.split("PartitionFilters")[1].split("]")[0]
