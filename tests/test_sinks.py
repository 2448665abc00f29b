"""Writers: class outputs from one pass, CSV exports, quarantine tables, listing appends, snapshots."""

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlekit.operators import content, recon
from settlekit.plans import audit_jobs, charge_jobs, content_jobs, ingest_jobs, ledger_jobs, recon_jobs
from settlekit.sources.files import read_product_json
from settlekit.sources.partitioned import TENANT_FOLDERS, PartitionedTable
from settlekit.sources.tables import Tables


def _tmp(prefix):
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def test_class_outputs_one_folder_per_problem_class(spark, sf001):
    df = recon_jobs.flipkart_statement_recon(spark, sf001)
    out = os.path.join(_tmp("classes-"), "out")
    recon.write_class_outputs(df, out)
    back = spark.read.parquet(out)
    folders = sorted(d for d in os.listdir(out) if d.startswith("recon_class="))
    assert folders == sorted(f"recon_class={c}" for c in recon.PROBLEM_CLASSES)
    assert back.count() == df.where(F.col("recon_class") != "equal").count()


def test_recon_export_csv_with_header(spark, sf001):
    out = os.path.join(_tmp("export-"), "csv")
    problems = recon_jobs.recon_export(spark, sf001, path=out)
    back = spark.read.option("header", True).csv(out)
    assert back.columns[:8] == ["marketplace", "tenant_id", "report_type", "key", "statement_amount",
                                "ledger_amount", "difference", "recon_class"]
    assert back.count() == problems.count()


def test_validation_splits_clean_and_quarantine(spark, sf001):
    rep = Tables(spark, sf001).fk_sales_report
    base = _tmp("valid-")
    ledger_jobs.sales_report_validation(spark, sf001, path=base)
    clean = spark.read.parquet(os.path.join(base, "clean"))
    bad = spark.read.parquet(os.path.join(base, "quarantine"))
    assert clean.count() + bad.count() == rep.count()
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_tax_report_lines_with_a_reason_are_quarantined(spark, odd):
    base = _tmp("tax-")
    for _ in range(2):  # a second run changes nothing
        checked = ledger_jobs.tax_report_validation(spark, odd, path=base)
        clean, bad = (spark.read.parquet(os.path.join(base, name)) for name in ("clean", "quarantine"))
        assert clean.where("invoice_ts is null or invoice_number is null or invoice_amount is null").count() == 0
        assert bad.count() == checked.where("reason is not null").count() > 0
        assert clean.count() + bad.count() == Tables(spark, odd).amz_tax_report.count()


def test_shipping_audits_share_a_variance_table(spark, odd):
    path = os.path.join(_tmp("variance-"), "t")
    amazon = audit_jobs.amazon_shipping_fee_audit(spark, odd, table_path=path).count()
    flipkart = audit_jobs.flipkart_shipping_fee_audit(spark, odd, table_path=path).count()
    audit_jobs.amazon_shipping_fee_audit(spark, odd, table_path=path)
    table = PartitionedTable(spark, path, charge_jobs.VARIANCE_SCHEMA).read()
    assert {r.marketplace: r["count"] for r in table.groupBy("marketplace").count().collect()} == {
        "amazon": amazon, "flipkart": flipkart}


def test_listing_append_adds_only_new_rows(spark, sf001):
    path = os.path.join(_tmp("listing-"), "t")
    for _ in range(2):
        rows = content_jobs.link_id_harvest(spark, sf001, path=path)
        assert spark.read.parquet(path).count() == rows.count()


def test_snapshot_partitions_by_tenant_and_month(spark, sf001):
    path = os.path.join(_tmp("snap-"), "t")
    ingest_jobs.ledger_snapshot_load(spark, sf001, path=path)
    back = spark.read.parquet(path)
    assert back.count() == Tables(spark, sf001).ledger_sales.count()
    assert all(d.startswith("tenant_id=") for d in os.listdir(path) if not d.startswith("_"))


def test_product_documents_rewrite_replaces(spark, sf001):
    records = content_jobs.product_record_build(spark, sf001)
    path = os.path.join(_tmp("docs-"), "t")
    content.write_product_documents(records, path)
    content.write_product_documents(records, path)
    docs = spark.read.json(path)
    assert docs.count() == records.count()
    assert set(docs.columns) >= {"iso_code", "channel", "asin", "data"}


def test_rewriting_some_product_documents_keeps_the_others(spark, sf001):
    records = content_jobs.product_record_build(spark, sf001)
    path = os.path.join(_tmp("docs-part-"), "t")
    content.write_product_documents(records, path)
    one = records.orderBy("capture_id").limit(1).withColumn("title", F.lit("changed"))
    content.write_product_documents(one, path)
    back = read_product_json(spark, os.path.join(path, "*", "*", "*.json"), records.schema)
    assert back.count() == records.count()
    assert [r.capture_id for r in back.where("title = 'changed'").collect()] == [one.first().capture_id]


def test_a_partition_that_loses_its_last_row_is_emptied(spark):
    table = PartitionedTable(spark, os.path.join(_tmp("part-"), "t"), T._parse_datatype_string("tenant_id long, v string"))
    table.create(spark.createDataFrame([(1, "a"), (2, "b")], table.schema))
    touched = spark.createDataFrame([(1,), (3,)], "tenant_id long")
    table.replace_partitions(spark.createDataFrame([(3, "c")], table.schema), touched)
    assert sorted(map(tuple, table.read().collect())) == [(2, "b"), (3, "c")]
    table.replace_partitions(spark.createDataFrame([(1, "d")], table.schema), touched)
    assert sorted(map(tuple, table.read().collect())) == [(1, "d"), (2, "b")]


def _files(path):
    return [os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith((".parquet", ".csv"))]


def test_many_tenants_share_few_folders(spark):
    table = PartitionedTable(spark, os.path.join(_tmp("tenants-"), "t"), T._parse_datatype_string("tenant_id long, v string"))
    table.create(spark.range(3000).repartition(8).selectExpr("id % 1000 as tenant_id", "'old' as v"))
    assert len(_files(table.path)) <= TENANT_FOLDERS
    some = spark.createDataFrame([(7,), (8,), (5000,)], "tenant_id long")
    assert table.partitions_of(some).count() == 6
    table.replace_partitions(spark.createDataFrame([(7, "new"), (5000, "new")], table.schema), some)
    assert len(_files(table.path)) <= TENANT_FOLDERS
    assert {r.v: r["count"] for r in table.read().groupBy("v").count().collect()} == {"old": 2994, "new": 2}


def test_the_first_upsert_writes_its_rows_once(spark):
    table = PartitionedTable(spark, os.path.join(_tmp("upsert-"), "t"), T._parse_datatype_string("tenant_id long, k string, v string"))
    table.upsert_rows(spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (2, None, "y")], table.schema), ["tenant_id", "k"])
    assert not os.path.exists(f"{table.path}_staging")
    table.upsert_rows(spark.createDataFrame([(2, None, "z"), (3, "c", "w")], table.schema), ["tenant_id", "k"])
    assert sorted(map(tuple, table.read().collect()), key=repr) == [(1, "a", "x"), (2, None, "z"), (3, "c", "w")]


def test_every_folder_of_an_export_gets_one_file(spark):
    # Made-up problems of 20 tenants, spread over 8 partitions.
    problems = spark.range(800).repartition(8).selectExpr(
        "'paytm' as marketplace", "id % 20 as tenant_id", "cast(null as string) as report_type", "cast(id as string) as key",
        "1.00 as statement_amount", "2.00 as ledger_amount", "-1.00 as difference", "'mismatch' as recon_class")
    path = os.path.join(_tmp("export-"), "t")
    recon_jobs.write_recon_export(problems, path)
    assert len(_files(path)) == 20 and spark.read.option("header", True).csv(path).count() == 800


def test_snapshot_has_one_folder_level(spark, sf001):
    path = os.path.join(_tmp("snap-flat-"), "t")
    ingest_jobs.ledger_snapshot_load(spark, sf001, path=path)
    assert len(_files(path)) == Tables(spark, sf001).ledger_sales.select("tenant_id").distinct().count()
