"""Resumable month-by-month jobs: a stopped and restarted run equals an uninterrupted one."""

import tempfile

from pyspark.sql import functions as F

from settlekit.plans import audit_jobs, ingest_jobs
from settlekit.sources.tables import Tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_backfill_resume(spark, sf001):
    small = sf001.replace("sf0.01", "sf0.001")
    whole = audit_jobs.backfill_into(spark, small, tempfile.mkdtemp(prefix="bf-a-", dir="/tmp"), "2020-07-01", "2021-06-01",
                                     months_per_step=3)
    path = tempfile.mkdtemp(prefix="bf-b-", dir="/tmp")
    audit_jobs.backfill_into(spark, small, path, "2020-07-01", "2020-12-01", months_per_step=3)  # stopped half way
    resumed = audit_jobs.backfill_into(spark, small, path, "2020-07-01", "2021-06-01", months_per_step=3)
    assert _rows(whole) == _rows(resumed)


def test_backfill_steps_equal_month_by_month(spark, sf001):
    small = sf001.replace("sf0.01", "sf0.001")
    a = audit_jobs.backfill_into(spark, small, tempfile.mkdtemp(prefix="bf-c-", dir="/tmp"), "2020-07-01", "2021-03-01",
                                 months_per_step=1)
    b = audit_jobs.backfill_into(spark, small, tempfile.mkdtemp(prefix="bf-d-", dir="/tmp"), "2020-07-01", "2021-03-01",
                                 months_per_step=9)
    assert _rows(a) == _rows(b)


def test_ingest_resume_equals_one_pass(spark, sf001):
    small = sf001.replace("sf0.01", "sf0.001")
    t = Tables(spark, small)
    path = tempfile.mkdtemp(prefix="ing-", dir="/tmp")
    early = t.fk_sales_report.where(F.col("uploaded_at") < "2021-03-01")
    ingest_jobs.ingest_sheets_resumable(spark, t.ledger_sales, early, path)  # a run that stopped early
    resumed = ingest_jobs.ingest_sheets_resumable(spark, t.ledger_sales, t.fk_sales_report, path)
    assert _rows(resumed) == _rows(ingest_jobs.sales_report_ingest(spark, small))


def test_ingest_stopped_within_a_month(spark, sf001):
    small = sf001.replace("sf0.01", "sf0.001")
    t = Tables(spark, small)
    path = tempfile.mkdtemp(prefix="ing-mid-", dir="/tmp")
    early = t.fk_sales_report.where(F.col("uploaded_at") < "2021-03-15")
    ingest_jobs.ingest_sheets_resumable(spark, t.ledger_sales, early, path, months_per_step=5)
    resumed = ingest_jobs.ingest_sheets_resumable(spark, t.ledger_sales, t.fk_sales_report, path)
    expected = _rows(ingest_jobs.sales_report_ingest(spark, small))
    assert _rows(resumed) == expected
    assert _rows(ingest_jobs.ingest_sheets_resumable(spark, t.ledger_sales, t.fk_sales_report, path)) == expected
