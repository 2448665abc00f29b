"""Estimates within their stated error bounds, and the sentiment model's held-out quality."""

from pyspark.sql import functions as F

from settlekit.functions.dates import month_key
from settlekit.plans import audit_jobs, content_jobs, ledger_jobs, model_jobs
from settlekit.sources.tables import Tables


def test_distinct_customers_within_bounds(spark, sf001):
    est = ledger_jobs.approx_distinct_customers(spark, sf001)
    led = Tables(spark, sf001).ledger_sales
    exact = led.groupBy("sellerId", month_key(F.col("sale_date")).alias("month_key")).agg(
        F.countDistinct("customer_id").alias("exact"))
    rows = est.join(exact, ["sellerId", "month_key"], "full_outer").collect()
    for r in rows:
        assert r.customers_est is not None and r.exact is not None
        if r.exact < 100:
            assert round(r.customers_est) == r.exact
        else:
            assert abs(r.customers_est - r.exact) <= 0.05 * r.exact


def test_gap_quantiles_rank_error(spark, sf001):
    audits = audit_jobs.both_audits(spark, sf001).where(F.col("gap").isNotNull())
    q = {r.marketplace: r for r in audit_jobs.approx_fee_gap_quantiles(spark, sf001).collect()}
    for m, r in q.items():
        gaps = sorted(x.gap for x in audits.where(F.col("marketplace") == m).select("gap").collect())
        n = len(gaps)
        assert r.n == n
        for p, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            assert v in gaps
            lo = gaps[max(0, int((p - 0.01) * n) - 1)]
            hi = gaps[min(n - 1, int((p + 0.01) * n))]
            assert lo <= v <= hi


def test_top_terms_bounds(spark, sf001):
    top = content_jobs.approx_top_terms(spark, sf001).collect()
    words = content_jobs.review_clean_text(spark, sf001).select(F.explode(F.split("clean", " ")).alias("w")).where(
        "w <> ''")
    exact = {r.w: r["count"] for r in words.groupBy("w").count().collect()}
    total = sum(exact.values())
    assert len(top) == min(50, len(exact))
    for r in top:
        assert abs(r.count_est - exact[r.term]) <= 0.001 * total
    fiftieth = sorted(exact.values(), reverse=True)[min(49, len(exact) - 1)]
    must = {w for w, c in exact.items() if c > fiftieth + 0.002 * total}
    assert must <= {r.term for r in top}


def test_sentiment_model_quality(spark, sf001):
    reviews = model_jobs.labelled_reviews(Tables(spark, sf001).product_records)
    model = model_jobs.train(reviews)
    pred = model_jobs.predict(model, reviews)
    m = model_jobs.held_out_accuracy(pred)
    assert m["accuracy"] >= 0.7 and m["accuracy"] > m["majority_share"]
    same_text = pred.groupBy("clean").agg(F.countDistinct("predicted").alias("k")).where("k > 1")
    assert same_text.count() == 0
