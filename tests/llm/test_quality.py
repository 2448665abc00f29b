"""Held-out accuracy of the quality classifier on made-up prose and junk."""

from pyspark.sql import functions as F

from settlekit.llm.quality import score_quality


def test_held_out_accuracy_and_odd_rows(spark, rng, prose):
    rows, marks = [], []
    for i in range(900):
        good = rng.random() < 0.7
        text = prose(rng.randint(5, 80))
        rows.append((i, text if good else " ".join(w.upper() + "!!" for w in text.split()), good))
        marks.append((i, int(good), 0))
    odd = [(2000, None), (2001, ""), (None, prose(10)), (2002, prose(30000)), (3, rows[3][1])]
    documents = spark.createDataFrame([(a, b, 0.0) for a, b, _ in rows] + [(a, b, 1.0) for a, b in odd], "doc_id long, text string, score double").repartition(3)
    labels = spark.createDataFrame([*marks, (None, 1, 0), (5000, None, 0), marks[0]], "doc_id long, quality int, score int")
    got = score_quality(documents, labels, F.expr("doc_id % 3 = 1")).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    truth = {a: c for a, _, c in rows}
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert sum(r.predicted == truth[r.doc_id] for r in held) > 0.97 * len(held)


def test_no_labels_and_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert abs(score_quality(documents, none, F.lit(False)).first().score - 0.5) < 0.01
    assert score_quality(documents.limit(0), none, F.lit(False)).count() == 0
