"""Recall and exact distances of the vector search against brute force."""

import os

import numpy as np
from pyspark.sql import functions as F

from settlekit.llm.vector_search import nearest_neighbours


def brute(rows, every):
    usable = [(i, np.array(v, dtype=np.float64)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v) and len(v) == len(rows[0][1])]
    ids, vectors = np.array([i for i, _ in usable]), np.array([v for _, v in usable])
    out = {}
    for i, v in usable:
        if i % every == 0:
            best = {}
            for j, d in zip(ids.tolist(), np.sqrt(((vectors - v) ** 2).sum(axis=1)).tolist()):
                if j != i:
                    best[j] = min(d, best.get(j, d))
            for j, d in best.items():
                out.setdefault(i, {})[j] = min(d, out.get(i, {}).get(j, d))
    return {i: sorted((d, j) for j, d in found.items())[:10] for i, found in out.items()}


def recall(spark, embeddings, rows, every):
    got = {}
    for r in nearest_neighbours(embeddings, F.col("vec_id") % every == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(got[r.query_id])
    right = brute(rows, every)
    assert got.keys() == right.keys() and all(len(got[q]) == len(right[q]) and got[q] == sorted(got[q]) for q in got)
    return np.mean([len({j for _, j in got[q]} & {j for _, j in right[q]}) / len(right[q]) for q in right if right[q]])


def test_recall_on_the_tables(spark):
    for folder in ("sf0.1", "odd"):
        embeddings = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "embeddings.parquet"))
        rows = [(r.vec_id, r.embedding) for r in embeddings.collect()]
        rows.sort(key=lambda r: not (r[1] and len(r[1]) == 64))
        assert recall(spark, embeddings, rows, 20) >= 0.9


def test_small_and_odd_tables(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0, 3.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, [1.0]), (None, [1.0, 2.0]), (2, [9.0, 9.0]), (20, [5.0, 5.0])]
    embeddings = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, part int")
    assert recall(spark, embeddings, rows, 20) == 1
    assert nearest_neighbours(embeddings.where("vec_id = 0"), F.lit(True)).count() == 0
    assert nearest_neighbours(embeddings.limit(0), F.lit(True)).count() == 0
