"""The byte model against a plain context-tree weighting, and the word score against exact counts."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from settlekit.llm import language_model as lm

HELD_OUT = "crc32(coalesce(cast(doc_id as string), '')) % 7 = 2"


def plain_tree(texts):
    """Bit counts by (context, bits so far) as dicts."""
    counts = defaultdict(lambda: [0, 0])
    for text in texts:
        data = b"\xff" * lm.DEPTH + text.encode() + b"\xff"
        for i in range(lm.DEPTH, len(data)):
            for bit in range(8):
                for depth in range(lm.DEPTH + 1):
                    counts[data[i - depth : i], (1 << bit) | data[i] >> (8 - bit)][data[i] >> (7 - bit) & 1] += 1
    return counts


def plain_score(counts, text):
    def kt(key):
        a, b = counts[key]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    children = defaultdict(list)
    for context, node in list(counts):
        if context:
            children[context[1:], node].append((context, node))

    memo = {}

    def weighted(key):
        if key not in memo:
            own = kt(key)
            memo[key] = own if len(key[0]) == lm.DEPTH else np.logaddexp(own, sum(weighted(c) for c in children[key])) - math.log(2)
        return memo[key]

    total, data = 0.0, b"\xff" * lm.DEPTH + text.encode() + b"\xff"
    for i in range(lm.DEPTH, len(data)):
        for bit in range(8):
            one = None
            for depth in range(lm.DEPTH, -1, -1):
                key = data[i - depth : i], (1 << bit) | data[i] >> (8 - bit)
                if key in counts:
                    own = (counts[key][1] + 0.5) / (sum(counts[key]) + 1)
                    share = math.exp(kt(key) - math.log(2) - weighted(key)) if depth < lm.DEPTH else 1
                    one = own if one is None else share * own + (1 - share) * one
            one = 0.5 if one is None else one
            total += math.log10(one if data[i] >> (7 - bit) & 1 else 1 - one)
    return total


def test_scores(spark, prose, monkeypatch):
    monkeypatch.setattr(lm, "BLOCK_BYTES", 5000)
    texts = [(i, prose(40)) for i in range(25)] + [(60, None), (61, ""), (62, "É ñ  \n\tzz"), (None, "one two"), (3, "Two TWO two"), (63, prose(3000))]
    rows = spark.createDataFrame([(a, b, 1.0) for a, b in texts], "doc_id long, text string, score double").repartition(3)
    got = {(r.doc_id, r.n_tokens): r for r in lm.score_texts(rows, F.expr(HELD_OUT)).collect()}
    assert len(got) == len(texts)

    def tokens(text):
        return re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]

    def held(doc_id):
        return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % 7 == 2

    train = [t or "" for i, t in texts if not held(i)]
    seen = Counter(w for t in train for w in tokens(t))
    n, v = sum(seen.values()), len(seen)
    tree = plain_tree(train)
    for doc_id, text in texts:
        row = got[doc_id, len(tokens(text))]
        assert row.held_out == held(doc_id) and row.train_tokens == n
        assert row.n_known == sum(w in seen for w in tokens(text))
        expected = sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in tokens(text))
        assert math.isclose(row.base_score, expected, rel_tol=1e-9)
        if doc_id in (0, 1, 2, 9, 61, 62):
            assert math.isclose(row.score, plain_score(tree, text or ""), rel_tol=1e-5)


def test_texts_are_moved_to_their_blocks_once(spark, prose, monkeypatch, tmp_path):
    stored = []
    settled = lm.settled
    monkeypatch.setattr(lm, "settled", lambda df: stored.append(df) or settled(df))
    spark.createDataFrame([(i, prose(40)) for i in range(30)], "doc_id long, text string").write.parquet(str(tmp_path / "documents"))
    assert lm.score_texts(spark.read.parquet(str(tmp_path / "documents")), F.expr(HELD_OUT)).count() == 30
    plan = stored[-1]._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1, plan


def grams_of(text):
    return lm.byte_grams(np.frombuffer(text.encode(), dtype=np.uint8), np.array([0, len(text.encode())]))[0]


def scores_of(texts, asked):
    """Scores of byte grams under the model of a few texts, without Spark."""
    seen = Counter(g for t in texts for g in grams_of(t).tolist())
    grams = np.array(sorted({*seen, *asked.tolist()}), dtype=np.uint64)
    counts = np.array([seen[g] for g in grams.tolist()])
    table = pa.RecordBatch.from_arrays([pa.array(np.zeros(len(grams))), pa.array(grams.view(np.int64)), pa.array(counts)], names=["near", "key", "n"])
    top = next(lm._tops([table]))
    return lm.gram_scores(grams, counts, lm.top_levels(*(c.to_numpy() for c in top.columns)))[np.searchsorted(grams, asked)]


def test_scores_equal_a_plain_tree(prose):
    texts = [prose(30) for _ in range(6)]
    tree = plain_tree(texts)
    for text in [*texts[:2], prose(40), ""]:
        assert math.isclose(scores_of(texts, grams_of(text)).sum() / math.log(10), plain_score(tree, text), rel_tol=1e-6)


def test_next_byte_probabilities_sum_to_one(prose):
    for context in (b"\xff\xff\xffab", b"     ", b"\x00" * 5):
        every = np.uint64(int.from_bytes(context, "big") << 8) | np.arange(256, dtype=np.uint64)
        assert abs(np.exp(scores_of([prose(200)], every)).sum() - 1) < 1e-5


def test_empty_table(spark):
    assert lm.score_texts(spark.createDataFrame([], "doc_id long, text string"), F.expr(HELD_OUT)).count() == 0
