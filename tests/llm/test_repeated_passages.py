"""Repeated passages against a count of every string of the given length."""

import re
from collections import Counter

import numpy as np
import pytest

from settlekit.llm import repeated_passages as rp


def brute(texts, span):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + span] for d in data for i in range(len(d) - span + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 2, dtype=bool)
        for i in range(len(d) - span + 1):
            if seen[d[i : i + span]] > 1:
                gone[i + 1 : i + span + 1] = True
        spans = int((gone[1:] & ~gone[:-1]).sum())
        out.append((len(d), int(gone.sum()), spans, bytes(b for b, g in zip(d, gone[1:]) if not g)))
    return out


@pytest.mark.parametrize("largest_group", [rp.LARGEST_GROUP, 1])
def test_removal_equals_a_full_count(spark, rng, prose, monkeypatch, largest_group):
    monkeypatch.setattr(rp, "LARGEST_GROUP", largest_group)
    # Made-up texts that share passages of many lengths, with copies, periodic text and odd rows.
    shared = [prose(rng.randint(5, 60)) for _ in range(8)]
    texts = []
    for _ in range(120):
        parts = [prose(rng.randint(0, 20))]
        for _ in range(rng.randint(0, 3)):
            source = rng.choice(shared)
            at = rng.randint(0, len(source) // 2)
            parts += [source[at : at + rng.randint(20, 200)], prose(rng.randint(0, 10))]
        texts.append("é".join(parts))
    texts += [texts[3], texts[3], None, None, "", "short", "ab" * 300, "x" * 40, "x" * 41, prose(3000) + shared[0], shared[1] + " " + shared[1]]
    rows = spark.createDataFrame([(i, t, "y") for i, t in enumerate(texts)], "doc_id long, text string, kept string").repartition(4)
    got = {r.doc_id: r for r in rp.remove_repeated_passages(rows, span=40, core=16).collect()}
    for i, expected in enumerate(brute(texts, 40)):
        row = got[i]
        spans = row.spans or []
        assert (row.n_bytes, sum(s.end - s.start for s in spans), len(spans), bytes(row.kept)) == expected, i


def test_repeated_wording_equals_a_full_count(spark, rng, prose):
    # Made-up texts that share runs of 5 to 20 words, with copies, periodic text, odd rows and Japanese.
    shared = [prose(40).split() for _ in range(6)]
    texts = []
    for _ in range(150):
        parts = prose(rng.randint(0, 30)).split()
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, 20)
            parts += [*rng.choice(shared)[at : at + rng.randint(5, 20)], *prose(rng.randint(1, 10)).split()]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    texts += [texts[3], None, None, "", "short", "ab " * 30, "私は毎日新しい本を読みます。é x", "é z 私は毎日新しい本を読みます。"]
    words = [[m.span() for m in re.finditer(r"[\u3000-\u9fff]|[^\s\u3000-\u9fff]+", t or "")] for t in texts]
    runs = [[tuple(t[a:b] for a, b in w[i : i + 11]) for i in range(len(w) - 10)] for t, w in zip(texts, words)]
    seen = Counter(run for of_text in runs for run in of_text)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: bytes(r.kept).decode() for r in rp.remove_repeated_wording(rows, 11).collect()}
    for i, text in enumerate(texts):
        gone = {at for k, run in enumerate(runs[i]) if seen[run] > 1 for at in range(words[i][k][0], words[i][k + 10][1])}
        assert got[i] == "".join(c for at, c in enumerate(text or "") if at not in gone), i
    assert got[len(texts) - 2] == "é x" and sum(len(g) < len(t or "") for g, t in zip(got.values(), texts)) > 20


def test_repeated_rows_and_missing_ids(spark, prose):
    text = prose(30)
    rows = spark.createDataFrame([(1, text), (1, text), (None, prose(30)), (None, None)], "doc_id long, text string")
    assert sorted(len(r.kept) > 0 for r in rp.remove_repeated_passages(rows, span=40, core=16).collect()) == [False, False, False, True]


def test_empty_table(spark):
    assert rp.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_wording_is_found_by_the_suffix_order(spark, prose, monkeypatch):
    # Made-up texts that share 15 words in different surroundings: no stretch repeats as a whole.
    shared = prose(15)
    rows = spark.createDataFrame([(i, f"{prose(20)} {shared} {prose(20)}") for i in range(6)], "doc_id long, text string")
    sorted_groups = []
    repeats = rp._repeats
    monkeypatch.setattr(rp, "_repeats", lambda *args: sorted_groups.append(args) or repeats(*args))
    assert all(shared not in bytes(r.kept).decode() for r in rp.remove_repeated_wording(rows, 11).collect())
    assert sorted_groups
