"""Near duplicates against all pairs of full shingle sets."""

import numpy as np
from plain_groups import brute, changed

from settlekit.llm.near_duplicates import linked_pairs, may_be_similar, near_duplicates, registers


def test_groups_equal_all_pairs(spark, rng, prose):
    # Made-up documents: a large group of near copies, borderline copies, copies of copies, and odd rows.
    rows, base, far = [], prose(200), prose(120)
    rows += [(i, changed(rng, base, rng.randint(0, 6))) for i in range(60)]
    for i in range(100, 130):
        far = changed(rng, far, 2)
        rows.append((i, far))
    rows += [(200 + i, prose(rng.randint(1, 60))) for i in range(80)]
    rows += [(300, None), (301, ""), (302, " \n"), (303, "one"), (304, "ONE "), (305, "one two"), (None, base), (306, None), (5, rows[5][1])]
    rows.append((400, prose(30000)))
    rng.shuffle(rows)
    documents = spark.createDataFrame([(a, b, "x") for a, b in rows], "doc_id long, text string, class string").repartition(5)
    got = near_duplicates(documents, words=3, similarity=(85, 100)).collect()
    clean = sorted((r.doc_id if r.doc_id is not None else -1, r.n_shingles, r.component_id if r.component_id is not None else -1) for r in got)
    assert clean == brute(rows, 3, 85, 100)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_likelihood_keeps_similar_sets():
    random = np.random.default_rng(1)
    values = random.integers(0, 1 << 63, 3000, dtype=np.uint64)
    sets = [np.sort(values[:1000]), np.sort(values[80:1080]), np.sort(values[1500:2500])]
    sketches = np.array([registers(s, 64) for s in sets])
    assert may_be_similar(sketches, np.array([1000] * 3), 0, 0.85).tolist() == [True, True, False]


def test_pairs_within_a_block_use_exact_fractions():
    a = np.arange(100, dtype=np.uint64)
    assert linked_pairs([a, a[:85]], (85, 100)) == [(0, 1)]
    assert linked_pairs([a, a[:84]], (85, 100)) == []
    assert sorted(sorted(x) for x in linked_pairs([a, a[:84], a[:92]], (85, 100))) == [[0, 2], [1, 2]]
