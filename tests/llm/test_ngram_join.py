"""The n-gram join against all pairs of full n-gram sets."""

import numpy as np
from plain_groups import brute, changed

import settlekit.llm.ngram_join as ngram_join
from settlekit.llm.ngram_join import PrefixTree, histogram, join_similar, possible_partners, signature_size


def joined(spark, rows, **options):
    documents = spark.createDataFrame([(a, b, "x") for a, b in rows], "doc_id long, text string, class string").repartition(5)
    found = join_similar(documents, **options).collect()
    return sorted((r.doc_id if r.doc_id is not None else -1, r.n_shingles, r.component_id if r.component_id is not None else -1) for r in found)


def made_up_rows(rng, prose):
    """Made-up documents: a large group of near copies, borderline copies, copies of copies, shared passages and odd rows."""
    base, far, passage = prose(200), prose(150), prose(60)
    rows = [(i, changed(rng, base, rng.randint(0, 8))) for i in range(60)]
    for i in range(100, 130):
        far = changed(rng, far, 2)
        rows.append((i, far))
    rows += [(200 + i, prose(rng.randint(1, 60))) for i in range(60)] + [(500 + i, f"{prose(rng.randint(5, 90))} {passage}") for i in range(40)]
    rows += [(300, None), (301, ""), (302, " \n"), (303, "one"), (304, "ONE "), (305, "one two"), (None, base), (306, None), (5, rows[5][1]), (400, prose(30000))]
    rng.shuffle(rows)
    return rows


def test_components_equal_all_pairs(spark, rng, prose):
    rows = made_up_rows(rng, prose)
    assert joined(spark, rows) == brute(rows, 5, 80, 100)


def test_small_blocks_lose_no_link(spark, rng, prose, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_GRAMS", 2000)
    rows = made_up_rows(rng, prose)
    assert joined(spark, rows, words=2, similarity=(2, 3)) == brute(rows, 2, 2, 3)


def test_compared_texts_do_not_look_for_partners_again(spark, prose, monkeypatch):
    # Made-up pairs that share almost enough: 116 of 156 n-grams.
    rows = [(10 * i + k, f"{passage} {prose(20)}") for i, passage in enumerate(prose(120) for _ in range(3)) for k in range(2)]
    compared, met = ngram_join._compared, []

    def watched(seekers, stored, *rest):
        met.append(stored.count())
        return compared(seekers, stored, *rest)

    monkeypatch.setattr(ngram_join, "_compared", watched)
    assert joined(spark, rows) == brute(rows, 5, 80, 100)
    assert met == [3, 0]


def test_empty_table(spark):
    assert joined(spark, []) == []


def test_tree_finds_all_partners():
    random = np.random.default_rng(4)
    sets = [np.unique(random.integers(0, 40, random.integers(1, 40))).astype(np.uint64) for _ in range(200)]
    sets = list({s.tobytes(): s for s in sets}.values())
    seekers = sets[::3]
    found = {(one, int(s)) for one, partners in PrefixTree(sets, seekers).partners((1, 2)) for s in partners}
    assert found == {(i, j) for i, a in enumerate(sets) for j, b in enumerate(seekers) if 2 * len(np.intersect1d(a, b)) >= len(np.union1d(a, b))}


def test_signature_covers_the_largest_difference():
    assert [signature_size(n, (80, 100)) for n in (1, 4, 5, 10, 11)] == [1, 1, 2, 3, 3]


def test_histograms_rule_out_no_similar_set():
    random = np.random.default_rng(5)
    base = random.integers(0, 1 << 62, 3000).astype(np.uint64)
    sets = [np.unique(np.append(base[: random.integers(1, 3000)], random.integers(0, 1 << 62, random.integers(1, 400)).astype(np.uint64))) for _ in range(60)]
    # Multiples of a large power of two all fall into one bin, which is full.
    sets += [np.arange(1, n, dtype=np.uint64) << np.uint64(40) for n in (500, 520, 900)]
    similar = np.array([[5 * len(np.intersect1d(a, b)) >= 4 * len(np.union1d(a, b)) for b in sets] for a in sets])
    sizes, names, seeks = np.array([len(s) for s in sets]), np.arange(len(sets)), np.arange(len(sets)) % 2 == 0
    kept = possible_partners([histogram(s) for s in sets], sizes, names, seeks, (80, 100))
    needed = (similar & (seeks[:, None] != seeks[None])).any(axis=1)
    assert needed.any() and kept[needed].all()
    others = [np.unique(random.integers(0, 1 << 62, n).astype(np.uint64)) for n in (10, 300, 310, 5000, 5100, 20000, 21000)]
    assert not possible_partners([histogram(s) for s in others], np.array([len(s) for s in others]), np.arange(7), np.arange(7) % 2 == 0, (80, 100)).any()
