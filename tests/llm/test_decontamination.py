"""Shared passages against a word-by-word search."""

import hashlib
import re

from settlekit.llm.decontamination import find_contamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(documents, items):
    windows = {}
    for item, text in items:
        found = words(text)
        for i in range(max(1, len(found) - 12) if found else 0):
            windows.setdefault(tuple(found[i : i + 13]), set()).update([] if item is None else [str(item)])
    out = []
    for doc, text in documents:
        found, hit, which = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if tuple(found[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    which |= windows[tuple(found[i : i + size])]
        sha = hashlib.sha256(",".join(sorted(which)).encode()).hexdigest()
        out.append((doc, len(found), len(hit), len(which), sha, bool(hit) and 20 * len(hit) >= len(found)))
    return sorted(out, key=repr)


def test_hits_equal_a_full_search(spark, rng, prose):
    # Made-up items, and documents into which parts of them are copied.
    items = [(i, prose(rng.choice([3, 12, 13, 14, 40, 80]))) for i in range(40)]
    items += [(40, items[4][1]), (41, "One, two!"), (42, None), (43, " .,- "), (44, "again " * 30), (None, prose(20)), (4, prose(30)), (45, "é" * 3 + " ñu " + prose(12))]
    documents = []
    for i in range(150):
        parts = [prose(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            source = (rng.choice(items)[1] or "").split()
            at = rng.randint(0, max(0, len(source) - 5))
            parts += [" ".join(source[at : at + rng.randint(5, 40)]).upper() if rng.random() < 0.2 else ", ".join(source[at:]), prose(rng.randint(0, 30))]
        documents.append((i, "\n".join(parts)))
    documents += [(200, None), (201, ""), (202, "one two"), (203, "again " * 500), (None, items[5][1]), (7, documents[7][1]), (204, prose(50000) + " " + items[5][1]), (205, items[45][1])]
    got = find_contamination(
        spark.createDataFrame([(a, b, 1) for a, b in documents], "doc_id long, text string, row int").repartition(4),
        spark.createDataFrame([(a, b, "x") for a, b in items], "item_id long, text string, print string"),
    )
    assert sorted(map(tuple, got.drop("items").collect()), key=repr) == brute(documents, items)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(none, items).count() == 0
    assert find_contamination(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), items).first().n_hit == 0
