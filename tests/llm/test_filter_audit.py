"""The filter audit against filters that are applied one by one."""

import re
from itertools import permutations

from settlekit.llm.filter_audit import STEP_COLUMNS, audit_filters

DOCUMENTS = "doc_id long, text string, lang string, source string, quality int"
LABELS = "doc_id long, quality int, toxic int"


def failed(rows, at):
    doc_id, text = rows[at][0], rows[at][1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    copy = doc_id is not None and any(r[0] is not None and r[0] < doc_id and (r[1] or "") == text for r in rows)
    tests = {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)), "E": copy,
    }
    return {name for name, fails in tests.items() if fails}


def one_by_one(rows, labels):
    good = {r[0] for r in labels if r[0] is not None and r[1] == 1}
    toxic = {r[0] for r in labels if r[0] is not None and r[2] == 1}
    out, shapley = {}, {}
    for part in {r[2] or "" for r in rows}:
        documents = [(r[0], failed(rows, at)) for at, r in enumerate(rows) if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = documents
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in d[1] for d in documents) - len(gone), sum(d[1] == {name} for d in documents),
                    sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone),
                ]
    return {key: (*values, shapley[key[0], key[1][key[2] - 1]]) for key, values in out.items()}


def audited(spark, rows, labels):
    found = audit_filters(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(labels, LABELS)).collect()
    result = {(r.part, r.filter_order, r.step): tuple(r[c] for c in STEP_COLUMNS) for r in found}
    assert len(result) == len(found)
    return result


def test_all_orders_match_filters_applied_one_by_one(spark, rng, prose):
    texts = [None, "", " \t\n", "A", "word " * 300, prose(250), prose(250) + " 5 % off", prose(199), prose(200), prose(220).upper(), "É # " + prose(30), " ".join(["one"] * 250)]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""]), "web", 1) for i in range(150)]
    rows += [rows[3], rows[3], (3, "another text", "en", None, None), (None, texts[5], "en", None, None), (None, None, None, None, None), (200, prose(40_000), "long", "web", 0)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 150, 2)] + [(4, 1, 1), (4, 0, 0), (None, 1, 1), (999, 1, 1)]
    assert audited(spark, rows, labels) == one_by_one(rows, labels)


def test_empty_tables(spark):
    assert audited(spark, [], []) == {}
    rows = [(1, "a b", "en", "web", 1)]
    assert audited(spark, rows, []) == one_by_one(rows, [])
