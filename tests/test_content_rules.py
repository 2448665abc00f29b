"""Product capture jobs against brute-force versions and stated examples."""

import json


from settlekit.operators import content, phrases
from settlekit.sources.tables import PRODUCT_RECORDS, Tables


def _capture(**kw):
    row = {f.name: None for f in PRODUCT_RECORDS.fields}
    row.update(capture_id=1, asin="X", iso_code="US", channel="amazon", spec_cells=[], detail_names=[],
               detail_values=[], offer_sellers=[], offer_prices=[], offer_rating_counts=[], review_headings=[],
               review_texts=[], review_dates=[], review_ratings=[], page_links=[])
    row.update(kw)
    return row


def test_spec_pairs_example(spark):
    df = spark.createDataFrame([_capture(spec_cells=["A", "-", "1", "B", "-", "2", "x"])], PRODUCT_RECORDS)
    r = content.spec_pairs(df).first()
    assert r.specs == {"A": "1", "B": "2"} and r.source == "stride3"


def test_spec_pairs_zip_fallback_and_repeats(spark):
    df = spark.createDataFrame([
        _capture(spec_cells=["Product details", "a", ":"], detail_names=["K", "L", "K"],
                 detail_values=["\n1\n", " 2 ", "3\n", "4"])], PRODUCT_RECORDS)
    r = content.spec_pairs(df).first()
    assert r.specs == {"K": "3", "L": "2"} and r.source == "zip" and not r.aligned


def _find_all(doc, key):
    out = []

    def walk(node):
        if isinstance(node, dict):
            for k, v in node.items():
                if k == key:
                    out.append(v if isinstance(v, str) else json.dumps(v, separators=(",", ":")))
                walk(v)
        elif isinstance(node, list):
            for v in node:
                walk(v)
    walk(json.loads(doc))
    return out


def test_json_key_search_matches_recursive_walk(spark, sf001):
    caps = Tables(spark, sf001).product_records
    got = {r.capture_id: r["values"] for r in content.json_key_search(caps, "name").collect()}
    docs = caps.select("capture_id", "ld_json").collect()
    want = {}
    for r in docs:
        try:
            want[r.capture_id] = _find_all(r.ld_json, "name") if r.ld_json is not None else None
        except ValueError:
            continue
    want = {k: v for k, v in want.items() if v is not None}
    assert got == want


def test_nested_hits_follow_their_parent(spark):
    df = spark.createDataFrame([_capture(ld_json='{"name": {"name": "inner"}, "x": [{"name": 3}]}')], PRODUCT_RECORDS)
    assert content.json_key_search(df, "name").first()["values"] == ['{"name":"inner"}', "inner", "3"]


def test_phrase_matches_brute_force(spark):
    import re
    # Made-up titles and catalog names.
    texts = [(1, "Red mug pack of 2 - red mug"), (1, "Blue (mug) pack"), (2, "Red mug")]
    names = [(1, "red mug"), (1, "Red mug"), (1, "mug pack"), (1, "(mug)"), (2, "Red mug pack"), (1, "")]
    got = phrases.phrase_matches(spark.createDataFrame(texts, "tenant_id bigint, text string"),
                                 spark.createDataFrame(names, "tenant_id bigint, phrase string"))
    tok = lambda s: re.findall(r"[A-Za-z0-9]+|[^A-Za-z0-9\s]", s)
    want = set()
    for tid, t in texts:
        tt = tok(t)
        for pid, p in names:
            pt = tok(p)
            if pid != tid or not pt:
                continue
            for i in range(len(tt) - len(pt) + 1):
                if tt[i:i + len(pt)] == pt:
                    want.add((tid, t, p, i, " ".join(pt)))
    assert {tuple(r) for r in got.collect()} == want


def test_offers_for_india_drop_pinned_offer(spark):
    df = spark.createDataFrame([_capture(iso_code="IN", seller_text="Acme Retail (4.1 ★)",
                                         offer_sellers=["Acme Retail", " Acme Retail Plus ", "Other"],
                                         offer_prices=["₹ 10", "₹\xa01,200.50"], offer_rating_counts=["(1 rating)"])],
                               PRODUCT_RECORDS)
    rows = content.offer_buy_box(df).collect()
    assert [(r.pos, r.seller, r.buy_box) for r in rows] == [(1, "Acme Retail Plus", 1), (2, "Other", 0)]
    assert str(rows[0].price) == "1200.50" and rows[1].price is None
