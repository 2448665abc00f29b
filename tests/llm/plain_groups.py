"""Groups of similar documents found by comparing all pairs, and made-up near copies."""

import re


def brute(rows, words, top, bottom):
    sets = []
    for _, text in rows:
        found = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i : i + words]) for i in range(len(found) - words + 1)} or ({tuple(found)} if found else set()))
    component = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and bottom * len(a & sets[j]) >= top * len(a | sets[j]):
                old, new = component[i], component[j]
                component = [new if c == old else c for c in component]
    ids = {}
    for c, (doc_id, _) in zip(component, rows):
        if doc_id is not None:
            ids[c] = min(ids.get(c, doc_id), doc_id)
    return sorted((r[0] if r[0] is not None else -1, len(s), ids.get(c, -1)) for r, s, c in zip(rows, sets, component))


def changed(rng, text, count):
    words = text.split()
    for _ in range(count):
        words[rng.randrange(len(words))] = "changed%d" % rng.randrange(10**6)
    return " ".join(words)
