"""URL verdicts: rules against plain string handling, and the trees on made-up hosts."""

import re

from settlekit.llm.url_filter import judge_urls

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
URLS = [
    None, "", "no scheme.com/", "http://example.com/en/1?x=://a.net/es/", "HTTPS://WWW.Example.com/en/a#b", "http://m.example.com/en", "http://m.example.com/en/x",
    "http://a.example.com?en/", "http://com/", "http://com", "http://xcom/", "x://a.net/es/é?q", "http://a.net/fr/\n/x", "http://anet/es/", "://net/es/", "http://a.org/?a=1&b=2",
]


def expected(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


def test_rules(spark):
    rows = [(i, u, "x") for i, u in enumerate(URLS)] + [(None, URLS[3], "x")]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string"), RULES).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.host, r.path, r.rule) == expected(URLS[3 if r.page_id is None else r.page_id])
        assert r.verdict == RULES[r.rule] if r.rule else r.verdict in ("allow", "block")


def test_trees_follow_the_known_urls(spark, rng):
    # Made-up addresses: blocked ones have long hosts full of digits.
    def address(bad, end):
        name = "".join(rng.choice("0123456789-x" if bad else "abcdeilnorst") for _ in range(20 if bad else 8))
        return f"http://{name}.{end}/{'bad' if bad else 'good'}/{rng.randint(0, 999)}"

    known = [(i, address(i % 3 == 0, "com")) for i in range(300)]
    new = [(1000 + i, address(i % 3 == 0, "org")) for i in range(90)]
    got = judge_urls(spark.createDataFrame(known + new, "page_id long, url string"), {"com/good/": "allow", "com/bad/": "block"}).where("page_id >= 1000").collect()
    assert sum((r.verdict == "block") == (r.page_id % 1000 % 3 == 0) for r in got) >= 85


def test_without_known_urls(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    assert judge_urls(pages, {}).first().verdict == "allow"
    assert judge_urls(pages, {"org/x": "block"}).first().verdict == "allow"
    assert judge_urls(pages.limit(0), RULES).count() == 0
