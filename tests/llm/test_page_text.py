"""Main text of made-up pages."""

import pytest

from settlekit.llm.page_text import extract_main_text, main_text

LONG = "A made-up sentence that is long enough to look like prose. " * 3

PAGES = [
    (f"<html><body><nav><a href=/>Home</a></nav><div class=ad>Buy now</div><article><h1>Title</h1><p><b>{LONG}<br><p>Sec&ouml;nd &amp;\n part</p></article><footer>&copy; x</footer></body></html>", f"Title\n{LONG.strip()}\nSecönd & part"),
    (f"<body><div id=wrap><header><h1>Site</h1></header><div class=content><h2>Head</h2><div><p>{LONG}</p><p>{LONG}</p></div></div><div class='side sidebar'>{LONG}</div><div id=comments><p>{LONG}</p></div></div>", f"Head\n{LONG.strip()}\n{LONG.strip()}"),
    (f"<article><header><h1>T</h1></header><section><p>{LONG}</p></section><section><ul><li>one<li>two</ul></section><form><input>Mail</form></article>", f"T\n{LONG.strip()}\none\ntwo"),
    (f"<body><div id=page class=no-sidebar><div class='content has-sidebar'><h1>T</h1><p>{LONG}</p><p>{LONG}</p></div><div class=sidebar><p>{LONG}</p></div></div></body>", f"T\n{LONG.strip()}\n{LONG.strip()}"),
    ("<body><div class=wrap>" + "".join(f"<div class='elementor-element-{i} elementor-widget elementor-widget-text-editor'><div><p>{i} {LONG}</p></div></div>" for i in range(3)) + "</div><div class=related><p>More</p></div></body>",
     "\n".join(f"{i} {LONG.strip()}" for i in range(3))),
    (f"<body><div class='site has-navbar'><article><p>{LONG}</p></article><div class=promo>{LONG}</div><div class=sponsor>{LONG}</div></div></body>", LONG.strip()),
    (f"<body><div class=post><p>{LONG}</p><p>{LONG}</p></div><ol class=comment-list>" + f"<li class=comment><article class=comment-body><p>{LONG}</p></article>" * 9 + "</ol></body>", f"{LONG.strip()}\n{LONG.strip()}"),
    (f"<body><div class=ad>{LONG}</div><p>Short.</p></body>", "Short."),
    ("<article><h1>Short.</h1><p>Short.", "Short.\nShort."),
    ("<script>var a='<p>no</p>'</script><style>p{}</style>", ""),
    (f"<body><form action=go><div>{LONG}</div><div>{LONG}</div><input></form></body>", f"{LONG.strip()}\n{LONG.strip()}"),
    (f"<body><div role=dialog><p>{LONG}</p></div></body>", LONG.strip()),
    (f"<body><p>{LONG}</p><form><label>Your mail</label><input></form><div role=dialog>We use cookies.</div></body>", LONG.strip()),
    (f"<body><![foo[ x ]]><![if IE]><p>{LONG}</p><![endif]></body>", LONG.strip()),
    ("<div>" * 20_000 + LONG, LONG.strip()),
    ("plain text", "plain text"),
    ("", ""),
    (None, ""),
]


@pytest.mark.parametrize("html, text", PAGES)
def test_main_text(html, text):
    assert main_text(html) == text


def test_whole_table(spark):
    rows = [(i, "u", h, "x") for i, (h, _) in enumerate(PAGES)] + [(None, None, "<p>" * 3000 + LONG * 2000, "x")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert {r.page_id: r.text for r in got if r.page_id is not None} == {i: t for i, (_, t) in enumerate(PAGES)}
    assert all(r.n_chars == len(r.text) for r in got) and max(r.n_chars for r in got) > 100_000


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
