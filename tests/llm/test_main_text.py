"""Main text of web pages. All pages are made up for the tests."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from radtrack.llm import main_text


def text_of(html: str) -> list[str]:
    return [b.text for b in main_text.parse_page(html)[0]]


def test_article_without_its_surroundings():
    html = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
      <header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy</div>
      <div id="cookie-notice">We use cookies</div><!-- <p>no</p> -->
      <article class="post"><header><h1>Title &amp;&#32;more</h1></header><p><b>One\n two.<br>Three<p>Four&nbsp;five</p>
      <aside>Side</aside><ul><li>a<li>b</ul><form>Name <input></form><div class="comments"><p>Nice!</p></div>
      <table><tr><td>1</td><td>2</td></tr></table></article>
      <div class="sidebar"><p>More</p></div><footer>&copy; site</footer></body></html>"""
    assert text_of(html) == ["Title & more", "One two. Three", "Four five", "a", "b", "1 2"]


def test_layout_around_an_article():
    for names in ("overflow-hidden", "has-sidebar", "content-sidebar-wrap", "sidebar", "banner"):
        assert text_of(f"<div class='{names}'><p>More</p><article><p>Story</p></article></div>") == ["Story"]
        assert text_of(f"<main><div class='{names}'><article><p>Story</p></article></div></main>") == ["Story"]
    for names in ("overflow-hidden", "has-sidebar", "content-sidebar-wrap"):
        assert text_of(f"<body><div class='{names}'><p>Story</p></div>") == ["Story"]
    for around in ("div hidden", "nav", "footer", "div style='display: none'", "div class=comment-list"):
        assert text_of(f"<p>Story</p><{around}><article><p>Other</p></article></{around.split()[0]}>") == ["Story"]


def test_comments_inside_an_article_go():
    assert text_of("<article><p>Story</p><article class=comment><p>Nice!</p></article></article>") == ["Story"]


def test_links_outside_articles():
    menu = "<ul><li><a href=/>Home</a><li><a href=/n>News</a></ul>"
    story = "<h1><a href=/1>Title</a></h1><p><a href=/2>All of it a link</a></p><ul><li><a href=/3>Source 1</a><li><a href=/4>Source 2</a></ul>"
    kept = ["Title", "All of it a link", "Source 1", "Source 2"]
    assert text_of(f"<body>{story}") == text_of(f"<body>{menu}{story}") == kept
    assert text_of(f"<body>{menu}") == ["Home", "News"]


def test_broken_and_odd_pages():
    assert text_of("") == [] and text_of("   ") == []
    assert text_of("plain text") == ["plain text"]
    assert text_of("<article><p>a &amp b</p><p>cut off &am") == ["a & b", "cut off &am"]
    assert text_of("<article><p>a</p><p cla") == ["a"]
    assert text_of("<article><p>a</p></article><footer>&copy; x</foot") == ["a"]
    assert text_of("<p>1 < 2</p></div></b>") == ["1 < 2"]
    assert text_of("<div>" * 3000 + "deep") == ["deep"]
    assert text_of("<body><div><a href=x>Home</a> <a href=y>News</a></div><div>Text with a <a href=z>link</a></div>") == ["Text with a link"]


def test_branches_that_repeat_on_a_site_go(spark):
    rows = [(k, f"http://a.example/{k}", f"<body><div class=x1>Welcome to our site</div><div class=x2><p>Story {k}</p></div>", 1)
            for k in range(12)]
    rows += [(k, "http://b.example/", f"<article><p>One article</p><div class=q>Follow us</div><p>Part {k}</p></article>", 1) for k in range(20, 32)]
    rows += [(40, "http://c.example/", "<body><div class=x1>Welcome to our site</div>", 1), (41, None, None, 1), (42, "x", "", 1), (42, "x", "", 1)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, host int")
    found = sorted((r.page_id, r.text) for r in main_text.extract_main_text(spark, table).collect())
    assert found == [*((k, f"Story {k}") for k in range(12)), *((k, f"One article\n\nPart {k}") for k in range(20, 32)),
                     (40, "Welcome to our site"), (41, ""), (42, ""), (42, "")]
    assert main_text.extract_main_text(spark, table.where(F.lit(False))).count() == 0


def test_copies_of_a_page_count_once(spark):
    pages = ["<article><div class=entry-content><p>Story {}</p></div></article>", "<body><div class=text><p>Story {}</p></div>"]
    rows = [(k, f"http://{k % 2}.example/{k}", pages[k % 2].format(k % 4)) for k in range(80)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark, table).collect()}
    assert found == {k: f"Story {k % 4}" for k in range(80)}


def test_headings_that_repeat_on_a_site_stay_in_articles(spark):
    page = ("<article><div class=entry-content><h2>Ingredients</h2><ul><li>{0} eggs</ul><h2>Method</h2><p>Stir {0} times.</p>"
            "<div class=links>Follow us</div></div></article>")
    table = spark.createDataFrame([(k, f"http://cook.example/{k}", page.format(k)) for k in range(10)], "page_id long, url string, html string")
    found = {r.page_id: r.text.split("\n\n") for r in main_text.extract_main_text(spark, table).collect()}
    assert found == {k: ["Ingredients", f"{k} eggs", "Method", f"Stir {k} times."] for k in range(10)}


def test_names_of_single_pages_do_not_hide_what_repeats(spark):
    page = "<body class='postid-{0} blog' id=page{0}><div>Welcome to our site</div><div class=text><p>Story {0}</p></div>"
    table = spark.createDataFrame([(k, f"http://blog.example/{k}", page.format(k)) for k in range(12)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text.extract_main_text(spark, table).collect()} == {k: f"Story {k}" for k in range(12)}


def test_branch_importance_equals_a_plain_version(spark):
    """Entropies over the different pages of a host, counted page by page."""
    pages = [f"<body><div class=a>{'Hello' if k % 3 else 'Bye'}</div><div class=b><p>Text {k % 7}</p>{'<p>More</p>' * (k % 2)}</div>" for k in range(40)]
    table = spark.createDataFrame([(k, "http://x.example/", html) for k, html in enumerate(pages)], "page_id long, url string, html string")
    found = {r.path: (r.pages, r.importance) for r in main_text.site_branches(spark, main_text._parse(table)).collect()}
    texts, looks = defaultdict(Counter), defaultdict(Counter)
    parents = {}
    for html in set(pages):
        blocks, children = main_text.parse_page(html)
        for path, above, text in {(b.path, b.above, b.text) for b in blocks}:
            texts[path][text] += 1
            parents[path] = above
        for above in {b.above for b in blocks}:
            looks[above][" ".join(children[above])] += 1
    assert set(found) == set(texts)
    for path, counts in texts.items():
        n = sum(path in {b.path for b in main_text.parse_page(html)[0]} for html in set(pages))
        content = 1 - sum(math.log(c) for c in counts.values()) / len(counts) / math.log(n)
        shown = looks[parents[path]]
        m = sum(shown.values())
        variety = -sum(c / m * math.log(c / m) for c in shown.values()) / math.log(m)
        assert found[path][0] == n and math.isclose(found[path][1], 0.9 * content + 0.1 * variety, abs_tol=1e-9)
