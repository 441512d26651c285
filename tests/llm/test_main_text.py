"""Main text of pages that are made up for the tests, with the texts that a reader would call the article."""

from __future__ import annotations

import re
import time

from cadenza.llm.main_text import aligned, main_text, main_texts, wrappers

SCHEMA = "page_id long, url string, html string, host string, pages int, text string"

NEWS = """<!DOCTYPE html><html class=no-sidebar><head><title>Site</title><style>p{{}}</style></head><body class="has-comments">
<header class="site"><a href="/">Daily</a><p>All the news</p></header><div class="cookie-notice"><p>We use cookies, quite a lot of them, as you can see.</p></div>
<div id="main-content" class="c{i}"><h1>Title {i}</h1><div class="byline">By A{i} &amp; B</div>
<p>First <a href="x">linked</a> text{i}.<br>Same   block.<p>Second &lt;b&gt; one&nbsp;here<ul><li>item {i}<li>other</ul>
<script>document.write("</div><p>no</p>")</script><form><p>Your mail</p><input name=q></form><!-- <p>hidden</p> --><div class="bar">Hand this on</div><div class="ad-box">Buy</div></div>
<div class="sidebar"><p>{long}</p></div><section id="comments"><p>I disagree with all of this. {long}</p></section><footer>&copy; Daily</footer>"""
NEWS_TEXT = "Title {i}\nBy A{i} & B\nFirst linked text{i}. Same block.\nSecond <b> one here\nitem {i}\nother"


def news(i: int) -> str:
    return NEWS.format(i=i, long="word " * 5)


def test_article_without_its_surroundings(spark):
    odd = [
        (100, None, None), (101, "", ""), (102, "relative/path", "just text"), (103, "http://b.example/", "<p>" * 3000 + "deep"),
        (104, "http://b.example/2", "<nav><a>menu</a></nav>"), (105, "HTTP://A.example/x", "<article><p>Other layout</article><p>outside"),
        (106, "//c.example", "<article>" + "<p>long text</p>" * 30_000 + "</article>"), (None, "http://a.example/1", news(1)),
        (107, "x", "<p>open <!-- to the end"), (108, "x", "<p title=\"a>b\" alt=it's>kept</p><p>too</p>"),
    ]
    rows = [(i, f"http://a.example/{i % 10}", news(i)) for i in range(40)] + odd
    found = main_texts(spark.createDataFrame([(*r, "clash", 1, "clash") for r in rows], SCHEMA).repartition(6)).collect()
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    texts = {r.page_id: r.text for r in found}
    for i in range(40):
        assert texts[i] == NEWS_TEXT.format(i=i)  # "Hand this on" is on every page, so it is layout
    assert texts[None] == texts[1]
    assert [texts[i] for i in range(100, 109)] == [
        "", "", "just text", "deep", "", "Other layout", "\n".join(["long text"] * 30_000), "open", "kept\ntoo"
    ]


def test_copies_are_not_layout(spark):
    page = "<body><article><h1>One</h1><p>Only text</p></article></body>"
    found = main_texts(spark.createDataFrame([(i, "http://a/", page, "", 0, "") for i in range(30)], SCHEMA))
    assert {r.text for r in found.collect()} == {"One\nOnly text"}


def test_no_pages(spark):
    assert main_texts(spark.createDataFrame([], SCHEMA)).collect() == []


def marks(page: str) -> str:
    """The elements and texts of a page as such marks."""
    out, depth = [], 0
    for path, *_ in aligned(page):
        level = path.count("/")
        out += ["</>"] * (depth - level + 1) + [f"<{path.rsplit('/', 1)[1]}>"]
        depth = level
    return "".join(out + ["</>"] * depth)


def test_wrapper_matches_its_pages(spark):
    pages = [
        "<body><h1>a</h1><p>b</p><h2>c</h2><p>d</p><p>e</p><div class=end>f</div>", "<body><p>b</p><div class=end></div>",
        "<body><h1>a</h1><h2>x</h2><ul><li>1<li>2</ul><div class=end>f</div>",
    ]
    (found,) = wrappers(spark.createDataFrame([("a", p) for p in pages], "host string, html string")).collect()
    assert found.wrapper == "body(h1(text)? [h2(text)? p(text)?]* ul(li(text)+)? div.end(text?))"
    simple = "(?:<body>(?:<h1><text></></>)?(?:(?:<h2><text></></>)?(?:<p><text></></>)?)*(?:<ul>(?:<li><text></></>)+</>)?<div.end>(?:<text></>)?</></>)"
    assert all(re.fullmatch(simple, marks(p)) for p in pages)


def test_broken_markup_takes_linear_time():
    began = time.time()
    for piece in ("<a \"", "<!--", "<p class='", "<", "<script>", "</", "<x=", "&#x"):
        main_text(piece * 100_000, None, ())
    assert time.time() - began < 30
