"""Main texts of labelled pages, and of small pages written for the test."""

from __future__ import annotations

import html
import re
import time

import pytest

from starshelf.llm.maintext import extract_main_text, learn_weights, main_text

WEIGHTS = {"p": 0.05, "h1": 0.05, "a": 0.05, "b": 0.05, "div": 0.5, "ul": 8.0, "li": 8.0}
WORDS = "one two three four five six seven eight nine ten"


def marked_article(page):
    inside = page.partition("<article>")[2].partition("</article>")[0]
    blocks = re.split(r"</?(?:p|h1)>", re.sub(r"</?b>", "", inside.replace("<br>", " ")))
    return "\n\n".join(t for b in blocks if (t := " ".join(html.unescape(b).split())))


def test_labelled_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    rows = extract_main_text(pages).join(pages.select("page_id", "html"), "page_id").collect()
    assert len(rows) == pages.count()
    for r in rows:
        assert r.text == marked_article(r.html) and r.n_chars == len(r.text)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("<p>", ""),
        ("plain &lt;words&gt; &amp;amp; only", "plain <words> &amp; only"),
        (f"<ul><li>Home<li>News</ul><p>{WORDS}</p><div class='x ad'>Buy</div><p>wo<b>rd</b>\n a<br>b", f"{WORDS}\n\nword a b"),
        (f"<header>Site</header><article><header><h1>Title</h1></header><p>{WORDS}<section id=user-comments><p>Hi</article>", f"Title\n\n{WORDS}"),
        (f"<aside><p>unclosed</div></aside><p title='a>b'>{WORDS} <script>if (a<b) '</p>'</script>x<!-- <p> --></p><form>Mail</form>", f"{WORDS} x"),
        (f"<body class='has-sidebar'><div hidden>no</div><div><p>{WORDS}</div><div role=dialog>Cookies?</div>", WORDS),
    ],
)
def test_made_up_pages(page, text):
    assert main_text(page, WEIGHTS) == text


@pytest.mark.parametrize(
    "page",
    [
        "<div class='layout has-sidebar'>{}<div class=sidebar>Read more</div></div>",
        "<div id=search-page><p>{}</p><div class=comments>Nice</div></div>",
        "<form id=aspnetForm><div class='widget-area content'>{}</div><form class=search>Find</form></form>",
        "<main><div class=has-toolbar>{}</div></main><div id=comments><p>" + "Long answer. " * 20 + "</div>",
    ],
)
@pytest.mark.parametrize("article", [f"<article><p>{WORDS}</article>", f"<p>{WORDS}"])
def test_wrappers_named_like_side_parts_keep_the_article(page, article):
    assert main_text(page.format(article), WEIGHTS) == WORDS


@pytest.mark.parametrize(
    "page",
    ["<p>Teaser</p><article>{}</article><p>More", "<ul><li>Home</ul><div>{}</div><ul><li>More</ul>", "<body><ul><li>Home</ul>{}<ul><li>More</ul>"],
)
def test_short_blocks_of_an_article_stay(page):
    blocks = ["Hello", WORDS, "one", "two", "three", f"{WORDS} {WORDS}", "End"]
    article = "<p>{}<p>{}<ul><li>{}<li>{}<li>{}</ul><p>{}<p>{}</p>".format(*blocks)
    assert main_text(page.format(article), WEIGHTS | {"p": 3.0}) == "\n\n".join(blocks)


def test_anchors_named_like_side_parts_stay():
    page = f"<article><h2 id='related-work'>Related work</h2><p>{WORDS}<h2 id=search>Search</h2><p id=notice>{WORDS}</article>"
    assert main_text(page, WEIGHTS) == f"Related work\n\n{WORDS}\n\nSearch\n\n{WORDS}"


def test_sections_with_anchors_stay_and_separate_parts_go():
    kept = f"<section id=social-effects><h2>Social effects</h2><p>{WORDS}</section><div id='related-work'><p>{WORDS}</div>"
    gone = "".join(f"<div id={i}><p>Gone</div>" for i in ("user-comments", "share-buttons", "related-posts", "newsletterSignup"))
    assert main_text(f"<article><p>{WORDS}{kept}{gone}</article>", WEIGHTS) == "\n\n".join([WORDS, "Social effects", WORDS, WORDS])


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<ul><li class=promo>Buy<li>first point<li>second <b>point</ul>", "first point\n\nsecond point"),
        ("<ul><li>outer<ul><li class=promo>Buy<li>inner</ul>still outer<li>next</ul>", "outer\n\ninner\n\nstill outer\n\nnext"),
        ("<dl><dt class=promo>Buy<dd>meaning<dt>word</dl>", "meaning\n\nword"),
        ("<table><tr><td class=sidebar>Menu<td>cell<tr class=ad><td>Buy<tr><td>last</table>", "cell\n\nlast"),
    ],
)
def test_end_tags_may_be_left_out(page, text):
    assert main_text(f"<article><p>{WORDS}{page}</article>", WEIGHTS) == f"{WORDS}\n\n{text}"


@pytest.mark.parametrize("piece", ["<a ", "<b></i>", "<b><p>x</p>", "<!", "<", "<x", "a", "<b class", "<div>", "<li>x", "<td><b>"])
def test_long_malformed_pages_take_seconds(piece):
    started = time.process_time()
    main_text(f"<p>{WORDS}</p>" + piece * (1_000_000 // len(piece)), WEIGHTS)
    main_text(f"<p {piece * (1_000_000 // len(piece))}>{WORDS}</p>", WEIGHTS)
    assert time.process_time() - started < 30


def test_odd_tables(spark):
    schema = "page_id long, url string, html string, text string"
    assert extract_main_text(spark.createDataFrame([], schema)).collect() == []
    rows = extract_main_text(spark.createDataFrame([(1, None, None, "t"), (2, "u", "<p>a b", "t")], schema)).collect()
    assert [(r.page_id, r.url, r.text, r.n_chars) for r in rows] == [(1, None, "", 0), (2, "u", "a b", 3)]


def test_tags_outside_the_article_cost_more(spark):
    page = f"<div class=teaser><p>More</div><article><p>{WORDS}<p>{WORDS}</article>"
    weights = learn_weights(spark.createDataFrame([(i, page) for i in range(9)], "page_id long, html string"))
    assert weights["div.teaser"] > 10 > weights["p"] > 1
