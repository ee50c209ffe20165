import re
import time

import pytest

from keyflow.llm.web_pages import _mark_copies, extract_articles, main_text, site_templates

# Invented pages of two sites, one with an article element and one with plain divisions.
ARTICLE = """<!DOCTYPE html><html><head><title>No {0}</title><style>p{{}}</style><script>var t="</p><p>no";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu {0}</a></ul></nav><!-- <p>no</p> --><div class="ad slot-{0}">Buy<div>now</div></div>
<article><header><h1>Title &amp; {0}</h1></header><p><b>First<br>line &lt;{0}&gt; a < b<p title="a > b">Sec<i>ond</i>&nbsp;
 part<div class="comments"><p>no</p><div>no</div></div><ul><li>x<li>y</ul><form><input>no</form></article>
<aside>no</aside>stray<footer>&copy; no</footer></body></html>"""
PLAIN = """<body><div id=menu>no</div><div class='Post-{0}'><p>Text {0}</p><div>more</div></div><div class="cookie-notice">no</div>"""


def test_articles(spark):
    rows = [(i, f"https://one.example/{i}", ARTICLE.format(i)) for i in range(5)]
    rows += [(10 + i, f"http://two.example:80/?{i}", PLAIN.format(i)) for i in range(3)]
    rows += [(20, None, None), (21, "not a url", ""), (22, "http://three.example", "only words"), (22, "http://three.example", "only words")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, container string").repartition(3)
    got = sorted((r.page_id, r.text) for r in extract_articles(pages).collect())
    expected = [(i, f"Title & {i}\n\nFirst line <{i}> a < b\n\nSecond part\n\nx\n\ny") for i in range(5)]
    expected += [(10 + i, f"Text {i}\n\nmore") for i in range(3)] + [(20, ""), (21, ""), (22, "only words"), (22, "only words")]
    assert got == expected
    assert extract_articles(pages.limit(0)).count() == 0


@pytest.mark.parametrize("html", ["<p", "<article", "</div></div>x", "<div class=\"a>x", "<!-- x", "<script>x", "&#x110000;&", "<" * 2000, "<div>" * 5000 + "x"])
def test_broken_markup_does_no_harm(html):
    assert isinstance(main_text(html, "article "), str)


def test_layout_names_keep_their_text():
    html = """<body><div class="content with-sidebar"><div class="entry-header"><h1>Title</h1></div><p>Text</p>
    <section id="related-work"><h2 id="social-impact">Impact</h2>More</section></div><div class="sidebar">no</div></body>"""
    assert main_text(html, None) == "Title\n\nText\n\nImpact\n\nMore"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<article><p class="notice">no<p>One.</p><p>Two.</p></article>', "One.\n\nTwo."),
        ('<ul><li class="ad">no<li>One</ul>Two', "One\n\nTwo"),
        ('<ul><li>One<li class="ad">no<ul><li>no</ul></ul>Two', "One\n\nTwo"),
        ('<dl><dt class="ad">no<dd>One</dl>Two', "One\n\nTwo"),
        ('<table><tr class="ad"><td>no<tr><td class="ad">no<td>One</table>Two', "One\n\nTwo"),
        ('<div><p class="ad">no</div>One', "One"),
    ],
)
def test_skipped_elements_end_without_end_tags(html, text):
    assert main_text(html, None) == text


def test_template_of_a_site_with_neutral_names(spark):
    # Invented pages whose class names tell nothing.
    page = """<body><div class="c1"><ul><li>Home<li>News</ul></div><div class="css-x9"><h1>Title {0}</h1><p>Text {0}</p>
    <div class="c7">Sign up today</div><p>End {0}</p></div><div class="c2">All rights reserved</div></body>"""
    marked = page.replace('<div class="css-x9">', "<article><h2>Summary</h2>").replace("<div class=\"c2\">", "</article><div>")
    rows = [(i, f"https://{s}.example/{i}", h.format(i)) for s, h in (("plain", page), ("marked", marked)) for i in range(6)]
    got = extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == 12
    for r in got:
        own = f"Title {r.page_id}\n\nText {r.page_id}\n\nEnd {r.page_id}"
        assert r.text == ("Summary\n\n" if "marked" in r.url else "") + own
        assert "\n\n".join(r.text[s.start - 1 : s.start - 1 + s.length] for s in r.slots) == r.text
        assert {s.place for s in r.slots} <= {"div css-x0", "article", "h1", "h2", "p"}


def _site(spark, pages):
    rows = [(i, f"https://site.example/{i}", html) for i, html in enumerate(pages)]
    return {r.page_id: r.text for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


@pytest.mark.parametrize("tag", ["article", "section"])
def test_copies_of_a_page_keep_their_text(spark, tag):
    page = lambda title, text: f"<html><body><div class='c1'>Shop Help</div><{tag}><h1>{title}</h1><p>{text}</p></{tag}></body></html>"
    texts = _site(spark, [page("One", "The same words three times.")] * 3 + [page("Two", "Other words.")])
    assert all("One\n\nThe same words three times." in texts[i] for i in range(3)) and "Two\n\nOther words." in texts[3]


def test_only_copies_are_sent_to_find_a_template(spark):
    pages = spark.createDataFrame([("site", i // 2 if i < 4 else i, f"<p>Page {i // 2 if i < 4 else i}</p>") for i in range(40)], "site string, page long, html string")
    marked = {(r.page, r.may_recur) for r in _mark_copies(pages).collect()}
    assert marked == {(page, page < 2) for page in (0, 1, *range(4, 40))}
    plan = site_templates(pages)._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    exchanges = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE)
    assert exchanges and not any("html#" in columns for columns in exchanges)


def test_text_that_recurs_within_articles_stays(spark):
    pages = [f"<article><p>Story number {i} of many.</p><p class='byline'>By the editors.</p></article>" for i in range(6)]
    assert _site(spark, pages) == {i: f"Story number {i} of many.\n\nBy the editors." for i in range(6)}


@pytest.mark.parametrize("part", ["<a ", "<!", "</", "<script ", "<a '", '<p class="', "<!--", "<"])
def test_broken_markup_takes_linear_time(part):
    begin = time.time()
    main_text("<p>Text.</p>" + part * (10**6 // len(part)), None)
    assert time.time() - begin < 3
