"""Main text of pages, on markup made up for these tests."""

import pytest

from pulsefold.llm import pages

MENU = '<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">All about our shop</a></li></ul></nav>'
FOOT = "<footer>&copy; 2024 A shop</footer>"

CASES = {
    "marked article": (f"<html><head><title>T</title><style>p{{}}</style></head><body>{MENU}<article><h1>A &amp; B</h1><p>One  two<br>three <b>four</b>.<p>Five&nbsp;six</article>{FOOT}</body></html>", "A & B\nOne two three four.\nFive six"),
    "no article element": (
        '<body><div class="site-header"><a href="/">Shop</a></div><div class="cookie-notice">We use cookies, please take them all and enjoy them</div>'
        '<div><h1>Title</h1><p>The first paragraph has some words and <a href="x">a link</a> in it.</p><ul><li>One<li>Two</ul><p>The end comes here.</p></div>'
        '<div class="sidebar"><p>Read these other stories about all kinds of things</p></div></body>',
        "Title\nThe first paragraph has some words and a link in it.\nOne\nTwo\nThe end comes here.",
    ),
    "parts inside the article": (
        '<main><article><header><h1>Head</h1><p>by someone</p></header><p>Text.</p><aside>Other</aside><form>Your name <input></form><div class="ad">Buy <div>this</div> now</div><script>let a = "</p>";</script>'
        '<p>More text.</p><section id="comments"><article><p>A reader wrote this long comment about the text.</p></article></section></article></main>',
        "Head\nText.\nMore text.",
    ),
    "class names that only mention a part": ('<div class="has-sidebar no-comments"><p>All of this stays.</p></div>', "All of this stays."),
    "a page that is one form": ("<body><form id=page><p>Old pages are one form.</p></form></body>", "Old pages are one form."),
    "broken markup": ('<article><p>one <b>two<p>three &lt; 4 < 5 <a href="x>gone', "one two\nthree < 4 < 5"),
    "comments and declarations": ("<!DOCTYPE html><!-- <p>no</p> --><p>yes<!--> and yes</p><?php no ?>", "yes and yes"),
    "table": ("<table><tr><td>a<td>b<tr><td>c<td>d</table>", "a b\nc d"),
    "plain text": ("just  words", "just words"),
    "only a menu": (MENU, ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.mark.parametrize("name", CASES)
def test_main_text(name):
    source, expected = CASES[name]
    assert pages.main_text(source, pages.weights_of({})) == expected


def test_long_and_deep_pages_take_linear_time():
    weights = pages.weights_of({})
    assert pages.main_text("<article>" + "<p>word</p>" * 60_000, weights).count("\n") == 59_999
    assert pages.main_text("<div>" * 60_000 + "x" + "</p>" * 60_000, weights) == "x"
    assert pages.main_text("<a " * 200_000, weights) == ""


def test_weights_come_from_pages_that_mark_their_article(spark):
    marked = f"<body><center>Few words</center><div><article>{'<p>Many words are in here and there are more to come.</p>' * 3}</article></div></body>"
    rows = spark.createDataFrame([(i, "u", marked, 1) for i in range(40)] + [(99, None, None, 2)], "page_id bigint, url string, html string, name int")
    learned, prior = pages.fit(rows), pages.weights_of({})
    assert learned["center"] < prior["center"] and learned["p"] > learned["div"] and learned["word"] > 0
    found = {r.page_id: r for r in pages.extract_text(rows, learned).collect()}
    assert found[0].text.count("\n") == 2 and found[99].text == "" and found[99].name == 2
    nothing = rows.limit(0)
    assert pages.fit(nothing) == prior and pages.extract_text(nothing, prior).collect() == []
