"""Texts of made-up pages that leave out end tags or name topics like parts of a page, and of pages without an article."""

import pytest

from cellscope.llm import html_text


def lines(html):
    return [text for text, _ in html_text.page_lines(html)]


@pytest.mark.parametrize(
    "html,want",
    [
        ("<html><head><title>T</title><body><article><p>Real text</article>", ["Real text"]),
        ("<title>T</title><p>Real text", ["Real text"]),
        ("<head><meta charset=utf-8><title>T</title>Real text", ["Real text"]),
        ('<p class="notice">N<p>Real text', ["Real text"]),
        ('<h2 id="related-work">Related work</h2><h2 id="share-price">Share price</h2>', ["Related work", "Share price"]),
        ('<section id="social-policy" class="social-policy">Text</section>', ["Text"]),
        ('<div class="ad-box">A</div><div class="cookie_notice">C</div><div role="navigation">M</div>Text', ["Text"]),
        ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>e", ["a", "b", "c", "d", "e"]),
        ("<dl><dt>a<dd>b<dt>c</dl><table><tr><td>1<td>2<tr><td>3</table>x", ["a", "b", "c", "1", "2", "3", "x"]),
        ('<table><tr><td class="ad">A<td>1</table>', ["1"]),
        ("<form><p>F</form><p>a &amp;  b<br>c", ["a & b c"]),
        ("", []),
    ],
)
def test_lines(html, want):
    assert lines(html) == want


def test_shared_lines_go_without_an_article(spark):
    page = lambda i: f"<div>Our site</div><p>Story {i} begins</p><p>Story {i} ends</p><div>All rights reserved</div>"
    # Two copies of page 1 lie side by side, and neither may count as the other's neighbour.
    rows = [(i, f"https://a.example/news/{n}", page(n)) for i, n in enumerate([0, 1, 1, 2, 3])]
    rows += [(9, "https://b.example/x", "<p>Alone</p>"), (9, None, None), (10, "https://c.example/", "<p>Same</p>"), (11, "https://c.example/1", "<p>Same</p>")]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()
    texts = sorted((r.page_id, r.text) for r in got)
    assert len(texts) == len(rows)
    for i, n in enumerate([0, 1, 1, 2, 3]):
        assert (i, f"Story {n} begins\nStory {n} ends") in texts
    assert texts[5:] == [(9, ""), (9, "Alone"), (10, "Same"), (11, "Same")]
