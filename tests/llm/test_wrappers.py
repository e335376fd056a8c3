"""Main texts of made-up pages whose tags and names tell nothing about their parts."""

from __future__ import annotations

import time

import pytest

from geomarts.llm import wrappers

PAGES = "page_id long, url string, html string, layout string"
NONE: frozenset[str] = frozenset()


def article(i: int) -> list[str]:
    return [f"Story {i} begins here", *(f"Paragraph {k} of story {i}" for k in range(i % 4 + 1))]


def first_layout(i: int) -> str:
    """A constant notice stands among the article's own paragraphs, another one only on some pages."""
    some = "<p>Now hiring</p>" if i % 4 else ""
    body = "".join(f"<p>{x}" for x in article(i))
    return f"<body><div><span>Home</span> <span>Contact</span></div><div><p>Posted by the desk</p>{body}{some}<p>Ring us on weekdays</p></div><div>All rights reserved</div></body>"


def second_layout(i: int) -> str:
    body = "".join(f"<div>{x}</div>" for x in article(i))
    return f"<body><section><div>Ring us on weekdays</div>{body}</section><section>Write to us</section></body>"


def texts(spark, rows, marks=NONE):
    found = wrappers.extract_text(spark.createDataFrame([(i, u, h, "x") for i, u, h in rows], PAGES), marks).collect()
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    return {r.page_id: r.text for r in found}


def test_templates_are_learned_without_telling_names(spark):
    rows = [(i, f"https://a.example/{i}", (first_layout if i % 3 else second_layout)(i)) for i in range(40)]
    rows += [(100 + i, f"http://b.example/{i}", first_layout(100 + i)) for i in range(1, 4)]
    assert texts(spark, rows) == {i: "\n".join(article(i)) for i, *_ in rows}


def test_copies_and_single_pages_keep_their_text(spark):
    page = "<div>Some text</div><p>that is on every copy</p>"
    rows = [(i, "http://copies.example/", page) for i in range(9)] + [(20, "http://single.example/", page), (21, None, None), (22, "", "")]
    assert texts(spark, rows) == {i: "Some text\nthat is on every copy" if i < 21 else "" for i, *_ in rows}


def test_a_marked_article_keeps_texts_that_return(spark):
    rows = [(i, f"http://c.example/{i}", f"<p>Top</p><article><h1>Weather</h1><p>Day {i}</p></article><p>End {i}</p>") for i in range(5)]
    assert texts(spark, rows) == {i: f"Weather\nDay {i}" for i in range(5)}


@pytest.mark.parametrize("html,text", [
    ("<p data-q=it's>one</p><p>two's</p>", "one\ntwo's"), ('<p title="a > b">x &amp; y</p><!-- <p>no</p> -->', "x & y"), ("a<br>b <i>c</i>d<p>e", "a b cd\ne"),
    ("<table><tr><td>1<td>2<tr><td>3</table>", "1\n2\n3"), ("x < y and <3", "x < y and <3"), ("<p>cut off <a href='", "cut off"), ("<script>'</p>'</script><p>s</p></div></b>", "s"),
])
def test_markup_of_all_kinds(html, text):
    assert wrappers.Page(html).main_text(NONE) == text


@pytest.mark.parametrize("html", [
    "<a " * 350_000, '<a ="' * 200_000, "<div>" * 100_000 + "x", "<b>x" * 100_000, "<i>x" * 50_000 + "</u>" * 50_000, "".join(f"<div><p>t{i % 977}</p></div>" for i in range(30_000)),
])
def test_long_and_deep_pages_take_linear_time(html):
    began = time.monotonic()
    tree, other = wrappers.Tree(html), wrappers.Tree(html + "<p>more</p>")
    assert tree.common(other) == set(tree.page.keys())
    assert time.monotonic() - began < 20
