"""Main text of made-up pages, well-formed and not."""

import pytest

from pitwall.llm import host_paths as h

PARAGRAPHS = ["First   paragraph with some\nrunning text &amp; signs.", "Second one, <b>bold</b> and <a href='/x'>linked</a> here.",
              "Third &lt;tag&gt; &eacute;t&#233; &nbsp; end."]
TEXT = ("Title\n\nFirst paragraph with some running text & signs.\n\nSecond one, bold and linked here.\n\n"
        "Third <tag> été end.")


def page(n, body):
    return (f"<!DOCTYPE html><html><head><title>Title</title><script>var t='</p><p>no';</script></head><body>"
            f"<header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav><div class='ad'>Buy {n}</div>{body}"
            f"<div class=\"sidebar-{n}\"><p>Much other text in the sidebar that is long, long, long.</p></div>"
            f"<section id='comments'><p>A reader says a lot of things here.</p></section><footer>&copy;</footer>")


def body(n, text="".join(f"<p>{p}</p>" for p in PARAGRAPHS)):
    return f"<div class='post post-{n}'><h1>Title</h1>{text}</div><div class='teaser'><p>More</p></div>"


@pytest.mark.parametrize("markup", [
    page(1, body(1)),
    page(2, body(2, "<p>" + "<p>".join(PARAGRAPHS))),
    page(3, f"<article><h1>Title</h1><p><b>{PARAGRAPHS[0]}<br><p>{PARAGRAPHS[1]}</p><p>{PARAGRAPHS[2]}</article>"),
    page(4, "<form><p>Your name</p></form><!-- <p>x</p> -->" + body(4)),
])
def test_reads_the_article(markup):
    blocks = list(h.text_blocks(markup))
    assert h.text_within(blocks, h.best_path(blocks)) == TEXT


LONG = " ".join(f"word{i}" for i in range(60))


@pytest.mark.parametrize("markup", [
    f"<article><h1>Title</h1><p>Lead</p><div class=body><p>{LONG}</p><p>{LONG}</p></div></article>",
    f"<div class=a><h1>Title</h1><p>Lead</p><section class=one><p>{LONG}</p></section><section class=two><p>{LONG}</p></section></div>",
    f"<article><h1>Title</h1><p>Lead</p><table><tbody><tr><td>{LONG}<td>{LONG}</table></article>",
])
def test_reads_all_parts_of_an_article(markup):
    blocks = list(h.text_blocks(f"<html><body>{markup}<div class=teaser><p>More</p></div></body></html>"))
    assert h.article_text(blocks, h.best_path(blocks)) == f"Title\n\nLead\n\n{LONG}\n\n{LONG}"


@pytest.mark.parametrize("markup,expected", [
    (f"<article><h1>Title</h1><div class=lead><p>Lead</p></div><div class=body><p>{LONG}</p></div></article>", ["Title", "Lead", LONG]),
    (f"<div class=post><h1>Title</h1><div class=lead><p>Lead</p></div><div class=body><p>{LONG}</p></div></div>", ["Title", "Lead", LONG]),
    (f"<article><h1>Title</h1><section><p>{LONG}</p></section><section class=end><p>The end</p></section></article>", ["Title", LONG, "The end"]),
    (f"<article><h1>Title</h1><div class=body><p>{LONG}</p></div><table><tr><td>1<td>2</table></article>", ["Title", LONG, "1", "2"]),
    (f"<article><header class='entry-header'><h1 class='entry-title'>Title</h1></header><div class='entry-content'><p>{LONG}</p>"
     f"<h2 class='section-header'>Part</h2><p>{LONG}</p></div></article>", ["Title", LONG, "Part", LONG]),
    (f"<div class=post><header class='entry-header'><h1>Title</h1></header><div class='entry-content'><p>{LONG}</p></div></div>", ["Title", LONG]),
])
def test_keeps_short_parts_of_an_article(markup, expected):
    page = f"<html><body><header><p>Site</p></header>{markup}<div class=teaser><p>More</p></div><footer>End</footer></body></html>"
    blocks = list(h.text_blocks(page))
    assert h.article_text(blocks, h.best_path(blocks)).split("\n\n") == expected


def test_reads_pages_of_a_second_template():
    blocks = list(h.text_blocks(f"<body><div class=post><p>Short note</p></div><div class=story><p>{LONG}</p><p>{LONG}</p></div></body>"))
    assert LONG in h.article_text(blocks, ("body", "div.post"))


@pytest.mark.parametrize("names", ["content has-sidebar", "no-comments", "layout-with-nav", "sidebar-wrap"])
def test_layout_wrappers_are_no_boilerplate(names):
    aside = f"<div class=sidebar><p>{LONG[:200]}</p></div><section id=comments><article class=comment><p>{LONG[:100]}</p></article></section>"
    blocks = list(h.text_blocks(f"<body><div class='{names}'><article><p>{LONG}</p></article>{aside}</div><footer>End</footer></body>"))
    assert [text for _, text, _ in blocks] == [LONG]


def test_host_agrees_on_a_path(spark):
    short = "<div class='post post-9'><h1>Hi</h1><p>Short.</p></div><div class='teaser'><p>Longer text than the article itself.</p></div>"
    rows = [(i, f"http://a.example/{i}", page(i, body(i)), "x") for i in range(6)]
    rows += [(10, "http://a.example/10", page(10, short), "x"), (11, "https://A.example:80/", None, "x"), (12, None, "", "x"),
             (13, "bad", "plain < text", "x"), (14, "http://b.example", "<p>cut <b", "x"), (0, "http://a.example/0", page(0, body(0)), "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, _path string")
    got = h.extract_main_text(pages).collect()
    assert sorted((r.page_id, r._text) for r in got) == sorted(
        [(i, TEXT) for i in (0, 0, 1, 2, 3, 4, 5)] + [(10, "Hi\n\nShort."), (11, ""), (12, ""), (13, "plain < text"), (14, "cut <b")])
    assert h.extract_main_text(pages.limit(0)).count() == 0
