"""Main text of hand-written pages. All pages are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from encore.llm.html_text import extract, main_text

PARAGRAPHS = ["The first paragraph, long enough, speaks of rivers &amp; hills.", "The second  one,\n with <b>bold</b>&nbsp;words, ends caf&eacute;.", "Short."]
TEXT = ["The first paragraph, long enough, speaks of rivers & hills.", "The second one, with bold words, ends café.", "Short."]
BODY = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)


@pytest.mark.parametrize(
    "page",
    [
        f"<html><head><title>T</title><style>p {{}}</style></head><body><nav><a href=/>Home</a></nav><article>{BODY}</article><footer>c</footer></body></html>",
        f"<body><div class='menu'><ul><li><a>One</a><li><a>Two</a></ul></div><div id=content>{BODY}</div><div class='sidebar'>News, news, news, news</div></body>",
        f"<div><div>{BODY}<script>var a = '<p>no, no, no</p>';</script><div class=comments><p>Reader, says, much, too, much, here, and, more</p></div></div></div>",
        f"<div><form><input><button>Send</button></form>{BODY.replace('</p>', '')}<div class='ad'>Buy, buy, buy</div></div>",
    ],
)
def test_article_without_its_surroundings(page):
    assert main_text(page) == "\n".join(TEXT)


@pytest.mark.parametrize("name", ["content with-sidebar", "site no-sidebar", "post share-enabled", "has_comments", "widget"])
def test_wrappers_named_after_what_they_hold(name):
    comments = "<div class='comments'><p>Reader, says, much, too</p></div>"
    page = f"<body><div class='{name}'><div class='main-nav'><p>Home, news</p></div><div>{BODY}</div></div>{comments}</body>"
    assert main_text(page) == "\n".join(TEXT)


@pytest.mark.parametrize(
    "page",
    [
        f"<body><form id=page method=post><input type=hidden name=state value=x>{BODY}</form></body>",
        f"<body><form><div class=header><input name=q><button>Go</button></div><h1></h1><div>{BODY}</div></form></body>",
        f"<body><article>{BODY}<form><p>Write to us, please, soon</p><label>Name</label><input><textarea></textarea></form></article></body>",
        f"<html><head><meta charset=utf-8><title>T</title><body><article>{BODY}</article></body></html>",
        f"<head><title>T</title><div>{BODY}</div>",
        f"<body><div>{BODY}</div><div class='comments'>{'<p>A reader, at length, on this, that, and more.</p>' * 40}</div></body>",
        f"<body><div class=widget>{BODY}</div><div id=comment-list>{'<p>A reader, at length, on this, that, and more.</p>' * 40}</div></body>",
        f"<body><div class=siteNav><p>Home, news, more, and more</p></div><div>{BODY}</div></body>",
    ],
)
def test_forms_heads_and_comments(page):
    assert main_text(page) == "\n".join(TEXT)


@pytest.mark.parametrize("name", ["share-price", "search-results-text", "notice-period", "headerless"])
def test_names_that_only_begin_like_an_aside(name):
    page = f"<article>{BODY}<p class='{name}'>The price rose, again.</p></article>"
    assert main_text(page) == "\n".join([*TEXT, "The price rose, again."])


@pytest.mark.parametrize("sections", [2, 3, 7])
def test_articles_in_nested_sections(sections):
    parts = "".join(f"<div><div>{BODY}</div><div><a href=/>More, more, more</a></div></div>" for _ in range(sections))
    page = f"<body><article>{parts}</article></body>"
    assert main_text(page) == "\n".join(TEXT * sections)
    assert main_text(f"<body><section>{parts}</section></body>") == "\n".join(TEXT * sections)


def test_odd_pages(spark):
    deep = "<div>" * 5000 + "<p>deep, text</p>"
    pages = [None, "", "   ", "<", "<p", "</div></p>", "plain text", "<p>&#0;&#xD800;x</p>", deep, "<p>" + "long, " * 50_000 + "</p>"]
    found = [r[0] for r in spark.createDataFrame([(p,) for p in pages], "html string").coalesce(1).select(extract(F.col("html"))).collect()]
    assert found[:3] == ["", "", ""] and found[6] == "plain text" and found[8] == "deep, text"
    assert len(found[9].split()) == 50_000
    assert spark.createDataFrame([], "html string").select(extract(F.col("html"))).count() == 0
