"""Main text of pages whose markup misleads, and of very long ones."""

from __future__ import annotations

import time

import pytest

from retentio.llm.page_text import main_text

SENTENCES = [f"Sentence {i} is long, with commas, and it goes on for a while, as texts do." for i in range(8)]
BODY = "<h1>Title</h1>" + "".join(f"<p>{s}</p>" for s in SENTENCES)
MENU = "<nav><ul><li><a href=/>Home</a></li><li><a href=/a>About us</a></li></ul></nav>"

PAGES = {
    "class name that mentions a sidebar": f"<body>{MENU}<div class='layout has-sidebar'><div>{BODY}</div><div class=sidebar>Buy this, now.</div></div></body>",
    "head without end tag": f"<html><head><title>x</title><body>{MENU}<article>{BODY}</article></body></html>",
    "neither head nor body ended": f"<head><meta charset=utf-8><div>{BODY}</div>",
    "form around the whole page": f"<body><form action=/x>{MENU}<div>{BODY}</div><footer>Imprint, terms.</footer></form></body>",
    "header inside the article": f"<article><header class='entry-header'><h1>Title</h1></header>{BODY[14:]}</article><footer>Imprint</footer>",
    "comments longer than the article": f"<article>{BODY}</article><section id=comments>{'<p>Nice, really nice, I must say.</p>' * 60}</section>",
    "comments inside the article": f"<article>{BODY}<div class='comment-list'><p>Nice, really nice.</p></div></article>",
    "everything in a popup": f"<div class=popup>{BODY}</div>",
}


@pytest.mark.parametrize("name", PAGES)
def test_article_is_whole_and_alone(name):
    assert main_text(PAGES[name]).split("\n") == ["Title", *SENTENCES]


@pytest.mark.parametrize("piece", ["<div>", "<div>a, b.", "<p>x", "<li><div>x", "<x><li>", "<a '>", "<x ", "&lt;", "<!--", "</p>"])
def test_time_grows_with_length_only(piece):
    start = time.perf_counter()
    main_text("<div>" * 5_000 + piece * 50_000)
    assert time.perf_counter() - start < 30


def test_pages_without_an_article_are_empty():
    assert main_text(f"<body>{MENU}<footer>Imprint</footer></body>") == ""
