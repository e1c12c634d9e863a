"""Main text of made-up web pages."""

from __future__ import annotations

import time

from ledgerline.llm.page_text import extract_pages, main_text

PARAGRAPH = "The river rose in spring, and the mill stood still; nobody minded, as the bread was baked."


def test_article_among_furniture():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a = "<p>no</p>";</script></head><body>
    <header><h2>Site name</h2></header><nav><ul><li><a href=/>Home</a><li><a href=/b>News, sport</a></ul></nav>
    <div class="cookie-notice"><p>We use cookies, as everyone does, and hope that you agree.</p></div>
    <div id=content><article><h1>Fish &amp; chips</h1><p>{PARAGRAPH}<p>A <b>second</b>
    <a href=x>one</a>.<br>Same block.</p><div class="ad"><p>Buy now, pay later.</p></div><ul><li>Salt<li>Oil</ul></article>
    <section class="comments"><p>Great text, thanks, really. I read it twice, and then again.</p></section></div>
    <aside><p>Other stories, with commas, too.</p></aside><form><p>Your name</p></form><footer>&copy; 2024</footer></body></html>"""
    assert main_text(page) == "\n\n".join(["Fish & chips", PARAGRAPH, "A second one. Same block.", "Salt", "Oil"])


def test_page_without_article_element():
    page = f"<body><div class=top><a href=/>Home</a></div><div class=text><p>{PARAGRAPH}</p><p>Short.</p></div><div><a href=/x>More</a></div></body>"
    assert main_text(page) == f"{PARAGRAPH}\n\nShort."


def test_article_in_unequal_parts():
    lead = "Why the village had no flour that year, and what it did."
    for part in ("section", "div"):
        page = f"""<body><div><a href=/>Home</a></div><article><h1>The mill</h1><div class=lead>{lead}</div>
        <{part}>{f"<p>{PARAGRAPH}</p>" * 7}</{part}><{part}><h2>Later</h2>{f"<p>{PARAGRAPH}</p>" * 3}</{part}></article></body>"""
        assert main_text(page) == "\n\n".join(["The mill", lead, *[PARAGRAPH] * 7, "Later", *[PARAGRAPH] * 3])


def test_names_and_forms_around_the_article():
    text, comment = f"<p>{PARAGRAPH}</p>" * 3, "<div class=comments><p>Great text, thanks, really. I read it twice.</p></div>"
    for start, end in (("<div class='content has-sidebar'>", "</div>"), ("<div class='post no-comments'>", "</div>"), ("<form id=aspnetForm>", "</form>"),
                       ("<form><div class='sidebar-right'>", "</div></form>")):
        assert main_text(f"<body>{start}{text}{comment}{end}</body>") == "\n\n".join([PARAGRAPH] * 3)
    assert main_text("".join(f"<div class=site-widget><p>{PARAGRAPH}</p></div>" for _ in range(3))) == "\n\n".join([PARAGRAPH] * 3)
    assert main_text(f"<div>{text}</div><div class=comments>{text * 4}</div>") == "\n\n".join([PARAGRAPH] * 3)


def test_ids_and_inline_names_inside_the_article():
    parts = "".join(f"<h2 id='{name}'>About {name}</h2><section id='{name}-2'><p>{PARAGRAPH}</p></section>" for name in ("related-work", "comments", "search"))
    page = f"<body><div><a href=/>Home</a></div><article><p>The <span class='share'>share</span> price rose, again.</p>{parts}</article></body>"
    assert main_text(page) == "\n\n".join(["The share price rose, again.", *(x for name in ("related-work", "comments", "search") for x in (f"About {name}", PARAGRAPH))])


def test_deeply_nested_pages_take_little_time():
    started = time.process_time()
    assert main_text(f"<div>{PARAGRAPH}" * 2000).count("\n\n") == 1999
    assert time.process_time() - started < 10


def test_odd_pages(spark):
    assert [main_text(p) for p in (None, "", "<", "<p", "plain", "<script>x", "<!-- open", "<div>" * 2000 + "deep")] == \
        ["", "", "<", "<p", "plain", "", "", "deep"]
    pages = spark.createDataFrame([(1, None, "t"), (1, None, "t"), (None, "<p>a</p>", "t")], "page_id long, html string, text string")
    assert sorted((r["page_id"] or 0, r["text"]) for r in extract_pages(pages, ["page_id"]).collect()) == [(0, "a"), (1, ""), (1, "")]
    assert extract_pages(pages.limit(0), ["page_id"]).count() == 0
