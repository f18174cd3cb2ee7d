"""The main text of web pages, on small pages made up for the tests."""

from __future__ import annotations

import pytest

from enrichflow.llm.html_text import extract_text, main_text

LONG = "A sentence of ordinary prose that says something about the subject at hand, and then some."


def page(body: str) -> str:
    return ("<!DOCTYPE html><html><head><title>Title</title><style>p{margin:0}</style>"
            f'<script>var t="</p>";</script></head><body class="has-sidebar">{body}</body></html>')


PAGES = {
    "article without what surrounds it": (page(
        '<header>Site</header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- ad -->'
        f'<div class="ad">Buy {LONG}</div><article><h1>On &quot;x&quot;</h1><p><b>Short.</b><br><p>'
        f"{LONG}</p><p>Yes.</p></article><footer>&copy; {LONG}</footer>"),
        f'On "x" Short. {LONG} Yes.'),
    "parts of an article that are not its text": (page(
        f"<article><header><h1>Head</h1></header><p>{LONG}</p><aside>Aside</aside>"
        '<form><label>Mail</label><input><button>Go</button></form><div id="share-box">Share</div>'
        f'<p>End.</p><section class="comments"><article><p>{LONG} {LONG}</p></article></section>'
        "</article>"), f"Head {LONG} End."),
    "boxes without names": (page(
        "<div><a href='/'>Home</a> <a href='/b'>News</a> <a href='/c'>About us</a></div>"
        f"<div><h1>Head</h1></div><div><p>{LONG}</p><p>Mid.</p><p>{LONG}</p></div>"
        "<div><a href='/x'>More</a> <a href='/y'>Other</a></div><div><a href='/z'>Imprint</a></div>"),
        f"Head {LONG} Mid. {LONG}"),
    "white space and inline markup": (page(
        "<article><p>\n one<b>word</b>\n\t two<br>three &amp; <a href='/'>four</a></p>five &lt;p&gt;"
        "</article>"), "oneword two three & four five <p>"),
    "menu only": (page("<nav><a href='/'>Menu</a></nav><div><a href='/'>Link</a></div>"), ""),
    "cut off in a tag": (f"<article><p>{LONG}</p><p>Cut</p><a href='/lon", f"{LONG} Cut"),
    "cut off in a comment": (f"<article><p>{LONG}</p><!-- <p>never ends", LONG),
    "cut off in a script": (f"<article><p>{LONG}</p><script>if (a < b) {{", LONG),
    "cut off in a reference": (f"<article><p>{LONG}</p><p>a &amp", f"{LONG} a &"),
    "conditional sections and stray ends": (
        f"<article><![if IE]></b></div><p>{LONG}</i></p><![endif]><![foo[x]]>", LONG),
    "all in one form": (page(f"<form><article><p>{LONG}</p></article></form>"), LONG),
    "no markup": ("Just text, 1 < 2 & more", "Just text, 1 < 2 & more"),
    "empty": ("", ""),
    "nothing": (None, ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, expected = PAGES[name]
    assert main_text(html) == expected


def test_pages_keep_their_other_columns(spark):
    rows = [(i, html, "old", 7) for i, (html, _) in enumerate(PAGES.values())]
    rows.append((0, *rows[0][1:]))  # a repeated row
    pages = spark.createDataFrame(rows, "page_id long, html string, text string, n_chars long")
    found = extract_text(pages)
    assert found.columns == pages.columns
    expected = [text for _, text in PAGES.values()]
    assert sorted((r.page_id, r.text, r.n_chars) for r in found.collect()) == sorted(
        (i, expected[i], 7) for i, *_ in rows)
    assert extract_text(pages.limit(0)).count() == 0


def test_a_long_page_is_read_whole():
    body = "".join(f"<p>{LONG} {i}</p>" for i in range(20_000))
    assert main_text(page(f"<article>{body}</article>")) == " ".join(
        f"{LONG} {i}" for i in range(20_000))
