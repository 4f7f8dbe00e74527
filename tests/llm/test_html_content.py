"""Main text of invented pages."""

import pytest

from panelcraft.llm.html_content import extract_main_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>Head &amp; line</h1><p>One   two
three<br>four.<p>Short.</p><div class="ad">Buy!</div><p>caf&eacute; &#8364; a &lt; b</p>
<section id="comments"><p>First comment</p></section></article>
<aside>More</aside><form><p>Sign up</p></form><footer>&copy; 2020</footer></body></html>"""
TEXT = "Head & line\nOne two three four.\nShort.\ncafé € a < b"


@pytest.mark.parametrize("html, text", [
    (PAGE, TEXT), (PAGE.split("<aside>")[0], TEXT), (None, ""), ("", ""), ("plain words", "plain words"),
    ('<article><p>a</p><div class="siteNotice">b</div><ins class="adsbygoogle">c</ins></article>', "a"),
    ("<nav>only</nav>", ""), ("<article></article>", ""), ("<p>a<p>b", "a\nb"),
    ("<div><a>x</a><a>y</a></div><div><p>" + "long text " * 30 + "</p><p>end</p></div>", ("long text " * 30).strip() + "\nend"),
])
def test_main_text(html, text):
    assert main_text(html) == text


ARTICLE = "<article><h1>Title</h1><p>Some text.</p></article>"


@pytest.mark.parametrize("html, text", [
    (f'<html class="no-banner"><body><div class="has-sidebar">{ARTICLE}</div>', "Title\nSome text."),
    (f'<div class="nav-open wrapper">{ARTICLE}<div class="sidebar"><p>More</p></div></div>', "Title\nSome text."),
    (f'<div class="comments menu">{ARTICLE}</div><p>Other</p>', "Title\nSome text."),
    (f'<main>{ARTICLE}<div class="comments"><article>Nice.</article></div></main>', "Title\nSome text."),
    (f'<div id="sidebar"><div class="nav">x</div><p>{"text " * 50}</p></div>', ("text " * 50).strip()),
    ('<article><section id="search-algorithms"><h2>Search algorithms</h2><p class="market-share">a</p></section></article>', "Search algorithms\na"),
    ('<article><p class="notice">Cookies<h1>Title</h1><p>a</article>', "Title\na"),
    ('<article><p>Some text of a page.</p><div><a href="/b">B</a> <a href="/c">C</a> <a href="/d">D</a></div></article>', "Some text of a page."),
    ('<article><p>a</p><div class="ad-slot-300x250">b</div><div class="socialShare">c</div><ul class="user-comments"><li>d</ul></article>', "a"),
])
def test_names_do_not_hide_the_article(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("long", [0, 5, 9])
def test_one_very_long_paragraph_leaves_the_other_sections(long):
    sections = [[f"Part {i}", f"s{i} " * 100, f"t{i} " * (15000 if i == long else 80), "End."] for i in range(10)]
    menu = "<div><a href='/'>Home</a> <a href='/b'>More</a></div>"
    html = "".join(f"<section><h2>{a}</h2><p>{b}</p><p>{c}</p><p>{d}</p></section>" for a, b, c, d in sections)
    for page in (html, f"{menu}<div>{html}</div>{menu}"):
        assert main_text(f"<body>{page}</body>") == "\n".join(line.strip() for lines in sections for line in lines)


def test_pages(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (1, PAGE)], "page_id long, html string").selectExpr("*", "1 AS Text")
    got = extract_main_text(pages).select("page_id", "text").collect()
    assert sorted(map(tuple, got)) == [(1, TEXT), (1, TEXT), (2, "")]
