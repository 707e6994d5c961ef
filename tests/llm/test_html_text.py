"""Tests for main-text extraction on synthetic pages with known article content."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from normwright.llm.html_text import (
    DensityStats,
    composite_density,
    extract,
    extract_main_text,
)
from normwright.llm.html_tree import Page
from tests.llm.corpora import documents, generate_words
from tests.support import collect_sorted_rows

FIRST, SECOND, OTHER = (" ".join(generate_words(seed, 60)) for seed in range(3))
BODY = f"<p>{FIRST}</p><p>Short.</p><h2>Part</h2><ul><li>one<li>two</ul><p>{SECOND} <a href=x>more</a></p>"
ARTICLE = f"<h1>Title</h1>{BODY}"
EXPECTED_TEXT = f"Title\n{FIRST}\nShort.\nPart\none\ntwo\n{SECOND} more"
LINKS = "<ul>" + "<li><a href='/'>Some other page</a></li>" * 8 + "</ul>"
USER_COMMENTS = (
    "<div><a href=u>reader</a> <span>today</span><p>Nice one, thanks.</p><a href=r>Reply</a></div>"
    * 4
)
HTML_FRAGMENTS = "<p> </p> <b> </b> <a> </a> <div> </div> <li> <td> <h1> <main> <form> < <! x &".split()

PAGES = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{ARTICLE}<footer>Tags</footer>
        <section><article><p>{OTHER}</p></article></section></article></main><aside>{OTHER}</aside>""",
    "named": f"""<div id=top-menu>{LINKS}</div><div class="cookieBanner">{OTHER}</div><div class=post>{ARTICLE}
        <div class="ad slot">Buy</div></div><div id="comments">{f"<p>{OTHER}</p>" * 9}</div><form>Your name</form>""",
    "anonymous": f"""<div>{LINKS}</div><div>We use cookies to improve this site.</div><div><div>{ARTICLE}</div>
        <div><h3>See also</h3>{LINKS}</div></div><div>{USER_COMMENTS}</div><div>&copy; Site <a href=i>Imprint</a></div>""",
    "outweighed by remarks": f"<div>{LINKS}</div><div>{ARTICLE}</div><div>{USER_COMMENTS * 120}</div>",
    "announced comments": f"<div>{ARTICLE}</div><div><h3>2 Comments</h3><p>{OTHER}</p><p>{OTHER}</p></div>",
    "table layout": f"<table><tr><td>{LINKS}<td>{ARTICLE}<tr><td>&copy; Site</table>",
    "title apart": f"<div>{LINKS}</div><div><h1>Title</h1><div>{BODY}</div><div>{LINKS}</div></div>",
    "split by an advert": f"""<div>{LINKS}</div><div><div class=text><h1>Title</h1><p>{FIRST}</p></div>
        <div><a href=b>Buy now</a></div><div class=text>{BODY.partition("</p>")[2]}</div></div>""",
    "links inside": f"<div>{LINKS}</div><article>{ARTICLE}<div>{LINKS}</div></article>",
    "wrapped in a form": f"<form><div class='layout sidebar-left'><div>{LINKS}</div><div>{ARTICLE}</div></div></form>",
    "scripts and hidden parts": f"""<head><title>Tab</title><script>var p = "</p><p>no";</script><style>p{{}}</style>
        <!-- <p>no</p> --><article>{ARTICLE}<p hidden>no</p><div style="display: none">no</div></article>""",
    "bare": ARTICLE,
}


@pytest.mark.parametrize("html", PAGES.values(), ids=PAGES)
def test_extracts_full_article_without_boilerplate(html):
    assert extract(html) == EXPECTED_TEXT


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<P>a &amp;lt; b&nbsp;&#x41;\n\t c<B>d</B> 1 < 2", "a &lt; b A cd 1 < 2"),
        (
            "<article><h1>T</h1><p><b>one<br><p>two<br>three</b></article>",
            "T\none\ntwo\nthree",
        ),
        ('<p title="a > b" class=it\'s>kept</p><p>cut <a href="', "kept\ncut"),
        ("<b><p>one</b> two</p></div></span>", "one two"),
        (f"<p>&#{'0' * 5000}65; &#{'9' * 5000};", "A �"),
        (
            "<pre>x = 1 <span class=comment># one</span></pre><p class=sitefooter>Imprint</p>",
            "x = 1 # one",
        ),
        (f"<nav>{LINKS}</nav><div class=ad>{OTHER}</div><article></article>", ""),
    ],
    ids=[
        "references",
        "unclosed",
        "attributes",
        "misnested",
        "long numbers",
        "source code",
        "only furniture",
    ],
)
def test_handles_edge_case_markup(html, text):
    assert extract(html) == text


def test_density_matches_formula_and_sums_over_children():
    assert composite_density(100, 4, 20, 2, 0.1) == pytest.approx(
        25 * math.log(10, math.log(25 + 10 + math.e))
    )
    stats = DensityStats(
        Page("<div><p>twelve chars</p><p><a href=x>link</a></p></div>")
    )
    assert (stats.chars, stats.link_chars) == ([16, 16, 12, 4, 4], [4, 4, 0, 4, 4])
    assert stats.density[3] == 0 < stats.density[2] == stats.density_sum[1]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html_without_duplicating_text(fragments):
    assert extract("".join(fragments)).count("x") <= fragments.count("x")


def test_handles_edge_case_rows_and_long_or_deeply_nested_pages(spark):
    schema = "page_id long, html string, text string"
    pages = [
        None,
        "",
        "<p>x</p>",
        "<p>x</p>",
        "<div>" * 20_000 + "deep",
        "<p>line</p>" * 20_000,
    ]
    result_df = extract_main_text(
        documents(spark, [(None, html, "old") for html in pages], schema)
    )
    assert collect_sorted_rows(result_df, "text") == sorted(
        zip(["", "", "x", "x", "deep", "\n".join(["line"] * 20_000)])
    )
    assert extract_main_text(documents(spark, [], schema)).collect() == []
