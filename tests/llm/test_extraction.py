"""Tests for main-text extraction on synthetic HTML pages."""

import html
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from askmart.llm.extraction import extract_main_text, extract_page_text
from askmart.llm.jobs import extract_page_texts
from tests.llm.support import generate_text, table, with_conflicting_columns
from tests.support import collect_column_by_key, read_raw_rows

RNG = random.Random(2)
FIRST, SECOND, THIRD = (generate_text(RNG, 60) for _ in range(3))
BOILERPLATE = generate_text(RNG, 18, "or")
ARTICLE = f"<h1>Headline</h1><p>{FIRST}</p><p>{SECOND}</p><p>The end.</p>"
MENU = "".join(f'<li><a href="/{i}">Section number {i}</a>' for i in range(20))
COMMENT_THREAD = f"<div><b>Reader</b><p>{THIRD}</p></div>" * 12
FRAGMENTS = (
    """<div> </div> <p> </p> <article> <section> <nav> <h1> <h2> </h2> <h3>Comments</h3>
    <td> <pre> <body> <a/href=x> </a> <!-- < > " x""".split()
)

LAYOUTS = {
    "semantic": f"""
        <header><h1>Site</h1>{BOILERPLATE}</header><nav><ul>{MENU}</ul></nav>
        <main><article>{ARTICLE}</article><aside>{THIRD}</aside></main><footer>{BOILERPLATE}</footer>""",
    "named": f"""
        <div id="cookieNotice">{THIRD}</div><div class="post has-comments">{ARTICLE}</div>
        <div class="comments"><div>{THIRD * 5}</div></div><form><p>{BOILERPLATE}</p></form>""",
    "nameless": f"""
        <div><div><ul>{MENU}</ul></div><div>{BOILERPLATE}</div></div><div><div>{ARTICLE}</div></div>
        <div><div><b>Reader</b><p>{BOILERPLATE}</p></div><div><p>{BOILERPLATE}</p></div></div>""",
    "table": f"<table><tr><td><ul>{MENU}</ul><td>{ARTICLE}<td>{BOILERPLATE}<tr><td>{BOILERPLATE}</table>",
    "wrapped in a form": f"<form><div><ul>{MENU}</ul></div><div>{ARTICLE}</div></form>",
    "interrupted": f"""
        <div><h1>Headline</h1><p>{FIRST}</p><div class="ad"><div>{BOILERPLATE}</div></div>
        <p>{SECOND}</p><div><img src="a.png"></div><p>The end.</p></div><div>{BOILERPLATE}</div>""",
    "in sections": f"""
        <article><header><h1>Headline</h1><p>By a reporter</p></header><section>{FIRST}</section>
        <section>{SECOND}</section><section>The end.</section>
        <section id="comments"><article>{THIRD}</article></section></article>""",
    "one box per paragraph": f"""
        <div class="x">{BOILERPLATE}</div><div><h1>Headline</h1><div class="p">{FIRST}</div>
        <div class="p">{SECOND}</div><div class="p">The end.</div></div>""",
    "nameless boxes": f"""
        <div>{BOILERPLATE}</div><div><h1>Headline</h1><div>{FIRST}</div><div>{SECOND}</div>
        <div><img></div><div>The end.</div></div><div>{THIRD}</div>""",
    "meaningless names": f"""
        <div class="c1">{THIRD}</div><div class="c2">{ARTICLE}</div>
        <div class="c3"><h3>Readers</h3>{f"<p>{THIRD}</p>" * 5}</div>""",
    "misleading wrapper": f"""
        <div class="sidebar-layout"><div>{ARTICLE}</div>
        <div id="comments">{THIRD * 9}</div></div>""",
    "long thread": f"<div>{ARTICLE}</div><div><h3>12 comments</h3>{f'<p>{THIRD}' * 12}</div>",
    "thread in the article": f"<article>{ARTICLE}<h2>Reader comments (12)</h2>{COMMENT_THREAD}</article>",
    "headline apart": f"""
        <div><div class="entry-header"><h1>Headline</h1></div>
        <div><div><p>{FIRST}<p>{SECOND}<p>The end.</div></div></div><div>{BOILERPLATE}</div>""",
    "declared by role": f'<div>{THIRD * 20}</div><div role="main">{ARTICLE}</div>',
    "menu with bars": f'<p><a href="/">Home</a> | <a href="/a">A</a> | <a href=b>B</a>{ARTICLE}',
    "open for comments": f'<article class="comments-open">{ARTICLE}</article><p>{THIRD * 9}',
    "with teasers": f"<div>{ARTICLE}</div><div><article>Read this next</article></div>",
    "teaser with a headline": f"<div>{ARTICLE}</div><article><h1>Next</h1><p>Read on</article>",
    "unclosed advert": f'<DIV CLASS=ad><DIV>{ARTICLE.replace("</p>", "")}',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = f"<html><head><title>{BOILERPLATE}</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert extract_page_text(page) == f"Headline {FIRST} {SECOND} The end."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;lt; b&nbsp;&#233;&#x1F600; &lt;i&gt;</p>", "a &lt; b é😀 <i>"),
        (
            "<p>  un<b>broken</b>\n\tword </p><p>next<br>line</p>",
            "unbroken word next line",
        ),
        (
            '<script>s = "</p><p>no"</script><style>p{}</style><!-- <p>no</p> -->yes',
            "yes",
        ),
        (
            '<p title="a > b">1 < 2</p><p hidden>no</p><p style="display: none">no</p>',
            "1 < 2",
        ),
        ('<p>See <a href="/x">this</a> for much more.</p>', "See this for much more."),
        ('<p>Before</p><p><a href="/x">link</a></p><p>after</p>', "Before link after"),
        ("<table><tr><td>a<td>b<tr><td>c<td>d</table>", "a b c d"),
        ('<p>Seen</p><div aria-hidden="true">no</div><div>Advertisement</div>', "Seen"),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        (
            "<p>a<h3>Comments</h3><h4>Reader</h4><p>no<h3>Results</h3><p>b",
            "a Results b",
        ),
        ("<p>a<h2>Comments on the method</h2><p>b", "a Comments on the method b"),
        ("<nav>Home</nav><footer>Imprint</footer>", ""),
        ("plain text <p", "plain text"),
    ],
)
def test_markup_is_stripped_and_text_is_normalised(page, text):
    assert extract_page_text(page) == text


@pytest.mark.parametrize(
    "inset", ["<table><tr><td>x<td>1</table>", "<div><pre>x 1</pre></div>"]
)
def test_keeps_wrapped_table_or_code_block_only_inside_article(inset):
    page = (
        f"<div><p>{FIRST}</p><div>{inset}</div><p>{SECOND}</p></div><div>{inset}</div>"
    )
    assert extract_page_text(page) == f"{FIRST} x 1 {SECOND}"


@pytest.mark.parametrize(("tag", "ending"), [("section", "The end."), ("div", SECOND)])
def test_merges_sibling_sections_with_same_heading_level(tag, ending):
    sections = [
        f"<h2>One</h2><p>{FIRST}",
        f"<h2>Two</h2><p>{ending}",
        f"<h4>About us</h4><p>{BOILERPLATE}",
    ]
    page = "<div>" + "".join(f"<{tag}>{section}</{tag}>" for section in sections)
    assert extract_page_text(page) == f"One {FIRST} Two {ending}"


def test_prefers_short_article_element_with_headline_over_long_notice():
    assert (
        extract_page_text(f"<div>{FIRST}</div><article><h1>Hi</h1><p>Bye.</article>")
        == "Hi Bye."
    )


def test_site_name_is_not_treated_as_headline():
    assert (
        extract_page_text(f"<body><div><h1>Site</h1></div><div><p>{FIRST}</div></body>")
        == FIRST
    )


def test_window_controls_max_gap_within_article():
    page = f"<div><div>{BOILERPLATE}</div></div><section><p>{FIRST * 3}</p></section>"
    assert extract_page_text(page, window=3) == FIRST * 3
    assert extract_page_text(page, window=4) == f"{BOILERPLATE} {FIRST * 3}"


def test_many_short_lines_are_not_selected_as_main_text():
    page = f"<div>{'<p>A short line</p>' * 200}</div><section>{FIRST}</section>"
    assert extract_page_text(page) == FIRST


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_normalises_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "piece",
    ["<div>", "<a b='", "<", "</i>", "<script ", "<p>x", "<b x=y ", "Comments</h3>"],
)
def test_parses_large_malformed_pages_in_linear_time(piece):
    start_time = time.process_time()
    extract_page_text(piece * 100_000)
    assert time.process_time() - start_time < 20


def test_handles_edge_case_rows_and_very_long_page(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>😀</p>"),
        (None, "u", "<p>😀</p>"),
    ]
    rows.append((3, "u", f"<p>{FIRST}</p>" * 5_000))
    pages = with_conflicting_columns(
        table(spark, "page_id long, url string, html string", rows), "text"
    )
    actual = [(row.page_id, row.n_chars) for row in extract_main_text(pages).collect()]
    expected = [(1, 0), (2, 0), (3, 5_000 * (len(FIRST) + 1) - 1), (None, 1), (None, 1)]
    assert sorted(actual, key=str) == expected
    assert extract_main_text(pages.limit(0)).collect() == []


def test_job_extracts_every_article_in_sample_data(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_raw_rows(sample_dir, "pages")
    }
    assert (
        collect_column_by_key(extract_page_texts(spark, sample_dir), "page_id", "text")
        == expected
    )
