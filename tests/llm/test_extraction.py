"""Tests for main text extraction across page layouts and per-host template selection.

All pages and hosts are synthetic.
"""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.extraction import extract_main_text, select_template_paths
from rollbook.llm.page_layout import Page
from rollbook.llm.queries import page_texts
from tests.compare import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns
from tests.samples import create_df

SCHEMA = "page_id long, url string, html string"
FIRST = "The first paragraph tells the story at some length."
SECOND = "A second one ends it."
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
BOILERPLATE = (
    "<p>Readers and advertisers have a great deal more to say than the author.</p>" * 9
)
MENU = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("News", "Sport", "Weather")
)
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><h1>Title</h1>
        {BODY}</article><aside>{BOILERPLATE}</aside></main><footer>{BOILERPLATE}</footer>""",
    "named": f"""<div id="cookieNotice">{BOILERPLATE}</div><div class="post"><h1>Title</h1>
        <div class=text>{BODY}</div></div><div id="comments"><article>{BOILERPLATE}</article></div>""",
    "interrupted": f"""<article><header><h1>Title</h1><p>Share</p></header>
        <p>{FIRST}<span class="ad">Buy</span></p><div class="ad-slot">Buy</div><ul>{MENU}</ul>
        <form><p>Sign up</form><p hidden>x<p style="display: none">x<p>{SECOND}
        <section class=comments>{BOILERPLATE}</section></article>""",
    "sections": f"<article><h1>Title</h1><section>{FIRST}</section><section>{SECOND}</section>",
    "wrapped": f"""<form><div class="sidebar-layout"><div><h1>Title</h1>{BODY}</div></div></form>
        <div>x</div>""",
    "generated": f'<div class="c407ad9"><h2>Title</h2>{BODY}</div><div class="c512ad9">Also</div>',
    "table": f"<table><tr><td><ul>{MENU}</ul><td><h2>Title</h2>{BODY}<tr><td>Imprint</table>",
    "bare": f"<div><ul>{MENU}</ul></div><div><h2>Title</h2>{BODY}</div><div>Imprint</div>",
    "flat": f"<title>Site</title><nav>{MENU}</nav><H1>Title</H1>{BODY}<footer>x</footer>",
}
HTML_FRAGMENTS = [*re.findall("<[^>]*>|[^<]+", "".join(LAYOUTS.values())), "<svg>", "<"]


def extract_page_text(markup):
    page = Page(markup)
    assert page.main_text([page.best_path() or ""]) == page.main_text([])
    return page.main_text([])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout]) == f"Title\n{FIRST}\n{SECOND}"


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a &amp;\n\tb &lt;p&gt; &#x1F600;&eacute; </p>", "a & b <p> 😀é"),
        ("<p><b>un</b>bro<a href='x>y'>ken</a><br>line", "unbroken line"),
        ("<p><b>open<p>next</b> one", "open\nnext one"),
        (
            '<p>a<script>"</p>x"</script><style>p{}</STYLE><!-- <p>x -->b</i></div>c',
            "abc",
        ),
        ("<p>1 < 2 <3</p>tail<hr>rest<!-- never closed", "1 < 2 <3\ntail\nrest"),
        ("<p>same<p>same<ul><li>one<li><a href=x>two</a></ul>", "same\nsame\none\ntwo"),
        ('<pre><code><span class="comment"># kept</span></code></pre>', "# kept"),
        (f"<nav>{MENU}</nav><footer>Imprint</footer>", ""),
    ],
)
def test_blocks_are_decoded_and_joined(markup, text):
    assert extract_page_text(markup) == text


@pytest.mark.parametrize(
    "unit", ["<div>", "<b></i>", "<a x='", "<p a=b c", "<!--", "&"]
)
def test_parses_large_malformed_pages(unit):
    assert extract_page_text(f"<p>first</p>{unit * 30_000}").startswith("first")


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_normalizes_whitespace_for_any_tag_order(fragments):
    page = Page("".join(fragments))
    lines = page.main_text([page.best_path() or ""]).splitlines()
    assert all(line and line == " ".join(line.split()) for line in lines)


def test_host_template_overrides_page_heuristic_for_short_articles(cluster):
    def make_story_html(story_id, text):
        legal_html = f'<div class="legal"><p>{FIRST}</div>'
        return f'<div class="story story-{4000 + story_id}"><p>{text}</div>{legal_html}'

    long_text = FIRST * 3
    rows = [
        *(
            (
                n,
                f"https://News.example:8080/{n}",
                make_story_html(n, long_text),
                long_text,
            )
            for n in range(9)
        ),
        *(
            (n, "//news.example/video", f"<main>{long_text}</main>", long_text)
            for n in (10, 11, 11)
        ),
        (
            20,
            "http://reader@news.example/brief",
            make_story_html(20, "Brief."),
            "Brief.",
        ),
        (21, "http://news.example/blank", make_story_html(21, ""), ""),
        (22, "http://news.example/odd", "<section>Its own</section>", "Its own"),
        (23, "http://other.example/brief", make_story_html(23, "Brief."), FIRST),
        (24, None, make_story_html(24, long_text), long_text),
        (None, "not a url", None, ""),
    ]
    pages_df = with_conflicting_columns(
        create_df(cluster, SCHEMA, [row[:3] for row in rows]), "text", "host", "page"
    )
    templates_df = select_template_paths(pages_df)
    expected_paths = {
        "news.example": ["div.story.story-#", "main"],
        "other.example": ["div.legal"],
    }
    assert_rows_equal(templates_df, expected_paths.items())
    assert_rows_equal(
        extract_main_text(pages_df, templates_df),
        [(*row, *["clutter"] * 3) for row in rows],
    )


def test_sample_page_text_matches_article_element(spark, sample_dir):
    def build_expected_row(page):
        blocks = re.split(
            "<h1>|<p>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        return page["page_id"], page["url"], text, len(text)

    pages = pq.read_table(sample_dir / "pages.parquet").to_pylist()
    assert_rows_equal(
        page_texts(spark, str(sample_dir)), map(build_expected_row, pages)
    )


def test_empty_input_returns_no_texts(spark):
    assert extract_main_text(create_df(spark, SCHEMA, [])).isEmpty()
