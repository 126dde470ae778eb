"""Tests for main-text extraction on synthetic pages that embed a known article in various layouts."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimbook.llm import queries
from claimbook.llm.main_text import (
    extract_main_text,
    compute_block_lengths,
    extract_article_text,
    find_dense_regions,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    PAGE_SCHEMA,
    random_text,
    sample,
    table,
    with_conflicting_columns,
)

BLOCKS = [
    "A headline",
    random_text(1, 60),
    "Short.",
    random_text(2, 90),
    random_text(3, 40),
    "The end.",
]
PARTS = {
    "head": "<!DOCTYPE html><head><title>Site</title><style>p{}</style><script>if(a<b)w('</p><p>x')</script></head>",
    "h1": f"<h1>{BLOCKS[0]}</h1>",
    "body": "".join(f"<p>{block}</p>" for block in BLOCKS[1:]),
    "opening": "".join(f"<p>{block}" for block in BLOCKS[1:3]),
    "closing": "".join(f"<p>{block}" for block in BLOCKS[3:]),
    "divs": "".join(f'<div class="k"><div>{block}</div></div>' for block in BLOCKS[1:]),
    "breaks": "<br><br>".join(BLOCKS[1:]),
    "links": "<ul>"
    + "".join(f'<li><a href="/{n}">{random_text(n, 5)}</a>' for n in range(20, 40))
    + "</ul>",
    "note": random_text(4, 25),
    "long": f"<p>{random_text(5, 400)}</p>",
    "remarks": "".join(
        f'<div class="r"><div>reader {n}</div><div>{random_text(n, 90)}</div></div>'
        for n in range(6, 16)
    ),
}
HTML_FRAGMENTS = '< > </ <p> </p> <td> <tr> <a <b> </b> <nav> </nav> <h1> <article> <!-- = " &# x'.split()
LAYOUTS = {
    "semantic": "{head}<header><h1>Site</h1>{note}</header><nav>{links}</nav><main><article><header>{h1}</header>{body}"
    "<footer>{note}</footer></article><section><article>{long}</article></section></main><aside>{long}</aside>",
    "named classes": '<div id="cookieNotice">{note}</div><div class="wrap has-sidebar"><div class="post">{h1}{body}'
    '</div><div class="sidebar">{long}</div><div id="comments">{long}</div></div><div class="site-footer">{note}</div>',
    "meaningless classes": '<div class="a">{links}</div><div class="b">{note}</div><div class="c">{h1}{body}</div>'
    '<div class="d">{remarks}</div><div class="e"><p>{note}</p></div>',
    "bare divs": "<div>{links}</div><div>{note}</div><div>{h1}{body}</div><div>{remarks}</div><div>{note}</div>",
    "interrupted": '<div>{h1}{opening}<div class="ad-slot">{note}</div><form><p>{note}</p><input></form>{links}'
    '<div hidden>{note}</div><p style="display: none">{note}{closing}</div><div>{note}</div>',
    "nested paragraphs": '<div>{note}</div><div><div class="t"><div>{h1}</div></div><div class="u">{divs}</div></div>',
    "table": "<TABLE><TR><TD colspan=2>{note}<TR><TD>{links}<TD>{h1}{breaks}<TD>{note}<TR><TD>{note}</TABLE>",
    "wrapped in a form": '<form action="a>b"><div>{links}</div><div>{h1}{body}</div><!-- <p>{note}</p> --></form>',
    "teasers as articles": "<div>{h1}{body}</div><div><article><h2>More</h2><p>{note}</p></article></div>",
    "comments inside": "<article>{h1}{body}<section><article>{long}</article></section></article>",
    "crowded main": "<main><div>{h1}{body}</div><div>{remarks}</div><div>{note}</div></main><div>{long}</div>",
    "long notice first": '<div>{long}</div><div class="post"><div class="header">{h1}</div>{body}</div>',
    "unclosed menu": "<nav>{links}<article>{h1}{body}</article><footer>{note}",
    "two parts": '<div class="a">{h1}{opening}</div><div class="advert">{note}</div><div class="b">{closing}</div>',
    "headline outside": '<div class="x">{h1}</div><article>{body}</article><div>{note}</div>',
}


def test_dense_regions_span_from_rise_to_drop_in_block_length():
    block_lengths = compute_block_lengths([5, 0, 0, 0, 1, 50, 0, 40, 0, 0, 7], 2)
    assert block_lengths == [5, 0, 0, 1, 51, 50, 40, 40, 0, 7, 7]
    assert list(find_dense_regions(block_lengths, 30)) == [range(3, 8)]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_every_layout(layout):
    assert extract_article_text(LAYOUTS[layout].format(**PARTS)).split("\n") == BLOCKS


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<p> a\n\t<b>b</b>c &lt;p&gt; &amp;amp; &#233;&#x4e2d; 1 < 2 <a href=x>link</a> in text<ul><li>x<li>y"
    assert extract_article_text(page) == "a bc <p> &amp; é中 1 < 2 link in text\nx\ny"


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_lines(parts):
    assert all(
        line and line == line.strip()
        for line in extract_article_text(" ".join(parts)).splitlines()
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<b>",
        "<b><p></b>",
        '<a x="',
        "<!--",
        "<script>",
        "<",
        "&#99999999",
        "9",
    ],
)
def test_pathological_markup_takes_linear_time(unit):
    start_time = time.process_time()
    extract_article_text("&#" + unit * 20_000)
    assert time.process_time() - start_time < 5


def test_extracts_exact_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in sample(sample_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = random_text(0, 200_000)
    texts = {
        None: "",
        "": "",
        "<nav>menu</nav>": "",
        " plain  words ": "plain words",
        f"<p>{long_text}": long_text,
    }
    pages = with_conflicting_columns(
        table(spark, [(None, None, page) for page in texts] * 2, PAGE_SCHEMA), "text"
    )
    assert_same_rows(
        extract_main_text(pages).select("html", "text"), list(texts.items()) * 2
    )
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).collect() == []
