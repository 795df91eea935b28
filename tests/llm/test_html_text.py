"""Tests for main-text extraction across HTML page layouts. All pages are synthetic."""

import html
import random
import re
import time

import pytest

from postlake.llm import jobs
from postlake.llm.html_lines import extract_visible_lines
from postlake.llm.html_text import extract_main_text, main_text
from postlake.tables import create_small_df
from tests.helpers import read_stored_rows, collect_sorted_tuples
from tests.llm.corpora import (
    generate_words,
    preserves_clashing_columns,
    generate_prose,
    with_clashing_columns,
)

BLOCKS = [
    "The headline",
    generate_prose(1, 30),
    "Short.",
    generate_prose(2, 36),
    "End.",
]
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
BODY = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
LINK_ROW = " | ".join(f'<a href="/{n}">Section {n}</a>' for n in range(8))
NOISE = f"<p>{generate_prose(3, 20)}</p>"
LONG_NOISE = NOISE * 12
SUBHEADING = f"<h2>{BLOCKS[0]}</h2>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{MENU}</header><main><article>{HEADLINE}{BODY}</article>"
    f"<section>{LONG_NOISE}</section></main><aside>{LONG_NOISE}</aside><footer>{NOISE}</footer>",
    "labelled": f'<div id="cookieNotice">{NOISE}</div><div class="page has-sidebar"><div class="post">{HEADLINE}{BODY}'
    f'<div class="comment-list">{LONG_NOISE}</div></div><div class="sidebar">{LONG_NOISE}</div></div>',
    "unlabelled": f'<div class="a">{MENU}</div><div class="b">{NOISE}</div><div class="c">{HEADLINE}{BODY}</div>'
    f'<div class="d">{NOISE}{NOISE}</div><div class="e">{LINK_ROW}<br>Small print</div>',
    "bare": f"<div>{LINK_ROW}</div><div>{HEADLINE}{BODY}</div><div>{generate_prose(4, 25)}</div>",
    "no boxes": f"<p>Welcome</p>{MENU}{HEADLINE}{BODY}<h3>More</h3>{MENU}<p>Small print</p>",
    "inner articles": f"<article>{HEADLINE}{BODY}<article><header><h4>Ana</h4></header>{LONG_NOISE}</article>"
    f"</article><article>{NOISE}</article>",
    "misleading labels": f'<div class="ads-enabled"><div class="c3ad9f">{HEADLINE}<div class="x-ad4471">{BODY}',
    "table": f"<table><tr><td>{MENU}<td>{HEADLINE}{BODY}<td>{NOISE}</table>",
    "headline with a lead": f"<main><div class=a>{HEADLINE}<p>{BLOCKS[1]}</div><div class=b>"
    f"{''.join(f'<p>{block}' for block in BLOCKS[2:])}</div></main>{NOISE}",
    "a label per block": f"<div>{HEADLINE}{''.join(f'<div class=c{n}>{BLOCKS[n]}</div>' for n in (1, 2, 3))}"
    f"<p>{BLOCKS[4]}</div>{NOISE}",
    "interrupted": f"<article><header>{HEADLINE}</header><p>{BLOCKS[1]}<div class='ad'>{NOISE}</div><p>{BLOCKS[2]}"
    f"<form>{NOISE}<input></form>{MENU}<div><div>{BLOCKS[3]}</div></div><p hidden>No</p><p>{BLOCKS[4]}</article>",
    "split": f'<div class="a">{NOISE}</div><div class="t">{HEADLINE}</div><div class="x"><p>{BLOCKS[1]}<p>{BLOCKS[2]}'
    f'</div><div class="b">{MENU}</div><div class="x"><p>{BLOCKS[3]}<p>{BLOCKS[4]}</div><div class="c">{NOISE}</div>',
    "unclosed header": f"<header><h1>Site</h1>{NOISE}<main><article>{HEADLINE}{BODY}</article></main>",
    "header as a page style": f'<div class="header-fixed">{MENU}<article>{HEADLINE}{BODY}</article></div>',
    "teaser in the header": f"<header><h2>Today</h2><article>{LONG_NOISE}</article></header><div>{HEADLINE}{BODY}",
    "header of a post": f"<header><h1>Site</h1></header><div class=post><header>{HEADLINE}</header>{BODY}</div>",
    "announced in words": f"<article>{HEADLINE}<div>Advertisement</div>{BODY}<h3>12 Comments</h3>{LONG_NOISE}",
    "anchored comments": f"<article>{HEADLINE}{BODY}<section id=reader-comments><h2>Reader comments</h2>{NOISE}"
    f"</section><section id=comments><h2>Comments</h2>{NOISE}</section></article>",
    "wrapped in a form": f'<form><div class="sidebar-layout"><div id="m">{HEADLINE}{BODY}</div></div></form>',
    "one div per block": f"{MENU}<div id='c'>{HEADLINE}{BODY.replace('p>', 'div>')}</div>{NOISE}",
    "labelled blocks": f"{MENU}<div id='c'>{HEADLINE}{BODY.replace('<p>', '<div class=p>').replace('</p>', '</div>')}",
    "nothing but paragraphs": f"<p>Home<p>News<p>Sport<p>Login{HEADLINE}{BODY}<p>Print<p>Top<p>(c) 2026",
    "layout class": f'<div class="content right-sidebar"><article>{SUBHEADING}{BODY}</article></div>',
    "doubtful wrapper": f"<div class=right-sidebar><article>{SUBHEADING}{BODY}<p class=share>Share</article></div>",
    "state class": f'<article>{HEADLINE}<div class="entry-content comments-open">{BODY}</div></article>',
    "subject class": f'<h1>Site</h1><article class="post legal">{SUBHEADING}{BODY}</article>',
    "doubtful body": f"<div>{HEADLINE}<div class=legal>{BODY}</div><div class=comments>{LONG_NOISE}</div></div>",
    "live blog": f"<article>{HEADLINE}{BODY.replace('<p>', '<article><p>').replace('</p>', '</article>')}</article>",
    "comments in Portuguese": f"<article>{HEADLINE}{BODY}<div class=comentarios>{LONG_NOISE}</div></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<head><title>Title</title><style>p{}</style><script>var end = "</p>";</script></head>'
    assert main_text(
        f"<!DOCTYPE html><html>{head}<body><!-- <p>note</p> -->{LAYOUTS[layout]}"
    ) == "\n".join(BLOCKS)


@pytest.mark.parametrize("wrapper", ["<main>", "<div>", ""])
@pytest.mark.parametrize("count", [2, 3, 30])
def test_keeps_headline_and_body_regardless_of_byline_count(wrapper, count):
    bylines = [f"Byline {number}" for number in range(count)]
    page = f"{MENU}{wrapper}<div class=a>{HEADLINE}<p>{'<p>'.join(bylines)}</div><div class=b>{BODY}</div>"
    assert main_text(page) == "\n".join([BLOCKS[0], *bylines, *BLOCKS[1:]])


@pytest.mark.parametrize("wrapper", ["<main>", "<div>", ""])
@pytest.mark.parametrize(
    "gap", ["<p>", "</div><div class=by><p>"], ids=["one box", "a box each"]
)
def test_subtitle_and_byline_are_not_mistaken_for_body(wrapper, gap):
    header_lines = [
        "A subtitle that is a whole sentence.",
        "By Ana Exemplo",
        "5 January 2026",
    ]
    page = f"{wrapper}<div class=a>{gap.join([HEADLINE, *header_lines])}</div><div class=b>{BODY}</div>{MENU}"
    assert main_text(page) == "\n".join([BLOCKS[0], *header_lines, *BLOCKS[1:]])


def test_long_header_before_many_containers_runs_in_linear_time():
    start_time = time.process_time()
    main_text(
        f"<div class=a>{HEADLINE}{'<p>A line of some length' * 4000}</div>{'<div class=b>Short.</div>' * 4000}"
    )
    assert time.process_time() - start_time < 5


def reference_line_blocks(lines, window, density_threshold):
    """Return the text from the first through the last run of lines whose peak density reaches the threshold."""
    lengths = [0] * window + [*map(len, lines)] + [0] * window
    runs = [[]]
    for pos in range(window, window + len(lines)):
        window_sums = [
            sum(lengths[start : start + window])
            for start in range(pos - window + 1, pos + 1)
        ]
        (
            runs.append([])
            if min(window_sums) <= density_threshold / 4
            else runs[-1].append((pos - window, max(window_sums)))
        )
    dense_indices = [
        index
        for run in runs
        if any(peak >= density_threshold for _, peak in run)
        for index, _ in run
    ]
    return "\n".join(lines[dense_indices[0] : dense_indices[-1] + 1])


@pytest.mark.parametrize(("window", "surge"), [(1, 60), (3, 80), (3, 120), (5, 200)])
def test_falls_back_to_text_density_without_markup_hints(window, surge):
    rng = random.Random(window)
    for _ in range(200):
        sizes = rng.choices([1, 3, 40], [12, 1, 2], k=40)
        lines = [
            " ".join(generate_words(rng, size))
            for size in [*sizes[:20], 40, *sizes[20:]]
        ]
        assert main_text(
            f"<p>{'</p><p>'.join(lines)}</p>", window, surge
        ) == reference_line_blocks(lines, window, surge)


def test_markup_stripping_leaves_boilerplate_for_density_filter():
    assert {"Site", "Section 1", *BLOCKS} < {
        line.text for line in extract_visible_lines(LAYOUTS["semantic"])
    }
    assert main_text(LAYOUTS["unlabelled"], window=50) != main_text(
        LAYOUTS["unlabelled"]
    )


def test_decodes_entities_and_collapses_whitespace_without_losing_text():
    page = """<article><h2> A &amp;amp;\n\t b&nbsp;&#233;&#x1F525; </h2>
        <p>in<b>line</b> <a href=x>link</a> 1 < 2<br>next
        <ul><li>one<li>one</ul><p><a href="y">Only a link</a></p><blockquote>&lt;p&gt;</blockquote><p>cut <i"""
    assert (
        main_text(page)
        == "A &amp; b é🔥\ninline link 1 < 2\nnext\none\none\nOnly a link\n<p>\ncut"
    )


@pytest.mark.parametrize(
    ("part", "text"),
    [
        ('<h2 id="social-impact">Social impact</h2>', "Social impact"),
        (
            '<section id="legal-history"><h2>Legal history</h2><p>Long ago.</section>',
            "Legal history\nLong ago.",
        ),
        ('<h2 class="section-header">Part two</h2>', "Part two"),
        ("<h2>Comments</h2><p>They begin with #.</p>", "Comments\nThey begin with #."),
        (
            '<pre><code>x = 1 <span class="comment"># note</span></code></pre>',
            "x = 1 # note",
        ),
        (
            '<table><tr class="header"><th>Name<tr class="ad"><td>Buy<tr><td>Ana</table>',
            "Name\nAna",
        ),
        (
            '<p>See <a class="related" href=x>this</a> too. <a class="share" href=y>Share</a></p>',
            "See this too.",
        ),
        (
            "<h2>Sources</h2><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul>",
            "Sources\nOne\nTwo",
        ),
        (
            f"<ol>{'<li><a href=https://example.org>Paper</a>' * 4}</ol>",
            "\n".join(["Paper"] * 4),
        ),
        (
            f"<p>Before <span class=ad>{'<b>' * 200}Buy</span> after &#{'0' * 200}65;</p>",
            "Before after A",
        ),
    ],
)
def test_keeps_article_content_that_resembles_boilerplate(part, text):
    assert main_text(f"<article>{HEADLINE}{part}{BODY}</article>") == "\n".join(
        [BLOCKS[0], text, *BLOCKS[1:]]
    )


def test_extracts_articles_from_sample_pages(spark, data_dir):
    expected = []
    for page in read_stored_rows(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(jobs.html_extraction(spark, data_dir)) == sorted(
        expected
    )


def test_handles_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{NOISE}</nav>{MENU}", ""),
        ("no markup", "no markup"),
        ("<![x <p", ""),
    ]
    cases += [("<div><b>" * 20_000 + "deep" + "</i>" * 20_000, "deep")]
    cases += [("<p>on" * 100_000, "\n".join(["on"] * 100_000))]
    cases += [(f"a&#{'9' * 5000};&#xD800;", "a\ufffd\ufffd")]
    pages_df = create_small_df(
        spark, cases * 2, {"html": "string", "expected": "string"}
    )
    extracted_df = extract_main_text(with_clashing_columns(pages_df, "text"))
    assert extracted_df.where("text = expected").count() == 2 * len(
        cases
    ) and preserves_clashing_columns(extracted_df)
    assert extract_main_text(pages_df.limit(0)).isEmpty()
