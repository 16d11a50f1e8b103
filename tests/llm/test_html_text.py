import html
import re
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedwright.llm import jobs
from feedwright.llm.html_text import extract_main_text, extract_page_text
from tests.llm.corpus import (
    collect_row_counts,
    pages,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

# All pages defined here are synthetic.
PARAGRAPHS = [generate_text(1, 70), "Short one.", generate_text(2, 90)]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{item}">Section number {item}</a></li>' for item in range(30)
    )
    + "</ul>"
)
BOILERPLATE_PARAGRAPH = f"<p>{generate_text(3, 400)}</p>"


def blocks(page: str) -> list[str]:
    return extract_page_text(page).split("\n\n")


def test_ratios_alone_detect_article_in_unmarked_divs():
    page = f"""
      <div class="c1a"><div class="x">Site name</div>{LINKS}</div>
      <div class="w">
        <div class="t"><h1>The headline</h1></div>
        <div class="q">{BODY}</div>
        <div class="r"><p>{generate_text(4, 15)}</p><p>Buy now!</p>{LINKS}</div>
        <div class="s"><div class="u"><p>{generate_text(5, 20)}</p></div><div class="u"><p>{generate_text(6, 12)}</p></div></div>
      </div>
      <div class="z">Copyright, all of it. Terms. Privacy.</div>"""
    assert blocks(page) == ["The headline", *PARAGRAPHS]


def test_ratios_alone_detect_article_in_layout_table():
    page = f'<table><tr><td class="l">{LINKS}<p>Weather: fine</p><td class="m">{BODY}<tr><td class="f">Imprint</table>'
    assert blocks(page) == PARAGRAPHS


def render_html_blocks(template: str, num_blocks: int, num_words: int) -> str:
    return "".join(
        template.format(generate_text(20 + i, num_words)) for i in range(num_blocks)
    )


COMMENT_TEMPLATE = '<div><div><a href="/u">A reader</a> 2 days ago</div><p>{}</p><a href="#">Reply</a></div>'
TEASER_TEMPLATE = '<article><h3><a href="/">More</a></h3><p>{}</p></article>'
UNMARKED_LAYOUTS = {
    "bare divisions": f"<div><div><h1>Title</h1>{BODY}</div><div><p>{generate_text(9, 40)}</p></div></div>",
    "divisions for paragraphs": f"<div><h1>Title</h1>{BODY.replace('p>', 'div>')}</div><div><div>Imprint.</div></div>",
    "wrapped paragraphs": f"<div><h1>Title</h1>{''.join(f'<div><p>{text}</p></div>' for text in PARAGRAPHS)}</div>",
    "line breaks": f"<table><tr><td>{LINKS}<td><h1>Title</h1>{'<br> <br>'.join(PARAGRAPHS)}<td>{generate_text(9, 15)}</table>",
    "sections": f"<div><h1>Title</h1>{''.join(f'<section id={text[:5]}><p>{text}</section>' for text in PARAGRAPHS)}",
    "long notice": f"<div><p>{generate_text(11, 120)}</p><button>OK</button></div><div><h1>Title</h1>{BODY}</div>",
    "comments below": f"<div><h1>Title</h1>{BODY}</div><div><h3>Responses</h3>{render_html_blocks(COMMENT_TEMPLATE, 20, 80)}</div>",
    "comments inside": f"<article><h1>Title</h1>{BODY}<section><h2>Views</h2>{render_html_blocks(COMMENT_TEMPLATE, 3, 40)}</section>",
    "teasers": f"<main><article><h1>Title</h1>{BODY}</article>{render_html_blocks(TEASER_TEMPLATE, 3, 30)}</main>",
    "advert inside": f'<article><h1>Title</h1><div>Advertisement <a href="/b">Buy it now</a></div>{BODY}</article>',
    "read more": f'<div><h1>Title</h1>{BODY}<p><a href="/x">Read more about it here</a></p></div>',
    "misleading class": f'<div class="layout-sidebar"><div><h2>Title</h2>{BODY}</div><div>{generate_text(9, 20)}</div></div>',
}


@pytest.mark.parametrize("layout", UNMARKED_LAYOUTS)
def test_extracts_article_from_unmarked_layouts(layout):
    assert blocks(LINKS + UNMARKED_LAYOUTS[layout]) == ["Title", *PARAGRAPHS]


@pytest.mark.parametrize(
    "furniture",
    [
        *(
            f"<{tag}>{BOILERPLATE_PARAGRAPH}</{tag}>"
            for tag in ("nav", "aside", "footer", "form", "script", "style", "noscript")
        ),
        *(
            f'<div class="{name}">{BOILERPLATE_PARAGRAPH}</div>'
            for name in ("ad", "cookie-notice", "postComments", "left sidebar")
        ),
        f'<section id="comments"><article>{BOILERPLATE_PARAGRAPH}</article></section>',
        f'<div role="complementary">{BOILERPLATE_PARAGRAPH}</div>',
        f'<div style="display: none">{BOILERPLATE_PARAGRAPH}</div>',
        f"<!-- {BOILERPLATE_PARAGRAPH} -->",
        LINKS,
    ],
    ids=lambda boilerplate: boilerplate[:24],
)
def test_removes_marked_boilerplate_regardless_of_length(furniture):
    assert blocks(f"{furniture}<article><h1>Title</h1>{BODY}{furniture}</article>") == [
        "Title",
        *PARAGRAPHS,
    ]


def test_smoothing_keeps_short_article_blocks():
    page = f"""<header><h1>Site</h1></header>
      <div class="page has-sidebar"><article><header><h1><a href="/">Title</a></h1></header>
        <div>{BODY}<h2>Part two</h2><ul><li>one<li>two <a href="/x">it</a></ul>
        <blockquote><p>Quoted</p></blockquote><table><tr><td>cell<td>other</table></div></article></div>"""
    assert blocks(page) == [
        "Title",
        *PARAGRAPHS,
        "Part two",
        "one",
        "two it",
        "Quoted",
        "cell",
        "other",
    ]


def test_full_page_wrapper_is_not_treated_as_boilerplate():
    page = f'<form><div class="content-sidebar-wrap"><div><h1>Title</h1>{BODY}</div><aside>Other</aside></div></form>'
    assert blocks(page) == ["Title", *PARAGRAPHS]


def test_decodes_entities_once_and_collapses_whitespace():
    page = "<title>T</title><p> A &amp;lt; b&#33;\n\t<b>bo</b>ld<br>next &copy;&#x1F642; 1 < 2 <p><i>open<p>last"
    assert blocks(page) == ["A &lt; b! bold next ©🙂 1 < 2", "open", "last"]


def test_keeps_both_tag_paths_on_tie():
    assert (
        blocks('<div class="x">Same size.</div><div class="y">Same size.</div>')
        == ["Same size."] * 2
    )


MARKUP_TOKENS = [
    *'<>/&;"= x',
    *"<p> </p> <li> <td> </div> <div <a> </a> <![ <!-- <svg> </svg> <h1> <br> <article>".split(),
]


@given(st.lists(st.sampled_from(MARKUP_TOKENS)))
def test_arbitrary_markup_returns_stripped_text(tokens):
    text = extract_page_text("".join(tokens))
    assert text == text.strip()


@pytest.mark.parametrize("piece", ["<div>", "<b>", "<b><div></b>", "<p><i>"])
def test_deep_nesting_takes_linear_time(piece):
    start_time = time.process_time()
    assert extract_page_text(piece * 30_000 + "The end.") == "The end."
    assert time.process_time() - start_time < 10


def test_extracts_text_from_edge_case_rows(spark):
    long_page = "<article>" + "<p>A paragraph, one of many.</p>" * 20_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<nav>Menu</nav>"),
        *[(3, "u", "Plain")] * 2,
        (4, "", long_page),
    ]
    expected_texts = [
        "",
        "",
        "",
        "Plain",
        "Plain",
        "\n\n".join(["A paragraph, one of many."] * 20_000),
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(pages(spark, rows)).selectExpr("*", "1 AS text")
    )
    assert collect_row_counts(extracted_df) == Counter(
        (page_id, url, text) for (page_id, url, _), text in zip(rows, expected_texts)
    )
    assert "Exchange" not in get_executed_plan(extracted_df)
    assert extract_main_text(pages(spark, [])).collect() == []


def test_job_extracts_all_sample_articles(spark, sample_dir):
    expected = Counter()
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected[page["page_id"], page["url"], text, len(text)] += 1
    assert collect_row_counts(jobs.extract_articles(spark, sample_dir)) == expected
