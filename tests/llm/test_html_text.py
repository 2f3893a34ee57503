"""All HTML pages in this module are synthetic test data."""

import html
import re

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.html_text import extract_main_text, main_text
from tablewright.llm.jobs import page_main_text
from tests.llm.support import (
    sort_rows,
    get_physical_plan,
    random_text,
    collect_sorted_rows,
    make_partitioned_df,
)

BLOCKS = ["A headline", random_text(1, 40), "Short.", random_text(2, 25), "The end."]
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
FIRST, REST = (
    "".join(f"<p>{block}</p>\n" for block in part) for part in (BLOCKS[1:3], BLOCKS[3:])
)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{random_text(n, 3)}</a>' for n in range(12))
    + "</ul>"
)
BOILERPLATE = f"<p>{random_text(3, 30)}</p>"
READER_COMMENTS = "".join(
    f"<div class=x9><b>Reader</b><p>{random_text(n, 60)}</p></div>" for n in range(5)
)
HTML_FRAGMENTS = "< > </ <! <![ <!-- --> <? &# &#xD800; & ; = ' p div a h1 nav script article x 9".split() + [
    " "
]
LAYOUTS = {
    "semantic": f"<header>{BOILERPLATE}</header><nav>{MENU}</nav><main><article><header>{HEADLINE}</header>{FIRST}"
    f"<aside>{BOILERPLATE}</aside>{REST}<footer>{BOILERPLATE}</footer></article>{READER_COMMENTS}</main><form>{BOILERPLATE}</form>",
    "named": f'<div class="page has-sidebar"><div id=cookieBar>{BOILERPLATE}</div><div class=post>{HEADLINE}{FIRST}'
    f'<div class="ad-slot">{BOILERPLATE}</div>{REST}<div id=comments>{READER_COMMENTS}</div></div>'
    f"<div class=sidebar>{BOILERPLATE}</div></div>",
    "nameless": f"<div class=a>{MENU}{BOILERPLATE}</div><div class=b>{HEADLINE}{FIRST}{REST}</div><div class=c>{READER_COMMENTS}</div>",
    "bare containers": f"<div>{BOILERPLATE}{MENU}</div><div>{HEADLINE}{FIRST}{REST}</div><div>{MENU}{BOILERPLATE}</div>",
    "table": f"<table><tr><td class=l>{MENU}<td class=m>{HEADLINE}{FIRST}{REST}<td class=r>{BOILERPLATE}</table>",
    "interrupted": f"<div class=t>{HEADLINE}</div><div class=b>{FIRST}</div>"
    f"<div class=z>{BOILERPLATE}</div><div class=b>{REST}</div>",
    "line breaks": f"<div class=a>{MENU}</div><div class=b>{'<br><br>'.join(BLOCKS)}</div>"
    "<div class=c>(c) Someone</div>",
    "unclosed": "<title>x</title><script>s='</p><p>'</script><!-- <p>no -->"
    f"<article>{HEADLINE}<p><b>{'<p>'.join(BLOCKS[1:])}",
    "hidden": f'<div>{HEADLINE}{FIRST}<p hidden>no</p><div style="display: none">{BOILERPLATE}</div>{REST}</div>',
    "wrapped in a form": f'<form><div class="main-sidebar-wrap">{MENU}<div>{HEADLINE}{FIRST}{REST}</div>'
    f"<div class=sidebar>{BOILERPLATE}</div></div></form>",
    "teasers": f"<article>{HEADLINE}{FIRST}{REST}</article><article><h2>Next</h2>{BOILERPLATE}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_content(layout):
    assert (
        main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>").split(
            "\n"
        )
        == BLOCKS
    )


def test_decodes_entities_once_and_collapses_whitespace():
    page = "<p> a\n\t&amp;lt; <i>b</i>c &#233;&#x1F600; &lt;p&gt; <a href=x>link</a> and more words </p>"
    assert main_text(page) == "a &lt; bc é😀 <p> link and more words"


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_produces_trimmed_blocks(fragments):
    text = main_text("".join(fragments))
    assert all(
        block == " ".join(block.split()) != ""
        for block in text.encode().decode().splitlines()
    )


def test_returns_one_row_per_edge_case_page(spark):
    paragraphs = [random_text(n, 30) for n in range(5000)]
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>x</nav>", ""),
        ("😀", "😀"),
        ("<div>" * 5000 + "<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    cases.append((f"<p>a &#{'9' * 5000}; b", "a � b"))
    rows = [
        (page_id, None, page, text) for page_id in (1, 1, None) for page, text in cases
    ]
    pages_df = make_partitioned_df(
        spark,
        [(*row[:3], "clash") for row in rows],
        "page_id long, url string, html string, text string",
    )
    assert collect_sorted_rows(extract_main_text(pages_df)) == sort_rows(
        (page_id, url, text, len(text)) for page_id, url, _, text in rows
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_job_extracts_sample_articles_without_shuffle(spark, tables):
    result_df = page_main_text(spark, tables)
    assert "Exchange" not in get_physical_plan(result_df)
    text_by_page_id = dict(result_df.select("page_id", "text").collect())
    for page in pd.read_parquet(f"{tables}/pages.parquet").itertuples():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        assert text_by_page_id[page.page_id] == "\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
