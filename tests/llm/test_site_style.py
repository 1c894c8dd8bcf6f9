"""Test main text extraction on synthetic pages with known article text."""

import html
import math
import re

import pyarrow as pa
import pytest

from starloom.llm import queries
from starloom.llm.page_pruning import PruningConfig
from starloom.llm.page_tree import PageTree
from starloom.llm.site_style import extract_main_text, build_style_tree
from tests.llm.corpora import (
    generate_text,
    read_rows,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/x">{other}</a></ul>'

LABELED_TEMPLATES = {
    "semantic": (
        "<header><h1>Site</h1><nav>"
        + MENU_HTML
        + "</nav></header><main><article><header>"
        '<h1>{title}</h1></header>{first}<div class="adSlot">{other}</div>{rest}'
        '<footer>{other}</footer></article><section id="comments"><article><p>{long}</article>'
        "</section></main><aside>{long}</aside><form><label>Search</label><input></form>"
    ),
    "named": (
        '<form><div class="page has-sidebar"><div id="masthead">{other}</div><div class="cookie">'
        '{legal}</div><div class="post-{n}"><div class="post-header"><h1>{title}</h1></div>'
        '<div class="text">{first}{rest}</div></div><div class="sidebar">{long}</div></div></form>'
    ),
    "nested": (
        '<form><div>{other}</div><article class="no-ads"><h2>{title}</h2>{first}{rest}'
        "<article>{long}</article></article></form>"
    ),
    "site-name": (
        "<div><h1>Site</h1></div><div>{legal}</div><article><h2>{title}</h2>{first}{rest}</article>"
    ),
    "headline": "<div>{other}</div><div><h1>{title}</h1>{first}{rest}</div><div>{other}</div>",
}
UNLABELED_TEMPLATES = {
    "opaque": (
        '<div class="c1"><h1>Site</h1>'
        + MENU_HTML
        + '</div><div class="c2"><h1>{title}</h1>'
        '<div class="c3">{first}</div><div class="c4">Subscribe today and save {n} percent</div>'
        '<div class="c3">{rest}</div><div class="c5"><div>{other}</div></div></div>'
        '<div class="c6">{legal}</div>'
    ),
    "bare": (
        "<div>"
        + MENU_HTML
        + "</div><div>{legal}</div><div><h1>{title}</h1>{first}{rest}</div>"
        "<div>All rights reserved, page {n}</div>"
    ),
    "table": (
        "<table><tr><td>Welcome to the site<tr><td>"
        + MENU_HTML
        + "<td><h1>{title}</h1>{first}{rest}"
        "<tr><td>{legal}</table>"
    ),
}


def site(templates, pages_per_host):
    """Return page rows for one host per template, and the expected article text by page ID."""
    rows, articles = [], {}
    for host, template in templates.items():
        for _ in range(pages_per_host):
            page_id = len(rows)
            title, first, *rest = [
                generate_text(9 * page_id + k, 40 if k else 5)
                for k in range(3 + page_id % 3)
            ]
            page_html = template.format(
                n=page_id,
                title=title,
                first=f"<p>{first}</p>",
                rest="".join(f"<p>{paragraph}" for paragraph in rest),
                other=generate_text(f"other {page_id}", 12),
                long=generate_text(f"long {page_id}", 400),
                legal=generate_text("legal", 400),
            )
            rows.append((page_id, f"https://{host}.example.com/{page_id}", page_html))
            articles[page_id] = "\n".join([title, first, *rest])
    return rows, articles


def extract_page_texts(spark, rows, pruning=PruningConfig()):
    extracted_df = extract_main_text(table(spark, rows, PAGE_SCHEMA), pruning)
    return {row.page_id: row.text for row in extracted_df.collect()}


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a<b>b</b>\n c &amp;&nbsp;d &#233;&lt;p&gt;<p> e<br/>f ",
            ["ab c & d é<p>", "e", "f"],
        ),
        ('<script>x="</p>"</SCRIPT><title>t</title>a<!-- <p>b -->c<style>', ["ac"]),
        ('<p title="a>b">1 < 2</div></span></p><p hidden>x</p><p', ["1 < 2"]),
        (
            'a<span style="display: none">b<span>c</span>d</span>e<button>Go</button>',
            ["ae"],
        ),
        ("<svg/><svg><text>x</text></svg>a<!-- never closed <p>b", ["a"]),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, ["deep"]),
        ("&#" + "9" * 5_000, ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=["inline", "raw", "stray", "hidden", "open", "deep", "reference"],
)
def test_parses_text_blocks_from_edge_case_markup(markup, blocks):
    assert [text for _, text in PageTree(markup).blocks] == blocks


def test_style_tree_computes_expected_entropies(spark):
    occurrences = (
        [(1, 0, [(7, 10)])] * 4
        + [(2, n, [(n, 10)]) for n in range(4)]
        + [(4, 0, [(7, 10)])]
    )
    occurrences += [(3, n // 3, [(n // 2, 10)]) for n in range(4)]
    schema = "node long, style long, features array<struct<feature: long, weight: int>>"
    skewed_entropy = -(0.75 * math.log(0.75, 4) + 0.25 * math.log(0.25, 4))
    assert to_sorted_tuples(
        build_style_tree(spark.createDataFrame(occurrences, schema))
    ) == [
        (1, 1, 0, 0),
        (2, 4, 1, 1),
        (3, 2, pytest.approx(skewed_entropy), 0.5),
        (4, 1, 1, 1),
    ]


def test_entropy_alone_removes_boilerplate_longer_than_article(spark):
    rows, articles = site(UNLABELED_TEMPLATES, 9)
    assert (
        extract_page_texts(spark, rows, PruningConfig(trust_markup=False)) == articles
    )


@pytest.mark.parametrize("count", [1, 6])
def test_removes_labeled_boilerplate_that_varies_across_pages(spark, count):
    rows, articles = site(LABELED_TEMPLATES, count)
    assert extract_page_texts(spark, rows) == articles


def test_duplicated_article_is_not_treated_as_boilerplate(spark):
    rows, articles = site(UNLABELED_TEMPLATES, 4)
    duplicates = [(100 + n, *rows[5][1:]) for n in range(60)]
    assert extract_page_texts(spark, rows + duplicates) == articles | {
        row[0]: articles[5] for row in duplicates
    }


def test_query_extracts_article_text_from_sample(spark, larger_sample_dir):
    expected = []
    for page in read_rows(larger_sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_sorted_tuples(
        queries.page_texts(spark, larger_sample_dir)
    ) == to_sorted_tuples(expected)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    cases = [
        (1, "http://a.example/1", None, ""),
        (2, "http://a.example/2", "", ""),
        (3, "http://a.example/3", "<nav>only a menu</nav>", ""),
        (4, None, "plain  text", "plain text"),
        (4, None, "plain  text", "plain text"),
        (None, "::", f"<p>{long_text}", long_text),
        (None, None, None, ""),
    ]
    pages_df = with_conflicting_columns(table(spark, cases, PAGE_SCHEMA))
    assert to_sorted_tuples(extract_main_text(pages_df)) == to_sorted_tuples(
        [(id_, url, text) for id_, url, _, text in cases]
    )
    assert extract_page_texts(spark, []) == {}
