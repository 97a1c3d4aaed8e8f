"""Tests for main text extraction from HTML. All pages and hosts are synthetic."""

import math

import pytest

from rampwise.llm.page_trees import parse_page_tree
from rampwise.llm.style_tree import extract_main_text, merge_trees
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_column

PAGES_SCHEMA = "page_id long, url string, html string"


def make_sentence(seed: int, n_words: int = 12) -> str:
    return prose(seed, n_words, line_words=n_words)


def extract_texts(spark, pages: list[tuple], **options) -> list[str]:
    pages_df = spark.createDataFrame(
        [(i, *page) for i, page in enumerate(pages)], PAGES_SCHEMA
    )
    return collect_column(extract_main_text(pages_df, **options), "text", "page_id")


def trusted_text(html: str) -> str:
    nodes, blocks = parse_page_tree(html, "site")
    return " ".join(text for node_index, text in blocks if nodes[node_index][3] > 0.6)


def test_entropy_removes_boilerplate_without_markup_hints(spark, either_plan):
    pages, expected = [], []
    for site, n_pages in (("a.example", 60), ("b.example", 3)):
        for page_no in range(n_pages):
            seed = len(pages) * 10
            article = [make_sentence(seed + i) for i in range(2 + page_no % 4)]
            if page_no % 4 == 1:
                article.append("A sentence that many articles happen to share.")
            paragraphs = "".join(f"<p>{line}" for line in article)
            html = (
                f"<div class=q>Welcome to {site}</div><div><div id=k{page_no}>{paragraphs}</div>"
                f"<div class=z><p>{make_sentence(-1 - page_no % 2 * (n_pages > 9))}</p></div></div>Imprint"
            )
            pages.append((f"https://{'www.' * (page_no % 2)}{site}:80/{page_no}", html))
            expected.append(" ".join(article))
    pages.append(
        ("http://A.example/empty", "<div class=q>Welcome to a.example</div>Imprint")
    )
    # Boilerplate on one site can be the main content on another.
    pages.append(("http://c.example", "<div class=q>Welcome to a.example</div>"))
    assert extract_texts(spark, pages, use_markup=False) == [
        *expected,
        "",
        "Welcome to a.example",
    ]


def test_node_importances_match_hand_computed_values(spark):
    # Node 1 has unique text. Node 2 has two styles, one block on all four pages and one on two.
    rows = [("s", 1, 0, 1.0, [(page, 500)]) for page in range(4)]
    rows += [
        ("s", 2, page % 2, 1.0, [(7, 30), (8, 10)][: 1 + page % 2]) for page in range(4)
    ]
    schema = "site string, node long, style int, trust float, "
    schema += "features array<struct<digest int, chars int>>"
    nodes = merge_trees(spark.createDataFrame(rows, schema)).collect()
    content_importance = 1 - (30 * 1 + 10 * math.log(2, 4)) / 40
    assert_same_rows(nodes, [(1, 4, 1, 0.0, 1.0), (2, 4, 2, 0.5, content_importance)])


def test_preserves_text_of_duplicate_pages(spark):
    html = f"<div><h1>Title</h1></div><div><p>{make_sentence(1)}</p></div>"
    assert (
        extract_texts(spark, [("http://a.example", html)] * 5)
        == [f"Title {make_sentence(1)}"] * 5
    )


def test_markup_hints_remove_boilerplate_missed_by_entropy(spark):
    html = f"""<!DOCTYPE html><html><head><title>Tab</title><style>p {{}}</style>
        <script>var t = "</p>";</script><body class="has-sidebar">
        <header><h1>Site</h1></header><ul><li><a href=/>Home<li><a href=/x>More</a></ul>
        <div class="cookieNotice">We use cookies</div><!-- <p>remark</p> -->
        <form class="with-sidebar"><article><header><h1>Fish &amp; chips</h1></header>
        <p><b>Un<i>split</i>&nbsp; &#233;t&#xE9;<br>next<p>{make_sentence(1)} <a href=/y>A link</a>.
        <div class="ad-slot">Buy</div><p hidden>Unseen</p><ul><li>One<li>Two</ul>
        <table><tr><td>a<td>b<tr><td>c</table>End
        <section id="comments"><article><p>First!</p></article></section></article>
        <aside>Other stories</aside><button>Send</button></form><footer>&copy; Us</footer>"""
    expected = (
        f"Fish & chips Unsplit été next {make_sentence(1)} A link. One Two a b c End"
    )
    assert extract_texts(spark, [("http://a.example", html)]) == [expected]


def test_article_inferred_from_title_continues_after_ad():
    html = f"""<div class=a>Today's offer</div>
        <div class=b><div><h1>Title</h1></div><p>{make_sentence(1)}</p></div>
        <div class=c><p>Another offer</p></div><div class=b><p>More.</p></div>
        <div class=d><div><p>A reader</p></div><div><p>Another reader</p></div></div>Imprint"""
    assert trusted_text(html) == f"Title {make_sentence(1)} More."


@pytest.mark.parametrize(
    "html, text",
    [
        ("plain &lt;text&gt;", "plain <text>"),
        ("</div></p>a<![if x]>b<![ c>d", "abd"),
        ("<b><p>a</b>b</p>c", "ab c"),
        ("<p>a<script>b", "a"),
        ("a&#" + "9" * 5000 + ";b", "a\ufffdb"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<div><a href=x>all</a> <a href=y>links</a></div><div>prose</div>", "prose"),
        ("<a href=x><div>card</a></div><div>prose</div>", "prose"),
    ],
    ids=range(8),
)
def test_handles_malformed_html(html, text):
    assert trusted_text(html) == text


def test_handles_edge_case_rows(spark):
    sentences = [make_sentence(seed) for seed in range(5000)]
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "not a url", "<p>a"),
        (4, "//x", "<nav>b</nav>"),
    ]
    rows += [
        (5, "http://long.example", "<p>".join(sentences)),
        (None, "not a url", "<p>a"),
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    )
    texts = ["", "", "a", "", " ".join(sentences), "a"]
    expected = [(*row[:2], text) for row, text in zip(rows, texts)]
    assert_same_rows(extracted_df.select("page_id", "url", "text").collect(), expected)
    assert_extra_columns_preserved(extracted_df)


def test_empty_input_returns_no_texts(spark):
    assert extract_texts(spark, []) == []
