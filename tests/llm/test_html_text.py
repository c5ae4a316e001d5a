"""Tests for main-text extraction. The pages defined here, including malformed ones, are synthetic."""

import html
import math
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from subledger.llm import html_text
from subledger.llm.html_text import extract_main_text, html_to_main_text
from subledger.llm.queries import page_texts
from subledger.llm.tables import SCHEMAS
from tests.llm.corpus import generate_text, read_stored_rows
from tests.tables import row_multiset, collect_by_key

ONE, TWO, THREE = (generate_text(60, seed) for seed in range(3))
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
PARAGRAPHS = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
TEXTS = [ONE, TWO, THREE]
SOURCES = "".join(f'<li><a href="/{n}">Source {n}</a>' for n in range(3))
REPLIES = "".join(
    f"<div><b>Reader {n}</b><p>{generate_text(80, 10 + n)}</p></div>" for n in range(9)
)


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        return text, len(text)

    assert collect_by_key(
        page_texts(spark, sample_dir), "page_id", "text", "n_chars"
    ) == {
        row["page_id"]: extract_article(row["html"])
        for row in read_stored_rows(sample_dir, "pages")
    }


def test_text_density_finds_content_without_semantic_markup():
    page = f"""<div><div>My site</div>{MENU}</div>
        <div><div><h2>Title</h2><p>{ONE}<p>Short.<p>{TWO} <a href=x>a link</a></div>
             <div><b>Popular</b>{MENU}</div></div>
        <div>(c) <a href=/>Home</a> <i>2024</i></div>"""
    assert html_to_main_text(page) == f"Title\n\n{ONE}\n\nShort.\n\n{TWO} a link"


def test_keeps_second_subtree_as_dense_as_body():
    page = f"<div>{MENU}<div><p>{ONE}<p>{TWO}<p>{THREE}</div></div><div><p>{ONE}<p>End.</div><div>{MENU}</div>"
    assert html_to_main_text(page) == "\n\n".join([ONE, TWO, THREE, ONE, "End."])


@pytest.mark.parametrize("landmark", ["article", "main"])
def test_keeps_dense_sibling_of_landmark(landmark):
    page = f"""<div><div>My site</div>{MENU}</div><{landmark}><h1>Title</h1><p>Lead.</{landmark}>
        <div><p>{ONE}<p>{TWO}<p>{THREE}</div><div>(c) <a href=/>Home</a> <i>2024</i></div>"""
    assert html_to_main_text(page) == "\n\n".join(["Title", "Lead.", ONE, TWO, THREE])


def test_removes_marked_boilerplate_even_when_longer_than_article():
    page = f"""<body class="has-sidebar"><header><h1>Site</h1></header><div id="cookie-notice"><p>{ONE}</div>
        <form><div class="content-sidebar-wrap"><article><header><h1>Title</h1></header><p>First.</p>
          <div class="adSlot">{ONE}</div><p hidden>Hidden</p><pre>a  <span class="comment"># b</span></pre>{MENU}
          <h2 id="related-work">Related work</h2><form><p>{TWO}<input></form><footer>Share</footer>
          <section class="comments"><article><p>{TWO}<p>{THREE}</article></section>
        </article><aside><p>{THREE}</aside></div></form><div>{ONE}</div>"""
    assert (
        html_to_main_text(page) == f"Title\n\nFirst.\n\na # b\n\nRelated work\n\n{ONE}"
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            f'<main><article class="post category-social"><h2>Title</h2>{PARAGRAPHS}</article></main>',
            ["Title", *TEXTS],
        ),
        (
            f'<main><article class="sponsored"><h2>Title</h2>{PARAGRAPHS}</article></main>',
            ["Title", *TEXTS],
        ),
        (
            f'<div class="content-sidebar-wrap"><div>{PARAGRAPHS}</div><div class="sidebar"><p>{ONE}</div></div>',
            TEXTS,
        ),
        (f'<div class="sidebar-wrap">{PARAGRAPHS}</div>', TEXTS),
        (f'<div class="post social">{ONE}</div>', [ONE]),
        (f"<form><header>Site</header><div>{PARAGRAPHS}</div></form>", TEXTS),
        (
            f'<article>{PARAGRAPHS}<section id="related-work"><p>Others.</section></article>',
            [*TEXTS, "Others."],
        ),
        (
            f'<div>{PARAGRAPHS}<section id="related-work"><p>Others.</section></div>',
            [*TEXTS, "Others."],
        ),
        (
            f'<article>{PARAGRAPHS}<table><tr class="header"><th>Age<tr><td>7</table></article>',
            [*TEXTS, "Age", "7"],
        ),
        (
            f'<article><header class="entry-header"><h2>Title</h2></header>{PARAGRAPHS}</article>',
            ["Title", *TEXTS],
        ),
        (
            f"<main><h1>Title</h1><p>Lead.<div>{PARAGRAPHS}</div><p>End.</main>",
            ["Title", "Lead.", *TEXTS, "End."],
        ),
        (
            f"<div><h1>Title</h1><p>Lead.<div>{PARAGRAPHS}</div><p>End.</div>",
            ["Title", "Lead.", *TEXTS, "End."],
        ),
        (
            f"<article>{PARAGRAPHS}<ul>{SOURCES}</ul></article>",
            [*TEXTS, "Source 0", "Source 1", "Source 2"],
        ),
        (
            f'<article>{PARAGRAPHS}</article><div class="responses"><p>{TWO}<p>{ONE}</div>',
            TEXTS,
        ),
        (
            f"<main><article>{PARAGRAPHS}</article><div><h3>Nine thoughts</h3>{REPLIES}</div></main>",
            TEXTS,
        ),
        (f'<div>{PARAGRAPHS}</div><div id="comments">{REPLIES}</div>', TEXTS),
        (
            f'<div>{PARAGRAPHS}</div><div id="comments">{REPLIES.replace("div", "article")}</div>',
            TEXTS,
        ),
        (f'<article><p>{ONE} <span class="advert">Buy now!</span></article>', [ONE]),
        ('<div class="cookie-notice">We use cookies.</div>', []),
    ],
    ids=lambda value: str(len(value)),
)
def test_extracts_exact_content_across_class_names_and_layouts(markup, blocks):
    assert html_to_main_text(
        f"<nav>{MENU}</nav>{markup}<footer>(c) 2024</footer>"
    ) == "\n\n".join(blocks)


def test_density_and_selection_match_recursive_reference_on_random_trees():
    rng = random.Random(1)

    def generate_tree(depth):
        if not depth or rng.random() < 0.3:
            return rng.choice(["a", "div"]), rng.randint(1, 10 ** rng.randint(1, 4)), []
        return (
            "div",
            rng.choice([0, rng.randrange(50)]),
            [generate_tree(depth - 1) for _ in range(rng.randint(2, 4))],
        )

    def render_html(tag, n_chars, children):
        return f"<{tag}>{'x' * n_chars}{''.join(render_html(*child) for child in children)}</{tag}>"

    def flatten_tree(node):
        return [
            node,
            *(descendant for child in node[2] for descendant in flatten_tree(child)),
        ]

    def count_chars(node, tags=("a", "div", "body")):
        return sum(n_chars for tag, n_chars, _ in flatten_tree(node) if tag in tags)

    def compute_density(node):
        descendants = flatten_tree(node)[1:]
        n_chars = count_chars(node)
        link_chars = count_chars(node, "a")
        n_tags = len(descendants) or 1
        n_links = sum(tag == "a" for tag, _, _ in descendants) or 1
        base = math.log(
            n_chars / (n_chars - link_chars or 1) * (link_chars or 1)
            + count_chars(body, "a") / count_chars(body) * n_chars
            + math.e
        )
        return (
            n_chars
            / n_tags
            * math.log(n_chars / (link_chars or 1) * n_tags / n_links, base)
        )

    def filter_blocks(nodes):
        return [node for node in nodes if node[0] != "a"]

    def find_densest(node):
        return max(
            filter_blocks(flatten_tree(node)),
            key=lambda block: sum(map(compute_density, filter_blocks(block[2]))),
        )

    def select_root_ids(node, threshold):
        dense_children = (
            child
            for child in filter_blocks(node[2])
            if compute_density(child) >= threshold
        )
        return {id(find_densest(node))}.union(
            *(select_root_ids(child, threshold) for child in dense_children)
        )

    for _ in range(100):
        body = ("body", 0, [generate_tree(3) for _ in range(3)])
        nodes, (elements, runs), densest = (
            flatten_tree(body),
            html_text._parse_html(render_html(*body)),
            find_densest(body),
        )
        html_text._compute_text_density(elements, runs)
        assert [element.density for element in elements] == pytest.approx(
            list(map(compute_density, nodes))
        )
        threshold = min(
            compute_density(node)
            for node in nodes
            if any(descendant is densest for descendant in flatten_tree(node))
        )
        roots = html_text._find_dense_roots(elements, elements[0])
        assert {
            id(node) for node, element in zip(nodes, elements) if element in roots
        } == select_root_ids(body, threshold)


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a &amp;lt; &#233;&#x4e2d; &copy AT&T</p>", "a &lt; é中 © AT&T"),
        ("<P>un<B>bro</b>ken<br>\n line</P>", "unbroken line"),
        (
            "<p title='a > b'>1 < 2<script>x = '</p><p>no'</script><!-- <p>no --> ok",
            "1 < 2 ok",
        ),
        ("<article><p><b>a<p>b</b>c</i></article>", "a\n\nbc"),
        (
            "<article>a<table><tr><td>b<td>c<tr><td>d</table>e<ol><li>f<li>g</ol></article>",
            "\n\n".join("abcdefg"),
        ),
        ("<p>a<svg/>b<svg><text>no</text></svg><style>p {", "ab"),
        ("plain text", "plain text"),
        (f"<title>No content</title><nav>{MENU}</nav>", ""),
    ],
)
def test_parses_markup_leniently(markup, text):
    assert html_to_main_text(markup) == text


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "</p>", "<a x='", "<li><ul>", "<h1><article>"]
)
def test_handles_pathological_markup_without_recursion_or_quadratic_time(opening):
    assert html_to_main_text(opening * 40_000 + "><p>deep").endswith("deep")


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *(
                    f"<{slash}{tag}>"
                    for slash in ("", "/")
                    for tag in "p a b li td tr div nav svg main article h1 form".split()
                ),
                "text",
                " ",
                "<",
                ">",
                "&#",
                "<!--",
                "<script>",
                "<div class=ad>",
                "<hr>",
                "&#" + "9" * 5000,
            ]
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(parts):
    assert all(
        block == " ".join(block.split())
        for block in html_to_main_text("".join(parts)).split("\n\n")
    )


def test_handles_nulls_duplicates_long_pages_column_collisions_and_empty_input(spark):
    rows = [
        (None, None, None),
        (1, "u", ""),
        *[(2, "u", "<p>twice")] * 2,
        (3, "u", f"<p>{ONE}" * 5000),
    ]
    pages = (
        spark.createDataFrame(rows, SCHEMAS["pages"])
        .coalesce(1)
        .withColumn("text", lit(7))
    )
    assert row_multiset(extract_main_text(pages), "page_id", "text") == Counter(
        [
            (None, ""),
            (1, ""),
            (2, "twice"),
            (2, "twice"),
            (3, "\n\n".join([ONE] * 5000)),
        ]
    )
    assert extract_main_text(pages.limit(0)).isEmpty()
