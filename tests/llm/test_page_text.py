"""Tests for main text extraction from web pages. All pages and sites are synthetic."""

import html
import re
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from roomtally.llm import queries
from roomtally.llm.alignment import find_common_line_indices
from roomtally.llm.html_lines import LineRole, extract_page_lines
from roomtally.llm.page_text import extract_main_text
from tests.llm.corpus import (
    count_exchanges,
    generate_text,
    create_df,
    with_conflicting_columns,
)
from tests.support import (
    LARGE_DATA_CONF,
    bag,
    get_partition_sizes,
    read_table,
    rows,
    settings,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"


def build_non_semantic_page(template: object, *article_lines: str) -> str:
    """Build a page whose markup does not distinguish boilerplate from the article."""
    lines = [
        f"Welcome to {template}",
        "We use biscuits",
        *article_lines,
        f"Imprint of {template}",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


@pytest.mark.parametrize(
    "page, lines",
    [
        (
            "<p>a  \n b&nbsp;&amp;lt; &#233;&#x41;<P>c<b>d</b> e<br>f",
            ["a b &lt; éA", "cd e", "f"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        (
            "<nav>n</nav><header>h</header>a<aside>s</aside><form>f</form><footer>f",
            ["a"],
        ),
        (
            "<div class='top-ad'>x</div><div id=cookieBar>x</div><div class=read>a</div>",
            ["a"],
        ),
        (
            "<p>x<article><header><h1 id=menu>h</h1></header><p>a<footer>f</article>x",
            ["h", "a"],
        ),
        (
            "<article><p>a</article><div class=comments><article><p>Great!</article></div>",
            ["a"],
        ),
        ("<body class=sidebar><div class='has-sidebar'>a</div>", ["a"]),
        ("<form><p>x<main><p>a</main></form>", ["a"]),
        (
            "<ul><li class=share>x<li>a</ul><p hidden>x<p style='display: none'>x<p>b",
            ["a", "b"],
        ),
        (
            "<div><a href=/>Home</a> | <a href=/b>Blog</a></div><p>See <a href=/c>c",
            ["See c"],
        ),
        ("<h1><a href=/here>Title</a></h1><ul><li><a href=/>Home</a></ul>", ["Title"]),
        ("<table><tr><td class=menu>x<td>a<tr><td>b</table>", ["a", "b"]),
        (
            '<p title="a > b">1 < 2</p></div></p><![odd]><svg/>c<p class="cut',
            ["1 < 2", "c"],
        ),
        (f"&#{'9' * 5000};", ["\ufffd"]),
        ("<a " * 100_000, []),
        ("<div>" * 100_000 + "deep", ["deep"]),
    ],
    ids=range(16),
)
def test_parses_html_into_lines(page, lines):
    assert [
        line.text for line in extract_page_lines(page) if line.role != LineRole.AROUND
    ] == lines


@given(*[st.lists(st.sampled_from("abcd"), max_size=14)] * 2)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        matched = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1), matched)

    common_indices = sorted(find_common_line_indices(left, right))
    remaining = iter(right)
    assert len(common_indices) == lcs_length(0, 0)
    assert all(left[index] in remaining for index in common_indices)


def test_extracts_articles_from_sample_pages(spark, sample_tables):
    expected = {}
    for page in read_table(sample_tables, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert {
        row[0]: row[1:4] for row in rows(queries.page_texts(spark, sample_tables))
    } == expected


def test_removes_unmarked_boilerplate_regardless_of_partition_boundaries(spark):
    sections = [("big", n // 100) for n in range(600)] + [
        (f"h{n // 2}", 0) for n in range(200)
    ]
    pages = [
        (
            n,
            f"https://{host}.test/s{section}/{n}",
            build_non_semantic_page((host, section), generate_text(n, 20)),
        )
        for n, (host, section) in enumerate(sections)
    ]
    results = []
    for num_partitions in ("1", "16"):
        with settings(
            spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": num_partitions}
        ):
            extracted_df = extract_main_text(create_df(spark, PAGE_SCHEMA, pages))
            assert count_exchanges(extracted_df) == 1
            results.append(bag(extracted_df))
    assert results[0] == results[1]
    assert {row[0]: row[2] for row in results[0]} == {
        n: generate_text(n, 20) for n in range(800)
    }
    assert max(get_partition_sizes(extracted_df)) < 100


def test_edge_case_pages(spark):
    long_text = [f"line {n}" for n in range(50_000)]
    format_article = (
        "<article><p>{}<p>A quote in both<div>Tell your friends</div></article>".format
    )
    pages = [
        (1, "http://copies.test/a", build_non_semantic_page("x", "The story of a")),
        (
            2,
            "http://COPIES.test/a?print",
            build_non_semantic_page("x", "The story of a"),
        ),
        (3, None, build_non_semantic_page("x", "No address")),
        (4, "nowhere", build_non_semantic_page("x", "No host")),
        (5, "http://long.test/1", build_non_semantic_page("y", *long_text)),
        (
            6,
            "http://long.test/2",
            build_non_semantic_page("y", "Only a short note on this page"),
        ),
        (7, "http://marked.test/1", format_article("First")),
        (8, "http://marked.test/2", format_article("Second")),
        (None, "http://empty.test/", None),
        *[(9, "http://empty.test/", "")] * 2,
    ]
    format_full_text = "Welcome to x\nWe use biscuits\n{}\nImprint of x".format
    extracted_df = extract_main_text(
        with_conflicting_columns(create_df(spark, PAGE_SCHEMA, pages))
    )
    assert bag(extracted_df.select("page_id", "text", "partner_id")) == {
        (1, format_full_text("The story of a"), None): 1,
        (2, format_full_text("The story of a"), None): 1,
        (3, format_full_text("No address"), None): 1,
        (4, format_full_text("No host"), None): 1,
        (5, "\n".join(long_text), 6): 1,
        (6, "Only a short note on this page", 5): 1,
        (7, "First\nA quote in both", 8): 1,
        (8, "Second\nA quote in both", 7): 1,
        (None, "", None): 1,
        (9, "", None): 2,
    }


def test_lines_outside_article_tag_identify_boilerplate_on_unmarked_page(spark):
    pages = [
        (
            1,
            "http://mixed.test/1",
            build_non_semantic_page("z", "<article><p>A marked story</article>"),
        ),
        (
            2,
            "http://mixed.test/2",
            build_non_semantic_page("z", "A story without any markup"),
        ),
    ]
    extracted_df = extract_main_text(create_df(spark, PAGE_SCHEMA, pages))
    assert sorted(rows(extracted_df.select("page_id", "text", "deleted_lines"))) == [
        (1, "A marked story", 0),
        (2, "A story without any markup", 3),
    ]


def test_removes_boilerplate_from_all_duplicate_rows(spark):
    pages = [
        (
            n,
            f"http://thrice.test/{n}",
            build_non_semantic_page("z", generate_text(n, 20)),
        )
        for n in range(30)
    ]
    extracted_df = extract_main_text(create_df(spark, PAGE_SCHEMA, pages * 3))
    assert bag(extracted_df.select("page_id", "text")) == {
        (n, generate_text(n, 20)): 3 for n in range(30)
    }


def test_empty_input(spark):
    assert rows(extract_main_text(create_df(spark, PAGE_SCHEMA, []))) == []
