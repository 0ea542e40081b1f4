"""Tests for main-text extraction from HTML, using synthetic pages."""

import html
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from pricelake.llm.alignment import longest_common_subsequence
from pricelake.llm.extraction import extract_main_text, extract_main_lines
from pricelake.llm.html_lines import page_lines
from pricelake.llm.queries import page_texts
from tests.llm.corpus import with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def make_non_semantic_page(site, *article_lines):
    """Build a page of plain divs, with no markup distinguishing content from boilerplate."""
    lines = [
        *(f"Menu {number} of {site}" for number in range(29)),
        *article_lines,
        f"Write to {site}",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def extract_page_text(page, *neighbours):
    return " ".join(
        extract_main_lines(page_lines(page), map(page_lines, neighbours))[0]
    )


def test_page_diff_alone_extracts_articles_across_range_boundaries(spark):
    sites = [
        f"{host}.example/{section}" for host in "ab" for section in ("news", "shop")
    ]
    sites += [f"c.example/pair{number}" for number in range(20)]
    pages = [(site, n) for site in sites for n in range(2 if "pair" in site else 15)]
    make_article = "The story of page {}, a twentieth of its text".format
    rows = [
        (i, f"https://{s}/{n}", make_non_semantic_page(s, make_article(i)))
        for i, (s, n) in enumerate(pages)
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "text", "range", "address"
    )
    expected = [(i, url, make_article(i), 30) for i, url, _ in rows]
    assert sorted(extract_main_text(df).collect()) == expected


def test_page_diff_skips_duplicate_neighbour():
    page = make_non_semantic_page(
        "site", "A story long enough to outweigh its surroundings"
    )
    assert extract_page_text(
        page, page, make_non_semantic_page("site", "Other")
    ).startswith("A story")
    assert extract_page_text(page, page).startswith("Menu")


def test_keeps_shared_article_prose_and_removes_shared_widgets():
    make_page = "<article><p>{}</p><p>A line both have.</p><div>Pass it on</div></article>".format
    assert (
        extract_page_text(make_page("The first story."), make_page("Another."))
        == "The first story. A line both have."
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a<b>b</b> <i>c</i>\n\t d<br>e<p>f", "ab c d e f"),
        ("<p>&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute; &am", "<p> &amp; ééé &am"),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c -->text",
            "text",
        ),
        ("<nav><ul><li>a<li>b</nav>text<footer>f</footer><form><p>q</form>", "text"),
        (
            "<div class='x cookie-bar'>a</div><div id=userComments><p>b</div><p hidden>c</p>text",
            "text",
        ),
        ("<body class='sidebar'><div class='has-sidebar loaded'>text</div>", "text"),
        (
            "<header><h1>Site</h1></header><article><header><h1>Head</h1>by</header>text",
            "Head text",
        ),
        (
            "<p>teaser</p><main><p>one<aside>no</aside><p>two <span class=ad>no</span></main>",
            "one two",
        ),
        ("<![endif]></b></div>a < b<p", "a < b"),
        ("<div>" * 50_000 + "deep", "deep"),
    ],
    ids=range(10),
)
def test_extracts_text_from_markup_without_neighbours(page, expected):
    assert extract_page_text(page).removesuffix("<p") == expected


@pytest.mark.parametrize(
    "page",
    [
        "<form id=page><nav>m</nav><article><p>The story</p><form>Reply</form></article>Log in</form>",
        "<div class=content-sidebar-wrap><article>The story</article><p class=sidebar>s</div>",
        "<main><p>The story</p><div><article>Teaser</article></div></main>",
        "<main><div>Filed under a long list of topics</div><article>The story</article></main>",
        "<p>The story</p><div class=sidebar-content><article>A much longer teaser</article></div>",
    ],
    ids=["form", "columns", "teaser", "short story", "sidebar"],
)
def test_extracts_main_text_regardless_of_container(page):
    assert extract_page_text(page) == "The story"


def test_headings_and_code_are_not_treated_as_boilerplate():
    page = """<article><h2 id=related-work>Related work</h2><h3 class=section-header>Part</h3>
        <pre>x = 1 <span class="token comment"># one</span></pre>
        <h2 class=comments-title>3 replies</h2><p class=comment>First!</article>"""
    assert extract_page_text(page) == "Related work Part x = 1 # one"


@pytest.mark.parametrize("seed", range(60))
def test_longest_common_subsequence_is_valid_and_optimal(seed):
    rng = np.random.default_rng(seed)
    left, right = (rng.integers(0, 4, rng.integers(0, 25)) for _ in range(2))
    dp = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        dp[i + 1, j + 1] = max(
            dp[i, j] + (left[i] == right[j]), dp[i, j + 1], dp[i + 1, j]
        )
    positions = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert len(positions) == dp[-1, -1] and (np.diff(positions) > 0).all()
    assert all(item in right_iter for item in left[positions])


def test_returns_all_edge_case_rows(spark):
    rows = [
        (1, None, "<p>a<p>b"),
        (2, None, "<p>a<p>c"),
        (3, "::", None),
        (None, "http://h/\0é", ""),
    ]
    rows += [(4, "http://g/", "<p>same")] * 3 + [(5, "http://f", "<p>word" * 100_000)]
    actual = (
        extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA))
        .orderBy("page_id")
        .collect()
    )
    expected = [
        "",
        "a b",
        "a c",
        "",
        "same",
        "same",
        "same",
        " ".join(["word"] * 100_000),
    ]
    assert [row.text for row in actual] == expected
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []


def test_query_extracts_articles_from_sample_corpus(spark, corpus_dir):
    expected = []
    for page in (
        pq.read_table(f"{corpus_dir}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    rows = sorted(page_texts(spark, corpus_dir).collect())
    assert [row[:4] for row in rows] == expected
    assert any(row.shared_lines for row in rows)
