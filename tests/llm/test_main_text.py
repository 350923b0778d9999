"""Test main-text extraction on synthetic sites, with and without semantic markup."""

from functools import cache

import pytest

from duebook.llm.html_lines import Role, extract_text_lines
from duebook.llm.main_text import longest_common_subsequence, extract_main_text
from tests.comparison import assert_same_rows
from tests.llm.corpora import random_prose, table, with_clashing_columns


def make_plain_page(section, lines):
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    blocks = [
        "Welcome to the site",
        f"All about {section}",
        *lines,
        "Write to us",
        "© The site",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


def extract(spark, rows):
    pages = with_clashing_columns(table(spark, "page_id url html", rows).repartition(3))
    return extract_main_text(pages).select("page_id", "text").collect()


def test_alignment_is_longest_common_subsequence(rng):
    @cache
    def lcs_length(left, right):
        if not left or not right:
            return 0
        if left[0] == right[0]:
            return 1 + lcs_length(left[1:], right[1:])
        return max(lcs_length(left[1:], right), lcs_length(left, right[1:]))

    for _ in range(300):
        left, right = (
            tuple(rng.choices(range(5), k=rng.randrange(14))) for _ in range(2)
        )
        positions, right_iter = longest_common_subsequence(left, right), iter(right)
        assert positions == sorted(set(positions))
        assert all(left[position] in right_iter for position in positions)
        assert len(positions) == lcs_length(left, right)


def test_page_diff_removes_section_templates(spark, rng, at_either_size):
    articles = [[random_prose(rng, 20) for _ in range(3)] for _ in range(24)]
    articles[3] = articles[2]
    articles[7] = [*articles[6], "One more line"]
    articles[12] = []
    rows = []
    for n, lines in enumerate(articles):
        host = "a" if n < 20 else "b"
        section = "news" if n < 10 else "sport"
        rows.append(
            (
                n,
                f"https://{host}.test/{section}/{n:02d}",
                make_plain_page(section, lines),
            )
        )
    expected = [(n, "\n".join(lines)) for n, lines in enumerate(articles)]
    assert_same_rows(extract(spark, [*rows, rows[0]]), [*expected, expected[0]])


def test_duplicate_pages_are_diffed_against_nearest_distinct_page(
    spark, rng, at_either_size
):
    duplicate_text = random_prose(rng, 40)
    other_text = random_prose(rng, 40)
    articles = {
        **{
            f"http://a.test/1{suffix}": duplicate_text
            for suffix in ("", "?page=1", "?utm_source=x", "#top")
        },
        "http://a.test/2": other_text,
        "http://b.test/0": other_text,
        **{f"http://b.test/1/{n}": duplicate_text for n in range(20)},
    }
    rows = [
        (n, url, make_plain_page("news", [text]))
        for n, (url, text) in enumerate(articles.items())
    ]
    duplicate_only_rows = [
        (None, f"http://c.test/{n}", "<div>Write to us</div>") for n in range(3)
    ]
    expected = [*enumerate(articles.values()), *[(None, "Write to us")] * 3]
    assert_same_rows(extract(spark, rows + duplicate_only_rows), expected)


def test_keeps_shared_article_paragraphs_and_removes_nested_boilerplate(spark, rng):
    unique_texts = [random_prose(rng, 30) for _ in range(3)]
    template = (
        "<article><p>{}<p>Continued below.<div class=x7>Print this page</div></article>"
    )
    rows = [
        (n, f"http://a.test/{n}", template.format(text))
        for n, text in enumerate(unique_texts)
    ]
    expected = [(n, f"{text}\nContinued below.") for n, text in enumerate(unique_texts)]
    assert_same_rows(extract(spark, rows), expected)


def test_extracts_text_from_edge_case_pages(spark, rng):
    long_page_lines = [random_prose(rng, 6) for _ in range(20_000)]
    rows = [
        (0, "http://a.test/0", None),
        (1, "http://b.test/1", ""),
        (2, None, "<nav>Home</nav><p>Alone"),
        (None, "no scheme", "<p>Alone"),
        (4, "http://c.test/long", make_plain_page("news", long_page_lines)),
        (5, "http://c.test/short", make_plain_page("news", ["Brief"])),
    ]
    expected = [
        (0, ""),
        (1, ""),
        (2, "Alone"),
        (None, "Alone"),
        (4, "\n".join(long_page_lines)),
        (5, "Brief"),
    ]
    assert_same_rows(extract(spark, rows), expected)
    assert extract(spark, []) == []


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        (
            "<p>a <B>b</B>c\n d<br>e &amp;lt; &#233;&nbsp;</p></p>",
            ["a bc d", "e &lt; é"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c --><p>a",
            ["a"],
        ),
        ('<p title="1 > 0">a < b<p hidden>c<p style="display: none">d', ["a < b"]),
        (
            "<header>h</header><article><header><h1>a</h1></header>b<footer>f</footer>",
            ["a", "b"],
        ),
        (
            "<p>x<h1><i>a</i></h1><article>b<div id=userComments><article>c</div>",
            ["a", "b"],
        ),
        (
            "<div class='has-sidebar'><p>a<aside>b</aside><form>c</form><div class=ad>d</div>",
            ["a"],
        ),
        (
            "<ul><li><a href=/>Home</a> | <a href=/b>More</a><li>See <a href=/>a</a></ul>",
            ["See a"],
        ),
        ("<div class='page sidebar-left'><main><p>a</main><div>b</div></div>", ["a"]),
        ("<div>" * 5000 + "a" + "<a " * 5000, ["a"]),
    ],
    ids=range(9),
)
def test_filters_boilerplate_using_markup_only(page, lines):
    assert [
        line.text
        for line in extract_text_lines(page)
        if line.role is not Role.FURNITURE
    ] == lines
