"""Tests for main text extraction and cross-page site template removal. All pages are synthetic."""

import pytest

from cotaste.llm.html_extraction import extract_main_text
from cotaste.llm.html_page import Page
from tests.llm.support import with_conflicting_columns
from tests.support import create_df, collect_sorted

PAGES_SCHEMA = "page_id bigint, url string, html string"
HTML_WITH_BOILERPLATE = """<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><script>x="</p>"</script>
<body class="has-sidebar"><header>Site</header><nav><a>Home</a></nav><div id="cookieNotice">Accept</div>
<form><div class="with-sidebar"><article><header><h1>Title</h1></header><p>One<div class="ad-slot">Buy</div><p>Two
<form><label>Mail</label></form><section class="comments"><article>First!</article></section></article>
<aside><article>Teaser</article></aside></div></form><!-- note --><footer>&copy;</footer>"""


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        (HTML_WITH_BOILERPLATE, "Title One Two"),
        ("bare &amp; plain&#33; &lt;p&gt; 1 < 2", "bare & plain! <p> 1 < 2"),
        (
            "<p>un<b>bro</b>ken \n\t line<br>next<p><b>open<p>3rd</b> part</i></p>",
            "unbroken line next open 3rd part",
        ),
        ("<b>x<div>in</b>side</div>y", "x inside y"),
        (
            "<ul><li class=ad>no<li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table>",
            "one two a b c",
        ),
        (
            "<div>outside</div><main>a<script>b</script>c<svg><text>d</text></svg><p hidden>e</p>f</main>",
            "ac f",
        ),
        (
            "<header>Site</header><div><a>x</a> <a>y</a> <a>z</a></div><p>See <a>this</a>.</p>",
            "See this.",
        ),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deep"),
        pytest.param("<p>word" * 30_000, " ".join(["word"] * 30_000), id="long"),
    ],
)
def test_extracts_main_text_from_single_page(html, text):
    assert Page(html).main_text() == text


def test_removes_host_boilerplate_but_keeps_duplicate_pages_and_quotes(
    spark, either_size
):
    def build_div_page(number):
        return f'<div data-n="{number}"><p>Best site in town</p></div><div><p>Story {number}</p><p>Call us</p></div>'

    def build_article_page(number):
        return f"<article><p>Story {number}</p>{'<p>A saying</p>' * (number % 2)}<div>Like this</div></article>"

    cases = [
        (f"https://me@A.example:80/{number}", build_div_page(number), f"Story {number}")
        for number in range(12)
    ]
    cases += [
        (
            f"http://b.example/{n}",
            build_article_page(n),
            f"Story {n}{' A saying' * (n % 2)}",
        )
        for n in range(12)
    ]
    full_text = "Best site in town Story 0 Call us"
    cases += [("http://copies.example/", build_div_page(0), full_text)] * 8
    cases += [
        (None, build_div_page(0), full_text),
        ("no host", build_div_page(0), full_text),
        ("http://a.example", None, ""),
    ]
    rows = [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)]
    pages_df = with_conflicting_columns(
        create_df(spark, [*rows, rows[0], (None, *rows[0][1:])], PAGES_SCHEMA)
    )
    expected = [(page_id, text, "theirs") for page_id, (_, _, text) in enumerate(cases)]
    assert (
        collect_sorted(extract_main_text(pages_df).select("page_id", "text", "row"))
        == expected
    )


def test_removes_non_semantic_footer_from_each_layout_of_large_host(spark):
    cases = [
        (
            f"<div><p>Story {n}</p></div><div>Desk {n % 4}, Main Street</div>",
            f"Story {n}",
        )
        for n in range(200)
    ]
    cases += [
        (f"<article><p>Tale {n}</p><p>A saying</p></article>", f"Tale {n} A saying")
        for n in range(60)
    ]
    cases += [
        (f"<p>Note {n}</p><p>A rarer quote</p>", f"Note {n} A rarer quote")
        for n in range(49)
    ] * 2
    pages_df = create_df(
        spark,
        [
            (page_id, "http://a.example/", html)
            for page_id, (html, _) in enumerate(cases)
        ],
        PAGES_SCHEMA,
    )
    assert collect_sorted(
        extract_main_text(pages_df).select("page_id", "text")
    ) == list(enumerate(text for _, text in cases))


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(extract_main_text(create_df(spark, [], PAGES_SCHEMA))) == []
