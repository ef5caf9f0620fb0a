"""Tests for main content extraction based on site template detection and HTML markup."""

import itertools

import pytest

from tablewright.llm import html_extraction
from tablewright.llm.html_extraction import extract_main_text
from tablewright.llm.html_tree import parse_page
from tablewright.llm.page_layout import Layout
from tests.helpers import assert_rows


def build_non_semantic_page(*paragraphs):
    """Build a page with no semantic markup to distinguish the site template from the content."""
    story = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return f"<div class=a1><div>Welcome, friend</div><div>Open daily</div></div><div>{story}<div>Print me</div></div>"


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("plain 1 < 2 &amp; &#233;&nbsp;\n x &lt;p&gt;", ["plain 1 < 2 & é x <p>"]),
        (
            "<p>un<b>cut</b><br>line<P>next<ul><li>one<li>two</ul></i>end",
            ["uncut line", "next", "one", "two", "end"],
        ),
        (
            '<title>t</title><script>x="</p><p>no"</script><!-- <p>no --><p title="a>b">yes</p><style>',
            ["yes"],
        ),
        (
            "<p>a<button><div>no</div></button> b<svg/> c<span hidden>no</span><p style='display: none'>no",
            ["a b c"],
        ),
        (
            "<header>no</header><nav>no</nav><p>yes<aside>no</aside><form>no</form><footer>no",
            ["yes"],
        ),
        (
            "<p>no<article><header><h1>Title</h1></header><p>yes<div class=ad-slot>no</div></article>",
            ["Title", "yes"],
        ),
        (
            "<article>yes</article><section id=comments><article>no</article></section>",
            ["yes"],
        ),
        ("<div>no</div><main><p>yes<p><a href=/x>only a link</a></main>", ["yes"]),
        (
            "<div class=cookie-notice>no</div><div class=post-body>yes</div><div>no</div>",
            ["yes"],
        ),
        (
            "<form><div class=with-sidebar><h1>Title</h1><p>The long story</div></form>",
            ["Title", "The long story"],
        ),
        (
            "<article>no</article><article><h1>Title</h1>yes<article>no</article></article>",
            ["Title", "yes"],
        ),
        (
            "<table><tr><td>no<td><h1>Title</h1><p>The story</table><div id=userComments>no",
            ["Title", "The story"],
        ),
        (
            "<div class=entry-header><h1>A long title</h1></div><p>yes<p>too",
            ["A long title", "yes", "too"],
        ),
        (
            "<div class=has-sidebar><article><h2>Title</h2>yes</article><aside>no",
            ["Title", "yes"],
        ),
        (
            "<article><h1>Title</h1><p>yes<section id=side-effects><p>too</section></article>",
            ["Title", "yes", "too"],
        ),
        (
            "<h1>Title</h1><article class='post tag-cookies'><p>yes</article><div id=my-sidebar>no",
            ["Title", "yes"],
        ),
        (
            "<main><div id=cookies>yes</div><div class=cookies>no</div><div id=cookie-notice>no</div>",
            ["yes"],
        ),
        (
            "<article><p>yes<ins class=ad>Buy now</ins> <span class=comment>// too</span></article>",
            ["yes // too"],
        ),
        (
            "<article><h1>Title</h1>yes</article><section id=comments><h1>no</h1>A long reply",
            ["Title", "yes"],
        ),
        (
            "<article>yes</article><div class=latest-comments><article>no</article></div>",
            ["yes"],
        ),
        (f"<p>&#{'9' * 5000}; yes<a href='never closed", ["\ufffd yes"]),
        ("<div>" * 50_000 + "deep" + "</b>" * 50_000, ["deep"]),
    ],
    ids=itertools.count(),
)
def test_extracts_main_blocks_from_single_page(markup, blocks):
    page = parse_page(markup)
    assert [
        block.text for block, is_main in zip(page.blocks, Layout(page).main) if is_main
    ] == blocks


@pytest.mark.parametrize("joins", ["spark", "without_broadcasts"])
def test_template_includes_only_blocks_repeated_on_same_host(request, pages, joins):
    request.getfixturevalue(joins)
    stories = [
        [f"Story {n}", *(["A saying that a few share"] if n < 4 else [])]
        for n in range(10)
    ]
    same_host_rows = [
        (f"https://News.test/{n}", build_non_semantic_page(*story))
        for n, story in enumerate(stories)
    ]
    other_rows = [
        (url, build_non_semantic_page(f"Alone {n}"))
        for n, url in enumerate(["https://other.test/", *[None] * 5])
    ]
    expected = [("\n".join(story), 3) for story in stories]
    expected += [
        (f"Welcome, friend\nOpen daily\nAlone {n}\nPrint me", 0) for n in range(6)
    ]
    assert_rows(
        extract_main_text(pages(same_host_rows + other_rows)).select(
            "text", "n_template_blocks"
        ),
        expected,
    )


@pytest.mark.parametrize("keys_per_page", [False, True])
def test_removes_per_section_templates_on_large_host(pages, monkeypatch, keys_per_page):
    if keys_per_page:
        monkeypatch.setattr(html_extraction, "LARGE_TEMPLATE", 2)
    large_host_cases = {
        f"<div>Welcome to section {n % 3}</div><p>Story {n}": (f"Story {n}", 1)
        for n in range(300)
    }
    large_host_cases |= {
        f"<div>A saying</div><p>Note {n}": (f"A saying\nNote {n}", 0) for n in range(99)
    }
    large_host_cases |= {
        f"<article><p>Often said<p>Essay {n}</article>": (f"Often said\nEssay {n}", 0)
        for n in range(100)
    }
    small_host_cases = {
        f"<div>Open daily</div><p>Offer {n}": (f"Offer {n}", 1) for n in range(4)
    }
    pages_df = pages(
        [
            *(("http://a.test/", body) for body in large_host_cases),
            *(("http://b.test/", body) for body in small_host_cases),
        ]
    )
    assert_rows(
        extract_main_text(pages_df).select("text", "n_template_blocks"),
        [*large_host_cases.values(), *small_host_cases.values()],
    )


def test_keeps_frequent_article_paragraph_unless_on_every_page(pages):
    bodies = [f"<p>Story {n}" + "<p>Often said" * (n < 7) for n in range(10)]
    pages_df = pages(
        ("http://a.test/", f"<article>{body}<p>Tell a friend</article>")
        for body in bodies
    )
    expected = [(body.replace("<p>", " ").strip(),) for body in bodies]
    assert_rows(extract_main_text(pages_df, separator=" ").select("text"), expected)


def test_handles_duplicates_nulls_long_page_and_column_name_collisions(table):
    duplicates = [
        ("http://a.test/", f"<nav>{n}</nav><article>Same story</article>", "x", n)
        for n in (0, 0, 1, 2, 3, 4)
    ]
    edge_cases = [
        ("http://a.test/", None, "x", 5),
        (None, "", None, 6),
        ("http://b.test/", "<p>word" * 100_000, "x", 7),
    ]
    extracted = extract_main_text(
        table(
            "url string, html string, text string, _host int", duplicates + edge_cases
        )
    )
    expected = [
        *(("Same story", row[3]) for row in duplicates),
        ("", 5),
        ("", 6),
        ("\n".join(["word"] * 100_000), 7),
    ]
    assert_rows(extracted.select("text", "_host"), expected)


def test_handles_empty_input(pages):
    assert extract_main_text(pages([])).collect() == []
