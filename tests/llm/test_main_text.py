"""All pages here are made up for the tests."""

import html
import re

import pyarrow.parquet as pq
import pytest

from candlehouse.llm.main_text import BlockLabel, extract_main_text, main_text
from candlehouse.llm.queries import page_texts
from tests.llm.corpus import (
    collect_by_id,
    generate_text,
    table,
    with_conflicting_columns,
)

ONE = generate_text(1, 60)
TWO = generate_text(2, 70)
NOTICE = generate_text(3, 45)
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{word}">{word}</a>' for word in ("Home", "News", "About us")
    )
    + "</ul>"
)
RUSSIAN = [
    generate_text(
        seed, 40, "река дом камень и не зелёный свет идти думать под дорога".split()
    )
    for seed in range(2)
]


def extract_expected_article(page):
    article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    parts = (
        html.unescape(re.sub("<[^>]*>", "", part))
        for part in re.split("</?(?:p|h1)>", article)
    )
    return "\n".join(filter(None, (" ".join(part.split()) for part in parts)))


def measure_accuracy_without_markup_hints(data_root):
    pages = pq.read_table(data_root / "sf0.01" / "pages.parquet")["html"].to_pylist()
    unnamed = (re.sub(r' (?:class|id|role)="[^"]*"', "", page) for page in pages)
    neutral = (
        re.sub(
            "<(/?)(?:article|aside|footer|header|main|nav|section)>", r"<\1div>", page
        )
        for page in unnamed
    )
    return sum(
        main_text(plain) == extract_expected_article(page)
        for plain, page in zip(neutral, pages)
    ) / len(pages)


def test_the_two_passes_find_articles_without_telling_markup(data_root):
    assert measure_accuracy_without_markup_hints(data_root) >= 0.9


@pytest.mark.parametrize(
    ("name", "stand_in"),
    [
        (
            "_judge_alone",
            lambda blocks, _: [(block, BlockLabel.GOOD) for block in blocks],
        ),
        (
            "_judge_by_neighbours",
            lambda judged: [label is BlockLabel.GOOD for _, label in judged],
        ),
    ],
)
def test_neither_pass_can_be_spared(data_root, monkeypatch, name, stand_in):
    monkeypatch.setattr(f"candlehouse.llm.main_text.{name}", stand_in)
    assert measure_accuracy_without_markup_hints(data_root) < 0.5


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            f"<nav>{NAV_LINKS_HTML}</nav><article><h1>Title</h1><p>{ONE}<p>Yes.</article><footer>{NOTICE}",
            ["Title", ONE, "Yes."],
        ),
        ("<div class=ad>Buy</div><article><p>Tiny.</p></article>", ["Tiny."]),
        (
            f"{NAV_LINKS_HTML}<div><h2>Title</h2><p>{ONE}<p>Yes.<p>{TWO}</div>{NAV_LINKS_HTML}<p>(c) Us",
            ["Title", ONE, "Yes.", TWO],
        ),
        (
            f"{NAV_LINKS_HTML}<p>Between menus</p>{NAV_LINKS_HTML}<div><p>{ONE}<p>The end.</div><div>Log in</div>",
            [ONE, "The end."],
        ),
        (
            f"<div id='cookie-bar'>{NOTICE}</div><p>{ONE}<section class=comments><article>{TWO}</article>",
            [ONE],
        ),
        (
            f"<div>{NOTICE}</div><main><p>{ONE}</p><aside>{TWO}</aside><p>So.</p><form>{TWO}</form></main>",
            [ONE, "So."],
        ),
        (
            f"<header><h1>Site</h1></header><article><header><h1>Title</h1><p>By me</header>{ONE}",
            ["Title", ONE],
        ),
        (
            f"<body class=has-sidebar><div class='with-sidebar'><p>{ONE}</p><p>{'lorem ipsum ' * 30}</p>",
            [ONE],
        ),
        (f"<article><p>{ONE}</p>{NAV_LINKS_HTML}<p hidden>{TWO}</p></article>", [ONE]),
        (
            "<article>a&amp;b &lt;p&gt;\n &#233;&nbsp;<b>c</b>d<br>e<br> <br>f < g",
            ["a&b <p> é cd e", "f < g"],
        ),
        (
            '<script>x="</p><article>no"</script><!-- <article>no --><ARTICLE title="a>b">yes<style>p{',
            ["yes"],
        ),
        (
            f"{NAV_LINKS_HTML}<div><div>{RUSSIAN[0]}</div><div>{RUSSIAN[1]}</div></div><footer>{NOTICE}",
            RUSSIAN,
        ),
        (
            f"<article>{ONE}<section id=related-work><h2>Related work</h2><p>{TWO}",
            [ONE, "Related work", TWO],
        ),
        (
            f"<article>{ONE}<div class=related-teasers><h2>More</h2><p>Read on</div>{TWO}",
            [ONE, TWO],
        ),
        (f"<article>{ONE}<div class='thread comment-list'><p>{TWO}", [ONE]),
        (
            f"<div>{NOTICE}</div><form><article><p>{ONE}<p>Yes.</article></form>",
            [ONE, "Yes."],
        ),
        (
            f"<article><script src=/js/>var x=1;</script>{ONE}<svg/> <span class=ad>Buy</span>",
            [ONE],
        ),
        (
            f"<h2>Title</h2><p>{ONE}<div><h2>3 Comments</h2><h3>Kim</h3><p>{TWO}</div>",
            ["Title", ONE],
        ),
        (
            f"<article><h1>Title</h1>Tiny.</article>{f'<div>{NOTICE}</div>' * 50}",
            ["Title", "Tiny."],
        ),
        (f"<div><p>{ONE}</div>{NAV_LINKS_HTML}<article>Teaser</article>", [ONE]),
        (
            f"<div>{NOTICE}</div><div><p>Lead<h1>Title</h1><p>{ONE}</div><div>© {TWO}</div>",
            ["Lead", "Title", ONE],
        ),
        ("<div>" * 50_000 + ONE + "</span>" * 50_000, [ONE]),
        ("<<<a href='" * 20_000, []),
    ],
    ids=lambda value: "page" if isinstance(value, str) else "blocks",
)
def test_blocks_are_kept_or_dropped(page, blocks):
    assert main_text(page) == "\n".join(blocks)


@pytest.mark.parametrize(
    "wrapper",
    ["form", "div class=content-sidebar-wrap", "form><div class='layout sidebar-left'"],
)
def test_a_wrapper_that_looks_like_furniture_does_not_hide_the_article(wrapper):
    banner = "<div class=banner><h1>Site</h1></div>"
    aside = f"<div class=sidebar><p>{NOTICE}</div>"
    page = f"{banner}<{wrapper}><nav>{NAV_LINKS_HTML}</nav><h1><b>Title</b></h1><p>{ONE}</p>{aside}<form>{TWO}</form>"
    assert main_text(page) == f"Title\n{ONE}"


@pytest.mark.parametrize(
    "page",
    [
        f"<article></article><section class=comments><h2>Comments</h2><article>{ONE}</article>",
        f"<form><p>{NOTICE}</form>",
        f"<form><aside><h1>More</h1><p>{ONE}</aside></form>",
        "<div class=banner><h1>Site</h1><p>All the news</div>",
    ],
    ids=["comments", "form", "aside", "banner"],
)
def test_a_page_of_furniture_alone_stays_empty(page):
    assert main_text(page) == ""


def test_references_of_any_length_are_decoded():
    assert (
        main_text(f"<article>a&#{'9' * 5000};b&#{'0' * 5000}233;c&#x{'f' * 5000};")
        == "a\ufffdb\xe9c\ufffd"
    )


def test_odd_rows(spark):
    long = "<article>" + f"<p>{ONE}" * 5000
    rows = [(0, None), (1, ""), (2, long), (3, "<main>😀é"), (None, "<main>😀é")]
    pages = with_conflicting_columns(
        table(spark, rows, "page_id long, html string")
    ).selectExpr("*", "1 AS text")
    found = {
        key: (row.text, row.n_chars)
        for key, row in collect_by_id(extract_main_text(pages), "page_id").items()
    }
    whole = "\n".join([ONE] * 5000)
    assert found == {
        0: ("", 0),
        1: ("", 0),
        2: (whole, len(whole)),
        3: ("😀é", 2),
        None: ("😀é", 2),
    }
    assert extract_main_text(pages.limit(0)).collect() == []


def test_the_query_returns_the_articles_of_the_sample_pages(spark, data_root):
    found = collect_by_id(page_texts(spark, str(data_root / "sf0.01")), "page_id")
    for page in spark.read.parquet(
        str(data_root / "sf0.01" / "pages.parquet")
    ).collect():
        assert found[page.page_id].text == extract_expected_article(page.html)
