"""Tests for main text extraction. All pages are synthetic."""

import random
import re
from collections import defaultdict
from xml.etree import ElementTree

import numpy as np
import pyarrow.parquet as pq
import pytest

from colophon.llm.main_text import (
    Ratios,
    TagPath,
    TagPaths,
    extract_main_text,
    main_text,
)
from tests.llm.support import assert_columns_preserved, with_clashing_columns
from tests.support import rows_of, make_df_from_tuples

FIRST = "The harbour froze in January, and the ferries stopped. Nobody, it seems, had expected it."
SECOND_PARAGRAPH = "By March, the ice was gone; the boats came back, one by one, and the market opened again."
ARTICLE_HTML = f"<h1>Ice</h1><p>{FIRST}</p><p>{SECOND_PARAGRAPH}</p><ul><li>Cold</li></ul><p>End.</p>"
ARTICLE_TEXT = f"Ice\n\n{FIRST}\n\n{SECOND_PARAGRAPH}\n\nCold\n\nEnd."
MENU_HTML = "<ul>" + "<li><a href='/'>Some section</a></li>" * 8 + "</ul>"
COMMENTS_HTML = f"<p>{FIRST} I was there, and I disagree, strongly.</p>" * 5


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav>"
        f"<article>{ARTICLE_HTML}</article><footer>{FIRST}</footer>",
        f"<div class=a>{MENU_HTML}</div><div class=b>Buy now</div>"
        f"<div class=c>{ARTICLE_HTML}</div><div class=d>© Us</div>",
        f"<table><tr><td class=l>{MENU_HTML}<td class=r>{ARTICLE_HTML}</table><div>Imprint</div>",
        f"<main><article>{ARTICLE_HTML}"
        f"<section id=comments>{COMMENTS_HTML}</section></article></main><aside>{COMMENTS_HTML}</aside>",
        f"<div class='page has-sidebar'><div class=post>{ARTICLE_HTML}</div>"
        f"<div class=userComments>{COMMENTS_HTML}</div></div>",
        f"<form><div>Log in</div><article>{ARTICLE_HTML}<form>"
        "<p>Your mail, please.</p></form></article></form>",
        f"<article>{ARTICLE_HTML}<div class=ad-slot>{FIRST}</div>"
        f"<p hidden>{FIRST}</p>{MENU_HTML}</article><div>{FIRST}</div>",
        f"<head><title>{FIRST}</title><style>p{{}}</style></head><script>'</p>"
        f"<p>x'</script><!-- <p>y -->{ARTICLE_HTML}",
        "<div class=post><h1>Ice</h1>"
        f"<div class=body>{ARTICLE_HTML.removeprefix('<h1>Ice</h1>')}</div></div>",
    ],
    ids=[
        "marked",
        "ratios alone",
        "table",
        "comments",
        "named",
        "form",
        "inserts",
        "bare",
        "heading outside",
    ],
)
def test_extracts_only_article_text(page):
    assert main_text(f"<!DOCTYPE html><html><body>{page}</body></html>") == ARTICLE_TEXT


BODY_HTML = ARTICLE_HTML.removeprefix("<h1>Ice</h1>")
REPLIES_HTML = f"<div class=x><div class=y>Ann</div><p>{FIRST} Well said.</p></div>" * 5
COPYRIGHT_HTML = (
    "<div><p>© The Harbour Post, 1999. All rights reserved, everywhere.</p></div>"
)


@pytest.mark.parametrize(
    "story", [ARTICLE_HTML, BODY_HTML], ids=["headline", "no headline"]
)
@pytest.mark.parametrize(
    "frame",
    [
        "<div class=content-sidebar-wrap><div>{}</div>"
        + f"<div class=sidebar>{COMMENTS_HTML}</div></div>",
        "<div class='page fixed-header'><article>{}</article></div>",
        "<div class='container sidebar-right'>{}</div>" + COPYRIGHT_HTML,
        "<div class=a><section class=sidebar-right>{}</section></div>" + COPYRIGHT_HTML,
        "<article class='post comments-open'>{}</article>" + COPYRIGHT_HTML,
        "<form><div class=post>{}</div></form>" + COPYRIGHT_HTML,
        f"<article><h2>Next</h2><p>{SECOND_PARAGRAPH}</p></article>" + "<div>{}</div>",
        "<div class=a>{}</div>"
        + f"<div class=b><article><p>{FIRST} True!</p></article></div>",
        "<div class=a>{}</div><div class=b>" + COMMENTS_HTML + "</div>",
        "<article>{}</article><div>" + REPLIES_HTML + "</div>",
        "<article>{}<div>" + REPLIES_HTML + "</div></article>",
        "<div>{}<ol>" + f"<li><div><b>Ann</b><p>{FIRST}</p></div>" * 4 + "</ol></div>",
        f"<header><h1>Site</h1><p>{FIRST}</p></header>"
        + "<div class=a>{}</div>"
        + COPYRIGHT_HTML,
        "<article><div class=a>Buy now</div>{}<div class=b><p>Accept all</p></div></article>",
    ],
    ids=[
        "wrapper named after its sidebar",
        "wrapper named after its header",
        "wrapper named like a sidebar",
        "section named like a sidebar",
        "article named after its comments",
        "page-wide form",
        "teaser as article",
        "comment as article",
        "unnamed comments",
        "unnamed replies",
        "unnamed replies within",
        "numbered replies within",
        "site name with a motto",
        "unnamed notices within",
    ],
)
def test_extracts_article_with_misleading_or_missing_semantic_markup(frame, story):
    expected = (
        ARTICLE_TEXT if story == ARTICLE_HTML else ARTICLE_TEXT.removeprefix("Ice\n\n")
    )
    assert main_text(f"<html><body>{frame.format(story)}</body></html>") == expected


@pytest.mark.parametrize(
    ("part", "text"),
    [
        ("<h2 id=social-impact>Impact</h2>", "Impact"),
        (
            f"<section id=related-work><h2>Work</h2><p>{FIRST}</p></section>",
            f"Work\n\n{FIRST}",
        ),
        (
            "<p>See <a class=related-link href=x>the report</a> now.</p>",
            "See the report now.",
        ),
        ("<div><pre>x = 1 <span class=comment># one</span></pre></div>", "x = 1 # one"),
        ("<div><table><tr><td>1<td>2</table></div>", "1\n\n2"),
        (f"<div class=callout><p>{SECOND_PARAGRAPH}</p></div>", SECOND_PARAGRAPH),
        (
            f"<div><h2>Part</h2><p>{FIRST}</p></div>" * 3,
            "\n\n".join(["Part", FIRST] * 3),
        ),
    ],
    ids=["heading", "section", "link", "code", "table", "callout", "chapters"],
)
def test_preserves_all_article_elements(part, text):
    assert (
        main_text(f"<article>{ARTICLE_HTML}{part}</article>")
        == f"{ARTICLE_TEXT}\n\n{text}"
    )


LEAD_HTML = f"<h1>Ice</h1><p>{FIRST}</p>"
PARAGRAPH_HTML = f"<p>{SECOND_PARAGRAPH}</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<article><div>{LEAD_HTML}</div><div>{f'<div>{PARAGRAPH_HTML}</div>' * 4}</div></article>",
        f"<div class=a>{LEAD_HTML}{PARAGRAPH_HTML}</div><div class=b>{PARAGRAPH_HTML * 12}</div>",
        f"<div class=a>{LEAD_HTML}{PARAGRAPH_HTML}</div><div class=story-body>{PARAGRAPH_HTML * 4}</div>",
        f"<div class=post><div class=a>{LEAD_HTML}{PARAGRAPH_HTML}</div><div>{PARAGRAPH_HTML * 2}</div></div>",
        f"<article>{ARTICLE_HTML}<div>{f'<div><h2>Tip</h2>{PARAGRAPH_HTML}</div>' * 5}</div></article>",
        f"<main><section>{ARTICLE_HTML}</section><section><h2>More</h2>{PARAGRAPH_HTML}</section></main>",
        f"<div><h1>Ice</h1><div class='container sidebar-right'>{BODY_HTML}</div></div>",
        f"<article><h1>Ice</h1><article>{BODY_HTML}</article></article>",
        f"<article><header><h1><a href=x>Ice</a></h1></header><div>{BODY_HTML}</div></article>",
        f"<article><h1>Ice</h1><figure><figcaption>Port</figure><div>{BODY_HTML}</div></article>",
        f"<article><div class=a>{ARTICLE_HTML}</div><h2>More</h2><div class=b>{BODY_HTML}</div></article>",
        f"<table><tr><td><h1>Ice</h1>{FIRST} {SECOND_PARAGRAPH} {FIRST} {SECOND_PARAGRAPH}</table>",
        "<div><h1>冰</h1><p>一月，港口结冰了。</p><p>三月，船回来了。</p></div>",
    ],
    ids=[
        "a box for each paragraph",
        "long body after a lead",
        "named body after a lead",
        "two parts of a post",
        "list of tips",
        "sections",
        "body named like a sidebar",
        "nested articles",
        "linked headline",
        "figure before the body",
        "heading between boxes",
        "bare text",
        "short sentences",
    ],
)
def test_extracts_full_article_across_layouts(page):
    expected = "\n\n".join(filter(None, re.split("<[^>]*>", page)))
    assert (
        main_text(f"<body><div>{MENU_HTML}</div>{page}<div>Imprint</div></body>")
        == expected
    )


COOKIE_NOTICE_HTML = "<p>We use cookies, to measure traffic and to show adverts. By going on, you agree.</p>"
SIGNED_COMMENT_HTML = f"<div class=x><b>Ann</b><p>{FIRST} Well said.</p></div>"

BOILERPLATE_TEMPLATES = {
    "menu links left open": "<nav><ul><li><a href=/a>A<li><a href=/b>B</ul></nav><div>{}</div>",
    "hidden behind a dialog": "<div aria-hidden=true>{}</div>"
    + f"<dialog>{COOKIE_NOTICE_HTML}</dialog>",
    "hidden until loaded": "<div style='visibility: hidden'>{}"
    + f"<div hidden>{COMMENTS_HTML}</div>",
    "hidden body": "<body style='display:none'>{}</body>",
    "hidden second headline": f"<div hidden><h1>Log in</h1>{COMMENTS_HTML}</div>"
    + "<div>{}</div>",
    "heading of a menu": "<article>{}"
    + f"<div><h3>More stories</h3>{MENU_HTML}</div></article>",
    "heading of a section of links": "<article>{}"
    + f"<section><h2>Next</h2>{MENU_HTML}</section>",
    "heading of a column": "<div><div class=a>{}</div>"
    + f"<div class=b><h3>Top</h3>{MENU_HTML}</div>",
    "two signed comments": "<div>{}"
    + f"<div><h3>Comments</h3>{SIGNED_COMMENT_HTML * 2}</div></div>",
    "longer name for comments": "<article>{}"
    + f"<div class=c-comments__thread>{COMMENTS_HTML}</div>",
    "longer name for an advert": "<article>{}"
    + f"<div class=inline-ad>{COOKIE_NOTICE_HTML}</div></article>",
    "form without its tag": "<article>{}"
    + f"<div><h3>Join</h3>{COOKIE_NOTICE_HTML}<input type=email></div>",
    "field in a box of its own": "<article>{}"
    + f"<div>{COOKIE_NOTICE_HTML}<div><input></div></div></article>",
    "search field beside the article": "<div><input type=search>{}</div>"
    + COPYRIGHT_HTML,
    "notice before the headline": f"<div>{COOKIE_NOTICE_HTML}<button>OK</button></div>"
    + "{}",
    "paragraph of links": "<p><a href=a>Home</a> | <a href=b>News</a> | <a href=c>About</a></p>{}",
    "copyright line": "{}<p class=copyright>© The Harbour Post, 1999. All rights reserved.</p>",
}


@pytest.mark.parametrize(
    "frame", BOILERPLATE_TEMPLATES.values(), ids=BOILERPLATE_TEMPLATES
)
def test_removes_boilerplate_without_losing_article_text(frame):
    assert main_text(frame.format(ARTICLE_HTML)) == ARTICLE_TEXT


FRAGMENT_CASES = {
    "link left open": ("<p>See<a href=x></p><ol><li>One<li>Two</ol>", "See|One|Two"),
    "advert left open": ("<p>One<span class=ad>Buy<p>Two", "One|Two"),
    "icon left open": ("<ol><li>One<i aria-hidden=true>x<li>Two</ol>", "One|Two"),
    "text for screen readers": (
        "<p>One<span class=sr-only>opens a window</span></p>",
        "One",
    ),
    "line break as an end tag": ("<p>One</br>Two<br/>Three</p>", "One Two Three"),
    "folded part": (
        f"<div hidden=until-found>{PARAGRAPH_HTML}</div>",
        SECOND_PARAGRAPH,
    ),
    "source of a quotation": (
        "<blockquote><p>Brr<footer>Ann</footer></blockquote>",
        "Brr|Ann",
    ),
    "linked item": ("<ol><li>One<li><a href=x>Two</a><li>Three</ol>", "One|Two|Three"),
    "linked cells": ("<table><tr><td><a href=x>Oslo</a><td>12</table>", "Oslo|12"),
    "boxed items": ("<ol>" + "<li><div>Ice</div>" * 3 + "</ol>", "Ice|Ice|Ice"),
    "boxed cells": ("<table><tr><td><div>1</div><td><p>2</p></table>", "1|2"),
    "boxed lines of code": (
        "<pre><div>a = 1</div><div>b = 2</div></pre>",
        "a = 1|b = 2",
    ),
    "heading with an edit link": ("<div><h2>Past</h2><a href=x>edit</a></div>", "Past"),
    "anchor that names furniture": (
        f"<section id=third-party-cookies>{PARAGRAPH_HTML}",
        SECOND_PARAGRAPH,
    ),
    "class that places it by furniture": (
        f"<div class=below-ad>{PARAGRAPH_HTML}</div>",
        SECOND_PARAGRAPH,
    ),
    "class that tells of furniture": (
        f"<div class=has-ads>{PARAGRAPH_HTML}</div>",
        SECOND_PARAGRAPH,
    ),
}


@pytest.mark.parametrize(
    ("part", "blocks"), FRAGMENT_CASES.values(), ids=FRAGMENT_CASES
)
def test_extracts_blocks_from_malformed_or_nested_markup(part, blocks):
    expected = "\n\n".join([ARTICLE_TEXT, *blocks.split("|")])
    assert main_text(f"<article>{ARTICLE_HTML}{part}</article>") == expected


HEADER_TEMPLATES = {
    "header of a section": "<section><header><h1>Ice</h1></header>{}</section>",
    "box named header": "<article><div class=header><h1>Ice</h1></div><div>{}</div></article>",
    "headline of links": "<h1><a href=a>I</a><a href=b>c</a><a href=c>e</a></h1>{}",
    "headline that links home": "<div><h1><a href=/>Ice</a></h1>{}</div>",
    "hidden dialog": f"<div hidden><h1>Log in</h1>{COOKIE_NOTICE_HTML}</div>"
    + "<div><h2>Ice</h2>{}</div>",
    "body with a field": "<div><h1>Ice</h1><div class=a>{}<input></div></div>"
    + COOKIE_NOTICE_HTML * 2,
    "site name above": "<div><h1><a href=/>Post</a></h1></div><div class=a><h2>Ice</h2>{}</div>",
}


@pytest.mark.parametrize("frame", HEADER_TEMPLATES.values(), ids=HEADER_TEMPLATES)
def test_distinguishes_headline_from_page_header(frame):
    assert (
        main_text("<title>Ice - Post</title>" + frame.format(BODY_HTML)) == ARTICLE_TEXT
    )


def test_ratios_match_reference_tree_traversal():
    rng = random.Random(1)

    def generate_html(depth):
        tag = rng.choice(["div", "section", "blockquote"])
        if depth and rng.random() < 0.8:
            inner = "".join(generate_html(depth - 1) for _ in range(rng.randint(1, 4)))
        else:
            inner = " ".join(rng.choices(FIRST.split(), k=rng.randint(1, 9)))
        return f"<{tag}>{inner}</{tag}>"

    def walk(element, path):
        if element.text:
            counts_by_path[element.tag, *path].append(
                (len(element.text), *map(element.text.count, ".,"))
            )
        for child in element:
            walk(child, (element.tag, *path))

    page = f"<main>{generate_html(4)}{generate_html(4)}</main>"
    counts_by_path = defaultdict(list)
    walk(ElementTree.fromstring(page), ("",))
    means = {path: np.mean(counts, axis=0) for path, counts in counts_by_path.items()}
    assert {
        tuple(node.tag for node in path.upwards()): path.ratios()
        for path in TagPaths(page).paths
        if path.places
    } == {
        path: pytest.approx((mean[0], mean[1] + mean[2]))
        for path, mean in means.items()
    }


@pytest.fixture(scope="module")
def nameless_pages(data_dir):
    """Return sample (HTML, expected text) pairs with semantic markup removed and an ad inserted."""
    pages = pq.read_table(data_dir / "sf0.01" / "pages.parquet")["html"].to_pylist()

    def obfuscate_markup(page):
        page = page.replace("</h1>", "</h1><div>Buy now</div>")
        return re.sub(r'<(/?)(nav|article|footer|div class="ad")>', r"<\1div>", page)

    return [(obfuscate_markup(page), main_text(page)) for page in pages]


def test_extracts_sample_articles_using_only_ratios(nameless_pages):
    assert [page for page, text in nameless_pages if main_text(page) != text] == []


def test_sample_extraction_fails_with_constant_ratios(nameless_pages, monkeypatch):
    monkeypatch.setattr(TagPath, "ratios", lambda _: Ratios(1, 1))
    assert not any(main_text(page) == text for page, text in nameless_pages)


def test_normalizes_inline_markup_entities_and_whitespace():
    page = (
        "<article><p>"
        "<b>Fish &amp; <i>chi</i>ps,\n\t &#8364;5&nbsp;each<br>today<p> See <a href=x>this</a>"
        "<button>Like</button>"
        "<span class=share>Share <span>it</span> now</span> &lt;p&gt; </article>"
    )
    assert main_text(page) == "Fish & chips, €5 each today\n\nSee this <p>"


def test_prefers_short_article_over_longer_boilerplate():
    assert (
        main_text(
            f"<div class=ad>{FIRST}</div><article><h1>a</h1><p>b</article><footer>{FIRST}"
        )
        == "a\n\nb"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("just text", "just text"),
        ("<span class=ad><div><h1> </span>kept", "kept"),
        ("<div><input><h1>a</h1><p>b</div>", "a\n\nb"),
        (f"<nav>{MENU_HTML}</nav><article></article><footer>{FIRST}</footer>", ""),
        ("</div></p><![odd[ x ]]><p>kept", "kept"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>Again.</p>" * 30_000, "\n\n".join(["Again."] * 30_000)),
    ],
    ids=[
        "empty",
        "no tags",
        "blank headline cut short",
        "short with a field",
        "no article",
        "stray tags",
        "deep",
        "long",
    ],
)
def test_edge_case_pages(page, text):
    assert main_text(page) == text


def test_fuzzed_html_yields_only_input_words():
    tags = "div p h1 h2 article section td li form header script".split()
    tags += ["a href=x", "span class=ad", "div class=comments", "b hidden"]
    tags += ["a href=/", "div hidden", "input", "pre", "blockquote"]
    fragments = [f"<{slash}{tag}>" for tag in tags for slash in ("", "/")]
    fragments += [" ", " x ", f" {FIRST} ", "<a href=x> x </a>" * 3] * 6
    rng = random.Random(2)
    for _ in range(2000):
        text = main_text("".join(rng.choices(fragments, k=rng.randint(0, 40))))
        assert set(text.split()) <= {"x", *FIRST.split()} and text == text.strip()


def test_extracts_text_for_every_row(spark):
    rows = [(1, None), (None, "<p>📖é"), (2, ARTICLE_HTML), (2, ARTICLE_HTML)]
    pages_df = with_clashing_columns(
        make_df_from_tuples(spark, rows, "page_id long, html string")
    ).selectExpr("*", "1 AS text")
    result_df = extract_main_text(pages_df)
    assert rows_of(result_df, "page_id", "text", "n_chars") == [
        (None, "📖é", 2),
        (1, "", 0),
        *[(2, ARTICLE_TEXT, len(ARTICLE_TEXT))] * 2,
    ]
    assert_columns_preserved(result_df)
    assert extract_main_text(pages_df.limit(0)).collect() == []
