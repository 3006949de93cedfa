"""Tests for template inference and main-text extraction. All sites and pages are synthetic."""

import html
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from starsift.llm import queries
from starsift.llm.corpus import SCHEMAS
from starsift.llm.html_extraction import infer_templates, extract_main_text
from starsift.llm.kernels.articles import EMPTY_TEMPLATE, extract_article_blocks
from starsift.llm.kernels.markup import Page
from starsift.sources.tables import create_small_dataframe
from tests.llm.corpora import prose, run_sql

# Layouts whose semantic tags, ids or class names identify each section.
ANNOTATED_LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><div role=dialog>{notice}</div>
        <main><article><header><h1>{title}</h1></header>{first}<aside>{advert}</aside>{rest}
        <footer>{teaser}</footer></article><section id=comments>{comments}</section></main>
        <form><label>Your address</label><input></form><footer>{imprint}</footer>""",
    "named": """<form><div class="page with-sidebar"><div id=topMenu>{menu}</div>
        <div class="post tag-ads"><h1>{title}</h1><div class=text>{first}<div class=ad-box>{advert}
        </div>{rest}</div></div><div class=comment-list>{comments}</div><div class=sidebar>{teaser}
        </div><div class=cookie>{notice}</div><div id=footer>{imprint}</div></div></form>""",
}
# Layouts whose boilerplate can only be detected by comparing pages.
UNANNOTATED_LAYOUTS = {
    "nameless": """<div>{menu}</div><div>{advert}</div><div><div><h2>{title}</h2>{first}{rest}
        <p>{notice}</p></div><div><p>{teaser}</p></div></div><div><p>{imprint}</p></div>""",
    "coded": """<div class=c1>{menu}</div><div class=c2><h1>{title}</h1>{first}{rest}
        <div class=c3>{notice}</div><div class=c4><h3>What readers say</h3>{comments}</div></div>
        <div class=c5>{teaser}</div><div class=c6>{imprint}</div>""",
    "table": """<table><tr><td colspan=3>{notice}<tr><td>{menu}<td><h2>{title}</h2>{first}{rest}
        <td>{advert}<br>{teaser}<tr><td>{imprint}</table>""",
    "flat": "{menu}<h1>{title}</h1>{first}{rest}<hr><p>{notice}</p><address>{imprint}</address>",
}


def make_page(layout, seed):
    """Return a page's HTML and article text. Every fifth article is shorter than the boilerplate."""
    rng = random.Random(seed)

    def random_text(n_words):
        return " ".join(prose(n_words, rng.randrange(10**9)))

    lengths = (
        [rng.randint(30, 90) for _ in range(rng.randint(2, 7))] if seed % 5 else [3]
    )
    title = random_text(4)
    blocks = list(map(random_text, lengths))
    comment_template = "<div class=c9><div class=c8>{}</div><p>{}</p></div>"
    body = (ANNOTATED_LAYOUTS | UNANNOTATED_LAYOUTS)[layout].format(
        title=title,
        first=f"<p>{blocks[0]}</p>",
        rest="".join(f"<p>{block}" for block in blocks[1:]),
        menu="<ul>"
        + "".join(f"<li><a href=/{n}>{random_text(1)}</a>" for n in range(5))
        + "</ul>",
        advert=random_text(12),
        teaser=random_text(25),
        comments="".join(
            comment_template.format(random_text(2), random_text(40))
            for _ in range(rng.randrange(9))
        ),
        notice="We value your visit, and ask you to come back.",
        imprint=" ".join(prose(700, 0)),
    )
    return f"<html><head><title>{title}</title></head><body>{body}", "\n".join(
        [title, *blocks]
    )


def make_pages_df(spark, rows):
    """Build a DataFrame from (id, URL, HTML) rows, plus columns that collide with internal names."""
    conflicting_columns = dict.fromkeys(
        ("host", "page", "text", "classes", "_salt"), lit("clutter")
    )
    return create_small_dataframe(spark, rows, SCHEMAS["pages"]).withColumns(
        conflicting_columns
    )


def texts(df):
    return dict(df.select("page_id", "text").collect())


def extract_without_template(markup):
    return "\n".join(
        block.text for block in extract_article_blocks(Page(markup), EMPTY_TEMPLATE)
    )


def test_extracts_article_elements_from_sample_data(spark, sample_dir):
    expected = []
    for page_id, url, markup in zip(
        *run_sql(sample_dir, "FROM pages").to_pydict().values()
    ):
        segments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None, (" ".join(html.unescape(segment).split()) for segment in segments)
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted(queries.page_articles(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_extracts_articles_from_all_layouts(spark, small_or_large):
    page_specs = [
        (layout, seed)
        for layout in ANNOTATED_LAYOUTS | UNANNOTATED_LAYOUTS
        for seed in range(12)
    ]
    page_specs += [("coded", seed) for seed in range(12, 60)]
    rows = [
        (n, f"https://{spec[0]}.example/{n}", make_page(*spec)[0])
        for n, spec in enumerate(page_specs)
    ]
    actual = texts(extract_main_text(make_pages_df(spark, rows).repartition(7)))
    assert actual == {n: make_page(*spec)[1] for n, spec in enumerate(page_specs)}


@pytest.mark.parametrize("layout", ANNOTATED_LAYOUTS | UNANNOTATED_LAYOUTS)
def test_extraction_without_template_requires_annotated_layout(layout):
    samples = [make_page(layout, seed) for seed in range(10)]
    assert all(
        extract_without_template(markup) == text for markup, text in samples
    ) == (layout in ANNOTATED_LAYOUTS)


def test_template_has_nested_classes_and_applies_to_new_pages_from_same_host(spark):
    urls = ["HTTP://Coded.example:80/a", "//me@coded.example?b", "coded.example/c#d"]
    training_rows = [(n, urls[n % 3], make_page("coded", n)[0]) for n in range(12)]
    templates_df = infer_templates(make_pages_df(spark, training_rows))
    ((host, classes, _),) = templates_df.collect()
    (root_class,) = (cls for cls in classes if cls.parent_id is None)
    (comment_class,) = (cls for cls in classes if cls.is_record)
    assert (host, len(root_class.texts)) == ("coded.example", 3)
    assert (comment_class.parent_id, len(comment_class.elements)) == (
        root_class.class_id,
        3,
    )

    markup, article = make_page("coded", 100)
    new_pages_df = make_pages_df(
        spark, [(1, urls[0], markup), (2, "http://other.example", markup)]
    )
    assert texts(extract_main_text(new_pages_df, templates_df)) == {
        1: article,
        2: extract_without_template(markup),
    }


def test_template_excludes_texts_with_inconsistent_order(spark):
    def make_blocks(n):
        return [
            f"verse {n} " * 9 + "ends",
            *["refrain one", "refrain two"][:: (-1) ** n],
        ]

    rows = [
        (n, "a.example", "<p>".join(["", *make_blocks(n), "Sing along!"]))
        for n in range(6)
    ]
    actual = texts(extract_main_text(make_pages_df(spark, rows)))
    assert actual == {n: "\n".join(make_blocks(n)) for n in range(6)}


def test_keeps_content_labels_and_returns_no_text_for_empty_main_slot(spark):
    def make_recipe(n):
        blocks = [
            " ".join(prose(length, 100 * n + length)) for length in (3, 60, 5, 70)
        ]
        return [*blocks[:2], "Method", "Time", "Serves", *blocks[2:]] if n else []

    def make_markup(n):
        body = (
            "<h1>{}</h1><p>{}<h2>{}</h2><table><tr><th>{}<th>{}<tr><td>{}</table><p>{}"
        )
        body = body.format(*make_recipe(n)) if n else ""
        return f"<div class=a>advert {n}</div><div class=b>{body}<h3>Follow us</h3></div><p>Thanks"

    actual = texts(
        extract_main_text(
            make_pages_df(spark, [(n, "a.example", make_markup(n)) for n in range(8)])
        )
    )
    assert actual == {n: "\n".join(make_recipe(n)) for n in range(8)}


def test_preserves_duplicated_revised_and_quoted_article_text(spark):
    shared_blocks = [" ".join(prose(40, n)) for n in range(4)]
    articles = [("copies", shared_blocks)] * 5 + [
        ("versions", [*shared_blocks, f"Draft {n}"]) for n in range(5)
    ]
    articles += [
        ("quotes", [" ".join(prose(99, 9 + n)), *shared_blocks[: n % 2]])
        for n in range(12)
    ]
    rows = [
        (
            n,
            f"http://{host}.example",
            f"<div class=ad>{n}</div><div><p>{'<p>'.join(blocks)}</div>",
        )
        for n, (host, blocks) in enumerate(articles)
    ]
    actual = texts(extract_main_text(make_pages_df(spark, rows)))
    assert actual == {n: "\n".join(blocks) for n, (_, blocks) in enumerate(articles)}


def test_returns_one_row_per_edge_case_input_row(spark, small_or_large):
    long_text = " ".join(prose(400_000, 0))
    rows = [
        (1, "http://a.example", None),
        (2, None, "<p>no address"),
        (3, "", ""),
        (4, "::", "<"),
    ]
    rows += [
        (None, "http://a.example", "no id"),
        (5, "http://a.example", f"<p>{long_text}"),
    ]
    rows += [(6, "http://b.example", "<p>thrice")] * 3
    actual = (
        extract_main_text(make_pages_df(spark, rows))
        .select("page_id", "url", "text")
        .collect()
    )
    expected = [
        (page_id, url, (markup or "").removeprefix("<p>"))
        for page_id, url, markup in rows
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<P> a\n\t<B>b</B>c &amp;amp; &lt;i&gt; &#233;&#x1F600;&nbsp;d ",
            "a bc &amp; <i> é😀 d",
        ),
        ("<p>one<br>two<p><p>three</p>four", "one\ntwo\nthree\nfour"),
        ("<p>1 < 2 & 3 > 2 &am", "1 < 2 & 3 > 2 &am"),
        (
            '<p title="a > b">x<!-- <p>y --><script>"</p>"</script><style>p{}</style>z',
            "xz",
        ),
        ("<p>a<span hidden>b<span>c</span>d</span><button>e</button><svg/>f", "af"),
        ("<p>a<template><p>b</p></template><div style='display: none'>c</div>", "a"),
        (
            "<article><ul><li>a<li>b</ul><table><tr><th>c<td>d</table></article>e",
            "a\nb\nc\nd",
        ),
        (
            "<article><p>text</p><article><p>a longer comment</article></article>",
            "text",
        ),
        ("<section><p>one</section><section><p>and two</section>", "one\nand two"),
        (
            "<p>see <a href=x>the source</a><p><a href=y>up</a> <a href=z>on</a>",
            "see the source",
        ),
        (f"<p>&#{'0' * 5000}65;&#{'9' * 5000};<script>never closed", "A�"),
        (
            "<div><h1>a</h1><div class=lead>b</div><div><p>long<p>text</div>",
            "a\nb\nlong\ntext",
        ),
        ("<h2 id=related-work>a</h2><p>b", "a\nb"),
        (
            "<div class=sidebar-left><main>a</main><div class=side>much more</div></div>",
            "a",
        ),
        ("<ul><li><a href=x>only</a><li><a href=y>links</a></ul>", ""),
        ("\N{BYTE ORDER MARK}<!DOCTYPE html><p>a</br>b", "a\nb"),
        ("<article><h1>a</h2>b</article>", "a\nb"),
        ("<p>a<script src=//x.example/>b</script><script src='x'/>c<iframe/>d", "acd"),
    ],
    ids=range(18),
)
def test_parses_markup_like_a_browser(markup, text):
    assert extract_without_template(markup) == text


@pytest.mark.parametrize(
    ("markup", "kept"),
    [
        ("<ins class=adsbygoogle>buy</ins>", []),
        ("<p>a <span class=advert>buy <span>it</span> now</span> b", ["a b"]),
        ("<p>a <span class=ad>never closed", ["a"]),
        ("<amp-ad>buy</amp-ad><cookie-banner><p>agree</cookie-banner><amp-ad/>", []),
        ("<p>a <relative-time>b</relative-time> c", ["a b c"]),
        ("<label>your address <input></label>", []),
        ("<div class=werbung>kaufen</div><div id=commentaires><p>bravo</div>", []),
        ("<pre>a <span class=comment># b</span></pre>", ["a # b"]),
        (
            "<section><header><h2>a</h2><p>posted today</header><p>b</section>",
            ["a", "b"],
        ),
        ("<div class=section-header><h3>a</h3></div>", ["a"]),
        ("<table><tr class=header><th>a<tr><td>b</table>", ["a", "b"]),
        (
            "<aside><header><h2>more</h2></header></aside><div class=ad-header><h2>buy</div>",
            [],
        ),
        (
            "<header hidden><h2>unseen</h2></header><header><nav><h2>menu</nav></header>",
            [],
        ),
        (
            "<ins class=adsbygoogle><div>buy</div></ins><a class=ad href=x><p>it<p>now</a>",
            [],
        ),
        ("<p>a <a class=ad href=//x.example/>buy</a> b", ["a b"]),
        (
            "<span hidden><span><p>a <span>b</span> <span hidden>c</span> d</p></span>e</span>",
            [],
        ),
        ("<span class=ad>never closed<p>a <span>b</span> c</p>", ["a b c"]),
        ("<label><div>your name</div><input></label>", []),
        ("<table><tbody hidden><tr><td>a</tbody><tr><td>b</table>", ["b"]),
        (
            "<x-box class=comments><x-box>a</x-box><p>b</x-box><x-box role=navigation>c</x-box>",
            [],
        ),
        (
            "<div><a href=x><h3>a</h3><p>teaser</p></a><a href=y><h3>b</h3><p>too</p></a></div>",
            [],
        ),
        (
            "<a href=x><h2>a</h2></a><a href=y>never closed<p>b</p>",
            ["a", "never closed", "b"],
        ),
        ("<table><tr><td><div class=ad>buy<td>a</table>", ["a"]),
        ("<ul><li><div class=ad>buy<ul><li>it</ul><li>a</ul>", ["a"]),
    ],
)
def test_removes_embedded_boilerplate_and_keeps_article_headings(markup, kept):
    text = extract_without_template(
        f"<article><p>how it begins</p>{markup}<p>how it ends</article>"
    )
    assert text.split("\n") == ["how it begins", *kept, "how it ends"]


@pytest.mark.parametrize(
    "markup",
    [
        "<site-header><p>welcome</site-header><p>text</p><site-footer>imprint</site-footer>",
        "<header><h2>the site</h2></header><p>text",
        "<app-sidebar-layout><main>text</main></app-sidebar-layout>",
        "<div class='content comments-open ad-free'><p>text</div>",
    ],
)
def test_removes_site_boilerplate_and_keeps_main_text(markup):
    assert extract_without_template(markup) == "text"


_FRAGMENTS = """<p> </p> <div> </div> <div class=ad> <article> </article> <h1> <a href=x> </a> <li>
    <td> <tr> <nav> <form> <main> <section> <body> </body> <svg> <!-- --> < " = & word other
    <header> </header> <h2> <amp-ad> </amp-ad> <label> <b class=ad> <b> </b> </label> </h2>"""


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from(re.findall(r"<[^<>!\"]+>|\S+", _FRAGMENTS)), max_size=40)
)
def test_tag_soup_yields_whitespace_normalized_blocks(fragments):
    assert all(
        line == " ".join(line.split())
        for line in extract_without_template(" ".join(fragments)).split("\n")
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x",
        '<a b="',
        "<!--",
        "<script ",
        "</i>",
        "&#",
        "<p a",
        "<b hidden><div>",
        "<div><li>",
    ],
)
def test_unclosed_markup_takes_linear_time(piece):
    start = time.process_time()
    extract_without_template(piece * 50_000)
    assert time.process_time() - start < 5
