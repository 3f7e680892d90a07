"""Tests for the min-cut solver (against brute force) and main-text extraction (on synthetic pages)."""

from itertools import combinations, product
from random import Random

import pytest

from tabsift.llm.extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
)
from tabsift.llm.kernels.html_blocks import parse_blocks
from tabsift.llm.kernels.min_cut import min_cut_source_side
from tabsift.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    assert_other_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

LAYOUTS = {
    "semantic": """<header><h1>Site</h1><p>{aside}</p></header><nav>{menu}</nav><main><article>
        <header><h1>{title}</h1><p>By Ann</p></header>{first}<div class="ad-slot">{aside}</div>{rest}
        <footer>{aside}</footer><section id="comments"><article><p>{long}</p></article></section></article>
        <aside><p>{long}</p></aside></main><form><label>{aside}</label><button>Go</button></form>""",
    "named": """<form><div id="topMenu">{menu}</div><div class="cookie-bar"><p>{aside}</p></div>
        <div class="content-sidebar-wrap"><div class="post has-comments"><h1>{title}</h1>{first}{rest}</div>
        <div class="sidebar"><p>{aside}</p></div></div><div class="comment"><p>{long}</p></div></form>""",
    "anonymous": """<div class="x1">{menu}</div><div class="x2">{aside}</div>
        <div class="x3"><h1>{title}</h1>{first}{rest}</div>
        <div class="x4"><h3>More</h3>{menu}</div><div><div><b>ann</b><p>{aside}</p></div></div>
        <div>&copy; {aside}</div>""",
    "nested": """<article><h1>{title}</h1>{first}{rest}<article><p>{long}</p></article></article>
        <article><h2>Next</h2><p>{aside}</p></article>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<tr><td>{aside}</table>""",
}


def generate_page(layout, seed):
    rng = Random(seed)
    title = generate_text(5, seed)
    paragraphs = [
        generate_text(rng.randint(2, 90), f"{seed} {n}") + "." for n in range(6)
    ]
    body = LAYOUTS[layout].format(
        title=title,
        first=f"<p>{paragraphs[0]}</p>",
        rest="".join(f"<p>\n <em>{paragraph}</em>" for paragraph in paragraphs[1:]),
        menu="<ul>"
        + "".join(
            f"<li><a href='/{word}'>{word}</a>"
            for word in generate_text(7, -seed).split()
        )
        + "</ul>",
        aside=generate_text(12, f"aside {seed}") + ".",
        long=generate_text(70, f"long {seed}") + ".",
    )
    return f"<html><head><title>{title}</title></head><body>{body}", "\n".join(
        [title, *paragraphs]
    )


def create_pages_df(spark, html_pages):
    return create_local_dataframe(
        spark, enumerate(html_pages), "page_id bigint, html string"
    )


def extract_texts(spark, html_pages, weights=PRIOR_WEIGHTS, **options):
    return [
        row.text
        for row in sorted(
            extract_main_text(
                create_pages_df(spark, html_pages), weights, **options
            ).collect()
        )
    ]


def test_min_cut_returns_smallest_minimum_cost_labeling():
    rng = Random(15)
    for _ in range(300):
        terminals = [rng.randint(-6, 6) for _ in range(7)]
        edges = [
            (*pair, rng.randint(0, 4))
            for pair in rng.choices(list(combinations(range(7), 2)), k=9)
        ]

        def cost(labels):
            unary_cost = sum(
                abs(terminal)
                for terminal, label in zip(terminals, labels)
                if label != (terminal > 0)
            )
            return unary_cost + sum(
                capacity
                for left, right, capacity in edges
                if labels[left] != labels[right]
            ), sum(labels)

        assert tuple(min_cut_source_side(terminals, edges)) == min(
            product([False, True], repeat=7), key=cost
        )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d<p>e<br>f", ["a bc d", "e", "f"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xE9;&nbsp;x &bogus; 1 < 2",
            ["<p> &amp; éé x &bogus; 1 < 2"],
        ),
        (
            '<script>t="</p>"</SCRIPT ><style>p{}</style><!-- <p>x --><p title="a>b">y',
            ["y"],
        ),
        (
            "<div hidden><p>x</div><i style='display: none'>x</i><svg><text>x</text></svg><svg/>y",
            ["y"],
        ),
        ("</div></p>a<![if x]>b<p>c<!-- open", ["ab", "c"]),
        ("&#" + "9" * 5000 + ";" + "<a <" * 50_000, ["\ufffd"]),
    ],
    ids=["white space", "references", "scripts", "hidden", "broken", "hostile"],
)
def test_parse_blocks(page, blocks):
    assert [block.text for block in parse_blocks(page)[0]] == blocks


def test_classifier_generalizes_to_unseen_layouts(spark):
    weights = fit_block_classifier(
        create_pages_df(
            spark, [generate_page("semantic", seed)[0] for seed in range(30)] + [None]
        )
    )
    assert weights != PRIOR_WEIGHTS
    html_pages, articles = zip(
        *(generate_page(layout, seed) for layout in LAYOUTS for seed in range(100, 110))
    )
    assert extract_texts(spark, html_pages, weights) == list(articles)


def test_smoothness_keeps_link_between_paragraphs(spark):
    page = "<article><p>One two.</p><p><a href=/x>the report</a></p><p>Three four.</p></article>"
    assert extract_texts(spark, [page]) == ["One two.\nthe report\nThree four."]
    assert extract_texts(spark, [page], smoothness=0) == ["One two.\nThree four."]


def test_handles_edge_case_pages(spark):
    long_page = "<article>" + "<p>é x" * 20_000
    deep_page = "<article>" + "<div>" * 20_000 + "𝔘"
    rows = [
        (1, None),
        (1, None),
        (None, ""),
        (2, "<nav>a</nav>"),
        (3, long_page),
        (4, deep_page),
        (5, "just text"),
    ]
    extracted_df = extract_main_text(
        create_local_dataframe(spark, rows, "page_id bigint, html string"),
        PRIOR_WEIGHTS,
    )
    expected_texts = ["", "", "", "", "\n".join(["é x"] * 20_000), "𝔘", "just text"]
    assert_same_rows(
        extracted_df.drop("html"),
        [(row[0], text, len(text)) for row, text in zip(rows, expected_texts)],
    )


def test_empty_input_and_conflicting_columns(spark):
    assert fit_block_classifier(create_pages_df(spark, [])) == PRIOR_WEIGHTS
    assert extract_texts(spark, []) == []
    assert_other_columns_preserved(
        extract_main_text(
            with_conflicting_columns(create_pages_df(spark, ["a"])), PRIOR_WEIGHTS
        ),
        [],
    )
