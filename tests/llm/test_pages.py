"""Tests for main text extraction from HTML pages. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from careloom.llm.pages.boosting import BoostedTrees
from careloom.llm.pages.dom import Node, parse_html
from careloom.llm.pages.extraction import (
    decode,
    extract_main_text,
    fit_extractor,
    extract_main_text_batch,
)
from careloom.llm.pages.features import DomForest
from careloom.llm.pages.layouts import PageGenerator
from careloom.llm.queries import page_texts
from careloom.llm.tables import read_table
from tests.llm.corpus import read_column, create_df, collect_sorted, generate_text

FIRST = generate_text(70, 1)
SECOND = generate_text(45, 2)
OTHER = generate_text(40, 3)
TITLE = "Tides &amp; times"
OPENING = f"<p>{FIRST}<p>Yes."
ENDING = f"<h2>Later</h2><p>{SECOND}</p>"
BODY_HTML = f"<h1>{TITLE}</h1>{OPENING}{ENDING}"
ARTICLE_TEXT = f"Tides & times\n\n{FIRST}\n\nYes.\n\nLater\n\n{SECOND}"
NAV_LINKS_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/a>About us</a><li><a href=/b>Shop</a></ul>"
)
LAYOUTS = {
    "tags": f"""<header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{BODY_HTML}
        <aside><p>{OTHER}</aside><footer>Filed under sea</footer></article>
        <section id=comments><article><p>{OTHER} {OTHER} {OTHER}</article></section></main>
        <form><p>Sign up for our letter<input></form><footer><p>{OTHER}</footer>""",
    "names": f"""<div class=cookieBanner><p>{OTHER}</div><div id=menu>{NAV_LINKS_HTML}</div>
        <div class="layout with-sidebar"><div class=blog-post>{BODY_HTML}
        <div class=ad-slot>Buy</div></div>
        <div class=sidebar-right><p>{OTHER}</div></div><div id=footer>All rights reserved</div>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{BODY_HTML}<td>{NAV_LINKS_HTML}</table><div>All rights reserved</div>",
    "bare": f"<div>{NAV_LINKS_HTML}</div><div><div>{BODY_HTML}</div></div><div>All rights reserved</div>",
    "in_a_form": f"<form><nav>{NAV_LINKS_HTML}</nav><article>{BODY_HTML}</article><footer>Bye</footer></form>",
    "in_the_body": f"<body><nav>{NAV_LINKS_HTML}</nav>{BODY_HTML}<footer>All rights reserved</footer>",
    "with_teasers": f"""<main><article>{BODY_HTML}</article><div><h3>More</h3>
        <article><h3><a href=/c>Next</a></h3><p>{generate_text(12, 4)}</article></div></main>""",
    "long_header": f"<div id=header><h1>Site</h1><p>{OTHER * 4}</div><div class=post>{BODY_HTML}</div>",
    "alone": BODY_HTML,
    "blog": f"""<body class="single has-sidebar"><main><article class="post tag-social">
        <header class=entry-header><h1>{TITLE}</h1></header><div class=entry-content>
        {OPENING}{ENDING}<div><h3>Share this:</h3>{NAV_LINKS_HTML}</div></div></article></main>""",
    "headline_apart": f"""<main><h1>{TITLE}</h1><div class="content with-sidebar">
        <div class=article-body>{OPENING}{ENDING}</div><div class=sidebar>{NAV_LINKS_HTML}</div></div>""",
    "linked_headline": f"""<nav>{NAV_LINKS_HTML}</nav><article><h1><a href=/t>{TITLE}</a></h1>
        {OPENING}{ENDING}</article><footer>Bye</footer>""",
    "no_headline_in_a_form": f"""<form><div id=nav>{NAV_LINKS_HTML}</div><div id=content><h2>{TITLE}</h2>
        {OPENING}{ENDING}</div><div id=footer>Bye</div></form>""",
    "in_parts": f"""<nav>{NAV_LINKS_HTML}</nav><div class=story><h1>{TITLE}</h1><div>{OPENING}</div>
        <div class=ad>Buy</div><div>{ENDING}</div></div>""",
    "names_run_together": f"""<div id=topnav>{NAV_LINKS_HTML}</div><div id=maincontent>{BODY_HTML}
        <div class=cookiebar>{OTHER}</div><div class=commentlist><p>{OTHER}</div></div>""",
    "labels_and_custom_tags": f"""<article>{BODY_HTML}<div aria-label=Advertisement><p>{OTHER}</div>
        <cookie-banner>{OTHER}</cookie-banner><span class=promo><div>{OTHER}</div></span>""",
    "advert_in_a_line": f"""<article><h1>{TITLE}</h1>{OPENING}<span class=ad>Buy <b>now</b></span>
        {ENDING}</article>""",
    "titled_comments": f"""<article>{BODY_HTML}<section><h2>2 Comments</h2>
        <article><p>{OTHER}</article><article><p>{OTHER}</article></section></article>""",
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_extractor(read_table(spark, sample_dir, "pages"))


def extract_text_blocks(page: str) -> list[str]:
    return [node.text for node in parse_html(page) if node.text]


def test_blocks_contain_only_visible_text():
    page = """<title>T</title><style>p{}</style><script>x="</p>"</script><!-- no --><![odd]>
        <p>a<b>b</b>\n c<br>d&nbsp;&#233;&lt;<span hidden>no</span><p style="display: none">no
        <div>e<p>f</p>g<svg><text>no</text></svg><hr>h</div></b></p>i"""
    assert extract_text_blocks(page) == ["ab c d é<", "e", "f", "g", "h", "i"]


def test_malformed_html_parsing_matches_browser_behavior():
    assert extract_text_blocks("<b><p>one</b> line</p><p>a<div>b</div>c</p>d") == [
        "one line",
        *"abcd",
    ]
    assert extract_text_blocks(f"<p>&#{'9' * 5000};") == ["\ufffd"]


def test_blank_line_ends_block():
    assert extract_text_blocks("a<br>b</br>c<br>\n<br>d<noframes>no</noframes>") == [
        "a b c",
        "d",
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <b> </b> <td> <svg> <p hidden> <![ < & x".split()
        )
    )
)
def test_arbitrary_markup_parses_to_valid_tree(fragments):
    nodes = parse_html(" ".join(fragments))
    assert all(node.parent < index for index, node in enumerate(nodes) if index)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((3, 4000))
    labels = (features[0] > 0.3) ^ (features[1] > 0.6)
    trees = BoostedTrees.fit(features[:, :3000], labels[:3000])
    assert ((trees.log_odds(features[:, 3000:]) > 0) == labels[3000:]).mean() > 0.95


@pytest.mark.parametrize("seed", range(10))
def test_decode_finds_optimal_consistent_labeling(seed):
    rng = np.random.default_rng(seed)
    forest = DomForest([[Node("div", int(rng.integers(max(n, 1)))) for n in range(9)]])
    log_odds = rng.normal(size=9)
    masks = map(np.array, product([False, True], repeat=9))
    best_mask = max(
        (mask for mask in masks if mask[forest.parent[mask]].all()),
        key=lambda mask: mask @ log_odds,
    )
    assert decode(forest, log_odds).tolist() == best_mask.tolist()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layouts_not_in_sample(model, layout):
    assert extract_main_text_batch([LAYOUTS[layout]], model) == [ARTICLE_TEXT]


def test_anchor_id_matching_heading_is_not_treated_as_boilerplate(model):
    page = f"""<article>{BODY_HTML}<h2 id=search>Search</h2>
        <section id=side-effects><h3>Side effects</h3><p>{OTHER}</section></article>"""
    assert extract_main_text_batch([page], model) == [
        f"{ARTICLE_TEXT}\n\nSearch\n\nSide effects\n\n{OTHER}"
    ]


def test_held_out_accuracy_on_generated_pages(model):
    pages = [
        PageGenerator(generate_text(3000, 9).split(), seed)
        for seed in range(10_000, 10_200)
    ]
    texts = extract_main_text_batch([page.html for page in pages], model)
    assert (
        sum(
            text.split("\n\n") == page.article_blocks
            for text, page in zip(texts, pages)
        )
        >= 180
    )


def test_extractor_learns_from_ground_truth_column(spark):
    rows = [
        (
            f"<article><p>{generate_text(50, n)}<pre>{generate_text(400, -n)}</pre></article>",
            generate_text(50, n),
        )
        for n in range(1, 200)
    ]
    model = fit_extractor(
        create_df(spark, rows[1:], "html string, main string"), truth_col="main"
    )
    assert extract_main_text_batch([rows[0][0]], model) == [rows[0][1]]


def test_handles_edge_case_deeply_nested_and_long_pages(spark, model):
    pages = [
        None,
        "",
        f"<nav>{NAV_LINKS_HTML}</nav>",
        "<article><p>😀",
        "<article><p>😀",
    ]
    pages += [
        f"{'<div>' * 3000}<article>{BODY_HTML}",
        f"<article>{f'<p>{FIRST}' * 3000}",
    ]
    rows = [(n, page, 0) for n, page in enumerate(pages)]
    expected = ["", "", "", "😀", "😀", ARTICLE_TEXT, "\n\n".join([FIRST] * 3000)]
    result_df = extract_main_text(
        create_df(spark, rows, "n int, html string, TEXT int"), model
    )
    assert [row[2:] for row in collect_sorted(result_df)] == [
        (text, len(text)) for text in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_df(spark, [], "html string")).collect() == []


def test_extracts_article_from_every_sample_page(spark, sample_dir):
    def extract_reference_text(page: str) -> str:
        parts = re.split(
            "</?(?:p|h1)>", page.split("<article>")[1].split("</article>")[0]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        return "\n\n".join(filter(None, texts))

    expected = [
        extract_reference_text(page)
        for page in read_column(sample_dir, "pages", "html")
    ]
    assert [
        row.text for row in collect_sorted(page_texts(spark, sample_dir))
    ] == expected
