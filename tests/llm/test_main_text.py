"""Tests for main-text extraction on synthetic pages and CRF inference against brute force."""

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire.llm.block_features import featurize_blocks
from moodwire.llm.chain_crf import ChainCrf, compute_marginals
from moodwire.llm.html_blocks import parse_leaf_blocks
from moodwire.llm.main_text import (
    extract_main_text,
    main_text,
    sample_pages,
    train_extractor,
)
from moodwire.llm.page_layouts import generate_labelled_layouts
from tests.llm.support import prose, table

FIRST, SECOND, OTHER = (f"{prose(seed, 60)}." for seed in range(3))
ARTICLE_HTML = f"<h1>The title</h1><p>{FIRST}<p>Short.<h2>Next</h2><ul><li>one<li>two</ul><p>{SECOND}</p>"
ARTICLE_TEXT = f"The title\n{FIRST}\nShort.\nNext\none\ntwo\n{SECOND}"
MENU_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/a>About us</a></ul>"
)

LAYOUTS = {
    "tags": f"""<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}
        <aside>{OTHER}</aside><footer>Filed under things</footer></article>
        <section id=comments><article><p>{OTHER}</article></section></main><footer>{OTHER}""",
    "names": f"""<body class="has-sidebar"><div class="cookieBar">We use cookies.</div>
        <div id=top-nav>{MENU_HTML}</div><div class="wrap with-sidebar"><div class=post-body>{ARTICLE_HTML}
        <div class=ad-slot>Buy this now.</div></div><div class=sidebar><p>{OTHER}</div></div>
        <div class=comment><div class=content>{OTHER}</div></div><form><p>Write to us.</form>""",
    "nothing": f"""<div class=x1>{MENU_HTML}</div><div class=x2>{ARTICLE_HTML}</div>
        <div class=x3><h3>More</h3>{MENU_HTML}</div><div class=x4>© 2020 Someone</div>""",
    "article alone": f"<div>Welcome to us.</div><article>{ARTICLE_HTML}</article><div><p>Nice post!</div>",
    "wrapped": f"<form><div class=sidebar-right><div>{ARTICLE_HTML}</div><div id=menu>{MENU_HTML}</div></form>",
    "styled": "<div class='post border-bottom'>{}</div><p class=text-small>Made by us".format(
        ARTICLE_HTML.replace("<h1>", "<div class=post-header><h1>")
        .replace("</h1>", "</h1><p>By someone</div>")
        .replace("<h2>", "<h2 class=section-header>")
    ),
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>Our offer of the week.<tr><td>© 2020</table>",
    "sections": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML.replace('<h2>', '<section><h2>')}</div><p>Bye now.",
    "teasers": f"""<main><article>{ARTICLE_HTML}</article><article><h2><a href=/x>More</a></h2><p>Read on.
        </article><section><h2>Your views</h2><div><p>{OTHER}</div></section></main>""",
    "fragment": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(table(spark, [], "html string"))


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(20, 6))
    edges = rng.integers(0, 2, (20, 6))
    transitions = rng.normal(size=(2, 2, 2))
    lengths = rng.integers(1, 7, 20)
    mask = np.arange(6) < lengths[:, None]
    marginals, transition_counts = compute_marginals(
        scores * mask, edges, mask, transitions
    )
    for row, n in enumerate(lengths):
        label_sequences = np.array(list(itertools.product([0, 1], repeat=n)))
        transition_indices = (
            edges[row, 1:n],
            label_sequences[:, :-1],
            label_sequences[:, 1:],
        )
        weights = np.exp(
            label_sequences @ scores[row, :n]
            + transitions[transition_indices].sum(axis=1)
        )
        weights /= weights.sum()
        best_path = ChainCrf({}, transitions.tolist()).viterbi(
            scores[row, :n].tolist(), edges[row, :n]
        )
        assert best_path == label_sequences[weights.argmax()].tolist()
        assert marginals[row, :n] == pytest.approx(weights @ label_sequences)
        np.subtract.at(transition_counts, transition_indices, weights[:, None])
    assert transition_counts == pytest.approx(np.zeros((2, 2, 2)), abs=1e-9)


def test_blocks_contain_visible_text_with_entities_decoded():
    html = """<head><title>T</title><style>p{}</style><script>"</p>"</script><body><!-- c -->
        <p>a<b>b</b> &amp;&#33;&eacute;<br>c\n\td<script>x</script> e<span hidden>f</span>
        <p style="display: none">g<p>h<![odd]><div>i<hr>j<svg><text>k</text></svg></div>l"""
    assert [block.text for block in parse_leaf_blocks(html)] == [
        "ab &!é c d e",
        "h",
        "i",
        "j",
        "l",
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(model, layout):
    assert main_text(LAYOUTS[layout], model) == ARTICLE_TEXT


def test_accuracy_on_held_out_layouts(model):
    is_correct = []
    for page in generate_labelled_layouts(200, seed=1):
        extracted_lines = set(main_text(page, model).split("\n"))
        is_correct += [
            (b.text in extracted_lines) == b.label
            for b in featurize_blocks(page)
            if " " in b.text
        ]
    assert np.mean(is_correct) > 0.97


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/!&[-=\"' x", "<p", "<nav>", "</p>", "<a href", "<li>", "&#"]
        )
    )
)
def test_malformed_html_does_not_raise(model, fragments):
    assert "  " not in main_text("".join(fragments), model)


def test_learns_site_specific_layout_from_labelled_pages(spark, model):
    template = "<article data-label=main><p>{}</p><address data-label=other>{}</address></article>"
    pages = [
        (template.format(prose(seed, 30), prose(-seed, 30)),) for seed in range(1, 60)
    ]
    site_model = train_extractor(table(spark, pages, "html string"), n_layouts=100)
    unseen_page = f"<article><p>{FIRST}</p><address>{OTHER}</address></article>"
    assert [main_text(unseen_page, m) for m in (model, site_model)] == [
        f"{FIRST}\n{OTHER}",
        FIRST,
    ]


def test_duplicate_pages_do_not_skew_sample(spark):
    pages = [(prose(seed, 5),) for seed in range(20)]
    sample = sample_pages(table(spark, pages, "html string"), 5)
    skewed_df = table(spark, [(sample[0],)] * 50 + pages[::-1], "html string")
    assert sample_pages(skewed_df, 5) == sample
    assert len(set(sample)) == 5


def test_extract_main_text_handles_empty_nested_long_and_duplicate_pages(spark, model):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU_HTML}</nav>", ""),
        *[(ARTICLE_HTML, ARTICLE_TEXT)] * 2,
    ]
    cases += [("<div>" * 20_000 + ARTICLE_HTML, ARTICLE_TEXT), (FIRST, FIRST)]
    cases += [(f"<article>{ARTICLE_HTML * 2000}", "\n".join([ARTICLE_TEXT] * 2000))]
    pages_df = table(spark, [(html,) for html, _ in cases], "html string")
    actual = [
        text for (text,) in pages_df.select(extract_main_text("html", model)).collect()
    ]
    assert [text == expected for text, (_, expected) in zip(actual, cases)] == [
        True
    ] * len(cases)
