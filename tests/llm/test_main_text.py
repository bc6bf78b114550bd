import itertools
from dataclasses import astuple

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyworks.llm.boosting import fit_trees
from tallyworks.llm.dom import parse_pages
from tallyworks.llm.dom_features import NodeStats, build_node_features
from tallyworks.llm.main_text import (
    decode,
    extract_main_text,
    fit_extractor,
    predict_main_texts,
)
from tallyworks.llm.page_layouts import generate_layout_examples
from tests.llm.corpus import prose, with_clashing_columns
from tests.support import column, table

FIRST = prose(1, 60)
SECOND = prose(2, 40)
THIRD = prose(4, 50)
CHATTER = prose(3, 90)
MENU = "<ul>" + '<li><a href="/a?b>c">Section</a>' * 5 + "</ul>"
STORY = f"<h1>The title</h1><p>{FIRST}<p>Short.<h2>More</h2><p>{SECOND}</p>"
TEXT = f"The title\n\n{FIRST}\n\nShort.\n\nMore\n\n{SECOND}"

# Synthetic test pages.
PAGES = [
    f"<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{STORY}</article></main><footer>{CHATTER}</footer>",
    f'<div id="cookieNotice"><p>{CHATTER}</div><div class="post-body">{STORY}</div><div id=sidebar><p>{CHATTER}</div>',
    f'<article>{STORY}<section class="comments"><article><div class="content"><p>{CHATTER}</div></article></section>',
    f'<form><div class="page has-sidebar"><div class="story">{STORY}</div><aside>{CHATTER}</aside></div></form>',
    f'<article>{STORY}<div class="ad">{CHATTER}</div><span class="share">Share</span><p hidden>Gone</p></article>',
    f"<div>{MENU}</div><div>{STORY}</div><div>{MENU}Made by us</div>",
    f"<table><tr><td>{MENU}<td>{STORY}</table><form><label>Mail</label><input><button>Go</button></form>",
    STORY,
    f"<div class=x1>{CHATTER}</div><article>{STORY}</article><div class=x2><p>{CHATTER}<p>{CHATTER}</div>",
    f'<article class="post tag-social">{STORY}<p class="advert">{CHATTER}</p><footer>Filed today</footer></article>',
    f'<main><div class="entry-header">{STORY.replace("</h1>", "</h1><p>By Jo</div><div class=entry-content>")}</main>',
    f"<article>{STORY.replace('<h2>', '<section><h2>')}</article><div><h3>Replies</h3><article><b>Al</b><p>{CHATTER}",
    f"<div>We use cookies on this site. <a>More</a></div><div><div>{STORY}</div><div><b>Al</b><p>{CHATTER}</div></div>",
    f'<div id="a"><div id="b">{MENU}</div><div role="main">{STORY}</div><div id="c"><h4>About</h4>{CHATTER}',
]

# Additional article fragments, as (markup, expected extracted text).
PARTS = [
    *[
        (
            f'<section id="{name}"><h2>On {name}</h2><p>{THIRD}</p></section>',
            f"On {name}\n\n{THIRD}",
        )
        for name in ("results", "discussion", "related-work", "social-impact")
    ],
    (
        f'<h2 id="side-effects">Side effects</h2><p>{THIRD}</p>',
        f"Side effects\n\n{THIRD}",
    ),
    (
        "<h2>Cited</h2><ul><li><a href=a>A study</a><li><a href=b>Another</a></ul>",
        "Cited\n\nA study\n\nAnother",
    ),
    (
        f'<p>{THIRD} <span class="advert">BUY <span>IT</span> NOW</span> and so on.</p>',
        f"{THIRD} and so on.",
    ),
    (f"<p>{THIRD}<span hidden> unseen</span>, and so on.</p>", f"{THIRD}, and so on."),
    (f"<script src=/js/app/>var leak = 1;</script><p>{THIRD}</p>", THIRD),
    (f'<script src="app.js"/><p>{THIRD}</p>', THIRD),
    (
        f'<p>{THIRD} <svg><path d="M0 0"/><text>i</text></svg> and so on.</p>',
        f"{THIRD} and so on.",
    ),
    (f'<pre>{THIRD} <span class="comment"># why</span></pre>', f"{THIRD} # why"),
]


def pages(spark, htmls):
    records = [(None, html, 0) for html in htmls]
    return with_clashing_columns(
        table(spark, "page_id long, html string, text int", records)
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(pages(spark, []))


def test_parser_decodes_entities_and_splits_text_into_blocks():
    html = (
        '<TITLE>No</TITLE><script>x="</p>"</script><!-- <p>no --><P>a &amp;amp; <b>b</b>c<br>d\n&#233;&nbsp; 1 < 2'
        "<div>e</span></p></div>f<hr>g&#" + "9" * 5000 + "; <style>never closed"
    )
    assert [text for text in parse_pages([html]).texts if text] == [
        "a &amp; bc d é 1 < 2",
        "e",
        "f",
        "g�",
    ]


@given(
    st.lists(st.tuples(st.integers(0, 7), st.integers(-5, 5)), min_size=1, max_size=8)
)
def test_decode_maximizes_score_under_parent_constraint(nodes):
    parent = np.array(
        [min(parent_idx, node) for node, (parent_idx, _) in enumerate(nodes)]
    )
    logits = np.array([logit for _, logit in nodes], float)
    masks = map(np.array, itertools.product([False, True], repeat=len(nodes)))
    best_score = max(
        logits[mask].sum() for mask in masks if (mask[parent] >= mask).all()
    )
    selected = decode(parent, logits)
    assert (selected[parent] >= selected).all() and logits[selected].sum() == best_score


@pytest.mark.parametrize("number", range(len(PAGES)))
def test_extracts_main_text_from_handwritten_layouts(model, number):
    assert predict_main_texts([PAGES[number]], model) == [TEXT]


@pytest.mark.parametrize(("markup", "text"), PARTS)
def test_preserves_article_content_and_removes_boilerplate(model, markup, text):
    replies = f"<h2>Replies</h2><div><b>Al</b><p>{CHATTER}</div><div><b>Bo</b><p>{CHATTER}</div>"
    boilerplate = f'<section id="discussion">{replies}</section><div id="related"><h3>More</h3>{MENU}</div>'
    body = f'{STORY}{markup}<section id="comments">{replies}</section>'
    htmls = [
        f"<article>{STORY}{markup}</article>",
        f"<nav>{MENU}</nav><article>{body}</article>{boilerplate}",
    ]
    assert predict_main_texts(htmls, model) == [f"{TEXT}\n\n{text}"] * 2


def test_logits_match_reference_tree_traversal(model):
    def traverse(node, feature, threshold, leaves):
        idx = 0
        while idx < len(feature):
            idx = 2 * idx + (2 if node[feature[idx]] > threshold[idx] else 1)
        return leaves[idx - len(feature)]

    matrix = build_node_features(NodeStats(parse_pages(PAGES)))
    trees = list(zip(*astuple(model)))
    assert model.logits(matrix) == pytest.approx(
        [sum(traverse(node, *tree) for tree in trees) for node in matrix.T]
    )


def test_decision_stump_selects_optimal_split():
    rng = np.random.default_rng(0)
    matrix = rng.integers(0, 6, (5, 4000)).astype(np.float32)
    labels = rng.random(4000) < 0.15 + 0.5 * (matrix[3] > 1) + 0.2 * (matrix[0] > 3)

    def loss(split):
        right = matrix[split[0]] > split[1]
        return sum(side.sum() * labels[side].var() for side in (right, ~right))

    stump = fit_trees(matrix, labels, trees=1, depth=1)
    assert (stump.features[0, 0], stump.thresholds[0, 0]) == min(
        itertools.product(range(5), range(5)), key=loss
    )


def test_accuracy_on_held_out_layouts(model):
    htmls, expected = zip(*generate_layout_examples(600, seed=1))
    assert sum(
        pred == text for pred, text in zip(predict_main_texts(htmls, model), expected)
    ) >= 0.95 * len(expected)


def test_learns_custom_convention_from_annotated_pages(spark):
    def make_page(seed: int) -> tuple[str, str]:
        body, dialog = prose(seed, 50), prose(-seed, 30)
        return (
            f"<article><p>{body}</p><dialog><pre>{dialog}</pre></dialog></article>",
            f"{body}\n\n{dialog}",
        )

    annotated = table(spark, "html string, text string", map(make_page, range(1, 150)))
    html, text = make_page(999)
    assert predict_main_texts(
        [html], fit_extractor(pages(spark, []), annotated=annotated)
    ) == [text]


def test_learns_from_300_kb_annotated_page(spark, model):
    blocks = [(prose(seed, 50), prose(-seed, 30)) for seed in range(1, 700)]
    html = "<article>" + "".join(
        f"<p>{body}</p><dialog><pre>{dialog}</pre></dialog>" for body, dialog in blocks
    )
    text = "\n\n".join(itertools.chain(*blocks))
    retrained = fit_extractor(
        pages(spark, []),
        annotated=table(spark, "html string, text string", [(html, text)]),
    )
    assert len(html) > 300_000 and predict_main_texts([html], retrained) == [
        text
    ] != predict_main_texts([html], model)


def test_handles_edge_case_pages(spark, model):
    paragraphs = [prose(n, 30) for n in range(20_000)]
    deep_html = "<div>" * 50_000 + STORY
    wide_html = "<article><p>" + "<p>".join(paragraphs)
    df = pages(
        spark,
        [None, "", f"<nav>{MENU}</nav>", PAGES[0], PAGES[0], deep_html, wide_html],
    )
    assert column(extract_main_text(df, model), "text") == [
        "",
        "",
        "",
        TEXT,
        TEXT,
        TEXT,
        "\n\n".join(paragraphs),
    ]
    assert extract_main_text(pages(spark, []), model).collect() == []
