"""Tests for HTML block parsing, the LSTM and main text extraction. All pages are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cardvigil.llm import html_extraction, lstm
from cardvigil.llm.html_blocks import leaf_blocks, path_bits
from cardvigil.llm.page_layouts import generate_synthetic_pages
from tests import support
from tests.llm.corpus import random_text, collect_results, with_conflicting_columns

PAGE_SCHEMA = "page_id long, html string"
ONE = f"{random_text(60, 1)}."
TWO = f"{random_text(45, 2)}."
MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a><li><a href='/us'>About us</a></ul>"
SEMANTIC_PAGE = f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{margin: 0}}</style></head>
<body class="has-sidebar"><header><h2>The Daily Example</h2><nav>{MENU}</nav></header>
<div id="cookie-notice"><p>{random_text(25, 3)}.</p><button>Accept</button></div>
<main><article><header><h1>Fish &amp; chips</h1></header><p>{ONE}
<div class="ad-slot">{random_text(20, 4)}.</div>
<h2>Next</h2><ul><li>salt<li>vinegar</ul><p>{TWO}</article>
<section id="comments"><h3>2 comments</h3><article><p>{random_text(50, 5)}.</p></article>
<form><label>Your name</label><textarea><p>x</textarea></form></section></main>
<aside><p>{random_text(40, 6)}.</p></aside><footer>&copy; 2024</footer></body></html>"""
PAGE_WITH_CLASS_HINTS = f"""<body><div id="header">Example</div><div class="mainMenu">{MENU}</div>
<div class="post-body"><h1>Title</h1><p>{ONE}</p><p>{TWO}</p></div>
<div class="comment-list"><p>{random_text(50, 7)}.</p></div><div class="site-footer">Imprint</div>"""
PAGE_WITHOUT_HINTS = f"""<body><div>{MENU}</div>
<div><h1>Title</h1><p>{ONE}</p><p>{TWO}</p></div><div>{MENU}</div>"""
LONG_PAGE = (
    f"<nav>{MENU}</nav><article>{f'<p>{ONE}' * 5000}</article><footer>Bye</footer>"
)


@pytest.fixture(scope="module")
def extractor(spark):
    """Train an extractor with an empty pages table, so every test page is unseen."""
    return html_extraction.train(support.frame(spark, [], PAGE_SCHEMA))


@pytest.mark.parametrize(
    "source, texts",
    [
        (
            "<P>a<b>b</b>\n c<br>d<p>e&nbsp;&#233;&lt;i&gt; &amp;amp;",
            ["ab c d", "e é<i> &amp;"],
        ),
        ('<script>s = "</p><p>x"</SCRIPT >a<!-- <p>y -->b<svg/><?c?>', ["ab"]),
        (
            "<a title='>' href=x>1 < 2</a> <3<div> </div></nothing>z<p unfinished",
            ["1 < 2 <3", "z"],
        ),
        ("a<script>never closed<p>b", ["a"]),
        (f"&#{'9' * 5000}; &#{'0' * 5000}65;", ["\ufffd A"]),
        ("<div><b>" * 50_000 + "deep" + "</i>" * 50_000, ["deep"]),
    ],
    ids=["inline", "hidden", "broken", "unclosed", "references", "nested"],
)
def test_extracts_leaf_block_text(source, texts):
    assert [block.text for block in leaf_blocks(source)] == texts


def test_paths_follow_implied_end_tags():
    blocks = leaf_blocks("<nav><p><a>one<p>two</nav><p>three <a>more</a>")
    paths = [["nav", "p", "a"], ["nav", "p"], ["p"]]
    assert [block.path for block in blocks] == list(map(path_bits, paths))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    base_model = lstm.SequenceLabeller.untrained(3, rng, dense=4, hidden=2)
    model = lstm.SequenceLabeller(
        *[5 * param.astype(float) for param in base_model.parameters]
    )
    features = rng.normal(size=(9, 3))
    labels = rng.random(9) < 0.5
    lengths = np.array([2, 0, 6, 1])

    def compute_loss() -> float:
        return -np.log(np.abs(model.probabilities(features, lengths) - ~labels)).mean()

    for param, gradient in zip(
        model.parameters, model.gradients(features, lengths, labels)
    ):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_lstm_learns_bidirectional_dependencies():
    sequences = []
    for first, last in np.ndindex(2, 2):
        features = np.zeros((6, 2), np.float32)
        features[0, 0], features[-1, 1] = first, last
        sequences.append((features, np.full(6, first and last)))
    model = lstm.fit(sequences, steps=200)
    for features, labels in sequences:
        assert ((model.probabilities(features, np.array([6])) > 0.5) == labels).all()


def test_generalises_to_holdout_layouts(extractor):
    sources, main_texts = zip(*generate_synthetic_pages(300, seed=1))
    texts = extractor.extract(pa.array(sources)).to_pylist()
    matches = [
        set(text.split("\n\n")) - {""} == blocks
        for text, blocks in zip(texts, main_texts)
    ]
    assert np.mean(matches) >= 0.9


def test_extracts_main_text_from_handwritten_and_edge_case_pages(spark, extractor):
    cases = [
        (SEMANTIC_PAGE, ["Fish & chips", ONE, "Next", "salt", "vinegar", TWO]),
        (PAGE_WITH_CLASS_HINTS, ["Title", ONE, TWO]),
        *[(PAGE_WITHOUT_HINTS, ["Title", ONE, TWO])] * 2,
        (LONG_PAGE, [ONE] * 5000),
        *[(source, []) for source in (None, "", f"<nav>{MENU}</nav>")],
    ]
    pages_df = support.frame(
        spark, list(enumerate(source for source, _ in cases)), PAGE_SCHEMA
    )
    pages_df = (
        with_conflicting_columns(pages_df).withColumn("text", lit(0)).repartition(8)
    )
    actual = sorted(
        collect_results(
            html_extraction.extract_main_text(pages_df, extractor), "page_id", "text"
        )
    )
    assert actual == list(enumerate("\n\n".join(blocks) for _, blocks in cases))
    assert (
        html_extraction.extract_main_text(pages_df.limit(0), extractor).collect() == []
    )
