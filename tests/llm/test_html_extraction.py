"""Tests for HTML block parsing, BiLSTM gradients and main text extraction. Inline pages are synthetic."""

import html
import random
import re

import numpy as np
import pytest

from bomcast.llm import queries
from bomcast.llm.html_blocks import Page
from bomcast.llm.html_extraction import (
    extract_main_text,
    fit_labeller,
    predict_main_texts,
)
from bomcast.llm.lstm import UNLABELLED, BiLstm
from tests.compare import assert_rows_equal
from tests.llm.corpus import random_sentence, with_clashing_columns
from tests.tables import make_df

MENU = '<ul><li><a href="/">Home</a><li><a href="/a">News</a><li><a href="/b">About us</a></ul>'

# {a}, {b} and {c} are article paragraphs; {x} and {y} are long boilerplate texts.
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{MENU}</header>
        <main><article><header><h1>Title</h1></header><p>{{a}}</p>
        <aside><p>{{x}}</p></aside><p>{{b}}</p><div class="ad-slot">{{y}}</div><p>{{c}}</p>
        </article><section id="comments"><h2>Two notes</h2><article><p>{{x}}</p></article>
        <article><p>{{y}}</p></article></section></main><footer><p>{{y}}</p></footer>""",
    "named": f"""<div id="cookieBanner"><p>{{y}}</p><button>OK</button></div>
        <div class="page has-sidebar"><div class="top-nav">{MENU}</div><div class="post-body">
        <h2>Title</h2><div>{{a}}</div><div>{{b}}</div><div>{{c}}</div></div>
        <div class="sidebar"><p>{{x}}</p></div><div class="comment"><b>ann</b><p>{{x}}</p></div>
        </div><div class="site-footer">{{y}}</div>""",
    "bare": f"""<div class="k1">{MENU}</div>
        <div class="k2"><h1>Title</h1><p>{{a}}<p>{{b}}<p>{{c}}</div>
        <div class="k3"><h3>More</h3>{MENU}</div><div class="k4">&copy; 2024 Site</div>""",
    "table": f"""<table><tr><td>{MENU}<td><h1>Title</h1>{{a}}<br><br>{{b}}<p>{{c}}</table>
        <div id="footer">Imprint</div>""",
    "form around all": f"""<form><nav>{MENU}</nav><article><h1>Title</h1><p>{{a}}</p>
        <ul><li>{{b}}</ul><blockquote>{{c}}</blockquote></article>
        <div class="newsletter"><p>{{x}}</p></div></form>""",
    "fragment": "<h1>Title</h1><p>{a}</p><p>{b}</p><p>{c}</p>",
}


def make_pages(spark, rows):
    return with_clashing_columns(
        make_df(spark, rows, "page_id bigint, url string, html string")
    )


@pytest.fixture(scope="module")
def labeller(spark, tiny):
    return fit_labeller(queries.table(spark, tiny, "pages"))


@pytest.mark.parametrize(
    "markup, texts",
    [
        ("<P>a<b>b</b>c<br>d\n\t e<p>f</P>g", ["abc d e", "f", "g"]),
        (
            "<title>t</title><script>'</p><p>'</script ><style>p{}</style>a<!-- <p> -->b",
            ["ab"],
        ),
        (
            "&lt;b&gt; &amp;lt; &#233;&#x8336;&nbsp;&bogus; 1 < 2",
            ["<b> &lt; é茶 &bogus; 1 < 2"],
        ),
        ('<p title="a>b" data-x=\'<p>\'>a<img alt=">">b</p>', ["ab"]),
        (
            "<p>a<i hidden>x<i>y</i>z</i>b</p><div style='display: none'><p>x</div>",
            ["ab"],
        ),
        (
            "<svg><title/><text>x</text></svg><select><option>x</select></div></b>a<p class=",
            ["a"],
        ),
        ("<div>" * 50_000 + "deep" + "<!--" * 50_000, ["deep"]),
        ("a &#" + "9" * 5000 + ";", ["a \ufffd"]),
    ],
    ids=[
        "inline",
        "scripts",
        "references",
        "quotes",
        "hidden",
        "broken",
        "deep",
        "endless number",
    ],
)
def test_blocks_contain_visible_text(markup, texts):
    assert [block.text for block in Page(markup).blocks] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(12)
    network = BiLstm(features=4, embedded=3, hidden=2)
    network.weights = {
        name: rng.normal(size=weight.shape) for name, weight in network.weights.items()
    }
    features = rng.normal(size=(8, 4))
    lengths = np.array([2, 0, 5, 1])
    labels = np.array([1, 0, 1, UNLABELLED, 0, 0, 1, 1])

    def compute_loss():
        logits = network.logits(network.embed(features), lengths)
        return np.sum((np.logaddexp(0, logits) - labels * logits)[labels != UNLABELLED])

    for name, gradient in network.gradients(features, labels, lengths).items():
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        base_loss = compute_loss()
        network.weights[name] += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-3
        )


def test_network_uses_bidirectional_context():
    rng, sequences = np.random.default_rng(13), []
    for _ in range(400):
        start, end = sorted(rng.choice(12, 2, replace=False))
        features = np.column_stack(
            [np.ones(12), np.arange(12) == start, np.arange(12) == end]
        )
        sequences.append(
            (features, ((start < np.arange(12)) & (np.arange(12) < end)).astype(int))
        )
    network = BiLstm(features=3)
    network.fit(sequences[50:], epochs=10)
    features, labels = map(np.concatenate, zip(*sequences[:50]))
    assert (
        np.mean(
            (network.logits(network.embed(features), np.full(50, 12)) > 0) == labels
        )
        > 0.99
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(labeller, layout):
    rng = random.Random(14)
    texts = dict(
        zip("abcxy", (random_sentence(rng, length) for length in (70, 2, 45, 50, 25)))
    )
    expected = "Title {a} {b} {c}".format(**texts)
    assert predict_main_texts(labeller, [LAYOUTS[layout].format(**texts)]) == [expected]


def test_extracts_exact_article_text_from_unseen_crawled_pages(spark, small, labeller):
    pages_df = queries.table(spark, small, "pages")
    expected = []
    for page_id, url, markup in pages_df.collect():
        article = re.search("<article>.*</article>", markup, re.DOTALL)[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(extract_main_text(pages_df, labeller), expected)


def test_handles_edge_case_rows_and_very_long_page(spark, labeller):
    rng = random.Random(15)
    paragraphs = [random_sentence(rng, 20) for _ in range(6000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU}</nav>", ""),
        ("Just \U0001f375.",) * 2,
    ]
    cases += [
        (
            f"<nav>{MENU}</nav><article><p>{'<p>'.join(paragraphs)}</article>",
            " ".join(paragraphs),
        )
    ]
    actual_df = extract_main_text(
        make_pages(spark, [(None, None, case[0]) for case in cases] * 2), labeller
    )
    assert_rows_equal(
        actual_df, [(None, None, text, len(text)) for _, text in cases] * 2
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_pages(spark, [])
    assert extract_main_text(empty_df, fit_labeller(empty_df)).collect() == []
