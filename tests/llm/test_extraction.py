"""Tests for HTML block parsing, LSTM gradients and content extraction from held-out synthetic pages."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from cartlens.llm import corpus, lstm
from cartlens.llm.extraction import train_labeller
from cartlens.llm.html_blocks import Page
from cartlens.llm.page_labels import SyntheticLayoutGenerator
from tests.llm.support import random_words, random_text, with_conflicting_columns
from tests.support import data_dir, frame, rows_of

TITLE = "Harbour ferry returns after a long winter"
STORY = [
    "The old ferry left the quay at seven this morning, for the first time since the ice closed the bay in December.",
    "About forty people were on board. Most of them work in the town and have had to take the long road around.",
    "The timetable will be the same as last year, with an extra evening crossing on Fridays from June onwards.",
]
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in STORY)
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/">{name}</a></li>'
        for name in ("Front page", "Weather", "Boats")
    )
    + "</ul>"
)
ASIDE = "Our neighbours in the north have had a much milder season, and their boats never stopped running at all."
LAYOUTS = {
    "semantic": f"""<header><h1>Bay Courier</h1><nav>{LINKS}</nav></header><main><article>
        <header><h1>{TITLE}</h1></header>{PARAGRAPHS}<footer>Filed under transport</footer></article>
        <section id="comments"><h2>2 comments</h2><article><p>{ASIDE}</p></article></section></main>
        <aside><p>{ASIDE}</p></aside><footer>{ASIDE}</footer>""",
    "named": f"""<div class="cookie-banner"><p>{ASIDE}</p><button>OK</button></div><div id="mainMenu">{LINKS}</div>
        <div class="page has-sidebar"><div class="post"><h2>{TITLE}</h2><p>{STORY[0]}<div class="ad-slot">{ASIDE}</div>
        <p>{STORY[1]}<form><label>Your address</label><input></form><p>{STORY[2]}</div><div class="comments">
        <div class="comment"><p>{ASIDE}</p></div></div><div class="sidebar"><p>{ASIDE}</p></div></div>""",
    "nameless": f"""<div class="x1">{LINKS}</div><div class="q7"><div class="k2"><h1>{TITLE}</h1>{PARAGRAPHS}</div>
        <div class="z9"><h3>More</h3>{LINKS}</div></div><div class="w4">© Bay Courier</div>""",
    "table": f"""<table><tr><td>{LINKS}</td><td><h1>{TITLE}</h1>{PARAGRAPHS}</td></tr>
        <tr><td>Copyright Bay Courier <a href="/">Contact</a></td></tr></table>""",
    "bare": f"<h1>{TITLE}</h1>{PARAGRAPHS}",
    "flat": f"<body><nav>{LINKS}</nav><h1>{TITLE}</h1>{PARAGRAPHS}<footer>{ASIDE}</footer></body>",
}
MARKUP = "<p>,</p>,<b>,</b>,<li>,<div hidden>,</div>,<a>,<svg>,</svg>,<![,<!--,<,&,x, ".split(
    ","
)


@pytest.fixture(scope="module")
def labeller(spark):
    return train_labeller(corpus.load_pages(spark, data_dir("sf0.001")))


@pytest.mark.parametrize(
    "source, blocks",
    [
        (
            "<p>a<b>b</b>\n c<br>d<p>&lt;e&gt;&nbsp;&amp;amp; &#233;&eacute;",
            ["ab c d", "<e> &amp; éé"],
        ),
        (
            '<title>t</title><script>"</p>"</script>a<!-- <p>x -->b<style>p{}</style><a title="x>y">c',
            ["abc"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul></div>e", ["a", "b", "c", "d", "e"]),
        (
            '<p hidden>x<p>a<svg><g><text>x</text></g></svg>b<span style="display: none">x</span>',
            ["ab"],
        ),
        ('a<![if x]>b<p class="cut', ["ab"]),
        ("a<!-- never closed <p>x", ["a"]),
        ("1 < 2 and 3 > 2", ["1 < 2 and 3 > 2"]),
    ],
)
def test_parses_html_into_blocks(source, blocks):
    assert [block.text for block in Page.parse(source).blocks] == blocks


@given(strategies.lists(strategies.sampled_from(MARKUP)).map("".join))
@settings(deadline=None, database=None)
def test_malformed_html_yields_whitespace_normalized_text(labeller, source):
    (text,) = labeller.extract([source])
    assert text == " ".join(text.split())


def test_gradients_match_finite_differences_and_do_not_cross_pages():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 5, 1])
    parameters = {
        name: values.astype(float)
        for name, values in lstm.init_parameters(4, 3, rng).items()
    }
    inputs = rng.standard_normal((9, 4))
    weights = rng.standard_normal(9)
    forward_pass = lstm.ForwardPass(parameters, inputs, lengths)
    param_grads, input_grads = forward_pass.gradients(weights)
    for values, gradient in [
        (inputs, input_grads),
        *((parameters[name], param_grads[name]) for name in parameters),
    ]:
        perturbation = 1e-7 * rng.standard_normal(values.shape)
        values += perturbation
        finite_difference = (
            lstm.ForwardPass(parameters, inputs, lengths).logits - forward_pass.logits
        ) @ weights
        values -= perturbation
        assert finite_difference == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )
    # A block's label depends on every block in the same page and on none from other pages.
    assert np.flatnonzero(
        forward_pass.gradients(np.eye(9)[5])[1].any(axis=1)
    ).tolist() == [3, 4, 5, 6, 7]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(labeller, layout):
    assert labeller.extract([LAYOUTS[layout]]) == [" ".join([TITLE, *STORY])]


def test_label_accuracy_on_held_out_layouts(labeller):
    generator = SyntheticLayoutGenerator(random_words(5000, 1), seed=99)
    pages, labels = zip(*(generator.labelled_page() for _ in range(200)))
    assert (
        np.concatenate(labeller.label(pages)) == np.concatenate(labels)
    ).mean() >= 0.98


def test_extracts_article_from_held_out_pages(spark, labeller):
    pages = corpus.load_pages(spark, data_dir("sf0.1"))
    mismatches = 0
    for source, text in rows_of(
        pages.select("html", labeller.main_text(spark, "html"))
    ):
        article = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        mismatches += text != " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
    assert mismatches == 0


def test_handles_edge_case_long_and_duplicate_pages(spark, labeller):
    paragraphs = [f"{random_text(20, seed)}." for seed in range(15_000)]
    expected = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav><footer>{ASIDE}</footer>", ""),
        (STORY[0], STORY[0]),
        (STORY[0], STORY[0]),
        ("<div>" * 20_000 + f"<article>{PARAGRAPHS}", " ".join(STORY)),
        (
            f"<nav>{LINKS}</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>{ASIDE}",
            " ".join(paragraphs),
        ),
    ]
    pages = with_conflicting_columns(
        frame(spark, [row[:1] for row in expected], "html string"), "text", "lot"
    )
    assert rows_of(pages.select("html", labeller.main_text(spark, "html"))) == expected
