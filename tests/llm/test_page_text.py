"""Main text of made-up pages, and the likeliest labels against a trial of all of them."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from rxclaims.llm.labelled_pages import labelled_pages
from rxclaims.llm.page_text import Block, PageModel, _chances, apart, extract_text, read_blocks, standard_model

SCHEMA = "page_id long, url string, html string, text string, n_chars string"
PAGE = """<!DOCTYPE html><html><head><title>No text</title><script>if (a < b) "</p>"</script></head><body class=x>
<nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav><!-- <p>hidden</p> --><div class="ad">Buy this now.</div>
<article><h1>A  title &amp;\n more</h1><p>First line, with a <a href='/c?x=">"'>link</a> in it.<br>And more&nbsp;text.<p>Second, 1 < 2.
<div class="share">Share <a href="/f">here</a></div><ul><li>A point made in the article.</li></ul></article>
<section class="comments"><h2>2 comments</h2><p>I do not agree with any of this.</p></section><footer>&copy; 2024 Somebody. All rights reserved.</footer>"""


def test_blocks_of_broken_pages():
    def texts(html):
        return [b.text for b in read_blocks(html)]

    assert texts("") == texts("<!-- a") == texts("<p><!-- x ></p>") == texts("<a href='x>y") == []
    assert texts("a<b>b</b>c<p>d<p>e</div>f<br/>g<hr>h") == ["abc", "d", "ef g", "h"]
    assert texts("1 < 2 <3 &lt;p&gt; <? x ?><![CDATA[y]]></ z>&#233;") == ["1 < 2 <3 <p> é"]
    assert texts("<title><p>x</title>y<STYLE>p{}</p></Style >z<svg><text>q</text></svg><p title=\"a>b\" class=it's>w") == ["yz", "w"]
    assert texts("<script>never closed <p>x</p>") == [] and texts("x<textarea><b>y</textarea>") == ["x", "<b>y"]
    for hostile in ("<a b=\"", "<!--", "</", "<div>", "<p>x", "<div class='a'>x", "<script>"):
        read_blocks(hostile * 20_000, frozenset())


def test_pages_as_a_table(spark):
    rows = [(1, "u", PAGE), (1, "u", PAGE), (2, None, None), (3, "v", ""), (None, "w", "<p>Only this sentence, and nothing else at all."), (5, "x", "<nav><a>Menu</a></nav>")]
    pages = spark.createDataFrame([(*r, "own", "own") for r in rows], SCHEMA)
    got = extract_text(pages).collect()
    text = "A title & more\nFirst line, with a link in it. And more text.\nSecond, 1 < 2.\nA point made in the article."
    expected = [(1, "u", text), (1, "u", text), (2, None, ""), (3, "v", ""), (None, "w", "Only this sentence, and nothing else at all."), (5, "x", "")]
    assert [tuple(r) for r in got] == [(*r, len(r[2])) for r in expected]
    assert extract_text(pages.where("false")).count() == 0


def test_held_out_pages():
    model, exact, right, blocks = standard_model(), 0, 0, 0
    pages = labelled_pages(200, seed=2)
    for html, lines in pages:
        found = read_blocks(html)
        lines = {" ".join(line.split()) for line in lines}
        hits = [bool(label) == (b.text in lines) for b, label in zip(found, model.labels(found))]
        exact, right, blocks = exact + all(hits), right + sum(hits), blocks + len(hits)
    assert exact >= 0.85 * len(pages) and right >= 0.97 * blocks


@pytest.mark.parametrize("size", [1, 2, 6])
def test_labels_are_the_likeliest(size):
    rng = random.Random(size)
    for _ in range(50):
        steps = [[[rng.uniform(-2, 2) for _ in range(2)] for _ in range(2)] for _ in range(2)]
        blocks = [Block("x", {str(i)}, rng.randint(0, 1)) for i in range(size)]
        model = PageModel({str(i): rng.uniform(-3, 3) for i in range(size)}, 0.1, steps)
        scores = np.array([model.weights[str(i)] + 0.1 for i in range(size)])
        moves = apart(blocks)
        total = {
            labels: sum(s for s, label in zip(scores, labels) if label) + sum(steps[m][a][b] for m, a, b in zip(moves, labels, labels[1:]))
            for labels in product((0, 1), repeat=size)
        }
        assert tuple(model.labels(blocks)) == max(total, key=total.get)
        chances, pairs = _chances(scores, np.array(steps)[moves] if moves else np.zeros((0, 2, 2)))
        weight = {labels: np.exp(t) for labels, t in total.items()}
        for i in range(size):
            assert chances[i] == pytest.approx(sum(w for labels, w in weight.items() if labels[i]) / sum(weight.values()))
        for i in range(size - 1):
            assert pairs[i, 1, 0] == pytest.approx(sum(w for labels, w in weight.items() if labels[i : i + 2] == (1, 0)) / sum(weight.values()))
