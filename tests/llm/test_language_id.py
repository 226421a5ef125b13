"""The network's gradients, and its predictions on held-out made-up texts."""

from __future__ import annotations

import random

import numpy as np

from tiltwatch.llm import language_id
from tiltwatch.llm.language_id import identify_languages, new_layer, read, read_back


def test_backpropagation_equals_numeric_gradient():
    rng = np.random.default_rng(2)
    layer = {name: w.astype(np.float64) for name, w in new_layer(rng, 3).items()}
    rows = rng.integers(0, 4, (6, 5)).astype(np.uint8)
    inside = (np.arange(6)[:, None] < [6, 6, 4, 1, 6]).astype(np.float32)
    errors = rng.standard_normal((6, 5, 3))
    trace = []
    found = read_back(layer, rows, inside, read(layer, rows, inside, trace), trace, errors)
    for name, weights in layer.items():
        for at in [(0, 0), (1, 2), (2, 1)]:
            sides = []
            for shift in (0.02, -0.02):
                layer[name] = weights.copy()
                layer[name][at] += shift
                sides.append((read(layer, rows, inside) * errors).sum())
            layer[name] = weights
            assert abs((sides[0] - sides[1]) / 0.04 - found[name][at]) < 0.02


def test_held_out_texts(spark):
    """Two made-up languages that differ in the letters that follow each other."""
    rng = random.Random(3)

    def text(lang):
        parts = ["ka", "lo", "mi"] if lang == "xa" else ["ak", "ol", "im"]
        return " ".join("".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(rng.randint(8, 200)))

    rows = [(i, text(lang), lang) for i, lang in enumerate(["xa", "xb"] * 150)]
    odd = [(900, None, "xa"), (901, "", "xa"), (902, "12 !?", "xb"), (None, text("xb"), "xb"), (7, text("xa"), None), (7, text("xa"), None)]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string")
    found = identify_languages(docs, docs.where("doc_id < 200")).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in found)
    expected = {i: lang for i, _, lang in rows if i >= 200}
    right = [r.lang_pred == expected[r.doc_id] for r in found if r.doc_id in expected]
    assert len(right) == 100 and sum(right) >= 98
    by_id = {r.doc_id: r.lang_pred for r in found}
    assert [by_id[i] for i in (900, 901, 902, None)] == ["und", "und", "und", "xb"]


def test_nothing_to_learn_from_and_one_language(spark):
    docs = spark.createDataFrame([(1, "abc", None), (2, "some text", None)], "doc_id bigint, text string, lang string")
    assert {r.lang_pred for r in identify_languages(docs, docs).collect()} == {language_id.UNKNOWN}
    assert identify_languages(docs.limit(0), docs).collect() == []
    one = docs.fillna("xx", ["lang"])
    assert {r.lang_pred for r in identify_languages(docs, one).collect()} == {"xx"}
