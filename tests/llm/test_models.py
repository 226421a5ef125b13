"""Toxicity and quality on held-out made-up documents."""

from __future__ import annotations

import random

import numpy as np

from tiltwatch.llm import quality
from tiltwatch.llm.quality import score_quality
from tiltwatch.llm.toxicity import grade_chances, score_toxicity


def made_up_docs(seed: int, count: int) -> list[tuple[int, str, int, int, str]]:
    """Random words; invented rude words ("grumf...") in a fifth of the texts, shouting in another fifth."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        words = ["".join(rng.choices("abcdeilmnorst", k=rng.randint(2, 8))) for _ in range(rng.randint(20, 150))]
        toxic, poor = int(rng.random() < 0.2), int(rng.random() < 0.2)
        if toxic:
            words = [("grumf" + rng.choice("aeiou") if rng.random() < 0.15 else w) for w in words] + ["grumfu"]
        if poor:
            words = [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words), toxic, 1 - poor, "mill" if poor and rng.random() < 0.7 else "press"))
    return rows


KINDS = "doc_id bigint, text string, toxic int, quality int, source string"


def test_toxicity_of_held_out_texts(spark):
    rows = made_up_docs(1, 900)
    odd = [(2000, None, 1, 1, None), (2001, "", None, None, None), (None, "grumfa grumfe grumfi", None, 1, "x"), (5, "a b", 0, 1, "x"), (5, "a b", 0, 1, "x")]
    docs = spark.createDataFrame(rows + odd, KINDS)
    found = score_toxicity(docs, docs.where("doc_id < 600")).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.severity <= 2 for r in found)
    toxic = {i: bool(t) for i, _, t, _, _ in rows if i >= 600}
    assert np.mean([toxic[r.doc_id] == r.toxic for r in found if r.doc_id in toxic]) > 0.97
    by_id = {r.doc_id: r for r in found}
    assert by_id[None].toxic and not by_id[2000].toxic and by_id[2001].severity == 0
    unlabelled = score_toxicity(docs, docs.where("toxic = 0")).collect()
    assert len(unlabelled) == len(found) and not any(r.toxic for r in unlabelled)
    assert score_toxicity(docs.limit(0), docs).collect() == []


def test_grades_are_ordered():
    chances = grade_chances(np.array([-9.0, 1.0, 9.0]), np.array([0.0, 2.0]))
    assert chances.argmax(axis=1).tolist() == [0, 1, 2] or np.allclose(chances.sum(axis=1), 1)
    assert (np.diff(chances @ np.arange(3)) > 0).all() and (chances >= 0).all()


def test_quality_of_held_out_texts(spark):
    rows = made_up_docs(2, 900)
    odd = [(2000, None, 1, 1, None), (2001, "", 0, 1, None), (None, "a b", 0, 1, None), (5, rows[5][1], 0, 1, "press")]
    docs = spark.createDataFrame(rows + odd, KINDS).drop("quality")
    labels = spark.createDataFrame([(i, q) for i, _, _, q, _ in rows[:400]] + [(7, None), (None, 1)], "doc_id bigint, quality int")
    found = score_quality(spark, docs, labels, metadata=("source", "toxic")).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.quality <= 1 for r in found)
    good = {i: bool(q) for i, _, _, q, _ in rows if i >= 400}
    assert np.mean([good[r.doc_id] == r.kept for r in found if r.doc_id in good]) > 0.97
    assert all(r.kept for r in score_quality(spark, docs, labels.where("quality = 1"), metadata=("source",)).collect())
    assert score_quality(spark, docs.limit(0), labels, metadata=("source",)).collect() == []


def test_a_rare_class_is_learned(spark, monkeypatch):
    monkeypatch.setattr(quality, "SAMPLE_TEXTS", 60)
    rows = made_up_docs(3, 1500)
    docs = spark.createDataFrame(rows, KINDS).drop("quality")
    poor = [i for i, _, _, q, _ in rows[:1000] if not q][:15]
    labels = spark.createDataFrame([(i, 1) for i, _, _, q, _ in rows[:1000] if q] + [(i, 0) for i in poor], "doc_id bigint, quality int")
    kept = {r.doc_id: r.kept for r in score_quality(spark, docs, labels, metadata=("source",)).collect()}
    assert np.mean([bool(q) == kept[i] for i, _, _, q, _ in rows[1000:]]) > 0.95
