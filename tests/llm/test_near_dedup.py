"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tiltwatch.llm.near_dedup import fast_sketches, near_duplicate_groups


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs_groups(rows: list[tuple[int, str | None]]) -> dict[int, int]:
    sets = {i: shingle_set(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            common = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: root(i) for i in sets}


def made_up_rows(seed: int) -> list[tuple[int, str | None]]:
    """Random word lists with chains of edited copies, exact copies and odd texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=4))
    rows, next_id = [], 0
    for group in range(12):
        text = [word() for _ in range(rng.randint(40, 120))]
        for _ in range(rng.choice([1, 2, 5, 25])):
            rows.append((next_id, rng.choice([" ", "\n", "  "]).join(text)))
            next_id += 1
            text = list(text)
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = word()
    base = [word() for _ in range(100)]
    for _ in range(40):  # copies of a text that is not there itself, close to some others of them only
        text = [word() if rng.random() < 0.022 else w for w in base]
        rows.append((next_id, " ".join(text)))
        next_id += 1
    odd = [None, "", " \n\t", "One", "one", "one two three", "ONE two Three", "a b c d e", "a b c d e f", "\x00 \x00", "x y"]
    return rows + [(next_id + n, t) for n, t in enumerate(odd)]


@pytest.mark.parametrize("lot", [4096, 3])
def test_groups_equal_all_pairs(spark, make_docs, monkeypatch, lot):
    monkeypatch.setattr("tiltwatch.llm.near_dedup.LOT", lot)
    rows = made_up_rows(seed=1)
    found = {r.doc_id: r for r in near_duplicate_groups(spark, make_docs(rows)).collect()}
    expected = all_pairs_groups(rows)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(shingle_set(t)) for i, t in rows}
    assert all(r.kept == (i == expected[i]) for i, r in found.items())


def test_missing_and_repeated_ids_and_no_rows(spark, make_docs):
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (9, "A b c d e f")]
    found = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicate_groups(spark, make_docs(rows)).collect()), key=str)
    assert found == [(7, 7, True), (7, 7, True), (9, 7, False), (None, None, True)]
    assert near_duplicate_groups(spark, make_docs([])).collect() == []


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(5)
    for size in (1, 3, 40, 4000):
        common, left, right = (rng.integers(0, 1 << 48, size, np.uint64) for _ in range(3))
        values = np.concatenate([common, left, common, right])
        sketch = fast_sketches(values, np.repeat([0, 1], 2 * size), 2, 2048)
        assert (sketch != 2**64 - 1).all()
        assert abs((sketch[0] == sketch[1]).mean() - 1 / 3) < 0.08 or size < 40
