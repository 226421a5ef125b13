"""Benchmark passages against a search with plain word lists."""

from __future__ import annotations

import random
import re

from tiltwatch.llm.decontaminate import find_benchmark_passages, words_hit


def split(text: str | None) -> list[str]:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def expected(docs, items, window=10):
    result = {}
    for i, text in docs:
        words, hit, found = split(text), set(), set()
        for item, item_text in items:
            sought = split(item_text)
            size = min(window, len(sought))
            runs = {tuple(sought[n : n + size]) for n in range(len(sought) - size + 1)} if sought else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in runs:
                    hit.update(range(at, at + size))
                    found.add(item)
        result[i] = (len(words), len(hit), found)
    return result


def test_matches_equal_plain_search(spark, make_docs):
    """Made-up items, whole, cut and altered, inside made-up documents."""
    rng = random.Random(4)
    word = lambda: rng.choice(["The", "the", "Öl", "a", "b", "c7", "x-y", "né", "don't"])
    items = [(n, " ".join(word() for _ in range(rng.choice([1, 3, 4, 9, 10, 11, 40])))) for n in range(20, 50)]
    items += [(50, None), (51, "..."), (52, items[3][1]), (53, "rare"), (54, "\x00 é\x00")]
    docs = []
    for n in range(120):
        parts = [" ".join(word() for _ in range(rng.randint(0, 30)))]
        if n % 2:
            sought = rng.choice(items)[1] or ""
            parts += [sought[rng.randint(0, 5) :].upper(), ", ".join(word() for _ in range(9))]
        docs.append((n, ". ".join(parts)))
    docs += [(200, None), (201, ""), (202, "RARE"), (203, "rarely"), (204, " ".join(t or "" for _, t in items))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = find_benchmark_passages(spark, make_docs(docs), benchmark)
    found = found.withColumn("n_hit", words_hit(found.matches)).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, {m.item_id for m in r.matches}) for r in found} == expected(docs, items)


def test_longest_match_and_blocks(spark, make_docs, monkeypatch):
    text = " ".join(f"w{n}" for n in range(60))
    docs = make_docs([(1, f"x y {text} z"), (None, text), (1, f"x y {text} z")])
    benchmark = spark.createDataFrame([(7, text), (8, f"v {text}"), (None, text)], "item_id bigint, text string")  # an item without an id counts too
    wanted = [(7, 2, 60), (8, 2, 60), (None, 2, 60)]
    for block in (1 << 20, 1):
        monkeypatch.setattr("tiltwatch.llm.decontaminate.BLOCK_WORDS", block)
        found = find_benchmark_passages(spark, docs, benchmark).collect()
        assert [r.doc_id for r in found].count(1) == 2 and len(found) == 3
        assert [sorted(map(tuple, r.matches), key=str) for r in found if r.doc_id] == [wanted, wanted]


def test_one_block_at_a_time_is_in_memory(spark, make_docs, monkeypatch):
    monkeypatch.setattr("tiltwatch.llm.decontaminate.BLOCK_WORDS", 1)
    benchmark = spark.createDataFrame([(n, f"item {n}") for n in range(3)], "item_id bigint, text string")
    found = find_benchmark_passages(spark, make_docs([(1, "item 0, item 2")]), benchmark)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert sorted(m.item_id for m in found.first().matches) == [0, 2]


def test_no_rows(spark, make_docs):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert find_benchmark_passages(spark, make_docs([]), none).collect() == []
    assert [(r.n_words, r.matches) for r in find_benchmark_passages(spark, make_docs([(1, "a b")]), none).collect()] == [(2, [])]
