"""Repeated passages against a dictionary of all strings, and suffix arrays against sorting."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tiltwatch.llm.suffix_dedup import common_prefixes, remove_repeated_passages, suffix_array


def expected(rows: list[tuple[int, str | None]], length: int) -> dict[int, tuple[bytes, int]]:
    seen, result = set(), {}
    for i, text in sorted(rows):
        body = (text or "").encode()
        gone = bytearray(len(body))
        for at in range(len(body) - length + 1):
            if body[at : at + length] in seen:
                gone[at : at + length] = b"\x01" * length
            seen.add(body[at : at + length])
        result[i] = bytes(b for b, g in zip(body, gone) if not g), sum(gone)
    return result


@pytest.mark.parametrize("alphabet", [b"ab", b"\x01\xfe\xff", bytes(range(97, 123))])
def test_suffix_array_sorts_all_suffixes(alphabet):
    rng = random.Random(3)
    data = bytes(rng.choices(alphabet, k=700)) + b"aaaa" * 30
    found = suffix_array(np.frombuffer(data, np.uint8), depth=len(data)).tolist()
    assert [data[i : i + 300] for i in found] == sorted(data[i : i + 300] for i in range(len(data)))
    shared = common_prefixes(np.frombuffer(data, np.uint8), np.array(found), 50)
    for a, b, n in zip(found, found[1:], shared[1:]):
        assert data[a : a + n] == data[b : b + n]
        assert n == 50 or data[a + n : a + n + 1] != data[b + n : b + n + 1] or max(a, b) + n >= len(data)


def made_up_rows(seed: int) -> list[tuple[int, str | None]]:
    """Random texts that share passages of many lengths, with periodic and very short ones."""
    rng = random.Random(seed)
    piece = lambda n: "".join(rng.choices("abcdefgh é\n", k=n))
    shared = [piece(n) for n in (60, 99, 100, 101, 150, 400)]
    rows = [(i, "".join(rng.choice([piece(rng.randint(0, 120)), rng.choice(shared)]) for _ in range(8))) for i in range(60)]
    rows += [(100 + i, rows[5][1]) for i in range(5)] + [(200, "a" * 100), (201, "a" * 101), (202, "xy" * 300), (203, "abc" * 40)]
    return rows + [(300, None), (301, ""), (302, "é" * 49), (303, "é" * 50), (304, "é" * 51)]


def test_every_copied_string_goes(spark, make_docs):
    rows = made_up_rows(seed=2)
    random.Random(1).shuffle(rows)
    found = remove_repeated_passages(spark, make_docs(rows).repartition(5)).collect()
    assert {r.doc_id: (bytes(r.kept), sum(s.stop - s.start for s in r.removed)) for r in found} == expected(rows, 100)


def test_missing_and_repeated_ids_and_no_rows(spark, make_docs):
    text = "".join(chr(97 + i * i % 23) + str(i) for i in range(90))
    found = remove_repeated_passages(spark, make_docs([(None, text), (4, text), (4, text), (5, text)])).collect()
    assert sorted(((r.doc_id, len(r.kept)) for r in found), key=str) == [(4, len(text)), (4, len(text)), (5, 0), (None, len(text))]
    assert remove_repeated_passages(spark, make_docs([])).collect() == []


def test_carried_columns_stay_out_of_the_search(spark, make_docs):
    docs = make_docs(made_up_rows(seed=4)).selectExpr("doc_id", "text", "upper(text) as loud")
    found = remove_repeated_passages(spark, docs, carry=("loud",))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("upper(") == 1  # where rows are put together again, and not where passages are looked up
    assert all(r.loud == (r.text and r.text.upper()) for r in found.join(docs.select("doc_id", "text"), "doc_id").collect())
