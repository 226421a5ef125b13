"""Known passages against a dictionary of all runs of words, and automata against sets of runs."""

from __future__ import annotations

import random

import pytest

from tiltwatch.llm.passage_dedup import PassageAutomaton, remove_known_passages


def expected(rows: list[tuple[int | None, str | None]], length: int) -> list[tuple]:
    first = {}
    split = [(i, (text or "").encode().split()) for i, text in rows]
    for i, words in split:
        for at in range(len(words) - length + 1) if i is not None else ():
            run = tuple(words[at : at + length])
            first[run] = min(i, first.get(run, i))
    found = []
    for i, words in split:
        gone = set()
        for at in range(len(words) - length + 1) if i is not None else ():
            if first[tuple(words[at : at + length])] < i:
                gone.update(range(at, at + length))
        found.append((i, len(words), len(gone), b" ".join(w for n, w in enumerate(words) if n not in gone).decode()))
    return sorted(found, key=str)


def results(df) -> list[tuple]:
    rows = [(r.doc_id, r.n_words, sum(s.stop - s.start for s in r.removed), r.kept) for r in df.collect()]
    return sorted(rows, key=str)


@pytest.mark.parametrize("letters", [2, 3, 30])
def test_automaton_knows_every_run_and_its_first_document(letters):
    rng = random.Random(letters)
    automaton, first = PassageAutomaton(), {}
    for document in range(40):
        words = [rng.randrange(letters) for _ in range(rng.randint(1, 60))]
        for length in (1, 3, 7):
            want = [e for e in range(length, len(words) + 1) if first.get(tuple(words[e - length : e]), document) < document]
            assert automaton.earlier_runs(words, document, length) == want
        automaton.learn(words, document)
        for a in range(len(words)):
            for b in range(a + 1, len(words) + 1):
                first.setdefault(tuple(words[a:b]), document)


def made_up_rows(seed: int) -> list[tuple[int | None, str | None]]:
    """Random word lists that share passages of many lengths, copies, a very common passage and periodic texts."""
    rng = random.Random(seed)
    piece = lambda n: rng.choice([" ", "\n", "  \t"]).join("".join(rng.choices("abcdeéF", k=3)) for _ in range(n))
    shared, common = [piece(n) for n in (10, 19, 20, 21, 30, 90)], piece(60)
    rows = [(i, " ".join(rng.choice([piece(rng.randint(1, 40)), rng.choice(shared)]) for _ in range(8))) for i in range(50)]
    rows += [(100 + i, rows[5][1]) for i in range(9)] + [(200 + i, f"{piece(9)} {common} {piece(9)}") for i in range(40)]
    rows += [(300, "a " * 19), (301, "a " * 20), (302, "a " * 21), (303, "x y " * 5000), (304, "y x " * 4000), (305, None), (306, " \n")]
    return rows + [(None, common), (None, None), (7, rows[9][1]), (7, rows[7][1]), (307, common.upper())]


@pytest.mark.parametrize("crowded", [3, 64])
def test_every_known_run_goes(spark, make_docs, crowded):
    rows = made_up_rows(seed=crowded)
    random.Random(1).shuffle(rows)
    found = remove_known_passages(spark, make_docs(rows).repartition(5), length=20, crowded=crowded)
    assert results(found) == expected(rows, 20)


def test_a_very_long_text_and_no_rows(spark, make_docs):
    rng = random.Random(8)
    long = " ".join(map(str, rng.choices(range(10**6), k=400_000)))
    rows = [(1, long[1_000_000:1_002_000]), (2, long), (3, long[5:])]
    assert results(remove_known_passages(spark, make_docs(rows))) == expected(rows, 50)
    assert remove_known_passages(spark, make_docs([])).collect() == []
