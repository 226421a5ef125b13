"""Importance resampling against a plain version that counts words in dictionaries."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from tiltwatch.llm.importance_sample import draw_like_target


def features(text: str | None, longest: int, buckets: int) -> tuple[int, list[int]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]


def expected(rows, target, longest: int, buckets: int, percent: int) -> list[tuple]:
    bags = [(i, *features(text, longest, buckets)) for i, text in rows]
    s, t = Counter(b for _, _, bag in bags for b in bag), Counter(b for text in target for b in features(text, longest, buckets)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    found = []
    for i, words, bag in bags:
        weight = sum(gain[b] for b in bag) // len(bag) if bag else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        found.append((i, len(bag), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words >= 20))
    found.sort(key=lambda r: (not r[4], -r[3], r[0] is None, r[0] or 0))
    drawn = percent * sum(r[4] for r in found) // 100
    return [(*r[:4], n + 1 if n < drawn else None) for n, r in enumerate(found)]


@pytest.mark.parametrize("longest", [1, 3])
def test_every_row_as_a_plain_version_draws_it(spark, make_docs, longest):
    rng = random.Random(longest)
    prose = lambda letters, n: "".join(rng.choice([*letters, "É", "9"]) + rng.choice(["", "", " ", ", ", "\n\n"]) for _ in range(n))
    rows = [(i, prose("abcAB", rng.randint(0, 200))) for i in range(300)] + [(i, prose("abxyz", 150)) for i in range(300, 330)]
    rows += [(400, None), (401, ""), (402, " ,\x00 "), (None, rows[9][1]), (9, rows[9][1]), (403, "Ab é " * 300_000)]
    target = [prose("xyz", 400), None, "", "one"]
    wanted = spark.createDataFrame([(t, "clash") for t in target], "text string, weight string")
    found = draw_like_target(spark, make_docs(rows).repartition(7), wanted, longest_run=longest, buckets=500, percent=30).collect()
    got = sorted((r.doc_id, r.n_features, r.weight, r.score, r.rank) for r in found if r.doc_id not in (9, None))
    want = expected(rows, target, longest, 500, 30)
    assert got == sorted(r for r in want if r[0] not in (9, None))
    assert sorted(r.rank for r in found if r.rank) == list(range(1, 1 + sum(r[4] is not None for r in want)))


def test_no_rows_and_no_target(spark, make_docs):
    wanted = spark.createDataFrame([], "text string")
    assert draw_like_target(spark, make_docs([]), wanted).collect() == []
    assert draw_like_target(spark, make_docs([(1, "a " * 30)]), wanted, percent=100).first().rank == 1
