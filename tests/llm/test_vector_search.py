"""Nearest vectors against all inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tiltwatch.llm import vector_search
from tiltwatch.llm.vector_search import nearest_vectors

KINDS = "vec_id bigint, v array<bigint>, score string"


def expected(rows, queries, k):
    found = set()
    for own, query in queries:
        scores = [(-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != own and len(v) == len(query)]
        found |= {(own, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return found


def test_equals_all_inner_products(spark):
    rng = np.random.default_rng(9)
    rows = [(i, rng.integers(-3, 4, 6).tolist()) for i in range(300)] + [(i, rng.integers(-900, 900, 3).tolist()) for i in range(300, 305)]
    rows += [(400, []), (401, []), (402, [0] * 6)]
    odd = [(500, None), (None, [1] * 6), (501, [None] * 6)]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd], KINDS).repartition(4)
    queries = [r for r in rows if r[0] % 10 == 0]
    found = nearest_vectors(spark, table, table.where("vec_id % 10 = 0"), "vec_id", "v", k=7).collect()
    assert {tuple(r) for r in found} == expected(rows, queries, 7) and len(found) == len(set(found))


def test_repeated_rows_and_no_rows(spark):
    table = spark.createDataFrame([(1, [1], ""), (1, [1], ""), (2, [3], ""), (2, [3], "")], KINDS)
    found = nearest_vectors(spark, table, table.where("vec_id = 1"), "vec_id", "v").collect()
    assert [tuple(r) for r in found] == [(1, 1, 2, 3), (1, 2, 2, 3)]
    assert nearest_vectors(spark, table.limit(0), table, "vec_id", "v").collect() == []


def test_scores_carried_over_many_blocks(spark):
    """Many blocks of one task, with equal scores, and numbers too large for exact doubles."""
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-4, 5, 4).tolist()) for i in range(5000)]
    rows += [(i, (rng.integers(-3, 4, 2) + 2**30).tolist()) for i in range(5000, 5400)]
    table = spark.createDataFrame([(*r, "") for r in rows], KINDS).repartition(6)
    queries = [r for r in rows if r[0] % 100 == 0]
    found = nearest_vectors(spark, table, table.where("vec_id % 100 = 0"), "vec_id", "v").collect()
    assert {tuple(r) for r in found} == expected(rows, queries, 10) and len(found) == 10 * len(queries)


def test_one_task_returns_at_most_k_rows_for_a_query():
    rng = np.random.default_rng(5)
    vectors, ids = rng.integers(-9, 10, (900, 5)), np.arange(900)
    sides = lambda chosen: [ids[chosen].tobytes(), vectors[chosen].tobytes(), vector_search.pivot_distances(vectors[chosen], [[1] * 5]).tobytes()]
    pairs = [[5, *sides(slice(c, c + 100)), *sides(slice(q, q + 50))] for q in (0, 50) for c in range(0, 900, 100)]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*pairs)], names=list("abcdefg"))
    found = pa.Table.from_batches(vector_search._search(3)(iter([batch.slice(0, 5), batch.slice(5)]))).to_pylist()
    got = {(r["query_id"], r["vec_id"], r["score"]) for r in found}
    want = expected([(i, v.tolist()) for i, v in zip(range(900), vectors)], [(i, vectors[i].tolist()) for i in range(100)], 3)
    assert len(found) == 300 and got == {(own, i, score) for own, _, i, score in want}
