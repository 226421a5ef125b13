"""Exact nearest vectors by inner product, with a table of distances to pivots.

By the triangle inequality a query's distances to the pivots and a candidate's
give a lower bound of their distance, and so an upper bound of their
inner product. Every task evaluates its candidates in order of this bound and
stops as soon as no bound reaches the scores it already has. It takes these
scores from one block of candidates to the next, so each block has fewer to evaluate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiltwatch.functions.shipping import ship_with_tasks

#: Pivots besides the origin, vectors in a block, and candidates evaluated first; each next lot is twice as large.
PIVOTS, BLOCK, STRIDE = 32, 2048, 64

#: Inner products below this are exact in doubles, which are much faster to multiply than integers.
EXACT = 2.0**52

BLOCKS = "size int, number bigint, ids binary, vectors binary, distances binary"


def pivot_distances(vectors: np.ndarray, pivots: list[list[int]]) -> np.ndarray:
    """Distances to the origin and to every pivot of the same length."""
    points = vectors.astype(np.float64)
    near = [np.zeros(vectors.shape[1]), *(np.array(p, np.float64) for p in pivots if len(p) == vectors.shape[1])]
    return np.stack([np.sqrt(((points - p) ** 2).sum(axis=1)) for p in near], axis=1)


def best_scores(query, known, ids, vectors, distances, own, k, best) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest inner products of a query among ``best`` and these candidates: ids and scores, in order.

    ``best`` is such a result for other candidates. ``known`` are the query's distances to the pivots,
    ``distances`` those of the candidates.
    """
    bound = np.abs(distances - known).max(axis=1)
    bound = (known[0] ** 2 + distances[:, 0] ** 2 - bound**2) / 2
    bound += 1 + 1e-9 * (known[0] ** 2 + distances[:, 0] ** 2)  # above any rounding of the distances
    names, scores = best
    left = ids != own
    if len(scores) == k:
        left &= bound >= scores[-1]
    order = np.flatnonzero(left)
    order = order[np.argsort(-bound[order])]
    start, size = 0, STRIDE
    while start < len(order) and (len(scores) < k or bound[order[start]] >= scores[-1]):
        lot = order[start : start + size]
        names = np.concatenate([names, ids[lot]])
        scores = np.concatenate([scores, (vectors[lot] @ query).astype(np.int64)])
        top = np.lexsort((names, -scores))[:k]
        names, scores = names[top], scores[top]
        start, size = start + size, size * 2
    return names, scores


def _block(pivots: list[list[int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            sizes = np.diff(batch.column(1).offsets.to_numpy())
            for size in np.unique(sizes):
                chosen = np.flatnonzero(sizes == size)
                vectors = batch.column(1).take(pa.array(chosen)).flatten().to_numpy(zero_copy_only=False).reshape(len(chosen), size)
                for start in range(0, len(chosen), BLOCK):
                    part = vectors[start : start + BLOCK]
                    names = ids[chosen[start : start + BLOCK]]
                    columns = [[int(size)], [int(names[0])], [names.tobytes()], [part.tobytes()], [pivot_distances(part, pivots).tobytes()]]
                    kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, kinds)], names=["size", "number", "ids", "vectors", "distances"]
                    )

    return run


def _unpack(size: int, ids, vectors, distances) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids.as_py(), np.int64)
    return (
        ids,
        np.frombuffer(vectors.as_py(), np.int64).reshape(len(ids), size),
        np.frombuffer(distances.as_py(), np.float64).reshape(len(ids), -1),
    )


def _search(k: int):
    def rows(queries: np.ndarray, best: list) -> pa.RecordBatch:
        owners = np.repeat(queries, [len(names) for names, _ in best])
        columns = [owners, *(np.concatenate([found[side] for found in best]) for side in (0, 1))]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, asked, best = None, None, []
        for batch in batches:
            for size, *sides in zip(*batch.columns):
                ids, vectors, distances = _unpack(size.as_py(), *sides[:3])
                if block != (size, sides[3]):  # the blocks of candidates for one block of queries follow each other
                    if best:
                        yield rows(asked[0], best)
                    block, asked = (size, sides[3]), _unpack(size.as_py(), *sides[3:])
                    best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(asked[0])
                queries = asked[1]
                if distances[:, 0].max() * asked[2][:, 0].max() < EXACT:
                    vectors, queries = vectors.astype(np.float64), queries.astype(np.float64)
                for n, (own, query, known) in enumerate(zip(asked[0], queries, asked[2])):
                    best[n] = best_scores(query, known, ids, vectors, distances, own, k, best[n])
        if best:
            yield rows(asked[0], best)

    return run


def nearest_vectors(spark: SparkSession, vectors: DataFrame, queries: DataFrame, id_col: str, vector_col: str, *, k: int = 10) -> DataFrame:
    """Each query's ``k`` highest inner products among ``vectors``: query_id, rank (from 1), vec_id, score.

    Both tables have an integer id and an array of integers. Equal scores go to the
    smaller id. Vectors with the query's own id are no candidates, nor are vectors of
    another length. Rows whose id or vector is null, or with a null in the vector, take no
    part. Repeated candidates count each; a repeated query counts once.

    Blocks of queries meet blocks of candidates. A task holds one block of each at a time and
    returns at most ``k`` rows for a query.
    """

    def valid(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<bigint>").alias("v"))
        return rows.where("id is not null and v is not null and not exists(v, x -> x is null)")

    candidates, asked = valid(vectors), valid(queries).groupBy("id").agg(F.min("v").alias("v"))
    drawn = candidates.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    pivots = [row.v for row in drawn]
    lots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    left = candidates.mapInArrow(_block(pivots), BLOCKS).withColumn("lot", F.pmod(F.xxhash64("number"), F.lit(lots)))
    right = asked.mapInArrow(_block(pivots), BLOCKS).withColumn("lot", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(lots - 1).cast("bigint"))))
    right = right.select("size", "lot", *(F.col(c).alias(f"query_{c}") for c in ("ids", "vectors", "distances")))
    # A merge join goes through all candidates of a lot for one block of queries, then for the next.
    met = right.hint("merge").join(left, ["size", "lot"]).select("size", "ids", "vectors", "distances", "query_ids", "query_vectors", "query_distances")
    found = met.mapInArrow(_search(k), "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


ship_with_tasks(__name__)
