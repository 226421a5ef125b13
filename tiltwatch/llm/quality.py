"""Document quality by co-training a text classifier and a metadata classifier.

One classifier sees only the text, the other only the page's metadata. Over
several rounds each labels the unlabelled documents that it is that it is surest of for the
other to learn from. are then calibrated on labelled documents kept
from learning, and their combination scores all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tiltwatch.functions.shipping import ship_with_tasks
from tiltwatch.llm.staging import Staging
from tiltwatch.llm.text import utf8_slices, word_codes, word_hashes

SPACES = b" \t\n\x0b\x0c\r"
METADATA_CELLS = 512
#: Labelled documents of each class, good and poor, that are learned from, at most about so many.
SAMPLE_TEXTS = 2000
ROUNDS = 5
#: Share of all unlabelled documents that a view counts as sure in a round.
SURE = 0.05
#: How many of these it labels for the other view.
TAUGHT = 200
#: A view teaches a class only if it was right so often about labelled documents kept from learning.
RELIABLE = 0.9
#: Share of good documents that the cut for keeping may cost, at most.
GOOD_LOST = 0.005


def text_view(data: np.ndarray, bounds: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A row of measures per text: shares of kinds of characters, word lengths, repetition and case."""
    lengths = np.diff(bounds)
    size = np.maximum(1, lengths)

    def share(chosen: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(chosen)])
        return (sums[bounds[1:]] - sums[bounds[:-1]]) / size

    upper, lower = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
    digit, beyond, space = (data >= 48) & (data <= 57), data >= 128, np.isin(data, np.frombuffer(SPACES, np.uint8))
    marks = ~(upper | lower | digit | beyond | space)
    pairs = np.zeros(len(data), bool)
    pairs[1:] = marks[1:] & marks[:-1]
    words, firsts, _ = word_hashes(data, bounds, codes)
    counts = np.maximum(1, np.diff(firsts))
    owner = np.repeat(np.arange(len(lengths)), np.diff(firsts))
    order = np.lexsort((words, owner))
    new = np.ones(len(words), bool)
    new[1:] = (np.diff(words[order]) != 0) | (np.diff(owner[order]) != 0)
    distinct = np.bincount(owner[order][new], minlength=len(lengths)) / counts
    columns = [share(x) for x in (upper, digit, beyond, space, marks, pairs, data == 10)]
    shares = np.sqrt(np.stack(columns, axis=1))
    rest = np.stack([distinct, distinct * np.log1p(counts) / 8, np.log1p(counts) / 8, np.minimum(size / counts, 40) / 10], axis=1)
    base = np.concatenate([shares, rest], axis=1)
    return np.concatenate([base, base**2, np.ones((len(base), 1))], axis=1)


def metadata_view(cells: np.ndarray) -> np.ndarray:
    """One column per cell that a metadata value falls into."""
    found = np.zeros((len(cells), METADATA_CELLS + 1), np.float32)
    np.put_along_axis(found, cells, 1, axis=1)
    found[:, -1] = 1
    return found


def _chance(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def logistic_fit(rows: np.ndarray, labels: np.ndarray, counted: np.ndarray, shrink: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method; ``counted`` counts each row so many times."""
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        chance = _chance(rows @ weights)
        slope = rows.T @ ((chance - labels) * counted) + shrink * weights
        bend = (rows * (chance * (1 - chance) * counted)[:, None]).T @ rows + shrink * np.eye(len(weights))
        weights -= np.linalg.solve(bend, slope)
    return weights


Rows = tuple[list[np.ndarray], np.ndarray]


def _both_views(rows: list) -> Rows:
    """Both views of collected documents, and their labels."""
    texts = np.stack([np.frombuffer(r.measures, np.float32) for r in rows]).astype(float)
    return [texts, metadata_view(np.array([r.cells for r in rows], np.int64))], np.array([r.label for r in rows], np.int64)


def _share_right(sums: np.ndarray, labels: np.ndarray, counted: np.ndarray, limit: float, label: int) -> float:
    """Of labelled documents that a view surely takes for ``label``, the share that it is right about."""
    said = (np.abs(sums) >= limit) & ((sums > 0) == label)
    return float(counted[said & (labels == label)].sum() / max(1e-9, counted[said].sum()))


def co_train(known: Rows, counts: dict[int, int], surest: Callable[[list[np.ndarray], int], list[Rows | None]]) -> tuple[list[np.ndarray], np.ndarray, float]:
    """Weights per view, weights of their combination, and the cut for keeping.

    ``counts`` has the number of labelled documents of each class, of which ``known`` holds a sample. ``surest`` takes the weights
    and the round, and returns documents that each view is sure of, labelled by it.

    Both classes weigh the same while the views learn. So a view is sure where it has evidence, not where
    one class is simply common. The combination then learns how common they are.
    """
    views, labels = known
    drawn = np.array([max(1, (labels == label).sum()) for label in (0, 1)])
    even = (len(labels) / 2 / drawn)[labels]
    counted = np.array([counts[0], counts[1]]) / drawn
    counted = (counted / counted.min())[labels]
    spare = np.arange(len(labels)) % 4 == 3
    taught = [([view[~spare]], [labels[~spare]], [even[~spare]]) for view in views]
    for turn in range(ROUNDS + 1):
        weights = [logistic_fit(*map(np.concatenate, parts)) for parts in taught]
        if turn == ROUNDS:
            break
        for teacher, sure in enumerate(surest(weights, turn)):
            if sure is not None:
                limit = np.abs(sure[0][teacher] @ weights[teacher]).min()
                held = views[teacher][spare] @ weights[teacher]
                right = [_share_right(held, labels[spare], even[spare], limit, label) for label in (0, 1)]
                reliable, other = np.array(right)[sure[1]] >= RELIABLE, 1 - teacher
                for part, new in zip(taught[other], (sure[0][other], sure[1], np.ones(len(sure[1])))):
                    part.append(new[reliable])
    sums = np.stack([v @ w for v, w in zip(views, weights)] + [np.ones(len(labels))], axis=1)
    together = logistic_fit(sums[spare], labels[spare], counted[spare], shrink=0.1)
    good = _chance(sums[spare][labels[spare] == 1] @ together)
    return weights, together, min(0.5, float(np.quantile(good, GOOD_LOST))) if len(good) else 0.5


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes = word_codes(SPACES)
    for batch in batches:
        for first, data, bounds in utf8_slices(batch.column("body")):
            count = len(bounds) - 1
            measures = [row.tobytes() for row in text_view(data, bounds, codes).astype(np.float32)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(first, count), batch.column("cells").slice(first, count), pa.array(measures, pa.binary())],
                names=["id", "cells", "measures"],
            )


def _sums(weights: list[np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                measures = np.frombuffer(b"".join(batch.column("measures").to_pylist()), np.float32).reshape(batch.num_rows, -1)
                cells = batch.column("cells").flatten().to_numpy().reshape(batch.num_rows, -1)
                sums = measures @ weights[0], weights[1][cells].sum(axis=1) + weights[1][-1]
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, sums)], names=[*batch.schema.names, "by_text", "by_page"])

    return run


def score_quality(
    spark: SparkSession,
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    metadata: tuple[str, ...] = ("source", "lang", "n_chars"),
) -> DataFrame:
    """Score every document of ``docs`` after learning from ``labels`` (``id_col``; ``label_col``: 1 good, 0 poor).

    Returns a row per input row: ``id_col``, text_score and page_score (each
    view alone), quality (both together, 0 to 1) and kept. The cut for keeping
    costs at most about GOOD_LOST of the good documents, and is never above a half.

    Null texts read as empty, and a null in the metadata is a value of its own. Without
    labels of both classes all scores are a half and all documents are kept. Rows that repeat an id share
    its label. Learning uses about SAMPLE_TEXTS labelled documents of each class, however rare it is. Each round
    looks through all unlabelled documents for those that a view is sure of. Texts are read once; what is stored
    of each is about a hundred bytes, whatever its length.
    """
    numeric = {f.name for f in docs.schema if isinstance(f.dataType, NumericType)}

    def cell(name: str):
        value = F.floor(2 * F.log2(F.abs(F.col(name)) + 1)) if name in numeric else F.col(name)
        text = F.coalesce(value.cast("string"), F.lit("\0"))
        return F.pmod(F.xxhash64(F.lit(name), text), F.lit(METADATA_CELLS))

    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("body"), F.array(*map(cell, metadata)).alias("cells")
    )
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).cast("int").alias("label"))
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    neither = {name: F.lit(0.5) for name in ("text_score", "page_score", "quality")} | {"kept": F.lit(True)}
    if len(counts) < 2:
        return rows.select("id").withColumns(neither).withColumnRenamed("id", id_col)

    kind = docs.schema[id_col].dataType.simpleString()
    measures = rows.mapInArrow(_measure, f"id {kind}, cells array<bigint>, measures binary")
    # Labels are joined once, to the short rows that are stored, since every round reads all of these.
    measured = Staging(spark, "quality").write(measures.join(known, "id", "left"), "measures")
    draw = F.pmod(F.xxhash64("id", F.lit("quality")), F.lit(1 << 20)) / (1 << 20)
    drawn = measured.where(draw < F.when(F.col("label") == 1, SAMPLE_TEXTS / counts[1]).when(F.col("label") == 0, SAMPLE_TEXTS / counts[0]))
    sample = drawn.orderBy(F.xxhash64("id"), "id").collect()
    if len({r.label for r in sample}) < 2:
        return rows.select("id").withColumns(neither).withColumnRenamed("id", id_col)

    scored_kinds = f"id {kind}, cells array<bigint>, measures binary, by_text double, by_page double"
    unlabelled = measured.where("label is null").drop("label")

    def surest(weights: list[np.ndarray], turn: int) -> list[Rows | None]:
        scored = unlabelled.mapInArrow(_sums(weights), scored_kinds)
        sides = ("by_text", "by_page")
        limits = scored.agg(*[F.percentile_approx(F.abs(side), 1 - SURE, 1000).alias(side) for side in sides]).first()
        found = []
        for side in sides:
            sure = scored.where(F.abs(side) >= limits[side]) if limits[side] is not None else scored.limit(0)
            chosen = sure.orderBy(F.xxhash64("id", F.lit(turn)), "id").limit(TAUGHT)
            taken = chosen.select("cells", "measures", (F.col(side) > 0).cast("int").alias("label")).collect()
            found.append(_both_views(taken) if taken else None)
        return found

    weights, together, cut = co_train(_both_views(sample), counts, surest)

    def chance(total: Column) -> Column:
        return 0.5 * (1 + F.tanh(0.5 * total))

    scored = measured.drop("label").mapInArrow(_sums(weights), scored_kinds)
    both = F.lit(float(together[0])) * F.col("by_text") + F.lit(float(together[1])) * F.col("by_page") + float(together[2])
    scores = scored.select("id", chance(F.col("by_text")).alias("text_score"), chance(F.col("by_page")).alias("page_score"), chance(both).alias("quality"))
    return scores.withColumn("kept", F.col("quality") >= cut).withColumnRenamed("id", id_col)


ship_with_tasks(__name__)
