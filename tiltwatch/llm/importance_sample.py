"""Drawing the documents that are most like a target text collection, by importance resampling.

A text counts as a bag of hashed runs of words. Each hash bucket has a gain: the
log of how much more frequent it is in the target than in the documents. A
document's weight is its mean gain, and the highest weights after adding Gumbel
noise are a draw without replacement in proportion to them.

Texts become features in Arrow: lower-cased, split, flattened and dictionary
encoded. Runs of words are pairs of a shorter run and the next word, numbered anew at
each length, so that every different run is hashed once a slice.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiltwatch.functions.shipping import ship_with_tasks
from tiltwatch.llm.staging import Staging
from tiltwatch.llm.text import utf8_slices

#: Between words: all of ASCII but digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def slice_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The different words of some texts, the number of each word in reading order, and the text it stands in."""
    words = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")), pattern=BETWEEN_WORDS)
    flat, owners = pc.list_flatten(words), pc.list_parent_indices(words)
    real = pc.not_equal(flat, "")
    coded = flat.filter(real).dictionary_encode()
    return coded.dictionary.cast(pa.binary()).to_pylist(), coded.indices.to_numpy().astype(np.int64), owners.filter(real).to_numpy()


def run_buckets(words: list[bytes], codes: np.ndarray, owners: np.ndarray, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of one word, two words and so on: the bucket of each run, and the text it stands in.

    A run's bucket is the CRC-32 of its words, joined by single blanks, modulo ``buckets``.
    """
    runs, sums = codes, np.array([zlib.crc32(word) for word in words], np.int64)
    yield sums[runs] % buckets, owners
    for length in range(2, longest + 1):
        pairs = runs[:-1] * len(words) + codes[length - 1 :]
        inside = owners[: len(pairs)] == owners[length - 1 :]
        different, numbers = np.unique(pairs[inside], return_inverse=True)
        shorter, last = np.divmod(different, max(1, len(words)))
        sums = np.array([zlib.crc32(b" " + words[w], s) for s, w in zip(sums[shorter].tolist(), last.tolist())], np.int64)
        runs = np.zeros(len(pairs), np.int64)
        runs[inside] = numbers
        yield sums[numbers] % buckets, owners[: len(pairs)][inside]


def _count(longest: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for row, _, bounds in utf8_slices(batch.column(0)):
                for found, _ in run_buckets(*slice_words(batch.column(0).slice(row, len(bounds) - 1)), longest, buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    return run


def bucket_counts(texts: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket. Only a number per bucket reaches the driver."""
    bodies = texts.select(F.col(text_col).cast("string").alias("body"))
    rows = bodies.mapInArrow(_count(longest, buckets), "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets)
    counts[[r.bucket for r in rows]] = [r.n for r in rows]
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the documents, each count one higher."""
    buckets = len(target)
    ratio = (target + 1) * (documents.sum() + buckets) / ((documents + 1) * (target.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weigh(gains: np.ndarray, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, bounds in utf8_slices(batch.column("body")):
                count = len(bounds) - 1
                words, codes, owners = slice_words(batch.column("body").slice(row, count))
                n, total = np.zeros(count, np.int64), np.zeros(count, np.int64)
                for found, texts in run_buckets(words, codes, owners, longest, len(gains)):
                    edges = np.searchsorted(texts, np.arange(count + 1))
                    n += np.diff(edges)
                    total += np.diff(np.concatenate([[0], np.cumsum(gains[found])])[edges])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, count), *map(pa.array, (np.bincount(owners, minlength=count), n, total // np.maximum(1, n)))],
                    names=["id", "n_words", "n_features", "weight"],
                )

    return run


def draw_like_target(
    spark: SparkSession,
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    *,
    longest_run: int = 2,
    buckets: int = 10_000,
    percent: int = 10,
    least_words: int = 20,
    seed: str = "2024",
) -> DataFrame:
    """Draw ``percent`` percent of the documents with ``least_words`` words or more, those like ``target`` most often.

    Features are all runs of one to ``longest_run`` words. Returns a row per
    document: ``id_col``, n_words, n_features, weight (mean gain in thousandths, rounded down), score (weight with
    noise that depends on ``seed`` and the id) and rank: 1, 2, 3 and so on for drawn documents, null for others.

    Null and empty texts have no features, weight 0 and are never drawn. Equal scores go to the smaller id, a
    missing id counts as an empty one and comes last. Rows that share an id are ranked one by one. An
    empty target favours rare buckets only slightly.
    Texts of any length are read whole, one at a time or about a megabyte together.

    Texts are read twice and never shuffled; the sort moves a few numbers per document.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    gains = bucket_gains(bucket_counts(docs, text_col, longest_run, buckets), bucket_counts(target, target_text_col, longest_run, buckets))
    stage = Staging(spark, "importance-sample")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("body"))
    weighed = texts.mapInArrow(_weigh(gains, longest_run), "id bigint, n_words bigint, n_features bigint, weight bigint")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))
    scored = stage.write(weighed.withColumn("score", score).withColumn("long", F.col("n_words") >= least_words), "scores")

    # Sorted parts are numbered where they lie: a row's rank is its place in its part after all rows of earlier parts.
    spread = scored.withColumn("tie", F.monotonically_increasing_id())  # parts may also end among rows that share an id
    order = [F.desc("long"), F.desc("score"), F.asc_nulls_last("id"), "tie"]
    place = F.monotonically_increasing_id()
    ordered = stage.write(spread.orderBy(*order).drop("tie").withColumn("part", F.shiftright(place, 33)).withColumn("place", place), "ordered")
    sizes = sorted(ordered.where("long").groupBy("part").agg(F.count("*").alias("n"), F.min("place").alias("first")).collect())
    before = np.cumsum([0, *(n for _, n, _ in sizes)]).tolist()
    starts = spark.createDataFrame([(part, done - first) for (part, _, first), done in zip(sizes, before)], "part long, shift long")
    rank = F.col("place") + F.col("shift") + 1
    drawn = F.col("long") & (rank <= percent * before[-1] // 100)
    ranked = ordered.join(F.broadcast(starts), "part", "left")  # a row per partition of the sort
    return ranked.select(F.col("id").alias(id_col), "n_words", "n_features", "weight", "score", F.when(drawn, rank).alias("rank"))


ship_with_tasks(__name__)
