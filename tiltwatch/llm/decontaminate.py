"""Finding benchmark items inside training documents with suffix arrays over the documents' words.

Every task keeps its documents where they are and builds a suffix array over
the words of about a megabyte of text at a time. All suffixes of all benchmark
items are binary-searched in it. The array is refined one word deeper at a time and only
where some item still matches, and suffixes whose first words open no item are
left out from the start, since no search could end at them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tiltwatch.functions.shipping import ship_with_tasks
from tiltwatch.llm.staging import Staging
from tiltwatch.llm.suffix_dedup import merged_spans
from tiltwatch.llm.text import run_hashes, utf8_slices, word_codes, word_hashes

#: Bytes between words: all of ASCII but digits and letters.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
#: Words of benchmark items that one pass over the documents searches for; 8 bytes each, and some more for the search.
BLOCK_WORDS = 1 << 21
#: First words by which suffixes are chosen.
OPENING = 4

MATCHES = ArrayType(StructType([StructField(name, LongType()) for name in ("item_id", "start", "words")]))


@dataclass
class Items:
    """Benchmark items as one row of word hashes; ``need``: words that a match must have, from each word on (0: none starts)."""

    ids: np.ndarray
    words: np.ndarray
    item: np.ndarray
    need: np.ndarray

    @classmethod
    def read(cls, ids: list[int], texts: list[str | None], window: int) -> Items:
        """Each item matches by any ``window`` of its words, or by all of them if it has fewer."""
        codes, words, counts = word_codes(SEPARATORS), [], []
        for _, data, bounds in utf8_slices(pa.array(texts, pa.string())):
            found, firsts, _ = word_hashes(data, bounds, codes)
            words.append(found)
            counts.append(np.diff(firsts))
        counts = np.concatenate(counts)
        item = np.repeat(np.arange(len(counts)), counts)
        left = np.cumsum(counts)[item] - np.arange(len(item))
        need = np.minimum(counts, window)[item]
        return cls(np.array(ids), np.concatenate(words), item, np.where(left >= need, need, 0))

    def openings(self) -> dict[int, np.ndarray]:
        """Sorted hashes of the first words of every searched suffix, by their number."""
        found = {}
        for size in range(1, OPENING + 1):
            runs = run_hashes(self.words, size)
            need = self.need[: len(runs)]
            chosen = runs[(need >= OPENING) if size == OPENING else (need == size)]
            if len(chosen):
                found[size] = np.unique(chosen)
        return found


def occurrences(words: np.ndarray, ends: np.ndarray, items: Items, openings: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``words`` where a searched suffix of ``items`` begins, and that suffix.

    ``ends``: for each word, where its document ends.
    """
    starts = np.zeros(len(words), bool)
    low = np.uint64((1 << 16) - 1)
    for size, known in openings.items():
        runs = run_hashes(words, size)
        cells = np.zeros(1 << 16, bool)
        cells[known & low] = True
        maybe = np.flatnonzero(cells[runs & low])
        near = np.minimum(np.searchsorted(known, runs[maybe]), len(known) - 1)
        starts[maybe[known[near] == runs[maybe]]] = True
    array, group = np.flatnonzero(starts), np.zeros(int(starts.sum()), np.int64)
    query = np.flatnonzero(items.need)
    wanted = np.zeros(len(query), np.int64)
    at, by = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    depth = 0
    while len(query) and len(array):
        inside = array + depth < ends[array]
        array, group = array[inside], group[inside]
        vocabulary, rank = np.unique(words[array + depth], return_inverse=True)
        if len(array) == 0:
            break
        key = group * len(vocabulary) + rank
        order = np.argsort(key, kind="stable")
        array, key = array[order], key[order]
        sought = items.words[query + depth]
        near = np.minimum(np.searchsorted(vocabulary, sought), len(vocabulary) - 1)
        sought_key = wanted * len(vocabulary) + near
        low_end, high_end = np.searchsorted(key, sought_key), np.searchsorted(key, sought_key, side="right")
        live = (vocabulary[near] == sought) & (low_end < high_end)
        query, low_end, high_end = query[live], low_end[live], high_end[live]
        depth += 1
        whole = items.need[query] == depth
        counts = (high_end - low_end)[whole]
        if counts.sum():
            offsets = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            at.append(array[np.repeat(low_end[whole], counts) + offsets])
            by.append(np.repeat(query[whole], counts))
        group = np.cumsum(np.diff(key, prepend=key[0]) != 0)
        query, low_end = query[~whole], low_end[~whole]
        wanted = group[low_end]
        useful = np.zeros(int(group[-1]) + 1, bool)
        useful[wanted] = True
        array, group = array[useful[group]], group[useful[group]]
    return np.concatenate(at), np.concatenate(by)


def longest_matches(words: np.ndarray, firsts: np.ndarray, items: Items, openings: dict[int, np.ndarray]) -> tuple[np.ndarray, ...]:
    """Document, item, start in the document and length of every longest match, in order of document."""
    counts = np.diff(firsts)
    document = np.repeat(np.arange(len(counts)), counts)
    at, by = occurrences(words, firsts[1:][document], items, openings)
    pair = document[at] * len(items.ids) + items.item[by]
    span = len(words) + len(items.words)
    ids, starts, stops = merged_spans(pair * span + at - by + len(items.words), at, at + items.need[by])
    pair = ids // span
    owner = pair // len(items.ids)
    return owner, items.ids[pair % len(items.ids)], starts - firsts[owner], stops - starts


def _search(broadcast, keep_text: bool):
    codes = word_codes(SEPARATORS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(**broadcast.value)
        openings = items.openings()
        for batch in batches:
            for first, data, bounds in utf8_slices(batch.column(1)):
                count = len(bounds) - 1
                words, firsts, _ = word_hashes(data, bounds, codes)
                owner, *found = longest_matches(words, firsts, items, openings)
                offsets = np.searchsorted(owner, np.arange(count + 1)).astype(np.int32)
                rows = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in found], ["item_id", "start", "words"])
                matches = pa.ListArray.from_arrays(offsets, rows)
                if batch.num_columns > 2:  # add to the matches of earlier passes
                    earlier = batch.column(3).slice(first, count).to_pylist()
                    matches = pa.array([a + b for a, b in zip(earlier, matches.to_pylist())], matches.type)
                body = batch.column(1).slice(first, count) if keep_text else pa.nulls(count, pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, count), body, pa.array(np.diff(firsts), pa.int64()), matches],
                    names=["id", "body", "n_words", "matches"],
                )

    return run


def _blocks(benchmark: DataFrame, window: int) -> Iterator[Items]:
    """The items in blocks of about BLOCK_WORDS words, one at a time."""
    ids, texts, size = [], [], 0
    for row in benchmark.toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1]) // 2
        if size >= BLOCK_WORDS:
            yield Items.read(ids, texts, window)
            ids, texts, size = [], [], 0
    if ids:
        yield Items.read(ids, texts, window)


def find_benchmark_passages(
    spark: SparkSession,
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    *,
    window: int = 10,
) -> DataFrame:
    """Longest verbatim matches between documents and benchmark items, of ``window`` words at least.

    Words are runs of ASCII digits and letters, A-Z counted as a-z, and of all
    characters beyond ASCII. An item of fewer than ``window`` words matches as a whole.
    Returns a row per input row: ``id_col``, n_words and matches (item_id, start and
    words; a start counts the document's words before it).

    Null texts have no words. Items without a text are left out; matches of items without an id have a null item_id. Rows
    that repeat an id are searched each on its own. ``id_col`` may have any type,
    a struct of all columns too. A benchmark larger than
    BLOCK_WORDS is searched block by block, each in a pass of its own. The matches are
    stored between passes, so that only one block at a time is in memory.
    """
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("body"))
    items = benchmark.select(F.col(item_col).cast("bigint").alias("id"), F.col(item_text_col).cast("string").alias("body")).dropna(subset="body")
    kinds = StructType().add("id", docs.schema[id_col].dataType).add("body", "string").add("n_words", "long").add("matches", MATCHES)
    blocks = _blocks(items, window)
    block, following = next(blocks, None) or Items.read([0], [""], window), next(blocks, None)
    stage = Staging(spark, "benchmark-passages") if following else None
    before = None
    while following:
        sent = spark.sparkContext.broadcast(vars(block))
        after = stage.write(found.mapInArrow(_search(sent, keep_text=True), kinds), "matches")
        sent.destroy()
        if before is not None:
            stage.discard(before)
        found = before = after
        block, following = following, next(blocks, None)
    found = found.mapInArrow(_search(spark.sparkContext.broadcast(vars(block)), keep_text=False), kinds)
    return found.select(F.col("id").alias(id_col), "n_words", "matches")


def words_hit(matches: Column) -> Column:
    """Number of a document's words inside any of its matches."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m.start.alias("start"), (m.start + m.words).alias("stop"))))
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans,
        F.struct(zero.alias("reach"), zero.alias("total")),
        lambda done, span: F.struct(
            F.greatest(done.reach, span.stop).alias("reach"),
            (done.total + F.greatest(zero, span.stop - F.greatest(done.reach, span.start))).alias("total"),
        ),
        lambda done: done.total,
    )


ship_with_tasks(__name__)
