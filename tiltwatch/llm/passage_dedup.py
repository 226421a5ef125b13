"""Removing passages of many words that a document with a smaller id holds too.

Suffix automata find them. An automaton knows every run of words of the passages
it was built from, and for each the first document that has it. Documents stream
past it word by word; the length of the longest known run that ends at a word
(its matching statistic) says whether a long enough run is a copy.

One automaton for a whole corpus fits no machine. Each window of words is
therefore placed by the least hash among its shorter runs, so that equal windows
meet in one shard wherever they stand. Most shards are small: their passages come in order of
documents, and each is matched before the automaton learns it. The passages of a
crowded shard are spread over many tasks instead, and all of these get the same
automaton, which then holds only windows that several documents share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiltwatch.functions.shipping import ship_with_tasks
from tiltwatch.llm.staging import Staging
from tiltwatch.llm.text import BASE, UNBASE, mixed, powers, run_hashes, utf8_slices, word_codes, word_hashes

#: Bytes between words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"
#: Words in the runs whose hashes place a window.
PLACING_WORDS = 8
#: Windows in one passage at most; only texts that repeat a few words over and over have longer ones.
LONGEST_PASSAGE = 4096
#: Passages that a task matches with one automaton; shards with more are crowded.
CROWDED = 64


class PassageAutomaton:
    """All runs of words of the passages learned so far, and the first document of each run.

    Passages must be learned in order of their documents.
    """

    def __init__(self) -> None:
        self.follow, self.link, self.size, self.first = [{}], [-1], [0], [-1]

    def _shorter(self, state: int, word: int, target: int) -> int:
        """Split off the runs of ``target`` that also end where those of ``state`` and then ``word`` do."""
        follow, link = self.follow, self.link
        copy = len(follow)
        follow.append(follow[target].copy())
        link.append(link[target])
        self.size.append(self.size[state] + 1)
        self.first.append(self.first[target])
        link[target] = copy
        while state != -1 and follow[state].get(word) == target:
            follow[state][word] = copy
            state = link[state]
        return copy

    def learn(self, words: list[int], document: int) -> None:
        follow, link, size, first = self.follow, self.link, self.size, self.first
        last = 0
        for word in words:
            target = follow[last].get(word)
            if target is not None:  # a known run goes on
                last = target if size[target] == size[last] + 1 else self._shorter(last, word, target)
                continue
            new = len(follow)
            follow.append({})
            size.append(size[last] + 1)
            first.append(document)
            state = last
            while state != -1 and word not in follow[state]:
                follow[state][word] = new
                state = link[state]
            link.append(0)
            if state != -1:
                target = follow[state][word]
                link[new] = target if size[target] == size[state] + 1 else self._shorter(state, word, target)
            last = new

    def earlier_runs(self, words: list[int], document: int, length: int) -> list[int]:
        """Ends of all runs of ``length`` words that a document before ``document`` has."""
        follow, link, size, first = self.follow, self.link, self.size, self.first
        state, matched, ends = 0, 0, []
        for end, word in enumerate(words, 1):
            while state and word not in follow[state]:
                state = link[state]
                matched = size[state]
            state = follow[state].get(word, 0)
            matched = matched + 1 if state else 0
            if matched >= length:
                matched = length  # what comes before the last ``length`` words no longer matters
                while size[link[state]] >= length:
                    state = link[state]
                if first[state] < document:
                    ends.append(end)
        return ends


def passages(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut the windows of a slice of texts into passages: shard, text, first window and number of windows of each.

    A passage of w windows covers w + ``length`` - 1 words.
    """
    placing = min(PLACING_WORDS, length)
    if len(words) < length:
        none = np.empty(0, np.int64)
        return none, none, none, none
    runs = run_hashes(words, placing)
    least = np.lib.stride_tricks.sliding_window_view(runs, length - placing + 1).min(axis=1)
    starts = np.arange(len(least))
    text = np.searchsorted(bounds, starts, side="right") - 1
    inside = starts + length <= bounds[text + 1]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    new |= (starts - np.maximum.accumulate(np.where(new, starts, 0))) % LONGEST_PASSAGE == 0
    edges = np.flatnonzero(new)
    held, real = np.diff(edges, append=len(least)), inside[edges]
    edges, held = edges[real], held[real]
    return least[edges].view(np.int64), text[edges], edges - bounds[text[edges]], held


def _cut(length: int):
    codes = word_codes(SPACES, fold_case=False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in utf8_slices(batch.column("body")):
                words, firsts, _ = word_hashes(data, bounds, codes)
                shard, text, start, held = passages(words, firsts, length)
                owners = [batch.column(name).take(pa.array(row + text)) for name in ("id", "mark")]
                yield pa.RecordBatch.from_arrays([pa.array(shard), *owners, pa.array(start), pa.array(held)], names=["shard", "id", "mark", "start", "held"])

    return run


def _take_text(length: int):
    codes = word_codes(SPACES, fold_case=False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, wanted = pc.list_parent_indices(batch.column("wanted")), pc.list_flatten(batch.column("wanted"))
            rows, start, held = owners.to_numpy(), wanted.field("start").to_numpy(), wanted.field("held").to_numpy()
            for row, data, bounds in utf8_slices(batch.column("body")):
                _, firsts, places = word_hashes(data, bounds, codes)
                mine = slice(*np.searchsorted(rows, [row, row + len(bounds) - 1]))
                text = rows[mine] - row
                begin = firsts[text] + start[mine]
                after = begin + held[mine] + length - 1
                stop = np.where(after < firsts[text + 1], np.append(places, len(data))[after], bounds[text + 1])
                found = pa.array([data[a:b].tobytes() for a, b in zip(places[begin], stop)], pa.binary())
                columns = [batch.column(name).take(owners[mine]) for name in ("id", "mark")]
                columns += [wanted.field(name)[mine] for name in ("shard", "parts", "start")]
                yield pa.RecordBatch.from_arrays([*columns, found], names=["id", "mark", "shard", "parts", "start", "passage"])

    return run


def _windows(length: int):
    codes = word_codes(SPACES, fold_case=False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in utf8_slices(batch.column("passage").cast(pa.string())):
                words, firsts, _ = word_hashes(data, bounds, codes)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(BASE, len(words)))])
                begin = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(firsts[:-1], firsts[1:])])
                text = np.searchsorted(firsts, begin, side="right") - 1
                hashes = mixed((sums[begin + length] - sums[begin]) * powers(UNBASE, len(sums))[begin]).view(np.int64)
                owners = [batch.column(name).take(pa.array(row + text)) for name in ("id", "mark", "shard", "start")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes), *owners, pa.array(begin - firsts[text])], names=["window", "id", "mark", "shard", "start", "offset"]
                )

    return run


def _shared_runs(length: int):
    """Of passages, the parts whose windows are listed in ``offsets``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows = [], []
            for row, (passage, offsets) in enumerate(zip(batch.column("passage"), batch.column("offsets"))):
                words, begin = passage.as_py().split(), np.sort(offsets.values.to_numpy())
                for part in np.split(begin, np.flatnonzero(np.diff(begin) > 1) + 1):
                    found.append(b" ".join(words[part[0] : part[-1] + length]))
                    rows.append(row)
            columns = [batch.column(name).take(pa.array(rows, pa.int64())) for name in ("shard", "parts", "id")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.binary())], names=["shard", "parts", "id", "passage"])

    return run


def _match(length: int):
    codes = word_codes(SPACES, fold_case=False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, current = PassageAutomaton(), None
        for batch in batches:
            names = ("shard", "part", "learned", "matched", "id", "start")
            shards, parts, learned, matched, ids, starts = (batch.column(name).to_pylist() for name in names)
            rows, begin, end = [], [], []
            for row, data, bounds in utf8_slices(batch.column("passage").cast(pa.string())):
                hashes, firsts, _ = word_hashes(data, bounds, codes)
                for n in range(row, row + len(bounds) - 1):
                    words = hashes[firsts[n - row] : firsts[n - row + 1]].tolist()
                    if (shards[n], parts[n]) != current:
                        automaton, current = PassageAutomaton(), (shards[n], parts[n])
                    ends = automaton.earlier_runs(words, ids[n], length) if matched[n] else []
                    if learned[n] and len(ends) < len(words) - length + 1:
                        automaton.learn(words, ids[n])
                    for stop in ends:
                        if rows and rows[-1] == n and stop - length <= end[-1] - starts[n]:
                            end[-1] = starts[n] + stop
                        else:
                            rows.append(n)
                            begin.append(starts[n] + stop - length)
                            end.append(starts[n] + stop)
            owners = [batch.column(name).take(pa.array(rows, pa.int64())) for name in ("id", "mark")]
            yield pa.RecordBatch.from_arrays([*owners, pa.array(begin, pa.int64()), pa.array(end, pa.int64())], names=["id", "mark", "start", "stop"])

    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
    for batch in batches:
        counts, kept, removed = [], [], []
        for body, spans in zip(batch.column("body"), batch.column("spans")):
            words, left, gone, at = (body.as_py() or "").encode().split(), [], [], 0
            for start, stop in sorted((s["start"], s["stop"]) for s in spans.as_py() or ()):
                if gone and start <= at:
                    gone[-1]["stop"] = at = max(at, stop)
                else:
                    left += words[at:start]
                    gone.append({"start": start, "stop": stop})
                    at = stop
            counts.append(len(words))
            kept.append(b" ".join(left + words[at:]))
            removed.append(gone)
        columns = [batch.column("id"), pa.array(counts, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(removed, pa.list_(span))]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "kept", "removed"])


def _crowded_sources(passages: DataFrame, length: int) -> DataFrame:
    """Windows that several documents have, each once, as passages of the first document that has it.

    Windows are counted by hash before the shuffle, so a window that very many documents share costs a row a task.
    """
    first = F.min(F.struct("id", "mark", "start", "offset", "shard")).alias("first")
    windows = passages.mapInArrow(_windows(length), "window bigint, id bigint, mark bigint, shard bigint, start bigint, offset bigint")
    shared = windows.groupBy("window").agg(first, F.max("id").alias("last")).where("first.id < last").select("first.*")
    offsets = shared.groupBy("shard", "id", "mark", "start").agg(F.collect_set("offset").alias("offsets"))
    named = passages.dropDuplicates(["shard", "id", "mark", "start"]).join(offsets, ["shard", "id", "mark", "start"])
    return named.mapInArrow(_shared_runs(length), "shard bigint, parts bigint, id bigint, passage binary")


def remove_known_passages(
    spark: SparkSession,
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    length: int = 50,
    crowded: int = CROWDED,
) -> DataFrame:
    """Remove every word covered by a run of ``length`` words that also stands in a document with a smaller id.

    Words are runs of bytes other than ASCII white space and compared as they
    are. All runs are judged on the texts as given. Returns a row per input row: ``id_col``, n_words, kept (the
    remaining words, joined by single blanks) and removed (maximal spans of words, array of start and stop).

    Null texts have no words and an empty kept. Rows without an id lose nothing and are no source for others; rows that
    share an id are none for each other. Texts of any length are cut as a whole. ``crowded`` sets from how many
    passages on a shard is spread over tasks; it changes no result.
    """
    stage = Staging(spark, "known-passages")
    body = F.col(text_col).cast("string")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(body).alias("mark"), body.alias("body"))
    named = texts.where("id is not null and body is not null")
    cut = stage.write(named.mapInArrow(_cut(length), "shard bigint, id bigint, mark bigint, start bigint, held bigint"), "passages")

    shards = cut.groupBy("shard").agg(F.count("*").alias("n"), F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi")
    shards = shards.select("shard", F.ceil(F.col("n") / crowded).alias("parts"))
    wanted = cut.join(shards, "shard").groupBy("id", "mark").agg(F.collect_list(F.struct("shard", "parts", "start", "held")).alias("wanted"))
    kinds = "id bigint, mark bigint, shard bigint, parts bigint, start bigint, passage binary"
    met = stage.write(named.join(wanted, ["id", "mark"]).mapInArrow(_take_text(length), kinds), "shared")

    alone = F.col("parts") == 1
    part = F.pmod(F.xxhash64("id", "start"), "parts")
    streamed = met.select("shard", part.alias("part"), alone.alias("learned"), F.lit(True).alias("matched"), "id", "mark", "start", "passage")
    sources = _crowded_sources(met.where(~alone), length)
    everywhere = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part")
    none = F.lit(0).cast("bigint")
    sources = sources.select("shard", everywhere, F.lit(True).alias("learned"), F.lit(False).alias("matched"), "id", none.alias("mark"), none.alias("start"), "passage")
    order = ["shard", "part", F.desc("learned"), "id"]
    lots = streamed.union(sources).repartition("shard", "part").sortWithinPartitions(*order)
    found = lots.mapInArrow(_match(length), "id bigint, mark bigint, start bigint, stop bigint")

    spans = found.groupBy("id", "mark").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    result = "id bigint, n_words bigint, kept string, removed array<struct<start: bigint, stop: bigint>>"
    return texts.join(spans, ["id", "mark"], "left").mapInArrow(_remove, result).withColumnRenamed("id", id_col)


ship_with_tasks(__name__)
