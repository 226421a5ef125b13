"""Removing repeated passages: every long string that also starts earlier in the corpus.

Suffix arrays find the repeats. They are built by two-stage sorting: only
suffixes smaller than their successors are sorted directly, the others follow
from them in one scan over the buckets of first bytes. Neighbours in the array
with a long enough common prefix are copies.

One array over a whole corpus fits no machine, so the text is first cut into
pieces such that equal strings always meet: each string of ``length`` bytes
belongs to the least hash among its shorter substrings, and neighbouring
strings with the same least hash form a piece. Pieces that occur once under
their hash are left where they are; only the others travel, each text of a piece
once, to the suffix array that covers their hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tiltwatch.functions.shipping import ship_with_tasks
from tiltwatch.llm.staging import Staging
from tiltwatch.llm.text import BASE, BYTE_CODES, UNBASE, mixed, powers, utf8_slices

#: Length in bytes of the substrings whose hashes place a string.
GRAM = 32
#: Substrings that many texts share place a string only if it holds nothing rarer. At most so many are listed.
FREQUENT_LIMIT = 1 << 16
#: A substring is a candidate for that list from so many occurrences in a slice of about a megabyte.
FREQUENT_IN_SLICE = 8
#: Bytes that one suffix array covers, few enough for a processor's cache; more only where a single hash has more.
ARRAY_BYTES = 1 << 18
#: Bytes of whole texts that are cut into pieces at a time.
CUT_BYTES = 1 << 17

_TOP = np.uint64(1 << 63)
_CELLS = (1 << 20) - 1


# --- suffix arrays -------------------------------------------------------------------------------------------------


def smaller_than_next(data: np.ndarray) -> np.ndarray:
    """For each suffix, whether it sorts before the suffix that starts one byte later."""
    steps = np.flatnonzero(data[1:] != data[:-1])
    smaller = np.zeros(len(data), bool)
    if len(steps):
        smaller[: steps[-1] + 1] = np.repeat(data[steps + 1] > data[steps], np.diff(steps, prepend=-1))
    return smaller


def _eights(data: np.ndarray, beyond: int) -> np.ndarray:
    """The eight bytes from each place on as one number that orders like them; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.ndarray(len(data) + beyond, ">u8", padded, strides=(1,)).astype(np.uint64)


def sorted_directly(eights: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in order of their first ``depth`` bytes or more: by eight bytes at a time, refining ties only."""
    keys = eights[starts]
    order = np.argsort(keys, kind="stable")
    starts, keys = starts[order], keys[order]
    places, tied = np.arange(len(starts)), starts
    new = np.diff(keys, prepend=~keys[:1]) != 0
    for offset in range(8, depth, 8):
        alone = new & np.append(new[1:], True)
        places, tied, new = places[~alone], tied[~alone], new[~alone]
        if len(places) == 0:
            break
        keys, group = eights[tied + offset], np.cumsum(new) - 1
        apart = np.diff(keys, prepend=keys[:1]) != 0
        split = np.zeros(group[-1] + 1, bool)
        split[group[apart & ~new]] = True
        rows = np.flatnonzero(split[group])  # all others are still equal, and so in order
        if len(rows):
            order = rows[np.lexsort((keys[rows], group[rows]))]
            keys[rows], tied[rows] = keys[order], tied[order]
            starts[places[rows]] = tied[rows]
            new |= np.diff(keys, prepend=keys[:1]) != 0
    return starts


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``data`` in order of at least their first ``depth`` bytes."""
    if len(data) == 0:
        return np.empty(0, np.int64)
    direct = sorted_directly(_eights(data, depth + 8), np.flatnonzero(smaller_than_next(data)), depth)
    edges = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[data[-1]].append(np.array([len(data) - 1]))
    buckets = []
    for byte in range(256):
        bucket = []
        part = np.concatenate(induced[byte]) if induced[byte] else np.empty(0, np.int64)
        while len(part):  # suffixes that begin with a longer run of this byte
            bucket.append(part)
            part = part[part > 0] - 1
            part = part[data[part] == byte]
        bucket.append(direct[edges[byte] : edges[byte + 1]])
        whole = np.concatenate(bucket)
        buckets.append(whole)
        before = whole[whole > 0] - 1
        before = before[data[before] > byte]
        firsts = data[before]
        order = np.argsort(firsts, kind="stable")
        firsts, before = firsts[order], before[order]
        cuts = np.flatnonzero(np.diff(firsts, prepend=-1))
        for first, group in zip(firsts[cuts], np.split(before, cuts[1:]) if len(cuts) else []):
            induced[first].append(group)
    return np.concatenate(buckets)


def common_prefixes(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Bytes that each suffix shares with the one before it, counted up to ``depth``; 0 for the first."""
    shared = np.zeros(len(suffixes), np.int64)
    eights = _eights(data, depth + 8)
    live = np.arange(1, len(suffixes))
    for offset in range(0, depth, 8):
        apart = eights[suffixes[live] + offset] ^ eights[suffixes[live - 1] + offset]
        ended = apart != 0
        shared[live[ended]] = offset + sum((apart[ended] < np.uint64(1 << bits)).astype(np.int64) for bits in range(8, 64, 8))
        live = live[~ended]
    shared[live] = depth
    return np.minimum(shared, depth)


# --- pieces --------------------------------------------------------------------------------------------------------


def _sums(data: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)))])


def _hash(sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    return mixed((sums[ends] - sums[starts]) * powers(UNBASE, len(sums))[starts])


def _grams(sums: np.ndarray) -> np.ndarray:
    """63-bit hashes of all substrings of GRAM bytes."""
    return _hash(sums, slice(0, len(sums) - GRAM), slice(GRAM, None)) >> np.uint64(1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _cells(frequent: np.ndarray) -> np.ndarray:
    """Whether a frequent substring's hash has given bits in two places, which tells most others apart without a search."""
    cells = np.zeros((2, _CELLS + 1), bool)
    for side, shift in enumerate((0, 20)):
        cells[side, frequent.view(np.int64) >> shift & _CELLS] = True
    return cells


def pieces(data: np.ndarray, bounds: np.ndarray, length: int, frequent: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut a slice of texts into pieces: key, content hash, text, start in it, strings held, repeats inside.

    A piece with w strings of ``length`` bytes covers w + length - 1 bytes.
    """
    none = np.empty(0, np.int64)
    if len(data) < length:
        return none.view(np.uint64), none.view(np.uint64), none, none, none, none.astype(bool)
    sums = _sums(data)
    grams = _grams(sums)
    if len(frequent):
        bits = grams.view(np.int64)
        maybe = np.flatnonzero(cells[0].take(bits & _CELLS))
        maybe = maybe[cells[1].take(bits[maybe] >> 20 & _CELLS)]
        near = np.minimum(np.searchsorted(frequent, grams[maybe]), len(frequent) - 1)
        grams[maybe[frequent[near] == grams[maybe]]] |= _TOP
    width = length - GRAM + 1
    least = _sliding_minimum(grams, width)
    # strings that would run past the end of their text
    marks = np.zeros(len(data) + 1, np.int64)
    np.add.at(marks, np.maximum(bounds[:-1], bounds[1:] - length + 1), 1)
    np.add.at(marks, bounds[1:], -1)
    inside = np.cumsum(marks)[: len(least)] == 0
    change = np.ones(len(least), bool)
    change[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    edges = np.flatnonzero(change)
    held = np.diff(edges, append=len(least))
    starts, held = edges[inside[edges]], held[inside[edges]]
    last = starts + held - 1
    # a string repeats inside a piece only if the least hash occurs there twice
    early = np.concatenate([[0], np.cumsum(grams[: len(least)] == least)])
    found = early[last + 1] - early[starts]
    if len(starts):
        late = np.lib.stride_tricks.sliding_window_view(grams, width)[last]
        found = found + (late[:, 1:] == least[last][:, None]).sum(axis=1)
    text = np.searchsorted(bounds, starts, side="right") - 1
    digest = _hash(sums, starts, last + length) + held.astype(np.uint64)
    return least[starts], digest, text, starts - bounds[text], held, found > 1


def merged_spans(ids: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join touching or overlapping spans of the same text."""
    if len(ids) == 0:
        return ids, starts, stops
    order = np.lexsort((starts, ids))
    ids, starts, stops = ids[order], starts[order], stops[order]
    change = np.diff(ids, prepend=ids[0]) != 0
    shift = np.cumsum(change) * (int(stops.max()) + 2)  # keeps the spans of different texts apart
    reach = np.maximum.accumulate(stops + shift)
    new = np.ones(len(ids), bool)
    new[1:] = starts[1:] + shift[1:] > reach[:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(ids)) - 1
    return ids[first], starts[first], reach[last] - shift[last]


PIECES = pa.schema(
    [("key", pa.int64()), ("digest", pa.int64()), ("id", pa.int64()), ("start", pa.int64())]
    + [("held", pa.int64()), ("inner", pa.bool_())]
)
PIECES_SQL = "key bigint, digest bigint, id bigint, start bigint, held bigint, inner boolean"


def _first_and_later(key, digest, ids, start, held, inner, length):
    """Split pieces into the earliest of each content and the spans of all others."""
    order = np.argsort(key)
    same = np.diff(key[order]) == 0
    tied = np.flatnonzero(np.append(False, same) | np.append(same, False))
    some = order[tied]  # most keys occur once
    order[tied] = some[np.lexsort((start[some], ids[some], digest[some], key[some]))]
    key, digest, ids, start, held, inner = (x[order] for x in (key, digest, ids, start, held, inner))
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (digest[1:] != digest[:-1])
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = (ids != ids[head]) | (start != start[head])  # a repeated row is the same place, no copy
    spans = merged_spans(ids[later], start[later], start[later] + held[later] + length - 1)
    return (key[new], digest[new], ids[new], start[new], held[new], inner[new]), spans


def _piece_rows(firsts: tuple, spans: tuple) -> pa.RecordBatch:
    """Rows of pieces, then rows of spans: these have no digest, and their bytes in ``held``."""
    ids, starts, stops = spans
    spread = mixed(ids.astype(np.uint64) + starts.astype(np.uint64)).view(np.int64)
    columns = [np.concatenate([a, b]) for a, b in zip((firsts[0], *firsts[2:5]), (spread, ids, starts, stops - starts))]
    blank = np.repeat([False, True], [len(firsts[0]), len(ids)])
    digest = pa.array(np.concatenate([firsts[1], np.zeros(len(ids), np.int64)]), mask=blank)
    inner = np.concatenate([firsts[5], np.zeros(len(ids), bool)])
    return pa.RecordBatch.from_arrays([pa.array(columns[0]), digest, *map(pa.array, columns[1:]), pa.array(inner)], schema=PIECES)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, _ in utf8_slices(batch.column(1)):
            if len(data) > GRAM:
                grams = np.sort(_grams(_sums(data)))
                further = FREQUENT_IN_SLICE - 1
                values = np.unique(grams[further:][grams[further:] == grams[: len(grams) - further]])
                counts = np.searchsorted(grams, values, side="right") - np.searchsorted(grams, values)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], names=["gram", "n"])


def _cut(length: int, frequent: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, cells = [], _cells(frequent)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, data, bounds in utf8_slices(batch.column(1), CUT_BYTES):
                key, digest, text, start, held, inner = pieces(data, bounds, length, frequent, cells)
                found.append((key.view(np.int64), digest.view(np.int64), ids[first + text], start, held, inner))
        if found:
            yield _piece_rows(*_first_and_later(*map(np.concatenate, zip(*found)), length))

    return run


def _meet(length: int):
    """Of all pieces under a hash, keep those that another piece may share a string with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        known = table.filter(table["digest"].is_null())
        table = table.filter(table["digest"].is_valid())
        firsts, spans = _first_and_later(*(c.to_numpy() for c in table.columns), length)
        new = np.diff(firsts[0], prepend=firsts[0][:1] - 1) != 0
        several = np.bincount(np.cumsum(new), minlength=1)[np.cumsum(new)] > 1
        spans = tuple(np.concatenate([a, b]) for a, b in zip(spans, _known_spans(known)))
        yield _piece_rows(tuple(x[several | firsts[5]] for x in firsts), spans)

    return run


def _known_spans(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    start = table["start"].to_numpy()
    return table["id"].to_numpy(), start, start + table["held"].to_numpy()


def _take_text(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, wanted in enumerate(batch.column("wanted")):
                if wanted.is_valid:
                    body = batch.column(1)[row].as_py().encode()
                    rows = wanted.as_py()
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([x["key"] for x in rows], pa.int64()),
                            pa.array([batch.column(0)[row].as_py()] * len(rows), pa.int64()),
                            pa.array([x["start"] for x in rows], pa.int64()),
                            pa.array([body[x["start"] : x["start"] + x["held"] + length - 1] for x in rows], pa.binary()),
                        ],
                        names=["key", "id", "start", "piece"],
                    )

    return run


def repeated_strings(texts: list[bytes], ids: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Spans of strings of ``length`` bytes in ``texts`` that also start at an earlier place (id, start)."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    suffixes = suffix_array(data, length)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))[suffixes]
    whole = suffixes + length <= bounds[text + 1]
    suffixes, text = suffixes[whole], text[whole]
    new = common_prefixes(data, suffixes, length) < length
    several = ~(new & np.append(new[1:], True))
    suffixes, text, group = suffixes[several], text[several], np.cumsum(new[several]) - 1
    place = starts[text] + suffixes - bounds[text]
    order = np.lexsort((place, ids[text], group))
    owner, place = ids[text][order], place[order]
    head = np.flatnonzero(new[several])[group]
    later = (owner != owner[head]) | (place != place[head])
    return merged_spans(owner[later], place[later], place[later] + length)


def _search(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, ids, starts, size, last = [], [], [], 0, None

        def spans():
            found = repeated_strings(texts, np.array(ids), np.array(starts), length)
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], names=["id", "start", "stop"])

        for batch in batches:
            for key, i, start, piece in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= ARRAY_BYTES and key != last:
                    yield spans()
                    texts, ids, starts, size = [], [], [], 0
                texts.append(piece)
                ids.append(i)
                starts.append(start)
                size, last = size + len(piece), key
        if texts:
            yield spans()

    return run


def _on_characters(body: bytes, start: int, stop: int) -> tuple[int, int]:
    """The span of whole UTF-8 characters inside a span of bytes."""
    while start < stop and body[start] & 0xC0 == 0x80:
        start += 1
    while start < stop < len(body) and body[stop] & 0xC0 == 0x80:
        stop -= 1
    return start, stop


def _remove(whole_characters: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        for batch in batches:
            kept, removed = [], []
            for body, spans in zip(batch.column("body"), batch.column("spans")):
                body = (body.as_py() or "").encode()
                spans = np.array([(s["start"], s["stop"]) for s in spans.as_py() or []], np.int64).reshape(-1, 2)
                _, starts, stops = merged_spans(np.zeros(len(spans), np.int64), spans[:, 0], spans[:, 1])
                found = list(zip(starts.tolist(), stops.tolist()))
                if whole_characters:
                    found = [_on_characters(body, *span) for span in found]
                edges = [0, *(edge for span in found for edge in span), len(body)]
                kept.append(b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "stop": b} for a, b in found if a < b])
            yield pa.RecordBatch.from_arrays(
                [batch.column("extra"), pa.array(kept, pa.binary()), pa.array(removed, kind)], names=["extra", "kept", "removed"]
            )

    return run


def remove_repeated_passages(
    spark: SparkSession,
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    length: int = 100,
    carry: tuple[str, ...] = (),
    whole_characters: bool = False,
) -> DataFrame:
    """Cut out every byte covered by a string of ``length`` bytes that also starts earlier in the corpus.

    Earlier means in a text with a smaller id, or at a smaller start in the same
    text. All strings are judged on the texts as given. Returns a row per input
    row: ``id_col``, the columns named in ``carry``, kept (the remaining bytes) and removed (maximal spans of
    bytes, array of start and stop). With ``whole_characters``, characters of
    which only some bytes are covered stay, so that what is kept is valid text.

    A null text reads as empty. Rows without an id keep their text and are no
    source for others. Rows that repeat an id repeat its text and count once.
    ``length`` must be at least 33.
    """
    stage = Staging(spark, "repeated-passages")
    extra = F.struct(id_col, *carry).alias("extra")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("body"), extra)
    named = texts.where("id is not null and body is not null").drop("extra")
    often = named.mapInArrow(_count_grams, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    # One row with the final list reaches the driver, not the best of every partition.
    listed = often.orderBy(F.desc("n"), "gram").limit(FREQUENT_LIMIT).agg(F.collect_list("gram").alias("grams")).first()
    frequent = np.sort(np.array(listed.grams, np.int64).view(np.uint64))

    cut = named.mapInArrow(_cut(length, frequent), PIECES_SQL).repartition("key")
    met = stage.write(cut.mapInArrow(_meet(length), PIECES_SQL), "pieces")

    wanted = met.where("digest is not null").groupBy("id").agg(F.collect_list(F.struct("key", "start", "held")).alias("wanted"))
    taken = named.join(wanted, "id").mapInArrow(_take_text(length), "key bigint, id bigint, start bigint, piece binary")
    found = taken.repartition("key").sortWithinPartitions("key").mapInArrow(_search(length), "id bigint, start bigint, stop bigint")
    known = met.where("digest is null").select("id", "start", (F.col("start") + F.col("held")).alias("stop"))
    spans = known.union(found).groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    span = StructType().add("start", "long").add("stop", "long")
    kinds = StructType().add("extra", texts.schema["extra"].dataType).add("kept", "binary").add("removed", ArrayType(span))
    return texts.join(spans, "id", "left").mapInArrow(_remove(whole_characters), kinds).select("extra.*", "kept", "removed")


ship_with_tasks(__name__)
