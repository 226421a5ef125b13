"""Near-duplicate documents: fast similarity sketches, banding and exact verification.

The method fills each sketch by rounds of hashed bin placement. In every round
each shingle of a document falls into one hashed bin and the least value of a
bin stays; earlier rounds have lower values. Most bins fill in a few rounds
whatever the document's size, and a second run of rounds places every shingle
into one given bin, so that no coordinate can stay empty. Groups of
coordinates (bands) that agree make two documents candidates; a link holds only
if the full shingle sets confirm it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiltwatch.functions.shipping import ship_with_tasks
from tiltwatch.llm.components import connected_components
from tiltwatch.llm.staging import Staging
from tiltwatch.llm.text import constants, mixed, shingles, utf8_slices, word_codes, word_hashes

#: Bytes between words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"

#: Documents in a block that is compared with another; a task holds two blocks.
LOT = 4096

SIGNATURES = "id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"


def shingle_sets(data: np.ndarray, bounds: np.ndarray, codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as 48-bit values, and the text of each, both in order."""
    words, firsts, _ = word_hashes(data, bounds, codes)
    values, owners = shingles(words, firsts, size)
    packed = np.sort((owners.astype(np.uint64) << np.uint64(48)) | (values >> np.uint64(16)))
    if len(packed):
        packed = packed[np.concatenate([[True], packed[1:] != packed[:-1]])]
    return packed & np.uint64((1 << 48) - 1), (packed >> np.uint64(48)).astype(np.int64)


def fast_sketches(values: np.ndarray, owners: np.ndarray, sets: int, size: int) -> np.ndarray:
    """A sketch of ``size`` coordinates for each of ``sets`` sets; empty sets keep the highest value everywhere.

    The share of equal coordinates of two sketches estimates the Jaccard
    similarity of their sets.
    """
    empty = np.uint64(2**64 - 1)
    sketch = np.full(sets * size, empty, np.uint64)
    seeds = constants(2 * size, seed=3)
    for turn in range(2 * size):
        if len(values) == 0:
            break
        hashes = mixed(values + seeds[turn])
        if turn < size:
            bins = (((hashes >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)).astype(np.int64)
        else:
            bins = turn - size
        low = (np.uint64(turn) << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))
        np.minimum.at(sketch, owners * size + bins, low)
        if turn < 8 or turn % 8 == 7:  # sets whose bins are all filled are done; later rounds only have higher values
            open_sets = (sketch.reshape(sets, size) == empty).any(axis=1)
            live = open_sets[owners]
            values, owners = values[live], owners[live]
    return sketch.reshape(sets, size)


def band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    """One hash per band of neighbouring coordinates; the band's number is part of it."""
    parts = sketch.reshape(len(sketch), bands, -1)
    return mixed((mixed(parts) * constants(parts.shape[2], seed=4)).sum(axis=2) + constants(bands, seed=5))


def _sign(size: int, bands: int, rows: int):
    codes = word_codes(SPACES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in utf8_slices(batch.column(1)):
                count = len(bounds) - 1
                values, owners = shingle_sets(data, bounds, codes, size)
                digest = np.zeros((2, count), np.uint64)
                for side, seed in enumerate(constants(2, seed=6)):
                    np.add.at(digest[side], owners, mixed(values + seed))
                keys = band_keys(fast_sketches(values, owners, count, bands * rows), bands)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, count),
                        pa.array(np.bincount(owners, minlength=count).astype(np.int64)),
                        pa.array(digest[0].view(np.int64)),
                        pa.array(digest[1].view(np.int64)),
                        pa.ListArray.from_arrays(np.arange(0, bands * count + 1, bands, dtype=np.int32), keys.ravel().view(np.int64)),
                    ],
                    names=["id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return run


def _full_sets(size: int):
    codes = word_codes(SPACES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in utf8_slices(batch.column(1)):
                values, owners = shingle_sets(data, bounds, codes, size)
                packed = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)[:, :6].tobytes()
                ends = 6 * np.searchsorted(owners, np.arange(len(bounds)))
                sets = [packed[a:b] for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), pa.array(sets, pa.binary())], names=["id", "items"]
                )

    return run


def _unpack(items: bytes) -> np.ndarray:
    wide = np.zeros((len(items) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(items, np.uint8).reshape(-1, 6)
    return wide.view(np.uint64).ravel()


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                a, b = _unpack(left.as_py()), _unpack(right.as_py())
                both = np.sort(np.concatenate([a, b]))
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def links_between_parts(parts: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the parts of a lot of documents as far as similar pairs do.

    Every document outside the largest part is compared with all documents that are not yet joined to it.
    """
    _, part = np.unique(parts, return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, items = np.unique(np.concatenate(sets), return_inverse=True)
    marked, ends, found = np.zeros(len(values), bool), np.cumsum(sizes), []
    for n in np.flatnonzero(part != np.bincount(part).argmax()):
        mine = items[ends[n] - sizes[n] : ends[n]]
        marked[mine] = True
        common = np.bincount(owner[marked[items]], minlength=len(sets))
        marked[mine] = False
        near = np.flatnonzero((100 * common >= percent * (sizes + sizes[n] - common)) & (part != part[n]))
        for other in near[np.unique(part[near], return_index=True)[1]]:
            found.append((n, other))
            part[part == part[other]] = part[n]
    return found


def _join_parts(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lot, rows = None, []

        def links() -> pa.RecordBatch:
            ids = np.array([r[1] for r in rows])
            found = np.array(links_between_parts(np.array([r[2] for r in rows]), [_unpack(r[3]) for r in rows], percent), np.int64)
            ends = ids[found.reshape(-1, 2)]
            return pa.RecordBatch.from_arrays([pa.array(ends.max(axis=1)), pa.array(ends.min(axis=1))], names=["a", "b"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and row[0] != lot:
                    yield links()
                    rows = []
                lot = row[0]
                rows.append(row)
        if rows:
            yield links()

    return run


def _links_across(stage: Staging, members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components whose documents share a band.

    Bands that hold several components are joined into crowds, within which any pair may be similar. A crowd is
    cut into blocks of LOT documents, its largest component apart from the rest, and
    blocks meet in lots of two. Blocks of the largest component do not meet each other.
    """
    named = members.select("band", "id").join(groups.select(F.col("a").alias("id"), "b"), "id", "left")
    named = named.select("band", "id", F.coalesce("b", "id").alias("part"))
    bands = named.groupBy("band").agg(F.min("part").alias("lo"), F.max("part").alias("hi"), F.min("id").alias("b")).where("lo < hi")
    live = stage.write(named.join(bands.select("band", "b"), "band").select("id", "part", "b").distinct(), "open")
    crowds = connected_components(stage, live.where("id > b").select(F.col("id").alias("a"), "b"))
    placed = live.select("id", "part").distinct().join(crowds.select(F.col("a").alias("id"), F.col("b").alias("crowd")), "id", "left")
    placed = placed.withColumn("crowd", F.coalesce("crowd", "id"))

    parts = placed.groupBy("crowd", "part").agg(F.count("*").alias("n"))
    sizes = parts.groupBy("crowd").agg(F.max(F.struct("n", "part")).alias("top"), F.sum("n").alias("n"))
    top, rest = F.ceil(F.col("top.n") / LOT), F.ceil((F.col("n") - F.col("top.n")) / LOT)
    sizes = sizes.select("crowd", F.col("top.part").alias("top_part"), top.alias("top"), rest.alias("rest"), (F.col("n") <= LOT).alias("small"))
    sized = placed.join(sizes, "crowd")
    inside = F.col("part") == F.col("top_part")
    block = F.pmod(F.xxhash64("id"), F.when(inside, F.col("top")).otherwise(F.col("rest")))
    blocks = {name: F.sequence(F.lit(0).cast("bigint"), F.col(name) - 1) for name in ("top", "rest")}

    def lot(kind: str, first, second):
        return F.xxhash64("crowd", F.lit(kind), first, second)

    with_top = F.transform(blocks["top"], lambda n: lot("top", F.col("block"), n))
    with_rest = F.transform(blocks["rest"], lambda n: lot("rest", F.least("block", n), F.greatest("block", n)))
    lots = (
        F.when(F.col("small"), F.array(lot("all", F.lit(0), F.lit(0))))
        .when(inside, F.transform(blocks["rest"], lambda n: lot("top", n, F.col("block"))))
        .otherwise(F.concat(with_top, with_rest))
    )
    full = sized.withColumn("block", block).select("id", "part", F.explode(lots).alias("lot")).join(sets, "id")
    full = full.select("lot", "id", "part", "items")
    return full.repartition("lot").sortWithinPartitions("lot").mapInArrow(_join_parts(percent), "a bigint, b bigint")


def near_duplicate_groups(
    spark: SparkSession,
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle_words: int = 5,
    percent: int = 75,
    bands: int = 48,
    rows_per_band: int = 5,
) -> DataFrame:
    """Group documents whose word shingles overlap by at least ``percent`` percent (intersection over union).

    Returns a row per input row: ``id_col``, n_shingles, component_id (the least
    id reachable over links, its own included) and kept (its own id is the
    least). Words are runs of bytes other than ASCII white space, A-Z counted
    as a-z; a text of fewer than ``shingle_words`` words is one shingle.

    Texts that are null or have no words link with nothing. Rows without an id
    are never linked and have a null component_id and kept true. Rows that
    repeat an id repeat its text, and each of them gets the same answer.

    With the defaults, two documents at exactly 75 percent share no band, and
    so are missed, about once in 400,000 pairs; closer ones far less often.

    Equal sets collapse to one before banding. Each document is first checked
    against one candidate, the least id of a band it shares most often. Where bands
    still hold several components, all pairs across these are compared inside
    tasks, block against block, and only links come out.
    """
    stage = Staging(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("body"))
    signed = stage.write(texts.mapInArrow(_sign(shingle_words, bands, rows_per_band), SIGNATURES), "signatures")

    first = F.min(F.struct("id", "bands")).alias("first")
    alone = signed.where("n_shingles > 0 and id is not null").groupBy("set_a", "set_b").agg(first)
    placed = alone.select("first.id", F.explode("first.bands").alias("band"))
    shared = placed.groupBy("band").agg(F.count("*").alias("n"), F.min("id").alias("pivot")).where("n > 1").drop("n")
    members = stage.write(placed.join(shared, "band"), "members")

    active = members.select("id").distinct()
    candidates = texts.join(active, "id", "left_semi").dropDuplicates(["id"])
    sets = stage.write(candidates.mapInArrow(_full_sets(shingle_words), "id bigint, items binary"), "sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Of candidate pairs (a, b), those whose full sets are similar enough."""
        left = sets.select(F.col("id").alias("a"), F.col("items").alias("left"))
        right = sets.select(F.col("id").alias("b"), F.col("items").alias("right"))
        sided = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
        return sided.mapInArrow(_confirm(percent), "a bigint, b bigint")

    best = (
        members.where("id != pivot")
        .groupBy("id", "pivot")
        .count()
        .groupBy(F.col("id").alias("a"))
        .agg(F.max(F.struct("count", -F.col("pivot"))).alias("top"))
        .select("a", (-F.col("top.col2")).alias("b"))
    )
    groups = connected_components(stage, confirmed(best))

    links = _links_across(stage, members, groups, sets, percent)
    groups = connected_components(stage, groups.union(links))

    heads = alone.select("set_a", "set_b", F.col("first.id").alias("head")).join(
        groups.select(F.col("a").alias("head"), "b"), "head", "left"
    )
    named = heads.select("set_a", "set_b", F.coalesce("b", "head").alias("part"))
    found = signed.drop("bands").join(named, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.when(F.col("id").isNotNull(), F.col("part"))).otherwise(F.col("id"))
    return found.select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


ship_with_tasks(__name__)
