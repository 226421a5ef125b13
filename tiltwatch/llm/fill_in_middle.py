"""Fill-in-the-middle training texts: move a middle part to the end, behind marks that let it be put back.

A text is cut at two units chosen by a hash of its id. Marks are inserted at the
cuts, and neighbouring blocks change places inside the same buffer: reversing
both blocks, then both together, exchanges them without a second copy. The same
rotation, applied to the result, restores the text exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tiltwatch.functions.shipping import ship_with_tasks
from tiltwatch.llm.text import utf8_slices

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: The order of the parts in the output; plain texts stay as they are.
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


def exchange_blocks(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Let the blocks start..cut and cut..end of ``buffer`` change places, by three reversals."""
    for a, b in ((start, cut), (cut, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def middle_to_end(text: bytes, first: int, second: int, form: str) -> bytes:
    """Mark the parts of ``text`` before, between and after two cuts, and put them in the order of ``form``."""
    buffer = bytearray(text)
    for at, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):  # from the back, so that cuts keep their places
        buffer[at:at] = mark
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    exchange_blocks(buffer, middle if form == PREFIX_FIRST else 0, suffix, len(buffer))
    return bytes(buffer)


def restored(output: bytes, form: str) -> bytes:
    """The text that ``middle_to_end`` was given."""
    if form == PLAIN:
        return output
    buffer = bytearray(output)
    start, cut = (buffer.index(SUFFIX), buffer.index(MIDDLE)) if form == PREFIX_FIRST else (0, buffer.index(PREFIX))
    exchange_blocks(buffer, start, cut, len(buffer))
    suffix = start + len(buffer) - cut
    for at, mark in ((suffix, SUFFIX), (buffer.index(MIDDLE), MIDDLE), (0, PREFIX)):
        del buffer[at : at + len(mark)]
    return bytes(buffer)


def unit_starts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the units of a slice of texts start, and which bytes begin a character.

    A unit is a run of ASCII letters or any other single character.
    """
    firsts = (data & 0xC0) != 0x80
    letters = ((data | 32) >= 97) & ((data | 32) <= 122)
    inner = letters.copy()
    inner[1:] &= letters[:-1]
    inner[bounds[:-1][bounds[:-1] < len(data)]] = False
    return np.flatnonzero(firsts & ~inner), firsts


def _transform(seed: str, moved_percent: int, suffix_first_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in utf8_slices(batch.column("body")):
                starts, firsts = unit_starts(data, bounds)
                edges, chars = np.searchsorted(starts, bounds), np.concatenate([[0], np.cumsum(firsts)])
                found = []
                for n, name in enumerate(batch.column("name").slice(row, len(bounds) - 1).to_pylist()):
                    text, units = data[bounds[n] : bounds[n + 1]].tobytes(), starts[edges[n] : edges[n + 1]]
                    digest = hashlib.sha256(f"{seed}:{name}".encode()).digest()
                    draws = [int.from_bytes(digest[at : at + 4]) for at in (0, 4, 8, 12)]
                    if not text or draws[2] % 100 >= moved_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                        found.append((len(units), PLAIN, None, None, text))
                        continue
                    form = SUFFIX_FIRST if draws[3] % 100 < suffix_first_percent else PREFIX_FIRST
                    cuts = sorted(draw % (len(units) + 1) for draw in draws[:2])
                    first, second = (int(units[c]) if c < len(units) else int(bounds[n + 1]) for c in cuts)
                    sizes = int(chars[first] - chars[bounds[n]]), int(chars[second] - chars[first])
                    found.append((len(units), form, *sizes, middle_to_end(text, first - int(bounds[n]), second - int(bounds[n]), form)))
                columns = [pa.array(c, kind) for c, kind in zip(zip(*found), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, len(found)), *columns[:4], columns[4].cast(pa.string())],
                    names=["id", "n_units", "form", "prefix_chars", "middle_chars", "output"],
                )

    return run


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    seed: str = "1",
    moved_percent: int = 90,
    suffix_first_percent: int = 20,
) -> DataFrame:
    """Turn about ``moved_percent`` percent of the texts into prefix, suffix and middle with a mark before each.

    Returns a row per input row: ``id_col``, n_units (runs of ASCII letters and
    other single characters), form, prefix_chars, middle_chars and output. Form psm puts the prefix
    first, spm the suffix; plain texts are unchanged and have no sizes. The choice
    depends on ``seed`` and the id only, so a rerun gives the same rows.

    Null and empty texts, and texts that hold a mark themselves, are plain. Rows
    that share an id are cut by the same draws; a missing id counts as an empty one. A text of any
    length is cut as a whole; a task holds one text or about a megabyte of them. No row moves between tasks.
    """
    names = F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("name")
    texts = docs.select(F.col(id_col).alias("id"), names, F.col(text_col).cast("string").alias("body"))
    kinds = StructType([StructField("id", texts.schema["id"].dataType)])
    for name, kind in (("n_units", "long"), ("form", "string"), ("prefix_chars", "long"), ("middle_chars", "long"), ("output", "string")):
        kinds = kinds.add(name, kind)
    return texts.mapInArrow(_transform(seed, moved_percent, suffix_first_percent), kinds).withColumnRenamed("id", id_col)


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column("output"), batch.column("form"))
        texts = [restored(output.as_py().encode(), form.as_py()) if output.is_valid else None for output, form in pairs]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())], names=[*batch.schema.names, "restored"])


def restore_texts(transformed: DataFrame) -> DataFrame:
    """Add column restored to rows with the columns output and form: the text as it was, an empty one if it was null."""
    return transformed.mapInArrow(_restore, StructType([*transformed.schema.fields, StructField("restored", transformed.schema["output"].dataType)]))


ship_with_tasks(__name__)
