"""Packing tokenized documents into training sequences of equal length.

Documents are cut into full windows; what remains of each is spread over shared
windows by Karmarkar-Karp differencing. Every remainder starts as a partition
with one filled window; the two partitions with the largest imbalance are
merged again and again, the fullest windows of one onto the emptiest of the other.
If a window comes out over capacity, the remainders are spread over more windows,
and text held back for this fills them up.
"""

from __future__ import annotations

import bisect
import heapq
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltwatch.functions.shipping import ship_with_tasks

#: Tokens that are packed together; a task holds so many at a time, and one document more.
GROUP_TOKENS = 1 << 21
#: One in so many of the tokens in shared windows is held back to fill them up.
HELD_BACK = 16

#: How byte-level vocabularies of this kind split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encoders: dict[str, Callable[[str], np.ndarray]] = {}
_any_text_encoders: dict[str, Callable[[str], np.ndarray]] = {}


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones for themselves, others from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


def _any_text_encoder(tokenizer_file: str) -> Callable[[str], np.ndarray]:
    if tokenizer_file not in _any_text_encoders:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        _any_text_encoders[tokenizer_file] = lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
    return _any_text_encoders[tokenizer_file]


def encoder(tokenizer_file: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, as the tokenizers library gives them without added special tokens.

    A byte-level vocabulary numbered in the order of its merges is encoded by
    tiktoken, which gives the same ids several times faster. Its splitter gives up on a million blanks in a
    row; the tokenizers library encodes such texts.
    """
    if tokenizer_file not in _encoders:
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, merges = spec["model"].get("vocab"), spec["model"].get("merges", [])
        pairs = ["".join(m) if isinstance(m, list) else m.replace(" ", "", 1) for m in merges]
        splitter = spec.get("pre_tokenizer") or {}
        plain = not spec.get("normalizer") and splitter.get("type") == "ByteLevel"
        plain = plain and not splitter.get("add_prefix_space") and splitter.get("use_regex", True)
        if plain and all(vocabulary[token] == 256 + n for n, token in enumerate(pairs)):
            import tiktoken

            letters = _byte_letters()
            special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
            ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if token not in special}
            fast = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

            def encode(text: str) -> np.ndarray:
                try:
                    return fast.encode_to_numpy(text, allowed_special="all").astype("<u4")
                except ValueError:
                    return _any_text_encoder(tokenizer_file)(text)

            _encoders[tokenizer_file] = encode
        else:
            _encoders[tokenizer_file] = _any_text_encoder(tokenizer_file)
    return _encoders[tokenizer_file]


def _flat(tree) -> Iterator[int]:
    stack = [tree]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack.extend(node)
        else:
            yield node


def differencing(sizes: list[int], windows: int) -> list[tuple[int, list[int]]]:
    """Spread items over ``windows`` windows of nearly equal sums: (sum, items) of each window that has any."""
    # A partition lists its filled windows, fullest first, as (-sum, items); all its other windows are empty.
    heap = [(-size, n, [(-size, n)]) for n, size in enumerate(sizes)]
    heapq.heapify(heap)
    turn = len(sizes)
    while len(heap) > 1:
        (_, _, a), (_, _, b) = heapq.heappop(heap), heapq.heappop(heap)
        if len(a) < len(b):
            a, b = b, a
        overlap = max(0, len(a) + len(b) - windows)
        # the emptiest filled windows of one meet the emptiest of the other only where no empty window is left
        free, shared = b[: len(b) - overlap], b[len(b) - overlap :]
        merged, met = a[: len(a) - overlap], a[len(a) - overlap :]
        placed = free + [(x[0] + y[0], (x[1], y[1])) for x, y in zip(met, reversed(shared))]
        if len(placed) < 16:
            for window in placed:
                bisect.insort(merged, window, key=lambda x: x[0])
        else:
            merged = sorted(merged + placed, key=lambda x: x[0])
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (merged[0][0] - least, turn, merged))
        turn += 1
    return [(-total, list(_flat(items))) for total, items in heap[0][2]] if heap else []


def spread(sizes: list[int], capacity: int) -> list[tuple[int, list[int]]]:
    """Items by window, in nearly equal windows; over more of them as long as one exceeds ``capacity``."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        found = differencing(sizes, windows)
        fullest = max((total for total, _ in found), default=0)
        if fullest <= capacity:
            return found
        windows = max(windows + 1, windows * fullest // capacity)


def cut_and_place(lengths: list[int], capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces of documents of the given lengths: document, start, length, sequence, offset in it.

    Some full windows, or long remainders where there are none, are held back
    and cut to fill what differencing leaves free in the shared windows.
    """
    full, rest = [], []
    for document, length in enumerate(lengths):
        whole = length - length % capacity
        full += [(document, start, capacity) for start in range(0, whole, capacity)]
        if whole < length:
            rest.append((document, whole, length - whole))
    rest.sort(key=lambda piece: piece[2])
    wanted, held = sum(piece[2] for piece in rest) // HELD_BACK, []
    while wanted > 0:
        held.append((full or rest).pop())
        wanted -= held[-1][2]
    sequence = 0
    for document, start, size in full:
        yield document, start, size, sequence, 0
        sequence += 1
    shared = [(total, [rest[n] for n in window]) for total, window in spread([piece[2] for piece in rest], capacity)]
    while shared or held:
        total, window = shared.pop() if shared else (0, [])
        while held and total < capacity:
            document, start, size = held.pop()
            part = min(size, capacity - total)
            window.append((document, start, part))
            total += part
            if part < size:
                held.append((document, start + part, size - part))
        offset = 0
        for document, start, size in window:
            yield document, start, size, sequence, offset
            offset += size
        sequence += 1


def _pack(tokenizer_file: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        end = np.array([end_id], "<u4")
        base = TaskContext.get().partitionId() << 32
        ids, tokens, size = [], [], 0

        def packed() -> tuple[int, pa.RecordBatch]:
            document, start, length, sequence, offset = zip(*cut_and_place([len(t) for t in tokens], capacity))
            columns = [
                pa.array([ids[d] for d in document], pa.int64()),
                pa.array(start, pa.int64()),
                pa.array(length, pa.int64()),
                pa.array([tokens[d][s : s + n].tobytes() for d, s, n in zip(document, start, length)], pa.binary()),
                pa.array([len(tokens[d]) for d in document], pa.int64()),
                pa.array([base + q for q in sequence], pa.int64()),
                pa.array(offset, pa.int64()),
            ]
            names = ["id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
            return max(sequence) + 1, pa.RecordBatch.from_arrays(columns, names=names)

        for batch in batches:
            for i, body in zip(batch.column(0), batch.column(1)):
                ids.append(i.as_py())
                tokens.append(np.concatenate([encode(body.as_py() or ""), end]))
                size += len(tokens[-1])
                if size >= GROUP_TOKENS:
                    count, rows = packed()
                    yield rows
                    base, ids, tokens, size = base + count, [], [], 0
        if ids:
            yield packed()[1]

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    capacity: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize whole documents and pack them into sequences of at most ``capacity`` tokens.

    Every document ends with ``end_id``. Returns a row per piece of a document:
    ``id_col``, start (the document's tokens before it), length, token_ids
    (little-endian unsigned 32-bit numbers), doc_tokens, sequence_id and offset in the sequence.
    Sequences are gapless from 0; the pieces of each lie in one task.

    A null text reads as empty and so is the end token alone. Rows without an id
    and rows that repeat one are packed like all others. Documents are packed
    with others of their input partition, so each partition may end with a
    sequence or two that are less full. ``tokenizer_file`` must exist on every
    machine.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("body"))
    kinds = (
        "id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    )
    return texts.mapInArrow(_pack(tokenizer_file, capacity, end_id), kinds).withColumnRenamed("id", id_col)


ship_with_tasks(__name__)
