"""Packed sequences hold every token once, in order, and are nearly full."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tiltwatch.llm.packing import differencing, encoder, pack_documents, spread


def test_round_trip(spark, make_docs, tokenizer_file):
    rng = random.Random(6)
    texts = ["".join(rng.choices("abc DE\nfé's 12", k=int(rng.lognormvariate(6, 1.3)))) for _ in range(400)]
    rows = [*enumerate(texts), (900, None), (901, ""), (902, "a<|endoftext|>b  \n \t x"), (903, "ab" * 20_000), (904, "\x00  'll")]
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in rows}
    documents, sequences = defaultdict(dict), defaultdict(dict)
    for r in pack_documents(make_docs(rows).repartition(2), tokenizer_file).collect():
        ids = np.frombuffer(r.token_ids, "<u4")
        assert len(ids) == r.length and r.doc_tokens == len(expected[r.doc_id])
        documents[r.doc_id][r.start] = ids
        sequences[r.sequence_id][r.offset] = r.length
    for i, parts in documents.items():
        assert np.concatenate([parts[s] for s in sorted(parts)]).tolist() == expected[i]
    assert documents.keys() == expected.keys()
    sums = []
    for parts in sequences.values():
        ends = np.cumsum([0] + [parts[o] for o in sorted(parts)])
        assert ends[:-1].tolist() == sorted(parts) and ends[-1] <= 1024
        sums.append(ends[-1])
    assert sum(sums) > 0.99 * 1024 * len(sums)


def test_missing_and_repeated_ids_and_no_rows(spark, make_docs, tokenizer_file):
    found = pack_documents(make_docs([(None, "a"), (1, "b"), (1, "b")]), tokenizer_file).collect()
    assert sorted(((r.doc_id, r.length) for r in found), key=str) == [(1, 2), (1, 2), (None, 2)]
    assert pack_documents(make_docs([]), tokenizer_file).collect() == []


def test_millions_of_blanks(spark, make_docs, tokenizer_file):
    text = f"a{' ' * 2_000_000}b\n{'\n' * 1_000_000}"
    pieces = pack_documents(make_docs([(1, text), (2, "b")]), tokenizer_file).where("doc_id = 1").orderBy("start").collect()
    ids = np.concatenate([np.frombuffer(p.token_ids, "<u4") for p in pieces])
    assert ids.tolist() == Tokenizer.from_file(tokenizer_file).encode(text, add_special_tokens=False).ids + [0]


def test_other_vocabularies_use_the_tokenizers_library(tokenizer_file):
    other = tokenizer_file.replace("byte_bpe_50k", "word_bpe_49k")
    assert encoder(other)("Two words").tolist() == Tokenizer.from_file(other).encode("Two words", add_special_tokens=False).ids


def test_differencing_levels_windows():
    assert sorted(total for total, _ in differencing([8, 7, 6, 5, 4], 2)) == [14, 16]
    rng = random.Random(8)
    sizes = [rng.randint(1, 300) for _ in range(2000)]
    totals = [total for total, _ in differencing(sizes, 100)]
    assert sum(totals) == sum(sizes) and max(totals) - min(totals) <= 3
    for items in (spread([600, 600, 600], 1024), spread([1024] * 4, 1024)):
        assert all(len(window) == 1 for _, window in items)
