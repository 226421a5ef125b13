"""All stages on made-up documents, with what each must drop and keep."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tiltwatch.llm.staging import shared_folder

KINDS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"


def test_stages_drop_and_keep(spark, tmp_path, tokenizer_file):
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choices(["ka", "lo", "mi", "é"], k=rng.randint(1, 4))) for _ in range(n))
    texts = {i: prose(rng.randint(5, 200)) for i in range(60)}
    item, passage = prose(30), prose(70)
    texts |= {100: "12 34 !", 101: texts[3] + " ka", 102: texts[4], 103: f"{prose(40)} {item[5:]} {prose(3)}", 104: f"{texts[5]}\n{passage}", 105: f"{passage}\n{prose(50)}"}
    rows = [(i, t, "xa" if i % 2 else None, None, len(t), "clash") for i, t in texts.items()]
    folder = str(tmp_path)
    spark.createDataFrame(rows, KINDS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, step in corpus_pipeline.STAGES[:-1]:
        step(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert dict(docs.dtypes) == dict(spark.read.parquet(f"{folder}/documents.parquet").dtypes)
        left.append({r.doc_id: r for r in docs.collect()})
    assert texts.keys() - left[0].keys() == {100}
    assert left[0].keys() - left[1].keys() >= {102}
    assert passage not in left[2][105].text and left[2][105].n_chars == len(left[2][105].text)
    assert left[2].keys() - left[3].keys() == {103}
    assert len(left[3]) >= 60 and all(r.score == "clash" for r in left[3].values())

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokens = sum(len(tokenizer.encode(r.text, add_special_tokens=False).ids) + 1 for r in left[3].values())
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert sum(p.length for p in pieces) == tokens == sum(len(np.frombuffer(p.token_ids, "<u4")) for p in pieces)


def test_rows_that_share_an_id_or_have_none_are_told_apart(spark, tmp_path):
    rng = random.Random(7)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    texts, passage = [prose(60) for _ in range(6)], prose(40)
    rows = [(i, t) for i, t in enumerate(texts[:4])] * 2 + [(None, texts[4])] * 3 + [(None, texts[0]), (9, texts[5]), (8, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted([*enumerate(texts[:4]), (None, texts[4]), (8, texts[5])], key=str)

    rows = [(5, f"{passage} {texts[0]}"), (5, f"{texts[1]} {passage}"), (None, f"{texts[2]} {passage}"), (None, f"{passage} {texts[3]}"), (2, passage)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    left = corpus_pipeline.without_repeated_passages(spark, docs, "").collect()
    assert len(left) == 5 and [r.doc_id for r in left if passage in r.text] == [2]
    assert all(any(t[5:-5] in r.text for r in left) for t in texts[:4])  # letters beside the passage may be the same by chance


def test_report_accounts_for_every_document(spark, tmp_path, tokenizer_file):
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    texts, item, passage = [prose(60) for _ in range(4)], prose(12), prose(40)
    rows = [(0, texts[0], "xa", "s"), (1, texts[0], "xa", "s"), (2, f"{texts[1]} {item}", "xa", None), (3, "12 34", None, "s")]
    rows += [(4, f"{texts[2]} {passage}", "xa", "s"), (5, f"{passage} {texts[3]}", "xa", "t"), (5, None, "xa", "t")]
    folder = str(tmp_path)
    spark.createDataFrame([(*r, 0, None) for r in rows], KINDS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    before = set(os.listdir(shared_folder(spark)))
    got = {(r.step, r.lang, r.source): r for r in corpus_pipeline.report(spark, folder).collect()}
    assert {key: r.docs_dropped for key, r in got.items() if r.docs_dropped} == {
        (1, None, "s"): 1, (1, "xa", "t"): 1, (2, "xa", "s"): 1, (4, "xa", None): 1,
    }
    assert got[2, "xa", "s"].chars_dropped == len(texts[0]) and got[1, "xa", "s"].chars_in == 3 * len(texts[0]) + len(passage) + 1
    assert len(passage) <= got[3, "xa", "t"].chars_dropped <= len(passage) + 3
    assert all(r.docs_in == r.docs_kept + r.docs_dropped and r.chars_in == r.chars_kept + r.chars_dropped for r in got.values())
    assert {r.stage for r in got.values()} == {name for name, _ in corpus_pipeline.STAGES}
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(shared_folder(spark))) - before}
    assert left == {"corpus", "corpus-report"}  # the stages' own tables are gone


def test_no_rows(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], KINDS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
