"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, tables_dir)`` and works on all that the one
before it kept; its result is written and read again before the next begins.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiltwatch.llm import decontaminate, language_id, near_dedup, packing, suffix_dedup
from tiltwatch.llm.staging import Staging, temporary_tables

#: Documents whose likeliest language has a lower mean probability are in no known language.
LEAST_LANGUAGE_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters, and those in none of the languages that the labelled documents are in."""
    rows = docs.select(F.struct("*").alias("row"), "text", "lang")
    found = language_id.identify_languages(rows, rows, id_col="row")
    unknown = (F.col("lang_pred") == language_id.UNKNOWN) | (F.col("score") < LEAST_LANGUAGE_SCORE)
    return found.where(~unknown).select("row.*")


def with_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents as a struct ``row``, with a ``key`` that no two of them share, in order of their ids; those without an id come last.

    Ids that are all there and all differ are the keys themselves. Otherwise the sorted documents are numbered, and
    stored so that every later read finds the same numbers.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("key"), F.struct("*").alias("row"))
    if rows.groupBy("key").count().where("key is null or count > 1").isEmpty():
        return rows
    placed = rows.withColumn("place", F.monotonically_increasing_id())  # spreads a frequent id over the sorted parts
    numbered = placed.orderBy(F.col("key").asc_nulls_last(), "place").select(F.monotonically_increasing_id().alias("key"), "row")
    return Staging(spark, "keys").write(numbered, "documents")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates: that with the least id, and one only if several share it."""
    rows = with_keys(spark, docs)
    groups = near_dedup.near_duplicate_groups(spark, rows.select("key", F.col("row.text").alias("text")), "key")
    return rows.join(groups.where("not kept").select("key"), "key", "left_anti").select("row.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that occur earlier in the corpus; documents of which nothing is left go."""
    others = F.struct(*(F.col(f"row.`{name}`") for name in docs.columns if name != "text"))
    text = F.col("row.text")
    rows = with_keys(spark, docs).select("key", text.alias("body"), text.isNotNull().alias("known"), others.alias("row"))
    cut = suffix_dedup.remove_repeated_passages(spark, rows, "key", "body", carry=("row", "known"), whole_characters=True)
    left = F.when(F.col("known"), F.col("kept").cast("string"))
    changed = {"text": left} | ({"n_chars": F.length(left).cast("bigint")} if "n_chars" in docs.columns else {})
    found = cut.where("size(removed) = 0 or length(kept) > 0")
    return found.select(*(changed.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a whole shorter item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = decontaminate.find_benchmark_passages(spark, docs.select(F.struct("*").alias("row"), "text"), benchmark, id_col="row")
    return found.where("size(matches) = 0").select("row.*")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of at most 1024."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmark passages", without_benchmark_passages),
    ("packing", packed),
]


def results(
    spark: SparkSession, tables_dir: str, stages: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]]
) -> Iterator[tuple[str, DataFrame, DataFrame]]:
    """Apply ``stages`` in a row; for each, its name, the documents that it was given and its stored result.

    A stage's result is deleted once the next stage's has been looked at, so only the last one stays.
    """
    stage, docs, before = Staging(spark, "corpus"), spark.read.parquet(f"{tables_dir}/documents.parquet"), None
    for name, step in stages:
        with temporary_tables():
            after = stage.write(step(spark, docs, tables_dir), name.replace(" ", "-"))
        yield name, docs, after
        if before is not None:
            stage.discard(before)
        docs = before = after


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    for _, _, docs in results(spark, tables_dir, STAGES):
        pass
    return docs


def lengths(docs: DataFrame, *keys: str) -> DataFrame:
    """Language, source and number of characters of each document, after ``keys``; a null text has no characters."""
    return docs.select(*keys, "lang", "source", F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("chars"))


def wholly_packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The ``lengths`` of documents all of whose tokens are in packed sequences."""
    rows = with_keys(spark, docs)
    pieces = packed(spark, rows.select(F.col("key").alias("doc_id"), "row.text"), tables_dir)
    whole = pieces.groupBy(F.col("doc_id").alias("key")).agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).where("n = all")
    return lengths(rows.select("key", "row.*"), "key").join(whole, "key", "left_semi").drop("key")


def report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each stage kept and dropped: documents and characters per language and source.

    Runs the pipeline and returns step (from 1), stage, lang, source, docs_in, docs_kept, docs_dropped, chars_in,
    chars_kept and chars_dropped. A null language or source is a group of its own, and a null text has no characters.
    Packing counts a document as kept if all its tokens are in sequences.
    """
    stage, counts = Staging(spark, "corpus-report"), []
    none = F.lit(0).cast("bigint")
    for name, given, kept in results(spark, tables_dir, [*STAGES[:-1], (STAGES[-1][0], wholly_packed)]):
        stayed = lengths(kept) if "text" in kept.columns else kept
        entered = lengths(given).select(
            "lang", "source", F.lit(1).alias("docs_in"), none.alias("docs_kept"), F.col("chars").alias("chars_in"), none.alias("chars_kept")
        )
        stayed = stayed.select("lang", "source", none, F.lit(1), none, "chars")
        sums = entered.union(stayed).groupBy("lang", "source").agg(*(F.sum(c).alias(c) for c in entered.columns[2:]))
        step = F.lit(len(counts) + 1).alias("step"), F.lit(name).alias("stage")
        counts.append(stage.write(sums.select(*step, "*"), name.replace(" ", "-")))
    stage.discard(kept)
    dropped = [(F.col(f"{c}_in") - F.col(f"{c}_kept")).alias(f"{c}_dropped") for c in ("docs", "chars")]
    docs, chars = (["docs_in", "docs_kept", dropped[0]], ["chars_in", "chars_kept", dropped[1]])
    return reduce(DataFrame.union, counts).select("step", "stage", "lang", "source", *docs, *chars)
