"""The corpus operators applied to a folder of tables.

Every job takes ``(spark, tables_dir)`` and reads whole tables: ``documents``,
``pages``, ``benchmark``, ``embeddings``, ``labels`` or ``conversations``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiltwatch.llm import (
    chat,
    decontaminate,
    fill_in_middle,
    importance_sample,
    language_id,
    near_dedup,
    packing,
    passage_dedup,
    quality,
    suffix_dedup,
    toxicity,
    url_filter,
    vector_search,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its shingle count, near-duplicate group and whether it is the one to keep."""
    return near_dedup.near_duplicate_groups(spark, _table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes covered by earlier copies of 100-byte strings, and a digest of what remains."""
    found = suffix_dedup.remove_repeated_passages(spark, _table(spark, tables_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, span: total + span.stop - span.start)
    return found.select(
        "doc_id",
        (F.length("kept") + n_removed).cast("bigint").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many of its words lie in passages of benchmark items, and of which items."""
    found = decontaminate.find_benchmark_passages(
        spark, _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m.item_id.cast("string"))))
    n_hit = decontaminate.words_hit(F.col("matches"))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Per piece of a document: where it lies in the packed training sequences, and a checksum of its token ids.

    The vocabulary defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file)
    return pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents that no model of this module learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its predicted language; documents that are held out can measure the error."""
    docs = _table(spark, tables_dir, "documents")
    found = language_id.identify_languages(docs, docs.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def chat_transcripts(conversations: DataFrame) -> DataFrame:
    """Per conversation: checksums of its turns and of the text under the loss mask, read back from the rendered form.

    ``conversations`` has a row per message: conv_id, turn, role, text.
    """
    events = conversations.select("conv_id", F.col("turn").alias("seq"), "turn", F.lit("message").alias("kind"), "role", "text")
    rendered = chat.format_conversations(chat.fold_events(events))
    lines = F.transform(chat.read_turns(F.col("formatted")), lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    answers = chat.text_under_mask(F.col("formatted"), F.col("loss_spans"))
    return rendered.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(answers).cast("bigint").alias("loss_chars"),
        F.sha2(answers, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


#: Host, path and verdict of the rules for crawled pages.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: host, path, the deciding rule and the verdict on its url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth vector, the ten others with the highest inner product of components in steps of 1/1024."""
    rows = _table(spark, tables_dir, "embeddings")
    finite = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('inf'))"
    steps = rows.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("steps"))
    return vector_search.nearest_vectors(spark, steps, steps.where("vec_id % 100 = 0"), "vec_id", "steps")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its quality by text and by page metadata, both together, and whether to keep it."""
    docs, labels = (_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return quality.score_quality(spark, docs, labels.where(~held_out())).withColumn("held_out", held_out())


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: expected severity of toxic language, likeliest grade, and whether it counts as toxic."""
    docs, labels = (_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return toxicity.score_toxicity(docs, labels.where(~held_out())).withColumn("held_out", held_out())


def known_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many of its words lie in runs of 50 that an earlier document has, and a digest of the others."""
    found = passage_dedup.remove_known_passages(spark, _table(spark, tables_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, span: total + span.stop - span.start)
    return found.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much its words are like those of the benchmark, and its rank if it is among the tenth drawn."""
    docs, target = (_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    drawn = importance_sample.draw_like_target(spark, docs, target, longest_run=1)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def middles_to_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how it was cut for learning to fill in a middle, with digests of the output and the text rebuilt from it."""
    moved = fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(_table(spark, tables_dir, "documents")))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256")
    return moved.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", *digests)
