"""Checks on raw log lines, labels and dictionaries before they feed features.

Each check is an aggregate over the input (with partial aggregation) or a
per-line flag; nothing is collected to the driver. Comparisons of whole lines
treat NULLs as equal, as ``distinct`` and ``groupBy`` do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiltwatch.functions.parsing import event_time, is_whole_number, whole_number
from tiltwatch.functions.spread import deal
from tiltwatch.sources.tables import GAME_LOG_COLUMNS, LABEL_COLUMNS

KEY = "actor_account_id"


def dedupe_lines(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per distinct raw line over all nine columns; ``tasks`` as in ``deal``."""
    return deal(raw.select(*GAME_LOG_COLUMNS), tasks, *GAME_LOG_COLUMNS).distinct()


def duplicate_seqs(raw: DataFrame) -> DataFrame:
    """Per non-NULL seq on two or more lines: line count and distinct line variants.

    Reduced to distinct lines with their multiplicity first, so each seq's
    group holds one row per variant rather than one per re-sent copy.
    """
    lines = raw.where(F.col("seq").isNotNull()).groupBy(*GAME_LOG_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_seq = lines.groupBy("seq").agg(F.sum("_n").alias("lines"), F.count(F.lit(1)).alias("variants"))
    return per_seq.where(F.col("lines") >= 2)


def _known_ids(log_types: DataFrame) -> DataFrame:
    return log_types.select(F.col("logID").cast("long").alias("_known_id")).distinct()


def line_checks(raw: DataFrame, log_types: DataFrame) -> DataFrame:
    """Raw lines with one boolean column per defect (extra input columns are kept)."""
    lines = raw.withColumn("_id", whole_number("logid")).join(
        _known_ids(log_types), F.col("_id") == F.col("_known_id"), "left"
    )
    ts = event_time("time")
    extra = [c for c in raw.columns if c not in GAME_LOG_COLUMNS]
    return lines.select(
        *GAME_LOG_COLUMNS,
        *extra,
        F.col("seq").isNull().alias("null_seq"),
        F.col(KEY).isNull().alias("null_account"),
        F.col("time").isNull().alias("null_time"),
        (F.col("time").isNotNull() & ts.isNull()).alias("bad_time"),
        (~is_whole_number("logid")).alias("bad_logid"),
        (is_whole_number("logid") & F.col("_known_id").isNull()).alias("unknown_logid"),
    )


QUALITY_CHECKS: tuple[str, ...] = (
    "total",
    "null_seq",
    "null_account",
    "null_time",
    "bad_time",
    "bad_logid",
    "unknown_logid",
    "repeated_seq",
    "exact_copies",
)


def raw_log_quality_report(raw: DataFrame, log_types: DataFrame) -> DataFrame:
    """Per check, the number of raw lines meeting it, as (check, lines) rows.

    One scan: lines are reduced to distinct lines with their multiplicity
    (exact copies combine map-side), every check is evaluated once per
    distinct line and weighted by it, and the sums then pass through one
    aggregation by seq, which tells the repeated ones.
    """
    lines = raw.groupBy(*GAME_LOG_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    flags = line_checks(lines.select(*GAME_LOG_COLUMNS, "_n"), log_types)
    per_seq = flags.groupBy("seq").agg(
        F.sum("_n").alias("total"),
        *[F.sum(F.when(F.col(c), F.col("_n")).otherwise(0)).alias(c) for c in QUALITY_CHECKS[1:7]],
        F.count(F.lit(1)).alias("_lines"),
    )
    repeated = F.when(F.col("seq").isNotNull(), F.col("total") - 1).otherwise(0)
    one = per_seq.withColumn("repeated_seq", repeated).withColumn("exact_copies", F.col("total") - F.col("_lines")).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in QUALITY_CHECKS]
    )
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("lines")) for c in QUALITY_CHECKS]))
    return one.select(stacked.alias("_r")).select("_r.check", "_r.lines")


QUARANTINE_ORDER: tuple[str, ...] = ("null_seq", "null_account", "bad_time", "bad_logid", "unknown_logid")


def quarantine_reasons(raw: DataFrame, log_types: DataFrame) -> DataFrame:
    """Every raw line with ``reason``: the first failing check, NULL for clean lines."""
    flags = line_checks(raw, log_types).withColumn(
        "bad_time", F.col("null_time") | F.col("bad_time")
    )
    reason = F.lit(None).cast("string")
    for c in reversed(QUARANTINE_ORDER):
        reason = F.when(F.col(c), F.lit(c)).otherwise(reason)
    return flags.select(*GAME_LOG_COLUMNS, reason.alias("reason"))


def unknown_log_ids(raw: DataFrame, log_types: DataFrame) -> DataFrame:
    """Raw logid texts matching no dictionary entry, with readability and line counts."""
    lines = raw.select("logid").withColumn("_id", whole_number("logid")).join(
        _known_ids(log_types), F.col("_id") == F.col("_known_id"), "left_anti"
    )
    return lines.groupBy("logid").agg(F.count(F.lit(1)).alias("lines")).select(
        "logid", is_whole_number("logid").alias("readable"), "lines"
    )


def undecoded_detail_codes(events: DataFrame) -> DataFrame:
    """(category, raw code) pairs of decoded events the code dictionary cannot resolve."""
    misses = events.where(F.col("Log_Detail_Name").isNotNull() & F.col("Code").isNull())
    return misses.groupBy("Log_Detail_Name", "log_detail_code").agg(F.count(F.lit(1)).alias("rows"))


def decoded_outcome_counts(events: DataFrame) -> DataFrame:
    """Rows and distinct accounts per decoded (name, category, code, description)."""
    cols = ["LogName_EN", "Log_Detail_Name", "Code", "Code_Description"]
    per_account = events.groupBy(*cols, KEY).agg(F.count(F.lit(1)).alias("_n"))
    return per_account.groupBy(*cols).agg(F.sum("_n").alias("rows"), F.count(KEY).alias("accounts"))


# Seq numbers per window partition when looking back for late lines.
SEQ_BUCKET = 1_000_000


def late_arrivals(raw: DataFrame, late_after_s: float = 3600, seq_bucket: int = SEQ_BUCKET) -> DataFrame:
    """Lines logged more than ``late_after_s`` behind their account's earlier-seq lines.

    A line is late when the latest time among the same account's lines with a
    smaller seq number exceeds its own time by more than the limit. Exact
    copies collapse first; lines sharing a seq number do not see each other.

    The running maximum is split for skew: lines are cut into (account, seq
    range) partitions of at most ``seq_bucket`` seq numbers; a window gives the
    maximum inside the range, and a prefix maximum over the per-range maxima
    (one row per range) supplies everything in earlier ranges. A hot account
    thus spreads over many tasks.
    """
    limit_us = int(round(late_after_s * 1_000_000))
    lines = (
        raw.where(F.col(KEY).isNotNull())
        .select(KEY, "seq", whole_number("seq").alias("_seq_no"), event_time("time").alias("event_time"))
        .where(F.col("_seq_no").isNotNull() & F.col("event_time").isNotNull())
        .distinct()
        .withColumn("_us", F.unix_micros("event_time"))
        .withColumn("_range", F.floor(F.col("_seq_no") / F.lit(seq_bucket)))
    )
    range_max = lines.groupBy(KEY, "_range").agg(F.max("_us").alias("_range_max"))
    earlier = Window.partitionBy(KEY).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    prior = range_max.select(KEY, "_range", F.max("_range_max").over(earlier).alias("_prior_max"))
    inside = Window.partitionBy(KEY, "_range").orderBy("_seq_no").rangeBetween(Window.unboundedPreceding, -1)
    ahead = lines.withColumn("_inside_max", F.max("_us").over(inside)).join(prior, [KEY, "_range"], "left")
    ahead = ahead.withColumn("_ahead_us", F.greatest(F.col("_inside_max"), F.col("_prior_max")))
    late = ahead.where(F.col("_ahead_us") - F.col("_us") > F.lit(limit_us)).select(
        KEY,
        "seq",
        "event_time",
        ((F.col("_ahead_us") - F.col("_us")) / F.lit(1_000_000.0)).alias("behind_s"),
    )
    # A seq re-sent with another time is reported once, at its largest lag.
    worst = F.max_by(F.struct("event_time", "behind_s"), "behind_s").alias("_w")
    return late.groupBy(KEY, "seq").agg(worst).select(KEY, "seq", "_w.event_time", "_w.behind_s")


def conflicting_labels(labels: DataFrame) -> DataFrame:
    """Accounts whose label lines carry two or more distinct (churn_yn, survival_time)."""
    variants = labels.groupBy(*LABEL_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_account = variants.groupBy(KEY).agg(F.sum("_n").alias("lines"), F.count(F.lit(1)).alias("variants"))
    return per_account.where(F.col("variants") >= 2)


LABEL_MEASURES: tuple[str, ...] = (
    "label_lines",
    "labelled_accounts",
    "repeated_label_lines",
    "conflicting_accounts",
    "labelled_with_events",
    "labelled_without_events",
    "log_accounts_without_label",
)


def label_coverage_report(raw: DataFrame, labels: DataFrame) -> DataFrame:
    """Reconcile label lines with log accounts; one (measure, value) row each.

    Both sides reduce to distinct accounts, then one full outer join marks
    which side each account is on.
    """
    per_label = labels.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_distinct(F.struct("churn_yn", "survival_time")).alias("_variants"),
    )
    log_accounts = raw.where(F.col(KEY).isNotNull()).select(KEY).distinct().withColumn("_in_log", F.lit(True))
    both = per_label.join(log_accounts, KEY, "full_outer")
    labelled = F.col("_lines").isNotNull()
    one = both.agg(
        F.sum("_lines").alias("label_lines"),
        F.count(F.when(labelled, F.lit(1))).alias("labelled_accounts"),
        F.count(F.when(F.col("_variants") >= 2, F.lit(1))).alias("conflicting_accounts"),
        F.count(F.when(labelled & F.col("_in_log").isNotNull() & F.col(KEY).isNotNull(), F.lit(1))).alias(
            "labelled_with_events"
        ),
        F.count(F.when(labelled & (F.col("_in_log").isNull() | F.col(KEY).isNull()), F.lit(1))).alias(
            "labelled_without_events"
        ),
        F.count(F.when(~labelled & F.col("_in_log").isNotNull(), F.lit(1))).alias("log_accounts_without_label"),
    ).withColumn("repeated_label_lines", F.col("label_lines") - F.col("labelled_accounts"))
    one = one.withColumn("label_lines", F.coalesce(F.col("label_lines"), F.lit(0)))
    stacked = F.explode(
        F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("long").alias("value")) for m in LABEL_MEASURES])
    )
    return one.select(stacked.alias("_r")).select("_r.measure", "_r.value")


def dictionary_consistency(log_types: DataFrame, log_codes: DataFrame) -> DataFrame:
    """Repeated event-type ids, categories missing from the code dictionary, and unused ones."""
    repeated = (
        log_types.groupBy("logID")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") >= 2)
        .select(F.lit("repeated_logid").alias("problem"), F.col("logID").cast("string").alias("item"), "rows")
    )
    categories = log_codes.select("Category").distinct()
    named = log_types.where(F.col("Log_Detail_Code").isNotNull())
    missing = (
        named.join(categories, named["Log_Detail_Code"] == categories["Category"], "left_anti")
        .groupBy("Log_Detail_Code")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("missing_category").alias("problem"), F.col("Log_Detail_Code").alias("item"), "rows")
    )
    used = named.select(F.col("Log_Detail_Code").alias("_used")).distinct()
    unused = (
        log_codes.join(used, log_codes["Category"] == used["_used"], "left_anti")
        .groupBy("Category")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("unused_category").alias("problem"), F.col("Category").alias("item"), "rows")
    )
    return repeated.unionByName(missing).unionByName(unused)
