"""Account feature tables assembled from the operators.

Everything here reduces events to one row per account (or account-day) before
joining, so the joins run over per-account aggregates, never over raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiltwatch.functions.parsing import minutes_between_whole_seconds
from tiltwatch.functions.vocabulary import TILT_COLUMNS
from tiltwatch.operators.activity import activity_span
from tiltwatch.operators.follow import DEFAULT_BUCKET_SECONDS, tilt_counts
from tiltwatch.operators.series import account_day_summary

KEY = "actor_account_id"

CHURN_FEATURE_COLUMNS: tuple[str, ...] = (
    KEY,
    *TILT_COLUMNS.values(),
    "minutes_played",
    "activity_count",
    "churn_yn",
    "survival_time",
)


def account_tilt_features(
    events: DataFrame, within_s: float = 10, bucket_s: float = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Per non-NULL account with events: the four tilt counts (0 when none), span and volume."""
    accounts = activity_span(events.where(F.col(KEY).isNotNull()))
    tilt = tilt_counts(events, within_s, bucket_s)
    joined = accounts.join(tilt, KEY, "left")
    return joined.select(
        KEY,
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in TILT_COLUMNS.values()],
        "minutes_played",
        "activity_count",
    )


def attach_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join on the account; each label line gives one row, unlabelled accounts drop."""
    lab = labels.select(KEY, "churn_yn", "survival_time").where(F.col(KEY).isNotNull())
    return features.join(lab, KEY, "inner")


def churn_feature_table(
    events: DataFrame, labels: DataFrame, within_s: float = 10, bucket_s: float = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Per labelled account: tilt exits after four setbacks, play span, volume and labels."""
    feats = account_tilt_features(events, within_s, bucket_s)
    return attach_labels(feats, labels).select(*CHURN_FEATURE_COLUMNS)


BASE_TABLE_COLUMNS: tuple[str, ...] = (
    KEY,
    *TILT_COLUMNS.values(),
    "minutes_played",
    "activity_count",
    "frequency_days",
    "frequency_months",
    "series_die",
    "series_leave",
    "churn_yn",
    "survival_time",
)


def account_summary(events: DataFrame, days: int = 28) -> DataFrame:
    """Per non-NULL account, from one account-day reduction: span, volume, frequency, series totals.

    ``series_die`` / ``series_leave`` sum the observed daily die and exit
    counts over the ``days`` days before the account's last active day (gap
    days contribute nothing). The anchor comes from a window over the
    account's day rows, which number at most the days in the log.
    """
    daily = account_day_summary(events.where(F.col(KEY).isNotNull()))
    anchor = F.max("event_date").over(Window.partitionBy(KEY))
    in_window = (F.col("event_date") >= F.date_sub(F.col("_anchor"), days)) & (
        F.col("event_date") <= F.date_sub(F.col("_anchor"), 1)
    )
    per_day = daily.withColumn("_anchor", anchor)
    out = per_day.groupBy(KEY).agg(
        F.min("first_ts").alias("first_seen"),
        F.max("last_ts").alias("last_seen"),
        F.sum("rows_with_seq").cast("long").alias("activity_count"),
        F.count("event_date").alias("frequency_days"),
        F.count_distinct(F.trunc("event_date", "month")).alias("frequency_months"),
        F.sum(F.when(in_window, F.col("die_count")).otherwise(0)).cast("long").alias("series_die"),
        F.sum(F.when(in_window, F.col("leave_world_count")).otherwise(0)).cast("long").alias("series_leave"),
    )
    return out.withColumn("minutes_played", minutes_between_whole_seconds(F.col("first_seen"), F.col("last_seen")))


def account_features(events: DataFrame, within_s: float = 10, days: int = 28) -> DataFrame:
    """Unlabelled per-account analytic row: tilt, span, volume, frequency and series totals.

    Two passes over the events: the account-day reduction and the follow window.
    """
    summary = account_summary(events, days)
    tilt = tilt_counts(events, within_s)
    out = summary.join(tilt, KEY, "left")
    return out.select(
        KEY,
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in TILT_COLUMNS.values()],
        "minutes_played",
        "activity_count",
        "frequency_days",
        "frequency_months",
        "series_die",
        "series_leave",
    )


def account_base_table(events: DataFrame, labels: DataFrame, within_s: float = 10, days: int = 28) -> DataFrame:
    """One analytic row per account and label line: tilt features, frequency and series totals."""
    return attach_labels(account_features(events, within_s, days), labels).select(*BASE_TABLE_COLUMNS)


def tilt_level(total):
    """Bucket a tilt-exit total into '0', '1', '2-4' or '5+'."""
    return (
        F.when(total == 0, "0").when(total == 1, "1").when(total <= 4, "2-4").otherwise("5+")
    )


def churn_rate_by_tilt_level(table: DataFrame) -> DataFrame:
    """Churn rate of churn-feature rows per tilt level; rows without a 0/1 flag are left out."""
    flag = F.trim(F.col("churn_yn"))
    total = sum((F.col(c) for c in TILT_COLUMNS.values()), F.lit(0))
    rows = table.where(flag.isin("0", "1")).select(tilt_level(total).alias("level"), (flag == "1").alias("_churned"))
    out = rows.groupBy("level").agg(
        F.count(F.lit(1)).alias("accounts"), F.count(F.when(F.col("_churned"), F.lit(1))).alias("churned")
    )
    return out.withColumn("churn_rate", F.col("churned") / F.col("accounts"))
