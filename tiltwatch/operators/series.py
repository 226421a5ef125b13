"""Daily event series: per-account counts of five event kinds on a 28-day spine.

The spine is the ``days`` calendar days before (or ending on) each account's
last active day. Days the account was not active are gaps (``null_row``); by
default a gap copies the counts of the nearest earlier observed day of the
spine, else the nearest later one.

Plan shape: one reduction to (account, day) with exact distinct seq counts,
a tiny per-account anchor, a generated spine joined to the daily counts, and
one window sort over at most ``days`` rows per account. A hot account costs
no more than any other here because everything after the first reduction is
per account-day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiltwatch.functions.vocabulary import SERIES_KINDS, EventKind

KEY = "actor_account_id"
COUNT_COLUMNS: tuple[str, ...] = tuple(name for name, _ in SERIES_KINDS)


def account_day_summary(
    events: DataFrame, kinds: tuple[tuple[str, EventKind], ...] = SERIES_KINDS, key: str = KEY
) -> DataFrame:
    """One row per (account, UTC day), NULL account and NULL day included.

    Columns: ``first_ts`` and ``last_ts`` (parsed times), ``rows_with_seq``
    and, per kind, the number of distinct non-NULL seq of that kind.

    Two-level reduction: rows of the counted kinds are grouped by their seq so
    repeats count once, while every other row carries a NULL seq key and
    collapses into one group per account-day inside each map task. Only
    account-days and kind rows cross the shuffle, never the full log.
    """
    any_kind = F.lit(False)
    for _, k in kinds:
        any_kind = any_kind | k.predicate()
    kind_seq = F.when(any_kind & F.col("seq").isNotNull(), F.col("seq"))
    flags = [k.predicate().cast("int").alias(name) for name, k in kinds]
    per_seq = events.select(key, "event_date", kind_seq.alias("_kseq"), "ts", "seq", *flags).groupBy(
        key, "event_date", "_kseq"
    ).agg(
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
        F.count("seq").alias("_n"),
        *[F.max(name).alias(name) for name, _ in kinds],
    )
    counted = [
        F.sum(F.when(F.col("_kseq").isNotNull(), F.col(name)).otherwise(0)).cast("long").alias(name)
        for name, _ in kinds
    ]
    return per_seq.groupBy(key, "event_date").agg(
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
        F.sum("_n").cast("long").alias("rows_with_seq"),
        *counted,
    )


def daily_event_counts(
    events: DataFrame, kinds: tuple[tuple[str, EventKind], ...] = SERIES_KINDS, key: str = KEY
) -> DataFrame:
    """Per account (NULL is a group) and active UTC day: distinct non-NULL seq of each kind.

    Days with only other events appear with zeros.
    """
    summary = account_day_summary(events, kinds, key).where(F.col("event_date").isNotNull())
    return summary.select(key, F.col("event_date").alias("date"), *[name for name, _ in kinds])


def series_spine(daily: DataFrame, days: int = 28, include_anchor: bool = False, key: str = KEY) -> DataFrame:
    """``days`` consecutive dates per account group, numbered ``rn`` 1..days oldest first.

    The anchor is the group's latest active day. By default the spine is the
    ``days`` days before it; with ``include_anchor`` it ends on it.
    """
    if days < 1:
        raise ValueError("a series needs at least one day")
    anchors = daily.groupBy(key).agg(F.max("date").alias("_anchor"))
    first = 0 if include_anchor else 1
    offsets = F.sequence(F.lit(first), F.lit(first + days - 1))
    spine = anchors.select(key, "_anchor", F.explode(offsets).alias("_offset"))
    return spine.select(
        key,
        F.date_sub(F.col("_anchor"), F.col("_offset")).alias("date"),
        (F.lit(days + first) - F.col("_offset")).cast("int").alias("rn"),
    )


def aligned_series(daily: DataFrame, days: int = 28, include_anchor: bool = False, key: str = KEY) -> DataFrame:
    """Spine rows with the observed daily counts; ``null_row`` marks days without activity.

    The join is a plain equality on the account, so the NULL account group
    never matches and all its rows are gaps.
    """
    spine = series_spine(daily, days, include_anchor, key)
    observed = daily.select(
        F.col(key).alias("_obs_key"), F.col("date").alias("_obs_date"), F.lit(True).alias("_seen"), *COUNT_COLUMNS
    )
    cond = (F.col(key) == F.col("_obs_key")) & (F.col("date") == F.col("_obs_date"))
    joined = spine.join(observed, cond, "left")
    return joined.select(key, "date", "rn", F.col("_seen").isNull().alias("null_row"), *COUNT_COLUMNS)


def forward_fill(series: DataFrame, columns=COUNT_COLUMNS, key: str = KEY, order: str = "rn") -> DataFrame:
    """Carry each column's latest non-NULL value forward within the account."""
    ahead = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return series.select(
        *[F.last(c, ignorenulls=True).over(ahead).alias(c) if c in columns else F.col(c) for c in series.columns]
    )


def backward_fill(series: DataFrame, columns=COUNT_COLUMNS, key: str = KEY, order: str = "rn") -> DataFrame:
    """Take each column's nearest later non-NULL value within the account."""
    behind = Window.partitionBy(key).orderBy(order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return series.select(
        *[F.first(c, ignorenulls=True).over(behind).alias(c) if c in columns else F.col(c) for c in series.columns]
    )


def fill_gaps(series: DataFrame, columns=COUNT_COLUMNS, key: str = KEY, order: str = "rn") -> DataFrame:
    """Forward-fill each column within the account, then back-fill leading gaps.

    Equal to ``coalesce(forward_fill, backward_fill)``, but after a forward
    fill only leading gaps are left, and they all take the first non-NULL
    value of the partition, so one ascending sort serves both.
    """
    ahead = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = [
        F.coalesce(F.last(c, ignorenulls=True).over(ahead), F.first(c, ignorenulls=True).over(whole)).alias(c)
        for c in columns
    ]
    others = [c for c in series.columns if c not in columns]
    return series.select(*others, *filled).select(*series.columns)


def zero_fill(series: DataFrame, columns=COUNT_COLUMNS) -> DataFrame:
    """Gap days counted as zero."""
    return series.select(
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) if c in columns else F.col(c) for c in series.columns]
    )


def daily_series(
    events: DataFrame, days: int = 28, include_anchor: bool = False, fill: str = "copy", key: str = KEY
) -> DataFrame:
    """The per-account series: ``fill`` is 'copy' (neighbouring days), 'zero' or 'none'."""
    daily = daily_event_counts(events, key=key)
    aligned = aligned_series(daily, days, include_anchor, key)
    if fill == "copy":
        return fill_gaps(aligned, key=key)
    if fill == "zero":
        return zero_fill(aligned)
    if fill == "none":
        return aligned
    raise ValueError(f"unknown fill {fill!r}")


def _field(name: str):
    return lambda r: r[name]


def series_wide(series: DataFrame, key: str = KEY) -> DataFrame:
    """One row per account: its series as ordered arrays (oldest first) plus gap count."""
    ordered = F.sort_array(
        F.collect_list(F.struct("rn", "date", "null_row", *COUNT_COLUMNS))
    )
    agg = series.groupBy(key).agg(ordered.alias("_rows"))
    arrays = [F.transform("_rows", _field(c)).alias(c.replace("_count", "_counts")) for c in COUNT_COLUMNS]
    return agg.select(
        key,
        F.col("_rows")[0]["date"].alias("first_date"),
        F.size(F.filter("_rows", lambda r: r["null_row"])).cast("int").alias("gaps"),
        *arrays,
    )


def order_series(series: DataFrame, key: str = KEY) -> DataFrame:
    """Presentation order: by day index, then account. A stored table keeps no order, so sort on read."""
    return series.orderBy("rn", key)
