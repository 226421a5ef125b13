"""Per-account activity measures: active days, span, volume, recency and frequency.

All inputs are consolidated events carrying ``ts``, ``ts_us`` and
``event_date`` (see ``decode.with_event_time``). Aggregates reduce to accounts
or account-days before any window or join, and every aggregate is a
``groupBy().agg()`` with map-side partial aggregation, so a hot account is
pre-combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiltwatch.functions.parsing import minutes_between_whole_seconds
from tiltwatch.functions.spread import deal

KEY = "actor_account_id"


def account_days(events: DataFrame, key: str = KEY) -> DataFrame:
    """Distinct (account, UTC day) pairs; the day is NULL for unparseable times."""
    return events.select(key, "event_date").distinct()


def ranked_active_dates(events: DataFrame, key: str = KEY) -> DataFrame:
    """Each non-NULL account's distinct active days, newest ranked 1.

    A NULL day (an unparseable time) is one value and ranks after every date.
    The window runs over at most one row per account-day, so even the busiest
    account has a short partition.
    """
    days = account_days(events.where(F.col(key).isNotNull()), key)
    w = Window.partitionBy(key).orderBy(F.col("event_date").desc_nulls_last())
    return days.select(
        key,
        F.col("event_date").alias("distinct_date"),
        F.row_number().over(w).alias("rank_number"),
    )


def activity_span(events: DataFrame, key: str = KEY) -> DataFrame:
    """Per account: first and last parsed time, last active day, minutes between, events with a seq.

    Includes a NULL account group; callers drop it where it does not belong.
    The last active day is the largest UTC day, which is the day of the last time.
    """
    return events.groupBy(key).agg(
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.max("event_date").alias("last_active_date"),
        F.count("seq").alias("activity_count"),
    ).withColumn("minutes_played", minutes_between_whole_seconds(F.col("first_seen"), F.col("last_seen")))


def account_activity_summary(events: DataFrame, key: str = KEY) -> DataFrame:
    """Per non-NULL account, labelled or not: first/last time, last day, span and volume."""
    span = activity_span(events.where(F.col(key).isNotNull()), key)
    return span.select(key, "first_seen", "last_seen", "last_active_date", "minutes_played", "activity_count")


def activity_frequency(events: DataFrame, key: str = KEY) -> DataFrame:
    """Per account (NULL is its own group): distinct active days and distinct active months.

    Reduced to account-days first; the month count then runs over those few rows.
    """
    days = account_days(events, key)
    return days.groupBy(key).agg(
        F.count("event_date").alias("frequency_days"),
        F.count_distinct(F.trunc("event_date", "month")).alias("frequency_months"),
    )


def daily_active_accounts(events: DataFrame, key: str = KEY) -> DataFrame:
    """Per UTC day: distinct active accounts and rows (non-NULL account, parseable time)."""
    rows = events.where(F.col(key).isNotNull() & F.col("event_date").isNotNull())
    per_account_day = rows.groupBy("event_date", key).agg(F.count(F.lit(1)).alias("_rows"))
    return per_account_day.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("active_accounts"), F.sum("_rows").alias("events")
    )


def monthly_active_accounts(events: DataFrame, key: str = KEY) -> DataFrame:
    """Per calendar month: distinct accounts and distinct account-days."""
    rows = events.where(F.col(key).isNotNull() & F.col("event_date").isNotNull())
    days = rows.select(key, "event_date").distinct().withColumn("month", F.trunc("event_date", "month"))
    per_account_month = days.groupBy("month", key).agg(F.count(F.lit(1)).alias("_days"))
    return per_account_month.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_accounts"), F.sum("_days").alias("active_account_days")
    )


def recency_frequency(events: DataFrame, as_of=None, key: str = KEY, tasks: int | None = None) -> DataFrame:
    """Per account with a parseable time: last active day, days since it, active days, events.

    ``as_of`` defaults to the latest UTC date in the log, the NULL account
    included, and is attached to every account as a one-row broadcast. It and the
    days start from the same few account-days. Events are counted where equal
    ones meet; ``tasks`` is the number of tasks for that, by default Spark's usual one.
    """
    days = account_days(events, key)
    active = days.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max("event_date").alias("last_active_date"), F.count("event_date").alias("active_days")
    ).where(F.col("last_active_date").isNotNull())
    named = events.where(F.col(key).isNotNull()).select(key, "seq")
    volume = deal(named, tasks, key, "seq").distinct().groupBy(key).agg(F.count("seq").alias("events"))
    base = active.join(volume, key)
    if as_of is None:
        anchor = days.agg(F.max("event_date").alias("_as_of"))
        base = base.crossJoin(F.broadcast(anchor))
        as_of_col = F.col("_as_of")
    else:
        as_of_col = F.lit(as_of).cast("date")
    return base.select(
        key,
        "last_active_date",
        F.datediff(as_of_col, F.col("last_active_date")).alias("recency_days"),
        "active_days",
        "events",
    )


def event_type_counts(events: DataFrame, key: str = KEY) -> DataFrame:
    """Per account and event name: distinct non-NULL seq."""
    rows = events.where(F.col(key).isNotNull() & F.col("seq").isNotNull())
    distinct = rows.select(key, "LogName_EN", "seq").distinct()
    return distinct.groupBy(key, "LogName_EN").agg(F.count(F.lit(1)).alias("events"))


def daily_event_totals_rollup(events: DataFrame) -> DataFrame:
    """Row counts per (day, event name), per day and overall, in one rollup.

    A row that counts for nothing gives an empty log its overall row.
    """
    nothing = events.sparkSession.range(1).select(
        F.lit(None).cast("date").alias("event_date"), F.lit(None).cast("string").alias("LogName_EN"), F.lit(0).alias("_n")
    )
    agg = events.select("event_date", "LogName_EN", F.lit(1).alias("_n")).unionByName(nothing).rollup(
        "event_date", "LogName_EN"
    ).agg(F.sum("_n").alias("rows"), F.grouping_id().alias("_gid")).where("rows > 0 or _gid = 3")
    level = F.when(F.col("_gid") == 0, "name").when(F.col("_gid") == 1, "day").otherwise("all")
    return agg.select(level.alias("level"), "event_date", "LogName_EN", "rows")


def top_accounts(events: DataFrame, k: int = 20, key: str = KEY) -> DataFrame:
    """The ``k`` accounts with most rows having a seq, ties broken by account id.

    Counts are pre-aggregated per account; the final top-k keeps only ``k``
    rows per partition before a single small merge.
    """
    counts = events.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("seq").alias("events"))
    top = counts.orderBy(F.col("events").desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col("events").desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).alias("rank"), key, "events")


def week_start(day):
    """The Monday on or before a date (dayofweek: Sunday 1 .. Saturday 7)."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def weekly_cohort_retention(events: DataFrame, key: str = KEY) -> DataFrame:
    """Share of each first-seen week's accounts active again k weeks later.

    Reduced to distinct (account, week) first; the cohort of an account is its
    earliest week, in which it is active by definition, so the cohort's size is
    its activity at offset 0. Offsets run up to the last week with any activity.
    """
    rows = events.where(F.col(key).isNotNull() & F.col("event_date").isNotNull())
    weeks = rows.select(key, week_start(F.col("event_date")).alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy(key))
    active = weeks.withColumn("cohort_week", cohort).groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active"))
    sizes = active.groupBy("cohort_week").agg(
        F.sum(F.when(F.col("week") == F.col("cohort_week"), F.col("active"))).alias("cohort_size")
    )
    # Weeks with any activity. Four-digit years bound this to about 520,000
    # Mondays (a few MB) whatever the log's volume, so it is safe to broadcast.
    all_weeks = F.broadcast(active.groupBy("week").agg(F.sum("active").alias("_n")).where("_n > 0").select("week"))
    grid = sizes.join(all_weeks, F.col("week") >= F.col("cohort_week"))
    out = grid.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        "cohort_size",
        F.coalesce(F.col("active"), F.lit(0)).alias("active"),
    )
    return out.withColumn("retention", F.col("active") / F.col("cohort_size"))
