"""Training sets from the log alone: features before a cutoff, and whether the account came back after it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiltwatch.functions.spread import deal
from tiltwatch.functions.vocabulary import EXIT, SETBACKS, TILT_COLUMNS
from tiltwatch.operators import follow
from tiltwatch.operators.activity import account_days

KEY = "actor_account_id"


def churn_backtest(
    events: DataFrame, cutoffs: Sequence[dt.date], days: int = 28, within_s: float = 10, key: str = KEY,
    tasks: int | None = None,
) -> DataFrame:
    """Per cutoff and account active in the ``days`` before it: features of that period, and ``churned``.

    An account has churned when it has no event in the ``days`` from the cutoff
    on. Cutoffs are UTC midnights. A setback and its exit must both lie in the
    period, so nothing from outside it reaches its features. Events are counted where equal ones
    meet, all cutoffs at once; ``tasks`` is the number of tasks for that, by default Spark's usual one.
    """
    dates = F.array(*[F.lit(day) for day in cutoffs])
    near = F.filter(dates, lambda c: (F.col("event_date") >= F.date_sub(c, days)) & (F.col("event_date") < F.date_add(c, days)))
    seen = events.where(F.col(key).isNotNull() & F.col("event_date").isNotNull())
    before = F.col("event_date") < F.col("cutoff")
    active = account_days(seen, key).select("*", F.explode(near).alias("cutoff")).groupBy("cutoff", key).agg(
        F.count_if(before).alias("active_days"),
        F.max(F.when(before, F.col("event_date"))).alias("_last"),
        (~F.bool_or(~before)).alias("churned"),
    ).where(F.col("active_days") > 0)

    def in_period(day: dt.date) -> Column:
        return (F.col("event_date") >= F.date_sub(F.lit(day), days)) & (F.col("event_date") < F.lit(day))

    periods = {f"_period_{n}": day for n, day in enumerate(dict.fromkeys(cutoffs))}
    named = seen.where("seq is not null").select(key, "seq", *[in_period(day).alias(name) for name, day in periods.items()])
    per_seq = deal(named, tasks, key, "seq").groupBy(key, "seq").agg(*[F.bool_or(name).alias(name) for name in periods])
    counts = per_seq.groupBy(key).agg(*[F.count_if(F.col(name)).alias(name) for name in periods])
    each = [F.struct(F.lit(day).alias("cutoff"), F.col(name).alias("events")) for name, day in periods.items()]
    volume = counts.select(key, F.inline(F.array(*each)))
    activity = active.join(volume, ["cutoff", key], "left")

    gaps = follow.latest_trigger_gaps(events, SETBACKS, EXIT, within_s, key=key).where(F.col("seq").isNotNull())
    exits = gaps.select("*", F.explode(near).alias("cutoff")).where(before)
    start_us = F.unix_micros(F.date_sub("cutoff", days).cast("timestamp"))
    flags = [(F.col("ts_us") - F.col(f"gap_{kind.name}_us") >= start_us).alias(kind.name) for kind in SETBACKS]
    per_exit = exits.select("cutoff", key, "seq", *flags).groupBy("cutoff", key, "seq").agg(
        *[F.bool_or(kind.name).alias(kind.name) for kind in SETBACKS]
    )
    tilt = per_exit.groupBy("cutoff", key).agg(*[F.count_if(F.col(k.name)).alias(TILT_COLUMNS[k.name]) for k in SETBACKS])
    return activity.join(tilt, ["cutoff", key], "left").select(
        "cutoff", key, *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in TILT_COLUMNS.values()],
        "active_days", F.coalesce("events", F.lit(0).cast("long")).alias("events"), F.datediff("cutoff", "_last").alias("recency_days"), "churned",
    )
