"""Distinct accounts over any run of days, from one small mergeable sketch per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "actor_account_id"

#: Binary logarithm of the buckets of a sketch: 16 KB a day at most, with a standard error of 0.8 percent.
SKETCH_BITS = 14
SUMMARY_COLUMNS = "event_date date, accounts binary"


def daily_summaries(events: DataFrame, key: str = KEY) -> DataFrame:
    """Per UTC day with rows, a sketch of its accounts. Its size doesn't depend on how many there are."""
    dated = events.where(F.col(key).isNotNull() & F.col("event_date").isNotNull())
    return dated.groupBy("event_date").agg(F.hll_sketch_agg(key, F.lit(SKETCH_BITS)).alias("accounts"))


def rolling_unique_accounts(summaries: DataFrame, periods: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Estimated distinct accounts of the ``periods`` days that end with each day, that day included.

    ``summaries`` may hold several sketches of a day, such as one from the first load and one from late rows; they are merged.
    """
    days = summaries.groupBy("event_date").agg(F.hll_union_agg("accounts").alias("accounts"))
    ends = F.explode(F.sequence("event_date", F.date_add("event_date", max(periods) - 1))).alias("end")
    reached = days.select("event_date", "accounts", ends).join(days.select(F.col("event_date").alias("end")), "end")
    within = {n: F.when(F.date_diff("end", "event_date") < n, F.col("accounts")) for n in periods}
    unions = [F.hll_sketch_estimate(F.hll_union_agg(sketch)).cast("double").alias(f"accounts_{n}d") for n, sketch in within.items()]
    return reached.groupBy(F.col("end").alias("event_date")).agg(*unions)
