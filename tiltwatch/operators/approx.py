"""Approximate aggregates: sketches for distinct counts and quantiles.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna style
``percentile_approx`` merge partial sketches per task, so they need no shuffle
of raw values and a hot key costs one sketch, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = "actor_account_id"

# Relative standard deviation of the distinct-count sketches (0.5%, well inside a 5% bound).
DISTINCT_RSD = 0.005
# Accuracy of the quantile sketches: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_active_accounts(events: DataFrame, rsd: float = DISTINCT_RSD, key: str = KEY) -> DataFrame:
    rows = events.where(F.col(key).isNotNull() & F.col("event_date").isNotNull())
    return rows.groupBy("event_date").agg(F.approx_count_distinct(key, rsd).cast("double").alias("active_accounts_est"))


def approx_accounts_per_event_type(events: DataFrame, rsd: float = DISTINCT_RSD, key: str = KEY) -> DataFrame:
    rows = events.where(F.col(key).isNotNull())
    return rows.groupBy("LogName_EN").agg(F.approx_count_distinct(key, rsd).cast("double").alias("accounts_est"))


def quantiles(
    values: DataFrame, column: str, probs: Sequence[float], group: str | None = None,
    accuracy: int = QUANTILE_ACCURACY, count_name: str = "n",
) -> DataFrame:
    """Approximate quantiles of ``column`` (values taken from the data) and the exact count.

    One row per (group, p); ``value`` is the quantile.
    """
    pct = F.percentile_approx(column, list(probs), accuracy)
    aggs = [pct.alias("_q"), F.count(F.lit(1)).alias(count_name)]
    grouped = values.groupBy(group).agg(*aggs) if group else values.agg(*aggs)
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("value"))
    keep = [group] if group else []
    return grouped.select(*keep, count_name, F.explode(pairs).alias("_r")).select(
        *keep, F.col("_r.p").alias("p"), F.col("_r.value").alias("value"), count_name
    )


def nearest_quantiles(
    values: DataFrame, column: str, probs: Sequence[float], group: str, count_name: str = "n"
) -> DataFrame:
    """Per (group, p), the value whose share of rows at or below it is nearest to p (the smaller of two).

    For columns with few distinct values, where ties leave the usual quantile
    far from p. Rows are counted per value first, so only the counts are accumulated.
    """
    counts = values.where(F.col(column).isNotNull()).groupBy(group, column).agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(group)
    upto = whole.orderBy(column).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = counts.withColumn(count_name, F.sum("_n").over(whole)).withColumn("_share", F.sum("_n").over(upto) / F.col(count_name))
    sided = shares.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
    nearest = F.min(F.struct(F.abs(F.col("_share") - F.col("p")), F.col(column).alias("value"))).alias("_v")
    return sided.groupBy(group, "p", count_name).agg(nearest).select(group, "p", F.col("_v.value").alias("value"), count_name)


def heavy_accounts(events: DataFrame, min_share: float = 0.01, key: str = KEY) -> DataFrame:
    """Accounts holding at least ``min_share`` of the rows with an account, with their share.

    Per-account counts are a partial-aggregated ``groupBy`` (a hot account is
    combined inside each task), so the shares are exact; the total is one
    global sum over the per-account counts.
    """
    counts = events.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total"))
    shares = counts.crossJoin(F.broadcast(total)).select(key, (F.col("_n") / F.col("_total")).alias("share_est"))
    return shares.where(F.col("share_est") >= F.lit(min_share))
