"""Comparing distributions of numbers: running counts in value order, and how far two distributions lie apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bands per doubling of a number's distance from zero.
BANDS_PER_DOUBLING = 64


def running_totals(counts: DataFrame, group: str, value: str, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_upto``: its sum over the rows of the group whose value is not above the row's.

    Values are cut into bands that keep their order. A window inside each band
    and one over the bands' totals replace a window over the whole group, which
    would run in one task.
    """
    size = F.log2(F.abs(F.col(value).cast("double")) + 1) * BANDS_PER_DOUBLING
    rows = counts.withColumn("_band", F.floor(F.signum(F.col(value).cast("double")) * size))
    before = Window.partitionBy(group).orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(group, "_band").agg(*[F.sum(c).alias(f"_{c}") for c in columns])
    totals = totals.select(group, "_band", *[F.coalesce(F.sum(f"_{c}").over(before), F.lit(0)).alias(f"_{c}") for c in columns])
    inside = Window.partitionBy(group, "_band").orderBy(value)
    summed = rows.join(totals, [group, "_band"])
    return summed.select(*counts.columns, *[(F.col(f"_{c}") + F.sum(c).over(inside)).alias(f"{c}_upto") for c in columns])


def feature_drift(main: DataFrame, delivery: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: rows with a value and their mean on both sides, and the drift between the sides.

    The drift is the largest difference between the shares of rows at or below
    any number: 0 for equal distributions, 1 for separate ones. NULLs are left
    out; a side without values has a NULL mean, and the drift is NULL.
    """
    def values(side: DataFrame, in_main: int) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features]))
        return side.select(pairs.alias("_p")).select("_p.*", F.lit(in_main).alias("_m"), F.lit(1 - in_main).alias("_d"))

    both = values(main, 1).unionByName(values(delivery, 0)).where(F.col("x").isNotNull())
    counts = both.groupBy("feature", "x").agg(F.sum("_m").alias("m"), F.sum("_d").alias("d"))
    sides = F.sum("m").alias("main_accounts"), F.sum("d").alias("delivery_accounts")
    means = [(F.sum(F.col("x") * F.col(c)) / F.nullif(F.sum(c), F.lit(0))).alias(n) for c, n in (("m", "main_mean"), ("d", "delivery_mean"))]
    sizes = counts.groupBy("feature").agg(*sides, *means)
    gap = F.abs(F.col("m_upto") / F.nullif("main_accounts", F.lit(0)) - F.col("d_upto") / F.nullif("delivery_accounts", F.lit(0)))
    drift = running_totals(counts, "feature", "x", ["m", "d"]).join(sizes, "feature").groupBy("feature").agg(F.max(gap).alias("drift"))
    names = main.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    out = names.join(sizes, "feature", "left").join(drift, "feature", "left")
    return out.select(
        "feature", *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("main_accounts", "delivery_accounts")],
        "main_mean", "delivery_mean", "drift",
    )
