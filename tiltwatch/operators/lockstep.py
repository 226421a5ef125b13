"""Accounts that play at nearly the same hours, found by hashing their sets of hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "actor_account_id"


def coordinated_accounts(
    events: DataFrame, similarity: float = 0.8, least_slots: int = 10, bands: int = 20, rows_per_band: int = 4, key: str = KEY
) -> DataFrame:
    """Pairs of accounts whose sets of active clock hours overlap by ``similarity`` or more (shared by all hours).

    Accounts with equal least hashes in one of ``bands`` groups of hash functions are candidates, and
    their full sets decide. With the defaults, a pair at exactly 0.8 is missed about three times in 100,000, closer
    ones less often. Accounts with fewer than ``least_slots`` hours are left out.
    """
    hours = events.where(F.col(key).isNotNull() & F.col("ts_us").isNotNull())
    slots = hours.select(F.col(key).alias("account"), F.floor(F.col("ts_us") / 3_600_000_000).alias("slot")).distinct()
    least = [F.min(F.xxhash64(F.lit(n), "slot")).alias(f"_h{n}") for n in range(bands * rows_per_band)]
    sets = slots.groupBy("account").agg(F.collect_list("slot").alias("slots"), *least).where(F.size("slots") >= least_slots)
    groups = [F.xxhash64(F.lit(b), *(f"_h{b * rows_per_band + n}" for n in range(rows_per_band))) for b in range(bands)]
    banded = sets.select("account", F.explode(F.array(*groups)).alias("band"))
    left, right = banded.withColumnRenamed("account", "account_a"), banded.withColumnRenamed("account", "account_b")
    pairs = left.join(right, "band").where("account_a < account_b").select("account_a", "account_b").distinct()

    sides = (sets.select(F.col("account").alias(f"account_{s}"), F.col("slots").alias(f"slots_{s}")) for s in "ab")
    for side in sides:
        pairs = pairs.join(side, side.columns[0])
    shared = F.size(F.array_intersect("slots_a", "slots_b")).cast("bigint")
    found = pairs.select("account_a", "account_b", shared.alias("shared_slots"), (F.size("slots_a") + F.size("slots_b") - shared).alias("all_slots"))
    return found.select("account_a", "account_b", "shared_slots", (F.col("shared_slots") / F.col("all_slots")).alias("similarity")).where(F.col("similarity") >= similarity)
