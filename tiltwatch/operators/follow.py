"""Follow counts: how often an outcome event (an exit) closely follows a trigger.

An outcome of account ``a`` at time ``e`` follows a trigger kind when some
trigger of that kind of ``a`` has time ``t`` with ``t <= e <= t + W``. That is
the same as: the latest trigger at or before ``e`` lies at most ``W`` back. So
instead of an interval self-join (triggers x exits per account), one sort-based
window computes a running maximum of each kind's trigger time and every exit
reads its gap to the latest trigger.

Skew: one account may hold a large share of the log, and a window keeps a
window partition in one task. The window therefore partitions by account *and*
a coarse time bucket. A trigger whose ``[t, t + W]`` reaches into the next
bucket is copied there, so no match is lost at a bucket edge; with buckets at
least ``W`` wide a trigger is copied at most once. A hot account is spread over
as many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiltwatch.functions.vocabulary import EXIT, SETBACKS, TILT_COLUMNS, EventKind

MICROS = 1_000_000

# Width of the time buckets that split each account's window partitions (at
# least the follow window). Narrow buckets bound the rows of a busy account in
# one window partition; the price is copying setbacks from the last ``W``
# seconds of each bucket, about W / bucket of them.
DEFAULT_BUCKET_SECONDS = 600


def _bucket_micros(horizon_s: float, bucket_s: float) -> int:
    return int(max(bucket_s, horizon_s) * MICROS)


def latest_trigger_gaps(
    events: DataFrame,
    triggers: Sequence[EventKind] = SETBACKS,
    outcome: EventKind = EXIT,
    horizon_s: float = 10,
    bucket_s: float = DEFAULT_BUCKET_SECONDS,
    key: str = "actor_account_id",
) -> DataFrame:
    """One row per outcome row: ``gap_<kind>_us`` back to the latest trigger of each kind.

    ``events`` must carry ``key``, ``seq``, ``ts``, ``ts_us``, ``event_date``
    and the decoded name and code columns. The gap is NULL when no trigger of that kind lies
    within ``horizon_s`` seconds at or before the outcome. Outcome and trigger
    rows with a NULL key or time never match. Returns ``key``, ``seq``, ``ts``,
    ``ts_us``, ``event_date`` and one gap column per trigger kind.
    """
    if horizon_s < 0:
        raise ValueError("the follow window must not be negative")
    horizon_us = int(round(horizon_s * MICROS))
    bucket_us = _bucket_micros(horizon_s, bucket_s)

    is_outcome = outcome.predicate()
    trig_cols = {k.name: F.when(k.predicate(), F.col("ts_us")) for k in triggers}
    any_trigger = F.lit(False)
    for k in triggers:
        any_trigger = any_trigger | k.predicate()

    rows = events.where(F.col(key).isNotNull() & F.col("ts_us").isNotNull() & (is_outcome | any_trigger)).select(
        F.col(key),
        F.col("seq"),
        F.col("ts"),
        F.col("ts_us"),
        F.col("event_date"),
        is_outcome.alias("_is_outcome"),
        any_trigger.alias("_is_trigger"),
        *[c.alias(f"_t_{name}") for name, c in trig_cols.items()],
    )
    own = F.floor(F.col("ts_us") / F.lit(bucket_us))
    reach = F.floor((F.col("ts_us") + F.lit(horizon_us)) / F.lit(bucket_us))
    buckets = F.when(F.col("_is_trigger") & (reach > own), F.array(own, reach)).otherwise(F.array(own))
    spread = rows.select("*", F.posexplode(buckets).alias("_copy", "_bucket"))

    w = (
        Window.partitionBy(key, "_bucket")
        .orderBy("ts_us")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest = spread.select(
        key,
        "seq",
        "ts",
        "ts_us",
        "event_date",
        "_is_outcome",
        "_copy",
        *[F.max(f"_t_{name}").over(w).alias(f"_l_{name}") for name in trig_cols],
    )
    outcomes = latest.where(F.col("_is_outcome") & (F.col("_copy") == 0))
    gaps = []
    for name in trig_cols:
        gap = F.col("ts_us") - F.col(f"_l_{name}")
        gaps.append(F.when(gap <= F.lit(horizon_us), gap).alias(f"gap_{name}_us"))
    return outcomes.select(key, "seq", "ts", "ts_us", "event_date", *gaps)


def qualifying_outcomes(
    events: DataFrame,
    triggers: Sequence[EventKind] = SETBACKS,
    outcome: EventKind = EXIT,
    within_s: float = 10,
    bucket_s: float = DEFAULT_BUCKET_SECONDS,
    key: str = "actor_account_id",
) -> DataFrame:
    """Distinct (key, outcome seq) that follow at least one trigger, with a flag per kind.

    A seq is flagged for a kind when any of its rows qualifies. Rows with a
    NULL seq are not counted.
    """
    gaps = latest_trigger_gaps(events, triggers, outcome, within_s, bucket_s, key)
    flags = [F.col(f"gap_{k.name}_us").isNotNull() for k in triggers]
    any_flag = F.lit(False)
    for f in flags:
        any_flag = any_flag | f
    hit = gaps.where(F.col("seq").isNotNull() & any_flag)
    return hit.groupBy(key, "seq").agg(
        F.min("ts").alias("exit_time"),
        *[F.max(f.cast("int")).cast("boolean").alias(k.name) for f, k in zip(flags, triggers)],
    )


def follow_counts(
    events: DataFrame,
    triggers: Sequence[EventKind] = SETBACKS,
    outcome: EventKind = EXIT,
    within_s: float = 10,
    bucket_s: float = DEFAULT_BUCKET_SECONDS,
    key: str = "actor_account_id",
    names: dict[str, str] | None = None,
) -> DataFrame:
    """Per account with at least one qualifying outcome: distinct outcome seq per trigger kind.

    Column names come from ``names`` (kind name -> column), default the kind name.
    """
    names = names or {}
    q = qualifying_outcomes(events, triggers, outcome, within_s, bucket_s, key)
    return q.groupBy(key).agg(
        *[F.sum(F.col(k.name).cast("long")).alias(names.get(k.name, k.name)) for k in triggers]
    )


def tilt_counts(events: DataFrame, within_s: float = 10, bucket_s: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The four setback follow counts per account, named as in the churn feature table."""
    return follow_counts(events, SETBACKS, EXIT, within_s, bucket_s, names=TILT_COLUMNS)


def trigger_outcome_pairs(
    events: DataFrame,
    triggers: Sequence[EventKind] = SETBACKS,
    outcome: EventKind = EXIT,
    within_s: float = 10,
    key: str = "actor_account_id",
) -> DataFrame:
    """Every (trigger, outcome) pair of one account with ``t <= e <= t + W``, for audit.

    A band join: both sides are keyed by account and a bucket ``W`` wide, and
    each trigger also looks into the next bucket, so only triggers and exits at
    most one bucket apart are compared. Repeated lines give one pair.
    """
    width_us = max(int(round(within_s * MICROS)), 1)
    horizon_us = int(round(within_s * MICROS))
    base = events.where(F.col(key).isNotNull() & F.col("ts_us").isNotNull() & F.col("seq").isNotNull())

    # One trigger row per kind it satisfies (a caller's preset may overlap), in one pass.
    kinds = F.filter(F.array(*[F.when(k.predicate(), F.lit(k.name)) for k in triggers]), lambda x: x.isNotNull())
    trig = base.select(
        F.col(key).alias("_k"), F.explode(kinds).alias("kind"), F.col("seq").alias("trigger_seq"),
        F.col("ts").alias("trigger_time"), F.col("ts_us").alias("_t_us"),
    ).distinct()
    own = F.floor(F.col("_t_us") / F.lit(width_us))
    trig = trig.select("*", F.explode(F.array(own, own + 1)).alias("_bucket"))

    exits = (
        base.where(outcome.predicate())
        .select(
            F.col(key).alias("_k"), F.col("seq").alias("exit_seq"), F.col("ts").alias("exit_time"),
            F.col("ts_us").alias("_e_us"),
        )
        .distinct()
        .withColumn("_bucket", F.floor(F.col("_e_us") / F.lit(width_us)))
    )
    joined = trig.join(exits, ["_k", "_bucket"]).where(
        (F.col("_e_us") >= F.col("_t_us")) & (F.col("_e_us") <= F.col("_t_us") + F.lit(horizon_us))
    )
    gap_ms = F.floor((F.col("_e_us") - F.col("_t_us")) / F.lit(1000)).cast("long")
    pairs = joined.select(
        F.col("_k").alias(key), "kind", "trigger_seq", "exit_seq", "trigger_time", "exit_time", gap_ms.alias("gap_ms")
    )
    # A seq re-sent with another time could pair twice; keep its closest pairing.
    best = F.min(F.struct("gap_ms", "trigger_time", "exit_time")).alias("_best")
    return pairs.groupBy(key, "kind", "trigger_seq", "exit_seq").agg(best).select(
        key, "kind", "trigger_seq", "exit_seq", "_best.trigger_time", "_best.exit_time", "_best.gap_ms"
    )


def exit_latency_histogram(
    events: DataFrame,
    triggers: Sequence[EventKind] = SETBACKS,
    outcome: EventKind = EXIT,
    max_s: int = 60,
    key: str = "actor_account_id",
) -> DataFrame:
    """Exits per kind and whole-second bucket of the gap back to the latest trigger, 0..max_s."""
    gaps = latest_trigger_gaps(events, triggers, outcome, max_s, max(DEFAULT_BUCKET_SECONDS, 10 * max_s), key)
    per_exit = gaps.where(F.col("seq").isNotNull()).groupBy(key, "seq").agg(
        *[F.min(f"gap_{k.name}_us").alias(k.name) for k in triggers]
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(k.name).alias("kind"), F.col(k.name).alias("_gap")) for k in triggers])
    )
    per_kind = per_exit.select(stacked.alias("_r")).select("_r.kind", "_r._gap").where(F.col("_gap").isNotNull())
    return per_kind.groupBy("kind", F.floor(F.col("_gap") / F.lit(MICROS)).cast("int").alias("bucket_s")).agg(
        F.count(F.lit(1)).alias("exits")
    )


def window_sweep(
    events: DataFrame,
    windows_s: Sequence[int] = (10, 60, 300, 3600),
    triggers: Sequence[EventKind] = SETBACKS,
    outcome: EventKind = EXIT,
    key: str = "actor_account_id",
    names: dict[str, str] | None = None,
) -> DataFrame:
    """Per account with qualifying exits and per window: distinct qualifying exits per kind.

    One window pass at the largest window gives each exit's gap to the latest
    trigger of each kind; a gap within ``W`` qualifies at ``W``, so all windows
    share one sort and counts never decrease as ``W`` grows.
    """
    names = names or {}
    widest = max(windows_s)
    gaps = latest_trigger_gaps(events, triggers, outcome, widest, max(DEFAULT_BUCKET_SECONDS, widest), key)
    per_exit = gaps.where(F.col("seq").isNotNull()).groupBy(key, "seq").agg(
        *[F.min(f"gap_{k.name}_us").alias(k.name) for k in triggers]
    )
    sweep = per_exit.select("*", F.explode(F.array(*[F.lit(int(w)) for w in windows_s])).alias("window_s"))
    limit = F.col("window_s").cast("long") * F.lit(MICROS)
    return sweep.groupBy(key, "window_s").agg(
        *[F.count(F.when(F.col(k.name) <= limit, F.lit(1))).alias(names.get(k.name, k.name)) for k in triggers]
    )


def with_followed(
    events: DataFrame, outcome: EventKind = EXIT, within_s: float = 10, bucket_s: float = DEFAULT_BUCKET_SECONDS,
    key: str = "actor_account_id",
) -> DataFrame:
    """Events that are no exits, with ``_followed``: 1 if an exit of the same account comes within ``within_s`` seconds, else 0.

    Exits are copied into the bucket before theirs when the window reaches back into it.
    """
    horizon_us, bucket_us = int(round(within_s * MICROS)), _bucket_micros(within_s, bucket_s)
    is_exit = F.coalesce(outcome.predicate(), F.lit(False))
    rows = events.where(F.col(key).isNotNull() & F.col("seq").isNotNull() & F.col("ts_us").isNotNull()).select(
        key, "seq", "LogName_EN", "Code", "ts_us", F.when(is_exit, F.col("ts_us")).alias("_exit_us")
    )
    own = F.floor(F.col("ts_us") / F.lit(bucket_us))
    reach = F.floor((F.col("_exit_us") - F.lit(horizon_us)) / F.lit(bucket_us))
    spread = rows.withColumn("_bucket", F.explode(F.when(reach < own, F.array(own, reach)).otherwise(F.array(own))))
    # Latest first, so that the minimum runs along instead of being taken anew for each event.
    ahead = Window.partitionBy(key, "_bucket").orderBy(F.desc("ts_us")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    gap = F.min("_exit_us").over(ahead) - F.col("ts_us")
    flagged = spread.withColumn("_followed", F.coalesce(gap <= F.lit(horizon_us), F.lit(False)).cast("int"))
    return flagged.where(F.col("_exit_us").isNull()).drop("_exit_us", "_bucket")


def exit_rates(
    events: DataFrame, outcome: EventKind = EXIT, within_s: float = 10, bucket_s: float = DEFAULT_BUCKET_SECONDS,
    key: str = "actor_account_id",
) -> DataFrame:
    """Per event name and code: how many events an exit of the same account follows within ``within_s`` seconds.

    Events are counted by distinct seq. ``lift`` compares the rate with that
    of all events that are no exits; it is NULL when no exit follows any.
    """
    flagged = with_followed(events, outcome, within_s, bucket_s, key)
    pairs = flagged.groupBy("seq", "LogName_EN", "Code").agg(F.max("_followed").alias("_followed"))
    # The pairs of one seq number no more than the names and codes there are.
    one = F.struct("LogName_EN", "Code", "_followed", F.lit(False).alias("_all"))
    per_seq = pairs.groupBy("seq").agg(F.collect_list(one).alias("_pairs"), F.max("_followed").alias("_followed"))
    every = F.struct(F.lit(None).cast("string").alias("LogName_EN"), F.lit(None).cast("int").alias("Code"), "_followed", F.lit(True).alias("_all"))
    counted = per_seq.select(F.explode(F.concat("_pairs", F.array(every))).alias("_p")).select("_p.*")
    totals = counted.groupBy("_all", "LogName_EN", "Code").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sum("_followed").alias("followed")
    ).withColumn("exit_rate", F.col("followed") / F.col("occurrences"))
    # One row per name and code is left, few enough for a single window.
    overall = F.max(F.when(F.col("_all"), F.col("exit_rate"))).over(Window.partitionBy())
    lifted = totals.withColumn("lift", F.col("exit_rate") / F.nullif(overall, F.lit(0.0)))
    return lifted.where(~F.col("_all")).select("LogName_EN", "Code", "occurrences", "followed", "exit_rate", "lift")
