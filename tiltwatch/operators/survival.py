"""Survival analysis of labelled accounts: Kaplan-Meier curve and Cox proportional hazards.

Observations are (time in days, churned or censored, covariates). Both
estimators need only per-time sums, and times are whole days, so the work is
a ``groupBy(time)`` over the observations followed by a cumulative pass over
at most one row per distinct day. Cox fitting is Newton-Raphson where every
iteration is one distributed aggregation; only the per-day sums (a few
numbers per distinct day) reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiltwatch.functions.parsing import is_label_flag, whole_number

KEY = "actor_account_id"


def survival_observations(table: DataFrame) -> DataFrame:
    """Distinct (account, churn flag, survival time) rows with a 0/1 flag and a time of at least one day.

    Adds ``time`` (int days) and ``event`` (1 churned, 0 censored).
    """
    churned = is_label_flag("churn_yn", "1")
    stayed = is_label_flag("churn_yn", "0")
    days = whole_number("survival_time")
    obs = table.where((churned | stayed) & (days >= 1)).withColumn("time", days.cast("int")).withColumn(
        "event", churned.cast("int")
    )
    return obs


def kaplan_meier(obs: DataFrame) -> DataFrame:
    """One row per distinct time: at risk, churned, censored and the survival estimate."""
    per_day = obs.groupBy("time").agg(
        F.sum("event").cast("long").alias("churned"),
        F.sum(1 - F.col("event")).cast("long").alias("censored"),
    )
    # A single ordered pass over distinct days (bounded by the survival range, not by accounts).
    later = Window.orderBy(F.col("time").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_risk = per_day.withColumn("at_risk", F.sum(F.col("churned") + F.col("censored")).over(later).cast("long"))
    upto = Window.orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    factor = F.lit(1.0) - F.col("churned") / F.col("at_risk")
    return with_risk.select(
        F.col("time").alias("day"), "at_risk", "churned", "censored", F.product(factor).over(upto).alias("survival")
    )


def _risk_sums(obs: DataFrame, covariates: Sequence[str], beta: np.ndarray) -> np.ndarray:
    """Per distinct time: S0, S1 (p), S2 (p x p), deaths and the sum of covariates over deaths."""
    p = len(covariates)
    xs = [F.col(c) for c in covariates]
    lin = sum((F.lit(float(b)) * x for b, x in zip(beta, xs)), F.lit(0.0))
    w = F.exp(lin)
    aggs = [F.sum(w).alias("s0")]
    aggs += [F.sum(w * x).alias(f"s1_{i}") for i, x in enumerate(xs)]
    aggs += [F.sum(w * xs[i] * xs[j]).alias(f"s2_{i}_{j}") for i in range(p) for j in range(p)]
    aggs += [F.sum("event").alias("d")]
    aggs += [F.sum(F.col("event") * x).alias(f"dx_{i}") for i, x in enumerate(xs)]
    rows = obs.groupBy("time").agg(*aggs).orderBy("time").collect()
    return np.array([[float(v) for v in r] for r in rows])


def cox_ph(obs: DataFrame, covariates: Sequence[str], max_iter: int = 50, tol: float = 1e-10) -> list[tuple[str, float]]:
    """Maximum partial-likelihood coefficients with Breslow ties, no penalty.

    Covariates are centred (which leaves the coefficients unchanged) for
    numerical stability. Each Newton step aggregates the observations by time.
    """
    p = len(covariates)
    means = obs.agg(*[F.avg(c).alias(c) for c in covariates]).first()
    centred = obs.select(
        "time", "event", *[(F.col(c) - F.lit(float(means[c] or 0.0))).alias(c) for c in covariates]
    ).persist()
    try:
        beta = np.zeros(p)
        for _ in range(max_iter):
            m = _risk_sums(centred, covariates, beta)
            if m.size == 0:
                break
            s0, s1 = m[:, 1], m[:, 2 : 2 + p]
            s2 = m[:, 2 + p : 2 + p + p * p].reshape(-1, p, p)
            d, dx = m[:, 2 + p + p * p], m[:, 3 + p + p * p :]
            # Risk sets are everything at or after each time: reverse cumulative sums.
            r0 = np.cumsum(s0[::-1])[::-1]
            r1 = np.cumsum(s1[::-1], axis=0)[::-1]
            r2 = np.cumsum(s2[::-1], axis=0)[::-1]
            ev = d > 0
            mean1 = r1[ev] / r0[ev, None]
            grad = dx[ev].sum(axis=0) - (d[ev, None] * mean1).sum(axis=0)
            info = np.zeros((p, p))
            for k, dk in zip(np.nonzero(ev)[0], d[ev]):
                e1 = r1[k] / r0[k]
                info += dk * (r2[k] / r0[k] - np.outer(e1, e1))
            step = np.linalg.solve(info, grad)
            beta = beta + step
            if np.max(np.abs(step)) < tol:
                break
        else:
            raise ArithmeticError(f"the coefficients still moved after {max_iter} steps")
    finally:
        centred.unpersist()
    return [(c, float(b)) for c, b in zip(covariates, beta)]


def quit_observations(
    events: DataFrame, tilt_exits: DataFrame, first: dt.date, last: dt.date, window_days: int = 7, silent_days: int = 28, key: str = KEY
) -> DataFrame:
    """A row per account and active day from ``first`` to ``last``: did it quit then, and what preceded.

    It quits on a day that ``silent_days`` days without events follow. Covariates cover the ``window_days`` days up to that day: tilt
    counts the exits in ``tilt_exits`` (account, seq, event_date), log_activity is the log of one more than all events. Both count
    each seq once, however many days of the window have it: an event stays in the count for the
    window's length or until its next copy. So a day's counts are running sums of events that enter and leave.
    """
    dated = events.where(F.col(key).isNotNull() & F.col("event_date").isNotNull())
    nothing = F.lit(0).cast("long")
    counted = [rows.where("seq is not null").select(key, "seq", "event_date", F.lit(kind).alias("kind")).distinct() for kind, rows in (("tilt", tilt_exits), ("activity", dated))]
    copies = Window.partitionBy("kind", key, "seq").orderBy("event_date")
    leaves = F.date_add("event_date", window_days)
    spans = counted[0].union(counted[1]).withColumn("until", F.least(leaves, F.coalesce(F.lead("event_date").over(copies), leaves)))
    edges = F.explode(F.array(F.struct(F.col("event_date").alias("day"), F.lit(1).alias("step")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("step"))))
    steps = spans.select(key, "kind", edges.alias("edge")).select(
        key, F.col("edge.day").alias("day"), *[F.when(F.col("kind") == kind, F.col("edge.step")).otherwise(0).cast("long").alias(kind) for kind in ("tilt", "activity")], F.lit(False).alias("active")
    )
    active = dated.select(key, F.col("event_date").alias("day"), nothing.alias("tilt"), nothing.alias("activity"), F.lit(True).alias("active")).distinct()
    daily = steps.union(active).groupBy(key, "day").agg(F.sum("tilt").alias("tilt"), F.sum("activity").alias("activity"), F.max("active").alias("active"))
    so_far = Window.partitionBy(key).orderBy("day")  # at most two rows per account and calendar day
    later = so_far.rowsBetween(1, Window.unboundedFollowing)
    back = F.min(F.when(F.col("active"), F.col("day"))).over(later)
    rows = daily.select(
        key, "day", "active", F.sum("tilt").over(so_far).cast("double").alias("tilt"), F.log1p(F.sum("activity").over(so_far).cast("double")).alias("log_activity"),
        F.coalesce(back > F.date_add("day", silent_days), F.lit(True)).cast("int").alias("event"),
    )
    return rows.where(F.col("active") & F.col("day").between(F.lit(first), F.lit(last))).drop("active").withColumnRenamed("day", "time")


def cox_by_day(obs: DataFrame, covariates: Sequence[str], max_iter: int = 50, tol: float = 1e-9) -> list[tuple[float, float]] | None:
    """Coefficients and standard errors of proportional hazards in which only the observations of a day compete.

    Ties are handled as by Breslow. None if no unique finite maximum exists. Every step is one aggregation by day.
    """
    p = len(covariates)
    means = obs.agg(*[F.avg(c).alias(c) for c in covariates]).first()
    centred = obs.select("time", "event", *[(F.col(c) - F.lit(float(means[c] or 0.0))).alias(c) for c in covariates])

    def sums(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        rows = _risk_sums(centred.withColumn("time", F.unix_date("time")), covariates, beta).reshape(-1, 3 + 2 * p + p * p)
        rows = rows[rows[:, 2 + p + p * p] > 0]
        s0, mean, quits = rows[:, 1], rows[:, 2 : 2 + p] / rows[:, 1:2], rows[:, 2 + p + p * p]
        spread = rows[:, 2 + p : 2 + p + p * p].reshape(-1, p, p) / s0[:, None, None] - mean[:, :, None] * mean[:, None, :]
        covered = rows[:, 3 + p + p * p :].sum(axis=0)
        return float(covered @ beta - quits @ np.log(s0)), covered - quits @ mean, np.einsum("d,dij->ij", quits, spread)

    beta = np.zeros(p)
    likelihood, gradient, information = sums(beta)
    for _ in range(max_iter):
        scale = np.sqrt(np.diag(information))
        if not (scale > 0).all() or np.linalg.cond(information / np.outer(scale, scale)) > 1e12:
            return None
        step = np.linalg.solve(information, gradient)
        if np.max(np.abs(step) * scale) < tol:
            return list(zip((beta + step).tolist(), np.sqrt(np.diag(np.linalg.inv(information))).tolist()))
        while True:
            after = sums(beta + step)
            if after[0] >= likelihood - 1e-9 * abs(likelihood):
                break
            step = step / 2
        beta, (likelihood, gradient, information) = beta + step, after
    return None
