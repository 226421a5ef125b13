"""Survival estimates and models on small made-up observations."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tiltwatch.operators import models, survival


def _obs(spark, n=300, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        tilt = rng.randint(0, 6)
        act = rng.randint(1, 2000)
        hazard = 0.02 * math.exp(0.3 * tilt - 0.2 * math.log1p(act))
        t = max(1, min(64, int(rng.expovariate(hazard)) + 1))
        event = 1 if t < 64 and rng.random() < 0.9 else 0
        rows.append((f"{i:04X}", str(event), str(t), float(tilt), math.log1p(act)))
    return spark.createDataFrame(rows, "actor_account_id string, churn_yn string, survival_time string, tilt double, log_activity double")


def _partial_loglik(times, events, x, beta):
    ll = 0.0
    for t in sorted(set(times[events == 1])):
        dead = (times == t) & (events == 1)
        risk = times >= t
        ll += (x[dead] @ beta).sum() - dead.sum() * np.log(np.exp(x[risk] @ beta).sum())
    return ll


def test_cox_maximises_breslow_partial_likelihood(spark):
    obs = survival.survival_observations(_obs(spark))
    coefs = dict(survival.cox_ph(obs, ["tilt", "log_activity"]))
    pdf = obs.toPandas()
    times, events = pdf["time"].to_numpy(), pdf["event"].to_numpy()
    x = pdf[["tilt", "log_activity"]].to_numpy()
    beta = np.array([coefs["tilt"], coefs["log_activity"]])
    best = _partial_loglik(times, events, x, beta)
    for d in [(1e-3, 0), (-1e-3, 0), (0, 1e-3), (0, -1e-3)]:
        assert _partial_loglik(times, events, x, beta + np.array(d)) <= best + 1e-9
    assert coefs["tilt"] > 0


def test_kaplan_meier(spark):
    obs = survival.survival_observations(
        spark.createDataFrame(
            [("a", "1", "2"), ("b", "0", "2"), ("c", "1", "5"), ("d", "0", "9"), ("e", " 1 ", "5"), ("f", "x", "5"),
             ("g", "1", "0")],
            "actor_account_id string, churn_yn string, survival_time string",
        )
    )
    rows = {r["day"]: r for r in survival.kaplan_meier(obs).collect()}
    assert sorted(rows) == [2, 5, 9]
    assert (rows[2]["at_risk"], rows[2]["churned"], rows[2]["censored"]) == (5, 1, 1)
    assert rows[2]["survival"] == pytest.approx(0.8)
    assert rows[5]["survival"] == pytest.approx(0.8 * (1 - 2 / 3))
    assert rows[9]["survival"] == pytest.approx(0.8 * (1 - 2 / 3))


def test_stratified_sample_is_repeatable_and_within_bounds(spark):
    pairs = spark.range(20000).select(F.format_string("%08X", "id").alias("actor_account_id"),
                                      (F.col("id") % 3 == 0).cast("int").cast("string").alias("churn_yn"))
    a = models.stratified_sample(pairs, 0.1, 42)
    b = models.stratified_sample(pairs.repartition(7), 0.1, 42)
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    for label, n in [(r[0], r[1]) for r in pairs.groupBy("churn_yn").count().collect()]:
        kept = a.where(F.col("churn_yn") == label).count()
        assert abs(kept - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
