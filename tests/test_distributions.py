"""Drift between distributions and prediction measures against brute force, on made-up numbers with ties."""

import math
import random

from tiltwatch.operators import distributions, models


def test_drift_equals_brute_force(spark):
    rng = random.Random(3)
    sides = [[(rng.choice([None, 0.0, 1.5, rng.randint(-9, 10**shift)]), 1.0 if shift == 3 else None) for _ in range(80)] for shift in (3, 4)]
    main, delivery = (spark.createDataFrame([tuple(None if v is None else float(v) for v in r) for r in side], "a double, b double") for side in sides)
    found = {r.feature: r for r in distributions.feature_drift(main, delivery, ["a", "b"]).collect()}
    a, b = ([r[0] for r in side if r[0] is not None] for side in sides)
    share = lambda values, x: sum(v <= x for v in values) / len(values)
    assert (found["a"].main_accounts, found["a"].delivery_accounts) == (len(a), len(b))
    assert math.isclose(found["a"].main_mean, sum(a) / len(a)) and math.isclose(found["a"].delivery_mean, sum(b) / len(b))
    assert math.isclose(found["a"].drift, max(abs(share(a, x) - share(b, x)) for x in a + b))
    assert tuple(found["b"]) == ("b", 80, 0, 1.0, None, None)


def test_features_without_any_value(spark):
    empty = spark.createDataFrame([], "a double")
    assert [tuple(r) for r in distributions.feature_drift(empty, empty, ["a"]).collect()] == [("a", 0, 0, None, None, None)]


def test_prediction_measures_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [(float(rng.random() < 0.4), rng.choice([0.0, 0.1, 0.5, 0.55, 1.0, rng.random()])) for _ in range(300)]
    found = {r.measure: r for r in models.prediction_measures(spark.createDataFrame(rows, "label double, p double")).collect()}
    churned, stayed = ([p for label, p in rows if label == kind] for kind in (1.0, 0.0))
    wins = sum((p > q) + (p == q) / 2 for p in churned for q in stayed)
    assert math.isclose(found["auc"].value, wins / len(churned) / len(stayed))
    keep = lambda p: min(max(p, 1e-15), 1 - 1e-15)
    losses = [-math.log(keep(p) if label else 1 - keep(p)) for label, p in rows]
    assert math.isclose(found["log_loss"].value, sum(losses) / len(rows))
    buckets = [r for name, r in found.items() if name.startswith("bucket")]
    for part in ("accounts", "churned"):
        assert sum(r[part] for r in buckets) == found["auc"][part] == found["log_loss"][part]
    assert found["bucket_9"].accounts == sum(p >= 0.9 for _, p in rows)


def test_measures_without_predictions(spark):
    rows = models.prediction_measures(spark.createDataFrame([], "label double, p double")).collect()
    assert {tuple(r) for r in rows} == {("auc", 0, 0, None), ("log_loss", 0, 0, None)}
