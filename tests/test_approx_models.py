"""Sketch-based and model queries on the smallest tables, checked against exact values and row rules."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tiltwatch.operators import activity, approx, models
from tiltwatch.plans import features, jobs
from tiltwatch.sources import tables


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def events(spark, folder):
    return jobs.decoded_events(spark, folder)


def test_distinct_sketches_within_five_percent(events):
    exact = {r["event_date"]: r["active_accounts"] for r in activity.daily_active_accounts(events).collect()}
    est = {r["event_date"]: r["active_accounts_est"] for r in approx.approx_daily_active_accounts(events).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    named = events.where(F.col("actor_account_id").isNotNull()).groupBy("LogName_EN").agg(
        F.count_distinct("actor_account_id").alias("n"))
    exact = {r[0]: r[1] for r in named.collect()}
    est = {r[0]: r[1] for r in approx.approx_accounts_per_event_type(events).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_heavy_accounts_are_exact(events):
    rows = events.where(F.col("actor_account_id").isNotNull())
    total = rows.count()
    shares = {r[0]: r[1] / total for r in rows.groupBy("actor_account_id").count().collect()}
    got = {r[0]: r[1] for r in approx.heavy_accounts(events, 0.01).collect()}
    assert {a for a, s in shares.items() if s >= 0.01} == set(got)
    assert all(abs(got[a] - shares[a]) < 1e-9 for a in got)


def test_models_follow_row_rules(spark, folder, events):
    labels = tables.churn_labels(spark, folder)
    base = features.account_base_table(events, labels)
    clf = models.churn_classifier(base).collect()
    accounts = {r[0] for r in base.where(F.trim("churn_yn").isin("0", "1")).select("actor_account_id").collect()}
    assert {r["actor_account_id"] for r in clf} == accounts and len(clf) == len(accounts)
    assert all(0.0 <= r["churn_probability"] <= 1.0 for r in clf)
    assert all(r["holdout"] == (r["actor_account_id"][-1] in "0123") for r in clf)
    reg = models.survival_days_regression(base).collect()
    assert reg and all(1.0 <= r["predicted_days"] <= 64.0 for r in reg)
    seg = models.player_segments(features.account_features(events)).collect()
    assert {r["segment"] for r in seg} <= set(range(4))


def test_nearest_quantiles_of_tied_values(spark):
    """49 values of 9 and 51 above: the median is 9, whose share of 0.49 is nearest to a half."""
    days = [9] * 49 + [10] * 30 + [11] * 21
    rows = spark.createDataFrame([("1", d) for d in days] + [("0", 4)], "label string, days long")
    found = approx.nearest_quantiles(rows, "days", (0.25, 0.5, 0.75), group="label").collect()
    assert {(r.label, r.p, r.value, r.n) for r in found if r.label == "1"} == {("1", 0.25, 9, 100), ("1", 0.5, 9, 100), ("1", 0.75, 10, 100)}
    assert {(r.value, r.n) for r in found if r.label == "0"} == {(4, 1)}


def test_churn_model_on_unseen_accounts(spark, folder):
    """The panel has enough labelled accounts to judge the model."""
    found = {r.measure: r for r in jobs.churn_classifier_evaluation(spark, folder).collect()}
    auc, loss = found["auc"], found["log_loss"]
    share = auc.churned / auc.accounts
    assert auc.accounts >= 200 and auc.value >= 0.68
    assert loss.value < -(share * math.log(share) + (1 - share) * math.log(1 - share))


def test_drift_covers_every_model_feature(spark, folder):
    found = jobs.delivery_feature_drift(spark, folder).collect()
    assert [sorted(r.feature for r in found), len(found)] == [sorted(models.FEATURE_COLUMNS), 10]
    assert all(r.main_accounts > 0 and r.delivery_accounts > 0 and 0 <= r.drift <= 1 for r in found)
