"""The hand fixture of decoded events: window edges, ties, NULLs and gaps."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import as_set, decoded
from tiltwatch.operators import activity, series
from tiltwatch.plans import features

# Made-up decoded events for the test; the trailing comments say what each row probes.
EVENTS = [
    ("1", "A", "2016-03-30 10:00:00.000", "Die", None),
    ("2", "A", "2016-03-30 10:00:04.000", "Die", None),  # second trigger before the same exit
    ("3", "A", "2016-03-30 10:00:05.000", "DuelEnd(PC)", 2),
    ("4", "A", "2016-03-30 10:00:08.000", "LeaveWorld", None),  # counts once in each of two features
    ("5", "A", "2016-04-02 09:00:00.000", "ResultOfTransform", 2),
    ("6", "A", "2016-04-02 09:00:10.000", "LeaveWorld", None),  # exactly 10 s later: counts
    ("7", "A", "2016-04-02 12:00:00.000", "DuelEnd(Team)", 2),
    ("8", "A", "2016-04-02 12:00:10.001", "LeaveWorld", None),  # 1 ms too late
    ("9", "A", "2016-04-03 08:00:00.000", "DuelEnd(PC)", 1),  # a win is not a trigger
    ("10", "A", "2016-04-03 08:00:01.000", "LeaveWorld", None),
    ("11", "A", "2016-04-04 08:00:00.000", "Other", None),  # active day with zero counts
    ("12", "A", "2016-04-06 07:00:20.900", "Die", None),  # anchor day; fractional second
    ("13", "B", "2016-04-01 12:00:00.000", "LeaveWorld", None),  # only one active day
    ("14", "B", "2016-04-01 12:00:00.000", "DuelEnd(Team)", 2),  # same instant, later seq: counts
    ("15", "C", "2016-02-01 23:59:58.000", "Die", None),  # account has no label
    ("16", "C", "2016-02-02 00:00:03.000", "LeaveWorld", None),  # window crosses midnight
    ("17", None, "2016-04-01 00:00:00.000", "Die", None),  # NULL account
    ("18", "D", None, "Die", None),  # NULL time
]
# Made-up labels; E has no events and C has no label.
LABELS = [("A", "1", "12"), ("B", "0", "90"), ("D", "0", "5"), ("E", "1", "3")]


@pytest.fixture(scope="module")
def events(spark):
    return decoded(spark, EVENTS)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame(LABELS, "actor_account_id string, churn_yn string, survival_time string")


CHURN_COLS = (
    "actor_account_id", "count_die_tilt", "count_broke_item_tilt", "lost_duel_pc_tilt", "lost_duel_team_tilt",
    "minutes_played", "activity_count", "churn_yn", "survival_time",
)


def test_churn_feature_table(events, labels):
    got = as_set(features.churn_feature_table(events, labels), *CHURN_COLS)
    assert got == {
        ("A", 1, 1, 1, 0, 9900.333333, 12, "1", "12"),
        ("B", 0, 0, 0, 1, 0.0, 2, "0", "90"),
        ("D", 0, 0, 0, 0, None, 1, "0", "5"),
    }


@pytest.mark.parametrize("bucket_s", [1, 7, 3600])
def test_bucket_width_does_not_change_counts(events, bucket_s):
    feats = features.account_tilt_features(events, 10, bucket_s=bucket_s)
    got = {r["actor_account_id"]: r["count_die_tilt"] for r in feats.collect()}
    assert got["A"] == 1 and got["C"] == 1


def test_repeated_line_counts_in_volume_only(spark, labels):
    ev = decoded(spark, EVENTS + [EVENTS[3]])
    got = {r[0]: r[1:] for r in as_set(features.churn_feature_table(ev, labels), *CHURN_COLS)}
    assert got["A"] == (1, 1, 1, 0, 9900.333333, 13, "1", "12")


def test_ranked_active_dates(events):
    got = as_set(activity.ranked_active_dates(events), "actor_account_id", "distinct_date", "rank_number")
    d = dt.date
    assert got == {
        ("A", d(2016, 4, 6), 1), ("A", d(2016, 4, 4), 2), ("A", d(2016, 4, 3), 3), ("A", d(2016, 4, 2), 4),
        ("A", d(2016, 3, 30), 5), ("B", d(2016, 4, 1), 1), ("C", d(2016, 2, 2), 1), ("C", d(2016, 2, 1), 2),
        ("D", None, 1),
    }


def test_activity_frequency(events):
    got = as_set(activity.activity_frequency(events), "actor_account_id", "frequency_days", "frequency_months")
    assert got == {("A", 5, 2), ("B", 1, 1), ("C", 2, 1), ("D", 0, 0), (None, 1, 1)}


SERIES_COLS = (
    "actor_account_id", "date", "rn", "null_row", "die_count", "leave_world_count", "break_item_count",
    "lost_duel_pc_count", "lost_duel_team_count",
)


def test_daily_series(events):
    out = series.daily_series(events)
    rows = {(r["actor_account_id"], r["date"]): tuple(r[c] for c in SERIES_COLS) for r in out.collect()}
    assert len(rows) == 112
    per = {}
    for (acct, _), _row in rows.items():
        per[acct] = per.get(acct, 0) + 1
    assert per == {"A": 28, "B": 28, "C": 28, None: 28}
    d = dt.date
    expected = [
        ("A", d(2016, 3, 9), 1, True, 2, 1, 0, 1, 0),
        ("A", d(2016, 3, 30), 22, False, 2, 1, 0, 1, 0),
        ("A", d(2016, 3, 31), 23, True, 2, 1, 0, 1, 0),
        ("A", d(2016, 4, 1), 24, True, 2, 1, 0, 1, 0),
        ("A", d(2016, 4, 2), 25, False, 0, 2, 1, 0, 1),
        ("A", d(2016, 4, 3), 26, False, 0, 1, 0, 0, 0),
        ("A", d(2016, 4, 4), 27, False, 0, 0, 0, 0, 0),
        ("A", d(2016, 4, 5), 28, True, 0, 0, 0, 0, 0),
        ("B", d(2016, 3, 4), 1, True, None, None, None, None, None),
        ("B", d(2016, 3, 31), 28, True, None, None, None, None, None),
        ("C", d(2016, 1, 5), 1, True, 1, 0, 0, 0, 0),
        ("C", d(2016, 2, 1), 28, False, 1, 0, 0, 0, 0),
        (None, d(2016, 3, 4), 1, True, None, None, None, None, None),
        (None, d(2016, 3, 31), 28, True, None, None, None, None, None),
    ]
    for e in expected:
        assert rows[(e[0], e[1])] == e
    # Every omitted A row is a gap copying rn 1 (dates before the first observed day).
    for (acct, day), row in rows.items():
        if acct == "A" and day < d(2016, 3, 30):
            assert row[3:] == (True, 2, 1, 0, 1, 0)


def test_series_variants(events):
    zero = series.daily_series(events, fill="zero")
    assert zero.where("null_row AND die_count <> 0").count() == 0
    anchored = series.daily_series(events, include_anchor=True)
    last = anchored.where("rn = 28 AND actor_account_id IS NOT NULL").collect()
    assert all(not r["null_row"] for r in last)
    with pytest.raises(ValueError):
        series.daily_series(events, days=0)
    wide = series.series_wide(series.daily_series(events))
    a = wide.where("actor_account_id = 'A'").first()
    assert a["first_date"] == dt.date(2016, 3, 9) and len(a["die_counts"]) == 28 and a["gaps"] == 24


def test_order_series_sorts_by_day_index(events):
    rows = series.order_series(series.daily_series(events)).collect()
    assert [r["rn"] for r in rows] == sorted(r["rn"] for r in rows)


def test_one_sort_fill_equals_forward_then_backward(events):
    aligned = series.daily_series(events, fill="none")
    one = series.fill_gaps(aligned)
    fwd = series.forward_fill(aligned)
    bwd = series.backward_fill(aligned)
    both = fwd.alias("f").join(bwd.alias("b"), ["actor_account_id", "date"], "left")
    two = both.select(
        "actor_account_id", "date", "f.rn", "f.null_row",
        *[F.coalesce(F.col(f"f.{c}"), F.col(f"b.{c}")).alias(c) for c in series.COUNT_COLUMNS],
    )
    assert as_set(one, *SERIES_COLS) == as_set(two, *SERIES_COLS)
