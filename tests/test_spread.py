"""Steps that keep every event are dealt over as many tasks as asked for, with the same rows."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import decoded
from tiltwatch.operators import activity, backtest, quality
from tiltwatch.sources.tables import GAME_LOG_SCHEMA


def made_up_events(spark):
    """Events made up for the test, some sent twice or without seq or account."""
    rows = [
        (None if n % 17 == 0 else str(n % 150), None if n % 19 == 0 else "AB"[n % 2],
         f"2017-01-{2 + n % 28:02} {n % 24:02}:{n * 7 % 60:02}:00.000", ("Die", "LeaveWorld")[n % 3 == 0], None)
        for n in range(200)
    ]
    return decoded(spark, rows + rows[:20])


@pytest.mark.parametrize("compute", [
    activity.recency_frequency,
    lambda events, **tasks: backtest.churn_backtest(events, [dt.date(2017, 1, 16), dt.date(2017, 1, 23)], **tasks),
])
def test_same_rows_over_more_tasks(spark, compute):
    events = made_up_events(spark)
    spread = compute(events, tasks=7)
    assert sorted(map(str, spread.collect())) == sorted(map(str, compute(events).collect()))
    assert spread._jdf.queryExecution().toString().count(", 7), REPARTITION_BY_NUM") > 0


def test_distinct_lines_over_more_tasks(spark):
    lines = spark.createDataFrame([(str(n % 50), *["x"] * 8) for n in range(100)], GAME_LOG_SCHEMA)
    assert quality.dedupe_lines(lines, 7).count() == 50 and quality.dedupe_lines(lines, 7).rdd.getNumPartitions() == 7
