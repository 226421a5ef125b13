"""Reach, steady periods, accounts in lockstep and day-by-day hazards against plain versions, on made-up events."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from helpers import decoded
from tiltwatch.operators import follow, reach, survival
from tiltwatch.operators.change_points import activity_periods, steady_periods
from tiltwatch.operators.lockstep import coordinated_accounts

DAY = dt.date(2017, 1, 2)


def cheapest_split(values: list[int], shortest: int) -> list[int]:
    n, best = len(values), None
    variance = np.var(values)
    inner = range(shortest, n - shortest + 1)
    for cuts in itertools.chain.from_iterable(itertools.combinations(inner, k) for k in range(max(1, n // shortest))):
        starts = [0, *cuts]
        parts = [values[a:b] for a, b in zip(starts, [*cuts, n])]
        if len(parts) > 1 and min(map(len, parts)) < shortest:
            continue
        cost = sum(len(p) * np.var(p) + 2 * variance * math.log(n) for p in parts)
        key = (len(parts), starts)
        if best is None or cost < best[0] * (1 - 1e-9) or (cost <= best[0] * (1 + 1e-9) and key < best[1]):
            best = cost, key
    return best[1][1]


def test_steady_periods_are_the_cheapest_split():
    rng = random.Random(1)
    for _ in range(150):
        n, level = rng.randint(1, 22), rng.choice([0, 0, 1, 9])
        values = [rng.randint(0, 2) + (level if i > n // 2 else 0) for i in range(n)]
        assert steady_periods(np.array(values, float), 4) == cheapest_split(values, 4)


def test_periods_cover_each_series(spark):
    days = [0, 0, 1, 20, 21, 22, 23, 24, 25, 26, 27]
    rows = [(str(n), "A", f"{DAY + dt.timedelta(d)} 10:00:00", "X", None) for n, d in enumerate(days)]
    rows += [rows[0], (None, "A", f"{DAY} 10:00:00", "X", None), ("99", None, f"{DAY} 10:00:00", "X", None), ("98", "B", "2017-02-08 00:00:00", "X", None)]
    found = sorted(activity_periods(decoded(spark, rows), DAY, DAY + dt.timedelta(30)).collect())
    assert [(r.start_date, r.days) for r in found] == [(DAY, 20), (DAY + dt.timedelta(20), 11)]
    assert found[0].mean_events == 3 / 20 and found[0].change is None and found[1].change == pytest.approx(8 / 11 - 3 / 20)


def test_reach_merges_days_and_late_rows(spark):
    rng = random.Random(2)
    active = {(DAY + dt.timedelta(d), f"{rng.randrange(3000):04d}") for d in (0, 1, 2, 6, 7, 30) for _ in range(1500)}
    rows = [(str(n), account, f"{day} 09:00:00", "X", None) for n, (day, account) in enumerate(sorted(active))]
    first, late = reach.daily_summaries(decoded(spark, rows[:7000])), reach.daily_summaries(decoded(spark, rows[6000:]))
    found = reach.rolling_unique_accounts(first.union(late)).collect()
    assert {r.event_date for r in found} == {day for day, _ in active}
    for r in found:
        for days, estimate in ((7, r.accounts_7d), (28, r.accounts_28d)):
            exact = len({a for day, a in active if 0 <= (r.event_date - day).days < days})
            assert estimate == pytest.approx(exact, rel=0.05)


def test_accounts_in_lockstep(spark):
    rng = random.Random(3)
    slots = {"few": set(range(9)), "few2": set(range(9))}
    for group in range(8):
        base = rng.sample(range(500), 60)
        for copy in range(4):
            slots[f"{group}-{copy}"] = {rng.randrange(500) if rng.random() < 0.04 * copy else hour for hour in base}
    start = dt.datetime(2017, 1, 2)
    rows = [(str(n), a, f"{start + dt.timedelta(hours=h, minutes=n % 60)}", "X", None) for a, hours in slots.items() for h in hours for n in range(2)]
    found = {(r.account_a, r.account_b): (r.shared_slots, r.similarity) for r in coordinated_accounts(decoded(spark, rows)).collect()}
    want = {}
    for a, b in itertools.combinations(sorted(slots), 2):
        shared = len(slots[a] & slots[b])
        if min(len(slots[a]), len(slots[b])) >= 10 and shared >= 0.8 * len(slots[a] | slots[b]):
            want[a, b] = shared, shared / len(slots[a] | slots[b])
    assert found == want and len(want) > 8


def test_observations_count_each_event_once(spark):
    rng = random.Random(4)
    rows = []
    for n in range(700):
        when = dt.datetime(2017, 1, 2) + dt.timedelta(days=rng.randrange(70), seconds=rng.randrange(40))
        rows.append((str(rng.randrange(600)), rng.choice("ABC"), str(when), rng.choice(["Die", "LeaveWorld", "X"]), None))
    rows += rows[:50] + [(None, "A", "2017-01-09 00:00:00", "X", None), ("1", None, "2017-01-09 00:00:00", "X", None)]
    events = decoded(spark, rows)
    gaps = follow.latest_trigger_gaps(events)
    tilted = gaps.where("gap_die_us is not null").select("actor_account_id", "seq", "event_date").cache()
    exits = {(r.actor_account_id, r.seq, r.event_date) for r in tilted.collect()}
    seen = {(a, s, dt.date.fromisoformat(t[:10])) for s, a, t, _, _ in rows if a}
    first, last = dt.date(2017, 1, 9), dt.date(2017, 2, 20)
    want = {}
    for a, day in {(a, d) for a, _, d in seen if first <= d <= last}:
        within = lambda kind: len({s for b, s, d in kind if b == a and s and 0 <= (day - d).days < 7})
        gone = not any(b == a and 0 < (d - day).days <= 28 for b, _, d in seen)
        want[a, day] = within(exits), pytest.approx(math.log1p(within(seen))), int(gone)
    found = survival.quit_observations(events, tilted, first, last).collect()
    assert {(r.actor_account_id, r.time): (r.tilt, r.log_activity, r.event) for r in found} == want and exits


def test_hazards_maximise_the_likelihood_of_each_day(spark):
    rng = np.random.default_rng(5)
    rows = [(DAY + dt.timedelta(int(rng.integers(12))), float(x), float(y), int(rng.random() < 0.1 + 0.2 * (x > 1))) for x, y in rng.poisson(1, (900, 2))]

    def likelihood(a: float, b: float) -> float:
        total = 0.0
        for day in {r[0] for r in rows}:
            risks = [math.exp(a * x + b * y) for d, x, y, _ in rows if d == day]
            total += sum(a * x + b * y - math.log(sum(risks)) for d, x, y, quits in rows if d == day and quits)
        return total

    obs = spark.createDataFrame(rows, "time date, x double, y double, event int")
    (a, error_a), (b, error_b) = survival.cox_by_day(obs, ["x", "y"])
    step, top = 1e-3, likelihood(a, b)
    slopes = [(likelihood(a + step, b) - likelihood(a - step, b)), (likelihood(a, b + step) - likelihood(a, b - step))]
    assert max(map(abs, slopes)) < 1e-5
    h_aa = (likelihood(a + step, b) + likelihood(a - step, b) - 2 * top) / step**2
    h_bb = (likelihood(a, b + step) + likelihood(a, b - step) - 2 * top) / step**2
    h_ab = (likelihood(a + step, b + step) + likelihood(a - step, b - step) - likelihood(a + step, b - step) - likelihood(a - step, b + step)) / (4 * step**2)
    errors = np.sqrt(np.diag(np.linalg.inv(-np.array([[h_aa, h_ab], [h_ab, h_bb]]))))
    assert [error_a, error_b] == pytest.approx(errors.tolist(), rel=1e-3)
    separated = spark.createDataFrame([(DAY, float(n), 0.5 * n * n, int(n == 9)) for n in range(10)], obs.schema)
    assert survival.cox_by_day(separated, ["x", "y"]) is None and survival.cox_by_day(obs.where("event = 0"), ["x", "y"]) is None
