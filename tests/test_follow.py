"""Window-based follow counts against a brute-force interval check, on random logs with ties."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from helpers import decoded
from tiltwatch.functions.vocabulary import EXIT, SETBACKS
from tiltwatch.operators import follow

NAMES = ["Die", "LeaveWorld", "ResultOfTransform", "DuelEnd(PC)", "DuelEnd(Team)", "Other"]
BASE = dt.datetime(2017, 1, 2, 23, 59, 0)


def random_log(seed: int, n: int = 400):
    """A made-up log with ties, edge gaps, repeated and NULL seq, NULL accounts and bad times."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        acct = rng.choice(["A", "B", "C", None])
        # Coarse times create exact ties and window-edge gaps of 0, 10 and 10.001 s.
        t = BASE + dt.timedelta(milliseconds=rng.choice([0, 1, 10_000, 10_001, 5_000]) + 1000 * rng.randint(0, 300))
        time = t.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3] if rng.random() > 0.03 else rng.choice([None, "bad"])
        name = rng.choice(NAMES)
        code = rng.choice([None, 1, 2, 2])
        seq = str(rng.randint(0, n // 2)) if rng.random() > 0.05 else None  # repeated and NULL seq
        rows.append((seq, acct, time, name, code))
    return rows


def brute_force(rows, within_s, trigger_seq_required=False):
    parsed = []
    for seq, acct, time, name, code in rows:
        if acct is None or time in (None, "bad"):
            continue
        parsed.append((seq, acct, dt.datetime.strptime(time, "%Y-%m-%d %H:%M:%S.%f"), name, code))
    out = {}
    for kind in SETBACKS:
        trig = [
            (a, t) for s, a, t, n, c in parsed
            if n == kind.event and (kind.code is None or c == kind.code) and (s is not None or not trigger_seq_required)
        ]
        for s, a, t, n, c in parsed:
            if n != EXIT.event or s is None:
                continue
            if any(ta == a and tt <= t <= tt + dt.timedelta(seconds=within_s) for ta, tt in trig):
                out.setdefault(a, {}).setdefault(kind.name, set()).add(s)
    return {a: {k: len(v) for k, v in kinds.items()} for a, kinds in out.items()}


@pytest.mark.parametrize("seed,bucket_s", [(1, 3600), (2, 10), (3, 11), (4, 60)])
def test_follow_counts_match_brute_force(spark, seed, bucket_s):
    rows = random_log(seed)
    got_df = follow.follow_counts(decoded(spark, rows), SETBACKS, EXIT, 10, bucket_s)
    got = {
        r["actor_account_id"]: {k.name: r[k.name] for k in SETBACKS if r[k.name]} for r in got_df.collect()
    }
    assert got == brute_force(rows, 10)


def test_pairs_and_sweep_agree_with_counts(spark):
    rows = random_log(5)
    events = decoded(spark, rows)
    pairs = follow.trigger_outcome_pairs(events, SETBACKS, EXIT, 10)
    assert pairs.where("gap_ms < 0 OR gap_ms > 10000").count() == 0
    from_pairs = {
        (r["actor_account_id"], r["kind"]): r["n"]
        for r in pairs.groupBy("actor_account_id", "kind").agg(F.count_distinct("exit_seq").alias("n")).collect()
    }
    # Pairs need a trigger with a seq; counts do not.
    paired = brute_force(rows, 10, trigger_seq_required=True)
    assert from_pairs == {(a, k): n for a, kinds in paired.items() for k, n in kinds.items()}
    counts = brute_force(rows, 10)
    flat = {(a, k): n for a, kinds in counts.items() for k, n in kinds.items()}
    sweep = follow.window_sweep(events, (10, 60))
    at10 = {r["actor_account_id"]: {k.name: r[k.name] for k in SETBACKS if r[k.name]}
            for r in sweep.where("window_s = 10").collect()}
    assert {a: v for a, v in at10.items() if v} == counts
    at60 = {(r["actor_account_id"], k.name): r[k.name] for r in sweep.where("window_s = 60").collect() for k in SETBACKS}
    for (a, k), n in flat.items():
        assert at60[(a, k)] >= n
