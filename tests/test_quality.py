"""Late arrivals against a brute-force scan, and the raw-line checks on made-up odd lines."""

import datetime as dt
import random

import pytest

from tiltwatch.operators import quality
from tiltwatch.sources.tables import GAME_LOG_COLUMNS, LOG_TYPES_SCHEMA

SCHEMA = ", ".join(f"{c} string" for c in GAME_LOG_COLUMNS)


def _line(seq, time, logid="1", acct="A", code=None):
    return (seq, time, logid, acct, code, "1", "1", "1", None)


def brute_late(lines, limit_s=3600):
    parsed = []
    for seq, time, _, acct, *_ in lines:
        try:
            no = int(seq.strip())
            t = dt.datetime.strptime(time, "%Y-%m-%d %H:%M:%S.%f")
        except (AttributeError, ValueError, TypeError):
            continue
        if acct is None:
            continue
        parsed.append((acct, seq, no, t))
    out = {}
    for acct, seq, no, t in parsed:
        ahead = [u for a, _, n, u in parsed if a == acct and n < no]
        if ahead and max(ahead) - t > dt.timedelta(seconds=limit_s):
            behind = (max(ahead) - t).total_seconds()
            out[(acct, seq)] = max(out.get((acct, seq), 0), behind)
    return out


@pytest.mark.parametrize("seq_bucket", [3, 50, 1_000_000])
def test_late_arrivals_match_brute_force(spark, seq_bucket):
    rng = random.Random(3)
    base = dt.datetime(2017, 2, 1)
    lines = []
    for i in range(200):
        t = base + dt.timedelta(minutes=10 * i + rng.choice([0, 0, 0, -90, -200, -61, -60]))
        lines.append(_line(str(i), t.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3], acct=rng.choice(["A", "B", None])))
    lines.append(lines[5])  # an exact copy
    df = spark.createDataFrame(lines, SCHEMA)
    got = {(r[0], r[1]): r[3] for r in quality.late_arrivals(df, 3600, seq_bucket).collect()}
    want = brute_late(lines)
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-6


def test_quality_report_and_quarantine(spark):
    types = spark.createDataFrame([(1, "Die", None), (2, "LeaveWorld", None)], LOG_TYPES_SCHEMA)
    # Made-up raw lines with one defect each, plus an exact copy.
    lines = [
        _line("1", "2017-01-02 10:00:00.000"),
        _line("1", "2017-01-02 10:00:00.000"),
        _line(None, "2017-01-02 10:00:00.000"),
        _line("3", "2017-01-02 10:00:00.000", acct=None),
        _line("4", None),
        _line("5", "2017-13-40 99:00:00"),
        _line("6", "2017-01-02 10:00:00.000", logid="x"),
        _line("7", "2017-01-02 10:00:00.000", logid="9999"),
        _line("8", "2017-01-02 10:00:00.000", logid=" 02"),
    ]
    raw = spark.createDataFrame(lines, SCHEMA)
    report = dict(quality.raw_log_quality_report(raw, types).collect())
    assert report == {
        "total": 9, "null_seq": 1, "null_account": 1, "null_time": 1, "bad_time": 1, "bad_logid": 1,
        "unknown_logid": 1, "repeated_seq": 1, "exact_copies": 1,
    }
    reasons = [r["reason"] for r in quality.quarantine_reasons(raw, types).orderBy("seq").collect()]
    assert sorted(reasons, key=str) == sorted(
        [None, None, None, "null_seq", "null_account", "bad_time", "bad_time", "bad_logid", "unknown_logid"], key=str
    )
    unknown = {r["logid"]: (r["readable"], r["lines"]) for r in quality.unknown_log_ids(raw, types).collect()}
    assert unknown == {"x": (False, 1), "9999": (True, 1)}
    dups = quality.duplicate_seqs(raw).collect()
    assert [(r["seq"], r["lines"], r["variants"]) for r in dups] == [("1", 2, 1)]


def test_labels_and_dictionaries(spark):
    labels = spark.createDataFrame(
        [("A", "1", "3"), ("A", "1", "3"), ("B", "0", "64"), ("B", "1", "64"), ("Z", "0", None)],
        "actor_account_id string, churn_yn string, survival_time string",
    )
    raw = spark.createDataFrame([_line("1", "t", acct="A"), _line("2", "t", acct="C"), _line("3", "t", acct=None)], SCHEMA)
    cover = dict(quality.label_coverage_report(raw, labels).collect())
    assert cover == {
        "label_lines": 5, "labelled_accounts": 3, "repeated_label_lines": 2, "conflicting_accounts": 1,
        "labelled_with_events": 1, "labelled_without_events": 2, "log_accounts_without_label": 1,
    }
    conf = quality.conflicting_labels(labels).collect()
    assert [(r[0], r[1], r[2]) for r in conf] == [("B", 2, 2)]
    types = spark.createDataFrame([(1, "Die", None), (1, "Die", None), (2, "X", "Missing")], LOG_TYPES_SCHEMA)
    codes = spark.createDataFrame([("Unused", 0, "a"), ("Unused", 1, "b")], "Category string, Code int, Code_Description string")
    found = {(r[0], r[1], r[2]) for r in quality.dictionary_consistency(types, codes).collect()}
    assert found == {("repeated_logid", "1", 2), ("missing_category", "Missing", 1), ("unused_category", "Unused", 2)}


def test_reports_of_an_empty_log(spark):
    from helpers import decoded
    from tiltwatch.operators import activity
    from tiltwatch.sources.tables import GAME_LOG_SCHEMA, LOG_TYPES_SCHEMA

    report = quality.raw_log_quality_report(spark.createDataFrame([], GAME_LOG_SCHEMA), spark.createDataFrame([], LOG_TYPES_SCHEMA))
    assert {tuple(r) for r in report.collect()} == {(check, 0) for check in quality.QUALITY_CHECKS}
    totals = activity.daily_event_totals_rollup(decoded(spark, []))
    assert [tuple(r) for r in totals.collect()] == [("all", None, None, 0)]
