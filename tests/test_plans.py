"""Physical plans: pruned scans, broadcast dictionaries, bucketed windows, no pair explosions or Python."""

import contextlib
import io
import os

import pytest

from tiltwatch.operators import activity
from tiltwatch.plans import features, jobs
from tiltwatch.sources import tables


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_churn_feature_plan(spark, folder):
    events = jobs.decoded_events(spark, folder)
    plan = plan_of(features.churn_feature_table(events, tables.churn_labels(spark, folder)))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan  # dictionaries
    assert "_bucket" in plan  # follow window split by account and time bucket
    assert "MapInPandas" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # The raw scan reads only the columns decoding and the features need.
    game_log_scans = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "logid" in line]
    assert game_log_scans and all("link_id" not in s and "entity_code" not in s for s in game_log_scans)


def test_ranked_dates_plan_windows_account_days_only(spark, folder):
    plan = plan_of(activity.ranked_active_dates(jobs.decoded_events(spark, folder)))
    tree = plan.split("\n\n")[0]
    # In the operator tree the window sits above the reduction to account-days.
    assert tree.index("Window") < tree.index("HashAggregate")
    assert "BroadcastNestedLoopJoin" not in plan


def test_landing_is_the_only_python_stage(spark, folder):
    shards = jobs.landing.read_event_shards(tables.landing_files(spark, folder))
    assert "MapInPandas" in plan_of(shards)


def scans_of_log(df) -> int:
    """Scans of the log that ran: reused shuffles are not scanned again."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return sum("FileScan" in line and "game_log" in line for line in plan.splitlines())
