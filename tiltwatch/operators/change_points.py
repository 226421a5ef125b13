"""Periods of steady activity: the split of each account's daily counts that costs least."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltwatch.functions.shipping import ship_with_tasks

KEY = "actor_account_id"


def steady_periods(values: np.ndarray, shortest: int) -> list[int]:
    """First days of the periods into which ``values`` are split.

    A split costs the squared distances of all values from their period's mean, and
    twice the variance times the log of the length for every period. Of equally cheap splits, that with
    fewer periods is taken, then the one whose next period starts earlier.
    """
    n = len(values)
    sums, squares = np.concatenate([[0], np.cumsum(values)]), np.concatenate([[0], np.cumsum(values**2)])
    variance = (squares[n] - sums[n] ** 2 / n) / n
    price, slack = 2 * variance * math.log(n), 1e-9 * n * variance
    # From each day on: the least cost of the days that are left, its number of periods, and where the next period starts.
    cost, periods, follow = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.full(n + 1, n)
    cost[n] = 0
    for start in [*range(n - shortest, 0, -1), 0]:
        ends = np.array([*range(start + shortest, n - shortest + 1), n])
        within = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = within + price + cost[ends]
        cheap = np.flatnonzero(total <= total.min() + slack)
        best = cheap[np.argmin(periods[ends[cheap]])]
        cost[start], periods[start], follow[start] = total[best], periods[ends[best]] + 1, ends[best]
    starts = [0]
    while follow[starts[-1]] < n:
        starts.append(int(follow[starts[-1]]))
    return starts


def _split(last: dt.date, shortest: int, key: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for account, days in zip(batch[key], batch["days"]):
                counts = {row["event_date"]: row["events"] for row in days}
                first = min(counts)
                values = np.zeros((last - first).days + 1)
                for day, events in counts.items():
                    values[(day - first).days] = events
                starts, before = steady_periods(values, shortest), None
                for start, stop in zip(starts, [*starts[1:], len(values)]):
                    mean = float(values[start:stop].mean())
                    ends = first + dt.timedelta(start), first + dt.timedelta(stop - 1)
                    rows.append((account, *ends, stop - start, mean, None if before is None else mean - before))
                    before = mean
            yield pd.DataFrame(rows, columns=[key, "start_date", "end_date", "days", "mean_events", "change"])

    return run


def activity_periods(events: DataFrame, first: dt.date, last: dt.date, shortest: int = 7, key: str = KEY) -> DataFrame:
    """Split each account's daily event counts, from its first day in ``first`` to ``last`` on, into steady periods.

    Days without events count 0. A period has ``shortest`` days or more, unless the whole series is shorter than two of
    them. Only a number per account and active day reaches Python.
    """
    rows = events.where(F.col(key).isNotNull() & F.col("seq").isNotNull() & F.col("event_date").between(F.lit(first), F.lit(last)))
    daily = rows.select(key, "event_date", "seq").distinct().groupBy(key, "event_date").agg(F.count("*").alias("events"))
    series = daily.groupBy(key).agg(F.collect_list(F.struct("event_date", "events")).alias("days"))
    kinds = f"{key} string, start_date date, end_date date, days int, mean_events double, change double"
    return series.mapInPandas(_split(last, shortest, key), kinds)


ship_with_tasks(__name__)
