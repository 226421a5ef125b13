"""Event vocabulary of the game log: which decoded rows are exits and setbacks.

A setback ("trigger") is an event name, optionally with a decoded outcome code.
Leaving the game soon after a setback is a "tilt" exit. The predicates are plain
Column expressions over the consolidated event columns, so callers can pass
their own presets to the generic operators.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event name of leaving the game.
EXIT_EVENT = "LeaveWorld"


@dataclass(frozen=True)
class EventKind:
    """A kind of event: an exact, case-sensitive name and an optional decoded Code."""

    name: str
    event: str
    code: int | None = None

    def predicate(self, name_col: str = "LogName_EN", code_col: str = "Code") -> Column:
        cond = F.col(name_col) == F.lit(self.event)
        if self.code is not None:
            # A NULL Code (no dictionary match) never satisfies the predicate.
            cond = cond & (F.col(code_col) == F.lit(self.code))
        return F.coalesce(cond, F.lit(False))


# The four setbacks followed by exits; code 2 decodes to a failure or a defeat.
SETBACKS: tuple[EventKind, ...] = (
    EventKind("die", "Die"),
    EventKind("broke_item", "ResultOfTransform", 2),
    EventKind("lost_duel_pc", "DuelEnd(PC)", 2),
    EventKind("lost_duel_team", "DuelEnd(Team)", 2),
)

# Output column names of the per-account tilt counts, in setback order.
TILT_COLUMNS: dict[str, str] = {
    "die": "count_die_tilt",
    "broke_item": "count_broke_item_tilt",
    "lost_duel_pc": "lost_duel_pc_tilt",
    "lost_duel_team": "lost_duel_team_tilt",
}

EXIT = EventKind("exit", EXIT_EVENT)

# The five kinds counted per day in the daily series, with their column names.
SERIES_KINDS: tuple[tuple[str, EventKind], ...] = (
    ("die_count", EventKind("die", "Die")),
    ("leave_world_count", EXIT),
    ("break_item_count", SETBACKS[1]),
    ("lost_duel_pc_count", SETBACKS[2]),
    ("lost_duel_team_count", SETBACKS[3]),
)
