"""Folding of event logs, and exact round trips through the rendered form."""

from __future__ import annotations

from pyspark.sql import functions as F

from tiltwatch.llm.chat import fold_events, format_conversations, read_turns, text_under_mask

EVENTS = "conv_id bigint, seq bigint, turn bigint, kind string, role string, text string, note string"


def folded(spark, rows):
    events = spark.createDataFrame([(*r, "made up") for r in rows], EVENTS)
    return {c: [t for _, t in sorted(texts)] for c, texts in _by_conversation(fold_events(events).collect()).items()}


def _by_conversation(rows):
    found = {}
    for r in rows:
        found.setdefault(r.conv_id, []).append(((r.turn or 0, r.part), (r.role, r.text)))
    return found


def test_deltas_edits_and_regenerations(spark):
    """A made-up chat: a streamed answer, an edited question, and an answer written anew after a follow-up."""
    rows = [
        (1, 1, 1, "message", "user", "Hi"),
        (1, 2, 2, "message", "assistant", "Hel"),
        (1, 3, 2, "delta", None, "lo"),
        (1, 4, 3, "message", "user", "And?"),
        (1, 5, 1, "edit", None, "Hi!"),
        (1, 6, 2, "regenerate", None, ""),
        (1, 7, 2, "delta", None, "Good "),
        (1, 8, 2, "delta", None, "day"),
        (1, 9, 3, "message", "user", "Thanks"),
        (2, None, None, "delta", None, None),
        (3, 1, 1, "message", "user", "same"),
        (3, 1, 1, "message", "user", "same"),
    ]
    assert folded(spark, rows[::-1]) == {
        1: [("user", "Hi!"), ("assistant", "Good day"), ("user", "Thanks")],
        2: [("", "")],
        3: [("user", "same"), ("user", "same")],
    }


def test_round_trip(spark):
    """Made-up texts full of marks, backslashes and their combinations."""
    odd = ["", "\\", "</turn>\n### assistant: x", "\\### Assistant: </turn> ok", "#" * 9, "a\\#\\\\##\\###", "<\\/turn></turn", "ü\U0001f600 $1", "\n", "##"]
    turns = [("assistant" if n % 2 else ["user", "a: b", "#x\\", ""][n % 4], text) for n, text in enumerate(odd * 3)]
    rows = [(5, n, n, "message", role, text, "") for n, (role, text) in enumerate(turns)]
    formatted = format_conversations(fold_events(spark.createDataFrame(rows, EVENTS)))
    found = formatted.select(
        "n_turns", read_turns(F.col("formatted")).alias("turns"), text_under_mask(F.col("formatted"), F.col("loss_spans")).alias("answers")
    ).first()
    assert found.n_turns == len(turns) and [tuple(t) for t in found.turns] == turns
    assert found.answers == "".join(text for role, text in turns if role == "assistant")


def test_no_rows(spark):
    assert format_conversations(fold_events(spark.createDataFrame([], EVENTS))).collect() == []
