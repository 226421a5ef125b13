"""Chat logs folded into final messages and rendered as training text with a loss mask.

A conversation is a log of events. Everything here is DataFrame expressions.

``message``     opens a message of its turn with a first text
``delta``       adds text to the message
``edit``        replaces the message's text so far
``regenerate``  clears the message, and all that later turns had logged by then

Rendered, a message is ``### role: text</turn>`` and a line feed. Inside roles and
texts every backslash is doubled, and a single one breaks up strings that would
read as marks, so the text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "### ", "</turn>\n"
ANSWER = "assistant"


def escaped(text: Column) -> Column:
    """Break up marks inside a text."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(F.replace(doubled, F.lit("</turn>"), F.lit("<\\/turn>")), "#(?=##)", r"#\\")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of all conversations: conv_id, turn, part, role, text.

    ``events`` has conv_id, seq, turn, kind, role and text. Events apply in
    order of seq; those that share one apply in order of turn, kind, role and text.
    Two ``message`` events of a turn give two messages (part 1 and 2). Null
    texts and roles read as empty, unknown kinds as ``delta``; events without a
    turn belong to a turn before all others.
    """
    log = events.select("conv_id", "seq", "turn", "kind", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    conversation = Window.partitionBy("conv_id")
    log = log.withColumn("at", F.row_number().over(conversation.orderBy("seq", "turn", "kind", "role", "text")))
    earlier_turns = conversation.orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    void_until = F.max(F.when(F.col("kind") == "regenerate", F.col("at"))).over(earlier_turns)
    log = log.withColumn("void_until", void_until).where("void_until is null or at > void_until")
    by_turn = Window.partitionBy("conv_id", "turn").orderBy("at")
    log = log.withColumn("part", F.greatest(F.lit(1), F.count(F.when(F.col("kind") == "message", 1)).over(by_turn)))
    message = Window.partitionBy("conv_id", "turn", "part")
    fresh = F.max(F.when(F.col("kind").isin("message", "edit", "regenerate"), F.col("at"))).over(message)
    current = log.withColumn("fresh", fresh).withColumn("role", F.first("role").over(message.orderBy("at")))
    texts = F.array_sort(F.collect_list(F.struct("at", "text")))
    return (
        current.where("fresh is null or at >= fresh")
        .groupBy("conv_id", "turn", "part", "role")
        .agg(F.array_join(F.transform(texts, lambda e: e.text), "").alias("text"))
    )


def format_conversations(messages: DataFrame) -> DataFrame:
    """Render conversations: conv_id, n_turns, formatted, loss_spans.

    ``loss_spans`` lists start and length, in characters of ``formatted``, of every
    assistant text: what a model is trained to write. A conversation is one
    string, so it must fit into one row.
    """
    head = F.concat(F.lit(START), F.replace(escaped(F.col("role")), F.lit(":"), F.lit(":\\")), F.lit(": "))
    pieces = messages.select("conv_id", "turn", "part", "role", head.alias("head"), escaped(F.col("text")).alias("body"))
    pieces = pieces.withColumn("piece", F.concat("head", "body", F.lit(END)))
    before = Window.partitionBy("conv_id").orderBy("turn", "part").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.length("head")
    span = F.when(F.col("role") == ANSWER, F.struct(start.alias("start"), F.length("body").cast("bigint").alias("length")))
    ordered = pieces.select("conv_id", F.struct("turn", "part", "piece", span.alias("span")).alias("m"))
    rows = ordered.groupBy("conv_id").agg(F.array_sort(F.collect_list("m")).alias("m"))
    return rows.select(
        "conv_id",
        F.size("m").cast("bigint").alias("n_turns"),
        F.array_join(F.transform("m", lambda m: m.piece), "").alias("formatted"),
        F.filter(F.transform("m", lambda m: m.span), lambda s: s.isNotNull()).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """Roles and texts of a rendered conversation, array of (role, text)."""
    pieces = F.filter(F.split(formatted, END, -1), lambda piece: piece != "")

    def read(piece: Column) -> Column:
        colon = F.instr(piece, ": ")
        role = F.substring(piece, F.lit(len(START) + 1), colon - len(START) - 1)
        text = F.substring(piece, colon + 2, F.length(piece))
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"))

    return F.transform(pieces, read)


def text_under_mask(formatted: Column, spans: Column) -> Column:
    """All text that the loss mask covers, as it was before rendering."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substring(formatted, (s.start + 1).cast("int"), s.length.cast("int")))), "")
