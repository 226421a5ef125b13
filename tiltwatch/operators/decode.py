"""Decoding raw log lines into the consolidated event table.

Two lookups turn numeric ids into names: the event-type dictionary maps
``logid`` to an event name and an outcome category, and the code dictionary
maps (category, ``log_detail_code``) to a decoded outcome. Both are tiny,
so Spark broadcasts them by its byte limit and decoding is a map-only stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltwatch.functions.parsing import event_day, event_time, epoch_micros, whole_number

# Column order of the consolidated event table.
CONSOLIDATED_COLUMNS: tuple[str, ...] = (
    "seq",
    "entity_code",
    "target_code",
    "log_detail_code",
    "time",
    "actor_account_id",
    "LogName_EN",
    "Log_Detail_Name",
    "Code",
    "Code_Description",
)


def decode_event_type(raw: DataFrame, log_types: DataFrame) -> DataFrame:
    """Inner-join lines to the event-type dictionary on ``logid`` read as a whole number.

    Lines whose id is unreadable or unknown are dropped; a repeated dictionary
    row repeats the line. Adds ``LogName_EN`` and ``Log_Detail_Name``.
    """
    types = log_types.select(
        F.col("logID").cast("long").alias("_type_key"),
        "LogName_EN",
        F.col("Log_Detail_Code").alias("Log_Detail_Name"),
    )
    lines = raw.withColumn("_type_key", whole_number("logid"))
    return lines.join(types, "_type_key", "inner").drop("_type_key")


def decode_detail_code(events: DataFrame, log_codes: DataFrame) -> DataFrame:
    """Left-join events to the code dictionary on (category, code read as a whole number).

    Events without a match keep NULL ``Code`` and ``Code_Description``.
    """
    codes = log_codes.select(
        F.col("Category").alias("_code_category"),
        F.col("Code").cast("long").alias("_code_key"),
        F.col("Code").cast("int").alias("Code"),
        "Code_Description",
    )
    keyed = events.withColumn("_detail_key", whole_number("log_detail_code"))
    cond = (F.col("Log_Detail_Name") == F.col("_code_category")) & (F.col("_detail_key") == F.col("_code_key"))
    return keyed.join(codes, cond, "left").drop("_detail_key", "_code_category", "_code_key")


def consolidate(raw: DataFrame, log_types: DataFrame, log_codes: DataFrame) -> DataFrame:
    """The ten-column consolidated event table: raw columns copied, names and outcomes decoded."""
    typed = decode_event_type(raw, log_types)
    decoded = decode_detail_code(typed, log_codes)
    return decoded.select(*CONSOLIDATED_COLUMNS)


def with_event_time(events: DataFrame, time_col: str = "time") -> DataFrame:
    """Add ``ts`` (timestamp), ``ts_us`` (epoch microseconds) and ``event_date`` (UTC day)."""
    ts = event_time(time_col)
    return (
        events.withColumn("ts", ts)
        .withColumn("ts_us", epoch_micros(F.col("ts")))
        .withColumn("event_date", event_day(time_col, F.col("ts")))
    )
