"""Small builders for hand-made event tables used across tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiltwatch.operators.decode import CONSOLIDATED_COLUMNS, with_event_time


def decoded(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Decoded events from (seq, account, time, LogName_EN, Code) tuples; other columns NULL."""
    df = spark.createDataFrame(rows, "seq string, actor_account_id string, time string, LogName_EN string, Code int")
    cols = []
    for c in CONSOLIDATED_COLUMNS:
        cols.append(F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c))
    return with_event_time(df.select(*cols))


def as_set(df: DataFrame, *cols: str) -> set[tuple]:
    return {tuple(r[c] for c in cols) for r in df.select(*cols).collect()}
