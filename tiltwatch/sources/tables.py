"""Readers for the job's input tables, with declared schemas.

Each table is a Parquet dataset named ``<table>.parquet`` under one folder.
Declaring the schema keeps every raw column a string (as the CSV shards
deliver them) and avoids footer inference on wide scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of a raw log line, in delivery order; all text.
GAME_LOG_COLUMNS: tuple[str, ...] = (
    "seq",
    "time",
    "logid",
    "actor_account_id",
    "log_detail_code",
    "entity_code",
    "target_code",
    "actor_code",
    "link_id",
)

GAME_LOG_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in GAME_LOG_COLUMNS])

LOG_TYPES_SCHEMA = T.StructType(
    [
        T.StructField("logID", T.IntegerType()),
        T.StructField("LogName_EN", T.StringType()),
        T.StructField("Log_Detail_Code", T.StringType()),
    ]
)

LOG_CODES_SCHEMA = T.StructType(
    [
        T.StructField("Category", T.StringType()),
        T.StructField("Code", T.IntegerType()),
        T.StructField("Code_Description", T.StringType()),
    ]
)

LABEL_COLUMNS: tuple[str, ...] = ("actor_account_id", "churn_yn", "survival_time")
LABELS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LABEL_COLUMNS])

LANDING_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SCHEMAS = {
    "game_log": GAME_LOG_SCHEMA,
    "log_types": LOG_TYPES_SCHEMA,
    "log_codes": LOG_CODES_SCHEMA,
    "churn_labels": LABELS_SCHEMA,
    "panel_log": GAME_LOG_SCHEMA,
    "panel_labels": LABELS_SCHEMA,
    "landing_files": LANDING_FILES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema when known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def game_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "game_log")


def log_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_types")


def log_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_codes")


def churn_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "churn_labels")


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files")
