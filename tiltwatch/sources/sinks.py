"""Writers: capped Parquet datasets, replaceable named tables and CSV exports.

Outputs go under one root folder. Jobs take it as an argument; the helpers
below read it from the session (``tiltwatch.output.dir``), falling back to a
folder under the session's warehouse directory. On a cluster the driver and the
executors must share it, which Spark's default warehouse, a folder on the driver's
machine, is not: there outputs go under ``spark.checkpoint.dir``, as streaming
checkpoints always do.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "tiltwatch.output.dir"

# Rows per written Parquet file for the consolidated table.
MAX_ROWS_PER_FILE = 100_000

# Most of a file that one task reads where it sorts whole rows: about a million log lines, which fit in its memory.
SORTED_PIECE = "16m"


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Whether the driver does all work itself, so that every folder is shared."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables and exports."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    default = folder.startswith(("file:", "/")) and folder.endswith("/spark-warehouse")
    if default and not runs_on_one_machine(spark):
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise ValueError(f"set {OUTPUT_DIR_CONF} to a folder that the driver and all executors share")
    return f"{folder.rstrip('/')}/tiltwatch"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{output_root(spark)}/_checkpoints"
    return root.rstrip("/")


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Settings for what is written or started inside; a stream keeps those it was started with."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def write_parquet_capped(
    df: DataFrame, path: str, max_rows_per_file: int = MAX_ROWS_PER_FILE, partition_by: list[str] | None = None
) -> None:
    """Overwrite a Parquet dataset, at most ``max_rows_per_file`` rows in any file."""
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", max_rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_table(df: DataFrame, name: str, location: str, max_rows_per_file: int | None = None) -> DataFrame:
    """Replace the named table with ``df`` and return it read back by name.

    The data is overwritten at an explicit location and the catalog entry is
    recreated over it, so a folder left by an earlier session or a stopped run
    never blocks the write, and a rerun leaves exactly the new result.
    """
    spark = df.sparkSession
    writer = df.write.mode("overwrite")
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    writer.parquet(location)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=location, source="parquet", schema=df.schema)
    return spark.table(name)


def export_csv(df: DataFrame, path: str) -> None:
    """Export as CSV with a header line and no index column, overwriting."""
    df.write.mode("overwrite").option("header", True).csv(path)


def run_id() -> str:
    """A fresh identifier for one run's private folders."""
    return uuid.uuid4().hex[:12]
