"""Erasure of accounts from stored tables, as data-protection requests demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiltwatch.plans.store import REFRESH_TABLES
from tiltwatch.sources import sinks

KEY = "actor_account_id"


def _files(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def _exists(spark: SparkSession, path: str) -> bool:
    files, target = _files(spark, path)
    return files.exists(target)


def erase_from_table(accounts: DataFrame, name: str, root: str) -> tuple[int, int]:
    """Remove the rows of ``accounts`` from the table ``name`` under ``root``; its row counts before and after.

    The rows that stay are stored beside the table before they replace it. A table whose replacement was stopped
    lacks Spark's success marker and is first restored from that copy, so a stopped erasure is simply run
    again. The copy is deleted at the end; one that a stopped run left is written anew first, since it could
    hold rows that are erased only now. A table without any of the accounts is not rewritten.
    """
    spark, location, copy = accounts.sparkSession, f"{root}/{name}", f"{root}/erasure/{name}"
    if not _exists(spark, f"{location}/_SUCCESS"):
        if not _exists(spark, f"{copy}/_SUCCESS"):
            raise ValueError(f"{location} is not completely stored: rebuild it before erasing accounts")
        sinks.replace_table(spark.read.parquet(copy), name, location, sinks.MAX_ROWS_PER_FILE)
    stored = spark.read.parquet(location)
    before = stored.count()
    if not _exists(spark, copy) and stored.join(accounts, KEY, "left_semi").isEmpty():
        return before, before
    left = stored.join(accounts, KEY, "left_anti").select(*stored.columns)
    sinks.write_parquet_capped(left, copy)
    kept = sinks.replace_table(spark.read.schema(stored.schema).parquet(copy), name, location, sinks.MAX_ROWS_PER_FILE)
    files, target = _files(spark, copy)
    files.delete(target, True)
    return before, kept.count()


def erase_accounts(requests: DataFrame, root: str) -> DataFrame:
    """Remove every row of the requested accounts from the refreshed tables under ``root`` and from the CSV export.

    ``requests`` has a column actor_account_id; ids may repeat or be unknown, and null ones ask for nothing. Ids must be
    equal as text, and rows without an account stay. Returns table_name, rows_before, rows_erased and rows_left.
    """
    spark = requests.sparkSession
    accounts = requests.select(KEY).where(f"{KEY} is not null").distinct()
    counts = [(name, *erase_from_table(accounts, name, root)) for name in REFRESH_TABLES]
    # Exported again in any case: an earlier run may have stopped between the table and its export.
    sinks.export_csv(spark.read.parquet(f"{root}/tilt_agg"), f"{root}/tilt_agg_csv")
    rows = [(name, before, before - left, left) for name, before, left in counts]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_erased bigint, rows_left bigint")
