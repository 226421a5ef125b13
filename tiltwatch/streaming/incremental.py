"""Exactly-once building blocks for ``foreachBatch`` sinks.

A micro-batch may run again after a failure (same batch id). Every write
here is therefore an overwrite of partitions owned by that batch, or a part of
a versioned table that counts once; never a blind append and never a change to
what other batches wrote.

Keyed results hold, per batch, the new rows of the keys it changed; readers
take each key's newest batch. A batch so costs in proportion to the keys it
changes, not to the table. Parts of several batches are merged now and then, so
reads do not grow with the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiltwatch.sources.versions import VersionedTable

#: Parts of one size that a stream's table gathers before they are merged into one.
FAN = 16

#: Keeps the state of a stream in RocksDB, with a fixed amount of memory for all partitions of an executor.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "500",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BUCKETS = 64
BUCKET_COL = "key_bucket"
BATCH_COL = "batch_id"


def key_bucket(keys: Sequence[str], buckets: int = BUCKETS):
    """Hash bucket of a (possibly NULL) key; NULL keys share one bucket."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def try_read(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        text = str(err)
        if "PATH_NOT_FOUND" in text or "does not exist" in text:
            return None
        raise


def write_batch_partition(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Store a micro-batch's rows under ``batch_id``, replacing what an earlier attempt left."""
    out = df.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("long"))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by, BATCH_COL
    ).parquet(path)


def keyed_table(spark: SparkSession, folder: str, schema: T.StructType) -> VersionedTable:
    """A keyed result with these columns and ``batch_id``, split by ``key_bucket`` if that is among them."""
    fields = [T.StructField(f.name, f.dataType) for f in schema.fields if f.name != BATCH_COL]
    placed = (BUCKET_COL,) if BUCKET_COL in schema.names else ()
    return VersionedTable(spark, folder, T.StructType([*fields, T.StructField(BATCH_COL, T.LongType())]), placed)


def add_changed_keys(updates: DataFrame, folder: str, batch_id: int, keys: Sequence[str]) -> None:
    """Add all current rows of the keys that a micro-batch changed to the keyed result in ``folder``.

    A stop at any point loses nothing: the batch runs again, and what it left unfinished is never read.
    """
    rows = updates.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("long"))
    table = keyed_table(updates.sparkSession, folder, updates.schema)
    add_batch(table, rows, batch_id, lambda stored: newest_rows(stored, keys))


def newest_rows(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Of rows stored by ``add_changed_keys``, those of each key's newest batch."""
    newest = F.max(BATCH_COL).over(Window.partitionBy(*keys))
    return table.withColumn("_newest", newest).where(F.col(BATCH_COL) == F.col("_newest")).drop("_newest")


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet dataset at ``path``, without rows when nothing has been written there yet."""
    stored = try_read(spark, path, schema)
    return spark.createDataFrame([], schema) if stored is None else stored


def read_current(spark: SparkSession, folder: str, keys: Sequence[str], like: DataFrame) -> DataFrame:
    """The current rows of a keyed result whose columns are those of ``like``."""
    return newest_rows(keyed_table(spark, folder, like.schema).read(), keys).select(*like.columns)


def recompute_for_keys(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    store_path: str,
    result_path: str,
    keys: Sequence[str],
    compute: Callable[[DataFrame], DataFrame],
    buckets: int = BUCKETS,
) -> None:
    """Keep a per-key result current: store the batch, recompute the keys it touches, store their new rows.

    ``compute`` maps all stored rows of some keys to their result rows; it
    must be the same batch function that defines the result, so the stored
    result always equals that function over everything received, whatever the
    arrival order. The event store is partitioned by key bucket and batch, so
    reading the touched keys prunes to their buckets.
    """
    rows = batch.withColumn(BUCKET_COL, key_bucket(keys, buckets))
    write_batch_partition(rows, store_path, batch_id, partition_by=[BUCKET_COL])
    schema = T.StructType(rows.schema.fields + [T.StructField(BATCH_COL, T.LongType())])
    stored = spark.read.schema(schema).parquet(store_path)
    # The batch's keys, read back from what was just stored rather than recomputing the batch.
    affected = stored.where(F.col(BATCH_COL) == F.lit(int(batch_id))).select(*keys).distinct()
    touched = affected.select(key_bucket(keys, buckets).alias(BUCKET_COL)).distinct()
    history = stored.join(F.broadcast(touched), BUCKET_COL, "left_semi")
    history = history.join(affected, _null_safe(history, affected, keys), "left_semi").drop(BUCKET_COL, BATCH_COL)
    add_changed_keys(compute(history), result_path, batch_id, keys)


def latest_by_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest version of each key among rows written per batch (``batch_id`` decides).

    Update-mode aggregations emit a key's full current value each time it
    changes, so a sink can append those rows under their batch id (cheap,
    idempotent) and readers keep the last one per key.
    """
    values = [c for c in changes.columns if c not in keys and c != BATCH_COL]
    newest = F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v")
    return changes.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def add_batch(
    table: VersionedTable, rows: DataFrame, batch_id: int, merge: Callable[[DataFrame], DataFrame], fan: int = FAN
) -> None:
    """Add a micro-batch's rows to a versioned table once, however often the batch runs.

    ``merge`` makes fewer rows of the same meaning out of the rows of several
    batches. Parts are merged ``fan`` at a time, then the merged ones again, so
    a row is rewritten once per size and the number of parts that readers meet
    grows with the logarithm of the number of batches. The names of parts tell their size
    and last batch; one version brings in the batch and what was merged for it.
    """
    parts = table.parts()
    if parts and int(parts[-1].split("-")[1]) >= batch_id:
        return
    parts.append(table.write_part(rows, label=f"0-{batch_id}-"))
    size = 0
    while len(parts) >= fan and all(part.startswith(f"{size}-") for part in parts[-fan:]):
        size += 1
        parts[-fan:] = [table.write_part(merge(table.read(parts[-fan:])), label=f"{size}-{batch_id}-")]
    table.publish(parts)
