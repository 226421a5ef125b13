"""Incremental per-account features for streams, maintained through account-day layers.

Recomputing an account's whole history on every micro-batch would make a
busy account (present in every batch) cost more and more. Instead each
micro-batch only touches the (account, UTC day) pairs it carries:

* The **event store** keeps decoded rows partitioned by day and batch id, so
  reading the rows of some account-days prunes to their days.
* **Layer A** (``account_days``) holds one summary row per account-day (first
  and last time, rows with a seq, distinct seq per counted kind). Touched
  account-days are recomputed from their stored rows.
* **Layer B** (``tilt_exits``) holds qualifying exits by the exit's day. A row
  on day ``d`` can change exits on ``d`` and ``d + 1`` (a setback just before
  midnight), so those days are recomputed from rows of ``d - 1`` .. ``d + 1``.
* Account-level results (churn features, daily series) are rebuilt for the
  touched accounts from their layer rows: at most one row per active day, or
  one per exit, never the raw log.

Every write counts once per batch id, so a micro-batch that runs again leaves
the same tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiltwatch.functions.parsing import minutes_between_whole_seconds
from tiltwatch.functions.vocabulary import EXIT, SETBACKS, TILT_COLUMNS
from tiltwatch.operators import follow, series
from tiltwatch.operators.decode import CONSOLIDATED_COLUMNS, with_event_time
from tiltwatch.plans import features
from tiltwatch.streaming import incremental
from tiltwatch.streaming.incremental import BATCH_COL, BUCKET_COL, key_bucket

KEY = "actor_account_id"
DAY_KEYS = [KEY, "event_date"]

# Hash buckets of the layer and result tables. The layers hold per-account-day
# rows, far fewer than events, so a few large buckets keep file counts low.
LAYER_BUCKETS = 16

STORE_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType() if c == "Code" else T.StringType()) for c in CONSOLIDATED_COLUMNS]
    + [T.StructField("event_date", T.DateType()), T.StructField(BATCH_COL, T.LongType())]
)


DAYS_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("first_ts", T.TimestampType()),
        T.StructField("last_ts", T.TimestampType()),
        T.StructField("rows_with_seq", T.LongType()),
        *[T.StructField(c, T.LongType()) for c in series.COUNT_COLUMNS],
        T.StructField(BUCKET_COL, T.IntegerType()),
        T.StructField(BATCH_COL, T.LongType()),
    ]
)

EXITS_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("seq", T.StringType()),
        T.StructField("exit_time", T.TimestampType()),
        *[T.StructField(k.name, T.IntegerType()) for k in SETBACKS],
        T.StructField(BUCKET_COL, T.IntegerType()),
        T.StructField(BATCH_COL, T.LongType()),
    ]
)


def _null_safe(left: DataFrame, right: DataFrame, keys) -> object:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


class AccountLayers:
    """Folders of the event store, the two layers and the account-level results."""

    def __init__(self, root: str):
        root = root.rstrip("/")
        self.store = f"{root}/events"
        self.days = f"{root}/account_days"
        self.exits = f"{root}/tilt_exits"
        self.churn = f"{root}/churn_features"
        self.series = f"{root}/daily_series"


def store_batch(batch: DataFrame, layers: AccountLayers, batch_id: int) -> None:
    """Keep the batch's decoded rows, partitioned by day, account bucket and batch id."""
    rows = with_event_time(batch.select(*CONSOLIDATED_COLUMNS)).select(*CONSOLIDATED_COLUMNS, "event_date")
    incremental.write_batch_partition(rows, layers.store, batch_id, partition_by=["event_date"])


def _partition_filter(dates: list) -> object:
    """Static filter on the store's day partitions."""
    known = [d for d in dates if d is not None]
    on_day = F.col("event_date").isin(known) if known else F.lit(False)
    if any(d is None for d in dates):
        on_day = on_day | F.col("event_date").isNull()
    return on_day


def read_account_days(spark: SparkSession, layers: AccountLayers, pairs: DataFrame) -> DataFrame:
    """Stored decoded rows (with ``ts``, ``ts_us``) of the given (account, day) pairs.

    The distinct days of the pairs (a short list: the days one micro-batch
    touches, plus neighbours) become a static filter on the day partitions,
    so only those days are listed and read, never the whole history.
    """
    dates = [r[0] for r in pairs.select("event_date").distinct().collect()]
    stored = spark.read.schema(STORE_SCHEMA).parquet(layers.store).where(_partition_filter(dates))
    hist = stored.join(pairs, _null_safe(stored, pairs, DAY_KEYS), "left_semi")
    return with_event_time(hist.select(*CONSOLIDATED_COLUMNS))


def _placed(rows: DataFrame) -> DataFrame:
    """Layer rows with the bucket of their account, by which reads are pruned."""
    return rows.withColumn(BUCKET_COL, key_bucket([KEY], LAYER_BUCKETS))


def update_layers(
    spark: SparkSession, batch: DataFrame, batch_id: int, layers: AccountLayers, with_exits: bool = True
) -> DataFrame:
    """Store the batch and refresh the layers; returns the batch's distinct accounts."""
    store_batch(batch, layers, batch_id)
    stored = spark.read.schema(STORE_SCHEMA).parquet(layers.store)
    mine = stored.where(F.col(BATCH_COL) == F.lit(int(batch_id)))
    touched = mine.select(*DAY_KEYS).distinct()

    # Layer A: summaries of the touched account-days.
    summary = series.account_day_summary(read_account_days(spark, layers, touched))
    incremental.add_changed_keys(_placed(summary), layers.days, batch_id, DAY_KEYS)

    if with_exits:
        # Layer B: exits on touched days and the day after, from rows of the day before to the day after.
        dated = touched.where(F.col(KEY).isNotNull() & F.col("event_date").isNotNull())
        exit_days = dated.unionByName(dated.select(KEY, F.date_add("event_date", 1).alias("event_date"))).distinct()
        read_days = exit_days.unionByName(
            exit_days.select(KEY, F.date_sub("event_date", 1).alias("event_date"))
        ).distinct()
        history = read_account_days(spark, layers, read_days)
        gaps = follow.latest_trigger_gaps(history, SETBACKS, EXIT, 10)
        flags = [F.max(F.col(f"gap_{k.name}_us").isNotNull().cast("int")).alias(k.name) for k in SETBACKS]
        exits = gaps.where(F.col("seq").isNotNull()).groupBy(KEY, "event_date", "seq").agg(
            F.min("ts").alias("exit_time"), *flags
        )
        any_kind = reduce(lambda a, b: a | b, [F.col(k.name) == 1 for k in SETBACKS])
        exits = exits.where(any_kind).join(exit_days, DAY_KEYS, "left_semi")
        incremental.add_changed_keys(_placed(exits), layers.exits, batch_id, DAY_KEYS)
    return touched.select(KEY).distinct()


def _layer_rows(spark: SparkSession, path: str, schema: T.StructType, accounts: DataFrame) -> DataFrame:
    """Rows of a layer (bucketed by account) for the given accounts."""
    table = incremental.keyed_table(spark, path, schema).read()
    # At most LAYER_BUCKETS rows, so broadcasting is always safe; it also lets the scan prune buckets.
    parts = F.broadcast(accounts.select(key_bucket([KEY], LAYER_BUCKETS).alias(BUCKET_COL)).distinct())
    rows = table.join(parts, BUCKET_COL, "left_semi")
    return incremental.newest_rows(rows.join(accounts, _null_safe(rows, accounts, [KEY]), "left_semi"), DAY_KEYS)


def current_exits(spark: SparkSession, layers: AccountLayers) -> DataFrame:
    """All tilt exits found so far, by account and day."""
    return incremental.newest_rows(incremental.keyed_table(spark, layers.exits, EXITS_SCHEMA).read(), DAY_KEYS)


def tilt_exit_rows(exits: DataFrame) -> DataFrame:
    """One row per (account, exit seq) with its time and a flag per setback kind."""
    return exits.groupBy(KEY, "seq").agg(
        F.min("exit_time").alias("exit_time"), *[F.max(k.name).cast("boolean").alias(k.name) for k in SETBACKS]
    ).select(KEY, F.col("seq").alias("exit_seq"), "exit_time", *[k.name for k in SETBACKS])


def churn_from_layers(days: DataFrame, exits: DataFrame, labels: DataFrame) -> DataFrame:
    """The churn feature rows of some accounts from their layer rows."""
    span = days.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.min("first_ts").alias("first_seen"),
        F.max("last_ts").alias("last_seen"),
        F.sum("rows_with_seq").cast("long").alias("activity_count"),
    ).withColumn("minutes_played", minutes_between_whole_seconds(F.col("first_seen"), F.col("last_seen")))
    tilt = tilt_exit_rows(exits).groupBy(KEY).agg(
        *[F.sum(F.col(k.name).cast("long")).alias(TILT_COLUMNS[k.name]) for k in SETBACKS]
    )
    feats = span.join(tilt, KEY, "left").select(
        KEY,
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in TILT_COLUMNS.values()],
        "minutes_played",
        "activity_count",
    )
    return features.attach_labels(feats, labels).select(*features.CHURN_FEATURE_COLUMNS)


def series_from_layers(days: DataFrame, days_back: int = 28) -> DataFrame:
    """The gap-filled daily series of some accounts from their account-day rows."""
    daily = days.where(F.col("event_date").isNotNull()).select(
        KEY, F.col("event_date").alias("date"), *series.COUNT_COLUMNS
    )
    return series.fill_gaps(series.aligned_series(daily, days_back))


def refresh_accounts(
    spark: SparkSession, accounts: DataFrame, batch_id: int, layers: AccountLayers, labels: DataFrame | None,
    want_series: bool = True,
) -> None:
    """Rebuild account-level results of the touched accounts from the layers."""
    days = _layer_rows(spark, layers.days, DAYS_SCHEMA, accounts)
    if labels is not None:
        exits = _layer_rows(spark, layers.exits, EXITS_SCHEMA, accounts)
        rows = churn_from_layers(days, exits, labels)
        incremental.add_changed_keys(rows, layers.churn, batch_id, [KEY])
    if want_series:
        incremental.add_changed_keys(series_from_layers(days), layers.series, batch_id, [KEY])
