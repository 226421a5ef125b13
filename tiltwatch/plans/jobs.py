"""Named jobs over a folder of input tables.

Every function takes a ``SparkSession`` and the folder holding the input
tables (``game_log.parquet``, ``log_types.parquet``, ...) and returns a
DataFrame. Jobs that must store results (tables, exports) do so under
``sinks.output_root(spark)`` and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiltwatch.functions.spread import tasks_for
from tiltwatch.functions.vocabulary import EXIT, SETBACKS, TILT_COLUMNS, EventKind
from tiltwatch.operators import (
    activity,
    approx,
    backtest,
    change_points,
    distributions,
    follow,
    lockstep,
    models,
    paths,
    quality,
    reach,
    series,
    sessions,
    survival,
)
from tiltwatch.operators.decode import CONSOLIDATED_COLUMNS, consolidate, with_event_time
from tiltwatch.plans import features, store
from tiltwatch.sources import landing, sinks, tables
from tiltwatch.sources.files import read_log_codes
from tiltwatch.sources.versions import VersionedTable

KEY = "actor_account_id"


def consolidated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log lines decoded through both dictionaries (no time parsing)."""
    return consolidate(
        tables.game_log(spark, tables_dir), tables.log_types(spark, tables_dir), tables.log_codes(spark, tables_dir)
    )


def decoded_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated events with parsed ``ts``, ``ts_us`` and UTC ``event_date``."""
    return with_event_time(consolidated(spark, tables_dir))


def _tasks(spark: SparkSession, tables_dir: str) -> int | None:
    return tasks_for(tables.game_log(spark, tables_dir))


# ---------------------------------------------------------------- consolidation


def consolidate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the raw log into the ten-column consolidated table and store it.

    The table is written as Parquet (overwriting, at most 100,000 rows per
    file) and returned read back from storage, which also cuts the lineage.
    """
    path = f"{sinks.output_root(spark)}/consolidated_events"
    sinks.write_parquet_capped(consolidated(spark, tables_dir), path)
    return spark.read.parquet(path).select(*CONSOLIDATED_COLUMNS)


# ---------------------------------------------------------------- activity


def ranked_active_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's distinct active days ranked newest first; stored as ``ranked_dates``."""
    out = activity.ranked_active_dates(decoded_events(spark, tables_dir))
    return sinks.replace_table(out, "ranked_dates", f"{sinks.output_root(spark)}/ranked_dates")


def activity_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active days and months per account; stored as ``frequency_table``."""
    out = activity.activity_frequency(decoded_events(spark, tables_dir))
    return sinks.replace_table(out, "frequency_table", f"{sinks.output_root(spark)}/frequency_table")


def account_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, labelled or not: first and last time, last active day, play span and volume."""
    return activity.account_activity_summary(decoded_events(spark, tables_dir))


def daily_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active accounts and rows per UTC day."""
    return activity.daily_active_accounts(decoded_events(spark, tables_dir))


def monthly_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active accounts and account-days per calendar month."""
    return activity.monthly_active_accounts(decoded_events(spark, tables_dir))


def weekly_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each first-seen week's accounts active again k weeks later."""
    return activity.weekly_cohort_retention(decoded_events(spark, tables_dir))


def recency_frequency_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days since last activity (relative to the log's last day), active days and events per account."""
    return activity.recency_frequency(decoded_events(spark, tables_dir), tasks=_tasks(spark, tables_dir))


def event_type_counts_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events per account and event name, in long format."""
    return activity.event_type_counts(decoded_events(spark, tables_dir))


def daily_event_totals_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per day and event name, per day, and in total."""
    return activity.daily_event_totals_rollup(decoded_events(spark, tables_dir))


def top_accounts_by_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 accounts with the most events, ranked."""
    return activity.top_accounts(decoded_events(spark, tables_dir), k=20)


#: First and last day of regular play in the log; a few lines carry times far outside.
FIRST_DAY, LAST_DAY = dt.date(2017, 1, 2), dt.date(2017, 3, 26)


def rolling_unique_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly and 28-day reach on every day, answered from stored daily summaries.

    Each call adds summaries of the rows it reads. Accounts that a day's summary has already count once, so a rerun, or late
    rows that come with a later call, need no other day and no earlier log.
    """
    folder = f"{sinks.output_root(spark)}/daily_reach/{zlib.crc32(tables_dir.encode()):08x}"
    table = VersionedTable(spark, folder, StructType.fromDDL(reach.SUMMARY_COLUMNS))
    table.append(reach.daily_summaries(decoded_events(spark, tables_dir)))
    return reach.rolling_unique_accounts(table.read())


def activity_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of steady activity of each account, with the change from the period before."""
    return change_points.activity_periods(decoded_events(spark, tables_dir), FIRST_DAY, LAST_DAY)


# ---------------------------------------------------------------- follow counts


def churn_feature_table(spark: SparkSession, tables_dir: str, within_s: float = 10) -> DataFrame:
    """Labelled tilt features; stored as ``tilt_agg`` and exported as CSV with a header."""
    events = decoded_events(spark, tables_dir)
    labels = tables.churn_labels(spark, tables_dir)
    out = features.churn_feature_table(events, labels, within_s)
    root = sinks.output_root(spark)
    stored = sinks.replace_table(out, "tilt_agg", f"{root}/tilt_agg")
    sinks.export_csv(stored, f"{root}/tilt_agg_csv")
    return stored


def _single_kind(spark: SparkSession, tables_dir: str, kind: EventKind, column: str, within_s: float) -> DataFrame:
    events = decoded_events(spark, tables_dir)
    return follow.follow_counts(events, (kind,), EXIT, within_s, names={kind.name: column})


def exits_after_death(spark: SparkSession, tables_dir: str, within_s: float = 10) -> DataFrame:
    """Per account, distinct exits within the follow window after one of its deaths."""
    return _single_kind(spark, tables_dir, SETBACKS[0], "count_die_tilt", within_s)


def exits_after_broken_item(spark: SparkSession, tables_dir: str, within_s: float = 10) -> DataFrame:
    """Per account, distinct exits within the follow window after a failed item transformation."""
    return _single_kind(spark, tables_dir, SETBACKS[1], "count_broke_item_tilt", within_s)


def exits_after_solo_duel_loss(spark: SparkSession, tables_dir: str, within_s: float = 10) -> DataFrame:
    """Per account, distinct exits within the follow window after a lost solo duel."""
    return _single_kind(spark, tables_dir, SETBACKS[2], "lost_duel_pc_tilt", within_s)


def exits_after_team_duel_loss(spark: SparkSession, tables_dir: str, within_s: float = 10) -> DataFrame:
    """Per account, distinct exits within the follow window after a lost team duel."""
    return _single_kind(spark, tables_dir, SETBACKS[3], "lost_duel_team_tilt", within_s)


def followed_by_counts(
    spark: SparkSession,
    tables_dir: str,
    trigger_event: str = "DuelEnd(PC)",
    trigger_code: int | None = 2,
    outcome_event: str = "LeaveWorld",
    within_s: float = 3600,
) -> DataFrame:
    """Generic follow count for every non-NULL account with rows (0 when none qualify)."""
    if within_s <= 0:
        raise ValueError("the follow window must be positive")
    events = decoded_events(spark, tables_dir)
    trigger = EventKind("trigger", trigger_event, trigger_code)
    counts = follow.follow_counts(events, (trigger,), EventKind("outcome", outcome_event), within_s,
                                  names={"trigger": "followed"})
    accounts = events.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    return accounts.join(counts, KEY, "left").select(
        KEY, F.coalesce(F.col("followed"), F.lit(0).cast("long")).alias("followed")
    )


# ---------------------------------------------------------------- daily series


def daily_event_series(spark: SparkSession, tables_dir: str, days: int = 28) -> DataFrame:
    """Gap-filled 28-day series per account, ordered by day; stored as ``time_series_table``."""
    out = series.daily_series(decoded_events(spark, tables_dir), days=days)
    return series.order_series(sinks.replace_table(out, "time_series_table", f"{sinks.output_root(spark)}/time_series_table"))


def daily_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and active day, distinct events of the five series kinds (zero when none)."""
    return series.daily_event_counts(decoded_events(spark, tables_dir))


def daily_series_unfilled(spark: SparkSession, tables_dir: str, days: int = 28) -> DataFrame:
    """The 28-day series before gap filling: gap days keep NULL counts."""
    return series.daily_series(decoded_events(spark, tables_dir), days=days, fill="none")


def daily_series_zero_fill(spark: SparkSession, tables_dir: str, days: int = 28) -> DataFrame:
    """The 28-day series with gap days counted as zero."""
    return series.daily_series(decoded_events(spark, tables_dir), days=days, fill="zero")


def daily_series_with_anchor(spark: SparkSession, tables_dir: str, days: int = 28) -> DataFrame:
    """The gap-filled 28-day series ending on, not before, the last active day."""
    return series.daily_series(decoded_events(spark, tables_dir), days=days, include_anchor=True)


def daily_series_wide(spark: SparkSession, tables_dir: str, days: int = 28) -> DataFrame:
    """One row per account with its gap-filled series as ordered 28-element arrays."""
    return series.series_wide(series.daily_series(decoded_events(spark, tables_dir), days=days))


# ---------------------------------------------------------------- combined tables


def account_base_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled analytic rows; stored as ``account_base_table``."""
    out = features.account_base_table(decoded_events(spark, tables_dir), tables.churn_labels(spark, tables_dir))
    return sinks.replace_table(out, "account_base_table", f"{sinks.output_root(spark)}/account_base_table")


# ---------------------------------------------------------------- data quality


def dedupe_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw log without exact re-sent copies."""
    return quality.dedupe_lines(tables.game_log(spark, tables_dir), _tasks(spark, tables_dir))


def duplicate_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seq numbers carried by several raw lines, with how many distinct variants."""
    return quality.duplicate_seqs(tables.game_log(spark, tables_dir))


def raw_log_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each kind of defect in the raw log lines."""
    return quality.raw_log_quality_report(tables.game_log(spark, tables_dir), tables.log_types(spark, tables_dir))


def quarantine_bad_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line with its first failing check; clean and set-aside lines stored apart.

    One pass tags each line; the tagged lines are written once, partitioned by
    outcome (clean or quarantined), so no line is lost or written twice.
    """
    tagged = quality.quarantine_reasons(tables.game_log(spark, tables_dir), tables.log_types(spark, tables_dir))
    root = sinks.output_root(spark)
    path = f"{root}/validated_log_lines"
    out = tagged.withColumn("line_set", F.when(F.col("reason").isNull(), "clean").otherwise("quarantined"))
    # A task keeps a file open for each outcome instead of sorting its lines by it.
    with sinks.session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "2"}):
        out.write.mode("overwrite").partitionBy("line_set").parquet(path)
    for line_set in ("clean", "quarantined"):  # tables over the two written partitions, not copies
        name = f"{line_set}_log_lines"
        kept = tagged.drop("reason") if line_set == "clean" else tagged
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=f"{path}/line_set={line_set}", source="parquet", schema=kept.schema)
    return spark.read.schema(tagged.schema).parquet(path).select(*tagged.columns)


def unknown_log_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw event-type ids without a dictionary entry, with their line counts."""
    return quality.unknown_log_ids(tables.game_log(spark, tables_dir), tables.log_types(spark, tables_dir))


def undecoded_detail_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(category, raw code) pairs the code dictionary cannot resolve."""
    return quality.undecoded_detail_codes(consolidated(spark, tables_dir))


def decoded_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and accounts per decoded event name and outcome, to audit decoding."""
    return quality.decoded_outcome_counts(consolidated(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines logged more than an hour behind their account's earlier-seq lines."""
    return quality.late_arrivals(tables.game_log(spark, tables_dir))


def conflicting_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose label lines disagree."""
    return quality.conflicting_labels(tables.churn_labels(spark, tables_dir))


def label_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label lines reconciled with log accounts: missing, extra, repeated, conflicting."""
    return quality.label_coverage_report(tables.game_log(spark, tables_dir), tables.churn_labels(spark, tables_dir))


def dictionary_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated event-type ids and missing or unused code categories."""
    return quality.dictionary_consistency(tables.log_types(spark, tables_dir), tables.log_codes(spark, tables_dir))


# ---------------------------------------------------------------- tilt analyses


def trigger_exit_pairs(spark: SparkSession, tables_dir: str, within_s: float = 10) -> DataFrame:
    """Every setback paired with an exit of the same account within the window, for audit."""
    return follow.trigger_outcome_pairs(decoded_events(spark, tables_dir), SETBACKS, EXIT, within_s)


def exit_latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exits per setback kind by whole seconds back to the latest setback, up to a minute."""
    return follow.exit_latency_histogram(decoded_events(spark, tables_dir))


def tilt_share_of_exits(spark: SparkSession, tables_dir: str, within_s: float = 10) -> DataFrame:
    """Per account with exits: exits, exits following any setback, and their share."""
    events = decoded_events(spark, tables_dir)
    exits = (
        events.where(F.col(KEY).isNotNull() & F.col("seq").isNotNull() & EXIT.predicate())
        .select(KEY, "seq")
        .distinct()
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("exits"))
    )
    tilted = follow.qualifying_outcomes(events, SETBACKS, EXIT, within_s).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("tilt_exits")
    )
    out = exits.join(tilted, KEY, "left")
    out = out.withColumn("tilt_exits", F.coalesce(F.col("tilt_exits"), F.lit(0).cast("long")))
    return out.select(KEY, "exits", "tilt_exits", (F.col("tilt_exits") / F.col("exits")).alias("tilt_share"))


def churn_rate_by_tilt_level(spark: SparkSession, tables_dir: str, within_s: float = 10) -> DataFrame:
    """Churn rate of labelled rows grouped into tilt levels 0, 1, 2-4 and 5+."""
    events = decoded_events(spark, tables_dir)
    table = features.churn_feature_table(events, tables.churn_labels(spark, tables_dir), within_s)
    return features.churn_rate_by_tilt_level(table)


def daily_tilt_exit_counts(spark: SparkSession, tables_dir: str, within_s: float = 10) -> DataFrame:
    """Per account and UTC day of the exit: qualifying exits of each setback kind."""
    events = decoded_events(spark, tables_dir)
    gaps = follow.latest_trigger_gaps(events, SETBACKS, EXIT, within_s)
    flags = [F.max(F.col(f"gap_{k.name}_us").isNotNull().cast("int")).alias(k.name) for k in SETBACKS]
    per_exit = gaps.where(F.col("seq").isNotNull()).groupBy(KEY, "event_date", "seq").agg(*flags)
    cols = {"die": "die_tilt", "broke_item": "broke_item_tilt", "lost_duel_pc": "lost_duel_pc_tilt",
            "lost_duel_team": "lost_duel_team_tilt"}
    per_day = per_exit.groupBy(KEY, F.col("event_date").alias("date")).agg(
        *[F.sum(k.name).cast("long").alias(cols[k.name]) for k in SETBACKS]
    )
    any_tilt = sum((F.col(c) for c in cols.values()), F.lit(0))
    return per_day.where(any_tilt > 0)


def follow_counts_window_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tilt counts per account at 10, 60, 300 and 3600 s, zeros for accounts without tilt."""
    events = decoded_events(spark, tables_dir)
    windows = (10, 60, 300, 3600)
    counts = follow.window_sweep(events, windows, names=dict(TILT_COLUMNS))
    accounts = events.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    grid = accounts.select(KEY, F.explode(F.array(*[F.lit(w) for w in windows])).alias("window_s"))
    out = grid.join(counts, [KEY, "window_s"], "left")
    return out.select(
        KEY, "window_s", *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in TILT_COLUMNS.values()]
    )


def exit_rate_by_event(spark: SparkSession, tables_dir: str, within_s: float = 10) -> DataFrame:
    """Per event name and outcome, how often an exit follows within the window, compared with events overall."""
    return follow.exit_rates(decoded_events(spark, tables_dir), within_s=within_s)


def frequent_session_paths(spark: SparkSession, tables_dir: str, within_s: float = 10) -> DataFrame:
    """Sequences of events within a minute after which players often quit, with how often they do."""
    return paths.frequent_paths(decoded_events(spark, tables_dir), lambda rows, name: _stored(rows, f"session_paths/{name}"), within_s=within_s)


# ---------------------------------------------------------------- sessions


def account_sessions(spark: SparkSession, tables_dir: str, gap_minutes: float = 30) -> DataFrame:
    """Play sessions per account, split by more than 30 minutes of silence."""
    return sessions.account_sessions(decoded_events(spark, tables_dir), gap_minutes, tasks=_tasks(spark, tables_dir))


def session_stats_per_account(spark: SparkSession, tables_dir: str, gap_minutes: float = 30) -> DataFrame:
    """Per account: number of sessions and their total, mean and longest minutes."""
    return sessions.session_stats(account_sessions(spark, tables_dir, gap_minutes))


def session_tilt_exits(spark: SparkSession, tables_dir: str, within_s: float = 10) -> DataFrame:
    """Per session, its length, its tilt exits of each kind and whether it ended with one."""
    return sessions.session_tilt_exits(decoded_events(spark, tables_dir), within_s, tasks=_tasks(spark, tables_dir))


# ---------------------------------------------------------------- approximate aggregates


def approx_daily_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active accounts per UTC day (HyperLogLog)."""
    return approx.approx_daily_active_accounts(decoded_events(spark, tables_dir))


def approx_accounts_per_event_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct accounts per event name (HyperLogLog)."""
    return approx.approx_accounts_per_event_type(decoded_events(spark, tables_dir))


def approx_session_length_quantiles(spark: SparkSession, tables_dir: str, gap_minutes: float = 30) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session minutes, with the session count."""
    lengths = sessions.session_minutes(account_sessions(spark, tables_dir, gap_minutes))
    q = approx.quantiles(lengths, "minutes", (0.5, 0.9, 0.99), count_name="sessions")
    return q.select("p", F.col("value").alias("minutes"), "sessions")


def approx_frequent_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts holding at least 1% of decoded events (likely bots), with their shares."""
    return approx.heavy_accounts(decoded_events(spark, tables_dir), 0.01)


def approx_active_days_quantiles_by_label(spark: SparkSession, tables_dir: str, within_s: float = 10) -> DataFrame:
    """Quartiles of active days among churned and retained labelled accounts."""
    events = decoded_events(spark, tables_dir)
    table = features.churn_feature_table(events, tables.churn_labels(spark, tables_dir), within_s)
    flag = F.trim(F.col("churn_yn"))
    population = table.where(flag.isin("0", "1")).select(KEY, flag.alias("churn_yn")).distinct()
    freq = activity.activity_frequency(events.where(F.col(KEY).isNotNull()))
    rows = population.join(freq, KEY, "left").select(
        "churn_yn", F.coalesce(F.col("frequency_days"), F.lit(0).cast("long")).alias("frequency_days")
    )
    q = approx.nearest_quantiles(rows, "frequency_days", (0.25, 0.5, 0.75), group="churn_yn", count_name="accounts")
    return q.select("churn_yn", "p", F.col("value").alias("days"), "accounts")


# ---------------------------------------------------------------- landing deliveries


def ingest_landing_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpack event archives of the landing folder into one event-line table, stored by shard.

    The landing files are only read. The lines are written as Parquet
    partitioned by shard (overwriting, so a rerun yields the same table) and
    returned read back.
    """
    lines = landing.read_event_shards(tables.landing_files(spark, tables_dir))
    path = f"{sinks.output_root(spark)}/landing_events"
    lines.write.mode("overwrite").partitionBy("shard").parquet(path)
    return spark.read.schema(landing.SHARD_SCHEMA).parquet(path).select(*landing.SHARD_SCHEMA.names)


def ingest_landing_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label lines from the non-event archives; stored as the ``landing_labels`` table."""
    labels = landing.read_delivered_labels(tables.landing_files(spark, tables_dir))
    return sinks.replace_table(labels, "landing_labels", f"{sinks.output_root(spark)}/landing_labels")


def shard_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member of the event archives: read, rejected or with a deviating header, and its lines."""
    return landing.shard_report(tables.landing_files(spark, tables_dir))


def landing_churn_features(spark: SparkSession, tables_dir: str, within_s: float = 10) -> DataFrame:
    """The churn feature table of a new delivery, from its archives to labelled rows.

    Stores the delivery's consolidated events and replaces its feature table.
    """
    root = sinks.output_root(spark)
    files = tables.landing_files(spark, tables_dir)
    raw = landing.read_event_shards(files).drop("shard")
    decoded = consolidate(raw, tables.log_types(spark, tables_dir), tables.log_codes(spark, tables_dir))
    sinks.write_parquet_capped(decoded, f"{root}/landing_consolidated_events")
    events = with_event_time(spark.read.parquet(f"{root}/landing_consolidated_events"))
    labels = landing.read_delivered_labels(files)
    out = features.churn_feature_table(events, labels, within_s)
    return sinks.replace_table(out, "landing_tilt_agg", f"{root}/landing_tilt_agg")


# ---------------------------------------------------------------- stored tables


def churn_dataset_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the consolidated table and the three feature tables; one row count per table."""
    return store.refresh_churn_dataset(
        consolidated(spark, tables_dir), tables.churn_labels(spark, tables_dir), sinks.output_root(spark)
    )


def event_store_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated events stored partitioned by UTC day; rows per stored partition."""
    return store.write_event_store(consolidated(spark, tables_dir), f"{sinks.output_root(spark)}/events_by_day")


def incremental_event_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the main log and the landing delivery into the consolidated table, which has one row for each seq.

    A delivered copy of a seq replaces the main log's. Each folder of inputs has a
    merged table of its own, which lasts from run to run and keeps every delivery that it was given.
    """
    root = f"{sinks.output_root(spark)}/merged_events/{zlib.crc32(tables_dir.encode()):08x}"
    table, aside = f"{root}/table", f"{root}/set_aside"
    lt, lc = tables.log_types(spark, tables_dir), tables.log_codes(spark, tables_dir)
    log = tables.game_log(spark, tables_dir)
    store.merge_by_seq(consolidate(log, lt, lc), 0, table, aside, "game_log", tasks_for(log))
    files = tables.landing_files(spark, tables_dir)
    name = files.agg(F.hex(F.bit_xor(F.xxhash64("path", "length")))).first()[0]
    raw = _stored(landing.read_event_shards(files).drop("shard"), f"delivery_{name}")
    store.merge_by_seq(consolidate(raw, lt, lc), 1, table, aside, f"delivery-{name}")
    return store.read_merged(spark, table)


def backfill_codes(spark: SparkSession, tables_dir: str, codes_csv: str, folder: str) -> DataFrame:
    """Bring the consolidated events stored under ``folder`` up to date with a delivered code dictionary.

    The events are decoded and stored first if the folder has none yet. Returns the stored table.
    """
    table = VersionedTable(spark, folder, store.CONSOLIDATED_SCHEMA)
    if not table.version():
        table.append(consolidated(spark, tables_dir), sinks.MAX_ROWS_PER_FILE)
    store.adopt_codes(table, read_log_codes(spark, codes_csv))
    return table.read()


# ---------------------------------------------------------------- survival and models


def _labelled_features(spark: SparkSession, tables_dir: str, within_s: float = 10) -> DataFrame:
    events = decoded_events(spark, tables_dir)
    return features.churn_feature_table(events, tables.churn_labels(spark, tables_dir), within_s)


def _stored(table: DataFrame, name: str) -> DataFrame:
    """An account table written once, so that each step of fitting and scoring reads it and not the log."""
    spark = table.sparkSession
    path = f"{sinks.output_root(spark)}/model_inputs/{name}"
    table.write.mode("overwrite").parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def kaplan_meier_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kaplan-Meier curve over survival days of labelled accounts, churn as the event."""
    obs = survival.survival_observations(_labelled_features(spark, tables_dir))
    obs = obs.select(KEY, "churn_yn", "survival_time", "time", "event").distinct()
    return survival.kaplan_meier(obs)


def cox_tilt_hazard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cox proportional-hazards coefficients of churn on tilt exits and log activity."""
    table = _stored(_labelled_features(spark, tables_dir), "tilt_hazard")
    tilt = sum((F.col(c) for c in TILT_COLUMNS.values()), F.lit(0))
    obs = (
        survival.survival_observations(table)
        .select(KEY, "churn_yn", "survival_time", "time", "event", tilt.cast("double").alias("tilt"),
                F.log1p(F.col("activity_count").cast("double")).alias("log_activity"))
        .distinct()
    )
    coefs = survival.cox_ph(obs, ["tilt", "log_activity"])
    rows = [(name, coef, float(np.exp(coef))) for name, coef in coefs]
    return spark.createDataFrame(rows, "covariate string, coef double, hazard_ratio double")


def time_varying_tilt_hazard(
    spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2017, 1, 9), last: dt.date = dt.date(2017, 2, 26), within_s: float = 10
) -> DataFrame:
    """How recent tilt exits and activity of panel accounts change the risk that a day is their last."""
    log = tables.read_table(spark, tables_dir, "panel_log")
    decoded = consolidate(log, tables.log_types(spark, tables_dir), tables.log_codes(spark, tables_dir))
    events = with_event_time(decoded)
    gaps = follow.latest_trigger_gaps(events, SETBACKS, EXIT, within_s)
    tilt_exits = gaps.where(F.coalesce(*[f"gap_{k.name}_us" for k in SETBACKS]).isNotNull())
    obs = _stored(survival.quit_observations(events, tilt_exits, first, last), "quit_observations")
    total = obs.agg(F.count("*").alias("n"), F.coalesce(F.sum("event"), F.lit(0)).cast("long").alias("quits")).first()
    names = ("tilt", "log_activity")
    found = survival.cox_by_day(obs, names) or [(None, None)] * len(names)
    rows = [(name, coef, None if coef is None else float(np.exp(coef)), error, total.n, total.quits) for name, (coef, error) in zip(names, found)]
    return spark.createDataFrame(rows, "covariate string, coef double, hazard_ratio double, std_error double, observations bigint, quits bigint")


def _base_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    labels = tables.churn_labels(spark, tables_dir)
    return _stored(features.account_base_table(decoded_events(spark, tables_dir), labels), name)


def churn_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn probability per labelled account from a model trained on non-holdout accounts; model stored."""
    return models.churn_classifier(_base_table(spark, tables_dir, "churn_classifier"), f"{sinks.output_root(spark)}/churn_model")


def churn_classifier_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good the churn model is on accounts of the panel that it has not seen: ranking, log-loss, calibration."""
    log = tables.read_table(spark, tables_dir, "panel_log")
    decoded = consolidate(log, tables.log_types(spark, tables_dir), tables.log_codes(spark, tables_dir))
    base = features.account_base_table(with_event_time(decoded), tables.read_table(spark, tables_dir, "panel_labels"))
    return models.churn_evaluation(_stored(base, "churn_evaluation"))


def churn_backtest_dataset(
    spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2017, 1, 30), cutoffs: int = 5
) -> DataFrame:
    """Churn training rows from the log alone, at weekly cutoffs from ``first`` on."""
    dates = [first + dt.timedelta(weeks=n) for n in range(cutoffs)]
    return backtest.churn_backtest(decoded_events(spark, tables_dir), dates, tasks=_tasks(spark, tables_dir))


def survival_time_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted survival days per labelled account from a model trained on non-holdout accounts."""
    return models.survival_days_regression(_base_table(spark, tables_dir, "survival_days"))


def player_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behavioural segments of all accounts from activity and tilt features."""
    feats = features.account_features(decoded_events(spark, tables_dir))
    return models.player_segments(_stored(feats, "player_segments"))


def stratified_account_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A repeatable 10% Bernoulli sample of (account, churn flag) pairs within each churn stratum."""
    pairs = _labelled_features(spark, tables_dir).select(KEY, "churn_yn").distinct()
    return models.stratified_sample(pairs, fraction, seed)


def _delivery_features(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Account features of the landing delivery, which is unpacked once."""
    lt, lc = tables.log_types(spark, tables_dir), tables.log_codes(spark, tables_dir)
    raw = landing.read_event_shards(tables.landing_files(spark, tables_dir)).drop("shard")
    events = with_event_time(_stored(consolidate(raw, lt, lc), f"{name}_events"))
    return features.account_features(events)


def churn_risk_scoring_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the accounts of the landing delivery with a churn model trained on the main log."""
    model = models.fit_churn_model(models.churn_training_rows(_base_table(spark, tables_dir, "risk_scoring")))
    delivery = models.model_features(_delivery_features(spark, tables_dir, "risk_scoring"))
    return models.churn_probability(model, delivery).select(KEY, "churn_probability")


def delivery_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the model features of a delivery's accounts have moved from those of the main log."""
    main = _stored(features.account_features(decoded_events(spark, tables_dir)), "drift_main")
    delivery = _stored(_delivery_features(spark, tables_dir, "drift"), "drift_delivery")
    return distributions.feature_drift(main, delivery, models.FEATURE_COLUMNS)
