"""Streaming jobs over the app-log stream.

Each job is a ``foreachBatch`` over parsed micro-batches that appends to
versioned tables (:mod:`shoplens.sources.versioned`).  Late or out-of-order
logs are never dropped: keyed tables keep the best row per key on read, and
count tables are recomputed for the days a batch touched.  Replaying a batch
or restarting from a checkpoint rewrites identical rows, which the keyed reads
absorb.

The ``*_job(spark, tables_dir)`` functions run a job over the app-log table
until it is consumed and return the resulting table; ``start_*`` functions
start the long-running query on any streaming source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.applog import parse_logs, stamp_ts, topic_of
from shoplens.functions.timekeys import day_text
from shoplens.operators import activity, alerts
from shoplens.session import new_work_dir
from shoplens.sources import APP_LOGS, LOG_BATCHES, read_table, stream_table
from shoplens.plans.alerts import read_alert_store
from shoplens.plans.common import DEFAULT_DAY
from shoplens.sources.versioned import (
    DELTA,
    VERSION,
    append_version,
    compact_days,
    read_earliest_per_key,
    read_versions,
    reduce_earliest,
    reduce_latest,
    table_exists,
)
from shoplens.streaming.common import (
    DEFAULT_TRIGGER,
    day_list,
    improvements,
    read_day_counts,
    run_until_done,
    start_batches,
    stored_or_none,
    write_day_counts,
)


# ---------------------------------------------------------------- ingest

def start_log_ingest(source: DataFrame, out_dir: str, trigger: str | None = DEFAULT_TRIGGER
                     ) -> list[StreamingQuery]:
    """Stamp, route and archive raw logs; quarantine bodies that are not JSON objects.

    Three file-sink queries share the source: topic messages partitioned by
    topic, a JSON-lines archive partitioned by day, and the quarantine.  File
    sinks commit through their own metadata log, so a restarted query neither
    loses nor repeats messages.
    """
    parsed = parse_logs(source)
    stamped = parsed.where(F.col("is_object")).select(
        "msg_id", topic_of(F.col("type")).alias("topic"), "log_date",
        stamp_ts(F.col("value"), F.col("ts")).alias("value"))
    bad = parsed.where(~F.col("is_object")).select(
        "msg_id", F.lit("malformed").alias("reason"), "received_at", "value", "log_date")

    def sink(df: DataFrame, fmt: str, name: str, partition: str) -> StreamingQuery:
        writer = (df.writeStream.format(fmt).partitionBy(partition)
                  .option("path", f"{out_dir}/{name}")
                  .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}"))
        writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(
            processingTime=trigger)
        return writer.start()

    return [
        sink(stamped, "parquet", "topics", "topic"),
        sink(stamped.select("log_date", "value"), "text", "archive", "log_date"),
        sink(bad, "parquet", "quarantine", "log_date"),
    ]


def log_ingest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the whole app-log table; returns the topic messages."""
    out = out_dir or new_work_dir(spark, "log-ingest")
    for query in start_log_ingest(stream_table(spark, tables_dir, APP_LOGS), out, trigger=None):
        run_until_done(query)
    return spark.read.parquet(f"{out}/topics").select("msg_id", "topic", "log_date", "value")


# ---------------------------------------------------------------- daily actives

class LaunchTables:
    """Folders of the launch-derived tables kept by the streaming jobs."""

    def __init__(self, root: str):
        self.root = root
        self.dau = f"{root}/dau"
        self.seen = f"{root}/seen_devices"
        self.rejects = f"{root}/rejects"
        self.dau_hourly = f"{root}/dau_hourly"
        self.active_set = f"{root}/active_set"
        self.active_hourly = f"{root}/active_hourly"
        self.return_gaps = f"{root}/return_gaps"
        self.device_index = f"{root}/device_index"
        self.new_hourly = f"{root}/new_devices_hourly"
        self.events = f"{root}/events"
        self.alerts = f"{root}/alerts"
        self.checkpoint = f"{root}/_checkpoint"


def read_dau(spark: SparkSession, tables: LaunchTables, days: list[str] | None = None) -> DataFrame:
    """The daily-active table, one row per (mid, log_date).

    Compacted days are read as they are; only days with newer per-batch
    versions are reduced, so reading compacted history needs no shuffle.
    """
    return read_earliest_per_key(spark, tables.dau, "log_date", ["mid", "log_date"],
                                 ["ts", "msg_id"], activity.DAU_COLUMNS, days)


def _store_rejects(parsed: DataFrame, tables: LaunchTables, tag: str) -> None:
    bad = activity.rejects(parsed).withColumn("received_date", day_text(F.unix_millis("received_at")))
    append_version(bad, tables.rejects, "received_date", DELTA, tag)


def dau_batches(tables: LaunchTables, hourly: bool = False):
    """``foreachBatch`` function keeping the daily-active table and the seen-device set.

    Only launches that beat the stored first launch of their (mid, day) are
    appended; the join with the stored table is on the day partition, so
    Spark reads only the days in the batch.  With ``hourly``, the hourly
    counts of the touched days are recomputed from the table afterwards.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        tag = f"b{batch_id:012d}"
        parsed = parse_logs(batch)
        # Only launches are kept in memory: whole logs are many times as large as in their file.
        launches = activity.launches(parsed).persist()
        try:
            _store_rejects(parsed, tables, tag)
            batch_days = day_list(launches, "log_date")
            firsts = activity.first_launch(launches)
            better = improvements(firsts, stored_or_none(spark, tables.dau, "log_date", batch_days),
                                  ["mid", "log_date"], ["ts", "msg_id"])
            append_version(better, tables.dau, "log_date", DELTA, tag)
            seen = activity.seen_devices(launches)
            seen_stored = stored_or_none(spark, tables.seen, "log_date", batch_days)
            new_seen = seen if seen_stored is None else activity.drop_seen(seen, seen_stored)
            append_version(new_seen, tables.seen, "log_date", DELTA, tag)
            # All days of the batch: a replay after a crash may find its rows stored, but not counted.
            if hourly and batch_days:
                counts = activity.dau_by_day_hour(read_dau(spark, tables, batch_days))
                write_day_counts(counts, batch_days, tables.dau_hourly, "log_date", tag)
        finally:
            launches.unpersist()
    return process


def start_dau_stream(source: DataFrame, tables: LaunchTables, hourly: bool = False,
                     trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    return start_batches(source, dau_batches(tables, hourly), f"{tables.checkpoint}/dau", trigger)


def dau_stream_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Keep the daily-active table from the app-log stream; returns the table."""
    tables = LaunchTables(root or new_work_dir(spark, "dau-stream"))
    run_until_done(start_dau_stream(stream_table(spark, tables_dir, APP_LOGS), tables, trigger=None))
    return read_dau(spark, tables).drop("msg_id")


def dau_hourly_stream_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Keep live active-device counts by day and hour of first launch."""
    tables = LaunchTables(root or new_work_dir(spark, "dau-hourly-stream"))
    run_until_done(start_dau_stream(stream_table(spark, tables_dir, APP_LOGS), tables,
                                    hourly=True, trigger=None))
    return read_day_counts(spark, tables.dau_hourly, "log_date").select(
        "log_date", "log_hour", "dau")


def compact_dau(spark: SparkSession, tables: LaunchTables, last_closed_day: str) -> list[str]:
    """Rewrite the closed days (up to ``last_closed_day``) of the daily-active table compactly.

    Each closed day becomes one full version holding one row per device; the
    per-batch versions of those days are superseded.
    """
    stored = read_versions(spark, tables.dau, "log_date")
    days = day_list(stored.where(F.col("log_date") <= F.lit(last_closed_day)), "log_date")

    def reduce(rows: DataFrame) -> DataFrame:
        return reduce_earliest(rows.drop(VERSION), ["mid", "log_date"], ["ts", "msg_id"],
                               activity.DAU_COLUMNS)

    compact_days(spark, tables.dau, "log_date", days, reduce)
    return days


def compact_closed_days(spark: SparkSession, tables: LaunchTables, last_closed_day: str) -> None:
    """Compact every launch-derived store up to ``last_closed_day``.

    Daily actives keep the first launch per (mid, day), the seen set one row
    per (day, mid), the event store one row per message, and the alert store
    the newest document per id (retracted ones are dropped).  Readers see the
    same rows before and after.
    """
    compact_dau(spark, tables, last_closed_day)

    def closed(path: str, day_col: str) -> list[str]:
        if not table_exists(spark, path):
            return []
        stored = read_versions(spark, path, day_col)
        return day_list(stored.where(F.col(day_col) <= F.lit(last_closed_day)), day_col)

    compact_days(spark, tables.seen, "log_date", closed(tables.seen, "log_date"),
                 lambda rows: rows.select("log_date", "mid").distinct())
    compact_days(spark, tables.events, "log_date", closed(tables.events, "log_date"),
                 lambda rows: rows.drop(VERSION).dropDuplicates(["msg_id"]))

    def newest_docs(rows: DataFrame) -> DataFrame:
        latest = reduce_latest(rows, ["doc_id"], [*alerts.ALERT_COLUMNS, "_retracted"])
        return latest.where(~F.col("_retracted"))

    compact_days(spark, tables.alerts, "alert_date", closed(tables.alerts, "alert_date"), newest_docs)


def dau_table_compact_job(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                          root: str | None = None) -> DataFrame:
    """Build the daily-active table from the log stream, then compact the days up to ``day``."""
    tables = LaunchTables(root or new_work_dir(spark, "dau-compact"))
    run_until_done(start_dau_stream(stream_table(spark, tables_dir, APP_LOGS), tables, trigger=None))
    compact_dau(spark, tables, day)
    return read_dau(spark, tables).where(F.col("log_date") <= F.lit(day))


# ---------------------------------------------------------------- distinct hourly actives

def active_batches(tables: LaunchTables):
    """``foreachBatch`` function keeping the (day, hour, device) set and its hourly counts."""
    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        tag = f"b{batch_id:012d}"
        keys = (activity.launches(parse_logs(batch)).select("log_date", "log_hour", "mid")
                .distinct().persist())
        days = day_list(keys, "log_date")
        stored = stored_or_none(spark, tables.active_set, "log_date", days)
        fresh = keys if stored is None else keys.join(
            stored.select("log_date", "log_hour", "mid"), ["log_date", "log_hour", "mid"], "left_anti")
        append_version(fresh, tables.active_set, "log_date", DELTA, tag)
        if days:
            rows = read_versions(spark, tables.active_set, "log_date", days=days)
            counts = rows.groupBy("log_date", "log_hour").agg(F.count_distinct("mid").alias("devices"))
            write_day_counts(counts, days, tables.active_hourly, "log_date", tag)
        keys.unpersist()
    return process


def hourly_active_stream_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Keep live counts of distinct devices launching in each hour."""
    tables = LaunchTables(root or new_work_dir(spark, "hourly-active-stream"))
    query = start_batches(stream_table(spark, tables_dir, APP_LOGS), active_batches(tables),
                          f"{tables.checkpoint}/active", None)
    run_until_done(query)
    return read_day_counts(spark, tables.active_hourly, "log_date").select(
        "log_date", "log_hour", "devices")


# ---------------------------------------------------------------- new devices

def _device_firsts(rows: DataFrame) -> DataFrame:
    return reduce_earliest(rows, ["mid"], ["ts", "msg_id"], activity.NEW_DEVICE_COLUMNS)


def new_device_batches(tables: LaunchTables):
    """``foreachBatch`` function keeping the first-launch-ever index and its hourly counts.

    A late launch that is earlier than a device's known first launch moves
    the device; both its old and new days are recounted.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        tag = f"b{batch_id:012d}"
        firsts = activity.new_device_index(activity.launches(parse_logs(batch)))
        stored = stored_or_none(spark, tables.device_index, "log_date")
        better = firsts
        if stored is not None:
            previous = _device_firsts(stored.join(firsts.select("mid"), "mid", "left_semi"))
            better = improvements(firsts, previous, ["mid"], ["ts", "msg_id"])
        append_version(better, tables.device_index, "log_date", DELTA, tag)
        # Every day ever stored for the batch's devices, so that a replay recounts old days too.
        index = read_versions(spark, tables.device_index, "log_date")
        days = day_list(index.join(firsts.select("mid"), "mid", "left_semi"), "log_date")
        if days:
            candidates = index.where(F.col("log_date").isin(days)).select("mid").distinct()
            current = reduce_earliest(index.join(candidates, "mid", "left_semi"), ["mid"],
                                      ["ts", "msg_id"], ["mid", "log_date", "log_hour", "ts", "msg_id"])
            counts = activity.new_devices(current.where(F.col("log_date").isin(days)))
            write_day_counts(counts, days, tables.new_hourly, "log_date", tag)
    return process


def new_devices_stream_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Keep live counts of never-before-seen devices by day and hour of first launch."""
    tables = LaunchTables(root or new_work_dir(spark, "new-devices-stream"))
    query = start_batches(stream_table(spark, tables_dir, APP_LOGS), new_device_batches(tables),
                          f"{tables.checkpoint}/new_devices", None)
    run_until_done(query)
    return read_day_counts(spark, tables.new_hourly, "log_date").select(
        "log_date", "log_hour", "new_devices")


# ---------------------------------------------------------------- coupon alerts

EVENT_COLUMNS = ["msg_id", "mid", "uid", "evid", "itemid", "ts", "log_date"]


def read_alerts(spark: SparkSession, tables: LaunchTables) -> DataFrame:
    """Current alert documents: per doc_id the newest version, retractions removed."""
    return read_alert_store(spark, tables.alerts)


def alert_batches(tables: LaunchTables, min_accounts: int = alerts.MIN_ACCOUNTS, order: str = "ts"):
    """``foreachBatch`` function that keeps alert documents current as events arrive.

    New events are appended to an event store.  Each event can change the
    windows ending in the next five minutes, so the ten-minute blocks of windows
    that it touches are recomputed from the stored events of just those devices
    and time ranges.  A minute that no longer qualifies (a late click) gets a
    retraction, so the stored documents always equal a batch recomputation.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tag = f"b{batch_id:012d}"
        acts = activity.actions(parse_logs(batch)).select(*EVENT_COLUMNS).persist()
        try:
            if acts.isEmpty() and batch.isEmpty():
                return
            _alert_batch(spark, tables, acts, tag, min_accounts, order)
        finally:
            acts.unpersist()
    return process


def _alert_batch(spark: SparkSession, tables: LaunchTables, acts: DataFrame, tag: str,
                 min_accounts: int, order: str) -> None:
    """Store one batch of actions and recompute the alerts of the ten-minute blocks it touches."""
    first = not table_exists(spark, tables.events)
    append_version(acts, tables.events, "log_date", DELTA, tag)
    touched = alerts.in_blocks(acts.select("mid", "ts")).select("mid", "block").distinct()
    # The windows of a block end on its slots and reach back over the sixty before.
    reach = F.array(*[day_text((F.col("block") * alerts.BLOCK_SLOTS + n) * F.lit(alerts.SLOT_MS))
                      for n in (-alerts.WINDOW_SLOTS, alerts.BLOCK_SLOTS - 1)])
    days = day_list(touched.select("block").distinct().select(F.explode(reach).alias("d")), "d")
    # All actions known after the first batch are its own, often a long history: few of its blocks can have alerts.
    events = acts if first else read_versions(spark, tables.events, "log_date", days=days)
    blocks = alerts.blocks_with_accounts(acts, min_accounts) if first else touched
    kept = alerts.alert_documents(events, min_accounts, order, blocks, key="msg_id").withColumn("_retracted", F.lit(False))
    stored_docs = stored_or_none(spark, tables.alerts, "alert_date", days)
    if stored_docs is not None:
        block = F.floor(F.col("ts") / F.lit(alerts.BLOCK_SLOTS * alerts.SLOT_MS))
        kept = kept.persist()
        gone = (stored_docs.where(~F.col("_retracted")).select(*alerts.ALERT_COLUMNS, block.alias("block"))
                .join(touched, ["mid", "block"], "left_semi").join(kept, "doc_id", "left_anti")
                .dropDuplicates(["doc_id"]))
        nothing = F.array().cast("array<string>")
        out = kept.unionByName(gone.drop("block").withColumns(
            {"uids": nothing, "item_ids": nothing, "events": nothing, "_retracted": F.lit(True)}))
    else:
        out = kept
    append_version(out, tables.alerts, "alert_date", DELTA, tag)
    kept.unpersist()


def coupon_alert_stream_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Keep coupon-abuse alert documents from the app-log stream."""
    tables = LaunchTables(root or new_work_dir(spark, "coupon-alert-stream"))
    query = start_batches(stream_table(spark, tables_dir, APP_LOGS), alert_batches(tables),
                          f"{tables.checkpoint}/alerts", None)
    run_until_done(query)
    return read_alerts(spark, tables)


# ---------------------------------------------------------------- wall-clock alerts

def in_arrival_time(logs: DataFrame, batch_at: Column | None = None) -> DataFrame:
    """``logs`` as if each had been received just before the batch that fetched it.

    ``batch_at`` is the time of that batch.  A live stream leaves it out: its
    batches are stamped with the wall clock, which a repeated batch keeps.
    """
    if batch_at is None:
        seconds = alerts.SLOT_MS / 1000
        batch_at = F.timestamp_seconds(F.ceil(F.current_timestamp().cast("double") / seconds) * seconds)
    return logs.withColumn("received_at", batch_at - F.expr("interval 1 millisecond"))


def start_wallclock_alerts(arrived: DataFrame, tables: LaunchTables, trigger: str | None = DEFAULT_TRIGGER,
                           min_accounts: int = alerts.MIN_ACCOUNTS) -> StreamingQuery:
    """Coupon alerts by the time at which logs arrive, whenever they were received.

    Takes logs :func:`in_arrival_time`, whose windows then hold the last sixty
    5-second batches.  A document is stamped with the time of its last batch, and
    its actions are in order of arrival.
    """
    return start_batches(arrived, alert_batches(tables, min_accounts, order="msg_id"),
                         f"{tables.checkpoint}/wallclock", trigger)


def coupon_alert_wallclock_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Coupon alerts as a live job raises them, replayed with the stored times of its batches."""
    tables = LaunchTables(root or new_work_dir(spark, "wallclock-alerts"))
    fetched = stream_table(spark, tables_dir, APP_LOGS).join(read_table(spark, tables_dir, LOG_BATCHES), "msg_id")
    run_until_done(start_wallclock_alerts(in_arrival_time(fetched, F.col("batch_at")), tables, trigger=None))
    return read_alerts(spark, tables)
