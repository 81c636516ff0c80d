"""Batch jobs over app launches: the daily-active table and its reports.

Every job reads the app-log table under ``tables_dir`` and returns a
DataFrame.  Jobs that maintain a stored table take its path (a fresh folder
under the session's checkpoint root when none is given).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import datetime as _dt

from shoplens.functions.timekeys import day_bounds_ms
from shoplens.operators import activity, lateness
from shoplens.plans.common import DEFAULT_DAY, launch_rows, parsed_logs
from shoplens.session import new_work_dir
from shoplens.sources import APP_LOGS, LOG_BATCHES, read_table
from shoplens.sources.versioned import (
    DELTA,
    FULL,
    append_version,
    read_earliest_per_key,
    read_versions,
    reduce_earliest,
)


def startup_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every launch log as a typed launch record, before deduplication."""
    return launch_rows(spark, tables_dir)


def event_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-launch log as a typed user-action record."""
    return activity.actions(parsed_logs(spark, tables_dir))


def log_rejects(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Logs that no job can use, with the reason; kept in a quarantine table by day."""
    bad = activity.rejects(parsed_logs(spark, tables_dir))
    path = quarantine_path or new_work_dir(spark, "log-quarantine")
    stored = bad.withColumn("received_date", F.to_date(F.col("received_at")).cast("string"))
    append_version(stored, path, "received_date", FULL)
    current = read_versions(spark, path, "received_date")
    return reduce_earliest(current, ["msg_id"], ["reason"], ["msg_id", "reason"])


def first_launch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily-active table rebuilt from the whole log."""
    return activity.first_launch(launch_rows(spark, tables_dir))


def dau_rebuild_day(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                    dau_path: str | None = None, seen_path: str | None = None) -> DataFrame:
    """Recompute one day of the daily-active table and replace that day only.

    Reads just the logs received on ``day`` (late launches included), writes
    the day's partition of the daily-active table and of the seen-device set,
    and returns the stored day.  Running it twice stores the same day.
    """
    launches = launch_rows(spark, tables_dir, [day])
    dau_path = dau_path or new_work_dir(spark, "dau")
    seen_path = seen_path or new_work_dir(spark, "seen-devices")
    append_version(activity.first_launch(launches), dau_path, "log_date", FULL, days=[day])
    append_version(activity.seen_devices(launches), seen_path, "log_date", FULL, days=[day])
    return read_dau_table(spark, dau_path).where(F.col("log_date") == F.lit(day))


def read_dau_table(spark: SparkSession, dau_path: str) -> DataFrame:
    """The stored daily-active table, one row per (mid, log_date)."""
    return read_earliest_per_key(spark, dau_path, "log_date", ["mid", "log_date"],
                                 ["ts", "msg_id"], activity.DAU_COLUMNS)


def dau_total(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Number of devices active on ``day``; reads only that day's logs."""
    return activity.dau_total(activity.daily_first_hours(launch_rows(spark, tables_dir, [day])), day)


def dau_by_hour(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Active devices of ``day`` by the hour of their first launch that day."""
    return activity.dau_by_hour(activity.daily_first_hours(launch_rows(spark, tables_dir, [day])), day)


def dau_by_day_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active devices by day and hour of first launch, over the whole log."""
    return activity.dau_by_day_hour(activity.daily_first_hours(launch_rows(spark, tables_dir)))


def launch_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App launches per day, before any deduplication."""
    return activity.launch_count(launch_rows(spark, tables_dir))


def hourly_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices launching in each hour; a device counts in every hour it launches."""
    return activity.hourly_active(launch_rows(spark, tables_dir))


def cumulative_dau(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of each day's active devices through its hours."""
    return activity.cumulative_dau(dau_by_day_hour(spark, tables_dir))


def new_device_index(spark: SparkSession, tables_dir: str, index_path: str | None = None) -> DataFrame:
    """Each device's first launch ever, upserted into the new-device index keyed on mid.

    The stored index is merged with the log: a device keeps whichever first
    launch is earlier, so rerunning over more data only moves devices earlier.
    """
    fresh = activity.new_device_index(launch_rows(spark, tables_dir))
    path = index_path or new_work_dir(spark, "new-device-index")
    append_version(fresh, path, "log_date", DELTA)
    current = read_versions(spark, path, "log_date")
    return reduce_earliest(current, ["mid"], ["ts", "msg_id"], activity.NEW_DEVICE_COLUMNS)


def new_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices seen for the first time ever, by the day and hour of that launch."""
    return activity.new_devices(activity.device_first_hours(launch_rows(spark, tables_dir)))


def dau_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's active devices against the calendar day before, as a percentage change."""
    daily = activity.daily_first_hours(launch_rows(spark, tables_dir)).groupBy("log_date").agg(
        F.count(F.lit(1)).alias("dau"))
    return activity.day_over_day(daily, "log_date", "dau")


def dau_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's active devices by area, OS, channel and version of their first launch."""
    return activity.dau_by_segment(first_launch(spark, tables_dir))


def seen_device_set(spark: SparkSession, tables_dir: str, seen_path: str | None = None) -> DataFrame:
    """The per-day seen-device set, written partitioned by day so one day reads alone."""
    path = seen_path or new_work_dir(spark, "seen-devices")
    append_version(activity.seen_devices(launch_rows(spark, tables_dir)), path, "log_date", FULL)
    return read_seen_devices(spark, path)


def read_seen_devices(spark: SparkSession, seen_path: str, day: str | None = None) -> DataFrame:
    """The stored seen-device set; with ``day``, only that day's partition is read."""
    current = read_versions(spark, seen_path, "log_date", days=None if day is None else [day])
    return current.select("log_date", "mid").distinct()


def noon_message_id(spark: SparkSession, tables_dir: str, day: str):
    """The first message id received at or after noon UTC of ``day``, as a scalar column."""
    start, _ = day_bounds_ms(day)
    noon = _dt.datetime.fromtimestamp((start + 12 * 3600 * 1000) / 1000, _dt.timezone.utc)
    raw = read_table(spark, tables_dir, APP_LOGS)
    return raw.where(F.col("received_at") >= F.lit(noon)).select(F.min("msg_id")).scalar()


def launches_unseen_on_day(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                           before_msg_id: int | None = None) -> DataFrame:
    """Launches from message ``before_msg_id`` on whose device was not seen on ``day`` before it.

    ``before_msg_id`` defaults to the first message received at noon of ``day``.
    """
    threshold = noon_message_id(spark, tables_dir, day) if before_msg_id is None else before_msg_id
    return activity.launches_unseen_on_day(launch_rows(spark, tables_dir), day, threshold)


def approx_hourly_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct launching devices per hour (about 1% error)."""
    return activity.approx_distinct(launch_rows(spark, tables_dir), ["log_date", "log_hour"],
                                    "mid", "devices_est")


def approx_dau_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct launching devices per day and area."""
    return activity.approx_distinct(launch_rows(spark, tables_dir), ["log_date", "area"],
                                    "mid", "devices_est")


def approx_item_coupon_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct accounts claiming each item's coupon per day."""
    coupons = activity.actions(parsed_logs(spark, tables_dir)).where(
        (F.col("evid") == F.lit("coupon")) & F.col("itemid").isNotNull() & F.col("uid").isNotNull())
    return activity.approx_distinct(coupons, ["log_date", "itemid"], "uid", "accounts_est")


def late_log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What share of all logs each lateness limit of the streaming jobs would lose."""
    return lateness.late_log_loss(read_table(spark, tables_dir, APP_LOGS), read_table(spark, tables_dir, LOG_BATCHES))
