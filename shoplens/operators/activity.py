"""Device activity: launches, the daily-active table and its reports.

Inputs are parsed logs from :func:`shoplens.functions.applog.parse_logs`.
Per-key "earliest row" reductions use ``min(struct(...))`` so Spark
aggregates partially on the map side before the shuffle: a device that sends
a third of all launches still reaches the reducer as one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.applog import ACTION_FIELDS, is_action, is_launch
from shoplens.functions.timekeys import day_text, hour_text

LAUNCH_COLUMNS = ["msg_id", "mid", "uid", "appid", "area", "os", "ch", "type", "vs",
                  "ts", "log_date", "log_hour"]
ACTION_COLUMNS = ["msg_id", *ACTION_FIELDS, "ts", "log_date", "log_hour"]
# Columns of the daily-active table, keyed on (mid, log_date).
DAU_COLUMNS = ["mid", "log_date", "log_hour", "uid", "appid", "area", "os", "ch", "type",
               "vs", "ts", "msg_id"]
# Columns of the new-device index, keyed on mid.
NEW_DEVICE_COLUMNS = ["mid", "log_date", "log_hour", "uid", "appid", "area", "os", "ch",
                      "vs", "ts", "msg_id"]


def launches(parsed: DataFrame) -> DataFrame:
    """Launch records: usable logs of type exactly ``startup``; no deduplication."""
    return parsed.where(is_launch()).select(*LAUNCH_COLUMNS)


def actions(parsed: DataFrame) -> DataFrame:
    """User-action records: usable logs whose type is not exactly ``startup``."""
    return parsed.where(is_action()).select(*ACTION_COLUMNS)


def rejects(parsed: DataFrame) -> DataFrame:
    """Raw logs no job can use, with the reason (``malformed`` or ``no_device``)."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "msg_id", F.col("reject_reason").alias("reason"), "received_at", "value")


def earliest_per_key(rows: DataFrame, keys: list[str], order: list[str],
                     columns: list[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple, with ``columns``.

    ``min`` over a struct compares field by field, so ties in the first order
    column are broken by the next.  The aggregate runs partially per map task.
    """
    rest = [c for c in columns if c not in keys and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    reduced = rows.groupBy(*keys).agg(best)
    return reduced.select(*[F.col(k) for k in keys],
                          *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(*columns)


def first_launch(launch_rows: DataFrame) -> DataFrame:
    """The daily-active table: each device's first launch of each day.

    Smallest ``ts`` wins, ties broken by the smallest ``msg_id``; a repeated
    body never adds a row and arrival order does not matter.
    """
    return earliest_per_key(launch_rows, ["mid", "log_date"], ["ts", "msg_id"], DAU_COLUMNS)


def new_device_index(launch_rows: DataFrame) -> DataFrame:
    """Each device's first launch ever (smallest ``ts``, then ``msg_id``), keyed on mid."""
    return earliest_per_key(launch_rows, ["mid"], ["ts", "msg_id"], NEW_DEVICE_COLUMNS)


def daily_first_hours(launch_rows: DataFrame, tz: str = "UTC") -> DataFrame:
    """Day and hour of each device's first launch of each day, for counting.

    Only the smallest time is kept, a number, so this is a hash aggregate; use
    :func:`first_launch` where the launch itself is needed.
    """
    return launch_rows.groupBy("mid", "log_date").agg(F.min("ts").alias("ts")).select(
        "mid", "log_date", hour_text(F.col("ts"), tz).alias("log_hour"))


def device_first_hours(launch_rows: DataFrame, tz: str = "UTC") -> DataFrame:
    """Day and hour of each device's first launch ever, for counting."""
    return launch_rows.groupBy("mid").agg(F.min("ts").alias("ts")).select(
        "mid", day_text(F.col("ts"), tz).alias("log_date"), hour_text(F.col("ts"), tz).alias("log_hour"))


def seen_devices(launch_rows: DataFrame) -> DataFrame:
    """The per-day set of devices that launched the app."""
    return launch_rows.select("log_date", "mid").distinct()


def drop_seen(launch_rows: DataFrame, seen: DataFrame) -> DataFrame:
    """Launches whose device is not yet in the seen set of the launch's own day."""
    return launch_rows.join(seen.select("log_date", "mid"), ["log_date", "mid"], "left_anti")


def dau_total(dau: DataFrame, day: str) -> DataFrame:
    """Number of active devices on ``day``; 0 for a day without launches."""
    return dau.where(F.col("log_date") == F.lit(day)).agg(F.count(F.lit(1)).alias("dau"))


def dau_by_hour(dau: DataFrame, day: str) -> DataFrame:
    """Active devices of ``day`` by the hour of their first launch; empty hours absent."""
    return (dau.where(F.col("log_date") == F.lit(day))
            .groupBy("log_hour").agg(F.count(F.lit(1)).alias("dau")))


def dau_by_day_hour(dau: DataFrame) -> DataFrame:
    """Active devices by day and hour of first launch."""
    return dau.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("dau"))


def cumulative_dau(by_day_hour: DataFrame) -> DataFrame:
    """Running total of a day's active devices through its hours."""
    w = (Window.partitionBy("log_date").orderBy("log_hour")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return by_day_hour.select("log_date", "log_hour", F.sum("dau").over(w).alias("dau"))


def launch_count(launch_rows: DataFrame) -> DataFrame:
    """Launches per day before deduplication."""
    return launch_rows.groupBy("log_date").agg(F.count(F.lit(1)).alias("launches"))


def hourly_active(launch_rows: DataFrame) -> DataFrame:
    """Distinct devices launching in each hour; a device counts in every hour it launches."""
    return (launch_rows.groupBy("log_date", "log_hour")
            .agg(F.count_distinct("mid").alias("devices")))


def new_devices(index: DataFrame) -> DataFrame:
    """Never-before-seen devices by the day and hour of their first launch."""
    return index.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("new_devices"))


def dau_by_segment(dau: DataFrame) -> DataFrame:
    """Each day's active devices by area, OS, channel and version of the first launch."""
    return (dau.groupBy("log_date", "area", "os", "ch", "vs")
            .agg(F.count(F.lit(1)).alias("dau")))


def day_over_day(daily: DataFrame, day_col: str, value_col: str) -> DataFrame:
    """Each day's value against the calendar day before, as a percentage change.

    ``pct_change`` is null when the day before has no row or a zero value.
    ``daily`` has one row per day, so the self-join is small.
    """
    cur = daily.select(F.col(day_col).alias("day"), F.col(value_col).alias("value"))
    prev = daily.select(
        F.date_add(F.col(day_col).try_cast("date"), 1).cast("string").alias("_next_day"),
        F.col(value_col).alias("_prev"))
    joined = cur.join(prev, cur["day"] == prev["_next_day"], "left")
    pct = F.try_divide((F.col("value") - F.col("_prev")).cast("double") * F.lit(100.0),
                       F.col("_prev").cast("double"))
    pct = F.when(F.col("_prev").isNull() | (F.col("_prev") == 0), F.lit(None)).otherwise(pct)
    return joined.select("day", "value", pct.cast("double").alias("pct_change"))


def launches_unseen_on_day(launch_rows: DataFrame, day: str, before_msg_id: int | Column) -> DataFrame:
    """Launches at or after message ``before_msg_id`` from devices not yet seen on ``day``.

    The seen set holds devices with a launch on ``day`` before that message,
    whatever the new launch's own day: the live deduplication's behaviour.
    ``before_msg_id`` may be a number or a scalar column (a subquery).
    """
    threshold = before_msg_id if isinstance(before_msg_id, Column) else F.lit(before_msg_id)
    seen = (launch_rows
            .where((F.col("log_date") == F.lit(day)) & (F.col("msg_id") < threshold))
            .select("mid").distinct())
    fresh = launch_rows.where(F.col("msg_id") >= threshold)
    return fresh.join(seen, "mid", "left_anti").select("msg_id", "mid", "log_date", "log_hour", "ts")


def approx_distinct(rows: DataFrame, keys: list[str], counted: str, name: str) -> DataFrame:
    """HyperLogLog estimate of distinct ``counted`` values per key.

    Small groups are counted almost exactly and take little memory; the standard
    error of large ones is under 2%.
    """
    return rows.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(counted, 12)).cast("double").alias(name))
