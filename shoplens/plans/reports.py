"""Batch jobs behind the dashboard: headline tiles and hourly series for a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.timekeys import previous_day
from shoplens.operators import activity, reports
from shoplens.plans.common import DEFAULT_DAY, launch_rows
from shoplens.plans.orders import orders
from shoplens.sources.versioned import read_versions, reduce_earliest


def device_firsts(spark: SparkSession, tables_dir: str, index_path: str | None = None) -> DataFrame:
    """Day and hour of each device's first launch ever: from a stored new-device index when one is
    given (as kept by the new-device stream), else recomputed from the whole log."""
    if index_path is None:
        return activity.device_first_hours(launch_rows(spark, tables_dir))
    rows = read_versions(spark, index_path, "log_date")
    return reduce_earliest(rows, ["mid"], ["ts", "msg_id"], activity.NEW_DEVICE_COLUMNS)


def hourly_series(spark: SparkSession, tables_dir: str, metric: str, days: list[str],
                  index_path: str | None = None) -> DataFrame:
    """``(day, hour, value)`` of one metric for the given days.

    ``dau`` reads only the logs received on those days; ``new_mid`` needs each
    device's first launch ever, from a stored index or the whole log;
    ``order_amount`` reads the change feed.
    """
    reports.check_metric(metric)
    if metric == "dau":
        dau = activity.daily_first_hours(launch_rows(spark, tables_dir, days))
        return reports.hourly_values(dau, "log_date", "log_hour", None)
    if metric == "new_mid":
        firsts = device_firsts(spark, tables_dir, index_path).where(F.col("log_date").isin(days))
        return reports.hourly_values(firsts, "log_date", "log_hour", None)
    facts = orders(spark, tables_dir).where(F.col("create_date").isin(days))
    return reports.hourly_values(facts, "create_date", "create_hour", "total_amount")


def realtime_hours(spark: SparkSession, tables_dir: str, metric: str = "dau",
                   day: str = DEFAULT_DAY, index_path: str | None = None) -> DataFrame:
    """Hourly values of ``metric`` on ``day`` and the day before; hours with neither absent."""
    yesterday = previous_day(day)
    series = hourly_series(spark, tables_dir, metric, [day, yesterday], index_path)
    return reports.today_vs_yesterday(series, day, yesterday)


def realtime_hours_filled(spark: SparkSession, tables_dir: str, metric: str = "dau",
                          day: str = DEFAULT_DAY) -> DataFrame:
    """The hourly series aligned to all 24 hours, zeros in the gaps, for charting."""
    return reports.fill_hours(spark, realtime_hours(spark, tables_dir, metric, day))


def hour_map(spark: SparkSession, tables_dir: str, metric: str = "dau",
             day: str = DEFAULT_DAY) -> DataFrame:
    """The hourly series folded into two maps from hour to value."""
    return reports.hour_maps(realtime_hours(spark, tables_dir, metric, day))


def realtime_total(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                   index_path: str | None = None) -> DataFrame:
    """The three headline tiles of ``day``: active devices, new devices, revenue."""
    launches = launch_rows(spark, tables_dir, [day])
    dau = launches.agg(F.count_distinct("mid").alias("value"))
    firsts = device_firsts(spark, tables_dir, index_path)
    new_mid = firsts.where(F.col("log_date") == F.lit(day)).agg(F.count(F.lit(1)).alias("value"))
    revenue = orders(spark, tables_dir).where(F.col("create_date") == F.lit(day)).agg(
        F.sum("total_amount").alias("value"))
    return reports.tiles(dau, new_mid, revenue)
