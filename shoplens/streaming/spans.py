"""Stored counts that answer how many devices were active in any span of hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.spans import devices_by_span, return_gaps
from shoplens.session import new_work_dir
from shoplens.sources import APP_LOGS, stream_table
from shoplens.sources.versioned import FULL, append_version, read_versions
from shoplens.streaming.common import run_until_done, start_batches, stored_or_none
from shoplens.streaming.logs import LaunchTables, active_batches


def refresh_return_gaps(spark: SparkSession, tables: LaunchTables) -> None:
    """Count anew from the stored device sets of all hours, which the hourly stream only adds to."""
    active = stored_or_none(spark, tables.active_set, "log_date")
    if active is not None:
        hours = active.select(F.concat_ws(" ", "log_date", "log_hour").alias("hour"), "mid").distinct()
        gaps = return_gaps(hours).withColumn("log_date", F.substring("hour", 1, 10))
        append_version(gaps, tables.return_gaps, "log_date", FULL)


def read_return_gaps(spark: SparkSession, tables: LaunchTables) -> DataFrame:
    gaps = stored_or_none(spark, tables.return_gaps, "log_date")
    return spark.createDataFrame([], "hour string, next_hour string, devices long") if gaps is None else gaps


def active_devices_by_span_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Distinct active devices of every span of days, from counts kept beside the hourly stream."""
    tables = LaunchTables(root or new_work_dir(spark, "device-spans"))
    run_until_done(start_batches(stream_table(spark, tables_dir, APP_LOGS), active_batches(tables), f"{tables.checkpoint}/active", None))
    refresh_return_gaps(spark, tables)
    return devices_by_span(read_return_gaps(spark, tables))
