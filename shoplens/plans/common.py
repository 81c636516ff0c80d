"""Shared loading steps of the batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.applog import parse_logs
from shoplens.functions.timekeys import received_on_days
from shoplens.operators import activity
from shoplens.sources import APP_LOGS, read_table

# Day the dashboard jobs report on when none is given.
DEFAULT_DAY = "2026-02-10"


def parsed_logs(spark: SparkSession, tables_dir: str, days: list[str] | None = None) -> DataFrame:
    """Parsed app logs; with ``days``, only logs received on those UTC days.

    The day filter is a range on ``received_at``, which Parquet statistics use
    to skip row groups before any JSON is parsed.
    """
    raw = read_table(spark, tables_dir, APP_LOGS)
    if days:
        raw = raw.where(received_on_days(F.col("received_at"), days))
    return parse_logs(raw)


def launch_rows(spark: SparkSession, tables_dir: str, days: list[str] | None = None) -> DataFrame:
    return activity.launches(parsed_logs(spark, tables_dir, days))


def action_rows(spark: SparkSession, tables_dir: str, days: list[str] | None = None) -> DataFrame:
    return activity.actions(parsed_logs(spark, tables_dir, days))
