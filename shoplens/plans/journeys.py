"""Batch jobs that follow devices, accounts, products, orders and users over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import accounts, attribution, changefeed, journeys
from shoplens.plans.alerts import coupon_alerts
from shoplens.plans.common import action_rows, launch_rows, parsed_logs
from shoplens.plans.orders import feed, order_lines, orders
from shoplens.session import new_work_dir
from shoplens.sources import USER_INFO, read_table
from shoplens.sources.versioned import FULL, append_version, read_versions


def device_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each day's new devices launch again on each later day."""
    return journeys.device_retention(launch_rows(spark, tables_dir))


def device_sessions(spark: SparkSession, tables_dir: str, gap: int = journeys.SESSION_GAP_MINUTES) -> DataFrame:
    """Each device's visits, split where it is silent for ``gap`` minutes."""
    return journeys.device_sessions(parsed_logs(spark, tables_dir), gap)


def item_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that claim, click, cart and buy each product, per day."""
    return journeys.item_funnel(action_rows(spark, tables_dir), orders(spark, tables_dir), order_lines(spark, tables_dir))


def flagged_account_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What accounts named in coupon-abuse alerts order from their first alert on."""
    return journeys.flagged_account_orders(coupon_alerts(spark, tables_dir), orders(spark, tables_dir))


def order_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's way through payment, shipping, cancellation and deletion."""
    return journeys.order_lifecycle(feed(spark, tables_dir))


def user_history(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Every version of each user with the time it held, written as a table of its own."""
    history = changefeed.user_versions(read_table(spark, tables_dir, USER_INFO), feed(spark, tables_dir))
    path = table_path or new_work_dir(spark, "user-history")
    append_version(history.withColumn("_all", F.lit("all")), path, "_all", FULL)
    return read_versions(spark, path, "_all").select(*history.columns)


def order_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with the app launch that led to it, to split revenue by channel, area and version."""
    return attribution.order_attribution(orders(spark, tables_dir), launch_rows(spark, tables_dir))


def account_records(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Every log, profile and database change under the accounts it concerns, to hand over or erase one account's data."""
    records = accounts.account_records(parsed_logs(spark, tables_dir), read_table(spark, tables_dir, USER_INFO), feed(spark, tables_dir))
    path = table_path or new_work_dir(spark, "account-records")
    accounts.write_account_records(records, path)
    return accounts.read_account_records(spark, path)
