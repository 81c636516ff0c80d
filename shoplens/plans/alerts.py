"""Batch jobs over user actions: window profiles, coupon-abuse alerts and account clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.applog import is_usable
from shoplens.functions.timekeys import day_text, epoch_ms
from shoplens.operators import alerts, graph
from shoplens.plans.common import action_rows, parsed_logs
from shoplens.session import new_work_dir
from shoplens.sources import APP_LOGS, read_table
from shoplens.sources.versioned import FULL, append_version, read_versions, reduce_latest


def device_window_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every device's five-minute windows (sliding by 5 s): accounts, items, trail, click flag."""
    return alerts.window_profiles(action_rows(spark, tables_dir))


def coupon_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device windows meeting the coupon-abuse rule, before the per-minute reduction."""
    return alerts.coupon_windows(action_rows(spark, tables_dir))


def click_blocked_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows with enough coupon accounts that a click kept from alerting."""
    return alerts.click_blocked_windows(action_rows(spark, tables_dir))


def coupon_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert documents over the whole log, one per device and minute."""
    return alerts.alert_documents(action_rows(spark, tables_dir))


def coupon_alert_backfill(spark: SparkSession, tables_dir: str,
                          alerts_path: str | None = None) -> DataFrame:
    """Recompute alert documents over the whole log and replace the stored days they cover.

    Each covered ``alert_date`` gets a new full version, which supersedes what
    the stream stored for that day; rerunning stores the same documents.
    """
    docs = coupon_alerts(spark, tables_dir)
    path = alerts_path or new_work_dir(spark, "coupon-alerts")
    # Windows reach past midnight, so a day's logs also cover alerts of the next.
    received = day_text(epoch_ms(F.col("received_at"))).cast("date")
    covered = (read_table(spark, tables_dir, APP_LOGS).select(received.alias("day")).distinct()
               .select(F.explode(F.array("day", F.date_add("day", 1)).cast("array<string>")).alias("day")))
    append_version(docs.withColumn("_retracted", F.lit(False)), path, "alert_date", FULL,
                   days=[r[0] for r in covered.distinct().collect()])
    return read_alert_store(spark, path)


def read_alert_store(spark: SparkSession, alerts_path: str) -> DataFrame:
    """Stored alert documents: per doc_id the latest written version, without withdrawn ones."""
    latest = reduce_latest(read_versions(spark, alerts_path, "alert_date"), ["doc_id"], [*alerts.ALERT_COLUMNS, "_retracted"])
    return latest.where(~F.col("_retracted")).select(*alerts.ALERT_COLUMNS)


def alert_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert documents and alerted devices per day."""
    return alerts.alert_counts_by_day(coupon_alerts(spark, tables_dir))


def device_day_coupon_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's day: coupon accounts and items, action counts, click flag."""
    return alerts.device_day_profiles(action_rows(spark, tables_dir))


def account_device_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts grouped by the devices they share, directly or through chains.

    Every usable log with an account links that account and its device,
    whatever the log type.  Components of the account-device graph are
    found with :func:`shoplens.operators.graph.connected_components`.
    """
    logs = parsed_logs(spark, tables_dir)
    links = (logs.where(is_usable() & F.col("uid").isNotNull())
             .select("uid", "mid").distinct())
    edges = links.select(F.concat(F.lit("u:"), F.col("uid")).alias("u"),
                         F.concat(F.lit("m:"), F.col("mid")).alias("v"))
    components = graph.connected_components(edges)
    nodes = components.select(
        "component",
        F.when(F.col("node").startswith("u:"), F.substring("node", 3, 1 << 30)).alias("uid"),
        F.when(F.col("node").startswith("m:"), F.substring("node", 3, 1 << 30)).alias("mid"))
    sizes = nodes.groupBy("component").agg(
        F.min("uid").alias("cluster_id"),
        F.count("uid").alias("accounts"),
        F.count("mid").alias("devices"))
    members = nodes.where(F.col("uid").isNotNull()).select("component", "uid")
    return members.join(sizes, "component").select("uid", "cluster_id", "accounts", "devices")
