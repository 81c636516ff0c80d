"""Batch jobs over the change feed: entries, messages, orders, lines, users and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import activity, changefeed, revenue
from shoplens.plans.common import DEFAULT_DAY
from shoplens.session import new_work_dir
from shoplens.sources import BASE_PROVINCE, DB_CHANGES, USER_INFO, read_table
from shoplens.sources.versioned import FULL, append_version, read_versions, reduce_earliest


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw change-feed table."""
    return read_table(spark, tables_dir, DB_CHANGES)


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid orders (unmasked), one per order id."""
    return changefeed.valid_orders(feed(spark, tables_dir))


def change_entries_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change entry once, numbered in commit order."""
    entries = changefeed.distinct_entries(feed(spark, tables_dir)).select(*changefeed.ENTRY_COLUMNS)
    return changefeed.number_in_commit_order(entries).select(*changefeed.ENTRY_COLUMNS, "seq")


def change_rows_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every changed row of the feed as one flat JSON message (before images for deletes)."""
    return changefeed.change_rows_json(feed(spark, tables_dir))


def order_rejects(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Order inserts that cannot become facts, kept with their reason in a quarantine table."""
    bad = changefeed.order_rejects(feed(spark, tables_dir))
    path = quarantine_path or new_work_dir(spark, "order-quarantine")
    append_version(bad.withColumn("_all", F.lit("all")), path, "_all", FULL)
    current = read_versions(spark, path, "_all")
    cols = ["entry_id", "row_index", "id", "reason"]
    return reduce_earliest(current, ["entry_id", "row_index"], ["id", "reason"], cols)


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-line inserts as typed records, one per line id."""
    return changefeed.order_lines(feed(spark, tables_dir))


def order_phone_mask(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid order's phone masked by value and by position."""
    return changefeed.phone_masks(orders(spark, tables_dir))


def order_status_upsert(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Latest state of every order, merged into a keyed current-order table.

    The table is rewritten as a new full version, so readers switch from the
    old state to the new one at once; deleted orders are absent from it.
    """
    state = changefeed.order_states(feed(spark, tables_dir))
    path = table_path or new_work_dir(spark, "order-state")
    append_version(state.withColumn("_all", F.lit("all")), path, "_all", FULL)
    cols = [*changefeed.ORDER_STATE_COLUMNS, "updated_at"]
    return read_versions(spark, path, "_all").select(*cols)


def user_dim_upsert(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Current state of every user: the snapshot with the feed's user changes applied."""
    users = changefeed.current_users(read_table(spark, tables_dir, USER_INFO), feed(spark, tables_dir))
    path = table_path or new_work_dir(spark, "user-dim")
    append_version(users.withColumn("_all", F.lit("all")), path, "_all", FULL)
    return read_versions(spark, path, "_all").select(*changefeed.USER_COLUMNS)


def gmv_total(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Exact revenue of orders created on ``day``; null when there are none."""
    return revenue.gmv_total(orders(spark, tables_dir), day)


def gmv_by_hour(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Revenue of ``day`` by creation hour."""
    return revenue.gmv_by_hour(orders(spark, tables_dir), day)


def gmv_by_day_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count and exact revenue by creation day and hour."""
    return revenue.gmv_by_day_hour(orders(spark, tables_dir))


def gmv_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's revenue against the calendar day before, as a percentage change."""
    return activity.day_over_day(revenue.gmv_daily(orders(spark, tables_dir)), "create_date", "amount")


def gmv_by_province_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per province and creation day, with province names."""
    return revenue.gmv_by_province_day(orders(spark, tables_dir),
                                       read_table(spark, tables_dir, BASE_PROVINCE))


def order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated order facts with masked phones, one per valid order id."""
    return changefeed.order_facts(orders(spark, tables_dir))
