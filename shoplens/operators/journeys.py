"""How devices, accounts, products and orders move on over time.

Inputs are parsed logs, launch and action records, alert documents and the
change feed.  Reductions aggregate partially before each shuffle, so one
device, product or account with much of the traffic reaches the next task as
a few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.applog import is_action, is_launch, is_usable
from shoplens.functions.rowimage import datetime_utc, image_value, parse_decimal
from shoplens.operators.changefeed import SHOP_DB, explode_images, row_changes
from shoplens.session import checkpointed

SESSION_GAP_MINUTES = 30
# The funnel's steps and the action each counts.
FUNNEL_EVENTS = {"claimed": "coupon", "clicked": "clickItem", "carted": "addCart"}
# Order states with a time of their own, by status code.
STATUS_TIMES = {"paid_at": "1002", "shipped_at": "1004", "cancelled_at": "1003"}


def device_retention(launch_rows: DataFrame) -> DataFrame:
    """Share of each day's new devices that launch again 0, 1, 2, ... days later, without gaps.

    The counts per pair of days are checkpointed: they are few, and the last
    day of the log is read from them.
    """
    active = launch_rows.groupBy("mid").agg(F.collect_set("log_date").alias("days"))
    visits = active.select(F.array_min("days").alias("cohort_date"), F.explode("days").alias("day"))
    returned = checkpointed(
        visits.select("cohort_date", F.date_diff(F.col("day").cast("date"), F.col("cohort_date").cast("date")).alias("day_n"))
        .groupBy("cohort_date", "day_n").agg(F.count(F.lit(1)).alias("returned")))
    last = returned.select(F.max(F.date_add(F.col("cohort_date").cast("date"), F.col("day_n")))).scalar()
    grid = returned.where("day_n = 0").select(
        "cohort_date", F.col("returned").alias("cohort"),
        F.explode(F.sequence(F.lit(0), F.date_diff(last, F.col("cohort_date").cast("date")))).alias("day_n"))
    count = F.coalesce("returned", F.lit(0).cast("bigint"))
    return grid.join(returned, ["cohort_date", "day_n"], "left").select(
        "cohort_date", "day_n", "cohort", count.alias("returned"), (count / F.col("cohort")).alias("rate"))


def device_sessions(parsed: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Each device's visits: a row at least ``gap_minutes`` after the one before starts a new one.

    Rows in one time slot as long as the gap always share a session, so each
    device is first reduced to one row per slot; only those are put in order.
    A busy device thus has a bounded number of rows a day to sort.
    """
    gap = gap_minutes * 60 * 1_000_000
    at = F.unix_micros("received_at")

    def page(name: str) -> Column:
        return F.when(is_action() & F.col(name).isNotNull(), F.struct("received_at", "msg_id", name))

    slots = (parsed.where(is_usable())
             .groupBy("mid", F.floor(at / F.lit(gap)).alias("slot"))
             .agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"),
                  F.count_if(is_launch()).alias("launches"), F.count(F.lit(1)).alias("logs"),
                  F.min(page("pgid")).alias("entry"), F.max(page("npgid")).alias("exit")))
    in_order = Window.partitionBy("mid").orderBy("slot")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    numbered = (slots.withColumn("starts", F.coalesce(silence >= F.lit(gap), F.lit(True)).cast("bigint"))
                .withColumn("session", F.sum("starts").over(in_order)))
    return numbered.groupBy("mid", "session").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"),
        F.sum("launches").alias("launches"), (F.sum("logs") - F.sum("launches")).alias("actions"),
        F.min("entry").getField("pgid").alias("entry_page"),
        F.max("exit").getField("npgid").alias("exit_page")).drop("session")


def item_funnel(action_rows: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct accounts per day and product that claim, click, cart and buy it.

    Flags are reduced per account first, so no set of accounts is ever held in
    one row.
    """
    def flags(**steps: Column) -> list[Column]:
        return [steps.get(name, F.lit(False)).cast("int").alias(name) for name in [*FUNNEL_EVENTS, "bought"]]

    seen = action_rows.where(F.col("evid").isin(list(FUNNEL_EVENTS.values()))).select(
        F.col("log_date").alias("day"), F.col("itemid").alias("item_id"), "uid",
        *flags(**{step: F.col("evid") == F.lit(evid) for step, evid in FUNNEL_EVENTS.items()}))
    placed = orders.select(F.col("id").alias("order_id"), "create_date", "user_id")
    sold = lines.select("order_id", "sku_id").join(placed, "order_id").select(
        F.col("create_date").alias("day"), F.col("sku_id").alias("item_id"), F.col("user_id").alias("uid"),
        *flags(bought=F.lit(True)))
    steps = [*FUNNEL_EVENTS, "bought"]
    accounts = (seen.unionByName(sold).where(F.col("item_id").isNotNull() & F.col("uid").isNotNull())
                .groupBy("day", "item_id", "uid").agg(*[F.max(s).alias(s) for s in steps]))
    counts = accounts.groupBy("day", "item_id").agg(
        *[F.sum(s).alias(s) for s in steps], F.sum(F.col("clicked") * F.col("bought")).alias("converted"))
    return counts.withColumn("conversion", F.try_divide(F.col("converted").cast("double"), F.col("clicked").cast("double")))


def flagged_account_orders(alert_docs: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders that accounts named in coupon-abuse alerts placed from their first alert on."""
    flagged = (alert_docs.select(F.explode("uids").alias("uid"), "mid", "ts")
               .groupBy("uid", "mid").agg(F.min("ts").alias("ts"), F.count(F.lit(1)).alias("n"))
               .groupBy("uid").agg(F.timestamp_millis(F.min("ts")).alias("first_alert"),
                                   F.sum("n").alias("alerts"), F.count(F.lit(1)).alias("devices")))
    placed = orders.select(F.col("user_id").alias("uid"), datetime_utc(F.col("create_time")).alias("placed_at"), "total_amount")
    later = flagged.alias("f").join(
        placed.alias("o"), (F.col("f.uid") == F.col("o.uid")) & (F.col("o.placed_at") >= F.col("f.first_alert")), "left")
    return later.groupBy("f.uid", "first_alert", "alerts", "devices").agg(
        F.count("placed_at").alias("orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(26,2)").alias("amount"))


def order_lifecycle(changes: DataFrame) -> DataFrame:
    """When each order was created, paid, shipped, cancelled and deleted, and whether the payment fits.

    Redelivered entries can't change an earliest time or a last image; payments
    are summed, so their repeats are removed first.
    """
    deleted = F.col("event_type") == F.lit("DELETE")
    images = explode_images(row_changes(changes, SHOP_DB, "order_info", ["INSERT", "UPDATE", "DELETE"]),
                            F.when(deleted, F.col("before_rows")).otherwise(F.col("after_rows")))
    m = F.map_from_entries(F.col("image"))
    rows = images.select("event_type", "executed_at", "log_file", "log_pos", "row_index",
                         *[image_value(m, c).alias(c) for c in ("id", "order_status", "total_amount")])

    def earliest(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("executed_at")))

    last_image = F.max(F.when(~deleted, F.struct("log_file", "log_pos", "row_index", "total_amount")))
    orders = rows.where(F.col("id") != F.lit("")).groupBy("id").agg(
        earliest(F.col("event_type") == F.lit("INSERT")).alias("created_at"),
        *[earliest(~deleted & (F.col("order_status") == F.lit(code))).alias(name) for name, code in STATUS_TIMES.items()],
        earliest(deleted).alias("deleted_at"),
        parse_decimal(last_image.getField("total_amount")).alias("due")).where(F.col("created_at").isNotNull())

    paid_rows = explode_images(row_changes(changes, SHOP_DB, "payment_info", ["INSERT"]))
    payments = (paid_rows.select("entry_id", "row_index", image_value(m, "order_id").alias("id"),
                                 parse_decimal(image_value(m, "total_amount")).alias("amount"))
                .dropDuplicates(["entry_id", "row_index"])
                .groupBy("id").agg(F.sum("amount").alias("paid"), F.lit(True).alias("has_payment")))
    payment = (F.when(F.col("has_payment").isNull(), F.lit("none"))
               .when(F.col("paid") == F.col("due"), F.lit("matched")).otherwise(F.lit("mismatched")))
    return orders.join(payments, "id", "left").select(
        "id", "created_at", "paid_at", "shipped_at", "cancelled_at", "deleted_at", "due", "paid", payment.alias("payment"))
