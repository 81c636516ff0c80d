"""The app launch that led to each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.rowimage import datetime_utc
from shoplens.functions.timekeys import MS_PER_HOUR

LAUNCH_FIELDS = ["mid", "area", "os", "ch", "vs"]
ORDER_FIELDS = ["id", "user_id", "create_date", "total_amount"]


def order_attribution(orders: DataFrame, launches: DataFrame) -> DataFrame:
    """Each order with its account's latest launch at or before its creation, however long before.

    Launches and orders meet hour by hour, so that a busy account is spread over
    many tasks.  Orders without a launch in their own hour take the last one of
    the account's earlier hours, of which only one per hour is kept.  Of launches
    at the same time, the larger msg_id counts.  Orders without an account, a real
    creation time or a launch have nulls.
    """
    launch = F.struct("ts", "msg_id", *LAUNCH_FIELDS)
    opened = launches.where("uid is not null").select(F.col("uid").alias("account"), F.col("ts").alias("at"), launch.alias("launch"))
    placed = orders.select(F.col("user_id").alias("account"), F.unix_millis(datetime_utc(F.col("create_time"))).alias("at"),
                           F.struct(*ORDER_FIELDS).alias("order"))
    traceable = F.col("account").isNotNull() & F.col("at").isNotNull()
    events = (opened.unionByName(placed.where(traceable), allowMissingColumns=True)
              .withColumn("hour", F.floor(F.col("at") / MS_PER_HOUR)))

    hours = events.groupBy("account", "hour").agg(F.max("launch").alias("launch"), F.count("order").alias("orders"))
    earlier = Window.partitionBy("account").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (hours.withColumn("carried", F.last("launch", ignorenulls=True).over(earlier))
               .where("orders > 0").select("account", "hour", "carried"))
    # At equal times, launches come first, by msg_id.
    so_far = (Window.partitionBy("account", "hour").orderBy("at", F.col("launch.msg_id").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (events.withColumn("own", F.last("launch", ignorenulls=True).over(so_far)).where("order is not null")
             .join(carried, ["account", "hour"]).select("order", F.coalesce("own", "carried").alias("launch")))
    every = found.unionByName(placed.where(~traceable).select("order"), allowMissingColumns=True)
    return every.select("order.*", F.col("launch.msg_id").alias("launch_id"), F.timestamp_millis("launch.ts").alias("launched_at"),
                        *[f"launch.{name}" for name in LAUNCH_FIELDS])
