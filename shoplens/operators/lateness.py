"""How late logs reach their consumer, and what each limit on lateness would lose."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def late_log_loss(logs: DataFrame, batches: DataFrame) -> DataFrame:
    """``limit_min, logs, lost, share`` for every lateness that occurs, in minutes rounded up.

    A log is late by the time from its ``received_at`` to the latest one of all
    earlier batches.  ``lost`` logs are later than the limit, and ``share`` is
    their part of all logs.  Batches are put in order day by day, so no task
    sees more than a day's batches and one figure of every day before.
    """
    fetched = logs.select("msg_id", "received_at").join(batches, "msg_id")
    newest = (fetched.groupBy("batch_at").agg(F.max("received_at").alias("newest"))
              .withColumn("day", F.floor(F.unix_seconds("batch_at") / 86_400)))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    days = newest.groupBy("day").agg(F.max("newest").alias("newest"))
    days = days.select("day", F.max("newest").over(before(Window.orderBy("day"))).alias("days_before"))
    reached = (newest.join(days, "day").withColumn("day_before", F.max("newest").over(before(Window.partitionBy("day").orderBy("batch_at"))))
               .select("batch_at", F.greatest("days_before", "day_before").alias("reached")))
    late_ms = F.greatest(F.lit(0), F.coalesce(F.unix_millis("reached") - F.unix_millis("received_at"), F.lit(0)))
    counts = (fetched.join(reached, "batch_at").groupBy(F.ceil(late_ms / 60_000).alias("limit_min"))
              .agg(F.count("*").alias("logs")))   # one row per minute of lateness
    later, every = before(Window.orderBy(F.desc("limit_min"))), Window.partitionBy()
    return (counts.withColumn("lost", F.coalesce(F.sum("logs").over(later), F.lit(0)))
            .withColumn("share", F.col("lost") / F.sum("logs").over(every)))
