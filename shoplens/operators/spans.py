"""Distinct active devices of any span of hours or days, from counts that add up.

Distinct counts of hours can't be added, because devices come back.  What adds up is
how many devices were active in one hour and next in another.  A device active in a
span is counted once, at its last active hour in it: the one whose next hour lies
behind the span.  The counts are few, whatever the number of devices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def return_gaps(active: DataFrame) -> DataFrame:
    """``hour, next_hour, devices`` from the distinct ``hour, mid`` pairs; ``next_hour`` is null for devices that stayed away."""
    following = F.lead("hour").over(Window.partitionBy("mid").orderBy("hour"))
    return (active.select("hour", following.alias("next_hour"))
            .groupBy("hour", "next_hour").agg(F.count("*").alias("devices")))


def devices_between(gaps: DataFrame, first_hour: str, last_hour: str) -> DataFrame:
    """Distinct devices active from ``first_hour`` to ``last_hour``, both included (``yyyy-MM-dd HH``)."""
    last_seen = F.col("hour").between(first_hour, last_hour) & (F.col("next_hour").isNull() | (F.col("next_hour") > last_hour))
    return gaps.where(last_seen).agg(F.coalesce(F.sum("devices"), F.lit(0)).alias("devices"))


def devices_by_span(gaps: DataFrame) -> DataFrame:
    """Distinct devices of every span between two days with activity: ``from_date, to_date, devices``."""
    days = gaps.agg(F.sort_array(F.collect_set(F.substring("hour", 1, 10))).alias("days"))   # one entry per day
    spans = (days.select("days", F.explode("days").alias("to_date"))
             .select("to_date", F.explode(F.filter("days", lambda day: day <= F.col("to_date"))).alias("from_date")))
    by_day = (gaps.select(F.substring("hour", 1, 10).alias("from_date"), F.substring("next_hour", 1, 10).alias("back"), "devices")
              .where("back is null or back > from_date").groupBy("from_date", "back").agg(F.sum("devices").alias("devices")))
    # How many devices were last seen on from_date by the end of to_date.
    last_seen = (spans.join(by_day, "from_date").where("back is null or back > to_date")
                 .groupBy("from_date", "to_date").agg(F.sum("devices").alias("devices")))
    since = Window.partitionBy("to_date").orderBy(F.desc("from_date"))
    return (spans.join(last_seen, ["from_date", "to_date"], "left")
            .select("from_date", "to_date", F.coalesce(F.sum("devices").over(since), F.lit(0)).alias("devices")))
