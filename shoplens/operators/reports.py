"""Dashboard reports: headline tiles and today-versus-yesterday hourly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

METRICS = ("dau", "new_mid", "order_amount")

# Dashboard tiles: (position, id, display name).  The names are the labels the
# dashboard shows: daily actives, new users, new revenue.
TILES = [
    (1, "dau", "新增日活"),
    (2, "new_mid", "新增用户"),
    (3, "order_amount", "新增交易额"),
]


def check_metric(metric: str) -> str:
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {', '.join(METRICS)}")
    return metric


def hourly_values(rows: DataFrame, day_col: str, hour_col: str, value: str | None) -> DataFrame:
    """``(day, hour, value)``: a count of rows, or a sum of ``value``, per day and hour."""
    agg = F.count(F.lit(1)) if value is None else F.sum(value)
    return rows.groupBy(F.col(day_col).alias("day"), F.col(hour_col).alias("hour")).agg(
        agg.cast("double").alias("value"))


def today_vs_yesterday(series: DataFrame, today: str, yesterday: str) -> DataFrame:
    """One row per hour with a value on either day: ``(hour, today, yesterday)``."""
    return (series.where(F.col("day").isin(today, yesterday))
            .groupBy("hour")
            .agg(F.sum(F.when(F.col("day") == F.lit(today), F.col("value"))).alias("today"),
                 F.sum(F.when(F.col("day") == F.lit(yesterday), F.col("value"))).alias("yesterday")))


def fill_hours(spark: SparkSession, hours: DataFrame) -> DataFrame:
    """All 24 hours ``00``-``23``, with 0 where an hour has no value or a null one."""
    clock = spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))
    joined = clock.join(hours, "hour", "left")
    return joined.select(
        "hour",
        F.coalesce(F.col("today"), F.lit(0.0)).alias("today"),
        F.coalesce(F.col("yesterday"), F.lit(0.0)).alias("yesterday"),
    ).orderBy("hour")


def hour_maps(hours: DataFrame) -> DataFrame:
    """One row of two maps from ``HH`` to value; empty maps for days without values."""
    def fold(col: str):
        entries = F.collect_list(F.when(F.col(col).isNotNull(), F.struct("hour", col)))
        return F.map_from_entries(F.sort_array(entries)).alias(col)
    return hours.agg(fold("today"), fold("yesterday"))


def tiles(dau: DataFrame, new_mid: DataFrame, revenue: DataFrame) -> DataFrame:
    """The three headline tiles from one-row aggregates ``value`` of each metric."""
    parts = {"dau": dau, "new_mid": new_mid, "order_amount": revenue}
    out = None
    for position, tile_id, name in TILES:
        row = parts[tile_id].select(
            F.lit(position).cast("int").alias("position"), F.lit(tile_id).alias("id"),
            F.lit(name).alias("name"), F.col("value").cast("double").alias("value"))
        out = row if out is None else out.unionByName(row)
    return out
