"""The live dashboard: active devices, new devices and revenue by local day and hour.

Two streams keep two stored tables, and every figure is read from these alone.
The launch table has each device's first launch of every quarter of an hour.  Days
begin on a quarter in every time zone, so one table serves dashboards in any zone.
Batches only append; readers keep the earliest row per key, so redelivered and late
rows, and batches repeated after a restart, count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.applog import parse_logs
from shoplens.functions.rowimage import datetime_utc
from shoplens.functions.timekeys import MS_PER_MINUTE, day_text, hour_text, previous_day, utc_days
from shoplens.operators import activity, reports
from shoplens.session import new_work_dir
from shoplens.sources import APP_LOGS, DB_CHANGES, stream_table
from shoplens.sources.versioned import DELTA, append_version, reduce_earliest
from shoplens.streaming.common import DEFAULT_TRIGGER, run_until_done, start_batches, stored_or_none
from shoplens.streaming.feed import POSITION, FeedTables, start_order_stream

LOCAL_ZONE = "+08:00"
QUARTER_MS = 15 * MS_PER_MINUTE
LAUNCH_SCHEMA = "mid string, ts long, log_date string"
ORDER_SCHEMA = "id string, create_time string, total_amount decimal(16,2), log_file string, log_pos long, row_index int"


class DashboardTables(FeedTables):
    """Folders of the dashboard's stored tables: the order table and the launch table."""

    def __init__(self, root: str):
        super().__init__(root)
        self.launches = f"{root}/launches"


def launch_batches(tables: DashboardTables):
    """``foreachBatch`` function that appends each device's first launch per quarter of an hour."""
    def process(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            firsts = (activity.launches(parse_logs(batch))
                      .groupBy("mid", "log_date", F.floor(F.col("ts") / QUARTER_MS)).agg(F.min("ts").alias("ts")))
            append_version(firsts.select("mid", "ts", "log_date"), tables.launches, "log_date", DELTA, f"b{batch_id:012d}")
    return process


def start_dashboard(logs: DataFrame, changes: DataFrame, tables: DashboardTables,
                    trigger: str | None = DEFAULT_TRIGGER) -> list[StreamingQuery]:
    """Keep the dashboard's tables from both feeds until the returned queries are stopped."""
    return [start_batches(logs, launch_batches(tables), f"{tables.checkpoint}/launches", trigger),
            start_order_stream(changes, tables, trigger=trigger)]


def _stored(spark: SparkSession, path: str, day_col: str, days: list[str] | None, schema: str) -> DataFrame:
    rows = stored_or_none(spark, path, day_col, days)
    return spark.createDataFrame([], schema) if rows is None else rows


def dashboard_series(spark: SparkSession, tables: DashboardTables, metric: str, tz: str = LOCAL_ZONE,
                     days: list[str] | None = None) -> DataFrame:
    """``day, hour, value`` of one metric in time zone ``tz``, from the stored tables.

    ``days`` are local days; active devices then come from the UTC days that
    these touch alone.  New devices need every device's first launch, and orders
    are stored by the day of their creation text.  Orders whose creation time is
    no real time are left out.
    """
    reports.check_metric(metric)
    day, hour = day_text(F.col("ts"), tz).alias("day"), hour_text(F.col("ts"), tz).alias("hour")
    touched = utc_days(days, tz) if days else None
    if metric == "order_amount":
        rows = _stored(spark, tables.orders, "create_date", touched, ORDER_SCHEMA)
        orders = reduce_earliest(rows, ["id"], POSITION, ["id", "create_time", "total_amount", *POSITION])
        rows = orders.withColumn("ts", F.unix_millis(datetime_utc(F.col("create_time")))).where("ts is not null")
    else:
        rows = _stored(spark, tables.launches, "log_date", touched if metric == "dau" else None, LAUNCH_SCHEMA)
        rows = rows.groupBy("mid", *([day] if metric == "dau" else [])).agg(F.min("ts").alias("ts"))
    series = reports.hourly_values(rows.select(day, hour, *(["total_amount"] if metric == "order_amount" else [])),
                                   "day", "hour", "total_amount" if metric == "order_amount" else None)
    return series.where(F.col("day").isin(days)) if days else series


def dashboard_hours(spark: SparkSession, tables: DashboardTables, metric: str, day: str, tz: str = LOCAL_ZONE) -> DataFrame:
    """Hourly values of a metric on a local day and the day before; hours with neither absent."""
    yesterday = previous_day(day)
    return reports.today_vs_yesterday(dashboard_series(spark, tables, metric, tz, [day, yesterday]), day, yesterday)


def dashboard_total(spark: SparkSession, tables: DashboardTables, day: str, tz: str = LOCAL_ZONE) -> DataFrame:
    """The three headline tiles of a local day; revenue is null without orders, counts are 0."""
    dau, new_mid, revenue = (dashboard_series(spark, tables, metric, tz, [day]).agg(F.sum("value").alias("value"))
                             for metric in reports.METRICS)
    return reports.tiles(dau.fillna(0), new_mid.fillna(0), revenue)


def live_dashboard_job(spark: SparkSession, tables_dir: str, tz: str = LOCAL_ZONE, root: str | None = None) -> DataFrame:
    """All dashboard figures by local day and hour, kept from both feeds: ``metric, day, hour, value``."""
    tables = DashboardTables(root or new_work_dir(spark, "dashboard"))
    for query in start_dashboard(stream_table(spark, tables_dir, APP_LOGS), stream_table(spark, tables_dir, DB_CHANGES), tables, None):
        run_until_done(query)
    parts = [dashboard_series(spark, tables, metric, tz).select(F.lit(metric).alias("metric"), "day", "hour", "value")
             for metric in reports.METRICS]
    return parts[0].union(parts[1]).union(parts[2])
