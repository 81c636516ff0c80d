"""Dashboard figures in local time, across clock changes, restarts and redelivered rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shoplens.functions.timekeys import day_bounds_ms, day_text, hour_text, utc_days
from shoplens.plans import reference_sql
from shoplens.sources import APP_LOGS, DB_CHANGES, read_table, stream_table
from shoplens.streaming import dashboard
from shoplens.streaming.common import run_until_done
from tests.refcheck import assert_same, duck_connection


@pytest.mark.parametrize("folder,tz", [("sf0.001", "+08:00"), ("odd", "+08:00"), ("sf0.001", "America/St_Johns"), ("sf0.001", "UTC")])
def test_figures_match_reference(spark, data_root, folder, tz):
    tables = os.path.join(data_root, folder)
    assert_same(dashboard.live_dashboard_job(spark, tables, tz), duck_connection(tables), reference_sql.render("live_dashboard", tz=tz))


def test_restart_with_redelivered_rows_counts_once(spark, data_root, scratch):
    source, tables = os.path.join(data_root, "sf0.001"), dashboard.DashboardTables(f"{scratch}/out")
    for low, high in ((0.4, 1.0), (0.0, 0.7)):  # late rows last, some of them twice
        for name, key in ((APP_LOGS, "msg_id"), (DB_CHANGES, "entry_id")):
            rows = read_table(spark, source, name)
            n = rows.agg(F.max(key)).first()[0]
            rows.where(F.col(key).between(int(low * n), int(high * n))).write.mode("append").parquet(f"{scratch}/in/{name}.parquet")
        for query in dashboard.start_dashboard(*(stream_table(spark, f"{scratch}/in", t) for t in (APP_LOGS, DB_CHANGES)), tables, None):
            run_until_done(query)
    con = duck_connection(source)
    for metric in dashboard.reports.METRICS:
        expected = f"SELECT day, hour, value FROM ({reference_sql.render('live_dashboard')}) WHERE metric = '{metric}'"
        assert_same(dashboard.dashboard_series(spark, tables, metric), con, expected)
        assert_same(dashboard.dashboard_series(spark, tables, metric, days=["2026-02-10"]), con, f"{expected} AND day = '2026-02-10'")
    totals = {r.id: r.value for r in dashboard.dashboard_total(spark, tables, "2026-02-10").collect()}
    for metric, value in totals.items():
        hours = dashboard.dashboard_hours(spark, tables, metric, "2026-02-10").agg(F.sum("today")).first()[0]
        assert value == pytest.approx(hours) and value > 0
    assert [r.value for r in dashboard.dashboard_total(spark, tables, "2030-01-01").orderBy("position").collect()] == [0, 0, None]


def test_days_of_23_and_25_hours(spark):
    zone, hours = "Europe/Berlin", {}
    for day in ("2026-03-29", "2026-10-25", "2026-06-01"):
        start, end = day_bounds_ms(day, zone)
        times = spark.range(start, end, 3_600_000)
        rows = times.select(day_text(F.col("id"), zone).alias("day"), hour_text(F.col("id"), zone).alias("hour")).collect()
        assert {r.day for r in rows} == {day}
        hours[day] = [r.hour for r in rows]
    every = [f"{h:02d}" for h in range(24)]
    assert hours["2026-06-01"] == every
    assert hours["2026-03-29"] == every[:2] + every[3:]
    assert hours["2026-10-25"] == sorted(every + ["02"])
    assert utc_days(["2026-06-01"], zone) == ["2026-05-31", "2026-06-01"]
    with pytest.raises(Exception):
        day_bounds_ms("2026-06-01", "Nowhere/Town")


def test_figures_on_a_day_without_its_third_hour(spark, scratch):
    # Made-up launches around a clock change: 02:00 to 03:00 local time doesn't exist.
    at = [dt.datetime(2026, 3, 29, h, m, tzinfo=dt.timezone.utc) for h, m in ((0, 59), (1, 0), (22, 10))]
    logs = [(i, t, f'{{"type":"startup","mid":"m{i}"}}') for i, t in enumerate(at)]
    spark.createDataFrame(logs, "msg_id long, received_at timestamp, value string").write.parquet(f"{scratch}/app_logs.parquet")
    tables = dashboard.DashboardTables(f"{scratch}/out")
    run_until_done(dashboard.start_batches(stream_table(spark, scratch, APP_LOGS), dashboard.launch_batches(tables), f"{scratch}/c", None))
    got = {(r.day, r.hour): r.value for r in dashboard.dashboard_series(spark, tables, "dau", "Europe/Berlin").collect()}
    assert got == {("2026-03-29", "01"): 1, ("2026-03-29", "03"): 1, ("2026-03-30", "00"): 1}
    assert dashboard.dashboard_series(spark, tables, "order_amount").count() == 0
