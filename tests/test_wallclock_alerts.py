"""Alerts by arrival time: the same on every replay, and stamped with the wall clock in a live stream."""

import datetime as dt
import os

from pyspark.sql import functions as F

from shoplens.plans import reference_sql
from shoplens.sources import APP_LOGS, LOG_BATCHES, read_table, stream_table
from shoplens.streaming import logs
from shoplens.streaming.common import run_until_done
from tests.refcheck import assert_same, duck_connection


def test_replay_in_many_batches_gives_the_same_alerts(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "sf0.001")
    for part in range(2):  # in order of arrival, so that windows reach across the batches
        rows = read_table(spark, tables_dir, APP_LOGS)
        edges = rows.approxQuantile("msg_id", [part / 2, (part + 1) / 2], 0.0)
        wanted = (F.col("msg_id") > edges[0] if part else F.lit(True)) & (F.col("msg_id") <= edges[1])
        rows.where(wanted).coalesce(1).write.mode("append").parquet(f"{scratch}/app_logs.parquet")
    fetched = stream_table(spark, scratch, APP_LOGS, max_files_per_trigger=1).join(read_table(spark, tables_dir, LOG_BATCHES), "msg_id")
    tables = logs.LaunchTables(f"{scratch}/out")
    run_until_done(logs.start_wallclock_alerts(logs.in_arrival_time(fetched, F.col("batch_at")), tables, trigger=None))
    assert_same(logs.read_alerts(spark, tables), duck_connection(tables_dir), reference_sql.render("coupon_alert_wallclock"))


def test_alert_raised_for_farm_without_clicks(spark, scratch):
    # Made-up logs, received long ago: one device claims coupons for four accounts, another also clicks.
    bodies = [(i + 1, f'{{"type":"event","mid":"farm","uid":"{i}","evid":"coupon","itemid":5}}')
              for i in range(4)]
    bodies += [(10 + i, f'{{"type":"event","mid":"shop","uid":"{i}","evid":"coupon"}}') for i in range(4)]
    bodies.append((20, '{"type":"event","mid":"shop","uid":"1","evid":"clickItem"}'))
    rows = [(i, dt.datetime(2026, 1, 1 + i), body) for i, body in bodies]
    spark.createDataFrame(rows, "msg_id long, received_at timestamp, value string").write.parquet(f"{scratch}/app_logs.parquet")
    tables = logs.LaunchTables(f"{scratch}/out")
    before = dt.datetime.now().timestamp() * 1000
    run_until_done(logs.start_wallclock_alerts(logs.in_arrival_time(stream_table(spark, scratch, APP_LOGS)), tables, trigger=None))
    got = logs.read_alerts(spark, tables).collect()
    assert {(r.mid, *r.uids, *r.item_ids, *r.events) for r in got} == {("farm", "0", "1", "2", "3", "5", *["coupon"] * 4)}
    assert all(r.ts % 5000 == 0 and before <= r.ts < before + 600_000 for r in got)
