"""Streams fed in shuffled micro-batches, then replayed, end equal to the batch jobs."""

import os
import time

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplens.plans import catalog
from shoplens.sources import stream_table
from shoplens.streaming import logs
from tests.refcheck import spark_rows

N_FILES = 5


def _shuffled_copy(data_dir, table, out_dir, seed):
    """Write ``table`` as N_FILES files in shuffled row order, oldest file first."""
    rows = pq.read_table(os.path.join(data_dir, f"{table}.parquet"))
    order = rows.take(np.random.default_rng(seed).permutation(rows.num_rows))
    folder = os.path.join(out_dir, "source", f"{table}.parquet")
    os.makedirs(folder)
    step = -(-order.num_rows // N_FILES)
    for i in range(N_FILES):
        pq.write_table(order.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
        time.sleep(0.05)
    return os.path.join(out_dir, "source")


def _drop_last_commit(checkpoint):
    """Forget the last committed batch so a restart replays it."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _same(a, b):
    assert spark_rows(a) == spark_rows(b)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def test_launch_streams_survive_shuffle_and_replay(spark, odd_dir, scratch):
    source_dir = _shuffled_copy(odd_dir, "app_logs", scratch, seed=7)
    tables = logs.LaunchTables(os.path.join(scratch, "tables"))

    def run():
        src = stream_table(spark, source_dir, "app_logs", max_files_per_trigger=1)
        logs.run_until_done(logs.start_dau_stream(src, tables, hourly=True, trigger=None))

    run()
    expected_dau = catalog.JOBS["first_launch"](spark, odd_dir)
    expected_hourly = catalog.JOBS["dau_by_day_hour"](spark, odd_dir)
    _same(logs.read_dau(spark, tables), expected_dau)
    _same(logs.read_day_counts(spark, tables.dau_hourly, "log_date")
          .select("log_date", "log_hour", "dau"), expected_hourly)
    _drop_last_commit(f"{tables.checkpoint}/dau")
    run()
    _same(logs.read_dau(spark, tables), expected_dau)
    seen = logs.read_versions(spark, tables.seen, "log_date").select("log_date", "mid")
    _same(seen.distinct(), catalog.JOBS["seen_device_set"](spark, odd_dir))
    assert seen.count() == seen.distinct().count()


def test_device_and_active_streams_in_shuffled_batches(spark, odd_dir, scratch):
    source_dir = _shuffled_copy(odd_dir, "app_logs", scratch, seed=11)
    tables = logs.LaunchTables(os.path.join(scratch, "tables"))
    src = stream_table(spark, source_dir, "app_logs", max_files_per_trigger=1)
    logs.run_until_done(logs.start_batches(src, logs.new_device_batches(tables),
                                           f"{tables.checkpoint}/new", None))
    src = stream_table(spark, source_dir, "app_logs", max_files_per_trigger=1)
    logs.run_until_done(logs.start_batches(src, logs.active_batches(tables),
                                           f"{tables.checkpoint}/active", None))
    _same(logs.read_day_counts(spark, tables.new_hourly, "log_date")
          .select("log_date", "log_hour", "new_devices"), catalog.JOBS["new_devices"](spark, odd_dir))
    _same(logs.read_day_counts(spark, tables.active_hourly, "log_date")
          .select("log_date", "log_hour", "devices"), catalog.JOBS["hourly_active"](spark, odd_dir))


def test_alert_stream_in_shuffled_batches_with_replay(spark, odd_dir, scratch):
    source_dir = _shuffled_copy(odd_dir, "app_logs", scratch, seed=3)
    tables = logs.LaunchTables(os.path.join(scratch, "tables"))

    def run():
        src = stream_table(spark, source_dir, "app_logs", max_files_per_trigger=1)
        logs.run_until_done(logs.start_batches(src, logs.alert_batches(tables),
                                               f"{tables.checkpoint}/alerts", None))

    run()
    expected = catalog.JOBS["coupon_alert_backfill"](spark, odd_dir)
    _same(logs.read_alerts(spark, tables), expected)
    _drop_last_commit(f"{tables.checkpoint}/alerts")
    run()
    _same(logs.read_alerts(spark, tables), expected)


def test_compaction_keeps_reads_stable(spark, odd_dir, scratch):
    source_dir = _shuffled_copy(odd_dir, "app_logs", scratch, seed=13)
    tables = logs.LaunchTables(os.path.join(scratch, "tables"))
    src = stream_table(spark, source_dir, "app_logs", max_files_per_trigger=1)
    logs.run_until_done(logs.start_dau_stream(src, tables, trigger=None))
    before = spark_rows(logs.read_dau(spark, tables))
    days = logs.compact_dau(spark, tables, "2026-02-10")
    assert days and max(days) <= "2026-02-10"
    assert spark_rows(logs.read_dau(spark, tables)) == before
    versions = logs.read_versions(spark, tables.dau, "log_date").where("log_date <= '2026-02-10'")
    per_day = versions.groupBy("log_date").agg(F.count_distinct("_version").alias("n")).collect()
    assert sorted(r.log_date for r in per_day) == days
    assert all(r.n == 1 for r in per_day)
    assert versions.count() == versions.select("mid", "log_date").distinct().count()


def test_compacting_all_stores_keeps_reads(spark, odd_dir, scratch):
    source_dir = _shuffled_copy(odd_dir, "app_logs", scratch, seed=23)
    tables = logs.LaunchTables(os.path.join(scratch, "tables"))
    src = stream_table(spark, source_dir, "app_logs", max_files_per_trigger=1)
    logs.run_until_done(logs.start_dau_stream(src, tables, trigger=None))
    src = stream_table(spark, source_dir, "app_logs", max_files_per_trigger=1)
    logs.run_until_done(logs.start_batches(src, logs.alert_batches(tables),
                                           f"{tables.checkpoint}/alerts", None))
    alerts_before = spark_rows(logs.read_alerts(spark, tables))
    dau_before = spark_rows(logs.read_dau(spark, tables))
    events_before = logs.read_versions(spark, tables.events, "log_date").select("msg_id").distinct().count()
    logs.compact_closed_days(spark, tables, "2026-02-16")
    assert spark_rows(logs.read_alerts(spark, tables)) == alerts_before
    assert spark_rows(logs.read_dau(spark, tables)) == dau_before
    events = logs.read_versions(spark, tables.events, "log_date")
    assert events.count() == events_before
