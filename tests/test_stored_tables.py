"""Stored tables: rebuilding a day replaces only that day, and reruns change nothing."""

import os

from shoplens.plans import activity
from tests.refcheck import spark_rows


def test_rebuild_day_twice_and_other_days_untouched(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    dau_path = os.path.join(scratch, "dau")
    seen_path = os.path.join(scratch, "seen")
    first = spark_rows(activity.dau_rebuild_day(spark, tables, "2026-02-03", dau_path, seen_path))
    other = spark_rows(activity.dau_rebuild_day(spark, tables, "2026-02-04", dau_path, seen_path))
    again = spark_rows(activity.dau_rebuild_day(spark, tables, "2026-02-03", dau_path, seen_path))
    assert first and other and first == again
    stored = activity.read_dau_table(spark, dau_path)
    assert sorted({r.log_date for r in stored.collect()}) == ["2026-02-03", "2026-02-04"]
    assert spark_rows(stored.where("log_date = '2026-02-04'")) == other
    seen_day = activity.read_seen_devices(spark, seen_path, "2026-02-03")
    assert seen_day.count() == len(first)
    assert {r.mid for r in seen_day.collect()} == {r[0] for r in first}


def test_seen_set_rerun_keeps_one_row_per_device(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    path = os.path.join(scratch, "seen")
    once = spark_rows(activity.seen_device_set(spark, tables, path))
    twice = spark_rows(activity.seen_device_set(spark, tables, path))
    assert once == twice
