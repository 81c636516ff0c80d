"""Stored tables and parsing under overlapping writes, emptied days and dirty values (all rows made up)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from shoplens.functions.applog import parse_logs, stamp_ts
from shoplens.operators.activity import day_over_day
from shoplens.sources import versioned as v


def rows(spark, *values):
    return spark.createDataFrame([(k, d, n) for k, d, n in values], "k string, day string, n long")


def stored(spark, path, **options):
    return sorted(((r.k, r.day, r.n) for r in v.read_versions(spark, path, "day", **options).collect()), key=str)


def test_rows_committed_during_a_compaction_stay(spark, scratch):
    path = f"{scratch}/t"
    v.append_version(rows(spark, ("a", "2026-01-01", 1), ("a", "2026-01-01", 1)), path, "day", v.DELTA)

    def reduce(current):
        v.append_version(rows(spark, ("late", "2026-01-01", 2)), path, "day", v.DELTA)
        return current.drop(v.VERSION).distinct()

    v.compact_days(spark, path, "day", ["2026-01-01"], reduce)
    assert stored(spark, path) == [("a", "2026-01-01", 1), ("late", "2026-01-01", 2)]
    v.compact_days(spark, path, "day", ["2026-01-01"], lambda current: current.drop(v.VERSION))
    assert stored(spark, path) == [("a", "2026-01-01", 1), ("late", "2026-01-01", 2)]
    files = v.read_versions(spark, path, "day").inputFiles()
    assert files and all("-full-compact" in f for f in files)


def test_empty_writes_emptied_days_and_null_days(spark, scratch):
    path = f"{scratch}/t"
    assert not v.table_exists(spark, path)
    v.append_version(rows(spark), path, "day", v.FULL)
    assert v.table_exists(spark, path) and stored(spark, path) == []
    v.append_version(rows(spark, ("a", "2026-01-01", 1), ("b", "2026-01-02", 1), ("c", None, 1)), path, "day", v.DELTA)
    assert len(stored(spark, path)) == 3 and ("c", None, 1) in stored(spark, path)
    v.append_version(rows(spark), path, "day", v.FULL, days=["2026-01-01"])
    assert stored(spark, path) == [("b", "2026-01-02", 1), ("c", None, 1)]
    assert stored(spark, path, days=["2026-01-01", "2026-01-09"]) == []
    v.append_version(rows(spark, ("d", "2026-01-03", 1)), path, "day", v.FULL)
    assert stored(spark, path) == [("d", "2026-01-03", 1)]


def test_log_bodies_that_are_not_one_object(spark):
    bodies = ['{"mid":"m"}', '{"mid":"m"} trailing', '{"mid":"m"}{"mid":"n"}', '{"mid":"m"},{"mid":"n"}', '{"mid":"m"', "[1]", "7", None,
              '{"mid":"m","a":1,"a":2}']
    logs = spark.createDataFrame([(i, dt.datetime(2026, 1, 1), b) for i, b in enumerate(bodies)],
                                 "msg_id long, received_at timestamp, value string")
    parsed = parse_logs(logs)
    assert {r.msg_id for r in parsed.where("is_object").collect()} == {0, 8}
    stamped = parsed.where("msg_id = 8").select(stamp_ts(F.col("value"), F.col("ts")).alias("v")).first().v
    assert json.loads(stamped) == {"mid": "m", "a": 2, "ts": 1767225600000}


def test_impossible_dates_are_compared_with_nothing(spark):
    daily = spark.createDataFrame([("0000-00-00", 1), ("2026-01-01", 2), ("2026-01-02", 3)], "d string, n long")
    got = {r.day: r.pct_change for r in day_over_day(daily, "d", "n").collect()}
    assert got == {"0000-00-00": None, "2026-01-01": None, "2026-01-02": 50.0}


def test_writes_of_a_host_with_a_late_clock_still_win(spark, scratch, monkeypatch):
    path, now = f"{scratch}/t", v.time.time()
    for value, clock in ((1, now), (2, now - 3600), (3, now - 7200)):
        monkeypatch.setattr(v.time, "time", lambda: clock)
        v.append_version(rows(spark, ("a", "2026-01-01", value)), path, "day", v.DELTA)
    newest = lambda: v.reduce_latest(v.read_versions(spark, path, "day"), ["k"], ["k", "n"]).first().n
    assert newest() == 3

    def reduce(current):
        v.append_version(rows(spark, ("a", "2026-01-01", 4)), path, "day", v.DELTA)
        return v.reduce_latest(current, ["k"], ["k", "day", "n"])

    v.compact_days(spark, path, "day", ["2026-01-01"], reduce)
    assert newest() == 4
