"""Column functions: time keys, phone masking, log parsing and stamping."""

import json

import pytest
from pyspark.sql import functions as F

from shoplens.functions.applog import parse_logs, stamp_ts, topic_of
from shoplens.functions.timekeys import day_text, hour_text, minute_text, previous_day


def test_time_keys_utc_and_offset(spark):
    df = spark.createDataFrame([(1597680000000,)], "ms long")
    row = df.select(day_text(F.col("ms")).alias("d"), hour_text(F.col("ms")).alias("h"),
                    day_text(F.col("ms"), "+08:00").alias("d8"),
                    hour_text(F.col("ms"), "+08:00").alias("h8"),
                    minute_text(F.col("ms")).alias("m")).first()
    assert (row.d, row.h, row.d8, row.h8) == ("2020-08-17", "16", "2020-08-18", "00")
    assert row.m == "2020-08-17 16:00"


def test_time_keys_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(86_400_000 - 1,), (86_400_000,)], "ms long")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        days = [r.d for r in df.select(day_text(F.col("ms")).alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert days == ["1970-01-01", "1970-01-02"]


def test_previous_day_leap_year():
    assert previous_day("2024-03-01") == "2024-02-29"


def test_parse_logs_odd_rows(spark):
    # Made-up log bodies covering the dirty shapes the collector receives.
    bodies = [
        (1, '{"type":"startup","mid":"m1","uid":7,"ts":"x"}'),
        (2, '{"type":"Startup","mid":"m1"}'),
        (3, '{"mid":"m1","evid":"coupon","itemid":17}'),
        (4, '{"type":"event","mid":""}'),
        (5, '{"type":"startup","mid":'),
        (6, '[1,2]'),
        (7, None),
        (8, '{"type": "startup", "mid": " "}'),
    ]
    raw = spark.createDataFrame(
        [(i, "2026-02-02 23:59:59.999", v) for i, v in bodies],
        "msg_id long, received_at string, value string",
    ).withColumn("received_at", F.to_timestamp("received_at"))
    got = {r.msg_id: r for r in parse_logs(raw).collect()}
    assert got[1].uid == "7" and got[1].type == "startup" and got[1].reject_reason is None
    assert got[1].log_date == "2026-02-02" and got[1].log_hour == "23"
    assert got[3].itemid == "17" and got[3].type is None
    assert got[4].reject_reason == "no_device"
    assert got[5].reject_reason == "malformed"
    assert got[6].reject_reason == "malformed"
    assert got[7].reject_reason == "malformed"
    assert got[8].reject_reason is None and got[8].mid == " "


def test_stamp_keeps_other_keys(spark):
    df = spark.createDataFrame([('{"a":{"b":[1,2]},"ts":"client","n":5}',)], "v string")
    out = json.loads(df.select(stamp_ts(F.col("v"), F.lit(42)).alias("s")).first().s)
    assert out == {"a": {"b": [1, 2]}, "ts": 42, "n": 5}


@pytest.mark.parametrize("body", [
    '{"a":"x","ts":1,"n":5}', '{"ts":1,"a":"x"}', '{"a":"x","n":-5}', '{"a":"1","ts":"x,}","a":2}', '{"a": "x", "ts": 1}',
    '{"a":"b\\"ts\\":1","ts":2}', '{"ts":1}', '{}', '{"a":null,"b":1.50,"ts":null}', '{"type":"ts","ts":-3,"b":[1]}'])
def test_stamp_of_plain_and_other_objects(spark, body):
    df = spark.createDataFrame([(body,)], "v string")
    stamped = df.select(stamp_ts(F.col("v"), F.lit(42)).alias("s"))
    assert json.loads(stamped.first().s) == json.loads(body) | {"ts": 42}


def test_stamp_parses_an_object_once(spark):
    stamped = spark.createDataFrame([("{}",)], "v string").select(stamp_ts(F.col("v"), F.lit(42)))
    assert stamped._jdf.queryExecution().analyzed().toString().count("from_json(") == 1


def test_topic_routing(spark):
    df = spark.createDataFrame([("startup",), ("Startup",), (None,), ("other",)], "t string")
    assert [r.x for r in df.select(topic_of(F.col("t")).alias("x")).collect()] == [
        "startup", "event", "event", "event"]
