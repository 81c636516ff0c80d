"""Hand-worked sliding-window cases on one device (times are seconds after midnight)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.operators import alerts
from shoplens.streaming import logs

DAY_MS = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)


def _actions(spark, events):
    rows = []
    for kind, account, second in events:
        evid = "coupon" if kind == "c" else "clickItem"
        rows.append(("mid_1", str(account) if account else "9", evid, "17", DAY_MS + second * 1000))
    return spark.createDataFrame(rows, "mid string, uid string, evid string, itemid string, ts long")


def _ends(df):
    return sorted(r.window_end.astimezone(dt.timezone.utc).strftime("%M:%S") for r in df.collect())


CASES = [
    ("plain alert", [("c", 1, 1), ("c", 2, 11), ("c", 3, 21)], 56, "00:25", "05:00", 6),
    ("later click retracts nothing", [("c", 1, 1), ("c", 2, 11), ("c", 3, 21), ("k", None, 31)],
     2, "00:25", "00:30", 1),
    ("click in between blocks", [("c", 1, 1), ("k", None, 6), ("c", 2, 11), ("c", 3, 21)],
     0, None, None, 0),
    ("earlier click expires first", [("k", None, 1), ("c", 1, 11), ("c", 2, 21), ("c", 3, 31)],
     2, "05:05", "05:10", 1),
    ("two accounts only", [("c", 1, 1), ("c", 1, 11), ("c", 2, 21)], 0, None, None, 0),
    ("just inside", [("c", 1, 0), ("c", 2, 100), ("c", 3, 299)], 1, "05:00", "05:00", 1),
    ("just outside", [("c", 1, 0), ("c", 2, 100), ("c", 3, 300)], 0, None, None, 0),
]


@pytest.mark.parametrize("name,events,n_windows,first,last,n_docs", CASES, ids=[c[0] for c in CASES])
def test_window_cases(spark, name, events, n_windows, first, last, n_docs):
    actions = _actions(spark, events)
    ends = _ends(alerts.coupon_windows(actions))
    assert len(ends) == n_windows
    if n_windows:
        assert ends[0] == first and ends[-1] == last
    docs = alerts.alert_documents(actions).collect()
    assert len(docs) == n_docs
    for doc in docs:
        assert doc.uids == ["1", "2", "3"]
        assert doc.doc_id.startswith("mid_1-2024-01-01 00:0")


def test_alert_trail_and_minute(spark):
    actions = _actions(spark, [("c", 1, 1), ("c", 2, 11), ("c", 3, 21), ("k", None, 31)])
    (doc,) = alerts.alert_documents(actions).collect()
    assert doc.doc_id == "mid_1-2024-01-01 00:00"
    assert doc.alert_date == "2024-01-01"
    assert doc.ts == DAY_MS + 30_000
    assert doc.events == ["coupon", "coupon", "coupon"]


def test_adding_a_click_never_adds_windows(spark):
    base = [("c", 1, 1), ("c", 2, 11), ("c", 3, 21), ("c", 4, 200)]
    without = set(_ends(alerts.coupon_windows(_actions(spark, base))))
    with_click = set(_ends(alerts.coupon_windows(_actions(spark, base + [("k", None, 150)]))))
    assert with_click <= without and with_click != without


def test_an_action_touches_the_blocks_whose_windows_hold_it(spark):
    actions = _actions(spark, [("c", 1, 0), ("c", 2, 299), ("c", 3, 300), ("c", 4, 594), ("c", 5, 595)])
    start = DAY_MS // 600_000
    blocks = [(r.uid, r.block - start) for r in alerts.in_blocks(actions).collect()]
    assert sorted(blocks) == [("1", 0), ("2", 0), ("3", 0), ("3", 1), ("4", 0), ("4", 1), ("5", 1)]
    only = spark.createDataFrame([("mid_1", start + 1)], "mid string, block long")
    every, some = alerts.alert_documents(actions).collect(), alerts.alert_documents(actions, blocks=only).collect()
    assert some and sorted(some) == sorted(r for r in every if r.ts >= DAY_MS + 600_000)


def test_blocks_with_too_few_accounts_are_not_swept(spark):
    few, enough = _actions(spark, [("c", 1, 1), ("c", 2, 11)]), _actions(spark, [("c", 1, 1), ("c", 2, 11), ("c", 3, 21)])
    assert alerts.window_runs(few).count() and not alerts.window_runs(few, least_accounts=3).count()
    assert alerts.window_runs(enough, least_accounts=3).collect() == alerts.window_runs(enough).collect()


def test_actions_received_twice_are_named_once(spark):
    actions = _actions(spark, [("c", 1, 1), ("c", 2, 11), ("c", 2, 11), ("c", 3, 21)]).coalesce(1).withColumn(
        "msg_id", F.monotonically_increasing_id()).localCheckpoint()
    twice = actions.unionByName(actions)
    (doc, *_) = alerts.alert_documents(twice, key="msg_id").sort("ts").collect()
    assert doc.events == ["coupon"] * 4 and doc.uids == ["1", "2", "3"]


def test_a_long_first_batch_sweeps_only_blocks_that_can_have_alerts(spark, sf_small, monkeypatch):
    swept, documents = [], alerts.alert_documents
    monkeypatch.setattr(alerts, "alert_documents", lambda actions, least, order, blocks, **more: (
        swept.append((blocks.count(), alerts.in_blocks(actions).select("mid", "block").distinct().count()))
        or documents(actions, least, order, blocks, **more)))
    assert logs.coupon_alert_stream_job(spark, sf_small).count()
    assert all(0 < some < every / 2 for some, every in swept) and swept
