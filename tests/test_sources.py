"""Message decoding and the seen-set anti-join."""

import json


from shoplens.operators import activity
from shoplens.sources.messages import decode_change_entries


def test_decode_change_entries_skips_undecodable(spark):
    # Made-up change entries as JSON messages, one truncated and one missing its position.
    good = {"entry_id": 1, "log_file": "binlog.000001", "log_pos": 10,
            "executed_at": "2026-02-02T08:00:00.000Z", "entry_type": "ROWDATA",
            "db_name": "shopdb", "table_name": "order_info", "event_type": "INSERT",
            "after_rows": [[{"name": "id", "value": "1"}, {"name": "total_amount", "value": "9.50"}]]}
    no_pos = dict(good, entry_id=2)
    del no_pos["log_pos"]
    msgs = spark.createDataFrame([(json.dumps(good),), ('{"entry_id": 3, "log_f',), (json.dumps(no_pos),)],
                                 "value string")
    rows = decode_change_entries(msgs).collect()
    assert [r.entry_id for r in rows] == [1]
    assert rows[0].after_rows[0][1].value == "9.50"


def test_drop_seen_uses_the_launch_day(spark):
    launches = spark.createDataFrame(
        [("2026-02-01", "m1"), ("2026-02-02", "m1"), ("2026-02-02", "m2")], "log_date string, mid string")
    seen = spark.createDataFrame([("2026-02-02", "m1")], "log_date string, mid string")
    kept = sorted((r.log_date, r.mid) for r in activity.drop_seen(launches, seen).collect())
    assert kept == [("2026-02-01", "m1"), ("2026-02-02", "m2")]
