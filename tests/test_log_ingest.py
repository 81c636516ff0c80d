"""Log ingest: stamped messages compared as parsed JSON, plus archive and quarantine."""

import json
import os

from shoplens.streaming import logs
from tests.refcheck import duck_connection

EXPECTED_SQL = """
SELECT msg_id,
       CASE WHEN json_extract_string(j, '$.type') = 'startup' THEN 'startup' ELSE 'event' END AS topic,
       strftime(timezone('UTC', received_at), '%Y-%m-%d') AS log_date,
       json_merge_patch(j, json_object('ts', epoch_ms(received_at))) AS value
FROM (SELECT *, try_cast(value AS JSON) AS j FROM app_logs)
WHERE json_type(j) = 'OBJECT'
"""


def test_ingest_matches_parsed_json(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    out = os.path.join(scratch, "ingest")
    got = logs.log_ingest_job(spark, tables, out)
    expected = {r[0]: (r[1], r[2], json.loads(r[3]))
                for r in duck_connection(tables).execute(EXPECTED_SQL).fetchall()}
    actual = {r.msg_id: (r.topic, r.log_date, json.loads(r.value)) for r in got.collect()}
    assert actual.keys() == expected.keys()
    for msg_id, row in expected.items():
        assert actual[msg_id] == row, msg_id
    archive = spark.read.text(os.path.join(out, "archive"))
    assert archive.count() == len(expected)
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    raw = duck_connection(tables).execute(
        "SELECT count(*) FROM app_logs WHERE json_type(try_cast(value AS JSON)) IS DISTINCT FROM 'OBJECT'"
    ).fetchone()[0]
    assert quarantine.count() == raw


def test_ingest_restart_repeats_nothing(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "ingest")
    first = logs.log_ingest_job(spark, tables, out).count()
    again = logs.log_ingest_job(spark, tables, out).count()
    assert first == again
