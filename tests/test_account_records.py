"""Records filed by account: against reference SQL, a made-up order, and one account's read."""

import os

import pytest
from pyspark.sql import functions as F

from shoplens.functions.applog import parse_logs
from shoplens.operators.accounts import account_records, read_account_records
from shoplens.plans import journeys, reference_sql
from tests.refcheck import assert_same, duck_connection, spark_rows

IMAGE = "array<array<struct<name:string,value:string>>>"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same(journeys.account_records(spark, tables), duck_connection(tables), reference_sql.render("account_records"))


def test_one_account_is_read_alone(spark, sf_small, scratch):
    path = f"{scratch}/records"
    every = journeys.account_records(spark, sf_small, path)
    one = read_account_records(spark, path, "7")
    assert spark_rows(one) == spark_rows(every.where("uid = '7'")) != []
    assert "PartitionFilters: [isnotnull(account_group" in one._jdf.queryExecution().toString()


def test_order_parts_belong_to_all_who_held_the_order(spark):
    # Made-up changes: order 1 moves from account a to b after its line and payment; order 2 has no account.
    def change(n, table, before=None, after=None, db="shopdb"):
        rows = lambda image: None if image is None else [list(image.items())]
        return (n, n, "ROWDATA", db, table, rows(before), rows(after))

    changes = spark.createDataFrame([
        change(1, "order_detail", after={"id": "9", "order_id": "1"}),
        change(2, "payment_info", after={"order_id": "1", "user_id": ""}),
        change(3, "payment_info", after={"order_id": "1", "user_id": "c"}),
        change(4, "order_info", {"id": "1", "user_id": "a"}, {"id": "1", "user_id": "b"}),
        change(4, "order_info", {"id": "1", "user_id": "a"}, {"id": "1", "user_id": "b"}),
        change(5, "order_info", after={"id": "2", "user_id": None}),
        change(6, "order_detail", after={"id": "8", "order_id": "2"}),
        change(7, "user_info", {"id": "a"}, {"id": "a", "user_id": "z"}),
        change(8, "order_info", after={"id": "1", "user_id": "x"}, db="shop_audit"),
    ], f"entry_id long, at long, entry_type string, db_name string, table_name string, before_rows {IMAGE}, after_rows {IMAGE}")
    logs = spark.createDataFrame([(1, '{"uid": 7}'), (2, '{"uid": ""}'), (3, '{"uid": "7"'), (4, '{"uid": "a", "type": 1}'), (5, None)],
                                 "msg_id long, value string").withColumn("received_at", F.timestamp_seconds("msg_id"))
    users = spark.createDataFrame([(7, None)], "id long, create_time timestamp")
    got = account_records(parse_logs(logs), users, changes.withColumn("executed_at", F.timestamp_seconds("at"))).collect()
    assert sorted((r.source, r.record_id, r.uid) for r in got) == [
        ("app_logs", 1, "7"), ("app_logs", 4, "a"),
        *[("db_changes", n, uid) for n, uids in {1: "ab", 2: "ab", 3: "c", 4: "ab", 7: "a"}.items() for uid in uids],
        ("user_info", 7, "7")]
