"""Jobs that follow devices, accounts, orders and users, against reference SQL and a step-by-step replay."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shoplens.operators.attribution import order_attribution
from shoplens.operators.journeys import device_sessions
from shoplens.functions.applog import parse_logs
from shoplens.plans import catalog, journeys, orders, reference_sql
from tests.refcheck import assert_same, duck_connection, spark_rows

JOBS = ["device_retention", "device_sessions", "item_funnel", "flagged_account_orders", "order_lifecycle", "order_attribution"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference(spark, data_root, folder, job):
    tables = os.path.join(data_root, folder)
    assert_same(catalog.JOBS[job](spark, tables), duck_connection(tables), reference_sql.render(job))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_open_versions_are_the_current_users(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    history = journeys.user_history(spark, tables)
    shared = [c for c in history.columns if c not in ("version", "valid_from", "valid_to")]
    open_rows = history.where("valid_to is null").select(shared)
    assert spark_rows(open_rows) == spark_rows(orders.user_dim_upsert(spark, tables).select(shared))
    versions = defaultdict(list)
    for row in history.select("id", "version").collect():
        versions[row.id].append(row.version)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in versions.values())


def _change(pos, kind, **columns):
    image = [list(columns.items())]
    before, after = (image, []) if kind == "DELETE" else ([], image)
    return (pos, "log.1", pos, pos, "ROWDATA", "shopdb", "user_info", kind, before, after)


def test_user_versions_across_deletion(spark):
    """Made-up changes of one user: an early update, a repeated entry, a deletion and a return."""
    from shoplens.operators.changefeed import user_versions

    rows = [_change(1, "UPDATE", id="7", name="too early"), _change(2, "INSERT", id="7", name="a", email="e"),
            _change(3, "UPDATE", id="7", name="b"), _change(3, "UPDATE", id="7", name="b"),
            _change(4, "DELETE", id="7"), _change(5, "UPDATE", id="7", name="gone"), _change(6, "INSERT", id="7", name="c")]
    image = "array<array<struct<name:string,value:string>>>"
    changes = spark.createDataFrame(rows, (
        "entry_id long, log_file string, log_pos long, at long, entry_type string, db_name string, table_name string, "
        f"event_type string, before_rows {image}, after_rows {image}")).withColumn("executed_at", F.timestamp_seconds("at"))
    users = spark.createDataFrame([], (
        "id long, login_name string, nick_name string, name string, phone_num string, email string, user_level int, "
        "birthday date, gender string, create_time timestamp, operate_time timestamp"))
    got = user_versions(users, changes).select(
        "version", "name", "email", F.unix_seconds("valid_from"), F.unix_seconds("valid_to")).orderBy("version").collect()
    assert [tuple(r) for r in got] == [(1, "a", "e", 2, 3), (2, "b", "e", 3, 4), (3, "c", None, 6, None)]


def test_session_gap_is_exact(spark):
    """Made-up logs one second inside and exactly at the gap, the first across a slot border."""
    at = [1700, 1700 + 1799, 1700 + 1799 + 1800]
    logs = spark.createDataFrame([(i, t, '{"mid": "m", "type": "startup"}') for i, t in enumerate(at)], "msg_id long, at long, value string")
    sessions = device_sessions(parse_logs(logs.withColumn("received_at", F.timestamp_seconds("at"))))
    assert sorted(r.launches for r in sessions.collect()) == [1, 2]


def test_orders_find_launches_of_any_age_and_of_the_same_moment(spark):
    # Made-up launches and orders of one account; the second launch comes at the very time of an order.
    hour = 3_600_000
    launches = spark.createDataFrame([(1, "7", 10 * hour), (2, "7", 500 * hour), (3, "7", 500 * hour), (4, "7", 501 * hour), (5, None, hour)],
                                     "msg_id long, uid string, ts long").selectExpr("*", *[f"'x' AS {c}" for c in ("mid", "area", "os", "ch", "vs")])
    at = {"a": "1970-01-01 09:59:59", "b": "1970-01-01 10:00:00", "c": "1970-01-20 00:00:00", "d": "1970-01-21 20:00:00",
          "e": "1970-02-30 00:00:00", "f": "1970-03-01 00:00:00"}
    made = spark.createDataFrame([(k, None if k == "f" else "7", t, t[:10], 1) for k, t in at.items()],
                                 "id string, user_id string, create_time string, create_date string, total_amount int")
    got = {r.id: r.launch_id for r in order_attribution(made, launches).collect()}
    assert got == {"a": None, "b": 1, "c": 1, "d": 3, "e": None, "f": None}
