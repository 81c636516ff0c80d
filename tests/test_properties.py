"""Properties of the daily-active table over generated launches (Hypothesis)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.functions.applog import parse_logs
from shoplens.operators import activity

BASE = dt.datetime(2026, 2, 2, 22, 0, tzinfo=dt.timezone.utc)

launch = st.tuples(
    st.sampled_from(["m1", "m2", "M1", "m1 ", "m3"]),
    st.integers(min_value=0, max_value=4 * 3600 * 1000),
    st.sampled_from(["startup", "Startup", "event", None]),
)


def _raw(spark, rows):
    data = []
    for i, (mid, offset_ms, kind) in enumerate(rows):
        body = '{"mid":"%s","uid":%d%s}' % (mid, i % 3, f',"type":"{kind}"' if kind else "")
        data.append((i + 1, BASE + dt.timedelta(milliseconds=offset_ms), body))
    return spark.createDataFrame(data, "msg_id long, received_at timestamp, value string")


def _dau(raw):
    return sorted(tuple(r) for r in activity.first_launch(activity.launches(parse_logs(raw))).collect())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(launch, min_size=1, max_size=25), st.randoms())
def test_order_and_repeats_do_not_matter(spark, rows, rnd):
    raw = _raw(spark, rows)
    once = _dau(raw)
    shuffled = raw.collect()
    rnd.shuffle(shuffled)
    again = spark.createDataFrame(shuffled, raw.schema)
    assert _dau(again) == once
    repeated = raw.unionByName(raw.withColumn("msg_id", F.col("msg_id") + 1000)
                               .withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 1 SECOND")))
    assert {(r[0], r[1]) for r in _dau(repeated)} == {(r[0], r[1]) for r in once}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(launch, min_size=1, max_size=25))
def test_hours_sum_to_day_total(spark, rows):
    dau = activity.first_launch(activity.launches(parse_logs(_raw(spark, rows))))
    by_hour = {(r.log_date, r.log_hour): r.dau for r in activity.dau_by_day_hour(dau).collect()}
    for day in {d for d, _ in by_hour}:
        total = activity.dau_total(dau, day).first().dau
        assert sum(v for (d, _), v in by_hour.items() if d == day) == total
