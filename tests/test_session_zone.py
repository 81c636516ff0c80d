"""Results do not depend on the session time zone: days and hours are UTC."""

import os

import pytest

from shoplens.plans import catalog, reference_sql
from tests.refcheck import assert_same, duck_connection

JOBS = ["first_launch", "dau_by_day_hour", "user_dim_upsert", "coupon_alert_backfill",
        "sale_detail", "gmv_by_day_hour", "log_rejects"]


@pytest.fixture()
def pacific(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job", JOBS)
def test_job_in_other_session_zone(pacific, data_root, job):
    tables = os.path.join(data_root, "odd")
    assert_same(catalog.JOBS[job](pacific, tables), duck_connection(tables), reference_sql.render(job))
