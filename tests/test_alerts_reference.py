"""Window, alert and device-day jobs against their reference SQL."""

import os

import pytest

from shoplens.plans import catalog, reference_sql
from tests.refcheck import assert_same, duck_connection

ALERT_JOBS = [
    "device_window_profiles", "coupon_windows", "click_blocked_windows",
    "coupon_alert_backfill", "alert_counts_by_day", "device_day_coupon_profile",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", ALERT_JOBS)
def test_job_matches_reference(spark, data_root, folder, job):
    tables = os.path.join(data_root, folder)
    con = duck_connection(tables)
    df = catalog.JOBS[job](spark, tables)
    assert_same(df, con, reference_sql.render(job))
