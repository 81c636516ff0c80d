"""Activity jobs against their reference SQL on the small tables and the odd tables."""

import os

import pytest

from shoplens.plans import catalog, reference_sql
from tests.refcheck import assert_same, duck_connection

ACTIVITY_JOBS = [
    "startup_logs", "event_logs", "log_rejects", "first_launch", "dau_rebuild_day",
    "dau_total", "dau_by_hour", "dau_by_day_hour", "launch_count", "hourly_active",
    "cumulative_dau", "new_devices", "new_device_index", "dau_day_over_day",
    "dau_by_segment", "seen_device_set", "launches_unseen_on_day",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", ACTIVITY_JOBS)
def test_job_matches_reference(spark, data_root, folder, job):
    tables = os.path.join(data_root, folder)
    con = duck_connection(tables)
    df = catalog.JOBS[job](spark, tables)
    assert_same(df, con, reference_sql.render(job))
