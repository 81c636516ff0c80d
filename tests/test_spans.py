"""Active devices of any span, and the logs that lateness limits lose."""

import os
import random

import pytest

from shoplens.operators.spans import devices_between, return_gaps
from shoplens.plans import catalog, reference_sql
from tests.refcheck import assert_same, duck_connection


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", ["active_devices_by_span", "late_log_loss"])
def test_job_matches_reference(spark, data_root, folder, job):
    tables = os.path.join(data_root, folder)
    assert_same(catalog.JOBS[job](spark, tables), duck_connection(tables), reference_sql.render(job))


def test_devices_of_any_span_of_hours(spark):
    rng = random.Random(9)
    pairs = {(f"2026-01-0{rng.randrange(1, 4)} {rng.randrange(24):02d}", f"m{rng.randrange(25)}") for _ in range(150)}
    gaps = return_gaps(spark.createDataFrame(list(pairs), "hour string, mid string")).cache()
    spans = [("2026-01-01 00", "2026-01-03 23"), ("2026-01-02 05", "2026-01-02 05"), ("2027-01-01 00", "2027-01-02 00")]
    spans += [tuple(sorted(rng.sample(sorted({hour for hour, _ in pairs}), 2))) for _ in range(8)]
    for first, last in spans:
        assert devices_between(gaps, first, last).first().devices == len({mid for hour, mid in pairs if first <= hour <= last})
