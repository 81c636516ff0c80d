"""HyperLogLog estimates stay within 10% of the exact distinct counts."""

import os

import pytest
from pyspark.sql import functions as F

from shoplens.plans import catalog
from shoplens.plans.common import action_rows, launch_rows

CASES = [
    ("approx_hourly_active", ["log_date", "log_hour"], "mid", "devices_est", launch_rows, None),
    ("approx_dau_by_area", ["log_date", "area"], "mid", "devices_est", launch_rows, None),
    ("approx_item_coupon_accounts", ["log_date", "itemid"], "uid", "accounts_est", action_rows,
     lambda: (F.col("evid") == "coupon") & F.col("itemid").isNotNull() & F.col("uid").isNotNull()),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,keys,counted,est,rows,cond", CASES, ids=[c[0] for c in CASES])
def test_estimates_within_bound(spark, data_root, folder, job, keys, counted, est, rows, cond):
    tables = os.path.join(data_root, folder)
    base = rows(spark, tables)
    if cond is not None:
        base = base.where(cond())
    exact = base.groupBy(*keys).agg(F.count_distinct(counted).alias("exact"))
    got = catalog.JOBS[job](spark, tables)
    joined = exact.alias("e").join(
        got.alias("g"), [F.col(f"e.{k}").eqNullSafe(F.col(f"g.{k}")) for k in keys], "full_outer")
    rows_ = joined.select("exact", est).collect()
    assert rows_ and all(r.exact is not None and r[est] is not None for r in rows_)
    assert all(abs(r[est] - r.exact) <= 0.1 * r.exact for r in rows_)
