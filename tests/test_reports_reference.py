"""Report and sale-detail jobs against their reference SQL."""

import os

import pytest

from shoplens.plans import catalog, reference_sql
from tests.refcheck import assert_same, duck_connection

JOBS = [
    "realtime_total", "realtime_hours", "realtime_hours_filled", "hour_map",
    "sale_detail", "sale_search", "sale_page", "sale_age_share", "sale_gender_share",
    "user_sku_daily", "province_sales", "sku_sales_top",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference(spark, data_root, folder, job):
    tables = os.path.join(data_root, folder)
    con = duck_connection(tables)
    df = catalog.JOBS[job](spark, tables)
    assert_same(df, con, reference_sql.render(job))


@pytest.mark.parametrize("metric", ["dau", "new_mid", "order_amount"])
@pytest.mark.parametrize("day", ["2026-02-02", "2026-02-10", "2030-01-01"])
def test_hourly_metrics(spark, data_root, metric, day):
    tables = os.path.join(data_root, "odd")
    con = duck_connection(tables)
    for job in ["realtime_hours", "realtime_hours_filled", "hour_map"]:
        df = catalog.JOBS[job](spark, tables, metric=metric, day=day)
        assert_same(df, con, reference_sql.render(job, metric=metric, day=day))


@pytest.mark.parametrize("keyword", ["", "  ", "GOLDEN", "golden kettle", "kettle golden golden", "nomatchword"])
def test_search_keywords(spark, data_root, keyword):
    tables = os.path.join(data_root, "odd")
    con = duck_connection(tables)
    for job in ["sale_search", "sale_age_share", "sale_gender_share"]:
        df = catalog.JOBS[job](spark, tables, keyword=keyword)
        assert_same(df, con, reference_sql.render(job, keyword=keyword))


@pytest.mark.parametrize("page,size", [(1, 1), (2, 3), (50, 20)])
def test_sale_pages(spark, data_root, page, size):
    tables = os.path.join(data_root, "odd")
    con = duck_connection(tables)
    df = catalog.JOBS["sale_page"](spark, tables, keyword="", page=page, size=size)
    assert_same(df, con, reference_sql.render("sale_page", keyword="", page=page, size=size))


def test_unknown_metric_is_an_error(spark, data_root):
    with pytest.raises(ValueError):
        catalog.JOBS["realtime_hours"](spark, os.path.join(data_root, "odd"), metric="gmv")


def test_tiles_from_stored_device_index(spark, data_root, scratch):
    from shoplens.plans import activity as activity_jobs
    tables = os.path.join(data_root, "odd")
    index = os.path.join(scratch, "index")
    activity_jobs.new_device_index(spark, tables, index_path=index)
    con = duck_connection(tables)
    assert_same(catalog.JOBS["realtime_total"](spark, tables, index_path=index), con,
                reference_sql.render("realtime_total"))
    assert_same(catalog.JOBS["realtime_hours"](spark, tables, metric="new_mid", index_path=index), con,
                reference_sql.render("realtime_hours", metric="new_mid"))
