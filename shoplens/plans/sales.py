"""Batch jobs over the wide sale-detail table: search, paging, breakdowns and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import changefeed, demand, sales
from shoplens.plans.common import DEFAULT_DAY
from shoplens.plans.orders import feed
from shoplens.session import new_work_dir
from shoplens.sources import BASE_PROVINCE, SKU_INFO, USER_INFO, read_table
from shoplens.sources.versioned import FULL, append_version, read_versions

# Search the dashboard runs when none is given.
DEFAULT_KEYWORD = "golden"


def detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sale-detail table computed from the feed and the dimension tables."""
    changes = feed(spark, tables_dir)
    users = changefeed.current_users(read_table(spark, tables_dir, USER_INFO), changes)
    return sales.sale_detail(changefeed.order_lines(changes), changefeed.valid_orders(changes),
                             users, read_table(spark, tables_dir, SKU_INFO))


def sale_detail(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Build the sale-detail table and store it partitioned by ``dt``."""
    path = table_path or new_work_dir(spark, "sale-detail")
    append_version(detail(spark, tables_dir), path, "dt", FULL)
    return read_versions(spark, path, "dt").select(*sales.SALE_COLUMNS)


def sale_search(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """A day's sale details whose product name holds every keyword term, ignoring case."""
    return sales.sale_search(detail(spark, tables_dir), day, keyword)


def sale_page(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
              keyword: str = DEFAULT_KEYWORD, page: int = 1, size: int = 20) -> DataFrame:
    """One page of a sale-detail search, ordered by numeric id, with the match total."""
    return sales.sale_page(sales.sale_search(detail(spark, tables_dir), day, keyword), page, size)


def sale_age_share(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                   keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """A search's matches split into buyer age bands, with counts and shares."""
    return sales.age_share(sales.sale_search(detail(spark, tables_dir), day, keyword))


def sale_gender_share(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                      keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """A search's matches split by buyer gender, with counts and shares."""
    return sales.gender_share(sales.sale_search(detail(spark, tables_dir), day, keyword))


def user_sku_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily quantity, distinct orders and amount per buyer and product."""
    return sales.user_sku_daily(detail(spark, tables_dir))


def province_sales(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Units sold per province on ``day``, every province listed, with a map band."""
    return sales.province_sales(detail(spark, tables_dir), read_table(spark, tables_dir, BASE_PROVINCE), day)


def sku_sales_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-selling products of each day by units."""
    return sales.top_skus(detail(spark, tables_dir))


def sku_demand_forecast(spark: SparkSession, tables_dir: str, day: str = "2026-02-08") -> DataFrame:
    """Units of every product expected to sell on each of the seven days after ``day``, to order stock in time."""
    changes = feed(spark, tables_dir)
    return demand.demand_forecast(changefeed.order_lines(changes), changefeed.valid_orders(changes), day)
