"""The wide sale-detail table and the dashboard's searches and breakdowns over it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALE_COLUMNS = ["order_detail_id", "order_id", "user_id", "sku_id", "user_gender", "user_age",
                "user_level", "sku_price", "sku_name", "sku_tm_id", "dt", "sku_num", "province_id"]

# Age bands of the buyer-age chart, in display order.
AGE_BANDS = ["<20", "20-30", ">30", "unknown"]


def whole_years(birthday: Column, on: Column) -> Column:
    """Completed years from ``birthday`` to ``on`` (both dates)."""
    before_birthday = (F.month(on) < F.month(birthday)) | (
        (F.month(on) == F.month(birthday)) & (F.dayofmonth(on) < F.dayofmonth(birthday)))
    return (F.year(on) - F.year(birthday) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def sale_detail(lines: DataFrame, orders: DataFrame, users: DataFrame, skus: DataFrame) -> DataFrame:
    """Each order line of a valid order with its order, buyer's current profile and product.

    Lines join orders on the order id (inner: lines of unknown orders drop).
    The planner picks each join by the tables' real sizes; AQE splits a hot buyer.
    """
    order_cols = orders.select(F.col("id").alias("order_id"), "user_id", "province_id",
                               F.col("create_date").alias("dt"))
    buyer = users.select(F.col("id").cast("string").alias("_uid"),
                         F.col("gender").alias("user_gender"),
                         F.col("user_level").cast("int").alias("user_level"),
                         F.col("birthday").alias("_birthday"))
    product = skus.select(
        F.col("id").cast("string").alias("_sid"), F.col("price").alias("sku_price"),
        "sku_name", F.col("tm_id").cast("string").alias("sku_tm_id"))
    joined = (lines.select(F.col("id").alias("order_detail_id"), "order_id", "sku_id", "sku_num")
              .join(order_cols, "order_id", "inner")
              .join(buyer, F.col("user_id") == F.col("_uid"), "left")
              .join(product, F.col("sku_id") == F.col("_sid"), "left"))
    return joined.select(
        "order_detail_id", "order_id", "user_id", "sku_id", "user_gender",
        whole_years(F.col("_birthday"), F.col("dt").try_cast("date")).alias("user_age"),
        "user_level", F.col("sku_price").cast("decimal(16,2)").alias("sku_price"), "sku_name",
        "sku_tm_id", "dt", "sku_num", "province_id")


def search_terms(keyword: str | None) -> list[str]:
    """Distinct whitespace-separated terms of a keyword; none for an empty or blank keyword."""
    return sorted(set((keyword or "").split()))


def sale_search(detail: DataFrame, day: str, keyword: str | None) -> DataFrame:
    """A day's sale details whose product name contains every keyword term, ignoring case."""
    rows = detail.where(F.col("dt") == F.lit(day))
    name = F.lower(F.col("sku_name"))
    for term in search_terms(keyword):
        rows = rows.where(name.contains(F.lower(F.lit(term))))
    return rows


def sale_page(matches: DataFrame, page: int, size: int) -> DataFrame:
    """Rows ``(page - 1) * size + 1`` to ``page * size`` by numeric id, with the match total.

    ``orderBy`` + ``offset`` + ``limit`` plans as a top-k per task, so only
    ``page * size`` rows per task are kept; the total is a scalar subquery.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size must be at least 1")
    total = matches.select(F.count(F.lit(1))).scalar()
    numeric_id = F.col("order_detail_id").try_cast("bigint")
    return (matches.orderBy(numeric_id.asc_nulls_last(), F.col("order_detail_id").asc())
            .offset((page - 1) * size).limit(size)
            .withColumn("total", total))


def age_share(matches: DataFrame) -> DataFrame:
    """Four rows, one per age band, with counts and shares of all matches."""
    age = F.col("user_age")
    counts = matches.agg(
        F.count(F.when(age < 20, 1)).alias("b0"),
        F.count(F.when((age >= 20) & (age <= 30), 1)).alias("b1"),
        F.count(F.when(age > 30, 1)).alias("b2"),
        F.count(F.when(age.isNull(), 1)).alias("b3"),
        F.count(F.lit(1)).alias("total"))
    bands = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(b).alias("band"), F.col(f"b{i}").alias("n"))
                      for i, b in enumerate(AGE_BANDS)])
    return counts.select(F.explode(bands).alias("b"), "total").select(
        F.col("b.band").alias("band"), F.col("b.n").alias("n"),
        F.try_divide(F.col("b.n").cast("double"), F.col("total").cast("double")).alias("pct"))


def gender_share(matches: DataFrame) -> DataFrame:
    """One row per buyer gender among the matches (null as ``unknown``) with count and share."""
    total = matches.select(F.count(F.lit(1))).scalar()
    counts = matches.groupBy(F.coalesce(F.col("user_gender"), F.lit("unknown")).alias("gender")).agg(
        F.count(F.lit(1)).alias("n"))
    return counts.select("gender", "n", (F.col("n").cast("double") / total.cast("double")).alias("pct"))


def user_sku_daily(detail: DataFrame) -> DataFrame:
    """Daily quantity, distinct orders and amount per buyer and product."""
    amount = F.col("sku_price") * F.col("sku_num")
    return detail.groupBy("dt", "user_id", "sku_id").agg(
        F.sum("sku_num").alias("sku_num"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum(amount).cast("decimal(38,2)").alias("order_amount"))


def province_sales(detail: DataFrame, provinces: DataFrame, day: str, band_width: int = 100) -> DataFrame:
    """Units sold per province on ``day``; every province listed, 0 when none."""
    units = (detail.where(F.col("dt") == F.lit(day))
             .groupBy("province_id").agg(F.sum("sku_num").alias("_units")))
    prov = provinces.select("id", "name", F.col("id").cast("string").alias("_pid"))
    joined = prov.join(units, prov["_pid"] == units["province_id"], "left")
    value = F.coalesce(F.col("_units"), F.lit(0)).cast("bigint")
    return joined.select("id", "name", value.alias("value"),
                         F.floor(value / F.lit(band_width)).cast("bigint").alias("band"))


def top_skus(detail: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products of each day by units; ties by numeric sku id.

    ``row_number() <= k`` lets Spark insert a partial per-task top-k
    (WindowGroupLimit) before the shuffle on the day.
    """
    per_sku = detail.groupBy("dt", "sku_id").agg(
        F.sum("sku_num").alias("quantity"), F.max("sku_name").alias("sku_name"))
    w = Window.partitionBy("dt").orderBy(
        F.col("quantity").desc_nulls_last(), F.col("sku_id").try_cast("bigint").asc_nulls_last(),
        F.col("sku_id").asc())
    ranked = per_sku.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("dt", F.col("rank").cast("int").alias("rank"), "sku_id", "sku_name", "quantity")
