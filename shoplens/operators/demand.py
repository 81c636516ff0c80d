"""Expected sales of every product on the days ahead, learned from past sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import checkpointed

HORIZON_DAYS = 7
#: Sales this many days ago count half as much as the last day's.
HALF_LIFE_DAYS = 28
#: Sales older than this hardly count any more and are left out.
MEMORY_DAYS = 20 * HALF_LIFE_DAYS


def _weight(age_days: int) -> float:
    return 0.5 ** (age_days / HALF_LIFE_DAYS)


def _daily_sales(lines: DataFrame, orders: DataFrame, day: str) -> DataFrame:
    """Units of every product per day of order creation, up to ``day``.

    ``squares`` sums the squared quantities of the lines: the part of the day's
    variance that comes from chance alone.
    """
    quantity = F.coalesce("sku_num", F.lit(0)).cast("double")
    placed = orders.where(F.col("create_date") <= day).select(F.col("id").alias("order_id"), "create_date")
    return (lines.where("sku_id is not null").join(placed, "order_id")
            .groupBy("sku_id", F.datediff(F.lit(day).cast("date"), F.try_to_date("create_date", "yyyy-MM-dd")).alias("age"))
            .agg(F.sum(quantity).alias("units"), F.sum(quantity * quantity).alias("squares")))


def _weekday_factors(totals: dict[int, tuple[float, float]], last: dt.date, days: int) -> list[float]:
    """How much more than average is sold on each weekday, Monday first, less what chance explains."""
    weight, units, noise = [0.0] * 7, [0.0] * 7, [0.0] * 7
    for age in range(days):
        weekday, w = (last - dt.timedelta(days=age)).weekday(), _weight(age)
        sold, squares = totals.get(age, (0.0, 0.0))
        weight[weekday] += w
        units[weekday] += w * sold
        noise[weekday] += w * w * squares
    expected = [w / sum(weight) * sum(units) for w in weight]
    known = [i for i in range(7) if expected[i] > 0]
    spread = sum((units[i] / expected[i] - 1) ** 2 for i in known)
    chance = sum(noise[i] / expected[i] ** 2 for i in known)
    trust = max(0.0, 1 - chance / spread) if spread else 0.0
    return [1 + trust * (units[i] / expected[i] - 1) if i in known else 1.0 for i in range(7)]


def demand_forecast(lines: DataFrame, orders: DataFrame, day: str) -> DataFrame:
    """Expected units of every product sold by ``day``, for each of the next seven days.

    A product's rate is its average per day, recent days counting more, drawn
    towards the average product as far as chance explains the differences between
    products.  Weekdays differ by factors learned from all products together.
    Returned goods (negative quantities) lower a rate, but never below zero.
    Orders created after ``day`` have no influence.
    """
    daily = checkpointed(_daily_sales(lines, orders, day))
    recent = F.col("age").between(0, MEMORY_DAYS)
    totals = {r.age: (r.units, r.squares) for r in
              daily.where(recent).groupBy("age").agg(F.sum("units").alias("units"), F.sum("squares").alias("squares")).collect()}
    days = 1 + max(totals, default=0)
    weights = [_weight(age) for age in range(days)]
    weight, effective_days = sum(weights), sum(weights) ** 2 / sum(w * w for w in weights)

    aged = F.when(recent, F.pow(F.lit(0.5), F.col("age") / HALF_LIFE_DAYS)).otherwise(0.0)
    products = daily.groupBy("sku_id").agg((F.sum(aged * F.col("units")) / weight).alias("rate"),
                                           (F.sum(aged * F.col("squares")) / weight).alias("chance"))
    mean, spread, chance = products.agg(F.avg("rate"), F.var_pop("rate"), F.avg("chance")).first()
    real = max(0.0, (spread or 0.0) - (chance or 0.0) / effective_days)
    trust = real / (real + chance / effective_days) if chance else 1.0

    last = dt.date.fromisoformat(day)
    factors = _weekday_factors(totals, last, days)
    ahead = [last + dt.timedelta(days=n) for n in range(1, HORIZON_DAYS + 1)]
    rate = F.greatest(F.lit(0.0), F.lit(mean or 0.0) * (1 - trust) + F.col("rate") * trust)
    coming = F.array(*[F.struct(F.lit(d.isoformat()).alias("day"), F.lit(max(0.0, factors[d.weekday()])).alias("factor")) for d in ahead])
    return products.select("sku_id", rate.alias("rate"), F.inline(coming)).select(
        "sku_id", "day", (F.col("rate") * F.col("factor")).alias("units"))
