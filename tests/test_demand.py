"""Forecast sales against what was sold afterwards, and on made-up sales with a known pattern."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from shoplens.operators.demand import demand_forecast
from shoplens.plans import orders, sales

LINES, ORDERS = "sku_id string, order_id string, sku_num long", "id string, create_date string"


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_better_than_repeating_last_week(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    sold = defaultdict(float)
    for r in orders.order_lines(spark, tables).join(orders.orders(spark, tables).selectExpr("id AS order_id", "create_date"), "order_id").collect():
        sold[r.sku_id, r.create_date] += r.sku_num or 0
    rows = sales.sku_demand_forecast(spark, tables).collect()
    assert len(rows) == 7 * len({sku for sku, day in sold if sku is not None and day <= "2026-02-08"})
    week_before = lambda day: (dt.date.fromisoformat(day) - dt.timedelta(days=7)).isoformat()
    ours = sum((r.units - sold[r.sku_id, r.day]) ** 2 for r in rows)
    repeated = sum((sold[r.sku_id, week_before(r.day)] - sold[r.sku_id, r.day]) ** 2 for r in rows)
    assert min(r.units for r in rows) >= 0 and ours < 0.8 * repeated, (ours, repeated)


def _made_up(spark, quantity, days=28, skus=20):
    """Sales from Monday 2026-01-05 on, a line per product, day and unit."""
    dates = [(dt.date(2026, 1, 5) + dt.timedelta(days=n)).isoformat() for n in range(days)]
    lines = [(str(s), day, 1) for s in range(skus) for day in dates for _ in range(quantity(s, dt.date.fromisoformat(day).weekday()))]
    return spark.createDataFrame(lines, LINES), spark.createDataFrame([(d, d) for d in dates], ORDERS)


def test_weekdays_and_products_are_learned(spark):
    lines, placed = _made_up(spark, lambda sku, weekday: (sku % 4 + 1) * (6 if weekday == 5 else 2))
    got = {(r.sku_id, r.day): r.units for r in demand_forecast(lines, placed, "2026-02-01").collect()}
    assert len(got) == 140
    for sku in range(20):
        assert got[str(sku), "2026-02-06"] == pytest.approx((sku % 4 + 1) * 2, rel=0.2)
        assert got[str(sku), "2026-02-07"] == pytest.approx((sku % 4 + 1) * 6, rel=0.2)


def test_later_orders_and_odd_rows(spark):
    lines, placed = _made_up(spark, lambda sku, weekday: 1 + sku % 3)
    odd = spark.createDataFrame([(None, "2026-01-07", 5), ("new", "2026-01-07", None), ("back", "2026-01-07", -4), ("lost", "nowhere", 3),
                                 ("bad", "x", 3)], LINES)
    placed = placed.union(spark.createDataFrame([("x", "2026-01-00")], ORDERS))
    rows = lambda day, placed: sorted((r.sku_id, r.day, round(r.units, 9)) for r in demand_forecast(lines.union(odd), placed, day).collect())
    early = rows("2026-01-20", placed)
    assert early == rows("2026-01-20", placed.where("create_date <= '2026-01-20'"))
    assert {r[0] for r in early} == {*map(str, range(20)), "new", "back", "bad"}
    assert all(units >= 0 for _, _, units in early)
    assert rows("2025-12-31", placed) == []
