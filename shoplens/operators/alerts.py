"""Coupon-abuse detection over five-minute device windows sliding by five seconds.

A window ending at ``end`` (a multiple of 5 s) holds the device's events with
time in ``[end - 5 min, end)``, so every event lies in 60 windows.  Instead of
copying each event 60 times, a sweep visits only the times at which a 5-second
*slot* of events enters or leaves the window.  Between two such times all windows
are alike, so they are computed once, as a *run*, and written out at the end.
Devices are swept in blocks of ten minutes, so that no task holds all events of a
hot device; only slots near a block's start are read by two blocks.

A window qualifies when its coupon events carry at least ``min_accounts``
distinct accounts and it has no ``clickItem`` event.  Alerts keep one
document per device and minute: the qualifying window with the latest end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.timekeys import day_text, minute_text

SLOT_MS = 5_000          # the slide: windows end on every multiple of 5 s
WINDOW_SLOTS = 60        # 5 minutes of 5-second slots
BLOCK_SLOTS = 120        # window ends per block, the unit of partitioning: ten minutes
MINUTE_SLOTS = 12
MIN_ACCOUNTS = 3         # distinct coupon accounts that make a window suspicious
COUPON = "coupon"
CLICK = "clickItem"

PROFILE_COLUMNS = ["mid", "window_end", "uids", "item_ids", "events", "clicked"]
ALERT_COLUMNS = ["doc_id", "mid", "alert_date", "uids", "item_ids", "events", "ts"]


def _is_coupon() -> Column:
    return F.col("evid") == F.lit(COUPON)


def _is_click() -> Column:
    return F.coalesce(F.col("evid") == F.lit(CLICK), F.lit(False))


def in_blocks(actions: DataFrame) -> DataFrame:
    """``actions`` with their ``slot``, once for each ``block`` that has windows holding them: one or two."""
    slot = F.floor(F.col("ts") / F.lit(SLOT_MS)).cast("bigint")
    first_block, last_block = (F.floor((F.col("slot") + n) / F.lit(BLOCK_SLOTS)) for n in (1, WINDOW_SLOTS))
    return actions.withColumn("slot", slot).withColumn("block", F.explode(F.sequence(first_block, last_block)))


def blocks_with_accounts(actions: DataFrame, least_accounts: int) -> DataFrame:
    """The blocks (``mid, block``) whose windows hold at least so many coupon accounts in all."""
    coupons = actions.where(_is_coupon() & F.col("uid").isNotNull()).select("mid", "uid", "ts")
    return (in_blocks(coupons).select("mid", "block", "uid").distinct().groupBy("mid", "block")
            .agg(F.count(F.lit(1)).alias("accounts")).where(F.col("accounts") >= F.lit(least_accounts))
            .select("mid", "block"))


def _block_slots(actions: DataFrame, with_trail: bool, order: str, least_accounts: int,
                 blocks: DataFrame | None = None, key: str | None = None) -> DataFrame:
    """The ``slots`` that the windows of each device and block reach, in order.

    Each slot has its coupon accounts and items, whether an item was clicked, and
    with ``with_trail`` the action names by ``order``, equal ones by name; actions
    that are equal in ``key``, if given, are named once.  Blocks with fewer coupon
    accounts than ``least_accounts`` are left out, as are those not among ``blocks``
    (``mid, block``), if given.
    """
    keys = [F.col(key).alias("key")] if key else []
    events = in_blocks(actions.select("mid", "uid", "evid", "itemid", F.col(order).alias("place"), "ts", *keys)).drop("ts")
    if blocks is not None:
        events = events.join(blocks, ["mid", "block"], "left_semi")
    events = events.repartition("mid", "block")
    summary = {
        "uids": F.collect_set(F.when(_is_coupon(), F.col("uid"))),
        "item_ids": F.collect_set(F.when(_is_coupon(), F.col("itemid"))),
        "clicked": F.max(_is_click()),
    }
    if with_trail:
        collect = F.collect_set if key else F.collect_list
        summary["trail"] = F.sort_array(collect(F.when(
            F.col("evid").isNotNull(), F.struct("place", "evid", *(["key"] if key else []))))).getField("evid")
    slots = events.groupBy("mid", "block", "slot").agg(*[column.alias(name) for name, column in summary.items()])
    accounts = F.size(F.array_distinct(F.flatten("slots.uids")))
    return (slots.groupBy("mid", "block").agg(F.sort_array(F.collect_list(F.struct("slot", *summary))).alias("slots"))
            .where(accounts >= F.lit(least_accounts)))


def _changes(slots: Column) -> Column:
    """The window ends of a block at which one of ``slots`` enters or leaves the window, and the block's first end."""
    first_end = F.col("block") * BLOCK_SLOTS
    ends = F.concat(F.array(first_end), F.transform(slots, lambda s: s["slot"] + 1),
                    F.transform(slots, lambda s: s["slot"] + WINDOW_SLOTS + 1))
    return F.array_sort(F.array_distinct(F.filter(
        ends, lambda end: (end >= first_end) & (end < first_end + BLOCK_SLOTS))))


def _last_end(i: Column) -> Column:
    """The last end of the run that begins with the ``i``-th of the ``changes``."""
    return F.coalesce(F.get("changes", i + 1), (F.col("block") + 1) * BLOCK_SLOTS) - 1


def _inside(slots: str, end: Column) -> Column:
    """Those of ``slots`` that lie in the window ending on slot ``end``."""
    return F.filter(slots, lambda s: (s["slot"] >= end - WINDOW_SLOTS) & (s["slot"] < end))


def _united(name: str) -> Column:
    return F.array_sort(F.array_distinct(F.flatten(F.col(f"inside.{name}")))).alias(name)


def window_runs(actions: DataFrame, with_trail: bool = True, order: str = "ts", least_accounts: int = 0) -> DataFrame:
    """Runs of windows with equal contents, per device and block: those ending on slots ``first_end`` to ``last_end``.

    Each has the sorted coupon accounts and items, whether an item was clicked,
    and with ``with_trail`` the ``trails`` of its slots: action names by ``order``,
    equal ones by name.  Windows without events have no run.  Blocks with fewer
    coupon accounts than ``least_accounts`` are left out as a whole.
    """
    swept = _block_slots(actions, with_trail, order, least_accounts).withColumn("changes", _changes(F.col("slots")))
    runs = F.transform("changes", lambda end, i: F.struct(
        end.alias("first_end"), _last_end(i).alias("last_end"), _inside("slots", end).alias("inside")))
    return (swept.select("mid", "block", F.inline(runs)).where(F.size("inside") > 0)
            .select("mid", "block", "first_end", "last_end", _united("uids"), _united("item_ids"),
                    F.array_contains("inside.clicked", True).alias("clicked"),
                    *([F.col("inside.trail").alias("trails")] if with_trail else [])))


def _each_window(runs: DataFrame, *columns: str | Column) -> DataFrame:
    """The windows of all runs with their end as a time."""
    ends = runs.withColumn("end_slot", F.explode(F.sequence("first_end", "last_end")))
    return ends.select("mid", F.timestamp_millis(F.col("end_slot") * SLOT_MS).alias("window_end"), *columns)


def window_profiles(actions: DataFrame) -> DataFrame:
    """Every device window with at least one event: accounts, items, trail, click flag."""
    runs = window_runs(actions).withColumn("events", F.flatten("trails"))
    return _each_window(runs, "uids", "item_ids", "events", "clicked")


def _account_runs(actions: DataFrame, min_accounts: int) -> DataFrame:
    """Runs with at least ``min_accounts`` coupon accounts; only coupons and clicks matter here."""
    return (window_runs(actions.where(_is_coupon() | _is_click()), with_trail=False, least_accounts=min_accounts)
            .where(F.size("uids") >= F.lit(min_accounts)))


def coupon_windows(actions: DataFrame, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Windows that meet the rule, before reduction to one alert per minute."""
    return _each_window(_account_runs(actions, min_accounts).where(~F.col("clicked")), "uids", "item_ids")


def click_blocked_windows(actions: DataFrame, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """Windows with enough coupon accounts spared only because an item was clicked."""
    blocked = _account_runs(actions, min_accounts).where(F.col("clicked"))
    return _each_window(blocked, F.size("uids").cast("int").alias("accounts"))


def alert_documents(actions: DataFrame, min_accounts: int = MIN_ACCOUNTS, order: str = "ts",
                    blocks: DataFrame | None = None, key: str | None = None) -> DataFrame:
    """One alert per device and minute, from the qualifying window with the latest end.

    ``blocks`` (``mid, block``) limits them to the minutes of these blocks, and
    actions that are equal in ``key``, if given, count once.  Minutes don't reach
    across blocks, so each block finds its own alerts; only their windows are then
    written out with all their actions.
    """
    # Other slots than those with coupon accounts or clicks don't change whether a window qualifies.
    deciding = F.transform(F.filter("slots", lambda s: s["clicked"] | (F.size(s["uids"]) > 0)),
                           lambda s: F.struct(s["slot"].alias("slot"), s["uids"].alias("uids"), s["clicked"].alias("clicked")))
    swept = (_block_slots(actions, True, order, min_accounts, blocks, key)
             .withColumn("deciding", deciding).withColumn("changes", _changes(F.col("deciding"))))

    def qualifies(end: Column) -> Column:
        inside = _inside("deciding", end)
        return ~F.exists(inside, lambda s: s["clicked"]) & (
            F.size(F.array_distinct(F.flatten(F.transform(inside, lambda s: s["uids"])))) >= F.lit(min_accounts))

    runs = F.filter(F.transform("changes", lambda end, i: F.when(
        qualifies(end), F.struct(end.alias("first_end"), _last_end(i).alias("last_end")))), lambda run: run.isNotNull())
    minute = lambda end: F.floor(end / F.lit(MINUTE_SLOTS))
    # A minute belongs to the last run that reaches it.
    ends = F.flatten(F.transform("runs", lambda run, i: F.transform(
        F.filter(F.sequence(minute(run["first_end"]), minute(run["last_end"])),
                 lambda m: F.coalesce(m < minute(F.get("runs", i + 1)["first_end"]), F.lit(True))),
        lambda m: F.least(run["last_end"], m * MINUTE_SLOTS + MINUTE_SLOTS - 1))))
    latest = (swept.withColumn("runs", runs)
              .select("mid", "slots", F.explode(ends).alias("end_slot"))
              .select("mid", "end_slot", _inside("slots", F.col("end_slot")).alias("inside")))
    end = F.col("end_slot") * F.lit(SLOT_MS)
    return latest.select(
        F.concat(F.col("mid"), F.lit("-"), minute_text(end)).alias("doc_id"),
        "mid",
        day_text(end).alias("alert_date"),
        _united("uids"), _united("item_ids"),
        F.flatten("inside.trail").alias("events"),
        end.cast("bigint").alias("ts"))


def alert_counts_by_day(docs: DataFrame) -> DataFrame:
    """Alert documents and distinct alerted devices per day."""
    return docs.groupBy("alert_date").agg(
        F.count(F.lit(1)).alias("documents"), F.count_distinct("mid").alias("devices"))


def device_day_profiles(actions: DataFrame) -> DataFrame:
    """Each device's day: coupon accounts and items, action counts and click flag."""
    return actions.groupBy("log_date", "mid").agg(
        F.sort_array(F.collect_set(F.when(_is_coupon(), F.col("uid")))).alias("coupon_uids"),
        F.sort_array(F.collect_set(F.when(_is_coupon(), F.col("itemid")))).alias("coupon_items"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(_is_coupon(), F.lit(1))).alias("coupons"),
        F.max(_is_click()).alias("clicked"))
