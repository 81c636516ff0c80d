"""The shop database's change feed: entries, row images, orders, lines and users.

An entry may be delivered more than once; all copies of an ``entry_id`` are
identical.  Reductions that pick one image per business key (earliest insert
of an order, last change of a user) therefore also remove redelivered copies,
without a separate pass over the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.masking import mask_phone
from shoplens.session import checkpointed
from shoplens.functions.rowimage import (
    date_of_text,
    datetime_utc,
    image_has,
    image_json,
    image_value,
    is_datetime_text,
    parse_decimal,
    parse_long,
)

SHOP_DB = "shopdb"
ROWDATA = "ROWDATA"

# Columns of an order fact, in order; all text but the amount.
ORDER_TEXT_COLUMNS = [
    "id", "province_id", "consignee", "order_comment", "consignee_tel", "order_status",
    "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
    "create_time", "operate_time", "tracking_no", "parent_order_id", "out_trade_no", "trade_body",
]
ORDER_COLUMNS = ORDER_TEXT_COLUMNS + ["create_date", "create_hour"]
ORDER_STATE_COLUMNS = ["id", "order_status", "user_id", "province_id", "total_amount",
                       "create_time", "operate_time", "tracking_no"]
LINE_COLUMNS = ["id", "order_id", "sku_id", "sku_name", "order_price", "sku_num", "create_time"]
USER_COLUMNS = ["id", "login_name", "nick_name", "name", "phone_num", "email", "user_level",
                "birthday", "gender", "create_time", "operate_time"]
# What a user's history keeps of each version.
HISTORY_COLUMNS = ["login_name", "nick_name", "name", "phone_num", "email", "user_level", "birthday", "gender"]
ENTRY_COLUMNS = ["entry_id", "log_file", "log_pos", "executed_at", "entry_type", "db_name",
                 "table_name", "event_type"]

REJECT_NO_ID = "no_id"
REJECT_BAD_AMOUNT = "bad_amount"
REJECT_BAD_CREATE_TIME = "bad_create_time"


def _eq(col: str, value: str | None) -> Column:
    return F.col(col).eqNullSafe(F.lit(value))


def row_changes(changes: DataFrame, db: str | None = SHOP_DB, table: str | None = None,
                events: list[str] | None = None) -> DataFrame:
    """Row-data entries, optionally of one database, one table and some event types."""
    cond = _eq("entry_type", ROWDATA)
    if db is not None:
        cond = cond & _eq("db_name", db)
    if table is not None:
        cond = cond & _eq("table_name", table)
    if events is not None:
        cond = cond & F.col("event_type").isin(events)
    return changes.where(cond)


def distinct_entries(changes: DataFrame) -> DataFrame:
    """One copy of each entry."""
    return changes.dropDuplicates(["entry_id"])


def explode_images(entries: DataFrame, side: str | Column = "after_rows") -> DataFrame:
    """One row per row image of each entry, with its 0-based ``row_index`` and image map."""
    rows = F.col(side) if isinstance(side, str) else side
    return entries.select(
        *[F.col(c) for c in ENTRY_COLUMNS],
        F.posexplode(rows).alias("row_index", "image"),
    ).withColumn("row_index", F.col("row_index").cast("int"))


def number_in_commit_order(entries: DataFrame, partitions: int | None = None) -> DataFrame:
    """Add ``seq``: the 1-based rank of each entry by ``(log_file, log_pos)``, without gaps.

    Rows are range-partitioned and sorted on the commit position, numbered
    within each partition, and offset by the sizes of the partitions before
    it.  The offsets table has one row per partition, so broadcasting it is
    bounded; no step runs the whole feed through one task.  The numbered rows
    are checkpointed so that sizes and rows come from the same partitioning.
    """
    order = [F.col("log_file"), F.col("log_pos"), F.col("entry_id")]
    n = partitions or int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = checkpointed(entries.repartitionByRange(n, *order)
                            .sortWithinPartitions(*order)
                            .withColumn("_rowid", F.monotonically_increasing_id()))
    numbered = numbered.withColumn("_part", F.shiftright(F.col("_rowid"), 33)).withColumn(
        "_local", F.col("_rowid").bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn("seq", (F.col("_offset") + F.col("_local") + F.lit(1)).cast("bigint"))
            .drop("_rowid", "_part", "_local", "_offset"))


def change_rows_json(changes: DataFrame) -> DataFrame:
    """One JSON message per changed row of any table: after images, before images for deletes."""
    entries = distinct_entries(row_changes(changes, db=None))
    is_delete = F.col("event_type") == F.lit("DELETE")
    side = F.when(is_delete, F.col("before_rows")).otherwise(F.col("after_rows"))
    images = explode_images(entries, side)
    label = F.when(F.col("event_type") == F.lit("DELETE"), F.lit("before")).otherwise(F.lit("after"))
    return images.select(
        "entry_id", label.alias("image"), "row_index", "db_name", "table_name", "event_type",
        image_json(F.col("image")).alias("value"))


def order_insert_images(changes: DataFrame) -> DataFrame:
    """Order insert images with their order columns as text (no deduplication yet)."""
    images = explode_images(row_changes(changes, SHOP_DB, "order_info", ["INSERT"]))
    m = F.map_from_entries(F.col("image"))
    return images.select(
        "entry_id", "row_index", "log_file", "log_pos", "executed_at",
        *[image_value(m, c).alias(c) for c in ORDER_TEXT_COLUMNS])


def order_reject_reason() -> Column:
    """Why an order image cannot become an order fact, or null when it can."""
    id_ = F.col("id")
    amount = parse_decimal(F.col("total_amount"))
    return (F.when(id_.isNull() | (id_ == F.lit("")), F.lit(REJECT_NO_ID))
            .when(amount.isNull(), F.lit(REJECT_BAD_AMOUNT))
            .when(~is_datetime_text(F.col("create_time")), F.lit(REJECT_BAD_CREATE_TIME)))


def order_rejects(changes: DataFrame) -> DataFrame:
    """Order inserts that cannot become facts, keyed by (entry_id, row_index), with the reason."""
    images = order_insert_images(changes).withColumn("reason", order_reject_reason())
    bad = images.where(F.col("reason").isNotNull())
    return bad.dropDuplicates(["entry_id", "row_index"]).select("entry_id", "row_index", "id", "reason")


def valid_orders(changes: DataFrame) -> DataFrame:
    """Order facts: one row per valid order id from its earliest insert.

    Valid: non-empty id, a decimal amount and a ``yyyy-MM-dd HH:mm:ss``
    create time.  ``create_date``/``create_hour`` come from the create time,
    so late-committed orders count in their creation hour.
    """
    images = order_insert_images(changes).where(order_reject_reason().isNull())
    order = ["log_file", "log_pos", "row_index"]
    rest = [c for c in ORDER_TEXT_COLUMNS if c != "id"]
    best = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    first = images.groupBy("id").agg(best).select("id", *[F.col(f"_best.{c}").alias(c) for c in rest])
    return first.select(
        *[parse_decimal(F.col(c)).alias(c) if c == "total_amount" else F.col(c)
          for c in ORDER_TEXT_COLUMNS],
        F.substring("create_time", 1, 10).alias("create_date"),
        F.substring("create_time", 12, 2).alias("create_hour"),
    )


def order_facts(orders: DataFrame) -> DataFrame:
    """Order facts as stored: the consignee phone masked by value."""
    return orders.withColumn("consignee_tel", mask_phone(F.col("consignee_tel"), "value")).select(
        *ORDER_COLUMNS)


def phone_masks(orders: DataFrame) -> DataFrame:
    """Both masking modes of each valid order's phone."""
    tel = F.col("consignee_tel")
    return orders.select("id", mask_phone(tel, "value").alias("by_value"),
                         mask_phone(tel, "position").alias("by_position"))


def order_lines(changes: DataFrame) -> DataFrame:
    """Order-line inserts as typed records, one per line id from its earliest insert."""
    images = explode_images(row_changes(changes, SHOP_DB, "order_detail", ["INSERT"]))
    m = F.map_from_entries(F.col("image"))
    texts = images.select("log_file", "log_pos", "row_index",
                          *[image_value(m, c).alias(c) for c in LINE_COLUMNS])
    texts = texts.where(F.col("id").isNotNull() & (F.col("id") != F.lit("")))
    order = ["log_file", "log_pos", "row_index"]
    rest = [c for c in LINE_COLUMNS if c != "id"]
    best = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    first = texts.groupBy("id").agg(best).select("id", *[F.col(f"_best.{c}").alias(c) for c in rest])
    return first.select(
        "id", "order_id", "sku_id", "sku_name",
        parse_decimal(F.col("order_price")).alias("order_price"),
        parse_long(F.col("sku_num")).alias("sku_num"),
        "create_time")


def order_states(changes: DataFrame) -> DataFrame:
    """The latest state of every order: last insert or update image wins; deletes remove.

    Changes apply in (log_file, log_pos) order, rows of one entry in image order.
    """
    entries = row_changes(changes, SHOP_DB, "order_info", ["INSERT", "UPDATE", "DELETE"])
    is_delete = F.col("event_type") == F.lit("DELETE")
    side = F.when(is_delete, F.col("before_rows")).otherwise(F.col("after_rows"))
    images = explode_images(entries, side)
    m = F.map_from_entries(F.col("image"))
    rows = images.select(
        "log_file", "log_pos", "row_index", "executed_at",
        (F.col("event_type") == F.lit("DELETE")).alias("_deleted"),
        *[image_value(m, c).alias(c) for c in ORDER_STATE_COLUMNS])
    order = ["log_file", "log_pos", "row_index"]
    rest = ["_deleted", "executed_at"] + [c for c in ORDER_STATE_COLUMNS if c != "id"]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    last = rows.groupBy("id").agg(best).select("id", *[F.col(f"_best.{c}").alias(c) for c in rest])
    return last.where(~F.col("_deleted")).select(
        *ORDER_STATE_COLUMNS, F.col("executed_at").alias("updated_at"))


def _typed_user_value(name: str, text: Column) -> Column:
    if name == "id":
        return parse_long(text)
    if name == "user_level":
        return parse_long(text).try_cast("int")
    if name == "birthday":
        return date_of_text(text)
    if name in ("create_time", "operate_time"):
        return datetime_utc(text)
    return text


def _user_events(users: DataFrame, changes: DataFrame) -> DataFrame:
    """The snapshot rows and every user change as events, with a flag for each column that they set.

    The snapshot and inserts set every column (absent ones to null), updates
    only the columns they carry, deletes none.  ``_seq`` puts them in order.
    """
    entries = row_changes(changes, SHOP_DB, "user_info", ["INSERT", "UPDATE", "DELETE"])
    is_delete = F.col("event_type") == F.lit("DELETE")
    side = F.when(is_delete, F.col("before_rows")).otherwise(F.col("after_rows"))
    images = explode_images(entries, side)
    m = F.map_from_entries(F.col("image"))
    kind = F.col("event_type")
    seq = F.struct(F.lit(1).alias("src"), F.col("log_file"), F.col("log_pos"), F.col("row_index"))
    change_rows = images.select(
        seq.alias("_seq"),
        kind.alias("_kind"),
        F.col("executed_at").alias("_at"),
        *[_typed_user_value(c, image_value(m, c)).alias(c) for c in USER_COLUMNS],
        *[F.when(kind == F.lit("INSERT"), F.lit(True))
          .when(kind == F.lit("UPDATE"), image_has(m, c))
          .otherwise(F.lit(False)).alias(f"_set_{c}") for c in USER_COLUMNS],
    )
    snap_seq = F.struct(F.lit(0).alias("src"), F.lit(None).cast("string").alias("log_file"),
                        F.lit(None).cast("bigint").alias("log_pos"),
                        F.lit(None).cast("int").alias("row_index"))
    snapshot = users.select(
        snap_seq.alias("_seq"), F.lit("SNAPSHOT").alias("_kind"),
        F.lit(None).cast(change_rows.schema["_at"].dataType).alias("_at"),
        *[F.col(c).cast(change_rows.schema[c].dataType).alias(c) for c in USER_COLUMNS],
        *[F.lit(True).alias(f"_set_{c}") for c in USER_COLUMNS])
    return snapshot.unionByName(change_rows).where(F.col("id").isNotNull())


def _is_lifecycle() -> Column:
    """Events that decide whether a user exists."""
    return F.col("_kind").isin("SNAPSHOT", "INSERT", "DELETE")


def current_users(users: DataFrame, changes: DataFrame) -> DataFrame:
    """The user table after applying the feed's user inserts, updates and deletes.

    Each column takes its value from the latest event that sets it.  A user
    exists when its latest snapshot, insert or delete event is not a delete.
    Aggregation is per user id, so redelivered entries, which repeat an event
    exactly, change nothing.
    """
    events = _user_events(users, changes)
    aggs = [F.max_by(F.col("_kind"), F.when(_is_lifecycle(), F.col("_seq"))).alias("_last_kind")]
    aggs += [F.max_by(F.struct(F.col(c).alias("v")), F.when(F.col(f"_set_{c}"), F.col("_seq")))
             .alias(f"_v_{c}") for c in USER_COLUMNS if c != "id"]
    state = events.groupBy("id").agg(*aggs)
    return state.where(F.col("_last_kind") != F.lit("DELETE")).select(
        "id", *[F.col(f"_v_{c}.v").alias(c) for c in USER_COLUMNS if c != "id"])


def user_versions(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state each user ever had, numbered, with the times from and until it held.

    A user's events are read in order with running windows, which hold one
    state at a time and spill what they sort.
    """
    events = _user_events(users, distinct_entries(row_changes(changes, SHOP_DB, "user_info")))
    in_order = Window.partitionBy("id").orderBy("_seq")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def latest(value: Column, where: Column) -> Column:
        return F.last(F.when(where, value), ignorenulls=True).over(so_far)

    states = events.select(
        "id", "_seq", (latest(F.col("_kind"), _is_lifecycle()) != F.lit("DELETE")).alias("_exists"),
        F.col("_at").alias("valid_from"), F.lead("_at").over(in_order).alias("valid_to"),
        *[latest(F.struct(F.col(c).alias("v")), F.col(f"_set_{c}")).getField("v").alias(c) for c in HISTORY_COLUMNS])
    return states.where("_exists").select(
        "id", F.row_number().over(in_order).alias("version"), *HISTORY_COLUMNS, "valid_from", "valid_to")
