"""Every record that concerns an account, filed so that one account's can be read alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.changefeed import row_changes
from shoplens.sources import APP_LOGS, DB_CHANGES, USER_INFO

RECORD_COLUMNS = ["uid", "source", "record_id", "recorded_at"]
#: Folders over which accounts are spread.
GROUPS = 64


def _named(value: Column) -> Column:
    """An account's or order's name, or null if it is empty."""
    return F.nullif(value, F.lit(""))


def _change_records(changes: DataFrame) -> DataFrame:
    """Change entries under the accounts that their images name, themselves or through an order."""
    images = row_changes(changes).select(
        "entry_id", "executed_at", "table_name",
        F.explode(F.concat(*[F.coalesce(side, F.array()) for side in ("before_rows", "after_rows")])).alias("image"))
    value = lambda name: F.try_element_at(F.map_from_entries("image"), F.lit(name))
    images = images.select("entry_id", "executed_at", "table_name", value("id").alias("id"),
                           _named(value("user_id")).alias("user_id"), _named(value("order_id")).alias("order_id"))
    is_user = F.col("table_name").eqNullSafe(F.lit("user_info"))
    named = images.select(F.when(is_user, _named(F.col("id"))).otherwise(F.col("user_id")).alias("uid"), "entry_id", "executed_at")
    buyers = (images.where((F.col("table_name") == "order_info") & F.col("user_id").isNotNull())
              .select(F.col("id").alias("order_id"), F.col("user_id").alias("uid")).distinct())
    of_orders = images.where("user_id is null and order_id is not null").join(buyers, "order_id")
    every = named.unionByName(of_orders.select("uid", "entry_id", "executed_at")).where("uid is not null")
    return every.dropDuplicates(["uid", "entry_id"])


def account_records(logs: DataFrame, users: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per account and record that concerns it: app logs, stored profiles and database changes.

    ``logs`` are parsed app logs.  A change without an account of its own, such as
    an order line or a payment, belongs to every account that ever held its order.
    """
    def records(rows: DataFrame, uid: str, source: str, record_id: str, at: str) -> DataFrame:
        return rows.select(F.col(uid).cast("string").alias("uid"), F.lit(source).alias("source"),
                           F.col(record_id).alias("record_id"), F.col(at).alias("recorded_at"))

    return (records(logs.where("is_object and uid <> ''"), "uid", APP_LOGS, "msg_id", "received_at")
            .unionByName(records(users.where("id is not null"), "id", USER_INFO, "id", "create_time"))
            .unionByName(records(_change_records(changes), "uid", DB_CHANGES, "entry_id", "executed_at")))


def _group(uid: Column) -> Column:
    return F.pmod(F.xxhash64(uid), F.lit(GROUPS)).cast("int")


def write_account_records(records: DataFrame, path: str) -> None:
    """Write records to a new folder, a subfolder per group of accounts, sorted by account.

    Rebalancing splits a group that one busy account fills over several tasks and files.
    """
    (records.withColumn("account_group", _group(F.col("uid"))).hint("rebalance", "account_group")
     .sortWithinPartitions("account_group", "uid", "source", "record_id")
     .write.partitionBy("account_group").parquet(path))


def read_account_records(spark: SparkSession, path: str, uid: str | None = None) -> DataFrame:
    """Written records; with ``uid``, those of one account, read from its group's folder alone."""
    stored = spark.read.schema("uid string, source string, record_id long, recorded_at timestamp, account_group int").parquet(path)
    if uid is not None:
        stored = stored.where((F.col("account_group") == _group(F.lit(uid))) & (F.col("uid") == uid))
    return stored.select(*RECORD_COLUMNS)
