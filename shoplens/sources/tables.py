"""The raw inputs, read as Parquet tables or as file streams.

A table named ``NAME`` lives at ``<tables_dir>/NAME.parquet``, which may be a
single Parquet file or a folder of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

APP_LOGS = "app_logs"          # msg_id, received_at, value (raw JSON text)
LOG_BATCHES = "log_batches"    # msg_id, batch_at: when the log consumer fetched each log
DB_CHANGES = "db_changes"      # change-feed entries with row images
USER_INFO = "user_info"        # user snapshot taken before the feed starts
SKU_INFO = "sku_info"          # product catalogue
BASE_PROVINCE = "base_province"  # 34 provinces


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one input table."""
    return spark.read.parquet(table_path(tables_dir, name))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one input table.

    New Parquet files that land in the table's folder become new micro-batches.
    When the table is a single file, the parent folder is watched with a file
    name filter, so the stream sees exactly that file.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))
