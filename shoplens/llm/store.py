"""Reading the corpus tables, keeping intermediate results, and writing spans as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import new_work_dir
from shoplens.sources.tables import read_table


#: Size of the batches in which texts go to Python workers.
BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def limit_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of 8 MB, unless the session has a size of its own.

    An executor and its workers hold several copies of a batch, and keep the
    memory; Spark's default is 64 MB.  The setting stays for the session.
    """
    setting, size = BATCH_BYTES
    if setting not in spark.conf.getAll:
        spark.conf.set(setting, size)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a new table in the shared checkpoint folder and read it back.

    Used where a result is read more than once.  The table outlives the loss of
    an executor, and the planner knows its size.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def span_text(spans) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def count_of(spans, kind: str) -> Column:
    """How many spans are of one kind."""
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")
