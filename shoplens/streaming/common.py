"""Shared pieces of the streaming jobs: starting queries and keyed improvements."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.sources.versioned import read_newest, read_versions, replace_days, table_exists

# Micro-batch interval: the dashboard refreshes every 5 seconds.
DEFAULT_TRIGGER = "5 seconds"


def start_batches(source: DataFrame, process: Callable[[DataFrame, int], None],
                  checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
                  name: str | None = None) -> StreamingQuery:
    """Run ``process(batch_df, batch_id)`` for every micro-batch of ``source``.

    ``trigger=None`` processes what is available now and stops.
    """
    writer = source.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(
        processingTime=trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def stored_or_none(spark: SparkSession, path: str, day_col: str,
                   days: list[str] | None = None) -> DataFrame | None:
    """The stored table (only ``days`` when given), or None before its first write."""
    return read_versions(spark, path, day_col, days=days) if table_exists(spark, path) else None


def improvements(new: DataFrame, stored: DataFrame | None, keys: list[str],
                 order: list[str]) -> DataFrame:
    """Rows of ``new`` whose key has no stored row at or before them in ``order``.

    ``stored`` is joined on the keys, so when a key includes the table's day
    column Spark prunes the stored partitions to the days in ``new``.
    """
    if stored is None:
        return new
    s = stored.select(*keys, *order).alias("s")
    n = new.alias("n")
    cond = [F.col(f"s.{k}") == F.col(f"n.{k}") for k in keys]
    cond.append(F.struct(*[F.col(f"s.{c}") for c in order])
                <= F.struct(*[F.col(f"n.{c}") for c in order]))
    joined = n.join(s, cond, "left_anti")
    return joined.select(*[F.col(c) for c in new.columns])


def day_list(df: DataFrame, day_col: str) -> list[str]:
    """The distinct days in ``df``: at most the days one micro-batch spans."""
    return sorted(r[0] for r in df.select(day_col).distinct().collect() if r[0] is not None)


def write_day_counts(counts: DataFrame, days: list[str], path: str, day_col: str,
                     tag: str | int) -> None:
    """Store freshly recomputed counts of ``days``, also of those without any left."""
    if days:
        replace_days(counts, path, day_col, days, tag)


def read_day_counts(spark: SparkSession, path: str, day_col: str) -> DataFrame:
    """The newest stored counts of every day."""
    return read_newest(spark, path, day_col)
