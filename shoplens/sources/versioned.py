"""Append-only, day-partitioned Parquet tables with keyed reads.

Plain Parquet has no MERGE, so stored tables here never rewrite or delete
files.  Every write adds a *version* under ``<day_col>=<day>/_version=<v>``:

* a ``delta`` version holds new or changed rows (one micro-batch, say);
* a ``full`` version replaces the versions of its day that existed when the
  write began.  It lists them in a file of its own, so rows that another job
  commits meanwhile stay visible.

A version is written aside and moved into each day by one rename, so readers
see all of it or nothing (on stores whose renames are atomic).  Readers open
only versions that no full version replaces, and reduce them to one row per key,
so replaying a write changes nothing.  The table's schema is stored with it,
and a table or day without rows reads as empty.  Replaced files can be removed by
whoever owns the table; the jobs never delete anything.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION = "_version"
FULL = "full"
DELTA = "delta"
REPLACED = "_replaced"
SCHEMA = "_schema.json"


def new_version(kind: str, tag: str | int | None = None, stored: Iterable[str] = ()) -> str:
    """A version name that sorts behind all ``stored`` ones: ``<number>-<kind>-<tag>``.

    The number is the time in ms, or a higher one if the clock is behind that of
    the host that wrote before.  A delta skips one number more, and so outranks a
    full version that was begun before it and is committed later.
    """
    if kind not in (FULL, DELTA):
        raise ValueError(f"kind must be {FULL!r} or {DELTA!r}")
    suffix = uuid.uuid4().hex[:8] if tag is None else str(tag)
    newest = max((int(name.removeprefix(f"{VERSION}=").split("-")[0]) for name in stored), default=0)
    return f"{max(int(time.time() * 1000), newest + (1 if kind == FULL else 2)):013d}-{kind}-{suffix}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _names(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names in a folder that start with ``prefix``, sorted; none if there is no such folder."""
    fs, folder = _fs_path(spark, path)
    if not fs.exists(folder):
        return []
    return sorted(n for st in fs.listStatus(folder) if (n := st.getPath().getName()).startswith(prefix))


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, file = _fs_path(spark, path)
    if not fs.exists(file):
        return None
    stream = fs.open(file)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, file = _fs_path(spark, path)
    stream = fs.create(file, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def _day_folders(spark: SparkSession, path: str, day_col: str, days: Iterable[str | None] | None) -> list[str]:
    """Folder names of the given days, or of all stored days."""
    if days is None:
        return _names(spark, path, f"{day_col}=")
    utils = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return sorted({f"{day_col}={utils.escapePathName(d) if d else utils.DEFAULT_PARTITION_NAME()}" for d in days})


def _current(spark: SparkSession, path: str, day_col: str, days: Iterable[str | None] | None) -> dict[str, list[str]]:
    """For each day folder, its versions that no full version replaces."""
    found = {}
    for day in _day_folders(spark, path, day_col, days):
        versions = _names(spark, f"{path}/{day}", f"{VERSION}=")
        replaced: set[str] = set()
        for version in versions:
            if f"-{FULL}-" in version:
                replaced |= set((_read_text(spark, f"{path}/{day}/{version}/{REPLACED}") or "").split())
        found[day] = [v for v in versions if v not in replaced]
    return found


def _write_version(df: DataFrame, path: str, day_col: str, kind: str, tag: str | int | None,
                   replaces: dict[str, list[str]]) -> str:
    spark = df.sparkSession
    version = new_version(kind, tag, (name for names in replaces.values() for name in names))
    aside = f"{path}/_writing/{version}-{uuid.uuid4().hex[:8]}"
    df.write.partitionBy(day_col).parquet(aside)
    if _read_text(spark, f"{path}/{SCHEMA}") is None:
        _write_text(spark, f"{path}/{SCHEMA}", df.schema.json())
    days = sorted({*_names(spark, aside, f"{day_col}="), *replaces})
    if kind == DELTA:
        version = new_version(kind, tag, (name for day in days for name in _names(spark, f"{path}/{day}", f"{VERSION}=")))
    for day in days:
        fs, source = _fs_path(spark, f"{aside}/{day}")
        if kind == FULL:
            _write_text(spark, f"{aside}/{day}/{REPLACED}", "\n".join(replaces.get(day, [])))
        fs.mkdirs(source)
        fs.mkdirs(_fs_path(spark, f"{path}/{day}")[1])
        if not fs.rename(source, _fs_path(spark, f"{path}/{day}/{VERSION}={version}")[1]):
            raise RuntimeError(f"could not move {source} into the table")
    return version


def append_version(df: DataFrame, path: str, day_col: str, kind: str, tag: str | int | None = None,
                   days: Iterable[str | None] | None = None) -> str:
    """Add ``df`` as one new version of the days it holds; returns the version.

    A full version replaces the stored ``days``, or the whole table if none are
    given, also where ``df`` has no rows for them.
    """
    spark = df.sparkSession
    existing = {} if kind == DELTA else {
        day: _names(spark, f"{path}/{day}", f"{VERSION}=") for day in _day_folders(spark, path, day_col, days)}
    return _write_version(df, path, day_col, kind, tag, existing)


def replace_days(df: DataFrame, path: str, day_col: str, days: list[str], tag: str | int) -> str:
    """Store whole days for :func:`read_newest`; a day without rows becomes empty."""
    folders = _day_folders(df.sparkSession, path, day_col, days)
    return _write_version(df, path, day_col, DELTA, tag, {day: [] for day in folders})


def _read(spark: SparkSession, path: str, day_col: str, folders: dict[str, list[str]]) -> DataFrame:
    stored = _read_text(spark, f"{path}/{SCHEMA}")
    if stored is None:
        raise FileNotFoundError(f"no table at {path}")
    fields = [f for f in T.StructType.fromJson(json.loads(stored)).fields if f.name != day_col]
    schema = T.StructType([*fields, T.StructField(day_col, T.StringType()), T.StructField(VERSION, T.StringType())])
    paths = [f"{path}/{day}/{version}" for day, versions in folders.items() for version in versions]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", path).schema(schema).parquet(*paths)


def read_versions(spark: SparkSession, path: str, day_col: str, days: list[str] | None = None) -> DataFrame:
    """All rows of the current versions; the day column is read as text.

    ``days`` limits the read, and the listing of folders, to those days.
    """
    return _read(spark, path, day_col, _current(spark, path, day_col, days))


def read_newest(spark: SparkSession, path: str, day_col: str) -> DataFrame:
    """Each day's newest version alone, for tables whose every write holds whole days."""
    newest = {day: _names(spark, f"{path}/{day}", f"{VERSION}=")[-1:] for day in _day_folders(spark, path, day_col, None)}
    return _read(spark, path, day_col, newest)


def read_days_by_state(spark: SparkSession, path: str, day_col: str,
                       days: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """``(settled, open)`` rows of the current versions.

    Settled days have one full version and nothing else, so their rows are
    already one per key and need no reduction; open days still have deltas
    to reduce.
    """
    current = _current(spark, path, day_col, days)
    settled = {day: v for day, v in current.items() if len(v) == 1 and f"-{FULL}-" in v[0]}
    still_open = {day: v for day, v in current.items() if day not in settled}
    return _read(spark, path, day_col, settled), _read(spark, path, day_col, still_open)


def reduce_earliest(rows: DataFrame, keys: list[str], order: list[str],
                    columns: list[str]) -> DataFrame:
    """One row per key with the smallest ``order`` tuple (partial aggregation first)."""
    rest = [c for c in columns if c not in keys and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return (rows.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest])
            .select(*columns))


def read_earliest_per_key(spark: SparkSession, path: str, day_col: str, keys: list[str],
                          order: list[str], columns: list[str],
                          days: list[str] | None = None) -> DataFrame:
    """One row per key (keys include the day column), smallest ``order`` wins.

    Settled days are read as stored; only days with newer deltas are reduced.
    """
    if day_col not in keys:
        raise ValueError("keys must include the day column for per-day settled reads")
    settled, still_open = read_days_by_state(spark, path, day_col, days)
    reduced = reduce_earliest(still_open, keys, order, columns)
    return settled.select(*columns).unionByName(reduced)


def reduce_latest(rows: DataFrame, keys: list[str], columns: list[str],
                  order: list[str] | None = None) -> DataFrame:
    """One row per key from the newest version (ties by ``order``, largest wins)."""
    order = [VERSION, *(order or [])]
    rest = [c for c in columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return (rows.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest])
            .select(*columns))


def compact_days(spark: SparkSession, path: str, day_col: str, days: list[str],
                 reduce: Callable[[DataFrame], DataFrame]) -> str:
    """Rewrite ``days`` of a table as one full version each, reduced by ``reduce``.

    Exactly the versions that are read are replaced, so readers see the same
    rows before, during and after, and rows committed meanwhile stay.
    """
    if not days:
        return ""
    current = _current(spark, path, day_col, days)
    return _write_version(reduce(_read(spark, path, day_col, current)), path, day_col, FULL, "compact", current)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was ever written to the table, if only no rows."""
    fs, schema = _fs_path(spark, f"{path}/{SCHEMA}")
    return fs.exists(schema)
