"""Blocking of web captures by URL lists as they stood when each page was fetched.

List entries come and go.  Dated additions and removals become intervals during
which an entry holds, and each capture is judged by the entries in force at its
fetch time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``list_name, entry, valid_from, valid_to`` from dated changes to lists.

    ``changes`` has ``list_name, entry, changed_at, action`` (``add`` or
    ``remove``).  An interval starts when an entry is added and ends, that
    instant excluded, at its next removal; it is open (null) without one.
    Repeated additions or removals change nothing.  Of changes at one instant,
    the removal counts as the later.  Changes with a null in any field are ignored.
    """
    entries = changes.select("list_name", F.lower(F.btrim("entry")).alias("entry"), "changed_at",
                             F.when(F.col("action") == "add", 0).when(F.col("action") == "remove", 1).alias("ends"))
    in_time = Window.partitionBy("list_name", "entry").orderBy("changed_at", "ends")
    turns = (entries.dropna().withColumn("before", F.lag("ends", 1, 1).over(in_time)).where("ends != before")
             .withColumn("valid_to", F.lead("changed_at").over(in_time)))
    return (turns.where("ends = 0 and (valid_to is null or valid_to > changed_at)")
            .select("list_name", "entry", F.col("changed_at").alias("valid_from"), "valid_to"))


def url_keys(url) -> F.Column:
    """What an entry can name of a URL: the host, each domain above it, and each folder of its path.

    ``https://a.example.org/x/y?q`` gives ``a.example.org``, ``example.org``,
    ``org``, ``a.example.org/x`` and ``a.example.org/x/y``.
    """
    rest = F.regexp_replace(F.lower(F.btrim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/@]*@)?|[?#].*$", "")
    host = F.regexp_replace(F.substring_index(rest, "/", 1), r":\d*$|\.$", "")
    labels = F.split(host, r"\.")
    folders = F.filter(F.slice(F.split(rest, "/"), 2, 1 << 30), lambda x: x != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(folders)),
                        lambda i: F.concat_ws("/", host, F.array_join(F.slice(folders, F.lit(1), i), "/")))
    return F.array_distinct(F.concat(domains, F.when(F.size(folders) > 0, paths).otherwise(F.array().cast("array<string>"))))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``page_id, url, fetched_at, blocked_by, blocked`` of every capture.

    ``blocked_by`` holds ``list: entry`` for each entry in force at ``fetched_at``
    that names the URL's host, a domain above it, or a folder of its path.
    Captures without a URL or fetch time are not blocked.  Repeated rows get
    the same result.  Each entry's intervals travel as one row, so a host with
    many captures is split between tasks like any skewed join.
    """
    histories = (validity_intervals(changes).groupBy("entry")
                 .agg(F.collect_list(F.struct("valid_from", "valid_to", "list_name")).alias("history")))
    pages = captures.select("page_id", "url", "fetched_at")
    # One row per distinct key and time: captures of one page at one instant are judged once.
    asked = (pages.where("url is not null and fetched_at is not null").select("url", "fetched_at").distinct()
             .withColumn("entry", F.explode(url_keys("url"))))
    holds = lambda h: (h["valid_from"] <= F.col("fetched_at")) & (h["valid_to"].isNull() | (F.col("fetched_at") < h["valid_to"]))
    blocked = (asked.join(histories, "entry")
               .select("url", "fetched_at", F.explode(F.filter("history", holds)).alias("h"), "entry")
               .groupBy("url", "fetched_at")
               .agg(F.array_sort(F.collect_set(F.concat_ws(": ", "h.list_name", "entry"))).alias("blocked_by")))
    return (pages.join(blocked, ["url", "fetched_at"], "left")
            .select("page_id", "url", "fetched_at", F.coalesce("blocked_by", F.array().cast("array<string>")).alias("blocked_by"))
            .withColumn("blocked", F.size("blocked_by") > 0))
