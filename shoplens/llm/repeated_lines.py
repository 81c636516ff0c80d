"""Removal of passages that documents repeat, found as windows of three lines.

Texts are cut into lines where their content says so: at line feeds, after
punctuation, after words with certain endings, and between equal words.  A
passage is thus cut alike from its first few words on, wherever it starts and
stands.  Only where nothing of this occurs, a line ends after 16 words.
Three consecutive lines are a window.  A window that occurred before, in an
earlier document or earlier in its own, covers its lines, and runs of covered
lines are cut out.  Inside a paragraph, where a few words recur by chance, a run has
to be long enough as a whole.  All steps are built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.store import documents, stored

#: Characters that end a line if a word ends in them: punctuation, and some letters of several scripts.
ENDINGS = ".!?,;:dDйяνةהी는"
#: Punctuation that ends a line without a blank behind it.
CLOSING = "。、，！？；"
#: A line with the blanks and line feeds behind it.  The lines of a text join to the text.
LINE = rf"(?:(WORD)(?<![{ENDINGS}]) +(?=[^ \n])(?!\1(?:[ \n]|\z))){{0,15}}+WORD[ \n]*|[ \n]+"
PLAIN = LINE.replace("WORD", r"[^ \n]+")
CLOSED = LINE.replace("WORD", rf"(?=[^ \n])[^ \n{CLOSING}]*+[{CLOSING}]*+")
#: Repeated runs of fewer characters occur by chance inside paragraphs.
LEAST_CHARS = 60


def _lines() -> F.Column:
    """The lines of ``text``; the faster pattern gives the same ones where there is no closing punctuation."""
    cut = lambda pattern: F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    return F.when(F.col("text").rlike(f"[{CLOSING}]"), cut(CLOSED)).otherwise(cut(PLAIN))


def _window_hashes(lines: str) -> F.Column:
    """Hashes of all windows in order, from the hashes of the ``lines``."""
    pairs = F.zip_with(lines, F.slice(lines, 2, 1 << 30), lambda a, b: F.xxhash64(a, b))
    windows = F.zip_with(pairs, F.slice(lines, 3, 1 << 30), lambda ab, c: F.xxhash64(ab, c))
    return F.slice(windows, F.lit(1), F.greatest(F.size(lines) - 2, F.lit(0)))


def _repeated_ranges(docs: DataFrame) -> DataFrame:
    """``id, mark, ranges``: the runs of repeated lines of each text, as ``first`` and ``last`` line."""
    lines = F.transform(_lines(), lambda x: F.xxhash64(F.btrim(x, F.lit(" \n"))))
    windows = stored(docs.where("id is not null and text is not null").select("id", "mark", lines.alias("lines"))
                     .select("id", "mark", _window_hashes("lines").alias("windows")), "line-windows")
    placed = windows.select("id", "mark", F.posexplode("windows").alias("line", "window"))
    first = (placed.groupBy("window").agg(F.min("id").alias("first_id"), F.count("*").alias("times"))
             .where("times > 1").select("window", "first_id"))
    of_text = Window.partitionBy("id", "mark")
    later = (placed.join(first, "window").repartition("id", "mark")
             .withColumn("own_first", F.min("line").over(Window.partitionBy("id", "mark", "window")))
             .where("id > first_id or line > own_first")
             .withColumn("gap", F.col("line") - F.lag("line").over(of_text.orderBy("line")) > 2)
             .withColumn("run", F.sum(F.when(F.col("gap"), 1).otherwise(0)).over(of_text.orderBy("line"))))
    return (later.groupBy("id", "mark", "run").agg(F.min("line").alias("first"), (F.max("line") + 2).alias("last"))
            .groupBy("id", "mark").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("ranges")))


def remove_repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``docs`` without repeated passages, and with the number of ``removed_lines``.

    The occurrence in the smallest doc_id stays, and in that text the first one.
    Every row stays, though its text may become empty; ``n_chars``, if there is
    such a column, follows the text.  Null texts stay null.  Rows without a
    doc_id are left as they are, and so are repeated rows among themselves.
    Texts of fewer than three lines repeat nothing.  A repeated run that begins and
    ends at line feeds goes however short it is; one that begins or ends inside a
    paragraph goes if it has ``least_chars`` characters.  Other columns pass through.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text"))
    rows = rows.withColumn("mark", F.xxhash64("text"))
    ranges = stored(_repeated_ranges(rows), "repeated-lines")
    joined = rows.join(ranges.hint("shuffle_hash"), ["id", "mark"], "left").withColumn(
        "lines", F.when(F.col("ranges").isNotNull(), _lines()))
    long = lambda r: F.length(F.array_join(F.slice("lines", r["first"] + 1, r["last"] - r["first"] + 1), "")) >= least_chars
    breaks = lambda i: F.contains(F.get("lines", i), F.lit("\n"))
    whole = lambda r: ((r["first"] == 0) | breaks(r["first"] - 1)) & ((r["last"] == F.size("lines") - 1) | breaks(r["last"]))
    joined = joined.withColumn("ranges", F.filter("ranges", lambda r: whole(r) | long(r)))
    # The lines kept lie between the end of one range and the start of the next.
    ends = F.concat(F.array(F.lit(-1)), F.transform("ranges", lambda r: r["last"]))
    starts = F.concat(F.transform("ranges", lambda r: r["first"]), F.array(F.size("lines")))
    kept = F.transform(F.arrays_zip(ends.alias("e"), starts.alias("s")),
                       lambda g: F.array_join(F.slice(F.col("lines"), g["e"] + 2, g["s"] - g["e"] - 1), ""))
    removed = F.aggregate("ranges", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    text = F.when(F.col("ranges").isNull(), F.col("text")).otherwise(F.array_join(kept, ""))
    joined = joined.withColumns({"new": text, "removed": F.coalesce(removed, F.lit(0))})
    changed = {"text": F.col("new"), "n_chars": F.length("new").cast("long")}
    return joined.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns if c != "removed_lines"],
                         F.col("removed").alias("removed_lines"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the passages cut out that an earlier document has."""
    return remove_repeated_lines(documents(spark, tables_dir))
