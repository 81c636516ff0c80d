"""Benchmark passages inside training documents, found by winnowed fingerprints.

Every window of ten words is represented by its smallest five-word hash; the
fingerprints of a text are the distinct ones among them.  A passage of ten
words or more that a document shares with an item has equal fingerprints on
both sides, so none is missed.  Windows whose fingerprint no item has are
dropped where they are read, by a bitmap of fixed size; the rest are joined
with the items' fingerprints and extended to whole windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm import bytewords as bw
from shoplens.llm.store import documents, stored
from shoplens.sources.tables import read_table

WINDOW, GRAM = 10, 5
#: Bits of the fingerprint filter, 1 MB, whatever the number of items.
FILTER_BITS = 23
HIT = "array<struct<fingerprint long, window long, start int, length int>>"


def _windows(hashes: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First word, fingerprint and hash of all windows of ``length`` words, and their number per text."""
    first, each = bw.shingle_starts(counts, length)
    whole = bw.gram_hashes(hashes, first, length)
    if length < WINDOW or not len(first):
        return first, whole, whole, each
    grams = bw.gram_hashes(np.concatenate((hashes, np.zeros(GRAM, np.uint64))), np.arange(len(hashes)), GRAM)
    least = grams[first]
    for j in range(1, WINDOW - GRAM + 1):
        np.minimum(least, grams[first + j], out=least)
    return first, least, whole, each


def _scan(lengths: list[int], bits: np.ndarray | None):
    """Rows ``id, mark, n_words, hits``; without ``bits``, the windows of items, short items as one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in bw.text_slices(batch.column(1)):
                found = bw.find_words(data, offsets, bw.ALPHANUMERIC)
                hashes, counts = found.hashes(), found.counts
                begin = np.cumsum(counts) - counts
                within = np.arange(len(hashes), dtype=np.uint64) - np.repeat(begin, counts).astype(np.uint64)
                sums = np.concatenate(([np.uint64(0)], np.cumsum(bw.mix(hashes + within), dtype=np.uint64)))
                marks = sums[begin + counts] - sums[begin]
                parts = []
                for length in lengths:
                    first, least, whole, each = _windows(hashes, counts, length)
                    text = np.repeat(np.arange(len(counts)), each)
                    if bits is not None:
                        hit = bits[least >> np.uint64(70 - FILTER_BITS)] >> (least >> np.uint64(64 - FILTER_BITS) & np.uint64(63)) & np.uint64(1) == 1
                    else:
                        hit = (counts[text] == length) | (length == WINDOW)
                    parts.append((text[hit], least[hit], whole[hit], first[hit] - begin[text[hit]],
                                  np.full(hit.sum(), length)))
                text, least, whole, start, length = (np.concatenate(x) for x in zip(*parts))
                order = np.argsort(text, kind="stable")
                hits = pa.StructArray.from_arrays(
                    [pa.array(bw.signed(least[order])), pa.array(bw.signed(whole[order])),
                     pa.array(start[order].astype(np.int32)), pa.array(length[order].astype(np.int32))],
                    names=["fingerprint", "window", "start", "length"])
                ends = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=len(counts))))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(bw.signed(marks)), pa.array(counts.astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), hits)], names=["id", "mark", "n_words", "hits"])
    return run


def _filter_bits(items: DataFrame) -> np.ndarray:
    """A bitmap of the first bits of all fingerprints."""
    rows = (items.groupBy(F.shiftrightunsigned("fingerprint", 70 - FILTER_BITS).alias("i"))
            .agg(F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned(fingerprint, {64 - FILTER_BITS}) & 63 as int)))")
                 .alias("b")).collect())
    bits = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    for i, b in rows:
        bits[i] = b
    return bits.view(np.uint64)


def benchmark_overlap(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each document's text stands in benchmark items.

    Takes ``doc_id, text`` and ``item_id, text``; other columns are ignored.
    Words are runs of digits, letters and non-ASCII characters, A-Z in lower
    case.  An item's windows are its runs of ten words, or the whole item if it
    is shorter; a document word inside any occurrence of a window is hit.

    Returns per row ``doc_id, n_words, n_hit, item_ids, contaminated``, where
    ``item_ids`` are the items with occurring windows, as sorted text.  Null or
    empty texts have no words.  An item without an id can hit, but isn't named.
    """
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("string"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, mark long, n_words long, hits {HIT}"
    item_texts = items.select(F.col("item_id").cast("string").alias("id"), F.col("text").cast("string"))
    wanted = stored(item_texts.mapInArrow(_scan(list(range(1, WINDOW + 1)), None),
                                          f"id string, mark long, n_words long, hits {HIT}")
                    .select("id", F.explode("hits").alias("hit"))
                    .select(F.col("id").alias("item_id"), "hit.fingerprint", "hit.window", "hit.length")
                    .distinct(), "benchmark-windows")
    lengths = sorted(r[0] for r in wanted.select("length").distinct().collect())  # ten at most
    scanned = stored(texts.mapInArrow(_scan(lengths or [WINDOW], _filter_bits(wanted)), schema), "benchmark-hits")

    found = (scanned.select("id", "mark", F.explode("hits").alias("hit")).select("id", "mark", "hit.*").distinct()
             .join(wanted, ["fingerprint", "window", "length"]))
    named = found.groupBy("id", "mark").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    before = Window.partitionBy("id", "mark").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    covered = (found.select("id", "mark", "start", "length").distinct()
               .withColumn("reached", F.coalesce(F.max(end).over(before), F.lit(0)))
               .groupBy("id", "mark")
               .agg(F.sum(F.greatest(F.lit(0), end - F.greatest("start", "reached"))).alias("n_hit")))
    base = scanned.select("id", "mark", "n_words").alias("d")
    for part, alias in ((named, "n"), (covered, "c")):
        base = base.join(part.alias(alias), F.expr(f"d.id <=> {alias}.id and d.mark = {alias}.mark"), "left")
    return base.select(F.col("d.id").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                       F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                       F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The overlap of every document with the benchmark, its items as a digest."""
    found = benchmark_overlap(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
