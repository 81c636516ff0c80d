"""Near-duplicate documents: MinHash bands, signature verification, connected components.

1. Every text becomes the set of its distinct word shingles.  Texts with equal
   sets form one class, and only the class's smallest document goes on.
2. 512 universal hash minima in 64 bands of 8 rows put similar sets into common
   buckets.  Two sets of similarity 0.8 miss each other in all bands with
   probability 8e-6, sets of similarity 0.2 meet with probability 2e-4.
3. Documents connected through buckets form families.  Inside a family, pairs
   whose signatures agree enough are compared on their full sets.  A large
   family is dealt out as pairs of bounded blocks, and each task returns only
   links that join something new, never all pairs.
4. The links' connected components are the groups of near-duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import bytewords as bw
from shoplens.llm.components import components
from shoplens.llm.store import documents, limit_batches, stored

BANDS, ROWS = 64, 8
#: A block of a family holds about this many documents, or shingles, at most.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 512, 1_000_000
#: Minima compared before full sets are; an estimate this far below the limit
#: (five standard deviations at 0.8) rules a pair out.
CHECKED_MINIMA, SLACK = 128, 0.18

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 1 << 31, BANDS * ROWS, dtype=np.int64).astype(np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_TERMS = _rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.int64).astype(np.uint32)[:, None]


def _minima(shingle_set: np.ndarray, number: int = BANDS * ROWS) -> np.ndarray:
    """The smallest value of the set under each of ``number`` hash functions."""
    x = (shingle_set >> np.uint64(32)).astype(np.uint32)
    least = np.full(number, 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(x), 256):
        block = _FACTORS[:number] * x[None, i:i + 256]
        block += _TERMS[:number]
        np.minimum(least, block.min(axis=1), out=least)
    return least


def _sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """The row number and the sorted distinct shingle hashes of every text."""
    for row, _, data, offsets in bw.text_slices(column):
        found = bw.find_words(data, offsets, bw.NOT_SPACE)
        values, counts = bw.shingles(found.hashes(), found.counts, words)
        ends = np.cumsum(counts)
        for i, (low, high) in enumerate(zip(ends - counts, ends)):
            one = np.sort(values[low:high])
            if len(one) > 1:
                one = one[np.concatenate(([True], one[1:] != one[:-1]))]
            yield row + i, one


def _signatures(words: int):
    places = bw.mix(np.arange(100, 100 + BANDS * ROWS, dtype=np.uint64)).reshape(BANDS, ROWS) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.zeros(len(batch), np.int64)
            marks = np.zeros((2, len(batch)), np.uint64)
            bands = np.zeros((len(batch), BANDS), np.uint64)
            for row, one in _sets(batch.column(1), words):
                if len(one):
                    sizes[row] = len(one)
                    marks[:, row] = one.sum(dtype=np.uint64), bw.mix(one).sum(dtype=np.uint64)
                    least = _minima(one).reshape(BANDS, ROWS).astype(np.uint64)
                    bands[row] = bw.mix((least * places).sum(axis=1, dtype=np.uint64))
            used = np.concatenate(([0], np.cumsum(np.where(sizes > 0, BANDS, 0)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(bw.signed(marks[0])), pa.array(bw.signed(marks[1])),
                 pa.ListArray.from_arrays(pa.array(used), pa.array(bw.signed(bands[sizes > 0].ravel())))],
                names=["doc_id", "n_shingles", "mark_a", "mark_b", "bands"])
    return run


def _shingle_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = [batch.column(i) for i in range(1, batch.num_columns)]
            for row, one in _sets(batch.column(0), words):
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(row, 1) for c in rest),
                     pa.ListArray.from_arrays(pa.array([0, len(one)], pa.int32()), pa.array(bw.signed(one)))],
                    names=[*batch.schema.names[1:], "shingles"])
    return run


def _link_members(percent: int):
    """Links that connect the similar documents of one group of rows, one per document at most."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        ids, sets = rows["doc_id"].to_numpy(), [np.asarray(s, dtype=np.int64) for s in rows["shingles"]]
        sizes = np.array([len(s) for s in sets])
        signatures = np.stack([_minima(s.view(np.uint64), CHECKED_MINIMA) for s in sets])
        _, flat = np.unique(np.concatenate(sets), return_inverse=True)
        own = np.split(flat, np.cumsum(sizes)[:-1])
        marked = np.zeros(len(flat), dtype=bool)
        least = max(0.0, percent / 100 - SLACK) * CHECKED_MINIMA
        waiting, links = np.arange(1, len(ids)), []
        frontier = [0]
        while len(waiting):
            if not frontier:
                frontier, waiting = [waiting[0]], waiting[1:]
                continue
            i = frontier.pop()
            marked[own[i]] = True
            near = (signatures[waiting] == signatures[i]).sum(axis=1) >= least
            linked = np.zeros(len(waiting), dtype=bool)
            for k in np.flatnonzero(near):
                common = int(marked[own[waiting[k]]].sum())
                linked[k] = 100 * common >= percent * (sizes[i] + sizes[waiting[k]] - common)
            marked[own[i]] = False
            for j in waiting[linked]:
                links.append((ids[i], ids[j]))
                frontier.append(j)
            waiting = waiting[~linked]
        return pd.DataFrame(links, columns=["u", "v"], dtype="int64")
    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are similar.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Words are runs of
    anything but ASCII white space, with A-Z in lower case.  Two documents are
    linked if their common shingles are at least ``percent`` % of all shingles
    of both.  A text of fewer words is one shingle; a text without words, or
    null, is linked with nothing.

    Returns per row ``doc_id, n_shingles, component_id, kept``: the smallest
    doc_id reachable over links, and whether it is the row's own.  Repeated rows
    get the same result.  Rows without a doc_id form no links and are kept.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(texts.mapInArrow(_signatures(words),
                                     "doc_id long, n_shingles long, mark_a long, mark_b long, bands array<long>"),
                    "signatures")
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    classes = usable.groupBy("mark_a", "mark_b").agg(F.min("doc_id").alias("first_id"))

    banded = (usable.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
              .select("doc_id", F.explode("bands").alias("band")))
    hubs = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    families = stored(components(banded.join(hubs, "band").select("doc_id", "hub")), "families")

    blocks = (families.join(usable, F.col("node") == F.col("doc_id"))
              .groupBy("component")
              .agg(F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES))
                   .cast("int").alias("blocks")))
    members = (texts.join(families.join(blocks, "component"), F.col("doc_id") == F.col("node"))
               .select("text", "doc_id", "component", "blocks")
               .mapInArrow(_shingle_sets(words), "doc_id long, component long, blocks int, shingles array<long>")
               .where(F.size("shingles") > 0))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), own))
    paired = (members.withColumn("other", F.explode(other))
              .withColumns({"low": F.least(own, "other"), "high": F.greatest(own, "other")}))
    links = (paired.select("component", "low", "high", "doc_id", "shingles")
             .groupBy("component", "low", "high").applyInPandas(_link_members(percent), "u long, v long"))

    reached = components(links)
    return (signed.select("doc_id", "n_shingles", "mark_a", "mark_b")
            .join(classes, ["mark_a", "mark_b"], "left")
            .join(reached, F.when(F.col("n_shingles") > 0, F.col("first_id")) == F.col("node"), "left")
            .select("doc_id", "n_shingles",
                    F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.coalesce("component", "first_id"))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by shingles of four words."""
    return near_duplicates(documents(spark, tables_dir), words=4)
