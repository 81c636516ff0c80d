"""Exact nearest vectors by inner product, selected through score histograms.

Queries are taken in blocks of bounded size, and every task scores all its
vectors against a block.  Instead of scores, tasks return counts per score
range.  The summed counts tell in which range a query's k-th best score lies;
that range is divided again until few vectors stand above its lower end.  Only
those are then ranked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.store import stored
from shoplens.sources.tables import read_table

#: Queries scored in one go, a few MB with their vectors.
QUERY_BLOCK = 8192
BINS = 256
SCORES_AT_ONCE = 1 << 21


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Equal-length rows of whole numbers; shorter vectors end in zeros."""
    values = np.floor(256 * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    sizes = np.diff(column.offsets.to_numpy())
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), max(width, sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out[:, :width]


def _scored(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray, exact: bool):
    """Blocks of vector ids and their scores per query; a query's own vector has none (the least number)."""
    kind = np.float64 if exact else np.int64
    against = queries.T.astype(kind)
    rows = max(1, SCORES_AT_ONCE // max(1, len(ids)))
    for batch in batches:
        for at in range(0, len(batch), rows):
            part = batch.slice(at, rows)
            own = part.column(0).to_numpy(zero_copy_only=False)
            scores = (_matrix(part.column(1), queries.shape[1]).astype(kind) @ against).astype(np.int64)
            place = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
            same = np.flatnonzero(ids[place] == own)
            scores[same, place[same]] = np.iinfo(np.int64).min
            yield own, scores


def _count(k: int, ids, queries, exact, low, width):
    """Counts per query and score range, from the top down to the task's own k-th best."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(ids), BINS + 1), np.int64)
        for _, scores in _scored(batches, ids, queries, exact):
            rows, at = np.nonzero(scores >= low)
            bins = np.minimum((scores[rows, at] - low[at]) // width[at], BINS)
            counts += np.bincount(at * (BINS + 1) + bins, minlength=counts.size).reshape(counts.shape)
        above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
        at, bins = np.nonzero((counts > 0) & (above < k))
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(bins.astype(np.int32)),
                                          pa.array(counts[at, bins])], names=["query", "bin", "n"])
    return run


def _select(k: int, ids, queries, exact, low):
    """Each task's k best vectors per query among those that reach the query's limit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((3, 0), np.int64)
        for own, scores in _scored(batches, ids, queries, exact):
            rows, at = np.nonzero((scores >= low) & (scores > np.iinfo(np.int64).min))
            best = np.concatenate((best, [at, own[rows], scores[rows, at]]), axis=1)
            best = best[:, np.lexsort((best[1], -best[2], best[0]))]
            place = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
            best = best[:, place < k]
        yield pa.RecordBatch.from_arrays([pa.array(ids[best[0]]), pa.array(best[1]), pa.array(best[2])],
                                         names=["query_id", "vec_id", "score"])
    return run


def _search_block(vectors: DataFrame, block: pa.Table, longest: float, k: int) -> DataFrame:
    block = block.sort_by("vec_id").combine_chunks()
    ids = block["vec_id"].to_numpy()
    column = block["embedding"].combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    queries = _matrix(column, int(np.diff(column.offsets.to_numpy()).max(initial=0)))
    reach = np.linalg.norm(queries, axis=1) * longest + 2
    exact = bool(reach.max() < 2**53)  # whole numbers up to there are exact as floating point
    low = -np.minimum(reach, 2.0**61).astype(np.int64)
    width = -(2 * low) // BINS + 1
    begin = low.copy()
    while True:
        counted = (vectors.mapInArrow(_count(k, ids, queries, exact, low, width), "query int, bin int, n long")
                   .groupBy("query", "bin").agg(F.sum("n").alias("n")))
        down = Window.partitionBy("query").orderBy(F.desc("bin"))
        rows = (counted.withColumn("reached", F.sum("n").over(down)).where(f"reached >= {k}")
                .groupBy("query").agg(F.max("bin"), F.min("reached")).toArrow())  # one row per query of the block
        at, bins, reached = (rows[i].to_numpy() for i in range(3))
        narrow = np.full(len(ids), -1)
        narrow[at] = bins
        known = narrow >= 0
        inside = known & (narrow < BINS)
        low = np.where(inside, low + narrow * width, np.where(known, low, begin))
        wide = np.zeros(len(ids), dtype=bool)
        wide[at] = reached > 8 * k
        if not (wide & (width > 1)).any():
            break
        width = np.where(wide, np.maximum(1, -(-width // BINS)), width)
    return stored(vectors.mapInArrow(_select(k, ids, queries, exact, low), "query_id long, vec_id long, score long"),
                  "best-scores")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors of highest inner product for each query: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored.
    Components x count as floor(256 x), and scores are whole numbers.  Ties go
    to the smaller vec_id.  A query's own vec_id is no candidate.  Rows take no
    part if id or vector is null or a component is null or not finite.  Of
    vectors of unequal length, the common part counts.  Repeated vectors count
    each, repeated queries once.  Without queries the result is empty.
    """
    fit = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = lambda df: df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & fit)
    vectors, queries = clean(vectors), clean(queries).dropDuplicates(["vec_id"])
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + F.pow(F.floor(256 * x.cast("double")), F.lit(2.0))))
    longest = vectors.agg(F.max(length)).first()[0] or 0.0
    blocks = -(-queries.count() // QUERY_BLOCK)
    found = [_search_block(vectors, block, longest, k) for block in (
        queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i).toArrow() for i in range(blocks)) if len(block)]
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(f"rank <= {k}")
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
