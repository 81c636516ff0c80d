"""The best-matching documents of each query text, ranked by weighted shared words.

One pass keeps from every document only the words that queries have, with their
counts.  A second pass takes these documents in groups of bounded size.  In each
group, every word's posting list is cut into blocks of similar documents, and a
block's summary is the highest value of each word in it.  A query's score against
a summary is at least that of any document in the block, so blocks and whole
lists are passed over only if they provably hold no document good enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm import bytewords as bw
from shoplens.llm.store import documents, limit_batches, stored
from shoplens.sources.tables import read_table

#: Characters of query text searched for in one go.
QUERY_CHARS = 1 << 24
#: Queries that share a table of word weights, and the words of such a table.
QUERY_GROUP, GROUP_WORDS = 256, 8192
#: Documents per group, documents per block, and length of the vectors that tell which are similar.
DOC_GROUP, BLOCK, DIRECTIONS = 4096, 64, 16
POSTINGS = "doc_id long, n long, terms array<int>, counts array<int>"


def _scan(vocabulary: np.ndarray):
    """Each document's number of words, and those in the vocabulary with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in bw.text_slices(batch.column(1)):
                found = bw.find_words(data, offsets, bw.ALPHANUMERIC)
                hashes = found.hashes()
                term = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                wanted = vocabulary[term] == hashes
                text = np.repeat(np.arange(end - row), found.counts)
                pairs, counts = np.unique(text[wanted] * len(vocabulary) + term[wanted], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(end - row + 1) * len(vocabulary)).astype(np.int32)
                lists = (pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32)))
                         for values in (pairs % len(vocabulary), counts))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(found.counts.astype(np.int64)), *lists],
                                                 names=["doc_id", "n", "terms", "counts"])
    return run


class QueryGroup:
    """Some queries, the words they have, and the best documents found for each so far."""

    def __init__(self, queries: list[tuple[int, np.ndarray, np.ndarray]], weights: np.ndarray, k: int):
        self.numbers = np.array([number for number, _, _ in queries])
        terms = np.unique(np.concatenate([terms for _, terms, _ in queries]))
        order = np.argsort(-weights[terms], kind="stable")   # rare words first: they tell most
        self.terms, self.column = terms, np.argsort(order)
        self.columns = [self.column[np.searchsorted(terms, of)] for _, of, _ in queries]
        self.values = [weights[of] * counts for _, of, counts in queries]
        self.weight = np.zeros((len(terms), len(queries)), np.int64)
        for i, (columns, values) in enumerate(zip(self.columns, self.values)):
            self.weight[columns, i] = values
        self.scores = np.zeros((len(queries), k), np.int64)
        self.ids = np.zeros((len(queries), k), np.int64)

    def blocks(self, docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A posting list in blocks: each document joins the most similar of evenly chosen ones."""
        if len(docs) <= BLOCK:
            return docs, np.zeros(1, np.int64)
        nearest = np.argmax(places[docs] @ places[docs[::BLOCK]].T, axis=1)
        order = np.argsort(nearest, kind="stable")
        return docs[order], np.flatnonzero(np.diff(nearest[order], prepend=-1))

    def search(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """Take the documents ``ids`` into account; the rest are their postings."""
        at = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        own = self.terms[at] == term
        doc, column, impact = doc[own], self.column[at[own]], impact[own]
        table = np.zeros((len(ids), len(self.terms)), np.int32)
        table[doc, column] = impact
        directions = np.random.default_rng(1).standard_normal((len(self.terms), DIRECTIONS), np.float32)
        places = np.concatenate([table[i:i + 256].astype(np.float32) @ directions for i in range(0, len(table), 256)])
        places /= np.linalg.norm(places, axis=1, keepdims=True) + np.float32(1e-9)
        order = np.argsort(column, kind="stable")
        lists = np.split(doc[order], np.searchsorted(column[order], np.arange(1, len(self.terms))))
        # What a document can still score by a query's words from this one on.
        reach = np.cumsum((table.max(axis=0, initial=0)[:, None] * self.weight)[::-1], axis=0)[::-1]
        seen = np.zeros((len(self.numbers), len(ids)), bool)
        for at, docs in enumerate(lists):
            asking = np.flatnonzero((self.weight[at] > 0) & (reach[at] >= np.maximum(self.scores[:, -1], 1)))
            if not len(docs) or not len(asking):
                continue
            docs, starts = self.blocks(docs, places)
            used = np.flatnonzero(self.weight[:, asking].any(axis=1))
            summary = np.maximum.reduceat(table[np.ix_(docs, used)], starts, axis=0)
            bounds = summary @ self.weight[np.ix_(used, asking)]
            sizes = np.diff(starts, append=len(docs))
            for query, bound in zip(asking, bounds.T):
                near = docs[np.repeat(bound >= max(self.scores[query, -1], 1), sizes)]
                near = near[~seen[query, near]]
                if len(near):
                    seen[query, near] = True
                    self.keep(query, ids[near], table[np.ix_(near, self.columns[query])] @ self.values[query])

    def keep(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        scores, ids = np.concatenate((self.scores[query], scores)), np.concatenate((self.ids[query], ids))
        best = np.lexsort((ids, -scores))[:self.scores.shape[1]]
        self.scores[query], self.ids[query] = scores[best], ids[best]


def _groups(queries: list[tuple[int, np.ndarray, np.ndarray]], weights: np.ndarray, k: int) -> Iterator[QueryGroup]:
    """The queries in groups of bounded size; a longer query has a group of its own."""
    group, words = [], 0
    for query in queries:
        if group and (len(group) == QUERY_GROUP or words + len(query[1]) > GROUP_WORDS):
            yield QueryGroup(group, weights, k)
            group, words = [], 0
        group.append(query)
        words += len(query[1])
    if group:
        yield QueryGroup(group, weights, k)


def _rank(queries, weights: np.ndarray, n_docs: int, n_words: int, k: int):
    """Each task's k best documents per query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = list(_groups(queries, weights, k))
        for batch in batches:
            for row in range(0, len(batch), DOC_GROUP):
                part = batch.slice(row, DOC_GROUP)
                ids, n = (part.column(i).to_numpy() for i in (0, 1))
                doc = np.repeat(np.arange(len(part)), np.diff(part.column(2).offsets.to_numpy()))
                term, count = (part.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
                length = 75 + 25 * n * n_docs // n_words
                impact = 1_000_000_000 * count // (1000 * count + 12 * length[doc])
                for group in groups:
                    group.search(ids, doc, term, impact)
        for group in groups:
            at, place = np.nonzero(group.scores)
            yield pa.RecordBatch.from_arrays([pa.array(group.numbers[at].astype(np.int32)), pa.array(group.ids[at, place]),
                                              pa.array(group.scores[at, place])], names=["query", "doc_id", "score"])
    return run


def _search_block(texts: DataFrame, items: pa.Table, k: int) -> DataFrame | None:
    column = items["text"].combine_chunks()
    data, offsets = bw.text_buffer(column.chunk(0) if isinstance(column, pa.ChunkedArray) else column)
    found = bw.find_words(data, offsets, bw.ALPHANUMERIC)
    vocabulary, terms = np.unique(found.hashes(), return_inverse=True)
    queries = [(i, *np.unique(own, return_counts=True)) for i, own in enumerate(np.split(terms, np.cumsum(found.counts)[:-1])) if len(own)]
    if not queries:
        return None
    postings = stored(texts.mapInArrow(_scan(vocabulary), POSTINGS).where("n > 0"), "postings")
    n_docs, n_words = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    counted = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()  # one row per word of the queries
    holding[counted["term"].to_numpy()] = counted["count"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()])
    found = postings.mapInArrow(_rank(queries, weights, n_docs, n_words, k), "query int, doc_id long, score long")
    numbered = pa.table({"query": pa.array(range(len(items)), pa.int32()), "item_id": items["item_id"]})
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(f"rank <= {k}")
            .join(texts.sparkSession.createDataFrame(numbered), "query").select("item_id", "rank", "doc_id", "score"))


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents for each item's text: ``item_id, rank, doc_id, score``.

    Takes ``doc_id, text`` and ``item_id, text``; other columns are ignored.
    Words are runs of digits, letters and non-ASCII characters, A-Z in lower
    case.  A document scores by each word of the item, repeats included: more for
    a word that few documents have and that it has often, less if it is long.
    Only scores above zero count, and ties go to the smaller doc_id.

    Null and empty texts have no words, so they are no results and get none.
    Documents without an id are left out.  Repeated documents count each,
    repeated items once; different texts of one item_id are ranked separately.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    items = items.select("item_id", F.col("text").cast("string").alias("text")).where("text != ''").distinct()
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS)
    found = [_search_block(texts, items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == i).toArrow(), k) for i in range(blocks)]
    found = [part for part in found if part is not None]
    if not found:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return reduce(DataFrame.union, found)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that come closest to each benchmark item."""
    return best_documents(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
