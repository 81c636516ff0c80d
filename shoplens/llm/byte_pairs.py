"""Byte-level BPE encoding and decoding by tree reduction.

A piece of text is halved until its parts are short, the parts are merged by
rank, and neighbours are joined again up the tree.  Joining re-encodes a window
around the boundary and widens it until the tokens on both of its edges are
stable: two neighbouring tokens are stable if encoding their joined bytes gives
the same two tokens, and a sequence is the encoding of its bytes exactly if all
neighbours in it are stable.  Decoding joins the tokens' bytes up a tree.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import bytewords as bw
from shoplens.llm.store import documents, limit_batches

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How a text is split before encoding, as the vocabulary's makers did.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts below U+0250, with the classes written out; the faster engine runs it.
COMMON_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f]+| ?[0-9\xb2\xb3\xb9\xbc-\xbe]+"
                r"| ?[^\t-\r\x20\x85\xa00-9A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f\xb2\xb3\xb9\xbc-\xbe]+"
                r"|[\t-\r\x20\x85\xa0]+(?![^\t-\r\x20\x85\xa0])|[\t-\r\x20\x85\xa0]+")
UNCOMMON = re.compile("[^\x00-\u024f]")
#: Parts up to this length are merged directly.
LEAF_BYTES = 32
CACHED_PIECES = 500_000
NO_RANK = 1 << 60


class Encoder(dict):
    """Token ids of text pieces, as the bytes of 32-bit numbers; pieces seen before are looked up."""

    def __init__(self, ranks_file: bytes):
        super().__init__()
        rows = (line.split() for line in ranks_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        # Which token two neighbours join to, for every way to cut a token in two.
        self.joined = {self.ranks[token[:i]] << 32 | self.ranks[token[i:]]: rank for token, rank in self.ranks.items()
                       for i in range(1, len(token)) if token[:i] in self.ranks and token[i:] in self.ranks}
        self.single = [self.ranks[bytes([b])] for b in range(256)]
        self.pairs: dict[int, list[int]] = {}
        self.table = np.empty(max(self.tokens) + 1, dtype=object)
        self.table[list(self.tokens)] = list(self.tokens.values())

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = array("i", self.encode_bytes(piece.encode())).tobytes()
        if len(piece) < 64:
            self[piece] = ids
        return ids

    def merge(self, data: bytes) -> list[int]:
        """Join the neighbours of lowest rank, the first of equals, until none is a token."""
        if len(data) > 64:
            return self._merge_long(data)
        joined, ids = self.joined.get, [self.single[b] for b in data]
        pairs = [joined(a << 32 | b, NO_RANK) for a, b in zip(ids, ids[1:])]
        while pairs and (lowest := min(pairs)) < NO_RANK:
            i = pairs.index(lowest)
            ids[i] = lowest
            del ids[i + 1], pairs[i]
            if i:
                pairs[i - 1] = joined(ids[i - 1] << 32 | lowest, NO_RANK)
            if i < len(pairs):
                pairs[i] = joined(lowest << 32 | ids[i + 1], NO_RANK)
        return ids

    def _merge_long(self, data: bytes) -> list[int]:
        """The same with a heap, for windows that grew."""
        n, ranks = len(data), self.ranks
        after, before, part = list(range(1, n + 1)), list(range(-1, n - 1)), [data[i:i + 1] for i in range(n)]
        heap = [(rank, i, data[i:i + 2]) for i in range(n - 1) if (rank := ranks.get(data[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, joined = heapq.heappop(heap)
            j = after[i]
            if part[i] is None or j >= n or len(part[i]) + len(part[j]) != len(joined):
                continue  # one of the two has grown since
            part[i], part[j], after[i] = joined, None, after[j]
            if after[i] < n:
                before[after[i]] = i
                if (rank := ranks.get(both := joined + part[after[i]])) is not None:
                    heapq.heappush(heap, (rank, i, both))
            if (h := before[i]) >= 0 and (rank := ranks.get(both := part[h] + joined)) is not None:
                heapq.heappush(heap, (rank, h, both))
        return [ranks[p] for p in part if p is not None]

    def encode_bytes(self, data: bytes) -> list[int]:
        if data in self.ranks:
            return [self.ranks[data]]
        if len(data) > LEAF_BYTES:
            middle = len(data) // 2
            return self.join(self.encode_bytes(data[:middle]), self.encode_bytes(data[middle:]))
        return self.merge(data)

    def pair(self, a: int, b: int) -> list[int]:
        """The encoding of two tokens' joined bytes; they are stable if it is the two again."""
        ids = self.pairs.get(a << 32 | b)
        if ids is None:
            if len(self.pairs) >= CACHED_PIECES:
                self.pairs.clear()
            ids = self.pairs[a << 32 | b] = self.merge(self.tokens[a] + self.tokens[b])
        return ids

    def join(self, left: list[int], right: list[int]) -> list[int]:
        a, b = left[-1], right[0]
        window = self.pair(a, b)
        if len(window) == 2 and window[0] == a:
            return left + right
        i = j = 1
        while True:
            fits_left = i >= len(left) or self.pair(left[-i - 1], window[0]) == [left[-i - 1], window[0]]
            fits_right = j >= len(right) or self.pair(window[-1], right[j]) == [window[-1], right[j]]
            if fits_left and fits_right:
                return left[:-i] + window + right[j:]
            i, j = i if fits_left else 2 * i, j if fits_right else 2 * j
            window = self.merge(b"".join(map(self.tokens.__getitem__, left[-i:] + right[:j])))

    def decode(self, ids: np.ndarray) -> bytes:
        tokens = self.table[ids].tolist()
        parts = [b"".join(tokens[i:i + 1024]) for i in range(0, len(tokens), 1024)]
        while len(parts) > 1:
            parts = [b"".join(parts[i:i + 2]) for i in range(0, len(parts), 2)]
        return parts[0] if parts else b""


_split_any, _split_common = regex.compile(SPLIT).findall, re.compile(COMMON_SPLIT).findall


def split(text: str) -> list[str]:
    """The pieces that are encoded separately."""
    return _split_any(text) if UNCOMMON.search(text) else _split_common(text)


@lru_cache(maxsize=2)
def encoder(ranks_file: bytes) -> Encoder:
    return Encoder(ranks_file)


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The rank file, read once by the session's program and sent to the tasks."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def _with_columns(batch: pa.RecordBatch, first: int, made: list[pa.Array]) -> pa.RecordBatch:
    """The rows from ``first`` on with the columns ``made`` at the end."""
    columns = [*batch.slice(first, len(made[0])).columns, *made]
    return pa.RecordBatch.from_arrays(columns, names=list(map(str, range(len(columns)))))


def encode(docs: DataFrame, ranks_file: bytes, decoded: bool = False) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of each row's whole ``text``.

    With ``decoded``, also the bytes that these ids decode to, so that a round
    trip needs one Python worker per task and not two.  Special tokens in a text
    are ordinary text.  Null and empty texts have no tokens.  Columns of these
    names that are there already are replaced.
    """
    made = {"token_ids": "array<int>"} | ({"decoded": "binary"} if decoded else {})
    kept = [c for c in docs.columns if c not in made]
    at = kept.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(ranks_file)
        for batch in batches:
            for row, end, _, _ in bw.text_slices(batch.column(at)):
                ids = [b"".join(map(known.__getitem__, split(text or "")))
                       for text in batch.column(at).slice(row, end - row).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                columns = [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                                    pa.array(np.frombuffer(b"".join(ids), np.int32)))]
                if decoded:
                    columns.append(pa.array([known.decode(np.frombuffer(x, np.int32)) for x in ids], pa.binary()))
                yield _with_columns(batch, row, columns)

    return _mapped(docs.withColumn("text", F.col("text").cast("string")).select(*[f"`{c}`" for c in kept]), run, made)


def decode(rows: DataFrame, ranks_file: bytes) -> DataFrame:
    """``rows`` with ``decoded``, the bytes of each row's ``token_ids``; null gives none."""
    kept = [c for c in rows.columns if c != "decoded"]
    at = kept.index("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(ranks_file)
        for batch in batches:
            ids, ends = batch.column(at).values.to_numpy(), batch.column(at).offsets.to_numpy()
            for row in range(0, len(batch), 256):
                spans = zip(ends[row:row + 256], ends[row + 1:row + 257])
                yield _with_columns(batch, row, [pa.array([known.decode(ids[a:b]) for a, b in spans], pa.binary())])

    return _mapped(rows.select(*[f"`{c}`" for c in kept]), run, {"decoded": "binary"})


def _mapped(df: DataFrame, run, made: dict[str, str]) -> DataFrame:
    """Apply ``run``, which adds the columns ``made``; all go by position, so that any names will do."""
    limit_batches(df.sparkSession)
    types = [*[field.dataType.simpleString() for field in df.schema], *made.values()]
    schema = ", ".join(f"`{i}` {t}" for i, t in enumerate(types))
    return df.toDF(*map(str, range(len(df.columns)))).mapInArrow(run, schema).toDF(*df.columns, *made)


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded text."""
    ranks = read_ranks(tokenizer_dir)
    coded = encode(documents(spark, tables_dir).select("doc_id", "text"), ranks, decoded=True)
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
