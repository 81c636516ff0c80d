"""How many tokens texts have, by byte-pair merging with a heap and a linked list.

The symbols of a word form a linked list, and a heap holds its neighbouring
pairs by rank.  The pair of lowest rank is taken and merged again and again.
Each merge leaves one symbol fewer, so a word's count is its number of bytes
less its number of merges; token ids are never written out.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm.store import documents, limit_batches

VOCABULARY_FILE = "word_bpe_49k.json"
CACHED_WORDS = 500_000
#: Tokens that fit into a model's context.
CONTEXT = 2048

#: From here on, letters may need composing, and libraries differ in what they call a letter.
UNCOMMON = re.compile("[^\x00-ſ]")
#: The vocabulary's split pattern for texts below, with the classes written out.
COMMON_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-ſ]+|[0-9\xb2\xb3\xb9\xbc-\xbe]"
                          r"|[^\t-\r\x20\x85\xa00-9A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-ſ\xb2\xb3\xb9\xbc-\xbe]+")


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if it prints, else one of those from U+0100 on."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(byte if byte in prints else next(spare)) for byte in range(256)]


class TokenCounter(dict):
    """Token counts of words; words seen before are looked up."""

    def __init__(self, vocabulary: str):
        super().__init__()
        tokenizer, model = Tokenizer.from_str(vocabulary), json.loads(vocabulary)["model"]
        self.normal, self.pieces = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.special = re.compile("|".join(re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()))
        ids = model["vocab"]
        self.inner = [ids[letter] for letter in byte_letters()]
        self.last = [ids[letter + model["end_of_word_suffix"]] for letter in byte_letters()]
        self.ranks = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(model["merges"])}
        self.joined = [ids[a + b] for a, b in model["merges"]]

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        count = self.merge(word.encode())
        if len(word) < 64:
            self[word] = count
        return count

    def merge(self, word: bytes) -> int:
        """The symbols left when no two neighbours can be merged."""
        ranks, n = self.ranks.get, len(word)
        ids = [*map(self.inner.__getitem__, word[:-1]), self.last[word[-1]]]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # An entry is a pair's rank and, in the lower half, the place of its first symbol.
        heap = [rank << 32 | i for i in range(n - 1) if (rank := ranks(ids[i] << 32 | ids[i + 1])) is not None]
        heapify(heap)
        left = n
        while heap:
            rank, i = divmod(heappop(heap), 1 << 32)
            j = after[i]
            if j >= n or ids[i] < 0 or ranks(ids[i] << 32 | ids[j]) != rank:
                continue  # one of the two has been merged since
            ids[i], ids[j], after[i] = self.joined[rank], -1, after[j]
            left -= 1
            if (k := after[i]) < n:
                before[k] = i
                if (rank := ranks(ids[i] << 32 | ids[k])) is not None:
                    heappush(heap, rank << 32 | i)
            if (h := before[i]) >= 0 and (rank := ranks(ids[h] << 32 | ids[i])) is not None:
                heappush(heap, rank << 32 | h)
        return left

    def words(self, text: str) -> list[str]:
        """The parts of a text that are merged separately."""
        if not UNCOMMON.search(text):
            return COMMON_WORDS.findall(text.lower())
        text = self.normal(text)
        return [text[start:end] for _, (start, end) in self.pieces(text)]

    def count(self, text: str | None) -> int:
        """Special strings in a text are one token each, and words don't reach across them."""
        if not text:
            return 0
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.words(part))) for part in parts if part)


@lru_cache(maxsize=2)
def counter(vocabulary: str) -> TokenCounter:
    return TokenCounter(vocabulary)


def read_vocabulary(tokenizer_dir: str | None = None) -> str:
    """The vocabulary file, read once by the session's program and sent to the tasks."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def count_tokens(docs: DataFrame, vocabulary: str, context: int = CONTEXT) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` of each row's whole ``text``.

    ``n_bytes`` is the length in UTF-8, and ``over_limit`` says that the text has
    more than ``context`` tokens.  No tokens are added for begin and end.  Null
    and empty texts have none.  Repeated rows stay, an empty table gives an empty
    one, and columns of these names that are there already are replaced.
    """
    limit_batches(docs.sparkSession)

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array(map(counter(vocabulary).count, texts.to_pylist()), pa.int64())

    text = F.col("text").cast("string")
    return (docs.withColumns({"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"), "n_tokens": tokens(text)})
            .withColumn("over_limit", F.col("n_tokens") > context))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Sizes of all documents in bytes and tokens, and which exceed a model's context."""
    counted = count_tokens(documents(spark, tables_dir), read_vocabulary(tokenizer_dir))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")
