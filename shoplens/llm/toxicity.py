"""Toxicity of documents, judged after undoing disguised spelling.

A noisy-channel model restores words written with look-alike characters, with
blanks, dots or other signs between their letters, or with letters repeated.
Each character may stand for several letters, and words written letter by letter
may end after each, which makes a lattice; a Viterbi search picks the reading
that is likeliest under a character language model of the whole corpus.
Restored words join the text, and the text is scored by the words and word
beginnings that labelled toxic documents have and others lack.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import bytewords as bw
from shoplens.llm.store import documents, limit_batches, stored
from shoplens.sources.tables import read_table

#: Labelled documents the scorer is fitted on, at most.
SAMPLE = 16_000
#: Features are whole words and beginnings of so many bytes.
BEGINNINGS = (4, 5, 6)
LEAST_TOXIC_DOCUMENTS = 3

#: What a character can stand for besides itself.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou", "#": "h"}
SUBSTITUTED, SHORTENED = np.log([0.3, 0.5])

#: Letters of the language model: none (0), a to z, any other letter (27).
LETTERS = np.zeros(256, dtype=np.int64)
LETTERS[65:91] = LETTERS[97:123] = np.arange(1, 27)
LETTERS[128:] = 27
_LETTER = bw.byte_set((65, 90), (97, 122), (128, 255))
_SIGN = np.isin(np.arange(256), [ord(c) for c in LOOK_ALIKES])
_EDGE = np.isin(np.arange(256), list(b".,;:?\"'()[]{}"))


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(28 ** 3, np.int64)
    for batch in batches:
        for _, _, data, _ in bw.text_slices(batch.column(0)):
            codes = np.concatenate(([0, 0], LETTERS[data], [0]))
            counts += np.bincount((codes[:-2] * 28 + codes[1:-1]) * 28 + codes[2:], minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["code", "n"])


def language_model(docs: DataFrame) -> np.ndarray:
    """Log-probabilities of a letter after the two before it, from all texts (28 x 28 x 28)."""
    counts = np.full(28 ** 3, 0.1)
    for code, n in (docs.select(F.col("text").cast("string")).mapInArrow(_count_trigrams, "code long, n long")
                    .groupBy("code").agg(F.sum("n")).collect()):  # 21,952 rows at most
        counts[code] += n
    counts = counts.reshape(28, 28, 28)
    return np.log(counts / counts.sum(axis=2, keepdims=True)).astype(np.float32)


def restore(word: str, model: np.ndarray, several: bool = False) -> str:
    """The likeliest plain spelling of ``word``, or of ``several`` words without gaps, under the language model."""
    runs = [(c, len(list(same))) for c, same in groupby(word.lower())]
    code = lambda c: int(LETTERS[ord(c)]) if ord(c) < 128 else 27
    # The best reading for each pair of last letters, as its last part and the reading before that.
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for c, n in runs:
        options = [(c, 0.0)] if c.isalpha() else []
        options += [(x, SUBSTITUTED) for x in LOOK_ALIKES.get(c, "")]
        readings = [(x * k, cost + (SHORTENED if k < n else 0.0)) for x, cost in options for k in {1, min(n, 2)}]
        if several:
            readings += [(" " + x, cost) for x, cost in readings] + [(f"{x[0]} {x[0]}", cost) for x, cost in readings if len(x) == 2]
        readings = readings or [("", 0.0)]   # a separator
        best: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, text) in paths.items():
            for letters, cost in readings:
                x, y, total = a, b, score + cost
                for letter in letters:
                    z = code(letter)
                    total += float(model[x, y, z])
                    x, y = y, z
                if (x, y) not in best or total > best[x, y][0]:
                    best[x, y] = total, (text, letters)
        paths = best
    _, text = max(((score + float(model[a, b, 0]), text) for (a, b), (score, text) in paths.items()), key=lambda x: x[0])
    parts = []
    while text:
        text, letters = text
        parts.append(letters)
    return "".join(reversed(parts))


def _disguised(words: bw.Words, raw: np.ndarray) -> list[tuple[int, int]]:
    """Word and text number of words with look-alike characters next to letters or with a letter three times in a row."""
    letter, sign = _LETTER[raw], _SIGN[raw]
    odd = np.zeros(len(raw) + 1, np.int64)
    odd[2:] = np.cumsum(letter[:-1] & sign[1:] & ~_EDGE[raw[1:]] | sign[:-1] & letter[1:] & ~_EDGE[raw[:-1]])
    triple = np.zeros(len(raw) + 1, np.int64)
    folded = words.data
    triple[3:] = np.cumsum(letter[2:] & (folded[2:] == folded[1:-1]) & (folded[2:] == folded[:-2]) & (raw[2:] < 128))
    starts, ends = words.starts, words.ends
    word_odd = odd[ends] - odd[np.minimum(starts + 1, ends)] + triple[ends] - triple[np.minimum(starts + 2, ends)] > 0
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    return [(int(i), int(text[i])) for i in np.flatnonzero(word_odd)]


def _spelled_out(raw: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[bytes, int]]:
    """Letters and text number of each run of four or more single letters, whatever stands between them."""
    words = bw.find_words(raw, offsets, _LETTER | _SIGN)
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    characters = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    single = characters[words.ends] - characters[words.starts] == 1
    fresh = np.ones(len(single), bool)   # where a run of single letters, or of others, begins
    fresh[1:] = (single[1:] != single[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(fresh)
    size = np.diff(np.append(first, len(single)))
    for i in np.flatnonzero(single[first] & (size >= 4)):
        run = slice(first[i], first[i] + size[i])
        yield b"".join(bytes(raw[a:b]) for a, b in zip(words.starts[run], words.ends[run])), int(text[first[i]])


def _features(words: bw.Words) -> np.ndarray:
    """Feature hashes, a row for whole words and one for each length of beginnings."""
    whole = words.hashes()
    size = words.ends - words.starts
    rows = [whole]
    for n in BEGINNINGS:
        rows.append(np.where(size >= n, bw.mix(words.hashes(n) + np.uint64(n)), whole))
    return np.stack(rows)


def text_features(column: pa.Array, model: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, end row, feature hashes and their row, restored spellings included."""
    reading = _reader(model.tobytes())
    for row, end, data, offsets in bw.text_slices(column):
        plain = bw.find_words(data, offsets, _LETTER)
        hashes, of = _features(plain), np.repeat(np.arange(end - row), plain.counts)
        loose = bw.find_words(data, offsets, bw.NOT_SPACE)
        disguised = [(reading(bytes(data[loose.starts[i]:loose.ends[i]])), t) for i, t in _disguised(loose, data)] if len(data) > 3 else []
        disguised += [(restore(run.decode(errors="replace"), model, several=True).encode(), t) for run, t in _spelled_out(data, offsets)]
        if disguised:
            restored = [word for word, _ in disguised]
            sizes = np.cumsum([0, *map(len, restored)])
            more = bw.find_words(np.frombuffer(b"".join(restored), np.uint8), sizes, _LETTER)
            hashes = np.concatenate((hashes, _features(more)), axis=1)
            of = np.concatenate((of, np.repeat([t for _, t in disguised], more.counts)))
        yield row, end, hashes, of


@lru_cache(maxsize=2)
def _reader(model: bytes):
    table = np.frombuffer(model, np.float32).reshape(28, 28, 28)
    read = lambda word: restore(word.decode(errors="replace"), table).encode()
    remembered = lru_cache(maxsize=200_000)(read)
    return lambda word: (remembered if len(word) <= 40 else read)(word)   # long words hardly come again


COUNTS = ("toxic", "n", "first_toxic", "first_n")


def _presence(model: np.ndarray):
    """Per feature, how many toxic documents have it and how many in all, and the same of the first half."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, half = (batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (1, 2))
            counted = np.stack([toxic, np.ones_like(toxic), toxic * (half == 0), half == 0])
            # Counted a slice at a time, so that memory doesn't grow with the batch.
            for row, end, hashes, of in text_features(batch.column(0), model):
                order = np.lexsort((np.tile(of, len(hashes)), flat := hashes.ravel()))
                flat, texts = flat[order], np.tile(of, len(hashes))[order]
                fresh = np.ones(len(flat), bool)
                fresh[1:] = (flat[1:] != flat[:-1]) | (texts[1:] != texts[:-1])
                key, place = np.unique(flat[fresh], return_inverse=True)
                sums = [np.bincount(place, mark, len(key)).astype(np.int64) for mark in counted[:, row:end][:, texts[fresh]]]
                yield pa.RecordBatch.from_arrays([pa.array(bw.signed(key)), *map(pa.array, sums)],
                                                 names=["feature", *COUNTS])
    return run


def _weights(counts: pa.Table, part: str, toxic: int, other: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted features and their log-odds of standing in a toxic document rather than another."""
    key, with_toxic, n = (counts[c].to_numpy().astype(np.int64) for c in ("feature", f"{part}toxic", f"{part}n"))
    weight = np.log((with_toxic + 0.5) / (toxic + 1)) - np.log((n - with_toxic + 0.5) / (other + 1))
    keep = np.flatnonzero((with_toxic >= LEAST_TOXIC_DOCUMENTS) & (weight > 2))
    keep = keep[np.argsort(key[keep].view(np.uint64))]
    return key[keep].view(np.uint64), weight[keep]


def _evidence(model: np.ndarray, keys: np.ndarray, weights: np.ndarray):
    """Per row, the weight of its strongest feature and the sum over all words' strongest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, total = np.zeros(len(batch)), np.zeros(len(batch))
            for row, end, hashes, of in text_features(batch.column(0), model):
                if len(keys):
                    place = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                    strongest = np.where(keys[place] == hashes, weights[place], 0).max(axis=0, initial=0)
                    hit = np.flatnonzero(strongest)
                    np.maximum.at(best, row + of[hit], strongest[hit])
                    np.add.at(total, row + of[hit], strongest[hit])
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(best), pa.array(total)],
                                             names=["doc_id", "best", "total"])
    return run


def _fit_scale(best: np.ndarray, total: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression of the label on the evidence, by Newton's method with a small ridge."""
    x = np.stack([np.ones_like(best), best, np.log1p(total)], axis=1)
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (toxic - p) - 0.1 * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        w += np.clip(np.linalg.solve(curve, slope), -5, 5)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score`` of every row: the probability that its whole text is toxic.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) of the documents to learn
    from; null labels are ignored.  The scorer sees texts only.  It is fitted on
    the 16,000 labelled documents of smallest id hash, or all if there are
    fewer; the language model covers every text.  Null and empty texts get the
    score of a text without toxic words.  Without labels every score is 0.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text"))
    model = language_model(texts)
    known = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
    sample = stored(texts.join(F.broadcast(known), "doc_id").withColumn("half", F.pmod(F.hash("doc_id"), F.lit(2))), "labelled")
    totals = {tuple(r[:2]): r[2] for r in sample.groupBy("half", "toxic").count().collect()}
    if any((half, toxic) not in totals for half in (0, 1) for toxic in (0, 1)):
        return texts.select("doc_id", F.lit(0.0).alias("score"))
    counts = (sample.select("text", "toxic", "half")
              .mapInArrow(_presence(model), "feature long, " + ", ".join(f"{c} long" for c in COUNTS))
              .groupBy("feature").agg(*[F.sum(c).alias(c) for c in COUNTS])
              .where(f"toxic >= {LEAST_TOXIC_DOCUMENTS} and toxic > 0.3 * n").toArrow())  # bounded by the sample
    # The first half's weights, tried on the second half, show how far to trust evidence.
    first = _weights(counts, "first_", totals[0, 1], totals[0, 0])
    seen = (sample.where("half = 1").select("text", "toxic")
            .mapInArrow(_evidence(model, *first), "toxic long, best double, total double").toArrow())
    w = _fit_scale(*(seen[c].to_numpy().astype(float) for c in ("best", "total", "toxic")))
    evidence = _evidence(model, *_weights(counts, "", totals[0, 1] + totals[1, 1], totals[0, 0] + totals[1, 0]))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return (texts.select("text", "doc_id").mapInArrow(evidence, f"doc_id {kind}, best double, total double")
            .select("doc_id", (1 / (1 + F.exp(-(F.lit(float(w[0])) + float(w[1]) * F.col("best")
                                                + float(w[2]) * F.log1p("total"))))).alias("score")))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """One document in five, by its id, never used for learning."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    scores = score_toxicity(documents(spark, tables_dir), labels)
    return scores.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
