"""Secrets in texts: known forms, and strings that a battery of tests finds random.

Long unbroken strings of letters and digits are candidates.  For each, the
encoding is inferred from its characters, and a battery asks how well it passes
for random output of that encoding: chi-squared for even use of the alphabet, a
runs test, and serial correlation of neighbouring values.

Plain names pass now and then, short ones more often.  How often is measured on
decoys: ordinary words joined as people join them in names, titles and file
names.  A candidate is reported only if so few decoys of its length do as well
that at most 1 % of all reported strings should be plain (Benjamini-Hochberg
over the candidates of all documents together, within classes of length).
"""

from __future__ import annotations

import math
import random
import re
import string
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm import bytewords as bw
from shoplens.llm.store import count_of, documents, span_text, stored

#: Known forms: pattern, the group that must be long enough, and that length.
KNOWN = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
KEYWORDS = ("passw", "secret", "token", "api")
LEAST_LENGTH = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{%d,}={0,2}" % LEAST_LENGTH)
#: Alphabets from the narrowest to the widest; a string's encoding is the first that holds it.
ENCODINGS = {
    "hex": "0123456789abcdef", "HEX": "0123456789ABCDEF", "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_uppercase, "lower36": string.digits + string.ascii_lowercase,
    "base62": string.digits + string.ascii_letters, "base64": string.ascii_letters + string.digits + "+/",
    "base64url": string.ascii_letters + string.digits + "-_", "mixed": string.ascii_letters + string.digits + "+/-_",
}
#: Letters that make up most of a text in Latin script; random strings use the others as often.
COMMON = "aeilnorstu"
#: Share of plain strings among the reported ones.
FALSE_SHARE = 0.01
#: Decoys of each length class.
DECOYS = 20_000
#: Length classes double in width; all strings of 128 characters or more form the last.
FIRST_CLASS, LAST_CLASS = LEAST_LENGTH.bit_length(), 8
#: p-values are counted on a logarithmic scale, so many steps to a factor of ten.
STEPS = 20
FOUND = "array<struct<start int, rank int, kind string, end int, length_class int, step int>>"

_HEX = np.isin(np.arange(256), list(b"0123456789abcdef"))
_LONG = np.isin(np.arange(256), list((string.ascii_letters + string.digits + "+/_-").encode()))


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _chi_squared_tail(x: float, df: int) -> float:
    """Probability of a larger value, by the Wilson-Hilferty approximation."""
    z = ((x / df) ** (1 / 3) - (1 - 2 / (9 * df))) / math.sqrt(2 / (9 * df))
    return 0.5 * math.erfc(z / math.sqrt(2))


def _cells(alphabet: str) -> dict[str, str]:
    """Each character's kind: common or other letter, small or capital, digit, or sign."""
    kind = lambda c: ("digit" if c.isdigit() else "sign" if not c.isalpha() else
                      ("common " if c.lower() in COMMON else "other ") + ("small" if c.islower() else "capital"))
    return {c: kind(c) for c in alphabet}


_TABLES = [(set(a), {c: i for i, c in enumerate(a)}, _cells(a), Counter(_cells(a).values())) for a in ENCODINGS.values()]


def _evenness(counts: Counter, widths: Counter, expected: float) -> float:
    """p-value of chi-squared for cells of the given numbers of symbols, each expected so often."""
    chi = sum((counts[cell] - width * expected) ** 2 / (width * expected) for cell, width in widths.items())
    return _chi_squared_tail(chi, len(widths) - 1)


def randomness(text: str) -> float:
    """The smallest p-value of the battery, corrected for taking the smallest of four."""
    text = text.rstrip("=")
    symbols = set(text)
    table = next((t for t in _TABLES if symbols <= t[0]), None)
    if table is None:
        return 0.0
    _, places, kinds, kind_widths = table
    n, size = len(text), len(places)
    values = [places[c] for c in text]
    # Counts below one a symbol make chi-squared too heavy in its tail; symbols are then pooled.
    pooled = min(size, max(2, n // 4))
    even = _evenness(Counter(v * pooled // size for v in values), Counter(v * pooled // size for v in range(size)), n / size)
    even_kinds = _evenness(Counter(kinds[c] for c in text), kind_widths, n / size)
    high = [v >= size / 2 for v in values]
    ups, downs = sum(high), n - sum(high)
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    if not ups or not downs:
        return 0.0
    mean = 1 + 2 * ups * downs / n
    spread = math.sqrt(max(1e-9, (mean - 1) * (mean - 2) / (n - 1)))
    middle = sum(values) / n
    around = [v - middle for v in values]
    serial = sum(a * b for a, b in zip(around, around[1:])) / max(1e-9, sum(a * a for a in around))
    ps = (even, even_kinds, _two_sided((runs - mean) / spread), _two_sided(serial * math.sqrt(n)))
    return min(1.0, 4 * min(ps))


def _step(text: str) -> int:
    """How far a string is from random: 0 for the most random, ``STEPS`` more for each factor of ten in p."""
    return min(300 * STEPS, int(-STEPS * math.log10(max(randomness(text), 1e-300))))


def _length_class(text: str) -> int:
    return min(LAST_CLASS, len(text).bit_length())


def plain_words() -> list[str]:
    """Ordinary words: those in the names of Unicode's symbols and pictographs."""
    symbols = [*range(0x2190, 0x2C00), *range(0x1F300, 0x1FB00)]
    words = {w for i in symbols for w in re.split("[ -]", unicodedata.name(chr(i), "").lower())}
    return sorted(w for w in words if w.isalpha() and w.isascii() and len(w) > 1)


def decoy(rng: random.Random, words: list[str], length_class: int) -> str:
    """A plain string of the class: words and a few numbers joined in one of the usual styles."""
    least = max(LEAST_LENGTH, 1 << (length_class - 1))
    wanted = rng.randrange(least, 1 << length_class)
    case, joint = rng.choice([(str.title, ""), (str.title, ""), (str.lower, "-"), (str.lower, "_"), (str.lower, "/"),
                              (str.upper, "_"), (str.title, "-"), (str.lower, "")])
    parts = [str(rng.randrange(10 ** rng.randint(1, 4)))]
    while sum(map(len, parts)) + len(joint) * (len(parts) - 1) < wanted:
        number = rng.random() < 0.1
        parts.append(str(rng.randrange(10 ** rng.randint(1, 4))) if number else case(rng.choice(words)))
    rng.shuffle(parts)
    return joint.join(parts)


def find_secrets(text: str) -> list[dict]:
    """Known and candidate spans of one text; known ones have no ``step``."""
    found = []
    raw = np.frombuffer(text.encode(), np.uint8)
    lower = text.lower()
    present = {"assign": any(word in lower for word in KEYWORDS), "access": "AKIA" in text,
               "hex": _has_run(_HEX[raw], 32)}
    for rank, (kind, (pattern, group, least)) in enumerate(KNOWN.items()):
        if present[kind]:
            found += [{"start": m.start(), "rank": rank, "kind": kind, "end": m.end(), "length_class": None, "step": None}
                      for m in pattern.finditer(text) if len(m[group]) >= least]
    if _has_run(_LONG[raw], LEAST_LENGTH):
        known = sorted((x["start"], x["end"]) for x in found)
        for m in CANDIDATE.finditer(text):
            value = m[0]
            if (any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
                    and not any(a < m.end() and m.start() < b for a, b in known)):
                found.append({"start": m.start(), "rank": len(KNOWN), "kind": "random", "end": m.end(),
                              "length_class": _length_class(value), "step": _step(value)})
    return sorted(found, key=lambda x: (x["start"], x["rank"]))


def _has_run(inside: np.ndarray, length: int) -> bool:
    """Whether ``length`` neighbours are all true."""
    breaks = np.flatnonzero(~inside)
    return bool(np.diff(breaks, prepend=-1, append=len(inside)).max() > length)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int32()),
                               ("length_class", pa.int32()), ("step", pa.int32())]))
    for batch in batches:
        for row, end, _, _ in bw.text_slices(batch.column(1)):
            part = batch.slice(row, end - row)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([find_secrets(t or "") for t in part.column(1).to_pylist()], kind)],
                names=["doc_id", "found"])


def _decoy_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    words = plain_words()
    for batch in batches:
        classes = FIRST_CLASS + batch["id"] % (LAST_CLASS - FIRST_CLASS + 1)
        yield pd.DataFrame({"length_class": classes, "step": [
            _step(decoy(random.Random(int(i)), words, c)) for i, c in zip(batch["id"], classes)]})


def _last_reported(scanned: DataFrame) -> dict[int, int]:
    """Per length class, the largest step at which candidates are still reported; none if no step is safe."""
    found = (scanned.select(F.explode("found").alias("x")).where("x.step is not null")
             .groupBy("x.length_class", "x.step").agg(F.count("*").alias("n"), F.lit(0).alias("decoys")))
    decoys = (scanned.sparkSession.range(0, DECOYS * (LAST_CLASS - FIRST_CLASS + 1), numPartitions=16)
              .mapInPandas(_decoy_steps, "length_class int, step int")
              .groupBy("length_class", "step").agg(F.lit(0).alias("n"), F.count("*").alias("decoys")))
    of_class = Window.partitionBy("length_class")  # a few thousand steps at most
    so_far = of_class.orderBy("step").rangeBetween(Window.unboundedPreceding, 0)
    ranked = found.union(decoys).withColumns({
        "all": F.sum("n").over(of_class), "reported": F.sum("n").over(so_far), "passing": F.sum("decoys").over(so_far)})
    plain = F.col("all") * (1 + F.col("passing")) / (1 + DECOYS)
    return dict(ranked.where((F.col("n") > 0) & (plain <= FALSE_SHARE * F.col("reported")))
                .groupBy("length_class").agg(F.max("step")).collect())  # a row per class


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, found`` of every row: the secrets in its whole text, in order.

    ``found`` holds ``start, rank, kind, end`` in code points, the end excluded.
    Kinds are ``assign`` (a value given to a password, token or the like),
    ``access`` (access key ids), ``hex`` (32 digits or more) and ``random``
    (strings that pass as random and overlap none of the others).  Null and
    empty texts have none.  Repeated rows get the same result.  Other columns
    are ignored.

    Among thousands of plain strings a single random one is not reported, since
    as many plain ones would do as well; known forms are, always.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    scanned = stored(texts.mapInArrow(
        _scan, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, found {FOUND}"), "secrets")
    last = F.create_map(*[F.lit(x) for pair in _last_reported(scanned).items() for x in pair], F.lit(0), F.lit(-1))
    return scanned.select("doc_id", F.filter(
        "found", lambda x: x["step"].isNull() | F.coalesce(x["step"] <= last[x["length_class"]], F.lit(False))).alias("found"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: counts and a digest of the known forms, and all spans."""
    known = F.filter("found", lambda x: x["step"].isNull())
    return scan_secrets(documents(spark, tables_dir)).select(
        "doc_id", *[count_of("found", kind).alias(f"n_{kind}") for kind in KNOWN],
        F.sha2(span_text(known), 256).alias("base_sha256"), span_text("found").alias("spans"))
