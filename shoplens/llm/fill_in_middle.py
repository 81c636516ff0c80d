"""Rearrange texts so that a model learns to fill in their middle.

A text's lines go into an indexable skip list.  Each link of a lane records how
many lines and how many characters it passes.  From the top lane down, the widths
passed lead to the exact character at which a given line ends, without a walk
over all lines before it.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.store import documents, limit_batches

#: What stands before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Links of one lane that a link of the next lane passes.
FAN_OUT = 16


class LineLanes:
    """An indexable skip list over the lines of a text.

    A lane is a list of links, kept as two lists: the lines and the characters
    that each link passes.  A link passes ``FAN_OUT`` links of the lane below,
    the last link of a lane what is left of them.
    """

    def __init__(self, text: str):
        chars = [len(line) + 1 for line in text.split("\n")]
        chars[-1] -= 1  # no line feed behind the last line
        if not chars[-1]:
            chars.pop()
        self.size = len(chars)
        self.lanes = [([1] * self.size, chars)]
        while len(chars) > FAN_OUT:
            lines, chars = ([sum(below[i:i + FAN_OUT]) for i in range(0, len(below), FAN_OUT)] for below in self.lanes[-1])
            self.lanes.append((lines, chars))

    def characters_before(self, rank: int) -> int:
        """The characters of the first ``rank`` lines."""
        passed = reached = at = 0
        for lines, chars in reversed(self.lanes):
            while at < len(lines) and passed + lines[at] <= rank:
                passed += lines[at]
                reached += chars[at]
                at += 1
            at *= FAN_OUT
        return reached


def rearrange(text: str, digest: str, rate: int, suffix_first: int, marks: tuple[str, str, str] = MARKS) -> dict:
    """One text cut at two of its line ends, both drawn from the first 32 digits of ``digest``."""
    first, second, chance, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    lanes = LineLanes(text)
    if not text or any(mark in text for mark in marks) or chance % 100 >= rate:
        return {"n": lanes.size, "form": "plain", "prefix_chars": None, "middle_chars": None, "output": text}
    a, b = sorted(lanes.characters_before(draw % (lanes.size + 1)) for draw in (first, second))
    prefix, suffix, middle = (mark + part for mark, part in zip(marks, (text[:a], text[b:], text[a:b])))
    form, output = ("spm", suffix + prefix + middle) if order % 100 < suffix_first else ("psm", prefix + suffix + middle)
    return {"n": lanes.size, "form": form, "prefix_chars": a, "middle_chars": b - a, "output": output}


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50,
                   marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """``docs`` with each row's whole ``text`` cut into prefix, middle and suffix, the middle last.

    ``n`` is the number of lines, ``output`` the rearranged text.  ``form`` is
    ``psm`` (prefix first), ``spm`` (suffix first) or ``plain`` (unchanged), the
    latter for texts that are null, empty or hold a mark, and for those outside
    the ``rate`` percent that are drawn.  ``suffix_first`` is the percentage of
    ``spm`` among the rest.  ``prefix_chars`` and ``middle_chars`` are null for
    ``plain``.  All draws follow from ``seed`` and ``doc_id``, so that reruns and
    repeated rows give the same; a null id counts as an empty one.  Columns of
    these names that are there already are replaced.
    """
    limit_batches(docs.sparkSession)
    types = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.string()}

    @F.arrow_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def rearranged(texts: pa.Array, digests: pa.Array) -> pa.Array:
        rows = [rearrange(text or "", digest, rate, suffix_first, marks)
                for text, digest in zip(texts.to_pylist(), digests.to_pylist())]
        return pa.array(rows, pa.struct(types.items()))

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in types]
    return docs.select(*kept, rearranged(F.col("text").cast("string"), digest).alias("_made")).select(*kept, "_made.*")


def restored(form: Column, output: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``output`` was made from.  The text holds no mark, so each mark is found where it was put."""
    parts = F.split(output, "|".join(map(re.escape, marks)), -1)
    prefix, suffix = F.when(form == "psm", parts[1]).otherwise(parts[2]), F.when(form == "psm", parts[2]).otherwise(parts[1])
    return F.when(form == "plain", output).otherwise(F.concat(prefix, parts[3], suffix))


def document_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is cut, with digests of the rearranged text and of the text restored from it."""
    made = fill_in_middle(documents(spark, tables_dir).select("doc_id", "text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"))
