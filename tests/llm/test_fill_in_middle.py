"""Rearranged texts against a plain rendering of the rule, and back to the texts they came from."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.llm.fill_in_middle import LineLanes, document_middles, fill_in_middle, restored
from shoplens.sources.tables import read_table


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_rule(doc_id, text, seed=7, rate=100, suffix_first=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = [int(digest(f"{seed}:{'' if doc_id is None else doc_id}")[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    form, out = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < suffix_first else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return len(lines), form, len(p), len(m), out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stored_documents(spark, data_root, tables):
    docs = {r.doc_id: r.text for r in read_table(spark, f"{data_root}/{tables}", "documents").collect()}
    rows = document_middles(spark, f"{data_root}/{tables}").collect()
    assert len(rows) == len(docs)
    for r in rows:
        *expected, output = plain_rule(r.doc_id, docs[r.doc_id])
        assert list(r) == [r.doc_id, *expected, digest(output), digest(docs[r.doc_id] or "")]


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text("a\né", max_size=400), st.integers(0, 5000).map(lambda n: "x\n" * n)))
def test_lanes_reach_every_line_end(text):
    lines, lanes = re.findall(r"[^\n]*\n|[^\n]+", text), LineLanes(text)
    assert lanes.size == len(lines)
    ends = [0]
    for line in lines:
        ends.append(ends[-1] + len(line))
    assert [lanes.characters_before(i) for i in range(0, len(lines) + 1, 1 + len(lines) // 50)] == ends[::1 + len(lines) // 50]
    assert lanes.characters_before(len(lines)) == len(text)


def test_odd_rows_and_settings(spark):
    texts = [None, "", "\n", "one line", "a\r\nb c\n\nd", "has <S> inside", "<", "x<S\nS>\n<P", "\U0001f600\n" * 70_000, "same\nrow", "same\nrow"]
    rows = [(i if i < 9 else 9, t, "kept", "old") for i, t in enumerate(texts)] + [(None, "no\nid\n", "kept", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` string, output string")
    for settings_ in ({}, {"seed": 3, "rate": 50, "suffix_first": 0}, {"suffix_first": 100}, {"rate": 0}):
        made = fill_in_middle(docs, **settings_).withColumn("back", restored(F.col("form"), F.col("output"))).collect()
        as_text = lambda found: sorted(map(repr, found))
        assert as_text((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in made) == as_text(
            (i, *plain_rule(i, t, **settings_)) for i, t, *_ in rows)
        assert all(r.back == (r.text or "") and r["a.b"] == "kept" for r in made)
    assert fill_in_middle(docs.limit(0)).count() == 0
