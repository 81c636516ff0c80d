"""Ranked documents against a plain scoring of every document."""

import math
import random
import re
from collections import Counter

import pytest

from shoplens.llm import lexical_search
from shoplens.llm.lexical_search import benchmark_matches, best_documents
from shoplens.sources.tables import read_table


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, k=20):
    counts = [(i, Counter(words(t))) for i, t in docs if i is not None and words(t)]
    n_docs, n_words = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in holding.items()}
    lists = {}
    for i, c in counts:
        m = 100 - 25 + 25 * sum(c.values()) * n_docs // n_words
        for t, tf in c.items():
            lists.setdefault(t, []).append((i, 10**9 * tf // (1000 * tf + 12 * m)))
    out = []
    for item, text in set(items):
        scores = Counter()
        for t in words(text):
            for i, value in lists.get(t, ()):
                scores[i] += weight[t] * value
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("tables", ["sf0.01", "odd", "sf0.1"])
def test_stored_tables(spark, data_root, tables):
    docs, items = (read_table(spark, f"{data_root}/{tables}", t).select(c, "text").collect() for t, c in (("documents", "doc_id"), ("benchmark", "item_id")))
    got = sorted(map(tuple, benchmark_matches(spark, f"{data_root}/{tables}").collect()), key=repr)
    assert got == plain_ranking([tuple(r) for r in docs], [tuple(r) for r in items])


def test_several_rounds_of_queries_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_CHARS", 200)
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "naïve", "x1"]
    text = lambda n: " ".join(min(rng.choices(vocabulary, k=2), key=vocabulary.index) for _ in range(n))
    docs = [(i, text(rng.randrange(1, 30))) for i in range(900)] + [(2000 + i, "w1 w2, W1") for i in range(50)]
    docs += [(3000, None), (3001, ""), (3002, "?! --"), (3003, "w39 " * 30_000)]
    items = [(i, text(rng.randrange(1, 12))) for i in range(25)]
    items += [(40, None), (41, ""), (42, "..."), (43, "unknown"), (44, "w1 w1 w2"), (44, "w1 w1 w2"), (None, "w5")]
    make = lambda rows, key: spark.createDataFrame([(*r, 1) for r in rows], f"{key} long, text string, score int").repartition(5)
    left, right = make(docs + [(None, "w1 w2")], "doc_id"), make(items, "item_id")
    got = best_documents(left, right, 7)
    assert sorted(map(tuple, got.collect()), key=repr) == plain_ranking(docs, [i for i in items if i[1]], 7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert best_documents(left.limit(0), right).count() == best_documents(left, right.limit(0)).count() == 0
