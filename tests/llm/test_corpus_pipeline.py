"""Each stage of the corpus pipeline on small made-up tables, with odd rows and without any."""

import os
import random

import pytest

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [(90, None), (91, ""), (92, "   "), (93, "short"), (94, "7" * 50_000)]


def _prose(seed, words=120):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghilmnoprstuv", k=rng.randint(3, 9)))
    return " ".join(word() + rng.choice(["", "", "", ",", "."]) for _ in range(words))


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "made up", 0) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up labels and benchmark items."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", _prose(1000, 30)), ("b2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _kept(spark, tables, stage, texts):
    out = STAGES[stage](spark, _docs(spark, texts), tables)
    assert out.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=str)


@pytest.mark.parametrize("stage", STAGES)
def test_empty_table(spark, tables, stage):
    assert _kept(spark, tables, stage, []) == []


def test_toxic_documents_go(spark, tables):
    # Made-up insults: a mild word stands for what labelled documents share.
    texts = [(i, _prose(i) + (" you blithering nincompoop " * 3 if i % 4 == 0 else "")) for i in range(80)]
    texts += [(85, _prose(85)), (86, _prose(86) + " you blithering nincompoop" * 3), *ODD]
    kept = _kept(spark, tables, "toxicity", texts + texts[-7:])
    ids = [i for i, _ in kept]
    assert {i for i in range(80) if i % 4} <= set(ids) and not {i for i in range(0, 80, 4)} & set(ids)
    assert 86 not in ids and ids.count(85) == 2 and all(ids.count(i) == 2 for i, _ in ODD)


def test_repeated_passages_are_cut(spark, tables):
    shared = _prose(500, 80)
    texts = [(1, f"{_prose(1)}\n{shared}\n{_prose(2)}"), (2, f"{_prose(3)}\n{shared}\n{_prose(4)}"), (3, _prose(5)), *ODD]
    kept = dict(_kept(spark, tables, "line dedup", texts))
    assert {i: t for i, t in kept.items() if i != 2} == {i: t for i, t in texts if i != 2}
    assert _prose(3) in kept[2] and _prose(4) in kept[2] and shared not in kept[2]


def test_one_near_duplicate_stays(spark, tables):
    texts = [(4, _prose(7)), (2, _prose(7) + " end"), (9, _prose(7)), (5, _prose(8)), *ODD]
    assert _kept(spark, tables, "near dedup", texts) == sorted([(2, _prose(7) + " end"), (5, _prose(8)), *ODD], key=str)


def test_documents_with_benchmark_passages_go(spark, tables):
    passage = " ".join(_prose(1000, 30).split()[5:20])
    texts = [(1, f"{_prose(1)} {passage} {_prose(2)}"), (2, _prose(3)), (2, _prose(3)), *ODD]
    assert _kept(spark, tables, "decontamination", texts) == sorted([(2, _prose(3)), (2, _prose(3)), *ODD], key=str)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_tokens_decode_to_the_text(spark, tables):
    texts = [(1, _prose(1)), (1, _prose(1)), (2, "é 漢字 ​🙂"), *ODD]
    rows = STAGES["tokens"](spark, _docs(spark, texts), tables).collect()
    assert len(rows) == len(texts) and all(r.intact for r in rows)
    assert all(bool(r.token_ids) == bool(r.text) for r in rows)
