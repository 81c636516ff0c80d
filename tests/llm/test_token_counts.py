"""Token counts against the library that the vocabulary is made for."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoplens.llm.token_counts import VOCABULARY_FILE, count_tokens, counter, document_token_counts, read_vocabulary
from shoplens.sources.tables import read_table

COUNTER = counter(read_vocabulary())
LIBRARY = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def known(text):
    return len(LIBRARY.encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_counts_of_stored_documents(spark, data_root, tables):
    docs = {r.doc_id: r.text for r in read_table(spark, f"{data_root}/{tables}", "documents").collect()}
    rows = document_token_counts(spark, f"{data_root}/{tables}").collect()
    assert len(rows) == len(docs)
    for r in rows:
        n = known(docs[r.doc_id])
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((docs[r.doc_id] or "").encode()), n, n > 2048)


@settings(max_examples=600, deadline=None)
@given(st.one_of(st.text(max_size=80), st.text(st.characters(max_codepoint=0x250), max_size=80), st.text("ab", min_size=50, max_size=900),
                 st.text("the ing'sltvrmd12\xa0\x85\x1c\x1fİŸΣ́e", max_size=60),
                 st.lists(st.sampled_from(["<|endoftext|>", "<|startoftext|>", "<|", "a", " ", "<|ENDOFTEXT|>"]), max_size=12).map("".join)))
def test_counts_equal_the_library(text):
    assert COUNTER.count(text) == known(text)


def test_every_common_character_counts_as_in_the_library():
    for code in range(0x3000):
        text = f"x{chr(code)}{chr(code)}1 {chr(code)}'s"
        assert COUNTER.count(text) == known(text), hex(code)


def test_long_and_odd_rows(spark):
    texts = [None, "", "a" * 200_000, "ab " * 100_000, "same", "same", "three small words"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    rows = sorted(count_tokens(docs, read_vocabulary(), context=2).collect())
    assert [r.n_tokens for r in rows] == [known(t) for t in texts]
    assert [r.over_limit for r in rows] == [known(t) > 2 for t in texts]
    assert rows[0].n_bytes == 0 and count_tokens(docs, read_vocabulary()).columns == ["doc_id", "text", "n_tokens", "n_bytes", "over_limit"]
    assert count_tokens(docs.limit(0), read_vocabulary()).count() == 0
