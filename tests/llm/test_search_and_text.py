"""Vector search, tokens, page texts, toxicity and URL lists."""

import datetime as dt
import os
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm.byte_pairs import SPLIT, decode, encode, encoder, read_ranks, split
from shoplens.llm.main_text import extract_main_text, main_text, page_texts
from shoplens.llm.toxicity import document_toxicity, language_model, restore, score_toxicity
from shoplens.llm.url_lists import judge_captures, validity_intervals
from shoplens.llm.vector_search import nearest, nearest_embeddings
from shoplens.sources.tables import read_table


def plain_nearest(vectors, queries, k):
    out = set()
    whole = {i: [int(np.floor(256 * float(x))) for x in v] for i, v in vectors}
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_nearest_of_stored_vectors(spark, data_root, tables):
    vectors = [(r.vec_id, r.embedding) for r in read_table(spark, f"{data_root}/{tables}", "embeddings").collect()
               if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)]
    got = {tuple(r) for r in nearest_embeddings(spark, f"{data_root}/{tables}").collect()}
    assert got == plain_nearest(vectors, [i for i, _ in vectors if i % 50 == 0], 5)


def test_nearest_with_ties_and_odd_vectors(spark):
    rng = random.Random(2)
    rows = [(i, [rng.choice([0.0, 0.5, 1.0]) for _ in range(3)]) for i in range(400)]
    odd = [(None, [1.0]), (1000, None), (1001, [1.0, None, 1.0]), (1002, [float("nan")] * 3), (1003, [float("inf")] * 3)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, score int").repartition(7)
    got = {tuple(r) for r in nearest(vectors, vectors.where("vec_id % 100 = 0"), 5).collect()}
    assert got == plain_nearest(rows, [0, 100, 200, 300], 5)
    few = spark.createDataFrame([(0, [1e6]), (1, [-1e6, 2.0]), (2, [3.0])], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, nearest(few, few.where("vec_id = 0")).collect())) == [(0, 1, 2, 256000000 * 768), (0, 2, 1, -256000000 ** 2)]
    assert nearest(few, few.limit(0)).count() == nearest(few.limit(0), few.limit(0)).count() == 0


@pytest.fixture(scope="module")
def library():
    known = encoder(read_ranks())
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=known.ranks, special_tokens={})


def test_tokens_of_stored_documents(spark, data_root, library):
    docs = read_table(spark, f"{data_root}/odd", "documents")
    ranks = read_ranks()
    both = encode(docs, ranks, decoded=True)
    for r in [*decode(encode(docs, ranks), ranks).collect(), *both.collect()]:
        assert r.token_ids == library.encode_ordinary(r.text or "")
        assert bytes(r.decoded).decode() == (r.text or "")
    assert both.columns == [*docs.columns, "token_ids", "decoded"]


def test_every_token_encodes_to_itself():
    known = encoder(read_ranks())
    assert [t for t, rank in known.ranks.items() if known.merge(t) != [rank]] == []


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(max_size=400), st.text("ab", min_size=50, max_size=900), st.text("a \n1é", max_size=500),
                 st.integers(1, 4000).map(lambda n: "a" * n), st.lists(st.sampled_from(["the", "ing", "tion", "é", "_"]), max_size=300).map("".join)))
def test_tree_reduction_equals_the_library(text):
    known = encoder(read_ranks())
    library = tiktoken.Encoding("test", pat_str=r"[\s\S]+", mergeable_ranks=known.ranks, special_tokens={})
    ids = known.encode_bytes(text.encode()) if text else []
    assert ids == library.encode_ordinary(text)
    assert known.decode(np.array(ids, np.int32)) == text.encode()


@settings(max_examples=500, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text(st.characters(max_codepoint=0x24F), max_size=60), st.text(" \t\n\xa0\x1c\x85a'1s", max_size=40)))
def test_texts_split_as_in_the_library(text):
    known = encoder(read_ranks())
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=known.ranks, special_tokens={})
    assert [i for piece in split(text) for i in np.frombuffer(known[piece], np.int32)] == library.encode_ordinary(text)


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><p>The site of the day, with all that is new for you and for them in the world of things.</p></header>
<nav><ul><li><a href="/a">Home</a></li></ul></nav><!-- <p>hidden</p> --><div class="cookie-notice">We use the cookies that you like, and this is a long text of it.</div>
<article><h1>Head &amp; line</h1><p>This is the first paragraph of the article, and it says what has to be said.<br>Short &#233;nd.
<p>One   word.</p><div class="ad">Buy the thing that you want to have, it is good for you and for all.</div><p>Last &lt;b&gt; one.</article>
<section id="comments"><p>I think that this is the best text that was ever written on the web.</p></section>
<footer>&copy; all of the rights are with the owner of this site and not with you.</footer></body></html>"""


def test_main_text_of_a_page():
    assert main_text(PAGE) == ("Head & line This is the first paragraph of the article, and it says what has to be said. "
                               "Short énd. One word. Last <b> one.")
    assert main_text(None) == main_text("") == main_text("<p></p>") == ""
    assert main_text("<a title='x" * 20_000 + "<p" * 20_000) is not None


def test_main_text_without_article_marks():
    good = "This is a text that has some of the words which a text like this one is made of, and so it is kept."
    links = "".join(f"<li><a href=/{i}>Topic {i} of this site</a></li>" for i in range(9))
    assert main_text(f"<body><ul>{links}</ul><div><p>{good}</p><p>Brief.</p><p>{good}</p></div></body>") == f"{good} Brief. {good}"


def test_short_paragraphs_in_elements_of_their_own():
    good = "This is a text that has some of the words which a text like this one is made of, and so it is kept."
    assert main_text(f"<body><div><p>{good}</p></div><div><p>Brief.</p></div><div><p>{good}</p></div></body>") == f"{good} Brief. {good}"


def test_article_inside_an_element_with_a_frame_word_in_its_class():
    good = "This is a text that has some of the words which a text like this one is made of, and so it is kept."
    for name in ("layout has-sidebar", "widget"):
        page = f"<div class='{name}'><article><p>{good}</p></article><div class='site-footer'>{good}</div></div>"
        assert main_text(page) == good
    assert main_text(f"<div class='has-sidebar'><p>{good}</p></div>") == good
    assert main_text(f"<article>{good}</article><div id='comments'><article>{good}</article></div>") == good


def test_links_inside_an_article_stay():
    good = "This is a text that has some of the words which a text like this one is made of, and so it is kept."
    page = f"<article><h1><a href=/1>The linked headline</a></h1><p>{good}</p><p><a href=/2>{good}</a></p></article><p><a href=/3>More</a></p>"
    assert main_text(page) == f"The linked headline {good} {good}"


def test_page_inside_a_form():
    good = "This is a text that has some of the words which a text like this one is made of, and so it is kept."
    assert main_text(f"<p>Please wait.</p><form id=aspnet><nav>Home</nav><article><p>{good}</p><form>Search</form></article></form>") == good
    assert main_text(f"<body><form action=/><nav><a href=/>Home</a></nav><div><p>{good}</p></div></form></body>") == good
    assert main_text(f"<body><div><p>{good}</p></div><form>Your name <input></form></body>") == good


def test_pages_in_languages_without_stop_words_and_very_short_ones():
    menu = "<nav>Menu</nav><ul>" + "".join(f"<li><a href=/{i}>Topic {i} of this site</a></li>" for i in range(9)) + "</ul>"
    for text in ("Сегодня утром в городе открылась новая выставка, на которой можно увидеть старые карты, письма и фотографии. " * 3,
                 "今天早上，城里开了一个新的展览，人们可以看到旧地图、信件和照片。" * 5, "Dziś rano w mieście otwarto nową wystawę starych map i listów. " * 4):
        assert main_text(f"<body>{menu}<div><p>{text}</p><p>2026</p></div></body>") == f"{text.strip()} 2026"
    assert main_text(f"<body>{menu}<p>Hello world.</p></body>") == "Hello world."


def test_repeated_odd_and_no_pages(spark):
    rows = [(1, "u", "<p>Hello world.</p>", 0), (1, "u", "<p>Hello world.</p>", 0), (None, None, None, 1), (2, "u", "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")
    assert sorted(map(tuple, extract_main_text(pages).collect()), key=str) == [
        (1, "u", "Hello world.", 12), (1, "u", "Hello world.", 12), (2, "u", "", 0), (None, None, "", 0)]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_page_texts_keep_the_article(spark, data_root):
    pages = read_table(spark, f"{data_root}/sf0.01", "pages")
    texts = {r.page_id: r for r in page_texts(spark, f"{data_root}/sf0.01").collect()}
    assert len(texts) == pages.count()
    import html as h, re
    for page in pages.collect():
        article = re.search("<article>(.*)</article>", page.html, re.S)[1]
        assert texts[page.page_id].text == " ".join(h.unescape(re.sub("<[a-zA-Z/][^>]*>", " ", article)).split())


def test_held_out_toxicity(spark, data_root):
    labels = {r.doc_id: r.toxic for r in read_table(spark, f"{data_root}/sf0.1", "labels").collect()}
    rows = [r for r in document_toxicity(spark, f"{data_root}/sf0.1").collect() if r.held_out and r.doc_id in labels]
    right = np.mean([r.predicted == labels[r.doc_id] for r in rows])
    caught = np.mean([r.predicted for r in rows if labels[r.doc_id]])
    assert right > 0.97 and caught > 0.9, (right, caught)


def test_disguised_spellings_are_restored_and_scored(spark):
    # Made-up training texts: mild insults stand for toxic language.
    rng = random.Random(4)
    calm = "the weather is fine today and people walk along river with their children while music plays near old bridge".split()
    text = lambda *more: " ".join(rng.sample(calm, 12) + list(more))
    rows = [(i, text(rng.choice(["idiot", "stupid"])) if i % 4 == 0 else text()) for i in range(600)]
    tests = {1000: text("1d10t"), 1001: text("s t u p i d"), 1002: text("stuuupid"), 1003: text("$tup1d"), 1004: text(), 1005: None, 1006: "",
             1007: text("i.d.i.o.t"), 1008: text("i-d-i-o-t"), 1009: " ".join("people walk along the river stupid while music plays near old bridge today".replace(" ", "")),
             1010: text("t h e i d i o t"), 1011: text("st" + "u" * 200 + "pid"), 1012: text("1" + "d" * 90 + "1" * 90 + "0t"),
             1013: "fine weather " * 20_000 + "1d10t", 1014: text("1d10t"), 1015: "x1" * 20_000}
    docs = spark.createDataFrame(rows + list(tests.items()), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0), 1) for i, _ in rows] + [(5, None, 0)], "doc_id long, toxic int, score int")
    model = language_model(docs)
    assert [restore(w, model) for w in ("1d10t", "stuuupid", "$tup1d")] == ["idiot", "stupid", "stupid"]
    scores = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert len(scores) == len(rows) + len(tests)
    assert min(scores[i] for i in (1000, 1001, 1002, 1003, *range(1007, 1015))) > 0.5 > max(scores[i] for i in (1004, 1005, 1006, 1015))
    assert {r.score for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), labels).count() == 0
    again = score_toxicity(docs.union(docs.where("doc_id >= 1000")), labels).where("doc_id >= 1000").collect()
    assert len(again) == 2 * len(tests) and len({(r.doc_id, r.score) for r in again}) == len(tests)


def test_url_lists_hold_from_their_start_to_their_end(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    changes = spark.createDataFrame([
        ("spam", "Example.org", day(3), "add"), ("spam", "example.org", day(4), "add"), ("spam", "example.org", day(6), "remove"),
        ("spam", "example.org", day(8), "add"), ("adult", "a.example.org/x", day(1), "add"), ("spam", None, day(1), "add"),
        ("spam", "b.net", day(5), "remove"), ("spam", "c.net", day(5), "add"), ("spam", "c.net", day(5), "remove"),
    ], "list_name string, entry string, changed_at timestamp, action string")
    assert {(r.entry, r.valid_from.day, r.valid_to and r.valid_to.day) for r in validity_intervals(changes).collect()} == {
        ("example.org", 3, 6), ("example.org", 8, None), ("a.example.org/x", 1, None)}
    urls = [(1, "http://A.example.org:80/x/y?q=1", day(2)), (2, "http://a.example.org/x", day(3)), (3, "https://example.org", day(6)),
            (4, "https://u@example.org/", day(9)), (5, "http://myexample.org/", day(9)), (6, None, day(9)), (7, "http://example.org", None),
            (8, "", day(9)), (8, "", day(9)), (9, "http://c.net", day(5))]
    captures = spark.createDataFrame([(*u, "x") for u in urls], "page_id long, url string, fetched_at timestamp, entry string")
    rows = judge_captures(captures, changes).collect()
    assert len(rows) == len(urls)
    assert {r.page_id: r.blocked_by for r in rows if r.blocked} == {
        1: ["adult: a.example.org/x"], 2: ["adult: a.example.org/x", "spam: example.org"], 4: ["spam: example.org"]}
    assert judge_captures(captures.limit(0), changes).count() == 0
