"""Near-duplicates, repeated lines and benchmark overlap, against brute force."""

import random
import re

import pytest

from shoplens.llm.benchmark_overlap import benchmark_overlap
from shoplens.llm.components import components
from shoplens.llm.near_duplicates import near_duplicates
from shoplens.llm.repeated_lines import remove_repeated_lines
from shoplens.sources.tables import read_table


def shingles(text, n):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def plain_groups(texts, n, percent=80):
    """Size of each document's set, and the smallest document it is linked with."""
    sets = {i: shingles(t, n) for i, t in texts}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    having = {}
    for i, own in sets.items():
        for s in own:
            having.setdefault(s, []).append(i)
    pairs = {(a, b) for ids in having.values() for a in ids[:200] for b in ids if a < b}
    for a, b in pairs:
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            a, b = sorted((root(a), root(b)))
            group[b] = a
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_groups_of_stored_documents(spark, data_root, tables):
    docs = read_table(spark, f"{data_root}/{tables}", "documents")
    expected = plain_groups([(r.doc_id, r.text) for r in docs.collect()], 4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, words=4).collect()}
    assert got == expected
    assert len({c for _, c in got.values()}) < len(got)


def test_large_group_of_edited_copies(spark):
    """More copies than one block holds, many of them similar to few others only."""
    rng = random.Random(3)
    words = [f"w{rng.randrange(5000)}" for _ in range(120)]
    texts = []
    for i in range(700):
        own = list(words)
        for _ in range(rng.randrange(9)):
            own[rng.randrange(120)] = f"x{rng.randrange(10**6)}"
        texts.append((i, " ".join(own)))
    texts += [(700 + i, t) for i, t in enumerate([None, "", " \n ", "one two", "One\ttwo", "one two three", texts[0][1]])]
    docs = spark.createDataFrame([(*t, 0, "b") for t in texts], "doc_id long, text string, n_shingles int, band string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    sets = {i: shingles(t, 5) for i, t in texts}
    expected = {i: i for i in sets}
    for i in sets:      # chains of links, followed from each unvisited document in order
        if expected[i] == i:
            todo = [i]
            while todo:
                a = todo.pop()
                for b in sets:
                    if expected[b] == b and b > i and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                        expected[b] = i
                        todo.append(b)
    assert got == {i: (len(sets[i]), expected[i]) for i in sets}


def test_near_duplicates_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).count() == 0
    repeated = spark.createDataFrame([(None, "a b"), (2, "a b"), (2, "a b"), (3, "A B")], empty.schema)
    rows = sorted(map(tuple, near_duplicates(repeated).collect()), key=str)
    assert rows == [(2, 1, 2, True), (2, 1, 2, True), (3, 1, 2, False), (None, 1, None, True)]


def test_components_of_a_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(1, 60)]
    star = [(100, i) for i in range(101, 160)] + [(100, 100), (None, 5)]
    random.Random(1).shuffle(path)
    rows = components(spark.createDataFrame(path + star, "a long, b long")).collect()
    assert dict(map(tuple, rows)) == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 160)}
    assert len(rows) == 120


PASSAGE = "The first sentence of this passage has ten words in it. Another sentence follows here and it is long too. And a third one ends the shared passage with more words."


def test_repeated_passages_are_cut(spark):
    docs = spark.createDataFrame([
        (1, f"Intro one two three.\n{PASSAGE}\nThe end of one.", 0, "k"), (2, f"Something else. {PASSAGE} And more of it.", 0, "k"),
        (3, "a.\nb.\nc.\na.\nb.\nc.\n", 0, "k"), (4, None, 0, "k"), (5, "", None, None), (None, PASSAGE, 0, "k"),
        (6, f"{PASSAGE}\n{PASSAGE}", 0, "k"), (7, "x" * 100_000, 0, "k"), (7, "x" * 100_000, 0, "k"), (8, PASSAGE, 0, "k"),
    ], "doc_id long, text string, n_chars long, mark string")
    result = remove_repeated_lines(docs)
    assert result.columns == ["doc_id", "text", "n_chars", "mark", "removed_lines"]
    rows = result.collect()
    got = {r.doc_id: r.text for r in rows}
    assert len(rows) == 10
    assert got == {1: f"Intro one two three.\n{PASSAGE}\nThe end of one.", 2: "Something else. And more of it.",
                   3: "a.\nb.\nc.\n", 4: None, 5: "", None: PASSAGE, 6: "", 7: "x" * 100_000, 8: ""}
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows)
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_long_passages_of_short_lines_are_cut(spark):
    menu = "".join(f"{x}\n" for x in "Home News Sport Money Travel Food Games Music Films Books Shops Help Terms Jobs".split())
    docs = spark.createDataFrame([(1, f"First.\n{menu}"), (2, f"Second.\n{menu}Its end."), (3, "Third.\nHome\nNews\nSport\nMoney\nLast."),
                                  (4, "WORD!! " * 80)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert got == {1: f"First.\n{menu}", 2: "Second.\nIts end.", 3: "Third.\nLast.", 4: "WORD!! "}


def test_short_repeats_inside_paragraphs_stay_unless_asked(spark):
    texts = {1: "One began. Yes, he said, and then it went on.", 2: "Another began. Yes, he said, and then came rain."}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()} == texts
    assert {r.doc_id: r.text for r in remove_repeated_lines(docs, least_chars=0).collect()} == {
        1: texts[1], 2: texts[2].replace("Yes, he said, and ", "")}


def plainly_without_repeats(texts):
    """Texts of one-word lines without the later occurrences of all windows of three."""
    seen, out = set(), {}
    for i, text in sorted(texts.items()):
        lines = text.splitlines()
        later = [k for k in range(len(lines) - 2) if (w := tuple(lines[k:k + 3])) in seen or seen.add(w)]
        covered = {k + d for k in later for d in range(3)}
        out[i] = "".join(f"{line}\n" for k, line in enumerate(lines) if k not in covered)
    return out


def test_short_lines_against_a_plain_search(spark):
    rng = random.Random(6)
    texts = {i: "".join(f"{rng.choice('pqrstuvw')}{rng.randrange(2)}\n" for _ in range(rng.randrange(0, 40))) for i in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    assert {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()} == plainly_without_repeats(texts)


def test_passages_that_start_inside_a_sentence_are_cut(spark):
    rng = random.Random(8)
    words = "river stone cloud garden window paper silver bread kind old good winter table music letter".split()
    shared = " ".join(rng.choice(words) for _ in range(90))     # neither sentence ends nor line feeds
    docs = spark.createDataFrame([(i, f"{' '.join(f'x{i}n{k}' for k in range(i))} {shared} end{i}") for i in range(1, 17)]
                                 + [(20, "or " * 90), (21, "甲乙丙丁，戊己庚辛。" * 2 + "子丑寅卯辰巳午未，" * 9)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert got[1].endswith(f"{shared} end1")
    assert max(len(got[i].split()) - i for i in range(2, 17)) < 25
    assert got[20] == "or " and len(got[21]) < 40


def test_unrepeated_text_is_unchanged(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.01", "documents")
    before = {r.doc_id: r.text for r in docs.collect()}
    after = remove_repeated_lines(docs).collect()
    assert len(after) == len(before)
    assert all(r.text == before[r.doc_id] for r in after if not r.removed_lines)
    assert any(r.removed_lines for r in after)


def plain_overlap(text, items):
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words = cut(text)
    hit, named = set(), set()
    for i, item in items:
        own = cut(item)
        n = min(10, len(own))
        windows = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if n else set()
        for k in range(len(words) - n + 1 if n else 0):
            if tuple(words[k:k + n]) in windows:
                hit.update(range(k, k + n))
                named.add(str(i))
    return len(words), len(hit), sorted(named)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_overlap_of_stored_documents(spark, data_root, tables):
    docs, items = (read_table(spark, f"{data_root}/{tables}", t) for t in ("documents", "benchmark"))
    rows = docs.limit(300).collect()
    wanted = [tuple(r) for r in items.select("item_id", "text").collect()]
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in benchmark_overlap(docs, items).collect()}
    for r in rows:
        assert got[r.doc_id] == plain_overlap(r.text, wanted), r.doc_id
    assert any(n for _, n, _ in got.values())


def test_overlap_of_short_items_and_odd_rows(spark):
    rng = random.Random(5)
    word = lambda: rng.choice(["ab", "Cd", "é", "x1", "ß"])
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([1, 3, 7, 9, 10, 11, 14])] + [(20, None), (21, "..."), (20, "Ab cd")]
    texts = [(i, rng.choice([" ", "-", "\n"]).join(word() for _ in range(n))) for i, n in enumerate([0, 1, 2, 9, 10, 30, 400, 400])]
    texts += [(8, None), (9, items[6][1] + "!"), (9, items[6][1] + "!"), (None, items[5][1])]
    docs = spark.createDataFrame([(*t, "m") for t in texts], "doc_id long, text string, hits string")
    bench = spark.createDataFrame([(*t, 1) for t in items], "item_id long, text string, doc_id int")
    got = sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in benchmark_overlap(docs, bench).collect()), key=str)
    assert got == sorted(((i, *plain_overlap(t, items)) for i, t in texts), key=str)
    assert benchmark_overlap(docs.limit(0), bench).count() == 0
    assert not any(r.contaminated for r in benchmark_overlap(docs, bench.limit(0)).collect())
