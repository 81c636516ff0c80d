"""Personal data and secrets, against the plain patterns applied one text at a time."""

import hashlib
import random
import re

import pytest

from shoplens.llm.personal_data import document_personal_data, find_personal_data
from shoplens.llm.secrets import document_secrets, randomness, scan_secrets
from shoplens.sources.tables import read_table

PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SECRETS = {
    "assign": r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd])|(?i:passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


def luhn(digits):
    double = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in double)) % 10 == 0


def passes(kind, match):
    digits = re.sub("[^0-9]", "", match[0])
    return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in match[0].split(".")),
            "card": lambda: 14 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 10 <= len(digits) <= 15,
            "assign": lambda: len(match[2]) >= 8, "access": lambda: len(match[0]) >= 16,
            "hex": lambda: len(match[0]) >= 32}[kind]()


def plain_spans(text, patterns):
    found = [(m.start(), rank, kind, m.end()) for rank, (kind, pattern) in enumerate(patterns.items())
             for m in re.finditer(pattern, text or "", re.A) if passes(kind, m)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


@pytest.mark.parametrize("job, patterns", [(document_personal_data, PERSONAL), (document_secrets, SECRETS)])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_known_spans_of_stored_documents(spark, data_root, job, patterns, tables):
    texts = {r.doc_id: r.text for r in read_table(spark, f"{data_root}/{tables}", "documents").collect()}
    rows = job(spark, f"{data_root}/{tables}").collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = plain_spans(texts[row.doc_id], patterns)
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest(), (row, spans)
        assert [row[f"n_{k}"] for k in patterns] == [sum(s[0] == k for s in spans) for k in patterns]
        assert set(joined.split(",")) - {""} <= set(row.spans.split(","))


# Made-up texts with malformed, overlapping and very long values.
ODD_TEXTS = [
    None, "", "a@b.c_d@e.f", "x@y", "1.2.3.4.5.6.7.8", "999.1.1.1 0001.2.3.004", "é+1 (455) 555-8597é", "+" * 50 + "1 2",
    "4482274145971354 4482-2741-4597-1354", "7" * 3_000, "a" * 3_000 + "@b.c", "1 " * 3_000, "1." * 2_999 + "1",
    "token = 'abc' Secret:\"0123456789abcdef\" API_KEY==12345678", "AKIA" * 5, "f" * 70, "𝒳 pass word passwd=aaaa.bbbb=",
    "toKen=12345678", "mail a.b+c%d@host-1.example.org.", "+1" * 3_000,
]


@pytest.mark.parametrize("find, patterns", [(find_personal_data, PERSONAL), (scan_secrets, SECRETS)])
def test_known_spans_of_odd_texts(spark, find, patterns):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, found string")
    for row in find(docs).collect():
        spans = row["known"] if "known" in row else [s for s in row["found"] if s.kind != "random"]
        assert [(s.kind, s.start, s.end) for s in spans] == plain_spans(ODD_TEXTS[row.doc_id], patterns)
    assert find(docs.limit(0)).count() == 0


def test_values_in_other_spellings_are_found(spark):
    # Made-up people and numbers, in known forms to learn from and in other spellings to find.
    rng = random.Random(3)
    n = lambda k: "".join(rng.choices("123456789", k=k))
    name = lambda: "".join(rng.choices("abcdefghijk", k=6))
    known = [f"Reach me at +{n(1)} ({n(3)}) {n(3)}-{n(4)} or {name()}@{name()}.org, order {n(16)}, page {n(4)} {n(4)}." for _ in range(400)]
    personal = [f"Call {n(3)}-{n(3)}-{n(4)} now" for _ in range(20)] + [f"ask ({n(3)}) {n(3)}-{n(4)} today" for _ in range(20)]
    personal += [f"write to {name()} at {name()} dot com please" for _ in range(20)] + ["mail " + "x" * 90 + " [at] " + "y" * 90 + " [dot] net"]
    plain = [f"it cost {n(1)}.{n(3)}.{n(3)} in all" for _ in range(20)] + [f"since 20{n(2)}-0{n(1)}-1{n(1)} it stands" for _ in range(20)]
    plain += [f"number {n(16)} of them" for _ in range(20)] + ["we met at noon. Then it rained", f"serial {n(9)} it was"]
    rows = find_personal_data(spark.createDataFrame(list(enumerate([*known, *personal, *personal, *plain])), "doc_id long, text string")).collect()
    found = {r.doc_id for r in rows if r.likely}
    hits = len(found & set(range(400, 400 + 2 * len(personal)))) / (2 * len(personal))
    false = len(found & set(range(400 + 2 * len(personal), len(rows)))) / len(plain)
    assert hits > 0.95 and false < 0.05, (hits, false)


def test_random_strings_are_told_from_plain_ones(spark):
    # Made-up keys; none was ever valid.
    keys = ["kJ8sQz1xWv9LmT4bYc7RpD2n", "Zx81kQpLs0aVt72mNb49YcRu3WeT", "q7w2-Xe9Zr4_Tk1Lm8Vb5Hn3Ys6"]
    plain = ["aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa1", "0123456789012345678901234567890123456789a",
             "abcdefghijklmnopqrstuvwxyz0123456789abcdefghijklmnopqrstuvwxyz"]
    assert min(map(randomness, keys)) > 0.01 > 0.002 > max(map(randomness, plain))
    texts = [f"see {x} there" for x in [*keys, *plain]]
    rows = scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id for r in rows if any(s.kind == "random" for s in r.found)} == {0, 1, 2}


def test_few_reported_strings_are_plain(spark):
    # Made-up names and keys; no key was ever valid.
    names = ["2024-01-15-my-blog-post-title", "chapter-12-the-long-way-home", "getUserProfileImage2x", "Supercalifragilistic2",
             "IMG_20240115_holiday_in_the_hills", "donaudampfschifffahrt1900", "reportQuarterlyEarnings2023Final"]
    rng = random.Random(5)
    word = lambda: rng.choice("river stone window letter garden market summer winter engine pocket silver planet".split())
    names += ["".join(word().title() for _ in range(4)) + str(rng.randrange(99)) for _ in range(150)]
    names += ["-".join([word(), str(rng.randrange(999)), *(word() for _ in range(5))]) for _ in range(150)]
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    keys = ["k7" + "".join(rng.choices(digits, k=rng.choice([22, 30, 38, 62]))) for _ in range(200)]
    rows = [(i, f"see {x} there") for i, x in enumerate([*names, *keys])]
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    reported = lambda rows: [r.doc_id for r in scan_secrets(frame(rows)).collect() if r.found]
    found = reported(rows)
    assert sum(i < len(names) for i in found) <= 0.01 * len(found)
    assert len(found) > 0.75 * len(keys)
    assert reported(rows[:len(names)]) == []
    assert sorted(reported(rows + rows)) == sorted(found * 2)
