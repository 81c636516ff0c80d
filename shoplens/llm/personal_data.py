"""Personal data in texts: known forms, and candidates that boosted trees accept.

Generous patterns propose overlapping candidates: numbers in groups, and names
with a host, also where "at" and "dot" are spelled out.  Boosted trees learn
from format and context which of them are personal.  They see known values as
people also write them, without country code or with words for signs, against
plain numbers, dates and amounts, failed card numbers and numbers that the text
itself calls a page, a version or the like.  A threshold calibrated on all such
values outside the training sample selects the candidates to report.  All of it
runs as built-in column functions and Spark's own trees.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.store import count_of, documents, span_text, stored

#: Known forms.  Repetitions are possessive, and a match may start only where a run
#: of its first characters starts or the last match ended, so that long runs cost
#: time in proportion to their length; the matches are those of the plain patterns.
KNOWN = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without these has no match of the pattern.
NEEDED = {"email": "@", "phone": "+"}
PROPOSED = (r"(?<![0-9A-Za-z])(?=[0-9().\x20/-]{6})[(]?[0-9]++(?![A-Za-z])(?:[().\x20/-]{1,3}+[0-9]++(?![A-Za-z]))*+"
            r"|(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:\x20?[(\[]at[)\]]\x20?|\x20at\x20|\x20@\x20?|@\x20)[A-Za-z0-9-]++"
            r"(?:\.|\x20?[(\[]dot[)\]]\x20?|\x20dot\x20)[A-Za-z]++")
#: Digits of a number that may be personal, and of one that may be a card; known forms report the right ones of these.
NUMBER_DIGITS, CARD_DIGITS = (7, 15), (14, 19)
CONTEXT = {"called": "phone|tel|call|fax|mobil|m.vil", "paid": "card|visa|iban|account|konto|cuenta|compte",
           "written": "mail|contact|kontakt|correo", "counted": "page|version|chapter|isbn|total|no\\.|art"}
CONTEXT_CHARS = 24
#: Candidates the trees are fitted on, at most, and the precision asked of the threshold.
SAMPLE, PRECISION = 20_000, 0.95
SPAN = "struct<start: int, rank: int, kind: string, end: int, value: string>"


def _luhn(digits: Column) -> Column:
    def add(total, i):
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("decimal(38,0)") <= 255, F.lit(False)))
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _spans(found: Column, pattern: str, rank: int, kind: str) -> Column:
    """The matches ``found`` in ``text`` with their places, which follow from the text between them."""
    def add(state, x):
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"),
                        x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).alias("out"))
    gaps = F.slice(F.split("text", pattern, -1), F.lit(1), F.size(found))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("out"))
    placed = F.aggregate(F.arrays_zip(gaps.alias("gap"), found.alias("value")), start, add, lambda state: state["out"])
    return F.when(F.size(found) > 0, placed).otherwise(F.array().cast(f"array<{SPAN}>"))


def _accepted(pattern: str, rank: int, kind: str) -> Column:
    """Spans of the matches that pass; places are worked out only for texts that have one."""
    found = F.col(f"raw_{kind}")
    spans = F.filter(_spans(found, pattern, rank, kind), lambda s: _valid(kind, s["value"]))
    return F.when(F.exists(found, lambda v: _valid(kind, v)), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def _scan(docs: DataFrame) -> DataFrame:
    """``doc_id, mark, known, proposed``: accepted spans of known forms, and candidates outside of them."""
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    extract = lambda pattern: F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    none = F.array().cast("array<string>")
    rows = rows.withColumns({f"raw_{kind}": F.when(F.contains("text", F.lit(NEEDED[kind])), extract(pattern)).otherwise(none)
                             if kind in NEEDED else extract(pattern) for kind, pattern in KNOWN.items()}
                            | {"raw_more": extract(PROPOSED)})
    rows = rows.withColumns({kind: _accepted(pattern, rank, kind) for rank, (kind, pattern) in enumerate(KNOWN.items())}
                            | {"more": _spans(F.col("raw_more"), PROPOSED, len(KNOWN), "likely")})
    rows = rows.withColumn("known", F.array_sort(F.concat(*KNOWN)))
    apart = lambda c: ~F.exists("known", lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"]))
    before = lambda s: F.lower(F.substring(F.col("text"), F.greatest(F.lit(1), s["start"] + 1 - CONTEXT_CHARS),
                                           F.least(F.lit(CONTEXT_CHARS), s["start"])))
    seen = lambda spans: F.transform(spans, lambda s: F.struct(s.alias("span"), before(s).alias("before")))
    digits = lambda s: F.length(F.regexp_replace(s["value"], "[^0-9]", ""))
    enough = lambda s: s["value"].rlike("[A-Za-z]") | (digits(s) >= NUMBER_DIGITS[0])
    return rows.select("doc_id", F.xxhash64("text").alias("mark"),
                       F.transform("known", lambda s: s.dropFields("value")).alias("known"),
                       seen("known").alias("accepted"), seen(F.filter("more", lambda s: enough(s) & apart(s))).alias("proposed"))


def _features(rows: DataFrame) -> DataFrame:
    """Format and context of each ``value`` with the text ``before`` it."""
    value = F.col("value")
    groups = F.filter(F.split(value, "[^0-9]+"), lambda g: g != "")
    sizes = F.transform(groups, lambda g: F.length(g))
    features = {
        "length": F.length(value), "digits": F.length(F.regexp_replace(value, "[^0-9]", "")), "groups": F.size(groups),
        "longest": F.coalesce(F.array_max(sizes), F.lit(0)), "shortest": F.coalesce(F.array_min(sizes), F.lit(0)),
        "letters": F.length(F.regexp_replace(value, "[^A-Za-z]", "")), "dots": F.length(F.regexp_replace(value, r"[^.]", "")),
        "blanks": F.length(F.regexp_replace(value, r"[^\x20]", "")), "dashes": F.length(F.regexp_replace(value, "[^-]", "")),
        "brackets": F.length(F.regexp_replace(value, r"[^()]", "")),
    } | {name: F.col("before").rlike(pattern) for name, pattern in CONTEXT.items()}
    rows = rows.withColumns({f"f_{name}": column.cast("double") for name, column in features.items()})
    return VectorAssembler(inputCols=[f"f_{name}" for name in features], outputCol="features").transform(rows)


def _examples(accepted: DataFrame, proposed: DataFrame) -> DataFrame:
    """``value, before, label``: known values as they are also written, and impersonal ones."""
    value, kind = F.col("value"), F.col("kind")
    digits = F.regexp_replace(value, "[^0-9]", "")
    example = lambda text, label: F.struct(text.alias("value"), F.lit(label).alias("label"))
    national = F.regexp_replace(value, r"^\+[0-9]{1,3}[\x20.-]+", "")
    phones = F.array(
        example(national, 1.0),
        *[example(F.ltrim(F.regexp_replace(national, "[^0-9]+", sign), F.lit(sign)), 1.0) for sign in "- ."],
        example(digits, 0.0),
        example(F.regexp_replace(digits, "^([0-9]{4})([0-9]{2})([0-9]{2}).*", "$1-$2-$3"), 0.0),
        example(F.regexp_replace(digits, "^([0-9])([0-9]{3})([0-9]{3}).*", "$1.$2.$3"), 0.0))
    emails = F.array(
        example(F.regexp_replace(value, "@", " at "), 1.0),
        example(F.regexp_replace(F.regexp_replace(value, "@", " at "), r"\.([^.]*)$", " dot $1"), 1.0))
    rewritten = accepted.select("mark", "start", "before", F.inline(F.when(kind == "phone", phones).when(kind == "email", emails)))
    impersonal = F.length(digits).between(*CARD_DIGITS) | F.col("before").rlike(CONTEXT["counted"])
    refused = proposed.where(impersonal & ~value.rlike("[A-Za-z]")).select("mark", "start", "before", "value", F.lit(0.0).alias("label"))
    return rewritten.unionByName(refused).withColumn("order", F.xxhash64("mark", "start", "value"))


def _likely(scanned: DataFrame) -> DataFrame | None:
    """``doc_id, mark, likely``: the candidates that the trees accept."""
    rows = lambda name: (scanned.select("doc_id", "mark", F.explode(name).alias("x"))
                         .select("doc_id", "mark", "x.span", "x.before", "x.span.kind", "x.span.start", "x.span.value"))
    proposed = rows("proposed")
    examples = _features(_examples(rows("accepted"), proposed)).select("order", "label", "features")
    sample = examples.where("order % 4 != 0").orderBy("order").limit(SAMPLE).coalesce(2).persist()
    try:
        if sample.select("label").distinct().count() < 2:
            return None
        trees = GBTClassifier(maxDepth=3, maxIter=8, seed=5).fit(sample)
    finally:
        sample.unpersist()
    sure = F.round(vector_to_array("probability")[1], 3)
    counted = (trees.transform(examples.where("order % 4 = 0")).groupBy(sure.alias("sure"))
               .agg(F.sum("label").alias("right"), F.count("*").alias("n")).orderBy(F.desc("sure")).collect())   # 1,001 rows at most
    right = n = 0
    threshold = None
    for row in counted:
        right, n = right + row.right, n + row.n
        threshold = row.sure if right >= PRECISION * n else threshold
    if threshold is None:
        return None
    return (trees.transform(_features(proposed)).where(sure >= max(0.5, threshold))
            .groupBy("doc_id", "mark").agg(F.sort_array(F.collect_set(F.col("span").dropFields("value"))).alias("likely")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, known, likely`` of every row: personal data in its whole text.

    Both hold spans ``start, rank, kind, end`` in code points, the end excluded.
    Known kinds are email, ip (four parts up to 255), card (14 to 19 digits that
    pass the Luhn check) and phone (a plus and 10 to 15 digits); ``likely`` ones
    overlap none of them.  Null and empty texts have none, and neither has an
    empty table.  Other columns are ignored.
    """
    scanned = stored(_scan(docs), "personal-data")
    likely = _likely(scanned)
    spans = scanned.schema["known"].dataType
    if likely is None:
        return scanned.select("doc_id", "known", F.array().cast(spans).alias("likely"))
    return (scanned.alias("s").join(likely.alias("l"), F.expr("s.doc_id <=> l.doc_id and s.mark = l.mark"), "left")
            .select("s.doc_id", "s.known", F.coalesce("l.likely", F.array().cast(spans)).alias("likely")))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents: counts and a digest of the known forms, and all spans."""
    found = find_personal_data(documents(spark, tables_dir))
    return found.select(
        "doc_id", *[count_of("known", kind).alias(f"n_{kind}") for kind in KNOWN],
        F.sha2(span_text("known"), 256).alias("base_sha256"),
        span_text(F.array_sort(F.concat("known", "likely"))).alias("spans"))
