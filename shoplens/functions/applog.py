"""Parsing, stamping and routing of raw app-log JSON.

Each log body is parsed once with ``from_json`` against a fixed all-text
schema.  Spark renders JSON numbers in a text field as their decimal text, so
``"uid": 7`` and ``"uid": "7"`` both read as ``'7'``.  A corrupt-record column
marks bodies that are not a JSON object (truncated text, arrays, scalars).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.timekeys import day_text, epoch_ms, hour_text

# Fields of a launch log and of an action log, all read as text.
LAUNCH_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "type", "vs"]
ACTION_FIELDS = ["mid", "uid", "appid", "area", "os", "type", "evid", "pgid", "npgid", "itemid"]
LOG_FIELDS = ["type", "mid", "uid", "appid", "area", "os", "ch", "vs", "evid", "pgid", "npgid", "itemid"]

STARTUP = "startup"
CORRUPT = "_corrupt_body"

LOG_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in LOG_FIELDS]
    + [T.StructField(CORRUPT, T.StringType())]
)

# An object of texts and whole numbers, without blanks or escapes, as most logs are.
_TEXT = r'"[^"\\\x00-\x1f]*+"'
PLAIN_OBJECT = rf'^\{{(?!"ts":)(?:{_TEXT}:(?:{_TEXT}|-?(?:0|[1-9][0-9]{{0,17}}))(?:,(?=")|(?=\}})))++\}}\z'

# Reasons a raw log is set aside.
REJECT_MALFORMED = "malformed"
REJECT_NO_DEVICE = "no_device"


def parse_logs(raw: DataFrame, tz: str = "UTC") -> DataFrame:
    """Parse raw ``(msg_id, received_at, value)`` rows into typed columns.

    Adds ``ts`` (epoch ms of ``received_at``; the client clock is not trusted),
    ``log_date`` and ``log_hour`` (of ``received_at``), the text fields of the
    body, ``is_object`` (the body is a JSON object) and ``reject_reason``.
    """
    body = F.from_json(
        F.col("value"), LOG_SCHEMA,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    # Parsing inside a generator keeps later filters from inlining from_json
    # once per referenced field, so each body is parsed exactly once.
    parsed = raw.select(
        "msg_id", "received_at", "value", epoch_ms(F.col("received_at")).alias("ts"),
        F.inline(F.array(F.struct(body.alias("_body")))))
    # The parser stops at the first closing brace; the whole text has to be one value.
    one_value = F.json_array_length(F.concat(F.lit("["), F.col("value"), F.lit("]"))) == 1
    is_object = (F.col("_body").isNotNull() & F.col(f"_body.{CORRUPT}").isNull()
                 & F.coalesce(one_value, F.lit(False)))
    mid = F.col("_body.mid")
    reason = (F.when(~is_object, F.lit(REJECT_MALFORMED))
              .when(mid.isNull() | (mid == F.lit("")), F.lit(REJECT_NO_DEVICE)))
    return parsed.select(
        "msg_id", "received_at", "value", "ts",
        day_text(F.col("ts"), tz).alias("log_date"),
        hour_text(F.col("ts"), tz).alias("log_hour"),
        *[F.col(f"_body.{name}").alias(name) for name in LOG_FIELDS],
        is_object.alias("is_object"),
        reason.alias("reject_reason"),
    )


def is_usable() -> Column:
    """The log is a JSON object with a non-empty device id."""
    return F.col("reject_reason").isNull()


def is_launch() -> Column:
    """A usable log whose ``type`` is exactly ``startup``."""
    return is_usable() & (F.col("type") == F.lit(STARTUP))


def is_action() -> Column:
    """A usable log whose ``type`` is anything but exactly ``startup`` (missing included)."""
    return is_usable() & ~F.col("type").eqNullSafe(F.lit(STARTUP))


def topic_of(type_col: Column) -> Column:
    """Route ``startup`` logs to the launch topic and everything else to the event topic."""
    return F.when(type_col.eqNullSafe(F.lit(STARTUP)), F.lit("startup")).otherwise(F.lit("event"))


def _restamped(value: Column, ts_ms: Column) -> Column:
    """:func:`stamp_ts` for any JSON object, by way of its parsed keys and values."""
    stamp = F.struct(F.lit("ts").alias("key"), ts_ms.cast("bigint").cast("variant").alias("value"))

    def stamped(entries: Column) -> Column:
        keys = entries.getField("key")
        last = F.filter(entries, lambda e, i: (e["key"] != F.lit("ts")) & ~F.array_contains(
            F.slice(keys, i + 2, F.size(keys)), e["key"]))
        return F.map_from_entries(F.concat(last, F.array(stamp)))

    # As a lambda's argument the object is parsed once; named outside, it would be parsed again for every key.
    objects = F.array(F.map_entries(F.from_json(value, "map<string,variant>")))
    return F.to_json(F.get(F.transform(objects, stamped), F.lit(0)))


def stamp_ts(value: Column, ts_ms: Column) -> Column:
    """Set key ``ts`` of a JSON object text to a JSON number, keeping every other key.

    ``ts`` is replaced or added, as the last key.  Plain objects are changed as
    text.  Others are read as a map of variants, so nested objects, arrays and
    numbers survive unchanged.  Of a repeated key, the last value counts.
    """
    keys = F.json_object_keys(value)
    plain = (F.size(keys) == F.size(F.array_distinct(keys))) & value.rlike(PLAIN_OBJECT)
    others = F.regexp_replace(value, rf',"ts":(?:{_TEXT}|[0-9-]+)|\}}$', "")
    return F.when(plain, F.concat(others, F.lit(',"ts":'), ts_ms.cast("bigint"), F.lit("}"))).otherwise(
        _restamped(value, ts_ms))
