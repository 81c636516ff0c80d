"""Decoding of message streams into the input tables' shapes, and a console preview sink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

_IMAGE = T.ArrayType(T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])))

# A change entry as a JSON message: the fields of the change-feed table.
CHANGE_ENTRY_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("log_file", T.StringType()),
    T.StructField("log_pos", T.LongType()),
    T.StructField("executed_at", T.TimestampType()),
    T.StructField("entry_type", T.StringType()),
    T.StructField("db_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("before_rows", _IMAGE),
    T.StructField("after_rows", _IMAGE),
])


def decode_change_entries(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Change entries from JSON messages; entries that do not decode are skipped.

    An entry decodes when it is a JSON object with an entry id, a feed
    position, a commit time and an entry type.  Works on batch and streaming
    frames alike (for example a Kafka topic's ``CAST(value AS STRING)``).
    """
    entry = F.from_json(F.col(value_col), CHANGE_ENTRY_SCHEMA, {"mode": "PERMISSIVE",
                                                                  "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX"})
    decoded = messages.select(F.inline(F.array(F.struct(entry.alias("_e"))))).select("_e.*")
    required = ["entry_id", "log_file", "log_pos", "executed_at", "entry_type"]
    cond = None
    for name in required:
        part = F.col(name).isNotNull()
        cond = part if cond is None else cond & part
    return decoded.where(cond)


def preview_stream(df: DataFrame, rows: int = 10, trigger: str = "5 seconds") -> StreamingQuery:
    """Print the first ``rows`` rows of every micro-batch to the console."""
    return (df.writeStream.format("console").option("numRows", str(rows))
            .option("truncate", "false").trigger(processingTime=trigger).start())


# Bits below a Kafka partition number in a message id built from (partition, offset).
_OFFSET_BITS = 40


def kafka_app_logs(spark, bootstrap_servers: str, topic: str,
                   starting_offsets: str = "latest", **options) -> DataFrame:
    """The app-log stream from a Kafka topic, shaped like the ``app_logs`` table.

    ``msg_id`` is unique per topic (partition number above the offset), the
    broker's timestamp is the receive time, and the message value is the log
    body.  Needs the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in options.items():
        reader = reader.option(key, value)
    raw = reader.load()
    msg_id = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS) + F.col("offset")
    return raw.select(msg_id.alias("msg_id"), F.col("timestamp").alias("received_at"),
                      F.col("value").cast("string").alias("value"))


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, checkpoint: str,
                     topic_col: str = "topic", value_col: str = "value",
                     trigger: str = "5 seconds") -> StreamingQuery:
    """Publish unkeyed string messages, each to the topic named in ``topic_col``."""
    out = messages.select(F.col(topic_col).alias("topic"), F.col(value_col).cast("string").alias("value"))
    return (out.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=trigger).start())
