"""Topic sources and message decoding.

Messages have the broker's layout ``key, value, topic, partition, offset,
timestamp, timestampType``.  They come from Kafka (``read_kafka``) or, where no
broker is reachable, from Parquet files holding the same columns
(``read_topic_files``); the decoding is the same for both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions import json_checks as J
from logsift.operators.keyed import ms_to_timestamp
from logsift.session import prepare
from logsift.sources.tables import SCHEMAS

EVENT_COLUMNS = [
    "partition", "offset", "user_id", "action", "category", "page", "event_time", "dwell_ms", "query", "broker_time",
]


def read_kafka(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """The topic from its earliest offsets (needs the Kafka connector on the classpath)."""
    prepare(spark)
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )


def read_topic_files(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """A topic stored as Parquet files of messages, consumed in file order as a stream."""
    prepare(spark)
    return (
        spark.readStream.schema(SCHEMAS["behaviour_messages"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def read_table_stream(spark: SparkSession, path: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """A growing Parquet table consumed as a stream, new files in arrival order."""
    prepare(spark)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _typed(v: Column, name: str, kind: str, spark_type: str) -> Column:
    return F.when(J.kind(v, name) == kind, F.try_variant_get(v, f"$.{name}", spark_type))


def decode_behaviour(messages: DataFrame, carried: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Decode behaviour messages into (events, quarantine); events keep the ``carried`` columns too.

    A message is an event when its value is a JSON object with integer ``user_id``
    and ``ts``; any other field of the wrong type is null.  Undecodable messages
    keep their partition, offset and raw value in the quarantine.
    """
    v = J.parse(F.col("value").cast("string"))
    parsed = messages.withColumn("_v", v)
    pv = F.col("_v")
    ok = J.is_object(pv) & (J.kind(pv, "user_id") == "BIGINT") & (J.kind(pv, "ts") == "BIGINT")
    tagged = parsed.withColumn("_ok", ok)
    events = tagged.filter("_ok").select(
        "partition",
        "offset",
        F.try_variant_get(pv, "$.user_id", "bigint").alias("user_id"),
        _typed(pv, "action", "STRING", "string").alias("action"),
        _typed(pv, "category", "STRING", "string").alias("category"),
        _typed(pv, "page", "STRING", "string").alias("page"),
        ms_to_timestamp(F.try_variant_get(pv, "$.ts", "bigint")).alias("event_time"),
        _typed(pv, "dwell_ms", "BIGINT", "bigint").alias("dwell_ms"),
        _typed(pv, "query", "STRING", "string").alias("query"),
        F.col("timestamp").cast("timestamp_ntz").alias("broker_time"),
        *carried,
    )
    quarantine = tagged.filter(~F.col("_ok")).select(
        "partition", "offset", F.col("value").cast("string").alias("value"), F.col("timestamp").cast("timestamp_ntz").alias("broker_time")
    )
    return events, quarantine
