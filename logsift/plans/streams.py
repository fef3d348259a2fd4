"""Streaming jobs over the user-behaviour topic, the chat log and the log table.

Each job takes the streaming input (from Kafka or from files with the same
columns) and an output root on the shared file system; it runs the query to the
end of the available input through checkpoints under ``root/_checkpoints`` and
returns what its sink holds.  Calling a job again with the same root resumes
from its checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators.keyed import broadcast_if_small, epoch_ntz, ms_to_timestamp
from logsift.streaming import jobs
from logsift.streaming.silence import silences
from logsift.streaming.topics import decode_behaviour

EVENT_SCHEMA = (
    "partition int, offset bigint, user_id bigint, action string, category string, page string, "
    "event_time timestamp_ntz, dwell_ms bigint, query string, broker_time timestamp_ntz"
)
QUARANTINE_SCHEMA = "partition int, offset bigint, value string, broker_time timestamp_ntz"
LATENESS = "2 hours"
#: Just over the lateness allowed, so that an event that is exactly as late still counts.
FULL_LATENESS = "2 hours 1 second"


def _paths(root: str, name: str) -> tuple[str, str]:
    return os.path.join(root, name), os.path.join(root, "_checkpoints", name)


def ingest_behaviour(spark: SparkSession, messages: DataFrame, root: str) -> DataFrame:
    """Decode the topic into an events table and a quarantine of undecodable messages."""
    events, quarantine = decode_behaviour(messages)
    out, chk = _paths(root, "events")
    jobs.run_available(jobs.file_sink(events, out, chk))
    qout, qchk = _paths(root, "quarantine")
    jobs.run_available(jobs.file_sink(quarantine, qout, qchk))
    return spark.read.schema(EVENT_SCHEMA).parquet(out)


def events_to_files(spark: SparkSession, messages: DataFrame, root: str) -> DataFrame:
    """Decoded events written continuously to Parquet files; a restart resumes from the checkpoint."""
    events, _ = decode_behaviour(messages)
    out, chk = _paths(root, "event_files")
    jobs.run_available(jobs.file_sink(events, out, chk))
    return spark.read.schema(EVENT_SCHEMA).parquet(out)


def route_by_category(spark: SparkSession, messages: DataFrame, root: str) -> DataFrame:
    """Publish each event to the folder of topic ``behaviour-<category>`` (``behaviour-unknown`` if none).

    The result counts the events published per topic.
    """
    events, _ = decode_behaviour(messages)
    routed = events.withColumn("topic", F.concat(F.lit("behaviour-"), F.coalesce("category", F.lit("unknown"))))
    out, chk = _paths(root, "topics")
    jobs.run_available(jobs.file_sink(routed, out, chk, partition_by=["topic"]))
    back = spark.read.schema(f"{EVENT_SCHEMA}, topic string").parquet(out)
    return back.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))


def publish_to_kafka(events: DataFrame, servers: str, checkpoint: str):
    """Stream writer sending each event to the Kafka topic in its ``topic`` column."""
    payload = events.select("topic", F.to_json(F.struct(*[c for c in events.columns if c != "topic"])).alias("value"))
    return (
        payload.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("checkpointLocation", checkpoint)
    )


def purchases(spark: SparkSession, messages: DataFrame, root: str) -> DataFrame:
    """Stateless map and filter: purchase events with a few fields."""
    events, _ = decode_behaviour(messages)
    kept = events.filter(F.col("action") == "purchase").select("partition", "offset", "user_id", "page", "event_time")
    out, chk = _paths(root, "purchases")
    jobs.run_available(jobs.file_sink(kept, out, chk))
    return spark.read.schema("partition int, offset bigint, user_id bigint, page string, event_time timestamp_ntz").parquet(out)


def activity_union(spark: SparkSession, messages: DataFrame, chat: DataFrame, root: str) -> DataFrame:
    """Bag union of behaviour events and chat messages as one activity stream."""
    events, _ = decode_behaviour(messages)
    a = events.select(F.lit("behaviour").alias("origin"), F.col("user_id").alias("actor_id"), "event_time")
    b = chat.select(F.lit("chat").alias("origin"), F.col("role_id").alias("actor_id"), F.col("sent_at").alias("event_time"))
    out, chk = _paths(root, "activity")
    jobs.run_available(jobs.file_sink(a.unionByName(b), out, chk))
    return spark.read.schema("origin string, actor_id bigint, event_time timestamp_ntz").parquet(out)


def enrich_logs(spark: SparkSession, records: DataFrame, sources: DataFrame, root: str) -> DataFrame:
    """Log records joined batch by batch to the static, distinct sources table (left join)."""
    dims = broadcast_if_small(sources.distinct().select("src_file", "category", "team", "retention_days"))
    joined = records.select("doc_id", "src_file", "clf_id").join(dims, "src_file", "left").select(
        "doc_id", "src_file", "clf_id", "category", "team", "retention_days"
    )
    out, chk = _paths(root, "enriched")
    jobs.run_available(jobs.file_sink(joined, out, chk))
    return spark.read.schema(
        "doc_id bigint, src_file string, clf_id bigint, category string, team string, retention_days int"
    ).parquet(out)


def window_members(spark: SparkSession, messages: DataFrame, root: str) -> DataFrame:
    """Each event once per 10-minute window sliding by 5 minutes that contains it."""
    events, _ = decode_behaviour(messages)
    rows = jobs.window_rows(events, "event_time", "10 minutes", "5 minutes", ["partition", "offset"])
    out, chk = _paths(root, "window_members")
    jobs.run_available(jobs.file_sink(rows, out, chk))
    return spark.read.schema(
        "window_start timestamp_ntz, window_end timestamp_ntz, partition int, offset bigint"
    ).parquet(out)


def _windowed_store(spark, grouped: DataFrame, root: str, name: str, keys: list[str], schema: str) -> DataFrame:
    """Keep the newest value of each window and key in a table divided by day."""
    out, chk = _paths(root, name)
    jobs.run_stateful(spark, jobs.upsert_sink(grouped, out, chk, keys, ["updated_in"], F.col("window_start").cast("date")))
    return jobs.read_upserted(spark, out, schema, keys, ["updated_in"])


def window_totals(spark: SparkSession, messages: DataFrame, root: str) -> DataFrame:
    """Hourly tumbling-window event counts and dwell totals by event time, two hours of lateness."""
    events, _ = decode_behaviour(messages)
    grouped = jobs.windowed_aggregate(
        events, "event_time", "1 hour", None, LATENESS, [],
        [F.count(F.lit(1)).alias("events"), F.coalesce(F.sum("dwell_ms"), F.lit(0)).cast("bigint").alias("dwell_total")],
    )
    return _windowed_store(spark, grouped, root, "window_totals", ["window_start"],
                           "window_start timestamp_ntz, events bigint, dwell_total bigint")


def window_counts_by_action(spark: SparkSession, messages: DataFrame, root: str) -> DataFrame:
    """Sliding one-hour event counts per action every fifteen minutes, two hours of lateness."""
    events, _ = decode_behaviour(messages)
    grouped = jobs.windowed_aggregate(
        events, "event_time", "1 hour", "15 minutes", LATENESS, ["action"], [F.count(F.lit(1)).alias("events")]
    )
    return _windowed_store(spark, grouped, root, "window_counts", ["window_start", "action"],
                           "window_start timestamp_ntz, action string, events bigint")


def latest_by_user(spark: SparkSession, messages: DataFrame, root: str, parts: int = 16) -> DataFrame:
    """A keyed table of each user's latest event, upserted batch by batch.

    Events are ordered by ``(event_time, partition, offset)``, so late ones replace nothing.  Users are
    dealt to ``parts`` parts by hash.
    """
    events, _ = decode_behaviour(messages)
    latest = events.select("user_id", "action", "page", "event_time", "partition", "offset")
    out, chk = _paths(root, "latest_by_user")
    part = F.pmod(F.xxhash64("user_id"), F.lit(parts))
    keys, order = ["user_id"], ["event_time", "partition", "offset"]
    jobs.run_available(jobs.upsert_sink(latest, out, chk, keys, order, part, "append"))
    schema = "user_id bigint, action string, page string, event_time timestamp_ntz, partition int, offset bigint"
    return jobs.read_upserted(spark, out, schema, keys, order)


def duplicate_audit(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    """The hourly duplicate-log audit over log records as they are ingested.

    Copies are counted per (hour of event time, source file, record id) in a
    watermarked streaming aggregation; only groups with at least two copies are stored.
    """
    timed = records.filter(F.col("clf_utc_ms").isNotNull()).select(
        "src_file", "clf_id", ms_to_timestamp("clf_utc_ms").alias("event_time")
    )
    grouped = jobs.windowed_aggregate(
        timed, "event_time", "1 hour", None, LATENESS, ["src_file", "clf_id"], [F.count(F.lit(1)).alias("copies")]
    )
    store = _windowed_store(spark, grouped.filter(F.col("copies") >= 2), root, "duplicate_audit", ["window_start", "src_file", "clf_id"],
                            "window_start timestamp_ntz, src_file string, clf_id bigint, copies bigint")
    start_ms = F.timestamp_diff("MILLISECOND", epoch_ntz(), F.col("window_start"))
    return store.select(
        start_ms.alias("slice_start"), (start_ms + 3_600_000).alias("slice_end"), "src_file", "clf_id", "copies"
    )


def late_redeliveries(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    """The hourly duplicate audit over a stream, with the re-deliveries that a two-hour allowance would miss.

    Every micro-batch stores its own counts per (hour, source file, record id) in its own folder; a batch
    that runs again after a restart replaces its folder.  The audit adds up the folders, so no row is too
    late to be counted, and lateness is read off each row: ingested more than two hours after its event.
    """
    keys, hour = ["slice_start", "src_file", "clf_id"], 3_600_000
    late = F.col("ingested_at") > ms_to_timestamp("clf_utc_ms") + F.expr(f"INTERVAL {LATENESS}")
    timed = records.filter(F.col("clf_utc_ms").isNotNull()).select(
        (F.col("clf_utc_ms") - F.pmod("clf_utc_ms", F.lit(hour))).alias("slice_start"), "src_file", "clf_id", late.cast("bigint").alias("late")
    )

    def counts(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"), F.sum("late").alias("late"))

    out, chk = _paths(root, "late_redeliveries")
    jobs.run_available(jobs.batch_folder_sink(timed, out, chk, transform=counts, output_mode="append"))
    stored = jobs.read_batches(spark, out, "slice_start bigint, src_file string, clf_id bigint, copies bigint, late bigint")
    groups = stored.groupBy(*keys).agg(F.sum("copies").alias("copies"), F.sum("late").alias("late")).filter(F.col("copies") >= 2)
    missed = F.col("late") - F.when(F.col("late") == F.col("copies"), 1).otherwise(0)
    return groups.select(
        "slice_start", (F.col("slice_start") + hour).alias("slice_end"), "src_file", "clf_id", "copies", missed.alias("late_redeliveries")
    )


def _events_once(messages: DataFrame, condition: str = "true") -> DataFrame:
    """Decoded events that meet ``condition``, without those that their producer sent again."""
    keyed = messages.withColumn("event_key", F.unhex(F.sha2("value", 256)))
    events, _ = decode_behaviour(keyed, ("event_key",))
    return jobs.once_each(events.where(condition), "event_key", "event_time", FULL_LATENESS)


def views_before_purchase(spark: SparkSession, messages: DataFrame, root: str, minutes: int = 10) -> DataFrame:
    """Purchases joined to their users' page views of the ``minutes`` before them while both are arriving.

    Both sides are cut into pieces of time, so a busy user's state is spread over tasks.  The watermark
    tells when a purchase or a view can find no more partners and is forgotten.
    """
    piece = F.floor(F.unix_seconds("event_ts") / (60 * minutes))
    purchases = _events_once(messages, "action = 'purchase'").select(
        "user_id", F.explode(F.array(piece - 1, piece)).alias("piece"), F.col("event_ts").alias("purchase_ts"), F.col("page").alias("purchase_page")
    )
    views = _events_once(messages, "action = 'page_view'").select(
        F.col("user_id").alias("viewer"), piece.alias("view_piece"), F.col("event_ts").alias("view_ts"), F.col("page").alias("view_page"), "dwell_ms"
    )
    shortly_before = f"view_ts < purchase_ts AND view_ts >= purchase_ts - INTERVAL {minutes} MINUTES"
    pairs = purchases.join(views, F.expr(f"user_id = viewer AND piece = view_piece AND {shortly_before}"))
    time = lambda kind: F.col(f"{kind}_ts").cast("timestamp_ntz").alias(f"{kind}_time")
    out, chk = _paths(root, "views_before_purchase")
    found = pairs.select("user_id", time("purchase"), "purchase_page", time("view"), "view_page", "dwell_ms")
    jobs.run_stateful(spark, jobs.file_sink(found, out, chk))
    return spark.read.schema(found.schema).parquet(out)


def user_sessions(spark: SparkSession, messages: DataFrame, root: str, pause: str = "30 minutes") -> DataFrame:
    """Visits of each user, written when the watermark shows them to be over.

    The result adds the visits still open when the input ended, as the stopped query's state holds them.
    """
    visits = _events_once(messages).groupBy("user_id", F.session_window("event_ts", pause).alias("visit")).agg(
        F.max("event_ts").alias("last"), F.count(F.lit(1)).alias("events"), F.sum("dwell_ms").alias("dwell_total")
    )
    time = lambda col, name: F.col(col).cast("timestamp_ntz").alias(name)
    closed = visits.select("user_id", time("visit.start", "session_start"), time("last", "session_end"), "events", "dwell_total")
    out, chk = _paths(root, "user_sessions")
    jobs.run_stateful(spark, jobs.file_sink(closed, out, chk))
    still_open = jobs.open_state(spark, chk, "sessionWindowStateStoreSaveExec").select(
        "value.user_id", time("value.session_window.start", "session_start"), time("value.max", "session_end"),
        F.col("value.count").alias("events"), F.col("value.sum").alias("dwell_total"),
    )
    return spark.read.schema(closed.schema).parquet(out).unionByName(still_open)


def silent_users(spark: SparkSession, messages: DataFrame, root: str) -> DataFrame:
    """Users without an event for an hour, with the time of their last one, reported while the topic arrives."""
    events, _ = decode_behaviour(messages)
    found = silences(events, "user_id", "event_time", 3_600_000, LATENESS)
    out, chk = _paths(root, "silent_users")
    jobs.run_stateful(spark, jobs.file_sink(found, out, chk))
    return spark.read.schema(found.schema).parquet(out)
