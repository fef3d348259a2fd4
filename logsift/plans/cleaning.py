"""Jobs that turn raw deliveries, log lines and topic messages into tables fit for analysis.

Rows that do not belong in a cleaned table go to a table of their own beside it, so no input is lost.
Each run publishes new snapshots of both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.access import typed_request
from logsift.operators.keyed import DAY_MS, broadcast_if_small, session_starts
from logsift.session import work_path
from logsift.sources.sinks import publish
from logsift.sources.tables import read_table
from logsift.streaming.topics import decode_behaviour

AS_OF_MS = 1_711_929_600_000  # 2024-04-01 00:00 UTC


def clean_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log record once, in its first delivery, with the number of its deliveries.

    Deliveries are of one record if source, id, event time and message are all equal, however far apart
    they were stored.  The first one is a minimum, which tasks combine before the shuffle, so a record
    delivered millions of times is no burden.  What the cleaned table leaves out is published as well.
    """
    records = read_table(spark, data_dir, "log_records")
    same = ["src_file", "clf_id", "clf_utc_ms", "message"]
    rest = ["ingested_at", "doc_id", *[c for c in records.columns if c not in (*same, "ingested_at", "doc_id")]]
    first = records.groupBy(*same).agg(F.min(F.struct(*rest)).alias("first"), F.count(F.lit(1)).alias("deliveries"))
    cleaned = publish(spark, first.select(*same, "first.*", "deliveries").select(*records.columns, "deliveries"), "log_records_clean")
    # Only records delivered more than once have rows to remove, so the others are not compared again.
    again = cleaned.where("deliveries > 1").select(*records.columns)
    keys = broadcast_if_small(again.select(F.struct(*same).alias("again")))
    rows = records.join(keys, F.struct(*same).eqNullSafe(F.col("again")), "left_semi")
    publish(spark, rows.exceptAll(again), "log_records_removed")
    return cleaned


CLEAN_LOG_TABLE_SQL = """
SELECT doc_id, src_file, clf_id, clf_utc_ms, clf_ts_s, clf_b1, clf_b2, message, ingested_at, deliveries FROM (
  SELECT *, count(*) OVER (PARTITION BY src_file, clf_id, clf_utc_ms, message) AS deliveries,
         row_number() OVER (PARTITION BY src_file, clf_id, clf_utc_ms, message ORDER BY ingested_at, doc_id) AS place
  FROM log_records) WHERE place = 1
"""


def expire_logs(spark: SparkSession, data_dir: str, as_of_ms: int = AS_OF_MS) -> DataFrame:
    """The log records whose source still retains them at ``as_of_ms``, published as a new snapshot.

    A source listed more than once keeps its records for the longest of its periods.  Records without an
    event time, and those of sources without a period, never expire.
    """
    records = read_table(spark, data_dir, "log_records")
    periods = read_table(spark, data_dir, "log_sources").groupBy("src_file").agg(F.max("retention_days").alias("days"))
    oldest = as_of_ms - F.col("days").cast("bigint") * DAY_MS
    kept = records.join(broadcast_if_small(periods), "src_file", "left").filter(F.coalesce(F.col("clf_utc_ms") >= oldest, F.lit(True)))
    return publish(spark, kept.select(*records.columns), "log_records_retained")


EXPIRE_LOGS_SQL = """
SELECT r.* FROM log_records r LEFT JOIN (SELECT src_file, max(retention_days) AS days FROM log_sources GROUP BY src_file) s USING (src_file)
WHERE coalesce(clf_utc_ms >= 1711929600000 - CAST(days AS BIGINT) * 86400000, true)
"""


def access_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access-log lines as typed requests, stored by day; lines that are not requests go to quarantine."""
    lines = read_table(spark, data_dir, "access_log").dropDuplicates(["line_id"])
    parsed = lines.withColumn("request", typed_request(F.col("line")))
    publish(spark, parsed.filter("request IS NULL").select("line_id", "line"), "access_log_quarantine")
    requests = parsed.filter("request IS NOT NULL").select("line_id", "file_path", "request.*")
    by_day = requests.withColumn("day", F.col("time").cast("date"))
    path = work_path(spark, "access_log_requests")
    by_day.hint("rebalance", F.col("day")).write.mode("overwrite").partitionBy("day").parquet(path)
    return spark.read.schema(by_day.schema).parquet(path).drop("day")


ACCESS_LOG_TABLE_SQL = r"""
WITH f AS (SELECT DISTINCT line_id, file_path, line, string_split(line, chr(9)) AS f FROM access_log),
     t AS (SELECT line_id, file_path, nullif(f[1], '-') AS client_ip, nullif(f[2], '-') AS ident, nullif(f[3], '-') AS "user",
                  CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(f[4] AS TIMESTAMP) END AS time,
                  nullif(f[5], '-') AS method, nullif(f[6], '-') AS path,
                  CASE WHEN regexp_full_match(f[7], '[0-9]+') THEN TRY_CAST(f[7] AS INTEGER) END AS status,
                  CASE WHEN regexp_full_match(f[8], '[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS bytes,
                  nullif(f[9], '-') AS referrer, nullif(f[10], '-') AS agent, f
           FROM f WHERE len(f) >= 10 AND NOT starts_with(line, '#') AND len(list_filter(f[11:], lambda x: x <> '')) = 0)
SELECT * EXCLUDE (f) FROM t
WHERE time IS NOT NULL AND (status IS NOT NULL OR f[7] = '-') AND (bytes IS NOT NULL OR f[8] = '-')
"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of the behaviour topic: a user's events with no pause of more than half an hour between them."""
    return visits(read_table(spark, data_dir, "behaviour_messages"))


def visits(messages: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """One row per visit: its bounds, events, distinct pages and categories, searches and time spent.

    Messages with the same value are one event that its producer sent again.
    """
    events, _ = decode_behaviour(messages.dropDuplicates(["value"]))
    started = session_starts(events, "user_id", "event_time", pause_minutes)
    return started.groupBy("user_id", "session_start").agg(
        F.max("event_time").alias("session_end"), F.count(F.lit(1)).alias("events"), F.count_distinct("page").alias("pages"),
        F.count_distinct("category").alias("categories"), F.count("query").alias("searches"), F.sum("dwell_ms").alias("dwell_total"),
    )
