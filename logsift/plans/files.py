"""Jobs that convert between file formats, write sinks and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions import json_checks as J
from logsift.operators.keyed import ms_to_day
from logsift.session import work_path
from logsift.sources import database, files
from logsift.sources.tables import SCHEMAS, read_table

# Declared nested schema of a status post (the fields the jobs read).
STATUS_SCHEMA = (
    "createdAt STRING, id BIGINT, text STRING, source STRING, isTruncated BOOLEAN, isFavorited BOOLEAN, "
    "retweetCount BIGINT, inReplyToStatusId BIGINT, inReplyToUserId BIGINT, currentUserRetweetId BIGINT, "
    "contributorsIDs ARRAY<BIGINT>, userMentionEntities ARRAY<STRING>, urlEntities ARRAY<STRING>, "
    "mediaEntities ARRAY<STRING>, hashtagEntities ARRAY<STRING>, "
    "user STRUCT<id: BIGINT, screenName: STRING, lang: STRING, followersCount: BIGINT, isVerified: BOOLEAN>"
)
CREATED_AT_FORMAT = "MMM d, yyyy h:mm:ss a"


def daily_log_partitions(spark: SparkSession, data_dir: str, day: str = "2024-03-15") -> DataFrame:
    """Write log records partitioned by UTC event day, then read one day back.

    The day is a partition column, so the read lists only that day's folder.  Rows are first dealt out by
    day, a large day to several tasks, so that each day gets few files.
    """
    records = read_table(spark, data_dir, "log_records")
    with_day = records.withColumn("day", ms_to_day("clf_utc_ms"))
    path = work_path(spark, "log_records_daily")
    with_day.hint("rebalance", F.col("day")).write.mode("overwrite").partitionBy("day").parquet(path)
    table = spark.read.schema(with_day.schema).parquet(path)
    return table.filter(F.col("day") == F.lit(day).cast("date")).select(*with_day.columns)


DAILY_LOG_PARTITIONS_SQL = """
SELECT *, CAST(make_timestamp(clf_utc_ms * 1000) AS DATE) AS day FROM log_records
WHERE CAST(make_timestamp(clf_utc_ms * 1000) AS DATE) = DATE '2024-03-15'
"""


def parse_status(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split status lines into parsed rows and quarantined lines that are not JSON objects."""
    v = J.parse("value")
    tagged = lines.withColumn("_ok", J.is_object(v))
    good = tagged.filter("_ok").withColumn("s", F.from_json("value", STATUS_SCHEMA))
    bad = tagged.filter(~F.col("_ok")).select("line_id", "value")
    flag = F.when(J.kind(v, "isPossiblySensitive") == "BOOLEAN", F.try_variant_get(v, "$.isPossiblySensitive", "boolean"))
    rows = good.select(
        "line_id",
        F.col("s.id").alias("status_id"),
        F.try_to_timestamp(F.col("s.createdAt"), F.lit(CREATED_AT_FORMAT)).cast("timestamp_ntz").alias("created_at"),
        F.col("s.text").alias("text"),
        F.col("s.retweetCount").alias("retweet_count"),
        flag.alias("is_possibly_sensitive"),
        F.col("s.user.id").alias("user_id"),
        F.col("s.user.screenName").alias("screen_name"),
        F.col("s.hashtagEntities").alias("hashtags"),
    )
    return rows, bad


def status_json_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested status JSON lines: parsed with a declared schema, viewed in SQL, written as Parquet, read back."""
    lines = read_table(spark, data_dir, "status_lines")
    rows, bad = parse_status(lines)
    bad.write.mode("overwrite").parquet(work_path(spark, "status_quarantine"))
    rows.createOrReplaceTempView("status_posts")
    view = spark.sql("SELECT * FROM status_posts")
    path = work_path(spark, "status_posts")
    view.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def json_flag_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose isPossiblySensitive is the JSON boolean true, saved as real JSON lines.

    Each saved line is an object holding the line id, the status id and the whole
    record re-serialised from its parsed value; the result is the saved lines read back.
    """
    lines = read_table(spark, data_dir, "status_lines")
    v = J.parse("value")
    flag = (J.kind(v, "isPossiblySensitive") == "BOOLEAN") & F.coalesce(
        F.try_variant_get(v, "$.isPossiblySensitive", "boolean"), F.lit(False)
    )
    kept = lines.filter(J.is_object(v) & flag).select(
        F.to_json(
            F.struct(
                F.col("line_id"),
                F.try_variant_get(v, "$.id", "bigint").alias("status_id"),
                v.alias("record"),
            )
        ).alias("value")
    )
    path = work_path(spark, "status_flagged_json")
    kept.write.mode("overwrite").text(path)
    back = spark.read.text(path).withColumn("_v", F.try_parse_json("value"))
    return back.select(
        F.try_variant_get("_v", "$.line_id", "bigint").alias("line_id"),
        F.try_variant_get("_v", "$.status_id", "bigint").alias("status_id"),
        F.to_json(F.try_variant_get("_v", "$.record", "variant")).alias("json"),
    )


def text_sink_roundtrip(spark: SparkSession, data_dir: str, files_out: int = 8) -> DataFrame:
    """Access-log lines written into exactly eight text files and read back, counted per line."""
    lines = read_table(spark, data_dir, "access_log")
    path = work_path(spark, "access_lines")
    files.write_lines(lines, "line", path, files_out)
    back = files.read_lines(spark, path)
    return back.groupBy("line").agg(F.count(F.lit(1)).alias("copies"))


TEXT_SINK_ROUNDTRIP_SQL = "SELECT line, count(*) AS copies FROM access_log GROUP BY line"


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chat log written as CSV with a header and read back with its declared schema."""
    chat = read_table(spark, data_dir, "chat_log")
    path = work_path(spark, "chat_log_csv")
    files.write_csv(chat, path)
    return files.read_csv(spark, path, SCHEMAS["chat_log"])


CSV_ROUNDTRIP_SQL = "SELECT * FROM chat_log"


def sequence_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """(source file, retention days) pairs saved as a Hadoop sequence file and loaded back."""
    sources = read_table(spark, data_dir, "log_sources")
    pairs = sources.filter(F.col("src_file").isNotNull() & F.col("retention_days").isNotNull())
    path = work_path(spark, "retention_seq")
    files.write_sequence_file(pairs, "src_file", "retention_days", path)
    return files.read_sequence_file(spark, path)


SEQUENCE_FILE_ROUNDTRIP_SQL = """
SELECT src_file AS key, retention_days AS value FROM log_sources WHERE src_file IS NOT NULL AND retention_days IS NOT NULL
"""


def parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sources table written twice to one Parquet folder in overwrite mode, read back once."""
    sources = read_table(spark, data_dir, "log_sources")
    path = work_path(spark, "log_sources_parquet")
    for _ in range(2):
        files.write_parquet(sources, path)
    return spark.read.schema(sources.schema).parquet(path)


PARQUET_OVERWRITE_SQL = "SELECT * FROM log_sources"


def jdbc_export(spark: SparkSession, data_dir: str, table: str = "chat_log") -> DataFrame:
    """The chat log exported to a database table (twice, the second replacing the first), read back.

    Each partition writes through its own connection; the read-back is split into
    ranges of ``log_id`` so it, too, runs one query per task.  The database is the
    one the session names (see ``logsift.sources.database.database``).
    """
    chat = read_table(spark, data_dir, "chat_log")
    url, props = database.database(spark)
    for _ in range(2):
        database.write_table(chat, url, table, props)
    return database.read_ranges(spark, url, table, "log_id", chat.schema, props)


def word_count(spark: SparkSession, text_path: str) -> DataFrame:
    """The word-count job over the text files at ``text_path``: single-space split, empty words kept."""
    lines = files.read_lines(spark, text_path, drop_return=True)
    return files.count_tokens(lines, "line", files.space_words(F.col("line")), "word")


def access_log_field_count(spark: SparkSession, text_path: str) -> DataFrame:
    """The access-log job over the text files at ``text_path``: tab fields, trailing empties dropped."""
    lines = files.read_lines(spark, text_path)
    return files.count_tokens(lines, "line", files.tab_fields(F.col("line")), "field")


def whole_file_line_counts(spark: SparkSession, folder: str, name_of=None) -> DataFrame:
    """Line and byte counts of every file under ``folder``, each file read whole.

    ``name_of`` maps a file's path column to the name reported (by default the path).
    """
    whole = files.read_whole_files(spark, folder)
    name = name_of(F.col("path")) if name_of else F.col("path")
    return whole.select(
        name.alias("file_path"),
        (F.length("content") - F.length(F.regexp_replace("content", "\n", ""))).cast("bigint").alias("n_lines"),
        F.octet_length("content").cast("bigint").alias("n_bytes"),
    )
