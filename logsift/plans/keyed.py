"""Key-value, join, set and sort jobs over the log, chat, topic and profile tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.operators import keyed
from logsift.operators.keyed import broadcast_if_small, ms_to_day, not_nan
from logsift.operators.timelines import last_before
from logsift.sources.tables import read_table

# The chat span is split at this instant into a first and a second half.
HALF_SPLIT = datetime(2024, 3, 18)
_SPLIT_SQL = "TIMESTAMP '2024-03-18 00:00:00'"


def join_changes_to_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes joined to their profile on a skewed document id, hot ids salted."""
    changes = read_table(spark, data_dir, "profile_changes").select("change_id", "doc_id", "op", "version")
    profiles = read_table(spark, data_dir, "profiles").select("doc_id", "first_name", "last_name")
    joined = keyed.salted_join(changes, profiles, "doc_id")
    return joined.select("change_id", "doc_id", "op", "version", "first_name", "last_name")


JOIN_CHANGES_TO_PROFILES_SQL = """
SELECT c.change_id, c.doc_id, c.op, c.version, p.first_name, p.last_name
FROM profile_changes c JOIN profiles p ON c.doc_id = p.doc_id
"""


def join_copartitioned(spark: SparkSession, data_dir: str, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Profiles and changes stored bucketed by doc_id, then joined without a new shuffle."""
    changes = read_table(spark, data_dir, "profile_changes").select("change_id", "doc_id", "op", "version")
    profiles = read_table(spark, data_dir, "profiles").select("doc_id", "first_name", "last_name")
    return keyed.stored_join(changes, profiles, "doc_id", rows_per_bucket)


def _distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_sources").distinct()


def join_broadcast_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log record with its source's category, team and retention (left join)."""
    records = read_table(spark, data_dir, "log_records").select("doc_id", "src_file", "clf_id")
    sources = broadcast_if_small(_distinct_sources(spark, data_dir).select("src_file", "category", "team", "retention_days"))
    return records.join(sources, "src_file", "left").select(
        "doc_id", "src_file", "clf_id", "category", "team", "retention_days"
    )


JOIN_BROADCAST_SOURCES_SQL = """
SELECT r.doc_id, r.src_file, r.clf_id, s.category, s.team, s.retention_days
FROM log_records r LEFT JOIN (SELECT DISTINCT * FROM log_sources) s ON r.src_file = s.src_file
"""


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records joined to their source dimension, totalled by category and team.

    Records are first reduced to one row per source file (rows, bytes), so the
    join and the final grouping handle a few rows per source, not every record.
    """
    records = read_table(spark, data_dir, "log_records")
    per_source = records.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("clf_b2").alias("bytes")
    )
    sources = broadcast_if_small(_distinct_sources(spark, data_dir).select("src_file", "category", "team"))
    joined = per_source.join(sources, "src_file", "left")
    return joined.groupBy("category", "team").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.countDistinct("src_file").alias("sources"),
    )


JOIN_STAR_SQL = """
SELECT s.category, s.team, count(*) AS rows, CAST(sum(r.clf_b2) AS BIGINT) AS bytes, count(DISTINCT r.src_file) AS sources
FROM log_records r LEFT JOIN (SELECT DISTINCT * FROM log_sources) s ON r.src_file = s.src_file
GROUP BY s.category, s.team
"""


def source_day_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts for every known source file on every day of the span, zeros included.

    The grid is generated per source row with ``sequence`` over the 28 dates (no
    join of all pairs); the counts are one grouped aggregate joined onto it.
    """
    sources = read_table(spark, data_dir, "log_sources").select("src_file").distinct()
    days = F.sequence(F.lit("2024-03-04").cast("date"), F.lit("2024-03-31").cast("date"), F.expr("INTERVAL 1 DAY"))
    grid = sources.select("src_file", F.explode(days).alias("day"))
    records = read_table(spark, data_dir, "log_records").filter(F.col("clf_utc_ms").isNotNull())
    counts = records.groupBy("src_file", ms_to_day("clf_utc_ms").alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    return grid.join(counts, ["src_file", "day"], "left").select(
        "src_file", "day", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


SOURCE_DAY_GRID_SQL = """
WITH s AS (SELECT DISTINCT src_file FROM log_sources),
     d AS (SELECT CAST(unnest(generate_series(DATE '2024-03-04', DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS day),
     c AS (SELECT src_file, CAST(to_timestamp(clf_utc_ms / 1000.0) AS DATE) AS day, count(*) AS n
           FROM log_records WHERE clf_utc_ms IS NOT NULL GROUP BY 1, 2)
SELECT s.src_file, d.day, CAST(coalesce(c.n, 0) AS BIGINT) AS rows
FROM s CROSS JOIN d LEFT JOIN c ON c.src_file = s.src_file AND c.day = d.day
"""


def _halves(spark: SparkSession, data_dir: str):
    chat = read_table(spark, data_dir, "chat_log").select("role_id", "sent_at")
    split = F.lit(HALF_SPLIT).cast("timestamp_ntz")
    return chat.filter(F.col("sent_at") < split), chat.filter(F.col("sent_at") >= split)


def roles_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per role, rows in the first and in the second half of the span (full outer join)."""
    first, second = _halves(spark, data_dir)
    a = first.groupBy("role_id").agg(F.count(F.lit(1)).alias("first_half"))
    b = second.groupBy("role_id").agg(F.count(F.lit(1)).alias("second_half"))
    return a.join(b, "role_id", "full").select("role_id", "first_half", "second_half")


ROLES_FULL_JOIN_SQL = f"""
WITH a AS (SELECT role_id, count(*) AS first_half FROM chat_log WHERE sent_at < {_SPLIT_SQL} GROUP BY 1),
     b AS (SELECT role_id, count(*) AS second_half FROM chat_log WHERE sent_at >= {_SPLIT_SQL} GROUP BY 1)
SELECT coalesce(a.role_id, b.role_id) AS role_id, a.first_half, b.second_half FROM a FULL JOIN b ON a.role_id = b.role_id
"""


def union_all_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag union of the distinct roles of each half; a role active in both appears twice."""
    first, second = _halves(spark, data_dir)
    bag = first.select("role_id").distinct().unionByName(second.select("role_id").distinct())
    return bag.groupBy("role_id").agg(F.count(F.lit(1)).alias("copies"))


UNION_ALL_HALVES_SQL = f"""
SELECT role_id, count(*) AS copies FROM (
  SELECT DISTINCT role_id FROM chat_log WHERE sent_at < {_SPLIT_SQL}
  UNION ALL SELECT DISTINCT role_id FROM chat_log WHERE sent_at >= {_SPLIT_SQL}) GROUP BY role_id
"""


def intersect_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roles active in both halves, duplicates removed."""
    first, second = _halves(spark, data_dir)
    return first.select("role_id").intersect(second.select("role_id"))


INTERSECT_HALVES_SQL = f"""
SELECT role_id FROM chat_log WHERE sent_at < {_SPLIT_SQL}
INTERSECT SELECT role_id FROM chat_log WHERE sent_at >= {_SPLIT_SQL}
"""


def subtract_bag(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-half roles absent from the second half, with every copy counted."""
    first, second = _halves(spark, data_dir)
    left = keyed.subtract_bag(first.select("role_id"), second.select("role_id"), "role_id")
    return left.groupBy("role_id").agg(F.count(F.lit(1)).alias("copies"))


SUBTRACT_BAG_SQL = f"""
SELECT role_id, count(*) AS copies FROM chat_log
WHERE sent_at < {_SPLIT_SQL}
  AND role_id NOT IN (SELECT role_id FROM chat_log WHERE sent_at >= {_SPLIT_SQL})
GROUP BY role_id
"""


def distinct_source_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (source file, record id) pairs with their row counts."""
    records = read_table(spark, data_dir, "log_records")
    return records.groupBy("src_file", "clf_id").agg(F.count(F.lit(1)).alias("rows"))


DISTINCT_SOURCE_IDS_SQL = "SELECT src_file, clf_id, count(*) AS rows FROM log_records GROUP BY 1, 2"


def mean_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean byte count per source file from (sum, count) pairs."""
    records = read_table(spark, data_dir, "log_records")
    agg = records.groupBy("src_file").agg(F.count("clf_b2").alias("n"), F.sum("clf_b2").alias("total"))
    return agg.select("src_file", "n", "total", F.try_divide(F.col("total").cast("double"), F.col("n")).alias("mean"))


MEAN_BY_KEY_SQL = """
SELECT src_file, count(clf_b2) AS n, CAST(sum(clf_b2) AS BIGINT) AS total, sum(clf_b2) / count(clf_b2) AS mean
FROM log_records GROUP BY src_file
"""


def numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum, mean, extremes, variance and deviation of the byte measure in one pass."""
    records = read_table(spark, data_dir, "log_records")
    v = F.col("clf_b2")
    return records.agg(
        F.count(v).alias("n"), F.sum(v).alias("total"), F.avg(v).alias("mean"),
        F.min(v).alias("min"), F.max(v).alias("max"),
        F.var_pop(v).alias("var_pop"), F.stddev_pop(v).alias("stddev_pop"),
        F.var_samp(v).alias("var_samp"), F.stddev_samp(v).alias("stddev_samp"),
    )


NUMERIC_STATS_SQL = """
SELECT count(clf_b2) AS n, CAST(sum(clf_b2) AS BIGINT) AS total, avg(clf_b2) AS mean, min(clf_b2) AS min, max(clf_b2) AS max,
       var_pop(clf_b2) AS var_pop, stddev_pop(clf_b2) AS stddev_pop, var_samp(clf_b2) AS var_samp, stddev_samp(clf_b2) AS stddev_samp
FROM log_records
"""


def reduce_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, byte sum and extremes, and the event-time range of the log table."""
    records = read_table(spark, data_dir, "log_records")
    return records.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("clf_b2"), F.lit(0)).cast("bigint").alias("sum_b2"),
        F.min("clf_b2").alias("min_b2"), F.max("clf_b2").alias("max_b2"),
        F.min("clf_utc_ms").alias("min_utc_ms"), F.max("clf_utc_ms").alias("max_utc_ms"),
    )


REDUCE_TOTALS_SQL = """
SELECT count(*) AS rows, CAST(coalesce(sum(clf_b2), 0) AS BIGINT) AS sum_b2, min(clf_b2) AS min_b2, max(clf_b2) AS max_b2,
       min(clf_utc_ms) AS min_utc_ms, max(clf_utc_ms) AS max_utc_ms FROM log_records
"""


def count_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distinct (channel, server) pair, a null server being a value of its own."""
    chat = read_table(spark, data_dir, "chat_log")
    return chat.groupBy("channel", "server").agg(F.count(F.lit(1)).alias("count"))


COUNT_BY_VALUE_SQL = "SELECT channel, server, count(*) AS count FROM chat_log GROUP BY 1, 2"


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages per message key decoded as UTF-8, null keys in one group."""
    msgs = read_table(spark, data_dir, "behaviour_messages")
    return msgs.groupBy(F.col("key").cast("string").alias("key")).agg(F.count(F.lit(1)).alias("messages"))


COUNT_BY_KEY_SQL = "SELECT decode(key) AS key, count(*) AS messages FROM behaviour_messages GROUP BY 1"


def members_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each log category, the sorted list of its source files and their number.

    The lists are built over the source dimension, whose size is the number of
    known log files.
    """
    sources = read_table(spark, data_dir, "log_sources")
    return sources.groupBy("category").agg(
        F.sort_array(F.collect_list("src_file")).alias("members"), F.count("src_file").alias("n")
    )


MEMBERS_BY_KEY_SQL = """
SELECT category, list(src_file ORDER BY src_file) AS members, count(src_file) AS n FROM log_sources GROUP BY category
"""


def group_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct source files per UTC event day; null times form one group."""
    records = read_table(spark, data_dir, "log_records")
    return records.groupBy(ms_to_day("clf_utc_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("src_file").alias("sources")
    )


GROUP_BY_DAY_SQL = """
SELECT CAST(to_timestamp(clf_utc_ms / 1000.0) AS DATE) AS day, count(*) AS rows, count(DISTINCT src_file) AS sources
FROM log_records GROUP BY 1
"""


def last_value_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest chat message of each role by send time, then log id."""
    chat = read_table(spark, data_dir, "chat_log")
    return keyed.latest_by_key(chat, "role_id", ["sent_at", "log_id"], ["log_id", "channel", "chat_msg", "sent_at"])


LAST_VALUE_BY_KEY_SQL = """
SELECT role_id, log_id, channel, chat_msg, sent_at FROM (
  SELECT *, row_number() OVER (PARTITION BY role_id ORDER BY sent_at DESC, log_id DESC) AS rn FROM chat_log) WHERE rn = 1
"""


def fold_by_key(spark: SparkSession, data_dir: str, zero: float = 2.0) -> DataFrame:
    """Fold the message measure per channel from a zero added once per channel."""
    chat = read_table(spark, data_dir, "chat_log")
    return chat.groupBy("channel").agg(
        (F.lit(zero) + F.coalesce(F.sum(not_nan("chat_msg")), F.lit(0.0))).alias("folded")
    )


FOLD_BY_KEY_SQL = """
SELECT channel, 2.0 + coalesce(sum(CASE WHEN isnan(chat_msg) THEN NULL ELSE chat_msg END), 0.0) AS folded
FROM chat_log GROUP BY channel
"""


def arg_max_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file, the record with the largest byte count (ties: smallest doc_id)."""
    records = read_table(spark, data_dir, "log_records")
    return keyed.arg_max_by_key(records, "src_file", "clf_b2", "doc_id", ["doc_id", "clf_id", "clf_b2"])


ARG_MAX_BY_KEY_SQL = """
SELECT src_file, doc_id, clf_id, clf_b2 FROM (
  SELECT *, row_number() OVER (PARTITION BY src_file ORDER BY clf_b2 DESC, doc_id) AS rn
  FROM log_records WHERE clf_b2 IS NOT NULL) WHERE rn = 1
"""


def neighbour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time since the previous record of the same source file in event-time order."""
    records = read_table(spark, data_dir, "log_records").select("doc_id", "src_file", "clf_utc_ms", "ingested_at")
    timed = records.where("clf_utc_ms IS NOT NULL")
    earlier = last_before(timed, "src_file", ["clf_utc_ms", "doc_id", "ingested_at"], {"previous": F.col("clf_utc_ms")})
    return earlier.select("doc_id", "src_file", "clf_utc_ms", (F.col("clf_utc_ms") - F.col("previous")).alias("gap_ms"))


NEIGHBOUR_GAPS_SQL = """
SELECT doc_id, src_file, clf_utc_ms,
       clf_utc_ms - lag(clf_utc_ms) OVER (PARTITION BY src_file ORDER BY clf_utc_ms, doc_id, ingested_at) AS gap_ms
FROM log_records WHERE clf_utc_ms IS NOT NULL
"""


def profile_change_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document id with its profile names and change ids, both sorted lists."""
    profiles = read_table(spark, data_dir, "profiles")
    changes = read_table(spark, data_dir, "profile_changes")
    return keyed.cogroup(profiles, changes, "doc_id", "first_name", "change_id", "profile_names", "change_ids")


PROFILE_CHANGE_COGROUP_SQL = """
WITH a AS (SELECT doc_id, list(first_name ORDER BY first_name) AS profile_names FROM profiles GROUP BY 1),
     b AS (SELECT doc_id, list(change_id ORDER BY change_id) AS change_ids FROM profile_changes GROUP BY 1)
SELECT coalesce(a.doc_id, b.doc_id) AS doc_id, coalesce(a.profile_names, []::VARCHAR[]) AS profile_names,
       coalesce(b.change_ids, []::BIGINT[]) AS change_ids
FROM a FULL JOIN b ON a.doc_id = b.doc_id
"""


def changes_without_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows whose document id has no profile (anti join)."""
    changes = read_table(spark, data_dir, "profile_changes").select("change_id", "doc_id", "op", "version")
    profiles = read_table(spark, data_dir, "profiles").select("doc_id")
    return changes.join(profiles, "doc_id", "left_anti").select("change_id", "doc_id", "op", "version")


CHANGES_WITHOUT_PROFILE_SQL = """
SELECT change_id, doc_id, op, version FROM profile_changes c
WHERE NOT EXISTS (SELECT 1 FROM profiles p WHERE p.doc_id = c.doc_id)
"""


def profiles_with_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles with at least one change, each once (semi join)."""
    profiles = read_table(spark, data_dir, "profiles").select("doc_id", "first_name", "last_name")
    changes = read_table(spark, data_dir, "profile_changes").select("doc_id")
    return profiles.join(changes, "doc_id", "left_semi")


PROFILES_WITH_CHANGES_SQL = """
SELECT doc_id, first_name, last_name FROM profiles p
WHERE EXISTS (SELECT 1 FROM profile_changes c WHERE c.doc_id = p.doc_id)
"""


def latest_change_per_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest change of each document id and its number of distinct changes."""
    changes = read_table(spark, data_dir, "profile_changes")
    latest = F.max_by(
        F.struct("change_id", "op", "version", "changed_at"), F.struct("version", "changed_at", "change_id")
    )
    agg = changes.groupBy("doc_id").agg(latest.alias("_v"), F.countDistinct("change_id").alias("changes"))
    return agg.select("doc_id", "_v.change_id", "_v.op", "_v.version", "_v.changed_at", "changes")


LATEST_CHANGE_PER_DOC_SQL = """
SELECT doc_id, change_id, op, version, changed_at, changes FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY version DESC, changed_at DESC, change_id DESC) AS rn,
         count(DISTINCT change_id) OVER (PARTITION BY doc_id) AS changes FROM profile_changes) WHERE rn = 1
"""


def top_n(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten log records with the largest byte count, largest first."""
    records = read_table(spark, data_dir, "log_records").filter(F.col("clf_b2").isNotNull())
    order = [F.col("clf_b2").desc(), F.col("doc_id").asc(), F.col("ingested_at").asc()]
    top = records.select("doc_id", "src_file", "clf_b2", "ingested_at").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "doc_id", "src_file", "clf_b2")


TOP_N_SQL = """
SELECT CAST(row_number() OVER (ORDER BY clf_b2 DESC, doc_id, ingested_at) AS INTEGER) AS position, doc_id, src_file, clf_b2
FROM log_records WHERE clf_b2 IS NOT NULL ORDER BY clf_b2 DESC, doc_id, ingested_at LIMIT 10
"""


def take_ordered(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten chat messages with the smallest message measure, smallest first."""
    chat = read_table(spark, data_dir, "chat_log").filter(F.col("chat_msg").isNotNull() & ~F.isnan("chat_msg"))
    order = [F.col("chat_msg").asc(), F.col("log_id").asc(), F.col("sent_at").asc()]
    top = chat.select("log_id", "role_id", "chat_msg", "sent_at").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "log_id", "role_id", "chat_msg")


TAKE_ORDERED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY chat_msg, log_id, sent_at) AS INTEGER) AS position, log_id, role_id, chat_msg
FROM chat_log WHERE chat_msg IS NOT NULL AND NOT isnan(chat_msg) ORDER BY chat_msg, log_id, sent_at LIMIT 10
"""


def sort_by_keyfunc(spark: SparkSession, data_dir: str) -> DataFrame:
    """All posts ordered by the decimal text of post_id, with positions 1..n."""
    posts = read_table(spark, data_dir, "posts").select("post_id")
    ranked = keyed.global_positions(posts, [F.col("post_id").cast("string")])
    return ranked.select("position", "post_id")


SORT_BY_KEYFUNC_SQL = """
SELECT row_number() OVER (ORDER BY CAST(post_id AS VARCHAR)) AS position, post_id FROM posts
"""


def lookup_key(spark: SparkSession, data_dir: str, role: int = 1) -> DataFrame:
    """All chat messages of one role, as stored."""
    chat = read_table(spark, data_dir, "chat_log")
    return chat.filter(F.col("role_id") == role).select("log_id", "chat_msg")


LOOKUP_KEY_SQL = "SELECT log_id, chat_msg FROM chat_log WHERE role_id = 1"

# Severity of each log category, a literal lookup table.
SEVERITY_BY_CATEGORY = [
    ("access", 1), ("error", 3), ("audit", 2), ("billing", 2),
    ("auth", 3), ("search", 1), ("cache", 1), ("queue", 2),
]


def literal_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log sources with a severity per category from a literal table (left join)."""
    sources = read_table(spark, data_dir, "log_sources").select("src_file", "category")
    lookup = spark.createDataFrame(SEVERITY_BY_CATEGORY, "category string, severity int")
    return sources.join(F.broadcast(lookup), "category", "left").select("src_file", "category", "severity")


LITERAL_LOOKUP_JOIN_SQL = """
SELECT s.src_file, s.category, l.severity FROM log_sources s LEFT JOIN (VALUES
  ('access', 1), ('error', 3), ('audit', 2), ('billing', 2), ('auth', 3), ('search', 1), ('cache', 1), ('queue', 2)
) l(category, severity) ON s.category = l.category
"""


def sql_over_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts exposed as a SQL view and grouped per author in SQL."""
    read_table(spark, data_dir, "posts").createOrReplaceTempView("posts")
    return spark.sql(
        "SELECT author, count(*) AS posts, min(post_date) AS first_post, max(post_date) AS last_post "
        "FROM posts WHERE author IS NOT NULL GROUP BY author"
    )


SQL_OVER_VIEW_SQL = """
SELECT author, count(*) AS posts, min(post_date) AS first_post, max(post_date) AS last_post
FROM posts WHERE author IS NOT NULL GROUP BY author
"""


def filter_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log records whose message contains 'status=503', case-sensitive."""
    records = read_table(spark, data_dir, "log_records")
    return records.filter(F.col("message").contains("status=503")).select("doc_id", "src_file", "clf_id", "message")


FILTER_CONTAINS_SQL = """
SELECT doc_id, src_file, clf_id, message FROM log_records WHERE contains(message, 'status=503')
"""


def filter_all_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscored AND of a half-open time range and two exact term filters."""
    records = read_table(spark, data_dir, "log_records")
    cond = F.lit(True)
    for c in (
        F.col("clf_utc_ms") >= 1_710_028_800_000,
        F.col("clf_utc_ms") < 1_710_633_600_000,
        F.col("src_file") == "/var/log/edge00/access.log",
        F.col("clf_b1") == 1,
    ):
        cond = cond & c
    return records.filter(cond).select("doc_id", "clf_id", "clf_utc_ms", "clf_b2")


FILTER_ALL_OF_SQL = """
SELECT doc_id, clf_id, clf_utc_ms, clf_b2 FROM log_records
WHERE clf_utc_ms >= 1710028800000 AND clf_utc_ms < 1710633600000 AND src_file = '/var/log/edge00/access.log' AND clf_b1 = 1
"""


def time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time columns from epoch milliseconds and seconds, and their disagreement."""
    records = read_table(spark, data_dir, "log_records")
    ms, s = F.col("clf_utc_ms"), F.col("clf_ts_s")
    hour_ms = ms - F.pmod(ms, F.lit(3_600_000))
    return records.select(
        "doc_id",
        keyed.ms_to_timestamp(ms).alias("event_time"),
        F.timestamp_add("SECOND", s, keyed.epoch_ntz()).alias("event_time_s"),
        keyed.ms_to_timestamp(hour_ms).alias("hour_start"),
        ms_to_day(ms).alias("day"),
        (s - ((ms - F.pmod(ms, F.lit(1000))) / 1000).cast("bigint")).alias("skew_s"),
    )


TIME_COLUMNS_SQL = """
SELECT doc_id, make_timestamp(clf_utc_ms * 1000) AS event_time, make_timestamp(clf_ts_s * 1000000) AS event_time_s,
       make_timestamp((clf_utc_ms // 3600000) * 3600000 * 1000) AS hour_start,
       CAST(make_timestamp(clf_utc_ms * 1000) AS DATE) AS day, clf_ts_s - clf_utc_ms // 1000 AS skew_s
FROM log_records
"""


def record_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-record derived columns built from Spark's scalar functions, one output row per log record.

    Text: the source in upper case, the message's first space-separated word (the whole message when it has no
    space) and the composite ``clf_id_src_file`` key.  Arithmetic on the byte measures: sum, multiple, square, true
    and floor division (floor, not truncation, so the -1 sentinel stays negative).  Collections: the measures as an
    array (with the record id prepended, its second element, and the second-based time appended), the
    ``(src_file, clf_id)`` key as a struct, and the measures as a map read by key (a missing key reads null).  JSON:
    the record's identity written as a JSON object and read back field by field, a missing field reading null.
    """
    records = read_table(spark, data_dir, "log_records")
    b1, b2 = F.col("clf_b1"), F.col("clf_b2")
    measures = F.array(b1, b2)
    measure_map = F.create_map(F.lit("b1"), b1, F.lit("b2"), b2)
    identity = F.to_json(F.struct("doc_id", "src_file", "clf_id"))
    return records.select(
        "doc_id",
        F.upper("src_file").alias("source_upper"),
        F.split("message", " ", 2).getItem(0).alias("first_word"),
        F.concat(F.col("clf_id").cast("string"), F.lit("_"), F.col("src_file")).alias("id_source"),
        (b1 + b2).alias("b_sum"),
        (b2 * 8).alias("bits"),
        F.pow(b2, 2).alias("b2_squared"),
        (b2 / 1024).alias("kib"),
        ((b2 - F.pmod(b2, F.lit(1024))) / 1024).cast("bigint").alias("kib_floor"),
        measures.alias("measures"),
        F.array_prepend(measures, F.col("clf_id")).alias("keyed_measures"),
        measures.getItem(1).alias("second_measure"),
        F.concat(measures, F.array(F.col("clf_ts_s"))).alias("measures_and_time"),
        F.struct("src_file", "clf_id").alias("record_key"),
        measure_map.alias("measure_map"),
        measure_map.getItem("b2").alias("b2_from_map"),
        measure_map.getItem("b3").alias("b3_from_map"),
        F.get_json_object(identity, "$.src_file").alias("json_src_file"),
        F.get_json_object(identity, "$.clf_id").cast("bigint").alias("json_clf_id"),
        F.get_json_object(identity, "$.host").alias("json_host"),
    )


RECORD_COLUMNS_SQL = """
SELECT doc_id, upper(src_file) AS source_upper, split_part(message, ' ', 1) AS first_word,
       CAST(clf_id AS VARCHAR) || '_' || src_file AS id_source,
       clf_b1 + clf_b2 AS b_sum, clf_b2 * 8 AS bits, pow(clf_b2, 2) AS b2_squared, clf_b2 / 1024 AS kib,
       CAST(floor(clf_b2 / 1024) AS BIGINT) AS kib_floor,
       [clf_b1, clf_b2] AS measures, [clf_id, clf_b1, clf_b2] AS keyed_measures, clf_b2 AS second_measure,
       [clf_b1, clf_b2, clf_ts_s] AS measures_and_time, row(src_file, clf_id) AS record_key,
       MAP(['b1', 'b2'], [clf_b1, clf_b2]) AS measure_map, clf_b2 AS b2_from_map, CAST(NULL AS BIGINT) AS b3_from_map,
       src_file AS json_src_file, clf_id AS json_clf_id, CAST(NULL AS VARCHAR) AS json_host
FROM log_records
"""


def chat_week_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per role and server in the latest week beside those of the week before.

    Each week is read and counted by itself; a right join keeps the pairs that are new, and unknown
    servers match each other.
    """
    chat = read_table(spark, data_dir, "chat_log")

    def week(first: str, end: str, name: str) -> DataFrame:
        at = lambda day: F.lit(day).cast("timestamp_ntz")
        sent = chat.filter((F.col("sent_at") >= at(first)) & (F.col("sent_at") < at(end)))
        return sent.groupBy("role_id", "server").agg(F.count(F.lit(1)).alias(name))

    before = week("2024-03-18", "2024-03-25", "previous_messages")
    latest = week("2024-03-25", "2024-04-01", "messages")
    both = keyed.null_safe_join(before, latest, ["role_id", "server"], "right")
    return both.select("role_id", "server", "messages", "previous_messages")


CHAT_WEEK_COMPARISON_SQL = """
SELECT role_id, server, count(*) FILTER (sent_at >= TIMESTAMP '2024-03-25') AS messages,
       nullif(count(*) FILTER (sent_at < TIMESTAMP '2024-03-25'), 0) AS previous_messages
FROM chat_log WHERE sent_at >= TIMESTAMP '2024-03-18' AND sent_at < TIMESTAMP '2024-04-01'
GROUP BY role_id, server HAVING count(*) FILTER (sent_at >= TIMESTAMP '2024-03-25') > 0
"""
