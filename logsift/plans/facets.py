"""Facet jobs: terms buckets, nested buckets, metrics per bucket and top hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions.access import parsed_request
from logsift.functions.text import list_tokens, query_terms, terms_array, tokens
from logsift.operators import facets
from logsift.operators.audit import first_rows
from logsift.sources.tables import read_table
from logsift.streaming.topics import decode_behaviour

# Analysed interest terms, one row per (profile, distinct term), as a DuckDB fragment.
_SQL_TOKEN = r"'\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd})+'"
INTEREST_TERMS_SQL = f"""
SELECT DISTINCT p.doc_id, p.age, p.last_name, t.term
FROM profiles p, unnest(p.interests) AS i(v), unnest(regexp_extract_all(lower(i.v), {_SQL_TOKEN})) AS t(term)
"""


def _interest_terms(profiles: DataFrame) -> DataFrame:
    return profiles.select("doc_id", "age", F.explode(list_tokens("interests")).alias("term"))


def facet_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten analysed interest terms by profile count, with the count outside them."""
    profiles = read_table(spark, data_dir, "profiles")
    return facets.terms(_interest_terms(profiles), "term", size=10)


def _facet_sql(where: str = "") -> str:
    return f"""
WITH d AS ({INTEREST_TERMS_SQL}),
     b AS (SELECT term, count(*) AS doc_count FROM d {where} GROUP BY term),
     r AS (SELECT term, doc_count, row_number() OVER (ORDER BY doc_count DESC, term) AS rank FROM b)
SELECT CAST(rank AS INTEGER) AS rank, term, doc_count,
       CAST((SELECT sum(doc_count) FROM b) - (SELECT sum(doc_count) FROM r WHERE rank <= 10) AS BIGINT) AS other_doc_count
FROM r WHERE rank <= 10
"""


FACET_INTERESTS_SQL = _facet_sql()


def facet_of_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interests facet over profiles whose analysed last name matches 'kestrel'."""
    profiles = read_table(spark, data_dir, "profiles")
    q = query_terms("kestrel")
    matching = profiles.filter(F.arrays_overlap(tokens("last_name"), terms_array(q)))
    return facets.terms(_interest_terms(matching), "term", size=10)


FACET_OF_MATCH_SQL = _facet_sql(
    f"WHERE list_contains(regexp_extract_all(lower(last_name), {_SQL_TOKEN}), 'kestrel')"
)


def facet_average_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stored age of the profiles under each of the ten most common interest terms."""
    profiles = read_table(spark, data_dir, "profiles")
    return facets.terms(
        _interest_terms(profiles), "term", size=10, metrics={"avg_age": F.avg("age")}, with_remainder=False
    )


FACET_AVERAGE_AGE_SQL = f"""
WITH d AS ({INTEREST_TERMS_SQL}),
     b AS (SELECT term, count(*) AS doc_count, avg(age) AS avg_age FROM d GROUP BY term),
     r AS (SELECT *, row_number() OVER (ORDER BY doc_count DESC, term) AS rank FROM b)
SELECT CAST(rank AS INTEGER) AS rank, term, doc_count, avg_age FROM r WHERE rank <= 10
"""


def chat_metrics_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message count, server sum and mean message measure for the ten busiest roles."""
    chat = read_table(spark, data_dir, "chat_log")
    msg = F.when(~F.isnan("chat_msg"), F.col("chat_msg"))
    buckets = chat.groupBy("role_id").agg(
        F.count(F.lit(1)).alias("chat_num"),
        F.sum("server").alias("sum_server"),
        F.avg(msg).alias("avg_chat_msg"),
    )
    top = facets.top_buckets(buckets, "role_id", "chat_num", 10)
    return top.select("rank", "role_id", "chat_num", "sum_server", "avg_chat_msg")


CHAT_METRICS_BY_ROLE_SQL = """
WITH b AS (SELECT role_id, count(*) AS chat_num, CAST(sum(server) AS BIGINT) AS sum_server,
                  avg(CASE WHEN isnan(chat_msg) THEN NULL ELSE chat_msg END) AS avg_chat_msg
           FROM chat_log GROUP BY role_id),
     r AS (SELECT *, row_number() OVER (ORDER BY chat_num DESC, role_id) AS rank FROM b)
SELECT CAST(rank AS INTEGER) AS rank, role_id, chat_num, sum_server, avg_chat_msg FROM r WHERE rank <= 10
"""


def metric_sum_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and measure sum in a closed epoch-seconds week with a term filter, plus an unfiltered sum.

    One scan with conditional aggregates gives all three numbers.
    """
    records = read_table(spark, data_dir, "log_records")
    hit = F.col("clf_ts_s").between(1_709_856_000, 1_710_460_799) & (F.col("clf_b1") == 1)
    return records.agg(
        F.count(F.when(hit, 1)).alias("hits"),
        F.coalesce(F.sum(F.when(hit, F.col("clf_b1"))), F.lit(0)).cast("bigint").alias("sum_clf_b1"),
        F.coalesce(F.sum("clf_b2"), F.lit(0)).cast("bigint").alias("sum_clf_b2"),
    )


METRIC_SUM_FILTERED_SQL = """
SELECT count(*) FILTER (WHERE clf_ts_s BETWEEN 1709856000 AND 1710460799 AND clf_b1 = 1) AS hits,
       CAST(coalesce(sum(clf_b1) FILTER (WHERE clf_ts_s BETWEEN 1709856000 AND 1710460799 AND clf_b1 = 1), 0) AS BIGINT) AS sum_clf_b1,
       CAST(coalesce(sum(clf_b2), 0) AS BIGINT) AS sum_clf_b2
FROM log_records
"""


def facet_min_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post contents held by at least two posts, as a keyword facet with a minimum count."""
    posts = read_table(spark, data_dir, "posts")
    b = facets.min_count_buckets(posts, "contents", 2, id_col="post_id")
    return b.select("contents", F.col("n").alias("posts"), "min_post_id")


FACET_MIN_COUNT_SQL = """
SELECT contents, count(*) AS posts, min(post_id) AS min_post_id
FROM posts WHERE contents IS NOT NULL GROUP BY contents HAVING count(*) >= 2
"""


def facet_nested_top_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest source files and, within each, its three most repeated record ids."""
    records = read_table(spark, data_dir, "log_records").select("src_file", "clf_id")
    return facets.nested_terms(records, "src_file", "clf_id", 10, 3, 2)


FACET_NESTED_TOP_IDS_SQL = """
WITH s AS (SELECT src_file, count(*) AS src_count FROM log_records GROUP BY 1),
     sr AS (SELECT *, row_number() OVER (ORDER BY src_count DESC, src_file) AS src_rank FROM s),
     top AS (SELECT * FROM sr WHERE src_rank <= 10),
     i AS (SELECT src_file, clf_id, count(*) AS id_count FROM log_records
           WHERE src_file IN (SELECT src_file FROM top) GROUP BY 1, 2 HAVING count(*) >= 2),
     ir AS (SELECT *, row_number() OVER (PARTITION BY src_file ORDER BY id_count DESC, clf_id) AS id_rank FROM i)
SELECT CAST(top.src_rank AS INTEGER) AS src_rank, top.src_file, top.src_count,
       CAST(ir.id_rank AS INTEGER) AS id_rank, ir.clf_id, ir.id_count
FROM top LEFT JOIN (SELECT * FROM ir WHERE id_rank <= 3) ir USING (src_file)
"""


def facet_terms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten source files by record count with a per-bucket error bound.

    Counts here are exact (partial-then-final aggregation over all rows), so the
    error bound is 0 and the buckets are the exact top ten.
    """
    records = read_table(spark, data_dir, "log_records").select(F.col("src_file").alias("term"))
    top = facets.terms(records, "term", size=10, with_remainder=False)
    return top.select("rank", "term", "doc_count", F.lit(0).cast("bigint").alias("count_error"))


FACET_TERMS_APPROX_SQL = """
WITH b AS (SELECT src_file AS term, count(*) AS doc_count FROM log_records GROUP BY 1),
     r AS (SELECT *, row_number() OVER (ORDER BY doc_count DESC, term) AS rank FROM b)
SELECT CAST(rank AS INTEGER) AS rank, term, doc_count, CAST(0 AS BIGINT) AS count_error FROM r WHERE rank <= 10
"""


def top_hits_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two most recently stored records of every source file."""
    records = read_table(spark, data_dir, "log_records").select("src_file", "doc_id", "clf_id", "ingested_at")
    top = first_rows(records, ["src_file"], [F.col("ingested_at").desc(), F.col("doc_id").desc()], 2)
    return top.select("src_file", F.col("rank").cast("int").alias("rank"), "doc_id", "clf_id", "ingested_at")


TOP_HITS_PER_SOURCE_SQL = """
SELECT src_file, CAST(rank AS INTEGER) AS rank, doc_id, clf_id, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY src_file ORDER BY ingested_at DESC, doc_id DESC) AS rank
  FROM log_records) WHERE rank <= 2
"""


def page_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The third page of twenty hits for one source file, with the total hit count.

    The page is cut with a bounded top-k of ``from + size`` rows; the total is a
    scalar count of all hits.
    """
    records = read_table(spark, data_dir, "log_records")
    hits = records.filter(F.col("src_file") == "/var/log/core01/error.log").select(
        "doc_id", "clf_utc_ms", "ingested_at"
    )
    start, size = 40, 20
    order = [F.col("clf_utc_ms").asc_nulls_last(), F.col("doc_id"), F.col("ingested_at")]
    total = hits.select(F.count(F.lit(1))).scalar()
    first = hits.orderBy(*order).limit(start + size)
    ranked = first.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.filter(F.col("position") > start).select("position", "doc_id", "clf_utc_ms", total.alias("total"))


PAGE_HITS_SQL = """
WITH h AS (SELECT * FROM log_records WHERE src_file = '/var/log/core01/error.log'),
     r AS (SELECT doc_id, clf_utc_ms,
                  row_number() OVER (ORDER BY clf_utc_ms ASC NULLS LAST, doc_id, ingested_at) AS position FROM h)
SELECT CAST(position AS INTEGER) AS position, doc_id, clf_utc_ms, (SELECT count(*) FROM h) AS total
FROM r WHERE position > 40 AND position <= 60
"""


def access_log_status_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and bytes per request method and status code over the raw access log.

    Lines that do not parse (empty, comment, short, malformed) keep their own
    bucket with a null method and status, so the line counts add up to the
    table's row count.  Repeated lines count every time.  The grouping is a
    partial-then-final aggregation on a handful of keys.
    """
    lines = read_table(spark, data_dir, "access_log").select(parsed_request(F.col("line")).alias("r"))
    return lines.groupBy("r.kind", "r.method", "r.status").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("r.bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    )


ACCESS_LOG_STATUS_FACETS_SQL = r"""
WITH p AS (
  SELECT line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM access_log),
k AS (
  SELECT f, CASE
      WHEN regexp_replace(line, '\t+$', '') = '' THEN 'empty'
      WHEN starts_with(line, '#') THEN 'comment'
      WHEN len(f) < 8 THEN 'short'
      WHEN NOT regexp_full_match(f[7], '[0-9]{3}') THEN 'malformed'
      ELSE 'request' END AS kind
  FROM p)
SELECT kind,
       CASE WHEN kind = 'request' THEN f[5] END AS method,
       CASE WHEN kind = 'request' THEN CAST(f[7] AS INTEGER) END AS status,
       count(*) AS lines,
       CAST(coalesce(sum(CASE WHEN kind = 'request' AND regexp_full_match(f[8], '[0-9]{1,18}')
                              THEN CAST(f[8] AS BIGINT) END), 0) AS BIGINT) AS bytes
FROM k GROUP BY ALL
"""


def search_term_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every term users searched for, with the numbers of searches and users; producer retries count once.

    A term is counted in two steps, by user and then over users, so that the distinct users of a popular
    term are never gathered in one task.
    """
    messages = read_table(spark, data_dir, "behaviour_messages").dropDuplicates(["value"])
    events, _ = decode_behaviour(messages)
    searched = events.select("user_id", F.explode(F.array_distinct(tokens("query"))).alias("term"))
    by_user = searched.groupBy("term", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return by_user.groupBy("term").agg(F.sum("n").alias("searches"), F.count("user_id").alias("users"))
