"""How well the services behind the log records answered: response times and spells of failure.

A record's message starts with the endpoint, the status and the response time of one request.  Records that
were delivered more than once count once; those without an event time or with another message take no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators.keyed import ms_to_day, ms_to_timestamp
from logsift.operators.timelines import streaks
from logsift.sources.tables import read_table

REQUEST = "^([^ ]+) status=([0-9]{3}) rt=([0-9]{1,9})ms"

#: Statuses from here on are failures of the server.
SERVER_ERROR = 500


def requests(records: DataFrame) -> DataFrame:
    """One row per request: the record's source, id, time and message with endpoint, status and response time."""
    once = records.select("src_file", "clf_id", "clf_utc_ms", "message").where(F.col("clf_utc_ms").isNotNull() & F.col("message").rlike(REQUEST)).distinct()
    part = lambda number: F.regexp_extract("message", REQUEST, number)
    return once.select("*", part(1).alias("endpoint"), part(2).cast("int").alias("status"), part(3).cast("int").alias("response_ms"))


REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT src_file, clf_id, clf_utc_ms, message, regexp_extract(message, '{REQUEST}', 1) AS endpoint,
             CAST(regexp_extract(message, '{REQUEST}', 2) AS INTEGER) AS status, CAST(regexp_extract(message, '{REQUEST}', 3) AS INTEGER) AS response_ms
           FROM log_records WHERE clf_utc_ms IS NOT NULL AND regexp_matches(message, '{REQUEST}'))
"""


def endpoint_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, server errors and response times of every endpoint on every UTC day."""
    found = requests(read_table(spark, data_dir, "log_records"))
    at = lambda share: F.percentile("response_ms", F.lit(share))
    return found.groupBy("endpoint", ms_to_day("clf_utc_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= SERVER_ERROR).alias("server_errors"),
        at(0.5).alias("median_ms"), at(0.95).alias("p95_ms"), at(0.99).alias("p99_ms"),
    )


ENDPOINT_RESPONSE_TIMES_SQL = REQUESTS_SQL + f"""
SELECT endpoint, CAST(make_timestamp(clf_utc_ms * 1000) AS DATE) AS day, count(*) AS requests, count(*) FILTER (status >= {SERVER_ERROR}) AS server_errors,
       quantile_cont(response_ms, 0.5) AS median_ms, quantile_cont(response_ms, 0.95) AS p95_ms, quantile_cont(response_ms, 0.99) AS p99_ms
FROM r GROUP BY ALL
"""


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells in which a log source answered at least three requests in a row with a server error."""
    return failures_in_a_row(requests(read_table(spark, data_dir, "log_records")), at_least=3)


def failures_in_a_row(found: DataFrame, at_least: int) -> DataFrame:
    """Per source and spell its first and last failure, their number and that of the endpoints that failed.

    Requests of the same moment stand in the order of id and message.
    """
    failed = streaks(found, "src_file", ["clf_utc_ms", "clf_id", "message"], F.col("status") >= SERVER_ERROR)
    spells = failed.groupBy("src_file", "streak").agg(
        F.min("clf_utc_ms").alias("first"), F.max("clf_utc_ms").alias("last"), F.count(F.lit(1)).alias("failures"), F.count_distinct("endpoint").alias("endpoints")
    )
    return spells.where(F.col("failures") >= at_least).select(
        "src_file", ms_to_timestamp("first").alias("first_failure"), ms_to_timestamp("last").alias("last_failure"), "failures", "endpoints"
    )


FAILURE_STREAKS_SQL = REQUESTS_SQL + f"""
, n AS (SELECT *, count(*) FILTER (status < {SERVER_ERROR}) OVER (
          PARTITION BY src_file ORDER BY clf_utc_ms, clf_id NULLS FIRST, message ROWS UNBOUNDED PRECEDING) AS answered FROM r)
SELECT src_file, make_timestamp(min(clf_utc_ms) * 1000) AS first_failure, make_timestamp(max(clf_utc_ms) * 1000) AS last_failure,
       count(*) AS failures, count(DISTINCT endpoint) AS endpoints
FROM n WHERE status >= {SERVER_ERROR} GROUP BY src_file, answered HAVING count(*) >= 3
"""
