"""Jobs of the duplicate-log audit over the ``log_records`` table.

Each job takes a Spark session and the folder holding the tables, and returns a
DataFrame.  Module-level ``*_SQL`` constants state the same results in plain SQL
over the tables (registered as views under their names); the tests compare each
job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.functions.slices import SliceSpec
from logsift.operators import audit
from logsift.operators.keyed import broadcast_if_small
from logsift.session import work_path
from logsift.sources.tables import read_table

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
# The four-week range the audit examples look at: 2024-03-04 00:00 to 2024-04-01 00:00 UTC.
RANGE_START_MS = 1_709_510_400_000
RANGE_END_MS = 1_711_929_600_000

#: 2024-03-15 00:00 UTC.
MID_MARCH_MS = 1_710_460_800_000


def duplicate_log_audit(spark: SparkSession, data_dir: str, start: int | None = None, end: int | None = None) -> DataFrame:
    """Surplus copies per source file and overall, copies compared within one hour.

    The report is written as a table under the shared work folder and returned as
    read back from it, so downstream readers see exactly what was published.
    """
    records = read_table(spark, data_dir, "log_records")
    groups = audit.duplicate_groups(records, SliceSpec(HOUR_MS, start, end))
    report = audit.duplicate_report(groups)
    path = work_path(spark, "duplicate_log_audit")
    report.write.mode("overwrite").parquet(path)
    return spark.read.schema(report.schema).parquet(path)


DUPLICATE_LOG_AUDIT_SQL = """
WITH g AS (
  SELECT src_file, count(*) AS copies
  FROM log_records WHERE clf_utc_ms IS NOT NULL
  GROUP BY clf_utc_ms - (clf_utc_ms % 3600000 + 3600000) % 3600000, src_file, clf_id
  HAVING count(*) >= 2)
SELECT src_file, false AS is_total, CAST(sum(copies - 1) AS BIGINT) AS surplus, count(*) AS dup_groups
FROM g GROUP BY src_file
UNION ALL
SELECT NULL, true, CAST(coalesce(sum(copies - 1), 0) AS BIGINT), count(*) FROM g
"""


def duplicate_audit_since(spark: SparkSession, data_dir: str, start: int = MID_MARCH_MS) -> DataFrame:
    """The duplicate audit over everything since ``start`` as one range, so copies hours apart are found too."""
    records = read_table(spark, data_dir, "log_records")
    return audit.duplicate_report(audit.duplicate_groups(records, SliceSpec(start=start)))


DUPLICATE_AUDIT_SINCE_SQL = f"""
WITH g AS (
  SELECT src_file, count(*) AS copies FROM log_records WHERE clf_utc_ms >= {MID_MARCH_MS}
  GROUP BY src_file, clf_id HAVING count(*) >= 2)
SELECT src_file, false AS is_total, CAST(sum(copies - 1) AS BIGINT) AS surplus, count(*) AS dup_groups
FROM g GROUP BY src_file
UNION ALL
SELECT NULL, true, CAST(coalesce(sum(copies - 1), 0) AS BIGINT), count(*) FROM g
"""


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (hourly slice, source file, record id) ingested at least twice."""
    records = read_table(spark, data_dir, "log_records")
    return audit.duplicate_groups(records, SliceSpec(HOUR_MS))


DUPLICATE_GROUPS_SQL = """
SELECT s AS slice_start, s + 3600000 AS slice_end, src_file, clf_id, count(*) AS copies
FROM (SELECT *, clf_utc_ms - (clf_utc_ms % 3600000 + 3600000) % 3600000 AS s
      FROM log_records WHERE clf_utc_ms IS NOT NULL)
GROUP BY s, src_file, clf_id HAVING count(*) >= 2
"""


def duplicates_in_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly duplicate groups of one source file inside the four-week range."""

    records = read_table(spark, data_dir, "log_records").filter(F.col("src_file") == "/var/log/edge00/access.log")
    groups = audit.duplicate_groups(records, SliceSpec(HOUR_MS, RANGE_START_MS, RANGE_END_MS))
    return groups.select("slice_start", "clf_id", "copies")


DUPLICATES_IN_SOURCE_SQL = """
SELECT least(clf_utc_ms // 3600000, (1711929600000 - 1) // 3600000) * 3600000 AS slice_start,
       clf_id, count(*) AS copies
FROM log_records
WHERE src_file = '/var/log/edge00/access.log'
  AND clf_utc_ms >= 1709510400000 AND clf_utc_ms <= 1711929600000
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def duplicate_id_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources holding record id 0 at least twice in the four-week range."""
    records = read_table(spark, data_dir, "log_records")
    return audit.id_sources(records, 0, RANGE_START_MS, RANGE_END_MS)


DUPLICATE_ID_SOURCES_SQL = """
WITH h AS (SELECT * FROM log_records WHERE clf_id = 0
           AND clf_utc_ms >= 1709510400000 AND clf_utc_ms < 1711929600000),
     t AS (SELECT count(*) AS id_total FROM h)
SELECT CAST(0 AS BIGINT) AS clf_id, t.id_total, src_file, count(*) AS copies
FROM h, t WHERE t.id_total >= 2
GROUP BY src_file, t.id_total HAVING count(*) >= 2
"""


def duplicate_id_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """``duplicate_id_sources`` plus up to four raw records per qualifying source."""
    records = read_table(spark, data_dir, "log_records")
    return audit.id_evidence(records, 0, RANGE_START_MS, RANGE_END_MS, per_source=4)


DUPLICATE_ID_EVIDENCE_SQL = """
WITH h AS (SELECT * FROM log_records WHERE clf_id = 0
           AND clf_utc_ms >= 1709510400000 AND clf_utc_ms < 1711929600000),
     s AS (SELECT src_file, count(*) AS copies FROM h GROUP BY src_file HAVING count(*) >= 2),
     r AS (SELECT src_file, doc_id, clf_utc_ms, message,
                  row_number() OVER (PARTITION BY src_file ORDER BY clf_utc_ms, doc_id, ingested_at) AS rank
           FROM h)
SELECT r.src_file, s.copies, CAST(r.rank AS INTEGER) AS rank, r.doc_id, r.clf_utc_ms, r.message
FROM r JOIN s USING (src_file) WHERE r.rank <= 4
"""


def duplicate_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 100 raw records of record id 0 in one source file, for inspection."""
    records = read_table(spark, data_dir, "log_records")
    return audit.drilldown(records, "/var/log/core05/search.log", 0, RANGE_START_MS, RANGE_END_MS, size=100)


DUPLICATE_DRILLDOWN_SQL = """
SELECT CAST(row_number() OVER (ORDER BY clf_utc_ms, doc_id, ingested_at) AS INTEGER) AS rank,
       doc_id, clf_utc_ms, clf_ts_s, clf_b1, clf_b2, message, ingested_at
FROM log_records
WHERE src_file = '/var/log/core05/search.log' AND clf_id = 0
  AND clf_utc_ms >= 1709510400000 AND clf_utc_ms < 1711929600000
QUALIFY rank <= 100
"""


def duplicate_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """True surplus per (source file, record id), summed over daily slices."""
    records = read_table(spark, data_dir, "log_records")
    return audit.duplicate_excess(audit.duplicate_groups(records, SliceSpec(DAY_MS)))


DUPLICATE_EXCESS_SQL = """
WITH g AS (
  SELECT src_file, clf_id, count(*) AS copies FROM log_records WHERE clf_utc_ms IS NOT NULL
  GROUP BY clf_utc_ms // 86400000, src_file, clf_id HAVING count(*) >= 2)
SELECT src_file, clf_id, CAST(sum(copies - 1) AS BIGINT) AS surplus, count(*) AS slices
FROM g GROUP BY src_file, clf_id
"""


def duplicate_running_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative surplus per (source file, record id) after each daily slice."""
    records = read_table(spark, data_dir, "log_records")
    return audit.running_excess(audit.duplicate_groups(records, SliceSpec(DAY_MS)))


DUPLICATE_RUNNING_EXCESS_SQL = """
WITH g AS (
  SELECT src_file, clf_id, (clf_utc_ms // 86400000) * 86400000 AS slice_start, count(*) AS copies
  FROM log_records WHERE clf_utc_ms IS NOT NULL
  GROUP BY 1, 2, 3 HAVING count(*) >= 2)
SELECT src_file, clf_id, slice_start, copies,
       CAST(sum(copies - 1) OVER (PARTITION BY src_file, clf_id ORDER BY slice_start
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_surplus
FROM g
"""


def duplicate_field_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(source file, event time) pairs that repeat, with two sample records each."""
    records = read_table(spark, data_dir, "log_records")
    return audit.field_pairs(records, "src_file", "clf_utc_ms", RANGE_START_MS, RANGE_END_MS)


DUPLICATE_FIELD_PAIRS_SQL = """
WITH h AS (SELECT * FROM log_records WHERE clf_utc_ms >= 1709510400000 AND clf_utc_ms < 1711929600000
           AND src_file IS NOT NULL),
     f AS (SELECT src_file, count(*) AS field1_count FROM h GROUP BY 1 HAVING count(*) >= 2),
     p AS (SELECT src_file, clf_utc_ms, count(*) AS pair_count FROM h GROUP BY 1, 2 HAVING count(*) >= 2),
     r AS (SELECT src_file, clf_utc_ms, doc_id, clf_id,
                  row_number() OVER (PARTITION BY src_file, clf_utc_ms ORDER BY doc_id, ingested_at) AS rank
           FROM h)
SELECT r.src_file, r.clf_utc_ms, f.field1_count, p.pair_count, CAST(r.rank AS INTEGER) AS rank, r.doc_id, r.clf_id
FROM r JOIN p USING (src_file, clf_utc_ms) JOIN f USING (src_file) WHERE r.rank <= 2
"""


def time_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per hourly slice of a range whose start is off an edge and whose end is on one."""
    records = read_table(spark, data_dir, "log_records")
    return audit.slice_counts(records, SliceSpec(HOUR_MS, 1_709_512_200_000, 1_711_576_800_000))


TIME_SLICES_SQL = """
WITH k AS (
  SELECT least(clf_utc_ms // 3600000, (1711576800000 - 1) // 3600000) * 3600000 AS slice_start
  FROM log_records
  WHERE clf_utc_ms >= (1709512200000 // 3600000) * 3600000 AND clf_utc_ms <= 1711576800000)
SELECT slice_start,
       CASE WHEN slice_start = ((1711576800000 - 1) // 3600000) * 3600000 THEN 1711576800000 + 1
            ELSE slice_start + 3600000 END AS slice_end,
       count(*) AS rows
FROM k GROUP BY slice_start
"""


def duplicate_audit_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies per log category and owning team, copies compared within one hour.

    Record source names are matched to the source list after trimming and
    lower-casing, so padded or upper-cased names reach their owner; files the list
    does not know form the bucket with a null category and team.  The surplus
    column sums to the audit's overall surplus.
    """
    records = read_table(spark, data_dir, "log_records")
    groups = audit.duplicate_groups(records, SliceSpec(HOUR_MS))
    attrs = ["category", "team"]
    owners = broadcast_if_small(audit.resolve_owners(read_table(spark, data_dir, "log_sources"), attrs))
    return audit.surplus_by_owner(groups, owners, attrs)


DUPLICATE_AUDIT_BY_CATEGORY_SQL = """
WITH g AS (
  SELECT src_file, count(*) AS copies
  FROM log_records WHERE clf_utc_ms IS NOT NULL
  GROUP BY clf_utc_ms - (clf_utc_ms % 3600000 + 3600000) % 3600000, src_file, clf_id
  HAVING count(*) >= 2),
per_source AS (
  SELECT src_file, sum(copies - 1) AS surplus, count(*) AS dup_groups FROM g GROUP BY src_file),
owners AS (
  SELECT name, category, team FROM (
    SELECT lower(trim(src_file)) AS name, category, team,
           row_number() OVER (PARTITION BY lower(trim(src_file))
                              ORDER BY category ASC NULLS FIRST, team ASC NULLS FIRST) AS r
    FROM log_sources WHERE src_file IS NOT NULL)
  WHERE r = 1),
by_owner AS (
  SELECT o.category, o.team, count(*) AS source_files,
         CAST(sum(p.dup_groups) AS BIGINT) AS dup_groups, CAST(sum(p.surplus) AS BIGINT) AS surplus
  FROM per_source p LEFT JOIN owners o ON lower(trim(p.src_file)) = o.name
  GROUP BY o.category, o.team)
SELECT category, team, source_files, dup_groups, surplus,
       CAST(surplus AS DOUBLE) / NULLIF(sum(surplus) OVER (), 0) AS surplus_share
FROM by_owner
"""


def unusual_source_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of the four weeks on which a source wrote over twice or under half its usual number of records."""
    records = read_table(spark, data_dir, "log_records")
    return audit.unusual_days(records.where(F.col("clf_utc_ms").between(RANGE_START_MS, RANGE_END_MS - 1)), RANGE_START_MS // DAY_MS, RANGE_END_MS // DAY_MS)


UNUSUAL_SOURCE_DAYS_SQL = """
WITH r AS (SELECT DISTINCT src_file, clf_id, clf_utc_ms, message FROM log_records WHERE clf_utc_ms >= 1709510400000 AND clf_utc_ms < 1711929600000),
     g AS (SELECT src_file, day FROM (SELECT DISTINCT src_file FROM r), (SELECT DATE '2024-03-04' + CAST(unnest(range(28)) AS INTEGER) AS day)),
     c AS (SELECT src_file, CAST(make_timestamp(clf_utc_ms * 1000) AS DATE) AS day, count(*) AS n FROM r GROUP BY ALL),
     d AS (SELECT g.src_file, g.day, coalesce(n, 0) AS records, median(coalesce(n, 0)) OVER (PARTITION BY g.src_file) AS usual
           FROM g LEFT JOIN c ON c.src_file = g.src_file AND c.day = g.day)
SELECT src_file, day, records, usual FROM d WHERE records > 2 * usual OR 2 * records < usual
"""


def duplicate_audit_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies by day, log category and team, with the subtotals of every combination and the grand total."""
    groups = audit.duplicate_groups(read_table(spark, data_dir, "log_records"), SliceSpec(HOUR_MS))
    return audit.surplus_cube(groups, read_table(spark, data_dir, "log_sources"))


DUPLICATE_AUDIT_CUBE_SQL = """
WITH g AS (
  SELECT s, src_file, count(*) - 1 AS extra
  FROM (SELECT *, clf_utc_ms - (clf_utc_ms % 3600000 + 3600000) % 3600000 AS s FROM log_records WHERE clf_utc_ms IS NOT NULL)
  GROUP BY s, src_file, clf_id HAVING count(*) >= 2),
owners AS (
  SELECT * FROM log_sources
  QUALIFY row_number() OVER (PARTITION BY src_file ORDER BY category ASC NULLS LAST, team ASC NULLS LAST) = 1),
d AS (SELECT CAST(make_timestamp(s * 1000) AS DATE) AS day, category, team, extra FROM g LEFT JOIN owners USING (src_file))
SELECT day, category, team, grouping(day) = 1 AS all_days, grouping(category) = 1 AS all_categories, grouping(team) = 1 AS all_teams,
       CAST(coalesce(sum(extra), 0) AS BIGINT) AS surplus, count(extra) AS dup_groups
FROM d GROUP BY CUBE (day, category, team)
"""
