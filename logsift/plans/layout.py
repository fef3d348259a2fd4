"""Chart-data, sampling and table-layout jobs."""

from __future__ import annotations

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.operators import charts, layout, sampling
from logsift.operators.keyed import ms_to_day, epoch_ntz
from logsift.session import work_path
from logsift.sources.tables import SCHEMAS, read_table

HOUR_MS = 3_600_000


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins of the byte measure from its minimum to its maximum, empty bins kept."""
    return charts.histogram(read_table(spark, data_dir, "log_records"), "clf_b2", bins=20)


HISTOGRAM_SQL = """
WITH v AS (SELECT clf_b2 AS x FROM log_records WHERE clf_b2 IS NOT NULL),
     s AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
     b AS (SELECT CASE WHEN s.hi = s.lo THEN 0 ELSE least(CAST(floor(20 * (x - s.lo) / CAST(s.hi - s.lo AS HUGEINT)) AS INTEGER), 19) END AS bin
           FROM v, s),
     axis AS (SELECT CAST(unnest(range(CASE WHEN hi = lo THEN 1 ELSE 20 END)) AS INTEGER) AS bin, lo, hi FROM s WHERE lo IS NOT NULL)
SELECT axis.bin, lo + axis.bin * ((hi - lo) / 20.0) AS bin_lo, lo + (axis.bin + 1) * ((hi - lo) / 20.0) AS bin_hi,
       (SELECT count(*) FROM b WHERE b.bin = axis.bin) AS count
FROM axis
"""


def line_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per UTC hour of event time, every hour from the first to the last, empty hours as 0."""
    records = read_table(spark, data_dir, "log_records").filter(F.col("clf_utc_ms").isNotNull())
    hour = F.col("clf_utc_ms") - F.pmod("clf_utc_ms", F.lit(HOUR_MS))
    counts = records.groupBy(hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("rows"))
    stats = counts.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    axis = charts.series_axis(stats, "lo", "hi", F.lit(HOUR_MS)).withColumnRenamed("at", "hour_start")
    return axis.join(counts, "hour_start", "left").select(
        "hour_start", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


LINE_SERIES_SQL = """
WITH c AS (SELECT (clf_utc_ms // 3600000) * 3600000 AS h, count(*) AS n FROM log_records WHERE clf_utc_ms IS NOT NULL GROUP BY 1),
     a AS (SELECT unnest(range((SELECT min(h) FROM c), (SELECT max(h) FROM c) + 1, 3600000)) AS h)
SELECT a.h AS hour_start, CAST(coalesce(c.n, 0) AS BIGINT) AS rows FROM a LEFT JOIN c ON a.h = c.h
"""


def scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point counts of byte count against ingest delay (seconds) on a ten-by-ten grid."""
    records = read_table(spark, data_dir, "log_records").filter(
        F.col("clf_b2").isNotNull() & F.col("clf_utc_ms").isNotNull()
    )
    delay_us = F.timestamp_diff("MICROSECOND", epoch_ntz(), F.col("ingested_at")) - F.col("clf_utc_ms") * 1000
    points = records.select(F.col("clf_b2").alias("x"), delay_us.alias("y_us"))
    return charts.grid_counts(points, "x", "y_us", bins=10, y_scale=1e6)


SCATTER_GRID_SQL = """
WITH p AS (SELECT clf_b2 AS x, epoch_us(ingested_at) - clf_utc_ms * 1000 AS y FROM log_records
           WHERE clf_b2 IS NOT NULL AND clf_utc_ms IS NOT NULL),
     s AS (SELECT min(x) AS xlo, max(x) AS xhi, min(y) AS ylo, max(y) AS yhi FROM p),
     b AS (SELECT CASE WHEN xhi = xlo THEN 0 ELSE least(CAST(floor(10 * (x - xlo) / CAST(xhi - xlo AS HUGEINT)) AS INTEGER), 9) END AS x_bin,
                  CASE WHEN yhi = ylo THEN 0 ELSE least(CAST(floor(10 * (y - ylo) / CAST(yhi - ylo AS HUGEINT)) AS INTEGER), 9) END AS y_bin,
                  xlo, xhi, ylo, yhi FROM p, s)
SELECT x_bin, y_bin, count(*) AS points, any_value(xlo + x_bin * (xhi - xlo) / 10.0) AS x_lo,
       any_value((ylo + y_bin * (yhi - ylo) / 10.0) / 1e6) AS y_lo
FROM b GROUP BY x_bin, y_bin
"""


def area_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per UTC day as a band over a zero baseline, with each trapezoid segment's area."""
    records = read_table(spark, data_dir, "log_records").filter(F.col("clf_utc_ms").isNotNull())
    counts = records.groupBy(ms_to_day("clf_utc_ms").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    stats = counts.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    axis = charts.series_axis(stats, "lo", "hi", F.expr("INTERVAL 1 DAY")).withColumnRenamed("at", "day")
    series = axis.join(counts, "day", "left").select("day", F.coalesce("n", F.lit(0)).cast("bigint").alias("upper"))
    joined = charts.with_next(series, "day", "upper", F.date_sub("day", 1), "next_upper")
    return joined.select(
        "day",
        F.lit(0).cast("bigint").alias("lower"),
        "upper",
        ((F.col("upper") + F.col("next_upper")) / 2.0).alias("segment_area"),
    )


AREA_SERIES_SQL = """
WITH c AS (SELECT CAST(make_timestamp(clf_utc_ms * 1000) AS DATE) AS day, count(*) AS n FROM log_records
           WHERE clf_utc_ms IS NOT NULL GROUP BY 1),
     a AS (SELECT CAST(unnest(generate_series((SELECT min(day) FROM c), (SELECT max(day) FROM c), INTERVAL 1 DAY)) AS DATE) AS day),
     s AS (SELECT a.day, CAST(coalesce(c.n, 0) AS BIGINT) AS upper FROM a LEFT JOIN c ON a.day = c.day)
SELECT day, CAST(0 AS BIGINT) AS lower, upper, (upper + lead(upper) OVER (ORDER BY day)) / 2.0 AS segment_area FROM s
"""


def sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bernoulli sample of the log records: each row kept with probability 0.1 (seed 7)."""
    records = read_table(spark, data_dir, "log_records").select("doc_id", "src_file", "clf_id")
    return sampling.fraction(records, 0.1, seed=7)


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one hundred log records, uniformly without replacement."""
    records = read_table(spark, data_dir, "log_records").select("doc_id", "src_file", "clf_id")
    return sampling.exact(records, 100, seed=7)


def bootstrap_mean_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean byte count and its standard error, from one hundred samples drawn with replacement."""
    records = read_table(spark, data_dir, "log_records").select("clf_b2")
    means = sampling.bootstrap_means(records, "clf_b2", samples=100, seed=3)
    known = records.agg(F.count("clf_b2").alias("n"), F.avg("clf_b2").alias("mean"))
    return known.select("n", "mean", means.agg(F.stddev_samp("mean").alias("e")).scalar().alias("std_error"))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post in exactly one of three parts with weights 1:2:7 (seed 11)."""
    posts = read_table(spark, data_dir, "posts").select("post_id")
    return sampling.split_parts(posts, [1, 2, 7], seed=11, key="post_id")


def rebalance_table(spark: SparkSession, data_dir: str, files: int = 16) -> DataFrame:
    """Rewrite the log table as exactly 16 similar-sized files (round-robin shuffle)."""
    records = read_table(spark, data_dir, "log_records")
    path = work_path(spark, "log_records_rebalanced")
    records.repartition(files).write.mode("overwrite").parquet(path)
    return layout.file_summary(spark, path, records.schema)


def compact_files(spark: SparkSession, source_path: str, max_files: int = 8) -> DataFrame:
    """Merge the files of the table at ``source_path`` into at most ``max_files`` files without a shuffle."""
    table = spark.read.schema(SCHEMAS["access_log"]).parquet(source_path)
    path = work_path(spark, "access_log_compacted")
    table.coalesce(max_files).write.mode("overwrite").parquet(path)
    return layout.file_summary(spark, path, table.schema).select("files", "rows")


def layout_by_hash(spark: SparkSession, data_dir: str, partitions: int = 32) -> DataFrame:
    """Hash-partition log records by record id; report ids split over partitions (always 0)."""
    records = read_table(spark, data_dir, "log_records").select("clf_id")
    placed = records.repartition(partitions, "clf_id").withColumn("_p", F.spark_partition_id())
    per_id = placed.groupBy("clf_id").agg(F.countDistinct("_p").alias("_parts"), F.count(F.lit(1)).alias("_n"))
    return per_id.agg(
        F.lit(partitions).cast("bigint").alias("partitions"),
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.when(F.col("_parts") > 1, 1)).alias("split_ids"),
    )


def layout_by_range(spark: SparkSession, data_dir: str, partitions: int = 16) -> DataFrame:
    """Range-partition log records into ordered event-time ranges, sorted within each."""
    records = read_table(spark, data_dir, "log_records").select("clf_utc_ms")
    ordered = records.repartitionByRange(partitions, F.col("clf_utc_ms").asc_nulls_first()).sortWithinPartitions(
        F.col("clf_utc_ms").asc_nulls_first()
    )
    return ordered.groupBy(F.spark_partition_id().alias("partition")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("clf_utc_ms").alias("min_utc_ms"), F.max("clf_utc_ms").alias("max_utc_ms")
    )


def _chat_by_rule(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    chat = read_table(spark, data_dir, "chat_log")
    return layout.by_rule(chat, partitions, F.pmod(F.col("role_id"), F.lit(partitions)))


def layout_by_rule(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """Partition the chat log by role id modulo 8; write it so and count rows per partition."""
    placed = _chat_by_rule(spark, data_dir, partitions)
    placed.write.mode("overwrite").parquet(work_path(spark, "chat_log_by_rule"))
    return layout.rows_per_partition(placed, spark, partitions)


LAYOUT_BY_RULE_SQL = """
WITH p AS (SELECT CAST(unnest(range(8)) AS INTEGER) AS partition)
SELECT p.partition, (SELECT count(*) FROM chat_log WHERE ((role_id % 8) + 8) % 8 = p.partition) AS rows FROM p
"""


def partition_profile(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """Rows and share per partition of the rule layout, marking the largest (ties: lowest id)."""
    rows = layout.rows_per_partition(_chat_by_rule(spark, data_dir, partitions), spark, partitions)
    w = Window.orderBy(F.col("rows").desc(), F.col("partition").asc())
    total = F.sum("rows").over(Window.partitionBy())
    return rows.select(
        "partition", "rows",
        (F.col("rows") / total).alias("share"),
        (F.row_number().over(w) == 1).alias("is_largest"),
    )


PARTITION_PROFILE_SQL = """
WITH p AS (SELECT CAST(unnest(range(8)) AS INTEGER) AS partition),
     r AS (SELECT p.partition, (SELECT count(*) FROM chat_log WHERE ((role_id % 8) + 8) % 8 = p.partition) AS rows FROM p)
SELECT partition, rows, rows / sum(rows) OVER () AS share,
       row_number() OVER (ORDER BY rows DESC, partition) = 1 AS is_largest FROM r
"""


def _partition_sum(batches):
    total, pid = 0.0, TaskContext.get().partitionId()
    for pdf in batches:
        total += float(pdf["chat_msg"].dropna().sum())
    yield pd.DataFrame({"partition": [pid], "total": [total]})


def partition_totals(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """A per-partition function summing the message measure of each rule partition."""
    placed = _chat_by_rule(spark, data_dir, partitions).select("chat_msg")
    return placed.mapInPandas(_partition_sum, "partition int, total double")


PARTITION_TOTALS_SQL = """
WITH p AS (SELECT CAST(unnest(range(8)) AS INTEGER) AS partition)
SELECT p.partition, coalesce((SELECT sum(chat_msg) FROM chat_log WHERE ((role_id % 8) + 8) % 8 = p.partition
                              AND NOT isnan(chat_msg)), 0.0) AS total FROM p
"""


def _partition_ids(batches):
    pid = TaskContext.get().partitionId()
    parts = [pdf["log_id"].to_numpy() for pdf in batches]
    ids = sorted(int(x) for part in parts for x in part)
    yield pd.DataFrame({"partition": [pid], "log_ids": [ids]})


def partition_arrays(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """Each rule partition gathered into one ascending array of its message ids (a partition-sized row)."""
    placed = _chat_by_rule(spark, data_dir, partitions).select("log_id")
    return placed.mapInPandas(_partition_ids, "partition int, log_ids array<bigint>")


PARTITION_ARRAYS_SQL = """
WITH p AS (SELECT CAST(unnest(range(8)) AS INTEGER) AS partition)
SELECT p.partition, coalesce((SELECT list(log_id ORDER BY log_id) FROM chat_log WHERE ((role_id % 8) + 8) % 8 = p.partition), []::BIGINT[]) AS log_ids FROM p
"""
