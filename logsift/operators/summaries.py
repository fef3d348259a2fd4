"""Summaries stored per key and day, and merged for any range of days when read.

A summary is a sketch of bounded size, so a day of a busy key costs no more to keep than that of any other
beyond a few thousand rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.sources.sinks import publish

#: Sizes for which distinct counts are off by 0.8% and ranks by 0.25% as a rule.
DISTINCT_SIZE, RANK_SIZE = 14, 2000


def distinct_values(col: str) -> Column:
    """A summary of the distinct values of ``col``, merged by ``merged_distinct`` and read by ``hll_sketch_estimate``."""
    return F.hll_sketch_agg(col, DISTINCT_SIZE)


def value_ranks(col: str) -> Column:
    """A summary of the distribution of a BIGINT ``col``, merged by ``merged_ranks`` and read by ``percentiles``."""
    return F.kll_sketch_agg_bigint(col, RANK_SIZE)


def merged_distinct(col: str) -> Column:
    return F.hll_union_agg(col)


def merged_ranks(col: str) -> Column:
    return F.kll_merge_agg_bigint(col, RANK_SIZE)


def percentiles(summary: str, shares: dict[str, float]) -> list[Column]:
    """The value at each share of the summarised rows; every one is a value that occurs."""
    return [F.kll_sketch_get_quantile_bigint(summary, F.lit(share)).alias(name) for name, share in shares.items()]


def store_by_day(spark: SparkSession, rows: DataFrame, key: str, time_col: str, summary: Column, name: str) -> DataFrame:
    """Publish (key, day, n, summary): the number of rows and their summary, per key and UTC day."""
    days = rows.groupBy(key, F.col(time_col).cast("date").alias("day")).agg(F.count(F.lit(1)).alias("n"), summary.alias("summary"))
    return publish(spark, days, name)


def over_last_days(days: DataFrame, key: str, length: int, merged: Column) -> DataFrame:
    """Summaries of the ``length`` days up to every day, for keys that have rows in them: (key, day, summary).

    ``merged`` merges the stored column ``summary``.  The last day is the last one that any key has.
    """
    last = days.agg(F.max("day").alias("last")).select("last").scalar()
    until = F.least(F.date_add("day", length - 1), last)
    covered = days.select(key, F.explode(F.sequence("day", until)).alias("day"), "summary")
    return covered.groupBy(key, "day").agg(merged.alias("summary"))
