"""Joins and look-backs along time: what came last before a row, and what came shortly before it.

Rows of a key are split by their position in time order, not by key, so a key that holds a third of all
rows is spread over as many tasks as its rows need.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.operators.keyed import epoch_ntz, null_safe_join, salted_join
from logsift.sources.sinks import publish

MICROSECOND = timedelta(microseconds=1)


def last_before(df: DataFrame, key: str, order: list[str], values: dict[str, Column]) -> DataFrame:
    """Add for each of ``values`` its last non-null value among the earlier rows of the same key in ``order``.

    Rows are dealt to tasks in ranges of (key, order).  Each task finds the values within its range; what
    lies before a range is carried over from the ranges before it.  Null keys are a key of their own.
    """
    blocks = df.withColumns(values).repartitionByRange(key, *order).withColumn("_block", F.spark_partition_id())
    blocks = publish(df.sparkSession, blocks, "rows_in_time_order")
    last_of = lambda out: F.max_by(F.struct(out), F.when(F.col(out).isNotNull(), F.struct(*order)))
    ends = blocks.groupBy(key, "_block").agg(*[last_of(out).alias(f"_end_{out}") for out in values])
    ranges = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = [F.last(f"_end_{out}", ignorenulls=True).over(ranges).alias(f"_carried_{out}") for out in values]
    # A range begins within one key at most, so this has no more rows than there are ranges.
    carried = ends.select(key, "_block", *carried).where(" OR ".join(f"_carried_{out} IS NOT NULL" for out in values))
    earlier = Window.partitionBy(key, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    found = blocks.withColumns({out: F.last(out, ignorenulls=True).over(earlier) for out in values})
    joined = null_safe_join(found, F.broadcast(carried), [key, "_block"], "left")
    return joined.select(*df.columns, *[F.coalesce(out, f"_carried_{out}.{out}").alias(out) for out in values])


def streaks(df: DataFrame, key: str, order: list[str], holds: Column) -> DataFrame:
    """The rows for which ``holds`` is true, with the ``streak`` that each belongs to.

    A streak is a run of such rows of one key in ``order`` with no other row between them.  It is named by
    the row before it, and null for a run that begins with the key's first row.  ``order`` tells all rows of a
    key apart.  A null condition counts as false.
    """
    marked = df.withColumn("_holds", F.coalesce(holds, F.lit(False)))
    return last_before(marked, key, order, {"streak": F.when(~F.col("_holds"), F.struct(*order))}).where("_holds").drop("_holds")


def as_of_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, ties: list[str]) -> DataFrame:
    """Each row of ``left`` with the latest row of ``right`` that has the same key and an earlier time.

    Of right rows with the same time the greatest in ``ties`` counts.  Left rows without an earlier right
    row are kept, with nulls; equal times are not earlier.  The sides share no column name but ``key``.
    """
    of_left, of_right = F.struct(*left.columns), F.struct(*[c for c in right.columns if c != key])
    tie = F.struct(*ties)
    rows = left.select(key, F.col(left_time).alias("_time"), F.lit(0).alias("_side"), of_left.alias("_left"))
    found = right.select(key, F.col(right_time).alias("_time"), F.lit(1).alias("_side"), tie.alias("_tie"), of_right.alias("_right"))
    merged = rows.unionByName(found, allowMissingColumns=True)
    merged = last_before(merged, key, ["_time", "_side", "_tie"], {"_found": F.col("_right")})
    return merged.where("_side = 0").select("_left.*", "_found.*")


def interval_join(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, within: timedelta, rows_per_task: int = 1_000_000
) -> DataFrame:
    """Pairs with the same key whose right time lies in the interval ``within`` before the left time.

    The start of the interval belongs to it, its end does not.  Time is cut into pieces of the interval's
    length, so a left row meets the right rows of two pieces only.  Pieces in which a key has more than
    ``rows_per_task`` right rows are split over several tasks.  Null keys are a key of their own.  The sides
    share no column name but ``key``.
    """
    width = within // MICROSECOND
    piece = lambda time: F.floor(F.timestamp_diff("MICROSECOND", epoch_ntz(), time) / width)
    at = lambda number: F.struct(F.col(key).alias("key"), number.alias("piece"))
    last = piece(F.col(left_time))
    lefts = left.withColumn("_piece", F.explode(F.array(last - 1, last))).withColumn("_at", at(F.col("_piece"))).drop("_piece", key)
    rights = right.withColumn("_at", at(piece(F.col(right_time))))
    pairs = salted_join(rights, lefts, "_at", rows_per_task=rows_per_task).drop("_at")
    return pairs.where((F.col(right_time) < F.col(left_time)) & (F.col(right_time) >= F.col(left_time) - F.lit(within)))
