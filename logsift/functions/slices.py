"""Epoch-aligned time slices with the audit's edge rules.

A slice is ``[k*I, (k+1)*I)`` for an interval of ``I`` milliseconds.  With bounds
``start`` and ``end`` the audited range is ``floor(start/I)*I <= t <= end``: the
start is rounded down to a slice edge and the end is inclusive, so a record exactly
at ``end`` joins the preceding slice when ``end`` falls on an edge.  The last slice
therefore ends at ``end + 1``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SliceSpec:
    """Interval in milliseconds and inclusive bounds in epoch milliseconds, each of them optional.

    Without an interval the whole range is one slice.
    """

    interval_ms: int | None = None
    start: int | None = None
    end: int | None = None

    def __post_init__(self):
        if self.interval_ms is not None and self.interval_ms <= 0:
            raise ValueError("interval_ms must be a positive number of milliseconds")

    @property
    def empty(self) -> bool:
        return self.start is not None and self.end is not None and self.start >= self.end

    @property
    def first_edge(self) -> int | None:
        if self.start is None or self.interval_ms is None:
            return self.start
        return (self.start // self.interval_ms) * self.interval_ms

    @property
    def last_slice_start(self) -> int | None:
        """Start of the slice that the range's end belongs to; null if the range or the slices have no end."""
        if self.end is None or self.interval_ms is None or self.empty:
            return None
        return ((self.end - 1) // self.interval_ms) * self.interval_ms


def floor_to(t: Column, interval_ms: int) -> Column:
    """``floor(t / I) * I`` in exact integer arithmetic (also right before 1970)."""
    return t - F.pmod(t, F.lit(interval_ms))


def in_range(t: Column, spec: SliceSpec) -> Column:
    """Predicate for records inside the audited range (null times never match)."""
    if spec.empty:
        return F.lit(False)
    inside = t.isNotNull()
    if spec.start is not None:
        inside = inside & (t >= F.lit(spec.first_edge))
    if spec.end is not None:
        inside = inside & (t <= F.lit(spec.end))
    return inside


def slice_start(t: Column, spec: SliceSpec) -> Column:
    if spec.interval_ms is None:
        return F.lit(spec.start).cast("bigint")
    start = floor_to(t, spec.interval_ms)
    return start if spec.last_slice_start is None else F.least(start, F.lit(spec.last_slice_start))


def slice_end(start: Column, spec: SliceSpec) -> Column:
    """Exclusive end of a slice; the last slice of a range with an end stops at ``end + 1``."""
    if spec.interval_ms is None:
        return F.lit(None if spec.end is None else spec.end + 1).cast("bigint")
    plain = start + F.lit(spec.interval_ms)
    if spec.last_slice_start is None:
        return plain
    return F.when(start == F.lit(spec.last_slice_start), F.lit(spec.end + 1)).otherwise(plain)


def assign_slices(df: DataFrame, time_col: str, spec: SliceSpec) -> DataFrame:
    """Keep the records of the range and add ``slice_start`` (epoch ms).

    The range test compares the stored column with literals, so Parquet receives it
    as a pushed filter before any slice is derived.
    """
    t = F.col(time_col)
    return df.filter(in_range(t, spec)).withColumn("slice_start", slice_start(t, spec))
