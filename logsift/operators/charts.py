"""Chart data: Spark reduces a large table to the few rows a chart needs.

Bin numbers are computed in exact integer arithmetic, ``floor(n * (x - lo) / (hi - lo))``,
so a value on a bin edge always lands in the bin the edge starts.  Axes (bins,
hours, days) are generated from one-row statistics with ``sequence``, and counts
are left-joined onto them so empty bins and periods show as zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def bin_index(x: Column, lo: Column, hi: Column, bins: int, integral: bool = True) -> Column:
    """Equal-width bin of ``x`` in ``[lo, hi]``; the maximum joins the last bin; one bin when ``lo = hi``.

    Integer values use exact decimal arithmetic; fractional values use doubles.
    """
    span = hi - lo
    if integral:
        # Integer division: a decimal quotient would be rounded before it is cut.
        raw = F.call_function("div", (x - lo).cast("decimal(38,0)") * bins, span.cast("decimal(38,0)"))
    else:
        raw = F.floor((x - lo).cast("double") * bins / span.cast("double"))
    return F.when(span == 0, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1))).cast("int")


def histogram(values: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """``bin, bin_lo, bin_hi, count`` for equal-width bins from the minimum to the maximum."""
    vals = values.select(F.col(col).alias("x")).filter(F.col("x").isNotNull())
    integral = isinstance(vals.schema["x"].dataType, T.IntegralType)
    stats = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    lo, hi = stats.select("lo").scalar(), stats.select("hi").scalar()
    counts = vals.groupBy(bin_index(F.col("x"), lo, hi, bins, integral).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    n_bins = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.lit(bins))
    axis = stats.filter(F.col("lo").isNotNull()).select(
        "lo", "hi", F.explode(F.sequence(F.lit(0), n_bins - 1)).alias("bin")
    )
    width = (F.col("hi") - F.col("lo")).cast("double") / bins
    return axis.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * width).alias("bin_lo"),
        (F.col("lo") + (F.col("bin") + 1) * width).alias("bin_hi"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def grid_counts(points: DataFrame, x: str, y: str, bins: int = 10, x_scale: float = 1.0, y_scale: float = 1.0) -> DataFrame:
    """Point counts per non-empty cell of an equal-width ``bins`` x ``bins`` grid.

    ``x_lo`` and ``y_lo`` are the cell's lower edges, divided by the axis scale
    (for example 1e6 to report microseconds as seconds).
    """
    stats = points.agg(F.min(x).alias("xlo"), F.max(x).alias("xhi"), F.min(y).alias("ylo"), F.max(y).alias("yhi"))
    xlo, xhi = stats.select("xlo").scalar(), stats.select("xhi").scalar()
    ylo, yhi = stats.select("ylo").scalar(), stats.select("yhi").scalar()
    xi = isinstance(points.schema[x].dataType, T.IntegralType)
    yi = isinstance(points.schema[y].dataType, T.IntegralType)
    cells = points.groupBy(
        bin_index(F.col(x), xlo, xhi, bins, xi).alias("x_bin"), bin_index(F.col(y), ylo, yhi, bins, yi).alias("y_bin")
    ).agg(F.count(F.lit(1)).alias("points"))

    def edge(lo, hi, b, scale):
        return (lo.cast("double") + b * (hi - lo).cast("double") / bins) / scale

    return cells.select(
        "x_bin", "y_bin", "points",
        edge(xlo, xhi, F.col("x_bin"), x_scale).alias("x_lo"),
        edge(ylo, yhi, F.col("y_bin"), y_scale).alias("y_lo"),
    )


def series_axis(stats: DataFrame, lo: str, hi: str, step) -> DataFrame:
    """Every point from ``lo`` to ``hi`` (one-row ``stats``) with the given step."""
    return stats.filter(F.col(lo).isNotNull()).select(F.explode(F.sequence(F.col(lo), F.col(hi), step)).alias("at"))


def with_next(series: DataFrame, key: str, value: str, next_key: Column, out: str) -> DataFrame:
    """Attach the value at the following point of a consecutive series (an equi-join, no window)."""
    nxt = series.select(next_key.alias(key), F.col(value).alias(out))
    return series.join(nxt, key, "left")
