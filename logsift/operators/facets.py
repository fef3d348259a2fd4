"""Bucket aggregations (facets) with exact counts.

A terms facet counts documents per value, orders buckets by count descending and
then value ascending, and returns the first ``size`` of them together with the
count left outside them.  Counting is a partial-then-final aggregation; the top
``size`` buckets are cut with a distributed top-k (each task keeps only ``size``
candidates), so neither a hot value nor a huge vocabulary reaches one task.
Ranking windows below run only over the already cut, bounded top-k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.operators.keyed import global_positions


def bucket_order(count_col: str, key_col: str) -> list[Column]:
    return [F.col(count_col).desc(), F.col(key_col).asc()]


def top_buckets(buckets: DataFrame, key_col: str, count_col: str, size: int | None, rank: str = "rank") -> DataFrame:
    """The first ``size`` buckets in facet order with a 1-based rank; all of them if ``size`` is None.

    The rank window runs after the top-k cut, over at most ``size`` rows; without a
    size, ranks come from a distributed sort.
    """
    order = bucket_order(count_col, key_col)
    if size is None:
        return global_positions(buckets, order, name=rank).withColumn(rank, F.col(rank).cast("int"))
    if size <= 0:
        raise ValueError("a facet's size must be positive")
    top = buckets.orderBy(*order).limit(size)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def terms(
    doc_terms: DataFrame,
    key_col: str,
    size: int | None = 10,
    metrics: dict[str, Column] | None = None,
    with_remainder: bool = True,
) -> DataFrame:
    """Terms facet over ``(document, term)`` rows, each document once per term.

    Returns ``rank, <key>, doc_count`` plus each metric, and ``other_doc_count``
    (the sum of ``doc_count`` over buckets not returned) when asked for.
    Null terms form no bucket.
    """
    aggs = [F.count(F.lit(1)).alias("doc_count")]
    for name, expr in (metrics or {}).items():
        aggs.append(expr.alias(name))
    buckets = doc_terms.filter(F.col(key_col).isNotNull()).groupBy(key_col).agg(*aggs)
    top = top_buckets(buckets, key_col, "doc_count", size)
    cols = ["rank", key_col, "doc_count", *(metrics or {}).keys()]
    if with_remainder and size is None:
        top = top.withColumn("other_doc_count", F.lit(0).cast("bigint"))
        cols.append("other_doc_count")
    elif with_remainder:
        total = F.coalesce(buckets.agg(F.sum("doc_count")).scalar(), F.lit(0))
        returned = F.sum("doc_count").over(Window.partitionBy())
        top = top.withColumn("other_doc_count", (total - returned).cast("bigint"))
        cols.append("other_doc_count")
    return top.select(*cols)


def nested_terms(
    rows: DataFrame,
    outer: str,
    inner: str,
    outer_size: int = 10,
    inner_size: int = 3,
    inner_min_count: int = 2,
) -> DataFrame:
    """A terms facet inside a terms facet, each level with its own size and threshold.

    A parent counts all its rows, including those whose child bucket is dropped; a
    parent without a qualifying child gives one row with null child columns.
    """
    parents = rows.groupBy(outer).agg(F.count(F.lit(1)).alias("src_count"))
    top_parents = top_buckets(parents, outer, "src_count", outer_size, rank="src_rank")
    children = (
        rows.join(top_parents.select(outer), outer, "left_semi")
        .groupBy(outer, inner)
        .agg(F.count(F.lit(1)).alias("id_count"))
        .filter(F.col("id_count") >= inner_min_count)
    )
    w = Window.partitionBy(outer).orderBy(F.col("id_count").desc(), F.col(inner).asc())
    kept = children.withColumn("id_rank", F.row_number().over(w).cast("int")).filter(F.col("id_rank") <= inner_size)
    return top_parents.join(kept, outer, "left").select(
        "src_rank", outer, "src_count", "id_rank", inner, "id_count"
    )


def min_count_buckets(df: DataFrame, key_col: str, min_count: int = 2, id_col: str | None = None) -> DataFrame:
    """Keyword buckets holding at least ``min_count`` rows (no size cap)."""
    aggs = [F.count(F.lit(1)).alias("n")]
    if id_col:
        aggs.append(F.min(id_col).alias(f"min_{id_col}"))
    return df.filter(F.col(key_col).isNotNull()).groupBy(key_col).agg(*aggs).filter(F.col("n") >= min_count)
