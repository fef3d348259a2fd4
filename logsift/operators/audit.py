"""Duplicate-log audit: records that were ingested more than once.

A log record is identified by its source file and its record id.  Copies of a
record are only compared inside one time slice (see ``logsift.functions.slices``),
so the audit is a single grouped aggregation on ``(slice, source, id)`` instead of
one search request per slice.  Every operator returns a DataFrame; totals are
computed by Spark, never on the driver, and nothing is capped.

All aggregations here are partial-then-final (map-side combine), so a hot record
id or a source holding a third of all rows costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.slices import SliceSpec, assign_slices, slice_end
from logsift.operators.keyed import DAY_MS, broadcast_if_small, ms_to_day


def duplicate_groups(
    records: DataFrame,
    spec: SliceSpec,
    source: str = "src_file",
    rid: str = "clf_id",
    time_col: str = "clf_utc_ms",
    min_copies: int = 2,
) -> DataFrame:
    """One row per ``(slice, source, id)`` held by at least ``min_copies`` rows.

    Columns: ``slice_start, slice_end, <source>, <rid>, copies``.  Every row counts,
    exact repeats included; source strings compare exactly.
    """
    sliced = assign_slices(records.select(source, rid, time_col), time_col, spec)
    groups = (
        sliced.groupBy("slice_start", source, rid)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= min_copies)
    )
    return groups.select(
        "slice_start",
        slice_end(F.col("slice_start"), spec).alias("slice_end"),
        source,
        rid,
        "copies",
    )


def duplicate_report(groups: DataFrame, source: str = "src_file") -> DataFrame:
    """Surplus copies per source plus one overall row.

    ``surplus`` is the true sum of ``copies - 1`` over the groups (not a running
    value added once per slice).  The total row has a null source and
    ``is_total = true``; it is present even when there are no groups.
    """
    per_source = groups.groupBy(source).agg(
        F.sum(F.col("copies") - 1).alias("surplus"),
        F.count(F.lit(1)).alias("dup_groups"),
    )
    total = per_source.agg(
        F.coalesce(F.sum("surplus"), F.lit(0)).cast("bigint").alias("surplus"),
        F.coalesce(F.sum("dup_groups"), F.lit(0)).cast("bigint").alias("dup_groups"),
    )
    return per_source.select(
        F.col(source), F.lit(False).alias("is_total"), "surplus", "dup_groups"
    ).unionByName(
        total.select(
            F.lit(None).cast("string").alias(source),
            F.lit(True).alias("is_total"),
            "surplus",
            "dup_groups",
        )
    )


def file_key(col: str) -> Column:
    """A source file name as matched against the source list: trimmed and lower-cased."""
    return F.lower(F.trim(F.col(col)))


def resolve_owners(sources: DataFrame, attrs: list[str], source: str = "src_file") -> DataFrame:
    """One owner row per matched file name from a source list with repeated or padded names.

    Where one name carries conflicting entries, the entry first by ``attrs``
    (nulls first) wins, so every record is attributed to exactly one owner.  The
    list is small and its size is checked before it is broadcast.
    """
    named = sources.filter(F.col(source).isNotNull()).select(file_key(source).alias("_name"), *attrs)
    w = Window.partitionBy("_name").orderBy(*[F.col(a).asc_nulls_first() for a in attrs])
    return named.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def surplus_by_owner(groups: DataFrame, owners: DataFrame, attrs: list[str], source: str = "src_file") -> DataFrame:
    """Duplicate groups and surplus copies per owner, with each owner's share of all surplus.

    Groups are first reduced to one row per source file, so the join and the
    final grouping see a few rows per file, never one per record.  Files with no
    owner form the bucket whose ``attrs`` are all null.
    """
    per_source = groups.groupBy(source).agg(
        F.sum(F.col("copies") - 1).alias("surplus"),
        F.count(F.lit(1)).alias("dup_groups"),
    )
    joined = per_source.withColumn("_name", file_key(source)).join(owners, "_name", "left")
    by_owner = joined.groupBy(*attrs).agg(
        F.count(F.lit(1)).alias("source_files"),
        F.sum("dup_groups").cast("bigint").alias("dup_groups"),
        F.sum("surplus").cast("bigint").alias("surplus"),
    )
    total = F.sum("surplus").over(Window.partitionBy())
    share = F.when(total > 0, F.col("surplus") / total)
    return by_owner.select(*attrs, "source_files", "dup_groups", "surplus", share.cast("double").alias("surplus_share"))


def surplus_cube(groups: DataFrame, sources: DataFrame) -> DataFrame:
    """Surplus copies per (day, category, team) and every subtotal over these, in one grouping.

    A source file listed more than once has its first entry's category and team, nulls last.  The flags
    ``all_days``, ``all_categories`` and ``all_teams`` tell a subtotal's null from a value that is null.
    The grand total is there even without groups.
    """
    keys = {"day": "all_days", "category": "all_categories", "team": "all_teams"}
    entry = F.struct(F.col("category").isNull().alias("c"), "category", F.col("team").isNull().alias("t"), "team")
    owners = sources.groupBy("src_file").agg(F.min(entry).alias("_first")).select("src_file", "_first.category", "_first.team")
    per_day = groups.groupBy(ms_to_day("slice_start").alias("day"), "src_file").agg(
        F.sum(F.col("copies") - 1).alias("surplus"), F.count(F.lit(1)).alias("dup_groups")
    )
    counted = per_day.join(broadcast_if_small(owners), "src_file", "left").select(*keys, "surplus", "dup_groups")
    # One row of nothing makes the grand total appear; the other rows that it makes have no groups.
    nothing = counted.sparkSession.createDataFrame([(None, None, None, 0, 0)], counted.schema)
    cube = counted.unionByName(nothing).cube(*keys).agg(
        *((F.grouping(k) == 1).alias(flag) for k, flag in keys.items()), F.sum("surplus").alias("surplus"), F.sum("dup_groups").alias("dup_groups")
    )
    return cube.where((F.col("dup_groups") > 0) | (F.col("all_days") & F.col("all_categories") & F.col("all_teams")))


def duplicate_excess(groups: DataFrame, keys: tuple[str, ...] = ("src_file", "clf_id")) -> DataFrame:
    """Surplus per key summed over its slices, with the number of slices holding copies."""
    return groups.groupBy(*keys).agg(
        F.sum(F.col("copies") - 1).alias("surplus"),
        F.count(F.lit(1)).alias("slices"),
    )


def running_excess(groups: DataFrame, keys: tuple[str, ...] = ("src_file", "clf_id")) -> DataFrame:
    """Cumulative surplus of each key after each of its slices.

    The window partitions the already aggregated groups by key; a key has at most
    one row per slice, so no partition grows with the raw data.
    """
    w = Window.partitionBy(*keys).orderBy("slice_start").rowsBetween(Window.unboundedPreceding, 0)
    return groups.select(
        *keys,
        "slice_start",
        "copies",
        F.sum(F.col("copies") - 1).over(w).alias("running_surplus"),
    )


def half_open(col: str, start: int | None, end: int | None):
    """``start <= col < end`` with either bound optional; nulls never match."""
    cond = F.col(col).isNotNull()
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(col) < F.lit(end))
    return cond


def id_sources(
    records: DataFrame,
    rid_value: int,
    start: int | None,
    end: int | None,
    source: str = "src_file",
    rid: str = "clf_id",
    time_col: str = "clf_utc_ms",
    min_copies: int = 2,
) -> DataFrame:
    """For one record id, the sources holding it at least twice, with the id's total.

    ``id_total`` counts the id over all sources in range; when it is below
    ``min_copies`` there is no row at all.
    """
    hits = records.filter((F.col(rid) == F.lit(rid_value)) & half_open(time_col, start, end))
    per_source = hits.groupBy(rid, source).agg(F.count(F.lit(1)).alias("copies"))
    with_total = per_source.withColumn("id_total", F.sum("copies").over(Window.partitionBy(rid)))
    return with_total.filter(
        (F.col("copies") >= min_copies) & (F.col("id_total") >= min_copies)
    ).select(rid, "id_total", source, "copies")


def first_rows(df: DataFrame, partition: list[str], order: list, n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each partition in the given order, with a 1-based rank.

    Planned as a window group limit: each task keeps only its own top ``n`` per key
    before the shuffle, so even a key with a third of all rows moves ``n`` rows.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= n)


def id_evidence(
    records: DataFrame,
    rid_value: int,
    start: int | None,
    end: int | None,
    per_source: int = 4,
) -> DataFrame:
    """``id_sources`` plus up to ``per_source`` raw records of each qualifying source."""
    sources = id_sources(records, rid_value, start, end).select("src_file", "copies")
    hits = records.filter((F.col("clf_id") == F.lit(rid_value)) & half_open("clf_utc_ms", start, end))
    samples = first_rows(
        hits.select("src_file", "doc_id", "clf_utc_ms", "ingested_at", "message"),
        ["src_file"],
        [F.col("clf_utc_ms"), F.col("doc_id"), F.col("ingested_at")],
        per_source,
    )
    return samples.join(sources, "src_file").select(
        "src_file", "copies", F.col("rank").cast("int").alias("rank"), "doc_id", "clf_utc_ms", "message"
    )


def drilldown(
    records: DataFrame,
    src: str,
    rid_value: int,
    start: int | None,
    end: int | None,
    size: int = 100,
) -> DataFrame:
    """Up to ``size`` raw records of one source and id, earliest first, ranked 1..size."""
    hits = records.filter(
        (F.col("src_file") == F.lit(src)) & (F.col("clf_id") == F.lit(rid_value)) & half_open("clf_utc_ms", start, end)
    )
    order = [F.col("clf_utc_ms"), F.col("doc_id"), F.col("ingested_at")]
    top = hits.orderBy(*order).limit(size)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "doc_id", "clf_utc_ms", "clf_ts_s", "clf_b1", "clf_b2", "message", "ingested_at",
    )


def field_pairs(
    records: DataFrame,
    field1: str,
    field2: str,
    start: int | None,
    end: int | None,
    samples: int = 2,
    min_count: int = 2,
    extra: tuple[str, ...] = ("clf_id",),
) -> DataFrame:
    """Values of two fields that repeat together, with sample records per pair.

    Level one keeps ``field1`` values with at least ``min_count`` rows, level two the
    ``(field1, field2)`` pairs with at least ``min_count`` rows; each kept pair
    carries its first ``samples`` rows by ``doc_id`` then ``ingested_at``.
    """
    rows = records.filter(
        half_open("clf_utc_ms", start, end) & F.col(field1).isNotNull() & F.col(field2).isNotNull()
    ).select(field1, field2, "doc_id", "ingested_at", *extra)
    f1 = rows.groupBy(field1).agg(F.count(F.lit(1)).alias("field1_count")).filter(
        F.col("field1_count") >= min_count
    )
    pairs = rows.groupBy(field1, field2).agg(F.count(F.lit(1)).alias("pair_count")).filter(
        F.col("pair_count") >= min_count
    )
    firsts = first_rows(rows, [field1, field2], [F.col("doc_id"), F.col("ingested_at")], samples)
    return (
        firsts.join(pairs, [field1, field2])
        .join(f1, field1)
        .select(field1, field2, "field1_count", "pair_count", F.col("rank").cast("int").alias("rank"), "doc_id", *extra)
    )


def slice_counts(records: DataFrame, spec: SliceSpec, time_col: str = "clf_utc_ms") -> DataFrame:
    """Rows per slice of a range, with each slice's exclusive end."""
    sliced = assign_slices(records.select(time_col), time_col, spec)
    counts = sliced.groupBy("slice_start").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("slice_start", slice_end(F.col("slice_start"), spec).alias("slice_end"), "rows")


def unusual_days(records: DataFrame, first: int, end: int) -> DataFrame:
    """Days on which a source has more than twice or less than half of its median daily number of records.

    Days are numbers since 1970, ``end`` excluded; a day without a record counts as 0.  Records delivered
    again count once.  A source has one number a day, so its days fit a row.
    """
    once = records.select("src_file", "clf_id", "clf_utc_ms", "message").distinct()
    daily = once.groupBy("src_file", F.floor(F.col("clf_utc_ms") / DAY_MS).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    by_source = daily.groupBy("src_file").agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("found"))
    counts = F.transform(F.sequence(F.lit(first).cast("long"), F.lit(end - 1).cast("long")), lambda d: F.coalesce(F.col("found")[d], F.lit(0)))
    ordered, n = F.array_sort("counts"), end - first
    usual = (ordered[(n - 1) // 2] + ordered[n // 2]) / 2
    days = by_source.select("src_file", counts.alias("counts")).select("src_file", usual.alias("usual"), F.posexplode("counts").alias("i", "records"))
    unusual = days.where((F.col("records") > 2 * F.col("usual")) | (2 * F.col("records") < F.col("usual")))
    return unusual.select("src_file", F.date_from_unix_date(F.col("i") + first).alias("day"), "records", "usual")
