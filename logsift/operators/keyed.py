"""Keyed aggregation, joins and set operations on DataFrames.

Key-value jobs (count, fold, mean, last value, arg max per key) are grouped
aggregations, which Spark runs partial-then-final, so no key's rows are ever
gathered into one place.  Joins are SQL equi-joins; a small side is broadcast
only after its size has been checked, and a skewed key can be salted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.session import remove_later, work_path
from logsift.sources.sinks import publish

DAY_MS = 86_400_000


def epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ms_to_timestamp(col: Column | str) -> Column:
    """Epoch milliseconds as a timestamp without zone, independent of the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MILLISECOND", c, epoch_ntz())


def ms_to_day(col: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds, in exact integer arithmetic."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(((c - F.pmod(c, F.lit(DAY_MS))) / DAY_MS).cast("int"))


def not_nan(col: str) -> Column:
    """The value, or null when it is NaN (so aggregates skip it like a null)."""
    return F.when(~F.isnan(col), F.col(col))


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000, max_bytes: int = 64 << 20) -> DataFrame:
    """Hint a broadcast only when the side is proven small; otherwise leave it to the planner.

    One aggregate counts the side's rows and measures its size as the length of
    each row written as JSON, so what is sent to every executor has a known bound
    in both rows and bytes.
    """
    size = F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))), F.lit(0))
    stats = df.agg(F.count(F.lit(1)).alias("n"), size.alias("b")).first()
    return F.broadcast(df) if stats.n <= max_rows and stats.b <= max_bytes else df


# Join types a salted join can serve: each row of the big side meets every copy of
# its key's small rows exactly once, whatever its salt.  Outer joins that keep
# unmatched small rows would repeat them once per salt.
SALTABLE_JOINS = {"inner", "left", "left_outer", "leftouter", "semi", "left_semi", "leftsemi",
                  "anti", "left_anti", "leftanti"}


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_task: int = 1_000_000,
    seed: int = 17,
) -> DataFrame:
    """Equi-join that spreads each hot key of ``big`` over as many tasks as its size needs.

    A key with ``n`` rows in ``big`` is hot if ``n`` exceeds ``rows_per_task``; it is split into
    ``ceil(n / rows_per_task)`` salts.  Its ``small`` rows are copied once per salt, so any salt a big
    row draws meets all of them and the result does not depend on the draw.  Repeated rows draw
    independent salts.  Other keys use salt 0.  The list of hot keys is stored once, so both sides see
    the same one, and broadcast only if its size allows it.
    """
    if how.lower() not in SALTABLE_JOINS:
        raise ValueError(f"a salted join cannot be a {how!r} join")
    hot = (
        big.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > rows_per_task)
        .select(key, F.ceil(F.col("_n") / rows_per_task).cast("int").alias("_salts"))
    )
    hot_b = broadcast_if_small(publish(big.sparkSession, hot, "hot_keys"))
    big_s = big.join(hot_b, key, "left").withColumn(
        "_salt",
        F.when(F.col("_salts").isNotNull(), F.floor(F.rand(seed) * F.col("_salts"))).otherwise(F.lit(0)).cast("int"),
    ).drop("_salts")
    small_s = small.join(hot_b, key, "left").withColumn(
        "_salt",
        F.explode(F.when(F.col("_salts").isNotNull(), F.sequence(F.lit(0), F.col("_salts") - 1)).otherwise(F.array(F.lit(0)))),
    ).drop("_salts")
    return big_s.join(small_s, [key, "_salt"], how).drop("_salt")


def stored_join(facts: DataFrame, entities: DataFrame, key: str, rows_per_bucket: int) -> DataFrame:
    """Inner join of two tables that are first stored in the same buckets of ``key``, as many as the larger one needs.

    A key with more ``facts`` than a bucket should hold would fill one alone.  Its rows are stored apart,
    evenly over files, and meet the few entities of such keys there.
    """
    spark = facts.sparkSession
    hot = publish(spark, facts.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > rows_per_bucket), "hot_keys")
    n_hot = hot.agg(F.sum("n")).first()[0] or 0
    hot_keys = broadcast_if_small(hot.select(key))
    buckets = max(8, -(-max(facts.count() - n_hot, entities.count()) // rows_per_bucket))

    def stored(df: DataFrame, label: str) -> DataFrame:
        path = work_path(spark, f"bucketed_{label}")
        name = f"logsift_{label}_{path.rsplit('/', 1)[-1]}"
        remove_later(lambda: spark.sql(f"DROP TABLE IF EXISTS {name}"))
        df.write.bucketBy(buckets, key).sortBy(key).option("path", path).mode("overwrite").saveAsTable(name)
        return spark.table(name)

    joined = stored(facts.join(hot_keys, key, "left_anti"), "facts").join(stored(entities, "entities"), key)
    if n_hot:
        apart = facts.join(hot_keys, key, "left_semi").repartition(-(-n_hot // rows_per_bucket))
        of_hot = broadcast_if_small(entities.join(hot_keys, key, "left_semi"))
        joined = joined.unionByName(publish(spark, apart, "hot_facts").join(of_hot, key))
    return joined.select(*facts.columns, *[c for c in entities.columns if c != key])


def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
            left_name: str, right_name: str) -> DataFrame:
    """Each key with the sorted lists of its values on both sides; a missing side is empty.

    Each side is aggregated per key before the full join, so only one row per key
    and side is shuffled into the join.
    """
    a = left.groupBy(key).agg(F.sort_array(F.collect_list(left_value)).alias(left_name))
    b = right.groupBy(key).agg(F.sort_array(F.collect_list(right_value)).alias(right_name))
    joined = a.join(b, a[key].eqNullSafe(b[key]), "full")
    k = F.coalesce(a[key], b[key]).alias(key)
    la = F.coalesce(F.col(left_name), F.array().cast(a.schema[left_name].dataType)).alias(left_name)
    lb = F.coalesce(F.col(right_name), F.array().cast(b.schema[right_name].dataType)).alias(right_name)
    return joined.select(k, la, lb)


def subtract_bag(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left elements whose value never occurs on the right, every copy kept (null-safe)."""
    r = right.select(key).distinct()
    return left.join(r, left[key].eqNullSafe(r[key]), "left_anti")


def latest_by_key(df: DataFrame, key: str, order: list[str], cols: list[str]) -> DataFrame:
    """The row of each key that is last in ``order`` (a later value replaces an earlier one).

    ``max_by`` over a struct is an ordinary aggregate, so it combines map-side.
    """
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(key).agg(picked.alias("_v")).select(key, *[F.col(f"_v.{c}").alias(c) for c in cols])


def arg_max_by_key(df: DataFrame, key: str, value: str, tie: str, cols: list[str]) -> DataFrame:
    """Per key, the row with the largest ``value``, ties going to the smallest ``tie``.

    ``bitwise_not`` reverses the order of the tie-breaker without overflow.
    """
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(F.col(value), F.bitwise_not(F.col(tie))))
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(key)
        .agg(picked.alias("_v"))
        .select(key, *[F.col(f"_v.{c}").alias(c) for c in cols if c != key])
    )


def session_starts(df: DataFrame, key: str, time_col: str, pause_minutes: int, out: str = "session_start") -> DataFrame:
    """Add the start of each row's session: its key's rows with no pause of more than ``pause_minutes`` between them.

    Rows are first split into runs within each hour of their key, so a busy key is spread over many
    tasks.  Only the runs, a few an hour at most, are then put in order for the whole key and joined up.
    """
    pause = F.expr(f"INTERVAL {pause_minutes} MINUTES")
    in_hour = Window.partitionBy(key, "_hour").orderBy(time_col)
    of_key = Window.partitionBy(key).orderBy("_run")

    def start(time: str, previous_end: Column, window) -> Column:
        starts = F.when(previous_end.isNull() | (F.col(time) > previous_end + pause), F.col(time))
        return F.last(starts, ignorenulls=True).over(window)

    rows = df.withColumn("_hour", F.date_trunc("hour", time_col)).withColumn("_previous", F.lag(time_col).over(in_hour))
    rows = rows.withColumn("_run", start(time_col, F.col("_previous"), in_hour)).drop("_hour", "_previous")
    runs = rows.groupBy(key, "_run").agg(F.max(time_col).alias("_end")).withColumn("_previous", F.lag("_end").over(of_key))
    return rows.join(runs.select(key, "_run", start("_run", F.col("_previous"), of_key).alias(out)), [key, "_run"]).drop("_run")


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join in which a null key matches a null key; the keys come once, from whichever side has the row.

    The sides share no column names but ``keys``.
    """
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    joined = left.join(renamed, [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys], how)
    return joined.withColumns({k: F.coalesce(k, f"_right_{k}") for k in keys}).drop(*[f"_right_{k}" for k in keys])


def global_positions(df: DataFrame, order: list[Column], partitions: int | None = None, name: str = "position") -> DataFrame:
    """A dense 1-based position for every row in a total order, without a single-task sort.

    Rows are range-partitioned and sorted within partitions; each row's index in
    its partition comes from ``monotonically_increasing_id``, partition sizes from
    a small aggregate and their running offsets from a window over one row per
    partition.  The sorted rows are checkpointed first so that both uses see the
    same layout, whatever the retries.  Without ``partitions`` the session's settings
    and adaptive execution choose their number from the data.
    """
    sorted_rows = (
        df.repartitionByRange(*([partitions] if partitions else []), *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", 33))
        .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
        .drop("_mid")
        .checkpoint()
    )
    sizes = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias("_off"),
    )
    return (
        sorted_rows.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_off") + F.col("_idx") + 1)
        .drop("_pid", "_idx", "_off")
    )
