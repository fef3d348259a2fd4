"""Structured Streaming jobs: sinks, routing, unions, enrichment, windows and keyed stores.

Every job writes through a checkpoint, so a stopped query restarts where it left
off without losing or repeating rows.  File sinks are exactly-once by their
commit log; ``foreachBatch`` outputs are written to a folder named by the batch
id in overwrite mode, so replaying a batch after a failure rewrites the same
folder instead of adding to it.

Stateful aggregations use event time with a watermark: a row later than the
allowed lateness may be dropped, every other row counts.  They run in update
mode and add each batch's changed groups to a keyed table, so windows still open
when the input ends are reported too.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"
#: Parts of a stateful query's state, where the cluster is too small to need more.
STATE_PARTS = 24


def run_available(writer) -> None:
    """Start a stream writer that processes everything available now, and wait for it."""
    _finish(writer.trigger(availableNow=True).start())


def run_stateful(spark: SparkSession, writer) -> None:
    """``run_available`` for a query that keeps state, with no more parts of state than the cores can use.

    Every micro-batch commits files for each part, however little is in it, so the shuffle partitions that
    suit a large table would make a stream spend its time on them.  A restarted query keeps the number of
    parts that its checkpoint has.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(int(before), max(STATE_PARTS, 2 * spark.sparkContext.defaultParallelism)))
    try:
        query = writer.trigger(availableNow=True).start()  # the query takes a copy of the settings
    finally:
        spark.conf.set(setting, before)
    _finish(query)


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def file_sink(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None, fmt: str = "parquet"):
    """An exactly-once append file sink."""
    writer = df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def batch_folder_sink(df: DataFrame, path: str, checkpoint: str, transform=None, output_mode: str = "update"):
    """``foreachBatch`` sink writing each micro-batch to ``path/batch_id=N`` (idempotent per batch)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(os.path.join(path, f"{BATCH_COL}={batch_id}"))

    return df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode(output_mode)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batch folders written by ``batch_folder_sink``, with their batch id."""
    return spark.read.schema(f"{schema}, {BATCH_COL} bigint").parquet(path)


def latest_per_key(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row of each key that is last in ``order``."""
    cols = [c for c in rows.columns if c not in keys]
    picked = F.max_by(F.struct(*cols), F.struct(*order)).alias("_v")
    return rows.groupBy(*keys).agg(picked).select(*keys, "_v.*").select(*rows.columns)


def _folders(spark: SparkSession, path: str, kind: str) -> dict[str, dict[int, str]]:
    """Folders of one kind in a keyed table: for each part, those of the batches that wrote it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(path, kind, f"{BATCH_COL}=*", "part=*"))
    folders: dict[str, dict[int, str]] = {}
    for status in found.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(found) or []:
        folder = status.getPath()
        batch = int(folder.getParent().getName().split("=")[1])
        folders.setdefault(folder.getName().split("=", 1)[1], {})[batch] = folder.toString()
    return folders


def _versions(spark: SparkSession, path: str, until: int | None = None) -> dict[str, tuple[str | None, list[str], list[str]]]:
    """For each part of a keyed table: its newest merged folder, the changes since, and folders that these replace.

    With ``until``, as it was before that batch merged anything.
    """
    merged, out = _folders(spark, path, "merged"), {}
    for part, changes in _folders(spark, path, "changes").items():
        whole = {b: f for b, f in merged.get(part, {}).items() if until is None or b < until}
        newest = max(whole, default=-1)
        since = [f for b, f in changes.items() if b > newest and (until is None or b <= until)]
        replaced = [f for b, f in [*whole.items(), *changes.items()] if b < newest or (b == newest and f != whole[b])]
        out[part] = whole.get(newest), since, replaced
    return out


def upsert_sink(
    df: DataFrame, path: str, checkpoint: str, keys: list[str], order: list[str], part: Column, output_mode: str = "update", merge_at: int = 8
):
    """``foreachBatch`` sink that keeps a table with one row per key: the last one in ``order``.

    ``part`` divides the keys into parts, such as days.  A batch writes its own rows only, and
    ``read_upserted`` picks the last one of each key.  Once a part has ``merge_at`` batches of changes that
    together are at least a quarter of its merged rows, the batch merges it, so a row is rewritten a few
    times however long the stream runs.  A replayed batch replaces its folders and starts from what was
    there before it.  Folders that a merge has replaced are removed by a later batch if this run wrote them.
    ``order`` may name ``updated_in``, the batch that a row came with.
    """
    written: set[str] = set()

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = spark._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        at = lambda folder: spark._jvm.org.apache.hadoop.fs.Path(folder)
        size = lambda folders: sum(files.getContentSummary(at(f)).getLength() for f in folders)

        def store(rows: DataFrame, kind: str) -> None:
            folder = os.path.join(path, kind, f"{BATCH_COL}={batch_id}")
            rows.withColumn("part", part.cast("string")).hint("rebalance", F.col("part")).write.mode("overwrite").partitionBy("part").parquet(folder)
            written.add(f"/{kind}/{BATCH_COL}={batch_id}/")

        rows = latest_per_key(batch.withColumn("updated_in", F.lit(batch_id)), keys, order)
        store(rows, "changes")
        due = []
        for whole, changes, replaced in _versions(spark, path, until=batch_id).values():
            for folder in replaced:
                if any(own in folder for own in written):
                    files.delete(at(folder), True)
            before = [whole] if whole else []
            if len(changes) >= merge_at and 4 * size(changes) >= size(before):
                due += before + changes
        if due:
            store(latest_per_key(spark.read.schema(rows.schema).parquet(*due), keys, order), "merged")

    return df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode(output_mode)


def read_upserted(spark: SparkSession, path: str, schema: str, keys: list[str], order: list[str]) -> DataFrame:
    """The table that ``upsert_sink`` keeps at ``path``: the last row of every key."""
    folders = [f for whole, changes, _ in _versions(spark, path).values() for f in [*([whole] if whole else []), *changes]]
    if not folders:
        return spark.createDataFrame([], schema)
    rows = latest_per_key(spark.read.schema(f"{schema}, updated_in int").parquet(*folders), keys, order)
    return rows.drop("updated_in")


def event_ts(col: str) -> Column:
    """Event time as a session timestamp, the type watermarks and windows work on."""
    return F.col(col).cast("timestamp")


def window_rows(events: DataFrame, time_col: str, length: str, slide: str, cols: list[str]) -> DataFrame:
    """Each row once per sliding window containing it (``start <= t < end``)."""
    w = F.window(event_ts(time_col), length, slide)
    return events.select(
        w.start.cast("timestamp_ntz").alias("window_start"), w.end.cast("timestamp_ntz").alias("window_end"), *cols
    )


def windowed_aggregate(
    events: DataFrame,
    time_col: str,
    length: str,
    slide: str | None,
    lateness: str,
    keys: list[str],
    aggs: list[Column],
) -> DataFrame:
    """Aggregates per event-time window (and keys), with a watermark of ``lateness``."""
    ts = event_ts(time_col).alias("_ts")
    watermarked = events.select("*", ts).withWatermark("_ts", lateness)
    w = F.window("_ts", length, slide) if slide else F.window("_ts", length)
    grouped = watermarked.groupBy(w.alias("_w"), *keys).agg(*aggs)
    return grouped.select(F.col("_w.start").cast("timestamp_ntz").alias("window_start"), *keys, *[a for a in grouped.columns if a not in ("_w", *keys)])


def once_each(events: DataFrame, key: str, time_col: str, lateness: str) -> DataFrame:
    """The first arrival of each ``key``, with the watermarked time ``event_ts``.

    Keys are forgotten once the watermark has passed their time; repetitions that arrive later still are
    too late to be taken in.
    """
    timed = events.withColumn("event_ts", event_ts(time_col)).withWatermark("event_ts", lateness)
    return timed.dropDuplicates([key, "event_ts"])


def open_state(spark: SparkSession, checkpoint: str, operator: str) -> DataFrame:
    """What a stateful operator of a stopped query still holds: (key, value, partition_id)."""
    operators = spark.read.format("state-metadata").load(checkpoint).where(F.col("operatorName") == operator)
    return spark.read.format("statestore").option("operatorId", operators.first().operatorId).load(checkpoint)
