"""Jobs built on user functions: column UDFs, SQL functions, combiners, partitions, UDTFs, pipes."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.operators import udfs
from logsift.session import work_path
from logsift.sources.tables import read_table


def udf_upper_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles with an upper-cased copy of last_name from a vectorised user function."""
    profiles = read_table(spark, data_dir, "profiles")
    return profiles.select("doc_id", "last_name", udfs.upper_text("last_name").alias("upper_last_name"))


def udf_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same upper-casing through a SQL function registered as to_upper_text, over a view."""
    read_table(spark, data_dir, "profiles").createOrReplaceTempView("profiles")
    udfs.register_upper(spark, "to_upper_text")
    return spark.sql("SELECT doc_id, to_upper_text(first_name) AS upper_first_name FROM profiles")


# The combiner for a mean: state (sum, count) of the non-null values.
def _create(v):
    return (int(v), 1) if v is not None else (None, 0)


def _merge_value(c, v):
    if v is None:
        return c
    return ((c[0] or 0) + int(v), c[1] + 1)


def _merge_combiners(a, b):
    total = None if a[0] is None and b[0] is None else (a[0] or 0) + (b[0] or 0)
    return (total, a[1] + b[1])


def _finish(key, c):
    total, n = c
    return {"src_file": key, "n": int(n), "total": None if n == 0 else int(total),
            "mean": None if n == 0 else total / n}


def custom_combiner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean byte count per source file through a user-supplied (sum, count) combiner."""
    records = read_table(spark, data_dir, "log_records")
    return udfs.combine_by_key(
        records, "src_file", "clf_b2", _create, _merge_value, _merge_combiners, _finish,
        combiner_schema="total bigint, n bigint",
        result_schema="src_file string, n bigint, total bigint, mean double",
    )


def _trade_filter():
    channel = "trade"

    def fn(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pc.equal(batch["channel"], channel)).select(["log_id", "role_id", "chat_msg"])

    return fn


def map_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat messages of the trade channel, filtered by a per-partition function set up once per partition."""
    chat = read_table(spark, data_dir, "chat_log").select("log_id", "role_id", "chat_msg", "channel")
    return udfs.map_partitions(chat, _trade_filter, "log_id bigint, role_id bigint, chat_msg double")


MAP_PARTITIONS_SQL = "SELECT log_id, role_id, chat_msg FROM chat_log WHERE channel = 'trade'"


def udtf_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per interest of each profile, with its position, from a user table function."""
    read_table(spark, data_dir, "profiles").createOrReplaceTempView("profiles")
    spark.udtf.register("expand_list", udfs.ExpandList)
    return spark.sql(
        "SELECT p.doc_id, t.pos, t.interest FROM profiles p, LATERAL expand_list(p.interests) t"
    )


UDTF_EXPAND_SQL = """
SELECT doc_id, CAST(pos AS INTEGER) AS pos, interest FROM (
  SELECT doc_id, unnest(interests) AS interest, unnest(range(len(interests))) AS pos FROM profiles WHERE interests IS NOT NULL)
"""


def pipe_command(spark: SparkSession, data_dir: str) -> DataFrame:
    """First names streamed through ``tr a-z A-Z`` per partition; output lines counted."""
    names = read_table(spark, data_dir, "profiles").select("first_name")
    out = udfs.pipe_lines(names, "first_name", ["tr", "a-z", "A-Z"], env={"LC_ALL": "C"})
    return out.groupBy("line").agg(F.count(F.lit(1)).alias("copies"))


def foreach_partition_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post_id, name) exported with one writer per partition, then read back from the files."""
    posts = read_table(spark, data_dir, "posts").select("post_id", "name")
    folder = work_path(spark, "posts_export")
    udfs.export_partitions(posts, folder)
    return spark.read.schema("post_id bigint, name string").json(folder)


FOREACH_PARTITION_EXPORT_SQL = "SELECT post_id, name FROM posts"
