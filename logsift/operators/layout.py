"""Table layout: how rows are spread over partitions and output files.

The shuffle itself is Spark's; these helpers choose the partitioning and report
what it produced (rows per partition or file), so skew is visible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def by_rule(df: DataFrame, partitions: int, rule: Column) -> DataFrame:
    """Partition rows by an explicit rule: ``rule`` evaluates to the target partition id."""
    return df.repartitionById(partitions, rule.cast("int"))


def rows_per_partition(df: DataFrame, spark: SparkSession, partitions: int) -> DataFrame:
    """``partition, rows`` for partitions ``0..partitions-1``, empty ones as 0."""
    counts = df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))
    ids = spark.range(partitions).select(F.col("id").cast("int").alias("partition"))
    return ids.join(counts, "partition", "left").select("partition", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def file_rows(df: DataFrame) -> DataFrame:
    """Rows per data file of a table read from files."""
    return df.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"))


def file_summary(spark: SparkSession, path: str, schema) -> DataFrame:
    """One row: ``files, rows, min_file_rows, max_file_rows`` of the table at ``path``."""
    per_file = file_rows(spark.read.schema(schema).parquet(path))
    return per_file.agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.min("rows").alias("min_file_rows"),
        F.max("rows").alias("max_file_rows"),
    )
