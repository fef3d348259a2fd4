"""Publishing results as tables under the shared work folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from logsift.session import work_path


def publish(spark: SparkSession, df: DataFrame, name: str, files: int | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet snapshot and return the snapshot as read back.

    Every call writes to a fresh path, so readers of an earlier snapshot are never
    disturbed and a rerun cannot append to a previous run's output.
    """
    path = work_path(spark, name)
    out = df.coalesce(files) if files else df
    out.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_or_create(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, creating it empty with ``schema`` when it does not exist yet."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return spark.read.schema(schema).parquet(path)


def file_name(path: str) -> str:
    return os.path.basename(path.rstrip("/"))
