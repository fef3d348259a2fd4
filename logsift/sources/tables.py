"""Declared schemas of the input tables and a loader that applies them.

Reading with a declared schema (rather than trusting whatever the files say)
makes a job fail fast on a changed upstream layout and lets Parquet prune
columns and push filters to the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from logsift.session import prepare

SCHEMAS = {
    "log_records": (
        "doc_id BIGINT, src_file STRING, clf_id BIGINT, clf_utc_ms BIGINT, clf_ts_s BIGINT, "
        "clf_b1 BIGINT, clf_b2 BIGINT, message STRING, ingested_at TIMESTAMP_NTZ"
    ),
    "log_sources": "src_file STRING, category STRING, host STRING, team STRING, retention_days INT",
    "access_log": "line_id BIGINT, file_path STRING, line STRING",
    "profiles": (
        "doc_id STRING, first_name STRING, last_name STRING, age INT, about STRING, "
        "interests ARRAY<STRING>, src_file STRING"
    ),
    "profile_changes": (
        "change_id BIGINT, doc_id STRING, op STRING, version BIGINT, changed_at TIMESTAMP_NTZ, "
        "body STRING, set_fields ARRAY<STRING>"
    ),
    "posts": "post_id BIGINT, name STRING, author STRING, post_date DATE, contents STRING",
    "status_lines": "line_id BIGINT, value STRING",
    "chat_log": (
        "log_id BIGINT, role_id BIGINT, server BIGINT, chat_msg DOUBLE, channel STRING, "
        "sent_at TIMESTAMP_NTZ"
    ),
    "behaviour_messages": (
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
        "timestamp TIMESTAMP_NTZ, timestampType INT"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    prepare(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
