"""Relational database tables as a source and a sink, through Spark's JDBC data source.

Writing: every partition opens one connection and inserts its rows in batches
inside one transaction, so a failed task leaves nothing behind and its retry
starts clean.  ``connections`` caps how many partitions write at once (Spark
coalesces, it does not shuffle).  Rewriting a table truncates it and keeps its
definition, so a rerun replaces the rows instead of adding to them.

Reading: the table is split into ``parts`` ranges of a numeric column, one query
and one task per range.  Spark's ranges are half-open and the first and last are
unbounded on their outer side (the first also takes nulls), so every row falls
into exactly one range, the smallest and largest keys included.  The bounds only
set the stride; they come from one ``MIN``/``MAX`` query run in the database.

Many databases reject NaN and infinite values in floating-point columns, so
``floats_as_text`` stores such columns as their exact decimal text (Spark's cast
spells every double so that it parses back to the same value, NaN and infinity
included) and ``read_ranges`` casts them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

BATCH_ROWS = 10_000


def _float_columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    connections: int | None = None,
    floats_as_text: bool = True,
) -> None:
    """Replace the rows of database table ``table`` with ``df``, one connection per partition."""
    out = df
    if floats_as_text:
        out = out.withColumns({c: F.col(c).cast("string") for c in _float_columns(df.schema)})
    writer = out.write.mode("overwrite").option("truncate", "true").option("batchsize", BATCH_ROWS)
    if connections:
        writer = writer.option("numPartitions", connections)
    writer.jdbc(url, table, properties=properties)


def _quoted(spark: SparkSession, url: str, column: str) -> str:
    """``column`` quoted the way Spark's dialect for ``url`` quoted it when it created the table."""
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(column)


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str]) -> tuple:
    """Smallest and largest value of ``column``, computed by the database in one query."""
    q = _quoted(spark, url, column)
    bounds = spark.read.jdbc(url, f"(SELECT MIN({q}) AS lo, MAX({q}) AS hi FROM {table}) bounds", properties=properties)
    row = bounds.first()
    return row[0], row[1]


def read_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    schema: StructType,
    properties: dict[str, str],
    parts: int | None = None,
) -> DataFrame:
    """Database table ``table`` read in parallel ranges of numeric ``column``, typed as ``schema``.

    ``schema`` is the table's Spark schema as written; floating-point columns that
    were stored as text are cast back to it.
    """
    parts = parts or spark.sparkContext.defaultParallelism
    lo, hi = key_bounds(spark, url, table, column, properties)
    reader = spark.read.option("preferTimestampNTZ", "true").option("fetchsize", BATCH_ROWS)
    if lo is None:
        raw = reader.jdbc(url, table, properties=properties)
    else:
        raw = reader.jdbc(url, table, column=column, lowerBound=lo, upperBound=max(hi, lo + 1),
                          numPartitions=parts, properties=properties)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


SETTING_PREFIX = "spark.logsift.jdbc."


def database(spark: SparkSession) -> tuple[str, dict[str, str]]:
    """JDBC URL and connection properties of the database the session names.

    ``spark.logsift.jdbc.url`` names it, with ``.driver``, ``.user`` and
    ``.password`` beside it; it must be reachable from every executor.
    """
    url = spark.conf.get(SETTING_PREFIX + "url", None)
    if not url:
        raise RuntimeError(f"set {SETTING_PREFIX}url to a database reachable by the executors")
    props = {}
    for key in ("driver", "user", "password"):
        value = spark.conf.get(SETTING_PREFIX + key, None)
        if value:
            props[key] = value
    return url, props
