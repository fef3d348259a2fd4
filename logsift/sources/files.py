"""File formats: text lines, whole files, JSON lines, CSV, sequence files, Parquet.

Readers take declared schemas; writers replace earlier output (``overwrite``), so
a rerun of a job never doubles its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, drop_return: bool = False) -> DataFrame:
    """Lines of the text files under ``path``, split at ``\\n`` only; ``drop_return`` removes one final ``\\r``."""
    lines = spark.read.option("lineSep", "\n").text(path)
    line = F.regexp_replace("value", r"\r\z", "") if drop_return else F.col("value")
    return lines.select(line.alias("line"))


def write_lines(lines: DataFrame, col: str, path: str, files: int) -> None:
    """Write one line per row into exactly ``files`` text files, replacing earlier output."""
    lines.select(F.col(col).alias("value")).repartition(files).write.mode("overwrite").option("lineSep", "\n").text(path)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: ``path, content``."""
    whole = spark.read.text(path, wholetext=True)
    return whole.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))


def count_tokens(lines: DataFrame, col: str, tokens: Column, name: str) -> DataFrame:
    """Occurrences of every token over all lines (partial-then-final count)."""
    return lines.select(F.explode(tokens).alias(name)).groupBy(name).agg(F.count(F.lit(1)).alias("count"))


def space_words(line: Column) -> Column:
    """Split on every single space, keeping empty pieces (leading, repeated, trailing)."""
    return F.split(line, " ", -1)


def tab_fields(line: Column) -> Column:
    """Split on tabs, dropping trailing empty fields; an empty or all-tab line is one empty field."""
    return F.split(F.regexp_replace(line, r"\t+\z", ""), "\t", -1)


#: Text in CSV files: a backslash and the two line-end signs are written as a backslash and a letter, so
#: every row stays one line and ``\\N`` can only mean null.
CSV_ESCAPES = (("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r"))
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _texts(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Replace literal strings in every text column, one pair after the other."""
    out = {}
    for name, kind in df.dtypes:
        if kind == "string":
            out[name] = F.col(name)
            for old, new in pairs:
                out[name] = F.replace(out[name], F.lit(old), F.lit(new))
    return df.withColumns(out) if out else df


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header that ``read_csv`` reads back unchanged: nulls, empty text, outer spaces and line ends included."""
    _texts(df, list(CSV_ESCAPES)).write.mode("overwrite").options(**CSV_OPTIONS, emptyValue='""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    rows = spark.read.schema(schema).options(**CSV_OPTIONS, emptyValue="", mode="FAILFAST").csv(path)
    return _texts(rows, [(new, old) for old, new in reversed(CSV_ESCAPES)])


def write_sequence_file(pairs: DataFrame, key: str, value: str, path: str) -> None:
    """Save ``(text, int)`` pairs as a Hadoop sequence file (Text keys, IntWritable values)."""
    pairs.select(key, value).rdd.map(lambda r: (r[0], int(r[1]))).saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    rdd = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.IntWritable")
    return spark.createDataFrame(rdd, "key string, value int")


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
