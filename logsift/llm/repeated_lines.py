"""Removing lines that many documents share, such as menus, notices and footers, but for one copy.

Lines are exploded from their documents and compared by a hash of their normalised text.  Hashes that
enough documents hold lead back to the places of their lines; only these places return to the documents,
where the lines between them are put together again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.sources.sinks import publish

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPACE = " \t\n\v\f\r"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def lines_of(text: str) -> Column:
    return F.split(text, "\n", -1)


def shared_line_places(spark: SparkSession, texts: DataFrame, least_chars: int, least_docs: int) -> DataFrame:
    """Places (from 0, ascending) of the lines to remove from ``texts`` (doc_id, version, text), by document."""
    exploded = texts.where("doc_id IS NOT NULL").select("doc_id", "version", F.posexplode(lines_of("text")).alias("place", "line"))
    trimmed = exploded.withColumn("line", F.btrim("line", F.lit(SPACE))).where(F.char_length("line") >= least_chars)
    key = F.unhex(F.md5(F.translate("line", UPPER, LOWER).cast("binary"))).alias("key")
    lines = publish(spark, trimmed.select("doc_id", "version", "place", key), "repeated-lines-keys")
    held = lines.groupBy("key").agg(F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("keeper"))
    shared = publish(spark, held.where(F.col("docs") >= least_docs).select("key", "keeper"), "repeated-lines-shared")
    removed = lines.join(shared, "key").where("doc_id <> keeper")
    return removed.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("place")).alias("places"))


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, least_chars: int = 40, least_docs: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove lines of at least ``least_chars`` characters that at least ``least_docs`` documents hold.

    Lines are equal if they are so without white space at their ends and with ASCII letters lower-cased.
    The document with the largest id keeps all its copies.  Returns (doc_id, text, n_lines, n_dropped):
    what is left of the text, its lines before and the number removed.  A null text counts as empty, which
    is one empty line.  Rows with the same id are one document when documents are counted, and each is
    returned; a row without an id keeps its text and is not counted.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("version", F.xxhash64("text"))
    removed = shared_line_places(spark, texts, least_chars, least_docs)
    # What lies between two removed lines stays; the last stretch is open-ended.
    stretches = F.arrays_zip(F.concat(F.array(F.lit(-1)), "places").alias("after"), F.concat("places", F.array(F.lit(None).cast("int"))).alias("before"))
    removed = removed.select("doc_id", "version", F.size("places").cast("bigint").alias("n_dropped"), stretches.alias("stretches"))

    def rest(lines: Column) -> Column:
        piece = lambda s: F.slice(lines, s["after"] + 2, F.coalesce(s["before"], F.size(lines)) - s["after"] - 1)
        return F.array_join(F.flatten(F.transform("stretches", piece)), "\n")

    return texts.join(removed, ["doc_id", "version"], "left").select(
        "doc_id", F.when(F.col("stretches").isNull(), F.col("text")).otherwise(bound(lines_of("text"), rest)).alias("text"),
        F.size(lines_of("text")).cast("bigint").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped"),
    )
