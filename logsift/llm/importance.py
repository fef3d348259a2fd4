"""Choosing the documents that look most like a target set, by hashed n-gram importance weights.

A text's words are joined by single spaces, so that an overlapped search with word boundaries on both
sides finds every run of words as one span.  The CRC-32 of a span names its bucket.  Buckets that are
more frequent in the target than in the corpus speak for a document, others against it.  Random Gumbel
noise on the weights makes the highest scores a draw without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.licenses import WORDS
from logsift.llm.texts import map_texts
from logsift.operators.keyed import global_positions
from logsift.sources.sinks import publish


def hashed_runs(docs: DataFrame, carried: dict[str, str], text_col: str, longest: int, buckets: int) -> DataFrame:
    """(carried columns, n_words, buckets BINARY): the bucket of every run of 1 to ``longest`` words, in 32 bits each."""
    patterns = [regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % more) for more in range(longest)]
    span = itemgetter(0)

    def each(texts: list[bytes]) -> tuple:
        counts, found = [], []
        for text in texts:
            words = text.translate(WORDS).split()
            joined = b" ".join(words)
            codes = [np.fromiter(map(crc32, map(span, p.finditer(joined, overlapped=True))), np.uint32) for p in patterns]
            counts.append(len(words))
            found.append((np.concatenate(codes) % buckets).astype("<u4").tobytes())
        return counts, found

    return map_texts(docs, carried, text_col, "n_words BIGINT, buckets BINARY", each)


def bucket_counts(runs: DataFrame, buckets: int) -> np.ndarray:
    """Features in each bucket; tasks add up their own first, so ``buckets`` rows at most come from each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for codes in batch.column(0):
                total += np.bincount(np.frombuffer(codes.as_buffer(), "<u4"), minlength=buckets)
        used = total.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    summed = runs.select("buckets").mapInArrow(count, "bucket BIGINT, n BIGINT").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in summed.collect():  # ``buckets`` rows at most
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    size = len(corpus)
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size)))).astype(np.int64)


def weighted(runs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Replace the buckets of ``runs`` by their number and the sum of their gains."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [np.frombuffer(c.as_buffer(), "<u4") for c in batch.column(2)]
            sums = pa.array([int(gains[c].sum()) for c in codes], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([len(c) for c in codes], pa.int64()), sums], names=["doc_id", "n_words", "n_features", "weight"]
            )

    kind = runs.schema["doc_id"].dataType.simpleString()
    return runs.select("doc_id", "n_words", "buckets").mapInArrow(add, f"doc_id {kind}, n_words BIGINT, n_features BIGINT, weight BIGINT")


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise, rounded down, from the first 32 bits of a hash of ``seed`` and ``key``."""
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    h = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("bigint")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))


def importance_sample(
    spark: SparkSession, docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, percent: int = 10,
    least_words: int = 20, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` words or more, most like the texts of ``target``.

    Both tables have their texts in ``text_col``.  Returns every row as (doc_id, n_features, weight, score,
    rank), with ``rank`` from 1 for the rows drawn, by descending score and then ascending id, and null for
    the others.  Null and empty texts have no features and weight 0.  Rows without an id have no score and
    are never drawn; repeated rows have equal scores and count one by one.  An empty target or corpus only
    changes the weights.  Other columns are ignored.
    """
    runs = publish(spark, hashed_runs(docs, {"doc_id": id_col}, text_col, longest, buckets), "importance-features")
    wanted = hashed_runs(target, {}, text_col, longest, buckets)
    gains = bucket_gains(bucket_counts(runs, buckets), bucket_counts(wanted, buckets))
    scored = weighted(runs, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    scored = publish(spark, scored.withColumn("open", (F.col("n_words") >= least_words) & F.col("score").isNotNull()), "importance-scores")
    drawn = scored.where("open").count() * percent // 100
    ranked = global_positions(scored, [F.desc("open"), F.desc("score"), F.asc("doc_id")], name="rank")
    return ranked.select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    )
