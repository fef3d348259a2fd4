"""Sampling and random splits.

``fraction`` sampling is Spark's Bernoulli sampler: each row is kept
independently, and the same seed on the same input layout gives the same rows.
The exact-size sample draws its uniform keys the same way, so a retried task
(which rereads the same file split in the same order) draws the same keys.
The split is driven by a hash of ``(seed, key)``, so it is repeatable whatever
the partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.operators.keyed import global_positions

# Largest sample taken as a top-k: each task keeps at most this many candidates
# and one task merges them.  Larger samples use a distributed sort instead.
TOP_K_MAX_ROWS = 100_000


def uniform(seed: int, *cols: Column | str) -> Column:
    """A value in ``[0, 1)`` from a 64-bit hash of the seed and the given columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)


def fraction(df: DataFrame, p: float, seed: int) -> DataFrame:
    return df.sample(withReplacement=False, fraction=p, seed=seed)


def exact(df: DataFrame, n: int, seed: int, partitions: int = 200) -> DataFrame:
    """Exactly ``n`` rows (all if fewer), uniformly without replacement.

    Each row gets an independent uniform key and the ``n`` smallest keys win.  Up
    to ``TOP_K_MAX_ROWS`` this is a top-k (each task keeps at most ``n``
    candidates); above it the keyed rows are range-sorted across ``partitions``
    tasks and numbered, so no task holds more than its own range.
    """
    keyed = df.withColumn("_u", F.rand(seed))
    if n <= TOP_K_MAX_ROWS:
        return keyed.orderBy("_u").limit(n).drop("_u")
    numbered = global_positions(keyed, [F.col("_u")], partitions, name="_pos")
    return numbered.filter(F.col("_pos") <= n).drop("_u", "_pos")


def bootstrap_means(df: DataFrame, value: str, samples: int, seed: int) -> DataFrame:
    """Means of ``samples`` samples of the non-null values, each drawn with replacement and as large as the input.

    A row appears in a sample as often as a Poisson variable of mean one says, which needs no knowledge of
    the other rows: one read of the table serves all samples, and each task sends on one sum per sample.
    A retried task rereads the same split and draws the same numbers.
    """

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        rows, total = np.zeros(samples, np.int64), np.zeros(samples)
        for batch in batches:
            for start in range(0, len(batch), 10_000):
                values = batch["value"].to_numpy(np.float64)[start : start + 10_000]
                times = rng.poisson(1.0, (samples, len(values)))
                rows += times.sum(axis=1)
                total += times @ values
        yield pd.DataFrame({"sample": np.arange(samples), "rows": rows, "total": total})

    values = df.select(F.col(value).cast("double").alias("value")).filter("value IS NOT NULL")
    parts = values.mapInPandas(draw, "sample int, rows bigint, total double")
    return parts.groupBy("sample").agg((F.sum("total") / F.nullif(F.sum("rows"), F.lit(0))).alias("mean"))


def split_parts(df: DataFrame, weights: list[float], seed: int, key: str, name: str = "part") -> DataFrame:
    """Assign every row to exactly one part with probabilities proportional to ``weights``."""
    total = float(sum(weights))
    u = uniform(seed, key)
    edges, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        edges.append(acc)
    part = F.lit(len(weights) - 1)
    for i in reversed(range(len(edges))):
        part = F.when(u < edges[i], F.lit(i)).otherwise(part)
    return df.withColumn(name, part.cast("int"))
