"""Mixing sources to target weights by temperature, realised as block permutations.

Each source's share of all tokens is raised to an exponent between 0 (all sources alike) and 1 (as they
are).  The smallest exponent that keeps the mix's entropy and the repetition of small sources within
their limits is found by bisection.  The token budget is then dealt out: a source gives whole passes over
its documents, and for the last part of a pass the documents of randomly permuted blocks until its tokens
are spent.  All decisions are per-source numbers; no documents are gathered or compared.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logsift.operators.keyed import broadcast_if_small
from logsift.sources.sinks import publish

#: Blocks of a source that are permuted as wholes; a block is cut by smaller blocks of itself, twice.
BLOCKS, LEVELS = 1024, 3


@dataclass(frozen=True)
class Target:
    """``entropy``: how far to go from the sources' own entropy (0) to that of equal weights (1), at most.
    ``repeats``: how often the most repeated source may be seen for each time the least repeated one is.
    ``budget``: tokens to deal out; None for the smallest budget that uses every document at least once."""

    entropy: float = 0.9
    repeats: float = 2.0
    budget: int | None = None
    seed: int = 1


def mixing_exponent(sizes: DataFrame, target: Target) -> float:
    """The smallest exponent in [0, 1] whose mix is within the target; each pass over ``sizes`` halves five times."""
    total, count, least, most = sizes.agg(F.sum("tokens"), F.count("*"), F.min("tokens"), F.max("tokens")).first()
    if not count or least == most:
        return 1.0
    share = F.col("tokens") / total

    def entropies(exponents: list[float]) -> list[float]:
        sums = sizes.agg(*(f for a in exponents for f in (F.sum(F.pow(share, F.lit(a))), F.sum(F.pow(share, F.lit(a)) * F.ln(share))))).first()
        return [float(math.log(sums[2 * i]) - a * sums[2 * i + 1] / sums[2 * i]) for i, a in enumerate(exponents)]

    even, own = entropies([0.0, 1.0])
    highest = own + target.entropy * (even - own)
    low, high = 0.0, 1.0
    while high - low > 1e-9:
        inner = [low + (high - low) * i / 32 for i in range(1, 32)]
        fits = [h <= highest and (most / least) ** (1 - a) <= target.repeats for a, h in zip(inner, entropies(inner))]
        first = fits.index(True) if True in fits else 31
        low, high = (inner[first - 1] if first else low), (inner[first] if first < 31 else high)
    return high




def order_key(epoch: Column) -> Column:
    """Place of a document in a pass over its source, below 2^60: the permuted place of its block, then a hash.

    Needs columns ``source``, ``mark`` (the document's hash) and ``seed``.
    """
    odd = 2 * F.pmod(F.xxhash64("seed", "source", epoch, F.lit(1)), F.lit(BLOCKS // 2)) + 1
    shift = F.pmod(F.xxhash64("seed", "source", epoch, F.lit(2)), F.lit(BLOCKS))
    block = F.pmod("mark", F.lit(BLOCKS))
    place = F.pmod(odd * block + shift, F.lit(BLOCKS))
    return F.shiftleft(place, 50) + F.shiftrightunsigned(F.xxhash64("mark", epoch), 14)


def source_plan(spark: SparkSession, marked: DataFrame, target: Target) -> DataFrame:
    """Per source: ``weight``, ``passes`` (whole ones) and ``cut`` (the order key below which the next pass goes on).

    ``marked`` holds (source, mark, tokens) of every document.  The cut is found digit by digit: tokens are
    summed by source and block, then within the block where the budget runs out, and so on.  The budget is
    met to within the documents of one smallest block.
    """
    sizes = publish(spark, marked.groupBy("source").agg(F.sum("tokens").alias("tokens")), "mixing-sizes")
    exponent = mixing_exponent(sizes, target)
    raised = F.pow(F.col("tokens").cast("double"), F.lit(exponent))
    norm, per_token, total = sizes.agg(F.sum(raised), F.min(raised / F.col("tokens")), F.sum("tokens")).first()
    budget = target.budget if target.budget is not None else (norm / per_token if norm else 0)
    seen = raised / F.lit(norm or 1.0) * F.lit(float(budget)) / F.col("tokens")
    seen = F.round(seen, 9)
    plan = sizes.select(
        "source", F.lit(target.seed).alias("seed"), (raised / F.lit(norm or 1.0)).alias("weight"), seen.alias("seen"), F.floor(seen).alias("passes"),
        F.round((seen - F.floor(seen)) * F.col("tokens")).cast("long").alias("left"), F.lit(0).cast("long").alias("cut"),
    )
    plan = publish(spark, plan, "mixing-plan")
    for level in range(LEVELS):
        shift = 50 - 10 * level
        near = marked.join(broadcast_if_small(plan), marked["source"].eqNullSafe(plan["source"])).drop(plan["source"]).where("left > 0")
        near = near.withColumn("digits", F.shiftrightunsigned(order_key(F.col("passes")), shift))
        near = near.where(F.shiftrightunsigned("digits", 10) == F.col("cut")) if level else near
        blocks = near.groupBy("source", "digits", "left").agg(F.sum("tokens").alias("tokens"))
        upto = F.sum("tokens").over(Window.partitionBy("source").orderBy("digits"))
        found = blocks.withColumn("upto", upto).where("upto >= left AND upto - tokens < left")
        found = found.select(F.col("source").alias("at"), "digits", (F.col("left") - F.col("upto") + F.col("tokens")).alias("rest"))
        plan = publish(
            spark,
            plan.join(found, plan["source"].eqNullSafe(found["at"]), "left").select(
                "source", "seed", "weight", "seen", "passes", F.coalesce("rest", F.lit(0)).alias("left"),
                F.coalesce("digits", F.lit(0)).alias("cut"),
            ),
            "mixing-plan",
        )
    last = 50 - 10 * (LEVELS - 1)
    return plan.select("source", "seed", "weight", "seen", "passes", F.when(F.col("left") > 0, F.shiftleft(F.col("cut") + 1, last)).otherwise(0).alias("cut"))


def marked_documents(docs: DataFrame, id_col: str, source_col: str, text_col: str) -> DataFrame:
    """(doc_id, source, mark, tokens): tokens are the words and one end; the mark is a hash of id and text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.size(F.split(F.btrim(text, F.lit(" \t\n\x0b\f\r")), "[ \t-\r]+"))
    return docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), F.xxhash64(id_col, text_col).alias("mark"), (words + 1).cast("long").alias("tokens")
    )


def dealt(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Each document once per pass that includes it, with ``epoch`` and ``position``; needs ``source`` and ``mark``."""
    plan = broadcast_if_small(plan.withColumnRenamed("source", "planned"))
    joined = docs.join(plan, docs["source"].eqNullSafe(plan["planned"]))
    taken = F.col("passes") + F.when(order_key(F.col("passes")) < F.col("cut"), 1).otherwise(0)
    spread = joined.withColumn("epoch", F.explode(F.when(taken > 0, F.sequence(F.lit(0).cast("long"), taken - 1))))
    return spread.withColumn("position", (F.col("epoch") + order_key(F.col("epoch")) / F.lit(2.0**60)) / F.col("seen"))


def mixed_documents(
    spark: SparkSession, docs: DataFrame, target: Target = Target(), id_col: str = "doc_id", source_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """The training order of a mix of all sources.

    Returns (doc_id, source, n_tokens, weight, epoch, position), one row per document and pass: ordering by
    ``position`` interleaves the sources in proportion to their weights.  Null sources form one source, a
    null text counts as empty, and rows equal in id and text are dealt together; an empty table gives no rows.
    """
    marked = publish(spark, marked_documents(docs, id_col, source_col, text_col), "mixing-documents")
    plan = source_plan(spark, marked, target)
    return dealt(marked, plan).select("doc_id", "source", F.col("tokens").alias("n_tokens"), "weight", "epoch", "position")


def mix_rows(
    spark: SparkSession, docs: DataFrame, target: Target = Target(), id_col: str = "doc_id", source_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """The input rows and columns, each row as often as the mix uses it."""
    marked = publish(spark, marked_documents(docs, id_col, source_col, text_col).drop("doc_id"), "mixing-documents")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col(source_col).alias("source"), F.xxhash64(id_col, text_col).alias("mark"))
    return dealt(rows, source_plan(spark, marked, target)).select("doc.*")
