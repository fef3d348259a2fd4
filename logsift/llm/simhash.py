"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A fingerprint has one bit per bit position of its shingles' 64-bit hashes: 1 if the bit is set in
more than half of them.  Texts that share most shingles get fingerprints that differ in few bits.

Fingerprints within ``radius`` bits are found without comparing all pairs: each of
2^(radius+1) - 1 masks keeps about half of the bits, and the masks are built so that any set of
``radius`` bits is left out by at least one of them.  Two fingerprints within the radius therefore
agree on all bits of some mask and meet in that mask's table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.components import connected_components
from logsift.llm.texts import map_texts
from logsift.sources.sinks import publish

#: Fingerprints of one table bucket that are compared at once; larger buckets are cut into
#: blocks of about this size and every pair of blocks is compared, each in a task of its own.
BLOCK = 1024

#: Row v lists the eight bits of byte value v, lowest first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a UTF-8 text: ASCII letters lower-cased, words between ASCII white space.

    A text of fewer words than ``shingle`` counts as one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :].tolist())])
    by_byte = np.frombuffer(hashes, np.uint8).reshape(-1, 8)[:, ::-1]
    ones = np.concatenate([np.bincount(by_byte[:, i], minlength=256) @ BITS for i in range(8)])
    return int(np.packbits(2 * ones > len(by_byte), bitorder="little").view("<u8")[0])


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def covering_masks(radius: int) -> list[int]:
    """64-bit masks such that any ``radius`` bit positions lie outside at least one of them.

    Bit i has a non-zero code of radius + 1 bits; mask v keeps the bits whose code shares an odd
    number of bits with v.  ``radius`` codes never span all radius + 1 dimensions, so some v is
    orthogonal to all of them.
    """
    top = 1 << (radius + 1)
    codes = [1 + i % (top - 1) for i in range(64)]
    return [sum(1 << i for i, c in enumerate(codes) if (c & v).bit_count() & 1) for v in range(1, top)]


def near_roots(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Link each value to the first one of its group, groups being chains of steps within ``radius`` bits."""
    if len(values) == 2:
        a, b = values
        return [(b, a)] if ((a ^ b) & 0xFFFFFFFFFFFFFFFF).bit_count() <= radius else []
    x = np.array(values, np.int64).view(np.uint64)
    left = np.ones(len(x), bool)
    found = []
    for root in range(len(x)):
        if not left[root]:
            continue
        left[root] = False
        front = x[root : root + 1]
        while len(front) and left.any():
            rest = np.flatnonzero(left)
            hit = np.zeros(len(rest), bool)
            for part in range(0, len(front), 256):
                hit |= (np.bitwise_count(front[part : part + 256, None] ^ x[None, rest]) <= radius).any(axis=0)
            reached = rest[hit]
            left[reached] = False
            front = x[reached]
            found += [(values[i], values[root]) for i in reached]
    return found


def near_links(spark: SparkSession, prints: DataFrame, radius: int, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that join all ``prints`` (fingerprint BIGINT, distinct) within ``radius`` bits.

    The links connect the same groups as all pairs within the radius would, but number at most one
    per fingerprint, table and pair of blocks, however dense a group is.
    """
    tables = F.array(
        *(
            F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("key"))
            for i, m in enumerate(covering_masks(radius))
        )
    )
    rows = prints.select("fingerprint", F.explode(tables).alias("at")).select("fingerprint", "at.mask", "at.key")
    crowded = publish(spark, rows.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1"), "simhash-buckets")
    blocks = F.ceil(F.col("n") / block).cast("int")
    met = (
        rows.join(crowded, ["mask", "key"])
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .groupBy("mask", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .select("members")
    )

    def link(batches):
        for batch in batches:
            found = {pair for members in batch.column(0).to_pylist() if len(members) > 1 for pair in near_roots(members, radius)}
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return met.mapInArrow(link, "a BIGINT, b BIGINT").distinct()


def with_components(spark: SparkSession, docs: DataFrame, radius: int) -> DataFrame:
    """Add ``root`` and ``component_id`` to stored rows (doc_id BIGINT, fingerprint BIGINT, ...).

    ``root`` is the same fingerprint for all rows that links of ``radius`` bits or fewer connect;
    ``component_id`` is the smallest doc_id among them, null if none of them has one.
    """
    prints = publish(spark, docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-prints")
    labels = connected_components(spark, near_links(spark, prints.select("fingerprint"), radius))
    rooted = publish(
        spark,
        prints.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
            "fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("root")
        ),
        "simhash-roots",
    )
    lowest = publish(spark, rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "simhash-lowest")
    ids = publish(spark, rooted.join(lowest, "root").select("fingerprint", "root", "component_id"), "simhash-components")
    return docs.join(ids, "fingerprint")


def simhash_groups(
    spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, radius: int = 4
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns (doc_id, fingerprint BIGINT, component_id), one row per input row.  Null and empty
    texts have fingerprint 0 and are linked like any other; repeated rows share a group; rows with a
    null id take part but never name a group; other input columns are ignored.
    """
    prints = map_texts(
        docs, {"doc_id": id_col}, text_col, "fingerprint BIGINT", lambda texts: [[signed(fingerprint(t, shingle)) for t in texts]]
    )
    return with_components(spark, publish(spark, prints, "simhash-documents"), radius).select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(
    spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, radius: int = 4
) -> DataFrame:
    """The input columns of one document per near-duplicate group: the smallest id, one row of it.

    A group in which no row has an id keeps one of its rows.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc"))
    numbered = publish(spark, numbered, "simhash-rows")
    prints = map_texts(
        numbered.select("row", F.col(f"doc.`{id_col}`").alias("doc_id"), F.col(f"doc.`{text_col}`").alias("text")),
        {"row": "row", "doc_id": "doc_id"}, "text", "fingerprint BIGINT",
        lambda texts: [[signed(fingerprint(t, shingle)) for t in texts]],
    )
    prints = publish(spark, prints, "simhash-documents")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    kept = with_components(spark, prints, radius).groupBy("root").agg(first).select("first.row")
    return numbered.join(kept, "row", "left_semi").select("doc.*")
