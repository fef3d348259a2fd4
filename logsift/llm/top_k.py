"""Exact top-k search by inner product, pruned by vector length.

Vectors are rotated onto the principal directions of the whole set, so that the first few components
carry most of every product, and packed into blocks by descending length.  For a query and a vector, the
product of the first components plus the product of the remaining lengths (Cauchy-Schwarz) bounds the
score from above; only pairs whose bound reaches the query's k-th best score so far are computed in full.
The longest vectors are searched first and give every query a threshold for the rest.  A block of queries is
then sent only to those blocks whose longest vector could still reach one of its thresholds.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logsift.sources.sinks import publish

#: Vectors and queries of one block, vectors compared between two looks at the threshold, and leading components.
VECTORS, QUERIES, STEP, LEADING = 4096, 512, 512, 16
#: Shares that the blocks of vectors are dealt to, about; every query is copied once for each.
LANES = 64

PACKED = "block BIGINT, ids ARRAY<BIGINT>, vectors BINARY, width INT, lengths ARRAY<DOUBLE>"


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component; null for vectors that are null or hold a null or non-finite component."""
    x = F.transform(vector, lambda v: v.cast("double"))
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(~odd, F.transform(x, lambda v: F.floor(v * scale)))


def packed(rows: DataFrame, size: int) -> DataFrame:
    """Pack (id, vector) into blocks of at most ``size`` rows in the order of each partition; shorter vectors end in zeros."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                vectors = part.column(1)
                lengths = pc.list_value_length(vectors).to_numpy()
                width = max(1, int(lengths.max()))
                dense = np.zeros((len(part), width), np.int64)
                dense[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
                long = np.sqrt(np.square(dense.astype(float)).sum(axis=1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([0]), pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([dense.tobytes()], pa.binary()),
                     pa.array([width], pa.int32()), pa.array([long.tolist()], pa.list_(pa.float64()))],
                    names=["block", "ids", "vectors", "width", "lengths"],
                )

    return rows.select("id", "vector").mapInArrow(pack, PACKED).withColumn("block", F.monotonically_increasing_id())


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Principal directions of all vectors, from sums of products that tasks add up in their own memory."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for data, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                x = np.frombuffer(data, np.int64).reshape(-1, own).astype(float)
                total[:own, :own] += x.T @ x
        i, j = np.divmod(np.arange(width * width), width)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], names=["i", "j", "value"])

    gram = np.zeros((width, width))
    for i, j, value in vectors.select("vectors", "width").mapInArrow(products, "i BIGINT, j BIGINT, value DOUBLE").groupBy("i", "j").agg(F.sum("value")).collect():
        gram[i, j] = value
    return np.linalg.eigh(np.nan_to_num(gram / max(1.0, np.abs(gram).max())))[1][:, ::-1]


def unpack(data: bytes, own: int, width: int) -> np.ndarray:
    x = np.frombuffer(data, np.int64).reshape(-1, own)
    return np.pad(x, ((0, 0), (0, width - own))) if own < width else x


def search(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, floor: np.ndarray, turn: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best (query row, vector id, score) in one block, none below the query's ``floor``.

    ``x`` stands by descending length; scores are exact as long as they fit 64-bit integers.
    """
    rx, rq = x @ turn, q @ turn
    lead_x, lead_q = rx[:, :LEADING], rq[:, :LEADING]
    rest_x, rest_q = (np.sqrt(np.square(r[:, LEADING:]).sum(axis=1)) for r in (rx, rq))
    long_x, long_q = (np.sqrt(np.square(r).sum(axis=1)) for r in (rx, rq))
    exact = float(long_x.max(initial=0)) * float(long_q.max(initial=0)) < 2.0**52
    xs, qs = (x.astype(float), q.astype(float)) if exact else (x, q)
    floor = floor.astype(float).copy()
    best = [np.empty(0, np.int64)] * 3
    for start in range(0, len(x), STEP):
        part = slice(start, start + STEP)
        slack = 1e-6 * long_q * long_x[start] + 1
        live = np.flatnonzero(long_q * long_x[start] + slack >= floor)
        if not len(live):
            break
        bound = lead_q[live] @ lead_x[part].T + np.outer(rest_q[live], rest_x[part]) + slack[live, None]
        a, b = np.nonzero((bound >= floor[live, None]) & (ids[None, part] != query_ids[live, None]))
        if exact and len(a) * 50 > bound.size:  # so many are left that one product of matrices is cheaper
            scores = qs[live] @ xs[part].T
            near = scores[a, b] >= floor[live[a]]
            a, b = a[near], b[near]
            score = scores[a, b].astype(np.int64)
            a, b = live[a], b + start
        else:
            a, b = live[a], b + start
            score = np.concatenate([np.einsum("ij,ij->i", qs[a[i : i + 65536]], xs[b[i : i + 65536]]) for i in range(0, len(a), 65536)] or [np.empty(0)]).astype(np.int64)
        found = [np.concatenate(c) for c in zip(best, (a, ids[b], score))]
        order = np.lexsort((found[1], -found[2], found[0]))
        row = found[0][order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        best = [c[order][rank < k] for c in found]
        full = rank == k - 1
        floor[row[full]] = np.maximum(floor[row[full]], found[2][order][full])
    return tuple(best)


def length_class(length: Column) -> Column:
    """Lengths in steps of a ninth or so: at most some hundred classes, whatever the number of vectors."""
    return F.floor(F.log2(F.greatest(length, F.lit(1.0))) * 8).cast("int")


def worth_comparing(asked: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every block of queries beside each block of vectors that could hold a better score for one of its queries.

    No product exceeds the product of the lengths, so a query with threshold ``floor`` needs only vectors of
    length floor / its own length.  Blocks of vectors are spread over the lanes of the class of their greatest
    length, and queries go to all lanes of the classes that they can use.  There are at most ``LANES`` lanes and
    one for each class, however many vectors there are.  The copies of the queries are shuffled, never broadcast:
    their size before copying says nothing about what they would take in memory.
    """
    blocks = blocks.withColumn("longest", F.array_max("lengths")).withColumn("class", length_class(F.col("longest"))).drop("lengths")
    sizes = {r["class"]: r["count"] for r in blocks.groupBy("class").count().collect()}
    lanes = {c: min(n, -(-n * LANES // sum(sizes.values()))) for c, n in sizes.items()}
    needed = F.zip_with("floor", "query_lengths", lambda floor, own: F.when(own > 0, (floor - 1) / (own * (1 + 1e-6))).otherwise(float("-inf")))
    asked = asked.withColumn("needed", F.array_min(needed)).drop("query_lengths")
    all_lanes = F.from_json(F.lit(json.dumps([{"class": c, "lanes": n} for c, n in lanes.items()])), "ARRAY<STRUCT<class: INT, lanes: INT>>")
    usable = F.filter(all_lanes, lambda c: c["class"] >= length_class(F.col("needed")))
    asked = asked.withColumn("use", F.explode(usable)).withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("use.lanes") - 1)))
    lane = F.pmod(F.xxhash64("block"), F.try_element_at(F.map_from_entries(all_lanes), F.col("class"))).cast("int")
    met = asked.withColumn("class", F.col("use.class")).drop("use").join(blocks.withColumn("lane", lane).hint("merge"), ["class", "lane"])
    return met.where("longest >= needed").drop("class", "lane", "longest", "needed")


def nearest(
    spark: SparkSession, rows: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` highest inner products of every query row with all other rows, on components floor(scale * x).

    Returns (query_id, rank, vec_id, score); ties go to the smaller id, and fewer rows come back if there are
    fewer others.  Rows with a null id, a null vector or a null or non-finite component take no part.  Vectors
    of other lengths count as if zeros followed.  A row is never its own neighbour, nor is one with the same id.
    """
    whole = rows.select(F.col(id_col).cast("long").alias("id"), whole_numbers(F.col(vector_col), scale).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query"))
    length = F.aggregate("vector", F.lit(0.0), lambda a, v: a + v.cast("double") * v.cast("double"))
    whole = publish(spark, whole.where("id IS NOT NULL AND vector IS NOT NULL").withColumn("length", length), "search-vectors")
    width, count = whole.agg(F.max(F.size("vector")), F.count("*")).first()
    width = width or 1
    # Ranges of descending length: within one, every block stands in order, and block 0 has the longest vectors.
    # Each becomes a file of a few blocks, as readers hold the blocks of a file in memory together.
    ordered = whole.repartitionByRange(count // (4 * VECTORS) + 1, F.desc("length"), F.desc("id")).sortWithinPartitions(F.desc("length"), F.desc("id"))
    vectors = publish(spark, packed(ordered, VECTORS), "search-blocks")
    queries = publish(spark, packed(whole.where("query"), QUERIES), "search-queries")
    turn = spark.sparkContext.broadcast(rotation(vectors, width))

    # The longest vectors, one block at most: every query starts with them.  Only this block leaves the tasks.
    first = vectors.where(F.col("block") == F.lit(vectors.agg(F.min("block")).first()[0])).collect()
    longest = spark.sparkContext.broadcast([r.asDict() for r in first])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                if "vectors" not in r:
                    r |= longest.value[0] | {"floor": None}
                ids, query_ids = np.array(r["ids"], np.int64), np.array(r["query_ids"], np.int64)
                floor = np.full(len(query_ids), -np.inf) if r["floor"] is None else np.array(r["floor"])
                x, q = unpack(r["vectors"], r["width"], width), unpack(r["query_vectors"], r["query_width"], width)
                row, found, score = search(ids, x, query_ids, q, floor, turn.value, k)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(row), r["query_block"])), *map(pa.array, (row, query_ids[row], found, score))], names=["query_block", "row", "query_id", "vec_id", "score"])

    out = "query_block BIGINT, row BIGINT, query_id BIGINT, vec_id BIGINT, score BIGINT"
    asked = queries.select(F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"), F.col("width").alias("query_width"), F.col("lengths").alias("query_lengths"))
    opening = publish(spark, asked.mapInArrow(compare, out), "search-opening")
    floors = opening.groupBy("query_block", "row").agg(F.when(F.count("*") == k, F.min("score").cast("double")).otherwise(float("-inf")).alias("floor"))
    floors = floors.groupBy("query_block").agg(F.sort_array(F.collect_list(F.struct("row", "floor"))).alias("known"))
    floors = floors.select("query_block", F.map_from_entries("known").alias("known"))
    asked = asked.join(floors, "query_block", "left").withColumn(
        "floor", F.transform(F.sequence(F.lit(0), F.size("query_ids") - 1), lambda i: F.coalesce(F.try_element_at("known", i.cast("long")), F.lit(float("-inf"))))
    ).drop("known")
    met = worth_comparing(asked, vectors.where(~F.col("block").isin([r.block for r in first])))
    pairs = opening.union(met.mapInArrow(compare, out))
    order = Window.partitionBy("query_block", "row").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
