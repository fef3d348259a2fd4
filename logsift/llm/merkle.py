"""A hash tree over a dataset that proves for each row that it is unchanged.

Every group of rows (such as a source) has its own tree, whose leaves ascend by row id; the groups' roots
are the leaves of one more tree.  A leaf's place is found without sorting rows: the ids in use are bits of
a bitmap per group, stored as 64-bit words without the empty ones, and a directory of bit counts says how
many ids lie before each word.  A leaf then has a fixed slot in the array of its block, and blocks are
reduced to their roots level by level until each tree has one node.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.operators.keyed import global_positions
from logsift.sources.sinks import publish

#: Levels that one block reduces, and bits of a word's number that one step of the bit-count directory resolves.
LEVELS, DIRECTORY_BITS = 6, 20

#: Where a node has neighbours in its run: the digests to its left and right, joined, on each level.
PATH = "ARRAY<STRUCT<left: STRING, right: STRING>>"


def digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its length in UTF-8 bytes, a colon and its text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)).cast("binary"), 256)


def parent(*nodes: str) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


class Block:
    """The levels of one block of a tree, from its own nodes up."""

    def __init__(self, nodes: list[str], fan_out: int, levels: int) -> None:
        self.fan_out, self.levels = fan_out, [nodes]
        for _ in range(levels):
            below = self.levels[-1]
            self.levels.append([parent(*below[i : i + fan_out]) for i in range(0, len(below), fan_out)])

    def path(self, slot: int) -> list[tuple[str, str]]:
        """On each level, what stands left and right of the node above ``slot`` in its run."""
        out = []
        for nodes in self.levels[:-1]:
            first = slot - slot % self.fan_out
            out.append(("".join(nodes[first:slot]), "".join(nodes[slot + 1 : first + self.fan_out])))
            slot //= self.fan_out
        return out


def levels_of(n: int, fan_out: int) -> int:
    """Levels that a block reduces in a tree that has ``n`` nodes at its lowest level: all that are left, or LEVELS."""
    levels = 0
    while n > 1 and levels < LEVELS:
        n, levels = ceil(n / fan_out), levels + 1
    return levels


def ranked(spark: SparkSession, leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``place`` in its tree, from 0 by ascending id, and ``n``, the tree's number of ids.

    A step of the directory adds up the counts within one word of the step above, so no window grows with
    the tree.  Leaves with the same id get the same place.
    """
    shifted = lambda bits: F.call_function("shiftleft", F.lit(bits).cast("bigint"), F.col("id").bitwiseAND(F.lit(63)).cast("int"))
    words = leaves.groupBy("tree", F.shiftright("id", 6).alias("word")).agg(F.bit_or(shifted(1)).alias("bits"))
    words = publish(spark, words.withColumn("n", F.bit_count("bits").cast("bigint")), "merkle-bitmaps")
    steps = [words]
    for _ in range(ceil(58 / DIRECTORY_BITS)):
        steps.append(steps[-1].groupBy("tree", F.shiftright("word", DIRECTORY_BITS).alias("word")).agg(F.sum("n").alias("n")))
    whole = Window.partitionBy("tree")  # two words are left at most: one of negative ids and one of others
    earlier = lambda window: F.coalesce(F.sum("n").over(window.orderBy("word").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    known = steps.pop().select("tree", F.col("word").alias("above"), earlier(whole).alias("start"), F.sum("n").over(whole).alias("total"))
    while steps:
        step = steps.pop().withColumn("above", F.shiftright("word", DIRECTORY_BITS))
        before = step.withColumn("inside", earlier(Window.partitionBy("tree", "above"))).join(known, ["tree", "above"])
        known = before.withColumn("start", F.col("start") + F.col("inside")).drop("above", "inside", "n").withColumnRenamed("word", "above")
    lower = F.col("bits").bitwiseAND(F.bitwise_not(shifted(-1)))  # the bits below the leaf's own
    return (
        leaves.withColumn("above", F.shiftright("id", 6)).join(known, ["tree", "above"])
        .withColumn("place", F.col("start") + F.bit_count(lower)).withColumnRenamed("total", "n").drop("above", "start", "bits")
    )


def in_slots(members: pa.StructArray) -> list[str]:
    """The nodes of a block in their slots; of several for one slot the smallest."""
    slots, nodes = members.field("slot").to_pylist(), members.field("node").to_pylist()
    out = [""] * (max(slots) + 1)
    for slot, node in zip(slots, nodes):
        out[slot] = min(out[slot] or node, node)
    return out


def reduce_trees(spark: SparkSession, nodes: DataFrame, most: int, fan_out: int) -> tuple[list[DataFrame], DataFrame]:
    """Reduce trees of at most ``most`` nodes (tree, n, place, node, carried) to their roots.

    Returns the blocks of every round, from the leaves up, and the roots (tree, root).
    """
    size = fan_out**LEVELS

    def roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, members = batch.column(1).to_pylist(), batch.column(3)
            tops = [Block(in_slots(members[i].values), fan_out, levels_of(n, fan_out)).levels[-1][0] for i, n in enumerate(sizes)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tops, pa.string())], names=["tree", "n", "place", "node"])

    rounds = []
    while True:
        member = F.struct((F.col("place") % size).cast("int").alias("slot"), "node", "carried")
        blocks = nodes.groupBy("tree", "n", F.floor(F.col("place") / size).alias("block")).agg(F.collect_list(member).alias("members"))
        rounds.append(publish(spark, blocks, "merkle-blocks"))
        nodes = rounds[-1].mapInArrow(roots, "tree STRING, n BIGINT, place BIGINT, node STRING")
        if most <= size:
            return rounds, publish(spark, nodes.select("tree", F.col("node").alias("root")), "merkle-roots")
        most = ceil(most / size)
        nodes = nodes.withColumns({"n": F.ceil(F.col("n") / size), "carried": F.lit(0)})


def leaf_paths(rounds: list[DataFrame], above: DataFrame, fan_out: int) -> DataFrame:
    """(tree, carried, path) for every leaf of the trees in ``rounds``; ``above`` (tree, path) leads on from their roots."""
    size = fan_out**LEVELS

    def down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, n, number, listed, rest in zip(*batch.columns):
                members, beyond = listed.values, [(s["left"], s["right"]) for s in rest.as_py()]
                block, slots = Block(in_slots(members), fan_out, levels_of(n.as_py(), fan_out)), members.field("slot").to_pylist()
                found = [block.path(slot) + beyond for slot in slots]
                left, right = (pa.array([step[side] for path in found for step in path], pa.string()) for side in (0, 1))
                ends = pa.array(accumulate(map(len, found), initial=0), pa.int32())
                columns = {
                    "tree": pa.repeat(tree, len(slots)), "block": pa.array([number.as_py() * size + slot for slot in slots], pa.int64()),
                    "carried": members.field("carried"),
                    "path": pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([left, right], names=["left", "right"])),
                }
                yield pa.RecordBatch.from_pydict(columns)

    known = above.withColumn("block", F.lit(0).cast("bigint"))
    for blocks in reversed(rounds):
        carried = blocks.schema["members"].dataType.elementType["carried"].dataType.simpleString()
        joined = blocks.join(known.select("tree", "block", "path"), ["tree", "block"]).select("tree", "n", "block", "members", "path")
        known = joined.mapInArrow(down, f"tree STRING, block BIGINT, carried {carried}, path {PATH}")
    return known.select("tree", "carried", "path")


def merkle_manifest(
    spark: SparkSession, rows: DataFrame, leaf: Column, carried: dict[str, Column] | None = None, fan_out: int = 3,
    id_col: str = "doc_id", group_col: str = "source",
) -> DataFrame:
    """Build the hash tree over ``rows`` and give every row its proof.

    ``leaf`` is the digest of a row; ``carried`` names further columns to return.  Returns (doc_id, leaf,
    carried columns, subroot, root, path): the roots of the row's group and of all rows, and the digests
    beside its way up (``folded`` leads from a digest along them).  Groups are in the order of their UTF-8
    bytes, null first.  Rows that share group and id share one leaf, the smallest of their digests, so a
    different row under the same id does not lead to the root.  Rows without an id are in no tree and have
    null roots and path.  An empty table gives no rows.
    """
    columns = {"carried": F.struct(F.col(id_col).alias("doc_id"), *(c.alias(name) for name, c in (carried or {}).items()))}
    columns |= {"tree": F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")), "id": F.col(id_col).cast("bigint"), "node": leaf}
    leaves = publish(spark, rows.select(*(c.alias(name) for name, c in columns.items())), "merkle-leaves")
    placed = publish(spark, ranked(spark, leaves.where("id IS NOT NULL")), "merkle-places")
    most = placed.agg(F.max("n")).first()[0]
    lost = leaves.where("id IS NULL").select("carried.doc_id", F.col("node").alias("leaf"), *(f"carried.{name}" for name in carried or {}))
    absent = lambda kind: F.lit(None).cast(kind)
    lost = lost.withColumns({"subroot": absent("string"), "root": absent("string"), "path": absent(PATH)})
    if most is None:
        return lost
    with_leaf = placed.withColumn("carried", F.col("carried").withField("leaf", F.col("node")))
    rounds, subroots = reduce_trees(spark, with_leaf, most, fan_out)
    groups = global_positions(subroots, [F.asc("tree")], name="position")
    n = subroots.count()
    tops = groups.select(F.lit("").alias("tree"), F.lit(n).cast("bigint").alias("n"), (F.col("position") - 1).alias("place"), F.col("root").alias("node"), F.struct("tree", "root").alias("carried"))
    top_rounds, roots = reduce_trees(spark, tops, n, fan_out)
    root = roots.first().root
    start = spark.createDataFrame([("", [])], f"tree STRING, path {PATH}")
    above = publish(spark, leaf_paths(top_rounds, start, fan_out).select("carried.tree", F.col("carried.root").alias("subroot"), "path"), "merkle-group-paths")
    found = leaf_paths(rounds, above, fan_out).join(above.select("tree", "subroot"), "tree")
    return found.select(
        "carried.doc_id", "carried.leaf", *(f"carried.{name}" for name in carried or {}), "subroot", F.lit(root).alias("root"), "path"
    ).unionByName(lost)


def folded(node: str, path: str) -> Column:
    """The root that the digest in column ``node`` leads to along ``path``."""
    step = lambda below, beside: F.sha2(F.concat(beside["left"], below, beside["right"]).cast("binary"), 256)
    return F.when(F.col(path).isNotNull(), F.aggregate(path, F.col(node), step))
