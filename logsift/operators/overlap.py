"""How many members groups have in common, such as the visitors of two pages.

The groups are dealt to blocks.  A task counts the members of one share of all members for one pair of
blocks, so neither a member of every group nor a group of every member is gathered in one place, and pairs
leave a task as counts, not once per member.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.sources.sinks import publish


def common_members(members: DataFrame, group: str, member: str, groups_per_block: int = 1000, rows_per_task: int = 250_000) -> DataFrame:
    """Members that two groups share, for every ordered pair that shares any: (group, other, common).

    Repeated rows count once; rows without a group or member take no part.  A row is copied once for each
    block in which its member has a group: at most as often as there are blocks, or groups of the member.
    """
    rows = members.select(F.col(group).alias("group"), F.col(member).alias("member")).dropna().distinct()
    rows = publish(members.sparkSession, rows, "group_members")
    n_rows, n_groups = rows.agg(F.count(F.lit(1)), F.approx_count_distinct("group")).first()
    dealt = lambda col, parts: F.pmod(F.xxhash64(col), F.lit(int(parts) + 1))
    rows = rows.withColumns({"share": dealt("member", n_rows / rows_per_task), "block": dealt("group", n_groups / groups_per_block)})
    blocks = rows.groupBy("member").agg(F.collect_set("block").alias("blocks"), F.count(F.lit(1)).alias("n")).where("n > 1")
    met = rows.join(blocks, "member").select("share", "block", F.explode("blocks").alias("other_block"), "group", "member")
    ours = met.groupBy("share", "block", "other_block")
    theirs = met.select(*[F.col(c).alias(f"their_{c}") for c in met.columns]).groupBy("their_share", "their_other_block", "their_block")
    kind = rows.schema["group"].dataType.simpleString()
    counts = ours.cogroup(theirs).applyInArrow(count_common, f"group {kind}, other {kind}, common BIGINT")
    return counts.where("group != other").groupBy("group", "other").agg(F.sum("common").alias("common")).withColumnRenamed("group", group)


def count_common(ours: pa.Table, theirs: pa.Table) -> pa.Table:
    """Common members of each group of ``ours`` with those of ``theirs``; memory grows with the rows and the pairs found."""
    groups, others = (c.combine_chunks().dictionary_encode() for c in (ours["group"], theirs["their_group"]))
    member = pa.chunked_array(ours["member"].chunks + theirs["their_member"].chunks).combine_chunks().dictionary_encode()
    of_ours, of_theirs = np.split(member.indices.to_numpy(), [len(ours)])
    group, other = groups.indices.to_numpy(), others.indices.to_numpy()
    order = np.argsort(group, kind="stable")
    found = []
    for i, held in enumerate(np.split(of_ours[order], np.cumsum(np.bincount(group))[:-1])):
        is_held = np.zeros(len(member.dictionary), bool)
        is_held[held] = True
        common = np.bincount(other[is_held[of_theirs]], minlength=len(others.dictionary))
        j = np.flatnonzero(common)
        found.append((np.full(len(j), i), j, common[j]))
    i, j, common = (np.concatenate(c) for c in zip(*found))
    return pa.table({"group": groups.dictionary.take(pa.array(i)), "other": others.dictionary.take(pa.array(j)), "common": common})
