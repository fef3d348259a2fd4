"""User functions: vectorised column UDFs, table functions, combiners and per-partition code.

Python runs on the executors only here, always over Arrow batches (pandas UDFs,
``mapInArrow``, ``applyInArrow``, Arrow-backed UDTFs) rather than row by row
through pickling.  Functions shipped to executors are module-level and capture
only plain values, so workers can import them without the driver's state.
"""

from __future__ import annotations

import json
import re
import shlex
import uuid
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf, udtf
from pyspark.sql.pandas.types import to_arrow_schema


@pandas_udf(T.StringType())
def upper_text(s: pd.Series) -> pd.Series:
    """Full Unicode upper-case mapping (``ß`` becomes ``SS``); nulls pass through."""
    return s.str.upper()


def register_upper(spark, name: str = "to_upper_text") -> None:
    """Register the upper-casing function for SQL under its own name (shadowing no built-in)."""
    spark.udf.register(name, upper_text)


@udtf(returnType="pos: int, interest: string", useArrow=True)
class ExpandList:
    """One output row per element of a list, with its 0-based position; null or empty gives none."""

    def eval(self, values):
        if values is None:
            return
        for pos, value in enumerate(values):
            yield pos, value


def combine_by_key(
    df: DataFrame,
    key: str,
    value: str,
    create: Callable,
    merge_value: Callable,
    merge_combiners: Callable,
    finish: Callable,
    combiner_schema: str,
    result_schema: str,
    max_keys: int = 100_000,
) -> DataFrame:
    """A user-supplied combiner: partial combiners per partition, merged per key.

    ``create(v)`` starts a combiner from a key's first value in a partition,
    ``merge_value(c, v)`` folds in further values, ``merge_combiners(a, b)`` merges
    partials and ``finish(key, c)`` turns the final combiner into a result row.
    The partial step runs in each task (map-side combine), so a hot key shuffles few
    combiners.  A task that holds ``max_keys`` combiners passes them on and starts anew.
    Values arrive as they are stored: integers exact, null as ``None`` and NaN as a number.
    """
    partial_type = T._parse_datatype_string(f"{key} {df.schema[key].dataType.simpleString()}, {combiner_schema}")
    result_type = T._parse_datatype_string(result_schema)
    key_name, *parts = partial_type.names

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(partial_type)

        def rows(acc: dict) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{key_name: k} | dict(zip(parts, c)) for k, c in acc.items()], types)

        acc: dict = {}
        for batch in batches:
            for k, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                acc[k] = merge_value(acc[k], v) if k in acc else create(v)
                if len(acc) >= max_keys:
                    yield rows(acc)
                    acc = {}
        yield rows(acc)

    def final(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        combined = reduce(merge_combiners, (tuple(r[c] for c in parts) for r in rows))
        return pa.Table.from_pylist([finish(rows[0][key_name], combined)], to_arrow_schema(result_type))

    return df.select(key, value).mapInArrow(partial, partial_type).groupBy(key).applyInArrow(final, result_type)


def map_partitions(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str) -> DataFrame:
    """Run a per-partition function: ``make()`` is called once per partition (set-up), and the
    function it returns maps each Arrow batch of that partition.  Arrow tells null from NaN."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fn = make()
        for batch in batches:
            yield fn(batch)

    return df.mapInArrow(run, schema)


def pipe_lines(df: DataFrame, col: str, command: list[str], env: dict[str, str] | None = None) -> DataFrame:
    """Stream each partition's lines through an external program and return its output lines; nulls are no lines."""
    rdd = df.where(df[col].isNotNull()).select(col).rdd.map(lambda r: r[0]).pipe(shlex.join(command), env=env or {}, checkCode=True)
    return rdd.map(lambda line: (line,)).toDF("line string")


def export_partitions(df: DataFrame, folder: str) -> None:
    """Side-effect export: each partition opens one writer and writes its rows as JSON lines.

    A partition writes to a temporary name and renames it into place when done, so
    a retried task replaces its own file and readers never see partial files.
    ``folder`` is a URI or path on a file system shared by the executors.
    """
    cols = df.columns

    def write(rows) -> None:
        ctx = TaskContext.get()
        # Hadoop writes file:/path where others expect file:///path.
        store, root = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))
        store.create_dir(root)
        tmp = f"{root}/.tmp-{ctx.partitionId():05d}-{uuid.uuid4().hex}"
        with store.open_output_stream(tmp) as out:
            for r in rows:
                out.write((json.dumps({c: r[c] for c in cols}, ensure_ascii=False, default=str) + "\n").encode())
        store.move(tmp, f"{root}/part-{ctx.partitionId():05d}.json")

    df.foreachPartition(write)
