"""Running a Python function over whole texts, one Arrow batch at a time."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Texts handed to Python at once; a batch ends early so that long texts cannot pile up.
SLICE_BYTES = 8 << 20


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a binary array that hold about ``limit`` bytes each, one row at least."""
    ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())])
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1)
        yield start, min(stop, len(texts))
        start = stop


def map_texts(
    docs: DataFrame, carried: dict[str, str], text_col: str, schema: str, each: Callable[[list[bytes]], Iterable],
    at_once: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``each`` to the texts of ``docs`` and return carried columns beside its results.

    ``carried`` maps output names to input columns that travel unchanged; ``schema`` names and
    types what ``each`` returns: one sequence per column, in step with its list of texts (UTF-8
    bytes, a null text as empty bytes), which it gets in slices of about ``at_once`` bytes.  Only the named input columns are read, so other columns
    of ``docs`` may have any name.
    """
    inputs = docs.select(
        *(F.col(source).alias(name) for name, source in carried.items()),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("__text"),
    )
    added = T._parse_datatype_string(schema)
    out = T.StructType([*inputs.schema.fields[:-1], *added.fields])
    names = [f.name for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(added)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for start, stop in slices(texts, at_once):
                results = each(texts.slice(start, stop - start).to_pylist())
                columns = [batch.column(i).slice(start, stop - start) for i in range(len(carried))]
                columns += [
                    r if isinstance(r, pa.Array) else pa.array(r, types.field(i).type) for i, r in enumerate(results)
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[*carried, *names])

    return inputs.mapInArrow(run, out)


class Index(defaultdict):
    """Numbers distinct keys from 0 in the order of their first use."""

    def __init__(self) -> None:
        super().__init__()
        self.default_factory = self.__len__

    def numbers(self, keys: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, keys), np.int64, len(keys))
