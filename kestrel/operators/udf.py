"""User functions over DataFrames: per-row maps and per-key folds.

Built-in column functions are always preferred; these hooks are for logic
that has none. Rows travel to Python in Arrow batches, never one at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOTS = 256  # parts in which a key's values are folded first

def map_rows(col: str | Column, fn: Callable, return_type: str | T.DataType) -> Column:
    """A column of ``fn(value)`` for each value, applied over Arrow batches."""
    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return values.map(fn)
    return apply(F.col(col) if isinstance(col, str) else col)


def flat_map(df: DataFrame, fn: Callable[[dict], list[dict]], schema: str | T.StructType) -> DataFrame:
    """Zero or more output rows per input row, from ``fn(row_dict) -> list of dicts``."""
    out_schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = out_schema.names

    def run(batches):
        for pdf in batches:
            rows = [r for rec in pdf.to_dict("records") for r in fn(rec)]
            yield pd.DataFrame(rows, columns=names)

    return df.mapInPandas(run, out_schema)


class _Fold:
    """Folds values in order as a balanced tree, so that none passes more than log2(n) times through ``fn``."""

    def __init__(self, fn: Callable) -> None:
        self.fn, self.parts = fn, []

    def add(self, value: Any) -> None:
        size = 1
        while self.parts and self.parts[-1][0] == size:
            value, size = self.fn(self.parts.pop()[1], value), 2 * size
        self.parts.append((size, value))

    def result(self) -> Any:
        return reduce(lambda later, earlier: self.fn(earlier, later), [value for _, value in reversed(self.parts)])


def reduce_by_key(df: DataFrame, key: str, col: str, fn: Callable, value_type: str) -> DataFrame:
    """Fold each key's values with an associative, commutative ``fn`` into one row.

    Every task folds what each of its batches has of a key. The results are dealt by
    key and task, then by key alone, and each time sorted, so a task holds one key at
    a time: neither many keys nor one with most of the rows fill its memory. Null is
    a key like any other; ``fn`` also gets null values.
    """
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_keys: dict = {}
        schema = None

        def closed(keys: dict) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(keys), schema.field(0).type),
                 pa.array([f.result() for f in keys.values()], schema.field(1).type)], schema=schema)

        for batch in batches:
            schema = pa.schema([batch.schema.field(key), batch.schema.field(col)])
            last = None
            for last, value in zip(batch.column(key).to_pylist(), batch.column(col).to_pylist(), strict=True):
                if last not in open_keys:
                    open_keys[last] = _Fold(fn)
                open_keys[last].add(value)
            if open_keys:  # the last one may go on in the next batch
                rest = {last: open_keys.pop(last)}
                yield closed(open_keys)
                open_keys = rest
        if open_keys:
            yield closed(open_keys)

    values = df.select(F.col(key), F.col(col).cast(value_type).alias(col))
    folded = values.mapInArrow(fold, values.schema).withColumn("_lot", F.spark_partition_id() % LOTS)
    for keys in ([key, "_lot"], [key]):
        ordered = folded.repartition(*keys).sortWithinPartitions(*keys)
        folded = ordered.select(key, col).mapInArrow(fold, values.schema)
    return folded
