"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import stored


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the links of one partition: each node with its smallest peer."""
    parent: dict = {}

    def root(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    schema = None
    for batch in batches:
        schema = batch.schema
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            parent.setdefault(a, a)
            parent.setdefault(b, b)
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    if schema is not None:
        rows = [(x, r) for x in parent if (r := root(x)) != x]
        for start in range(0, len(rows), 50_000):
            part = rows[start:start + 50_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x for x, _ in part], schema.field(0).type),
                 pa.array([r for _, r in part], schema.field(1).type)], schema=schema)


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its component: (node, root).

    ``links`` has two columns of one orderable type. Union-find shrinks the
    links of every partition to a forest; then all neighbours of a node are
    hung on its smallest neighbour until nothing changes. Every step is an
    aggregate and an equi-join, so a node of any degree is spread out.
    """
    a, b = links.columns
    edges = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v")
    edges = stored(edges.mapInArrow(_forest, edges.schema).distinct(), "component-links")
    before = None
    while (now := tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())) != before:
        before = now
        for small in (False, True):
            both = edges if small else edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
            least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
            hung = both.join(least, "u")
            if small:  # u > v in every edge: u and its other neighbours hang on the smallest
                hung = hung.select("v", "m").unionByName(least.select(F.col("u").alias("v"), "m"))
            else:
                hung = hung.where("v > u").select("v", "m")
            edges = hung.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        edges = stored(edges, "component-links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
