"""Whitening of embeddings along their main components, fitted exactly.

Entries become integers, so all sums over the corpus are exact and do not depend
on how the rows are spread. Each task sums the products of its distinct vectors,
the sums are added up by their place in the matrix, and only this matrix, whose
size depends on the dimension alone, reaches the driver. Its characteristic
polynomial is worked out modulo many primes in parallel tasks and gives the
eigenvalues; see ``spectrum`` for the method.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from math import gcd, isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import read_table, stored
from kestrel.llm.spectrum import combined, enough_primes, largest_roots, null_vectors, polynomial_modulo

SCALE = 256             # steps for each unit of an entry
COMPONENTS = 4
LARGEST = 2.0**36       # entries from here on are no coordinates and count as not finite
EXACT = 2**53           # up to here doubles hold every integer
ROWS = 4096             # handled at a time


def integer_vector(vector: Column) -> Column:
    """Entries in steps of 1/256, rounded down; null if an entry is null or not finite."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    fine = F.forall(entries, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    return F.when(fine, F.transform(entries, lambda c: F.floor(c * SCALE)))


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of a batch with their vectors ``x`` as a matrix."""
    for start in range(0, batch.num_rows, ROWS):
        part = batch.slice(start, ROWS)
        yield part, part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number, sums and sums of products of a task's vectors, one after the other."""
    count, sums, products = 0, 0, 0
    for batch in batches:
        for _, x in _matrices(batch):
            most = max(int(np.abs(x).max()), 1)
            rows = EXACT // most**2
            count, sums = count + len(x), sums + x.sum(0).astype(object)
            for start in range(0, len(x), max(rows, 1)):
                block = x[start:start + max(rows, 1)].astype(float if rows else object)
                products = products + (block.T @ block).astype(np.int64 if rows else object).astype(object)
    if count:
        values = [Decimal(v) for v in (count, *sums, *products.ravel())]
        yield pa.RecordBatch.from_arrays([pa.array([values], pa.list_(pa.decimal128(38)))], ["sums"])


def moments(fit: DataFrame) -> tuple[int, list[int], list[list[int]]]:
    """Number n of the vectors ``x``, their sums S, and n * sum(x x') - S S', all exact."""
    added = (fit.mapInArrow(_moments, "sums array<decimal(38,0)>").select(F.posexplode("sums"))
             .groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos"))
    n, *values = [int(r.total) for r in added.collect()] or [0]
    size = isqrt(len(values))
    sums = values[:size]
    return n, sums, [[n * values[size + size * i + j] - sums[i] * sums[j] for j in range(size)] for i in range(size)]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Exact coefficients of a covariance matrix's polynomial; a task takes a share of the primes."""
    def reduced(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"prime": part["prime"], "remainders": [polynomial_modulo(matrix, p) for p in part["prime"].tolist()]})

    primes = enough_primes(matrix)
    rows = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(min(len(primes), 32))
    found = rows.mapInPandas(reduced, "prime long, remainders array<long>").collect()
    return combined([r.remainders for r in found], [r.prime for r in found])


def _projected(n: int, sums: list[int], axes: np.ndarray) -> Callable:
    """Coordinates of ``x`` on the axes, and its squared distance from the mean times n squared."""
    mean = np.array([s / n for s in sums])
    wrapped = np.array([(s + 2**63) % 2**64 - 2**63 for s in sums], np.int64)
    count = np.int64((n + 2**63) % 2**64 - 2**63)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, x in _matrices(batch):
                centred = x - mean
                distance = ((x * count - wrapped) ** 2).sum(1)  # exact modulo 2^64
                fits = float(n) ** 2 * (centred**2).sum(1) < 2.0**63 * (1 - 1e-9)
                whitened = pa.FixedSizeListArray.from_arrays(pa.array((centred @ axes.T).ravel()), len(axes))
                yield pa.RecordBatch.from_arrays(
                    [*part.drop_columns(["x"]).columns, pa.array(distance, mask=~fits), whitened.cast(pa.list_(pa.float64()))],
                    [*part.drop_columns(["x"]).schema.names, "deviation", "whitened"])
    return project


def _identity_error(whitened: DataFrame, count: int) -> float:
    """Largest difference between the covariance of whitened vectors and the identity."""
    entries = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j))
               for i in range(count) for j in range(i, count)]
    return max(whitened.agg(*entries).first())


def whiten(vectors: DataFrame, id_col: str, vector_col: str, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every vector on the main components.

    Returns vec_id, component (from 1, by falling variance), n (distinct vectors
    fitted to), deviation (squared distance from the mean times n squared; null beyond
    a long), whitened, explained (share of all variance) and identity_error, one row
    for each row and component. Vectors that are null or have a null or non-finite
    entry are left out, and so are those of another length than most. Repeated
    vectors count once in the fit but all are returned. Components without variance
    have no whitened form; a table with fewer than two distinct vectors has no rows.
    """
    spark = vectors.sparkSession
    rows = (vectors.select(F.col(id_col).alias("vec_id"), integer_vector(F.col(vector_col)).alias("x"))
            .where("x is not null and size(x) > 0"))
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    usual = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    of_size = F.size("x") == (usual["size"] if usual else 0)
    fit = distinct.where(of_size)
    n, sums, scatter = moments(fit)
    common = gcd(*[v for row in scatter for v in row])
    kind = rows.schema["vec_id"].dataType.simpleString()
    if not common:  # no vectors, or all the same
        return spark.createDataFrame([], f"vec_id {kind}, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    scatter = [[v // common for v in row] for row in scatter]
    roots, shift = largest_roots(characteristic_polynomial(spark, scatter), components)
    variances = [root * common / (n * n << shift) for root in roots]
    axes = null_vectors(scatter, roots, shift) / np.sqrt(variances)[:, None]
    trace = sum(scatter[i][i] for i in range(len(scatter)))
    explained = F.array(*[F.lit(root / (trace << shift)) for root in roots])
    project = _projected(n, sums, axes)
    columns = "deviation long, whitened array<double>"
    error = _identity_error(fit.mapInArrow(project, columns), len(roots))
    return (rows.where(of_size).mapInArrow(project, f"vec_id {kind}, {columns}")
            .select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
            .select("vec_id", (F.col("i") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    explained[F.col("i")].alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their four main components."""
    return whiten(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
