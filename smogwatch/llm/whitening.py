"""Whitening of embedding vectors: uncorrelated components of unit variance, strongest first.

Entries are first put on an integer grid, so that sums over all vectors are
exact and do not depend on how rows are dealt. Every pass over the vectors
adds up inside its partition and sends one small sum per dimension or pair of
dimensions; only the covariance matrix, whose size depends on the length of a
vector alone, reaches the Spark driver. Its leading eigenvectors come from
``spectrum.leading_eigenpairs``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.spectrum import leading_eigenpairs

GRID = 1024
OFFSET = 100_000
# Entries beyond this size have no place on the grid, as their sums would leave 64 bits.
LARGEST = 2.0 ** 32
# Squares are summed in 64-bit integers; a sum from here on is reported as null.
LARGEST_DEVIATION = 9.2e18


def grid_vectors(vectors: pa.ListArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors on the grid, as rows of 64-bit integers, and their places in the batch."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(vectors), size), False)
    places = np.flatnonzero(fits.to_numpy(zero_copy_only=False))
    entries = vectors.filter(fits).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    usable = (np.abs(entries) <= LARGEST).all(axis=1)
    return np.floor(GRID * entries[usable]).astype(np.int64) + OFFSET, places[usable]


def _sum_over(vectors: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray], kind: str, length: int) -> np.ndarray:
    """Sum of ``measure(grid vectors of a batch)``, an array of ``length``, over all vectors."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + measure(grid_vectors(batch.column("vector"), size)[0])
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(length, dtype=np.int32)), pa.array(total)], names=["i", "total"])

    sums = vectors.select("vector").mapInArrow(add_up, f"i int, total {kind}").groupBy("i").agg(F.sum("total").alias("total"))
    out = np.zeros(length, dtype=np.int64 if kind == "long" else float)
    for row in sums.collect():
        out[row.i] = row.total
    return out


def _products(rows: np.ndarray) -> np.ndarray:
    return (rows.T @ rows).ravel()


def whiten(rows: DataFrame, vector: str, id_column: str, components: int = 8) -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling variance.

    Columns: the id, ``component``, ``n`` (vectors fitted on: all usable ones),
    ``deviation`` (n squared times the squared distance from the mean, on the
    grid), ``whitened`` (the place along the component, in standard
    deviations), ``explained`` (the component's share of all variance) and
    ``identity_error`` (the largest difference between the covariance of the
    whitened vectors and the identity matrix).

    A vector is usable if it has the most frequent length, the shorter one of
    ties, and only finite entries of at most 2^32. Others give no rows, and a
    table without usable vectors gives none at all. A component without
    variance, as all are for a single vector, has null whitened values and is
    left out of ``identity_error``. Repeated rows count as often as they
    occur. ``deviation`` is null from 9.2e18 on. Other columns are not read.
    """
    vectors = rows.select(F.col(id_column).alias("id"), F.col(vector).alias("vector"))
    lengths = vectors.where(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).count()
    common = lengths.orderBy(F.desc("count"), "size").first()
    size = common.size if common else 1

    sums = _sum_over(vectors, size, lambda x: np.append(x.sum(axis=0), len(x)), "long", size + 1)
    total, n = sums[:-1], int(sums[-1])
    # Centred at whole numbers, so that products and their sums stay exact; the rest of the mean follows below.
    centre = np.round(total / max(n, 1)).astype(np.int64)
    rest = (total - n * centre) / max(n, 1)
    products = _sum_over(vectors, size, lambda x: _products((x - centre).astype(float)), "double", size * size)
    covariance = products.reshape(size, size) / max(n, 1) - np.outer(rest, rest)
    values, axes = leading_eigenpairs(covariance, components)
    count = len(values)
    trace = float(np.trace(covariance))
    varied = values > size * np.finfo(float).eps * trace
    scaled = axes / np.sqrt(np.where(varied, values, 1))[:, None]

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - rest) @ scaled.T

    spread = _sum_over(vectors, size, lambda x: _products(project(x)), "double", count * count).reshape(count, count) / max(n, 1)
    off = np.abs(spread - np.eye(count))[np.ix_(varied, varied)].max(initial=0)
    explained = values / trace if trace else np.zeros(count)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, places = grid_vectors(batch.column("vector"), size)
            # Wraps around only where the estimate says that the sum does not fit.
            away = n * (x - centre) - (total - n * centre)
            too_large = np.square(n * ((x - centre) - rest)).sum(axis=1) >= LARGEST_DEVIATION
            whitened = project(x)
            unvaried = np.broadcast_to(~varied, whitened.shape)
            each = len(x) * count
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(np.repeat(places, count))), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(each, n)), pa.array(np.repeat(np.square(away).sum(axis=1), count), mask=np.repeat(too_large, count)),
                 pa.array(whitened.ravel(), mask=unvaried.ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(each, off))],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = rows.schema[id_column].dataType.simpleString()
    return vectors.mapInArrow(
        describe, f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    ).withColumnRenamed("id", id_column)
