"""Whitening of embeddings by the polarisation of variances.

The covariance of two dimensions follows from three variances:
``2 cov(a, b) = var(a + b) - var(a) - var(b)``.  So the tasks only add up squares,
one sum for each dimension and for each pair of dimensions, of vectors of whole
numbers that are moved to their centre first.  The sums are exact, whatever the
order and however far the vectors lie from zero.  Only they, whose number depends
on the width of the vectors alone, reach Spark's driver, which assembles the matrix
for the eigenvalues.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstats.llm.vectors import as_matrix
from roadstats.session import materialize

#: Eigenvalues below this share of the total variance are rounding, not variance.
_NO_VARIANCE = 1e-12
_EXACT = "decimal(38,0)"


def _sum_squares(rows: np.ndarray) -> np.ndarray:
    """Exact sums of squares, column by column."""
    most = int(np.abs(rows).max(initial=0))
    if most * most * len(rows) >= 1 << 63:
        return (rows.astype(object) ** 2).sum(0)
    return np.einsum("ij,ij->j", rows, rows)


def _totals(vectors: DataFrame, width: int, n: int) -> tuple[list[int], list[int]]:
    """For each dimension, the whole number next below its mean, and what remains of its sum."""
    sums = dict(vectors.select(F.posexplode("x").alias("i", "value")).groupBy("i")
                .agg(F.sum(F.col("value").cast(_EXACT))).collect())
    return [int(sums[i]) // n for i in range(width)], [int(sums[i]) % n for i in range(width)]


def _squares(vectors: DataFrame, centre: np.ndarray) -> dict[tuple[int, int], int]:
    """Sums of squared centred values: (i, i) of dimension i, (i, j) of the sum of i and j."""
    width = len(centre)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width), object)
        for batch in batches:
            x = as_matrix(batch.column(0), width) - centre
            for i in range(width):
                total[i, i] += int(_sum_squares(x[:, i:i + 1])[0])
                total[i, i + 1:] += _sum_squares(x[:, i + 1:] + x[:, i:i + 1])
        i, j = np.triu_indices(width)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                                          pa.array([str(v) for v in total[i, j]])], ["i", "j", "squares"])

    parts = vectors.select("x").mapInArrow(add_up, "i int, j int, squares string")
    return {(r.i, r.j): int(r.squares) for r in parts.groupBy("i", "j").agg(
        F.sum(F.col("squares").cast(_EXACT)).alias("squares")).collect()}


def covariance(squares: dict[tuple[int, int], int], rest: list[int], n: int) -> np.ndarray:
    """The covariance matrix, divisor n, each entry rounded once from its exact value."""
    def variance(i: int, j: int) -> Fraction:
        total = rest[i] if i == j else rest[i] + rest[j]
        return Fraction(n * squares[i, j] - total * total, n * n)

    width = len(rest)
    own = [variance(i, i) for i in range(width)]
    out = np.diag([float(v) for v in own])
    for i in range(width):
        for j in range(i + 1, width):
            out[i, j] = out[j, i] = float((variance(i, j) - own[i] - own[j]) / 2)
    return out


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "vector", components: int = 8) -> DataFrame:
    """Each vector on the principal components of all vectors, at unit variance.

    ``vector`` holds arrays of whole numbers (see `vectors.fixed_point`).  A row for
    each vector and component:

    * ``key``, ``component`` (from 1, by falling variance), ``n`` (vectors in the fit);
    * ``deviation``: the sum over dimensions of (n * entry - sum of all entries)
      squared, exact, as a decimal;
    * ``whitened``: the centred vector on the component, divided by its deviation;
    * ``explained``: the component's share of the total variance;
    * ``identity_error``: how far the covariance of ``whitened`` is from the
      identity, measured over all rows.

    Vectors that are NULL, empty or hold NULL take no part, nor do those of another
    width than most (the greater one, if two widths are as common).  Repeated rows
    count as often as they occur and rows without a key are kept.  Directions without
    variance are no components, so equal vectors, a single one or an empty table give
    no rows.  Other columns are ignored.
    """
    key_type = vectors.schema[key].dataType
    out_type = T.StructType([T.StructField(c, kind) for c, kind in (
        (key, key_type), ("component", T.IntegerType()), ("whitened", T.DoubleType()), ("squares", T.LongType()), ("crossed", T.LongType()))])
    usable = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<bigint>").alias("x")).where(
        (F.size("x") > 0) & ~F.exists("x", lambda c: c.isNull()))
    rows = materialize(usable, "whole_vectors")
    widths = rows.groupBy(F.size("x").alias("width")).agg(F.count("*").alias("n"))
    found = widths.orderBy(F.desc("n"), F.desc("width")).head()
    width, n = (found.width, found.n) if found else (0, 0)
    rows = rows.where(F.size("x") == width)
    below, rest = _totals(rows, width, n) if n else ([], [])
    centre, part = np.array(below, np.int64), np.array(rest, np.int64)
    matrix = covariance(_squares(rows, centre), rest, n) if n else np.zeros((0, 0))
    values, axes = np.linalg.eigh(matrix) if n else (np.zeros(0), matrix)
    values, axes, total = values[::-1], axes[:, ::-1], float(np.trace(matrix))
    count = min(components, int((values > _NO_VARIANCE * total).sum()))
    scale = axes[:, :count] / np.sqrt(values[:count])

    def project(x: np.ndarray) -> np.ndarray:
        return (x - part / max(n, 1)) @ scale

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((count + 1, count + 1))
        for batch in batches:
            y = project(as_matrix(batch.column(0), width) - centre)
            y = np.column_stack([y, np.ones(len(y))])
            products += y.T @ y
        i, j = np.indices(products.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(products.ravel())], ["i", "j", "v"])

    def rows_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_matrix(batch.column(1), width) - centre
            y, row = project(x), np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                 pa.array(y.ravel()), pa.array((x * x).sum(1)[row]), pa.array((x * part).sum(1)[row])], names=out_type.names)

    error = 0.0
    if count:
        sums = rows.select("x").mapInArrow(moments, "i bigint, j bigint, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
        whole = np.zeros((count + 1, count + 1))
        for r in sums:
            whole[r.i, r.j] = r.v / n
        mean = whole[-1, :-1]
        error = float(np.abs(whole[:-1, :-1] - np.outer(mean, mean) - np.eye(count)).max())
    shares = F.array(*[F.lit(float(v / total)) for v in values[:count]]) if count else F.array(F.lit(0.0))
    # sum of (n x - rest)^2 = n^2 sum x^2 - 2 n sum (x rest) + sum rest^2, for centred x
    def exact(value: int):
        return F.lit(str(value)).cast(_EXACT)

    deviation = (exact(n * n) * F.col("squares") - exact(2 * n) * F.col("crossed") + exact(sum(r * r for r in rest))).cast(_EXACT)
    return (rows if count else rows.limit(0)).mapInArrow(rows_out, out_type).select(
        key, "component", F.lit(n).cast("bigint").alias("n"), deviation.alias("deviation"), "whitened",
        F.element_at(shares, F.col("component")).alias("explained"), F.lit(error).alias("identity_error"))
