"""Whiten embeddings: uncorrelated components of unit variance, strongest first.

Vectors are first put on a whole-number grid, which makes their sums exact. The covariance of the
different vectors is summed up by Spark tasks. Its eigenvectors are computed in single precision and then
corrected by a few matrix products in extended precision, each of which about squares the error.
Eigenvalues too close together to be told apart at that point are solved again
among themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.llm.common import stored

STEPS_PER_UNIT = 64
LEVEL_OF_ZERO = 1_000_000
COMPONENTS = 16
MOST_CORRECTIONS = 20
WIDE = np.longdouble


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and its unit eigenvectors as columns, to double precision.

    Starts from the single-precision solution. Corrections follow from how far the vectors X are from
    orthonormal (I - X'X) and from making the matrix diagonal (X'AX). Where two eigenvalues differ by less
    than the remaining error, that can't tell their vectors apart: they are only kept orthonormal, and
    the matrix within their common space is solved in double precision, less its mean diagonal.
    """
    wide = matrix.astype(WIDE)
    size = max(float(np.abs(matrix).max(initial=0)), np.finfo(float).tiny)
    x = np.linalg.eigh((matrix / size).astype(np.float32))[1].astype(WIDE)
    wide = wide / size
    one = np.eye(len(matrix), dtype=WIDE)
    for _ in range(MOST_CORRECTIONS):
        loss, inside = one - x.T @ x, x.T @ wide @ x
        inside = (inside + inside.T) / 2
        values = np.diag(inside) / (1 - np.diag(loss))
        off = inside - np.diag(np.diag(inside))
        if max(np.abs(off).max(), np.abs(loss).max()) < np.finfo(float).eps / 8:
            break
        doubt = 2 * (np.sqrt((off**2).sum()) + np.sqrt((wide**2).sum()) * np.sqrt((loss**2).sum()))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > doubt
        means = (values[None, :] + values[:, None]) / 2
        # The turn is exactly antisymmetric, so rounding can't spoil the right angles between vectors.
        turn = np.where(apart, (off + means * loss) / np.where(apart, gaps, 1), 0)
        x = x + x @ (loss / 2 + turn)
        order = np.argsort(values)
        for close in np.split(order, np.flatnonzero(np.diff(values[order]) > doubt) + 1):
            if len(close) > 1:
                x[:, close] = solved_within(wide, x[:, close])
    values = np.einsum("ij,ik,kj->j", x, wide, x, optimize=True) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    x = x[:, order] / np.sqrt((x[:, order] ** 2).sum(axis=0))
    sign = np.where(x[np.abs(x).argmax(axis=0), np.arange(x.shape[1])] < 0, -1, 1)
    return (values[order] * size).astype(float), (x * sign).astype(float)


def solved_within(matrix: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Turn the columns of ``x`` within the space they span so that they diagonalise ``matrix`` there."""
    inside = x.T @ matrix @ x
    inside = (inside + inside.T) / 2 - np.trace(inside) / len(inside) * np.eye(len(inside), dtype=WIDE)
    largest = np.abs(inside).max()
    if largest < np.finfo(float).eps / 100:
        return x
    return x @ np.linalg.eigh((inside / largest).astype(float))[1].astype(WIDE)


def summed(rows: DataFrame, parts: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int], column: str) -> np.ndarray:
    """The sum of ``parts(values)``, matrices of ``shape``, over all batches of an array column.

    A task adds up its own rows. Then each line of the matrix is added up over all tasks, in
    order of their number, so that only one matrix reaches Spark's driver.
    """

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            if len(batch):
                total += parts(values_of(batch[column]))
        lines = [pa.array(np.arange(shape[0]), pa.int32()), pa.array([TaskContext.get().partitionId()] * shape[0], pa.int32())]
        yield pa.RecordBatch.from_arrays([*lines, pa.array([x.tobytes() for x in total], pa.binary())], ["line", "task", "sums"])

    def add_lines(lines: pa.Table) -> pa.Table:
        sums = np.frombuffer(b"".join(lines.sort_by("task")["sums"].to_pylist())).reshape(len(lines), -1).sum(axis=0)
        return pa.table({"line": lines["line"][:1], "sums": pa.array([sums.tobytes()], pa.binary())})

    lines = rows.select(column).mapInArrow(add, "line int, task int, sums binary").groupBy("line").applyInArrow(add_lines, "line int, sums binary")
    total = np.zeros(shape)
    for line, sums in lines.collect():
        total[line] = np.frombuffer(sums)
    return total


def values_of(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def squared_deviations(centred: np.ndarray) -> list[Decimal]:
    """Exact sums of the squares in each row of whole numbers."""
    if np.abs(centred).max(initial=0).astype(float) ** 2 * centred.shape[1] < 1 << 62:
        return [Decimal(x) for x in (centred**2).sum(axis=1).tolist()]
    return [Decimal(sum(x * x for x in row)) for row in centred.tolist()]


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The first ``components`` whitened components of each row of ``embeddings (vec_id, embedding)``.

    An entry c counts as the whole number ``floor(64 * c) + 1000000``. Mean and covariance are those of
    the different vectors, each taken once. Returns per row and component: ``vec_id, component`` (from 1, by
    falling variance), ``n`` (different vectors), ``deviation`` (n squared times the squared distance from
    the mean, exact), ``whitened``, ``explained`` (the component's share of the variance), and ``identity_error``
    (how far the covariance of the whitened vectors is from the identity).

    Rows whose vector is null or empty, or holds null, non-finite or huge entries (over 2**40), take no part, nor do
    vectors of another length than most. Components without variance are left out, so equal vectors give no rows.
    """
    usable = "size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) <= 1099511627776)"
    levels = f"transform(embedding, x -> cast(floor({STEPS_PER_UNIT} * cast(x as double)) as bigint) + {LEVEL_OF_ZERO})"
    rows = embeddings.where(usable).select("vec_id", F.expr(levels).alias("levels"))
    sizes = rows.groupBy(F.size("levels").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = (
        f"vec_id {embeddings.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), "
        "whitened double, explained double, identity_error double"
    )
    if not sizes:
        return embeddings.sparkSession.createDataFrame([], schema)
    size = sizes["size"]
    rows = rows.where(F.size("levels") == size)
    vectors = stored(rows.select("levels").distinct())
    n, *sums = vectors.agg(F.count(F.lit(1)), *[F.sum(F.col("levels")[i]) for i in range(size)]).first()
    whole, rest = np.array([divmod(x, n) for x in sums], np.int64).T

    def centred(values: np.ndarray) -> np.ndarray:
        return (values - whole) - rest / n

    def products(values: np.ndarray) -> np.ndarray:
        near = centred(values)
        return near.T @ near

    covariance = summed(vectors, products, (size, size), "levels") / n
    variances, axes = eigenvectors((covariance + covariance.T) / 2)
    kept = min(components, int((variances > size * np.finfo(float).eps * variances.sum()).sum()))
    if not kept:
        return embeddings.sparkSession.createDataFrame([], schema)
    explained = variances[:kept] / np.trace(covariance)
    to_whitened = axes[:, :kept] / np.sqrt(variances[:kept])

    def moments(values: np.ndarray) -> np.ndarray:
        white = centred(values) @ to_whitened
        return np.vstack([white.sum(axis=0), white.T @ white])

    mean, *second = summed(vectors, moments, (kept + 1, kept), "levels") / n
    error = float(np.abs(np.array(second) - np.outer(mean, mean) - np.eye(kept)).max())

    def transform(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            values, count = values_of(batch["levels"]), len(batch) * kept
            each = np.repeat(np.arange(len(batch)), kept)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, kept + 1), len(batch)), pa.int32()),
                    pa.array(np.full(count, n), pa.int64()),
                    pa.array(squared_deviations((values - whole) * n - rest), pa.decimal128(38, 0)).take(pa.array(each)),
                    pa.array((centred(values) @ to_whitened).ravel()),
                    pa.array(np.tile(explained, len(batch))),
                    pa.array(np.full(count, error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(transform, schema)
