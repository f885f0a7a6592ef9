"""Whitening of embeddings on their principal components.

The covariance is gathered over all vectors by Spark. Its eigenvectors are first
found in single precision and then refined by matrix products in higher precision
(the iteration of Ogita and Aishima), which about doubles their right digits in
each step. Where eigenvalues lie too close together for that, a small problem is
solved for their vectors alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlake.llm.storage import written

STEPS = 64  # entries count in steps of 1/64
LARGEST = 2.0**56  # beyond it, no long holds an entry's steps
SLICE = 1 << 20  # entries worked on at a time


def refined(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Eigenvalues, better eigenvectors and the size of the correction, from
    approximate eigenvectors of a symmetric matrix.

    Everything is worked out in the precision of the arguments. Vectors whose
    eigenvalues can't be told apart yet are only made orthogonal; then the matrix,
    less their common eigenvalue, is solved within the space that they span.
    """
    unit = np.eye(len(matrix), dtype=matrix.dtype) - vectors.T @ vectors
    inner = vectors.T @ matrix @ vectors
    values = np.diag(inner) / (1 - np.diag(unit))
    norm = lambda m: np.sqrt((m * m).sum())
    apart = 2 * (norm(inner - np.diag(values)) + norm(matrix) * norm(unit))
    gaps = values - values[:, None]
    near = np.abs(gaps) <= apart
    change = np.where(near, unit / 2, (inner + values * unit) / np.where(near, 1, gaps))
    vectors = vectors + vectors @ change
    order = np.argsort(values)
    for some in np.split(order, np.flatnonzero(np.diff(values[order]) > apart) + 1):
        if len(some) > 1:
            own = vectors[:, some]
            rest = own.T @ (matrix @ own - values[some].mean() * own)
            size = np.abs(rest).max() or 1
            vectors[:, some] = own @ np.linalg.eigh((rest / size).astype(np.float64))[1]
    return values, vectors, float(np.abs(change).max())


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and its unit eigenvectors
    as columns, both right to double precision."""
    scale = np.abs(matrix).max() or 1.0
    vectors = np.linalg.eigh((matrix / scale).astype(np.float32))[1]
    for precision in (np.float64, np.longdouble):
        exact, vectors, changes = (matrix / scale).astype(precision), vectors.astype(precision), []
        # Right digits double in each step, until rounding alone is left.
        while len(changes) < 3 or changes[-1] < changes[-2] / 2:
            values, vectors, change = refined(exact, vectors)
            changes.append(change)
    vectors = vectors + vectors @ (np.eye(len(matrix)) - vectors.T @ vectors) / 2
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(np.float64), vectors[:, order].astype(np.float64)


def covariance(vectors: DataFrame, size: int, dims: int, centred: Callable[[np.ndarray], np.ndarray],
               matrices: Callable[[pa.Array], Iterator[np.ndarray]]) -> np.ndarray:
    """Covariance, with divisor ``size``, of what ``centred`` makes of the matrices in
    the column ``x``: ``dims`` columns whose mean is zero. Each task adds up its own
    products, of which Spark adds up those of each place."""
    upper = np.triu_indices(dims)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            for matrix in map(centred, matrices(batch["x"])):
                total += matrix.T @ matrix
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["place", "value"])

    sums = vectors.mapInArrow(products, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    places = sums["place"].to_numpy()
    found = np.zeros((dims, dims))
    found[upper[0][places], upper[1][places]] = sums["value"].to_numpy() / size
    return found + np.triu(found, 1).T


def whiten(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", components: int = 16) -> DataFrame:
    """Each vector on the first ``components`` principal components, scaled so that
    they have variance one and no covariance.

    An entry c counts as x = floor(64 * c) + 1000000. The components are those of all
    distinct x vectors; equal ones count once. Returns for each row and component
    ``id``, ``component`` (from 1, by falling variance), ``n`` (distinct vectors),
    ``deviation`` (sum of (n * x - sum of all x)^2 over the entries, exact),
    ``whitened``, ``explained`` (share of the whole variance) and ``identity_error``
    (largest difference of the whitened vectors' covariance from the identity).

    Left out are vectors that are null or empty, that hold null, infinite entries,
    NaN or entries beyond 2^56, and those of another length than most (of equally
    frequent lengths, the greatest counts). Rows with equal or null ids stay. A
    component without variance has null as ``whitened``.
    """
    entries = F.col("vector")
    given = vectors.select(vectors[id].alias("id"), vectors[vector].cast("array<double>").alias("vector")).where(
        (F.array_max(entries) <= LARGEST) & (F.array_min(entries) >= -LARGEST) & ~F.exists(entries, F.isnull))
    id_type = given.schema["id"].dataType.simpleString()
    result = (f"id {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    length = given.groupBy(F.size(entries).alias("dims")).agg(
        F.count("*").alias("rows"), F.max(F.greatest(F.array_max(entries), -F.array_min(entries))).alias("top")
    ).orderBy(F.desc("rows"), F.desc("dims")).first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], result)
    dims, most = length["dims"], int(STEPS * length["top"]) + 1
    given, kind = given.where(F.size(entries) == dims), np.min_scalar_type(-most)
    rows = max(1, SLICE // dims)

    def steps(column: pa.Array) -> Iterator[np.ndarray]:
        for i in range(0, len(column), rows):
            yield np.floor(STEPS * column.slice(i, rows).flatten().to_numpy()).astype(np.int64).reshape(-1, dims)

    def stored(column: pa.Array) -> Iterator[np.ndarray]:
        for i in range(0, len(column), rows):
            yield np.frombuffer(b"".join(column.slice(i, rows).to_pylist()), kind).astype(np.int64).reshape(-1, dims)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for matrix in steps(batch["vector"]):
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in matrix.astype(kind)], pa.binary())], ["x"])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dims + 1, object)  # the last one counts the vectors
        for batch in batches:
            for matrix in stored(batch["x"]):
                total[:dims] += (matrix >> 20).sum(axis=0).astype(object) * 2**20 + (matrix & (2**20 - 1)).sum(axis=0)
                total[dims] += len(matrix)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(dims + 1)), pa.array(list(total), pa.decimal128(38))], ["place", "total"])

    distinct = written(given.select("vector").mapInArrow(packed, "x binary").distinct(), "distinct-vectors")
    totals = {r.place: int(r.total) for r in distinct.mapInArrow(sums, "place long, total decimal(38,0)").groupBy("place").agg(
        F.sum("total").alias("total")).collect()}
    n, total = totals[dims], np.array([totals[i] for i in range(dims)], object)
    # The mean as whole steps and the rest below one, so that nothing is rounded before the difference.
    whole, rest = (total // n).astype(np.int64), (total % n / n).astype(np.float64)
    exact = np.int64 if dims * (2 * n * most) ** 2 < 2**63 else object
    centred = lambda matrix: (matrix - whole) - rest

    spread = covariance(distinct, n, dims, centred, stored)
    variances, axes = eigenvectors(spread)
    explained = variances[:components] / (np.trace(spread) or 1)
    varied = variances[:components] > dims * np.finfo(np.float64).eps * variances[0]
    scaled = axes[:, :components][:, varied] / np.sqrt(variances[:components][varied])
    spread = covariance(distinct, n, scaled.shape[1], lambda matrix: centred(matrix) @ scaled, stored)
    error = np.abs(spread - np.eye(len(spread))).max(initial=0)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, matrix in enumerate(steps(batch["vector"])):
                row = np.repeat(np.arange(len(matrix)), len(varied))
                whitened = np.full((len(matrix), len(varied)), np.nan)
                whitened[:, varied] = centred(matrix) @ scaled
                deviation = ((n * matrix.astype(exact) - total.astype(exact)) ** 2).sum(axis=1).astype(object)
                yield pa.RecordBatch.from_arrays([
                    batch["id"].take(pa.array(i * rows + row)),
                    pa.array(np.tile(np.arange(1, len(varied) + 1, dtype=np.int32), len(matrix))),
                    pa.array(np.full(len(row), n)), pa.array(list(deviation), pa.decimal128(38)).take(pa.array(row)),
                    pa.array(whitened.ravel(), from_pandas=True), pa.array(np.tile(explained, len(matrix))),
                    pa.array(np.full(len(row), error))], [x.split()[0] for x in result.split(", ")])

    return given.mapInArrow(projected, result)
