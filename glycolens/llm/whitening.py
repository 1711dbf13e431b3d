"""Whitening embeddings: uncorrelated components of unit variance.

The principal components come from a QR factorisation of the centred vectors, not from
their covariance, so small components keep their precision. Only the vectors' products
with each other's columns leave the tasks: each pass sums such a matrix over the
cluster, factors it (with a small shift, so that the factor exists for nearly dependent
columns too) and divides the vectors by the factor, until the columns are orthonormal.
The product of the factors has the singular values and directions of all vectors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glycolens.session import materialize

EPSILON = np.finfo(float).eps
MOST_PASSES = 12
LONG = 1 << 63


def whole_vectors(vectors: DataFrame, scale: int = 256, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, the vector times ``scale`` rounded down, of all usable rows.

    Null vectors and those with null or non-finite entries are left out."""
    entry = F.col(vector_col)
    finite = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (vectors.where(entry.isNotNull() & finite)
            .select(F.col(id_col).alias("vec_id"),
                    F.transform(entry, lambda c: F.floor(c.cast("double") * scale)).alias("x")))


def _block(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def sum_over_rows(vectors: DataFrame, width: int, of_block: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of the matrices that ``of_block`` makes of blocks of vectors.

    Every task adds up its own, and Spark adds the tasks' entries, so the driver gets one matrix."""
    def partial(batches):
        total = sum(of_block(_block(batch.column("x"), width)) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            at, value = np.arange(total.size), total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(value, pa.float64())], ["at", "value"])

    entries = (vectors.select("x").mapInArrow(partial, "at long, value double")
               .groupBy("at").agg(F.sum("value").alias("value")).toPandas().sort_values("at"))
    return entries["value"].to_numpy()


def solve_rows(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of the triangular ``upper``, column by column."""
    out = np.zeros_like(rows)
    for j in range(len(upper)):
        out[:, j] = (rows[:, j] - out[:, :j] @ upper[:j, j]) / upper[j, j]
    return out


def principal_components(distinct: DataFrame, mean: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Singular values, falling, and unit directions (as columns) of the centred vectors."""
    width = len(mean)
    factors: list[np.ndarray] = []

    def gram(block: np.ndarray) -> np.ndarray:
        rows = block - mean
        for factor in factors:
            rows = solve_rows(rows, factor)
        return rows.T @ rows

    product = np.eye(width)
    while True:
        inner = sum_over_rows(distinct, width, gram).reshape(width, width)
        inner = (inner + inner.T) / 2
        size = np.trace(inner)
        # Done when the columns are orthonormal; those that depend on others may be zero.
        orthonormal = factors and np.abs(inner @ inner - inner).max() < 64 * width * EPSILON
        if orthonormal or not size or len(factors) == MOST_PASSES:
            break
        shift = 11 * width * (width + 1) * EPSILON * size if np.linalg.cond(inner) > 1e8 else 0.0
        factor = np.linalg.cholesky(inner + shift * np.eye(width)).T
        factors.append(factor)
        product = factor @ product
    values, directions = np.linalg.eigh(inner)
    root = (directions * np.sqrt(np.maximum(values, 0))) @ directions.T
    _, singular, turned = np.linalg.svd(root @ product)
    return singular, turned.T


def exact_deviation(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum of ``(n * x - sums) ** 2`` of every row; null where it does not fit into a long."""
    largest = n * int(np.abs(x.astype(float)).max(initial=0)) + max(map(abs, sums))
    if largest ** 2 * len(sums) < LONG // 2:
        return ((n * x - np.array(sums, np.int64)) ** 2).sum(1).tolist()
    exact = ((n * x.astype(object) - np.array(sums, object)) ** 2).sum(1)
    return [value if value < LONG else None for value in exact]


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Project every vector on the ``components`` largest principal components, each scaled to variance 1.

    One row per usable vector and component: ``vec_id``, ``component`` (from 1),
    ``n`` (different vectors), ``deviation`` (exact squared distance from the mean, times
    ``n`` squared, of the vectors as whole numbers), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (largest difference
    between the covariance of the whitened vectors and the identity).

    Vectors are rounded down to multiples of ``1 / scale``. Each different vector counts
    once in the fit, so copies don't weigh more, but every row gets its result. Vectors
    that are null or hold null or non-finite entries are left out, as are those of
    another length than most. Data with fewer independent directions than ``components``
    have fewer components, and equal vectors alone, or none, give no rows.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, scale, id_col, vector_col)
    id_type = rows.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {id_type}, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    distinct = materialize(rows.select("x").distinct(), "different-vectors")
    lengths = (distinct.groupBy(F.size("x").alias("width")).count()
               .orderBy(F.desc("count"), F.desc("width")).head(1))
    if not lengths or not lengths[0]["width"]:
        return spark.createDataFrame([], schema)
    width, n = lengths[0]
    distinct = distinct.where(F.size("x") == width)
    wide = "decimal(38,0)"
    sums = [int(total) for total in distinct.agg(
        *[F.sum(F.col("x")[i].cast(wide)).cast(wide).alias(f"s{i}") for i in range(width)]).first()]
    mean = np.array([total / n for total in sums])
    singular, directions = principal_components(distinct, mean)
    kept = min(components, int((singular > singular[0] * width * EPSILON).sum()))
    if not kept:
        return spark.createDataFrame([], schema)
    explained = singular[:kept] ** 2 / (singular ** 2).sum()
    project = directions[:, :kept] / (singular[:kept] / np.sqrt(n))

    def moments(block: np.ndarray) -> np.ndarray:
        scores = (block - mean) @ project
        return np.vstack([scores.T @ scores, scores.sum(0)])

    *inner, total = sum_over_rows(distinct, width, moments).reshape(kept + 1, kept) / n
    error = float(np.abs(np.array(inner) - np.outer(total, total) - np.eye(kept)).max())

    def score(batches):
        for batch in batches:
            x = _block(batch.column("x"), width)
            many = len(x) * kept
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), kept))),
                 pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(many, n)),
                 pa.array([value for value in exact_deviation(x, n, sums) for _ in range(kept)], pa.int64()),
                 pa.array(((x - mean) @ project).ravel()), pa.array(np.tile(explained, len(x))),
                 pa.array(np.full(many, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.where(F.size("x") == width).mapInArrow(score, schema)


def whiten_job(spark: SparkSession, base: str) -> DataFrame:
    """Whiten the ``embeddings`` table."""
    return whiten(spark.read.parquet(f"{base}/embeddings.parquet"))
