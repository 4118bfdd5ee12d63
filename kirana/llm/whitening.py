"""Whitening of embeddings: decorrelated components of equal variance.

Components are put on a whole-number grid, so that sums over any number of vectors are
exact. Spark sums the means, then the products of the centred vectors; only tables of
dimensions by dimensions reach the driver.

The covariance's eigenvectors are found in single precision and then refined by matrix
multiplications in double precision (Ogita and Aishima), each turn of which about doubles
the number of right digits. Eigenvalues too close to tell apart are solved again within
the space they share.

Rows whose vector is null or has a null or non-finite component take no part, nor do
those of another length than most (the longer one, if two are as common). An empty table
gives an empty result. Components are taken to be smaller than 2 ** 40.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.sources.tables import read_table

#: A component c becomes floor(GRID * c) + ORIGIN.
GRID = 64
ORIGIN = 1_000_000
COMPONENTS = 32
BLOCK_ROWS = 4096
REFINEMENTS = 6


@dataclass
class Whitening:
    """Number of fitted vectors, their exact sums, and the leading components with their variances."""

    rows: int
    sums: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Grid points less the rounded mean, and what rounding took from the mean."""
        middle = self.sums // self.rows
        return points - middle, (self.sums - middle * self.rows) / self.rows

    def apply(self, points: np.ndarray) -> np.ndarray:
        """One column for each component; 0 where a component has no variance."""
        near, rest = self.centred(points)
        scale = np.sqrt(np.where(self.variances > 0, self.variances, np.inf))
        return (near - rest) @ self.vectors / scale

    def deviations(self, points: np.ndarray) -> np.ma.MaskedArray:
        """The exact sum of (rows * point - sums) ** 2 over the dimensions, masked beyond a long."""
        away = points * self.rows - self.sums
        too_large = (away.astype(np.float64) ** 2).sum(1) >= 2.0**63
        return np.ma.masked_array((away * away).sum(1), too_large)


def complete_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows that take part."""
    infinite = F.lit(float("inf"))
    complete = vectors.select("vec_id", "embedding").filter(
        F.col("embedding").isNotNull()
        & F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < infinite))
    )
    size = F.size("embedding")
    usual = complete.groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return complete.filter(size == (usual.size if usual else 0))


def _points(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(GRID * flat).astype(np.int64).reshape(len(column), -1) + ORIGIN


def _total(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of `measure(grid points)`, a matrix; blocks are summed in their task first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = measure(_points(batch["embedding"].slice(at, BLOCK_ROWS)))
                total = part if total is None else total + part
        if total is not None:
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (i, j, total)], ["i", "j", "part"])

    parts = vectors.select("embedding").mapInArrow(run, f"i long, j long, part {kind}")
    exact = "double" if kind == "double" else "decimal(38,0)"
    cells = parts.groupBy("i", "j").agg(F.sum(F.col("part").cast(exact)).alias("total")).collect()
    out = np.zeros((max(c.i for c in cells) + 1, max(c.j for c in cells) + 1), np.float64 if kind == "double" else object)
    for c in cells:
        out[c.i, c.j] = c.total if kind == "double" else int(c.total)
    return out


def refine_eigenvectors(matrix: np.ndarray, vectors: np.ndarray, turns: int = REFINEMENTS) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors of a symmetric matrix from approximate eigenvectors."""
    vectors = vectors.astype(np.float64)
    identity = np.eye(len(matrix))
    size = np.linalg.norm(matrix)
    for _ in range(turns):
        lacking = identity - vectors.T @ vectors
        turned = vectors.T @ matrix @ vectors
        # Only if both are symmetric do the changes keep near vectors at right angles.
        lacking, turned = (lacking + lacking.T) / 2, (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(lacking))
        unsure = 2 * (np.linalg.norm(turned - np.diag(values)) + size * np.linalg.norm(lacking))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > unsure
        change = np.where(apart, (turned + lacking * values) / np.where(apart, gaps, 1), lacking / 2)
        vectors = vectors + vectors @ change
        vectors = _solve_clusters(matrix, vectors, values, unsure)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors) / np.einsum("ij,ij->j", vectors, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _solve_clusters(matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray, unsure: float) -> np.ndarray:
    """Turn the vectors of eigenvalues nearer than `unsure` within their common space."""
    order = np.argsort(values)
    ends = np.flatnonzero(np.diff(values[order]) > unsure) + 1
    for cluster in np.split(order, ends):
        if len(cluster) > 1:
            own = np.linalg.qr(vectors[:, cluster])[0]
            middle = values[cluster].mean()
            inner = own.T @ (matrix @ own - middle * own)
            vectors[:, cluster] = own @ np.linalg.eigh((inner + inner.T) / 2)[1]
    return vectors


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all `vectors` (see `complete_vectors`); None if there are none."""
    if vectors.isEmpty():
        return None
    counted = _total(vectors, lambda x: np.append(x.sum(0), len(x))[None, :], "long")[0]
    rows, sums = int(counted[-1]), counted[:-1].astype(np.int64)
    if not len(sums):
        return None
    middle = sums // rows

    def products(points: np.ndarray) -> np.ndarray:
        near = (points - middle).astype(np.float64)
        return (near.T @ near).astype(np.int64)

    # The sums are whole numbers, so taking the rounding of the mean out of them loses nothing.
    rest = (sums - middle * rows).astype(object)
    scatter = _total(vectors, products, "long") * rows - np.outer(rest, rest)
    covariance = np.array([[cell / rows**2 for cell in line] for line in scatter], np.float64)
    scale = np.abs(covariance).max() or 1.0
    rough = np.linalg.eigh((covariance / scale).astype(np.float32))[1]
    variances, axes = refine_eigenvectors(covariance / scale, rough)
    variances = np.where(variances > len(sums) * np.finfo(np.float64).eps, variances * scale, 0)
    model = Whitening(rows, sums, axes[:, :components], variances[:components], float(np.trace(covariance)))

    def second_moments(points: np.ndarray) -> np.ndarray:
        white = model.apply(points)
        return white.T @ white

    found = _total(vectors, second_moments, "double") / rows
    model.identity_error = float(np.abs(found - np.diag(model.variances > 0)).max())
    return model


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, deviation (exact; null beyond a long) and the whitened components of each vector."""
    held = vectors.sparkSession.sparkContext.broadcast(model)  # dimensions times components

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                points = _points(part["embedding"])
                white = held.value.apply(points)
                deviation = held.value.deviations(points)
                offsets = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [
                        part["vec_id"],
                        pa.array(deviation.data, mask=np.ma.getmaskarray(deviation)),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel())),
                    ],
                    ["vec_id", "deviation", "whitened"],
                )

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"vec_id {kind}, deviation long, whitened array<double>")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of all embeddings, one row for each."""
    vectors = complete_vectors(read_table(spark, folder, "embeddings"))
    model = fit(vectors)
    if model is None:
        columns = "component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, {columns}")
    explained = model.variances / (model.total_variance or 1.0)
    long = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return long.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(explained.tolist()), F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
