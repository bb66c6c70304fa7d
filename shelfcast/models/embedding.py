"""Embed the rows of a sparse matrix by projecting them onto its leading singular vectors.

Uses subspace iteration (Halko et al., "Finding Structure with Randomness", 2011). Each matrix
product is a join and an aggregation, so it scales in both rows and columns. Only square matrices
of the subspace dimension are collected to the driver.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.models.arrays import to_lists, to_matrix
from shelfcast.operators.joins import join_lookup
from shelfcast.runtime import checkpoint

# Extra components tracked beyond those requested, so that the leading ones converge faster.
N_OVERSAMPLES = 24
# Stop when doubling the passes, at the latest gain per pass, would add less than this fraction.
TOLERANCE = 2e-3
DECIMALS = 9


def _sparse_matmul(
    entries_df: DataFrame,
    vectors_df: DataFrame,
    join_key: str,
    group_key: str,
    width: int,
) -> DataFrame:
    """Join entries to vectors on ``join_key`` and sum ``value * vector`` by ``group_key``."""
    sums_sql = ", ".join(f"sum(value * vector[{i}])" for i in range(width))
    joined_df = join_lookup(entries_df, vectors_df, [join_key], "inner")
    return joined_df.groupBy(group_key).agg(F.expr(f"array({sums_sql}) AS vector"))


def _gram_matrices(df: DataFrame, width: int) -> np.ndarray:
    """Compute ``basis.T @ vector`` and ``vector.T @ vector`` over all rows."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, width, width))
        for batch in batches:
            basis, vector = (to_matrix(column, width) for column in batch.columns)
            sums += [basis.T @ vector, vector.T @ vector]
        yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})

    partial_sums_df = df.select("basis", "vector").mapInArrow(
        compute_partial_sums, "cell long, part double"
    )
    totals = np.zeros(2 * width**2)
    for cell, total in partial_sums_df.groupBy("cell").sum("part").collect():
        totals[cell] = total
    return totals.reshape(2, width, width)


def _principal_axes(
    gram: np.ndarray, scatter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the coefficients and energy (sum of squares) of each orthonormal axis, largest first."""
    eigvals, eigvecs = np.linalg.eigh((gram + gram.T) / 2)
    is_nonzero = eigvals > 1e-12 * eigvals[-1]
    eigvecs, whitening = eigvecs[:, is_nonzero], eigvecs[:, is_nonzero] / np.sqrt(
        eigvals[is_nonzero]
    )
    whitened_scatter = whitening.T @ scatter @ whitening
    # Break ties between equal eigenvalues with a small fixed perturbation, for reproducibility.
    perturbation = (
        (eigvecs.T * np.linspace(1e-6, 0, len(eigvecs)))
        @ eigvecs
        * whitened_scatter.trace()
    )
    coeffs = (
        whitening
        @ np.linalg.eigh(whitened_scatter + perturbation).eigenvectors[:, ::-1]
    )
    coeffs *= np.sign(
        coeffs[np.abs(coeffs).argmax(axis=0), np.arange(is_nonzero.sum())]
    )
    return coeffs, np.einsum("ij,ik,kj->j", coeffs, scatter, coeffs)


def _project_vector(coeffs: np.ndarray, n_components: int) -> Column:
    """Multiply ``vector`` by the first ``n_components`` columns of ``coeffs``, zero-padded if needed."""
    matrix = np.pad(coeffs, [(0, 0), (0, n_components)])[:, :n_components]

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return to_lists(to_matrix(vectors, len(matrix)) @ matrix)

    return project("vector")


def compute_svd_embeddings(entries_df: DataFrame, n_components: int) -> DataFrame:
    """Compute an ``embedding`` per ``row`` from materialized (``row``, ``column``, ``value``) entries.

    The ``n_components`` orthonormal directions maximize the retained sum of squares of the rows.
    The data is not centred. Coordinates beyond the rank of the matrix are 0.
    """
    if n_components < 1:
        raise ValueError("An embedding needs a length of 1 or more")
    width = n_components + N_OVERSAMPLES
    random_vector = F.expr(
        f"transform(sequence(1, {width}), n -> xxhash64(`row`, n) / pow(2, 63))"
    )
    basis_df = entries_df.select("row").distinct().withColumn("vector", random_vector)
    retained_energy, prev_gain = 0.0, 0.0
    for n_passes in count(1):
        directions_df = _sparse_matmul(entries_df, basis_df, "row", "column", width)
        projected_df = _sparse_matmul(entries_df, directions_df, "column", "row", width)
        projected_df = checkpoint(
            projected_df.join(basis_df.withColumnRenamed("vector", "basis"), "row")
        )
        coeffs, energies = _principal_axes(*_gram_matrices(projected_df, width))
        gain = energies[:n_components].sum() - retained_energy
        retained_energy = energies[:n_components].sum()
        is_converging = n_passes > 2 and gain <= prev_gain + 1e-12 * retained_energy
        if len(energies) < width or (
            is_converging and n_passes * gain <= TOLERANCE * retained_energy
        ):
            embedding = F.transform(
                _project_vector(coeffs, n_components), lambda x: F.round(x, DECIMALS)
            )
            return projected_df.select("row", embedding.alias("embedding"))
        basis_df = projected_df.select(
            "row", _project_vector(coeffs / np.sqrt(energies), width).alias("vector")
        )
        prev_gain = gain
