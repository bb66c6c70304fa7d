"""Tests for store embeddings against a full SVD and brute-force nearest neighbor search."""

import numpy as np
import pandas as pd
import pytest

from shelfcast import StoredTable
from shelfcast.models.embedding import compute_svd_embeddings
from shelfcast.plans import embeddings
from shelfcast.plans.shared_sql import build_query
from shelfcast.runtime import checkpoint, create_small_df
from tests import made_up
from tests.compare import run_sql

WEEKS_ON_SALE = build_query("""
    SELECT store_nbr, item_nbr, sum(ordered)::INT AS n_sold, count(*) AS n_weeks
    FROM train_cells GROUP BY ALL""")


def _find_nearest_neighbors(store_ids, vectors) -> list[int]:
    distances = np.linalg.norm(vectors[:, None] - vectors[None], axis=2).round(6)
    np.fill_diagonal(distances, np.inf)
    return list(np.asarray(store_ids)[distances.argmin(axis=1)])


def _assert_principal_components(matrix: np.ndarray, coordinates: np.ndarray) -> None:
    """Assert the coordinates are a projection onto orthonormal axes with near-maximal energy."""
    rank = min(np.linalg.matrix_rank(matrix), coordinates.shape[1])
    components = np.linalg.pinv(matrix) @ coordinates
    assert matrix @ components == pytest.approx(coordinates, abs=1e-6)
    expected_gram = np.diag(np.arange(coordinates.shape[1]) < rank) * 1.0
    assert components.T @ components == pytest.approx(expected_gram, abs=1e-6)
    max_energy = (np.linalg.svd(matrix, compute_uv=False)[:rank] ** 2).sum()
    assert (coordinates**2).sum() >= 0.995 * max_energy


def test_store_embeddings_use_training_week_sales(spark, sample_chain, tmp_path):
    embeddings.store_embeddings(spark, sample_chain, str(tmp_path))
    actual = (
        StoredTable(spark, f"{tmp_path}/store_embeddings")
        .read()
        .sort("store_nbr")
        .toPandas()
    )
    counts = run_sql(sample_chain, WEEKS_ON_SALE).to_pandas()
    profiles = counts.pivot(
        index="store_nbr", columns="item_nbr", values="n_sold"
    ).fillna(0)
    assert list(actual.store_nbr) == list(profiles.index)
    assert list(actual.n_weeks) == list(counts.groupby("store_nbr").n_weeks.max())
    assert list(actual.n_items) == list((profiles > 0).sum(axis=1))
    vectors = np.stack(actual.embedding)
    profiles = profiles.to_numpy()
    _assert_principal_components(
        profiles / np.linalg.norm(profiles, axis=1, keepdims=True), vectors
    )
    assert list(actual.kept_share) == pytest.approx(list((vectors**2).sum(axis=1)))
    assert list(actual.nearest_store) == _find_nearest_neighbors(
        actual.store_nbr, vectors
    )


def test_svd_finds_leading_components_of_random_matrix(spark):
    rng = np.random.default_rng(0)
    matrix = rng.random((150, 400)) * (rng.random((150, 400)) < 0.05)
    rows, columns = matrix.nonzero()
    entries = pd.DataFrame(
        {"row": rows, "column": columns, "value": matrix[rows, columns]}
    )
    embeddings_df = compute_svd_embeddings(
        checkpoint(spark.createDataFrame(entries)), 4
    )
    _assert_principal_components(
        matrix, np.array([row.embedding for row in sorted(embeddings_df.collect())])
    )


def test_nearest_store_is_exact_across_blocks_and_ties(spark):
    vectors = np.random.default_rng(1).integers(0, 6, (90, 2)) * 0.5
    embeddings_df = create_small_df(
        spark, list(enumerate(vectors)), "store_nbr long, embedding array<double>"
    )
    actual = sorted(embeddings.nearest_stores(embeddings_df, 2, slab_rows=32).collect())
    assert [row.nearest_store for row in actual] == _find_nearest_neighbors(
        range(90), vectors
    )


@pytest.mark.parametrize("n_weeks", [6, 3])
def test_single_store_is_zero_padded_or_excluded_without_training_weeks(
    spark, tmp_path, n_weeks
):
    sales = [
        (n, made_up.date_at_offset(7 * n), 1, n % 2, None, None) for n in range(n_weeks)
    ]
    source = made_up.write_tables(tmp_path, daily_sales=sales + sales[:2])
    actual = [
        tuple(row)
        for row in embeddings.store_embeddings(spark, source, length=2).collect()
    ]
    assert [(*row[:3], np.abs(row[3]).tolist(), *row[4:]) for row in actual] == (
        [(1, 4, 2, [1, 0], 1, None)] if n_weeks == 6 else []
    )
