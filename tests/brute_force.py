"""Brute-force NumPy reference implementations of the distributed models and metrics."""

import numpy as np
import pandas as pd


def roc_auc(labels, scores) -> float:
    """Return the fraction of (positive, negative) pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(margins).mean() + 1) / 2)


def select_best_features(
    train_df: pd.DataFrame, feature_cols: list[str], k: int
) -> list[str]:
    """Select the top ``k`` features by absolute label correlation (equivalently, by ANOVA F)."""
    non_constant_cols = [name for name in feature_cols if train_df[name].nunique() > 1]
    abs_corr = train_df[non_constant_cols].corrwith(train_df.label).abs()
    return [name for name in feature_cols if name in abs_corr.nlargest(k)]


def distances(points: np.ndarray, query: np.ndarray, metric: str) -> np.ndarray:
    """Return each point's distance to the query, rounded to the precision of the k-NN search."""
    if metric == "manhattan":
        return np.abs(points - query).sum(axis=1).round(6)
    squared_dists = ((points - query) ** 2).sum(axis=1)
    return (np.sqrt(squared_dists) if metric == "euclidean" else squared_dists).round(6)


def neighbour_scores(
    train_df: pd.DataFrame, query_df: pd.DataFrame, feature_cols, estimator
) -> np.ndarray:
    """Compute each row's k-NN score by exhaustive search over its store's training rows."""
    train_by_store = {
        store: (store_df[feature_cols].to_numpy(float), store_df.label.to_numpy())
        for store, store_df in train_df.sort_values(["item_nbr", "week_start"]).groupby(
            "store_nbr"
        )
    }
    scores = np.zeros(len(query_df))
    queries = query_df[feature_cols].to_numpy(float)
    for i, (store, query) in enumerate(zip(query_df.store_nbr, queries, strict=True)):
        if store in train_by_store:
            points, labels = train_by_store[store]
            dists = distances(points, query, estimator.metric)
            nearest = dists.argsort(kind="stable")[: estimator.n_neighbors]
            dists = dists[nearest] ** (
                0.5 if estimator.metric == "squared_euclidean" else 1
            )
            weights = np.ones(len(nearest))
            if estimator.weighting == "distance":
                weights = (dists == 0) * 1.0 if dists[0] == 0 else 1 / dists
            scores[i] = np.average(labels[nearest], weights=weights)
    return scores.round(12)


def optimality_gap(
    features: np.ndarray, labels: np.ndarray, weights, loss_weight: float
) -> float:
    """Return the largest KKT violation of an L1-regularised logistic regression fit.

    The last element of ``weights`` is the intercept. At the optimum, the loss gradient cancels the
    penalty for nonzero weights and is bounded by it for zero weights. Each feature's violation is
    measured relative to that feature's norm.
    """
    features = np.column_stack([features, np.ones(len(features))])
    weights = np.asarray(weights)
    neg_gradient = (
        loss_weight * (labels - (1 + np.tanh(features @ weights / 2)) / 2) @ features
    )
    penalty = np.append(np.ones(len(weights) - 1), 0)
    violation = np.where(
        weights == 0,
        np.abs(neg_gradient) - penalty,
        np.abs(neg_gradient - penalty * np.sign(weights)),
    )
    return float((violation / (1 + np.linalg.norm(features, axis=0))).max())
