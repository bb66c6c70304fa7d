"""Tests for computation shared across cross-validation folds."""

import pytest

from shelfcast.models import selection
from shelfcast.models.holdout import split_holdout
from shelfcast.operators.splits import FOLD_CUTS


@pytest.fixture(scope="module")
def train(sample_panel):
    return split_holdout(sample_panel, 0.25).train


def test_pooled_feature_ranking_matches_per_fold_ranking(train):
    folds = FOLD_CUTS["weeks"](train.cells())[::-1]
    for fold, pooled in zip(
        folds, selection.f_values_by_fold(train, folds), strict=True
    ):
        expected = selection.f_values(train.where_cells(fold.trains()))
        assert pooled == pytest.approx(expected, rel=1e-9, abs=1e-9)
        assert list(pooled)[:25] == list(expected)[:25]
