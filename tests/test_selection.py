"""Tests for feature selection and scaling."""

import math

import pytest

from shelfcast.columns import FEATURE_COLUMNS
from shelfcast.models.selection import Scaler, f_values, select_features
from shelfcast.operators.grid import is_last_week


def test_f_values_and_ranking_match_hand_computed_results(spark):
    df = spark.createDataFrame(
        [(int(x > 4), x) for x in (1, 2, 3, 5, 6, 7)], "label int, x int"
    )
    df = df.selectExpr(
        "*", "x AS twin", "0.1D AS flat", "int(NULL) AS blank", "label = 1 AS exact"
    )
    actual = f_values(df, ["flat", "x", "exact", "twin", "blank"])
    assert list(actual) == ["exact", "twin", "x", "blank", "flat"]
    assert list(actual.values()) == pytest.approx([math.inf, 24, 24, None, None])


def test_f_values_are_invariant_to_large_offset(spark):
    df = spark.range(500).selectExpr(
        "int(id % 2) label", "id % 2 + sin(id) x", "id % 7 + 1 n"
    )
    df = df.selectExpr("*", "x * 3 + 1e8 AS moved")
    unweighted = f_values(df.selectExpr("*", "explode(sequence(1, n))"), ["x", "moved"])
    weighted = f_values(df.withColumnRenamed("n", "n_rows"), ["x", "moved"])
    assert [*unweighted.values(), *weighted.values()] == pytest.approx(
        [unweighted["x"]] * 4, rel=1e-6
    )


def test_selection_distinguishes_highly_predictive_features(spark):
    feature_exprs = [
        f"label * {effect} + randn({n}) AS x{n}"
        for n, effect in enumerate((0.5, 4, 1, 2))
    ]
    df = (
        spark.range(20_000)
        .selectExpr("int(id % 2) AS label")
        .selectExpr("label", *feature_exprs)
    )
    assert select_features(df, 2, ["x0", "x1", "x2", "x3"]) == ["x1", "x3"]


def test_f_values_match_for_compact_and_wide_panel(sample_panel):
    labelled_panel = sample_panel.where(~is_last_week())
    assert f_values(labelled_panel) == pytest.approx(
        f_values(labelled_panel.cells(FEATURE_COLUMNS))
    )


def test_scaler_uses_population_stddev_and_zeroes_constant_features(spark):
    df = spark.range(3).selectExpr("id AS x", "0.1D AS flat")
    scaled = df.select(Scaler.fit(df, ["x", "flat"]).vector()).collect()
    values = [value for row in scaled for value in row.vector]
    assert values == pytest.approx([-(1.5**0.5), 0, 0, 0, 1.5**0.5, 0])
