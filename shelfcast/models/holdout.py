"""Split the feature panel into train and test sets, and evaluate holdout forecasts."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import LABEL
from shelfcast.operators import grid, metrics
from shelfcast.operators.joins import union_all
from shelfcast.operators.panel import Panel, PanelSource
from shelfcast.operators.splits import TEST, TRAIN, grid_split
from shelfcast.runtime import checkpoint, create_small_df


class Holdout(NamedTuple):
    """A chronological train/test split of a panel's labelled cells."""

    train: Panel
    test: Panel


def split_holdout(panel: Panel, test_ratio: float) -> Holdout:
    """Hold out the latest labelled weeks of each series as the test set."""
    labelled = panel.where(~grid.is_last_week())
    return Holdout(
        *(labelled.where(grid_split(test_ratio) == split) for split in (TRAIN, TEST))
    )


def build_holdout(
    spark: SparkSession, source: PanelSource, test_ratio: float
) -> Holdout:
    """Split the panel chronologically, first building it from the raw tables if needed."""
    return split_holdout(Panel.of(spark, source), test_ratio)


def build_feature_index(spark: SparkSession, feature_cols: Sequence[str]) -> DataFrame:
    """Build a table mapping each ``feature`` name to its index (``place``) in the feature vector."""
    return create_small_df(
        spark, list(enumerate(feature_cols)), "place int, feature string"
    )


def get_feature_names(feature_index_df: DataFrame) -> list[str]:
    """Return the feature names from a :func:`build_feature_index` table, in vector order."""
    return [row.feature for row in sorted(feature_index_df.collect())]


def compute_model_metrics(forecasts_by_model: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row and outcome counts, accuracy, precision, recall, F1 and ROC AUC per ``model``."""
    forecasts_df = union_all(
        df.select(F.lit(name).alias("model"), LABEL, "score", "prediction")
        for name, df in forecasts_by_model.items()
    )
    metrics_df = metrics.binary_scores(metrics.outcome_counts(forecasts_df, ["model"]))
    auc_df = metrics.roc_area(metrics.score_counts(forecasts_df, ["model"]), ["model"])
    return metrics_df.join(auc_df, "model").selectExpr(
        "model",
        "n_positive + n_negative AS n_test",
        "n_positive",
        *metrics_df.columns[1:],
        "roc_auc"
    )


def evaluation_reports(forecasts_df: DataFrame) -> dict[str, DataFrame]:
    """Build evaluation reports from materialized forecasts.

    Returns ``metrics``, ``confusion_matrix``, ``class_report`` and ``roc_curve``.
    """
    outcome_counts_df = checkpoint(metrics.outcome_counts(forecasts_df))
    score_counts_df = metrics.score_counts(forecasts_df)
    roc_auc = metrics.roc_area(score_counts_df).select("roc_auc").scalar()
    return {
        "metrics": metrics.binary_scores(outcome_counts_df).withColumn(
            "roc_auc", roc_auc
        ),
        "confusion_matrix": metrics.confusion_matrix(outcome_counts_df),
        "class_report": metrics.classification_report(outcome_counts_df),
        "roc_curve": metrics.roc_curve(score_counts_df),
    }
