"""Naive baseline forecasts that every model is expected to outperform."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import LABEL, SERIES_KEY, STORE, WEEK
from shelfcast.functions.numbers import round_half_up
from shelfcast.operators import cohorts, grid, metrics, splits
from shelfcast.operators.item_weeks import sum_raw_unit_sales
from shelfcast.operators.splits import (
    LONG_HOLDOUT,
    N_FOLDS,
    TEST,
    TRAIN,
    VALIDATE,
    Fold,
)
from shelfcast.runtime import checkpoint, output_folder
from shelfcast.sources.stored import write_tables
from shelfcast.sources.tables import Source, Tables

VOLUME_WEEKS = 12
VOLUME_DECIMALS = 3


def predict_persistence(cells: DataFrame) -> DataFrame:
    """Use the current week's ``ordered`` flag as the score and prediction for next week."""
    return cells.withColumns(
        {"score": F.expr("double(ordered)"), "prediction": F.col("ordered")}
    )


def _persistence_forecasts(spark: SparkSession, source: Source) -> DataFrame:
    return predict_persistence(
        grid.labelled_cells(grid.order_histories(Tables.of(spark, source).sales))
    )


def persistence_confusion(spark: SparkSession, source: Source) -> DataFrame:
    """Return the chain-wide confusion matrix of the persistence baseline."""
    return metrics.confusion_matrix(
        metrics.outcome_counts(_persistence_forecasts(spark, source))
    )


def persistence_baseline(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return the persistence baseline's classification report for each store's mid-frequency items.

    Writes the report as ``class_report``, along with the per-store ``confusion_matrix``.
    """
    histories = cohorts.filter_quantile_range(
        grid.order_histories(Tables.of(spark, source).sales)
    )
    forecasts = predict_persistence(grid.labelled_cells(histories))
    counts = checkpoint(metrics.outcome_counts(forecasts, [STORE]))
    reports = {
        "class_report": metrics.classification_report(counts),
        "confusion_matrix": metrics.confusion_matrix(counts),
    }
    folder = output_folder(spark, output, "persistence_baseline")
    return write_tables(folder, reports)["class_report"]


def binary_metrics(
    spark: SparkSession, source: Source, test_ratio: float = LONG_HOLDOUT
) -> DataFrame:
    """Compute the persistence baseline's holdout accuracy, precision, recall and F1 per store."""
    test = _persistence_forecasts(spark, source).where(
        splits.grid_split(test_ratio) == TEST
    )
    return metrics.binary_scores(metrics.outcome_counts(test, [STORE]))


def persistence_by_fold(train: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Return the validation week range, row counts and persistence accuracy for each fold."""
    validation_filter = f"FILTER (WHERE fold_role = '{VALIDATE}')"
    return (
        splits.expand_folds(train, folds)
        .groupBy("fold")
        .agg(
            F.expr(f"min({WEEK}) {validation_filter} AS first_week"),
            F.expr(f"max({WEEK}) {validation_filter} AS last_week"),
            F.expr(f"count_if(fold_role = '{TRAIN}') AS n_train"),
            F.expr(f"count(*) {validation_filter} AS n_valid"),
            F.expr(f"avg(int(ordered = {LABEL})) {validation_filter} AS accuracy"),
        )
    )


def baseline_cross_validation(
    spark: SparkSession,
    source: Source,
    test_ratio: float = LONG_HOLDOUT,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Compute the persistence baseline's accuracy on the folds used for model tuning."""
    histories = checkpoint(grid.order_histories(Tables.of(spark, source).sales))
    train = grid.labelled_cells(histories).where(splits.grid_split(test_ratio) == TRAIN)
    scores = checkpoint(persistence_by_fold(train, splits.week_folds(train, n_folds)))
    return scores.withColumn("mean_accuracy", scores.agg(F.avg("accuracy")).scalar())


def above_average_baseline(
    spark: SparkSession, source: Source, test_ratio: float = LONG_HOLDOUT
) -> DataFrame:
    """Evaluate the above-average baseline on each store's holdout set.

    The baseline predicts a sale only for items that are ordered more often than average.
    """
    histories = grid.order_histories(Tables.of(spark, source).sales)
    cells = grid.labelled_cells(cohorts.with_above_average(histories, test_ratio))
    test = cells.where(splits.grid_split(test_ratio) == TEST)
    forecasts = test.withColumn("prediction", F.col("above_average"))
    return (
        metrics.outcome_counts(forecasts, [*SERIES_KEY, "above_average"])
        .groupBy(STORE)
        .agg(
            F.sum("above_average").alias("n_items_above"),
            *(F.sum(name).alias(name) for name in metrics.OUTCOMES),
        )
        .select("*", metrics.accuracy())
    )


def _volume_forecasts(spark: SparkSession, source: Source) -> DataFrame:
    histories = grid.item_histories(sum_raw_unit_sales(Tables.of(spark, source).sales))
    volume = grid.trailing_sum("unit_sales", VOLUME_WEEKS)
    cells = grid.labelled_cells(histories, {"volume": volume})
    return cells.withColumn("score", round_half_up(F.col("volume"), VOLUME_DECIMALS))


def roc_points(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the chain-wide ROC curve, scoring next week's sale by trailing 12-week unit sales."""
    return metrics.roc_curve(metrics.score_counts(_volume_forecasts(spark, source)))


def roc_auc(spark: SparkSession, source: Source) -> DataFrame:
    """Compute per-store and chain-wide ROC AUC, using trailing 12-week unit sales as the score."""
    store_counts = metrics.score_counts(_volume_forecasts(spark, source), [STORE])
    pooled_counts = metrics.pool_counts(store_counts)
    return (
        metrics.roc_area(store_counts, [STORE])
        .withColumnRenamed("roc_auc", "store_auc")
        .withColumn(
            "chain_auc", metrics.roc_area(pooled_counts).select("roc_auc").scalar()
        )
    )
