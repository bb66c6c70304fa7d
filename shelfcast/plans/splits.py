"""Jobs that build time-based train/test splits and validation folds from the labelled rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_WEEK_KEY, LABEL, SERIES_KEY, STORE, WEEK
from shelfcast.operators import grid, splits
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.splits import LONG_HOLDOUT, N_FOLDS, SHORT_HOLDOUT
from shelfcast.operators.store_weeks import trading_weeks
from shelfcast.runtime import checkpoint, output_folder
from shelfcast.sources.stored import StoredTable
from shelfcast.sources.tables import Source, Tables


def write_holdout(
    rows: DataFrame,
    path: str,
    test_ratio: float = SHORT_HOLDOUT,
    label: str = LABEL,
    time: str = WEEK,
    series: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Split a panel into train and test sets by time and write it partitioned by ``split``.

    Rows with a null ``label`` are dropped. All columns are preserved.
    """
    split_df = splits.with_split(rows.dropna(subset=label), test_ratio, time, series)
    return StoredTable(rows.sparkSession, path, partition_by=["split"]).replace(
        split_df
    )


def holdout_split(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    test_ratio: float = SHORT_HOLDOUT,
    label: str = LABEL,
    time: str = WEEK,
    series: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Hold out the latest weeks of each store and item, and write both sets to ``holdout``."""
    labelled_df = grid.labelled_cells(
        grid.order_histories(Tables.of(spark, source).sales)
    )
    path = f"{output_folder(spark, output, 'holdout_split')}/holdout"
    selected_df = labelled_df.select(
        *dict.fromkeys([*SERIES_WEEK_KEY, *series, time, label])
    )
    return write_holdout(selected_df, path, test_ratio, label, time, series)


def split_date_ranges(
    spark: SparkSession, source: Source, test_ratio: float = LONG_HOLDOUT
) -> DataFrame:
    """Return the size, date range and class balance of each store's train and test sets."""
    labelled_df = grid.labelled_cells(
        grid.order_histories(Tables.of(spark, source).sales)
    )
    return splits.date_ranges(labelled_df, test_ratio)


def _train_calendars(sales: DataFrame, test_ratio: float) -> DataFrame:
    calendars = grid.store_calendars(trading_weeks(sales))
    n_train = splits.train_length(F.size("weeks") - 1, test_ratio)
    return calendars.withColumn("weeks", F.slice("weeks", 1, n_train))


def expanding_row_folds(
    spark: SparkSession,
    source: Source,
    test_ratio: float = LONG_HOLDOUT,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Number the training rows by store, item and week, and assign folds by row position.

    These folds split by item rather than time, so they are opt-in for hyperparameter searches.
    """
    sales = Tables.of(spark, source).sales
    series = sales.select(*SERIES_KEY).distinct()
    with_weeks = join_lookup(series, _train_calendars(sales, test_ratio), [STORE])
    return splits.with_row_folds(with_weeks, n_folds)


def expanding_week_folds(
    spark: SparkSession,
    source: Source,
    test_ratio: float = LONG_HOLDOUT,
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Assign each training row its role per fold, splitting by week to avoid temporal leakage."""
    sales = Tables.of(spark, source).sales
    calendars = checkpoint(_train_calendars(sales, test_ratio))
    week = F.explode("weeks").alias(WEEK)
    folds = splits.week_folds(calendars.select(week), n_folds)
    series = join_lookup(sales.select(*SERIES_KEY).distinct(), calendars, [STORE])
    fold_assignments = splits.expand_folds(series.select(*SERIES_KEY, week), folds)
    return fold_assignments.select("fold", *SERIES_WEEK_KEY, "fold_role")
