"""Time-based train/test splits and expanding-window validation folds."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_WEEK_KEY, LABEL, SERIES_KEY, STORE, WEEK
from shelfcast.functions.windows import OrderedWindow
from shelfcast.operators.grid import is_last_week
from shelfcast.operators.ordering import in_blocks, with_running_totals

TRAIN = "train"
TEST = "test"
VALIDATE = "validate"

# Holdout fraction per series: short for nearest-neighbour voting and plain splits, long for
# fitted models and the baselines they are compared with.
SHORT_HOLDOUT = 0.2
LONG_HOLDOUT = 0.25
N_FOLDS = 3


def train_length(n_rows: Column, test_ratio: float) -> Column:
    """Return the number of training rows in a series.

    The latest ``floor(n_rows * test_ratio)`` rows are held out. If that is zero, the series has
    too little history to train on and is held out entirely.
    """
    if not 0 <= test_ratio <= 1:
        raise ValueError(f"test_ratio must lie between 0 and 1, not {test_ratio}")
    n_test = F.floor(n_rows * float(test_ratio))
    return F.when(n_test > 0, n_rows - n_test).otherwise(0).cast("int")


def _split(position: Column, n_train: Column) -> Column:
    return F.when(position < n_train, TRAIN).otherwise(TEST)


def with_split(
    df: DataFrame,
    test_ratio: float = SHORT_HOLDOUT,
    time_col: str = WEEK,
    series_key: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Add a ``split`` column to a DataFrame with one row per series and time step."""
    series_window = OrderedWindow(series_key, [time_col])
    n_train = train_length(series_window.length(), test_ratio)
    return df.withColumn("split", _split(series_window.position(), n_train))


def train_weeks(test_ratio: float) -> Column:
    """Return the number of training weeks in the series of a history row or grid cell."""
    return train_length(F.col("n_weeks") - 1, test_ratio)


def grid_split(test_ratio: float) -> Column:
    """Return the split of a labelled grid cell, using ``week_no`` to avoid a window."""
    return _split(F.col("week_no"), train_weeks(test_ratio))


def date_ranges(cells: DataFrame, test_ratio: float) -> DataFrame:
    """Summarise labelled cells per store and split: date range, weeks, rows and positives."""
    labelled = cells.where(~is_last_week())
    return labelled.groupBy(STORE, grid_split(test_ratio).alias("split")).agg(
        F.min(WEEK).alias("first_week"),
        F.max(WEEK).alias("last_week"),
        F.expr("bigint(max(week_no) - min(week_no) + 1) AS n_weeks"),
        F.count("*").alias("n_rows"),
        F.sum(LABEL).alias("n_positive"),
    )


def validation_starts(length: int, n_folds: int = N_FOLDS) -> range:
    """Return the start index of each validation window over ``length`` ordered rows or weeks.

    The last ``n_folds`` windows of size ``length // (n_folds + 1)`` are used for validation. The
    range's ``step`` is that size; if it would be 0, there are no folds.
    """
    fold_size = length // (n_folds + 1)
    return range(length - n_folds * fold_size, length, fold_size or 1)


def with_row_folds(series: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Explode each series' ``weeks`` into rows numbered from 0 in store, item and week order.

    ``validation_fold`` is the fold that validates on that ``row_position``, or null. Only the
    series are ranked, which avoids sorting the far more numerous exploded rows.
    """
    order = [F.col(name) for name in SERIES_KEY]
    blocks = in_blocks(series, order)
    starts = validation_starts(
        blocks.agg(F.sum(F.size("weeks"))).first()[0] or 0, n_folds
    )
    offset = f"(row_position - {starts.start})"
    return (
        with_running_totals(blocks, order, {"cells_so_far": F.size("weeks")})
        .withColumn("first_position", F.expr("cells_so_far - size(weeks)"))
        .select("*", F.posexplode("weeks").alias("week_no", WEEK))
        .selectExpr(*SERIES_WEEK_KEY, "first_position + week_no AS row_position")
        .selectExpr(
            "*",
            f"if({offset} < 0, NULL, int({offset} div {starts.step})) validation_fold",
        )
    )


@dataclass(frozen=True)
class Fold:
    """A fold that validates on rows from ``first`` to ``last`` and trains on all earlier rows.

    Both bounds are inclusive and hold one value per ``order`` column.
    """

    number: int
    order: tuple[str, ...]
    first: tuple
    last: tuple

    def _precedes(self, bound: tuple, or_equals: bool) -> Column:
        condition = F.lit(or_equals)
        for name, value in reversed(list(zip(self.order, bound, strict=True))):
            condition = (F.col(name) < value) | ((F.col(name) == value) & condition)
        return condition

    def trains(self) -> Column:
        """Return a predicate that selects the fold's training rows."""
        return self._precedes(self.first, or_equals=False)

    def validates(self) -> Column:
        """Return a predicate that selects the fold's validation rows."""
        return ~self.trains() & self._precedes(self.last, or_equals=True)


def week_folds(train: DataFrame, n_folds: int = N_FOLDS) -> list[Fold]:
    """Build expanding folds over the distinct weeks of ``train``, avoiding temporal leakage."""
    weeks = sorted(map(tuple, train.select(WEEK).distinct().collect()))
    starts = validation_starts(len(weeks), n_folds)
    return [
        Fold(n, (WEEK,), weeks[start], weeks[start + starts.step - 1])
        for n, start in enumerate(starts)
    ]


def row_folds(train: DataFrame, n_folds: int = N_FOLDS) -> list[Fold]:
    """Build expanding folds in store, item and week order. These split by item, not by time."""
    series = train.groupBy(*SERIES_KEY).agg(
        F.sort_array(F.collect_list(WEEK)).alias("weeks")
    )
    cell_key = F.struct(*SERIES_WEEK_KEY)
    fold_groups = with_row_folds(series, n_folds).dropna().groupBy("validation_fold")
    bounds = sorted(fold_groups.agg(F.min(cell_key), F.max(cell_key)).collect())
    return [
        Fold(n, tuple(SERIES_WEEK_KEY), tuple(first), tuple(last))
        for n, first, last in bounds
    ]


# Fold strategies, keyed by the option name that jobs expose.
FOLD_CUTS = {"weeks": week_folds, "rows": row_folds}


def expand_folds(train: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Replicate each row for every ``fold`` that uses it, adding its ``fold_role``."""
    roles = [
        F.struct(
            F.lit(fold.number),
            F.when(fold.trains(), TRAIN).when(fold.validates(), VALIDATE),
        )
        for fold in folds
    ]
    roles_array = F.array(*roles).cast("array<struct<fold: int, fold_role: string>>")
    return train.select("*", F.inline(roles_array)).dropna(subset="fold_role")
