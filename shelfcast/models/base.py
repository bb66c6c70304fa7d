"""Base classifier interfaces: a learner holds hyperparameters, and fitting it returns a model."""

from abc import ABC, abstractmethod
from collections.abc import Hashable, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_WEEK_KEY, LABEL
from shelfcast.functions.numbers import to_flag

FORECAST_KEY = (*SERIES_WEEK_KEY, LABEL)


def input_sql(name: str) -> str:
    """Return SQL that casts a feature to double, mapping true to 1, and false and null to 0."""
    return f"coalesce(double(`{name}`), 0)"


def number_sql(value: float) -> str:
    """Format a fitted value as a SQL literal with full precision."""
    return f"double('{value!r}')"


def assemble_features(feature_cols: Sequence[str]) -> Column:
    """Assemble the feature columns into a numeric array column named ``vector``."""
    return F.expr(f"array({', '.join(map(input_sql, feature_cols))})").alias("vector")


def predict_label(score: Column) -> Column:
    """Convert the probability of label 1 to a predicted class, using a threshold of 0.5."""
    return to_flag(score > 0.5)


class Model(ABC):
    """A fitted classifier that reads the feature columns named in ``inputs``."""

    inputs: Sequence[str]

    @abstractmethod
    def score(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and ``score``, the probability of label 1, for each row."""

    def forecast(self, df: DataFrame, keep: Sequence[str] = FORECAST_KEY) -> DataFrame:
        """Return the ``keep`` columns, ``score`` and ``prediction`` for each row."""
        return self.score(df, keep).withColumn(
            "prediction", predict_label(F.col("score"))
        )


class Learner(ABC):
    """An unfitted classifier and its hyperparameters. Trains on grid cells with a ``label``."""

    @abstractmethod
    def fit(self, train_df: DataFrame, feature_cols: Sequence[str]) -> Model:
        """Fit a model that predicts the label from the feature columns."""

    def n_passes(self) -> int:
        """Estimate the passes over the data per fit, so a search can start the slowest fits first."""
        return 1

    def shared_work(self) -> Hashable:
        """Return a key grouping learners that a search can evaluate together for the cost of one."""
        return self

    @classmethod
    def shared_rows(cls, train_df: DataFrame, feature_cols: Sequence[str]) -> object:
        """Prepare the training data once for reuse across fits of this learner type."""
        return train_df

    @classmethod
    def score_together(
        cls,
        learners: Sequence[Self],
        train_df: DataFrame,
        eval_df: DataFrame,
        feature_cols: Sequence[str],
    ) -> DataFrame:
        """Return each row's ``label`` and ``scores``, one per learner in a ``shared_work`` group."""
        scored_df = learners[0].fit(train_df, feature_cols).score(eval_df, [LABEL])
        return scored_df.select(
            LABEL, F.array_repeat("score", len(learners)).alias("scores")
        )
