"""Expanding-window time series cross-validation of candidate models.

MLlib's ``CrossValidator`` trains on all other folds, which leaks future data, so it cannot be
used here. Each fit is distributed, and several are submitted concurrently.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain
from statistics import fmean
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import LABEL, FEATURE_COLUMNS
from shelfcast.models.base import Learner, Model, predict_label
from shelfcast.models.selection import (
    f_values_by_fold,
    select_features,
    select_top_features,
)
from shelfcast.operators.panel import Panel
from shelfcast.operators.splits import Fold
from shelfcast.runtime import CONCURRENT_ACTIONS, run_concurrently, create_small_df
from shelfcast.sources.stored import StoredTable

_CV_RESULTS_SCHEMA = "candidate string, fold string, accuracy double"


@dataclass(frozen=True)
class Candidate:
    """Feature selection and a learner, fitted together so validation data leaks into neither.

    If ``n_features`` is None, all of ``inputs`` are used.
    """

    learner: Learner
    n_features: int | None = None
    inputs: tuple[str, ...] = tuple(FEATURE_COLUMNS)

    def fit(self, train: Panel) -> Model:
        """Select features on ``train`` and fit the learner on them."""
        inputs = self.inputs
        if self.n_features is not None:
            inputs = select_features(train, self.n_features, inputs)
        return self.learner.fit(train.cells(inputs), inputs)


@dataclass(frozen=True)
class CandidateResult:
    """A candidate's accuracy on each fold."""

    candidate: Candidate
    accuracies: Sequence[float]

    @property
    def mean_accuracy(self) -> float:
        """The unweighted mean accuracy across folds."""
        return fmean(self.accuracies)


class _FitTask(NamedTuple):
    fold: Fold
    inputs: Sequence[str]
    group: list[Candidate]
    rows: object

    def n_passes(self) -> int:
        return max(candidate.learner.n_passes() for candidate in self.group)


def select_best_result(results: Sequence[CandidateResult]) -> CandidateResult | None:
    """Return the result with the highest mean accuracy, taking the first on a tie."""
    return max(results, key=lambda result: result.mean_accuracy, default=None)


def cross_validate(
    train: Panel,
    folds: Sequence[Fold],
    candidates: Sequence[Candidate],
    results_table: StoredTable | None = None,
    parallel_fits: int = CONCURRENT_ACTIONS,
) -> list[CandidateResult]:
    """Fit every candidate on each fold's training rows and score it on its validation rows.

    Candidates whose learners can share work are fitted together, and fits on the same rows reuse
    the prepared data. Each accuracy is appended to ``results_table`` as soon as it is computed, and
    saved results are not recomputed. Returns an empty list if there are no folds.
    """
    if not folds:
        return []
    spark = train.spark
    saved_rows = (
        results_table.read().collect()
        if results_table and results_table.exists()
        else []
    )
    results = {(row.candidate, row.fold): row.accuracy for row in saved_rows}
    results_lock = Lock()

    def result_key(candidate: Candidate, fold: Fold) -> tuple[str, str]:
        return repr(candidate), repr(fold)

    def evaluate(
        fold: Fold, inputs: Sequence[str], group: list[Candidate], train_data: object
    ) -> None:
        validation = train.cells(inputs).where(fold.validates())
        accuracies = _evaluate_learners(
            train_data, validation, inputs, [c.learner for c in group]
        )
        new_results = {
            result_key(c, fold): a for c, a in zip(group, accuracies, strict=True)
        }
        with results_lock:
            results.update(new_results)
            if results_table:
                rows = [(*key, accuracy) for key, accuracy in new_results.items()]
                results_table.append(create_small_df(spark, rows, _CV_RESULTS_SCHEMA))

    def build_fit_tasks(fold: Fold) -> list[_FitTask]:
        @cache
        def prepare_train_data(
            learner_cls: type[Learner], inputs: Sequence[str]
        ) -> object:
            return learner_cls.shared_rows(
                train.cells(inputs).where(fold.trains()), inputs
            )

        return [
            _FitTask(
                fold, inputs, group, prepare_train_data(type(group[0].learner), inputs)
            )
            for inputs, group in _group_candidates(pending[fold], rankings[fold])
        ]

    pending = {
        fold: [c for c in candidates if result_key(c, fold) not in results]
        for fold in folds
    }
    rankings = _rank_features_by_fold(train, pending)
    tasks_by_fold = run_concurrently(
        spark, [partial(build_fit_tasks, fold) for fold in reversed(folds)]
    )
    tasks = sorted(chain(*tasks_by_fold), key=_FitTask.n_passes, reverse=True)
    run_concurrently(spark, [partial(evaluate, *task) for task in tasks], parallel_fits)
    return [
        CandidateResult(c, [results[result_key(c, fold)] for fold in folds])
        for c in candidates
    ]


def _rank_features_by_fold(
    train: Panel, pending: Mapping[Fold, Sequence[Candidate]]
) -> dict[Fold, dict]:
    """Rank the features of every feature set that needs selection, on each fold's training rows."""
    folds_by_inputs = defaultdict(list)
    rankings = {fold: {} for fold in pending}
    for fold, candidates in pending.items():
        for inputs in {c.inputs for c in candidates if c.n_features is not None}:
            folds_by_inputs[inputs].append(fold)
    for inputs, folds in folds_by_inputs.items():
        for fold, ranking in zip(
            folds, f_values_by_fold(train, folds, inputs), strict=True
        ):
            rankings[fold][inputs] = ranking
    return rankings


def _group_candidates(
    candidates: Sequence[Candidate], rankings: Mapping
) -> list[tuple[Sequence[str], list[Candidate]]]:
    """Group candidates that can share a fit, pairing each group with its selected features."""
    groups = defaultdict(list)
    for candidate in candidates:
        inputs = candidate.inputs
        if candidate.n_features is not None:
            inputs = tuple(
                select_top_features(rankings[inputs], candidate.n_features, inputs)
            )
        groups[inputs, candidate.learner.shared_work()].append(candidate)
    return [(inputs, group) for (inputs, _), group in groups.items()]


def _evaluate_learners(
    train: object,
    validation: DataFrame,
    inputs: Sequence[str],
    learners: Sequence[Learner],
) -> list[float]:
    scored = learners[0].score_together(learners, train, validation, inputs)
    is_correct = (predict_label(F.col("score")) == F.col(LABEL)).cast("int")
    by_learner = scored.select(
        LABEL, F.posexplode_outer("scores").alias("learner", "score")
    )
    return [
        accuracy
        for _, accuracy in sorted(
            by_learner.groupBy("learner").agg(F.avg(is_correct)).collect()
        )
    ]
