"""Run a long job as a DAG of named steps that persist their results.

A step starts as soon as its dependencies finish, so independent steps run concurrently. Each result
is saved with a fingerprint of the step's settings and its upstream fingerprints. A rerun therefore
skips up-to-date steps and rebuilds only those affected by a changed source or setting.
"""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.boosting import BoostedModel
from shelfcast.runtime import run_concurrently
from shelfcast.sources.stored import StoredTable, compute_fingerprint


@dataclass(frozen=True)
class Step:
    """A pipeline step whose result is a table.

    ``build`` receives the results of the upstream steps in ``needs``. ``settings`` must capture all
    of its other inputs.
    """

    build: Callable
    needs: Sequence[str] = ()
    settings: object = None

    def store(
        self, spark: SparkSession, path: str, fingerprint: str, df: DataFrame
    ) -> DataFrame:
        """Save the output of ``build`` and return it for use by downstream steps."""
        return StoredTable(spark, path, made_from=fingerprint).replace(df)

    def load(self, spark: SparkSession, path: str) -> DataFrame:
        """Load the result saved by a previous run."""
        return StoredTable(spark, path).read()


class ModelStep(Step):
    """A pipeline step whose result is a fitted model."""

    def store(
        self, spark: SparkSession, path: str, fingerprint: str, model: BoostedModel
    ):
        model.save(spark, path, fingerprint)
        return model

    def load(self, spark: SparkSession, path: str):
        return BoostedModel.load(spark, path)


def _step_fingerprints(
    steps: Mapping[str, Step], source_version: object
) -> dict[str, str]:
    """Compute the fingerprint of each step, in topological order."""
    fingerprints = {}
    for name in TopologicalSorter(
        {name: steps[name].needs for name in steps}
    ).static_order():
        if name not in steps:
            raise ValueError(f"A step needs {name!r}, which is not among the steps")
        upstream = [fingerprints[dep] for dep in steps[name].needs]
        fingerprints[name] = compute_fingerprint(
            source_version, name, steps[name].settings, upstream
        )
    return fingerprints


def run_steps(
    spark: SparkSession, steps: Mapping[str, Step], folder: str, source_version: object
) -> list[str]:
    """Build each missing or stale ``<folder>/<step>`` and return the names of the steps built.

    ``source_version`` must change whenever the source data changes. If a step fails, steps that do
    not depend on it still finish and are saved before the error is raised.
    """
    fingerprints = _step_fingerprints(steps, source_version)
    stale_steps = [
        name
        for name, fingerprint in fingerprints.items()
        if not StoredTable(spark, f"{folder}/{name}", made_from=fingerprint).exists()
    ]
    dependencies = {dep for name in stale_steps for dep in steps[name].needs}
    futures = {
        name: Future()
        for name in fingerprints
        if name in stale_steps or name in dependencies
    }

    def load_or_build(name: str) -> object:
        step, path = steps[name], f"{folder}/{name}"
        if name not in stale_steps:
            return step.load(spark, path)
        inputs = [futures[dep].result() for dep in step.needs]
        start_time = time.monotonic()
        result = step.store(spark, path, fingerprints[name], step.build(*inputs))
        logging.getLogger("shelfcast").info(
            "%s took %.0f s", name, time.monotonic() - start_time
        )
        return result

    def run_step(name: str) -> None:
        try:
            futures[name].set_result(load_or_build(name))
        except BaseException as error:
            futures[name].set_exception(error)

    run_concurrently(
        spark, [partial(run_step, name) for name in futures], limit=len(steps)
    )
    for future in futures.values():
        future.result()
    return stale_steps
