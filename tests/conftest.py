"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.ml.classification import GBTClassifier

from shelfcast import Tables, build_session
from shelfcast.operators.panel import Panel
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g"}
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_chain():
    """Return the path to the smallest shared dataset."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample_panel(spark, sample_chain):
    return Panel.build(Tables(spark, sample_chain))


@pytest.fixture(scope="session")
def awkward_chain(tmp_path_factory):
    """Write a small retail chain dataset that covers the edge cases."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config for one test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_tasks(settings):
    """Force multiple partitions and disable auto-broadcast so small inputs run like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "7",
        }
    )


@pytest.fixture
def count_jobs(spark):
    """Return a function that runs a callable and counts the Spark jobs it triggers."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()

    def count(action, *args) -> int:
        jobs_before = scheduler.numTotalJobs()
        action(*args)
        return scheduler.numTotalJobs() - jobs_before

    return count


@pytest.fixture
def boosting_runs(monkeypatch):
    """Record the number of trees in each call to MLlib's ``GBTClassifier.fit``."""
    tree_counts, original_fit = [], GBTClassifier.fit

    def fit_spy(estimator, train_df):
        tree_counts.append(estimator.getMaxIter())
        return original_fit(estimator, train_df)

    monkeypatch.setattr(GBTClassifier, "fit", fit_spy)
    return tree_counts
