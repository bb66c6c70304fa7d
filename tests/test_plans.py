"""Tests for the physical plan properties that scalability depends on."""

import re

from pyspark.sql import functions as F

from shelfcast import Tables
from shelfcast.operators.joins import join_lookup
from shelfcast.plans import features, profiles, weather


def _get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_runs_in_jvm_without_reshuffling_cells(spark, sample_chain, many_tasks):
    plan = _get_executed_plan(features.feature_panel(spark, sample_chain))
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition|Broadcast", plan
    )
    assert plan[: plan.index("Generate")].count("Exchange") == 0


def test_lags_avoid_window_and_cell_shuffle(spark, sample_chain):
    plan = _get_executed_plan(features.demand_lags(spark, sample_chain))
    assert "Window" not in plan
    assert "Exchange" not in plan[: plan.index("Generate")]


def test_stored_panel_computes_demand_features_without_shuffle(sample_panel):
    cells_df = sample_panel.cells(["ordered_lag_3", "unit_sales_rolling_mean_8"])
    assert "Exchange" not in _get_executed_plan(cells_df)


def test_store_filter_pushdown_and_column_pruning(spark, sample_chain):
    plan = _get_executed_plan(
        features.next_week_label(spark, Tables(spark, sample_chain, only_stores=[13]))
    )
    assert plan.count("EqualTo(store_nbr,13)") == plan.count("FileScan") == 2
    assert "unit_sales" not in plan


def test_top_items_applies_group_limit_before_shuffle(spark, sample_chain):
    assert re.search(
        "WindowGroupLimit.*Partial",
        _get_executed_plan(profiles.top_items(spark, sample_chain)),
    )


def test_calendar_cells_are_extracted_once_per_page(spark, sample_chain):
    assert (
        _get_executed_plan(weather.calendar_page_extract(spark, sample_chain)).count(
            "script|style"
        )
        == 1
    )


def test_skew_join_splits_hot_key_between_aggregations(spark, many_tasks, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 > 0, 13, id % 100) AS shop", "id"
    )
    counts_df = df.groupBy("shop").count()
    means_df = (
        join_lookup(df, counts_df, ["shop"])
        .groupBy("shop")
        .agg(F.expr("sum(id / count)"))
    )
    assert len(means_df.collect()) == 100
    assert "skew=true" in _get_executed_plan(means_df)
