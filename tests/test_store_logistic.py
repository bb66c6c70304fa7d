"""Tests that per-store models are joined to panel cells without shuffling the cells."""

from shelfcast.models.store_logistic import StoreModels
from shelfcast.operators.panel import Panel


def test_per_store_scoring_does_not_shuffle_cells(spark, awkward_chain, many_tasks):
    models_df = spark.range(1).selectExpr(
        "13L store_nbr", "array(0) places", "array(0D, 0D) weights"
    )
    forecasts_df = StoreModels(["unit_sales"], models_df).forecast(
        Panel.of(spark, awkward_chain)
    )
    assert (
        "hashpartitioning"
        not in forecasts_df._jdf.queryExecution().executedPlan().toString()
    )
    assert set(
        forecasts_df.where("has_model").select("store_nbr", "score").collect()
    ) == {(13, 0.5)}
