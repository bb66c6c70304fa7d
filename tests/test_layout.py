"""Tests that the panel is the same whether a store fits in one partition or spans several."""

from shelfcast.operators import layout
from shelfcast.operators.grid import is_last_week
from shelfcast.operators.panel import Panel
from shelfcast.plans.features_sql import FEATURE_PANEL
from tests.compare import assert_matches_sql


def test_shuffles_cells_only_for_large_stores(spark, awkward_chain, monkeypatch):
    unsplit_panel = Panel.of(spark, awkward_chain)
    cells_per_store = dict(unsplit_panel.cells().groupBy("store_nbr").count().collect())
    monkeypatch.setattr(layout, "CELLS_PER_TASK", max(cells_per_store.values()) - 1)
    input_dfs = (unsplit_panel.histories, unsplit_panel.store_weeks)
    panel = Panel(*input_dfs, layout=layout.StorePartitioning.of(*input_dfs))
    assert (
        unsplit_panel.layout.spread is None
        and 0 < panel.layout.spread.count() < len(cells_per_store)
    )
    panel_df = panel.where(~is_last_week()).table()
    plan = panel_df._jdf.queryExecution().executedPlan().toString()
    assert plan[: plan.index("Generate")].count("Exchange") == 1
    assert_matches_sql(panel_df, awkward_chain, FEATURE_PANEL)
