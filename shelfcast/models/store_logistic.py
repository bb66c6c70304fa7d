"""Sparse logistic regression per store, with all stores fitted in the same Spark jobs.

Each store's rows are hashed into shards of bounded size. The first shard is fitted in a single
task, which is enough for most stores. Larger stores use that fit to warm-start Newton iterations
over all their shards, one Spark job per iteration, so no task ever holds an entire large store.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_WEEK_KEY, LABEL, FEATURE_COLUMNS, STORE
from shelfcast.models import newton
from shelfcast.models.base import FORECAST_KEY, assemble_features, predict_label
from shelfcast.models.logistic import (
    INTERCEPT,
    LOSS_WEIGHT,
    pack_block,
    sum_losses,
    to_block,
)
from shelfcast.models.selection import N_FEATURES, rank_features
from shelfcast.operators.joins import join_lookup, sized_for_join, union_all
from shelfcast.operators.panel import Panel
from shelfcast.runtime import checkpoint, task_count

SHARD_ROWS = 65_536

_SOLVER_STATE_SCHEMA = f"""
    {STORE} long, weights array<double>, objective double, trial array<double>, done boolean"""


@dataclass(frozen=True)
class StoreModels:
    """Fitted models. ``table`` has one row per store whose training data contains both labels.

    ``inputs`` lists the features selected by any store. In each row, ``places`` indexes the store's
    features in ``inputs``, ``weights`` holds their coefficients followed by the intercept, and
    ``objective`` is the objective value at those weights. ``converged`` is false if the solver
    stopped before converging.
    """

    inputs: Sequence[str]
    table: DataFrame

    def forecast(self, panel: Panel) -> DataFrame:
        """Score each row with its store's model, falling back to ``ordered`` if there is none."""
        products = F.zip_with(
            F.array_append("vector", 1.0), "weights", lambda x, w: x * w
        )
        margin = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
        score = F.coalesce(1 / (1 + F.exp(-margin)), F.col("ordered"))
        scored = _with_store_feature_vector(panel, self.table, self.inputs).withColumn(
            "score", score
        )
        return scored.select(
            *FORECAST_KEY,
            "score",
            predict_label(F.col("score")).alias("prediction"),
            F.col("weights").isNotNull().alias("has_model"),
        )

    def terms(self) -> DataFrame:
        """Return one row per store and ``term`` (feature or intercept) with its ``weight``."""
        names = F.array_append(_select_by_indices(F.lit(list(self.inputs))), INTERCEPT)
        pairs = F.inline(F.arrays_zip(names, "weights")).alias("term", "weight")
        return self.table.select(STORE, pairs, "converged")


def _select_store_features(
    train: Panel, n_features: int, feature_cols: Sequence[str]
) -> tuple[list[str], DataFrame]:
    """Return all selected features, and each store's indices into them and row count."""
    ranks = rank_features(train, feature_cols, [STORE])
    selected = checkpoint(
        ranks.where((F.col("f_rank") <= n_features) & (F.col("n_labels") == 2))
    )
    selected_indices = sorted(
        row.place for row in selected.select("place").distinct().collect()
    ) or [0]
    index_sql = f"int(array_position(array({', '.join(map(str, selected_indices))}), place)) - 1"
    selections = selected.groupBy(STORE).agg(
        F.expr(f"sort_array(collect_list({index_sql})) AS places"),
        F.expr("max(n_rows) AS n_rows"),
    )
    return [feature_cols[index] for index in selected_indices], selections


def fit_store_models(
    train: Panel,
    n_features: int = N_FEATURES,
    loss_weight: float = LOSS_WEIGHT,
    shard_rows: int = SHARD_ROWS,
) -> StoreModels:
    """Select features and fit a model independently for each store."""
    inputs, selections = _select_store_features(train, n_features, FEATURE_COLUMNS)

    def assign_shards(panel: Panel) -> DataFrame:
        return (
            _with_store_feature_vector(panel, selections, inputs)
            .where("places IS NOT NULL")
            .withColumn("n_shards", F.ceil(F.col("n_rows") / shard_rows))
            .withColumn("shard", F.pmod(F.xxhash64(*SERIES_WEEK_KEY), "n_shards"))
            .select(STORE, "n_shards", "shard", LABEL, "vector")
        )

    def fit_first_shard(shard: pa.Table) -> pa.Table:
        block = to_block(shard)
        n_shards = shard["n_shards"][0].as_py()
        state = newton.minimise(
            lambda weights: loss_weight * n_shards * newton.loss_sums(block, weights),
            block.shape[1] - 1,
        )
        return _solver_state_row(
            shard, state if n_shards == 1 else newton.Search.start(state.weights)
        )

    n_partitions = task_count(
        train.spark, selections.agg(F.sum("n_rows")).first()[0] or 0
    )
    first_shards = (
        assign_shards(train).where("shard = 0").repartition(n_partitions, STORE)
    )
    states = checkpoint(
        first_shards.groupBy(STORE).applyInArrow(fit_first_shard, _SOLVER_STATE_SCHEMA)
    )
    pending_stores = sized_for_join(states.where("NOT done").select(STORE))
    if pending_stores is not None:
        all_shards = assign_shards(train.of_stores(pending_stores)).repartition(
            n_partitions, STORE, "shard"
        )
        states = _optimise_sharded(states, all_shards, loss_weight)
    columns = [STORE, "places", "weights", "objective", "done AS converged"]
    return StoreModels(inputs, selections.join(states, STORE).selectExpr(*columns))


def _optimise_sharded(
    states: DataFrame, sharded_df: DataFrame, loss_weight: float
) -> DataFrame:
    """Run distributed Newton iterations for the stores that have not converged.

    Shards are serialised once, so each iteration shuffles only small aggregates.
    """

    def pack_shard(shard: pa.Table) -> pa.Table:
        return pa.table(
            {STORE: shard[STORE][:1], "block": [pack_block(to_block(shard))]}
        )

    def apply_newton_step(state_table: pa.Table, loss_sums: pa.Table) -> pa.Table:
        [row] = state_table.select(newton.Search._fields).to_pylist()
        state = newton.Search(*map(np.array, row.values()))
        weighted_sums = loss_weight * loss_sums.sort_by("pos")["sum"].to_numpy()
        return _solver_state_row(state_table, newton.advance(state, weighted_sums))

    shards = sharded_df.groupBy(STORE, "shard")
    blocks = checkpoint(shards.applyInArrow(pack_shard, f"{STORE} long, block binary"))
    converged = []
    for _ in range(newton.MAX_STEPS):
        active = states.where("NOT done")
        trials = sized_for_join(active.select(STORE, "trial"))
        if trials is None:
            break
        converged.append(states.where("done"))
        trial_blocks = join_lookup(blocks, trials, [STORE], "inner")
        loss_sums = sum_losses(
            trial_blocks.withColumnRenamed(STORE, "owner"), F.col("trial"), ["owner"]
        )
        updated = (
            active.groupBy(STORE)
            .cogroup(loss_sums.groupBy("owner"))
            .applyInArrow(apply_newton_step, _SOLVER_STATE_SCHEMA)
        )
        states = checkpoint(updated)
    return union_all([*converged, states])


def _select_by_indices(array: Column) -> Column:
    return F.transform("places", lambda index: array[index])


def _with_store_feature_vector(
    panel: Panel, selections: DataFrame, inputs: Sequence[str]
) -> DataFrame:
    """Join the panel to ``selections`` by store and build ``vector`` from the selected features."""
    features = panel.cells(["ordered", *inputs])
    vectors = features.select(*FORECAST_KEY, "ordered", assemble_features(inputs))
    lookup = sized_for_join(checkpoint(selections))
    joined = join_lookup(vectors, selections if lookup is None else lookup, [STORE])
    return joined.withColumn("vector", _select_by_indices(F.col("vector")))


def _solver_state_row(store_table: pa.Table, state: newton.Search) -> pa.Table:
    columns = {
        name: [np.asarray(value).tolist()] for name, value in state._asdict().items()
    }
    return pa.table({STORE: store_table[STORE][:1], **columns})
