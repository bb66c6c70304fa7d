"""Partitioning by store, which avoids shuffling the panel cells of most stores."""

import math
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import STORE
from shelfcast.operators import traffic
from shelfcast.operators.joins import join_lookup, sized_for_join
from shelfcast.runtime import checkpoint

CELLS_PER_TASK = 250_000


class StorePartitioning(NamedTuple):
    """Hash partitioning by store number into ``n_tasks`` partitions (a power of two).

    ``spread`` lists the excluded stores, if any: those with too many cells for one task, and those
    whose weekly features do not have exactly one row per trading week.
    """

    n_tasks: int
    spread: DataFrame | None

    @classmethod
    def of(cls, histories: DataFrame, store_weeks: DataFrame) -> Self:
        """Derive the partitioning from the store sizes of a compact panel."""
        size_aggs = (
            F.sum("n_weeks").alias("n_cells"),
            F.max("n_weeks").alias("n_weeks"),
        )
        store_sizes = histories.groupBy(STORE).agg(*size_aggs)
        store_sizes = checkpoint(
            store_sizes.join(store_weeks.groupBy(STORE).count(), STORE, "left")
        )
        max_cells = (
            f"least({CELLS_PER_TASK}, {traffic.MAX_ITEMS_PER_WINDOW}L * n_weeks)"
        )
        is_spread = F.expr(f"n_cells > {max_cells} OR count != n_weeks")
        n_cells, n_spread = store_sizes.agg(
            F.sum("n_cells"), F.count_if(is_spread)
        ).first()
        parallelism = histories.sparkSession.sparkContext.defaultParallelism
        n_tasks = 2 ** math.ceil(
            math.log2(max((n_cells or 0) / CELLS_PER_TASK, parallelism))
        )
        spread = (
            sized_for_join(store_sizes.where(is_spread).select(STORE))
            if n_spread
            else None
        )
        return cls(n_tasks, spread)

    def whole_stores(self, rows: DataFrame) -> DataFrame:
        """Exclude the stores in ``spread`` and repartition the remaining rows by store."""
        if self.spread is not None:
            rows = join_lookup(rows, self.spread, [STORE], "left_anti")
        return rows.repartition(self.n_tasks, STORE)

    def spread_stores(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to the stores in ``spread``."""
        return join_lookup(rows, self.spread, [STORE], "left_semi")
