"""Traffic imputation for cells without a sale, using an item sold in the same store and week.

A store's items are ordered by first week, then item number. Missing values are forward-filled from
the nearest sold item, falling back to a backward fill. This uses a window per store and week, with
one row per item. If a store has too many items for one window, the items are range-partitioned
into blocks, and each block gets a fallback value from the others.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import ITEM, STORE, STORE_WEEK_KEY
from shelfcast.functions.windows import OrderedWindow
from shelfcast.operators.ordering import BLOCK, in_blocks
from shelfcast.runtime import checkpoint

TRAFFIC = ("transactions", "transferred")
ITEM_ORDER = ("first_week", ITEM)
MAX_ITEMS_PER_WINDOW = 200_000


def materialise_histories(histories: DataFrame) -> DataFrame:
    """Checkpoint the histories, range-partitioned into blocks if any store has too many items."""
    checkpointed = checkpoint(histories)
    if (
        checkpointed.groupBy(STORE)
        .count()
        .where(F.col("count") > MAX_ITEMS_PER_WINDOW)
        .isEmpty()
    ):
        return checkpointed
    return in_blocks(checkpointed, [F.col(name) for name in ITEM_ORDER], [STORE])


def fill_traffic(cells: DataFrame) -> DataFrame:
    """Fill the traffic columns of cells built from the output of :func:`materialise_histories`."""
    if BLOCK not in cells.columns:
        item_window = OrderedWindow(STORE_WEEK_KEY, ITEM_ORDER)
        return cells.withColumns(
            {name: item_window.nearest_known(name) for name in TRAFFIC}
        )

    keys = [*STORE_WEEK_KEY, BLOCK]
    df = cells.withColumn(
        "sale", F.when(F.col("ordered") == 1, F.struct(*ITEM_ORDER, *TRAFFIC))
    )
    block_window = OrderedWindow(STORE_WEEK_KEY, [BLOCK])
    fallback = F.coalesce(
        block_window.latest_known("last", before=True),
        block_window.first_known("first"),
    )
    block_fallbacks = (
        df.groupBy(*keys)
        .agg(F.min("sale").alias("first"), F.max("sale").alias("last"))
        .select(*keys, fallback.alias("lent"))
    )
    return (
        df.withColumn("sale", OrderedWindow(keys, ITEM_ORDER).latest_known("sale"))
        .join(block_fallbacks, keys, "left")
        .withColumns({name: F.coalesce("sale", "lent")[name] for name in TRAFFIC})
        .drop("sale", "lent")
    )
