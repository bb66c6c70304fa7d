"""Inventory simulation for ordering policies, and detection of possible stockouts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import ITEM, SALE_KEY, SERIES_KEY, STORE, STORE_DAY_KEY, WEEK
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.ordering import first_per_key

MOVEMENTS = ("bought", "lost", "spoiled", "stock")


def _stock_movements(target_col: str) -> Column:
    """Compute ``MOVEMENTS`` for each of a series' ``weeks``, replenishing up to ``target_col``."""

    def simulate_week(acc: Column, week: Column) -> Column:
        opening_stock = F.coalesce(
            F.try_element_at(acc, F.lit(-1))["stock"], F.lit(0.0)
        )
        bought = F.greatest(week[target_col] - opening_stock, F.lit(0.0))
        balance = opening_stock + bought - week["actual_units"]
        unsold = F.greatest(balance, F.lit(0.0))
        is_perishable = F.col("spoils")
        movements = (
            bought,
            F.greatest(-balance, F.lit(0.0)),
            F.when(is_perishable, unsold).otherwise(0.0),
            F.when(is_perishable, 0.0).otherwise(unsold),
        )
        aliased = (
            value.alias(name) for name, value in zip(MOVEMENTS, movements, strict=True)
        )
        return F.array_append(acc, F.struct(*aliased))

    fields = ", ".join(f"{name}: double" for name in MOVEMENTS)
    return F.aggregate(
        "weeks", F.array().cast(f"array<struct<{fields}>>"), simulate_week
    )


def simulate_inventory(
    weeks: DataFrame, items: DataFrame, targets: Mapping[str, str]
) -> DataFrame:
    """Add ``<policy>_bought``, ``_lost``, ``_spoiled`` and ``_stock`` for each ordering policy.

    ``targets`` maps each policy to the column of ``weeks`` that holds its order-up-to level. Each
    series starts with no stock. Every week it replenishes to that level, then fulfils as much of
    ``actual_units`` as it can. Unsold stock spoils if ``items`` marks the item as perishable, and
    is otherwise carried over. All policies share one shuffle.
    """
    week_cols = [
        WEEK,
        *(name for name in weeks.columns if name not in (*SERIES_KEY, WEEK)),
    ]
    sorted_weeks = F.sort_array(F.collect_list(F.struct(*week_cols))).alias("weeks")
    perishables = items.where("perishable = 1").select(
        ITEM, F.lit(True).alias("spoils")
    )
    series = join_lookup(
        weeks.groupBy(*SERIES_KEY).agg(sorted_weeks), perishables, [ITEM]
    )
    simulated = series.withColumns(
        {policy: _stock_movements(target) for policy, target in targets.items()}
    )
    return simulated.select(
        *SERIES_KEY, F.inline(F.arrays_zip("weeks", *targets))
    ).select(
        *SERIES_KEY,
        "weeks.*",
        *(
            F.round(f"{policy}.{name}", 6).alias(f"{policy}_{name}")
            for policy in targets
            for name in MOVEMENTS
        ),
    )


def sales_gaps(sales: DataFrame) -> DataFrame:
    """Find each run of a store's trading days on which a previously sold item had no sales.

    A day counts as a sale if its latest record has positive units. Days on which the store sold
    nothing neither extend nor end a gap. ``is_open`` marks the gap after the last sale.
    ``sale_days`` and ``span_days`` give the item's sales frequency from its first sale to its last,
    and ``lost_units`` estimates the sales lost in the gap at that period's average daily rate.
    """
    store_window = Window.partitionBy(STORE).orderBy("date")
    full_store_window = store_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    days = sales.select(*STORE_DAY_KEY).distinct()
    days = days.select(
        *STORE_DAY_KEY,
        F.row_number().over(store_window).cast("long").alias("day_no"),
        F.lag("date").over(store_window).alias("day_before"),
        F.lead("date").over(store_window).alias("day_after"),
        F.count("*").over(full_store_window).alias("n_days"),
        F.max("date").over(full_store_window).alias("last_day"),
    )
    positive_sales = first_per_key(sales, SALE_KEY, [F.desc("id")]).where(
        "unit_sales > 0"
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("day_no")
    full_series_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    next_sale = F.lead("day_no").over(series_window)
    first_sale, last_sale = (
        agg_fn("day_no").over(full_series_window) for agg_fn in (F.min, F.max)
    )
    gaps = join_lookup(positive_sales, days, STORE_DAY_KEY, "inner").select(
        *SERIES_KEY,
        F.col("day_after").alias("gap_start"),
        F.coalesce(F.lead("day_before").over(series_window), "last_day").alias(
            "gap_end"
        ),
        (F.coalesce(next_sale - 1, "n_days") - F.col("day_no")).alias("gap_days"),
        next_sale.isNull().alias("is_open"),
        F.count("*").over(full_series_window).alias("sale_days"),
        (last_sale - first_sale + 1).alias("span_days"),
        F.sum("unit_sales").over(full_series_window).alias("sold_units"),
    )
    lost_units = F.expr("gap_days * sold_units / span_days")
    return (
        gaps.where("gap_days > 0")
        .withColumn("lost_units", lost_units)
        .drop("sold_units")
    )
