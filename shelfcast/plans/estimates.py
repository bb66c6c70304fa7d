"""Sketch-based aggregations and approximate search for queries too expensive to run exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import ITEM, SERIES_KEY, STORE
from shelfcast.functions.calendar import week_start
from shelfcast.models.similar import N_CURVES, WINDOW, approximate_neighbours
from shelfcast.operators import grid
from shelfcast.operators.item_weeks import sum_raw_unit_sales
from shelfcast.operators.joins import union_all
from shelfcast.runtime import checkpoint
from shelfcast.sources.tables import Source, Tables

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 4000
# The sketch retains 2 ** 14 hashes: exact up to that cardinality, with about 0.8% error above it.
DISTINCT_SKETCH_BITS = 14


def approx_sales_quantiles(
    spark: SparkSession, source: Source, percents: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles of daily unit sales per store using a bounded-size sketch."""
    probabilities = [percent / 100 for percent in percents]
    quantiles = (
        Tables.of(spark, source)
        .sales.dropna(subset="unit_sales")
        .groupBy(STORE)
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx("unit_sales", probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    pairs = F.inline(F.arrays_zip(F.lit(list(percents)), "estimates")).alias(
        "pct", "estimate"
    )
    return quantiles.select("*", pairs).select(STORE, "pct", "n_values", "estimate")


def approx_distinct_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct items, stores and store-item pairs with sales per week.

    Theta sketches retain the smallest hashes, so duplicates and row order do not affect estimates.
    """

    def estimate_distinct(column: Column | str) -> Column:
        return F.theta_sketch_estimate(F.theta_sketch_agg(column, DISTINCT_SKETCH_BITS))

    return (
        Tables.of(spark, source)
        .sales.groupBy(week_start())
        .agg(
            F.count("*").alias("n_rows"),
            estimate_distinct(ITEM).alias("n_items"),
            estimate_distinct(STORE).alias("n_stores"),
            estimate_distinct(F.xxhash64(*SERIES_KEY)).alias("n_pairs"),
        )
    )


def approx_frequent_values(
    spark: SparkSession, source: Source, one_row_in: int = 1000
) -> DataFrame:
    """Find stores, items and item classes that occur in at least ``1 / one_row_in`` of sales rows.

    The counts are exact. With map-side aggregation and far fewer distinct values than rows,
    exact counting costs no more than a sketch would.
    """
    tables = Tables.of(spark, source)
    by_store, by_item = (tables.sales.groupBy(key).count() for key in SERIES_KEY)
    with_class = by_item.join(tables.items.dropna(subset="class"), ITEM)
    by_class = with_class.groupBy("class").agg(F.sum("count").alias("count"))
    counts = union_all(
        df.selectExpr(
            f"'{name}' AS column_name",
            f"bigint({name}) AS frequent_value",
            "count AS estimated_rows",
        )
        for name, df in ((STORE, by_store), (ITEM, by_item), ("class", by_class))
    )
    with_total = counts.withColumn(
        "total_rows", F.lit(tables.sales.count()).cast("long")
    )
    return with_total.where(F.col("estimated_rows") * one_row_in >= F.col("total_rows"))


def approx_nearest_neighbours(
    spark: SparkSession,
    source: Source,
    n_neighbors: int = 5,
    pattern_weeks: int = 12,
    n_curves: int = N_CURVES,
    window: int = WINDOW,
) -> DataFrame:
    """Find historical sales patterns across all stores that resemble each item's latest pattern.

    Each pattern is compared with ``window`` candidates on either side in each of ``n_curves``
    sort orders. Increase either parameter to improve recall.
    """
    lags = grid.lags(["unit_sales"], range(1, pattern_weeks))
    pattern_columns = ["unit_sales", *lags]
    histories = grid.item_histories(sum_raw_unit_sales(Tables.of(spark, source).sales))
    cells = grid.cells(checkpoint(grid.densify(histories)), lags)
    flagged = cells.withColumn("is_query", grid.is_last_week())
    return approximate_neighbours(
        flagged, pattern_columns, n_neighbors, n_curves, window
    )
