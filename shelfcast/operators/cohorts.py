"""Sales frequency metrics per item, and the item cohorts derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEY, STORE
from shelfcast.functions.numbers import to_flag
from shelfcast.operators.grid import label_total
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.splits import train_weeks

# Lower and upper quantiles of a store's order totals that define its mid-frequency cohort.
COHORT_QUANTILES = (0.3, 0.7)
QUANTILE_DECIMALS = 6


def with_order_total(histories: DataFrame) -> DataFrame:
    """Keep histories that have labelled weeks and add ``order_total``, the sum of their labels."""
    labelled = histories.where("n_weeks > 1")
    return labelled.withColumn("order_total", label_total(F.col("n_weeks") - 1))


def filter_quantile_range(
    histories: DataFrame, quantiles: tuple[float, float] = COHORT_QUANTILES
) -> DataFrame:
    """Keep histories whose order total is between two quantiles of their store's totals.

    Items that almost always or almost never sell are easy to forecast and would inflate accuracy.
    The bounds, ``band_low`` and ``band_high``, are inclusive and rounded, so that floating-point
    error does not exclude a total equal to a bound.
    """
    totals = with_order_total(histories)
    bounds = totals.groupBy(STORE).agg(
        *(
            F.round(F.percentile("order_total", quantile), QUANTILE_DECIMALS).alias(
                name
            )
            for name, quantile in zip(("band_low", "band_high"), quantiles, strict=True)
        )
    )
    return join_lookup(totals, bounds, [STORE]).where(
        "order_total BETWEEN band_low AND band_high"
    )


def with_above_average(histories: DataFrame, test_ratio: float) -> DataFrame:
    """Add ``above_average``: 1 if the item's training labels sum to more than its store's mean."""
    totals = histories.withColumn("train_total", label_total(train_weeks(test_ratio)))
    store_totals = totals.groupBy(STORE).agg(
        F.sum("train_total").alias("store_total"), F.count("*").alias("n_items")
    )
    is_above_average = to_flag(F.expr("train_total * n_items > store_total"))
    return join_lookup(totals, store_totals, [STORE]).select(
        *histories.columns, is_above_average.alias("above_average")
    )


def sale_days(sales: DataFrame) -> DataFrame:
    """Return the distinct sale date count and the first and last sale dates per store and item.

    Dates are packed into 64-day bitmaps, so the shuffle moves one row per bitmap, not per day.
    """
    bitmaps = sales.groupBy(*SERIES_KEY, F.expr("shiftright(unix_date(date), 6)")).agg(
        F.expr("bit_or(shiftleft(1L, unix_date(date) & 63)) AS days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return bitmaps.groupBy(*SERIES_KEY).agg(
        F.sum(F.bit_count("days")).alias("sale_days"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
