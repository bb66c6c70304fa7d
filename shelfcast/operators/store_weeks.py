"""Store-level features shared by all items: oil price, holidays, seasonality and weather.

Sales are first counted per store and day. That leaves at most one row per store and calendar day,
so windows partitioned by store stay small even when sales are heavily skewed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import (
    HOLIDAY_FLAGS,
    LAG_WEEKS,
    OIL_PRICE,
    ROLLING_WEEKS,
    STORE,
    STORE_DAY_KEY,
    WEEK,
)
from shelfcast.functions.calendar import week_start
from shelfcast.functions.windows import OrderedWindow
from shelfcast.operators.holidays import with_holiday_multiplicity, with_holiday_flags

TRADING_WEEKS = OrderedWindow([STORE], [WEEK])


def trading_weeks(sales: DataFrame) -> DataFrame:
    """Return the distinct weeks in which each store has sales."""
    return sales.select(STORE, week_start()).distinct()


def trading_days(
    sales: DataFrame, holidays: DataFrame, dedupe_holidays: bool = False
) -> DataFrame:
    """Return each store's days with sales, with their daily table row count as ``n_rows``."""
    days = sales.groupBy(*STORE_DAY_KEY).agg(F.count("*").alias("n_rows"))
    if dedupe_holidays:
        return days
    weighted_count = (F.col("n_rows") * F.col("copies")).alias("n_rows")
    return with_holiday_multiplicity(days, holidays).select(
        *STORE_DAY_KEY, weighted_count
    )


def impute_oil_price(days: DataFrame) -> DataFrame:
    """Fill missing oil prices with ``store_median`` and flag those days as ``imputed``.

    The median is exact and weighted by ``n_rows``. It spans the store's whole history, so an
    imputed price leaks a small amount of information from later weeks.
    """
    median = F.percentile(OIL_PRICE, 0.5, F.col("n_rows")).over(
        Window.partitionBy(STORE)
    )
    flagged = days.withColumns(
        {"imputed": F.col(OIL_PRICE).isNull(), "store_median": median}
    )
    return flagged.withColumn(OIL_PRICE, F.coalesce(OIL_PRICE, "store_median"))


def with_oil_price(days: DataFrame, oil: DataFrame) -> DataFrame:
    """Add each trading day's oil price, filling missing values with :func:`impute_oil_price`."""
    return impute_oil_price(days.join(oil, "date", "left"))


def with_store_holidays(
    days: DataFrame, stores: DataFrame, holidays: DataFrame, country: str
) -> DataFrame:
    """Add each store's location and the holiday flags that apply to it."""
    return with_holiday_flags(days.join(stores, STORE, "left"), holidays, country)


def roll_up_days(days: DataFrame) -> DataFrame:
    """Aggregate mean oil price and holiday flags per store and week, skipping absent columns."""
    agg_sql = {
        OIL_PRICE: f"sum({OIL_PRICE} * n_rows) / sum(n_rows)",
        **{name: f"max({name})" for name in HOLIDAY_FLAGS},
    }
    agg_exprs = [
        F.expr(sql).alias(name) for name, sql in agg_sql.items() if name in days.columns
    ]
    return days.groupBy(STORE, week_start()).agg(*agg_exprs)


def oil_history() -> dict[str, Column]:
    """Return lags and rolling means of the weekly oil price over each store's trading weeks."""
    return TRADING_WEEKS.lags([OIL_PRICE], LAG_WEEKS) | TRADING_WEEKS.rolling_means(
        [OIL_PRICE], ROLLING_WEEKS
    )


def lagged_holiday_flags() -> dict[str, Column]:
    """Return the holiday flags of the store's previous trading week."""
    return TRADING_WEEKS.lags(HOLIDAY_FLAGS, [1])
