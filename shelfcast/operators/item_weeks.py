"""Weekly aggregations of daily sales: one row per store, item and week with a sale."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import (
    SERIES_WEEK_KEY,
    SALE_KEY,
    SERIES_KEY,
    STORE_DAY_KEY,
    STORE_WEEK_KEY,
    WEEK,
)
from shelfcast.functions.calendar import week_start
from shelfcast.operators.holidays import with_holiday_multiplicity


def _weighted_sum(column: str, weight: Column) -> Column:
    return F.sum(F.coalesce(column, F.lit(0)) * weight).alias(column)


def _any_promotion() -> Column:
    return F.bool_or(F.coalesce("onpromotion", F.lit(False))).alias("onpromotion")


def sum_raw_unit_sales(sales: DataFrame) -> DataFrame:
    """Sum raw ``unit_sales`` per series and week, without holiday weighting."""
    return sales.groupBy(*SERIES_KEY, week_start()).agg(
        _weighted_sum("unit_sales", F.lit(1))
    )


def weekly_demand(sales: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compute weekly ``n_rows``, ``unit_sales`` and ``onpromotion``, matching the daily table.

    The daily table duplicates a sale for each holiday entry on its date. Weighting the sale
    instead gives the same totals from fewer rows.
    """
    return (
        with_holiday_multiplicity(sales, holidays)
        .groupBy(*SERIES_KEY, week_start())
        .agg(
            F.sum("copies").alias("n_rows"),
            _weighted_sum("unit_sales", F.col("copies")),
            _any_promotion(),
        )
    )


def _with_week_and_traffic(
    sales: DataFrame, transactions: DataFrame, n_partitions: int | None
) -> DataFrame:
    """Add the week and the store's daily ``transactions`` to each sale.

    The join key is store and week, so the weekly aggregation can reuse the shuffle. A sale counts
    once per matching row in ``transactions``, and at least once.
    """
    weekday = F.datediff("date", WEEK)
    day_filters = [weekday == offset for offset in range(7)]
    traffic = (
        transactions.select("*", week_start())
        .groupBy(*STORE_WEEK_KEY)
        .agg(
            F.array(
                *(
                    F.sum(F.when(is_day, F.col("transactions")))
                    for is_day in day_filters
                )
            ).alias("receipts"),
            F.array(*(F.count_if(is_day) for is_day in day_filters)).alias("n_reports"),
        )
    )
    df = sales.select("*", week_start())
    if n_partitions:
        df, traffic = (
            side.repartition(n_partitions, *STORE_WEEK_KEY) for side in (df, traffic)
        )
    df = df.join(traffic.hint("shuffle_hash"), STORE_WEEK_KEY, "left")
    weighted_units = F.col("unit_sales") * F.greatest(
        F.get("n_reports", weekday), F.lit(1)
    )
    column_exprs = {
        "unit_sales": weighted_units,
        "transactions": F.get("receipts", weekday),
    }
    return df.withColumns(column_exprs).drop("receipts", "n_reports")


def weekly_demand_and_traffic(
    sales: DataFrame,
    holidays: DataFrame,
    transactions: DataFrame,
    dedupe_holidays: bool = False,
    n_partitions: int | None = None,
) -> DataFrame:
    """Compute weekly ``unit_sales``, ``transactions``, ``onpromotion`` and ``transferred``.

    ``transactions`` and ``transferred`` cover only the days on which the item sold. With
    ``dedupe_holidays``, a date with several holiday entries counts only once. If ``n_partitions``
    is not set, Spark sizes partitions by their compressed bytes.
    """
    df = with_holiday_multiplicity(
        _with_week_and_traffic(sales, transactions, n_partitions), holidays
    )
    return _roll_up(df, F.lit(1) if dedupe_holidays else F.col("copies"))


def roll_up_daily_rows(daily: DataFrame, weight: Column) -> DataFrame:
    """Aggregate pre-joined daily rows to weekly demand and traffic, weighted by ``weight``."""
    return _roll_up(daily.drop(WEEK).select("*", week_start()), weight)


def _roll_up(df: DataFrame, weight: Column) -> DataFrame:
    return df.groupBy(*SERIES_WEEK_KEY).agg(
        _weighted_sum("unit_sales", weight),
        _weighted_sum("transactions", weight),
        _any_promotion(),
        F.bool_and(F.coalesce("transferred", F.lit(False))).alias("transferred"),
    )


def deduplicated_weekly_totals(
    sales: DataFrame, holidays: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute weekly totals from deduplicated sales records.

    ``extra_units`` is what duplicate rows and multiple holiday entries on the same date would add
    to ``unit_sales``.
    """
    deduped = sales.groupBy("id", *SALE_KEY, "unit_sales").agg(
        F.count("*").alias("deliveries")
    )
    n_duplicates = F.col("deliveries") * F.col("copies") - 1
    return (
        with_holiday_multiplicity(
            deduped.join(transactions, STORE_DAY_KEY, "left"), holidays
        )
        .groupBy(*SERIES_KEY, week_start())
        .agg(
            F.count("*").alias("n_records"),
            _weighted_sum("unit_sales", F.lit(1)),
            _weighted_sum("transactions", F.lit(1)),
            _weighted_sum("unit_sales", n_duplicates).alias("extra_units"),
        )
    )
