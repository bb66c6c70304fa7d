"""The denormalised daily sales table, and data quality checks on its sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import (
    ITEM,
    OIL_PRICE,
    SALE_KEY,
    SERIES_KEY,
    STORE,
    STORE_DAY_KEY,
)
from shelfcast.functions.calendar import week_start
from shelfcast.functions.numbers import sum_where
from shelfcast.operators.holidays import with_holiday_multiplicity
from shelfcast.sources.schemas import SCHEMAS
from shelfcast.sources.tables import Tables

DAILY_SOURCES = ("sales", "holidays", "oil", "items", "transactions", "stores")
HOLIDAY_TEXT = ["holiday_type", "locale", "locale_name", "description"]
DAILY_COLUMNS = [
    *SCHEMAS["daily_sales"],
    *HOLIDAY_TEXT,
    "transferred",
    OIL_PRICE,
    "family",
    "class",
    "perishable",
    "transactions",
    "city",
    "state",
]

# Fill values for nulls when daily rows are rolled up to weeks.
DAILY_DEFAULTS = {
    "onpromotion": False,
    "transferred": False,
    "transactions": 0,
    **dict.fromkeys(HOLIDAY_TEXT, "Non existing"),
}


def with_holiday_entries(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Left join holidays on date, producing one row per holiday entry regardless of location."""
    return df.join(holidays.withColumnRenamed("type", "holiday_type"), "date", "left")


def _with_day_context(
    df: DataFrame, tables: Tables, columns: Sequence[str]
) -> DataFrame:
    # Join the largest lookup table first, while rows are narrow, and do the fan-out join last.
    if "transactions" in columns:
        df = df.join(tables.transactions, STORE_DAY_KEY, "left")
    if OIL_PRICE in columns:
        df = df.join(tables.oil, "date", "left")
    if "city" in columns or "state" in columns:
        df = df.join(tables.stores, STORE, "left")
    return with_holiday_entries(df, tables.holidays)


def daily_table(tables: Tables) -> DataFrame:
    """Enrich sales with holiday, oil price, item, transaction and store data; null if unmatched."""
    tables.open(*DAILY_SOURCES)
    with_items = tables.sales.join(tables.items, ITEM, "left")
    return _with_day_context(with_items, tables, DAILY_COLUMNS).select(*DAILY_COLUMNS)


def daily_table_by_day(tables: Tables, columns: Sequence[str]) -> DataFrame:
    """Return the daily table's ``columns`` determined by store and date, weighted by ``n_rows``."""
    daily_counts = tables.sales.groupBy(*STORE_DAY_KEY).agg(
        F.count("*").alias("n_rows")
    )
    return _with_day_context(daily_counts, tables, columns)


def daily_table_by_item(tables: Tables) -> DataFrame:
    """Return the daily table's columns determined by store and item, weighted by ``n_rows``."""
    return item_frequencies(tables).join(tables.items, ITEM, "left")


def daily_table_by_sale(tables: Tables) -> DataFrame:
    """Return the daily table's sale-level columns, weighted by ``n_rows``."""
    weighted_sales = with_holiday_multiplicity(tables.sales, tables.holidays)
    return weighted_sales.drop("transferred").withColumnRenamed("copies", "n_rows")


def item_frequencies(tables: Tables) -> DataFrame:
    """Count the daily table's rows per store and item, as ``n_rows``."""
    return (
        daily_table_by_sale(tables)
        .groupBy(*SERIES_KEY)
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def with_defaults(daily: DataFrame) -> DataFrame:
    """Add the week column and fill null promotion, holiday and transaction values with defaults."""
    return daily.select("*", week_start()).fillna(DAILY_DEFAULTS)


def integrity_counts(tables: Tables) -> DataFrame:
    """Count duplicate, restated, unmatched, null-quantity and returned sales per store."""
    tables.open(*DAILY_SOURCES)
    key_counts = tables.sales.groupBy(*SALE_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.count_if(F.col("unit_sales").isNull()).alias("null_unit_rows"),
        F.count_if(F.col("unit_sales") < 0).alias("return_rows"),
    )
    daily_counts = (
        key_counts.join(
            tables.items.select(ITEM, F.lit(True).alias("item_known")), ITEM, "left"
        )
        .groupBy(*STORE_DAY_KEY)
        .agg(
            F.sum(F.col("n_rows") - F.col("n_ids")).alias("repeated_rows"),
            F.count_if(F.col("n_ids") > 1).alias("restated_keys"),
            sum_where(F.col("item_known").isNull(), "n_rows").alias(
                "unknown_item_rows"
            ),
            *(
                F.sum(name).alias(name)
                for name in ("n_rows", "null_unit_rows", "return_rows")
            ),
        )
        .join(tables.transactions, STORE_DAY_KEY, "left")
        .join(tables.oil, "date", "left")
    )
    leading_cols = ("n_rows", "repeated_rows", "restated_keys", "unknown_item_rows")
    store_counts = (
        with_holiday_multiplicity(daily_counts, tables.holidays)
        .groupBy(STORE)
        .agg(
            *(F.sum(name).alias(name) for name in leading_cols),
            sum_where(F.col("transactions").isNull(), "n_rows").alias(
                "no_transactions_rows"
            ),
            sum_where(F.col(OIL_PRICE).isNull(), "n_rows").alias("no_oil_rows"),
            sum_where(F.col("copies") > 1, "n_rows").alias("multi_holiday_rows"),
            *(F.sum(name).alias(name) for name in ("null_unit_rows", "return_rows")),
        )
    )
    known_stores = tables.stores.select(STORE, F.lit(True).alias("store_known"))
    report = store_counts.join(known_stores, STORE, "left").fillna(
        {"store_known": False}
    )
    return report.select(STORE, "store_known", *store_counts.columns[1:])
