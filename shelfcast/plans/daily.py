"""Daily-grain jobs: sales enrichment, missing value imputation and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import HOLIDAY_FLAGS, OIL_PRICE, STORE_DAY_KEY, WEEK
from shelfcast.operators import daily, store_weeks
from shelfcast.runtime import output_folder
from shelfcast.sources.by_store import StoreTable
from shelfcast.sources.tables import Source, Tables


def daily_sales_enriched(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Join sales with holidays, oil prices, items, transactions and stores, and write the result.

    Sales are duplicated on dates with multiple holiday entries. Each run overwrites
    ``daily_sales``. The table is partitioned by store, so :func:`read_enriched_store_sales`
    reads only one partition.
    """
    enriched = daily.daily_table(Tables.of(spark, source))
    folder = output_folder(spark, output, "daily_sales_enriched")
    return StoreTable(spark, f"{folder}/daily_sales").replace(enriched)


def read_enriched_store_sales(
    spark: SparkSession, output: str, store_nbr: int
) -> DataFrame:
    """Read one store's partition of the table :func:`daily_sales_enriched` wrote to ``output``."""
    return StoreTable(spark, f"{output}/daily_sales").read_store(store_nbr)


def load_store_from_csv(
    spark: SparkSession, csv_folder: str, store_nbr: int
) -> DataFrame:
    """Build one store's daily table from the six CSV source tables in ``csv_folder``."""
    return daily.daily_table(Tables(spark, csv_folder, "csv", only_stores=[store_nbr]))


def daily_defaults_filled(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily sales with their week, filling null promotions, holidays and transactions."""
    tables = Tables.of(spark, source)
    with_transactions = tables.sales.join(tables.transactions, STORE_DAY_KEY, "left")
    filled = daily.with_defaults(
        daily.with_holiday_entries(with_transactions, tables.holidays)
    )
    context_columns = [*daily.HOLIDAY_TEXT, "transferred", "transactions"]
    return filled.select(*tables.sales.columns, WEEK, *context_columns)


def oil_median_impute(spark: SparkSession, source: Source) -> DataFrame:
    """Return the oil price per store and trading day, imputing nulls with the store's median."""
    tables = Tables.of(spark, source)
    days = store_weeks.trading_days(tables.sales, tables.holidays)
    daily_prices = store_weeks.with_oil_price(days, tables.oil)
    return daily_prices.select(*STORE_DAY_KEY, OIL_PRICE, "imputed", "store_median")


def store_holiday_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return local, regional and national holiday flags for each store's trading days."""
    tables = Tables.of(spark, source)
    days = tables.sales.select(*STORE_DAY_KEY).distinct()
    flagged = store_weeks.with_store_holidays(
        days, tables.stores, tables.holidays, tables.country
    )
    return flagged.select(*STORE_DAY_KEY, *HOLIDAY_FLAGS)


def source_integrity_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count each store's sales rows with duplicates, unmatched keys or holiday join fan-out."""
    return daily.integrity_counts(Tables.of(spark, source))
