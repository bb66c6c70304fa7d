"""Jobs that build the weekly feature panel and its individual feature groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import (
    SERIES_WEEK_KEY,
    HOLIDAY_FLAGS,
    ITEM,
    LABEL,
    PANEL_LABEL,
    SERIES_KEY,
    STORE,
    STORE_WEEK_KEY,
    WEATHER_COLUMNS,
    WEEK,
)
from shelfcast.functions.calendar import seasonal_terms
from shelfcast.operators import grid, item_weeks, panel, store_weeks, traffic, weather
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.ordering import top_per_key
from shelfcast.operators.stored_panel import store_panel
from shelfcast.plans.daily import store_holiday_flags
from shelfcast.runtime import output_folder
from shelfcast.sources.stored import StoredTable
from shelfcast.sources.tables import Source, Tables


def feature_panel(
    spark: SparkSession,
    source: Source,
    dedupe_holidays: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Build the 91-column panel of features and next-week labels per store, item and week.

    As in the daily table, a sale is counted once per holiday entry on its date. Set
    ``dedupe_holidays`` to count it only once. If ``output`` is given, the panel is written there
    for downstream model jobs.
    """
    full_panel = panel.Panel.build(Tables.of(spark, source), dedupe_holidays)
    return (
        store_panel(full_panel, output)
        if output
        else full_panel.where(~grid.is_last_week()).table()
    )


def weekly_item_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the daily table to one row per store, item and week with sales."""
    tables = Tables.of(spark, source)
    weeks = item_weeks.weekly_demand_and_traffic(
        tables.sales, tables.holidays, tables.transactions
    )
    return weeks.join(tables.items, ITEM, "left").select(
        *weeks.columns, "family", "perishable"
    )


def weekly_sales_counted_once(spark: SparkSession, source: Source) -> DataFrame:
    """Return deduplicated weekly item sales and the extra units that duplicates would add."""
    tables = Tables.of(spark, source)
    return item_weeks.deduplicated_weekly_totals(
        tables.sales, tables.holidays, tables.transactions
    )


def _demand_histories(tables: Tables) -> DataFrame:
    weeks = item_weeks.weekly_demand(tables.sales, tables.holidays)
    return grid.item_histories(weeks.select(*SERIES_WEEK_KEY, "unit_sales"))


def dense_weekly_panel(spark: SparkSession, source: Source) -> DataFrame:
    """Return a row for each of a store's items and trading weeks, including weeks without sales."""
    tables = Tables.of(spark, source)
    weeks = item_weeks.weekly_demand(tables.sales, tables.holidays).drop("n_rows")
    histories = join_lookup(grid.item_histories(weeks), tables.stores, [STORE])
    value_columns = [
        "ordered",
        "unit_sales",
        "onpromotion",
        "family",
        "perishable",
        "city",
        "state",
    ]
    return grid.cells(join_lookup(histories, tables.items, [ITEM])).select(
        *SERIES_WEEK_KEY, *value_columns
    )


def fill_within_week(spark: SparkSession, source: Source) -> DataFrame:
    """Fill traffic values for rows without sales from an adjacent item in the same store-week."""
    tables = Tables.of(spark, source)
    weeks = item_weeks.weekly_demand_and_traffic(
        tables.sales, tables.holidays, tables.transactions
    )
    histories = grid.item_histories(weeks.select(*SERIES_WEEK_KEY, *traffic.TRAFFIC))
    cells = grid.cells(traffic.materialise_histories(grid.densify(histories)))
    is_filled = (F.col("ordered") == 0).alias("is_filled")
    return traffic.fill_traffic(cells).select(
        *SERIES_WEEK_KEY, *traffic.TRAFFIC, is_filled
    )


def demand_lags(spark: SparkSession, source: Source) -> DataFrame:
    """Compute lags of the ordered flag and unit sales for the previous 12 trading weeks."""
    lags = grid.lags()
    return grid.cells(_demand_histories(Tables.of(spark, source)), lags).select(
        *SERIES_WEEK_KEY, *lags
    )


def demand_rolling_means(spark: SparkSession, source: Source) -> DataFrame:
    """Compute rolling means of the ordered flag and unit sales over 4, 8 and 12 trading weeks."""
    means = grid.rolling_means()
    return grid.cells(_demand_histories(Tables.of(spark, source)), means).select(
        *SERIES_WEEK_KEY, *means
    )


def next_week_label(spark: SparkSession, source: Source) -> DataFrame:
    """Return each item's weekly ordered flag, labelled with the next trading week's flag."""
    cells = grid.labelled_cells(grid.order_histories(Tables.of(spark, source).sales))
    return cells.select(*SERIES_WEEK_KEY, "ordered", F.col(LABEL).alias(PANEL_LABEL))


def sorted_panel_head(
    spark: SparkSession, source: Source, output: str | None = None, n_rows: int = 10
) -> DataFrame:
    """Write labelled rows sorted by store, item and week; return the first ``n_rows`` per store."""
    # Histories explode in week order, so sorting them avoids sorting the much larger exploded data.
    histories = _demand_histories(Tables.of(spark, source)).orderBy(*SERIES_KEY)
    value_columns = ["unit_sales", "ordered", LABEL]
    table = StoredTable(
        spark, f"{output_folder(spark, output, 'sorted_panel_head')}/weekly_cells"
    )
    stored = table.replace(
        grid.labelled_cells(histories).select(*SERIES_WEEK_KEY, *value_columns)
    )
    head = top_per_key(stored, [STORE], [F.col(ITEM), F.col(WEEK)], n_rows, "row_no")
    return head.select(STORE, "row_no", ITEM, WEEK, *value_columns)


def weekly_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean oil price and nine holiday flags per store and week."""
    return panel.weekly_oil_and_holidays(Tables.of(spark, source))


def oil_history_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return each store's weekly oil price with 12 lags and three rolling means."""
    tables = Tables.of(spark, source)
    days = store_weeks.trading_days(tables.sales, tables.holidays)
    weeks = store_weeks.roll_up_days(store_weeks.with_oil_price(days, tables.oil))
    return weeks.withColumns(store_weeks.oil_history())


def holiday_lags(spark: SparkSession, source: Source) -> DataFrame:
    """Return each store's holiday flags lagged by one trading week."""
    weeks = store_weeks.roll_up_days(store_holiday_flags(spark, source))
    return weeks.withColumns(store_weeks.lagged_holiday_flags()).drop(*HOLIDAY_FLAGS)


def seasonality_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ISO week number and four pairs of Fourier terms per store and trading week."""
    return store_weeks.trading_weeks(Tables.of(spark, source).sales).withColumns(
        seasonal_terms()
    )


def _store_weather(tables: Tables) -> DataFrame:
    weeks = store_weeks.trading_weeks(tables.sales).join(tables.stores, STORE, "left")
    return weather.with_weather(weeks, tables.weather).select(
        *STORE_WEEK_KEY, *WEATHER_COLUMNS
    )


def weather_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the weather in the store's city per store, item and week, or null where missing."""
    tables = Tables.of(spark, source)
    week_struct = F.struct(WEEK, *WEATHER_COLUMNS)
    by_store = (
        _store_weather(tables)
        .groupBy(STORE)
        .agg(F.collect_list(week_struct).alias("weeks"))
    )
    series = tables.sales.select(*SERIES_KEY).distinct()
    return join_lookup(series, by_store, [STORE]).select(
        *SERIES_KEY, F.inline_outer("weeks")
    )


def fill_weather_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return weather for each store's labelled weeks, filling gaps from the nearest known weeks."""
    filled = weather.fill_gaps(_store_weather(Tables.of(spark, source)))
    return filled.where("NOT is_last_week").drop("is_last_week")
