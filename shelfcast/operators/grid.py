"""The dense grid: one row per store, item and trading week (a week in which the store had sales).

Only weeks with a sale are shuffled. They are collected into one history per store and item, an
array whose length is bounded by the calendar regardless of the item's row count. Missing weeks are
filled into that array, and lags, rolling means and the label are read from it by index as it is
exploded. The dense rows therefore need no join, sort or window, and a large store can be spread
over as many tasks as it has items.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import (
    SERIES_WEEK_KEY,
    DEMAND_COLUMNS,
    LABEL,
    LAG_WEEKS,
    ROLLING_WEEKS,
    SERIES_KEY,
    STORE,
    STORE_WEEK_KEY,
    WEEK,
    lag_column_name,
    rolling_column_name,
)
from shelfcast.functions.calendar import week_start_sql, week_index_sql
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.store_weeks import trading_weeks

# SQL fill values for weeks without a sale. All other measures default to null.
EMPTY_WEEK_DEFAULTS = {"ordered": "0", "unit_sales": "0", "onpromotion": "false"}


def store_calendars(item_weeks: DataFrame) -> DataFrame:
    """Return one row per store with ``weeks``, a sorted array of its trading weeks."""
    store_weeks = item_weeks.select(*STORE_WEEK_KEY).distinct()
    return store_weeks.groupBy(STORE).agg(
        F.expr(f"sort_array(collect_list({WEEK})) AS weeks")
    )


def _with_calendar(series: DataFrame, item_weeks: DataFrame) -> DataFrame:
    return join_lookup(series, store_calendars(item_weeks), [STORE]).selectExpr(
        "*", f"array_min(sold.{WEEK}) AS first_week", "size(weeks) AS n_weeks"
    )


def item_histories(
    item_weeks: DataFrame, store_weeks: DataFrame | None = None
) -> DataFrame:
    """Aggregate sparse weekly sales into one history row per store and item.

    ``sold`` has one struct per week with a sale, holding the ``ordered`` flag and the non-key
    columns of ``item_weeks``. ``weeks`` is the store's calendar and ``n_weeks`` its length.
    Calendars are built from ``store_weeks`` if provided, which avoids another scan of the sales.
    """
    fields = [
        WEEK,
        "1 AS ordered",
        *(name for name in item_weeks.columns if name not in SERIES_WEEK_KEY),
    ]
    sold = F.expr(f"collect_list(struct({', '.join(fields)})) AS sold")
    calendar_source = item_weeks if store_weeks is None else store_weeks
    return _with_calendar(item_weeks.groupBy(*SERIES_KEY).agg(sold), calendar_source)


def order_histories(sales: DataFrame) -> DataFrame:
    """Build histories that record only the weeks in which each item sold.

    This needs one bit per week, so each item's sales are shuffled as 64-week bitmaps.
    """
    week_index = week_index_sql("date")
    bitmaps = sales.groupBy(*SERIES_KEY, F.expr(f"{week_index} & ~63 AS first")).agg(
        F.expr(f"bit_or(shiftleft(1L, {week_index} & 63)) AS bits")
    )
    entry = f"struct({week_start_sql('first + bit')} AS {WEEK}, 1 AS ordered)"
    entries = f"transform(filter(sequence(0, 63), bit -> getbit(bits, bit) = 1), bit -> {entry})"
    series = bitmaps.groupBy(*SERIES_KEY).agg(
        F.expr(f"flatten(collect_list({entries})) AS sold")
    )
    return _with_calendar(series, trading_weeks(sales))


def recent_histories(histories: DataFrame, n_weeks: int) -> DataFrame:
    """Truncate each history to its store's last ``n_weeks`` trading weeks.

    ``recent`` holds the item's own last ``n_weeks`` entries, regardless of their age.
    """

    def take_latest(array_col: str) -> Column:
        return F.reverse(F.slice(F.sort_array(array_col, asc=False), 1, n_weeks))

    truncated = histories.withColumns(
        {"recent": take_latest("sold"), "weeks": take_latest("weeks")}
    )
    sold = F.expr(f"filter(recent, entry -> entry.{WEEK} >= weeks[0])")
    return truncated.withColumns({"sold": sold, "n_weeks": F.size("weeks")})


def label_total(n_weeks: Column) -> Column:
    """Count how many of a history's first ``n_weeks`` weeks were followed by a week with a sale."""
    return F.size(F.array_intersect(f"sold.{WEEK}", F.slice("weeks", 2, n_weeks))).cast(
        "long"
    )


def densify(histories: DataFrame) -> DataFrame:
    """Replace ``sold`` with one ``weekly_<measure>`` array per measure, aligned with ``weeks``.

    :func:`cells` calls this automatically. Call it before persisting histories that are read often.
    """
    if "sold" not in histories.columns:
        return histories
    _, *measures = histories.schema["sold"].dataType.elementType.fields
    defaults_sql = ", ".join(
        f"CAST({EMPTY_WEEK_DEFAULTS.get(m.name, 'NULL')} AS {m.dataType.simpleString()}) AS {m.name}"
        for m in measures
    )
    missing_weeks_sql = f"transform(array_except(weeks, sold.{WEEK}), w -> struct(w AS {WEEK}, {defaults_sql}))"
    return (
        histories.withColumn(
            "sold", F.expr(f"sort_array(concat(sold, {missing_weeks_sql}))")
        )
        .selectExpr("*", *(f"sold.{m.name} AS weekly_{m.name}" for m in measures))
        .drop("sold")
    )


def cells(
    histories: DataFrame, derived_cols: Mapping[str, str] | None = None
) -> DataFrame:
    """Explode each history to one row per trading week of its store and add ``derived_cols``.

    Derived columns are SQL from :func:`lags`, :func:`rolling_means` and :func:`trailing_sum`.
    ``week_no`` is the zero-based trading week index. ``label`` indicates whether the item sold in
    the next trading week, and is null in the last. Columns joined to the histories are preserved.
    """
    dense = densify(histories)
    array_cols = [name for name in dense.columns if name.startswith("weekly_")]
    select_exprs = [
        f"{name}[week_no] AS {name.removeprefix('weekly_')}" for name in array_cols
    ]
    select_exprs += [f"{sql} AS {name}" for name, sql in (derived_cols or {}).items()]
    return (
        dense.selectExpr("*", f"posexplode_outer(weeks) AS (week_no, {WEEK})")
        .selectExpr("*", *select_exprs, f"get(weekly_ordered, week_no + 1) AS {LABEL}")
        .drop("weeks", *array_cols)
    )


def labelled_cells(
    histories: DataFrame, derived_cols: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the grid rows that have a label, excluding each store's last week."""
    return cells(histories, derived_cols).where(~is_last_week())


def is_last_week() -> Column:
    """Return a predicate for rows in a store's last trading week, whose label is not yet known."""
    return F.expr("week_no = n_weeks - 1")


def _lag_sql(measure: str, weeks: int) -> str:
    return f"coalesce(get(weekly_{measure}, week_no - {weeks}), 0)"


def trailing_sum(measure: str, weeks: int) -> str:
    """Build SQL that sums the measure over the current and up to ``weeks - 1`` previous weeks."""
    return " + ".join(_lag_sql(measure, offset) for offset in range(weeks))


def lags(
    measures: Sequence[str] = DEMAND_COLUMNS, offsets: Sequence[int] = LAG_WEEKS
) -> dict[str, str]:
    """Build lag SQL for each measure and offset in trading weeks; out-of-range lags are 0."""
    return {
        lag_column_name(measure, weeks): _lag_sql(measure, weeks)
        for measure in measures
        for weeks in offsets
    }


def rolling_means(
    measures: Sequence[str] = DEMAND_COLUMNS,
    window_sizes: Sequence[int] = ROLLING_WEEKS,
) -> dict[str, str]:
    """Build SQL for rolling means including the current week, with partial windows at the start."""
    return {
        rolling_column_name(
            name, n
        ): f"({trailing_sum(name, n)}) / least(week_no + 1, {n})"
        for name in measures
        for n in window_sizes
    }
