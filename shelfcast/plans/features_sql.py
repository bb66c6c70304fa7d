"""DuckDB reference queries for the jobs in :mod:`shelfcast.plans.features`."""

from shelfcast.columns import DEMAND_COLUMNS, WEATHER_COLUMNS
from shelfcast.plans.shared_sql import (
    SERIES_WINDOW,
    FOURIER_TERMS,
    lags,
    rolling_means,
    build_query,
)

FEATURE_PANEL = build_query("SELECT * FROM panel")

WEEKLY_ITEM_SALES = build_query("SELECT * FROM sold")

WEEKLY_SALES_COUNTED_ONCE = build_query("""
    SELECT store_nbr, item_nbr, week_start, count(*) AS n_records, sum(units) AS unit_sales,
           sum(coalesce(transactions, 0))::BIGINT AS transactions,
           sum(units * (n - 1)) AS extra_units
    FROM (SELECT id, store_nbr, item_nbr, week_start, coalesce(unit_sales, 0) AS units,
                 transactions, count(*) AS n
          FROM dated GROUP BY ALL)
    GROUP BY ALL""")

DENSE_WEEKLY_PANEL = build_query(
    "SELECT * EXCLUDE (transactions, transferred, first_week) FROM dense"
)

FILL_WITHIN_WEEK = build_query("SELECT * FROM traffic")

DEMAND_LAGS = build_query(
    f"SELECT store_nbr, item_nbr, week_start, {lags(*DEMAND_COLUMNS)} FROM dense {SERIES_WINDOW}"
)

DEMAND_ROLLING_MEANS = build_query(
    f"SELECT store_nbr, item_nbr, week_start, {rolling_means(*DEMAND_COLUMNS)} FROM dense {SERIES_WINDOW}"
)

NEXT_WEEK_LABEL = build_query(
    "SELECT store_nbr, item_nbr, week_start, ordered, label AS ordered_next_week FROM labelled"
)

SORTED_PANEL_HEAD = build_query("""
    SELECT store_nbr,
           row_number() OVER (PARTITION BY store_nbr ORDER BY item_nbr, week_start)::INT AS row_no,
           item_nbr, week_start, unit_sales, ordered, label
    FROM labelled QUALIFY row_no <= 10""")

WEEKLY_CALENDAR = build_query(
    "SELECT * FROM week_oil JOIN week_flags USING (store_nbr, week_start)"
)

OIL_HISTORY_FEATURES = build_query("SELECT * FROM oil_history")

HOLIDAY_LAGS = build_query("SELECT * FROM flag_lags")

SEASONALITY_TERMS = build_query(f"""
    SELECT store_nbr, week_start, weekofyear(week_start)::INT AS week_number, {FOURIER_TERMS}
    FROM trading_weeks""")

WEATHER_FEATURES = build_query(f"""
    SELECT store_nbr, item_nbr, week_start, {", ".join(WEATHER_COLUMNS)}
    FROM dense LEFT JOIN city_weeks USING (city, week_start)""")

FILL_WEATHER_GAPS = build_query("SELECT * FROM filled_weather")
