"""DuckDB reference SQL for the final feature table of :mod:`shelfcast.streaming.scoring`."""

from shelfcast.columns import DEMAND_COLUMNS
from shelfcast.plans.shared_sql import SERIES_WINDOW, rolling_means, build_query

STREAM_CURRENT_FEATURES = build_query(f"""
    SELECT store_nbr, item_nbr, week_start, ordered, unit_sales, {rolling_means(*DEMAND_COLUMNS)}
    FROM dense {SERIES_WINDOW}
    QUALIFY week_start = max(week_start) OVER (PARTITION BY store_nbr)""")
