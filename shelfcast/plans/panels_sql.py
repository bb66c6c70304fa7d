"""DuckDB reference queries for the jobs in :mod:`shelfcast.plans.panels`."""

from shelfcast.plans.feed_sql import SALES_UPSERT
from shelfcast.plans.panels import OVERVIEW
from shelfcast.plans.shared_sql import STEPS, build_query

_EXISTING_CELLS = build_query(
    "SELECT store_nbr, item_nbr, week_start, true AS was_there FROM labelled"
)
_REBUILT_PANEL = build_query(
    f"SELECT {', '.join(OVERVIEW)} FROM panel",
    joined=STEPS["joined"].replace("daily_sales", f"({SALES_UPSERT})"),
)

WEEKLY_PANEL_REFRESH = f"""
    SELECT * EXCLUDE (was_there), was_there IS NULL AS is_new
    FROM ({_REBUILT_PANEL}) LEFT JOIN ({_EXISTING_CELLS}) USING (store_nbr, item_nbr, week_start)"""
