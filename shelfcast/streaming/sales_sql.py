"""DuckDB reference queries for the final outputs of :mod:`shelfcast.streaming.sales`."""

from shelfcast.plans.feed_sql import FEED_STEPS
from shelfcast.plans.shared_sql import build_query

STREAM_SALES_INGEST = build_query(
    """
    SELECT * FROM typed
    QUALIFY row_number() OVER (
        PARTITION BY date, store_nbr, item_nbr ORDER BY id DESC, line_id DESC) = 1""",
    **FEED_STEPS,
)

STREAM_SALES_ENRICHMENT = build_query("""
    SELECT DISTINCT id, date, store_nbr, item_nbr, unit_sales, onpromotion, family, perishable,
           city, state, dcoilwtico, transactions, local_holiday, regional_holiday, national_holiday
    FROM joined JOIN day_flags USING (store_nbr, date)""")

STREAM_WEEKLY_ITEM_SALES = build_query("""
    SELECT store_nbr, item_nbr, week_start, count(*) AS n_rows,
           sum(coalesce(unit_sales, 0)) AS unit_sales, bool_or(onpromotion IS TRUE) AS onpromotion
    FROM dated GROUP BY 1, 2, 3""")
