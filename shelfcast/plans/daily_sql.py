"""DuckDB reference queries for the jobs in :mod:`shelfcast.plans.daily`."""

from shelfcast.plans.shared_sql import expand_template, build_query

DAILY_SALES_ENRICHED = build_query("SELECT * FROM joined")

_HOLIDAY_TEXT = ("holiday_type", "locale", "locale_name", "description")
DAILY_DEFAULTS_FILLED = build_query(f"""
    SELECT id, date, store_nbr, item_nbr, unit_sales, onpromotion IS TRUE AS onpromotion,
           week_start, {expand_template("coalesce({0}, 'Non existing') AS {0}", _HOLIDAY_TEXT)},
           transferred IS TRUE AS transferred, coalesce(transactions, 0) AS transactions
    FROM dated""")

OIL_MEDIAN_IMPUTE = build_query("""
    SELECT DISTINCT store_nbr, date, coalesce(dcoilwtico, store_median) AS dcoilwtico,
           dated.dcoilwtico IS NULL AS imputed, store_median
    FROM dated""")

STORE_HOLIDAY_FLAGS = build_query("SELECT * EXCLUDE (week_start) FROM day_flags")

SOURCE_INTEGRITY_REPORT = """
    SELECT store_nbr, store_nbr IN (SELECT store_nbr FROM stores) AS store_known,
           count(*) AS n_rows, count(*) - count(DISTINCT id) AS repeated_rows,
           count(DISTINCT (date, item_nbr)) FILTER (restated) AS restated_keys,
           count(*) FILTER (item_nbr NOT IN (SELECT item_nbr FROM item_catalog))
               AS unknown_item_rows,
           count(*) FILTER (transactions IS NULL) AS no_transactions_rows,
           count(*) FILTER (dcoilwtico IS NULL) AS no_oil_rows,
           count(*) FILTER (date IN (SELECT date FROM holiday_events GROUP BY 1 HAVING count() > 1))
               AS multi_holiday_rows,
           count(*) FILTER (unit_sales IS NULL) AS null_unit_rows,
           count(*) FILTER (unit_sales < 0) AS return_rows
    FROM (SELECT *, count(DISTINCT id) OVER (PARTITION BY store_nbr, date, item_nbr) > 1 AS restated
          FROM daily_sales)
    LEFT JOIN store_transactions USING (store_nbr, date)
    LEFT JOIN oil_prices USING (date)
    GROUP BY store_nbr"""
